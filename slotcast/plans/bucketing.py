"""Jobs that bucket the metric extracts by placement, for workspaces that join them repeatedly.

Once the dimension tables are too large to broadcast, every job that builds a training table or an hourly dataset
shuffles all metric rows. With a bucketed copy in the job's ``work_dir``, only the dimension tables are shuffled.
"""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.plans.hourly import build_interval_dataset
from slotcast.plans.training_set import get_or_build_training_table
from slotcast.session import map_concurrently
from slotcast.sources.bucketed_extracts import BUCKET_KEY, sync_bucketed_extract
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import Workspace

METRIC_EXTRACTS = ("placement_metrics", "hourly_metrics")
_SMALL_BUCKET_COUNT = 8


def run_bucketing(
    spark: SparkSession,
    data_dir: str,
    work_dir: str | None = None,
    *,
    buckets: int | None = None
) -> DataFrame:
    """Bucket both metric extracts by placement, storing skewed placements separately, and summarize the stored data.

    By default, the bucket count scales with the extract size. An existing copy is updated with new files only.
    Returns one row per extract and placement with its row count (``lines``), total ``impressions`` and whether
    it is skewed in any segment of the copy (``is_busy``).
    """
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)

    def sync_and_summarize(table_name: str) -> DataFrame:
        partial_aggs = F.expr("count(*) AS lines"), F.expr(
            "sum(CAST(impressions AS decimal(28, 0))) AS impressions"
        )
        partial_dfs = (
            part_df.groupBy(BUCKET_KEY, F.lit(is_skewed).alias("is_busy")).agg(
                *partial_aggs
            )
            for segment in sync_bucketed_extract(
                extracts, workspace, table_name, buckets
            ).segments
            for part_df, is_skewed in ((segment.others, False), (segment.busy, True))
        )
        by_placement = reduce(DataFrame.union, partial_dfs).groupBy(
            F.lit(table_name).alias("table_name"), BUCKET_KEY
        )
        final_aggs = (
            "bool_or(is_busy) AS is_busy",
            "sum(lines) AS lines",
            "try_cast(sum(impressions) AS long) AS impressions",
        )
        return by_placement.agg(*map(F.expr, final_aggs))

    return reduce(
        DataFrame.union, map_concurrently(spark, sync_and_summarize, METRIC_EXTRACTS)
    )


def bucket_metric_extracts(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write both metric extracts to eight buckets by placement, and report which placements were isolated as skewed."""
    return run_bucketing(spark, data_dir, work_dir, buckets=_SMALL_BUCKET_COUNT)


def build_training_set_from_buckets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the training table from the bucketed daily metrics, bucketing them first if needed."""
    extracts = Extracts(spark, data_dir)
    workspace = Workspace(spark, work_dir)
    sync_bucketed_extract(extracts, workspace, "placement_metrics")
    return get_or_build_training_table(extracts, workspace)


def build_interval_dataset_from_buckets(
    spark: SparkSession, data_dir: str, work_dir: str | None = None
) -> DataFrame:
    """Write the hourly dataset from the bucketed hourly metrics, bucketing them first if needed."""
    workspace = Workspace(spark, work_dir)
    sync_bucketed_extract(Extracts(spark, data_dir), workspace, "hourly_metrics")
    return build_interval_dataset(spark, data_dir, workspace.location.path)
