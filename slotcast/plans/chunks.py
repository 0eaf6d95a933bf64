"""Jobs that chunk the training set and split it into training and validation sets."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.operators.populations import IS_CONTROL, select_control_rows
from slotcast.operators.splits import (
    DEFAULT_CHUNK_SIZE,
    DEFAULT_SEED,
    SPLIT_STRATEGIES,
    chunk_role,
    in_early_stop,
    random_split,
    with_chunk_numbers,
    with_chunk_roles,
)
from slotcast.operators.statistics import unpivot_columns
from slotcast.plans.training_set import (
    CATEGORICAL_FEATURES,
    FILE_ORDER,
    join_profiles,
    placement_profiles,
)
from slotcast.sources.tables import Extracts
from slotcast.sources.workspace import materialize

# Small enough that even a modest extract yields enough chunks for validation.
SMALL_CHUNK_SIZE = 1_000


def number_chunks(
    spark: SparkSession, data_dir: str, *, chunk_size: int = DEFAULT_CHUNK_SIZE
) -> DataFrame:
    """Number all training rows in file order and assign them to consecutive chunks."""
    df = _build_unlabelled_rows(Extracts(spark, data_dir)).select(*FILE_ORDER)
    return with_chunk_numbers(df, FILE_ORDER, chunk_size).select(
        *FILE_ORDER, "row_no", "chunk_no"
    )


def number_small_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number all training rows in file order, using the 1,000-row chunks of the preconfigured training jobs."""
    return number_chunks(spark, data_dir, chunk_size=SMALL_CHUNK_SIZE)


def split_chunks(
    spark: SparkSession, data_dir: str, *, chunk_size: int = SMALL_CHUNK_SIZE
) -> DataFrame:
    """Return each chunk's row counts and its role under every split strategy."""
    df = _build_unlabelled_rows(Extracts(spark, data_dir)).selectExpr(
        *FILE_ORDER, f"{IS_CONTROL} AS is_control"
    )
    by_chunk = with_chunk_numbers(df, FILE_ORDER, chunk_size).groupBy(
        "chunk_no", "row_count"
    )
    counts_df = by_chunk.agg(
        F.expr("count(*) AS n"), F.expr("count_if(is_control) AS n_control")
    )
    role_cols = {
        strategy: chunk_role(strategy, chunk_size) for strategy in SPLIT_STRATEGIES
    }
    return counts_df.withColumns(role_cols | {"in_early_stop": in_early_stop()}).drop(
        "row_count"
    )


def split_random(
    spark: SparkSession, data_dir: str, *, seed: int = DEFAULT_SEED
) -> DataFrame:
    """Return a reproducible random 80/20 train/test split of the control rows."""
    control_df = select_control_rows(
        _build_unlabelled_rows(Extracts(spark, data_dir)), [*FILE_ORDER, "impressions"]
    )
    return random_split(control_df, FILE_ORDER, seed)


def unseen_validation_categories(
    spark: SparkSession,
    data_dir: str,
    *,
    chunk_size: int = SMALL_CHUNK_SIZE,
    split: str = "prefix75",
) -> DataFrame:
    """List the categories that occur in the control rows of validation chunks but not in those of training chunks."""
    extracts = Extracts(spark, data_dir)
    categorical_cols = [*CATEGORICAL_FEATURES, "container_id"]
    profiles_df = materialize(
        placement_profiles(extracts).selectExpr(
            "property_line",
            "frozen_placement_id",
            f"{IS_CONTROL} AS is_control",
            *categorical_cols,
        )
    )
    joined_df = join_profiles(extracts.read("placement_metrics"), profiles_df).select(
        *FILE_ORDER, "is_control"
    )
    control_df = with_chunk_roles(joined_df, FILE_ORDER, chunk_size, split).where(
        "is_control"
    )
    usage_df = control_df.groupBy("property_line").agg(
        F.expr("bool_or(role = 'train') AS trains"),
        F.expr("count_if(role = 'validate') AS n"),
        F.expr("min(chunk_no) FILTER (WHERE role = 'validate') AS first_chunk"),
    )
    unpivoted_df = unpivot_columns(
        usage_df.join(profiles_df, "property_line"),
        categorical_cols,
        ["frozen_placement_id", "trains", "n", "first_chunk"],
    )
    categories_df = unpivoted_df.groupBy("column_name", "category").agg(
        F.expr("bool_or(trains) AS trains"),
        F.expr("sum(n) AS n"),
        F.expr(
            "count(DISTINCT IF(n > 0 AND NOT trains, frozen_placement_id, NULL)) AS placements"
        ),
        F.expr("min(first_chunk) AS first_chunk"),
    )
    return categories_df.where("n > 0 AND NOT trains").drop("trains")


def _build_unlabelled_rows(extracts: Extracts) -> DataFrame:
    return join_profiles(
        extracts.read("placement_metrics"), placement_profiles(extracts)
    )
