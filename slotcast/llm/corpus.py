"""Helpers for reading and transforming document tables, shared by several operators."""

from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from slotcast.session import get_shuffle_partitions
from slotcast.sources.files import Location, get_input_bytes, list_input_files
from slotcast.sources.workspace import materialize

# Maximum number of ids (32 MiB) to broadcast in order to avoid shuffling the texts.
MAX_BROADCAST_IDS = 2**22
# Minimum input size that justifies a separate task.
_MIN_TASK_BYTES = 2**20
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
BATCH_BYTES = 2**22
_MAX_TASK_BYTES = 2**27
# Parquet options for multi-megabyte rows. By default, 100 such rows would be buffered, and later read, at once.
LARGE_ROW_PARQUET_OPTIONS = {
    "parquet.block.size": BATCH_BYTES,
    "parquet.page.size.row.check.min": 1,
    "parquet.page.size.row.check.max": 1,
    "parquet.enable.dictionary": False,
    "compression": "zstd",
}


def read_corpus(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table ``<name>.parquet`` from ``data_dir``.

    A row group is read by a single task, so a table with too few of them to keep most cores busy is repartitioned.
    """
    df = spark.read.parquet((Location(spark, str(data_dir)) / f"{name}.parquet").path)
    num_partitions = min(
        spark.sparkContext.defaultParallelism, get_input_bytes(df) // _MIN_TASK_BYTES
    )
    files = list_input_files(df)
    row_group_counts = (
        Location(spark, unquote(file)).parquet_row_groups() for file in files
    )
    return (
        df.repartition(num_partitions)
        if 2 * len(files) < num_partitions
        and 2 * sum(row_group_counts) < num_partitions
        else df
    )


def sanitize_text(name: str = "text") -> Column:
    """Return the text column with nulls as empty strings and invalid UTF-8 as the replacement character."""
    return F.make_valid_utf8(F.coalesce(F.col(name).cast("string"), F.lit(""))).alias(
        name
    )


def limit_arrow_batch_size(rows: DataFrame) -> DataFrame:
    """Cap the session's Arrow batches at ``BATCH_BYTES``, unless a limit is already set, and return ``rows``.

    A task holds several off-heap copies of a batch, and the allocators retain that memory after it ends.
    """
    if rows.sparkSession.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        rows.sparkSession.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)
    return rows


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select only ``doc_id`` and ``text``, so that other columns cannot collide with those an operator adds."""
    return limit_arrow_batch_size(docs).select(
        F.col("doc_id").cast("long"), sanitize_text()
    )


def deduplicate_by_id(docs: DataFrame) -> DataFrame:
    """Drop rows with a null ``doc_id`` and deduplicate the rest by id, keeping the row with the greatest text.

    Duplicates are detected from the ids alone, and only the texts of duplicate ids are shuffled.
    """
    valid_df = docs.where(F.col("doc_id").isNotNull())
    duplicate_ids = (
        valid_df.groupBy("doc_id").count().where("count > 1").select("doc_id")
    )
    if duplicate_ids.isEmpty():
        return valid_df
    duplicate_ids = materialize(duplicate_ids)
    max_text_row = F.max_by(F.struct("*"), sanitize_text()).alias("chosen")
    deduplicated_df = (
        filter_ids(valid_df, duplicate_ids)
        .groupBy("doc_id")
        .agg(max_text_row)
        .select("chosen.*")
    )
    return filter_ids(valid_df, duplicate_ids, keep=False).union(deduplicated_df)


def filter_ids(docs: DataFrame, ids: DataFrame, keep: bool = True) -> DataFrame:
    """Semi-join ``docs`` to the materialized table ``ids`` on ``doc_id``, or anti-join if ``keep`` is false."""
    ids = ids.select("doc_id")
    ids = F.broadcast(ids) if ids.count() <= MAX_BROADCAST_IDS else ids
    return docs.join(ids, "doc_id", "left_semi" if keep else "left_anti").to(
        docs.schema
    )


def repartition_by_shard(
    rows: DataFrame, num_shards: int, shard_bytes: int
) -> DataFrame:
    """Repartition ``rows`` by ``shard``, an index below ``num_shards``. Unlike hashing, this gives balanced tasks."""
    parallelism = max(
        rows.sparkSession.sparkContext.defaultParallelism,
        get_shuffle_partitions(rows.sparkSession),
    )
    num_partitions = max(
        min(num_shards, parallelism), -(-num_shards * shard_bytes // _MAX_TASK_BYTES)
    )
    return rows.repartitionById(
        num_partitions, F.expr(f"int(shard % {num_partitions})")
    )


def materialize_and_free_shuffle(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` in the shared directory and free the upstream shuffle files.

    Spark keeps those files until the next JVM garbage collection, which may take half an hour.
    """
    materialized_df = materialize(rows)
    rows.sparkSession._jvm.System.gc()
    return materialized_df


def get_most_frequent(counts: DataFrame, limit: int) -> DataFrame:
    """Return up to ``limit`` rows of a materialized table by highest ``count``. Ties are kept or dropped together.

    The cutoff comes from a histogram of the counts. N tokens have fewer than sqrt(2 N) distinct counts.
    """
    histogram = (
        counts.groupBy("count").agg(F.count("*").alias("rows")).orderBy(F.desc("count"))
    )
    remaining = limit
    for count, num_rows in histogram.take(limit + 1):
        remaining -= num_rows
        if remaining < 0:
            return counts.where(F.col("count") > count)
    return counts
