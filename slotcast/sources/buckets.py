"""Tables bucketed by their join key, so that downstream joins do not have to shuffle them."""

import math
import re
import uuid
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Any
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from slotcast.functions.literals import quoted
from slotcast.operators.joins import skew_join
from slotcast.session import together
from slotcast.sources.files import (
    Location,
    get_input_bytes,
    is_simple_scan,
    fits_broadcast_threshold,
)
from slotcast.sources.workspace import materialize

# Spark's default limit on the number of buckets.
MAX_BUCKETS = 100_000
_BUCKET_BYTES = 128 * 2**20
_LAYOUT_FILE = "_layout.json"


def write_buckets(
    df: DataFrame,
    key: str,
    buckets: int,
    location: Location,
    options: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Write ``df`` as bucketed Parquet to a new directory, using any writer ``options``, and read it back.

    Repartition ``df`` by ``key`` into ``buckets`` partitions first to get one file per bucket.
    """
    writer = df.write.options(**options or {}).bucketBy(buckets, key).sortBy(key)
    with _temporary_table_name(location.spark) as table_name:
        writer.saveAsTable(table_name, format="parquet", path=unquote(location.url))
    return read_buckets(location, df.schema, key, buckets)


def read_buckets(
    location: Location, schema: StructType, key: str, buckets: int
) -> DataFrame:
    """Read a table written by :func:`write_buckets`, in this or any other Spark application."""
    columns_ddl = ", ".join(
        f"{quoted(field.name)} {field.dataType.simpleString()}" for field in schema
    )
    escaped_path = re.sub(r"['\\]", r"\\\g<0>", unquote(location.url))
    with _temporary_table_name(location.spark) as table_name:
        bucket_spec = f"CLUSTERED BY ({quoted(key)}) SORTED BY ({quoted(key)}) INTO {buckets} BUCKETS"
        location.spark.sql(
            f"CREATE TABLE {table_name} ({columns_ddl}) USING parquet {bucket_spec} LOCATION '{escaped_path}'"
        )
        return location.spark.table(table_name)


@dataclass(frozen=True)
class BucketedRows:
    """A skew-aware table: rows with hot keys (``busy``) are stored as is, and the rest (``others``) are bucketed.

    A key is hot if its rows alone would fill more than half a bucket. This keeps the buckets balanced and
    limits the number of hot keys to twice the bucket count.
    """

    key: str
    others: DataFrame
    busy: DataFrame
    busy_keys: DataFrame

    @classmethod
    def write(
        cls, df: DataFrame, key: str, location: Location, buckets: int | None = None
    ) -> "BucketedRows":
        """Write ``df``, by default with one bucket per 128 MiB of input and at least one per core."""
        spark = df.sparkSession
        default_buckets = max(
            spark.sparkContext.defaultParallelism,
            math.ceil(get_input_bytes(df) / _BUCKET_BYTES),
        )
        buckets = min(default_buckets, MAX_BUCKETS) if buckets is None else buckets
        if not 0 < buckets <= MAX_BUCKETS:
            raise ValueError(f"a table has 1 to {MAX_BUCKETS} buckets, not {buckets}")
        key_counts_df = df.groupBy(F.col(quoted(key)).alias("busy_key")).count()
        detected_keys_df = key_counts_df.where(
            F.col("count") * 2 * buckets > df.count()
        ).select("busy_key")
        detected_keys_df.write.parquet((location / "busy_keys").path)
        hot_keys_df = spark.read.schema(detected_keys_df.schema).parquet(
            (location / "busy_keys").path
        )
        cold_df, hot_df = (
            _filter_by_hot_keys(df, key, hot_keys_df, how)
            for how in ("left_anti", "left_semi")
        )
        together(
            spark,
            lambda: write_buckets(
                cold_df.repartition(buckets, quoted(key)),
                key,
                buckets,
                location / "others",
            ),
            lambda: hot_df.write.parquet((location / "busy").path),
        )
        (location / _LAYOUT_FILE).write_json(
            {"key": key, "buckets": buckets, "schema": df.schema.jsonValue()}
        )
        return cls.read(location)

    @classmethod
    def read(cls, location: Location) -> "BucketedRows":
        layout = (location / _LAYOUT_FILE).read_json()
        key = layout["key"]
        schema = StructType.fromJson(layout["schema"])
        cold_df = read_buckets(location / "others", schema, key, layout["buckets"])
        hot_df = location.spark.read.schema(schema).parquet((location / "busy").path)
        key_schema = StructType().add("busy_key", schema[key].dataType)
        return cls(
            key,
            cold_df,
            hot_df,
            location.spark.read.schema(key_schema).parquet(
                (location / "busy_keys").path
            ),
        )

    @staticmethod
    def bucket_count(location: Location) -> int:
        return (location / _LAYOUT_FILE).read_json()["buckets"]

    def join(
        self,
        lookup_df: DataFrame,
        spread_by: str,
        transform: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Inner join with ``lookup_df``, shuffling at most the lookup table and the hot-key rows.

        ``transform`` is applied to this table's rows before the join and must not modify the join key.
        """
        cold_df, hot_df = (
            map(transform, (self.others, self.busy))
            if transform
            else (self.others, self.busy)
        )
        if fits_broadcast_threshold(lookup_df):
            return cold_df.union(hot_df).join(F.broadcast(lookup_df), self.key)
        lookup_df = lookup_df if is_simple_scan(lookup_df) else materialize(lookup_df)
        hot_lookup_df = materialize(
            _filter_by_hot_keys(lookup_df, self.key, self.busy_keys, "left_semi")
        )
        hot_joined_df = skew_join(
            hot_df, hot_lookup_df, self.key, spread_by=spread_by, keys_from=self.busy
        )
        return cold_df.join(lookup_df, self.key).unionByName(hot_joined_df)


def _filter_by_hot_keys(
    df: DataFrame, key: str, hot_keys_df: DataFrame, how: str
) -> DataFrame:
    return df.join(
        F.broadcast(hot_keys_df), df[quoted(key)].eqNullSafe(hot_keys_df.busy_key), how
    )


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    """Yield a unique table name and drop the table on exit, leaving its data files in place.

    A table is needed because Spark stores bucketing metadata only in the catalog.
    """
    table_name = f"slotcast_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
