"""Helpers for embedding Python values in Spark plans."""

import json
from collections.abc import Iterable, Mapping
from typing import Any

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def quoted(*names: str) -> str:
    """Return backtick-quoted, comma-separated column names for use in a SQL expression."""
    return ", ".join("`" + name.replace("`", "``") + "`" for name in names)


def complex_literal(value: list | dict, data_type: str) -> Column:
    """Build a literal from a list or dict. Unlike ``lit``, this sends the value to the JVM in one call at any size."""
    return F.from_json(F.lit(json.dumps(value)), data_type)


def create_literal_df(
    spark: SparkSession, rows: Iterable[Mapping[str, Any]], schema: str
) -> DataFrame:
    """Create a small DataFrame that needs no Python worker. Fields missing from a row are null."""
    return spark.range(1, numPartitions=1).select(
        F.inline(complex_literal(list(rows), f"array<struct<{schema}>>"))
    )
