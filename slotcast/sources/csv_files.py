"""CSV readers and writers configured for lossless round trips."""

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.functions.nulls import nullify_tokens_sql

# RFC 4180 quoting. Leading and trailing whitespace and embedded line breaks are preserved.
_WRITE_OPTIONS = {
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}
_READ_OPTIONS = {"escape": '"', "multiLine": True, "mode": "FAILFAST"}

# Multiline CSV files are not splittable, so cap the number of rows per file.
_ROWS_PER_FILE = 1_000_000


def create_csv_writer(df: DataFrame) -> DataFrameWriter:
    """Return a writer for UTF-8 CSV with a header row."""
    return df.write.format("csv").options(
        header=True, maxRecordsPerFile=_ROWS_PER_FILE, **_WRITE_OPTIONS
    )


def read_written_csv(
    spark: SparkSession, paths: Sequence[str], column_types: Mapping[str, str]
) -> DataFrame:
    """Read files written by :func:`create_csv_writer`. Every header must list the keys of ``column_types`` in order."""
    reader = spark.read.options(
        header=True, enforceSchema=False, lineSep="\n", **_READ_OPTIONS
    )
    return cast_columns(
        reader.schema(_build_string_schema(column_types)).csv(list(paths)), column_types
    )


def read_csv_text(
    spark: SparkSession,
    path: str,
    columns: Sequence[str] | None = None,
    line_breaks: bool = True,
) -> DataFrame:
    """Read source CSV as string columns, by position if ``columns`` is given and otherwise by header.

    ``line_breaks`` allows multiline fields. Files are only splittable across tasks when it is False.
    """
    reader = spark.read.options(**_READ_OPTIONS).option("multiLine", line_breaks)
    if columns:
        return reader.schema(_build_string_schema(columns)).csv(path)
    return reader.options(header=True, enforceSchema=False).csv(path)


def cast_columns(df: DataFrame, column_types: Mapping[str, str]) -> DataFrame:
    """Select and cast the columns in ``column_types``, converting null tokens to null."""
    return df.selectExpr(
        *(
            f"CAST({_value(name)} AS {dtype}) AS {quoted(name)}"
            for name, dtype in column_types.items()
        )
    )


def infer_types(df: DataFrame) -> dict[str, str]:
    """Infer the narrowest type (bigint, double or string) that fits all values of each string column."""
    dtypes = ("bigint", "double", "string")
    type_rank_exprs = [
        F.expr(
            f"max(CASE WHEN {_value(name)} IS NULL OR try_cast({quoted(name)} AS bigint) IS NOT NULL THEN 0"
            f" WHEN try_cast({quoted(name)} AS double) IS NOT NULL THEN 1 ELSE 2 END)"
        )
        for name in df.columns
    ]
    return {
        name: dtypes[rank or 0]
        for name, rank in zip(df.columns, df.agg(*type_rank_exprs).first())
    }


def _value(column: str) -> str:
    return nullify_tokens_sql(quoted(column))


def _build_string_schema(columns: Iterable[str]) -> str:
    return ", ".join(f"{quoted(name)} string" for name in columns)
