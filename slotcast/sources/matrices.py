"""Dense, headerless CSV feature matrices with the label in the first column, as external trainers expect."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import DataFrame

from slotcast.functions.literals import quoted
from slotcast.session import map_concurrently
from slotcast.sources.files import Location

SPLITS = ("train", "test")


def write_matrices(
    df: DataFrame,
    numeric_cols: Sequence[str],
    num_blocks: int,
    location: Location,
    compression: str,
) -> None:
    """Write one directory per ``split`` from ``label``, ``numeric_cols`` and ``ones`` (an index per one-hot block).

    Each line is built from runs of zeros, so rows are never expanded into hundreds of columns. Each split is
    written separately, since a partitioned write would sort the dense lines.
    """
    boundaries = [
        str(len(numeric_cols) - 1),
        *(f"ones[{block}]" for block in range(num_blocks)),
        "width",
    ]
    one_hot_sql = ", ',1', ".join(
        f"repeat(',0', {end} - {start} - 1)"
        for start, end in zip(boundaries, boundaries[1:])
    )
    leading_cols_sql = ", ".join(
        f"string({quoted(name)})" for name in ("label", *numeric_cols)
    )
    lines_df = df.selectExpr(
        "split", f"concat(concat_ws(',', {leading_cols_sql}), {one_hot_sql}) AS line"
    )

    def write_split(split: str) -> None:
        split_df = lines_df.where(lines_df.split == split).select("line")
        split_df.write.text((location / f"split={split}").path, compression=compression)

    map_concurrently(df.sparkSession, write_split, SPLITS)


def read_matrices(
    location: Location, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
) -> DataFrame:
    """Read the distinct rows of both matrices as ``split``, ``label``, the feature columns and a row count ``n``.

    Each categorical column holds the index of its active indicator among all one-hot indicators. Every
    indicator takes two characters, so the indices are derived from the lengths of the zero runs without
    parsing or shuffling the dense lines.
    """
    train_df, test_df = (
        location.spark.read.text((location / f"split={split}").path).selectExpr(
            f"'{split}' AS split", "value"
        )
        for split in SPLITS
    )
    fields_df = train_df.unionByName(test_df).selectExpr(
        "split", f"split(value, ',', {len(numeric_cols) + 2}) AS fields"
    )
    zero_runs_df = fields_df.selectExpr(
        "*", f"split(fields[{len(numeric_cols) + 1}], '1') AS runs"
    )
    offset_exprs = accumulate(
        f" + octet_length(runs[{block}]) + 1" for block in range(len(categorical_cols))
    )
    sparse_df = zero_runs_df.selectExpr(
        "split",
        "int(fields[0]) AS label",
        *(
            f"double(fields[{index}]) AS {quoted(name)}"
            for index, name in enumerate(numeric_cols, start=1)
        ),
        *(
            f"(-1{offset}) div 2 AS {quoted(name)}"
            for name, offset in zip(categorical_cols, offset_exprs)
        ),
    )
    return (
        sparse_df.groupBy(*map(quoted, sparse_df.columns))
        .count()
        .withColumnRenamed("count", "n")
    )
