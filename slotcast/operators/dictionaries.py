"""Encoding dictionaries that map each distinct value of a column to an integer code.

A dictionary is a DataFrame of ``column_name``, ``category`` and ``code``, because some
high-cardinality columns do not fit on a single machine.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.functions.nulls import MISSING
from slotcast.operators.ordering import (
    with_row_numbers,
    with_running_totals,
    build_serial_buckets,
)
from slotcast.operators.statistics import unpivot_columns
from slotcast.session import cached
from slotcast.sources.files import Location, fits_broadcast_threshold
from slotcast.sources.growing_tables import SegmentedTable

ENTRY_SCHEMA = "column_name string, category string, code bigint"
UNKNOWN_CODE = -1


def find_first_occurrences(
    df: DataFrame, columns: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return each distinct value with the ``order_by`` columns of its first occurrence. Nulls become 'missing'."""
    grouped = (
        unpivot_columns(df, columns, keep=order_by)
        .fillna({"category": MISSING})
        .groupBy("column_name", "category")
    )
    if len(order_by) == 1:
        return grouped.agg(F.expr(f"min({quoted(*order_by)}) AS {quoted(*order_by)}"))
    return grouped.agg(F.expr(f"min(struct({quoted(*order_by)})) AS first")).select(
        "column_name", "category", "first.*"
    )


def assign_first_seen_codes(
    occurrences_df: DataFrame, order_by: Sequence[str], first_code: int = 1
) -> DataFrame:
    """Assign codes per column in order of first occurrence. The first ``order_by`` column must be a line number."""
    buckets = (
        []
        if fits_broadcast_threshold(occurrences_df)
        else build_serial_buckets(occurrences_df, order_by[0])
    )
    numbered_df = with_row_numbers(
        occurrences_df, [*order_by, "category"], ["column_name"], buckets
    )
    return numbered_df.selectExpr(
        "column_name", "category", f"row_no + {first_code - 1} AS code"
    )


def assign_sorted_codes(values_df: DataFrame) -> DataFrame:
    """Assign 0-based codes to each ``column_name``'s distinct ``category`` values in code-point order; null gets -1."""
    distinct_df = values_df.select("column_name", "category").distinct()
    ranked_df = with_running_totals(
        distinct_df,
        ["category"],
        {"place": "bigint(category IS NOT NULL)"},
        ["column_name"],
    )
    return ranked_df.selectExpr("column_name", "category", "place - 1 AS code")


def assign_incremental_codes(
    entries_df: DataFrame,
    occurrences_df: DataFrame,
    order_by: Sequence[str],
    first_code: int,
) -> DataFrame:
    """Return new entries for values missing from a single-column dictionary, continuing from its highest code."""
    max_code = (
        entries_df.where("category IS NOT NULL").selectExpr("max(code)").first()[0]
    )
    unseen_df = occurrences_df.join(
        entries_df.select("category"), "category", "left_anti"
    )
    return assign_first_seen_codes(
        unseen_df, order_by, first_code if max_code is None else max_code + 1
    )


class DictionaryStore:
    """A directory that stores one dictionary per column. Codes are immutable once saved."""

    def __init__(self, location: Location):
        self._pieces = SegmentedTable(location, ENTRY_SCHEMA)

    def lacking(self, columns: Sequence[str]) -> list[str]:
        return [column for column in columns if not self._pieces.has(column)]

    def save(self, entries_df: DataFrame, columns: Sequence[str]) -> None:
        """Save the dictionaries for ``columns``, skipping any that already exist."""
        self._pieces.append_each(entries_df, "column_name", columns)

    def load(self, columns: Sequence[str]) -> DataFrame:
        if missing_cols := self.lacking(columns):
            raise FileNotFoundError(
                f"no dictionary for column {', '.join(missing_cols)} in {self._pieces.location}"
            )
        return self._pieces.read(columns)

    def adopt(self, source: "DictionaryStore", column: str) -> None:
        """Copy the dictionary for ``column`` from ``source``. An existing one must already contain all its entries."""
        entries_df = source.load([column])
        if self.lacking([column]):
            self._pieces.append(column, entries_df)
        elif not entries_df.subtract(self.load([column])).isEmpty():
            raise ValueError(
                f"{self._pieces.location} gives column {column} other codes than {source._pieces.location}"
            )

    def extend(
        self, df: DataFrame, column: str, order_by: Sequence[str], first_code: int = 1
    ) -> DataFrame:
        """Assign the next codes to unseen values of ``column`` in ``df`` and return the updated dictionary.

        A new dictionary starts at ``first_code``. The update is atomic: an interrupted run leaves
        either the old dictionary or the new one.
        """
        occurrences_df = find_first_occurrences(df, [column], order_by)
        if self.lacking([column]):
            self._pieces.append(
                column, assign_first_seen_codes(occurrences_df, order_by, first_code)
            )
        else:
            existing_df = self.load([column])
            with cached(
                assign_incremental_codes(
                    existing_df, occurrences_df, order_by, first_code
                )
            ) as new_entries_df:
                if not new_entries_df.isEmpty():
                    self._pieces.replace(
                        column, existing_df.unionByName(new_entries_df)
                    )
        return self.load([column])
