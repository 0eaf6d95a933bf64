"""Filters that select the rows of the training table eligible for model training."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from slotcast.functions.literals import quoted
from slotcast.functions.nulls import MISSING

# Placements outside any experiment have the literal 'missing' as their weblab; null means unknown.
IS_CONTROL = f"weblab = '{MISSING}'"
# Automatically created content has a display name that starts with 'A+'.
IS_MANUALLY_CREATED = "NOT startswith(component_display_name, 'A+')"
_MAX_ISIN_VALUES = 1_000


def drop_null_rows(df: DataFrame) -> DataFrame:
    """Drop rows containing a null. Unlike ``dropna``, each column's predicate can be pushed down to its source extract."""
    return df.where(" AND ".join(f"{quoted(name)} IS NOT NULL" for name in df.columns))


def select_control_rows(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Select ``columns`` from the control rows (those outside any experiment), dropping rows where any is null."""
    return drop_null_rows(df.where(IS_CONTROL).select(*columns))


def exclude_auto_created(df: DataFrame) -> DataFrame:
    """Return the rows with manually created content and no null in any column."""
    return drop_null_rows(df.where(IS_MANUALLY_CREATED))


def exclude_components(df: DataFrame, exclusions_df: DataFrame) -> DataFrame:
    """Drop rows whose ``component_name`` appears in ``exclusions_df``. Rows with a null name are always kept.

    A short exclusion list is applied as a filter, which avoids a join and can be pushed down to the scan.
    """
    excluded_names = [
        row.component_name
        for row in exclusions_df.where("component_name IS NOT NULL").take(
            _MAX_ISIN_VALUES + 1
        )
    ]
    if len(excluded_names) > _MAX_ISIN_VALUES:
        return df.join(exclusions_df, "component_name", "left_anti").select(*df.columns)
    return df.where(
        df.component_name.isNull() | ~df.component_name.isin(excluded_names)
    )
