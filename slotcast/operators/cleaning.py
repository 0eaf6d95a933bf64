"""Null imputation and standardization of numeric columns."""

import math
from collections.abc import Sequence
from dataclasses import asdict, dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from slotcast.functions.literals import quoted
from slotcast.operators.statistics import (
    compute_medians,
    compute_modes,
    get_numeric_columns,
    get_string_columns,
)
from slotcast.session import together
from slotcast.sources.files import Location


def compute_median_fills(
    df: DataFrame, columns: Sequence[str], weight: str | None = None
) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    medians = compute_medians(df, columns, weight).collect() if columns else []
    return {row.column_name: row.median_value for row in medians if row.n}


def compute_mode_fills(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the mode of each column, omitting all-null columns."""
    modes = compute_modes(df, columns).collect() if columns else []
    return {row.column_name: row.mode_value for row in modes if row.n}


def fill_with_zero(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Fill nulls in ``columns`` (default: all) with 0 for numeric columns and '0' for string columns."""
    return df.fillna(0, columns).fillna("0", columns)


def impute(
    df: DataFrame, keys: Sequence[str] = (), string_fill: str | None = None
) -> DataFrame:
    """Fill numeric nulls with the median, and string nulls with ``string_fill`` (default: the mode).

    The ``keys`` columns are unchanged. Other numeric columns are cast to double, since a median may be fractional.
    An all-null column has no median or mode and stays null.
    """
    numeric_cols = [name for name in get_numeric_columns(df) if name not in keys]
    string_cols = [name for name in get_string_columns(df) if name not in keys]
    df = df.withColumns(
        {name: F.expr(f"double({quoted(name)})") for name in numeric_cols}
    )
    if string_fill is None:
        jobs = (
            lambda: compute_median_fills(df, numeric_cols),
            lambda: compute_mode_fills(df, string_cols),
        )
        numeric_fills, string_fills = together(df.sparkSession, *jobs)
    else:
        numeric_fills, string_fills = compute_median_fills(
            df, numeric_cols
        ), dict.fromkeys(string_cols, string_fill)
    fills = {
        quoted(name): value for name, value in (numeric_fills | string_fills).items()
    }
    return df.fillna(fills) if fills else df


@dataclass(frozen=True)
class Scaler:
    """Imputes nulls, then standardizes using the imputed column's mean and population standard deviation.

    The standard deviation is set to 1 for a constant column and to 0 for an all-null column.
    """

    fills: dict[str, float]
    means: dict[str, float]
    deviations: dict[str, float]

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        columns: Sequence[str],
        weight: str | None = None,
        has_nulls: bool = True,
    ) -> "Scaler":
        """Compute the scaling statistics of ``columns``, optionally weighted by the ``weight`` column.

        Nulls are imputed with the exact median, or with 0 in an all-null column. Pass
        ``has_nulls=False`` to skip computing medians when the data never contains nulls.
        """
        median_fills = (
            compute_median_fills(df, columns, weight)
            if has_nulls
            else dict.fromkeys(columns, 0.0)
        )
        fills = dict.fromkeys(columns, 0.0) | median_fills
        # Center the moments on the fill value: the median is close to the mean, which avoids precision loss.
        weight_sql = weight or "1"
        offsets = (
            f"coalesce({quoted(name)} - ({fills[name]!r}D), 0)" for name in columns
        )
        moment_exprs = (
            f"struct(sum({weight_sql} * {offset}), sum({weight_sql} * {offset} * {offset}))"
            for offset in offsets
        )
        total_weight, *moments = df.selectExpr(
            f"sum({weight_sql})", *moment_exprs
        ).first()
        means = dict(fills)
        stddevs = dict.fromkeys(columns, 0.0)
        for name, (offset_sum, squared_sum) in (
            zip(columns, moments) if total_weight else ()
        ):
            means[name] += offset_sum / total_weight
            stddevs[name] = math.sqrt(
                max(squared_sum / total_weight - (offset_sum / total_weight) ** 2, 0.0)
            ) or float(name in median_fills)
        return cls(fills, means, stddevs)

    @classmethod
    def identity(cls, columns: Sequence[str]) -> "Scaler":
        """Return an identity scaler for columns that are already standardized."""
        return cls(
            dict.fromkeys(columns, 0.0),
            dict.fromkeys(columns, 0.0),
            dict.fromkeys(columns, 1.0),
        )

    def __or__(self, other: "Scaler") -> "Scaler":
        """Merge two scalers into one that covers the columns of both."""
        return Scaler(
            self.fills | other.fills,
            self.means | other.means,
            self.deviations | other.deviations,
        )

    def scaled(self, name: str) -> Column:
        """Return the standardized column, or a constant 0 if the column was all null at fit time."""
        if not self.deviations[name]:
            return F.lit(0.0)
        imputed_sql = f"coalesce(double({quoted(name)}), {self.fills[name]!r}D)"
        return F.expr(
            f"({imputed_sql} - ({self.means[name]!r}D)) / {self.deviations[name]!r}D"
        )

    def save(self, location: Location) -> None:
        (location / "scaler.json").write_json(asdict(self))

    @classmethod
    def load(cls, location: Location) -> "Scaler":
        return cls(**(location / "scaler.json").read_json())
