"""Null normalization and fill values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Fill values for daily data, untargeted placements and hourly data, respectively.
MISSING = "missing"
ALL_CUSTOMERS = "allCustomer"
UNKNOWN = "unknown_flag"

# CSV field values treated as null.
NULL_TOKENS = ("", "NA", "N/A", "n/a", "#N/A", "NaN", "nan", "null", "NULL")


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null. Relies on Spark ordering NaN above infinity."""
    return F.when(F.abs(value) < float("inf"), value)


def nullify_tokens_sql(expr: str) -> str:
    """Return SQL that maps the string expression ``expr`` to null when it exactly matches a null token."""
    return f"IF({expr} IN {NULL_TOKENS}, NULL, {expr})"
