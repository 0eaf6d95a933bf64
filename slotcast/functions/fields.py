"""Split CSV lines into fields and parse numeric values."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from slotcast.functions.nulls import MISSING, finite_or_null

# An RFC 4180 field. Possessive quantifiers keep matching linear and avoid stack overflows on long fields.
_CSV_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'
_CSV_RECORD_PATTERN = rf"\A{_CSV_FIELD_PATTERN}(?:,{_CSV_FIELD_PATTERN})*+\z"
_INTEGER_PATTERN = r"\A-?[0-9]{1,18}\z"
_DECIMAL_PATTERN = r"\A-?[0-9]++(?:\.[0-9]++)?\z"


def split_record(line: Column) -> Column:
    """Split an RFC 4180 record into unquoted fields, or return null if the quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_CSV_FIELD_PATTERN}),")
    )
    unquoted = F.transform(
        fields, lambda field: F.regexp_replace(field, r'\A"|"("|\z)', "$1")
    )
    return F.when(~line.contains('"'), F.split(line, ",")).when(
        line.rlike(_CSV_RECORD_PATTERN), unquoted
    )


def parse_integer(text: Column) -> Column:
    """Parse 1 to 18 digits with an optional minus sign as a bigint. Any other input returns null."""
    return F.when(text.rlike(_INTEGER_PATTERN), text.try_cast("bigint"))


def parse_percentage(text: Column) -> Column:
    """Parse a plain decimal as a double, mapping 'missing' to 0. Any other input returns null."""
    value = F.coalesce(finite_or_null(text.try_cast("double")), F.lit(0.0))
    return F.when(text.rlike(_DECIMAL_PATTERN) | (text == MISSING), value)
