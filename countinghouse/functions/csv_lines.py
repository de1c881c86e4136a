"""Strict parsing of single CSV lines. `from_csv` accepts stray quotes, which feed validation must reject."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# Possessive quantifiers keep matching linear and avoid JVM stack overflows on long lines.
_FIELD_PATTERN = r'(?:"[^"]*+(?:""[^"]*+)*+"|[^",]*+)'


def is_well_formed(line: Column, num_fields: int) -> Column:
    """Check that a line consists of exactly `num_fields` valid fields.

    A valid field either contains no commas or double quotes, or is fully quoted with its inner quotes doubled.
    """
    return line.rlike(rf"^{_FIELD_PATTERN}(?:,{_FIELD_PATTERN}){{{num_fields - 1}}}\z")


def split_fields(line: Column, num_fields: int) -> Column:
    """Split a line into fields, preserving quotes. Return null if it fails `is_well_formed`."""
    well_formed = is_well_formed(line, num_fields)
    quote_aware_split = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(f"({_FIELD_PATTERN}),"), 1
    )
    return F.when(
        well_formed,
        F.when(line.contains('"'), quote_aware_split).otherwise(F.split(line, ",")),
    )


def unquote(field: Column) -> Column:
    """Unquote and unescape a well-formed field. Return null if it is empty."""
    unescaped = F.replace(
        F.substr(field, F.lit(2), F.length(field) - 2), F.lit('""'), F.lit('"')
    )
    return F.nullif(
        F.when(field.startswith('"'), unescaped).otherwise(field), F.lit("")
    )


def strip_trailing_cr(line: Column) -> Column:
    """Strip the single trailing carriage return left by a CRLF line ending."""
    return F.when(line.endswith("\r"), F.left(line, F.length(line) - 1)).otherwise(line)
