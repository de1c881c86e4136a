"""Mixed-format date parsing and date arithmetic for the star schema."""

import re
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

MONTH_NAMES = (
    "January February March April May June July August September October November December"
).split()

_MONTH_ABBREVIATIONS = [name[:3].upper() for name in MONTH_NAMES]
_SHORT = "|".join(_MONTH_ABBREVIATIONS)
_FULL = "|".join(MONTH_NAMES)
_PART, _YEAR = "[0-9]{1,2}", "(?!0000)[0-9]{4}"

_YEAR_FIRST_PATTERN = rf"^{_YEAR}-{_PART}-{_PART}\z"
_DAY_FIRST_PATTERN = rf"^{_PART}([/.-])(?:0?[1-9]|1[0-2])\1{_YEAR}\z"
_MONTH_NAME_PATTERN = rf"(?i)^{_PART}(?:-(?:{_SHORT})-| (?:{_SHORT}|{_FULL}) ){_YEAR}\z"
_MONTH_FIRST_PATTERN = rf"^({_PART}-{_PART})-({_YEAR})\z"

# Two-digit years resolve to the 100-year window starting at this pivot year.
TWO_DIGIT_YEAR_START = 1950
# Maps each date format field to the regex that matches it.
_FIELD_PATTERNS = {
    "yyyy": _YEAR,
    "yy": "[0-9]{2}",
    "MMMM": f"(?i:{_FULL})",
    "MMM": f"(?i:{_SHORT})",
    "MM": "[0-9]{2}",
    "M": _PART,
    "dd": "[0-9]{2}",
    "d": _PART,
    "HH": "[01][0-9]|2[0-3]",
    "H": "[01]?[0-9]|2[0-3]",
    "mm": "[0-5][0-9]",
    "ss": "[0-5][0-9]",
}


def _month_number(month_name: Column) -> Column:
    return F.array_position(
        F.lit(_MONTH_ABBREVIATIONS), F.upper(F.substring(month_name, 1, 3))
    )


def parse_date(text: Column | str, extra_formats: Sequence[str] = ()) -> Column:
    """Parse dates like 2024-03-09, 09/03/2024, 09.03.2024, 09-03-2024, 09-Mar-2024, 9 Mar 2024 or 9 March 2024.

    Leading zeros and surrounding spaces are optional. None of these formats is parsed month-first. Other input
    returns null unless it matches one of `extra_formats` (see `parse_format`).

    The format is detected by regex and the text is rewritten as an ISO date. Trying each datetime pattern in turn
    would incur a JVM exception for every failed parse.
    """
    value = F.trim(text)
    day = F.rtrim(F.substring(value, 1, 2), F.lit("/.- "))
    month = F.trim(F.substr(value, F.lit(3), F.length(value) - 7), F.lit("/.- "))
    year = F.substring(value, -4, 4)
    iso = (
        F.when(value.rlike(_YEAR_FIRST_PATTERN), value)
        .when(value.rlike(_DAY_FIRST_PATTERN), F.concat_ws("-", year, month, day))
        .when(
            value.rlike(_MONTH_NAME_PATTERN),
            F.concat_ws("-", year, _month_number(month), day),
        )
    )
    return F.coalesce(
        iso.try_cast("date"),
        *[parse_format(text, pattern) for pattern in extra_formats],
    )


def parse_format(text: Column | str, pattern: str) -> Column:
    """Read trimmed text of one format, such as "d/M/yy" or "yyyy-M-d HH:mm"; null unless it names a real day.

    A format has one year (yy, yyyy), month (M to MMMM) and day (d, dd). A time (H, HH, mm, ss) is checked and dropped.
    All other characters stand for themselves.
    """
    parts = re.split(f"({'|'.join(_FIELD_PATTERNS)})", pattern)
    fields = parts[1::2]
    if sorted(field[0] for field in fields if field[0] in "yMd") != ["M", "d", "y"]:
        raise ValueError(
            f"a date format needs one year, one month and one day, unlike {pattern!r}"
        )
    regex = "".join(
        f"({_FIELD_PATTERNS[part]})" if part in _FIELD_PATTERNS else re.escape(part)
        for part in parts
    )
    parsed = {}
    for group, field in enumerate(fields, start=1):
        value = F.regexp_extract(F.trim(text), rf"^{regex}\z", group)
        if field == "yy":
            value = TWO_DIGIT_YEAR_START + F.pmod(
                value.try_cast("int") - TWO_DIGIT_YEAR_START, F.lit(100)
            )
        parsed[field[0]] = _month_number(value) if field.startswith("MMM") else value
    iso = F.concat_ws("-", parsed["y"], parsed["M"], parsed["d"])
    return F.when(F.trim(text).rlike(rf"^{regex}\z"), iso).try_cast("date")


def parse_month_first(text: Column | str) -> Column:
    """Parse month-first dates (03-09-2024 is 9 March), unlike `parse_date`. Return null for any other format."""
    value = F.trim(text)
    return F.when(
        value.rlike(_MONTH_FIRST_PATTERN),
        F.regexp_replace(value, _MONTH_FIRST_PATTERN, "$2-$1"),
    ).try_cast("date")


def date_key(day: Column | str) -> Column:
    """Convert a date to a yyyyMMdd integer key."""
    return F.year(day) * 10000 + F.month(day) * 100 + F.dayofmonth(day)


def date_from_key(key: Column | str) -> Column:
    """Convert a `date_key` back to a date."""
    key = F.col(key) if isinstance(key, str) else key
    return F.make_date(
        (key / 10000).cast("int"), (key / 100).cast("int") % 100, key % 100
    )


def month_start(day: Column | str) -> Column:
    """Truncate a date to the first day of its month."""
    return F.trunc(day, "month")


def age_on(born: Column | str, as_of: date) -> Column:
    """Return age in whole years on `as_of`, negative if born later. In non-leap years, 29 Feb counts as 28 Feb."""
    years = as_of.year - F.year(born)
    is_before_birthday = F.add_months(born, years * 12) > F.lit(as_of)
    return years - is_before_birthday.cast("int")
