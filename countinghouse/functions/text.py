"""Text cleaning and comparison. Trimming strips outer spaces only; tabs and non-breaking spaces are preserved."""

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

# SQL LIKE pattern for a basic email format check.
EMAIL_LIKE_PATTERN = "_%@_%._%"


def upper(text: Column | str) -> Column:
    """Apply full Unicode upper-casing. Without the collation Spark uses the JVM locale, which may map i to U+0130."""
    return F.upper(F.collate(text, "UNICODE")).cast("string")


def lower(text: Column | str) -> Column:
    """Apply full Unicode lower-casing, independent of locale."""
    return F.lower(F.collate(text, "UNICODE")).cast("string")


def folded(text: Column | str) -> Column:
    """Trim and upper-case text. This is the normalized form used to match ids and store cities."""
    return upper(F.trim(text))


def is_filled(text: Column | str) -> Column:
    """Return true if text contains a non-space character, and false for blanks and nulls."""
    return F.coalesce(F.trim(text) != "", F.lit(False))


def blank_to_null(text: Column | str) -> Column:
    """Trim text and convert blanks to null."""
    return F.nullif(F.trim(text), F.lit(""))


def blank_to_default(text: Column | str, default: str) -> Column:
    """Trim text and replace blanks and nulls with `default`."""
    return F.coalesce(blank_to_null(text), F.lit(default))


def proper_case(text: Column | str) -> Column:
    """Capitalise only the first character, so 'car LOAN' becomes 'Car loan'. Return null for blanks."""
    value = blank_to_null(text)
    return F.concat(upper(F.substring(value, 1, 1)), lower(F.substr(value, F.lit(2))))


def postcode(text: Column | str) -> Column:
    """Normalize a postcode by upper-casing it and removing all spaces."""
    return upper(F.replace(text, F.lit(" ")))


def decode_label(text: Column | str, codes: Mapping[str, str]) -> Column:
    """Map a code or label to its canonical label, ignoring case. Unmapped text is proper-cased."""
    lookup = {
        key.upper(): label for code, label in codes.items() for key in (code, label)
    }
    label_map = F.create_map(
        *[F.lit(part) for entry in lookup.items() for part in entry]
    )
    return F.coalesce(F.try_element_at(label_map, folded(text)), proper_case(text))


def has_label(text: Column | str, *labels: str) -> Column:
    """Check whether cleaned text matches one of `labels`, ignoring case. Return false for null."""
    return F.coalesce(
        upper(text).isin([label.upper() for label in labels]), F.lit(False)
    )


def is_email(text: Column | str) -> Column:
    """Check that text has the form user@domain.tld and contains no spaces. Return false for null."""
    return F.coalesce(
        F.like(text, F.lit(EMAIL_LIKE_PATTERN)) & ~F.contains(text, F.lit(" ")),
        F.lit(False),
    )


def any_exceeds_max_length(max_lengths: Mapping[str, int]) -> Column:
    """Check whether any of the given columns exceeds its maximum length in code points."""
    too_long = F.lit(False)
    for col_name, max_length in max_lengths.items():
        too_long |= F.length(col_name) > max_length
    return F.coalesce(too_long, F.lit(False))
