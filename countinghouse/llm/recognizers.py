"""PII recognizers: the pattern, validator and score for each kind of personal data.

The patterns use possessive quantifiers and lookbehinds that do not affect what matches. They prevent quadratic
backtracking and stack overflows on long runs of letters or digits.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql import functions as F

# Base scores. CONFIRMED spans score above 0.5 in any context; POSSIBLE spans only do so near a context word.
CONFIRMED, POSSIBLE = 0.8, 0.3
CONTEXT_BONUS, CONTEXT_PENALTY = 0.35, 0.25
# Words indicating that the following number is not PII.
NON_PII_CONTEXT_WORDS = (
    "build",
    "invoice",
    "isbn",
    "order",
    "part",
    "serial",
    "version",
)


@dataclass(frozen=True)
class Recognizer:
    """Rule for one `kind` of PII: `pattern` finds spans, `is_valid` validates them, `context` words boost `score`."""

    kind: str
    pattern: str
    score: float
    context: tuple[str, ...]
    is_valid: Callable[[Column], Column] = F.isnotnull
    # Prefilter: only search text that contains this character, or any digit if None.
    needs: str | None = None


def _extract_digits(span: Column) -> Column:
    return F.regexp_replace(span, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Check whether a string of digits ends in a valid Luhn check digit."""

    def to_luhn_value(digit: Column, idx: Column) -> Column:
        return (
            F.when(idx % 2 == 1, F.translate(digit, "0123456789", "0246813579"))
            .otherwise(digit)
            .cast("int")
        )

    values = F.transform(F.split(F.reverse(digits), ""), to_luhn_value)
    return F.aggregate(values, F.lit(0), lambda acc, x: acc + x) % 10 == 0


def passes_mod97(iban: Column) -> Column:
    """Check whether an IBAN has a plausible length and valid ISO 7064 check digits."""
    compact = F.replace(iban, F.lit(" "))
    rotated = F.concat(F.substr(compact, F.lit(5)), F.left(compact, F.lit(4)))
    values = F.transform(
        F.split(rotated, ""), lambda character: F.conv(character, 36, 10).cast("int")
    )
    remainder = F.aggregate(
        values,
        F.lit(0),
        lambda acc, x: (acc * F.when(x < 10, 10).otherwise(100) + x) % 97,
    )
    return F.length(compact).between(15, 34) & (remainder == 1)


def _is_ip(span: Column) -> Column:
    return F.forall(
        F.split(span, r"\."),
        lambda octet: octet.rlike("^0*(25[0-5]|2[0-4][0-9]|1?[0-9]?[0-9])$"),
    )


def _is_card(span: Column) -> Column:
    return F.when(
        F.length(_extract_digits(span)).between(14, 19),
        passes_luhn(_extract_digits(span)),
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[Column], Column]:
    return lambda span: F.length(_extract_digits(span)).between(min_digits, max_digits)


_PHONE_CONTEXT_WORDS = ("call", "cell", "fax", "mobile", "phone", "tel", "telephone")

BASE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        CONFIRMED,
        ("contact", "email", "mail", "write"),
        needs="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        CONFIRMED,
        ("address", "client", "host", "ip"),
        _is_ip,
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        CONFIRMED,
        ("amex", "card", "credit", "mastercard", "visa"),
        _is_card,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        CONFIRMED,
        _PHONE_CONTEXT_WORDS,
        _make_digit_count_validator(10, 15),
        needs="+",
    ),
)

RECOGNIZERS = (
    *BASE_RECOGNIZERS,
    Recognizer(
        "iban",
        r"\b[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?\b",
        CONFIRMED,
        ("account", "bank", "iban"),
        passes_mod97,
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![(0-9+])(?<![0-9][\x20.-])\(?[0-9]{2,5}\)?[\x20.-]?[0-9]{3,4}[\x20.-]?[0-9]{3,4}(?![0-9])",
        POSSIBLE,
        _PHONE_CONTEXT_WORDS,
        _make_digit_count_validator(10, 11),
    ),
    Recognizer(
        "social_security",
        r"(?<![0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![0-9-])",
        POSSIBLE,
        ("social security", "ssn"),
        lambda span: ~span.rlike("^(000|666|9)|-00-|-0000"),
    ),
    Recognizer(
        "national_insurance",
        r"\b[A-CEGHJ-PR-TW-Z]{2}(?:\x20?[0-9]{2}){3}\x20?[A-D]\b",
        POSSIBLE,
        ("national insurance", "ni", "nino"),
    ),
    Recognizer(
        "bank_account",
        r"(?<![0-9-])[0-9]{2}-[0-9]{2}-[0-9]{2},?\x20[0-9]{8}(?![0-9])",
        POSSIBLE,
        ("account", "bank", "sort code"),
    ),
)
