"""Test column expressions on edge cases and against Python reference implementations. All inputs are synthetic."""

import csv
import io
import re
from datetime import date
from decimal import ROUND_HALF_UP, Context, Decimal
from functools import partial
from itertools import product

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from countinghouse.functions import csv_lines, dates, numbers, text
from countinghouse.plans.silver import TRANSACTION_TYPES


def evaluate(spark, function, values, value_type=None) -> list:
    df = spark.createDataFrame(pa.table({"value": pa.array(values, value_type)}))
    return df.select(function(F.col("value"))).toArrow().column(0).to_pylist()


MARCH_9 = date(2011, 3, 9)
EDGE_VALUES = {
    "proper_case": (
        text.proper_case,
        {" car LOAN ": "Car loan", "ßÄI": "SSäi", "\tx": "\tx", " ": None, None: None},
    ),
    "folded": (text.folded, {" weiß ": "WEISS", "é ": "É ", " ": "", None: None}),
    "postcode": (text.postcode, {" zz1  1aa ": "ZZ11AA", " ": "", None: None}),
    "is_filled": (text.is_filled, {"a": True, "\t": True, "  ": False, None: False}),
    "blank_to_default": (
        partial(text.blank_to_default, default="x"),
        {" a": "a", " ": "x", None: "x"},
    ),
    "is_email": (
        text.is_email,
        {
            "a@b.c": True,
            "a@@b.c": True,
            "a@b": False,
            "@b.c": False,
            "a@b.": False,
            "a@b.c ": False,
            None: False,
        },
    ),
    "decode_label": (
        partial(text.decode_label, codes=TRANSACTION_TYPES),
        {
            "wdrl": "Withdrawal",
            " DBT": "Debit",
            "CREDIT": "Credit",
            "standing ORDER": "Standing order",
            "": None,
        },
    ),
    "parse_date": (
        dates.parse_date,
        {
            **dict.fromkeys(
                [
                    "2011-03-09",
                    " 9/3/2011 ",
                    "09.03.2011",
                    "09-MAR-2011",
                    "9 march 2011",
                ],
                MARCH_9,
            ),
            "03-09-2011": date(2011, 9, 3),
            "10/10/1582": date(1582, 10, 10),
            **dict.fromkeys(
                [
                    "03-29-2011",
                    "31/02/2011",
                    "09/03/11",
                    "2011-03-09 10:00",
                    "2011-03-09\n",
                    "",
                    None,
                ]
            ),
        },
    ),
    "extra_date_format": (
        partial(dates.parse_date, extra_formats=["yyyyMMdd"]),
        {"20110309": MARCH_9, "x": None},
    ),
    "parse_month_first": (
        dates.parse_month_first,
        {"03-09-2011": MARCH_9, "13-09-2011": None, "03/09/2011": None},
    ),
    "parse_money": (
        numbers.parse_money,
        {
            "12.345": Decimal("12.35"),
            "-12.345": Decimal("-12.35"),
            "0" * 50 + "1." + "4" * 50: Decimal("1.44"),
            "9" * 16 + ".994": Decimal("9" * 16 + ".99"),
            **dict.fromkeys(
                [
                    "9" * 16 + ".995",
                    "9" * 60,
                    "1,000",
                    "£5",
                    "NaN",
                    "1e3",
                    "5\t",
                    "٥",
                    "",
                    None,
                ]
            ),
        },
    ),
    "parse_rate": (
        numbers.parse_rate,
        {"100.004": Decimal("100.00"), "999.995": None, "1000": None},
    ),
    "parse_int": (
        numbers.parse_int,
        {" +7": 7, "-3": -3, "2147483647": 2**31 - 1, "2147483648": None, "5.0": None},
    ),
}


@pytest.mark.parametrize("name", EDGE_VALUES)
def test_edge_values(spark, name):
    function, cases = EDGE_VALUES[name]
    assert (
        dict(zip(cases, evaluate(spark, function, list(cases)), strict=True)) == cases
    )


def reference_parse_date(value: str) -> date | None:
    full_months = {
        name.lower(): number for number, name in enumerate(dates.MONTH_NAMES, start=1)
    }
    short_months = {name[:3]: number for name, number in full_months.items()}
    try:
        if match := re.fullmatch(r"(\d{4})-(\d\d?)-(\d\d?)", value):
            return date(*map(int, match.groups()))
        if match := re.fullmatch(r"(\d\d?)([/.-])(\d\d?)\2(\d{4})", value):
            return date(int(match[4]), int(match[3]), int(match[1]))
        if match := re.fullmatch(r"(\d\d?)([ -])([a-z]+)\2(\d{4})", value.lower()):
            return date(
                int(match[4]),
                (short_months if match[2] == "-" else short_months | full_months)[
                    match[3]
                ],
                int(match[1]),
            )
    except (ValueError, KeyError):
        pass
    return None


def test_parse_date_matches_python_reference(spark):
    days = ["0", "1", "09", "29", "30", "31", "32", "001"]
    months = ["0", "1", "02", "4", "12", "13", "feb", "MAY", "Sept", "September"]
    years = ["0000", "0001", "1900", "2000", "2023", "9999", "24", "20240"]
    separators = ["--", "//", "..", "  ", "-/", " -"]
    values = [
        f"{first}{separator_pair[0]}{month}{separator_pair[1]}{last}"
        for day, month, year, separator_pair in product(days, months, years, separators)
        for first, last in ((day, year), (year, day))
    ]
    assert evaluate(spark, dates.parse_date, values) == [
        reference_parse_date(value) for value in values
    ]


def test_parse_money_matches_python_reference(spark):
    def reference_parse_money(value: str) -> Decimal | None:
        if re.fullmatch(r" *[+-]?(\d+\.?\d*|\.\d+) *", value):
            return Decimal(value).quantize(
                Decimal("0.01"), context=Context(rounding=ROUND_HALF_UP)
            )
        return None

    values = [
        "".join(characters)
        for length in range(6)
        for characters in product("05.-+e ", repeat=length)
    ]
    assert evaluate(spark, numbers.parse_money, values) == [
        reference_parse_money(value) for value in values
    ]


@pytest.mark.parametrize(
    ("born", "as_of", "age"),
    [
        (date(2000, 2, 29), date(2025, 2, 27), 24),
        (date(2000, 2, 29), date(2025, 2, 28), 25),
        (date(2000, 2, 29), date(2024, 2, 28), 23),
        (date(2026, 1, 2), date(2026, 1, 1), -1),
        (None, date(2026, 1, 1), None),
    ],
)
def test_age(spark, born, as_of, age):
    assert evaluate(spark, partial(dates.age_on, as_of=as_of), [born], pa.date32()) == [
        age
    ]


def test_date_key_round_trip(spark):
    days = [date(1, 1, 1), date(2024, 2, 29), date(9999, 12, 31)]
    assert evaluate(spark, dates.date_key, days) == [10101, 20240229, 99991231]
    assert (
        evaluate(spark, lambda day: dates.date_from_key(dates.date_key(day)), days)
        == days
    )


def test_multiply_money_is_exact_and_returns_null_on_overflow(spark):
    totals = [Decimal("1" * 18 + ".01"), Decimal("1" * 19), Decimal(0)]
    products = evaluate(
        spark,
        lambda total: numbers.multiply_money(total, F.lit(10**18), F.lit(0)),
        totals,
        pa.decimal128(38, 2),
    )
    assert products == [Decimal("1" * 18 + "01" + "0" * 16), None, 0]


def csv_values(line):
    return F.transform(csv_lines.split_fields(line, 3), csv_lines.unquote)


@settings(max_examples=10, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.text('a ,"\t😀', max_size=6), min_size=3, max_size=3),
        min_size=20,
        max_size=40,
    )
)
def test_csv_lines_round_trip(spark, records):
    buffer = io.StringIO()
    csv.writer(buffer).writerows(records)
    expected = [[value or None for value in record] for record in records]
    assert evaluate(spark, csv_values, buffer.getvalue().splitlines()) == expected


def test_malformed_and_very_long_csv_lines(spark):
    malformed_lines = [
        "",
        "a,b",
        "a,b,c,d",
        'a,b"b,c',
        'a,"b" ,c',
        'a,b,"c',
        "a;b;c",
        '"' + 'x""' * 50_000,
    ]
    assert evaluate(spark, csv_values, malformed_lines) == [None] * len(malformed_lines)
    assert evaluate(spark, csv_values, ['a,,"' + 'x""' * 50_000 + '"']) == [
        ["a", None, 'x"' * 50_000]
    ]
