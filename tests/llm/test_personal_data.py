"""All addresses, numbers and accounts in these tests are synthetic."""

import hashlib
import random
import re

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from countinghouse.llm import queries
from countinghouse.llm.personal_data import find_personal_data, mask_personal_data
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus


def extract_digits(span: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", span)]


def is_card(span: str) -> bool:
    digits = extract_digits(span)[::-1]
    return (
        14 <= len(digits) <= 19
        and (sum(digits[::2]) + sum(sum(divmod(2 * d, 10)) for d in digits[1::2])) % 10
        == 0
    )


REFERENCE_RULES = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda span: max(map(int, span.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda span: 10 <= len(extract_digits(span)) <= 15,
    ),
}
FRAGMENTS = [*"a_@.-+ ()1\n\x01\x02$\\é😀"]
FRAGMENTS += [
    "x@y.org",
    "4111 1111 1111 1111",
    "10.0.0.1",
    "0255",
    "256",
    "+44 20 7946 0000",
]


def apply_to_texts(spark, column_fn, texts) -> list:
    return [
        value
        for _, value in sorted(
            corpus(spark, enumerate(texts))
            .select("doc_id", column_fn("text"))
            .collect()
        )
    ]


def test_base_spans_match_reference_rules(spark, tmp_path, sample_texts):
    rng = random.Random(5)
    texts = ["".join(rng.choices(FRAGMENTS, k=rng.randrange(14))) for _ in range(4000)]
    texts += [
        *EDGE_CASE_TEXTS[:-1],
        *sample_texts.values(),
        *("é a@b.cd " * n for n in (127, 128, 129, 256, 3000)),
    ]
    pq.write_table(
        pa.table({"doc_id": range(len(texts)), "text": texts}),
        tmp_path / "documents.parquet",
    )
    for row, text in zip(
        sorted(queries.personal_data(spark, str(tmp_path)).collect()),
        texts,
        strict=True,
    ):
        spans = sorted(
            (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
            for rule_index, (kind, (pattern, is_valid)) in enumerate(
                REFERENCE_RULES.items()
            )
            for match in re.finditer(pattern, text or "")
            if is_valid(match[0])
        )
        expected_spans = [span_label for _, _, span_label in spans]
        assert [
            span
            for span in row.spans.split(",")
            if span.split(":")[0] in REFERENCE_RULES
        ] == expected_spans
        assert (
            row.base_sha256
            == hashlib.sha256(",".join(expected_spans).encode()).hexdigest()
        )
        assert list(row[1:5]) == [
            sum(rule_index == i for _, rule_index, _ in spans) for i in range(4)
        ]


def test_extended_pii_types_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "Call me on (020) 7946 0000": ["local_phone"],
        "Results: (020) 7946 0000": [],
        "phone +1 (337) 555-0100": ["phone"],
        "123-45-6789 is my SSN": ["social_security"],
        "666-45-6789 is my SSN": [],
        "national insurance AB 12 34 56 C": ["national_insurance"],
        "sort code 12-34-56 12345671": ["bank_account"],
    }
    detections = apply_to_texts(spark, find_personal_data, cases)
    assert (
        dict(
            zip(
                cases,
                ([span.kind for span in spans] for spans in detections),
                strict=True,
            )
        )
        == cases
    )


def test_context_adjusts_score_without_dropping_validated_span(spark):
    detections = apply_to_texts(
        spark, find_personal_data, ["version 1.2.3.4", "see 1.2.3.4", "client 1.2.3.4"]
    )
    assert [spans[0].score for spans in detections] == pytest.approx([0.55, 0.8, 1.0])


def test_masks_only_detected_spans(spark):
    cases = {text: text for text in EDGE_CASE_TEXTS} | {
        "😀 a@b.cd,\x01é 10.0.0.1": "😀 <email>,\x01é <ip>",
        "10.0.0.1@example.org and +1 10.20.30.40 55!": "<email> and <phone>!",
        "é x@y.org" * 700: "é <email>" * 700,
    }
    assert apply_to_texts(spark, mask_personal_data, cases) == list(cases.values())


def test_long_inputs_run_in_linear_time_without_stack_overflow(spark):
    texts = [
        "a" * 500_000 + " @",
        "1" * 500_000,
        "1 " * 200_000,
        "+1" + "(" * 300_000,
        "a@b" + ".c" * 200_000,
    ]
    assert [
        len(spans) for spans in apply_to_texts(spark, find_personal_data, texts)
    ] == [0, 0, 0, 0, 1]


def test_empty_table(spark):
    assert apply_to_texts(spark, mask_personal_data, []) == []
