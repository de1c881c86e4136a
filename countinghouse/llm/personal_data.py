"""Detect and mask personal data (PII) using only Spark SQL functions, without a shuffle.

Regular expressions find candidate spans, checksums and range checks validate them, and context words adjust their
scores. Spark has no function that returns all match offsets, so they are computed by splitting the text at its matches
and taking prefix sums of the lengths.
"""

from collections.abc import Callable, Sequence
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F

from countinghouse.llm.recognizers import (
    CONTEXT_BONUS,
    CONTEXT_PENALTY,
    NON_PII_CONTEXT_WORDS,
    RECOGNIZERS,
    Recognizer,
)

CHARACTERS_BEFORE, CHARACTERS_AFTER = 40, 20
# Control characters that no pattern matches: the split delimiter, and its replacement where it occurs in the input.
_CUT, _STAND_IN = "\x01", "\x02"
_SCAN_BLOCK_SIZE = 256


def find_personal_data(
    text: Column | str,
    *,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = 0.5,
) -> Column:
    """Return all PII spans in `text`, sorted by start offset and then by order in `recognizers`.

    Each span has a `kind`, a `score` of at most 1, `start` and `end` in code points, and `byte_start` and `byte_end` in
    UTF-8 bytes. Offsets are 0-based and end-exclusive. Matches of one kind are leftmost and non-overlapping, and a
    match that fails validation is dropped without a retry. Spans of different kinds may overlap.

    Null or empty text has no spans. The result is a column expression that depends on no other column or row.
    """

    def collect_spans(sanitized: Column, has_digit: Column) -> Column:
        span_arrays = [
            F.when(
                sanitized.contains(recognizer.needs) if recognizer.needs else has_digit,
                _find_spans(recognizer, order, sanitized),
            )
            for order, recognizer in enumerate(recognizers)
        ]
        candidates = F.flatten(F.array_compact(F.array(*span_arrays)))
        return F.sort_array(
            F.filter(candidates, lambda span: span["score"] >= min_score)
        )

    sanitized_text = F.replace(text, F.lit(_CUT), F.lit(_STAND_IN))
    return _evaluate_once(
        sanitized_text,
        lambda sanitized: _evaluate_once(
            sanitized.rlike("[0-9]"),
            lambda has_digit: collect_spans(sanitized, has_digit),
        ),
    )


def mask_personal_data(text: Column | str, **settings) -> Column:
    """Replace each span detected by `find_personal_data` with a placeholder for its kind, such as `<email>`.

    Overlapping spans are merged into one mask with the first span's kind. Other text and nulls are left unchanged.
    """
    text = F.col(text) if isinstance(text, str) else text

    def apply_masks(spans: Column, text_bytes: Column, max_ends: Column) -> Column:
        def mask_span(span: Column, idx: Column) -> Column:
            gap = span["byte_start"] - max_ends[idx]
            prefix = text_bytes.substr(max_ends[idx] + 1, gap).cast("string")
            return F.when(
                gap >= 0, F.concat(prefix, F.lit("<"), span["kind"], F.lit(">"))
            )

        suffix = F.substr(text_bytes, F.element_at(max_ends, -1) + 1).cast("string")
        return F.concat(F.array_join(F.transform(spans, mask_span), ""), suffix)

    def mask_if_detected(spans: Column) -> Column:
        running_max_ends = _prefix_scan(spans["byte_end"], F.greatest)
        masked_text = _evaluate_once(
            text.cast("binary"),
            lambda text_bytes: _evaluate_once(
                running_max_ends,
                lambda max_ends: apply_masks(spans, text_bytes, max_ends),
            ),
        )
        return F.when(F.size(spans) > 0, masked_text).otherwise(text)

    return _evaluate_once(find_personal_data(text, **settings), mask_if_detected)


def _find_spans(recognizer: Recognizer, order: int, text: Column) -> Column:
    """Return one recognizer's matches, or null if there are none. Matches that fail validation have a null score."""

    def contains_any(context: Column, words: Sequence[str]) -> Column:
        return context.rlike(rf"(?i)\b(?:{'|'.join(words)})\b").cast("int")

    def build_span(
        parts: Column, char_offsets: Column, byte_offsets: Column, idx: Column
    ) -> Column:
        left_context = F.right(parts[idx - 1], F.lit(CHARACTERS_BEFORE))
        context = F.concat_ws(
            " ", left_context, F.left(parts[idx + 1], F.lit(CHARACTERS_AFTER))
        )
        score_delta = CONTEXT_BONUS * contains_any(context, recognizer.context)
        score_delta -= CONTEXT_PENALTY * contains_any(
            left_context, NON_PII_CONTEXT_WORDS
        )
        return F.struct(
            char_offsets[idx].alias("start"),
            F.lit(order).alias("order"),
            char_offsets[idx + 1].alias("end"),
            F.lit(recognizer.kind).alias("kind"),
            F.when(
                recognizer.is_valid(parts[idx]),
                F.least(recognizer.score + score_delta, F.lit(1.0)),
            ).alias("score"),
            byte_offsets[idx].alias("byte_start"),
            byte_offsets[idx + 1].alias("byte_end"),
        )

    def build_spans(parts: Column) -> Column:
        offset_arrays = F.array(
            *(
                _prefix_scan(F.transform(parts, length_fn), add)
                for length_fn in (F.length, F.octet_length)
            )
        )
        match_indices = F.sequence(F.lit(1), F.size(parts) - 2, F.lit(2))
        spans = _evaluate_once(
            offset_arrays,
            lambda offsets: F.transform(
                match_indices,
                lambda idx: build_span(parts, offsets[0], offsets[1], idx),
            ),
        )
        return F.when(F.size(parts) > 1, spans)

    return _evaluate_once(
        F.split(F.regexp_replace(text, recognizer.pattern, f"{_CUT}$0{_CUT}"), _CUT),
        build_spans,
    )


def _evaluate_once(value: Column, fn: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once and apply `fn` to it. Spark would otherwise recompute it at every use inside a lambda."""
    return F.transform(F.array(value), fn)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return 0 followed by an array's running sums or maxima. Scans in blocks because each append copies the array."""

    def scan(items: Column) -> Column:
        return F.aggregate(
            items,
            F.lit([0]),
            lambda acc, item: F.array_append(acc, combine(get_last(acc), item)),
        )

    def get_last(items: Column) -> Column:
        return F.element_at(items, -1)

    def scan_blocks(items: Column) -> Column:
        block_starts = F.sequence(F.lit(1), F.size(items) + 1, F.lit(_SCAN_BLOCK_SIZE))
        return F.transform(
            block_starts, lambda start: scan(F.slice(items, start, _SCAN_BLOCK_SIZE))
        )

    def apply_carry(block: Column, carry: Column) -> Column:
        return F.transform(
            F.slice(block, 1, _SCAN_BLOCK_SIZE), lambda item: combine(carry, item)
        )

    def merge_blocks(blocks: Column) -> Column:
        return F.flatten(
            F.zip_with(
                blocks,
                F.slice(scan(F.transform(blocks, get_last)), 1, F.size(blocks)),
                apply_carry,
            )
        )

    return _evaluate_once(_evaluate_once(values, scan_blocks), merge_blocks)
