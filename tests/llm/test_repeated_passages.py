import random
from collections import Counter, defaultdict

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from countinghouse.llm.arrays import generate_odd_constants
from countinghouse.llm.recompression import find_window_anchors
from countinghouse.llm.repeated_passages import (
    WINDOW_BATCH_SIZE,
    remove_repeated_passages,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    prose,
    split_words,
)


def brute_force(rows: list[tuple], width: int) -> list[tuple]:
    docs = [(doc_id, split_words(text)) for doc_id, text in rows]
    window_counts = Counter(
        tuple(words[i : i + width])
        for _, words in docs
        for i in range(len(words) - width + 1)
    )
    result = []
    for doc_id, words in docs:
        starts = [
            i
            for i in range(len(words) - width + 1)
            if window_counts[tuple(words[i : i + width])] > 1
        ]
        removed_positions = {
            position for start in starts for position in range(start, start + width)
        }
        remaining_words = [
            word
            for position, word in enumerate(words)
            if position not in removed_positions
        ]
        result.append(
            (doc_id, len(words), len(removed_positions), " ".join(remaining_words))
        )
    return sorted(result, key=repr)


@settings(deadline=None, max_examples=300)
@given(
    st.randoms(use_true_random=True), st.integers(1, 50), st.sampled_from([1, 2, 3, 50])
)
def test_duplicate_windows_map_to_distinct_segments_with_same_anchor(
    rng, width, vocab_size
):
    passage = rng.choices(range(vocab_size), k=width + rng.randrange(10))
    word_ids = [
        word
        for _ in range(4)
        for word in passage + rng.choices(range(vocab_size), k=rng.randrange(5))
    ]
    segment_starts, anchors = find_window_anchors(
        generate_odd_constants(vocab_size)[word_ids], width
    )
    segment_ids = defaultdict(list)
    for start in range(len(word_ids) - width + 1):
        segment_ids[tuple(word_ids[start : start + width])].append(
            np.searchsorted(segment_starts, start, "right") - 1
        )
    assert all(
        len(set(ids)) == len(ids) and len(set(anchors[ids])) == 1
        for ids in segment_ids.values()
    )


@pytest.mark.parametrize("width", [1, 4, 35])
def test_injected_repeats_and_edge_cases_match_brute_force(shuffling_spark, width):
    rng = random.Random(width)
    long_text = prose(rng, 2 * WINDOW_BATCH_SIZE + 100, 10**6)
    base = prose(rng, 300)
    texts = [
        long_text,
        long_text[WINDOW_BATCH_SIZE - 40 : WINDOW_BATCH_SIZE + 40],
        ["a"] * width,
        ["b"] * (width + 1),
    ]
    texts += [
        ["c", "d", "e"] * width,
        prose(rng, 400, 2),
        *(apply_random_edits(rng, base, 4) for _ in range(20)),
    ]
    for length in (width - 1, width, width + 1, 3 * width):
        passage = prose(rng, length)
        texts += [
            passage + prose(rng, 50),
            prose(rng, 7) + passage,
            prose(rng, 30) + passage + prose(rng, 30),
        ]
    repeated_passage = prose(rng, width)
    texts.append(repeated_passage + prose(rng, 20) + repeated_passage)
    rows = list(
        enumerate(
            [rng.choice([" ", "\n", " \t"]).join(words) for words in texts]
            + EDGE_CASE_TEXTS
        )
    )
    rows += [(-1, " ".join(prose(rng, 60)))] * 2
    cleaned_df = remove_repeated_passages(
        corpus(shuffling_spark, rows), window_words=width
    )
    assert collect_sorted_rows(cleaned_df) == brute_force(rows, width)


def test_rows_with_null_or_duplicate_ids_are_treated_as_separate_documents(spark):
    rows = [
        (None, "a b c"),
        (None, "k l m"),
        (None, None),
        (1, "a b c"),
        (2, "d e f g h"),
        (2, "i j"),
        (3, "x d e"),
    ]
    cleaned_df = remove_repeated_passages(corpus(spark, rows), window_words=2)
    assert collect_sorted_rows(cleaned_df) == brute_force(rows, 2)


def test_empty_table(spark):
    assert remove_repeated_passages(corpus(spark, [])).collect() == []
