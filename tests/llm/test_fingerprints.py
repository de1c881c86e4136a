import random

import numpy as np
import pytest

from countinghouse.llm.fingerprints import minhash_fingerprint, estimate_jaccard
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus, prose

PAIRS_SCHEMA = "pair long, one string, other string"


def estimate_similarities(spark, pairs, **minhash_params) -> list[float]:
    pairs_df = corpus(
        spark, [(pair_id, *pair) for pair_id, pair in enumerate(pairs)], PAIRS_SCHEMA
    )
    fingerprints = pairs_df.select(
        "pair",
        *(
            minhash_fingerprint(column, **minhash_params).alias(column)
            for column in ("one", "other")
        ),
    )
    return [
        similarity
        for _, similarity in sorted(
            fingerprints.select(
                "pair", estimate_jaccard("one", "other", **minhash_params)
            ).collect()
        )
    ]


@pytest.mark.parametrize(("bins", "bits"), [(256, 4), (1024, 1), (128, 8)])
@pytest.mark.parametrize("shingles", [12, 3000])
def test_estimates_are_unbiased_for_sparse_and_dense_bins(spark, bins, bits, shingles):
    rng = random.Random(shingles)
    texts = [prose(rng, shingles + 4, vocabulary=10**9) for _ in range(150)]
    overlapping_pairs = [
        (" ".join(words[: -shingles // 4]), " ".join(words[shingles // 4 :]))
        for words in texts
    ]
    errors = (
        np.array(estimate_similarities(spark, overlapping_pairs, bins=bins, bits=bits))
        - 0.5
    )
    assert abs(errors.mean()) < 0.015
    assert errors.std() < 0.065


def test_distinct_single_word_texts_have_low_similarity(spark):
    assert (
        max(estimate_similarities(spark, [(f"a{i}", f"b{i}") for i in range(200)]))
        < 0.08
    )


def test_edge_case_texts_match_only_when_tokens_are_equal(spark):
    pairs = [(left, right) for left in EDGE_CASE_TEXTS for right in EDGE_CASE_TEXTS]
    for (left, right), estimate in zip(
        pairs, estimate_similarities(spark, pairs), strict=True
    ):
        assert (
            estimate == 1
            if (left or "").split() == (right or "").split()
            else 0 <= estimate < 0.08
        )


def test_empty_input_returns_no_rows(spark):
    assert estimate_similarities(spark, []) == []


def test_rejects_fingerprint_size_not_multiple_of_32_bits():
    with pytest.raises(ValueError, match="whole 32-bit words"):
        minhash_fingerprint("text", bins=10, bits=4)
