import random
import string
from collections import defaultdict
from itertools import combinations

import pytest

from countinghouse.llm import queries
from countinghouse.llm.near_duplicates import (
    compute_collision_threshold,
    drop_near_duplicates,
    find_near_duplicate_groups,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import (
    EDGE_CASE_TEXTS,
    corpus,
    apply_random_edits,
    prose,
    make_shingles,
    split_words,
)

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def brute_force(texts: dict[int, str | None], shingle_size: int) -> list[tuple]:
    shingles, inverted_index = {}, defaultdict(list)
    for doc_id, text in sorted(texts.items()):
        shingles[doc_id] = make_shingles(
            split_words((text or "").translate(_LOWER)), shingle_size
        )
        for shingle in shingles[doc_id]:
            inverted_index[shingle].append(doc_id)
    groups = {doc_id: {doc_id} for doc_id in texts}
    for a, b in {
        pair
        for ids in set(map(tuple, inverted_index.values()))
        for pair in combinations(ids, 2)
    }:
        if groups[a] is not groups[b] and 100 * len(
            shingles[a] & shingles[b]
        ) >= 80 * len(shingles[a] | shingles[b]):
            merged = groups[a] | groups[b]
            groups.update(dict.fromkeys(merged, merged))
    return sorted(
        ((i, len(shingles[i]), min(groups[i]), i == min(groups[i])) for i in texts),
        key=repr,
    )


def test_sample_matches_brute_force(spark, sample_dir, sample_texts):
    assert collect_sorted_rows(
        queries.near_duplicates(spark, sample_dir)
    ) == brute_force(sample_texts, 4)


def test_skewed_groups_with_small_blocks_match_brute_force(shuffling_spark):
    rng = random.Random(1)
    base, revision, passage = prose(rng, 150), prose(rng, 150), prose(rng, 60)
    near_copies = [apply_random_edits(rng, base, rng.randrange(8)) for _ in range(200)]
    indirect_copies = [apply_random_edits(rng, words, 3) for words in near_copies[:60]]
    revisions = [revision := apply_random_edits(rng, revision, 3) for _ in range(40)]
    boilerplate = [passage + prose(rng, rng.randrange(3, 25)) for _ in range(60)]
    texts = [
        " ".join(words)
        for words in [*near_copies, *indirect_copies, *revisions, *boilerplate]
    ] + EDGE_CASE_TEXTS * 2
    rng.shuffle(texts)
    groups_df = find_near_duplicate_groups(
        corpus(shuffling_spark, enumerate(texts)), shingle_words=4, block_bytes=60_000
    )
    assert collect_sorted_rows(groups_df) == brute_force(dict(enumerate(texts)), 4)


def test_edge_case_rows_and_pair_at_similarity_threshold(spark):
    words = prose(random.Random(2), 15, vocabulary=10**9)
    rows = [
        (1, " ".join(words[:12])),
        (2, " ".join(words[:14]).upper()),
        (3, " ".join(words[:10])),
    ]
    rows += [
        (4, "é b"),
        (5, "É b"),
        (6, "é\tB"),
        (6, "é\tB"),
        (7, None),
        (7, None),
        (None, "é b"),
    ]
    docs_df = corpus(spark, rows)
    assert collect_sorted_rows(
        find_near_duplicate_groups(docs_df), "doc_id", "component_id", "kept"
    ) == [
        *[(1, 1, True), (2, 1, False), (3, 3, True), (4, 4, True), (5, 5, True)],
        *[(6, 4, False), (6, 4, False), (7, 7, True), (7, 7, True), (None, None, True)],
    ]
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_sorted_rows(deduplicated_df, "doc_id") == [
        (1,),
        (3,),
        (4,),
        (5,),
        (7,),
        (None,),
    ]


def test_empty_table(spark):
    assert find_near_duplicate_groups(corpus(spark, [])).collect() == []


def test_collision_threshold_matches_binomial_tail():
    assert compute_collision_threshold(64, 0.8, 1e-5) == 36
    assert compute_collision_threshold(64, 1.0, 1e-5) == 64
    with pytest.raises(ValueError, match="too few"):
        compute_collision_threshold(4, 0.5, 1e-5)
