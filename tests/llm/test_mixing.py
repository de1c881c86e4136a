import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from countinghouse.llm.mixing import mix_sources, plan_mix
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus, split_words

DOCUMENTS_SCHEMA = "doc_id long, source string, text string"


def compute_redistributed_targets(
    sizes: dict, weights: dict, max_copies: int = 3
) -> dict:
    capped_targets = {}
    while True:
        uncapped = [source for source in sizes if source not in capped_targets]
        size_per_weight = (sum(sizes.values()) - sum(capped_targets.values())) / sum(
            weights[source] for source in uncapped
        )
        over_cap = {
            source
            for source in uncapped
            if weights[source] * size_per_weight > max_copies * sizes[source]
        }
        if not over_cap:
            return capped_targets | {
                source: weights[source] * size_per_weight for source in uncapped
            }
        capped_targets |= {source: max_copies * sizes[source] for source in over_cap}


@pytest.fixture(scope="module")
def rows() -> list[tuple]:
    rng = random.Random(4)
    sources = (
        ["Z"] * 5
        + ["hot"] * 900
        + ["null"] * 60
        + ["é"] * 150
        + ["！"] * 70
        + ["😀"] * 200
        + [None] * 260
    )
    texts = [(source, "word " * rng.randrange(1, 60)) for source in sources]
    texts += [("hot", text) for text in EDGE_CASE_TEXTS] + [("wordless", None)]
    return [(doc_id, *row) for doc_id, row in enumerate(texts)]


def test_targets_are_redistributed_and_met_within_half_a_document(
    shuffling_spark, rows
):
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(split_words(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source))
    targets = compute_redistributed_targets(
        sizes, {source: (5, 2, 1)[i % 3] for i, source in enumerate(sorted_sources)}
    )
    plan = plan_mix(
        corpus(shuffling_spark, rows, DOCUMENTS_SCHEMA), (5, 2, 1)
    ).collect()
    sampled_sizes = Counter()
    assert sorted((row.doc_id, row.size) for row in plan) == [
        (doc_id, len(split_words(text))) for doc_id, _, text in rows
    ]
    for row in plan:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(targets[row.source]),
        )
        assert row.copies <= 3
        assert (
            abs(row.copies - row.target / row.source_size) < 1
            if row.size
            else row.copies == 0
        )
        sampled_sizes[row.source] += row.copies * row.size
    assert all(
        abs(sampled_sizes[source] - target) <= 30 for source, target in targets.items()
    )


def test_mix_replicates_rows_as_planned_regardless_of_partitioning(spark, rows):
    docs = corpus(spark, [*rows, *rows[:50], (None, "Z", "no id")], DOCUMENTS_SCHEMA)
    weights = {"Z": 1, "hot": 1, None: 2.5}
    mixed_df = mix_sources(docs.repartition(7), weights)
    expected = [
        (row.doc_id, row.source)
        for row in plan_mix(docs, weights).collect()
        for _ in range(row.copies)
    ]
    assert mixed_df.columns == docs.columns
    assert collect_sorted_rows(mixed_df, "doc_id", "source") == sorted(
        expected, key=repr
    )
    assert {source for _, source in expected} == weights.keys()


def test_sampling_rate_follows_preference_weight(spark):
    docs = corpus(
        spark, [(doc_id, "only", "a b") for doc_id in range(9000)], DOCUMENTS_SCHEMA
    )
    preference_weight = F.when(F.col("doc_id") == 0, 50).otherwise(
        1 + F.col("doc_id") % 3
    )
    copies_by_group = defaultdict(list)
    for row in plan_mix(
        docs, [1], total_share=0.4, preference=lambda size: preference_weight
    ).collect():
        copies_by_group[row.doc_id and 1 + row.doc_id % 3].append(row.copies)
    sampling_rates = {
        group: sum(copies) / len(copies) for group, copies in copies_by_group.items()
    }
    assert sampling_rates == pytest.approx({0: 1, 1: 0.2, 2: 0.4, 3: 0.6}, abs=0.025)
    assert sum(map(sum, copies_by_group.values())) == 3600


def test_empty_input_returns_no_rows(spark):
    assert plan_mix(corpus(spark, [], DOCUMENTS_SCHEMA), (5, 2, 1)).collect() == []
