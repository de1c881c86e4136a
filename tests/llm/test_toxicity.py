import random

import numpy as np
import pyarrow as pa
import pytest

from countinghouse.llm import queries
from countinghouse.llm.arrays import generate_odd_constants
from countinghouse.llm.compression import (
    DictionaryPair,
    extract_terms,
    train_dictionary,
    compute_window_savings,
)
from countinghouse.llm.toxicity import train_toxicity_model, toxicity_score
from tests.llm.made_up import EDGE_CASE_TEXTS, corpus

LABELS_SCHEMA = "doc_id long, toxic int"
# Synthetic insults and syllables for generating test text.
INSULTS = ["grobble", "snarf", "wuzzlehead"]
SYLLABLES = "ba de fi go ku la me ni po ru sa te".split()


def generate_text(rng: random.Random, num_words: int, num_insults: int = 0) -> str:
    words = [
        "".join(rng.choices(SYLLABLES, k=3)) for _ in range(num_words)
    ] + rng.choices(INSULTS, k=num_insults)
    return " ".join(rng.sample(words, len(words)))


def score_texts(spark, texts, model) -> list[float]:
    scored_df = corpus(spark, enumerate(texts)).select(
        "doc_id", toxicity_score("text", model)
    )
    return [score for _, score in sorted(scored_df.collect())]


@pytest.fixture(scope="module")
def training(spark):
    rng = random.Random(7)
    docs = [
        (doc_id, generate_text(rng, rng.randrange(300), 3 * (doc_id % 5 == 0)))
        for doc_id in range(400)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(410)]
    docs += [docs[0], (400, None), (401, ""), (None, "no id"), (500, "no label")]
    return corpus(spark, docs), corpus(
        spark, [*labels, labels[0], (500, None), (None, 1)], LABELS_SCHEMA
    )


def test_held_out_precision_and_recall_on_sample(spark, data_dir):
    input_dir = str(data_dir / "sf0.1")
    scored_df = queries.toxicity_scores(spark, input_dir).join(
        queries.read_table(spark, input_dir, "labels"), "doc_id"
    )
    count_exprs = "sum(predicted * toxic)", "sum(predicted)", "sum(toxic)"
    true_positives, predicted_positives, actual_positives = (
        scored_df.filter("held_out").selectExpr(*count_exprs).first()
    )
    assert true_positives / predicted_positives > 0.9
    assert true_positives / actual_positives > 0.9


def test_detects_insults_case_insensitively_and_at_end_of_long_text(spark, training):
    rng = random.Random(8)
    model = train_toxicity_model(*training)
    toxic_texts = [
        generate_text(rng, 100, 3),
        "“GROBBLE”, snarf!",
        generate_text(rng, 50_000) + " " + generate_text(rng, 60, 4),
    ]
    clean_texts = [
        generate_text(rng, 100),
        generate_text(rng, 50_000),
        *EDGE_CASE_TEXTS,
    ]
    assert all(0.5 <= score <= 1 for score in score_texts(spark, toxic_texts, model))
    assert all(0 <= score < 0.5 for score in score_texts(spark, clean_texts, model))


def test_detects_unseen_insult_variants_with_non_toxic_stem(spark):
    rng = random.Random(10)

    def make_text(suffixes: list[str]) -> str:
        return " ".join(
            [
                generate_text(rng, 60),
                "grobble",
                *(f"grobble{suffix}" for suffix in suffixes),
            ]
        )

    docs = [
        (doc_id, make_text(rng.choices(SYLLABLES, k=3 * (doc_id % 5 == 0))))
        for doc_id in range(200)
    ]
    labels = [(doc_id, int(doc_id % 5 == 0)) for doc_id in range(200)]
    model = train_toxicity_model(
        corpus(spark, docs), corpus(spark, labels, LABELS_SCHEMA)
    )
    toxic_score, clean_score = score_texts(
        spark, [make_text(["ish", "ers", "y"]), make_text([""] * 3)], model
    )
    assert clean_score < 0.5 <= toxic_score


def test_compression_savings_are_zero_when_neither_dictionary_matches():
    terms = generate_odd_constants(300)
    rng = np.random.default_rng(0)
    large_sample, small_sample = (
        [rng.choice(terms, 20) for _ in range(num_texts)] for num_texts in (200, 1)
    )
    pair = DictionaryPair(
        train_dictionary(small_sample, terms), train_dictionary(large_sample, terms)
    )
    savings, _ = compute_window_savings(
        pair.compressors(),
        *extract_terms(pa.array([generate_text(random.Random(11), 5000)])),
    )
    assert not savings.any()


def test_bounded_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    model_a, model_b = (
        train_toxicity_model(
            docs_df.repartition(n), labels_df, max_examples=60, max_bytes=40_000
        )
        for n in (1, 5)
    )
    assert model_a.dictionaries == model_b.dictionaries
    assert model_a.weights.tolist() == model_b.weights.tolist()


def test_empty_tables_and_single_class_labels(spark, training):
    docs_df, labels_df = training
    for model in train_toxicity_model(
        corpus(spark, []), labels_df
    ), train_toxicity_model(docs_df, labels_df.filter("toxic = 0")):
        assert all(
            score < 0.5 for score in score_texts(spark, ["grobble", None], model)
        )
        assert score_texts(spark, [], model) == []
