import random
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F

from countinghouse.llm import queries
from countinghouse.llm.language import (
    MAX_NGRAM_LENGTH,
    identify_language,
    filter_known_languages,
    train_language_profiles,
)
from tests.comparison import collect_sorted_rows
from tests.llm.made_up import corpus

LABELLED_SCHEMA = "doc_id long, text string, lang string"
# Syllables for two synthetic test languages.
SYLLABLES = {"ka": ["ka", "ki", "tu", "mo"], "zh": ["zhé", "vri", "olm", "eng"]}


def generate_text(lang: str, num_words: int, seed: int = 0) -> str:
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang], k=3)) for _ in range(num_words)
    )


@pytest.fixture(scope="module")
def profiles(spark):
    rows = [
        (seed, generate_text(lang, 100, seed), lang)
        for lang in SYLLABLES
        for seed in (1, 1, 2)
    ]
    return train_language_profiles(
        corpus(
            spark,
            [*rows, (None, None, "xx"), (4, "12 34", "yy"), (5, "qq", None)],
            LABELLED_SCHEMA,
        )
    )


def identified(spark, texts, profiles) -> list[tuple]:
    predictions = corpus(spark, enumerate(texts)).select(
        "doc_id", identify_language("text", profiles)
    )
    return [tuple(prediction) for _, prediction in sorted(predictions.collect())]


def test_held_out_accuracy_on_sample_data(spark, sample_dir):
    docs = queries.read_table(spark, sample_dir, "documents")
    predictions = queries.document_languages(spark, sample_dir).join(docs, "doc_id")
    accuracy, min_score, max_score = (
        predictions.filter("held_out")
        .agg(F.expr("avg(int(lang = lang_pred))"), F.min("score"), F.max("score"))
        .first()
    )
    assert accuracy > 0.98
    assert 0 <= min_score <= max_score <= 1


def test_profile_contains_padded_ngrams_and_matches_training_text_exactly(spark):
    text = "Banana, bandana & a CAFÉ 42"
    padded_words = [f" {word} " for word in re.findall(r"[^\W\d]+", text.lower())]
    lengths = range(1, MAX_NGRAM_LENGTH + 1)
    ngram_counts = Counter(
        word[i : i + n]
        for word in padded_words
        for n in lengths
        for i in range(len(word) - n + 1)
    )
    trained_profiles = train_language_profiles(
        corpus(spark, [(1, text, "b"), (2, text, "a")], LABELLED_SCHEMA)
    )
    assert len(trained_profiles.grams) == len(ngram_counts.keys() - {" "})
    assert identified(spark, [text], trained_profiles) == [("a", 1.0)]


def test_identify_language_handles_edge_cases(spark, profiles):
    mostly_zh_text = generate_text("ka", 500) + " " + generate_text("zh", 60_000)
    predictions = identified(
        spark, [None, "", "12 + 3 😀", "KAKITU!", mostly_zh_text, "привет"], profiles
    )
    assert profiles.languages == ["ka", "zh"]
    assert predictions[:3] == [("und", 0.0)] * 3
    assert [lang for lang, _ in predictions[3:5]] == ["ka", "zh"]
    assert predictions[5] == ("ka", 0.0)


def test_filter_keeps_known_languages_and_preserves_columns(spark, profiles):
    docs = corpus(
        spark,
        [
            (1, "kaki"),
            (1, "kaki"),
            (None, generate_text("zh", 9)),
            (2, None),
            (3, "404"),
            (4, "привет"),
        ],
    )
    filtered_df = filter_known_languages(docs, profiles)
    assert filtered_df.columns == docs.columns
    assert collect_sorted_rows(filtered_df, "doc_id") == [(1,), (1,), (None,)]


def test_handles_empty_input_and_empty_training_data(spark, profiles):
    assert identified(spark, [], profiles) == []
    assert identified(
        spark, ["words"], train_language_profiles(corpus(spark, [], LABELLED_SCHEMA))
    ) == [("und", 0.0)]
