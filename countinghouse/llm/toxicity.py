"""Toxicity scoring based on compression distance.

One Zstandard dictionary is trained on toxic text and one on non-toxic text. Each window of a document is compressed
with both, and the bytes saved by the toxic dictionary are the toxicity signal. The term selection threshold and the
mapping from savings to probability are calibrated by cross-validation on the training sample.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.llm.arrays import (
    sizes_to_offsets,
    offsets_to_row_indices,
    iter_slices,
    apply_text_udf,
)
from countinghouse.llm.compression import (
    DictionaryPair,
    extract_terms,
    select_discriminative_terms,
    train_dictionary,
    compute_window_savings,
)
from countinghouse.llm.words import window_hashes
from countinghouse.sources.scratch import create_local_dataframe

NUM_FOLDS = 4
# Candidate values for the minimum log-likelihood ratio a term needs to enter the toxic dictionary.
EVIDENCE_THRESHOLDS = (5, 8, 14, 25)
# Savings of up to this many bytes are noise from match encoding. A real term match saves more.
NOISE_BYTES = 2
# Passage lengths, in windows. A text is scored on its most toxic passages, so other text cannot dilute the signal.
PASSAGE_WINDOWS = (8, 32)
# Shingle size, in terms. Texts with the same minimum shingle hash (MinHash) are treated as near-duplicates.
SHINGLE_TERMS = 15


@dataclass(frozen=True)
class ToxicityModel:
    """The compression dictionaries and the logistic regression `weights` that map savings to a probability."""

    dictionaries: DictionaryPair
    weights: np.ndarray


def train_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    *,
    max_examples: int = 4000,
    max_bytes: int = 8 << 20
) -> ToxicityModel:
    """Train a model on the `docs` (`doc_id`, `text`) that have `labels` (`doc_id`, `toxic` as 0 or 1).

    The model is fitted on a hash-based sample of whole texts, capped at `max_examples` texts and `max_bytes` total
    bytes per class. Its probabilities reflect the class distribution of the full label set.

    Rows with a null id, text or label are skipped. Exact duplicates and most near-duplicates count once, and an id
    with conflicting labels is treated as toxic. Other columns are ignored. With no toxic examples, every score is
    below 0.5.
    """
    texts, is_toxic, class_counts = _sample_training_data(
        docs, labels, max_examples, max_bytes
    )
    examples, is_toxic = _extract_deduplicated_examples(texts, is_toxic)
    term_sets = [np.unique(terms) for terms in examples]

    folds = np.arange(len(examples)) % NUM_FOLDS
    features = np.zeros(
        (len(EVIDENCE_THRESHOLDS), len(examples), len(PASSAGE_WINDOWS) + 2)
    )
    for fold in np.unique(folds):
        held_out = [examples[row] for row in np.flatnonzero(folds == fold)]
        terms, offsets = np.concatenate(held_out), sizes_to_offsets(
            [len(terms) for terms in held_out]
        )
        for threshold_idx, pair in enumerate(
            _train_dictionary_pairs(term_sets, is_toxic, folds != fold)
        ):
            features[threshold_idx, folds == fold] = _extract_features(
                pair.compressors(), terms, offsets
            )

    sample_counts = np.maximum(np.bincount(is_toxic, minlength=2), 1)
    sample_weight = (
        class_counts / sample_counts * len(examples) / max(class_counts.sum(), 1)
    )[is_toxic.astype(int)]
    fits = [
        _fit_logistic(threshold_features, is_toxic, sample_weight)
        for threshold_features in features
    ]
    best_idx = np.argmin([loss for _, loss in fits])
    return ToxicityModel(
        _train_dictionary_pairs(term_sets, is_toxic, folds >= 0)[best_idx],
        fits[best_idx][0],
    )


def toxicity_score(text: Column | str, model: ToxicityModel) -> Column:
    """Return the probability (0 to 1) that a whole text is toxic. Nulls are scored as empty strings.

    The result is a column expression that depends on no other column or row.
    """

    def make_scorer():
        compressors = model.dictionaries.compressors()
        return lambda texts: pa.array(
            _sigmoid(
                _extract_features(compressors, *extract_terms(texts)) @ model.weights
            )
        )

    return apply_text_udf(make_scorer, "double", text)


def _sample_training_data(
    docs: DataFrame, labels: DataFrame, max_examples: int, max_bytes: int
) -> tuple[pa.Array, np.ndarray, np.ndarray]:
    """Return the sampled texts, their labels, and the label count per class before sampling."""
    texts = docs.select(F.col("doc_id").cast("long"), "text")
    labels = labels.filter(F.col("toxic").cast("int").isin(0, 1)).join(
        texts, "doc_id", "left_semi"
    )
    labels = labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max("toxic").cast("int").alias("toxic")
    )
    class_counts = dict(labels.groupBy("toxic").count().collect())
    id_hash = F.xxhash64("doc_id")
    nontoxic, toxic = (
        labels.filter(F.col("toxic") == label).orderBy(id_hash).limit(max_examples)
        for label in (0, 1)
    )
    candidates = texts.dropna().join(F.broadcast(nontoxic.union(toxic)), "doc_id")

    selected = {}
    remaining_bytes = [max_bytes, max_bytes]
    for label, _, doc_id, digest, size in sorted(
        candidates.select(
            "toxic", id_hash, "doc_id", F.xxhash64("text"), F.octet_length("text")
        )
        .distinct()
        .collect()
    ):
        if digest not in selected and size <= remaining_bytes[label]:
            selected[digest] = (doc_id, digest, len(selected), label == 1)
            remaining_bytes[label] -= size
    sample_keys = create_local_dataframe(
        docs.sparkSession,
        list(selected.values()),
        "doc_id long, digest long, place int, toxic boolean",
    )
    sample = texts.withColumn("digest", F.xxhash64("text")).join(
        F.broadcast(sample_keys), ["doc_id", "digest"]
    )
    sample = (
        sample.select("place", "toxic", "text").distinct().toArrow().sort_by("place")
    )
    counts = np.array([class_counts.get(label, 0) for label in (0, 1)])
    return sample["text"].combine_chunks(), sample["toxic"].to_numpy(), counts


def _extract_deduplicated_examples(
    texts: pa.Array, is_toxic: np.ndarray
) -> tuple[list[np.ndarray], np.ndarray]:
    """Return the terms and label of one text per group of near-duplicates.

    Without deduplication, every rare word in a repeated text would appear discriminative.
    """
    unique_examples = {}
    for rows in iter_slices(texts):
        terms, offsets = extract_terms(texts[rows])
        for doc_terms, label in zip(
            np.split(terms, offsets[1:-1]), is_toxic[rows], strict=True
        ):
            shingles = window_hashes(doc_terms, min(SHINGLE_TERMS, len(doc_terms)))
            unique_examples.setdefault(
                (label, shingles.min() if len(doc_terms) else None), doc_terms
            )
    return list(unique_examples.values()), np.array(
        [label for label, _ in unique_examples], bool
    )


def _train_dictionary_pairs(
    term_sets: list[np.ndarray], is_toxic: np.ndarray, train_mask: np.ndarray
) -> list[DictionaryPair]:
    """Train one dictionary pair per evidence threshold on the texts selected by `train_mask`.

    The non-toxic dictionary gets as many terms as the toxic one, so neither compresses better due to size alone.
    """
    toxic, nontoxic = (
        [term_sets[row] for row in np.flatnonzero(train_mask & mask)]
        for mask in (is_toxic, ~is_toxic)
    )
    (toxic_terms, scores), (nontoxic_terms, _) = select_discriminative_terms(
        toxic, nontoxic
    ), select_discriminative_terms(nontoxic, toxic)
    return [
        DictionaryPair(
            train_dictionary(toxic, toxic_terms[:size]),
            train_dictionary(nontoxic, nontoxic_terms[:size]),
        )
        for size in (
            np.count_nonzero(scores >= threshold) for threshold in EVIDENCE_THRESHOLDS
        )
    ]


def _extract_features(
    compressors: list, terms: np.ndarray, offsets: np.ndarray
) -> np.ndarray:
    """Build features per text: an intercept, log maximum savings per passage length, and log longest passage length."""
    savings, window_offsets = compute_window_savings(compressors, terms, offsets)
    prefix_sums = sizes_to_offsets(np.maximum(savings - NOISE_BYTES, 0))
    text_ends = window_offsets[1:][offsets_to_row_indices(window_offsets)]

    def max_savings(length: int) -> np.ndarray:
        ends = np.minimum(np.arange(len(savings)) + length, text_ends)
        return np.maximum.reduceat(
            prefix_sums[ends] - prefix_sums[:-1], window_offsets[:-1]
        )

    raw_features = np.column_stack(
        [
            *map(max_savings, PASSAGE_WINDOWS),
            np.minimum(np.diff(window_offsets), max(PASSAGE_WINDOWS)),
        ]
    )
    return np.column_stack([np.ones(len(raw_features)), np.log1p(raw_features)])


def _sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -log_odds))


def _fit_logistic(
    features: np.ndarray, is_toxic: np.ndarray, sample_weight: np.ndarray
) -> tuple[np.ndarray, float]:
    """Fit an L2-regularized logistic regression by Newton's method and return its weights and log loss.

    With no training data, the prior favours the non-toxic class.
    """
    prior = -np.eye(features.shape[1])[0]
    weights = prior
    penalty = np.where(prior, 0.05, 0.5)
    while True:
        prob = _sigmoid(features @ weights)
        grad = features.T @ (sample_weight * (prob - is_toxic)) + penalty * (
            weights - prior
        )
        step = np.linalg.solve(
            features.T * (sample_weight * prob * (1 - prob)) @ features
            + np.diag(penalty),
            grad,
        )
        if np.abs(step).max() < 1e-7:
            return weights, sample_weight @ np.logaddexp(
                0, np.where(is_toxic, -1, 1) * (features @ weights)
            )
        # Damp the step so that no text's log-odds change by more than 1, which guarantees a lower loss.
        weights = weights - step / max(np.abs(features @ step).max(), 1)
