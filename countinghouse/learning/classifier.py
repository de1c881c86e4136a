"""Train a logistic regression on the training split and use it to score every row."""

import logging
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.learning.features import (
    signed_log,
    standardise_features,
    one_hot_encode,
)
from countinghouse.sources.scratch import materialize

log = logging.getLogger(__name__)

# Rows whose ID ends in one of these digits form the test set, which keeps the split stable across runs.
TEST_ID_SUFFIXES = ("0", "5")
# L2 regularisation strength, relative to the loss summed over all training rows.
RIDGE_PENALTY = 1.0


@dataclass(frozen=True)
class ClassificationResult:
    """All rows with their predicted probabilities, and the ROC AUC on the test set.

    `test_auc` is None unless the test set contains both classes. It is also stored under the same name in the
    probability column's metadata, so it is preserved when the DataFrame is passed on or written.
    """

    rows: DataFrame
    test_auc: float | None


def is_held_out(id_column: str) -> Column:
    return F.substring(id_column, -1, 1).isin(*TEST_ID_SUFFIXES)


def train_and_score(
    df: DataFrame,
    label_col: str,
    score_col: str,
    numbers: Sequence[str],
    categories: Sequence[str] = (),
) -> ClassificationResult:
    """Train a classifier and add `score_col`, the probability that the boolean `label_col` is true.

    `df` must have an `is_test` column; only labelled, non-test rows are used for training. Each numeric feature is
    included on both a linear and a log scale. If the training set has only one class, every row is scored with its
    positive rate, or with 0.5 if the training set is empty.
    """
    df = materialize(df)
    label = F.col(label_col).cast("double")
    positive_rates = dict(df.groupBy("is_test").agg(F.avg(label)).collect())
    train_positive_rate = positive_rates.get(False)
    test_positive_rate = positive_rates.get(True)

    if train_positive_rate in (None, 0, 1):
        scored_df = df.withColumn(
            score_col,
            F.lit(0.5 if train_positive_rate is None else train_positive_rate),
        )
    else:
        scored_df = _fit_and_predict(df, label, score_col, numbers, categories)

    test_auc = None
    if test_positive_rate not in (None, 0, 1):
        test_df = scored_df.filter(F.col("is_test") & label.isNotNull()).withColumn(
            "label", label
        )
        test_auc = BinaryClassificationEvaluator(rawPredictionCol=score_col).evaluate(
            test_df
        )
    log.info("%s: AUC on the held-out rows is %s", score_col, test_auc)
    return ClassificationResult(
        scored_df.withMetadata(score_col, {"test_auc": test_auc}), test_auc
    )


def _fit_and_predict(
    df: DataFrame,
    label: Column,
    score_col: str,
    numbers: Sequence[str],
    categories: Sequence[str],
) -> DataFrame:
    is_train = ~F.col("is_test") & label.isNotNull()
    train_df = df.filter(is_train)
    scaled_features = standardise_features(
        train_df, [*map(F.col, numbers), *map(signed_log, numbers)]
    )
    numeric_features = {
        f"_number_{i}": feature for i, feature in enumerate(scaled_features)
    }
    features_df = df.withColumns({"_row": F.xxhash64(*df.columns), **numeric_features})
    for name in categories:
        features_df = one_hot_encode(
            features_df, train_df, name, f"_{name}", spread_by="_row"
        )
    feature_cols = [*numeric_features, *(f"_{name}" for name in categories)]
    features_df = VectorAssembler(
        inputCols=feature_cols, outputCol="features"
    ).transform(features_df)

    estimator = LogisticRegression(
        regParam=RIDGE_PENALTY / train_df.count(), standardization=False, tol=1e-5
    )
    model = estimator.fit(
        features_df.filter(is_train).select(label.alias("label"), "features")
    )
    return model.transform(features_df).select(
        *df.columns, vector_to_array(F.col("probability"))[1].alias(score_col)
    )
