"""Feature scaling and encoding, fitted on the training set."""

from pyspark.ml.feature import OneHotEncoder
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.keys import with_ordered_key


def signed_log(value: Column | str) -> Column:
    """Return sign(x) * ln(1 + |x|), a log transform for amounts that span orders of magnitude and may be negative."""
    return F.signum(value) * F.log1p(F.abs(value))


def standardise_features(train_df: DataFrame, features: list[Column]) -> list[Column]:
    """Return z-scores based on training set statistics. Nulls and features that are constant in training become 0."""
    features = [value.cast("double") for value in features]
    moments = [
        F.array(F.avg(value), F.when(F.min(value) < F.max(value), F.stddev_pop(value)))
        for value in features
    ]
    return [
        F.coalesce((value - mean) / stddev, F.lit(0.0)) if stddev else F.lit(0.0)
        for value, (mean, stddev) in zip(
            features, train_df.agg(*moments).first(), strict=True
        )
    ]


def one_hot_encode(
    df: DataFrame, train_df: DataFrame, input_col: str, output_col: str, spread_by: str
) -> DataFrame:
    """One-hot encode a string column as a sparse vector, using the case-insensitive categories in `train_df`.

    Null is its own category. Categories unseen in training share one index, for which no weight is learned.
    """
    value = F.coalesce(F.concat(F.lit("="), upper(input_col)), F.lit("")).alias(
        "_value"
    )
    vocabulary_df = with_ordered_key(
        train_df.select(value).distinct(), "_index", "_value"
    )
    indexed_df = lookup_join(
        df.select("*", value), vocabulary_df, ["_value"], spread_by=spread_by
    ).fillna({"_index": 0})
    encoder = OneHotEncoder(
        inputCol="_index", outputCol=output_col, dropLast=False
    ).fit(vocabulary_df)
    return encoder.transform(indexed_df).select(*df.columns, output_col)
