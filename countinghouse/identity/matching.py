"""Probabilistic matching of duplicate customers, with weights learned from unlabelled data.

Implements the Fellegi-Sunter model. Each field of a pair is assigned a comparison level, whose weight is
log2(m / u), where m and u are the level's probabilities among matches and non-matches respectively.
The u probabilities are estimated from random pairs. The m probabilities are fitted by expectation maximisation
(EM), after Spark aggregates the candidates to a count per comparison pattern, a few thousand rows at most.
"""

import math
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.identity.groups import (
    MAX_CUSTOMERS_PER_VALUE,
    normalized_email,
    normalized_phone,
)
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.pairs import cross_join_within_buckets
from countinghouse.session import together
from countinghouse.sources.scratch import materialize, create_local_dataframe

# Comparison levels per field. A field missing from either record has a null level and zero weight.
COMPARISON_LEVELS = {
    "first_name": ("same", "misspelt", "different"),
    "last_name": ("same", "misspelt", "different"),
    "birth_date": ("same", "day_month_swapped", "different"),
    "email": ("same", "different"),
    "phone": ("same", "different"),
    "home": ("same_postcode", "same_city", "different"),
}
# Candidate pairs match on all columns of at least one blocking key. Each key tolerates different errors.
BLOCKING_KEYS = (
    ("email",),
    ("phone",),
    ("email", "date_of_birth"),
    ("phone", "date_of_birth"),
    ("date_of_birth", "postcode"),
    ("first_name", "last_name", "date_of_birth"),
    ("first_name", "last_name", "postcode"),
    ("first_name", "date_of_birth", "city"),
    ("last_name", "date_of_birth", "city"),
)
RANDOM_PAIR_BUCKET_SIZE = 1000
EM_ITERATIONS = 50

PatternCounts = Mapping[tuple[str | None, ...], float]
LevelProbabilities = Mapping[tuple[str, str], float]


@dataclass(frozen=True)
class MatchModel:
    """The m (`same_person`) and u (`strangers`) probabilities per field and level, and the prior odds of a match."""

    same_person: LevelProbabilities
    strangers: LevelProbabilities
    prior_odds: float

    def weight(self, field: str, level: str) -> float:
        """Return the match weight of a comparison level, in bits."""
        return math.log2(self.same_person[field, level] / self.strangers[field, level])

    def probability(self, pattern: tuple[str | None, ...]) -> float:
        total_weight = sum(
            self.weight(field, level)
            for field, level in zip(COMPARISON_LEVELS, pattern, strict=True)
            if level
        )
        return 1 / (1 + 2**-total_weight / self.prior_odds)

    def score(self, comparisons: DataFrame) -> DataFrame:
        """Add `match_weight`, `match_probability` and `is_match` to pairs with a comparison level per field."""
        total_weight = F.lit(0.0)
        for field, levels in COMPARISON_LEVELS.items():
            weights = F.create_map(
                *[
                    F.lit(item)
                    for level in levels
                    for item in (level, self.weight(field, level))
                ]
            )
            total_weight += F.coalesce(F.try_element_at(weights, field), F.lit(0.0))
        return (
            comparisons.withColumn("match_weight", total_weight)
            .withColumn(
                "match_probability",
                1 / (1 + F.pow(2.0, -F.col("match_weight")) / self.prior_odds),
            )
            .withColumn("is_match", F.col("match_probability") > 0.5)
        )


def _normalize_records(customers: DataFrame, max_customers_per_value: int) -> DataFrame:
    """Normalize the comparison fields of silver customers, setting blank, invalid and placeholder values to null."""
    records = customers.select(
        "customer_id",
        *[
            F.nullif(upper(name), F.lit("")).alias(name)
            for name in ("first_name", "last_name", "postcode", "city")
        ],
        "date_of_birth",
        normalized_email().alias("email"),
        normalized_phone().alias("phone"),
    )
    cleaned = records
    for contact_col in ("email", "phone"):
        placeholders = aggregate_by(
            records, contact_col, placeholder=F.count("*") > max_customers_per_value
        ).filter("placeholder")
        flagged = lookup_join(
            cleaned,
            placeholders,
            [contact_col],
            spread_by="customer_id",
            keys_like=records,
        )
        cleaned = flagged.withColumn(
            contact_col, F.when(F.isnull("placeholder"), F.col(contact_col))
        )
        cleaned = cleaned.select(*records.columns)
    return materialize(cleaned)


def _generate_candidate_pairs(records: DataFrame) -> DataFrame:
    """Return each pair of records sharing a blocking key as structs `a` and `b`, where `a` has the lower id."""
    blocking_hashes = [
        F.when(F.isnotnull(F.concat(*columns)), F.xxhash64(F.lit(key_index), *columns))
        for key_index, columns in enumerate(BLOCKING_KEYS)
    ]
    bucketed = records.select(
        F.explode(F.array(*blocking_hashes)).alias("bucket"), "customer_id"
    ).dropna()
    blocks = (
        aggregate_by(bucketed, "bucket", size=F.count("*"))
        .filter("size > 1")
        .select("bucket")
    )
    block_members = materialize(
        lookup_join(bucketed, blocks, ["bucket"], how="inner", spread_by="customer_id")
    )
    pairs = cross_join_within_buckets(
        block_members.toDF("bucket", "a"), block_members.toDF("bucket", "b")
    ).filter(upper("a") < upper("b"))
    pair_ids = materialize(pairs.toDF("id_a", "id_b").distinct())

    def join_records(df: DataFrame, side: str, other_side: str) -> DataFrame:
        side_records = records.select(
            F.col("customer_id").alias(f"id_{side}"), F.struct("*").alias(side)
        )
        return lookup_join(
            df,
            side_records,
            [f"id_{side}"],
            spread_by=f"id_{other_side}",
            keys_like=pair_ids,
        )

    return join_records(join_records(pair_ids, "a", "b"), "b", "a")


def _sample_random_pairs(records: DataFrame, record_count: int) -> DataFrame:
    """Generate pseudo-random pairs by pairing each distinct record with its predecessor in hash order."""
    distinct_records = (
        records.drop("customer_id").distinct().select(F.struct("*").alias("a"))
    )
    bucket = F.pmod(F.xxhash64("a"), F.lit(record_count // RANDOM_PAIR_BUCKET_SIZE + 1))
    return distinct_records.withColumn(
        "b", F.lag("a").over(Window.partitionBy(bucket).orderBy(F.xxhash64("a")))
    )


def _compare_fields() -> list[Column]:
    """Return one column per field with the comparison level of records `a` and `b`."""

    def column_pair(name: str) -> tuple[Column, Column]:
        return F.col(f"a.{name}"), F.col(f"b.{name}")

    def is_equal(name: str) -> Column:
        return F.col(f"a.{name}") == F.col(f"b.{name}")

    dob_a, dob_b = column_pair("date_of_birth")
    conditions = {
        "first_name": [
            is_equal("first_name"),
            F.levenshtein(*column_pair("first_name"), 2) >= 0,
        ],
        "last_name": [
            is_equal("last_name"),
            F.levenshtein(*column_pair("last_name"), 2) >= 0,
        ],
        "birth_date": [
            dob_a == dob_b,
            F.date_format(dob_a, "yyyyMMdd") == F.date_format(dob_b, "yyyyddMM"),
        ],
        "email": [is_equal("email")],
        "phone": [is_equal("phone")],
        "home": [is_equal("postcode"), is_equal("city")],
    }
    columns = []
    for field, (*match_levels, mismatch_level) in COMPARISON_LEVELS.items():
        level_exprs = [
            F.when(condition, level)
            for condition, level in zip(conditions[field], match_levels, strict=True)
        ]
        columns.append(
            F.coalesce(
                *level_exprs, F.when(~conditions[field][-1], mismatch_level)
            ).alias(field)
        )
    return columns


def _count_patterns(comparisons: DataFrame) -> PatternCounts:
    return {
        tuple(row[:-1]): row[-1]
        for row in comparisons.groupBy(*COMPARISON_LEVELS)
        .count()
        .orderBy(*COMPARISON_LEVELS)
        .collect()
    }


def _estimate_level_probabilities(pattern_counts: PatternCounts) -> LevelProbabilities:
    """Estimate each level's probability among pairs where its field is non-null, with add-0.5 smoothing to avoid zeros."""
    counts = Counter(
        {
            (field, level): 0.5
            for field, levels in COMPARISON_LEVELS.items()
            for level in levels
        }
    )
    for pattern, pair_count in pattern_counts.items():
        counts.update(
            {
                key: pair_count
                for key in zip(COMPARISON_LEVELS, pattern, strict=True)
                if key in counts
            }
        )
    field_totals = {
        field: sum(counts[field, level] for level in levels)
        for field, levels in COMPARISON_LEVELS.items()
    }
    return {
        (field, level): pair_count / field_totals[field]
        for (field, level), pair_count in counts.items()
    }


def _fit_em(
    candidate_counts: PatternCounts,
    random_pair_counts: PatternCounts,
    record_count: int,
) -> MatchModel:
    """Fit the model by EM, alternately updating its parameters and the expected match counts."""
    total_pairs = max(record_count * (record_count - 1) / 2, 1)
    match_counts = candidate_counts
    for _ in range(EM_ITERATIONS):
        model = MatchModel(
            _estimate_level_probabilities(match_counts),
            _estimate_level_probabilities(random_pair_counts),
            (sum(match_counts.values()) + 0.5) / total_pairs,
        )
        match_counts = {
            pattern: pair_count * model.probability(pattern)
            for pattern, pair_count in candidate_counts.items()
        }
    return model


def train_match_model(
    customers: DataFrame, max_customers_per_value: int = MAX_CUSTOMERS_PER_VALUE
) -> tuple[MatchModel, DataFrame]:
    """Fit the model on silver customers and return it with the candidate pairs and their comparison levels.

    An email or phone shared by more than `max_customers_per_value` customers is a placeholder and treated as missing.
    """
    records = _normalize_records(customers, max_customers_per_value)
    record_count = records.count()
    id_columns = F.col("id_a").alias("customer_id_a"), F.col("id_b").alias(
        "customer_id_b"
    )
    comparisons = _generate_candidate_pairs(records).select(
        *id_columns, *_compare_fields()
    )
    candidate_counts, random_pair_counts = together(
        customers.sparkSession,
        lambda: _count_patterns(comparisons),
        lambda: _count_patterns(
            _sample_random_pairs(records, record_count).select(*_compare_fields())
        ),
    )
    return _fit_em(candidate_counts, random_pair_counts, record_count), comparisons


def score_customer_matches(
    customers: DataFrame, max_customers_per_value: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Return candidate duplicate customer pairs with their comparison levels and match probability."""
    model, comparisons = train_match_model(customers, max_customers_per_value)
    return model.score(comparisons)


def match_weights(
    customers: DataFrame, max_customers_per_value: int = MAX_CUSTOMERS_PER_VALUE
) -> DataFrame:
    """Return the learned match weight, in bits, for each field and comparison level."""
    model, _ = train_match_model(customers, max_customers_per_value)
    rows = [
        (*key, rate, model.strangers[key], model.weight(*key))
        for key, rate in model.same_person.items()
    ]
    schema = "field string, level string, same_person_rate double, stranger_rate double, weight double"
    return create_local_dataframe(customers.sparkSession, rows, schema)
