"""Detect transactions that pass format validation but are anomalous for their account.

A transaction's amount, sign, channel and merchant are each scored against the account's other transactions
(leave-one-out), so an outlier cannot mask itself by skewing the profile. All scores are surprisals: the negative log
probability of an observation at least as rare. Accounts with little history are smoothed towards a bank-wide prior.
Profiles hold only sums and counts, so fitting them is a plain aggregation even for high-volume accounts.
"""

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.operators.aggregate import sum_measures, aggregate_by
from countinghouse.operators.joins import lookup_join, bloom_prefilter
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.scratch import materialize

CATEGORICAL_FEATURES = ("sign", "channel", "merchant")
# Weight of the bank-wide amount prior, as a pseudo-count of the account's own transactions.
PRIOR_WEIGHT = 10
# Bounds on the estimated prior weight of a categorical feature. The weight is low when accounts behave consistently.
CATEGORY_PRIOR_BOUNDS = (0.02, 1000.0)
# Floor on the standard deviation of log amounts, so tiny differences in a low-variance type do not look extreme.
MIN_STDDEV = 0.1
# In nats: a probability of 1 in 1,000, roughly the maximum false positive rate per feature.
DEFAULT_THRESHOLD = math.log(1000)
# Surprisals are rounded to this many decimal places, both for output and for comparison with the threshold.
DECIMALS = 3


def _normalize_label(col_name: str) -> Column:
    return F.coalesce(upper(F.regexp_replace(col_name, r"^\h+|\h+$", "")), F.lit(""))


def _prepare_features(transactions: DataFrame) -> DataFrame:
    """Return valid transactions with their features, including `size`: the z-score of the log amount by type."""
    valid_df = transactions.filter("is_valid_account").dropna(
        subset=["transaction_date", "amount"]
    )
    features = {
        "account": upper("account_id"),
        "type": _normalize_label("transaction_type"),
        "sign": F.when(F.col("amount") < 0, "-").otherwise("+"),
        "channel": _normalize_label("transaction_channel"),
        "merchant": _normalize_label("merchant_name"),
        "log_amount": F.log1p(F.abs("amount")),
    }
    # Partitioning by account lets partial aggregation shrink later shuffles. Rebalancing splits skewed accounts.
    features_df = materialize(
        valid_df.drop("is_valid_account")
        .hint("rebalance", "account_id")
        .withColumns(features)
    )
    stddev = F.greatest(F.stddev_pop("log_amount"), F.lit(MIN_STDDEV))
    type_stats = materialize(
        aggregate_by(
            features_df, "type", type_mean=F.avg("log_amount"), type_spread=stddev
        )
    )
    joined_df = lookup_join(
        features_df, type_stats, ["type"], spread_by="transaction_id"
    )
    return joined_df.withColumn(
        "size", (F.col("log_amount") - F.col("type_mean")) / F.col("type_spread")
    )


def _estimate_prior_weights(
    category_counts: DataFrame, global_shares: DataFrame
) -> DataFrame:
    """Estimate each feature's Dirichlet prior weight from how often values match within an account versus bank-wide."""
    count = F.col("uses").cast("double")
    match_prob = F.try_divide(
        F.sum(count * (count - 1)), F.sum(count) * (F.sum(count) - 1)
    )
    within_df = aggregate_by(
        aggregate_by(category_counts, "aspect", "account", alike=match_prob),
        "aspect",
        within=F.avg("alike"),
    )
    joined_df = within_df.join(
        aggregate_by(global_shares, "aspect", across=F.sum(F.pow("share", 2))), "aspect"
    )
    min_weight, max_weight = map(F.lit, CATEGORY_PRIOR_BOUNDS)
    estimate = F.when(
        F.col("within") > F.col("across"),
        (1 - F.col("within")) / (F.col("within") - F.col("across")),
    )
    return joined_df.select(
        "aspect", F.greatest(F.least(estimate, max_weight), min_weight).alias("prior")
    )


def _count_categories(features_df: DataFrame) -> DataFrame:
    """Count occurrences (`uses`) by categorical feature (`aspect`), `account` and `value`, ignoring missing values."""
    unpivoted_df = features_df.unpivot(
        "account", CATEGORICAL_FEATURES, "aspect", "value"
    ).filter(F.col("value") != "")
    return materialize(
        aggregate_by(unpivoted_df, "aspect", "account", "value", uses=F.count("*"))
    )


def _compute_category_surprisal(category_counts: DataFrame) -> DataFrame:
    """Compute the surprisal for each (`aspect`, `account`, `uses`) in the output of `_count_categories`.

    All occurrences of the scored value are left out, so repeat payments to an unusual merchant do not mask each other.
    The tail probability covers the account's other values that are no more frequent, plus all its unseen values.
    """
    # Both broadcast tables have only one row per feature.
    global_counts = aggregate_by(
        category_counts, "aspect", "value", **sum_measures("uses")
    )
    global_counts = global_counts.join(
        F.broadcast(aggregate_by(category_counts, "aspect", all_uses=F.sum("uses"))),
        "aspect",
    )
    global_shares = materialize(
        global_counts.select(
            "aspect", "value", (F.col("uses") / F.col("all_uses")).alias("share")
        )
    )

    # An account with n transactions has fewer than sqrt(2n) distinct counts, which bounds its window partition size.
    joined_df = lookup_join(
        category_counts, global_shares, ["aspect", "value"], spread_by="account"
    )
    count_groups = aggregate_by(
        joined_df,
        "aspect",
        "account",
        "uses",
        together=F.sum("uses"),
        share=F.sum("share"),
    )
    window = Window.partitionBy("aspect", "account")
    count = F.col("uses")
    prior = F.col("prior")
    tail_count = F.sum("together").over(window.orderBy(count)) - count
    tail_share = F.greatest(
        1 - F.sum("share").over(window.orderBy(count.desc())), F.lit(0.0)
    ) + F.col("share")
    tail_prob = (tail_count + count * prior * tail_share) / (
        F.sum("together").over(window) - count + prior
    )
    scores_df = count_groups.join(
        F.broadcast(_estimate_prior_weights(category_counts, global_shares)), "aspect"
    ).select("aspect", "account", "uses", (-F.log(tail_prob)).alias("surprise"))
    return materialize(scores_df.filter(F.col("surprise") > 0))


def _score_amount(z_score: Column) -> tuple[Column, Column]:
    """Return the account's smoothed leave-one-out mean and the surprisal of a transaction with this `z_score`."""
    effective_count = F.col("uses") - 1 + PRIOR_WEIGHT
    mean = (F.col("size_sum") - z_score) / effective_count
    variance = (
        F.col("size_squares") - z_score**2 + PRIOR_WEIGHT
    ) / effective_count - mean**2
    return mean, (z_score - mean) ** 2 / (2 * variance)


def _filter_candidate_accounts(
    threshold: float, account_stats: DataFrame, category_scores: DataFrame
) -> DataFrame:
    """Return the accounts with a surprisal that may round to `threshold` or more.

    Amount surprisal grows with distance from the account mean, so only the minimum and maximum need checking.
    """
    cutoff = threshold - 10**-DECIMALS
    has_amount_outlier = (
        F.greatest(
            *(_score_amount(F.col(col_name))[1] for col_name in ("smallest", "largest"))
        )
        >= cutoff
    )
    category_outliers = category_scores.filter(F.col("surprise") >= cutoff)
    return materialize(
        account_stats.filter(has_amount_outlier)
        .select("account")
        .union(category_outliers.select("account"))
    )


def _build_account_profiles(
    features_df: DataFrame,
    account_stats: DataFrame,
    category_counts: DataFrame,
    category_scores: DataFrame,
) -> DataFrame:
    """Return category surprisals and amount statistics for each account and combination of categorical values."""
    keys_df = materialize(
        features_df.select("account", *CATEGORICAL_FEATURES).distinct()
    )
    value_scores = materialize(
        lookup_join(
            category_counts,
            category_scores,
            ["aspect", "account", "uses"],
            spread_by="value",
            how="inner",
        )
    )
    profiles = keys_df.select(
        "account",
        *CATEGORICAL_FEATURES,
        F.xxhash64(*CATEGORICAL_FEATURES).alias("combination"),
    )
    for feature in CATEGORICAL_FEATURES:
        feature_scores = value_scores.filter(F.col("aspect") == feature).select(
            "account", "value", "surprise"
        )
        feature_scores = feature_scores.toDF("account", feature, f"{feature}_surprise")
        profiles = lookup_join(
            profiles,
            feature_scores,
            ["account", feature],
            spread_by="combination",
            keys_like=keys_df,
        )
    return lookup_join(
        profiles, account_stats, ["account"], spread_by="combination", keys_like=keys_df
    )


def score_transactions(
    transactions: DataFrame, threshold: float | None = None
) -> DataFrame:
    """Score each valid silver transaction by the surprisal, in nats, of its amount, sign, channel and merchant.

    `anomaly_score` is the largest of the four and `reason` names that feature. `typical_amount` is the account's usual
    amount for the transaction type. If `threshold` is set, only transactions at or above it are returned. All rows
    still contribute to the statistics and all accounts are checked, but accounts below it skip the profile join.
    """
    features_df = _prepare_features(transactions)
    moments = {
        "uses": F.count("*"),
        "size_sum": F.sum("size"),
        "size_squares": F.sum(F.pow("size", 2)),
    }
    account_stats = materialize(
        aggregate_by(
            features_df,
            "account",
            **moments,
            smallest=F.min("size"),
            largest=F.max("size"),
        )
    )
    category_counts = _count_categories(features_df)
    category_scores = _compute_category_surprisal(category_counts)
    tables = [features_df, account_stats, category_counts, category_scores]
    if threshold is not None:
        candidate_accounts = _filter_candidate_accounts(
            threshold, account_stats, category_scores
        )
        tables = [
            bloom_prefilter(table, "account", candidate_accounts) for table in tables
        ]
    joined_df = lookup_join(
        tables[0],
        _build_account_profiles(*tables),
        ["account", *CATEGORICAL_FEATURES],
        spread_by="transaction_id",
    )

    mean_z_score, amount_surprisal = _score_amount(F.col("size"))
    surprisals = {
        "amount": amount_surprisal,
        **{
            feature: F.coalesce(f"{feature}_surprise", F.lit(0.0))
            for feature in CATEGORICAL_FEATURES
        },
    }
    scored_df = joined_df.select(
        *[name for name in transactions.columns if name != "is_valid_account"],
        F.round(
            F.expm1(F.col("type_mean") + mean_z_score * F.col("type_spread")), 2
        ).alias("typical_amount"),
        *[
            F.round(surprisal, DECIMALS).alias(f"{feature}_surprise")
            for feature, surprisal in surprisals.items()
        ],
    )
    score_structs = [
        F.struct(F.col(f"{name}_surprise").alias("nats"), F.lit(name).alias("aspect"))
        for name in surprisals
    ]
    scored_df = scored_df.withColumns(
        {
            "anomaly_score": F.greatest(*score_structs)["nats"],
            "reason": F.greatest(*score_structs)["aspect"],
        }
    )
    return (
        scored_df
        if threshold is None
        else scored_df.filter(F.col("anomaly_score") >= threshold)
    )


def unusual_transactions(
    wh: Warehouse, threshold: float = DEFAULT_THRESHOLD
) -> DataFrame:
    """Return transactions with an `anomaly_score` at or above `threshold`, for analyst review."""
    return score_transactions(wh.whole_silver("transactions"), threshold)
