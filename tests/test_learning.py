"""Test models against NumPy baselines and known ground truth. All injected customers and transactions are synthetic."""

import random
import string
from datetime import date, timedelta

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from countinghouse.identity import matching
from countinghouse.identity.queries import learned_customer_matching
from countinghouse.learning import queries, risk
from countinghouse.learning.anomalies import unusual_transactions
from countinghouse.learning.classifier import train_and_score
from countinghouse.learning.segments import SEGMENT_FEATURES, with_segments
from countinghouse.plans.warehouse import Warehouse
from countinghouse.sources.scratch import create_local_dataframe
from tests.comparison import (
    assert_matches_sql,
    assert_same_table,
    collect_sorted_rows,
    run_sql,
)
from tests.made_up import make_warehouse


def auc(labels: pd.Series, scores) -> float:
    is_positive = labels.to_numpy(bool)
    ranks = pd.Series(np.asarray(scores)).rank().to_numpy()
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def baseline_auc(
    pdf: pd.DataFrame,
    label_col: str,
    numeric_cols: list[str],
    categorical_cols: list[str],
) -> float:
    """Return the test-set AUC of a baseline logistic regression fitted with Newton's method."""
    train_mask = ~pdf.is_test.to_numpy()
    features = pdf[numeric_cols].astype(float)
    features = (
        (features - features[train_mask].mean()) / features[train_mask].std()
    ).fillna(0)
    dummies = [pd.get_dummies(pdf[name].str.upper()) for name in categorical_cols]
    x = np.column_stack([np.ones(len(pdf)), features, *dummies]).astype(float)
    x_train = x[train_mask]
    y_train = pdf[label_col].to_numpy(float)[train_mask]
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        probabilities = (1 + np.tanh(x_train @ weights / 2)) / 2
        hessian = x_train.T * (
            probabilities * (1 - probabilities)
        ) @ x_train + 1e-3 * np.eye(len(weights))
        weights += np.linalg.solve(
            hessian, x_train.T @ (y_train - probabilities) - 1e-3 * weights
        )
    return auc(pdf[label_col][~train_mask], x[~train_mask] @ weights)


@pytest.mark.parametrize(
    ("predict", "label", "numbers", "categories"),
    [
        (
            risk.predict_churn,
            "churned",
            ["days_inactive", "transaction_count", "complaint_count"],
            [],
        ),
        (
            risk.predict_defaults,
            "defaulted",
            ["interest_rate", "loan_amount", "annual_income"],
            ["loan_type", "employment_status"],
        ),
    ],
)
def test_holdout_auc_is_comparable_to_logistic_regression_baseline(
    spark, data_dir, predict, label, numbers, categories
):
    scores = predict(Warehouse.over_landed(spark, str(data_dir / "sf0.1")))
    labeled_pdf = scores.rows.toPandas().dropna(subset=label)
    holdout_pdf = labeled_pdf[labeled_pdf.is_test]
    actual_auc = auc(holdout_pdf[label], holdout_pdf.iloc[:, -1])
    assert scores.test_auc == pytest.approx(actual_auc, abs=0.002)
    assert actual_auc >= max(
        baseline_auc(labeled_pdf, label, numbers, categories) - 0.02, 0.55
    )


@pytest.mark.parametrize(
    ("predict", "inputs"),
    [(risk.predict_churn, "churn_examples"), (risk.predict_defaults, "loan_examples")],
)
def test_features_match_sql_and_all_dirty_rows_are_scored(
    shuffling_spark, messy_dir, predict, inputs
):
    scored_df = predict(Warehouse.over_landed(shuffling_spark, messy_dir)).rows
    assert_matches_sql(scored_df.drop(scored_df.columns[-1]), messy_dir, inputs)
    assert all(0 <= row[-1] <= 1 for row in scored_df.collect())


def test_classifier_fits_high_cardinality_categorical_feature(spark):
    rng = np.random.default_rng(0)
    categories = rng.integers(300, size=16_000)
    labels = rng.random(len(categories)) < rng.uniform(0.02, 0.98, 300)[categories]
    pdf = pd.DataFrame(
        {
            "kind": categories.astype(str),
            "x": rng.random(len(categories)),
            "outcome": labels,
        }
    )
    pdf["is_test"] = pdf.index % 5 == 0
    scores = train_and_score(
        spark.createDataFrame(pdf), "outcome", "p", ["x"], ["kind"]
    )
    assert scores.test_auc >= baseline_auc(pdf, "outcome", ["x"], ["kind"]) - 0.01
    assert scores.rows.schema["p"].metadata == {"test_auc": scores.test_auc}


def train_and_collect_scores(spark, rows) -> list[float]:
    examples_df = create_local_dataframe(
        spark, rows, "x int, is_test boolean, outcome boolean"
    )
    return [
        row.p
        for row in train_and_score(examples_df, "outcome", "p", ["x"])
        .rows.orderBy("x")
        .collect()
    ]


def test_holdout_labels_do_not_leak_into_scores(spark):
    train_rows = [(x, False, x > 10) for x in range(20)]
    scores, flipped_label_scores = (
        train_and_collect_scores(
            spark, [*train_rows, (30, True, label), (-9, True, not label)]
        )
        for label in (True, False)
    )
    assert scores == pytest.approx(flipped_label_scores)
    assert scores[1] < 0.1 < 0.9 < scores[-1]


def test_single_class_or_empty_training_set_yields_constant_scores(spark):
    assert (
        train_and_collect_scores(
            spark, [(1, False, True), (2, True, False), (3, False, None)]
        )
        == [1.0] * 3
    )
    assert (
        train_and_collect_scores(spark, [(1, True, True), (2, True, False)])
        == [0.5] * 2
    )


def squared_distances(points, centroids):
    return ((points[:, None] - centroids[None]) ** 2).sum(axis=2)


def best_of_ten_kmeans(points) -> float:
    costs = []
    for seed in range(10):
        centroids = np.random.default_rng(seed).choice(
            np.unique(points, axis=0), 5, replace=False
        )
        for _ in range(100):
            assignments = squared_distances(points, centroids).argmin(axis=1)
            centroids = np.array(
                [
                    points[assignments == cluster].mean(axis=0)
                    for cluster in np.unique(assignments)
                ]
            )
        costs.append(squared_distances(points, centroids).min(axis=1).sum())
    return min(costs)


@pytest.mark.parametrize("source", ["sample", "messy"])
def test_segmentation_converges_with_cost_near_kmeans_baseline(
    spark, data_dir, messy_dir, source
):
    input_dir = messy_dir if source == "messy" else str(data_dir / "sf0.01")
    result = queries.customer_segments(spark, input_dir).toArrow()
    input_cols = ["customer_id", *SEGMENT_FEATURES]
    assert_same_table(
        result.select(input_cols),
        run_sql(input_dir, "customer_summary").select(input_cols),
    )

    features = result.select(SEGMENT_FEATURES).to_pandas().to_numpy(float)
    segments = result["segment"].to_numpy() - 1
    log_features = np.sign(features) * np.log1p(np.abs(features))
    points = (log_features - log_features.mean(axis=0)) / log_features.std(axis=0)
    assert set(segments) == set(range(5))
    distances = squared_distances(
        points, np.array([points[segments == n].mean(axis=0) for n in range(5)])
    )
    assert distances[
        np.arange(len(points)), segments
    ].sum() <= 1.05 * best_of_ten_kmeans(points)
    assert (distances.argmin(axis=1) == segments).mean() >= 0.99


@pytest.mark.parametrize(
    "balances", [[7], [0, 5, 900], [0, 10**9, 10**9 + 1, 10**9 + 2, 10**9 + 3]]
)
def test_up_to_k_distinct_points_get_separate_segments(spark, balances):
    schema = ", ".join(f"{name} bigint" for name in SEGMENT_FEATURES)
    segmented_df = with_segments(
        create_local_dataframe(
            spark, [(balance, 3, 0, 0) for balance in balances] * 7, schema
        )
    )
    pairs = set(collect_sorted_rows(segmented_df, "total_balance", "segment"))
    assert sorted(segment for _, segment in pairs) == list(range(1, len(balances) + 1))


def test_k_plus_one_distinct_points_use_all_segments(spark):
    schema = ", ".join(f"{name} bigint" for name in SEGMENT_FEATURES)
    rows = [(0, 3, 0, 0)] * 50 + [(10**9 + n, 3, 0, 0) for n in range(5)]
    assert set(
        collect_sorted_rows(
            with_segments(create_local_dataframe(spark, rows, schema)), "segment"
        )
    ) == {(n,) for n in range(1, 6)}


def test_anomaly_detection_uses_per_account_baselines(spark):
    rng = random.Random(0)
    account_profiles = {
        f"A{n}": (10 ** (1 + n % 3), ["ATM", "Online"][n % 2], f"Shop {n % 5}")
        for n in range(12)
    }

    def make_transaction(
        transaction_id: str, account_id: str, multiplier: float = 1, **overrides
    ) -> dict:
        typical_amount, channel, merchant = account_profiles[account_id]
        return {
            "transaction_id": transaction_id,
            "account_id": account_id,
            "transaction_date": "2025-01-01",
            "amount": f"{typical_amount * multiplier * rng.uniform(0.7, 1.4):.2f}",
            "transaction_channel": channel,
            "merchant_name": merchant,
            **overrides,
        }

    transactions = [
        make_transaction(f"{account_id}-{n}", account_id)
        for account_id in account_profiles
        for n in range(400)
    ]
    transactions += [
        make_transaction("usual for others", "A0", multiplier=100),
        make_transaction(
            "new channel and shop",
            "A1",
            transaction_channel="ATM",
            merchant_name="Shop 4",
        ),
        make_transaction("only a new shop", "A2", merchant_name="Shop 4"),
        make_transaction("only a new channel", "A3", transaction_channel="ATM"),
        make_transaction("reversed", "A4", multiplier=-1),
        *[
            make_transaction(f"twice a new shop {n}", "A5", merchant_name="Unheard of")
            for n in (1, 2)
        ],
    ]
    wh = make_warehouse(
        spark,
        accounts=[{"account_id": account_id} for account_id in account_profiles],
        transactions=transactions,
    )
    assert collect_sorted_rows(
        unusual_transactions(wh), "transaction_id", "reason"
    ) == [
        ("new channel and shop", "channel"),
        ("only a new channel", "channel"),
        ("only a new shop", "merchant"),
        ("reversed", "sign"),
        ("twice a new shop 1", "merchant"),
        ("twice a new shop 2", "merchant"),
        ("usual for others", "amount"),
    ]


def test_anomaly_detection_has_low_false_positive_rate(spark):
    rng = random.Random(1)
    transactions = [
        {
            "transaction_id": f"T{account}-{n}",
            "account_id": f"A{account}",
            "transaction_date": "2025-01-01",
            "amount": f"{rng.lognormvariate(3 + account % 3, 0.8) * rng.choices([1, -1], [50, 1])[0]:.2f}",
            "transaction_channel": f"Channel {(account + int(rng.expovariate(1))) % 5}",
            "merchant_name": f"Shop {account + int(rng.paretovariate(1))}",
        }
        for account in range(60)
        for n in range(4000 // (account + 1))
    ]
    wh = make_warehouse(
        spark,
        accounts=[{"account_id": f"A{n}"} for n in range(60)],
        transactions=transactions,
    )
    assert unusual_transactions(wh).count() <= 0.002 * len(transactions)


@pytest.fixture(scope="module")
def register(spark):
    """Return silver customers where `D<n>` is a duplicate of `C<n>` and `H<n>` only shares its address and phone."""
    rng = random.Random(0)
    names = ["".join(rng.choices(string.ascii_lowercase, k=7)) for _ in range(120)]

    def make_customer(index: int) -> dict:
        return {
            "customer_id": f"C{index}",
            "first_name": rng.choice(names[:40]),
            "last_name": rng.choice(names[40:]),
            "date_of_birth": str(date(1950, 1, 1) + timedelta(rng.randrange(18_000))),
            "email": (
                "none@example.test" if index % 3 == 0 else f"p{index}@example.test"
            ),
            "phone_number": f"0100 {index:06d}",
            "city": f"Town {rng.randrange(8)}",
            "postcode": f"ZZ{rng.randrange(900)}",
        }

    customers = [make_customer(index) for index in range(2000)]
    for index in range(200):
        changed_fields = {
            field: make_customer(index + 5000)[field]
            for field in rng.sample(["email", "phone_number", "postcode"], 2)
        }
        typo = (
            {"last_name": customers[index]["last_name"][1:]} if index % 4 == 0 else {}
        )
        customers.append(
            customers[index] | changed_fields | typo | {"customer_id": f"D{index}"}
        )
    for index in range(200, 220):
        shared_fields = {
            field: customers[index][field]
            for field in ("phone_number", "postcode", "city")
        }
        customers.append(
            make_customer(index + 9000) | shared_fields | {"customer_id": f"H{index}"}
        )
    return make_warehouse(spark, customers=customers).silver("customers")


def test_matching_finds_injected_duplicates_but_not_household_members(register):
    matches_df = matching.score_customer_matches(register).where(F.col("is_match"))
    actual_pairs = set(
        collect_sorted_rows(matches_df, "customer_id_a", "customer_id_b")
    )
    expected_pairs = {(f"C{index}", f"D{index}") for index in range(200)}
    assert len(actual_pairs & expected_pairs) >= 0.98 * max(
        len(expected_pairs), len(actual_pairs)
    )


def test_scores_all_pairs_in_block_when_first_record_differs(spark):
    customers = [
        {"customer_id": f"C{n}", "first_name": "XAA"[n], "phone_number": "0100 123456"}
        for n in range(3)
    ]
    scored_df = matching.score_customer_matches(
        make_warehouse(spark, customers=customers).silver("customers")
    )
    assert collect_sorted_rows(scored_df, "customer_id_a", "customer_id_b") == [
        ("C0", "C1"),
        ("C0", "C2"),
        ("C1", "C2"),
    ]


def test_match_weights_are_positive_for_agreement_and_negative_for_disagreement(
    register,
):
    weights = {
        (row.field, row.level): row.weight
        for row in matching.match_weights(register).collect()
    }
    assert all(
        weights[field, levels[0]] > 0 > weights[field, "different"]
        for field, levels in matching.COMPARISON_LEVELS.items()
    )
    assert (
        weights["birth_date", "same"]
        > weights["first_name", "same"]
        > weights["home", "same_city"]
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.churn_prediction,
        queries.loan_default_prediction,
        queries.customer_segments,
        queries.unusual_transactions,
        learned_customer_matching,
    ],
)
def test_empty_tables(spark, empty_dir, query):
    assert query(spark, empty_dir).collect() == []
