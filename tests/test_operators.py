"""Tests comparing DataFrame operators with brute-force results on inputs with skewed keys."""

import random
from datetime import date, timedelta
from functools import cache
from itertools import pairwise

import pytest
from pyspark.sql import functions as F

from countinghouse.operators import similarity
from countinghouse.operators.aggregate import (
    combine_scalar_results,
    summarize_children,
    aggregate_ignoring_case,
)
from countinghouse.operators.components import connected_components
from countinghouse.operators.constraints import (
    ConstraintViolation,
    check_constraints,
    require_primary_key,
)
from countinghouse.operators.dedupe import keep_first
from countinghouse.operators.joins import fits_broadcast, lookup_join, bloom_prefilter
from countinghouse.operators.keys import with_ordered_key, with_surrogate_key
from countinghouse.operators.pairs import cross_join_within_buckets
from countinghouse.operators.ranges import join_within_days
from countinghouse.sources.scratch import create_local_dataframe
from tests.comparison import collect_sorted_rows


@pytest.fixture
def wide_spark(spark):
    """Return a session with automatic broadcast joins and AQE partition coalescing disabled."""
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    return session


@pytest.mark.parametrize("partitions", [1, 7])
def test_deduplication_is_independent_of_partitioning(spark, partitions):
    df = spark.range(100).select(
        (F.col("id") % 3).alias("key"), (-F.col("id")).alias("place")
    )
    assert collect_sorted_rows(
        keep_first(df.repartition(partitions), ["key"], "place")
    ) == [(0, -99), (1, -97), (2, -98)]


@pytest.mark.parametrize("how", ["left", "inner"])
@pytest.mark.parametrize("busy_key", [7, None])
def test_lookup_join_distributes_skewed_key_without_losing_rows(
    wide_spark, how, busy_key
):
    key = F.when(F.col("id") % 2 == 0, F.lit(busy_key).cast("bigint")).otherwise(
        F.col("id") % 5000
    )
    skewed_df = wide_spark.range(400_000).withColumn("key", key)
    lookup_df = wide_spark.range(4000).select(
        F.col("id").alias("key"), (F.col("id") * 10).alias("value")
    )

    joined_df = lookup_join(skewed_df, lookup_df, ["key"], spread_by="id", how=how)

    checksum_aggs = F.count("*"), F.bit_xor(F.xxhash64("id", "key", "value"))
    assert (
        joined_df.agg(*checksum_aggs).first()
        == skewed_df.join(lookup_df, "key", how).agg(*checksum_aggs).first()
    )
    partition_sizes = [
        row[1]
        for row in joined_df.groupBy(F.spark_partition_id())
        .agg(*checksum_aggs)
        .collect()
    ]
    assert max(partition_sizes) < 0.2 * sum(partition_sizes)


def test_only_small_tables_pass_broadcast_check(spark, shuffling_spark):
    small_df = spark.range(1000)
    assert fits_broadcast(small_df.join(small_df, "id").join(small_df, "id"))
    assert not fits_broadcast(spark.range(10**9))
    assert not fits_broadcast(shuffling_spark.range(1))


def test_bloom_prefilter_has_no_false_negatives_and_few_false_positives(wide_spark):
    df = wide_spark.range(300_000).select(F.col("id").cast("string").alias("key"))
    keys_df = df.filter(F.col("key").endswith("7"))
    filtered_df = bloom_prefilter(df, "key", keys_df)
    assert keys_df.exceptAll(filtered_df).isEmpty()
    assert filtered_df.count() < 30_100


def test_surrogate_keys_are_dense_and_independent_of_partitioning(wide_spark):
    ids_df = wide_spark.range(100_000).select(F.concat(F.lit("T"), "id").alias("id"))
    key_mappings = [
        dict(with_surrogate_key(ids_df.repartition(n), "key", F.col("id")).collect())
        for n in (1, 5)
    ]
    assert key_mappings[0] == key_mappings[1]
    assert sorted(key_mappings[0].values()) == list(range(1, 100_001))


def test_ordered_keys_follow_code_point_order(wide_spark):
    ids = [
        f"{prefix}{number}"
        for prefix in ("a", "Z", "é", "￮", "😀")
        for number in range(300)
    ]
    keyed_df = with_ordered_key(
        create_local_dataframe(wide_spark, [[value] for value in ids], "id string"),
        "key",
        "id",
    )
    assert dict(keyed_df.collect()) == {
        value: rank for rank, value in enumerate(sorted(ids), start=1)
    }


def test_constraints_count_each_violation_type(spark):
    values = [("a", "😀😀"), (" A", "abc"), ("a", None), (" ", "abc"), (None, "")]
    df = create_local_dataframe(spark, values, "id string, v string")
    assert tuple(check_constraints(df, "id", {"v": 2}).first()) == (5, 2, 2, 2, False)
    with pytest.raises(
        ConstraintViolation, match="missing in 2 rows and repeated in 2"
    ):
        require_primary_key(df, "id")


def test_case_insensitive_grouping_keeps_null_and_empty_distinct(spark):
    df = create_local_dataframe(
        spark, [["Online"], ["ONLINE"], ["online"], [""], [None]], "channel string"
    )
    assert set(
        collect_sorted_rows(aggregate_ignoring_case(df, "channel", n=F.count("*")))
    ) == {("ONLINE", 3), ("", 1), (None, 1)}


def test_summarize_children_avoids_join_fan_out(spark):
    parent_df = create_local_dataframe(spark, [[1], [2]], "key int")
    child_df = create_local_dataframe(
        spark, [(1, 10), (1, 20), (None, 40)], "key int, value int"
    )
    summary_df = summarize_children(
        parent_df,
        "key",
        (child_df, {"total": F.sum("value")}),
        (child_df, {"rows": F.count("*")}),
    )
    assert collect_sorted_rows(summary_df) == [(1, 30, 2), (2, 0, 0)]


def test_combine_scalar_results_preserves_nulls(spark):
    count_df = spark.range(3).agg(F.count("*").alias("n"))
    null_df = spark.range(0).agg(F.max("id").alias("m"))
    assert collect_sorted_rows(combine_scalar_results(count_df, null_df)) == [(3, None)]


def test_range_join_equals_brute_force(spark):
    rows = [
        (key, date(1969, 12, 1) + timedelta(offset))
        for key in (1, 2)
        for offset in range(0, 60, key)
    ]
    left_df = create_local_dataframe(spark, rows, "key int, a date")
    right_df = create_local_dataframe(spark, rows, "key int, b date")
    expected = [
        (key, a, b)
        for key, a in rows
        for other_key, b in rows
        if key == other_key and abs((a - b).days) <= 4
    ]
    assert sorted(
        collect_sorted_rows(
            join_within_days(left_df, "a", right_df, "b", on="key", days=4)
        )
    ) == sorted(expected)


@cache
def within_edits(a: str, b: str, edits: int) -> bool:
    while a and b and a[0] == b[0]:
        a, b = a[1:], b[1:]
    if not (a and b and edits):
        return len(a) + len(b) <= edits
    return any(
        within_edits(a[i:], b[j:], edits - 1) for i, j in ((1, 1), (0, 1), (1, 0))
    )


@pytest.mark.parametrize("max_edits", [1, 2])
def test_fuzzy_matches_equal_brute_force(spark, max_edits):
    rng = random.Random(max_edits)

    def apply_random_edits(word: str) -> str:
        for _ in range(rng.randrange(4)):
            pos = rng.randrange(len(word) + 1)
            word = (
                word[:pos] + rng.choice(["", *"aé😀"]) + word[pos + rng.randrange(2) :]
            )
        return word

    lengths = (
        1,
        5,
        18,
        similarity.SHORT_TEXT_LENGTH,
        similarity.SHORT_TEXT_LENGTH + 2,
        300,
    )
    base_words = ["".join(rng.choices("abé😀", k=length)) for length in lengths] + [
        "a" * 30
    ]
    large_block = {
        ("crowded", apply_random_edits(base_word))
        for base_word in base_words
        for _ in range(30)
    }
    large_block |= {("crowded", apply_random_edits(base_words[4])) for _ in range(400)}
    rows = sorted(
        large_block | {("small", apply_random_edits(base_words[2])) for _ in range(20)}
    )
    assert len(large_block) > similarity.SMALL_BLOCK_SIZE

    words_df = create_local_dataframe(spark, rows, "block string, word string")
    matches_df = similarity.find_fuzzy_matches(
        words_df, "word", max_edits, within=["block"]
    )

    expected = [
        (block, a, b, next(edits for edits in range(3) if within_edits(a, b, edits)))
        for block, a in rows
        for other_block, b in rows
        if block == other_block and a != b and within_edits(a, b, max_edits)
    ]
    assert (
        sorted(
            collect_sorted_rows(
                matches_df, "one.block", "one.word", "other.word", "distance"
            )
        )
        == expected
    )


def test_long_texts_with_common_prefix_yield_few_candidate_pairs(spark):
    prefix = "".join(random.Random(0).choices("abcdefgh ", k=150))
    text = F.concat(F.lit(prefix), F.sha2(F.col("id").cast("string"), 256))
    texts_df = spark.range(10_000).select(
        F.lit(0).alias("block"), "id", text.alias("text")
    )
    edited_df = texts_df.filter("id < 50").withColumns(
        {"id": F.col("id") + 10_000, "text": F.substr("text", F.lit(3))}
    )
    candidates = set(
        collect_sorted_rows(
            similarity.find_candidate_pairs(texts_df.union(edited_df), edits=2)
        )
    )
    assert candidates >= {(text_id, text_id + 10_000) for text_id in range(50)}
    assert len(candidates) < 10_000


def test_skewed_bucket_emits_each_pair_once_across_multiple_tasks(spark):
    df = spark.range(900).select((F.col("id") < 800).alias("bucket"), "id")
    pairs_df = cross_join_within_buckets(
        df.toDF("bucket", "a"), df.toDF("bucket", "b")
    ).withColumn("task", F.spark_partition_id())
    summary_df = pairs_df.agg(
        F.count("*"), F.count_distinct("a", "b"), F.count_distinct("task") > 3
    )
    assert collect_sorted_rows(summary_df) == [(650_000, 650_000, True)]


@pytest.mark.parametrize("batch_rows", [2, 10_000])
def test_connected_components_handles_chains_stars_and_pairs(spark, batch_rows):
    session = spark.newSession()
    session.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_rows)
    chain = [f"c{n:03d}" for n in range(300)]
    spokes = [f"s{n}" for n in range(300)]
    edges = [
        *pairwise(chain),
        *[("hub", spoke) for spoke in spokes],
        ("x", "y"),
        ("y", "x"),
        ("z", "z"),
    ]
    random.Random(0).shuffle(edges)

    components_df = connected_components(
        create_local_dataframe(session, edges, "a string, b string")
    )

    groups = (
        components_df.groupBy("leader")
        .agg(F.sort_array(F.collect_list("node")))
        .collect()
    )
    assert sorted(nodes for _, nodes in groups) == [
        chain,
        sorted(["hub", *spokes]),
        ["x", "y"],
        ["z"],
    ]
