"""Many-to-one joins that handle skewed join keys."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.functions.text import folded, is_filled
from countinghouse.operators.aggregate import (
    prepend_literal_columns,
    union_by_name,
    aggregate_by,
)
from countinghouse.operators.packed import MAX_PARTITIONS, PARTITION_COLUMN, join_packed
from countinghouse.sources.scratch import materialize

MATCH_ID = "match_id"

# Join keys are counted per hash bucket, which bounds the size of the counts table regardless of key cardinality.
NUM_HASH_BUCKETS = 8192
MIN_ROWS_PER_SALT = 1000
# Bloom filter size in 64-bit words. Gives a false positive rate of about 1% at ten million keys.
FILTER_WORDS = 2**21
# Approximate maximum number of ranges in a key range filter. String keys are grouped by ignoring a suffix.
MAX_KEY_RANGES = 32
_IGNORED_SUFFIX_LENGTHS = (1, 2, 3, 4, 6, 8, 12)
# Source file size above which avoiding a shuffle is worth a few extra scans of the table.
LARGE_BYTES = 16 << 20
# Target source file bytes per task, for tasks that hold all their keys in memory.
TASK_BYTES = 8 << 20


def _source_bytes(table: DataFrame) -> int:
    sources = table._jdf.queryExecution().analyzed().collectLeaves()
    return sum(sources.apply(i).stats().sizeInBytes() for i in range(sources.size()))


def is_large(table: DataFrame) -> bool:
    """Return whether the table's source files are known to exceed `LARGE_BYTES`."""
    unknown_size = (
        table.sparkSession._jsparkSession.sessionState().conf().defaultSizeInBytes()
    )
    return LARGE_BYTES < _source_bytes(table) < unknown_size


def estimate_partition_count(table: DataFrame) -> int:
    """Return a partition count for a large table that uses every core and limits tasks to about `TASK_BYTES`."""
    return max(
        _source_bytes(table) // TASK_BYTES,
        table.sparkSession.sparkContext.defaultParallelism,
    )


def repartition_by_size(
    rows: DataFrame, *keys: Column | str, sized_like: DataFrame
) -> DataFrame:
    """Repartition `rows` by `keys`, scaling the partition count with the size of `sized_like` if it is large."""
    return (
        rows.repartition(estimate_partition_count(sized_like), *keys)
        if is_large(sized_like)
        else rows.repartition(*keys)
    )


def estimate_packed_partition_count(*tables: DataFrame) -> int | None:
    """Return the partition count for a packed shuffle of these tables, or None if packing is not worthwhile."""
    num_partitions = max(
        (estimate_partition_count(table) for table in tables if is_large(table)),
        default=0,
    )
    return num_partitions if 0 < num_partitions <= MAX_PARTITIONS else None


def fits_broadcast(table: DataFrame) -> bool:
    """Whether a table is within `spark.sql.autoBroadcastJoinThreshold`, judged without running it.

    Spark estimates a join at the product of its sides, so the files behind the table are added up first: a
    table with one row per key is no larger than everything that it is made from.
    """
    threshold = (
        table.sparkSession._jsparkSession.sessionState()
        .conf()
        .autoBroadcastJoinThreshold()
    )
    return (
        _source_bytes(table) <= threshold
        or table._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        <= threshold
    )


def lookup_join(
    rows: DataFrame,
    table: DataFrame,
    on: list[str],
    *,
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    packed_parts: int | None = None,
) -> DataFrame:
    """Join `rows` ("left" or "inner") to a lookup `table` that has one row per join key `on`.

    The table is broadcast if it is small enough. Otherwise a shuffle join is used and skewed keys are salted
    by `spread_by`, a column that distinguishes rows with the same key. Detecting skew takes a pass over the
    key columns; `keys_like` can supply a cheaper DataFrame with a similar key distribution.

    With `packed_parts`, a shuffle join on a single column uses compressed blocks; see `operators.packed`.
    """
    if fits_broadcast(table):
        return rows.join(F.broadcast(table), on, how)

    bucket = F.pmod(F.xxhash64(*on), F.lit(NUM_HASH_BUCKETS))
    skewed_buckets = F.broadcast(
        _find_skewed_buckets(
            (rows if keys_like is None else keys_like).select(bucket.alias("_slot"))
        )
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.withColumn("_slot", bucket)
            .join(skewed_buckets, "_slot", "left")
            .withColumn("_salt", salt)
            .drop("_salts")
        )

    # The hash bucket goes first because Spark sorts by key prefix, and IDs tend to share the same prefix.
    salted_key = ["_slot", "_salt", *on]
    num_salts = F.coalesce("_salts", F.lit(1))
    # Derive the salt from the row's content so that a retried task sends each row to the same partition.
    salted_df = add_salt(rows, F.pmod(F.xxhash64(spread_by), num_salts)).drop("_slot")
    replicated_df = add_salt(table, F.explode(F.sequence(F.lit(0), num_salts - 1)))
    columns = [
        *on,
        *[name for name in (*rows.columns, *table.columns) if name not in on],
    ]
    if packed_parts and len(on) == 1:
        partition_id = (
            F.pmod(F.xxhash64(*on, "_salt"), F.lit(packed_parts))
            .cast("int")
            .alias(PARTITION_COLUMN)
        )
        join_inputs = salted_df.select(
            *rows.columns, partition_id
        ), replicated_df.select(*table.columns, partition_id)
        return join_packed(*join_inputs, on[0], how, packed_parts).select(columns)
    # Deduplicating tells Catalyst the keys are unique, so it can eliminate the join if no lookup column is used.
    replicated_df = replicated_df.dropDuplicates(salted_key)
    right_key_aliases = {name: f"_their_{name}" for name in salted_key}
    # Recompute the hash bucket of `rows` after the shuffle to avoid shuffling an extra column.
    left_keys = [bucket, *map(F.col, salted_key[1:])]
    join_conditions = [
        left == F.col(right)
        for left, right in zip(left_keys, right_key_aliases.values(), strict=True)
    ]
    return salted_df.join(
        replicated_df.withColumnsRenamed(right_key_aliases), join_conditions, how
    ).select(columns)


def _find_skewed_buckets(slots: DataFrame) -> DataFrame:
    """Return the hash buckets with at least twice the average row count, with one salt per multiple of the average.

    The salt counts sum to at most `NUM_HASH_BUCKETS`, so replicating the lookup side per salt at most doubles it.
    """
    avg_count = F.sum("count").over(Window.partitionBy()) / NUM_HASH_BUCKETS
    num_salts = F.floor(
        F.col("count") / F.greatest(avg_count, F.lit(MIN_ROWS_PER_SALT))
    )
    return (
        slots.groupBy("_slot")
        .count()
        .select("_slot", num_salts.alias("_salts"))
        .filter(F.col("_salts") > 1)
    )


def split_by_skew(rows: DataFrame, *keys: Column | str) -> list[DataFrame]:
    """Split a large table by key into rows in skewed buckets, left unshuffled, and the rest, repartitioned by size.

    Aggregating each by key then reduces skewed keys before the shuffle and limits the number of other keys per task.
    """
    if not is_large(rows):
        return [rows]
    bucketed_df = rows.withColumn(
        "_slot", F.pmod(F.xxhash64(*keys), F.lit(NUM_HASH_BUCKETS))
    )
    skewed_buckets = F.broadcast(_find_skewed_buckets(bucketed_df))
    skewed_df, non_skewed_df = (
        bucketed_df.join(skewed_buckets, "_slot", how).drop("_slot")
        for how in ("left_semi", "left_anti")
    )
    return [skewed_df, repartition_by_size(non_skewed_df, *keys, sized_like=rows)]


def count_by_key(keys_df: DataFrame) -> DataFrame:
    """Return each distinct row of the high-cardinality `keys_df` with its `row_count`. Null counts as a key.

    Map-side aggregation would make a task hold nearly every key it reads, so it is used only for skewed buckets.
    All other keys are counted after the shuffle, in small partitions.
    """
    splits = split_by_skew(keys_df, *keys_df.columns)
    return union_by_name(
        aggregate_by(split_df, *keys_df.columns, row_count=F.count("*"))
        for split_df in splits
    )


def find_unmatched_ids(source_ids: DataFrame, known_ids: DataFrame) -> DataFrame:
    """Return each distinct `match_id` in `source_ids`, including null, not in `known_ids`. Both may have duplicates.

    IDs are compared in small partitions. They compress so well that a join sized by shuffle bytes gives a task millions.
    """
    source_ids = source_ids.select(MATCH_ID)
    known_ids = known_ids.select(MATCH_ID)
    combined_df = prepend_literal_columns(
        count_by_key(source_ids), is_known=False
    ).union(prepend_literal_columns(count_by_key(known_ids), is_known=True))
    partitioned_df = repartition_by_size(
        combined_df, MATCH_ID, sized_like=source_ids.union(known_ids)
    )
    return (
        aggregate_by(partitioned_df, MATCH_ID, is_known=F.max("is_known"))
        .filter("NOT is_known")
        .select(MATCH_ID)
    )


def _bloom_word_and_mask(key: Column | str) -> tuple[Column, Column]:
    """Return a key's Bloom filter word index and the mask of the three bits it sets in that word."""
    key_hash = F.xxhash64(key)
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    ]
    first, second, third = (
        F.call_function("shiftleft", F.lit(1).cast("long"), position)
        for position in bit_positions
    )
    word_index = F.pmod(F.shiftright(key_hash, 18), F.lit(FILTER_WORDS))
    return word_index.alias("_word"), first.bitwiseOR(second).bitwiseOR(third)


def split_by_bloom_filter(
    table: DataFrame, key: Column | str, keys_df: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Split a table, without shuffling it, into rows whose `key` may be in `keys_df` and rows where it definitely is not.

    `keys_df` has one column of the key's type and may contain nulls. It is evaluated eagerly into a fixed-size Bloom
    filter. Rows with equal keys stay together, and the false positive rate grows with the number of keys in the filter.
    """
    word_index, mask = _bloom_word_and_mask(keys_df.columns[0])
    bloom_filter = materialize(
        keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    )
    word_index, mask = _bloom_word_and_mask(key)
    probed_df = table.select("*", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_contain = F.col("_bits").bitwiseAND(mask).eqNullSafe(mask)
    return probed_df.filter(might_contain).select(*table.columns), probed_df.filter(
        ~might_contain
    ).select(*table.columns)


def anti_join(table: DataFrame, exclude_df: DataFrame, on: list[str]) -> DataFrame:
    """Return the rows of `table` with no match in `exclude_df`. For a large table, only possible matches are shuffled."""
    if not is_large(table) or fits_broadcast(exclude_df.select(on)):
        return table.join(exclude_df, on, "left_anti").select(*table.columns)
    candidates_df, unmatched_df = split_by_bloom_filter(
        table, on[0], exclude_df.select(on[0])
    )
    return unmatched_df.unionByName(candidates_df.join(exclude_df, on, "left_anti"))


def bloom_prefilter(table: DataFrame, key: str, keys_df: DataFrame) -> DataFrame:
    """Filter a large `table`, without shuffling it, to rows whose `key` is in `keys_df` plus a few false positives.

    Use this before joining to a much smaller DataFrame that is still too large to broadcast. A fixed-size Bloom
    filter drops nearly all non-matching rows during the scan.
    """
    if fits_broadcast(table):
        return table
    word_index, mask = _bloom_word_and_mask(key)
    bloom_filter = keys_df.groupBy(word_index).agg(F.bit_or(mask).alias("_bits"))
    probed_df = table.select("*", word_index).join(F.broadcast(bloom_filter), "_word")
    return probed_df.filter(F.col("_bits").bitwiseAND(mask) == mask).select(
        *table.columns
    )


def build_key_range_filter(keys_df: DataFrame, key: str) -> Column:
    """Build a range predicate covering all string keys in `keys_df`, so that Parquet can skip most of a sorted table.

    Keys that differ only in their suffix form one range, so an old outlier key adds its own small range instead of
    widening the range of recent keys.
    """

    def key_prefix(suffix_length: int) -> Column:
        return F.left(key, F.length(key) - suffix_length)

    def build_predicate(ranges: list) -> Column:
        in_bounds = F.col(key).between(ranges[0][0], max(upper for _, upper in ranges))
        mid = len(ranges) // 2
        return (
            in_bounds & (build_predicate(ranges[:mid]) | build_predicate(ranges[mid:]))
            if mid
            else in_bounds
        )

    prefix_counts = keys_df.agg(
        *[
            F.approx_count_distinct(key_prefix(length), 0.25)
            for length in _IGNORED_SUFFIX_LENGTHS
        ]
    ).first()
    prefixes = [
        key_prefix(length)
        for length, count in zip(_IGNORED_SUFFIX_LENGTHS, prefix_counts, strict=True)
        if count <= MAX_KEY_RANGES
    ]
    ranges = sorted(
        row[-2:]
        for row in keys_df.dropna()
        .groupBy(prefixes[:1])
        .agg(F.min(key), F.max(key))
        .collect()
    )
    return build_predicate(ranges) if ranges else F.lit(False)


def normalize_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the trimmed, upper-cased IDs as `match_id`, dropping null and blank values."""
    return df.filter(is_filled(id_column)).select(folded(id_column).alias(MATCH_ID))


def get_distinct_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Return the distinct normalized IDs as `match_id`."""
    return normalize_ids(df, id_column).distinct()


def lookup_by_id(
    rows: DataFrame,
    id_column: str,
    table: DataFrame,
    *,
    spread_by: str,
    how: str = "left",
    keys_like: DataFrame | None = None,
    packed_parts: int | None = None,
    keep_id: bool = True,
) -> DataFrame:
    """Run `lookup_join` on the normalized `id_column` against a table that has one row per `match_id`.

    If `keep_id` is false, `id_column` is dropped before the join so that only its normalized form is shuffled.
    """
    normalized_id = folded(id_column).alias("_named")
    rows = rows.select("*", normalized_id)
    table = table.withColumnRenamed(MATCH_ID, "_named")
    rows = rows if keep_id else rows.drop(id_column)
    keys_like = None if keys_like is None else keys_like.select(normalized_id)
    return lookup_join(
        rows,
        table,
        ["_named"],
        spread_by=spread_by,
        how=how,
        keys_like=keys_like,
        packed_parts=packed_parts,
    ).drop("_named")


def flag_known_ids(
    rows: DataFrame,
    id_column: str,
    ids: DataFrame,
    flag_column: str,
    *,
    spread_by: str,
    keys_like: DataFrame | None = None,
    packed_parts: int | None = None,
) -> DataFrame:
    """Add `flag_column`: true if `id_column` is among the distinct `ids`, false if it is unmatched or null."""
    known_ids = ids.select(MATCH_ID, F.lit(True).alias(flag_column))
    flagged_df = lookup_by_id(
        rows,
        id_column,
        known_ids,
        spread_by=spread_by,
        keys_like=keys_like,
        packed_parts=packed_parts,
    )
    return flagged_df.fillna({flag_column: False})


def find_unmatched_keys(child: DataFrame, parent: DataFrame, key: str) -> DataFrame:
    """Return the non-null keys of `child` that are missing from `parent`, each with its `row_count` in `child`."""
    counts = (
        child.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(F.count("*").alias("row_count"))
    )
    return counts.join(parent, key, "left_anti")
