"""Assign sequential keys from 1 to N to a large table without moving it into a single partition.

Both operators split the rows into ordered groups, number the rows within each group and add the total row count
of all preceding groups as an offset.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.operators.packed import PARTITION_COLUMN, repartition_packed
from countinghouse.sources.scratch import materialize

# The bits of `monotonically_increasing_id` that hold the row offset within a partition.
_PARTITION_OFFSET_MASK = 2**33 - 1


def _group_row_offset(group_column: str) -> Column:
    return F.sum("_rows").over(Window.orderBy(group_column)) - F.col("_rows")


def with_surrogate_key(
    df: DataFrame,
    key_column: str,
    natural_key: Column,
    bucket_digits: int = 3,
    packed_parts: int | None = None,
) -> DataFrame:
    """Add a sequential surrogate key, ordered by the MD5 bucket of the unique `natural_key` and then by that key.

    The keys depend only on the set of natural keys, so they are deterministic across clusters, partitionings and
    retries. Evaluation is lazy. A bucket is the first `bucket_digits` hex digits of the hash, so three give 4,096
    buckets. That bounds both the parallelism and the size of the broadcast offsets; changing it changes every key.

    With `packed_parts`, the rows are shuffled as compressed blocks and get the same keys; see `operators.packed`.
    """
    bucket = F.substring(F.md5(natural_key), 1, bucket_digits)
    if packed_parts:
        partition_id = F.shiftright(
            F.conv(bucket, 16, 10).cast("long") * packed_parts, 4 * bucket_digits
        ).cast("int")
        return _assign_row_numbers_packed(
            df.withColumn(PARTITION_COLUMN, partition_id),
            key_column,
            packed_parts,
            _bucket=bucket,
            _natural=natural_key,
        )
    row_counts = df.groupBy(bucket.alias("_bucket")).agg(F.count("*").alias("_rows"))
    offsets = row_counts.select(
        "_bucket", _group_row_offset("_bucket").alias("_offset")
    )
    # Recompute the bucket and natural key after the shuffle to avoid shuffling extra columns.
    return (
        df.repartition(bucket)
        .withColumn("_bucket", bucket)
        .withColumn(
            key_column,
            F.row_number().over(Window.partitionBy("_bucket").orderBy(natural_key)),
        )
        .join(F.broadcast(offsets), "_bucket", "left")
        .withColumn(key_column, F.col("_offset") + F.col(key_column))
        .drop("_bucket", "_offset")
    )


def _assign_row_numbers_packed(
    df: DataFrame, key_column: str, num_partitions: int, **sort_keys: Column
) -> DataFrame:
    """Assign row numbers ordered by `PARTITION_COLUMN` and then by `sort_keys`."""
    row_counts = df.groupBy(PARTITION_COLUMN).agg(F.count("*").alias("_rows"))
    offsets = row_counts.select(
        PARTITION_COLUMN, _group_row_offset(PARTITION_COLUMN).alias("_offset")
    )
    return (
        repartition_packed(df, num_partitions)
        .withColumns(sort_keys)
        .sortWithinPartitions(*sort_keys)
        .withColumn(
            key_column,
            F.monotonically_increasing_id().bitwiseAND(_PARTITION_OFFSET_MASK) + 1,
        )
        .join(F.broadcast(offsets), PARTITION_COLUMN, "left")
        .withColumn(key_column, F.col("_offset") + F.col(key_column))
        .drop(PARTITION_COLUMN, "_offset", *sort_keys)
    )


def with_ordered_key(df: DataFrame, key_column: str, natural_key: str) -> DataFrame:
    """Add a sequential key in ascending order of the unique `natural_key`.

    Range boundaries are resampled on every evaluation, so the sorted rows are materialized once and reused for both
    counting and numbering. The broadcast offsets have one row per shuffle partition.
    """
    sorted_df = df.repartitionByRange(natural_key).sortWithinPartitions(natural_key)
    indexed_df = materialize(
        sorted_df.withColumns(
            {
                "_range": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )
    partition_stats = indexed_df.groupBy("_range").agg(
        F.count("*").alias("_rows"), F.min("_place").alias("_first")
    )
    offsets = partition_stats.select(
        "_range", (_group_row_offset("_range") - F.col("_first") + 1).alias("_offset")
    )
    return indexed_df.join(F.broadcast(offsets), "_range").select(
        *df.columns, (F.col("_place") + F.col("_offset")).alias(key_column)
    )
