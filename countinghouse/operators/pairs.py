"""Generate all pairs within each bucket, distributing large buckets across tasks."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from countinghouse.operators.aggregate import union_by_name, aggregate_by
from countinghouse.operators.joins import lookup_join

# Each side of a bucket is divided into splits of about this many rows. Each pair of splits (a tile) has its own join key.
TILE_SIZE = 256


def cross_join_within_buckets(left: DataFrame, right: DataFrame) -> DataFrame:
    """Pair every `a` in `left` with every `b` in `right` that has the same `bucket`."""
    split_count_exprs = {
        f"parts_{side}": F.ceil(F.count(side) / TILE_SIZE) for side in "ab"
    }
    split_counts = aggregate_by(
        union_by_name([left, right]), "bucket", **split_count_exprs
    ).filter("parts_a * parts_b > 1")
    # Set the partition count explicitly, or Spark would coalesce the small partitions before the join expands them.
    num_partitions = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    tile_key = ["bucket", "part_a", "part_b"]

    def partition_by_tile(df: DataFrame, side: str, other_side: str) -> DataFrame:
        with_split_counts = lookup_join(
            df, split_counts, ["bucket"], spread_by=side
        ).fillna(1, list(split_count_exprs))
        split_id = F.pmod(F.xxhash64(side), F.col(f"parts_{side}")).alias(
            f"part_{side}"
        )
        other_split_id = F.explode(
            F.sequence(F.lit(0), F.col(f"parts_{other_side}") - 1)
        ).alias(f"part_{other_side}")
        return with_split_counts.select(
            "bucket", side, split_id, other_split_id
        ).repartition(num_partitions, *tile_key)

    return (
        partition_by_tile(left, "a", "b")
        .join(partition_by_tile(right, "b", "a"), tile_key)
        .select("a", "b")
    )
