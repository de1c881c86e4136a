"""Duplicate customer detection by fuzzy name matching, blocked on birth date and city."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from countinghouse.functions.text import upper
from countinghouse.operators.aggregate import aggregate_by
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.pairs import TILE_SIZE
from countinghouse.operators.similarity import find_fuzzy_matches
from countinghouse.sources.scratch import materialize

BLOCKING_COLUMNS = ["date_of_birth", "city"]


def similar_customer_pairs(customers: DataFrame, max_edits: int = 2) -> DataFrame:
    """Return each likely duplicate pair of silver customers once, with the edit distance between their full names.

    Fuzzy matching runs on distinct names, and the results are joined back to customers. Customers with identical
    names are salted into tiles to spread pair generation across tasks.
    """
    full_name = upper(F.concat("first_name", F.lit(" "), "last_name")).alias("name")
    records = customers.filter(F.col("city") != "").select(
        *BLOCKING_COLUMNS, full_name, "customer_id", "postcode"
    )
    records = materialize(records.dropna(subset=[*BLOCKING_COLUMNS, "name"]))

    name_counts = aggregate_by(
        records,
        *BLOCKING_COLUMNS,
        "name",
        namesakes=F.count("*"),
        tiles=F.ceil(F.count("*") / TILE_SIZE),
    )
    with_tile_counts = lookup_join(
        records,
        name_counts.filter("tiles > 1"),
        [*BLOCKING_COLUMNS, "name"],
        spread_by="customer_id",
    )

    def explode_tiles(tile_count_col: str) -> Column:
        return F.explode(F.sequence(F.lit(0), F.col(tile_count_col) - 1))

    def build_join_side(side: str) -> DataFrame:
        tile = F.pmod(F.xxhash64("customer_id"), F.coalesce("tiles", F.lit(1)))
        customer = F.struct(
            upper("customer_id").alias("order"), "customer_id", "postcode"
        )
        return with_tile_counts.select(
            *BLOCKING_COLUMNS,
            F.col("name").alias(f"name_{side}"),
            tile.alias(f"tile_{side}"),
            customer.alias(side),
        )

    row_struct = F.struct("*")
    exact_matches = (
        name_counts.filter("namesakes > 1")
        .select(row_struct, row_struct, F.lit(0))
        .toDF("one", "other", "distance")
    )
    # Set the partition count explicitly, or AQE would coalesce the small partitions before the last join fans out.
    num_partitions = int(
        customers.sparkSession.conf.get("spark.sql.shuffle.partitions")
    )
    pairs = (
        find_fuzzy_matches(name_counts, "name", max_edits, within=BLOCKING_COLUMNS)
        .unionByName(exact_matches)
        .select("one.*", "other", "distance")
        .withColumns({"name_a": F.col("name"), "name_b": F.col("other.name")})
        .withColumn("tile_a", explode_tiles("tiles"))
        .withColumn("tile_b", explode_tiles("other.tiles"))
        .join(build_join_side("a"), [*BLOCKING_COLUMNS, "name_a", "tile_a"])
        .repartition(num_partitions, *BLOCKING_COLUMNS, "name_b", "tile_b")
        .join(build_join_side("b"), [*BLOCKING_COLUMNS, "name_b", "tile_b"])
        .filter(F.col("a.order") < F.col("b.order"))
    )
    same_postcode = (F.col("a.postcode") == F.col("b.postcode")) & (
        F.col("a.postcode") != ""
    )
    return pairs.select(
        F.col("a.customer_id").alias("customer_id_a"),
        F.col("b.customer_id").alias("customer_id_b"),
        F.col("distance").alias("name_distance"),
        F.coalesce(same_postcode, F.lit(False)).alias("same_postcode"),
    )
