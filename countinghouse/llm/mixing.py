"""Mix sources to target weights with Pareto order sampling (Rosén, 1997), using only DataFrame operations.

A source whose target is 2.3 times its size contributes two full copies of every document. The remaining 0.3 is sampled
with per-document inclusion probabilities. Documents whose probability reaches 1 are always included. The rest are
ranked by their random odds divided by their inclusion odds, and selected in that order until the sample size is
reached. Sizes are measured in words, so a source misses its target by at most half a document.
"""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from countinghouse.llm.words import word_count
from countinghouse.operators.joins import lookup_join
from countinghouse.operators.keys import with_ordered_key
from countinghouse.sources.scratch import materialize, create_local_dataframe

# Weights keyed by source name, or a list assigned round-robin to the sources sorted by name (nulls last).
Weights = Mapping[str | None, float] | Sequence[float]


def plan_mix(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Compute the number of `copies` to include in the mix for each row of `docs` (`doc_id`, `source`, `text`).

    The result also has `doc_id`, `source`, the `size` in words, and the source's `source_size` and `target`. Targets
    split `total_share` of the total word count by weight. Each is capped at `max_copies` times the source size, and
    the excess is redistributed to the other sources. A document's inclusion probability is proportional to its
    `preference`, a function of its size that may also reference other columns. The default favours full documents
    over stubs. The result is deterministic for a given `seed`.

    Null is treated as a separate source, and sources missing from `weights` get no copies. Null texts and texts with
    no words have size 0 and no copies. Duplicate rows share a random number, as do rows with a null id, and tied rows
    are all selected or all skipped. Other columns are ignored, and empty input returns an empty result.
    """
    doc_sizes = materialize(_with_word_counts(docs, preference))
    allocate_copies = _build_allocator(
        doc_sizes, weights, total_share, max_copies, seed
    )
    return allocate_copies(doc_sizes).select(
        "doc_id", "source", "size", "source_size", "target", "copies"
    )


def mix_sources(
    docs: DataFrame,
    weights: Weights,
    *,
    total_share: float = 1.0,
    max_copies: int = 3,
    preference: Callable[[Column], Column] = F.log1p,
    seed: int = 0,
) -> DataFrame:
    """Replicate each row of `docs` by its copy count from `plan_mix`, preserving all columns.

    The rows are shuffled once by hash to interleave sources and separate copies of the same document.
    """
    allocate_copies = _build_allocator(
        materialize(_with_word_counts(docs, preference)),
        weights,
        total_share,
        max_copies,
        seed,
    )
    allocated = allocate_copies(
        _with_word_counts(docs, preference, F.struct("*").alias("row"))
    )
    replicated = allocated.select(
        "row",
        F.posexplode(F.array_repeat(F.lit(seed), F.col("copies"))).alias(
            "copy", "seed"
        ),
    )
    shuffle_key = F.xxhash64("row.doc_id", "row.text", "copy", "seed")
    return (
        replicated.repartition(shuffle_key)
        .sortWithinPartitions(shuffle_key)
        .select("row.*")
    )


def _source_sort_key(source_col: str) -> Column:
    """Return a non-null key that sorts sources in code point order, nulls last."""
    return F.coalesce(F.concat(F.lit("+"), source_col), F.lit("null")).alias("key")


def _with_word_counts(
    docs: DataFrame, preference: Callable[[Column], Column], *extra_columns: Column
) -> DataFrame:
    num_words = word_count("text")
    sampling_weight = F.when(
        num_words > 0,
        F.greatest(
            F.nanvl(preference(num_words).cast("double"), F.lit(0.0)), F.lit(0.0)
        ),
    )
    columns = [
        _source_sort_key("source"),
        num_words.alias("size"),
        sampling_weight.otherwise(0.0).alias("preference"),
    ]
    return docs.select("doc_id", "source", *columns, *extra_columns)


def _build_allocator(
    doc_sizes: DataFrame,
    weights: Weights,
    total_share: float,
    max_copies: int,
    seed: int,
) -> Callable[[DataFrame], DataFrame]:
    """Return a function that adds `copies` to rows with word counts, using only one lookup row per source."""
    sources = doc_sizes.groupBy("key").agg(
        F.sum("size").alias("source_size"),
        F.sum(F.col("size") * F.col("preference")).alias("preferred_size"),
        F.ceil(F.sqrt(F.count("*"))).alias("buckets"),
    )
    sources = _with_targets(
        materialize(_with_weights(sources, weights)), total_share, max_copies
    )
    sources = sources.withColumn(
        "whole", F.coalesce(F.floor(F.try_divide("target", "source_size")), F.lit(0))
    )
    sources = sources.withColumn(
        "sample_size", F.col("target") - F.col("whole") * F.col("source_size")
    )
    sources = materialize(
        sources.join(
            _compute_sampling_cutoffs(_with_sampling_rank(doc_sizes, sources, seed)),
            "key",
            "left",
        )
    )

    is_sampled = (F.col("bucket") < F.col("last_bucket")) | (
        F.col("rank") <= F.col("last_rank")
    )
    extra_copy = F.coalesce(F.col("is_certain") | is_sampled, F.lit(False)).cast("int")
    copies = F.when(
        F.col("size") > 0, F.least(F.col("whole") + extra_copy, F.lit(max_copies))
    ).otherwise(0)
    return lambda df: _with_sampling_rank(df, sources, seed).withColumn(
        "copies", copies.cast("int")
    )


def _with_weights(sources: DataFrame, weights: Weights) -> DataFrame:
    values = list(weights.values() if isinstance(weights, Mapping) else weights)
    if not values or min(values) < 0:
        raise ValueError(f"a mix needs weights, and none may be negative: {weights}")
    if isinstance(weights, Mapping):
        source_weights = create_local_dataframe(
            sources.sparkSession, list(weights.items()), "source string, weight double"
        )
        return sources.join(
            source_weights.select(_source_sort_key("source"), "weight"), "key", "left"
        ).fillna({"weight": 0.0})
    weight_index = ((F.col("turn") - 1) % len(values)).cast("int")
    weight_array = F.lit([float(value) for value in values])
    return (
        with_ordered_key(sources, "turn", "key")
        .withColumn("weight", weight_array[weight_index])
        .drop("turn")
    )


def _with_targets(sources: DataFrame, total_share: float, max_copies: int) -> DataFrame:
    """Add `target` by water-filling: raise the words per unit weight until uncapped sources use the remaining budget."""
    capacity = F.col("source_size") * max_copies
    words_per_weight = 0.0
    while True:
        is_capped = capacity <= F.col("weight") * words_per_weight
        remaining_words = F.sum("source_size") * total_share - F.sum(
            F.when(is_capped, capacity).otherwise(0)
        )
        (next_words_per_weight,) = sources.agg(
            F.try_divide(remaining_words, F.sum(F.when(~is_capped, F.col("weight"))))
        ).first()
        if next_words_per_weight is None or next_words_per_weight <= words_per_weight:
            return sources.withColumn(
                "target",
                F.least(capacity.cast("double"), F.col("weight") * words_per_weight),
            )
        words_per_weight = next_words_per_weight


def _with_sampling_rank(
    doc_sizes: DataFrame, sources: DataFrame, seed: int
) -> DataFrame:
    """Add the source columns and `is_certain`, plus `rank` and `bucket` where the inclusion probability is in (0, 1)."""

    def odds(probability: Column) -> Column:
        return F.try_divide(probability, 1 - probability)

    inclusion_prob = F.try_divide(
        F.col("preference") * F.col("sample_size"), "preferred_size"
    )
    uniform_draw = (
        F.shiftrightunsigned(F.xxhash64("doc_id", F.lit(seed)), 12) + 0.5
    ) / 2**52
    # Scaling by the source's sampling odds preserves the order and makes the ranks roughly uniform between 0 and 1.
    odds_ratio = F.try_divide(odds(uniform_draw), odds(inclusion_prob)) * odds(
        F.try_divide("sample_size", "source_size")
    )
    rank = F.when((inclusion_prob > 0) & (inclusion_prob < 1), 1 - 1 / (1 + odds_ratio))
    ranked = lookup_join(doc_sizes, sources, ["key"], spread_by="doc_id").withColumn(
        "rank", rank
    )
    return ranked.withColumns(
        {
            "is_certain": inclusion_prob >= 1,
            "bucket": F.floor(F.col("rank") * F.col("buckets")),
        }
    )


def _compute_sampling_cutoffs(ranked: DataFrame) -> DataFrame:
    """Return each source's cutoff: the `last_bucket` sampled from and the `last_rank` selected within it.

    A source of n documents has about sqrt(n) buckets of sqrt(n) documents, which bounds every window partition.
    """
    ranked = ranked.filter(F.col("is_certain") | F.col("rank").isNotNull())
    total_words = F.sum("size").alias("words")

    def sum_preceding_words(order_col: str) -> Column:
        return F.sum("words").over(
            Window.partitionBy("key").orderBy(F.asc_nulls_first(order_col))
        ) - F.col("words")

    buckets = ranked.groupBy("key", "sample_size", "bucket").agg(total_words)
    sampled_buckets = buckets.withColumn(
        "room", F.col("sample_size") - sum_preceding_words("bucket")
    ).filter(F.col("room") >= 0)
    cutoff_buckets = materialize(
        sampled_buckets.groupBy("key").agg(
            F.max("bucket").alias("last_bucket"), F.min("room").alias("room")
        )
    )
    boundary_docs = lookup_join(
        ranked, cutoff_buckets, ["key"], spread_by="doc_id"
    ).filter(F.col("bucket") == F.col("last_bucket"))
    ranks = boundary_docs.groupBy("key", "last_bucket", "room", "rank").agg(total_words)
    ranks = ranks.withColumn(
        "is_taken", sum_preceding_words("rank") + F.col("words") / 2 <= F.col("room")
    )
    return ranks.groupBy("key", "last_bucket").agg(
        F.max(F.when(F.col("is_taken"), F.col("rank"))).alias("last_rank")
    )
