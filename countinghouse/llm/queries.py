"""Entry points that run the corpus operators with production settings on a directory of Parquet tables."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.llm.language import identify_language, train_language_profiles
from countinghouse.llm.main_text import extract_main_text
from countinghouse.llm.mixing import plan_mix
from countinghouse.llm.near_duplicates import find_near_duplicate_groups
from countinghouse.llm.neighbours import nearest_neighbours
from countinghouse.llm.packing import pack_documents
from countinghouse.llm.personal_data import find_personal_data
from countinghouse.llm.recognizers import BASE_RECOGNIZERS
from countinghouse.llm.repeated_passages import remove_repeated_passages
from countinghouse.llm.toxicity import train_toxicity_model, toxicity_score

END_TOKEN = 1
SOURCE_WEIGHTS = (5, 2, 1)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the table `<name>.parquet`, which may be a single file or a directory."""
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def tokenizer_file(tokenizer_dir: str | None = None) -> str:
    """Return the byte-level tokenizer's path. The directory defaults to the `TOKENIZER_DIR` environment variable."""
    return os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"
    )


def near_duplicates(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate group, using four-word shingles and a similarity threshold of 0.8."""
    return find_near_duplicate_groups(
        read_table(spark, sf_dir, "documents"), shingle_words=4, similarity=0.8
    )


def nearest_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find the 20 nearest neighbours by inner product for every twentieth embedding."""
    return nearest_neighbours(
        read_table(spark, sf_dir, "embeddings"), F.col("vec_id") % 20 == 0, k=20
    )


def repeated_passages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove duplicate passages of 35 or more words and return each document's word counts and remaining-text hash."""
    cleaned_df = remove_repeated_passages(
        read_table(spark, sf_dir, "documents"), window_words=35
    )
    return cleaned_df.select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Pack documents into 2,048-token sequences and return each segment's position and token id checksum."""
    segments = pack_documents(
        read_table(spark, sf_dir, "documents"), tokenizer_file(), end_token=END_TOKEN
    )
    checksum = F.crc32("ids").alias("ids_crc32")
    return segments.select(
        "doc_id", "start", "length", checksum, "doc_tokens", "sequence_id", "offset"
    )


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Predict each document's language, training on 75% of the documents and flagging the rest as `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(4) == 2
    prediction = identify_language(
        "text", train_language_profiles(docs.filter(~is_held_out))
    )
    return docs.select(
        "doc_id", is_held_out.alias("held_out"), prediction.alias("found")
    ).select(
        "doc_id", "held_out", F.col("found.lang").alias("lang_pred"), "found.score"
    )


def source_mix(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Count the words sampled per document for a corpus-sized mix, with source weights cycling through 5, 2 and 1."""
    plan = plan_mix(
        read_table(spark, sf_dir, "documents"),
        SOURCE_WEIGHTS,
        total_share=1.0,
        max_copies=3,
    )
    return plan.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        (F.col("size") * F.col("copies")).alias("taken"),
    )


def page_texts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    texts = extract_main_text(read_table(spark, sf_dir, "pages"))
    return texts.select(
        "page_id", "url", "text", F.length("text").cast("long").alias("n_chars")
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity, training on 80% of the labels and flagging the rest as `held_out`."""
    docs = read_table(spark, sf_dir, "documents")
    is_held_out = _assign_fold(5) == 0
    model = train_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~is_held_out)
    )
    scored_df = docs.select(
        "doc_id",
        is_held_out.alias("held_out"),
        toxicity_score("text", model).alias("score"),
    )
    return scored_df.withColumn("predicted", (F.col("score") >= 0.5).cast("int"))


def personal_data(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's PII spans, with counts and a hash of its email, IP, card and phone spans."""

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("found", lambda span: span["kind"].isin(*kinds))

    def format_spans(spans: Column | str) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    base_kinds = [recognizer.kind for recognizer in BASE_RECOGNIZERS]
    docs = read_table(spark, sf_dir, "documents").select(
        "doc_id", find_personal_data("text").alias("found")
    )
    return docs.select(
        "doc_id",
        *(
            F.size(filter_by_kind(kind)).cast("long").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        F.sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans("found").alias("spans"),
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string")) % num_folds
