"""Turn a raw corpus into packed training sequences in five stages, materializing each before the next starts.

Each stage takes the Spark session, the previous stage's output and the input table directory.
All but the last preserve the input schema. See the operators' docstrings for edge-case handling.

    spark-submit corpus_pipeline.py INPUT_FOLDER OUTPUT_FOLDER
"""

from argparse import ArgumentParser

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from countinghouse.llm.language import filter_known_languages, train_language_profiles
from countinghouse.llm.mixing import mix_sources
from countinghouse.llm.near_duplicates import drop_near_duplicates
from countinghouse.llm.packing import pack_documents
from countinghouse.llm.personal_data import mask_personal_data
from countinghouse.llm.queries import (
    END_TOKEN,
    SOURCE_WEIGHTS,
    read_table,
    tokenizer_file,
)
from countinghouse.session import session_builder
from countinghouse.sources.scratch import materialize


def filter_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep documents whose detected language is one of the corpus's labelled languages."""
    return filter_known_languages(docs, train_language_profiles(docs))


def deduplicate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop near duplicates, keeping the document with the smallest id in each group."""
    return drop_near_duplicates(docs, shingle_words=5, similarity=0.8)


def mask(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with a placeholder for its type and recompute `n_chars`."""
    masked = docs.withColumn("text", mask_personal_data("text"))
    return masked.withColumn("n_chars", F.length("text").cast("long"))


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Upsample or downsample each source to its target share of the word count. Copies keep the original id."""
    return mix_sources(docs, SOURCE_WEIGHTS, total_share=1.0, max_copies=3)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and split them into chunks that pack into 2,048-token sequences."""
    return pack_documents(
        docs, tokenizer_file(), end_token=END_TOKEN, sequence_tokens=2048
    )


STAGES = [
    ("language_id", filter_languages),
    ("near_duplicates", deduplicate),
    ("personal_data", mask),
    ("source_mix", mix),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the `documents` table in `sf_dir` and return the packed chunks."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs


def main() -> None:
    parser = ArgumentParser(
        description="Turn a raw corpus into packed training sequences."
    )
    parser.add_argument("input", help="folder that holds documents.parquet")
    parser.add_argument("output", help="new folder for the packed pieces")
    args = parser.parse_args()
    run(session_builder("corpus pipeline").getOrCreate(), args.input).write.parquet(
        args.output
    )


if __name__ == "__main__":
    main()
