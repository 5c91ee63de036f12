"""Pipeline that turns raw documents into packed training sequences.

Each stage consumes the output of the previous one, and all but the last preserve the ``documents`` schema.
The first stage drops null and empty texts, and the third deduplicates rows by id. Extra columns pass through
regardless of their names, and empty input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, crc32, length, struct

from tabmine.llm.jaccard import drop_near_duplicates
from tabmine.llm.languages import fit_languages
from tabmine.llm.packing import place_pieces, tokenize_into_pieces
from tabmine.llm.quality_rules import filter_by_thresholds
from tabmine.llm.queries import WORD_TOKENIZER
from tabmine.llm.substrings import remove_repeats
from tabmine.queries.tables import load
from tabmine.session import new_scratch_path

# Matches the window size in ``texts_without_repeats`` so that both remove the same passages.
MIN_REPEAT_WORDS = 20


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that fail a quality rule."""
    return filter_by_thresholds(docs)


def filter_by_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with no dominant corpus language. Keep all documents if no row has a language label."""
    model = fit_languages(docs)
    return model.keep(docs) if model.languages else docs


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first of each group of documents that share at least 80% of their five-word shingles."""
    return drop_near_duplicates(docs)


def remove_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove previously seen passages, update ``n_chars``, and drop documents whose words were all removed."""
    passthrough_struct = struct("*").dropFields("text").alias("others")
    deduplicated_df = remove_repeats(
        docs.select("doc_id", "text", passthrough_struct), MIN_REPEAT_WORDS
    )
    updated_columns = {"text": col("text"), "n_chars": length("text").cast("long")}
    columns = (
        updated_columns.get(name, col("others")[name]).alias(name)
        for name in docs.columns
    )
    return deduplicated_df.filter("n_removed = 0 OR n_removed < n_words").select(
        *columns
    )


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize the documents and return each chunk's token ids, checksum and position in 2,048-token sequences."""
    chunks_df = tokenize_into_pieces(docs, WORD_TOKENIZER, end_id=0)
    return place_pieces(chunks_df.withColumn("ids_crc32", crc32("ids")))


STAGES = [
    ("quality_rules", filter_by_quality),
    ("language_id", filter_by_language),
    ("near_duplicates", remove_near_duplicates),
    ("substring_dedup", remove_repeated_passages),
    ("best_fit_packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir``, writing each result to the shared scratch directory."""
    scratch_dir = new_scratch_path(spark, "corpus")
    docs = load(spark, sf_dir, "documents")
    for name, stage in STAGES:
        stage(spark, docs, sf_dir).write.parquet(f"{scratch_dir}/{name}")
        docs = spark.read.parquet(f"{scratch_dir}/{name}")
    return docs
