"""Queries that run the corpus operators on a directory of Parquet tables. Long outputs are reported as hashes."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrays_overlap, col, concat_ws, crc32, lit, sha2, size

from tabmine.llm import sentence_pieces
from tabmine.llm.jaccard import similar_groups
from tabmine.llm.languages import fit_languages
from tabmine.llm.packing import place_pieces, tokenize_into_pieces
from tabmine.llm.quality_rules import evaluate_quality
from tabmine.llm.rule_ensemble import fit_rule_ensemble
from tabmine.llm.substrings import remove_repeats
from tabmine.llm.text_measures import split_words
from tabmine.llm.token_files import read_tokens, write_tokens
from tabmine.llm.url_rules import apply_url_rules
from tabmine.operators.summaries import create_local_dataframe
from tabmine.queries.tables import load
from tabmine.session import new_scratch_path

# Vocabulary files, relative to TOKENIZER_DIR.
PIECE_MODEL = "piece_bpe_32k.model"
WORD_TOKENIZER = "word_bpe_49k.json"

URL_RULES = [
    ("com", "/", "allow"),
    ("example.com", "/en/", "block"),
    ("www.example.com", "/en/", "allow"),
    ("net", "/es/", "block"),
    ("net", "/fr/", "block"),
]


def piece_round_trips(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece token count and hashes of its token ids and decoded text."""
    return sentence_pieces.round_trip(
        load(spark, data_dir, "documents"), PIECE_MODEL
    ).select(
        "doc_id",
        size("ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(" ", col("ids").cast("array<string>")), 256).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pack document chunks into 2,048-token training sequences and return each chunk's position."""
    chunks = tokenize_into_pieces(
        load(spark, data_dir, "documents"), WORD_TOKENIZER, end_id=0
    )
    return place_pieces(chunks.withColumn("ids_crc32", crc32("ids")).drop("ids"))


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster documents whose four-word shingles have a Jaccard similarity of at least 0.85."""
    return similar_groups(
        load(spark, data_dir, "documents"), shingle_words=4, threshold=0.85
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each page's allow/block verdict and the matching URL rule."""
    rules = create_local_dataframe(
        spark, URL_RULES, "host string, path string, verdict string"
    )
    return apply_url_rules(load(spark, data_dir, "pages"), rules).select(
        "page_id", "host", "path", "rule", "verdict"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, holding out a quarter of the documents from training."""
    docs = load(spark, data_dir, "documents").withColumn("held_out", _in_fold(2, of=4))
    return (
        fit_languages(docs.filter("NOT held_out"))
        .identify(docs)
        .select("doc_id", "held_out", "lang_pred", "score")
    )


def stored_tokens(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the corpus to a token store, read it back and checksum each document's token ids."""
    store_dir = new_scratch_path(spark, "tokens")
    write_tokens(
        load(spark, data_dir, "documents"), store_dir, WORD_TOKENIZER, end_id=2
    )
    return (
        read_tokens(spark, store_dir).withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being labelled good, holding out a fifth of the labels from training."""
    docs = load(spark, data_dir, "documents")
    held_out = _in_fold(0, of=5)
    model = fit_rule_ensemble(docs, load(spark, data_dir, "labels").filter(~held_out))
    scored = docs.select(
        "doc_id", held_out.alias("held_out"), model.score(col("text")).alias("score")
    )
    return scored.withColumn("predicted", (col("score") >= 0.3).cast("int"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate the quality rules for each document. ``base_failed`` covers the length and repeated-word rules."""
    base_failed = arrays_overlap(
        "failed_rules", lit(["n_words", "repeat_word_share"])
    ).alias("base_failed")
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    evaluated = evaluate_quality(load(spark, data_dir, "documents"))
    return evaluated.select("doc_id", *count_cols, base_failed, "kept", "failed_rules")


def texts_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate passages of 20 or more words, keeping the first occurrence, and hash the remaining text."""
    kept_hash = sha2(concat_ws(" ", split_words(col("text"))), 256).alias("kept_sha256")
    deduplicated = remove_repeats(
        load(spark, data_dir, "documents").select("doc_id", "text"), min_words=20
    )
    return deduplicated.select("doc_id", "n_words", "n_removed", kept_hash)


def _in_fold(fold: int, of: int) -> Column:
    return (crc32(col("doc_id").cast("string")) % of).eqNullSafe(fold)
