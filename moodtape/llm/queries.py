"""Predefined corpus queries. Each takes a SparkSession and a directory of tables, and processes its full input table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    crc32,
    length,
    lower,
    lpad,
    octet_length,
    sha2,
    size,
)

from moodtape.llm.columns import text_or_empty
from moodtape.llm.decontamination import find_contamination
from moodtape.llm.licenses import scan_licenses
from moodtape.llm.quality_classifier import train_quality_model
from moodtape.llm.quality_rules import fit_limits, judge, with_quality_metrics
from moodtape.llm.sentence_pieces import decode_pieces, encode_pieces
from moodtape.llm.simhash import near_duplicate_groups
from moodtape.llm.site_templates import extract_main_text
from moodtape.llm.suffix_dedup import find_repeats
from moodtape.llm.tables import read_table
from moodtape.llm.token_counts import count_tokens
from moodtape.llm.tokenizer_files import tokenizer_path
from moodtape.sources.scratch import materialize

SENTENCEPIECE_MODEL_FILE = "piece_bpe_32k.model"
TOKENIZER_FILE = "byte_bpe_50k.json"
CONTEXT_TOKENS = 1024
QUALITY_THRESHOLD = 0.3
NUM_FOLDS = 5


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's contaminated word count, a summary of matched benchmark items, and the spans to remove."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        sha2(array_join("item_ids", ","), 256).alias("items_sha256"),
        (col("n_hit") > 0).alias("contaminated"),
        "spans",
    )


def sentence_piece_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SentencePiece ids and whether they round-trip to the original text."""
    model_path = tokenizer_path(SENTENCEPIECE_MODEL_FILE)
    decoded = decode_pieces(
        encode_pieces(read_table(spark, data_dir, "documents"), model_path), model_path
    )
    return decoded.select(
        "doc_id",
        "n_tokens",
        "token_ids",
        (col("decoded") == text_or_empty("text")).alias("round_trip"),
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size and spans of each document's text that duplicates earlier corpus text, and a digest of the rest."""
    return find_repeats(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    ).select(
        "doc_id",
        octet_length(text_or_empty("text")).cast("long").alias("n_bytes"),
        "n_removed",
        size("spans").cast("long").alias("n_spans"),
        sha2("kept_bytes", 256).alias("kept_sha256"),
        "spans",
    )


def token_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds the context length."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"), tokenizer_path(TOKENIZER_FILE)
    )
    return counts.select(
        "doc_id",
        "n_bytes",
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def simhash_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's hex SimHash fingerprint and the first document in its near-duplicate group."""
    groups = near_duplicate_groups(read_table(spark, data_dir, "documents"))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality metrics and whether it passes the base rule and its language and source limits."""
    metrics = materialize(
        with_quality_metrics(read_table(spark, data_dir, "documents")).drop(
            "text", "n_chars"
        )
    )
    metric_cols = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return judge(metrics, fit_limits(metrics)).select(
        "doc_id", *metric_cols, "base_failed", "kept", "broken_limits"
    )


def license_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the license notices detected in each document."""
    return scan_licenses(read_table(spark, data_dir, "documents"))


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's quality score from a model trained without the labels of the 20% holdout set."""
    docs = read_table(spark, data_dir, "documents")
    held_out = crc32(text_or_empty("doc_id").cast("binary")) % NUM_FOLDS == 0
    model = train_quality_model(
        docs, read_table(spark, data_dir, "labels").filter(~held_out)
    )
    predicted = (col("score") >= QUALITY_THRESHOLD).cast("int")
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each web page's main text and the number of blocks removed as site template boilerplate."""
    extracted = extract_main_text(read_table(spark, data_dir, "pages"))
    n_chars = length("text").cast("long").alias("n_chars")
    return extracted.select("page_id", "url", "text", n_chars, "n_template_blocks")
