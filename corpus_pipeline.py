"""From raw documents to token ids: filter, deduplicate, decontaminate and encode a training corpus.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` is the previous stage's output and ``sf_dir``
is the input table directory. Every stage except the last returns a documents DataFrame.

All stages process texts of any length without truncation, return empty output for empty input, and pass
extra columns through regardless of name. A null ``doc_id`` is treated as a distinct id that sorts last.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py TABLES OUTPUT
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length

from moodtape.llm.decontamination import remove_contamination
from moodtape.llm.quality_rules import filter_by_quality
from moodtape.llm.queries import SENTENCEPIECE_MODEL_FILE
from moodtape.llm.sentence_pieces import encode_pieces
from moodtape.llm.simhash import drop_near_duplicates
from moodtape.llm.suffix_dedup import remove_repeats
from moodtape.llm.tables import read_table
from moodtape.llm.tokenizer_files import tokenizer_path
from moodtape.session import build_session
from moodtape.sources.scratch import create_scratch_folder, scratch_scope


def quality_rules(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the quality rules, including null and empty ones. Duplicates are kept."""
    return filter_by_quality(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document per SimHash cluster. Duplicate rows collapse to one, as do documents with no words."""
    return drop_near_duplicates(docs)


def suffix_dedup(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove previously seen passages and drop documents left blank. Duplicate rows get the same result."""
    return _drop_blank_docs(remove_repeats(docs))


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove passages found in the benchmark table and drop documents left blank. Duplicates are kept."""
    return _drop_blank_docs(
        remove_contamination(docs, read_table(spark, sf_dir, "benchmark"))
    )


def tokenization(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Add or overwrite the ``token_ids`` and ``n_tokens`` columns. Null and empty texts produce no tokens."""
    return encode_pieces(docs, tokenizer_path(SENTENCEPIECE_MODEL_FILE))


STAGES = [
    ("quality_rules", quality_rules),
    ("simhash_near_dedup", near_dedup),
    ("suffix_array_dedup", suffix_dedup),
    ("benchmark_decontamination", decontamination),
    ("sentencepiece_encoding", tokenization),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents table in ``sf_dir``. Empty input produces an empty result.

    Each stage's output is written to the shared checkpoint directory and read back, so losing an executor
    never recomputes a completed stage. Its scratch data and the previous stage's output are then discarded.
    """
    docs = read_table(spark, sf_dir, "documents")
    previous_folder = None
    for name, stage in STAGES:
        folder = create_scratch_folder(spark, name)
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(folder / "documents")
        if previous_folder:
            previous_folder.discard()
        docs = spark.read.schema(result.schema).parquet(folder / "documents")
        previous_folder = folder
    return docs


def _drop_blank_docs(docs: DataFrame) -> DataFrame:
    """Drop documents with null or whitespace-only text and recompute ``n_chars``."""
    return docs.filter(col("text").rlike(r"\S")).withColumn(
        "n_chars", length("text").cast("long")
    )


def main() -> None:
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "tables", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the encoded documents")
    args = parser.parse_args()
    run(build_session("corpus-pipeline"), args.tables).write.parquet(args.output)


if __name__ == "__main__":
    main()
