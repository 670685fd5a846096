"""Schemas and reader for the corpus tables, each stored in a folder as ``<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from moodtape.sources.folders import Folder

ROW_GROUP_BYTES = 128 << 20

SCHEMAS = {
    "documents": "doc_id long, text string, lang string, source string, n_chars long",
    "benchmark": "item_id long, text string",
    "labels": "doc_id long, quality int",
    "pages": "page_id long, url string, html string",
    "conversations": "conv_id long, turn long, role string, text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read one of the tables defined in ``SCHEMAS``.

    Spark cannot split a Parquet row group, so a table stored as one small file would be processed
    on a single core. Such tables are repartitioned to the default parallelism.
    """
    df = spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")
    if (
        len(df.inputFiles()) == 1
        and Folder(spark, folder).size(f"{name}.parquet") <= ROW_GROUP_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism)
    return df
