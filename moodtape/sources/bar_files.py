"""Read and write raw price bars as CSV, JSON Lines and Parquet files."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from moodtape.operators.bars import (
    HISTORY_START,
    DateLike,
    normalize_prices,
    is_on_or_after,
    union_prices,
)
from moodtape.schemas import LANDED_BARS_SCHEMA

# Options shared by the reader and writer so that any symbol round-trips unchanged.
FORMAT_OPTIONS = {
    "csv": {
        "header": "true",
        "enforceSchema": "false",
        "multiLine": "true",
        "lineSep": "\n",
        "escape": '"',
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        "mode": "FAILFAST",
    },
    "json": {"mode": "FAILFAST"},
    "parquet": {},
}
_COMPRESSION = {"csv": "gzip", "json": "gzip", "parquet": "zstd"}
_TIMESTAMP_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS"


def write_bar_files(bars: DataFrame, paths_by_format: Mapping[str, str]) -> None:
    """Hash-distribute raw bars across new folders, one per file format. Each row is written once, unchanged.

    The files are compressed. Gzip is not splittable, but each file holds only a fraction of one task's rows.
    """
    bucket = pmod(xxhash64("seq"), lit(len(paths_by_format)))
    for index, (file_format, path) in enumerate(paths_by_format.items()):
        writer = (
            bars.filter(bucket == index)
            .write.format(file_format)
            .option("compression", _COMPRESSION[file_format])
        )
        writer.options(
            **FORMAT_OPTIONS[file_format], timestampNTZFormat=_TIMESTAMP_FORMAT
        ).save(path)


def read_bar_files(spark: SparkSession, path: str, file_format: str) -> DataFrame:
    """Read one folder of raw bars, failing on a malformed line or a mismatched CSV header."""
    return _load_bar_files(spark, path, file_format, LANDED_BARS_SCHEMA)


def read_bar_files_permissive(
    spark: SparkSession, paths_by_format: Mapping[str, str]
) -> DataFrame:
    """Read all rows, including corrupt records. ``line`` and ``file`` are set for corrupt records and null otherwise.

    Spark only validates the columns that a query selects, so materialize all columns before filtering.
    """
    permissive_options = {"mode": "PERMISSIVE", "columnNameOfCorruptRecord": "line"}
    corrupt_file_path = when(col("line").isNotNull(), col("_metadata.file_path"))
    dfs = (
        _load_bar_files(
            spark, path, fmt, f"{LANDED_BARS_SCHEMA}, line string", **permissive_options
        )
        for fmt, path in paths_by_format.items()
    )
    return union_prices(*(df.withColumn("file", corrupt_file_path) for df in dfs))


def read_prices(
    spark: SparkSession,
    paths_by_format: Mapping[str, str],
    tracked: DataFrame,
    start: DateLike = HISTORY_START,
) -> DataFrame:
    """Read and normalize the bars of the ``tracked`` symbols from ``start`` onwards, without deduplicating."""
    raw_bars = union_prices(
        *(read_bar_files(spark, path, fmt) for fmt, path in paths_by_format.items())
    )
    bars = normalize_prices(raw_bars).filter(is_on_or_after("date", start))
    # Duplicates are kept, so a hot symbol may skew this join. With no aggregate on either side, Spark can split skewed partitions.
    return bars.join(tracked, "symbol", "left_semi").select(bars.columns)


def _load_bar_files(
    spark: SparkSession, path: str, file_format: str, schema: str, **options: str
) -> DataFrame:
    bars = spark.read.load(
        path, file_format, schema, **FORMAT_OPTIONS[file_format] | options
    )
    # The CSV reader turns empty strings into null, but the source never sends a null symbol.
    return bars.fillna({"symbol": ""}) if file_format == "csv" else bars
