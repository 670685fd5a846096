"""Parse and validate raw sentiment API payloads. One invalid record rejects the entire payload."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_position,
    col,
    concat,
    desc,
    element_at,
    exists,
    from_json,
    get,
    inline,
    lit,
    posexplode,
    regexp_extract,
    sha2,
    size,
    sort_array,
    struct,
    transform,
    unix_seconds,
    when,
)

from moodtape.distributed.ordering import with_row_number
from moodtape.distributed.partitions import spread
from moodtape.functions.parsing import epoch_day, evaluate_once, score_value
from moodtape.functions.times import to_utc_timestamp

HTTP_OK = 200
FULL_HISTORY_LIMIT = 0

_PAYLOAD_COLUMNS = ["payload_id", "fetched_at", "record_limit", "status", "body"]
_RESPONSE_SCHEMA = (
    "struct<data: array<struct<timestamp: string, value: string>>, seal: string>"
)
_ENVELOPE_SCHEMA = f"answers array<{_RESPONSE_SCHEMA}>, unreadable string"
_STRICT_JSON_OPTIONS = {
    "allowSingleQuotes": "false",
    "allowNonNumericNumbers": "false",
    "columnNameOfCorruptRecord": "unreadable",
}


def read_payload_files(
    spark: SparkSession, folder: str, record_limit: int = FULL_HISTORY_LIMIT
) -> DataFrame:
    """Read one ``sentiment_payloads`` row per JSON file, assigning IDs in order of modification time."""
    payloads = with_row_number(
        _read_payload_files(spark, folder, record_limit),
        ["fetched_at", "file_path"],
        "payload_id",
    )
    return payloads.select(_PAYLOAD_COLUMNS)


def read_numbered_payload_files(
    spark: SparkSession, folder: str, record_limit: int = FULL_HISTORY_LIMIT
) -> DataFrame:
    """Read one payload per file, taking ``payload_id`` from the path: ``17.json`` or ``payload_id=17/part-*``.

    A file with no ID in its path gets a null ID and is treated as older than all others.
    """
    id_from_path = regexp_extract(
        "file_path", r"/(?:payload_id=)?(-?[0-9]+)(?:\.json|/part-[^/]*)?$", 1
    )
    payloads = _read_payload_files(spark, folder, record_limit)
    return payloads.withColumn("payload_id", id_from_path.try_cast("bigint")).select(
        _PAYLOAD_COLUMNS
    )


def write_payload_files(payloads: DataFrame, folder: str) -> None:
    """Write the body of each successful full-history response to its own file, partitioned by ``payload_id``."""
    full_histories = payloads.filter(
        (col("status") == HTTP_OK) & (col("record_limit") == FULL_HISTORY_LIMIT)
    )
    spread(
        full_histories.select("payload_id", "body").dropna(), "payload_id"
    ).write.partitionBy("payload_id").text(folder)


def validate_payloads(payloads: DataFrame) -> DataFrame:
    """Add each payload's parsed ``scores`` and its rejection ``reason``, which is null for valid payloads."""
    # from_json ignores anything after the first value, so wrap the body in an array with its hash as a sentinel.
    # A body cannot contain its own hash, so the sentinel comes second only if the body is exactly one JSON value.
    body_hash = sha2("body", 256)
    envelope = concat(
        lit('{"answers": ['), "body", lit(', {"seal": "'), body_hash, lit('"}]}')
    )
    parsed_df = payloads.withColumn(
        "parsed",
        evaluate_once(from_json(envelope, _ENVELOPE_SCHEMA, _STRICT_JSON_OPTIONS)),
    )
    responses = col("parsed.answers")
    scores = col("scores")
    is_well_formed = col("parsed.unreadable").isNull() & (
        get(responses, 1).seal == body_hash
    )
    reason = (
        when(col("status").isNull(), "no_answer")
        .when(col("status") != HTTP_OK, "error_status")
        .when(col("body").isNull(), "no_body")
        .when(~is_well_formed.eqNullSafe(True), "malformed_json")
        .when(scores.isNull() | (size(scores) == 0), "no_records")
        .when(
            exists(
                scores, lambda score: score.date.isNull() | score.fear_greed.isNull()
            ),
            "bad_record",
        )
    )
    typed_df = parsed_df.withColumn(
        "scores", evaluate_once(transform(get(responses, 0).data, _parse_score_record))
    )
    return typed_df.withColumn("reason", reason).drop("parsed")


def filter_valid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the valid payloads, with the parsed ``scores`` array in place of the raw body."""
    valid_df = validate_payloads(payloads).filter(col("reason").isNull())
    return valid_df.select("payload_id", "fetched_at", "record_limit", "scores")


def get_invalid_payloads(payloads: DataFrame) -> DataFrame:
    """Return the rejected payloads with all their original columns and the rejection ``reason``."""
    return validate_payloads(payloads).filter(col("reason").isNotNull()).drop("scores")


def read_sentiment(payloads: DataFrame) -> DataFrame:
    """Explode valid payloads into one row per score record, with its 1-based position in the payload."""
    records = filter_valid_payloads(payloads).select(
        "payload_id", posexplode("scores").alias("index", "score")
    )
    return records.select("payload_id", (col("index") + 1).alias("position"), "score.*")


def get_daily_scores(payloads: DataFrame) -> DataFrame:
    """Return one score per valid payload and date, keeping the first record for each date.

    Deduplication uses array functions, with no shuffle or state, so this also works on a streaming DataFrame.
    """
    indexed_scores = transform(
        "scores", lambda score, index: struct(score.date, index.alias("index"), score)
    )
    sorted_scores = col("by_day")
    first_per_date = F.filter(
        sorted_scores,
        lambda entry, index: ~entry.date.eqNullSafe(get(sorted_scores, index - 1).date),
    )
    return (
        filter_valid_payloads(payloads)
        .withColumn("by_day", sort_array(indexed_scores))
        .select(
            "payload_id",
            "fetched_at",
            inline(first_per_date).alias("date", "index", "score"),
        )
        .select("payload_id", "fetched_at", "date", "score.fear_greed")
    )


def get_latest_scores(payloads: DataFrame) -> DataFrame:
    """Return each valid payload's latest date as ``score_date``, with its first score for that date."""
    with_latest_date = filter_valid_payloads(payloads).withColumn(
        "score_date", array_max("scores.date")
    )
    position = array_position("scores.date", col("score_date")).cast("int")
    score = element_at("scores.fear_greed", position).alias("fear_greed")
    return with_latest_date.select("payload_id", "fetched_at", "score_date", score)


def get_latest_full_history(payloads: DataFrame) -> DataFrame:
    """Return all scores from the latest valid full-history payload, or an empty DataFrame if there is none."""
    full_histories = filter_valid_payloads(
        payloads.filter(col("record_limit") == FULL_HISTORY_LIMIT)
    )
    return full_histories.orderBy(desc("payload_id")).limit(1).select(inline("scores"))


def _read_payload_files(
    spark: SparkSession, folder: str, record_limit: int
) -> DataFrame:
    return spark.read.text(folder, wholetext=True, recursiveFileLookup=True).select(
        to_utc_timestamp(unix_seconds("_metadata.file_modification_time")).alias(
            "fetched_at"
        ),
        lit(record_limit).alias("record_limit"),
        lit(HTTP_OK).alias("status"),
        col("value").alias("body"),
        "_metadata.file_path",
    )


def _parse_score_record(record: Column) -> Column:
    return struct(
        epoch_day(record.timestamp).alias("date"),
        score_value(record.value).alias("fear_greed"),
    )
