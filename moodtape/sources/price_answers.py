"""Process raw price API responses: pick the accepted attempt for each request and parse its CSV body into bars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_position,
    coalesce,
    col,
    count,
    get,
    lit,
    posexplode,
    row_number,
    size,
    split,
    when,
)

from moodtape.functions.numeric import finite
from moodtape.functions.parsing import (
    calendar_day,
    decimal_value,
    matches_date_format,
    evaluate_once,
    volume_value,
)
from moodtape.schemas import OHLCV_COLUMNS, PRICE_COLUMNS

MAX_ATTEMPTS = 3
REQUEST_KEY = ["run_id", "symbol"]


def parse_price_downloads(downloads: DataFrame) -> DataFrame:
    """Parse each valid line of every successful response into a typed bar.

    Fields are located by header name, so they can be in any order and missing columns are null.
    A valid line has as many fields as the header and starts with a valid calendar date.
    """
    raw_values = {name: get("fields", f"{name}_at") for name in OHLCV_COLUMNS}
    complete_lines = _split_response_lines(downloads).filter(
        size("fields") == col("width")
    )
    valid_lines = complete_lines.withColumn(
        "date", evaluate_once(calendar_day(get("fields", 0)))
    ).filter(col("date").isNotNull())
    bars = valid_lines.select(
        "download_id",
        "line_no",
        "symbol",
        "date",
        *(decimal_value(raw_values[name]).alias(name) for name in PRICE_COLUMNS),
        volume_value(raw_values["volume"]).alias("volume"),
    )
    return bars.withColumns({name: finite(col(name)) for name in PRICE_COLUMNS})


def get_rejected_lines(downloads: DataFrame) -> DataFrame:
    """Return lines that are truncated or have extra fields or an invalid date. Blank and header lines are ignored."""
    first_field = get("fields", 0)
    field_count = size("fields")
    reason = (
        when(field_count < col("width"), "cut_line")
        .when(field_count > col("width"), "extra_fields")
        .when(
            matches_date_format(first_field) & calendar_day(first_field).isNull(),
            "impossible_date",
        )
    )
    lines = _split_response_lines(downloads).select(
        "download_id", "line_no", "symbol", "line", reason.alias("reason")
    )
    return lines.filter(col("reason").isNotNull() & (col("line") != ""))


def resolve_requests(
    downloads: DataFrame, max_attempts: int = MAX_ATTEMPTS
) -> DataFrame:
    """Return the first successful download (if any), attempt count and total backoff for each run and symbol.

    Backoff starts at one second and doubles on each retry. Response bodies are not read, and attempts
    beyond ``max_attempts`` are dropped before the shuffle.
    """
    attempt = row_number().over(Window.partitionBy(*REQUEST_KEY).orderBy("download_id"))
    is_successful = col("error").isNull()
    return (
        downloads.select(*REQUEST_KEY, "download_id", is_successful.alias("answered"))
        .withColumn("attempt", attempt)
        .filter(col("attempt") <= max_attempts)
        .groupBy(*REQUEST_KEY)
        .agg(
            coalesce(
                F.min(when(col("answered"), col("attempt"))), F.max("attempt")
            ).alias("attempts"),
            F.min(when(col("answered"), col("download_id"))).alias("download_id"),
        )
        .withColumn("wait_seconds", (2 ** (col("attempts") - 1) - 1).cast("int"))
    )


def filter_accepted_downloads(downloads: DataFrame, requests: DataFrame) -> DataFrame:
    """Keep only the downloads accepted for the resolved ``requests``."""
    return downloads.join(requests, "download_id", "left_semi")


def add_request_outcomes(requests: DataFrame, bars: DataFrame) -> DataFrame:
    """Label each resolved request as ``loaded``, ``empty`` or ``failed`` based on its parsed bars."""
    bar_counts = bars.groupBy("download_id", "symbol").agg(count("*").alias("bars"))
    outcome = (
        when(col("download_id").isNull(), "failed")
        .when(col("bars").isNull(), "empty")
        .otherwise("loaded")
    )
    # Include the symbol in the join key to avoid skew from failed requests, which all have a null download_id.
    return requests.join(bar_counts, ["download_id", "symbol"], "left").select(
        *REQUEST_KEY,
        outcome.alias("outcome"),
        "attempts",
        "wait_seconds",
        "download_id",
        coalesce("bars", lit(0)).alias("bar_count"),
    )


def _split_response_lines(downloads: DataFrame) -> DataFrame:
    """Explode responses into one row per line after the header, with its fields and each OHLCV column's index."""
    responses = downloads.filter(col("error").isNull()).withColumn(
        "lines", evaluate_once(split("body", r"\r?\n"))
    )
    column_indexes = {
        f"{name}_at": (array_position("labels", name.capitalize()) - 1).cast("int")
        for name in OHLCV_COLUMNS
    }
    return (
        responses.withColumn("labels", split(get("lines", 0), ","))
        .withColumns({"width": size("labels"), **column_indexes})
        .select("*", posexplode("lines").alias("index", "line"))
        .filter(col("index") > 0)
        .select(
            "*",
            (col("index") + 1).alias("line_no"),
            evaluate_once(split("line", ",")).alias("fields"),
        )
    )
