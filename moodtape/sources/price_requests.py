"""Download prices for many symbols in parallel on the executors."""

import time
from collections.abc import Callable, Iterator
from datetime import UTC, datetime

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, monotonically_increasing_id

from moodtape.operators.bars import HISTORY_START, DateLike
from moodtape.sources.price_answers import MAX_ATTEMPTS
from moodtape.sources.scratch import materialize

PriceFetcher = Callable[[str, DateLike], str | None]


def download_prices(
    symbols: DataFrame,
    fetch: PriceFetcher,
    run_id: int,
    start: DateLike = HISTORY_START,
    max_connections: int | None = None,
    initial_backoff: float = 1.0,
    min_download_id: int = 0,
) -> DataFrame:
    """Call ``fetch(symbol, start)`` for each distinct symbol and return one download row per attempt.

    ``fetch`` returns the response as CSV text. Exceptions are recorded and retried with exponential
    backoff; empty responses are not retried. At most ``max_connections`` calls run concurrently,
    by default one per cluster core. Download IDs increase from ``min_download_id``. The responses are
    materialized immediately so that downstream actions never call the API again.
    """

    def fetch_partition(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for symbol in batch["symbol"]:
                yield pd.DataFrame(
                    _fetch_with_retries(fetch, symbol, start, initial_backoff)
                )

    max_connections = (
        max_connections or symbols.sparkSession.sparkContext.defaultParallelism
    )
    requests = (
        symbols.select("symbol").distinct().repartition(max_connections, "symbol")
    )
    responses = requests.mapInPandas(
        fetch_partition,
        "symbol string, requested_at timestamp_ntz, error string, body string",
    )
    download_id = (monotonically_increasing_id() + min_download_id).alias("download_id")
    return materialize(
        responses.select(download_id, lit(run_id).cast("bigint").alias("run_id"), "*")
    )


def _fetch_with_retries(
    fetch: PriceFetcher, symbol: str, start: DateLike, initial_backoff: float
) -> Iterator[dict]:
    delays = [0.0, *(initial_backoff * 2**retry for retry in range(MAX_ATTEMPTS - 1))]
    for delay in delays:
        time.sleep(delay)
        request = {
            "symbol": symbol,
            "requested_at": datetime.now(UTC).replace(tzinfo=None),
        }
        try:
            body = fetch(symbol, start)
        except Exception as exc:
            yield request | {"error": repr(exc), "body": None}
        else:
            yield request | {"error": None, "body": body}
            return
