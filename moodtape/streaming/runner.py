"""Read landed files as a stream and apply each micro-batch to the store exactly once."""

import uuid
from collections.abc import Callable
from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from moodtape.schemas import Table
from moodtape.sources.scratch import materialize, scratch_scope
from moodtape.sources.store import Change, JobProgress, Store

DAILY_STATE_PARTITIONS = 4

_PARTITIONS_SETTING = "spark.sql.shuffle.partitions"


def read_landing(
    spark: SparkSession, folder: str, schema: StructType | str, **options: str
) -> DataFrame:
    """Stream the Parquet files under ``folder``, oldest first.

    ``options`` are passed to the reader, e.g. ``maxFilesPerTrigger`` to limit the batch size.
    """
    return (
        spark.readStream.schema(schema)
        .options(recursiveFileLookup="true", **options)
        .parquet(folder)
    )


def run_batches(
    store: Store,
    job: str,
    stream: DataFrame,
    apply: Callable[[DataFrame, Change], None],
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a streaming query that calls ``apply`` on each micro-batch within a single store transaction.

    ``every`` sets the trigger interval, e.g. ``"5 minutes"``. Without it, the query processes all
    available data and stops. The checkpoint is kept under the store root, and already committed
    batches that Spark replays after a restart are skipped.
    """

    def process_batch_once(batch_df: DataFrame, batch_id: int) -> None:
        progress = JobProgress(job, batch_id)
        if store.has_reached(progress):
            # The batch must still be consumed so that Spark's stateful operators can rebuild their state.
            batch_df.write.format("noop").mode("append").save()
            return
        with scratch_scope(), store.change(progress) as change:
            apply(batch_df, change)

    writer = stream.writeStream.outputMode(output_mode).option(
        "checkpointLocation", store.root / f"_streams/{job}"
    )
    trigger = {"processingTime": every} if every else {"availableNow": True}
    return writer.foreachBatch(process_batch_once).trigger(**trigger).start()


def upsert_daily_aggregate(
    store: Store,
    job: str,
    aggregate: DataFrame,
    table: Table,
    every: str | None,
    also: Callable[[Store, Change, DataFrame], object] | None = None,
) -> StreamingQuery:
    """Upsert a daily streaming aggregate into ``table`` and pass each batch's updated rows to the ``also`` callback.

    A stream's state partition count is fixed when it first starts. One row of state per day needs only
    a few partitions, so the stream runs in a separate session to leave other jobs' setting unchanged.
    """

    def process_batch(updates_df: DataFrame, change: Change) -> None:
        updates_df = materialize(updates_df)
        if not updates_df.isEmpty():
            change.upsert(table, updates_df)
            if also:
                also(store, change, updates_df)

    return run_batches(
        store,
        job,
        _with_reduced_shuffle_partitions(aggregate),
        process_batch,
        every,
        output_mode="update",
    )


def _with_reduced_shuffle_partitions(stream: DataFrame) -> DataFrame:
    shared_session = stream.sparkSession
    view_name = f"stream_{uuid.uuid4().hex}"
    isolated_session = shared_session.newSession()
    for key, value in (
        shared_session.conf.getAll.items() - isolated_session.conf.getAll.items()
    ):
        # Application-level configs cannot be set per session, but they already apply to the new one.
        with suppress(AnalysisException):
            isolated_session.conf.set(key, value)
    isolated_session.conf.set(
        _PARTITIONS_SETTING,
        min(int(shared_session.conf.get(_PARTITIONS_SETTING)), DAILY_STATE_PARTITIONS),
    )
    stream.createGlobalTempView(view_name)
    try:
        return isolated_session.table(
            f"{shared_session.conf.get('spark.sql.globalTempDatabase')}.{view_name}"
        )
    finally:
        shared_session.catalog.dropGlobalTempView(view_name)
