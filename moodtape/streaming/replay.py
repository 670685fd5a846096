"""Backfill streaming jobs from archived tables."""

from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import TimestampNTZType

from moodtape.functions.times import to_epoch_seconds
from moodtape.sources.folders import parquet_writer
from moodtape.sources.scratch import create_scratch_folder, scratch_scope
from moodtape.streaming.runner import read_landing

REPLAY_BATCH_COUNT = 3


class Archive(NamedTuple):
    """An archived feed and the name of the numeric or timestamp column that defines its arrival order."""

    rows: DataFrame
    arrival: str


def replay(
    archives: Sequence[Archive],
    *jobs: Callable[..., StreamingQuery],
    waves: int = REPLAY_BATCH_COUNT,
) -> None:
    """Replay all archived rows, unchanged, as ``waves`` batches of files and run ``jobs`` after each batch.

    Each job takes one stream per archive and resumes from its checkpoint on every run. Batch
    boundaries are approximate quantiles of the first archive's arrival column and apply to all
    archives. Rows with the same arrival value stay in the same batch.
    """
    spark = archives[0].rows.sparkSession
    arrivals_df = archives[0].rows.select(
        _arrival_as_number(archives[0]).alias("clock")
    )
    boundaries = arrivals_df.approxQuantile(
        "clock", [batch_id / waves for batch_id in range(1, waves)], 0.01
    )
    with scratch_scope():
        folder = create_scratch_folder(spark, "replay")
        streams = []
        for index, archive in enumerate(archives):
            batch_id = sum(
                (
                    (_arrival_as_number(archive) > boundary).cast("int")
                    for boundary in boundaries
                ),
                lit(0),
            )
            parquet_writer(archive.rows.withColumn("wave", batch_id)).partitionBy(
                "wave"
            ).save(folder / f"waiting/{index}")
            folder.make(f"landed/{index}")
            streams.append(
                read_landing(spark, folder / f"landed/{index}", archive.rows.schema)
            )
        for batch_id in range(waves):
            for index in range(len(archives)):
                if folder.exists(f"waiting/{index}/wave={batch_id}"):
                    folder.move(
                        f"waiting/{index}/wave={batch_id}", f"landed/{index}/{batch_id}"
                    )
            for query in [job(*streams) for job in jobs]:
                query.awaitTermination()


def _arrival_as_number(archive: Archive) -> Column:
    """Return the arrival column as a double, converting timestamps to epoch seconds."""
    arrival_col = col(archive.arrival)
    if isinstance(archive.rows.schema[archive.arrival].dataType, TimestampNTZType):
        arrival_col = to_epoch_seconds(arrival_col)
    return arrival_col.cast("double")
