"""All-pairs comparison within groups, split into tiles of bounded size."""

from collections.abc import Callable, Iterator, Sequence
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, greatest, least, lit, sequence

from moodtape.distributed.partitions import spread

Arrays = dict[str, np.ndarray]
CompareFn = Callable[[Arrays, np.ndarray], Arrays]

_PAIRS_PER_BATCH = 50_000


def compare_in_tiles(
    members: DataFrame, group: Sequence[str], compare: CompareFn, schema: str
) -> DataFrame:
    """Run ``compare`` on every tile of every group. The ``group`` columns must be integers.

    Each member has a ``symbol``, a ``block`` id and its group's number of ``blocks``. A tile spans
    one or two blocks, so a large group is split into many small units of work. ``compare`` receives
    the tile's columns sorted by symbol and a boolean mask of the pairs to evaluate; each pair in a
    group is selected in exactly one tile. It must return the columns of ``schema``, using NaN
    for null.
    """
    tile_keys = [*group, "low_block", "high_block"]

    def compare_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        buffer, buffered_pairs = [], 0
        for tile in _iter_tiles(batches, tile_keys):
            is_diagonal = tile["low_block"][0] == tile["high_block"][0]
            result = compare(
                tile,
                np.triu(is_diagonal | (tile["block"][:, None] != tile["block"]), 1),
            )
            if num_pairs := min(map(len, result.values())):
                buffer.append(result)
                buffered_pairs += num_pairs
            if buffered_pairs >= _PAIRS_PER_BATCH:
                yield _to_record_batch(buffer)
                buffer, buffered_pairs = [], 0
        if buffer:
            yield _to_record_batch(buffer)

    replicated = members.withColumn(
        "partner", explode(sequence(lit(0), col("blocks") - 1))
    )
    tile_cols = {
        "low_block": least("block", "partner"),
        "high_block": greatest("block", "partner"),
    }
    tiles = replicated.withColumns(tile_cols).drop("partner", "blocks")
    return (
        spread(tiles, *tile_keys)
        .sortWithinPartitions(*tile_keys, "symbol")
        .mapInArrow(compare_partition, schema)
    )


def to_numpy(column: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert an Arrow column to a NumPy array, 2-D for equal-length lists. Numeric nulls become NaN."""
    if pa.types.is_list(column.type):
        return to_numpy(pc.list_flatten(column)).reshape(len(column), -1)
    return column.to_numpy(zero_copy_only=False)


def _iter_tiles(
    batches: Iterator[pa.RecordBatch], tile_keys: Sequence[str]
) -> Iterator[Arrays]:
    """Yield each run of rows with equal ``tile_keys`` from sorted batches.

    Most tiles have only a few rows, so slicing them out of large batches is much cheaper than
    having Spark send each one separately.
    """
    remainder = None
    for batch in batches:
        combined = batch if remainder is None else pa.concat_batches([remainder, batch])
        columns = {name: to_numpy(combined[name]) for name in combined.column_names}
        key_changed = np.any(
            [columns[name][1:] != columns[name][:-1] for name in tile_keys], axis=0
        )
        starts = [0, *np.flatnonzero(key_changed) + 1]
        for start, end in pairwise(starts):
            yield {name: values[start:end] for name, values in columns.items()}
        remainder = combined.slice(starts[-1])
    if remainder is not None:
        yield {name: to_numpy(remainder[name]) for name in remainder.column_names}


def _to_record_batch(results: list[Arrays]) -> pa.RecordBatch:
    columns = {
        name: np.concatenate([result[name] for result in results])
        for name in results[0]
    }
    return pa.record_batch(
        {name: pa.array(values, from_pandas=True) for name, values in columns.items()}
    )
