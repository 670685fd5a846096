"""Utilities for Arrow text batches: size-bounded slicing, flat buffer views and word tokenization."""

from collections.abc import Callable, Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, col, struct
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from moodtape.llm.columns import unique_column_name

BLOCK_BYTES = 1 << 20


def with_arrow_columns(
    df: DataFrame,
    inputs: Sequence[Column],
    schema: str,
    compute_factory: Callable[[], Callable[..., Sequence]],
    block_bytes: int = BLOCK_BYTES,
) -> DataFrame:
    """Add the columns in ``schema`` using an Arrow UDF. Only ``inputs`` are serialized out of the JVM.

    ``compute_factory`` is called once per task and returns a function that takes one array per input
    and returns one sequence per output column. Each call receives about ``block_bytes`` of the first
    input, so memory usage depends on that limit and the largest row, not on Spark's rows per batch.
    """
    output_type = StructType.fromDDL(schema)
    fields = list(to_arrow_schema(output_type))

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        compute = None
        for batch in batches:
            compute = compute or compute_factory()
            for block in iter_block_slices(batch.field(0), block_bytes):
                results = compute(*batch[block].flatten())
                arrays = [
                    _to_typed_array(values, field.type)
                    for values, field in zip(results, fields, strict=True)
                ]
                yield pa.StructArray.from_arrays(arrays, fields=fields)

    # Mark the UDF nondeterministic so Spark does not evaluate it again for filters on its output.
    udf = arrow_udf(compute_batches, output_type).asNondeterministic()
    result_col = unique_column_name(df, "computed")
    input_struct = struct(
        *(column.alias(f"input_{index}") for index, column in enumerate(inputs))
    )
    result_df = df.withColumn(result_col, udf(input_struct))
    return result_df.withColumns(
        {name: col(result_col)[name] for name in output_type.names}
    ).drop(result_col)


def _to_typed_array(values: Sequence, data_type: pa.DataType) -> pa.Array:
    return (
        values.cast(data_type)
        if isinstance(values, pa.Array)
        else pa.array(values, data_type)
    )


def iter_block_slices(values: pa.Array, max_size: int = BLOCK_BYTES) -> Iterator[slice]:
    """Yield row slices of at most ``max_size`` text bytes or list items. An oversized row gets its own slice."""
    sizes = (
        pc.list_value_length(values)
        if pa.types.is_list(values.type)
        else pc.binary_length(values)
    )
    offsets = sizes_to_offsets(sizes.fill_null(0).to_numpy())
    start = 0
    while start < len(values):
        stop = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_size, "right")) - 1,
        )
        yield slice(start, stop)
        start = stop


def sizes_to_offsets(sizes: Sequence[int]) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the total size."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``start, start + 1, ..., start + size - 1`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def merge_ranges(
    starts: np.ndarray, ends: np.ndarray, group_ids: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Merge overlapping or adjacent half-open ranges within each group. Ranges must be sorted by start."""
    max_ends = np.maximum.accumulate(ends)
    is_range_start = np.ones(len(starts), bool)
    is_range_start[1:] = (starts[1:] > max_ends[:-1]) | (
        group_ids[1:] != group_ids[:-1]
    )
    return (
        starts[is_range_start],
        max_ends[np.roll(is_range_start, -1)],
        group_ids[is_range_start],
    )


def find_segment_indices(positions: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Return the index of the segment that contains each position."""
    return np.searchsorted(offsets, positions, "right") - 1


def to_list_array(row_indices: np.ndarray, values: pa.Array, n_rows: int) -> pa.Array:
    """Group ``values`` into one list per row. The values must be sorted by row index."""
    return pa.ListArray.from_arrays(
        np.searchsorted(row_indices, np.arange(n_rows + 1)).astype(np.int32), values
    )


def flatten_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated bytes of ``texts`` and their offsets in that buffer."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """Build a binary array from a byte buffer and offsets; the inverse of ``flatten_bytes``."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


class TokenizedWords(NamedTuple):
    """The dictionary-encoded words of a block of texts, in text order."""

    vocabulary: pa.Array
    codes: np.ndarray  # Vocabulary index of each word
    starts: np.ndarray  # Byte offsets within the block
    ends: np.ndarray
    firsts: (
        np.ndarray
    )  # Index of each text's first word, followed by the total word count
    offsets: (
        np.ndarray
    )  # Offset of each text's first byte, followed by the total byte count


def tokenize_words(texts: pa.Array, class_table: bytes, lower: bool) -> TokenizedWords:
    """Split texts into runs of same-class bytes. ``class_table`` maps bytes to classes; class 0 is a delimiter."""
    data, offsets = flatten_bytes(texts)
    raw = data.tobytes().lower() if lower else data.tobytes()
    classes = np.frombuffer(raw.translate(class_table), np.uint8)
    is_boundary = np.ones(len(classes) + 1, bool)
    is_boundary[1:-1] = classes[1:] != classes[:-1]
    is_boundary[offsets] = True
    in_word = classes > 0
    starts = np.flatnonzero(is_boundary[:-1] & in_word)
    ends = np.flatnonzero(is_boundary[1:] & in_word) + 1
    words = to_binary_array(
        np.frombuffer(raw, np.uint8)[in_word], sizes_to_offsets(ends - starts)
    ).dictionary_encode()
    return TokenizedWords(
        words.dictionary,
        words.indices.to_numpy(),
        starts,
        ends,
        np.searchsorted(starts, offsets),
        offsets,
    )
