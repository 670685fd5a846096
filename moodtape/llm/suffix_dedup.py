"""Exact substring deduplication across a corpus, using longest-previous-factor (LPF) arrays.

A *window* is the first ``min_bytes`` of a suffix; it is a *first occurrence* if no equal window starts
earlier. A global suffix array would shuffle every byte many times, so suffixes are partitioned into
buckets that are sorted independently. The bucket key is the window's *anchor* (minimizer): the smallest
hash of its shorter substrings. Equal windows have equal anchors, so no match is missed. Adjacent
windows usually share an anchor too, so they are shuffled together as one *run*.

1. Count runs by anchor, without their text. A run with a unique anchor contains only first occurrences.
2. Attach bytes to the remaining runs and deduplicate them, keeping the earliest.
3. Sort each bucket's suffixes and use their LPF values to identify first occurrences.
4. Remove from each document the bytes covered by any window not reported as a first occurrence.

Hashes are used only for partitioning; matches are verified on bytes. Since only first occurrences are
reported, partial aggregation collapses the copies of a frequent passage before they can skew a task.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    broadcast,
    collect_list,
    count,
    dense_rank,
    desc,
    explode,
    flatten,
    lit,
    sequence,
    sha2,
    shiftleft,
    struct,
    substring,
    unhex,
    when,
)
from pyspark.sql.types import StructType

from moodtape.distributed.ordering import with_row_number
from moodtape.distributed.partitions import spread
from moodtape.llm.batches import (
    iter_block_slices,
    flatten_bytes,
    to_list_array,
    merge_ranges,
    sizes_to_offsets,
    find_segment_indices,
    concat_ranges,
)
from moodtape.llm.columns import (
    remove_byte_spans,
    quoted_col,
    text_or_empty,
    nulls_last_id,
    remove_text_spans,
)
from moodtape.llm.previous_factors import longest_previous_factors
from moodtape.sources.scratch import materialize

MIN_BYTES = 100
BUCKET_RUNS = 5000
# Rows with the same id go to one task. Above this limit documents are renumbered to avoid skew; results are unchanged.
ROWS_PER_ID = 100
# Caps the broadcast size. Only this many of the largest buckets are split; the rest are sorted whole, with equal results.
MAX_CROWDED_ANCHORS = 1_000_000

Batches = Iterator[pa.RecordBatch]

# A run is bit-packed into one integer: text version, start offset, and window count minus one.
_VERSION_SHIFT, _START_SHIFT = 40, 8
_MAX_WINDOWS = 1 << _START_SHIFT
_HASH_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_HASHED_AT_ONCE = 1 << 17
_SORTED_AT_ONCE = 500


def find_repeats(
    docs: DataFrame, min_bytes: int = MIN_BYTES, bucket_runs: int = BUCKET_RUNS
) -> DataFrame:
    """Find the UTF-8 byte ranges of each ``text`` covered by ``min_bytes``-long substrings that occur earlier.

    Earlier means in a smaller ``doc_id`` or at a smaller offset in the same text; matches may overlap
    but never cross documents. Adds ``spans`` (the maximal duplicate ranges as half-open byte offsets),
    ``n_removed`` (their total length) and ``kept_bytes`` (the remaining bytes). Buckets with more than
    ``bucket_runs`` runs are split into individual windows, which does not affect the result.

    Null and short texts have no spans. Null ids sort last. Rows with the same id and text are treated
    as one document and get the same result; any number of different texts may share an id and are
    ordered by text. Long texts are not truncated. Empty input produces empty output, and existing
    columns with the output names are overwritten.
    """
    with_spans = _with_duplicate_spans(docs, min_bytes, bucket_runs)
    new_cols = {
        "spans": F.col("spans"),
        "n_removed": aggregate(
            "spans", lit(0).cast("long"), lambda acc, span: acc + span.end - span.start
        ),
        "kept_bytes": remove_byte_spans(text_or_empty("text"), F.col("spans")),
    }
    input_cols = {
        name: F.col("rest")[name]
        for name in docs.columns
        if name.lower() not in new_cols
    }
    return with_spans.select(
        *(
            col.alias(name)
            for name, col in (input_cols | {"text": F.col("text")} | new_cols).items()
        )
    )


def remove_repeats(docs: DataFrame, min_bytes: int = MIN_BYTES) -> DataFrame:
    """Remove the spans found by ``find_repeats`` from ``text``, preserving all rows and columns.

    Partially covered characters are removed entirely, so the text remains valid UTF-8. Nulls are preserved.
    """
    with_spans = _with_duplicate_spans(docs, min_bytes, BUCKET_RUNS)
    cleaned = remove_text_spans(F.col("text"), F.col("spans"))
    return with_spans.select(
        *(
            (cleaned if name == "text" else F.col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def _with_duplicate_spans(docs: DataFrame, width: int, bucket_runs: int) -> DataFrame:
    other_cols = struct(*(quoted_col(name) for name in docs.columns if name != "text"))
    keyed = docs.select(
        nulls_last_id().alias("id"),
        F.col("text").cast("string").alias("text"),
        other_cols.alias("rest"),
    )
    if keyed.groupBy("id").count().filter(F.col("count") > ROWS_PER_ID).isEmpty():
        return _search(keyed, width, bucket_runs)

    join_key = struct("id", unhex(sha2(text_or_empty("text"), 256)).alias("digest"))
    numbered = with_row_number(
        keyed.select("id", text_or_empty("text").alias("text")).distinct(),
        ["id", "text"],
        "number",
    )
    renumbered = materialize(
        numbered.select(F.col("number").alias("id"), "text", join_key.alias("rest"))
    )
    # Materialize so that adaptive query execution can split partitions skewed by a heavily duplicated row.
    doc_spans = materialize(
        _search(renumbered, width, bucket_runs).select(
            F.col("rest").alias("identity"), "spans"
        )
    )
    return keyed.join(doc_spans, join_key == F.col("identity")).select(
        "text", "rest", "spans"
    )


def _search(keyed: DataFrame, width: int, bucket_runs: int) -> DataFrame:
    """Return ``text``, ``rest`` and duplicate ``spans`` for each row. Assumes few rows share an ``id``."""
    # All three consumers of these rows read every column, so that Spark reuses a single shuffle.
    version = dense_rank().over(Window.partitionBy("id").orderBy("text")) - 1
    partitioned = spread(keyed, "id").withColumn("version", version.cast("long"))
    canonical_ids = (
        keyed.groupBy(unhex(sha2("text", 256)))
        .agg(F.min("id").alias("id"))
        .select("id")
        .distinct()
    )
    canonical_docs = partitioned.join(canonical_ids, "id")

    runs = canonical_docs.mapInArrow(
        partial(_emit_all_runs, width=width), "anchor long, id long, run long"
    )
    anchor_counts = runs.groupBy("anchor").agg(
        F.min("id").alias("id"), F.min("run").alias("run"), count("*").alias("n")
    )
    unique_runs = _collect_runs_per_document(
        anchor_counts.filter(F.col("n") == 1), "fresh"
    )

    shared_runs = canonical_docs.join(unique_runs, "id", "left").mapInArrow(
        partial(_emit_shared_runs, width=width),
        "anchor long, id long, run long, bytes binary",
    )
    first_runs = _collect_runs_per_document(
        _find_first_occurrences(shared_runs, width, bucket_runs), "firsts"
    )

    combined_runs = flatten(array_compact(array("fresh", "firsts")))
    joined = (
        partitioned.join(unique_runs, "id", "left")
        .join(first_runs, "id", "left")
        .withColumn("fresh", combined_runs)
        .drop("firsts")
    )
    spans_schema = StructType.fromDDL("spans array<struct<start int, end int>>")
    return joined.mapInArrow(
        partial(_emit_removed_spans, width=width),
        StructType([*keyed.schema[1:], *spans_schema]),
    )


def _collect_runs_per_document(runs: DataFrame, name: str) -> DataFrame:
    return (
        spread(runs.select("id", "run"), "id")
        .groupBy("id")
        .agg(collect_list("run").alias(name))
    )


def _select_earliest_runs(runs: DataFrame, *keys: str) -> DataFrame:
    return (
        runs.groupBy(*keys)
        .agg(F.min(struct("id", "run")).alias("first"))
        .select(*keys, "first.*")
    )


def _find_first_occurrences(
    shared_runs: DataFrame, width: int, bucket_runs: int
) -> DataFrame:
    """Return the runs of first-occurrence windows among runs with non-unique anchors."""
    distinct_runs = _select_earliest_runs(shared_runs, "anchor", "bytes")
    oversized = (
        distinct_runs.groupBy("anchor")
        .agg(count("run").alias("size"))
        .filter(F.col("size") > bucket_runs)
    )
    skewed_anchors = oversized.orderBy(desc("size"), "anchor").limit(
        MAX_CROWDED_ANCHORS
    )
    flagged = distinct_runs.join(broadcast(skewed_anchors), "anchor", "left")

    buckets = spread(
        flagged.filter(F.col("size").isNull()).drop("size"), "anchor"
    ).sortWithinPartitions("anchor")
    first_runs = buckets.mapInArrow(
        partial(_emit_first_occurrence_runs, width=width), "id long, run long"
    )

    # A line that appears in many different contexts skews its bucket, so deduplicate those buckets window by window.
    max_shift = F.col("run") % _MAX_WINDOWS
    shifts = when(F.col("size").isNotNull(), sequence(lit(0), max_shift.cast("int")))
    windows = flagged.withColumn("shift", explode(shifts)).select(
        "id",
        (F.col("run") - max_shift + shiftleft("shift", _START_SHIFT)).alias("run"),
        substring("bytes", F.col("shift") + 1, lit(width)).alias("bytes"),
    )
    return first_runs.unionByName(_select_earliest_runs(windows, "bytes").drop("bytes"))


def _iter_text_blocks(
    batches: Batches, block_bytes: int
) -> Iterator[tuple[pa.RecordBatch, np.ndarray, np.ndarray]]:
    for batch in batches:
        for block in iter_block_slices(batch["text"], block_bytes):
            yield batch[block], *flatten_bytes(batch["text"][block])


def _emit_all_runs(batches: Batches, width: int) -> Batches:
    for docs, data, offsets in _iter_text_blocks(batches, _HASHED_AT_ONCE):
        *runs, is_periodic = _find_anchored_runs(data, offsets, width)
        run_batch = _build_run_batch(docs, offsets, *runs)
        # A run that contains its anchor twice may have internal duplicates, so count it twice.
        yield pa.concat_batches([run_batch, run_batch.filter(is_periodic)])


def _emit_shared_runs(batches: Batches, width: int) -> Batches:
    for docs, data, offsets in _iter_text_blocks(batches, 8 * _HASHED_AT_ONCE):
        gap_starts, gap_ends = _find_uncovered_ranges(docs, offsets, width)
        byte_indices = concat_ranges(gap_starts, gap_ends - gap_starts)
        anchors, starts, sizes, _ = _find_anchored_runs(
            data[byte_indices], sizes_to_offsets(gap_ends - gap_starts), width
        )
        starts, raw = byte_indices[starts], data.tobytes()
        run_bytes = [
            raw[start : start + size + width - 1]
            for start, size in zip(starts.tolist(), sizes.tolist())
        ]
        yield _build_run_batch(docs, offsets, anchors, starts, sizes).append_column(
            "bytes", pa.array(run_bytes, pa.binary())
        )


def _emit_first_occurrence_runs(batches: Batches, width: int) -> Batches:
    for batch in _rebatch_by_bucket(batches):
        runs = batch.sort_by([("id", "ascending"), ("run", "ascending")])
        data, offsets = flatten_bytes(runs["bytes"])
        window_starts = concat_ranges(offsets[:-1], np.diff(offsets) - width + 1)
        first_starts = window_starts[
            longest_previous_factors(data, window_starts, width) < width
        ]
        starts, ends, run_indices = merge_ranges(
            first_starts, first_starts + 1, find_segment_indices(first_starts, offsets)
        )
        positions = (
            (runs["run"].to_numpy()[run_indices] >> _START_SHIFT)
            + starts
            - offsets[run_indices]
        )
        yield pa.record_batch(
            {
                "id": runs["id"].take(run_indices),
                "run": positions << _START_SHIFT | ends - starts - 1,
            }
        )


def _emit_removed_spans(batches: Batches, width: int) -> Batches:
    for docs, _, offsets in _iter_text_blocks(batches, 8 * _HASHED_AT_ONCE):
        starts, ends = _find_uncovered_ranges(docs, offsets, width)
        starts, ends, doc_indices = merge_ranges(
            starts, ends, find_segment_indices(starts, offsets)
        )
        bounds = [
            (bound - offsets[doc_indices]).astype(np.int32) for bound in (starts, ends)
        ]
        spans = to_list_array(
            doc_indices, pa.StructArray.from_arrays(bounds, ["start", "end"]), len(docs)
        )
        yield docs.select(["text", "rest"]).append_column("spans", spans)


def _find_anchored_runs(
    data: np.ndarray, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, ...]:
    """Return each run's anchor, start offset, window count, and whether its anchor repeats within it."""
    anchors, anchor_starts = _compute_window_anchors(data, width)
    stops = _window_stop_offsets(offsets, width)
    bounds = np.sort(
        np.concatenate(
            [np.flatnonzero(anchors[1:] != anchors[:-1]) + 1, offsets, stops]
        )
    )
    starts = bounds[:-1][np.diff(bounds) > 0]
    ends = bounds[1:][np.diff(bounds) > 0]
    in_bounds = starts < stops[find_segment_indices(starts, offsets)]
    starts, ends = starts[in_bounds], ends[in_bounds]

    # Periodic text can keep the same anchor indefinitely, so split long runs.
    n_chunks = -((starts - ends) // _MAX_WINDOWS)
    starts = np.repeat(starts, n_chunks) + _MAX_WINDOWS * concat_ranges(
        np.zeros_like(n_chunks), n_chunks
    )
    ends = np.minimum(np.repeat(ends, n_chunks), starts + _MAX_WINDOWS)
    # If a run continues past a window that starts with the anchor, the anchor must occur again.
    is_periodic = np.searchsorted(anchor_starts, starts) < np.searchsorted(
        anchor_starts, ends - 1
    )
    return anchors[starts].view(np.int64), starts, ends - starts, is_periodic


def _compute_window_anchors(
    data: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return every window's anchor and the indices of the windows that start with their anchor substring."""
    hashes, ngram_size = data * _HASH_FACTOR, 1
    while 2 * ngram_size <= width // 2:
        hashes ^= hashes >> np.uint64(29)
        hashes = hashes[:-ngram_size] * _HASH_FACTOR + hashes[ngram_size:]
        ngram_size = 2 * ngram_size
    anchors = hashes
    n_covered = 1
    ngrams_per_window = width - ngram_size + 1
    while n_covered < ngrams_per_window:
        step = min(n_covered, ngrams_per_window - n_covered)
        anchors = np.minimum(anchors[:-step], anchors[step:])
        n_covered = n_covered + step
    return anchors, np.flatnonzero(anchors == hashes[: len(anchors)])


def _window_stop_offsets(offsets: np.ndarray, width: int) -> np.ndarray:
    """Return the exclusive upper bound of the window start offsets in each text."""
    return np.maximum(offsets[:-1], offsets[1:] - width + 1)


def _build_run_batch(
    docs: pa.RecordBatch,
    offsets: np.ndarray,
    anchors: np.ndarray,
    starts: np.ndarray,
    sizes: np.ndarray,
) -> pa.RecordBatch:
    doc_indices = find_segment_indices(starts, offsets)
    runs = (
        docs["version"].to_numpy()[doc_indices] << _VERSION_SHIFT
        | (starts - offsets[doc_indices]) << _START_SHIFT
        | sizes - 1
    )
    return pa.record_batch(
        {"anchor": anchors, "id": docs["id"].take(doc_indices), "run": runs}
    )


def _find_uncovered_ranges(
    docs: pa.RecordBatch, offsets: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the byte ranges spanned by consecutive windows outside the first-occurrence runs in ``fresh``."""
    doc_indices = np.repeat(
        np.arange(len(docs)), docs["fresh"].value_lengths().fill_null(0).to_numpy()
    )
    runs = docs["fresh"].flatten().to_numpy()
    same_version = runs >> _VERSION_SHIFT == docs["version"].to_numpy()[doc_indices]
    starts = offsets[doc_indices[same_version]] + (
        runs[same_version] % (1 << _VERSION_SHIFT) >> _START_SHIFT
    )
    ends = starts + runs[same_version] % _MAX_WINDOWS + 1
    gap_starts = np.sort(np.concatenate([ends, offsets[:-1]]))
    gap_ends = np.sort(np.concatenate([starts, _window_stop_offsets(offsets, width)]))
    non_empty = gap_starts < gap_ends
    return gap_starts[non_empty], gap_ends[non_empty] + width - 1


def _rebatch_by_bucket(batches: Batches) -> Batches:
    """Regroup runs sorted by anchor into small batches without splitting a bucket."""
    pending = None
    for batch in batches:
        pending = batch if pending is None else pa.concat_batches([pending, batch])
        while len(pending) > _SORTED_AT_ONCE:
            anchors = pending["anchor"].to_numpy()
            split_index = np.searchsorted(anchors, anchors[_SORTED_AT_ONCE], "right")
            if split_index == len(pending):
                break
            yield pending[:split_index]
            pending = pending[split_index:]
    if pending:
        yield pending
