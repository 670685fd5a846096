"""Find and remove benchmark passages in training documents, using one FM-index per corpus shard.

Each task indexes its own documents one shard at a time, so no text is shuffled and passages shared
by many documents do not cause skew. The benchmark is broadcast in size-bounded blocks, and each
block requires one pass over the corpus.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_union,
    coalesce,
    col,
    concat,
    get,
    lit,
    sort_array,
    struct,
    transform,
    zip_with,
)

from moodtape.llm.batches import (
    TokenizedWords,
    tokenize_words,
    to_list_array,
    merge_ranges,
    find_segment_indices,
    concat_ranges,
    with_arrow_columns,
)
from moodtape.llm.columns import (
    let,
    text_or_empty,
    unique_column_name,
    remove_text_spans,
)
from moodtape.llm.fm_index import FmIndex
from moodtape.sources.scratch import materialize

WINDOW_WORDS = 10
SHARD_BYTES = 2 << 20
BENCHMARK_BLOCK_BYTES = 8 << 20

# After lowercasing, a word is a run of digits, letters a-z and non-ASCII characters.
_WORD_BYTE_TABLE = bytes(value > 0x7F or chr(value).isalnum() for value in range(256))
_SEPARATOR, _FIRST_WORD = 1, 2
_SPAN_TYPE = "struct<start int, end int, first_word int, end_word int>"
_MATCHES_SCHEMA = f"n_words long, item_ids array<string>, spans array<{_SPAN_TYPE}>"


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    window_words: int = WINDOW_WORDS,
    shard_bytes: int = SHARD_BYTES,
    block_bytes: int = BENCHMARK_BLOCK_BYTES,
) -> DataFrame:
    """Annotate each document with the overlap between its ``text`` and ``benchmark`` (``item_id``, ``text``).

    A window is an n-gram of ``window_words`` words from an item, or the whole item if it is shorter.
    Matching ignores ASCII case and punctuation. Adds ``n_words``; ``n_hit``, the number of words covered
    by a matching window; ``item_ids``, the matching item ids as sorted strings; and ``spans``, the
    maximal runs of matched words as half-open byte and word offsets.

    Null or empty documents and items never match. Duplicate item ids are reported once, and a null id
    is reported as the empty string. Each row is matched on its text alone, regardless of ``doc_id``.
    An empty benchmark produces no matches. A text larger than ``shard_bytes`` gets its own shard.
    Empty input produces empty output, and input columns with the same names as the added columns
    are overwritten.
    """
    matches_df = None
    previous_col = unique_column_name(docs, "earlier")
    for block in _iter_benchmark_blocks(benchmark, block_bytes):
        matcher_factory = partial(
            _BenchmarkMatcher,
            docs.sparkSession.sparkContext.broadcast(block),
            window_words,
        )
        if matches_df is None:
            matches_df = with_arrow_columns(
                docs,
                [text_or_empty("text")],
                _MATCHES_SCHEMA,
                matcher_factory,
                shard_bytes,
            )
            continue
        previous_df = materialize(matches_df).withColumn(
            previous_col, struct("item_ids", "spans")
        )
        merged_columns = {
            "item_ids": array_union("item_ids", f"{previous_col}.item_ids"),
            "spans": _merge_spans(concat("spans", f"{previous_col}.spans")),
        }
        matches_df = with_arrow_columns(
            previous_df,
            [text_or_empty("text")],
            _MATCHES_SCHEMA,
            matcher_factory,
            shard_bytes,
        )
        matches_df = matches_df.withColumns(merged_columns).drop(previous_col)

    n_hit = aggregate(
        "spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.end_word - span.first_word,
    )
    return matches_df.withColumns({"n_hit": n_hit, "item_ids": sort_array("item_ids")})


def remove_contamination(
    docs: DataFrame, benchmark: DataFrame, window_words: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the spans found by ``find_contamination`` from ``text``, preserving rows, columns and nulls."""
    packed_df = (
        docs.select("text", struct("*").dropFields("text").alias("rest"))
        if len(docs.columns) > 1
        else docs
    )
    matches_df = find_contamination(packed_df, benchmark, window_words)
    clean_text = remove_text_spans(col("text"), col("spans"))
    return matches_df.select(
        *(
            (clean_text if name == "text" else col("rest")[name]).alias(name)
            for name in docs.columns
        )
    )


def _iter_benchmark_blocks(
    benchmark: DataFrame, block_bytes: int
) -> Iterator[list[tuple[str, bytes]]]:
    """Yield distinct items in blocks of up to ``block_bytes``, or one oversized item. Always yields a block."""
    items = benchmark.select(
        text_or_empty("item_id"), text_or_empty("text").cast("binary")
    ).distinct()
    block, size = [], 0
    for item_id, text in items.toLocalIterator():
        if block and size + len(item_id) + len(text) > block_bytes:
            yield block
            block, size = [], 0
        block.append((item_id, bytes(text)))
        size += len(item_id) + len(text)
    yield block


def _merge_spans(spans: Column) -> Column:
    """Merge overlapping or adjacent word spans by sorting starts and ends separately and detecting the gaps."""

    def merge(starts: Column, ends: Column) -> Column:
        merged_starts = F.filter(
            starts,
            lambda span, i: coalesce(
                span.first_word > get(ends, i - 1).end_word, lit(True)
            ),
        )
        merged_ends = F.filter(
            ends,
            lambda span, i: coalesce(
                span.end_word < get(starts, i + 1).first_word, lit(True)
            ),
        )
        return zip_with(
            merged_starts,
            merged_ends,
            lambda a, b: a.withField("end", b.end).withField("end_word", b.end_word),
        )

    sorted_ends = sort_array(
        transform(spans, lambda span: span.dropFields("start", "first_word"))
    )
    return let(
        sort_array(spans),
        lambda starts: let(sorted_ends, lambda ends: merge(starts, ends)),
    )


class _BenchmarkMatcher:
    """Matcher for one benchmark block. Each call indexes a shard's texts and searches them for the block's windows."""

    def __init__(self, block: Broadcast, window_words: int):
        self._item_ids = pa.array(
            [item_id for item_id, _ in block.value], pa.string()
        ).dictionary_encode()
        words = tokenize_words(
            pa.array([text for _, text in block.value], pa.binary()),
            _WORD_BYTE_TABLE,
            lower=True,
        )
        self._vocabulary = words.vocabulary
        self._codes = words.codes
        word_counts = np.diff(words.firsts)
        lengths = np.minimum(word_counts, window_words)
        n_windows = np.where(word_counts > 0, word_counts - lengths + 1, 0)
        self._ends = concat_ranges(words.firsts[:-1] + lengths, n_windows)
        self._lengths = np.repeat(lengths, n_windows)
        self._items = np.repeat(self._item_ids.indices.to_numpy(), n_windows)

    def __call__(self, texts: pa.Array) -> tuple:
        words = tokenize_words(texts, _WORD_BYTE_TABLE, lower=True)
        index = FmIndex(
            np.insert(words.codes + _FIRST_WORD, words.firsts[1:], _SEPARATOR)
        )
        (low, high, lengths), phrase_items = self._occurring_phrases(
            index, words.vocabulary
        )

        phrase_ids = np.repeat(np.arange(len(low)), high - low)
        positions = index.locate(concat_ranges(low, high - low))
        sort_order = np.argsort(positions)
        phrase_ids = phrase_ids[sort_order]
        positions = positions[sort_order]
        doc_indices = find_segment_indices(
            positions, words.firsts + np.arange(len(words.firsts))
        )
        first_words = positions - doc_indices

        doc_phrases = pa.table({"doc": doc_indices, "phrase": phrase_ids}).group_by(
            ["doc", "phrase"], use_threads=False
        )
        doc_items = doc_phrases.aggregate([]).join(
            phrase_items, "phrase", use_threads=False
        )
        doc_items = (
            doc_items.group_by(["doc", "item"], use_threads=False)
            .aggregate([])
            .sort_by("doc")
        )
        item_ids = self._item_ids.dictionary.take(doc_items["item"].to_numpy())
        return (
            np.diff(words.firsts),
            to_list_array(doc_items["doc"].to_numpy(), item_ids, len(texts)),
            _build_span_lists(
                words,
                *merge_ranges(
                    first_words, first_words + lengths[phrase_ids], doc_indices
                ),
            ),
        )

    def _occurring_phrases(
        self, index: FmIndex, vocabulary: pa.Array
    ) -> tuple[np.ndarray, pa.Table]:
        """Return the index row range and length of each distinct window in the shard, and a phrase-to-item table."""
        codes = (
            pc.index_in(self._vocabulary, vocabulary)
            .fill_null(-1)
            .to_numpy()[self._codes]
        )
        oov_counts = np.concatenate([[0], np.cumsum(codes < 0)])
        candidates = np.flatnonzero(
            oov_counts[self._ends] == oov_counts[self._ends - self._lengths]
        )
        low, high = index.search(
            codes + _FIRST_WORD, self._ends[candidates], self._lengths[candidates]
        )
        matches = np.stack([low, high, self._lengths[candidates]])[:, low < high]
        unique_matches, phrase_ids = np.unique(matches, axis=1, return_inverse=True)
        return unique_matches, pa.table(
            {"phrase": phrase_ids.ravel(), "item": self._items[candidates[low < high]]}
        )


def _build_span_lists(
    words: TokenizedWords, starts: np.ndarray, ends: np.ndarray, doc_indices: np.ndarray
) -> pa.Array:
    fields = {
        "start": words.starts[starts] - words.offsets[doc_indices],
        "end": words.ends[ends - 1] - words.offsets[doc_indices],
        "first_word": starts - words.firsts[doc_indices],
        "end_word": ends - words.firsts[doc_indices],
    }
    return to_list_array(
        doc_indices,
        pa.StructArray.from_arrays(list(fields.values()), list(fields)),
        len(words.firsts) - 1,
    )
