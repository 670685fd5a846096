"""Near-duplicate detection using SimHash fingerprints (Charikar, 2002) and BK-tree search.

Fingerprints are deduplicated before the search, so any number of exact copies costs one node. Two
fingerprints within Hamming distance ``r`` match on at least two of any ``r + 2`` bit blocks, so
bucketing by every pair of blocks guarantees a shared bucket. Each bucket is split into bounded-size
shards, and each shard is indexed as a BK-tree. Trees are replicated to their bucket's shards with
a join, so no single process ever holds the fingerprints of the whole corpus.
"""

from collections.abc import Iterator
from functools import partial
from itertools import combinations, islice, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    sort_array,
    struct,
    xxhash64,
)
from xxhash import xxh64_intdigest

from moodtape.distributed.components import connected_components
from moodtape.llm.batches import with_arrow_columns
from moodtape.llm.bk_tree import build_tree, search_tree
from moodtape.llm.columns import text_or_empty, nulls_last_id, unique_column_name
from moodtape.sources.scratch import materialize

SHINGLE_WORDS = 3
MAX_DISTANCE = 2
SHARD_SIZE = 2000
HASH_SEED = 42

_VOTE_BATCH_SIZE = 2**16 - 1


def with_fingerprints(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Add a 64-bit SimHash ``fingerprint`` of ``text``: the bitwise majority of its shingles' XXH64 hashes.

    Text is split on ASCII whitespace, and only A-Z is lowercased. Repeated shingles count every time.
    A text shorter than ``shingle_words`` is a single shingle; null, empty and blank texts get 0.
    """

    def hash_texts(texts: pa.Array) -> list[np.ndarray]:
        return [
            np.frombuffer(
                b"".join(
                    _compute_fingerprint(text, shingle_words)
                    for text in texts.to_pylist()
                ),
                np.int64,
            )
        ]

    return with_arrow_columns(
        docs,
        [text_or_empty("text").cast("binary")],
        "fingerprint long",
        lambda: hash_texts,
    )


def near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` for each input row; see ``group_fingerprints``.

    Texts with no words get fingerprint 0, which is matched like any other. Long texts are not truncated,
    and tied bits resolve to 0. Other columns are ignored, and empty input produces empty output.
    """
    fingerprints = with_fingerprints(docs.select("doc_id", "text"), shingle_words).drop(
        "text"
    )
    return group_fingerprints(materialize(fingerprints), max_distance)


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep the document with the smallest ``doc_id`` in each near-duplicate group, with all its columns.

    Exactly one row is kept per group, even with duplicate rows or ids. Null ids sort last, and
    ties between different texts with the same id are broken by text hash.
    """
    *key_cols, rank_col = (
        unique_column_name(docs, prefix) for prefix in ("id", "digest", "copy")
    )
    keyed = docs.withColumns(
        dict(zip(key_cols, [nulls_last_id(), xxhash64("text")], strict=True))
    )
    groups = near_duplicate_groups(
        keyed.select(struct(key_cols).alias("doc_id"), "text"),
        shingle_words,
        max_distance,
    )
    canonical_keys = (
        groups.filter(col("doc_id") == col("component_id"))
        .select("doc_id.*")
        .distinct()
    )
    dedup_window = Window.partitionBy(key_cols).orderBy(
        struct("*").dropFields("text").cast("string")
    )
    deduplicated = keyed.withColumn(rank_col, row_number().over(dedup_window)).filter(
        col(rank_col) == 1
    )
    # The window and the join use the same plain key columns, so the texts are shuffled only once.
    return deduplicated.join(canonical_keys, key_cols).drop(*key_cols, rank_col)


def group_fingerprints(
    fingerprints: DataFrame,
    max_distance: int = MAX_DISTANCE,
    shard_size: int = SHARD_SIZE,
) -> DataFrame:
    """Label each ``doc_id`` and ``fingerprint`` with the smallest id in its connected component.

    Fingerprints are connected if their Hamming distance is at most ``max_distance``. Duplicate rows
    are preserved. Rows with a null id are matched normally but ignored when choosing the smallest id,
    so ``component_id`` is null only if every id in the component is null.
    """
    nodes = materialize(
        fingerprints.groupBy("fingerprint").agg(F.min("doc_id").alias("own_id"))
    )
    components = connected_components(
        _find_near_duplicate_edges(nodes, max_distance, shard_size), ordered_passes=3
    )
    linked = materialize(
        nodes.join(components.withColumnRenamed("node", "fingerprint"), "fingerprint")
    )
    # Materialize both sides of the join so that adaptive query execution (AQE) can split a skewed component.
    min_ids = materialize(
        linked.groupBy("component").agg(F.min("own_id").alias("linked_id"))
    )
    labels = nodes.join(
        linked.join(min_ids, "component").select("fingerprint", "linked_id"),
        "fingerprint",
        "left",
    )
    labels = materialize(
        labels.select(
            "fingerprint", coalesce("linked_id", "own_id").alias("component_id")
        )
    )
    return (
        fingerprints.select("doc_id", "fingerprint")
        .join(labels, "fingerprint")
        .select("doc_id", *labels.columns)
    )


def _bucket_masks(max_distance: int) -> list[int]:
    n_blocks = max_distance + 2
    blocks = [
        sum(1 << bit for bit in range(block, 64, n_blocks)) for block in range(n_blocks)
    ]
    return (
        np.array(
            [first | second for first, second in combinations(blocks, 2)], np.uint64
        )
        .view(np.int64)
        .tolist()
    )


def _find_near_duplicate_edges(
    distinct_fingerprints: DataFrame, max_distance: int, shard_size: int
) -> DataFrame:
    """Return edges (``a``, ``b``) with the same connected components as all pairs within ``max_distance``."""
    fingerprint = col("fingerprint")
    bucket_keys = [
        xxhash64(lit(mask), fingerprint.bitwiseAND(mask))
        for mask in _bucket_masks(max_distance)
    ]
    bucketed = distinct_fingerprints.select(
        fingerprint, explode(array(*bucket_keys)).alias("bucket")
    )
    bucket_sizes = bucketed.groupBy("bucket").count().filter(col("count") > 1)
    shard_counts = materialize(
        bucket_sizes.select("bucket", ceil(col("count") / shard_size).alias("n_shards"))
    )
    shards = (
        bucketed.join(shard_counts, "bucket")
        .groupBy(
            "bucket",
            "n_shards",
            pmod(xxhash64(fingerprint), col("n_shards")).alias("shard"),
        )
        .agg(sort_array(collect_list(fingerprint)).alias("nodes"))
    )
    trees = materialize(
        with_arrow_columns(
            shards, [col("nodes")], "parents array<int>", lambda: _build_trees
        )
    )

    replicated_trees = trees.withColumn(
        "shard", explode(sequence(col("shard"), col("n_shards") - 1))
    )
    probes = trees.select("bucket", "shard", col("nodes").alias("probes"))
    search_inputs = replicated_trees.join(probes, ["bucket", "shard"]).select(
        "nodes", "parents", "probes"
    )
    return search_inputs.mapInArrow(
        partial(_search_trees, radius=max_distance), "a long, b long"
    ).distinct()


def _compute_fingerprint(text: bytes, shingle_words: int) -> bytes:
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = np.fromiter(map(xxh64_intdigest, shingles, repeat(HASH_SEED)), np.uint64)
    bit_counts = np.zeros(64, np.int64)
    for start in range(0, len(hashes), _VOTE_BATCH_SIZE):
        bits = np.unpackbits(hashes[start : start + _VOTE_BATCH_SIZE].view(np.uint8))
        bit_counts += bits.reshape(-1, 64).sum(axis=0, dtype=np.uint16)
    return np.packbits(2 * bit_counts > len(hashes)).tobytes()


def _build_trees(shards: pa.Array) -> list[list[list[int]]]:
    return [[build_tree(nodes) for nodes in shards.to_pylist()]]


def _search_trees(
    batches: Iterator[pa.RecordBatch], radius: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        rows = zip(*batch.columns, strict=True)
        edges = [
            _build_star_edges(*(cell.values.to_numpy() for cell in row), radius)
            for row in rows
        ]
        yield pa.record_batch(list(np.hstack(edges)), ["a", "b"])


def _build_star_edges(
    nodes: np.ndarray, parents: np.ndarray, probes: np.ndarray, radius: int
) -> np.ndarray:
    """Connect each fingerprint to the smallest in its local component, giving fewer edges than fingerprints."""
    fingerprints = np.union1d(nodes, probes)
    node_indices = np.searchsorted(fingerprints, nodes)
    probe_indices = np.searchsorted(fingerprints, probes)
    roots = np.arange(len(fingerprints))
    for node, matches in search_tree(nodes, parents, probes, radius):
        node_root = roots[node_indices[node]]
        match_roots = roots[probe_indices[matches]]
        if (match_roots != node_root).any():
            merge_mask = np.zeros(len(fingerprints), bool)
            merge_mask[match_roots] = merge_mask[node_root] = True
            roots[merge_mask[roots]] = min(node_root, match_roots.min())
    edges = np.stack([fingerprints[roots], fingerprints])
    return edges[:, edges[0] != edges[1]]
