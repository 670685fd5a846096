import random
import re

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit, xxhash64
from xxhash import xxh64_intdigest

from moodtape.llm import queries
from moodtape.llm.bk_tree import build_tree, search_tree
from moodtape.llm.simhash import (
    drop_near_duplicates,
    group_fingerprints,
    near_duplicate_groups,
    with_fingerprints,
)
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
)

SMALL_FINGERPRINTS = st.lists(
    st.integers(-40, 200), min_size=1, max_size=60, unique=True
)


def fingerprint(text):
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = (
        [" ".join(words[start : start + 3]) for start in range(max(len(words) - 2, 1))]
        if words
        else []
    )
    hashes = np.array(
        [xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles], np.uint64
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def distance(a, b):
    return ((a ^ b) % 2**64).bit_count()


def brute_force_connected_components(fingerprints, radius):
    """Map each ID to the smallest ID in its connected component by comparing all pairs."""
    component_ids = {}
    for root_id in sorted(fingerprints):
        frontier = [] if root_id in component_ids else [root_id]
        component_ids.setdefault(root_id, root_id)
        while frontier:
            current = fingerprints[frontier.pop()]
            neighbors = [
                doc_id
                for doc_id in fingerprints
                if doc_id not in component_ids
                and distance(current, fingerprints[doc_id]) <= radius
            ]
            component_ids.update(dict.fromkeys(neighbors, root_id))
            frontier += neighbors
    return component_ids


@settings(deadline=None, database=None)
@given(SMALL_FINGERPRINTS, SMALL_FINGERPRINTS, st.integers(0, 3))
def test_bk_tree_search_matches_brute_force(nodes, probes, radius):
    hits = search_tree(
        np.array(nodes), np.array(build_tree(nodes)), np.array(probes), radius
    )
    pairs = sorted(
        (nodes[node_index], probes[probe_index])
        for node_index, probe_indices in hits
        for probe_index in probe_indices
    )
    assert pairs == sorted(
        (a, b) for a in nodes for b in probes if distance(a, b) <= radius
    )


def test_fingerprints_match_reference_on_edge_cases(spark):
    texts = [*EDGE_CASE_TEXTS, "a b c d", prose(1, 70_000)]
    results = collect_by_id(with_fingerprints(documents(spark, texts)))
    assert [
        results[doc_id]["fingerprint"] % 2**64 for doc_id in range(len(texts))
    ] == list(map(fingerprint, texts))


def test_single_shingle_fingerprint_equals_shingle_hash(spark):
    docs_df = documents(spark, ["Two\t WORDS"]).withColumn(
        "hash", xxhash64(lit("two words"))
    )
    row = with_fingerprints(docs_df).first()
    assert row.fingerprint == row.hash


@pytest.mark.parametrize(
    ("radius", "shard_size"), [(0, 2000), (2, 2000), (2, 9), (3, 40)]
)
def test_grouping_matches_brute_force_on_chains_and_dense_clusters(
    spark, radius, shard_size
):
    rng = random.Random(5)
    chain = [rng.getrandbits(64)]
    for _ in range(40):
        chain.append(chain[-1] ^ 1 << rng.randrange(64) ^ 1 << rng.randrange(64))
    dense_cluster = [
        2**63 ^ sum(1 << bit for bit in rng.sample(range(0, 64, 3), 4))
        for _ in range(150)
    ]
    values = [
        value - 2**63
        for value in [
            *chain,
            *dense_cluster,
            *chain[:5],
            *(rng.getrandbits(64) for _ in range(30)),
        ]
    ]
    fingerprints = dict(zip(rng.sample(range(-500, 500), len(values)), values))
    fingerprints_df = create_small_dataframe(
        spark, "doc_id long, fingerprint long", fingerprints.items()
    )
    results = collect_by_id(group_fingerprints(fingerprints_df, radius, shard_size))
    assert {
        doc_id: row["component_id"] for doc_id, row in results.items()
    } == brute_force_connected_components(fingerprints, radius)


def test_deduplication_keeps_one_document_per_group(spark):
    text, other_text = prose(1, 4000), prose(2, 50)
    rows = [
        (3, text),
        (3, text),
        (4, text + " more"),
        (None, text),
        (None, other_text),
        (8, None),
        (9, " "),
    ]
    docs_df = create_small_dataframe(spark, DOCS_SCHEMA, rows)
    groups = near_duplicate_groups(docs_df).select("doc_id", "component_id").collect()
    assert sorted(map(tuple, groups), key=repr) == [
        (3, 3),
        (3, 3),
        (4, 3),
        (8, 8),
        (9, 8),
        (None, 3),
        (None, None),
    ]
    assert sorted(map(tuple, drop_near_duplicates(docs_df).collect()), key=repr) == [
        (3, text),
        (8, None),
        (None, other_text),
    ]


def test_deduplication_shuffles_texts_once(spark, many_partitions):
    deduplicated_df = drop_near_duplicates(
        create_small_dataframe(spark, DOCS_SCHEMA, enumerate(["one", "two"]))
    )
    plan_above_scan = (
        deduplicated_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("LocalTableScan")[0]
    )
    assert "SortMergeJoin" in plan_above_scan and plan_above_scan.count("Exchange") == 1


def test_simhash_query_matches_brute_force_on_sample_data(
    spark, sample_folder, sample_texts
):
    fingerprints = {doc_id: fingerprint(text) for doc_id, text in sample_texts.items()}
    expected = {
        doc_id: (doc_id, f"{fingerprints[doc_id]:016x}", component_id)
        for doc_id, component_id in brute_force_connected_components(
            fingerprints, 2
        ).items()
    }
    assert {
        row.doc_id: tuple(row)
        for row in queries.simhash_groups(spark, sample_folder).collect()
    } == expected
