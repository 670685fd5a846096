import hashlib
import random
from collections import Counter
from itertools import groupby
from os.path import commonprefix

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import queries, suffix_dedup
from moodtape.llm.previous_factors import (
    longest_previous_factors,
    previous_smaller_indices,
)
from moodtape.llm.suffix_dedup import find_repeats, remove_repeats
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import (
    DOCS_SCHEMA,
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    prose,
)


def brute_force_dedup(texts, width):
    """Yield each text's removed spans and remaining bytes, tracking every byte window seen so far."""
    seen = set()
    for text in texts:
        raw = (text or "").encode()
        removed_mask = bytearray(len(raw))
        for start in range(len(raw) - width + 1):
            if raw[start : start + width] in seen:
                removed_mask[start : start + width] = b"\x01" * width
            seen.add(raw[start : start + width])
        runs = (
            list(run)
            for is_removed, run in groupby(range(len(raw)), removed_mask.__getitem__)
            if is_removed
        )
        spans = [{"start": run[0], "end": run[-1] + 1} for run in runs]
        yield spans, bytes(
            byte for byte, is_removed in zip(raw, removed_mask) if not is_removed
        )


def assert_matches_brute_force(spark, texts, width, **options):
    actual = collect_by_id(find_repeats(documents(spark, texts), width, **options))
    for doc_id, (spans, kept_bytes) in enumerate(brute_force_dedup(texts, width)):
        assert (actual[doc_id]["spans"], actual[doc_id]["kept_bytes"]) == (
            spans,
            kept_bytes,
        )
        assert actual[doc_id]["n_removed"] == len((texts[doc_id] or "").encode()) - len(
            kept_bytes
        )


@settings(deadline=None, database=None)
@given(st.integers(1, 70).flatmap(lambda size: st.permutations(range(size))))
def test_previous_smaller_indices(values):
    expected = [
        max((j for j in range(i) if values[j] < value), default=-1)
        for i, value in enumerate(values)
    ]
    assert previous_smaller_indices(np.array(values)).tolist() == expected


@settings(deadline=None, database=None)
@given(
    st.lists(st.sampled_from([0, 1, 255]), min_size=6, max_size=60), st.integers(1, 6)
)
def test_longest_previous_factors(data, depth):
    windows = [
        bytes(data[start : start + depth]) for start in range(len(data) - depth + 1)
    ]
    expected = [
        max((len(commonprefix([a, b])) for b in windows[:i]), default=0)
        for i, a in enumerate(windows)
    ]
    assert (
        longest_previous_factors(
            np.array(data, np.uint8), np.arange(len(windows)), depth
        ).tolist()
        == expected
    )


def test_removes_repeated_substrings(spark):
    texts = ["abcdef", "xxcdefyy", "zzzzzzz", "ab", "cd", None, "éabcd", "Éabc©abc"]
    deduped = collect_by_id(remove_repeats(documents(spark, texts), min_bytes=4))
    # In the last text, only the second byte of "é" plus "abc" is a repeat, but all of "©" is removed.
    assert [deduped[doc_id]["text"] for doc_id in range(8)] == [
        "abcdef",
        "xxyy",
        "z",
        "ab",
        "cd",
        None,
        "é",
        "Éabc",
    ]


def test_duplicates_shared_passages_and_edge_cases_match_brute_force(spark):
    passage = prose(1, 60)
    long_text = prose(2, 40_000)
    ascii_text = prose(9, 90).encode("ascii", "ignore").decode()
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        *(
            f"{prose(seed, 30)} {passage} {prose(-seed - 99, 30)}"
            for seed in range(10, 30)
        ),
        long_text,
        f"{long_text[:90_000]}!{long_text[90_000:]}",
        "again and " * 3000,
        ascii_text,
        f"<{ascii_text[:99]}>",
        f"<{ascii_text[1:101]}>",
    ]
    assert_matches_brute_force(spark, texts, 100)


@pytest.mark.parametrize(("width", "bucket_runs"), [(1, 5000), (7, 5000), (12, 3)])
def test_dense_repeats_with_and_without_bucket_splitting(spark, width, bucket_runs):
    rng = random.Random(width)
    texts = ["".join(rng.choices("ab\x00é", k=rng.randint(0, 300))) for _ in range(50)]
    assert_matches_brute_force(spark, texts, width, bucket_runs=bucket_runs)


def test_result_is_independent_of_partitioning_and_batching(spark, many_partitions):
    assert_matches_brute_force(
        spark, [f"{prose(seed % 5, 25)} {prose(seed, 20)}" for seed in range(30)], 40
    )


def test_null_and_duplicate_ids(spark):
    rows = [
        (None, "first"),
        (5, "first"),
        (5, "first"),
        (7, "b third"),
        (7, "a third"),
        (None, "other"),
    ]
    deduped = remove_repeats(
        create_small_dataframe(spark, DOCS_SCHEMA, rows), min_bytes=5
    ).collect()
    expected = [
        (None, ""),
        (5, "first"),
        (5, "first"),
        (7, "b"),
        (7, "a third"),
        (None, "other"),
    ]
    assert sorted(map(tuple, deduped), key=repr) == sorted(expected, key=repr)


def test_skewed_ids_are_split_into_unique_keys(spark, monkeypatch):
    texts = [
        f"{prose(seed, 9)} {prose(seed % 7, 12)}" for seed in range(450)
    ] + EDGE_CASE_TEXTS * 3
    rows = [([None, 200, i][i % 3], text) for i, text in enumerate(texts)] + [
        (9, prose(-1, 30))
    ] * 150
    original_search = suffix_dedup._search
    rows_per_id = []

    def search_spy(keyed_df, *args):
        rows_per_id.extend(
            row["count"] for row in keyed_df.groupBy("id").count().collect()
        )
        return original_search(keyed_df, *args)

    monkeypatch.setattr(suffix_dedup, "_search", search_spy)
    actual = (
        find_repeats(
            create_small_dataframe(spark, DOCS_SCHEMA, rows).repartition(3), 30
        )
        .toArrow()
        .to_pylist()
    )
    assert set(rows_per_id) == {1}
    assert Counter((row["doc_id"], row["text"]) for row in actual) == Counter(rows)

    distinct = sorted({(doc_id is None, doc_id, text or "") for doc_id, text in rows})
    expected = dict(
        zip(
            (row[1:] for row in distinct),
            brute_force_dedup((row[2] for row in distinct), 30),
            strict=True,
        )
    )
    for row in actual:
        assert (row["spans"], row["kept_bytes"]) == expected[
            row["doc_id"], row["text"] or ""
        ]


def test_texts_are_shuffled_once(spark, sample_folder):
    docs_df = spark.read.parquet(f"{sample_folder}/documents.parquet")
    deduped_df = remove_repeats(docs_df)
    deduped_df.toArrow()
    plan = (
        deduped_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )
    assert (
        sum("FileScan" in line and "source" in line for line in plan.splitlines()) == 1
    )


def test_repeated_passages_query_on_sample_data(spark, sample_folder, sample_texts):
    actual = collect_by_id(queries.repeated_passages(spark, sample_folder))
    doc_ids = sorted(sample_texts)
    for doc_id, (spans, kept_bytes) in zip(
        doc_ids, brute_force_dedup(map(sample_texts.get, doc_ids), 100), strict=True
    ):
        n_bytes = len((sample_texts[doc_id] or "").encode())
        expected = [
            doc_id,
            n_bytes,
            n_bytes - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
            spans,
        ]
        assert list(actual[doc_id].values()) == expected
