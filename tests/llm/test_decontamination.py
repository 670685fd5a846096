import hashlib
import random
import re

import numpy as np
import pyarrow.parquet as pq
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from moodtape.llm import queries
from moodtape.llm.decontamination import find_contamination, remove_contamination
from moodtape.llm.fm_index import FmIndex, build_suffix_array
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose

ITEMS_SCHEMA = "item_id long, text string"
SYMBOL_SEQUENCES = st.lists(st.integers(1, 3), max_size=150)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(texts, items, width=10):
    """Yield each text's word count, matched word positions and matched item IDs by checking every n-gram."""
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = split_words(text)
        for start in range(max(len(words) - width, 0) + 1 if words else 0):
            item_ids_by_ngram.setdefault(
                tuple(words[start : start + width]), set()
            ).add("" if item_id is None else str(item_id))
    lengths = {len(ngram) for ngram in item_ids_by_ngram}
    for text in texts:
        words = split_words(text)
        hit_positions = set()
        matched_ids = set()
        for length in lengths:
            for start in range(len(words) - length + 1):
                if ids := item_ids_by_ngram.get(tuple(words[start : start + length])):
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ids
        yield len(words), hit_positions, sorted(matched_ids)


def assert_matches_brute_force(spark, texts, items, width=10, **options):
    results = collect_by_id(
        find_contamination(
            documents(spark, texts),
            create_small_dataframe(spark, ITEMS_SCHEMA, items),
            width,
            **options,
        )
    )
    for doc_id, (n_words, hit_positions, item_ids) in enumerate(
        brute_force_contamination(texts, items, width)
    ):
        row = results[doc_id]
        assert (row["n_words"], row["n_hit"], row["item_ids"]) == (
            n_words,
            len(hit_positions),
            item_ids,
        )
        assert [span["first_word"] for span in row["spans"]] == sorted(
            pos for pos in hit_positions if pos - 1 not in hit_positions
        )
        words = split_words(texts[doc_id])
        text_bytes = (texts[doc_id] or "").encode()
        for span in row["spans"]:
            assert (
                split_words(text_bytes[span["start"] : span["end"]].decode())
                == words[span["first_word"] : span["end_word"]]
            )


@settings(deadline=None, database=None)
@given(SYMBOL_SEQUENCES)
def test_suffix_array_matches_naive_sort(symbols):
    symbols = [*symbols, *symbols, 0]
    assert build_suffix_array(np.array(symbols)).tolist() == sorted(
        range(len(symbols)), key=lambda i: symbols[i:]
    )


@settings(deadline=None, database=None)
@given(SYMBOL_SEQUENCES, st.lists(st.integers(1, 3), min_size=1, max_size=4))
def test_fm_index_locates_every_occurrence(symbols, pattern):
    symbols = [*symbols, 3]
    index = FmIndex(np.array(symbols))
    (low,), (high,) = index.search(
        np.array(pattern), np.array([len(pattern)]), np.array([len(pattern)])
    )
    expected = [
        i for i in range(len(symbols)) if symbols[i : i + len(pattern)] == pattern
    ]
    assert sorted(index.locate(np.arange(low, high))) == expected


def test_finds_and_removes_contaminated_spans(spark):
    items_df = create_small_dataframe(
        spark,
        ITEMS_SCHEMA,
        [(10, "one two three four"), (9, "Six!"), (7, "never seen")],
    )
    docs_df = documents(
        spark, ["Zéro, ONE two-three; four five six.", "one two", "three four"]
    )
    results = collect_by_id(find_contamination(docs_df, items_df, window_words=3))
    assert (results[0]["n_words"], results[0]["n_hit"], results[0]["item_ids"]) == (
        7,
        5,
        ["10", "9"],
    )
    assert results[1]["n_hit"] == results[2]["n_hit"] == 0
    assert collect_by_id(remove_contamination(docs_df, items_df, window_words=3))[
        0
    ] == {"doc_id": 0, "text": "Zéro,  five ."}


def test_handles_edge_case_texts_and_items(spark):
    passage = prose(1, 40)
    texts = [
        *EDGE_CASE_TEXTS,
        passage,
        passage.upper(),
        f"{prose(2, 150_000)} {passage}",
        "a " * 5000,
    ]
    items = [(1, passage), (1, passage), (1, "two words"), (2, passage[60:])]
    items += [(None, "A"), (3, None), (4, "?!"), (5, "école")]
    assert_matches_brute_force(spark, texts, items)


@pytest.mark.parametrize("options", [{}, {"shard_bytes": 200}, {"block_bytes": 60}])
def test_results_are_independent_of_shard_and_block_size(spark, options):
    rng = random.Random(3)
    texts = [" ".join(rng.choices("abcde", k=rng.randint(0, 60))) for _ in range(40)]
    items = [
        (item_id, " ".join(rng.choices("abcde", k=rng.randint(2, 9))))
        for item_id in range(12)
    ]
    assert_matches_brute_force(spark, texts, items, width=3, **options)


def test_empty_benchmark_leaves_texts_unchanged(spark):
    results = collect_by_id(
        remove_contamination(
            documents(spark, EDGE_CASE_TEXTS),
            create_small_dataframe(spark, ITEMS_SCHEMA),
        )
    )
    assert [
        results[doc_id]["text"] for doc_id in range(len(EDGE_CASE_TEXTS))
    ] == EDGE_CASE_TEXTS


def test_contamination_query_matches_brute_force_on_sample_data(
    spark, sample_folder, sample_texts
):
    items = [
        tuple(row.values())
        for row in pq.read_table(f"{sample_folder}/benchmark.parquet").to_pylist()
    ]
    results = collect_by_id(
        queries.benchmark_contamination(spark, sample_folder).drop("spans")
    )
    assert any(row["contaminated"] for row in results.values())
    for doc_id, (n_words, hit_positions, item_ids) in zip(
        sample_texts,
        brute_force_contamination(sample_texts.values(), items),
        strict=True,
    ):
        digest = hashlib.sha256(",".join(item_ids).encode()).hexdigest()
        assert list(results[doc_id].values()) == [
            doc_id,
            n_words,
            len(hit_positions),
            len(item_ids),
            digest,
            bool(hit_positions),
        ]
