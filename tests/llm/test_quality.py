import random
import re
import zlib
from collections import Counter

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from moodtape.llm import queries
from moodtape.llm.ngram_features import ngram_features
from moodtape.llm.quality_classifier import TrainingConfig, train_quality_model
from moodtape.llm.quality_rules import (
    SKETCH_ERROR,
    filter_by_quality,
    fit_limits,
    judge,
    with_quality_metrics,
)
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose

COUNT_COLUMNS = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
GROUPED_DOCS_SCHEMA = "doc_id long, text string, lang string, source string"
LABELS_SCHEMA = "doc_id long, quality int"


def compute_expected_counts(text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        start + offset
        for start, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = len(re.findall("[#*$%&|<>]", text))
    return [
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    ]


def generate_symbol_heavy_text(seed):
    """Return synthetic text with symbols appended to its words, resembling source code or spam."""
    return prose(seed, 60).replace(" ", "# ")


@pytest.fixture(scope="module")
def sample_labels(sample_folder):
    rows = pq.read_table(f"{sample_folder}/labels.parquet").to_pylist()
    return {row["doc_id"]: row["quality"] for row in rows if row["quality"] is not None}


def test_counts_match_brute_force(spark):
    rng = random.Random(1)
    random_texts = [
        "".join(rng.choices(["a ", "b ", "a\n", "|\n", "\n"], k=rng.randint(0, 60)))
        for _ in range(100)
    ]
    texts = [
        *EDGE_CASE_TEXTS,
        *random_texts,
        "x x x x x",
        "x x x x x x",
        prose(1, 100_000),
        prose(2, 30_000) * 2,
        "same " * 50_000,
    ]
    results = collect_by_id(with_quality_metrics(documents(spark, texts)).drop("text"))
    for doc_id, text in enumerate(texts):
        assert [
            results[doc_id][column] for column in COUNT_COLUMNS
        ] == compute_expected_counts(text)


def test_base_rule_boundary_values(spark):
    repeated_prefix = "a b c d e x a b c d e "
    texts = [
        None,
        prose(1, 9),
        prose(1, 10),
        repeated_prefix + prose(2, 39),
        repeated_prefix + prose(2, 38),
    ]
    metrics_df = with_quality_metrics(
        documents(spark, texts).withColumns({"lang": lit("en"), "source": lit("web")})
    )
    results = collect_by_id(judge(metrics_df, fit_limits(metrics_df)))
    assert [results[doc_id]["base_failed"] for doc_id in range(5)] == [
        True,
        True,
        False,
        False,
        True,
    ]
    assert [results[doc_id]["kept"] for doc_id in range(5)] == [
        False,
        False,
        True,
        True,
        False,
    ]


def test_limits_apply_per_group_with_language_fallback_for_small_groups(spark):
    rows = [(seed, prose(seed, 60), "en", "news") for seed in range(400)]
    rows += [
        (seed, generate_symbol_heavy_text(seed), "en", "code")
        for seed in range(400, 450)
    ]
    rows += [
        (seed, generate_symbol_heavy_text(seed), None, None) for seed in range(450, 500)
    ]
    rejected_rows = [
        (500, generate_symbol_heavy_text(500), "en", "news"),
        (501, generate_symbol_heavy_text(501), "en", "tiny"),
        (502, generate_symbol_heavy_text(502), "rare", "tiny"),
        (503, prose(503, 600).replace(" ", ""), "en", "news"),
        (504, "".join(f"Menu\n{prose(seed, 5)}\n" for seed in range(30)), "en", "news"),
    ]
    accepted_rows = [
        (505, generate_symbol_heavy_text(505), "", "tiny"),
        (506, f"Hello\n{prose(506, 15)}\nHello", "en", "news"),
    ]
    docs_df = create_small_dataframe(
        spark, GROUPED_DOCS_SCHEMA, [*rows, *rejected_rows, *accepted_rows]
    )
    results = collect_by_id(
        judge(with_quality_metrics(docs_df), fit_limits(with_quality_metrics(docs_df)))
    )
    violations = {
        doc_id: row["broken_limits"]
        for doc_id, row in results.items()
        if not row["kept"]
    }
    assert violations == dict.fromkeys([500, 501, 502], ["symbols"]) | {
        503: ["word_length"],
        504: ["duplicate_lines"],
    }
    assert (
        collect_by_id(filter_by_quality(docs_df)).keys()
        == results.keys() - violations.keys()
    )


def test_limits_approximate_exact_quartiles_regardless_of_partitioning(spark):
    char_counts = np.random.default_rng(0).lognormal(8, 1, 2001).astype(int)
    schema = "lang string, source string, n_words long, word_chars long, n_symbols long, n_lines long, n_dup_lines long"
    metrics_df = create_small_dataframe(
        spark, schema, [("en", "web", 100, count, 0, 1, 0) for count in char_counts]
    )
    limits, partitioned_limits = (
        fit_limits(metrics_df.repartition(n_partitions), fence_width=0).first()
        for n_partitions in (1, 9)
    )
    assert limits == partitioned_limits and limits.symbols == (0, 0.1)
    quartiles = limits.word_length.low + 2, limits.word_length.high - 2
    assert quartiles == pytest.approx(
        np.quantile(char_counts / 100, [0.25, 0.75]), rel=SKETCH_ERROR
    )


def test_quality_rules_on_sample_data(
    spark, sample_folder, sample_texts, sample_labels
):
    results = collect_by_id(queries.quality_verdicts(spark, sample_folder))
    for doc_id, text in sample_texts.items():
        assert [
            results[doc_id][column] for column in COUNT_COLUMNS
        ] == compute_expected_counts(text)
    labelled_rows = [
        (label, results[doc_id]) for doc_id, label in sample_labels.items()
    ]
    passed_base_rule = [
        (label, row["kept"]) for label, row in labelled_rows if not row["base_failed"]
    ]
    assert np.mean([kept for label, kept in passed_base_rule if label]) >= 0.98
    assert np.mean([kept for label, kept in passed_base_rule if not label]) <= 0.2


def test_features_are_l2_normalized_and_independent_of_batch():
    texts = [text or "" for text in EDGE_CASE_TEXTS] + ["", "", "a", "a b a b!?"]
    batch_features = ngram_features(pa.array(texts), 2, 20)
    for i, text in enumerate(texts):
        row_slice = slice(*batch_features.offsets[i : i + 2])
        single_features = ngram_features(pa.array([text]), 2, 20)
        assert (
            batch_features.indices[row_slice].tolist()
            == single_features.indices.tolist()
        )
        assert np.linalg.norm(batch_features.values[row_slice]) == pytest.approx(1)
    # Unigrams: the start token and "!?" once each, "a" and "b" twice each. Bigrams: "a b" twice, three others once.
    assert sorted(np.round(11 * single_features.values**2)) == [1, 1, 1, 1, 1, 2, 2, 2]


def test_single_update_matches_hand_computed_weights(spark):
    config = TrainingConfig(hash_bits=4, alpha=1.0, beta=1.0, l1=0.1, l2=0.5, epochs=1)
    model = train_quality_model(
        documents(spark, [""]),
        create_small_dataframe(spark, LABELS_SCHEMA, [(0, 1)]),
        settings=config,
    )
    # The only feature and the intercept both have gradient -0.5, so each weight is (0.5 - 0.1) / ((1 + 0.5) / 1 + 0.5).
    assert model.weights[model.weights != 0] == pytest.approx([0.2, 0.2])
    assert model.score(documents(spark, [None])).first().score == pytest.approx(
        1 / (1 + np.exp(-0.4))
    )


def test_training_ignores_partitioning_duplicates_and_null_labels(spark):
    texts = [
        generate_symbol_heavy_text(seed) if seed % 3 else prose(seed, 60)
        for seed in range(60)
    ]
    labels = [(seed, int(seed % 3 == 0)) for seed in range(60)]
    docs_df = documents(spark, texts, partitions=1)
    baseline_model = train_quality_model(
        docs_df, create_small_dataframe(spark, LABELS_SCHEMA, labels)
    )
    dirty_labels_df = create_small_dataframe(
        spark,
        LABELS_SCHEMA,
        [*labels[::-1], *labels[:9], (None, 1), (3, None), (999, 0)],
    )
    assert train_quality_model(
        docs_df.union(docs_df).repartition(5), dirty_labels_df
    ).weights == pytest.approx(baseline_model.weights)

    results = collect_by_id(
        baseline_model.score(
            documents(
                spark,
                [
                    prose(100, 60),
                    generate_symbol_heavy_text(101),
                    prose(1, 200_000),
                    *EDGE_CASE_TEXTS,
                ],
            )
        )
    )
    assert results[0]["score"] > 0.5 > results[1]["score"]
    assert all(0 <= row["score"] <= 1 for row in results.values())


def test_training_deduplicates_examples_by_doc_id(spark):
    labels_df = create_small_dataframe(spark, LABELS_SCHEMA, [(0, 1)])
    config = TrainingConfig(hash_bits=10, epochs=1)
    texts = [prose(seed, 20) for seed in range(50)]
    duplicate_ids_df = documents(spark, texts).selectExpr("0L AS doc_id", "text")
    single_doc_model = train_quality_model(
        documents(spark, [min(texts)]), labels_df, settings=config
    )
    assert train_quality_model(
        duplicate_ids_df, labels_df, 1, config
    ).weights == pytest.approx(single_doc_model.weights)


def test_scores_default_to_one_half_without_labels(spark):
    docs_df = documents(spark, EDGE_CASE_TEXTS)
    assert {
        row.score
        for row in train_quality_model(
            docs_df, create_small_dataframe(spark, LABELS_SCHEMA)
        )
        .score(docs_df)
        .collect()
    } == {0.5}


def test_held_out_accuracy_without_label_leakage(
    spark, sample_folder, sample_labels, tmp_path
):
    held_out_ids = {
        doc_id for doc_id in sample_labels if zlib.crc32(str(doc_id).encode()) % 5 == 0
    }
    results = collect_by_id(queries.quality_scores(spark, sample_folder))
    assert {
        doc_id for doc_id in sample_labels if results[doc_id]["held_out"]
    } == held_out_ids
    assert (
        np.mean(
            [
                results[doc_id]["predicted"] == sample_labels[doc_id]
                for doc_id in held_out_ids
            ]
        )
        >= 0.93
    )

    flipped_labels = [
        {"doc_id": doc_id, "quality": label ^ (doc_id in held_out_ids)}
        for doc_id, label in sample_labels.items()
    ]
    schema = pa.schema({"doc_id": "int64", "quality": "int32"})
    pq.write_table(
        pa.Table.from_pylist(flipped_labels, schema), tmp_path / "labels.parquet"
    )
    pq.write_table(
        pq.read_table(f"{sample_folder}/documents.parquet"),
        tmp_path / "documents.parquet",
    )
    flipped_results = collect_by_id(queries.quality_scores(spark, str(tmp_path)))
    assert [flipped_results[doc_id]["score"] for doc_id in results] == pytest.approx(
        [row["score"] for row in results.values()]
    )
