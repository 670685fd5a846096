"""Test every operator with empty input, nulls, duplicates and columns that collide with its internal column names."""

import pytest
from pyspark.sql.functions import lit

from moodtape.llm import queries
from moodtape.llm.chat_threads import build_chats, format_chats, link_replies
from moodtape.llm.decontamination import find_contamination, remove_contamination
from moodtape.llm.licenses import scan_licenses
from moodtape.llm.quality_classifier import TrainingConfig, train_quality_model
from moodtape.llm.quality_rules import (
    filter_by_quality,
    fit_limits,
    judge,
    with_quality_metrics,
)
from moodtape.llm.sentence_pieces import decode_pieces, encode_pieces
from moodtape.llm.simhash import drop_near_duplicates
from moodtape.llm.site_templates import extract_main_text
from moodtape.llm.suffix_dedup import find_repeats, remove_repeats
from moodtape.llm.token_counts import count_tokens
from moodtape.llm.tokenizer_files import tokenizer_path
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import prose

# Combine the columns of all corpus tables so that one synthetic table can serve as any operator input.
SCHEMA = (
    "doc_id long, item_id long, quality int, conv_id long, turn long, role string,"
    " lang string, source string, url string, html string, text string"
)
POPULATED_ROW = (
    1,
    1,
    1,
    1,
    0,
    "user",
    "en",
    "web",
    "http://a.test/",
    "<p>page",
    prose(1, 40),
)
CONFLICTING_COLUMN_NAMES = (
    "anchor band base_failed bucket computed COPY count counts earlier fingerprint fresh host id item_ids kept key"
    " level license limits matches message_id n_bytes n_tokens N_WORDS position rest row run score spans start template"
    " token_ids version words dotted.name"
).split()

# Each operator with its expected row count for an input of two identical rows and one all-null row.
OPERATORS = {
    "find_contamination": (lambda df: find_contamination(df, df), 3),
    "remove_contamination": (lambda df: remove_contamination(df, df), 3),
    "pieces": (
        lambda df: decode_pieces(
            encode_pieces(df, path := tokenizer_path(queries.SENTENCEPIECE_MODEL_FILE)),
            path,
        ),
        3,
    ),
    "find_repeats": (find_repeats, 3),
    "remove_repeats": (remove_repeats, 3),
    "count_tokens": (
        lambda df: count_tokens(df, tokenizer_path(queries.TOKENIZER_FILE)),
        3,
    ),
    "drop_near_duplicates": (drop_near_duplicates, 2),
    "judge": (
        lambda df: judge(
            with_quality_metrics(df), fit_limits(with_quality_metrics(df))
        ),
        3,
    ),
    "filter_by_quality": (filter_by_quality, 2),
    "scan_licenses": (scan_licenses, 2),
    "score": (
        lambda df: train_quality_model(df, df, settings=TrainingConfig(epochs=1)).score(
            df
        ),
        3,
    ),
    "chats": (lambda df: format_chats(link_replies(df)), 2),
    "build_chats": (build_chats, 2),
    "extract_main_text": (extract_main_text, 3),
}
COLUMN_PRESERVING_OPERATORS = {
    "remove_contamination",
    "remove_repeats",
    "drop_near_duplicates",
    "filter_by_quality",
}


@pytest.mark.parametrize("name", OPERATORS)
def test_handles_nulls_duplicates_column_conflicts_and_empty_input(
    spark, tokenizer, name
):
    operator, expected_row_count = OPERATORS[name]
    df = create_small_dataframe(
        spark, SCHEMA, [POPULATED_ROW, POPULATED_ROW, (None,) * len(POPULATED_ROW)]
    )
    baseline = operator(df).toArrow()
    assert baseline.num_rows == expected_row_count

    conflict_result = operator(
        df.select(
            "*", *(lit("own").alias(column) for column in CONFLICTING_COLUMN_NAMES)
        )
    ).toArrow()
    assert (
        len({column.lower() for column in conflict_result.column_names})
        == conflict_result.num_columns
    )
    assert sorted(
        map(repr, conflict_result.select(baseline.column_names).to_pylist())
    ) == sorted(map(repr, baseline.to_pylist()))
    if name in COLUMN_PRESERVING_OPERATORS:
        assert conflict_result.column_names == df.columns + CONFLICTING_COLUMN_NAMES
    for column in set(conflict_result.column_names) - set(baseline.column_names):
        assert set(conflict_result[column].to_pylist()) == {"own"}

    empty_result = operator(create_small_dataframe(spark, SCHEMA)).toArrow()
    assert (empty_result.num_rows, empty_result.column_names) == (
        0,
        baseline.column_names,
    )


@pytest.mark.parametrize(
    "name", ["pieces", "count_tokens", "extract_main_text", "find_contamination"]
)
def test_handles_invalid_utf8(spark, tokenizer, name):
    # Deliberately corrupted text.
    invalid_utf8 = lit(b"caf\xe9 \xff\xc3").cast("string")
    df = create_small_dataframe(spark, SCHEMA, [POPULATED_ROW]).withColumns(
        {"text": invalid_utf8, "html": invalid_utf8}
    )
    assert OPERATORS[name][0](df).toArrow().num_rows == 1


@pytest.mark.parametrize("name", ["filter_by_quality", "scan_licenses"])
def test_native_operators_avoid_python_udfs_and_cross_joins(spark, name):
    plan = (
        OPERATORS[name][0](create_small_dataframe(spark, SCHEMA, [POPULATED_ROW]))
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert not any(
        node in plan
        for node in ("Python", "Pandas", "Arrow", "Cartesian", "NestedLoop")
    )
