import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor

import corpus_pipeline
from moodtape.llm.queries import SENTENCEPIECE_MODEL_FILE
from moodtape.llm.tables import SCHEMAS, read_table
from moodtape.sources.scratch import materialize, create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, prose

LONG = prose(1, 4000)
PASSAGE = prose(2, 60)
QUESTION = prose(3, 30)
# A synthetic corpus that exercises every pipeline stage.
TEXTS = {
    1: LONG,
    2: LONG,
    3: f"{LONG} postscript",
    4: "too short",
    5: prose(5, 80).replace(" ", "### "),
    6: f"{prose(6, 80)}({PASSAGE})",
    7: f"{prose(7, 80)}[{PASSAGE}]",
    8: f"{prose(8, 80)} {QUESTION}",
    9: PASSAGE,
    10: None,
    **{doc_id: prose(doc_id, 80) for doc_id in range(11, 20)},
}


def write_tables(spark, folder, rows):
    create_small_dataframe(spark, SCHEMAS["documents"], rows).write.parquet(
        f"{folder}/documents.parquet"
    )
    create_small_dataframe(spark, SCHEMAS["benchmark"], [(1, QUESTION)]).write.parquet(
        f"{folder}/benchmark.parquet"
    )
    return str(folder)


def test_tokenized_output_reflects_every_stage(spark, tokenizer, tmp_path):
    folder = write_tables(
        spark,
        tmp_path,
        [(doc_id, text, "en", "web", 0) for doc_id, text in TEXTS.items()],
    )
    results = collect_by_id(corpus_pipeline.run(spark, folder))
    unchanged_texts = {doc_id: TEXTS[doc_id] for doc_id in (1, 6, *range(11, 20))}
    trimmed_texts = {7: f"{prose(7, 80)}[]", 8: f"{prose(8, 80)} ."}
    assert {
        doc_id: row["text"] for doc_id, row in results.items()
    } == unchanged_texts | trimmed_texts
    processor = SentencePieceProcessor(model_file=tokenizer(SENTENCEPIECE_MODEL_FILE))
    for row in results.values():
        assert (row["token_ids"], row["n_chars"]) == (
            processor.encode(row["text"]),
            len(row["text"]),
        )


def test_handles_empty_corpus(spark, tokenizer, tmp_path):
    result_df = corpus_pipeline.run(spark, write_tables(spark, tmp_path, []))
    assert result_df.isEmpty() and result_df.columns[-2:] == ["token_ids", "n_tokens"]


@pytest.mark.parametrize(
    "stage", dict(corpus_pipeline.STAGES).values(), ids=dict(corpus_pipeline.STAGES)
)
def test_stage_handles_edge_cases_and_preserves_input_columns(
    spark, tokenizer, tmp_path, stage
):
    rows = [
        (None,) * 5,
        (50, LONG, None, None, None),
        *(
            (doc_id, text, "en", "web", 1)
            for doc_id, text in enumerate(EDGE_CASE_TEXTS)
        ),
    ]
    folder = write_tables(spark, tmp_path, rows + rows)
    docs_df = read_table(spark, folder, "documents").withColumns(
        dict.fromkeys(["spans", "kept", "rest"], lit(7))
    )
    result_df = materialize(stage(spark, docs_df, folder))
    assert result_df.dtypes[: len(docs_df.columns)] == docs_df.dtypes
    clean_doc_df = result_df.filter("doc_id = 50").select(
        "text", "spans", "kept", "rest"
    )
    assert set(map(tuple, clean_doc_df.collect())) == {(LONG, 7, 7, 7)}
