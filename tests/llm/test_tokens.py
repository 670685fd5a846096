import json
import random
from itertools import product
from pathlib import Path

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from moodtape.llm import queries
from moodtape.llm.sentence_pieces import decode_pieces, encode_pieces
from moodtape.llm.token_counts import count_tokens, split_text, supports_safe_splitting
from moodtape.llm.viterbi import MergeLattice, UnigramLattice
from moodtape.sources.scratch import create_small_dataframe
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents, prose

WORDS = st.lists(st.text("abc", min_size=1, max_size=9), min_size=1, max_size=8)
PIECES = st.lists(st.text("abc", min_size=2, max_size=4), max_size=14, unique=True)


def generate_random_texts(count):
    """Generate random strings of letters, whitespace, contractions and rare characters."""
    rng = random.Random(7)
    fragments = [
        *"ab eth'sl,.;/1\n\r\t",
        "  ",
        "    ",
        "'ll",
        *"é語。\xa0\u3000🙂",
        "<|endoftext|>",
        "tion",
    ]
    return ["".join(rng.choices(fragments, k=rng.randint(1, 80))) for _ in range(count)]


def enumerate_segmentations(word):
    for split_flags in product([False, True], repeat=len(word) - 1):
        yield "".join(
            char + " " * split_after
            for char, split_after in zip(word, (*split_flags, False))
        ).split()


@settings(deadline=None, database=None)
@given(WORDS, PIECES, st.randoms())
def test_viterbi_finds_most_likely_segmentation(words, pieces, rng):
    scores = {piece: -rng.uniform(1, 9) for piece in [*"abc", *pieces]}
    for word, segmentation in UnigramLattice(scores).segment(words):
        best_score = max(
            sum(map(scores.get, parts))
            for parts in enumerate_segmentations(word)
            if scores.keys() >= set(parts)
        )
        assert "".join(segmentation) == word
        assert sum(map(scores.get, segmentation)) == pytest.approx(best_score)


@settings(deadline=None, database=None, max_examples=300)
@given(WORDS, PIECES, st.randoms())
def test_merge_lattice_matches_greedy_bpe(words, pieces, rng):
    scores = {piece: -float(rng.randint(0, 5)) for piece in [*"ab", *pieces]}
    for word, segmentation in MergeLattice(scores).segment(words):
        parts = list(word)
        while merges := [
            (-scores[a + b], i)
            for i, (a, b) in enumerate(zip(parts, parts[1:]))
            if a + b in scores
        ]:
            i = min(merges)[1]
            parts[i] += parts.pop(i + 1)
        assert segmentation == parts


def test_common_prefix_is_computed_once(monkeypatch):
    lattice, calls = UnigramLattice({"a": -1.0}), []
    original_advance = lattice._advance
    monkeypatch.setattr(
        lattice, "_advance", lambda *args: calls.append(args) or original_advance(*args)
    )
    list(lattice.segment(["aaaab", "aaaac", "aaaab", "aa"]))
    assert len(calls) == 6


def test_token_ids_match_sentencepiece_and_round_trip(spark, tokenizer):
    model_path = tokenizer(queries.SENTENCEPIECE_MODEL_FILE)
    model = SentencePieceProcessor(model_file=model_path)
    texts = [
        *EDGE_CASE_TEXTS,
        *generate_random_texts(400),
        prose(1, 200_000),
        "ab" * 20_000,
    ]
    actual = collect_by_id(
        decode_pieces(encode_pieces(documents(spark, texts), model_path), model_path)
    )
    for doc_id, text in enumerate(texts):
        ids = model.encode(text or "")
        assert [
            actual[doc_id][name] for name in ("token_ids", "n_tokens", "decoded")
        ] == [ids, len(ids), text or ""]


def test_decoding_edge_case_ids_matches_sentencepiece(spark, tokenizer):
    model_path = tokenizer(queries.SENTENCEPIECE_MODEL_FILE)
    model = SentencePieceProcessor(model_file=model_path)
    # Synthetic cases: BOS and EOS tokens, the unknown token, and invalid UTF-8 byte sequences.
    id_lists = [
        [],
        [1, 2],
        [1, *model.encode("a ▁ b"), 2],
        [0, 272],
        [272, 3 + 0xE2, 3 + 0x82, 272],
        [3 + 0x20, 272],
    ]
    df = create_small_dataframe(
        spark,
        "doc_id long, token_ids array<int>",
        enumerate([*id_lists, None, [None, -5, 10**6]]),
    )
    actual = collect_by_id(decode_pieces(df, model_path))
    expected = [*(model.decode(ids) for ids in id_lists), "", model.decode([0, 0, 0])]
    assert [actual[doc_id]["decoded"] for doc_id in range(len(expected))] == expected


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
@pytest.mark.parametrize("options", [{}, {"batch_bytes": 300, "segment_chars": 1}])
def test_token_counts_match_reference_regardless_of_splitting(
    spark, tokenizer, name, options
):
    reference_tokenizer = Tokenizer.from_file(tokenizer(name))
    texts = [*EDGE_CASE_TEXTS, *generate_random_texts(400), prose(1, 20_000)]
    actual = collect_by_id(
        count_tokens(documents(spark, texts), tokenizer(name), **options)
    )
    for doc_id, text in enumerate(texts):
        expected = len((text or "").encode()), len(
            reference_tokenizer.encode(text or "", add_special_tokens=False)
        )
        assert (actual[doc_id]["n_bytes"], actual[doc_id]["n_tokens"]) == expected


def test_long_texts_are_split_only_at_safe_boundaries(tokenizer):
    assert list(split_text("one  two, three", 2)) == ["one", "  two", ", three"]
    assert list(split_text("one two", None)) == ["one two"]
    assert supports_safe_splitting(
        json.loads(Path(tokenizer("byte_bpe_50k.json")).read_bytes())
    )
    assert not supports_safe_splitting(
        json.loads(Path(tokenizer("word_bpe_49k.json")).read_bytes())
    )


def test_token_queries_on_sample_data(spark, tokenizer, sample_folder, sample_texts):
    model = SentencePieceProcessor(
        model_file=tokenizer(queries.SENTENCEPIECE_MODEL_FILE)
    )
    reference_tokenizer = Tokenizer.from_file(tokenizer(queries.TOKENIZER_FILE))
    pieces = collect_by_id(queries.sentence_piece_ids(spark, sample_folder))
    counts = collect_by_id(queries.token_counts(spark, sample_folder))
    for doc_id, text in sample_texts.items():
        n_tokens = len(reference_tokenizer.encode(text or "", add_special_tokens=False))
        assert list(counts[doc_id].values()) == [
            doc_id,
            len((text or "").encode()),
            n_tokens,
            n_tokens > 1024,
        ]
        assert (
            pieces[doc_id]["token_ids"] == model.encode(text or "")
            and pieces[doc_id]["round_trip"]
        )
