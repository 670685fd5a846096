"""Test unigram and BPE models, with and without byte fallback, against the SentencePiece library."""

import random
import struct
from itertools import product

import pytest
from sentencepiece import SentencePieceProcessor

from moodtape.llm.sentence_pieces import SPACE_MARK, decode_pieces, encode_pieces
from tests.llm.texts import EDGE_CASE_TEXTS, collect_by_id, documents

# Piece type and model type enum values in the SentencePiece file format.
NORMAL, UNKNOWN, CONTROL, BYTE = 1, 2, 3, 6
UNIGRAM, BPE = 1, 2


def field(field_number, value):
    """Encode a protobuf field. Integer values and byte lengths must be below 128."""
    if isinstance(value, float):
        wire_type, payload = 5, struct.pack("<f", value)
    else:
        wire_type, payload = (
            (0, bytes([value]))
            if isinstance(value, int)
            else (2, bytes([len(value)]) + value)
        )
    tag = field_number << 3 | wire_type
    return bytes([tag] if tag < 128 else [tag & 127 | 128, tag >> 7]) + payload


def build_synthetic_model(model_type, byte_fallback):
    """Return a serialized SentencePiece model with a synthetic vocabulary and random scores."""
    rng = random.Random(5)
    stems = [
        "".join(letters)
        for size in (1, 2, 3)
        for letters in product("abcé", repeat=size)
    ]
    pieces = [
        *rng.sample(stems[4:] + [SPACE_MARK + stem for stem in stems], 90),
        *stems[:4],
        SPACE_MARK,
    ]
    entries = [("<unk>", 0.0, UNKNOWN), ("<s>", 0.0, CONTROL), ("</s>", 0.0, CONTROL)]
    entries += [
        (f"<0x{value:02X}>", 0.0, BYTE) for value in range(256) if byte_fallback
    ]
    for rank, piece in enumerate(pieces):
        entries.append(
            (
                piece,
                (
                    -float(rank)
                    if model_type == BPE
                    else -rng.randrange(2048, 12288) / 1024
                ),
                NORMAL,
            )
        )
    vocabulary = (
        field(1, field(1, text.encode()) + field(2, score) + field(3, piece_type))
        for text, score, piece_type in entries
    )
    return (
        b"".join(vocabulary)
        + field(2, field(3, model_type) + field(35, byte_fallback))
        + field(3, field(1, b"identity"))
    )


@pytest.mark.parametrize("byte_fallback", [False, True])
@pytest.mark.parametrize("kind", [UNIGRAM, BPE])
def test_token_ids_and_decoded_text_match_sentencepiece(
    spark, tmp_path, kind, byte_fallback
):
    path = tmp_path / "made_up.model"
    path.write_bytes(build_synthetic_model(kind, byte_fallback))
    processor = SentencePieceProcessor(model_file=str(path))
    rng = random.Random(6)
    texts = [
        "".join(rng.choices("aaabbccé  z雪", k=rng.randrange(60))) for _ in range(400)
    ] + [*EDGE_CASE_TEXTS]

    results = collect_by_id(
        decode_pieces(encode_pieces(documents(spark, texts), str(path)), str(path))
    )
    for doc_id, text in enumerate(texts):
        expected_ids = processor.encode(text or "")
        assert (results[doc_id]["token_ids"], results[doc_id]["n_tokens"]) == (
            expected_ids,
            len(expected_ids),
        )
        assert results[doc_id]["decoded"] == processor.decode(expected_ids)
