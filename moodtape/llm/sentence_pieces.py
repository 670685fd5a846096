"""SentencePiece encoding (shared-prefix Viterbi) and decoding. Each is a single scan with no shuffle.

The ``sentencepiece`` library loads the model and normalises the text, replacing spaces with a marker.
The normalised text is split into words at boundaries that no piece can span. Only distinct words
missing from the task's cache are segmented, and Arrow reassembles their ids into documents.
"""

import re
from array import array
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from sentencepiece import SentencePieceProcessor

from moodtape.llm.batches import (
    to_binary_array,
    flatten_bytes,
    sizes_to_offsets,
    with_arrow_columns,
)
from moodtape.llm.columns import sanitize_utf8
from moodtape.llm.tokenizer_files import broadcast_tokenizer
from moodtape.llm.viterbi import MergeLattice, UnigramLattice

SPACE_MARK = "▁"
MAX_CACHE_BYTES = 32 << 20

_BYTES_PER_ENTRY = 130
_ESCAPED_BYTE = re.compile("[\udc80-\udcff]")


def encode_pieces(docs: DataFrame, model_file: str) -> DataFrame:
    """Encode each ``text`` with a BPE or unigram model, adding ``token_ids`` and ``n_tokens``.

    No BOS or EOS token is added, and control token strings in the input are treated as plain text.
    Out-of-vocabulary characters are encoded as bytes, or as one unknown token per run if the model has
    no byte fallback. User-defined symbols get no special treatment. Null and empty texts have no tokens.
    Long texts are not truncated, and duplicate rows are encoded identically. Ties between unigram paths
    go to the one ending in the longer piece. Empty input produces empty output, and existing columns
    with the output names are replaced.
    """
    encoder_factory = partial(
        _Encoder, broadcast_tokenizer(docs.sparkSession, model_file)
    )
    return with_arrow_columns(
        docs,
        [sanitize_utf8("text")],
        "token_ids array<int>, n_tokens long",
        encoder_factory,
    )


def decode_pieces(df: DataFrame, model_file: str) -> DataFrame:
    """Decode each row's ``token_ids`` into a ``decoded`` text column.

    This inverts ``encode_pieces`` up to the model's normalisation; a literal space marker in the
    original decodes to a space. Control tokens are dropped, invalid UTF-8 bytes decode to U+FFFD, and
    null or out-of-range ids are treated as the unknown token. Null and empty lists decode to an empty
    string. All rows are kept, and an existing ``decoded`` column is replaced.
    """
    decoder_factory = partial(
        _Decoder, broadcast_tokenizer(df.sparkSession, model_file)
    )
    return with_arrow_columns(
        df,
        [col("token_ids").cast("array<int>")],
        "decoded string",
        decoder_factory,
        1 << 18,
    )


class _Encoder:
    def __init__(self, broadcast_model: Broadcast):
        self._model = model = SentencePieceProcessor(model_proto=broadcast_model.value)
        special_checks = (
            model.is_byte,
            model.is_control,
            model.is_unknown,
            model.is_unused,
        )
        all_ids = list(range(len(model)))
        normal_ids = np.flatnonzero(
            ~np.any([check(all_ids) for check in special_checks], axis=0)
        ).tolist()
        pieces = [
            piece.replace(SPACE_MARK, " ") for piece in model.id_to_piece(normal_ids)
        ]
        scores = dict(zip(pieces, model.get_score(normal_ids), strict=True))
        # BPE scores are negated ranks, while unigram scores are log probabilities.
        is_bpe = all(score.is_integer() for score in scores.values())
        self._lattice = MergeLattice(scores) if is_bpe else UnigramLattice(scores)
        self._ids = {
            piece: array("i", [token_id]).tobytes()
            for piece, token_id in zip(pieces, normal_ids, strict=True)
        }
        self._byte_ids = model.piece_to_id([f"<0x{value:02X}>" for value in range(256)])
        self._separable = _build_split_table(pieces)
        self._remembered: dict[str, bytes] = {}
        self._remembered_bytes = 0

    def __call__(self, texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
        normalised = [
            self._model.normalize(text).replace(SPACE_MARK, " ")
            for text in texts.to_pylist()
        ]
        data, offsets = flatten_bytes(pa.array(normalised, pa.large_string()))
        is_boundary = np.ones(len(data) + 1, bool)
        is_boundary[1:-1] = self._separable.take(
            data[:-1].astype(np.uint16) << 8 | data[1:]
        )
        is_boundary[offsets] = True
        word_offsets = np.flatnonzero(is_boundary)
        words = to_binary_array(data, word_offsets).dictionary_encode()

        packed_ids = self._ids_of(
            words.dictionary.cast(pa.large_string())
            .to_numpy(zero_copy_only=False)
            .tolist()
        )
        ids, id_offsets = flatten_bytes(
            pa.array(packed_ids, pa.large_binary()).take(words.indices)
        )
        row_offsets = id_offsets[np.searchsorted(word_offsets, offsets)] // 4
        ids, row_offsets = _collapse_token_runs(
            ids.view(np.int32), row_offsets, self._model.unk_id()
        )
        return pa.ListArray.from_arrays(row_offsets.astype(np.int32), ids), np.diff(
            row_offsets
        )

    def _ids_of(self, words: list[str]) -> list[bytes]:
        """Return each word's token ids packed as 32-bit integers, segmenting only on a cache miss."""
        if self._remembered_bytes > MAX_CACHE_BYTES:
            self._remembered, self._remembered_bytes = {}, 0
        cache = self._remembered
        for word, pieces in self._lattice.segment(
            [word for word in words if word not in cache]
        ):
            cache[word] = b"".join(
                [self._ids.get(piece) or self._fall_back(piece) for piece in pieces]
            )
            self._remembered_bytes += _BYTES_PER_ENTRY + len(word) + 4 * len(pieces)
        return [cache[word] for word in words]

    def _fall_back(self, character: str) -> bytes:
        ids = [
            self._byte_ids[value]
            for value in character.replace(" ", SPACE_MARK).encode()
        ]
        return array("i", ids[:1] if self._model.is_unknown(ids[0]) else ids).tobytes()


def _collapse_token_runs(
    ids: np.ndarray, row_offsets: np.ndarray, token_id: int
) -> tuple[np.ndarray, np.ndarray]:
    """Collapse each run of ``token_id`` within a row to a single token, and adjust the row offsets to match."""
    positions = np.flatnonzero(ids == token_id)
    duplicates = np.setdiff1d(positions[1:][np.diff(positions) == 1], row_offsets)
    return np.delete(ids, duplicates), row_offsets - np.searchsorted(
        duplicates, row_offsets
    )


def _build_split_table(pieces: list[str]) -> np.ndarray:
    """Build a lookup table of splittable byte pairs: the second byte starts a character and no piece contains the pair."""
    data, offsets = flatten_bytes(pa.array(pieces, pa.string()))
    pair_ends = np.delete(np.arange(len(data)), offsets[:-1])
    separable = np.ones((256, 256), bool)
    separable[data[pair_ends - 1], data[pair_ends]] = False
    separable[:, 0x80:0xC0] = False
    return separable.ravel()


class _Decoder:
    def __init__(self, broadcast_model: Broadcast):
        model = SentencePieceProcessor(model_proto=broadcast_model.value)
        pieces = model.id_to_piece(list(range(len(model))))
        surfaces = [
            self._surface(model, token_id, piece)
            for token_id, piece in enumerate(pieces)
        ]
        self._surfaces = pa.array(surfaces, pa.large_binary())
        self._unknown = model.unk_id()
        adds_prefix_space = model.normalize("a").startswith(SPACE_MARK)
        self._has_added_space = np.array(
            [adds_prefix_space and piece.startswith(SPACE_MARK) for piece in pieces]
        )

    @staticmethod
    def _surface(model: SentencePieceProcessor, token_id: int, piece: str) -> bytes:
        if model.is_byte(token_id):
            return bytes.fromhex(piece[3:5])
        if model.is_control(token_id) or model.is_unknown(token_id):
            return model.decode([token_id]).encode()
        return piece.replace(SPACE_MARK, " ").encode()

    def __call__(self, lists: pa.Array) -> list[list[str]]:
        ids = lists.flatten().fill_null(-1).to_numpy()
        ids = np.where((ids >= 0) & (ids < len(self._surfaces)), ids, self._unknown)
        data, offsets = flatten_bytes(self._surfaces.take(ids))
        row_offsets = offsets[
            sizes_to_offsets(lists.value_lengths().fill_null(0).to_numpy())
        ]
        starts = row_offsets[:-1].copy()
        ends = row_offsets[1:]
        non_empty = starts < ends
        starts[non_empty] += self._has_added_space[
            ids[np.searchsorted(offsets, starts[non_empty], "right") - 1]
        ]
        return [
            [
                _decode_utf8(data[start:end].tobytes())
                for start, end in zip(starts, ends, strict=True)
            ]
        ]


def _decode_utf8(raw: bytes) -> str:
    try:
        return raw.decode()
    except UnicodeDecodeError:
        return _ESCAPED_BYTE.sub(
            "\N{REPLACEMENT CHARACTER}", raw.decode(errors="surrogateescape")
        )
