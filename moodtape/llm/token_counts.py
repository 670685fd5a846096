"""Count tokens per document in a single scan, without storing the tokens or shuffling."""

import json
import os
import re
from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length
from tokenizers import Tokenizer

from moodtape.llm.batches import iter_block_slices, with_arrow_columns
from moodtape.llm.columns import text_or_empty, sanitize_utf8
from moodtape.llm.tokenizer_files import broadcast_tokenizer

# The tokenizers library stores tens of bytes of offsets per input byte. These sizes keep them in the CPU cache.
BATCH_BYTES = 1 << 14
SEGMENT_CHARS = 1 << 9

# The byte-level pre-tokenizer always splits where whitespace follows non-whitespace, and where one
# of these punctuation marks follows a letter or digit. Merges never cross these boundaries.
_SAFE_BOUNDARY = re.compile(
    r"(?<=\S)(?=[ \t\r\n])|(?<=[0-9A-Za-zぁ-ゖ一-龥])(?=[,.;/，。、])"
)


def count_tokens(
    docs: DataFrame,
    tokenizer_file: str,
    batch_bytes: int = BATCH_BYTES,
    segment_chars: int = SEGMENT_CHARS,
) -> DataFrame:
    """Add ``n_bytes`` and ``n_tokens`` for each ``text``, using a ``tokenizers`` JSON file.

    No special tokens are added, and truncation and padding are disabled; a special token's string in
    the text counts as that token. Texts are split into segments of about ``segment_chars`` at boundaries
    that cannot change the count, and encoded in batches of ``batch_bytes``. Text with no safe boundary
    is encoded unsplit, as is all text if the tokenizer does not support safe splitting.

    Null and empty texts have counts of 0. Duplicate rows are preserved, empty input produces empty
    output, and existing columns with the output names are overwritten.
    """
    tokenizer_bc = broadcast_tokenizer(docs.sparkSession, tokenizer_file)
    segment_chars = (
        segment_chars
        if supports_safe_splitting(json.loads(tokenizer_bc.value))
        else None
    )
    counter_factory = partial(_TokenCounter, tokenizer_bc, batch_bytes, segment_chars)
    with_byte_counts = docs.withColumn(
        "n_bytes", octet_length(text_or_empty("text")).cast("long")
    )
    return with_arrow_columns(
        with_byte_counts, [sanitize_utf8("text")], "n_tokens long", counter_factory
    )


def supports_safe_splitting(tokenizer_config: dict) -> bool:
    """Return whether tokenizing the segments from ``split_text`` is equivalent to tokenizing the whole text."""
    pre_tokenizer = tokenizer_config.get("pre_tokenizer") or {}
    return (
        tokenizer_config.get("normalizer") is None
        and pre_tokenizer.get("type") == "ByteLevel"
        and pre_tokenizer.get("use_regex", True)
        and not pre_tokenizer.get("add_prefix_space")
        and not any(
            token["rstrip"]
            or token["single_word"]
            or _SAFE_BOUNDARY.search(token["content"])
            for token in tokenizer_config.get("added_tokens", [])
        )
    )


def split_text(text: str, segment_chars: int | None) -> Iterator[str]:
    """Split a text at the first safe boundary after every ``segment_chars`` characters."""
    start = 0
    while segment_chars and (
        boundary := _SAFE_BOUNDARY.search(text, start + segment_chars)
    ):
        yield text[start : boundary.start()]
        start = boundary.start()
    yield text[start:]


class _TokenCounter:
    def __init__(
        self, tokenizer_bc: Broadcast, batch_bytes: int, segment_chars: int | None
    ):
        # Avoid CPU oversubscription: Spark already runs one task per core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_buffer(tokenizer_bc.value)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._batch_bytes = batch_bytes
        self._segment_chars = segment_chars

    def __call__(self, texts: pa.Array) -> list[np.ndarray]:
        segments_by_text = pa.array(
            [list(split_text(text, self._segment_chars)) for text in texts.to_pylist()]
        )
        segments = segments_by_text.flatten()
        text_indices = segments_by_text.value_parent_indices().to_numpy()
        counts = np.zeros(len(texts), np.int64)
        for batch in iter_block_slices(segments, self._batch_bytes):
            encodings = self._tokenizer.encode_batch_fast(
                segments[batch].to_pylist(), add_special_tokens=False
            )
            np.add.at(counts, text_indices[batch], list(map(len, encodings)))
        return [counts]
