"""Separate quoted text from the rest of a message."""

import re
from itertools import groupby

from xxhash import xxh64_intdigest

MIN_PASSAGE_CHARS = 8

_QUOTE_MARKS = re.compile(r"(?: {0,3}>)+")
# Attribution lines that email clients insert before a quote, in English, German, French and Spanish.
_ATTRIBUTION = re.compile(
    r"(?:\b(?:wrote|writes|a écrit|escribió) ?|\bschrieb\b[^:]{0,120}):\s*$"
)
_SENTENCE_END = re.compile(r"[.!?]\s|[。！？]")
_NON_ALNUM = re.compile(r"[\W_]+")
_ASCII_NON_ALNUM = bytes(value for value in range(128) if not chr(value).isalnum())


def split_quotes(text: str) -> tuple[str, list[tuple[int, str]]]:
    """Return the text with quotes and attribution lines removed, and a list of (level, quote) pairs.

    A line's level is its number of leading ``>`` markers. Text without quotes is returned unchanged.
    """
    lines: list[tuple[int, str]] = []
    max_level = next_level = 0
    for line in reversed(text.split("\n")):
        prefix = _QUOTE_MARKS.match(line)
        level, line = (
            (prefix[0].count(">"), line[prefix.end() :]) if prefix else (0, line)
        )
        if level >= next_level or not _ATTRIBUTION.search(line):
            lines.append((level, line))
        if line.strip():
            next_level = level
        max_level = max(max_level, level)
    if not max_level:
        return text, []

    runs = groupby(reversed(lines), key=lambda entry: entry[0])
    blocks = [
        (level, "\n".join(line for _, line in run).strip("\r\n")) for level, run in runs
    ]
    unquoted = "\n".join(
        block for level, block in blocks if not level and block.strip()
    )
    return unquoted, [(level, block) for level, block in blocks if level]


def passages(text: str) -> dict[int, int]:
    """Map the hash of each line and sentence to its length, ignoring case, whitespace and punctuation.

    Sentences still match after re-wrapping, and lines still match when quoted on their own.
    """
    text = text.casefold()
    normalised = map(_strip_non_alnum, {*text.split("\n"), *_SENTENCE_END.split(text)})
    return {
        xxh64_intdigest(part.encode()) - 2**63: len(part)
        for part in normalised
        if len(part) >= MIN_PASSAGE_CHARS
    }


def _strip_non_alnum(text: str) -> str:
    # Fast path: bytes.translate is much faster than the regex, which is rarely needed afterwards.
    text = text.encode().translate(None, _ASCII_NON_ALNUM).decode()
    return text if text.isalnum() else _NON_ALNUM.sub("", text)
