"""Synthetic texts for the corpus tests."""

import random

from moodtape.sources.scratch import create_small_dataframe

DOCS_SCHEMA = "doc_id long, text string"

# Synthetic edge cases: null and empty text, whitespace, control and multibyte characters, and special token strings.
EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "a",
    "Two Words",
    "nul\x00byte and\x1fcontrol\x85next\xa0line\u2028end",
    "ÉCOLE École école İstanbul straße ǅ",
    "日本語の文章、句読点。スペースなし" * 9,
    "👩\u200d👩\u200d👧 family 🇫🇷 flag \U0010ffff",
    "  leading and trailing   \n\n\n",
    "it's  we'll\r\n'quoted' <|endoftext|> <s> </s> <unk> 1234567",
    " " * 70 + "x" + "\n" * 40,
    "a" * 700,
]

_SYLLABLES = "ka lo mi ne su ta ré vö zu ñe bri sto an el in or".split()


def prose(seed: int, n_words: int, words_per_line: int = 17) -> str:
    """Generate random text from a vocabulary large enough that different seeds share no passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(_SYLLABLES, k=rng.randint(1, 4))) for _ in range(n_words)
    ]
    return "\n".join(
        " ".join(words[start : start + words_per_line]) + "."
        for start in range(0, n_words, words_per_line)
    )


def documents(spark, texts, partitions: int = 3):
    """Create a DataFrame of the texts, with sequential document IDs starting at 0."""
    return create_small_dataframe(spark, DOCS_SCHEMA, enumerate(texts)).repartition(
        partitions
    )


def collect_by_id(df, key: str = "doc_id") -> dict:
    """Collect rows into a dict indexed by the key column, asserting that keys are unique."""
    rows = df.toArrow().to_pylist()
    assert len({row[key] for row in rows}) == len(rows)
    return {row[key]: row for row in rows}
