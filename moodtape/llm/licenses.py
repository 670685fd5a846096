"""Detect license notices in documents using MinHash LSH candidates verified by shingle containment.

Implemented entirely with Spark expressions. Each text is split into windows of ``WINDOW_SHINGLES``
shingles, which overlap so that every shingle is fully contained in one window. Window bands are
matched to notice bands with a broadcast join. Only the words around a collision are shuffled,
never the full text.

Each band is a single MinHash value, because a short notice has low Jaccard similarity to any window.
If a text contains ``k`` of a notice's ``t`` shingles, each has the minimum hash of both the notice
and its window of ``m`` shingles with probability at least ``1 / (m + t - 1)``, and these events are
mutually exclusive. A band therefore collides with probability at least ``k / (m + t - 1)``, which
is the bound used by ``required_band_count``.
"""

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_min,
    broadcast,
    coalesce,
    col,
    collect_list,
    concat_ws,
    explode,
    get,
    greatest,
    inline,
    least,
    lit,
    lower,
    regexp_extract_all,
    sequence,
    shiftleft,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from moodtape.llm.columns import let, text_or_empty
from moodtape.llm.license_notices import NOTICES
from moodtape.sources.scratch import create_small_dataframe

SHINGLE_WORDS = 3
WINDOW_SHINGLES = 8
MIN_CONTAINMENT = 0.8
MISS_PROBABILITY = 1e-6
MAX_NOTICES = 5000
MAX_NOTICE_CHARS = 2000


def scan_licenses(
    docs: DataFrame,
    notices: Sequence[tuple[str, str]] = NOTICES,
    min_containment: float = MIN_CONTAINMENT,
    miss_probability: float = MISS_PROBABILITY,
) -> DataFrame:
    """Return one row per ``doc_id`` with its top ``license`` and all ``matches`` (``license``, ``containment``).

    ``notices`` are (license, notice text) pairs. A notice matches when at least ``min_containment``
    of its three-word shingles occur within a span of text of the same length. Case, punctuation
    and line breaks are ignored. There are no false positives, and the false negative probability is
    at most ``miss_probability``. Matches are sorted by descending containment, then by license name.

    Null and empty texts have no matches and a null ``license``. Rows with the same ``doc_id``,
    including null, are treated as one document and their matches are combined. Long texts are not
    truncated, other columns are ignored, and empty input produces empty output.
    """
    templates = _build_templates(docs, notices)
    shingle_counts = [row[0] for row in templates.select(size("shingles")).collect()]
    if not shingle_counts or min(shingle_counts) < 1:
        raise ValueError(
            f"there must be a notice, and each needs {SHINGLE_WORDS} words"
        )
    n_bands = max(
        required_band_count(count, min_containment, miss_probability)
        for count in shingle_counts
    )

    # The context covers every notice-length span that shares a shingle with the window.
    context_start = greatest(col("start") - col("length") + 1, lit(0))
    context_end = col("start") + col("length") + (WINDOW_SHINGLES + SHINGLE_WORDS - 2)
    context = concat_ws(
        " ", F.slice("words", context_start + 1, context_end - context_start)
    )
    collisions = _compute_window_bands(docs, n_bands).join(
        broadcast(_compute_template_bands(templates, n_bands)), "band_key"
    )
    candidates = collisions.select(
        "doc_id", "template", context.alias("context")
    ).distinct()

    containment = let(let(split("context", " "), _build_shingles), _max_containment)
    verified = candidates.join(broadcast(templates), "template").groupBy(
        "doc_id", "license"
    )
    verified = verified.agg(F.max(containment).alias("containment")).filter(
        col("containment") >= min_containment
    )
    ranked = sort_array(
        collect_list(
            struct((-col("containment")).alias("rank"), "license", "containment")
        )
    )
    doc_matches = verified.groupBy(col("doc_id").alias("found_id")).agg(
        transform(ranked, lambda match: match.dropFields("rank")).alias("matches")
    )
    all_docs = (
        docs.select("doc_id")
        .distinct()
        .join(doc_matches, col("doc_id").eqNullSafe(col("found_id")), "left")
    )
    best_license = get("matches", 0)["license"]
    return all_docs.select(
        "doc_id",
        best_license.alias("license"),
        coalesce("matches", array()).alias("matches"),
    )


def required_band_count(
    n_shingles: int, min_containment: float, miss_probability: float
) -> int:
    """Return the number of bands needed for recall of at least ``1 - miss_probability`` on a notice of ``n_shingles``."""
    min_shared = math.ceil(round(min_containment * n_shingles, 9))
    return math.ceil(
        math.log(miss_probability)
        / math.log1p(-min_shared / (WINDOW_SHINGLES + n_shingles - 1))
    )


def _build_templates(docs: DataFrame, notices: Sequence[tuple[str, str]]) -> DataFrame:
    if len(notices) > MAX_NOTICES or any(
        len(text) > MAX_NOTICE_CHARS for _, text in notices
    ):
        raise ValueError(
            f"notices are broadcast: at most {MAX_NOTICES}, of {MAX_NOTICE_CHARS} characters each"
        )
    rows = ((template_id, *notice) for template_id, notice in enumerate(notices))
    notices_df = create_small_dataframe(
        docs.sparkSession, "template int, license string, text string", rows
    )
    shingles = let(_words(), _build_shingles)
    return notices_df.withColumns(
        {"length": size(shingles), "shingles": array_distinct(shingles)}
    ).drop("text")


def _words() -> Column:
    return regexp_extract_all(lower(text_or_empty("text")), lit(r"[\p{L}\p{N}]+"), 0)


def _build_shingles(words: Column) -> Column:
    starts = when(
        size(words) >= SHINGLE_WORDS, sequence(lit(1), size(words) - SHINGLE_WORDS + 1)
    )
    return transform(
        coalesce(starts, array()),
        lambda pos: concat_ws(" ", F.slice(words, pos, SHINGLE_WORDS)),
    )


def _shingle_hash(words: Column, start: Column) -> Column:
    return F.hash(*(get(words, start + offset) for offset in range(SHINGLE_WORDS)))


def _explode_bands(n_bands: int) -> Column:
    return explode(sequence(lit(0), lit(n_bands - 1))).alias("band")


def _band_key(min_hash: Column) -> Column:
    return (shiftleft(col("band").cast("long"), 32) + min_hash).alias("band_key")


def _compute_template_bands(templates: DataFrame, n_bands: int) -> DataFrame:
    hashes = transform(
        "shingles", lambda shingle: _shingle_hash(split(shingle, " "), lit(0))
    )
    banded = templates.select("template", "length", hashes.alias("hashes")).select(
        "*", _explode_bands(n_bands)
    )
    min_hash = array_min(transform("hashes", lambda value: F.hash("band", value)))
    return banded.select("template", "length", _band_key(min_hash))


def _compute_window_bands(docs: DataFrame, n_bands: int) -> DataFrame:
    """Return one row per window and band. Rows only stream through codegen, with ``words`` passed by reference."""
    words, start = col("words"), col("start")
    last_start = size(words) - SHINGLE_WORDS
    starts = when(last_start >= 0, sequence(lit(0), last_start, lit(WINDOW_SHINGLES)))
    windows = docs.select("doc_id", _words().alias("words")).select(
        "*", explode(starts).alias("start")
    )
    # A generator computes the hashes once per window; a projection would recompute them for every band.
    hash_cols = [f"hash_{offset}" for offset in range(WINDOW_SHINGLES)]
    hashes = struct(
        *(
            _shingle_hash(words, start + offset).alias(name)
            for offset, name in enumerate(hash_cols)
        )
    )
    banded = windows.select("*", inline(array(hashes))).select(
        "*", _explode_bands(n_bands)
    )
    return banded.select(
        "doc_id",
        "words",
        "start",
        _band_key(least(*(F.hash("band", name) for name in hash_cols))),
    )


def _max_containment(around: Column) -> Column:
    """Return the maximum fraction of a template's ``shingles`` in any ``length`` consecutive shingles of ``around``."""
    spans = transform(around, lambda _, i: F.slice(around, i + 1, col("length")))
    overlap_counts = transform(
        spans, lambda span: size(array_intersect("shingles", span))
    )
    return array_max(overlap_counts) / size("shingles")
