"""Rule-based quality filtering with limits fitted per language and source.

Implemented entirely with Spark expressions. Metrics are computed per row and only quantile
sketches are shuffled, so a source that dominates the corpus does not cause skew.
"""

import math
from collections.abc import Callable
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_compact,
    array_distinct,
    ceil,
    coalesce,
    col,
    concat_ws,
    explode,
    get,
    greatest,
    least,
    length,
    lit,
    ln,
    regexp_count,
    regexp_extract_all,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    transform,
    try_divide,
    when,
    zeroifnull,
)

from moodtape.llm.columns import let, text_or_empty, unique_column_name
from moodtape.sources.scratch import materialize

MIN_WORDS = 10
REPEAT_WINDOW = 5
MAX_REPEAT_PERCENT = 20
IQR_MULTIPLIER = 4.0
MIN_GROUP_DOCS = 50
SKETCH_ERROR = 0.002

_BUCKET_RATIO = (1 + SKETCH_ERROR) / (1 - SKETCH_ERROR)
_WHITESPACE_CHARS = r"\x20\x09-\x0D"
_SYMBOL_PATTERN = "[#*$%&|<>]"


class QualitySignal(NamedTuple):
    """A ratio of two counts. Its limits are at least ``margin`` outside the quartiles, since the IQR is often zero.

    ``smoothing`` is added to the denominator so that a single occurrence in a small sample does not give a high rate.
    """

    name: str
    count: str
    per: str
    margin: float
    limited_below: bool = False
    smoothing: int = 0

    def value(self) -> Column:
        return try_divide(self.count, col(self.per) + self.smoothing)


SIGNALS = (
    QualitySignal(
        "word_length", "word_chars", "n_words", margin=2.0, limited_below=True
    ),
    QualitySignal("symbols", "n_symbols", "n_words", margin=0.1),
    QualitySignal(
        "duplicate_lines", "n_dup_lines", "n_lines", margin=0.3, smoothing=10
    ),
)


def with_quality_metrics(docs: DataFrame, repeats: bool = True) -> DataFrame:
    """Add the counts used by the quality rules. Words are split on ASCII whitespace; all counts are 0 for null text.

    Adds ``n_words``; ``word_chars`` (code points in words); ``n_symbols`` (characters in ``#*$%&|<>``);
    ``n_lines`` (non-blank lines); ``n_dup_lines`` (those that duplicate an earlier line); and, if
    ``repeats`` is set, ``n_repeat_words`` (words in any five-word window that occurs more than once).
    Long texts are not truncated, duplicate rows are kept, and existing columns with these names are replaced.
    """
    text = text_or_empty("text")
    lines = F.filter(
        split(text, "\n"), lambda line: line.rlike(f"[^{_WHITESPACE_CHARS}]")
    )
    words = regexp_extract_all(text, lit(f"[^{_WHITESPACE_CHARS}]+"), 0)

    def compute_counts(parts: Column) -> Column:
        counts = {
            "n_words": size(parts.words),
            "word_chars": length(concat_ws("", parts.words)),
            "n_symbols": regexp_count(text, lit(_SYMBOL_PATTERN)),
            "n_lines": size(parts.lines),
            "n_dup_lines": size(parts.lines) - size(array_distinct(parts.lines)),
        }
        if repeats:
            counts["n_repeat_words"] = let(parts.words, _count_repeated_words)
        return struct(
            *(value.cast("long").alias(name) for name, value in counts.items())
        )

    # A generator computes the counts once; a projection would be inlined into every filter that uses them.
    temp_col = unique_column_name(docs, "counts")
    parts = struct(words.alias("words"), lines.alias("lines"))
    counted = docs.withColumn(
        temp_col, explode(transform(array(parts), compute_counts))
    )
    return counted.withColumns(
        {
            field: col(temp_col)[field]
            for field in counted.schema[temp_col].dataType.names
        }
    ).drop(temp_col)


def sketch_signals(metrics: DataFrame) -> DataFrame:
    """Build a quantile sketch of each ``signal`` per ``lang`` and ``source``, over documents of ``MIN_WORDS`` or more.

    These are DDSketches (Masson, Rim and Lee, 2019): the ``count`` of values in each logarithmic
    ``bucket``, with a null bucket for 0. Quantiles have a relative error of at most ``SKETCH_ERROR``.
    Sketches merge by adding counts, so they do not depend on partitioning, and a large group's
    buckets are spread across many tasks.
    """
    buckets = [
        ceil(ln(signal.value()) / math.log(_BUCKET_RATIO)).alias(signal.name)
        for signal in SIGNALS
    ]
    group_keys = [text_or_empty(name).alias(name) for name in ("lang", "source")]
    unpivoted = metrics.filter(col("n_words") >= MIN_WORDS).unpivot(
        group_keys, buckets, "signal", "bucket"
    )
    return unpivoted.groupBy("lang", "source", "signal", "bucket").count()


def fit_limits(
    metrics: DataFrame,
    fence_width: float = IQR_MULTIPLIER,
    min_docs: int = MIN_GROUP_DOCS,
) -> DataFrame:
    """Return one row per ``lang`` and ``source`` with the ``low`` and ``high`` limit of each signal.

    The limits are Tukey's fences, ``fence_width`` interquartile ranges outside the quartiles of the
    group's sketch. Unlike a percentile cutoff, they reject nothing from a group with no outliers. A
    group with fewer than ``min_docs`` documents falls back to its language's merged sketch, or to the
    corpus sketch if the language is also too small. A null language or source is treated as an empty
    string. Duplicate rows are all counted, and empty input produces no limits.
    """
    bucket_keys = ["signal", "bucket"]
    sketches = sketch_signals(metrics).groupingSets(
        [["lang", "source", *bucket_keys], ["lang", *bucket_keys], bucket_keys],
        "lang",
        "source",
        *bucket_keys,
    )
    # Window partitions stay small: a sketch has at most a few thousand buckets, regardless of document count.
    window = Window.partitionBy("lang", "source", "signal")
    total = F.sum("count").over(window)
    cumulative = F.sum("count").over(window.orderBy("bucket"))
    ranked = sketches.agg(F.sum("count").alias("count")).withColumns(
        {"n_docs": total, "rank": cumulative / total}
    )
    fences = struct(*(_tukey_fences(signal, fence_width) for signal in SIGNALS))
    rollup = materialize(
        ranked.groupBy("lang", "source").agg(
            F.max("n_docs").alias("n_docs"), fences.alias("fences")
        )
    )

    valid_fences = when(col("n_docs") >= min_docs, col("fences"))
    group_fences = rollup.filter(col("source").isNotNull()).select(
        "lang", "source", valid_fences.alias("own")
    )
    lang_fences = rollup.filter(col("source").isNull()).select(
        "lang", valid_fences.alias("of_language")
    )
    corpus_fences = rollup.filter(col("lang").isNull()).select("fences").scalar()
    resolved = group_fences.join(lang_fences, "lang", "left").withColumn(
        "fences", coalesce("own", "of_language", corpus_fences)
    )
    return materialize(resolved.select("lang", "source", "fences.*"))


def judge(metrics: DataFrame, limits: DataFrame) -> DataFrame:
    """Add ``base_failed``, ``broken_limits`` (names of out-of-range signals) and ``kept`` (true if all checks pass).

    A text fails the base rule if it has fewer than ``MIN_WORDS`` words (including null and empty texts)
    or more than ``MAX_REPEAT_PERCENT`` percent of its words are repeated. Limits are inclusive, and a
    group without limits is checked against the base rule only. Spark broadcasts the limits if they are
    small, and otherwise splits the skewed partitions of large sources.
    """
    temp_col = unique_column_name(metrics, "limits")
    group_limits = col(temp_col)
    join_condition = (text_or_empty("lang") == group_limits["lang"]) & (
        text_or_empty("source") == group_limits["source"]
    )
    joined = metrics.join(
        limits.select(struct("*").alias(temp_col)), join_condition, "left"
    )

    violations = [
        when(
            ~signal.value().between(
                group_limits[signal.name]["low"], group_limits[signal.name]["high"]
            ),
            lit(signal.name),
        )
        for signal in SIGNALS
    ]
    n_words = col("n_words")
    base_failed = (n_words < MIN_WORDS) | (
        100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * n_words
    )
    flagged = joined.withColumns(
        {"base_failed": base_failed, "broken_limits": array_compact(array(*violations))}
    )
    return flagged.withColumn(
        "kept", ~col("base_failed") & (size("broken_limits") == 0)
    ).drop(temp_col)


def filter_by_quality(docs: DataFrame) -> DataFrame:
    """Return the rows that pass ``judge`` under limits fitted on ``docs``, with all columns unchanged.

    Requires two scans and does not shuffle text. Ids are not used, so null and duplicate ids pass through as is.
    """
    limits = fit_limits(
        with_quality_metrics(docs.select("text", "lang", "source"), repeats=False)
    )
    packed = docs.select("text", "lang", "source", struct("*").alias("row"))
    return judge(with_quality_metrics(packed), limits).filter("kept").select("row.*")


def _tukey_fences(signal: QualitySignal, width: float) -> Column:
    """Return an aggregate expression that computes a signal's limits from the ranked buckets of a sketch."""
    value = zeroifnull((1 - SKETCH_ERROR) * F.pow(_BUCKET_RATIO, col("bucket")))
    is_signal = col("signal") == signal.name
    q1, q3 = (
        F.min(when(is_signal & (col("rank") >= quantile), value))
        for quantile in (0.25, 0.75)
    )
    tolerance = greatest(width * (q3 - q1), lit(signal.margin))
    low = q1 - tolerance if signal.limited_below else lit(0.0)
    return struct(low.alias("low"), (q3 + tolerance).alias("high")).alias(signal.name)


def _count_repeated_words(words: Column) -> Column:
    """Count the words in repeated windows. Candidates are found by sorting numeric hashes, then verified by text."""

    def hash_window(start: Column) -> Column:
        window = (get(words, start + offset) for offset in range(REPEAT_WINDOW))
        return shiftleft(F.hash(*window).cast("long"), 32).bitwiseOR(start)

    def extract_window(candidate: Column) -> Column:
        start = candidate.bitwiseAND(2**31 - 1).cast("int")
        return struct(
            concat_ws(" ", F.slice(words, start + 1, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def count_covered_words(starts: Column) -> Column:
        increments = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(increments, lit(0), lambda acc, x: acc + x)

    hashes = transform(sequence(lit(0), size(words) - REPEAT_WINDOW), hash_window)
    candidates = _filter_duplicate_entries(hashes, lambda entry: shiftright(entry, 32))
    repeated = _filter_duplicate_entries(
        transform(candidates, extract_window), lambda entry: entry["text"]
    )
    return when(
        size(words) > REPEAT_WINDOW,
        let(sort_array(repeated["start"]), count_covered_words),
    ).otherwise(0)


def _filter_duplicate_entries(
    entries: Column, key: Callable[[Column], Column]
) -> Column:
    """Return the array entries whose key occurs more than once."""

    def keep_adjacent_duplicates(ordered: Column) -> Column:
        return F.filter(
            ordered,
            lambda x, i: (key(x) == key(get(ordered, i - 1)))
            | (key(x) == key(get(ordered, i + 1))),
        )

    return let(sort_array(entries), keep_adjacent_duplicates)
