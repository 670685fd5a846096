"""Column expressions shared by the text operators."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    concat,
    length,
    lit,
    make_valid_utf8,
    size,
    substring,
    transform,
    when,
    zip_with,
)

MAX_ID = 2**63 - 1


def unique_column_name(df: DataFrame, base_name: str) -> str:
    """Return a temporary column name that does not collide with any column of ``df``."""
    existing_names = {name.lower() for name in df.columns}
    while base_name in existing_names:
        base_name += "_"
    return base_name


def quoted_col(name: str) -> Column:
    """Reference a column by its literal name, even if it contains dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def text_or_empty(name: str) -> Column:
    """Cast a column to string and replace nulls with the empty string."""
    return coalesce(col(name).cast("string"), lit(""))


def sanitize_utf8(name: str) -> Column:
    """Like ``text_or_empty``, but replace invalid UTF-8 with U+FFFD. Spark accepts invalid bytes; Python does not."""
    return make_valid_utf8(text_or_empty(name))


def nulls_last_id(name: str = "doc_id") -> Column:
    """Cast an id column to long and replace nulls with ``MAX_ID`` so they sort last."""
    return coalesce(col(name).cast("long"), lit(MAX_ID))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once. Spark would otherwise recompute it on every lambda call."""
    return transform(array(value), lambda bound: body(bound))[0]


def remove_byte_spans(text: Column, spans: Column) -> Column:
    """Return the UTF-8 bytes of ``text`` outside ``spans``, which are sorted, disjoint ``start``/``end`` offsets."""
    return _remove_spans(text, spans, lambda data, offset, step: offset).cast("binary")


def remove_text_spans(text: Column, spans: Column) -> Column:
    """Like ``remove_byte_spans``, but return valid text by removing partially covered characters entirely."""
    return _remove_spans(text, spans, _align_to_char_boundary)


def _remove_spans(
    text: Column, spans: Column, align: Callable[[Column, Column, int], Column]
) -> Column:
    def concat_gaps(data: Column) -> Column:
        starts = concat(
            array(lit(0)), transform(spans, lambda span: align(data, span["end"], 1))
        )
        ends = concat(
            transform(spans, lambda span: align(data, span["start"], -1)),
            array(length(data)),
        )
        gaps = zip_with(
            starts,
            ends,
            lambda start, end: substring(data, start + 1, end - start).cast("string"),
        )
        return array_join(gaps, "")

    return when(size(spans) > 0, let(text.cast("binary"), concat_gaps)).otherwise(text)


def _align_to_char_boundary(data: Column, offset: Column, step: int) -> Column:
    """Return the nearest offset in the direction of ``step`` that is not on a UTF-8 continuation byte."""
    boundary = offset + 3 * step
    for candidate in (offset + 2 * step, offset + step, offset):
        is_continuation = substring(data, candidate + 1, lit(1)).between(
            lit(b"\x80"), lit(b"\xbf")
        )
        boundary = when(is_continuation, boundary).otherwise(candidate)
    return boundary
