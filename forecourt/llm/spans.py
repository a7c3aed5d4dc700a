"""Locating and rewriting parts of a text with built-in expressions. Positions are code points, ends exclusive."""

import codecs
from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_prepend,
    concat,
    concat_ws,
    decode,
    encode,
    get,
    greatest,
    length,
    lit,
    regexp_extract_all,
    size,
    split,
    struct,
    substring,
    transform,
    when,
    zip_with,
)

from forecourt.llm.expressions import prefix_scan, bind


def find_matches(text: Column, pattern: str) -> Column:
    """The leftmost non-overlapping matches of a pattern that never matches nothing, as (start, end, value)."""

    def span(end: Column, value: Column) -> Column:
        return struct(
            (end - length(value)).alias("start"), end.alias("end"), value.alias("value")
        )

    def locate(values: Column) -> Column:
        gaps = F.slice(split(text, pattern), 1, size(values))
        steps = zip_with(gaps, values, lambda gap, value: length(gap) + length(value))
        ends = prefix_scan(steps, lambda a, b: a + b)
        return when(size(values) > 0, zip_with(ends, values, span)).otherwise(array())

    return bind(regexp_extract_all(text, lit(pattern), 0), locate)


def with_excerpts(
    text: Column, body: Callable[[Callable[[Column, Column], Column]], Column]
) -> Column:
    """`body(excerpt)`, where `excerpt(start, end)` takes time only for what it returns.

    A substring of UTF-8 must be counted from the text's beginning, so the text is first given a fixed width.
    """

    def excerpt(wide: Column, start: Column, end: Column) -> Column:
        # Decoding drops one leading byte order mark, which must not be one of the text's own.
        marked = concat(
            lit(codecs.BOM_UTF32_BE), substring(wide, 4 * start + 1, 4 * (end - start))
        )
        return decode(marked, "UTF-32")

    return bind(
        encode(text, "UTF-32"),
        lambda wide: body(lambda start, end: excerpt(wide, start, end)),
    )


def replace_spans(
    text: Column, spans: Column, replacement: Callable[[Column, Column], Column]
) -> Column:
    """Put `replacement(span, n_covered)` in place of spans sorted by start. An overlap goes to the earlier one."""

    def splice(
        excerpt: Callable[[Column, Column], Column], covered_to: Column
    ) -> Column:
        def piece(span: Column, i: Column) -> Column:
            done = get(covered_to, i)
            n_covered = span["end"] - greatest(span["start"], done)
            return when(
                n_covered > 0,
                concat(excerpt(done, span["start"]), replacement(span, n_covered)),
            )

        return concat_ws(
            "", transform(spans, piece), excerpt(array_max(covered_to), length(text))
        )

    furthest_ends = prefix_scan(array_prepend(spans["end"], 0), greatest)
    rewritten = with_excerpts(
        text, lambda excerpt: bind(furthest_ends, lambda ends: splice(excerpt, ends))
    )
    return when(size(spans) > 0, rewritten).otherwise(text)
