"""Row-level Spark expressions for finding, formatting and redacting text spans.

A span is a struct with a `kind`, a `start` and an exclusive `end`. Offsets are zero-based and measured
in code points. All operations run in roughly linear time, regardless of the number of spans.
"""

from __future__ import annotations

from collections.abc import Callable
from operator import add

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    array_max,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    left,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substring,
    transform,
    upper,
    when,
)

# A fixed-width encoding allows slicing by byte offset without scanning from the start of the text.
_FIXED_WIDTH = "UTF-32"
_BYTES_PER_CHARACTER = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return `func(value)`, evaluating `value` only once no matter how often it is referenced."""
    return transform(array(value), lambda bound_value: func(bound_value))[0]


def find_matches(text: Column, pattern: str, context_chars: int = 0) -> Column:
    """Find the leftmost non-overlapping matches of `pattern`, which must not match the empty string.

    Each match has a `start`, `end` and `value`, plus up to `context_chars` characters `before` and `after`
    it that are not part of another match. Null text has no matches.
    """

    def build_matches(values: Column, gaps: Column) -> Column:
        ends = _prefix_scan(
            transform(
                values, lambda value, index: F.length(value) + F.length(gaps[index])
            ),
            add,
        )
        return transform(
            ends,
            lambda end, index: struct(
                (end - F.length(values[index])).alias("start"),
                end.alias("end"),
                values[index].alias("value"),
                right(gaps[index], lit(context_chars)).alias("before"),
                left(gaps[index + 1], lit(context_chars)).alias("after"),
            ),
        )

    def build_matches_or_empty(values: Column) -> Column:
        matches = let(split(text, pattern), lambda gaps: build_matches(values, gaps))
        return when(size(values) > 0, matches).otherwise(array())

    return let(regexp_extract_all(text, lit(pattern), 0), build_matches_or_empty)


def sort_spans(spans: Column, key_func: Callable[[Column], list[Column]]) -> Column:
    """Sort spans in ascending order of the keys returned by `key_func`."""
    return sort_array(
        transform(
            spans, lambda span: struct(struct(*key_func(span)), span.alias("span"))
        )
    )["span"]


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of `kind:start:end` entries."""
    return array_join(
        transform(spans, lambda span: concat_ws(":", span.kind, span.start, span.end)),
        ",",
    )


def redact(text: Column, spans: Column) -> Column:
    """Replace each span in the text with a label for its kind, such as `[EMAIL]`. Overlapping spans are merged."""

    def replace_spans(
        sorted_spans: Column, max_ends: Column, encoded_text: Column
    ) -> Column:
        def slice_text(start: Column, length: Column) -> Column:
            byte_slice = substring(
                encoded_text,
                start * _BYTES_PER_CHARACTER + 1,
                length * _BYTES_PER_CHARACTER,
            )
            return decode(concat(lit(_BYTE_ORDER_MARK), byte_slice), _FIXED_WIDTH)

        def build_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            segment = concat(
                slice_text(prev_end, span.start - prev_end),
                lit("["),
                upper(span.kind),
                lit("]"),
            )
            return when(span.start >= prev_end, segment)

        suffix = slice_text(array_max(max_ends), F.length(text))
        return concat(array_join(transform(sorted_spans, build_segment), ""), suffix)

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = _prefix_scan(sorted_spans["end"], greatest).alias("covered")
        bindings = struct(max_ends, encode(text, _FIXED_WIDTH).alias("encoded"))
        return let(
            bindings,
            lambda bound: replace_spans(sorted_spans, bound.covered, bound.encoded),
        )

    spans_by_start = sort_spans(spans, lambda span: [span.start, -span.end])
    return when(size(spans) > 0, let(spans_by_start, redact_sorted_spans)).otherwise(
        text
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan. Doubling the stride on each pass avoids copying the array per element."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(2, exponent).cast("int")
        return transform(
            acc, lambda x, index: coalesce(combine(x, get(acc, index - stride)), x)
        )

    def scan(bound_values: Column) -> Column:
        return aggregate(
            sequence(lit(0), floor(log2(size(bound_values) + 1))),
            bound_values,
            scan_step,
        )

    return let(values, scan)
