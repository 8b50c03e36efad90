"""Regex match spans, computed with Spark's built-in functions.

A span is a struct of ``kind``, ``start`` and ``end``. Offsets are zero-based code point indices; the end is exclusive.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

SPANS_TYPE = "array<struct<kind: string, start: int, end: int>>"


def empty_spans() -> Column:
    return F.array().cast(SPANS_TYPE)


def span(kind: Column, start: Column, end: Column) -> Column:
    return F.struct(kind.alias("kind"), start.alias("start"), end.alias("end"))


def bind(value: Column, func: Callable[[Column], Column]) -> Column:
    """Apply ``func`` to ``value``, evaluating ``value`` once. Spark has no subexpression elimination inside lambdas."""
    return F.transform(F.array(value), func)[0]


def _prefix_sums(numbers: Column) -> Column:
    """Return the prefix sums of a non-empty array. Doubling the offset is O(n log n), whereas appending is O(n^2)."""

    def add_shifted(sums: Column, step: Column) -> Column:
        offset = F.call_function("shiftleft", F.lit(1), step)
        return F.transform(
            sums,
            lambda total, index: total
            + F.coalesce(F.get(sums, index - offset), F.lit(0)),
        )

    return F.aggregate(
        F.sequence(F.lit(0), F.log2(F.size(numbers)).cast("int")), numbers, add_shifted
    )


def match_spans(
    text: Column,
    kind: str,
    pattern: str,
    predicate: Callable[[Column], Column] | None = None,
) -> Column:
    """Return the spans of the leftmost non-overlapping matches of a Java regex, which must not match the empty string.

    Matches that fail ``predicate`` are dropped and not searched for nested matches. Spark does not expose match
    offsets, so they are computed from the cumulative lengths of the matches and the gaps between them.
    """

    def to_span(match: Column, end: Column) -> Column:
        match_span = span(F.lit(kind), end - F.length(match), end)
        return F.when(predicate(match), match_span) if predicate else match_span

    def locate_matches(matches: Column) -> Column:
        gaps = F.slice(F.split(text, pattern), 1, F.size(matches))
        segment_lengths = F.zip_with(
            gaps, matches, lambda gap, match: F.length(gap) + F.length(match)
        )
        spans = F.array_compact(
            F.zip_with(matches, bind(segment_lengths, _prefix_sums), to_span)
        )
        return F.when(F.size(matches) > 0, spans).otherwise(empty_spans())

    return bind(F.regexp_extract_all(text, F.lit(pattern), 0), locate_matches)


def kind_rank(span_col: Column, kinds: Sequence[str]) -> Column:
    """Return the one-based position of a span's kind in ``kinds``, or 0 if it is absent."""
    return F.array_position(F.lit(list(kinds)), span_col["kind"]).cast("int")


def sort_spans(spans: Column, key: Callable[[Column], Sequence[Column]]) -> Column:
    keyed = F.transform(
        spans, lambda s: F.struct(F.array(*key(s)).alias("key"), s.alias("span"))
    )
    return F.array_sort(keyed)["span"]


def filter_spans_by_kind(spans: Column, *kinds: str) -> Column:
    return F.filter(spans, lambda s: s["kind"].isin(*kinds))


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated string of ``kind:start:end`` entries."""
    return F.array_join(
        F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])),
        ",",
    )
