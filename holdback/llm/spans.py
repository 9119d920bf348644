"""Column expressions that find and replace text spans in roughly linear time.

A span is a struct of ``start``, ``end`` and ``kind``. Offsets are 0-based code point positions, and
``end`` is exclusive.
"""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    concat,
    concat_ws,
    element_at,
    format_string,
    get,
    greatest,
    left,
    length,
    lit,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
)

from holdback.llm.columns import let, make_struct, prefix_scan

_CONTEXT_CHARS = 32
# _EDGE delimits matches. If it occurs in the input, it is replaced by the equally neutral _INERT.
_EDGE, _INERT = "\x01", "\x02"


def find_matches(text: Column, pattern: str, prefilter: Column | None = None) -> Column:
    """Return the leftmost non-overlapping regex matches as an array of structs.

    Each has ``start``, ``end``, ``text`` and short context strings ``before`` and ``after``. The
    pattern must not match control characters. ``prefilter`` is a cheaper condition that must be
    true for every text containing a match.
    """

    def extract_matches(segments: Column, end_offsets: Column) -> Column:
        def build_match(index: Column) -> Column:
            def get_context(offsets: range) -> Column:
                return concat_ws(
                    "", *(get(segments, index + offset) for offset in offsets)
                )

            return make_struct(
                start=end_offsets[index - 1],
                end=end_offsets[index],
                text=segments[index],
                before=right(get_context(range(-3, 0)), lit(_CONTEXT_CHARS)),
                after=left(get_context(range(1, 4)), lit(_CONTEXT_CHARS)),
            )

        match_indices = F.filter(
            sequence(lit(0), size(segments) - 1), lambda i: i % 2 == 1
        )
        return transform(match_indices, build_match)

    candidate_text = when(
        text.rlike(pattern) if prefilter is None else prefilter, text
    ).otherwise("")
    sanitized_text = replace(candidate_text, lit(_EDGE), lit(_INERT))
    # Gaps and matches alternate, so the cumulative segment lengths give every offset.
    return let(
        split(regexp_replace(sanitized_text, pattern, f"{_EDGE}$0{_EDGE}"), _EDGE),
        lambda segments: let(
            prefix_scan(
                transform(segments, lambda segment: length(segment)), lambda a, b: a + b
            ),
            lambda end_offsets: extract_matches(segments, end_offsets),
        ),
    )


def to_spans(
    matches: Column, kind: str, predicate: Callable[[Column], Column] | None = None
) -> Column:
    """Convert matches to spans of the given kind, optionally filtering by ``predicate``."""
    filtered = (
        matches
        if predicate is None
        else F.filter(matches, lambda match: predicate(match))
    )
    return transform(
        filtered, lambda m: make_struct(start=m["start"], end=m["end"], kind=lit(kind))
    )


def sort_by_key(items: Column, key: Callable[[Column], list[Column]]) -> Column:
    keyed = transform(
        items, lambda item: make_struct(key=struct(*key(item)), item=item)
    )
    return sort_array(keyed)["item"]


def add_uncovered_spans(confirmed: Column, candidates: Column) -> Column:
    """Return all confirmed spans plus candidates not contained in another span, sorted by start.

    If several candidates cover the same range, the first is kept.
    """

    def drop_covered(sorted_entries: Column, max_ends: Column) -> Column:
        def should_keep(entry: Column, index: Column) -> Column:
            return (
                (entry["turn"] < 0)
                | (index == 0)
                | (entry["span"]["end"] > get(max_ends, index - 1))
            )

        return F.filter(sorted_entries, should_keep)["span"]

    entries = concat(
        transform(confirmed, lambda span: make_struct(span=span, turn=lit(-1))),
        transform(candidates, lambda span, index: make_struct(span=span, turn=index)),
    )
    return let(
        sort_by_key(
            entries, lambda e: [e["span"]["start"], -e["span"]["end"], e["turn"]]
        ),
        lambda sorted_entries: let(
            prefix_scan(sorted_entries["span"]["end"], greatest),
            lambda max_ends: drop_covered(sorted_entries, max_ends),
        ),
    )


def redact(text: Column | str, spans: Column | str) -> Column:
    """Replace each span with ``[kind]``, merging overlapping spans. Null text stays null."""

    def replace_spans(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return array_join(F.slice(chars, start + 1, end - start), "")

        def render_segment(span: Column, index: Column) -> Column:
            prev_end = coalesce(get(max_ends, index - 1), lit(0))
            label = format_string("[%s]", span["kind"])
            return when(
                span["start"] >= prev_end,
                concat(slice_text(prev_end, span["start"]), label),
            )

        suffix = slice_text(element_at(max_ends, -1), size(chars))
        return concat(array_join(transform(sorted_spans, render_segment), ""), suffix)

    redacted = let(
        make_struct(letters=split(text, ""), ordered=sort_array(spans)),
        lambda inputs: let(
            prefix_scan(inputs["ordered"]["end"], greatest),
            lambda max_ends: replace_spans(
                inputs["letters"], inputs["ordered"], max_ends
            ),
        ),
    )
    return coalesce(when(size(spans) > 0, redacted), text)


def format_spans(spans: Column) -> Column:
    """Format spans as comma-separated ``kind:start:end`` entries."""
    entries = transform(
        spans, lambda s: concat_ws(":", s["kind"], s["start"], s["end"])
    )
    return array_join(entries, ",")
