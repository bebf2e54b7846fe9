"""Spark SQL expressions for finding, sorting and replacing text spans.

Every helper returns a SQL string that uses only built-in functions, so it runs per row in the JVM.
Offsets are zero-based and measured in code points, and end offsets are exclusive.
"""

from __future__ import annotations

from gridtally.functions.expressions import literal, struct_of

CONTEXT_CHARS = 32


def let(name: str, value: str, body: str) -> str:
    """Bind ``name`` to ``value`` within ``body``, so that ``value`` is evaluated only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine: str) -> str:
    """Build an inclusive prefix scan; ``combine`` is a template with operands ``{0}`` and ``{1}``.

    The stride doubles in each of log n steps. Appending to an array instead would be O(n^2).
    """
    stride = "shiftleft(1, step)"
    combined = combine.format("item", f"so_far[place - {stride}]")
    scan_step = (
        f"transform(so_far, (item, place) -> IF(place < {stride}, item, {combined}))"
    )
    steps = "sequence(0, int(log2(size(items) + 1)))"
    return let(
        "items", values, f"aggregate({steps}, items, (so_far, step) -> {scan_step})"
    )


def matches(text: str, pattern: str, prefilter: str) -> str:
    """Build SQL for the leftmost non-overlapping matches of ``pattern``.

    Each match has ``start``, ``stop``, ``value``, and the context ``before`` and ``after`` it,
    which never extends into an adjacent match. ``prefilter`` is a cheap predicate that must hold
    for every text with a match.
    """
    match = struct_of(
        start="stops[nth] - length(hit)",
        stop="stops[nth]",
        value="hit",
        before=f"right(gaps[nth], {CONTEXT_CHARS})",
        after=f"left(gaps[nth + 1], {CONTEXT_CHARS})",
    )
    end_offsets = prefix_scan(
        "transform(hits, (hit, nth) -> length(gaps[nth]) + length(hit))", "{0} + {1}"
    )
    match_structs = let("stops", end_offsets, f"transform(hits, (hit, nth) -> {match})")
    match_structs = let("gaps", f"split({text}, {literal(pattern)}, -1)", match_structs)
    match_values = f"regexp_extract_all({text}, {literal(pattern)}, 0)"
    return f"IF({prefilter}, {let('hits', match_values, f'IF(size(hits) = 0, array(), {match_structs})')}, array())"


def with_span_coverage(spans: str, body: str) -> str:
    """Bind ``ordered`` (the spans sorted by start, longest first) and ``covered`` within ``body``.

    ``covered[n]`` is the maximum end offset of the first ``n`` ordered spans.
    """
    keyed_spans = (
        f"transform({spans}, (s, nth) -> struct(s.start, -s.stop, nth, s AS span))"
    )
    covered = f"concat(array(0), {prefix_scan('ordered.stop', 'greatest({0}, {1})')})"
    return let(
        "ordered", f"sort_array({keyed_spans}).span", let("covered", covered, body)
    )


def replace_spans(text: str, spans: str, replacement: str) -> str:
    """Replace each run of overlapping spans with ``replacement``, an expression over span ``s``."""
    prefix = f"substr({text}, covered[nth] + 1, s.start - covered[nth])"
    segment = f"IF(s.start < covered[nth], '', {prefix} || {replacement})"
    suffix = f"substr({text}, covered[size(ordered)] + 1)"
    rewritten = f"array_join(transform(ordered, (s, nth) -> {segment}), '') || {suffix}"
    return f"IF(size({spans}) = 0, {text}, {with_span_coverage(spans, rewritten)})"
