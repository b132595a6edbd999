"""SQL expressions that locate matches and replace spans within a row, in time roughly linear in the text length."""

CONTEXT_BEFORE = 32
CONTEXT_AFTER = 12


def literal(text: str) -> str:
    """Quote and escape ``text`` as a SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def let(body: str, **bindings: str) -> str:
    """Evaluate each expression once and bind it to a name visible to ``body`` and later bindings.

    Spark would re-evaluate an inlined expression for every element a lambda processes.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def prefix_scan(values: str, combine_fn: str) -> str:
    """Build SQL for a cumulative ``try_add`` or ``greatest`` over non-negative integers, in O(log n) passes."""
    strides = "transform(sequence(0, int(log2(size(items) + 1))), power -> shiftleft(1, power))"
    scan_step = f"transform(done, (own, i) -> {combine_fn}(own, coalesce(get(done, i - stride), 0)))"
    return let(
        f"aggregate({strides}, items, (done, stride) -> {scan_step})",
        items=f"cast({values} AS array<int>)",
    )


def find_regex_matches(text: str, pattern: str) -> str:
    """Build SQL that returns the leftmost non-overlapping matches, or null if there are none.

    Each match has ``start`` and exclusive ``end`` in code points, its ``value``, and short ``before`` and ``after``
    context windows, truncated at the neighbouring matches.
    """
    match_structs = f"""transform(ends, (stop, i) -> struct(
        stop - length(found[i]) AS start, stop AS end, found[i] AS value,
        right(gaps[i], {CONTEXT_BEFORE}) AS before, left(gaps[i + 1], {CONTEXT_AFTER}) AS after))"""
    end_offsets = prefix_scan(
        "transform(found, (value, i) -> length(gaps[i]) + length(value))", "try_add"
    )
    matches = let(
        match_structs, gaps=f"split({text}, {literal(pattern)})", ends=end_offsets
    )
    return let(
        f"if(size(found) > 0, {matches}, NULL)",
        found=f"regexp_extract_all({text}, {literal(pattern)}, 0)",
    )


def concat_non_null_arrays(arrays: list[str]) -> str:
    """Build SQL that concatenates the arrays, skipping any that are null."""
    return f"flatten(array_compact(array({', '.join(arrays)})))"


def sort_spans(spans: str, sort_keys: str) -> str:
    """Build SQL for a stable sort of the spans by ``sort_keys``, which refer to each element as ``span``."""
    return f"sort_array(transform({spans}, (span, i) -> struct({sort_keys}, i, span AS span))).span"


def with_max_previous_end(spans: str) -> str:
    """Build SQL that pairs each ``span`` with ``reach``, the maximum end offset of the preceding spans.

    Spans are sorted by start, then longest first. A span with ``end <= reach`` is contained in another.
    """
    return let(
        "transform(ordered, (span, i) -> struct(span AS span, coalesce(get(ends, i - 1), 0) AS reach))",
        ordered=sort_spans(spans, "span.start, -span.end"),
        ends=prefix_scan("ordered.end", "greatest"),
    )


def replace_spans(text: str, spans: str) -> str:
    """Build SQL that replaces each span with ``[KIND]``, skipping nested spans. Requires at least one span."""

    # UTF-32 uses four bytes per code point, so offsets can be indexed directly without scanning the string.
    def slice_text(start: str, end: str) -> str:
        byte_slice = (
            f"substring(wide, 4 * {start} + 1, 4 * greatest({end} - {start}, 0))"
        )
        return f"decode(concat(X'0000FEFF', {byte_slice}), 'UTF-32')"

    tagged_segment = f"concat({slice_text('one.reach', 'one.span.start')}, '[', upper(one.span.kind), ']')"
    segments = (
        f"transform(placed, one -> if(one.span.end > one.reach, {tagged_segment}, ''))"
    )
    trailing_text = slice_text("array_max(placed.span.end)", f"length({text})")
    return let(
        f"concat_ws('', {segments}, {trailing_text})",
        wide=f"encode({text}, 'UTF-32')",
        placed=with_max_previous_end(spans),
    )
