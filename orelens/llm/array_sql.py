"""SQL expression builders for processing arrays within a single row."""


def let(name: str, value: str, body: str) -> str:
    """Return SQL that binds ``name`` to ``value`` in ``body``, evaluating ``value`` only once."""
    return f"transform(array({value}), {name} -> {body})[0]"


def prefix_scan(values: str, combine_sql: str) -> str:
    """Return SQL for the inclusive prefix scan of a non-empty array.

    ``combine_sql`` merges ``earlier`` and ``later``. The stride doubles in each of log n passes.
    Appending totals one at a time would copy the array n times, which is too expensive for texts
    with very many spans.
    """
    merged = let("earlier", "totals[place - reach]", combine_sql)
    scan_pass = (
        f"transform(totals, (later, place) -> if(place < reach, later, {merged}))"
    )
    strides = (
        "transform(sequence(0, int(log2(size(terms)))), power -> shiftleft(1, power))"
    )
    return let(
        "terms", values, f"aggregate({strides}, terms, (totals, reach) -> {scan_pass})"
    )


def literal(text: str) -> str:
    """Quote text as a SQL string literal, escaping backslashes and single quotes."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"
