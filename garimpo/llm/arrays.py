"""Helpers for writing per-document algorithms with Spark SQL array functions."""

from __future__ import annotations


def let(body: str, **bindings: str) -> str:
    """Wrap ``body`` in let bindings, each evaluated once. Later bindings can use earlier ones.

    The names are scoped to the expression, so they cannot collide with table columns.
    """
    for name, value in reversed(bindings.items()):
        body = f"transform(array({value}), {name} -> {body})[0]"
    return body


def total(array_expr: str) -> str:
    """Build a SQL expression that sums an integer array as a bigint."""
    return f"aggregate({array_expr}, 0L, (so_far, term) -> so_far + term)"


def prefix_scan(array_expr: str, op_template: str) -> str:
    """Build an inclusive prefix scan of an array, using an ``op_template`` such as ``"{} + {}"``.

    Appending to an array would copy it for every element. Doubling the stride on each pass
    (a Hillis-Steele scan) takes only O(log n) passes.
    """
    combine_expr = op_template.format("item", "scanned[place - shiftleft(1, step)]")
    scan_expr = f"""aggregate(
        sequence(0, int(log2(greatest(size(items), 1)))),
        items,
        (scanned, step) ->
            transform(scanned, (item, place) -> IF(place < shiftleft(1, step), item, {combine_expr}))
    )"""
    return let(scan_expr, items=array_expr)
