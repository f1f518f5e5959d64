"""Array expressions that have no built-in Spark equivalent."""

from deckmeet.functions import let

_CHUNK_SIZE = 40


def exclusive_scan(items: str, initial: str, step: str) -> str:
    """Fold a non-empty array and return the accumulator state before each item.

    ``step`` is a SQL expression that computes the next state from ``state`` and ``item``. Appending copies the
    array, so appending once per item would take quadratic time. The items are split into chunks instead: one
    fold computes the initial state of each chunk, and a second scans within the chunk.
    """
    next_state = let("state", "element_at(states, -1)", step)
    chunk_end_state = (
        f"aggregate(part, element_at(starts, -1), (state, item) -> {step})"
    )
    chunk_scan = f"""aggregate(
        slice(part, 1, size(part) - 1), array(starts[number]), (states, item) -> array_append(states, {next_state}))"""
    return let(
        "parts",
        f"transform(sequence(1, size({items}), {_CHUNK_SIZE}), first -> slice({items}, first, {_CHUNK_SIZE}))",
        f"""aggregate(
            parts,
            array({initial}),
            (starts, part) -> array_append(starts, {chunk_end_state}),
            starts -> flatten(transform(parts, (part, number) -> {chunk_scan})))""",
    )


def dot_product(left: str, right: str) -> str:
    """Return the dot product of two arrays of equal length."""
    return f"aggregate(zip_with({left}, {right}, (a, b) -> a * b), 0d, (total, term) -> total + term)"
