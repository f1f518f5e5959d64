"""Re-Pair grammar compression (Larsson and Moffat, 1999), with replacements batched in each pass.

Re-Pair repeatedly replaces the most frequent pair of adjacent symbols with a new symbol. A new pair is never more
frequent than the pairs it displaces. So if a pair outranks all pairs overlapping its occurrences, sequential Re-Pair
would replace exactly those occurrences, and all such pairs can be replaced in the same pass.
"""

from typing import NamedTuple

import numpy as np

from deckmeet.llm.arrays import concat_ranges, run_starts

# An odd multiplier permutes the integers below 2 ** 32. Breaking ties in this order keeps the derivation shallow.
_HASH_MULTIPLIER = 0x9E3779B1


class Grammar(NamedTuple):
    """Binary production rules, represented by their positions in the input sequence.

    Rule r expands to the range ``[start[r], stop[r])``, and its second symbol begins at ``boundary[r]``.
    The derivation uses it ``uses[r]`` times. ``places`` holds the start position of each use, ordered by rule.
    """

    start: np.ndarray
    boundary: np.ndarray
    stop: np.ndarray
    uses: np.ndarray
    places: np.ndarray


def compress(terminals: np.ndarray, segment_ids: np.ndarray) -> Grammar:
    """Build one grammar for a sequence of non-negative integers, never pairing symbols across segment boundaries.

    Pairs that occur only once are also replaced, after all others, so each segment reduces to a single symbol.
    """
    symbols, positions = terminals.astype(np.int64), np.arange(len(terminals) + 1)
    rules_by_pass = [Grammar(*np.empty((5, 0), np.int64))]
    while len(pair_starts := np.flatnonzero(segment_ids[1:] == segment_ids[:-1])):
        next_symbol = symbols.max() + 1
        _, pair_ids = np.unique_inverse(
            symbols[pair_starts] * next_symbol + symbols[pair_starts + 1]
        )
        selected = _select_occurrences_to_replace(pair_starts, pair_ids)
        pair_starts, first_indices = pair_starts[selected], run_starts(
            pair_ids[selected]
        )
        use_counts = np.diff(first_indices, append=len(pair_starts))
        rules_by_pass.append(
            Grammar(
                *(
                    positions[pair_starts[first_indices] + offset]
                    for offset in range(3)
                ),
                use_counts,
                positions[pair_starts],
            )
        )
        symbols[pair_starts] = next_symbol + np.repeat(
            np.arange(len(use_counts)), use_counts
        )
        symbols, segment_ids, positions = (
            np.delete(array, pair_starts + 1)
            for array in (symbols, segment_ids, positions)
        )
    return Grammar(*map(np.concatenate, zip(*rules_by_pass)))


def _select_occurrences_to_replace(
    pair_starts: np.ndarray, pair_ids: np.ndarray
) -> np.ndarray:
    """Return the indices of the occurrences to replace in this pass, ordered by pair id."""
    overlaps = np.diff(pair_starts) == 1
    # In a run of identical symbols, only every second pair can be replaced.
    run_lengths = np.diff(
        np.flatnonzero(np.r_[True, ~overlaps | (pair_ids[1:] != pair_ids[:-1]), True])
    )
    is_replaceable = concat_ranges(np.zeros_like(run_lengths), run_lengths) % 2 == 0
    ranks = (
        np.bincount(pair_ids[is_replaceable])[pair_ids] << 32
        | pair_ids * _HASH_MULTIPLIER & 0xFFFFFFFF
    )
    is_outranked = np.zeros(len(pair_ids), bool)
    is_outranked[pair_ids[:-1][overlaps & (ranks[:-1] < ranks[1:])]] = True
    is_outranked[pair_ids[1:][overlaps & (ranks[1:] < ranks[:-1])]] = True
    selected = np.flatnonzero(is_replaceable & ~is_outranked[pair_ids])
    return selected[np.argsort(pair_ids[selected], kind="stable")]
