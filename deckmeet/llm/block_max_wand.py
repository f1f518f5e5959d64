"""An inverted index searched with block-max WAND (Ding and Suel, 2011) against a fixed threshold."""

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate
from math import inf
from operator import attrgetter
from typing import NamedTuple

import numpy as np

from deckmeet.llm.arrays import concat_ranges, run_starts

BLOCK_POSTINGS = 32


class InvertedIndex(NamedTuple):
    """(item, weight) postings, sorted by term and item and split into blocks, with the maximum weight per block."""

    terms: np.ndarray
    term_max: np.ndarray
    first_block: np.ndarray
    block_start: np.ndarray
    block_last_item: np.ndarray
    block_max: np.ndarray
    items: np.ndarray
    weights: np.ndarray


def build_index(
    terms: np.ndarray,
    items: np.ndarray,
    weights: np.ndarray,
    block_postings: int = BLOCK_POSTINGS,
) -> InvertedIndex:
    """Build an index from distinct (integer term, item) pairs, each with a positive weight."""
    order = np.lexsort([items, terms])
    terms = terms[order]
    items = items[order]
    weights = weights[order]
    term_starts = run_starts(terms)
    block_counts = -(-np.diff(term_starts, append=len(terms)) // block_postings)
    block_start = np.r_[
        np.repeat(term_starts, block_counts)
        + concat_ranges(np.zeros_like(block_counts), block_counts) * block_postings,
        len(terms),
    ]
    return InvertedIndex(
        terms=terms[term_starts],
        term_max=np.maximum.reduceat(weights, term_starts),
        first_block=np.r_[0, np.cumsum(block_counts)],
        block_start=block_start,
        block_last_item=items[block_start[1:] - 1],
        block_max=np.maximum.reduceat(weights, block_start[:-1]),
        items=items,
        weights=weights,
    )


def lookup_term_ids(
    index: InvertedIndex, terms: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions in ``terms`` of the indexed terms, and their term IDs."""
    term_ids = np.searchsorted(index.terms, terms)
    positions = np.flatnonzero(term_ids < len(index.terms))
    positions = positions[index.terms[term_ids[positions]] == terms[positions]]
    return positions, term_ids[positions]


def search(
    index: InvertedIndex, query: np.ndarray, threshold: float
) -> Iterator[tuple[int, float]]:
    """Yield (item, score) for every item that scores at least ``threshold``.

    ``query`` holds distinct term IDs, and an item's score is the sum of its weights for those terms.
    """
    cursors = [_PostingCursor(index, term) for term in query.tolist()]
    while cursors := sorted(
        (cursor for cursor in cursors if cursor.item != inf), key=attrgetter("item")
    ):
        pivot = bisect_left(
            list(accumulate(cursor.term_max for cursor in cursors)), threshold
        )
        if pivot == len(cursors):
            return
        item = cursors[pivot].item
        active_cursors = [cursor for cursor in cursors if cursor.item <= item]
        bounds, block_ends = zip(
            *(cursor.block_around(item) for cursor in active_cursors)
        )
        if sum(bounds) < threshold:
            item = min(
                min(block_ends) + 1,
                (
                    cursors[len(active_cursors)].item
                    if len(active_cursors) < len(cursors)
                    else inf
                ),
            )
        elif cursors[0].item == item:
            if (
                score := sum(cursor.weight() for cursor in active_cursors)
            ) >= threshold:
                yield item, score
            item += 1
        for cursor in active_cursors:
            cursor.advance(item)


class _PostingCursor:
    """A cursor over one term's posting list."""

    def __init__(self, index: InvertedIndex, term: int) -> None:
        self._index = index
        self._block, self._end_block = index.first_block[term : term + 2].tolist()
        self._at, self._end = int(index.block_start[self._block]), int(
            index.block_start[self._end_block]
        )
        self.term_max = float(index.term_max[term])
        self.item = int(index.items[self._at])

    def weight(self) -> float:
        return float(self._index.weights[self._at])

    def block_around(self, item: int) -> tuple[float, float]:
        """Return the maximum weight and last item of the block that would hold ``item``, without reading postings."""
        self._block = bisect_left(
            self._index.block_last_item, item, self._block, self._end_block
        )
        if self._block == self._end_block:
            return 0.0, inf
        return float(self._index.block_max[self._block]), int(
            self._index.block_last_item[self._block]
        )

    def advance(self, item: float) -> None:
        """Advance to the first posting at or after ``item``."""
        self._at = bisect_left(self._index.items, item, self._at, self._end)
        self.item = int(self._index.items[self._at]) if self._at < self._end else inf
