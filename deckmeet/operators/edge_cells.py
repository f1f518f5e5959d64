"""Partition-local aggregation of deck pairs into edges for one cell of ``sub_decks.build_archetype_edges``."""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckmeet.functions.decks import CARD_LENGTH, CARDS_PER_DECK

EDGE_COUNT_FIELDS = {
    "size": "int",
    "source": "string",
    "target": "string",
    **dict.fromkeys(("count", "wins", "count_source", "count_target"), "bigint"),
}

_MEETINGS_AT_ONCE = 2**16


def cell_edges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Yield edges from ``of_deck`` to ``of_rival`` archetypes where ``source <= target``, batched by source."""
    rows = pa.concat_batches(list(batches))
    counts = np.stack(
        [rows[name].to_numpy() for name in ("count", "wins", "seat1_wins")]
    )
    (deck_ids, deck_archetypes), (rival_ids, rival_archetypes) = _index_archetypes(
        rows, "deck"
    ), _index_archetypes(rows, "rival")
    archetypes = pa.concat_batches([deck_archetypes, rival_archetypes])
    names = archetypes["name"].unique().sort()
    ranks = pc.index_in(archetypes["name"], names).to_numpy().astype(np.int64)
    appearances = np.zeros(len(names), np.int64)
    appearances[ranks] = archetypes["count"].to_numpy()
    parent_ids = archetypes["holder"].to_numpy()
    sizes = archetypes["size"].to_numpy()
    is_source = np.arange(len(archetypes)) < len(deck_archetypes)

    for size in np.intersect1d(sizes[is_source], sizes[~is_source]):
        sources, targets = (
            np.flatnonzero(side_mask & (sizes == size))
            for side_mask in (is_source, ~is_source)
        )
        row_indices, indices = _expand_ranges(
            *_find_sorted_ranges(parent_ids[targets], rival_ids)
        )
        source_deck_ids, target_ranks, partial_sums = _sum_by_pair(
            deck_ids[row_indices], ranks[targets[indices]], counts, row_indices
        )

        sources = sources[np.argsort(ranks[sources])]
        starts, lengths = _find_sorted_ranges(source_deck_ids, parent_ids[sources])
        sources = ranks[sources]
        batch_ids = (lengths.cumsum() - lengths)[
            np.searchsorted(sources, sources)
        ] // _MEETINGS_AT_ONCE
        for batch_indices in np.split(
            np.arange(len(sources)), np.flatnonzero(np.diff(batch_ids)) + 1
        ):
            range_ids, indices = _expand_ranges(
                starts[batch_indices], lengths[batch_indices]
            )
            src = sources[batch_indices][range_ids]
            dst = target_ranks[indices]
            src, dst, (count, wins, seat1_wins) = _sum_by_pair(
                src[is_ordered := src <= dst],
                dst[is_ordered],
                partial_sums,
                indices[is_ordered],
            )
            # Self-loops are double-counted because each deck pair appears in both directions.
            self_loops = np.flatnonzero(src == dst)
            count[self_loops], wins[self_loops] = (
                count[self_loops] // 2,
                seat1_wins[self_loops] // 2,
            )
            edges = [
                np.full(len(src), size),
                names.take(src),
                names.take(dst),
                count,
                wins,
                appearances[src],
                appearances[dst],
            ]
            yield pa.record_batch(edges, names=list(EDGE_COUNT_FIELDS))


def _index_archetypes(
    rows: pa.RecordBatch, side: str
) -> tuple[np.ndarray, pa.RecordBatch]:
    """Dictionary-encode one side's decks. Return each row's deck ID and the archetypes per deck ID (``holder``)."""
    decks = rows[side].dictionary_encode()
    deck_ids = decks.indices.to_numpy().astype(np.int64)
    archetype_lists = rows[f"of_{side}"].take(np.unique(deck_ids, return_index=True)[1])
    parent_ids = archetype_lists.value_parent_indices()
    counts, card_masks = np.divmod(
        archetype_lists.flatten().to_numpy(), 1 << CARDS_PER_DECK
    )
    cards = []
    for slot in range(CARDS_PER_DECK):
        card = pc.utf8_slice_codeunits(
            decks.dictionary, slot * CARD_LENGTH, (slot + 1) * CARD_LENGTH
        )
        card_or_empty = pa.concat_arrays([pa.array([""], card.type), card])
        cards.append(
            card_or_empty.take((parent_ids.to_numpy() + 1) * (card_masks >> slot & 1))
        )
    names = pc.binary_join_element_wise(*cards, card_or_empty[0])
    sizes = np.bitwise_count(card_masks).astype(np.int32)
    return deck_ids, pa.record_batch(
        {"holder": parent_ids, "size": sizes, "name": names, "count": counts}
    )


def _find_sorted_ranges(
    sorted_ids: np.ndarray, lookup_ids: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start offset and run length of each lookup ID in ``sorted_ids``."""
    lengths = np.bincount(sorted_ids, minlength=lookup_ids.max() + 1)
    return (lengths.cumsum() - lengths)[lookup_ids], lengths[lookup_ids]


def _expand_ranges(
    starts: np.ndarray, lengths: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into parallel arrays of range IDs and element indices."""
    range_ids = np.repeat(np.arange(len(starts)), lengths)
    return (
        range_ids,
        np.arange(len(range_ids)) + (starts + lengths - lengths.cumsum())[range_ids],
    )


def _sum_by_pair(
    a: np.ndarray, b: np.ndarray, counts: np.ndarray, column_indices: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Group ``counts[:, column_indices]`` by ``(a, b)`` and return the sorted distinct pairs with their sums."""
    keys = a << 32 | b
    keys = keys[order := np.argsort(keys, kind="stable")]
    keys = keys[group_starts := np.flatnonzero(np.diff(keys, prepend=-1))]
    return (
        keys >> 32,
        keys & (2**32 - 1),
        np.add.reduceat(
            counts.take(column_indices[order], axis=1), group_starts, axis=1
        ),
    )
