"""SQL expressions for decks and their sub-decks.

A deck is a string of eight two-character cards. An archetype is a subset of those cards,
sorted and concatenated. Cards are opaque, case-sensitive strings and are never decoded.
"""

from collections.abc import Iterable
from itertools import combinations
from math import comb

CARDS_PER_DECK = 8
CARD_LENGTH = 2
DECK_LENGTH = CARDS_PER_DECK * CARD_LENGTH


def archetype_sizes_from(min_size: int) -> range:
    """Validate ``min_size`` and return the archetype sizes from it up to the full deck."""
    if not 1 <= min_size <= CARDS_PER_DECK:
        raise ValueError(
            f"min_size must be between 1 and {CARDS_PER_DECK}, got {min_size}"
        )
    return range(min_size, CARDS_PER_DECK + 1)


def card_at(deck: str, slot: int) -> str:
    """Return the card in the given zero-based slot of a deck."""
    return f"substring({deck}, {slot * CARD_LENGTH + 1}, {CARD_LENGTH})"


def cards(deck: str) -> str:
    """Split a deck into an array of its eight cards, preserving order."""
    return f"array({', '.join(card_at(deck, slot) for slot in range(CARDS_PER_DECK))})"


def distinct_cards(deck: str) -> str:
    """Return the distinct cards of a deck as an array, preserving order."""
    return f"array_distinct({cards(deck)})"


def has_duplicate_cards(deck: str) -> str:
    """Check whether a deck contains any card more than once."""
    return f"(size({distinct_cards(deck)}) < {CARDS_PER_DECK})"


def sorted_deck(deck: str) -> str:
    """Return the canonical form of a deck, with the cards sorted by code point."""
    return f"concat_ws('', sort_array({cards(deck)}))"


def archetype_size(archetype: str) -> str:
    """Return the number of cards in an archetype."""
    return f"int(length({archetype}) div {CARD_LENGTH})"


def archetypes_per_deck(size: str) -> str:
    """Return the number of archetypes of a given size per deck (8 choose size), or null for an invalid size."""
    return f"get(array({', '.join(f'{comb(CARDS_PER_DECK, k)}L' for k in archetype_sizes_from(1))}), {size} - 1)"


def slot_masks(sizes: Iterable[int]) -> str:
    """Return a constant array of bitmasks, one for each combination of deck slots of the given sizes."""
    slot_combinations = (
        slots for size in sizes for slots in combinations(range(CARDS_PER_DECK), size)
    )
    return f"array({', '.join(str(sum(1 << slot for slot in slots)) for slots in slot_combinations)})"


def select_cards_by_mask(deck: str, mask: str) -> str:
    """Return the archetype that a ``slot_masks`` bitmask selects from a sorted deck."""
    masked_cards = (
        f"if({mask} & {1 << slot} > 0, {card_at(deck, slot)}, '')"
        for slot in range(CARDS_PER_DECK)
    )
    return f"concat({', '.join(masked_cards)})"
