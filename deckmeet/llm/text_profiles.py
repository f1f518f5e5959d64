"""Extract summary statistics and hashed features from a batch of texts for the quality classifier."""

import re

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from deckmeet.llm.arrays import hash_strings, combine_hashes, run_starts, split_words

# A word shape collapses each run of lowercase letters, uppercase letters or digits to one symbol: "Hello," -> "Aa,".
_SHAPE_SYMBOLS = {
    r"[\p{Ll}\p{Lo}\p{Lm}\p{M}]+": "a",
    r"[\p{Lu}\p{Lt}]+": "A",
    r"\p{N}+": "0",
}
_SHAPE_PATTERNS = {
    "plain": re.compile(
        r"""^["'(\[«“‘¿¡]*(A?a(['’-]A?a)*|0([.,]0)*)[.,;:!?]?["')\]»”’]*[.,]?$"""
    ),
    "shouted": re.compile(r"^[^a]*A[^aA]*$"),
    "letterless": re.compile(r"^[^aA0]*$"),
    "symbolic": re.compile(r"[#$%&*|~^<>{}\\]|[!?]{2}"),
}
_CONSONANT = "[b-df-hj-np-tv-xzB-DF-HJ-NP-TV-XZ]"
_SPELLING_PATTERNS = {
    "unvoiced": rf"^[[:punct:]]*{_CONSONANT}{{2,}}[[:punct:]]*$",
    "clustered": f"{_CONSONANT}{{4}}",
}
_RECENT_WORDS = 8

# ``words`` is the word count. Every other statistic is the fraction of a text's words that:
STATISTICS = (
    "words",
    "plain",  # are ordinary words or numbers, with ordinary punctuation
    "shouted",  # are all uppercase
    "letterless",  # contain no letters or digits
    "symbolic",  # contain a symbol or two consecutive exclamation or question marks
    "punctuated",  # contain a non-alphanumeric character
    "unvoiced",  # consist of Latin consonants only
    "clustered",  # contain four consecutive Latin consonants
    "reused",  # repeat any earlier word
    "echoed",  # repeat the previous word
    "recent",  # repeat one of the previous eight words
    "looped",  # end a trigram that occurred earlier in the text
)


class TextProfiles:
    """Tokenized full texts, with each word's shape and the distance to its previous occurrence."""

    def __init__(self, texts: pa.Array) -> None:
        self._vocabulary, self._words, self._rows = split_words(texts)
        self._sizes = np.bincount(self._rows, minlength=len(texts))
        shapes = self._vocabulary
        for pattern, symbol in _SHAPE_SYMBOLS.items():
            shapes = pc.replace_substring_regex(shapes, pattern, symbol)
        shapes = shapes.dictionary_encode()
        self._shapes, self._shape = (
            shapes.dictionary,
            shapes.indices.to_numpy()[self._words],
        )
        spelling_masks = {
            name: pc.match_substring_regex(self._vocabulary, regex)
            for name, regex in _SPELLING_PATTERNS.items()
        }
        self._spellings = {
            name: mask.to_numpy(zero_copy_only=False)[self._words]
            for name, mask in spelling_masks.items()
        }
        word_ids = self._words.astype(np.uint64)
        prev_ids = self._previous(word_ids + 1)
        self._word_distance = self._distance_back(word_ids)
        self._trigram_distance = self._distance_back(
            combine_hashes(self._previous(prev_ids), prev_ids, word_ids) >> 32
        )

    def statistics(self) -> dict[str, np.ndarray]:
        """Compute the ``STATISTICS`` for each text. All are 0 for a text without words."""
        shapes = self._shapes.to_pylist()
        shape_masks = {
            name: [bool(pattern.search(shape)) for shape in shapes]
            for name, pattern in _SHAPE_PATTERNS.items()
        }
        shape_masks["punctuated"] = [not shape.isalnum() for shape in shapes]
        word_masks = {
            name: np.array(mask, bool)[self._shape]
            for name, mask in shape_masks.items()
        }
        word_masks |= self._spellings
        word_masks["reused"] = self._word_distance > 0
        word_masks["echoed"] = self._word_distance == 1
        word_masks["recent"] = (self._word_distance > 0) & (
            self._word_distance <= _RECENT_WORDS
        )
        word_masks["looped"] = self._trigram_distance > 0
        counts = {
            name: np.bincount(self._rows[mask], minlength=len(self._sizes))
            for name, mask in word_masks.items()
        }
        return {"words": self._sizes * 1.0} | {
            name: count / np.maximum(self._sizes, 1) for name, count in counts.items()
        }

    def features(self, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return sparse vectors of ``2 ** bits`` hashed features in sorted COO format: rows, columns and values.

        Each word contributes four features: the word itself, its shape and spelling flags, the shape bigram with the
        previous word, and the distances to the previous occurrences of the word and its trigram. Each value is the
        square root of the feature's count per word, which normalizes for text length.
        """
        shape_hashes = hash_strings(self._shapes)[self._shape]
        log_distances = (
            np.frexp(distance)[1].astype(np.uint64)
            for distance in (self._word_distance, self._trigram_distance)
        )
        word_hashes = hash_strings(pc.utf8_lower(self._vocabulary))[self._words]
        feature_hashes = (
            word_hashes,
            combine_hashes(shape_hashes, *self._spellings.values()),
            combine_hashes(self._previous(shape_hashes), shape_hashes),
            combine_hashes(*log_distances),
        )
        rows = self._rows.astype(np.uint64) << bits
        index_dtype = np.min_scalar_type(len(self._sizes) << bits)
        flat_indices = np.sort(
            np.concatenate(
                [
                    (rows | hashes >> 64 - bits).astype(index_dtype)
                    for hashes in feature_hashes
                ]
            )
        )
        starts = run_starts(flat_indices)
        rows, columns = np.divmod(flat_indices[starts].astype(np.int64), 1 << bits)
        return (
            rows,
            columns,
            np.sqrt(np.diff(starts, append=len(flat_indices)) / self._sizes[rows]),
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        """Lag ``values`` by one word, filling with 0 at the start of each text."""
        shifted = np.roll(values, 1)
        shifted[run_starts(self._rows)] = 0
        return shifted

    def _distance_back(self, keys: np.ndarray) -> np.ndarray:
        """Return the distance in words to each 32-bit key's previous occurrence in the same text, or 0 if none."""
        sorted_pairs = np.sort(keys << 32 | np.arange(len(keys), dtype=np.uint64))
        positions = sorted_pairs.astype(np.uint32)
        repeat_indices = np.flatnonzero(
            (np.diff(sorted_pairs >> 32) == 0) & (np.diff(self._rows[positions]) == 0)
        )
        distances = np.zeros(len(keys), np.float32)
        distances[positions[repeat_indices + 1]] = (
            positions[repeat_indices + 1] - positions[repeat_indices]
        )
        return distances
