"""Fuzzy matching of license notices that tolerates typos, OCR errors and hyphenation.

Texts and phrases are normalized to words separated by single spaces, with ASCII letters lowercased. A phrase that
allows k edits is split into k + 1 *seeds*, at least one of which must match exactly. A single Aho-Corasick pass finds
the seeds of all phrases. Each hit yields a few word-aligned candidate spans, which are verified with the ``regex``
library's fuzzy matching. The scan is map-only and needs no shuffle.
"""

import re
from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import lru_cache
from itertools import pairwise
from typing import NamedTuple

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from deckmeet.llm.columns import restore_columns, stash_columns
from deckmeet.llm.license_notices import NOTICES, Notice

# Digits, letters, and all non-ASCII characters.
_WORD_PATTERN = re.compile(r"[0-9A-Za-z\x80-\U0010FFFF]+")
_NORMALIZATION_TABLE = bytes(
    code if _WORD_PATTERN.match(chr(code)) else ord(" ") for code in range(256)
).lower()
_MATCH_CACHE_SIZE = 1 << 14

_SPAN_FIELDS = dict.fromkeys(("start", "stop", "first_word", "words"), pa.int64())
_TEXT_FIELDS = dict.fromkeys(("label", "phrase", "quote"), pa.string())
_MATCH_TYPE = pa.struct(
    _SPAN_FIELDS | _TEXT_FIELDS | {"edits": pa.int32(), "score": pa.float64()}
)
_SCAN_RESULT_TYPE = pa.struct({"n_words": pa.int64(), "notices": pa.list_(_MATCH_TYPE)})


def find_notices(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Return one row per word-aligned span of ``text`` that matches a notice's phrase within its edit limit.

    The output has ``doc_id``, the zero-based span in characters (``start``, ``stop``) and in words (``first_word``,
    ``words``), the ``label`` and ``phrase``, the verbatim ``quote``, the edit distance ``edits``, and a ``score`` of
    1 - edits / phrase length.

    All exact matches are reported. A fuzzy match is suppressed by an overlapping match of the same notice that has
    fewer edits or, on a tie, starts or ends earlier. Null and empty texts have no matches. Each row is scanned
    independently and in full, even if its id is null or duplicated. Other columns are ignored, and empty input
    produces no rows.
    """
    return docs.select("doc_id", F.inline(_scan_notices("text", notices).notices))


def label_licenses(docs: DataFrame, notices: Sequence[Notice] = NOTICES) -> DataFrame:
    """Add ``n_words``, the array of ``notices`` that ``find_notices`` reports, and their sorted distinct ``licenses``.

    Existing columns with those names are overwritten. All other columns and all rows are preserved, including long
    and duplicate rows. Null and empty texts get a word count of 0 and empty arrays. Empty input produces no rows.
    """
    scanned = stash_columns(docs, "text").withColumn(
        "scan", _scan_notices("text", notices)
    )
    labelled = scanned.selectExpr(
        "*", "scan.*", "array_sort(array_distinct(scan.notices.label)) AS licenses"
    )
    return restore_columns(labelled, docs, "n_words", "notices", "licenses")


class _NoticeMatch(NamedTuple):
    """A match of a notice in normalized text. Better matches sort first."""

    edits: int
    start: int
    stop: int
    notice: Notice


class NoticeScanner:
    """Finds notices using a single Aho-Corasick automaton built from their seeds."""

    def __init__(self, notices: Sequence[Notice]) -> None:
        self._phrases = {
            notice: _normalize_text(notice.phrase.encode()).strip(" ")
            for notice in notices
        }
        if not notices or any(
            not 0 <= notice.max_edits < len(phrase)
            for notice, phrase in self._phrases.items()
        ):
            raise ValueError(
                "give at least one notice, each with more characters than edits"
            )
        self._seeds = ahocorasick.Automaton()
        for notice, phrase in self._phrases.items():
            seed_bounds = (
                len(phrase) * i // (notice.max_edits + 1)
                for i in range(notice.max_edits + 2)
            )
            for start, stop in pairwise(seed_bounds):
                seed = phrase[start:stop]
                self._seeds.add_word(seed, [*self._seeds.get(seed, []), (notice, stop)])
        self._seeds.make_automaton()

    def scan(self, text: bytes) -> tuple[int, list[tuple]]:
        """Return the word count of a UTF-8 text and its matches sorted by position."""
        normalized = _normalize_text(text)
        candidates = {
            (notice, end_idx + 1 - stop)
            for end_idx, seeds in self._seeds.iter(normalized)
            for notice, stop in seeds
        }
        best_matches = _select_best_matches(
            {
                match
                for candidate in candidates
                for match in self._verify(normalized, *candidate)
            },
            len(normalized),
        )
        records = (
            sorted(
                self._describe(best_matches, normalized, text.decode(errors="replace"))
            )
            if best_matches
            else []
        )
        return normalized.count(" ") - 1, records

    def _verify(
        self, normalized: str, notice: Notice, expected_start: int
    ) -> Iterator[_NoticeMatch]:
        """Yield the matches around a seed hit, given that an exact match would begin at ``expected_start``.

        Shifting either end of the phrase by one character costs one edit.
        """
        phrase = self._phrases[notice]
        required_words = _normalize_text(notice.intact.encode()).split(" ")[1:-1]
        for leading_space in _find_nearby_spaces(
            normalized, expected_start - 1, notice.max_edits
        ):
            for stop in _find_nearby_spaces(
                normalized,
                expected_start + len(phrase),
                notice.max_edits - abs(expected_start - 1 - leading_space),
            ):
                if all(
                    f" {word} " in normalized[leading_space : stop + 1]
                    for word in required_words
                ):
                    edits = _bounded_edit_distance(
                        phrase, normalized[leading_space + 1 : stop], notice.max_edits
                    )
                    if edits is not None:
                        yield _NoticeMatch(edits, leading_space + 1, stop, notice)

    def _describe(
        self, places: list[_NoticeMatch], normalized: str, text: str
    ) -> Iterator[tuple]:
        space_offsets = np.flatnonzero(
            np.frombuffer(normalized.encode("utf-32-le"), "<u4") == ord(" ")
        )
        word_spans = np.fromiter(
            (word.span() for word in _WORD_PATTERN.finditer(text)), (np.int64, 2)
        )
        for edits, *bounds, notice in places:
            first_word, stop_word = np.searchsorted(
                space_offsets, [bounds[0] - 1, bounds[1]]
            ).tolist()
            start = int(word_spans[first_word, 0])
            stop = int(word_spans[stop_word - 1, 1])
            score = 1 - edits / len(self._phrases[notice])
            yield start, stop, first_word, stop_word - first_word, notice.label, notice.phrase, text[
                start:stop
            ], edits, score


def _scan_notices(text_col: str, notices: Sequence[Notice]) -> Column:
    scanner = NoticeScanner(notices)

    @F.arrow_udf(from_arrow_type(_SCAN_RESULT_TYPE))
    def scan(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                scanner.scan(value.as_py() or b"")
                for value in texts.cast(pa.large_binary())
            ],
            _SCAN_RESULT_TYPE,
        )

    return scan(text_col)


def _normalize_text(text: bytes) -> str:
    """Return the text's words, ASCII-lowercased and delimited by single spaces, including at both ends."""
    return b" ".join([b"", *text.translate(_NORMALIZATION_TABLE).split(), b""]).decode(
        errors="replace"
    )


def _find_nearby_spaces(normalized: str, position: int, max_distance: int) -> list[int]:
    window = range(
        max(position - max_distance, 0),
        min(position + max_distance + 1, len(normalized)),
    )
    return [i for i in window if normalized[i] == " "]


@lru_cache(_MATCH_CACHE_SIZE)
def _bounded_edit_distance(phrase: str, written: str, max_edits: int) -> int | None:
    """Return the edit distance, or ``None`` if it exceeds ``max_edits``.

    A fuzzy regex match is not necessarily minimal, so the limit is tightened until nothing matches.
    """
    min_edits = None
    while max_edits >= 0 and (
        match := regex.fullmatch(
            f"(?:{regex.escape(phrase)}){{e<={max_edits}}}", written
        )
    ):
        min_edits = sum(match.fuzzy_counts)
        max_edits = min_edits - 1
    return min_edits


def _select_best_matches(
    places: set[_NoticeMatch], text_length: int
) -> list[_NoticeMatch]:
    best_matches = []
    coverage_by_notice = defaultdict(lambda: np.zeros(text_length, bool))
    for match in sorted(places):
        covered = coverage_by_notice[match.notice][match.start : match.stop]
        if not match.edits or not covered.any():
            best_matches.append(match)
            covered[:] = True
    return best_matches
