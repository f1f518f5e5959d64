"""Detect and collapse periodic repetition in text, such as the output of looping generators and broken templates.

A *run* is a periodic span of words that cannot be extended in either direction with the same period. Word ids are
compressed into a Re-Pair grammar. Every run crosses the boundary between the two halves of the lowest rule containing
it, so the crossing runs of each rule are computed once, regardless of how often the rule is used. They are then mapped
to every occurrence of the rule in the derivation, and overlapping spans with the same period are merged into maximal
runs.

Detection is map-only and needs no shuffle. Words are compared by exact id, never by hash.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from deckmeet.llm.arrays import (
    combine_hashes,
    concat_ranges,
    run_starts,
    slice_by_budget,
    split_words,
    slice_texts,
)
from deckmeet.llm.columns import restore_columns, stash_columns, remove_word_spans
from deckmeet.llm.re_pair import Grammar, compress

MIN_LENGTH = 6
MIN_EXPONENT = 4

_SLICE_BYTES = 2 << 20
_PERIOD_BATCH_SIZE = 1 << 18
_RUN_FIELDS = ("start", "length", "period")


class _Runs(NamedTuple):
    start: np.ndarray
    stop: np.ndarray
    period: np.ndarray


def detect_runs(
    text_col: str | Column,
    min_length: int = MIN_LENGTH,
    min_exponent: int = MIN_EXPONENT,
) -> Column:
    """Return an array of each text's runs, with their ``start`` (word offset), ``length`` and smallest ``period``.

    Runs are sorted by start and period, and must span at least ``min_length`` words and ``min_exponent`` full periods.
    Words are split on ASCII whitespace and compared without normalization. Runs with different periods may overlap.
    Null and empty texts have no runs.
    """
    if min_exponent < 2:
        raise ValueError("min_exponent must be at least 2")
    search = partial(text_runs, min_length=min_length, min_exponent=min_exponent)

    @F.arrow_udf(
        f"array<struct<{', '.join(f'{name} bigint' for name in _RUN_FIELDS)}>>"
    )
    def detect_batch_runs(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [search(texts[row_slice]) for row_slice in slice_texts(texts, _SLICE_BYTES)]
        )

    return detect_batch_runs(text_col)


def find_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Return a row of ``doc_id``, ``start``, ``length`` and ``period`` per run that ``detect_runs`` finds in ``text``.

    Each row is searched independently and in full, even if its id is null or duplicated. Other columns are ignored,
    and empty input produces no rows.
    """
    return docs.select(
        "doc_id", F.inline(detect_runs("text", min_length, min_exponent))
    )


def collapse_runs(
    docs: DataFrame, min_length: int = MIN_LENGTH, min_exponent: int = MIN_EXPONENT
) -> DataFrame:
    """Remove the words after each run's first period from ``text``, and add the array of ``runs``.

    Words are removed along with their trailing whitespace. Texts without runs, including null and empty ones, are
    unchanged. An existing ``runs`` column is overwritten. All other columns and all rows are preserved, including long
    and duplicate rows. Empty input produces no rows.
    """
    repeat_spans = "transform(runs, run -> named_struct('start', run.start + run.period, 'stop', run.start + run.length))"
    docs_with_runs = stash_columns(docs, "text").withColumn(
        "runs", detect_runs("text", min_length, min_exponent)
    )
    collapsed_expr = (
        f"if(size(runs) > 0, {remove_word_spans('text', repeat_spans)}, text)"
    )
    return restore_columns(
        docs_with_runs.withColumn("text", F.expr(collapsed_expr)), docs, "text", "runs"
    )


def text_runs(texts: pa.Array, min_length: int, min_exponent: int) -> pa.ListArray:
    """Compute the ``detect_runs`` result for a batch of texts, using one shared grammar."""
    _, words, rows = split_words(texts)
    candidate_positions, segment_ids = _find_repetitive_segments(
        words, rows, min_length, min_exponent
    )
    words = words[candidate_positions]
    grammar = compress(words, segment_ids)
    runs = _merge_overlapping_runs(
        _expand_to_occurrences(
            grammar, *_find_crossing_runs(words, grammar, min_length, min_exponent)
        )
    )
    order = np.lexsort([runs.period, runs.start])
    starts = candidate_positions[runs.start[order]]
    columns = (
        starts - np.searchsorted(rows, rows[starts]),
        (runs.stop - runs.start)[order],
        runs.period[order],
    )
    offsets = np.searchsorted(rows[starts], np.arange(len(texts) + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(
        offsets, pa.StructArray.from_arrays(columns, _RUN_FIELDS)
    )


def _find_repetitive_segments(
    words: np.ndarray, rows: np.ndarray, min_length: int, min_exponent: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the positions and segment ids of the words that could belong to a run.

    Every bigram inside a run occurs at least ``min_exponent - 1`` times in its text, so texts are split at rarer
    bigrams. Bigrams are counted by hash; a collision can only cause a split to be skipped.
    """
    buckets = (
        combine_hashes(
            *(values.astype(np.uint64) for values in (rows[1:], words[1:], words[:-1]))
        )
        >> 62 - len(words).bit_length()
    )
    buckets = buckets.view(np.int64)
    is_frequent = (np.bincount(buckets)[buckets] >= min_exponent - 1) & (
        rows[1:] == rows[:-1]
    )
    starts, ends = (
        np.flatnonzero(np.diff(is_frequent, prepend=False, append=False))
        .reshape(-1, 2)
        .T
    )
    lengths = np.where(ends - starts + 1 >= min_length, ends - starts + 1, 0)
    return concat_ranges(starts, lengths), np.repeat(np.arange(len(lengths)), lengths)


def _find_crossing_runs(
    words: np.ndarray, grammar: Grammar, min_length: int, min_exponent: int
) -> tuple[np.ndarray, _Runs]:
    """Find the runs within each rule that cross its boundary, and return their rule ids and rule-relative spans.

    A crossing run of period q contains the word at the boundary and the word q positions either before or after it.
    """
    rule_lengths = grammar.stop - grammar.start
    block_ids = _build_block_ids(words, rule_lengths.max(initial=0))
    max_periods = np.where(rule_lengths >= min_length, rule_lengths // min_exponent, 0)
    results = [np.empty((4, 0), np.int64)]
    for batch in slice_by_budget(max_periods, _PERIOD_BATCH_SIZE):
        rule = np.repeat(np.arange(batch.start, batch.stop), max_periods[batch])
        period = concat_ranges(np.ones_like(max_periods[batch]), max_periods[batch])
        anchor = np.r_[grammar.boundary[rule] - period, grammar.boundary[rule]]
        rule, period, anchor = candidates = np.stack(
            [np.tile(rule, 2), np.tile(period, 2), anchor]
        )
        in_bounds = (anchor >= grammar.start[rule]) & (
            anchor + period < grammar.stop[rule]
        )
        rule, period, anchor = candidates[
            :,
            in_bounds
            & (
                words.take(anchor, mode="clip")
                == words.take(anchor + period, mode="clip")
            ),
        ]
        start, stop = _extend_periodic_spans(
            block_ids, anchor, period, grammar.start[rule], grammar.stop[rule]
        )
        is_crossing_run = (start < grammar.boundary[rule]) & (
            stop - start >= np.maximum(min_length, min_exponent * period)
        )
        crossing_runs = np.stack([rule, start, stop, period])[:, is_crossing_run]
        # Multiples of a period yield the same span, so sort and deduplicate to keep the smallest period.
        crossing_runs = crossing_runs[:, np.lexsort(crossing_runs[::-1])]
        results.append(
            crossing_runs[:, np.diff(crossing_runs[:3], prepend=-1).any(axis=0)]
        )
    rule, start, stop, period = np.hstack(results)
    return rule, _Runs(start - grammar.start[rule], stop - grammar.start[rule], period)


def _build_block_ids(words: np.ndarray, max_length: int) -> list[np.ndarray]:
    """Assign ids to all blocks of 2 ** k words at each level k by prefix doubling. Ids are equal iff the blocks are."""
    block_ids = [words]
    while (half_size := 1 << len(block_ids) - 1) * 2 < max_length:
        pair_keys = (
            block_ids[-1][:-half_size].astype(np.int64) << 32
            | block_ids[-1][half_size:]
        )
        block_ids.append(np.unique_inverse(pair_keys).inverse_indices.astype(np.int32))
    return block_ids


def _extend_periodic_spans(
    block_ids: list[np.ndarray],
    anchor: np.ndarray,
    period: np.ndarray,
    min_start: np.ndarray,
    max_stop: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the start and stop of the longest span with the given period around each anchor, within the bounds."""
    start, stop = anchor.copy(), anchor + period
    for level, level_ids in reversed(list(enumerate(block_ids))):
        size = 1 << level
        get_block_id = partial(level_ids.take, mode="clip")
        start -= size * (
            (start - size >= min_start)
            & (get_block_id(start - size) == get_block_id(start - size + period))
        )
        stop += size * (
            (stop + size <= max_stop)
            & (get_block_id(stop) == get_block_id(stop - period))
        )
    return start, stop


def _expand_to_occurrences(grammar: Grammar, rule: np.ndarray, runs: _Runs) -> _Runs:
    occurrence_counts = grammar.uses[rule]
    offsets = grammar.places[
        concat_ranges(
            np.cumsum(grammar.uses)[rule] - occurrence_counts, occurrence_counts
        )
    ]
    start, stop, period = (np.repeat(values, occurrence_counts) for values in runs)
    return _Runs(offsets + start, offsets + stop, period)


def _merge_overlapping_runs(spans: _Runs) -> _Runs:
    """Merge spans with the same period that overlap by at least one full period, which distinct runs never do."""
    start, stop, period = (
        values[np.lexsort([spans.start, spans.period])] for values in spans
    )
    merge_limit = np.maximum.accumulate((period << 32) + stop - period)
    group_starts = run_starts(
        np.cumsum((period << 32) + start > np.roll(merge_limit, 1))
    )
    return _Runs(
        start[group_starts],
        np.maximum.reduceat(stop, group_starts),
        period[group_starts],
    )
