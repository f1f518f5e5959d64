"""Distributed permutation test and bootstrap.

Both need hundreds of random replicates of a whole table. To avoid exploding the rows, they split them
into blocks of bounded size. One task samples all replicates of a block with NumPy and returns only partial
sums per replicate, which Spark aggregates across blocks. Seeds depend on the block and rows are sorted
within it, so task retries are deterministic.
"""

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from deckmeet.functions import exprs, sum_columns
from deckmeet.functions.decks import distinct_cards
from deckmeet.functions.statistics import correlation
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.matches import deck_matches, explode_match_seats
from deckmeet.operators.ordering import number_rows, with_preceding_aggregates
from deckmeet.sources.scratch import materialize

REPLICATES = 1000
BLOCK_ROWS = 2000
MIN_POINTS = 10


def overlap_permutation_test(
    archive: DataFrame,
    replicates: int = REPLICATES,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Test, per game mode, whether opposing decks share more or fewer cards than randomly paired decks.

    ``observed`` and ``expected`` are exact mean overlaps, and ``p_value`` is the estimated fraction of
    permutations that deviate from the expected value at least as much as the observed overlap does.

    Each seat's decks are independently put in random order and split into blocks, and each replicate permutes
    every block again, so all permutations of a mode are equally likely in each replicate. Replicates share
    their block assignment, which introduces a correlation of only 1 / ``block_rows``.
    """
    matches = deck_matches(archive)
    card_pairings = (
        explode_match_seats(matches)
        .selectExpr("game_mode", "seat", f"explode({distinct_cards('deck')}) AS card")
        .groupBy("game_mode", "card")
        .agg(
            *exprs(
                "cast(count_if(seat = 0) AS decimal(18)) * count_if(seat = 1) AS chances"
            )
        )
    )
    match_cards = matches.selectExpr(
        "*",
        f"{distinct_cards('deck0')} AS cards0",
        f"{distinct_cards('deck1')} AS cards1",
    )
    mode_stats = materialize(
        match_cards.groupBy("game_mode")
        .agg(
            *exprs(
                "count(*) AS matches",
                "sum(size(array_intersect(cards0, cards1))) AS shared",
            )
        )
        .join(
            card_pairings.groupBy("game_mode").agg(*sum_columns("chances")), "game_mode"
        )
    )

    def permute_block(block: pd.DataFrame) -> pd.DataFrame:
        decks = list(block.sort_values(["seat", "lot"]).cards)
        card_indices, unique_cards = pd.factorize(np.concatenate(decks))
        card_mask = np.zeros((len(decks), -(-len(unique_cards) // 64) * 64), dtype=bool)
        card_mask[
            np.repeat(np.arange(len(decks)), [len(deck) for deck in decks]),
            card_indices,
        ] = True
        seat0_bits, seat1_bits = np.split(
            np.packbits(card_mask, axis=1).view(np.uint64), 2
        )
        rng = np.random.default_rng(block.seed.iloc[0])
        permutations = (
            seat1_bits.take(rng.permutation(len(seat1_bits)), axis=0)
            for _ in range(replicates)
        )
        overlaps = [
            int(np.bitwise_count(seat0_bits & permuted_bits).sum())
            for permuted_bits in permutations
        ]
        return pd.DataFrame(
            {
                "game_mode": block.game_mode.iloc[0],
                "replicate": range(replicates),
                "dealt": overlaps,
            }
        )

    seats = explode_match_seats(matches).selectExpr(
        "game_mode", "seat", "deck", f"xxhash64({seed}, seat, match_id) AS lot"
    )
    blocks = _assign_blocks(
        seats, ["game_mode", "seat"], ["lot"], block_rows
    ).selectExpr(
        "game_mode",
        "seat",
        "lot",
        f"{distinct_cards('deck')} AS cards",
        f"{_derive_seed(seed, 'game_mode, block')} AS seed",
    )
    # Scale deviations by the match count and compare them as integers, so rounding cannot break ties.
    deviation_sql = "abs(cast({} AS decimal(18)) * matches - chances)"
    mean_exprs = (
        "shared / matches AS observed",
        "chances / pow(matches, 2) AS expected",
    )
    return (
        repartition_for_fanout(blocks, "game_mode", "seed")
        .groupBy("game_mode", "seed")
        .applyInPandas(permute_block, "game_mode string, replicate int, dealt bigint")
        .groupBy("game_mode", "replicate")
        .agg(*sum_columns("dealt"))
        .join(mode_stats, "game_mode")
        .groupBy(*exprs("game_mode", "matches", *mean_exprs))
        .agg(
            *exprs(
                f"avg(int({deviation_sql.format('dealt')} >= {deviation_sql.format('shared')})) AS p_value"
            )
        )
    )


def bootstrap_correlation(
    lines: DataFrame,
    confidence_level: float = 0.9,
    replicates: int = REPLICATES,
    seed: int = 0,
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Compute a bootstrap percentile interval for the correlation of each ``report_id`` in parsed report lines.

    Each replicate samples exactly as many points as the report has, in two stages: it first draws each block's
    sample size, then samples that many of the block's points with replacement.
    """
    row_id_sql = "monotonically_increasing_id() AS line"
    points = materialize(
        lines.where("readable").selectExpr(
            "report_id", "prediction", "count", row_id_sql
        )
    )
    centre_exprs = ("round(avg(prediction)) AS mid_x", "round(avg(count)) AS mid_y")
    report_stats = materialize(
        points.groupBy("report_id")
        .agg(
            *exprs(
                "count(*) AS points",
                f"{correlation('count', 'prediction')} AS correlation",
                *centre_exprs,
            )
        )
        .where(f"points >= {MIN_POINTS} AND correlation IS NOT NULL")
    )
    moment_cols = ("n", "x", "y", "xx", "yy", "xy")

    def resample_block(block_pdf: pd.DataFrame) -> pd.DataFrame:
        (block,) = block_pdf.itertuples()
        unique_points, weights = np.unique(
            np.stack(block.pairs), axis=0, return_counts=True
        )
        x, y = (unique_points - [block.mid_x, block.mid_y]).T
        draw_counts = sample_block_draw_counts(
            block.block, block.points, block_rows, replicates, block.seed
        )
        point_counts = np.random.default_rng([block.seed, block.block]).multinomial(
            draw_counts, weights / weights.sum()
        )
        moment_sums = point_counts.astype(float) @ np.column_stack(
            [np.ones(len(x)), x, y, x * x, y * y, x * y]
        )
        return pd.DataFrame(moment_sums, columns=moment_cols).assign(
            report_id=block.report_id, replicate=range(replicates)
        )

    blocks = (
        _assign_blocks(
            points, ["report_id"], ["prediction", "count", "line"], block_rows
        )
        .groupBy("report_id", "block")
        .agg(
            *exprs(
                "collect_list(array(prediction, count)) AS pairs",
                f"{_derive_seed(seed, 'report_id')} AS seed",
            )
        )
        .join(report_stats, "report_id")
    )
    tail_prob = (1 - confidence_level) / 2
    intervals = (
        repartition_for_fanout(blocks, "report_id", "block")
        .groupBy("report_id", "block")
        .applyInPandas(
            resample_block,
            f"{' double, '.join(moment_cols)} double, report_id bigint, replicate int",
        )
        .groupBy("report_id", "replicate")
        .agg(*sum_columns(*moment_cols))
        # Drop replicates with zero variance (within rounding error), since their correlation is undefined.
        .where("n * xx - x * x > 1e-13 * n * xx AND n * yy - y * y > 1e-13 * n * yy")
        .selectExpr(
            "report_id",
            "(n * xy - x * y) / sqrt((n * xx - x * x) * (n * yy - y * y)) AS r",
        )
        .groupBy("report_id")
        .agg(
            *exprs(
                f"percentile(greatest(-1d, least(1d, r)), array({tail_prob}d, {1 - tail_prob}d)) AS ends"
            )
        )
    )
    report_intervals = report_stats.join(intervals, "report_id")
    return report_intervals.selectExpr(
        "report_id",
        "points",
        "correlation",
        "ends[0] AS corr_low",
        "ends[1] AS corr_high",
    )


def sample_block_draw_counts(
    block_id: int, num_rows: int, block_rows: int, replicates: int, seed: int
) -> np.ndarray:
    """Sample, per replicate, how many of ``num_rows`` draws with replacement come from the given block.

    Repeatedly bisects the block range, splitting the draws binomially at each level. Blocks use the same seed
    for any split they share, so together they produce one multinomial sample without coordination.
    """
    start = 0
    end = -(-num_rows // block_rows)
    draws = np.full(replicates, num_rows)
    while end - start > 1:
        mid = (start + end) // 2
        left_prob = (
            (mid - start)
            * block_rows
            / (min(end * block_rows, num_rows) - start * block_rows)
        )
        left_draws = np.random.default_rng([seed, start, end]).binomial(
            draws, left_prob
        )
        start, end, draws = (
            (start, mid, left_draws)
            if block_id < mid
            else (mid, end, draws - left_draws)
        )
    return draws


def _assign_blocks(
    df: DataFrame, key_cols: list[str], order_cols: list[str], block_rows: int
) -> DataFrame:
    """Add a zero-based ``block`` index that splits each key's ordered rows into blocks of up to ``block_rows``."""
    ranked = with_preceding_aggregates(
        number_rows(df, *key_cols, *order_cols), key_cols, rank=("sum", "1")
    )
    return ranked.selectExpr(*df.columns, f"rank div {block_rows} AS block")


def _derive_seed(seed: int, key_sql: str) -> str:
    return f"shiftrightunsigned(xxhash64({seed}, {key_sql}), 1)"
