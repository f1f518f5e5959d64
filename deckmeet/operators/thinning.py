"""Greedy thinning of instants (timestamps): keep the first, then each one more than a gap after the last one kept.

The rule is sequential: with a gap of 3, the instants 0, 2, 4, 6 reduce to 0 and 4, and removing the 0 changes
every later decision. No window frame can express this, so each key's instants are folded as an array. Hot keys
with too many instants for one array are split into fixed-size blocks, which are thinned in parallel:

1. The only state a block needs from earlier blocks is its *anchor*, the last instant kept before it.
2. Each block computes its *routes*, which map each candidate first kept instant to the resulting last kept
   instant. The latter is a candidate anchor.
3. Each anchor links to the next through the first route that starts more than a gap after it. Pointer jumping
   follows these links from the start of the key, in a number of passes logarithmic in its block count.
4. Each block is thinned starting from its anchor.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from deckmeet.functions import exprs
from deckmeet.functions.arrays import exclusive_scan
from deckmeet.operators.frames import repartition_for_fanout
from deckmeet.operators.ordering import number_rows, with_preceding_aggregates
from deckmeet.sources.scratch import materialize, materialize_with_metrics, release

BLOCK_ROWS = 32_768

_NO_ANCHOR = f"{-(2**62)}L"

# For each instant, the index of the next one kept after it, or its own index if there is none. Instants
# (encoded as even values) are sorted together with the ends of their gaps (odd values). If the i-th gap end
# is at index `place` of the merged array, it has place - i instants before it.
_NEXT_INDICES_SQL = """transform(
    array_compact(transform(
        sort_array(concat(transform(instants, t -> 2 * t), transform(instants, t -> 2 * (t + gap_us) + 1))),
        (mark, place) -> if(mark & 1 = 1, place, NULL))),
    (place, i) -> if(place - i < size(instants), place - i, i))"""

# Each pass doubles the distance that the pointers cover, so log2 of the maximum number of instants the block
# can keep is enough passes to reach the last one. Of adjacent routes with the same end, only the last is
# emitted, because a lookup takes the first matching route.
_POINTER_JUMPING_SQL = f"""aggregate(
    sequence(0, int(log2(least(size(instants), 1 + (element_at(instants, -1) - start) div (gap_us + 1))))),
    {_NEXT_INDICES_SQL},
    (hops, pass) -> transform(hops, i -> hops[i]),
    hops -> array_compact(transform(
        filter(instants, (t, i) -> i = 0 OR get(instants, i - 1) - start < gap_us),
        (t, i) -> if(
            t - start < gap_us AND hops[i] = get(hops, i + 1),
            NULL,
            struct(t AS first_kept, instants[hops[i]] AS last_kept)))))"""

_LAST_KEPT_SQL = exclusive_scan(
    "instants", "anchor", "if(item - state > gap_us, item, state)"
)


def find_dropped_instants(
    instants: DataFrame,
    keys: Sequence[str],
    gaps_us: Sequence[int],
    block_rows: int = BLOCK_ROWS,
) -> DataFrame:
    """Return the instants dropped by thinning, for each gap in ``gaps_us``.

    ``instants`` must contain the ``keys`` and ``at_us``, a timestamp in microseconds, and is scanned more than
    once. The result has the ``keys``, ``gap_us``, ``at_us`` and ``kept_us``, the kept instant that caused the
    drop. ``block_rows`` limits the number of instants per array and does not affect the result.
    """
    instants = instants.select(*keys, "at_us").dropna()
    gaps_expr = f"explode(array_remove(array({', '.join(f'{gap}L' for gap in gaps_us)}), 0)) AS gap_us"
    hot_keys = instants.groupBy(*keys).count().filter(f"count > {block_rows}")
    hot_keys, metrics = materialize_with_metrics(hot_keys, "count(*) AS keys")
    regular_instants = (
        instants.join(hot_keys, list(keys), "left_anti") if metrics.keys else instants
    )
    blocks = (
        _collect_sorted_instants(regular_instants, keys)
        .filter("size(instants) > 1")
        .selectExpr("*", gaps_expr, f"{_NO_ANCHOR} AS anchor")
    )
    if metrics.keys:
        hot_key_instants = materialize(
            instants.join(hot_keys, list(keys), "left_semi").distinct()
        )
        numbered = number_rows(hot_key_instants, *keys, "at_us").selectExpr(
            "*", f"position div {block_rows} AS block"
        )
        hot_key_blocks = _collect_sorted_instants(
            numbered, [*keys, "block"]
        ).selectExpr(*keys, "instants", "instants[0] AS start", gaps_expr)
        blocks = blocks.unionByName(
            _with_anchors(materialize(hot_key_blocks), [*keys, "gap_us"])
        )
    last_kept_expr = (
        f"inline(arrays_zip(instants, {_LAST_KEPT_SQL})) AS (at_us, kept_us)"
    )
    return blocks.selectExpr(*keys, "gap_us", last_kept_expr).filter(
        "at_us - kept_us <= gap_us"
    )


def _collect_sorted_instants(instants: DataFrame, keys: Sequence[str]) -> DataFrame:
    return instants.groupBy(*keys).agg(
        *exprs("sort_array(collect_set(at_us)) AS instants")
    )


def _with_anchors(blocks: DataFrame, keys: list[str]) -> DataFrame:
    """Add each block's ``anchor``: the latest reachable anchor of its key before the block's ``start``."""
    routes = materialize(
        repartition_for_fanout(blocks, *keys, "start").selectExpr(
            *keys, f"inline({_POINTER_JUMPING_SQL})"
        )
    )
    reachable = _find_reachable_anchors(
        _build_anchor_links(routes, keys), keys
    ).selectExpr(*keys, "anchor AS start", "anchor AS passed")
    starts_and_anchors = blocks.select(*keys, "start").unionByName(
        reachable, allowMissingColumns=True
    )
    anchors = with_preceding_aggregates(
        number_rows(starts_and_anchors, *keys, "start", "passed"),
        keys,
        anchor=("max", "passed"),
    )
    anchors = materialize(
        anchors.filter("passed IS NULL").select(*keys, "start", "anchor")
    )
    return repartition_for_fanout(
        blocks.join(anchors, [*keys, "start"]), *keys, "start"
    ).drop("start")


def _build_anchor_links(routes: DataFrame, keys: list[str]) -> DataFrame:
    """Link each candidate ``anchor`` to its successor, ``target``, which is null at the end of the key."""
    anchors = routes.selectExpr(
        *keys, f"explode(array(last_kept, {_NO_ANCHOR})) AS anchor"
    ).distinct()
    routes_and_anchors = routes.selectExpr("*", "-first_kept AS mark").unionByName(
        anchors.selectExpr("*", "-(anchor + gap_us) AS mark"), allowMissingColumns=True
    )
    # Rows are in descending time order, so the routes that start after an anchor's gap precede the anchor.
    route_expr = "if(anchor IS NULL, struct(first_kept, last_kept), NULL)"
    linked = with_preceding_aggregates(
        number_rows(routes_and_anchors, *keys, "mark", "first_kept"),
        keys,
        route=("min", route_expr),
    )
    return linked.filter("anchor IS NOT NULL").selectExpr(
        *keys, "anchor", "route.last_kept AS target"
    )


def _find_reachable_anchors(links: DataFrame, keys: list[str]) -> DataFrame:
    """Return the anchors reachable from the start of each key. Each pass doubles the known path and the link distance."""
    open_ends_metric = "count_if(reached AND target IS NOT NULL) AS open_ends"
    links, metrics = materialize_with_metrics(
        links.selectExpr("*", f"anchor = {_NO_ANCHOR} AS reached"), open_ends_metric
    )
    while metrics.open_ends:
        reached_targets = links.filter("reached").selectExpr(
            *keys, "target AS anchor", "true AS arrived"
        )
        next_hops = links.filter("target IS NOT NULL").selectExpr(
            *keys, "anchor AS via", "target AS further"
        )
        # Terminal anchors join on their own value, which matches nothing, to avoid skew from null join keys.
        doubled_links = (
            links.selectExpr("*", "coalesce(target, anchor) AS via")
            .join(next_hops, [*keys, "via"], "left")
            .join(reached_targets, [*keys, "anchor"], "left")
            .selectExpr(
                *keys,
                "anchor",
                "further AS target",
                "reached OR arrived IS NOT NULL AS reached",
            )
        )
        previous_links, (links, metrics) = links, materialize_with_metrics(
            doubled_links, open_ends_metric
        )
        release(previous_links)
    return links.filter("reached")
