"""Incrementally update the clean matches, graph and report from daily deliveries of raw lines.

Each delivery is committed as one batch in the output folder. A batch contains:

    reports     valid match reports, partitioned by match date; retained because later lines may reinstate them
    changes     changelog of lines added to or retracted from the clean matches, partitioned by match date
    nodes       cumulative deck counts
    edges       cumulative deck pair counts
    report      the updated report, as text

The batch's commit marker stores the metrics for all days so far. A delivery reads only the latest graph
and the date partitions it can affect, not the full history.
"""

from collections.abc import Sequence
from functools import partial
from itertools import batched
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession

from deckmeet.functions import sum_columns
from deckmeet.functions.text import digest
from deckmeet.functions.times import epoch_day
from deckmeet.operators.deck_counts import count_deck_pairs
from deckmeet.operators.graph import Graph, full_deck_graph, merge_graphs
from deckmeet.operators.report import MIN_COUNT, build_graph_report
from deckmeet.operators.revision import (
    CHANGE_FIELDS,
    current_matches,
    find_affected_days,
    compute_match_changes,
)
from deckmeet.operators.validation import parse_valid_reports
from deckmeet.schemas import EDGES_SCHEMA, NODES_SCHEMA, REPORT_FIELDS, to_ddl
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.day_tables import DayPartitionedTable
from deckmeet.sources.folders import read_completion_metadata
from deckmeet.sources.measuring import run_with_observed_metrics
from deckmeet.sources.report_files import write_report
from deckmeet.sources.scratch import (
    HIGH_COMPRESSION_CODEC,
    materialize,
    temporary_scratch,
)

LOOK_AHEAD = 10

REPORTS = DayPartitionedTable("reports", to_ddl(REPORT_FIELDS), "played_at")
CHANGES = DayPartitionedTable("changes", to_ddl(CHANGE_FIELDS), "played_at")

_DAILY_METRICS = ("lines", "added", "withdrawn", "clean_total", "report_rows")


class Delivery(NamedTuple):
    """The lines received on one day. Deliveries are numbered in the order they are applied."""

    number: int
    day: str
    lines: int


def apply_deliveries(
    lines: DataFrame, folder: str, look_ahead: int = LOOK_AHEAD, *, gzip: bool = False
) -> None:
    """Process lines by ``received_at`` date, oldest first, committing one batch and report per day.

    A day that was already applied with the same line count is skipped. If it has grown since, it is
    reprocessed, and only its new lines affect the result. For a backlog, the changes for ``look_ahead``
    deliveries are computed in a single pass over the feed, which does not affect the stored output. ``gzip``
    compresses the reports.
    """
    store = BatchStore(lines.sparkSession, folder)
    next_batch_id = store.next_number()
    applied = {
        (day, metrics["lines"])
        for day, metrics in _read_batch_metadata(store, next_batch_id - 1)[
            "days"
        ].items()
    }
    received = (
        lines.selectExpr("string(date(received_at)) AS day")
        .groupBy("day")
        .count()
        .collect()
    )
    pending = [
        Delivery(batch_id, *row)
        for batch_id, row in enumerate(
            sorted(set(received) - applied), start=next_batch_id
        )
    ]
    for deliveries in batched(pending, look_ahead):
        with temporary_scratch(store.spark):
            reports, changes = plan_changes(
                store, deliveries[0].number, _select_delivery_lines(lines, deliveries)
            )
            for delivery in deliveries:
                delivery_filter = f"delivery = {delivery.number}"
                _commit_delivery(
                    store,
                    delivery,
                    reports.filter(delivery_filter),
                    changes.filter(delivery_filter),
                    gzip,
                )


def get_delivery_metrics(spark: SparkSession, folder: str) -> DataFrame:
    """Return daily metrics: lines received, clean lines added and retracted since the previous day, and totals.

    A day is finalized once a later day is applied. Changes from its late-arriving lines count toward the latest day.
    """
    store = BatchStore(spark, folder)
    daily_metrics = _read_batch_metadata(store, store.next_number() - 1)["days"]
    rows_sql = ", ".join(
        f"(DATE'{day}', {', '.join(str(metrics[name]) for name in _DAILY_METRICS)})"
        for day, metrics in daily_metrics.items()
    )
    schema = to_ddl({"day": "date", **dict.fromkeys(_DAILY_METRICS, "bigint")})
    return spark.sql(
        f"SELECT inline(cast(array({rows_sql}) AS array<struct<{schema}>>))"
    )


def stored_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Read the clean matches as of the latest committed delivery."""
    store = BatchStore(spark, folder)
    return current_matches(CHANGES.read(store, store.next_number() - 1))


def plan_changes(
    store: BatchStore, batch_id: int, lines: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Return the valid reports and resulting changes for lines whose ``delivery`` is ``batch_id`` or later."""
    materialize_by_delivery = partial(
        materialize, partition_by="delivery", compression=HIGH_COMPRESSION_CODEC
    )
    reports = materialize_by_delivery(
        parse_valid_reports(lines).select(*REPORT_FIELDS, "delivery")
    )
    affected_days = find_affected_days(
        reports,
        REPORTS.days(store, batch_id - 1),
        partial(REPORTS.read, store, batch_id - 1),
    )
    existing_reports, existing_changes = (
        table.read(store, batch_id - 1, affected_days) for table in (REPORTS, CHANGES)
    )
    changes = compute_match_changes(
        reports, existing_reports, current_matches(existing_changes), affected_days
    )
    return reports, materialize_by_delivery(changes)


def write_changes(
    store: BatchStore, batch_id: int, reports: DataFrame, changes: DataFrame
) -> None:
    """Write one delivery's reports and changes, as computed by ``plan_changes``."""
    REPORTS.append(store, batch_id, reports.drop("delivery"), gather=False)
    CHANGES.append(store, batch_id, changes, gather=False)


def write_graph_and_report(
    store: BatchStore,
    batch_id: int,
    delta: Graph,
    min_count: int = MIN_COUNT,
    *,
    gzip: bool = False,
) -> int:
    """Merge ``delta`` into the previous batch's graph, write the graph and report, and return the report row count."""
    previous_ids = [batch_id - 1] if batch_id else []
    merged = merge_graphs(
        Graph(
            store.read("nodes", NODES_SCHEMA, previous_ids),
            store.read("edges", EDGES_SCHEMA, previous_ids),
        ),
        delta,
    )
    graph = Graph(
        *(
            store.write(batch_id, name, df.filter("count > 0"))
            for name, df in merged._asdict().items()
        )
    )
    store.supersede(batch_id, [(batch_id - 1, name) for name in Graph._fields])
    write = partial(write_report, folder=f"{store.folder(batch_id)}/report", gzip=gzip)
    return run_with_observed_metrics(
        write, build_graph_report(graph, min_count), "count(*) n"
    ).n


def _commit_delivery(
    store: BatchStore,
    delivery: Delivery,
    reports: DataFrame,
    changes: DataFrame,
    gzip: bool,
) -> None:
    previous_metadata = _read_batch_metadata(store, delivery.number - 1)
    daily_metrics = previous_metadata["days"]
    latest_day = max([delivery.day, *daily_metrics])
    with store.writing(delivery.number) as metadata:
        write_changes(store, delivery.number, reports, changes)
        delta = full_deck_graph(count_deck_pairs(changes, weight="change"))
        report_rows = write_graph_and_report(store, delivery.number, delta, gzip=gzip)

        count_exprs = ("count_if(change > 0)", "count_if(change < 0)")
        added, retracted, match_days = changes.selectExpr(
            *count_exprs, f"collect_set({epoch_day('played_at')})"
        ).first()
        first_batch_id = delivery.number
        if latest_day in daily_metrics:
            # This delivery may revert changes from the day's earlier deliveries, so recompute the net counts.
            first_batch_id, match_days = previous_metadata["first_of_day"], sorted(
                {*match_days, *previous_metadata["days_of_play"]}
            )
            day_changes = CHANGES.read(store, delivery.number, match_days).filter(
                f"delivery >= {first_batch_id}"
            )
            net_changes = (
                day_changes.selectExpr(f"{digest('raw')} AS line", "change")
                .groupBy("line")
                .agg(*sum_columns("change"))
            )
            added, retracted = net_changes.selectExpr(*count_exprs).first()

        daily_metrics.setdefault(
            delivery.day, _init_day_metrics(delivery.day, daily_metrics)
        )["lines"] = delivery.lines
        clean_total = (
            _init_day_metrics(latest_day, daily_metrics)["clean_total"]
            + added
            - retracted
        )
        daily_metrics[latest_day].update(
            added=added,
            withdrawn=retracted,
            clean_total=clean_total,
            report_rows=report_rows,
        )
        metadata.update(
            days=daily_metrics, first_of_day=first_batch_id, days_of_play=match_days
        )


def _init_day_metrics(
    day: str, daily_metrics: dict[str, dict[str, int]]
) -> dict[str, int]:
    """Return a day's initial metrics: zeroed counters, with totals carried forward from the previous day."""
    previous_day = max((other for other in daily_metrics if other < day), default=None)
    return daily_metrics.get(previous_day, dict.fromkeys(_DAILY_METRICS, 0)) | {
        "lines": 0,
        "added": 0,
        "withdrawn": 0,
    }


def _read_batch_metadata(store: BatchStore, batch_id: int) -> dict[str, Any]:
    return (
        read_completion_metadata(store.spark, store.folder(batch_id))
        if batch_id >= 0
        else {"days": {}}
    )


def _select_delivery_lines(
    lines: DataFrame, deliveries: Sequence[Delivery]
) -> DataFrame:
    map_entries = ", ".join(
        f"DATE'{delivery.day}', {delivery.number}L" for delivery in deliveries
    )
    first_day = f"TIMESTAMP_NTZ'{deliveries[0].day}'"
    last_day = f"TIMESTAMP_NTZ'{deliveries[-1].day}'"
    return (
        lines.filter(
            f"received_at >= {first_day} AND received_at < {last_day} + INTERVAL 1 DAY"
        )
        .selectExpr("raw", f"map({map_entries})[date(received_at)] AS delivery")
        .filter("delivery IS NOT NULL")
    )
