"""Tests for the physical plan properties that performance at scale depends on."""

import re
from collections import Counter

import pytest

from deckmeet.operators.deck_counts import count_decks
from deckmeet.operators.dedup import deduplicate_reports
from deckmeet.operators.frames import top_per_group
from deckmeet.operators.graph import build_graph
from deckmeet.operators.matches import deck_matches
from deckmeet.operators.pairs import join_in_blocks
from deckmeet.operators.revision import current_matches
from deckmeet.operators.validation import parse_valid_reports
from deckmeet.session import temporary_settings
from deckmeet.sources.scratch import materialize
from deckmeet.sources.tables import read_table
from tests.builders import write_tables
from tests.odd_tables import make_edge_case_tables
from tests.support import collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")


@pytest.fixture(scope="module")
def table_dir(spark, tmp_path_factory):
    return write_tables(tmp_path_factory.mktemp("tables"), make_edge_case_tables())


def get_executed_plan(df, capsys):
    df.toArrow()
    with temporary_settings(
        df.sparkSession, {"spark.sql.maxMetadataStringLength": "1000"}
    ):
        df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize("tally", [False, True])
def test_cleaning_scans_and_parses_feed_once_in_jvm(spark, table_dir, capsys, tally):
    reports_df = parse_valid_reports(read_table(spark, table_dir, "match_lines"))
    parse_plan, dedup_plan = (
        get_executed_plan(df, capsys)
        for df in (reports_df, deduplicate_reports(reports_df, tally=tally))
    )
    plan = parse_plan + dedup_plan
    assert plan.count("match_lines.parquet") == 1
    assert plan.count("from_json") == 1
    assert len(re.findall("ReadSchema: .*raw:string", dedup_plan)) == 1
    assert plan.count("partial_collect_set") == 1
    assert not re.search("Python|Cartesian|NestedLoop|SinglePartition|Window", plan)


def test_deck_pairs_are_repartitioned_immediately_before_explode(
    spark, table_dir, capsys
):
    edges_df = build_graph(
        deck_matches(read_table(spark, table_dir, "match_archive")), min_size=7
    ).edges
    plan = re.sub(r"#\d+", "", get_executed_plan(edges_df, capsys))
    operators = re.findall(r"Generate inline|\w+Join|Exchange \w+\(.*?\)", plan)
    assert operators[1:4] == [
        "Generate inline",
        "Generate inline",
        "Exchange hashpartitioning(source, target, 4)",
    ]
    assert operators.count(operators[3]) == 1


def test_block_join_balances_hot_key_pairs_across_partitions(spark):
    left_df, right_df = (
        spark.range(900).selectExpr("if(id < 600, 0, id) AS key", f"id AS {side}")
        for side in "ab"
    )
    joined_df = join_in_blocks(left_df, right_df, ["key"], block_rows=40)
    pairs = joined_df.selectExpr("*", "spark_partition_id() AS task").toArrow()
    assert collect_sorted_rows(pairs, "key", "a", "b") == collect_sorted_rows(
        left_df.join(right_df, "key")
    )
    assert max(Counter(pairs["task"].to_pylist()).values()) < 0.35 * pairs.num_rows


def test_scan_prunes_unused_player_fields(spark, table_dir, capsys):
    plan = get_executed_plan(
        count_decks(deck_matches(read_table(spark, table_dir, "match_archive"))), capsys
    )
    assert "ReadSchema: struct<winner:int,players:array<struct<deck:string>>>" in plan


def test_top_per_group_applies_limit_before_shuffle(spark, table_dir, capsys):
    latest_df = top_per_group(
        read_table(spark, table_dir, "match_archive"),
        ["game_mode"],
        "played_at DESC",
        3,
    )
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(latest_df, capsys)
    )


def test_small_retraction_set_does_not_shuffle_clean_matches(spark, capsys):
    changes_df = spark.range(5003).selectExpr(
        *(
            f"md5(string(id % 5000)) AS {name}"
            for name in ("tag_lo", "tag_hi", "raw", "deck0", "deck1")
        ),
        *("0 AS round_no", "0 AS winner", "TIMESTAMP_NTZ'2024-01-01' AS played_at"),
        *("id div 5000 AS delivery", "if(id < 5000, 1L, -1L) AS change"),
    )
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "20k"}):
        clean_df = current_matches(materialize(changes_df))
        assert "Exchange hashpartitioning" not in get_executed_plan(clean_df, capsys)
    assert clean_df.count() == 4997
