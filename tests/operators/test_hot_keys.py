"""Tests that salted joins return the same rows as unsalted joins, with roughly balanced partitions."""

import pytest
from pyspark.sql import functions as F

from deckmeet.operators.hot_keys import SkewProfile, salted_join
from deckmeet.session import SHUFFLE_PARTITIONS_KEY, temporary_settings
from tests.support import collect_sorted_rows

NUM_TASKS = 24


def make_skewed_df(spark, num_rows, hot_key="7", partitions=4):
    """Build a DataFrame in which a third of the rows are identical and have the key ``hot_key``."""
    ids_df = spark.range(num_rows, numPartitions=partitions)
    return ids_df.selectExpr(
        f"if(id % 3 = 0, {hot_key}, nullif(id, 5)) AS key", "id % 3 AS part"
    )


def names(spark, key_limit):
    """Build a lookup with missing keys, one null key, one duplicate and a narrower key type than ``make_skewed_df``."""
    ids_df = spark.range(1, key_limit, 3, numPartitions=2)
    return ids_df.selectExpr(
        "int(CASE id WHEN 1 THEN NULL WHEN 4 THEN 7 ELSE id END) AS key",
        "string(id) AS name",
    )


def get_max_partition_size(joined_df):
    sizes_df = joined_df.groupBy(F.spark_partition_id()).agg(
        F.count("*").alias("size"), F.max("name")
    )
    return max(row.size for row in sizes_df.collect())


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_salted_join_matches_unsalted_join(spark, like_a_cluster, how):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = names(spark, 400)
    salted_df = salted_join(skewed_df, lookup_df, ["key"], how)
    expected_df = skewed_df.join(lookup_df, "key", how)
    assert salted_df.columns == expected_df.columns
    assert collect_sorted_rows(salted_df) == collect_sorted_rows(expected_df)


@pytest.mark.parametrize("hot", ["10", "NULL"])
def test_salted_join_distributes_hot_key_across_partitions(spark, like_a_cluster, hot):
    num_rows = 1000 * NUM_TASKS
    skewed_df = make_skewed_df(spark, num_rows, hot, partitions=64)
    lookup_df = names(spark, num_rows)
    with temporary_settings(spark, {SHUFFLE_PARTITIONS_KEY: str(NUM_TASKS)}):
        assert (
            get_max_partition_size(skewed_df.join(lookup_df, "key", "left"))
            > num_rows / 3
        )
        assert (
            get_max_partition_size(salted_join(skewed_df, lookup_df, ["key"], "left"))
            < 2 * num_rows / NUM_TASKS
        )


def test_salted_join_preserves_auto_broadcast(spark, capsys):
    with temporary_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100k"}):
        salted_join(
            make_skewed_df(spark, 100_000), names(spark, 400), ["key"], "left"
        ).explain()
    plan = capsys.readouterr().out
    assert "_salt" in plan and "Exchange hashpartitioning" not in plan


def test_skew_profile_accepts_any_counts_table_and_subset_of_join_keys(spark):
    skewed_df = make_skewed_df(spark, 300)
    lookup_df = names(spark, 400).selectExpr("*", "length(name) - 1 AS part")
    expected = collect_sorted_rows(skewed_df.join(lookup_df, ["key", "part"]))
    key_counts_df = skewed_df.groupBy("key").count()
    for counts_df in (
        key_counts_df,
        key_counts_df.limit(0),
        lookup_df.filter("key = 7").selectExpr("key", "1 AS count"),
    ):
        assert (
            collect_sorted_rows(
                SkewProfile(counts_df, ["key"], "count").join(
                    skewed_df, lookup_df, also=["part"]
                )
            )
            == expected
        )
    assert len(expected) > 200


def test_rejects_join_types_that_would_duplicate_unmatched_rows(spark):
    with pytest.raises(ValueError, match="how must be one of"):
        salted_join(make_skewed_df(spark, 3), names(spark, 3), ["key"], "full")
