"""Tests that output directories and scratch storage are managed without data loss."""

from pathlib import Path
from urllib.parse import urlparse

import pytest

from deckmeet.sources import folders
from deckmeet.sources.batches import BatchStore
from deckmeet.sources.day_tables import DayPartitionedTable
from deckmeet.sources.paths import exists
from deckmeet.sources.scratch import (
    materialize,
    materialize_result,
    release,
    temporary_scratch,
)
from deckmeet.sources.shards import store_shards
from tests.builders import write_text
from tests.support import collect_sorted_rows


def local(uri):
    return Path(urlparse(uri).path)


def test_completed_output_is_not_overwritten(spark, tmp_path):
    output_dir = str(tmp_path / "output")
    with folders.writing(spark, output_dir) as metadata:
        metadata["rows"] = 3
    assert folders.read_completion_metadata(spark, output_dir) == {"rows": 3}
    with pytest.raises(FileExistsError), folders.writing(spark, output_dir, redo=True):
        pass


def test_incomplete_output_is_rejected_by_default_and_backed_up_on_redo(
    spark, tmp_path
):
    write_text(tmp_path / "output" / "part-0.txt", ["half"])
    with pytest.raises(FileExistsError), folders.writing(
        spark, str(tmp_path / "output")
    ):
        pass
    with folders.writing(spark, str(tmp_path / "output"), redo=True):
        assert not (tmp_path / "output").exists()
    assert [
        path.read_text() for path in tmp_path.glob("_unfinished-output-*/part-0.txt")
    ] == ["half\n"]


def test_scratch_tables_are_stored_in_checkpoint_dir_until_released(spark):
    with temporary_scratch(spark):
        scratch_file = local(materialize(spark.range(5)).inputFiles()[0])
        assert scratch_file.exists()
    assert not scratch_file.exists()
    assert scratch_file.is_relative_to(local(spark.conf.get("spark.checkpoint.dir")))


def test_release_ignores_non_scratch_tables(spark, tmp_path):
    spark.range(5).write.parquet(str(tmp_path / "table"))
    df = spark.read.parquet(str(tmp_path / "table"))
    release(df)
    assert df.count() == 5


def test_compaction_bounds_directories_per_day_and_preserves_previous_run(
    spark, tmp_path
):
    table = DayPartitionedTable("rows", "number int, at timestamp_ntz", "at")
    first_run_store = BatchStore(spark, str(tmp_path))
    second_run_store = BatchStore(spark, str(tmp_path))
    for batch_id in range(100):
        store = first_run_store if batch_id < 3 else second_run_store
        with store.writing(batch_id):
            day = 2 if batch_id == 50 else 1
            table.append(
                store,
                batch_id,
                spark.sql(
                    f"SELECT {batch_id} AS number, TIMESTAMP_NTZ'1970-01-0{day}' AS at"
                ),
            )
    assert collect_sorted_rows(table.read(store, 99), "number") == [
        (batch_id,) for batch_id in range(100)
    ]
    assert len(table.read(store, 99, days=[0]).inputFiles()) <= 8
    assert len(table.read(store, 99, days=[1, 2]).inputFiles()) == 1
    assert len(list(tmp_path.glob("*/rows/day=*"))) <= 16
    assert len(list(tmp_path.glob("batch=[012]/rows/day=0/*.parquet"))) == 3


def test_large_partition_is_not_rewritten_for_a_few_late_rows(spark, tmp_path):
    table = DayPartitionedTable("rows", "text string, at timestamp_ntz", "at")
    store = BatchStore(spark, str(tmp_path))
    for batch_id, row_count in enumerate([5000, 1, 1, 1, 1, 1, 1]):
        with store.writing(batch_id):
            batch_df = spark.range(row_count).selectExpr(
                "md5(string(id)) AS text", "TIMESTAMP_NTZ'1970-01-01' AS at"
            )
            table.append(store, batch_id, batch_df)
    stored_df = table.read(store, 6)
    assert stored_df.count() == 5006
    assert {local(file).parents[2].name for file in stored_df.inputFiles()} == {
        "batch=0",
        "batch=5",
        "batch=6",
    }


def test_missing_shard_returns_none_and_released_shard_raises(spark):
    with temporary_scratch(spark):
        shards = store_shards(
            spark.range(6, numPartitions=3).selectExpr("id", "id % 2 * 2 AS shard")
        )
        assert (
            collect_sorted_rows(shards.read(2)) == [(1,), (3,), (5,)]
            and shards.read(1) is None
        )
    with pytest.raises(FileNotFoundError):
        shards.read(2)


def test_materialize_result_keeps_result_and_releases_intermediate_tables(spark):
    intermediate_files = []

    def compute():
        intermediate_df = materialize(spark.range(3))
        intermediate_files.extend(intermediate_df.inputFiles())
        return intermediate_df.filter("id > 0")

    assert collect_sorted_rows(materialize_result(spark, compute)) == [(1,), (2,)]
    assert intermediate_files and not any(
        exists(spark, file) for file in intermediate_files
    )
