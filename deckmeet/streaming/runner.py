"""Start streaming queries with exactly-once output across restarts."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from deckmeet.functions import exprs
from deckmeet.schemas import to_ddl
from deckmeet.session import (
    SHUFFLE_PARTITIONS_KEY,
    get_shuffle_partitions,
    temporary_settings,
)
from deckmeet.sources.batches import BatchStore

BatchWriter = Callable[[BatchStore, int, DataFrame], object]

_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"
_STATE_STORE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def start_foreach_batch(
    stream: DataFrame,
    folder: str,
    write_batch: BatchWriter,
    every: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that uses ``write_batch`` to write each micro-batch to ``folder`` exactly once."""
    spark = stream.sparkSession
    batches = BatchStore(spark, folder)

    def write_batch_idempotently(batch_df: DataFrame, batch_id: int) -> None:
        if batches.is_finished(batch_id):
            # Spark replays micro-batches that are missing from its commit log. The output already exists,
            # but the batch must still be consumed to bring the state store up to date.
            batch_df.write.format("noop").mode("append").save()
            return
        with batches.writing(batch_id):
            write_batch(batches, batch_id, batch_df)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(
        write_batch_idempotently
    )
    # The number of state partitions is fixed on the first run and never adapts to the data.
    # By default, listing a micro-batch's files would launch one task per file.
    parallelism_settings = dict.fromkeys(
        (SHUFFLE_PARTITIONS_KEY, _LISTING_PARALLELISM_KEY),
        str(get_shuffle_partitions(spark)),
    )
    with temporary_settings(spark, _STATE_STORE_SETTINGS | parallelism_settings):
        return _start(writer, folder, every)


def start_polling(
    spark: SparkSession, folder: str, poll: Callable[[], object], every: str | None
) -> StreamingQuery:
    """Call ``poll`` on each trigger, using a rate source as a timer. Without ``every``, call it once."""
    rate_stream = spark.readStream.load(
        format="rate-micro-batch", rowsPerBatch=1, numPartitions=1
    )
    return _start(
        rate_stream.writeStream.foreachBatch(lambda batch_df, batch_id: poll()),
        folder,
        every,
    )


def _start(writer: DataStreamWriter, folder: str, every: str | None) -> StreamingQuery:
    writer = (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    )
    return writer.start(checkpointLocation=f"{folder}/_checkpoint")


@dataclass(frozen=True)
class RunningTotals:
    """A streaming aggregate persisted as a table. ``keys`` and ``values`` map column names to data types.

    Each batch stores a delta of the changed groups. A full snapshot is written every ``full_every`` batches,
    which limits how many batches a reader has to merge.
    """

    keys: dict[str, str]
    values: dict[str, str]
    full_every: int = 32

    def start(
        self, aggregated_df: DataFrame, folder: str, every: str | None
    ) -> StreamingQuery:
        """Start a query that writes the updates of a streaming aggregate to ``folder``."""

        def write_batch(
            batches: BatchStore, batch_id: int, updates_df: DataFrame
        ) -> None:
            totals_df = updates_df.selectExpr(
                *self.keys, *self.values, f"{batch_id}L AS version"
            )
            if batch_id and batch_id % self.full_every == 0:
                totals_df = self._newest(totals_df.union(self._versions(batches)))
            batches.write(batch_id, "totals", totals_df)

        return start_foreach_batch(
            aggregated_df, folder, write_batch, every, output_mode="update"
        )

    def read(self, spark: SparkSession, folder: str) -> DataFrame:
        """Return the latest values for each group."""
        return self._newest(self._versions(BatchStore(spark, folder))).drop("version")

    def _versions(self, batches: BatchStore) -> DataFrame:
        committed_ids = batches.finished()
        ids_since_snapshot = [
            batch_id
            for batch_id in committed_ids
            if batch_id >= committed_ids[-1] - committed_ids[-1] % self.full_every
        ]
        return batches.read(
            "totals",
            to_ddl({**self.keys, **self.values, "version": "bigint"}),
            ids_since_snapshot,
        )

    def _newest(self, versions: DataFrame) -> DataFrame:
        latest_value_exprs = (
            f"max_by({name}, version) AS {name}" for name in self.values
        )
        return versions.groupBy(*self.keys).agg(
            *exprs(*latest_value_exprs, "max(version) AS version")
        )
