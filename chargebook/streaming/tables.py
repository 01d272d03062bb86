"""Tables maintained by streaming queries, with exactly-once writes across restarts."""

import time
from collections.abc import Callable, Sequence
from itertools import islice

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import current_timestamp, expr, lit, max_by, struct

from chargebook.session import temporary_settings
from chargebook.storage.folders import VersionedFolder, write_parquet

# State never expires, so keep it on disk in RocksDB and checkpoint only each batch's changes.
_STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}
# Longer than the resolution of the clock Spark uses to timestamp micro-batches.
_CLOCK_TICK_SECONDS = 0.02


def run_stream(
    stream_df: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    root: str,
    interval: str | None = None,
) -> None:
    """Call ``write_batch`` on each micro-batch, checkpointing offsets and state under ``root``.

    By default, process the available data and return. With a trigger ``interval`` such as
    ``"1 minute"``, keep polling for new data until the query is stopped.
    """

    def write_batch_and_wait(batch_df: DataFrame, batch_id: int) -> None:
        write_batch(batch_df, batch_id)
        time.sleep(_CLOCK_TICK_SECONDS)

    trigger = {"processingTime": interval} if interval else {"availableNow": True}
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        write_batch_and_wait
    )
    with temporary_settings(stream_df.sparkSession, _STATE_STORE_CONFIG):
        query = (
            writer.trigger(**trigger)
            .option("checkpointLocation", f"{root}/stream")
            .start()
        )
    query.awaitTermination()


def deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Emit each distinct row once, in the micro-batch where it first appears.

    ``dropDuplicates`` would shuffle every duplicate of a key to a single task, whereas an
    aggregation combines them map-side first. A row is new if its minimum and maximum batch
    timestamps are equal. This relies on ``run_stream`` giving each batch a unique timestamp.
    """
    grouped = stream_df.withColumn("batch_time", current_timestamp()).groupBy(
        *stream_df.columns
    )
    is_new = F.min("batch_time") == F.max("batch_time")
    return grouped.agg(is_new.alias("is_new")).where("is_new").drop("is_new")


class AppendTable:
    """Append-only table that stores each micro-batch of ``stream_df`` under ``root``."""

    def __init__(self, stream_df: DataFrame, root: str):
        self._changes = stream_df
        self._schema = stream_df.schema
        self._folder = VersionedFolder(stream_df.sparkSession, root)

    def update(self, interval: str | None = None) -> DataFrame:
        """Process the stream with ``run_stream`` and return the updated table."""
        run_stream(self._changes, self.write_batch, self._folder.root, interval)
        return self.read()

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a micro-batch idempotently, skipping replays of committed batches."""
        if batch_id < self._folder.next_number():
            # A replayed batch must still be evaluated, or the state store would miss its updates.
            batch_df.write.format("noop").mode("append").save()
            return
        with self._folder.new_version(batch_id) as version:
            write_parquet(
                self._to_store(batch_df, batch_id), self._folder.path("rows", version)
            )

    def read(self) -> DataFrame:
        """Return the table as of the last committed batch."""
        return self._read(self._folder.versions()).drop("version")

    def _read(self, versions: Sequence[str]) -> DataFrame:
        return self._folder.read("rows", self._schema, versions)

    def _to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return batch_df


class DerivedTable(AppendTable):
    """Append-only table of ``transform`` results, for logic that depends on a batch's contents."""

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        transform: Callable[[DataFrame], DataFrame],
    ):
        super().__init__(stream_df, root)
        self._derive = transform
        self._schema = transform(self._read([]).drop("version")).schema

    def _to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        return self._derive(batch_df)


class UpsertTable(AppendTable):
    """Table that upserts ``stream_df`` on ``keys``, keeping the latest row for each key.

    Each batch writes only its changed rows. Every ``snapshot_every`` batches, a full snapshot
    is written instead, so readers never merge more than that many versions.
    """

    def __init__(
        self,
        stream_df: DataFrame,
        root: str,
        keys: Sequence[str],
        snapshot_every: int = 50,
    ):
        super().__init__(stream_df, root)
        self._keys = keys
        self._snapshot_every = snapshot_every

    def read(self) -> DataFrame:
        versions = self._since_snapshot()
        stored_df = self._read(versions)
        return (
            self._newest(stored_df) if len(versions) > 1 else stored_df.drop("version")
        )

    def _to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        if batch_id == 0 or batch_id % self._snapshot_every:
            return batch_df
        existing_df = self.read().withColumn("version", lit(0))
        return self._newest(
            batch_df.withColumn("version", lit(1)).unionByName(existing_df)
        )

    def _since_snapshot(self) -> list[str]:
        """List versions from the last snapshot on, assuming one per batch and gapless ids from 0."""
        n_versions = (self._folder.next_number() - 1) % self._snapshot_every + 1
        return sorted(islice(self._folder.newest_first(), n_versions))

    def _newest(self, df: DataFrame) -> DataFrame:
        value_cols = [name for name in self._changes.columns if name not in self._keys]
        latest_df = df.groupBy(*self._keys).agg(
            max_by(struct(*value_cols), "version").alias("row")
        )
        return latest_df.select(*self._keys, "row.*").select(*self._changes.columns)


class TotalsTable(UpsertTable):
    """Running aggregates by ``keys``; each of ``totals`` merges a column's stored and new values."""

    def __init__(
        self, stream_df: DataFrame, root: str, keys: Sequence[str], **totals: Column
    ):
        super().__init__(stream_df.select(*keys, *totals), root, keys)
        self._totals = [total.alias(name) for name, total in totals.items()]

    def _to_store(self, batch_df: DataFrame, batch_id: int) -> DataFrame:
        new_df = batch_df.withColumn("is_new", lit(True))
        grouped = new_df.unionByName(self.read(), allowMissingColumns=True).groupBy(
            *self._keys
        )
        updated_df = grouped.agg(*self._totals, expr("any(is_new) AS is_new")).where(
            "is_new"
        )
        return super()._to_store(updated_df.drop("is_new"), batch_id)
