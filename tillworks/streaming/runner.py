"""Define, start and backfill streaming jobs."""

from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from tillworks.functions.times import utc_micros
from tillworks.sources.feeds import Feed, stream_feed
from tillworks.sources.scratch import (
    COMPRESSION,
    materialize,
    create_scratch_folder,
    scratch_scope,
)
from tillworks.sources.sizes import tune_shuffle_partitions
from tillworks.sources.warehouse import Table, Warehouse

# The streams keep one state row per purchase or log ID, so use RocksDB to keep state off the JVM heap.
STATE_OPTIONS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

# Used when the session doesn't set shuffle partitions. Each state partition commits files in every micro-batch.
DEFAULT_STATE_PARTITIONS = 8

_PARTITIONS_OPTION = "spark.sql.shuffle.partitions"


@dataclass(frozen=True)
class StreamJob:
    """A streaming job that maintains a warehouse table.

    Attributes:
        track: the stateful transformation that turns the feed into a change stream.
        apply: merges one micro-batch of changes into the warehouse. Must be idempotent, because Spark
            replays interrupted batches.
    """

    warehouse: Warehouse
    table: Table
    feed: Feed
    track: Callable[[DataFrame], DataFrame]
    apply: Callable[[DataFrame], None]
    output_mode: str = "update"

    def start(
        self,
        input_dir: str,
        interval: str | None = None,
        batch_bytes: int | None = None,
        state_partitions: int | None = None,
    ) -> StreamingQuery:
        """Start a streaming query over the Parquet files in a directory.

        The query triggers at ``interval`` (e.g. '1 hour'); without one, it processes all available files and stops.
        The checkpoint is stored with the table, so a restart resumes where the last run stopped. If
        ``batch_bytes`` is set, a backlog is processed in micro-batches of about that size.

        ``state_partitions`` cannot change after the first start; allow one per ten million keys expected over the
        stream's lifetime. It defaults to the session's shuffle partition count if that is set.
        """
        spark = self.warehouse.spark
        num_partitions = (
            state_partitions
            or spark.conf.get(_PARTITIONS_OPTION, None)
            or DEFAULT_STATE_PARTITIONS
        )
        options = {
            option: spark.conf.get(option, None) or value
            for option, value in STATE_OPTIONS.items()
        }
        changes_df = self.track(stream_feed(spark, input_dir, self.feed, batch_bytes))
        writer = (
            changes_df.writeStream.outputMode(self.output_mode)
            .foreachBatch(self._on_batch)
            .option(
                "checkpointLocation",
                self.warehouse.root.path(f"{self.table.folder}/checkpoint"),
            )
            .trigger(
                **({"processingTime": interval} if interval else {"availableNow": True})
            )
        )
        with _temporary_session_options(
            spark, {**options, _PARTITIONS_OPTION: str(num_partitions)}
        ):
            return writer.start()

    def backfill(self, archive_df: DataFrame, num_batches: int = 3) -> DataFrame:
        """Replay historical rows through the stream in equal landing-time intervals and return the target table.

        Input batches are stored next to the checkpoint. A resumed or repeated backfill replays only the rows missing
        from those batches, so it also picks up rows added to the feed since the last run.
        """
        tune_shuffle_partitions(archive_df)
        root = self.warehouse.root
        input_dir = f"{self.table.folder}/backfill"
        batch_glob = root.path(f"{input_dir}/[0-9]*")
        pending_df = archive_df.select(*self.feed.columns)
        with create_scratch_folder(self.warehouse.spark) as scratch:
            if num_staged := len(root.names(input_dir)):
                self.start(batch_glob).awaitTermination()
                staged_df = self.warehouse.spark.read.schema(self.feed.schema).parquet(
                    batch_glob
                )
                pending_df = materialize(pending_df.exceptAll(staged_df), scratch)
            if not num_staged or not pending_df.isEmpty():
                for batch_num, batch_df in enumerate(
                    _split_by_landing_time(pending_df, num_batches), start=num_staged
                ):
                    with root.creating(f"{input_dir}/{batch_num}") as path:
                        batch_df.write.parquet(path, compression=COMPRESSION)
                    self.start(batch_glob).awaitTermination()
        return self.table.present(self.warehouse.read(self.table))

    def _on_batch(self, changes_df: DataFrame, _batch_id: int) -> None:
        """Materialize the micro-batch once and apply it.

        Reading it back outside the stream's session enables adaptive query execution for its joins.
        """
        with scratch_scope(self.warehouse.spark):
            self.apply(materialize(changes_df))


@contextmanager
def _temporary_session_options(
    spark: SparkSession, options: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily set session options. A stream copies them at startup, so restoring the originals is safe."""
    original_options = {option: spark.conf.get(option, None) for option in options}
    for option, value in options.items():
        spark.conf.set(option, value)
    try:
        yield
    finally:
        for option, value in original_options.items():
            if value is None:
                spark.conf.unset(option)
            else:
                spark.conf.set(option, value)


def _split_by_landing_time(df: DataFrame, num_batches: int) -> Iterator[DataFrame]:
    micros_expr = utc_micros("landed_at")
    [(earliest, latest)] = df.selectExpr(
        f"coalesce(min({micros_expr}), 0)", f"coalesce(max({micros_expr}), 0)"
    ).collect()
    step = (latest - earliest) // num_batches + 1
    for start in range(earliest, earliest + num_batches * step, step):
        yield df.filter(
            f"landed_at >= {_timestamp_from_micros(start)} AND landed_at < {_timestamp_from_micros(start + step)}"
        )


def _timestamp_from_micros(micros: int) -> str:
    return f"timestampadd(MICROSECOND, {micros}L, TIMESTAMP_NTZ'1970-01-01 00:00:00')"
