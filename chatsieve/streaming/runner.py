"""Shared infrastructure for streaming jobs: storage paths, triggers and per-batch output.

Spark retries a batch that was interrupted before its commit. Every side effect is therefore keyed
by batch id: output overwrites that batch's directory, and stores are read and committed by
version. This makes batches idempotent: a retry sees the same state and produces the same result.
"""

import logging
from collections.abc import Callable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from math import ceil, inf

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.plans.scratch import checkpoint_rows, new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.files import StoragePath
from chatsieve.sources.store import VersionedStore
from chatsieve.sources.tables import (
    read_output,
    stream_table,
    overwrite_partition,
    write_routes,
)

logger = logging.getLogger(__name__)

BatchHandler = Callable[[DataFrame, int], None]

_MIN_SEQ = -(2**63) - 1

# State with no watermark never expires, so it must be kept off the executor heap.
_ROCKSDB_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Tracking the state row count would add a read to every write.
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class Pace:
    """Rate limits and trigger interval for a streaming job.

    ``files_per_batch`` limits the main input from a file source, and ``records_per_batch`` from
    Kafka. Policy updates are never rate limited, so they cannot lag behind the messages. With
    ``interval_seconds`` the job polls for new input at that interval instead of stopping once the
    backlog is processed.
    """

    files_per_batch: int | None = None
    interval_seconds: int | None = None
    records_per_batch: int | None = None


BACKLOG = Pace()


class OutOfOrderInput(RuntimeError):
    """Raised when a row arrives after one with a greater ``seq`` has already been processed."""


class StreamJob:
    """A single run of a streaming job."""

    def __init__(
        self,
        spark: SparkSession,
        name: str,
        output_dir: str | None,
        state_dir: str | None,
        pace: Pace,
    ):
        self.spark = spark
        self.name = name
        self.output_dir = output_dir or new_scratch_dir(spark, name)
        self.state_dir = f"{state_dir or f'{self.output_dir}/state'}/{name}"
        self.pace = pace
        self._pair_output_with_state()

    def run(self, stream_df: DataFrame, handler: BatchHandler) -> None:
        """Pass each micro-batch to ``handler`` until the stream ends or fails."""
        query = self.start(stream_df, handler)
        try:
            query.awaitTermination()
        finally:
            query.stop()

    def run_in_order(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        stores: Sequence[VersionedStore] = (),
        seq_column: str = "seq",
        *,
        stateful: bool = False,
    ) -> None:
        """Like ``run``, for a job whose results depend on ``seq_column`` order.

        Files may be out of order, so each batch of ``stream_df`` must include all available files.
        ``files_per_batch`` then only determines how many sequence ranges the batch is split into.
        ``handler`` receives the ranges in order, each with its own batch id. Rows with a null
        ``seq_column`` go in the first range. A retry replays all ranges, so ``stores`` retain the
        version read by the first. If ``stateful`` is set, each batch is checkpointed so that it is
        computed only once.
        """

        def process_ranges(batch_df: DataFrame, batch_id: int) -> None:
            next_id, last_seq = self._progress_after(batch_id - 1)
            for store in stores:
                store.keep_from = store.latest_version()
            batch_df = checkpoint_rows(batch_df) if stateful else batch_df
            log_rows = batch_df.filter(F.col("_file").isNotNull())
            min_seq, max_seq, num_files = log_rows.agg(
                F.min(seq_column), F.max(seq_column), F.count_distinct("_file")
            ).first()
            if num_files and min_seq <= last_seq:
                raise OutOfOrderInput(
                    f"seq {min_seq} landed after {last_seq} was handled"
                )
            num_ranges = max(ceil(num_files / (self.pace.files_per_batch or inf)), 1)
            for range_index in range(num_ranges):
                range_df = batch_df.drop("_file")
                if num_ranges > 1:
                    width = (max_seq - min_seq) // num_ranges + 1
                    range_df = range_df.filter(
                        f"coalesce(({seq_column} - {min_seq}) DIV {width}, 0) = {range_index}"
                    )
                handler(range_df, next_id + range_index)
            marker = f"{next_id + num_ranges}_{max_seq if num_files else last_seq}"
            StoragePath(
                self.spark, f"{self.state_dir}/progress/{batch_id}/{marker}"
            ).touch()

        self.run(stream_df, process_ranges)

    def log_in_order(
        self, data_dir: str, name: str, *, spread: bool = False
    ) -> DataFrame:
        """Stream an input log for ``run_in_order``, with a ``_file`` column and no rate limit."""
        log_df = stream_table(self.spark, data_dir, name, spread=spread)
        return log_df.withColumn("_file", F.xxhash64(F.input_file_name()))

    def topic(self, location: str, name: str) -> DataFrame:
        """Stream the job's main input topic with the configured rate limits."""
        limits = self.pace.files_per_batch, self.pace.records_per_batch
        return topics.stream_topics(self.spark, location, [name], *limits)

    def producer(self, broker: str | None = None) -> topics.Producer:
        return topics.Producer(self.spark, self.name, self.output_dir, broker)

    def start(
        self,
        stream_df: DataFrame,
        handler: BatchHandler,
        checkpoint_name: str = "main",
        pace: Pace | None = None,
    ) -> StreamingQuery:
        """Start one of the job's queries. For aggregations, ``handler`` gets only changed rows."""
        interval = (pace or self.pace).interval_seconds
        writer = stream_df.writeStream.outputMode("update").foreachBatch(handler)
        writer.option(
            "checkpointLocation", f"{self.state_dir}/checkpoints/{checkpoint_name}"
        )
        if interval is None:
            writer.trigger(availableNow=True)
        else:
            writer.trigger(processingTime=f"{interval} seconds")
        with _default_settings(self.spark, _ROCKSDB_SETTINGS):
            return writer.start()

    def state(
        self,
        name: str,
        schema: str,
        keys: Sequence[str],
        agg_func: Callable[[str], Column] | None = None,
    ) -> VersionedStore:
        """Open a state store that is private to this job."""
        return VersionedStore(
            self.spark, f"{self.state_dir}/{name}", schema, keys, agg_func
        )

    def append(self, df: DataFrame, name: str, batch_id: int) -> None:
        """Write a batch to its own partition of an output table."""
        overwrite_partition(df, self.output_dir, name, "batch", batch_id)

    def route(
        self,
        df: DataFrame,
        name: str,
        route_column: str,
        routes: Sequence[str],
        batch_id: int,
    ) -> dict[str, int]:
        """Write each row to the output named by ``route_column``; log and return the row counts."""
        counts = write_routes(
            df, self.output_dir, name, route_column, routes, {"batch": batch_id}
        )
        logger.info("%s, batch %d, %s: %s", self.name, batch_id, name, counts)
        return counts

    def read(self, name: str, schema: str) -> DataFrame:
        """Read an output table, including the batches from all runs."""
        return read_output(self.spark, self.output_dir, name, schema)

    def _progress_after(self, batch_id: int) -> tuple[int, int]:
        """Parse the next range id and the highest processed ``seq`` from a marker file's name."""
        for marker in StoragePath(
            self.spark, f"{self.state_dir}/progress/{batch_id}"
        ).names():
            next_id, last_seq = marker.split("_")
            return int(next_id), int(last_seq)
        return batch_id + 1, _MIN_SEQ

    def _pair_output_with_state(self) -> None:
        """Write marker files on the first run, and fail if output exists without its state.

        Without the state, batch ids would restart from 0 and overwrite existing output.
        """
        state_marker = StoragePath(self.spark, f"{self.state_dir}/_started")
        output_marker = StoragePath(self.spark, f"{self.output_dir}/_{self.name}")
        if not output_marker.exists():
            state_marker.touch()
            output_marker.touch()
        elif not state_marker.exists():
            raise ValueError(
                f"The state of {self.output_dir} is not in {self.state_dir}"
            )


def upsert_into(store: VersionedStore) -> BatchHandler:
    """Return a handler that upserts the changed rows of a streaming aggregation into ``store``."""

    def upsert_batch(changed_df: DataFrame, batch_id: int) -> None:
        if batch_id > store.latest_version():
            store.commit(batch_id, changed_df)
        else:
            # Already committed, but Spark only saves a batch's state once the batch is consumed.
            changed_df.write.format("noop").mode("append").save()

    return upsert_batch


@contextmanager
def _default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply defaults for unset configs while a query starts and clones the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
