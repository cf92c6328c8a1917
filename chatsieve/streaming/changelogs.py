"""Materialize policy changelogs: the merged block list per owner and the latest flag per word."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.block_lists import merge_block_lists
from chatsieve.operators.word_flags import get_latest_flags
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.store import VersionedStore
from chatsieve.sources.tables import stream_table
from chatsieve.streaming.runner import BACKLOG, Pace, StreamJob, upsert_into


def stream_block_lists(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Incrementally merge updates into each owner's block list, in ``seq`` order.

    A batch merges and rewrites only the lists of the affected owners. The job fails if an update
    arrives after a later one has already been merged.
    """
    job = StreamJob(spark, "stream_block_lists", output_dir, state_dir, pace)
    store = open_block_lists(spark, job.output_dir)

    def process_batch(updates: DataFrame, batch_id: int) -> None:
        existing = store.read(batch_id - 1, updates.select("record_key"))
        previous_counts = existing.select(
            "record_key", F.col("updates").alias("earlier")
        )
        total_updates = F.col("updates") + F.coalesce("earlier", F.lit(0))
        merged = merge_block_lists(existing, updates).join(
            previous_counts, "record_key", "left"
        )
        store.commit(batch_id, merged.withColumn("updates", total_updates))

    job.run_in_order(
        job.log_in_order(data_dir, "block_updates"), process_batch, [store]
    )
    return store.read()


def stream_word_flags(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Upsert the latest flag for each word. Bans and unbans may arrive out of order."""
    job = StreamJob(spark, "stream_word_flags", output_dir, state_dir, pace)
    store = open_word_flags(spark, job.output_dir)
    updates = stream_table(spark, data_dir, "word_updates", pace.files_per_batch)
    job.run(get_latest_flags(updates), upsert_into(store))
    return store.read()


def open_block_lists(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = f"{SCHEMAS['stored_block_lists']}, updates bigint, last_seq bigint"
    return VersionedStore(spark, f"{output_dir}/block_lists", schema, ["record_key"])


def open_word_flags(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = f"{SCHEMAS['stored_word_flags']}, ever_banned boolean"
    return VersionedStore(spark, f"{output_dir}/word_flags", schema, ["word"])
