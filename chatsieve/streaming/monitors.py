"""Streaming traffic monitors: hourly outcomes, flood alerts, receipt timeouts and chat sessions.

Messages can arrive days late and must not be dropped, so there is no watermark. Each job maintains
a table that reflects all input so far and updates it when late data arrives.
"""

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.functions.times import HOUR, MINUTE, floor_time, shift_time
from chatsieve.inputs import read_blocks, read_words
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import OUTCOMES, moderate_messages, outcome_counts
from chatsieve.operators.policy import Clock
from chatsieve.operators.sessions import PAIR, merge_sessions, build_session_fragments
from chatsieve.plans.scratch import checkpoint_rows, checkpoint_with_metrics
from chatsieve.sources.store import DELETED, VersionedStore
from chatsieve.sources.tables import stream_table
from chatsieve.streaming.runner import BACKLOG, Pace, StreamJob, upsert_into

_COUNTERS = (*OUTCOMES, "masked")


def stream_outcome_windows(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
) -> DataFrame:
    """Count outcomes per UTC hour, using a snapshot of the full policy taken at job start."""
    job = StreamJob(spark, "stream_outcome_windows", output_dir, state_dir, pace)
    count_store = open_outcome_windows(spark, job.output_dir)
    blocks = read_blocks(spark, data_dir, Clock.SNAPSHOT)
    words = read_words(spark, data_dir, Clock.SNAPSHOT)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        hour = floor_time("ts", HOUR).alias("window_start")
        batch_counts = checkpoint_rows(
            moderate_messages(messages, blocks, words)
            .groupBy(hour)
            .agg(*outcome_counts())
        )
        previous_counts = count_store.read(
            batch_id - 1, batch_counts.select("window_start")
        )
        totals = (F.sum(name).alias(name) for name in _COUNTERS)
        count_store.commit(
            batch_id,
            batch_counts.unionByName(previous_counts)
            .groupBy("window_start")
            .agg(*totals),
        )

    job.run(
        stream_table(spark, data_dir, "messages", pace.files_per_batch, spread=True),
        process_batch,
    )
    return count_store.read()


def stream_flood_alerts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    min_messages: int = 10,
) -> DataFrame:
    """Alert on senders who reach ``min_messages`` in a 10-minute window sliding every 5 minutes.

    Streaming aggregations cannot count distinct values, and a set of recipients would grow with
    the flood. Instead, a second branch deduplicates recipients per window, and both are counted.
    """
    job = StreamJob(spark, "stream_flood_alerts", output_dir, state_dir, pace)
    alert_store = open_flood_alerts(spark, job.output_dir)
    windowed_df = (
        stream_table(spark, data_dir, "messages", pace.files_per_batch)
        .filter(F.col("sender").isNotNull())
        .withColumn("sender", fold_case("sender"))
        .select("sender", F.window("ts", "10 minutes", "5 minutes"), "record_key")
        .select("sender", F.col("window.start").alias("window_start"), "record_key")
    )
    recipients = _deduplicate_within_batches(windowed_df.dropna())
    alerts = (
        windowed_df.drop("record_key")
        .unionByName(recipients.dropDuplicates(), allowMissingColumns=True)
        .groupBy("sender", "window_start")
        .agg(
            F.count_if(F.col("record_key").isNull()).alias("message_count"),
            F.count("record_key").alias("recipients"),
        )
        .filter(F.col("message_count") >= min_messages)
    )
    job.run(alerts, upsert_into(alert_store))
    return alert_store.read()


def stream_receipt_timeouts(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    timeout_seconds: int = 10 * MINUTE,
) -> DataFrame:
    """Maintain a table of messages with no receipt showing completion by their deadline.

    The two streams may interleave in any order: a late-arriving receipt that met the deadline
    deletes its message from the table. While the stream is running, read only the rows whose
    ``deadline_ts`` has passed. Unmatched receipts are the only other state; on-time messages
    leave none.
    """
    job = StreamJob(spark, "stream_receipt_timeouts", output_dir, state_dir, pace)
    timeout_store = open_timeouts(spark, job.output_dir)
    messages = stream_table(spark, data_dir, "messages", pace.files_per_batch)
    receipts = stream_table(spark, data_dir, "receipts", pace.files_per_batch)
    unmatched_store = job.state(
        "unclaimed_receipts", "seq bigint, finished_ts timestamp", ["seq"]
    )
    is_on_time = F.coalesce(F.col("finished_ts") <= F.col("deadline_ts"), F.lit(False))
    has_message = F.col("ts").isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        batch_keys = batch_df.select("seq")
        for store, flag_column in (
            (timeout_store, "listed"),
            (unmatched_store, "waiting"),
        ):
            stored_df = store.read(batch_id - 1, batch_keys).withColumn(
                flag_column, F.lit(True)
            )
            batch_df = batch_df.unionByName(
                stored_df.drop("deadline_ts"), allowMissingColumns=True
            )
        changes = checkpoint_rows(
            batch_df.groupBy("seq")
            .agg(*(F.min(name).alias(name) for name in batch_df.drop("seq").columns))
            .withColumn("deadline_ts", shift_time("ts", timeout_seconds))
            .filter(~is_on_time | F.col("listed") | F.col("waiting"))
        )
        timeout_changes = changes.filter((has_message & ~is_on_time) | F.col("listed"))
        timeout_store.commit(batch_id, timeout_changes.withColumn(DELETED, is_on_time))
        unmatched_changes = changes.filter(~has_message | F.col("waiting"))
        unmatched_store.commit(
            batch_id, unmatched_changes.withColumn(DELETED, has_message)
        )

    finish_times = receipts.select("seq", "finished_ts")
    combined_df = messages.select("seq", "ts", "record_key").unionByName(
        finish_times, allowMissingColumns=True
    )
    job.run(combined_df, process_batch)
    return timeout_store.read()


def stream_chat_sessions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    pace: Pace = BACKLOG,
    gap_seconds: int = 30 * MINUTE,
) -> DataFrame:
    """Sessionize the messages between each pair of users and count banned words per session.

    Spark's ``session_window`` needs a watermark, which would drop late rows. The sessions table
    serves as the state instead, so a late message can still extend a session or merge two.
    """
    job = StreamJob(spark, "stream_chat_sessions", output_dir, state_dir, pace)
    session_store = open_sessions(spark, job.output_dir)
    words = read_words(spark, data_dir, Clock.SNAPSHOT)

    def process_batch(messages: DataFrame, batch_id: int) -> None:
        fragments, metrics = checkpoint_with_metrics(
            build_session_fragments(mask_words(messages, words), gap_seconds),
            earliest=F.unix_seconds(F.min("start_ts")) - gap_seconds,
        )
        is_merge_candidate = F.col("end_ts") >= F.timestamp_seconds(
            F.lit(metrics["earliest"])
        )
        existing_df = session_store.read(
            batch_id - 1, fragments.select(*PAIR), is_merge_candidate
        )
        changed_df, superseded_df = merge_sessions(existing_df, fragments, gap_seconds)
        tombstones = superseded_df.withColumn(DELETED, F.lit(True))
        session_store.commit(
            batch_id, changed_df.withColumn(DELETED, F.lit(False)).union(tombstones)
        )

    job.run(
        stream_table(spark, data_dir, "messages", pace.files_per_batch, spread=True),
        process_batch,
    )
    return session_store.read()


def open_outcome_windows(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = ", ".join(
        ["window_start timestamp", *(f"{name} bigint" for name in _COUNTERS)]
    )
    return VersionedStore(
        spark, f"{output_dir}/outcome_windows", schema, ["window_start"]
    )


def open_flood_alerts(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = (
        "sender string, window_start timestamp, message_count bigint, recipients bigint"
    )
    return VersionedStore(
        spark, f"{output_dir}/flood_alerts", schema, ["sender", "window_start"]
    )


def open_timeouts(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = "seq bigint, ts timestamp, record_key string, deadline_ts timestamp"
    return VersionedStore(spark, f"{output_dir}/timeouts", schema, ["seq"])


def open_sessions(spark: SparkSession, output_dir: str) -> VersionedStore:
    schema = (
        "user_a string, user_b string, start_ts timestamp, end_ts timestamp,"
        " message_count bigint, hits bigint"
    )
    return VersionedStore(spark, f"{output_dir}/sessions", schema, [*PAIR, "start_ts"])


def _deduplicate_within_batches(df: DataFrame) -> DataFrame:
    """Deduplicate each Arrow batch before the shuffle; streaming ``dropDuplicates`` does not."""

    def deduplicate(batches):
        for batch in batches:
            table = pa.Table.from_batches([batch])
            yield from table.group_by(table.column_names).aggregate([]).to_batches()

    return df.mapInArrow(deduplicate, df.schema)
