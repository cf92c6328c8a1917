"""Ingest raw topic records into typed tables; quarantine bad records, or stop in strict mode.

Each typed table is named after its topic and has two partitions, written in a single pass:
``status=accepted``, and ``status=quarantined`` with each rejected record's reason and raw bytes.
"""

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.operators.records import (
    ACCEPTED,
    QUARANTINED,
    accepted,
    decode_records,
    classify_records,
)
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_rows, new_scratch_dir
from chatsieve.sources import topics
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.store import VersionedStore
from chatsieve.sources.tables import (
    read_output,
    require_distinct_dirs,
    overwrite_partition,
    write_routes,
    write_table,
)

logger = logging.getLogger(__name__)

_PARTITION_KEY = ["topic", "partition_id"]
_LOG_TABLE_BY_TOPIC = {
    topics.NEW_MESSAGES: "messages",
    topics.BLOCK_LISTS: "block_updates",
    topics.WORD_FLAGS: "word_updates",
}


class StoppedOnBadInput(RuntimeError):
    """Raised when strict ingestion hits a bad record. All preceding records have been stored."""


def decode_messages(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest new-message records into the typed table ``new_messages``."""
    fields = ["record_key", "content", "receiver", "sender", "blocked"]
    return _ingest(spark, data_dir, output_dir, topics.NEW_MESSAGES, fields)


def decode_block_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest block-list records into the typed table ``user_info``, leaving lists unmodified."""
    fields = ["record_key", "user_name", "blocked_users"]
    return _ingest(spark, data_dir, output_dir, topics.BLOCK_LISTS, fields)


def decode_word_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest one-byte word flags into the typed table ``cenz_words``."""
    return _ingest(spark, data_dir, output_dir, topics.WORD_FLAGS, ["word", "banned"])


def import_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Convert a topic archive into the three log tables so that every report can run on it.

    There is no ordering across topics, so ``seq`` is assigned by timestamp, with ties ordered
    updates first and then by position. Standard validation applies; ``rejected_records`` lists the
    excluded records. Each row keeps its source position, and the result maps positions to ``seq``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "import_topics")
    if not topics.is_kafka(data_dir):
        require_distinct_dirs(spark, data_dir, output_dir)
    is_message = F.col("topic") == topics.NEW_MESSAGES
    sequenced = checkpoint_rows(
        topics.read_topics(spark, data_dir, list(_LOG_TABLE_BY_TOPIC))
        .distinct()
        .orderBy("ts", is_message, "topic", *topics.POSITION)
        .withColumn("seq", F.monotonically_increasing_id())
    )
    seq_mappings = []
    for topic, table_name in _LOG_TABLE_BY_TOPIC.items():
        columns = [
            *StructType.fromDDL(SCHEMAS[table_name]).names,
            "topic",
            *topics.POSITION,
        ]
        valid_records = accepted(decode_records(sequenced, topic), topic).select(
            *columns
        )
        seq_mappings.append(
            write_table(valid_records, output_dir, table_name).select(
                "topic", *topics.POSITION, "seq"
            )
        )
    return reduce(lambda a, b: a.union(b), seq_mappings)


def rejected_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write bad records from all topics to the dead-letter table ``quarantine``.

    Deduplication runs after validation, so only the bad records are shuffled.
    """
    output_dir = output_dir or new_scratch_dir(spark, "rejected_records")
    bad_records = _find_bad_records(
        topics.read_topics(spark, data_dir, spread=True)
    ).distinct()
    return write_table(bad_records, output_dir, "quarantine").select(
        "topic",
        *topics.POSITION,
        "ts",
        "reason",
        F.hex("value_bytes").alias("value_hex"),
    )


def strict_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    fail: bool = False,
) -> DataFrame:
    """Ingest each partition up to its first bad record and return per-partition progress.

    ``stop_offset`` is the offset of the bad record blocking a partition. Stopped partitions log a
    warning or, with ``fail``, raise ``StoppedOnBadInput`` after everything else is stored. The next
    run resumes from the committed offsets, so nothing is written twice once the record is repaired
    or removed.

    Each run writes its own partition of the ``ingested`` table before committing the new offsets.
    A run that fails between the two steps is therefore reprocessed in full.
    """
    output_dir = output_dir or new_scratch_dir(spark, "strict_ingest")
    position_store = open_positions(spark, output_dir)
    run_id = position_store.latest_version() + 1
    committed = position_store.read()
    offset = F.col("record_offset")

    def join_on_partition(df: DataFrame, lookup: DataFrame) -> DataFrame:
        return lookup_join(
            df, lookup, _PARTITION_KEY, "left", spread_by=["record_offset"]
        )

    unread = topics.read_topics(spark, data_dir, spread=True)
    if run_id > 0:
        with_offsets = join_on_partition(
            unread, committed.select(*_PARTITION_KEY, "last_offset")
        )
        is_unread = F.coalesce(offset > F.col("last_offset"), F.lit(True))
        unread = with_offsets.filter(is_unread).drop("last_offset")
    stop_offsets = (
        _find_bad_records(unread)
        .groupBy(*_PARTITION_KEY)
        .agg(F.min(offset).alias("stop_offset"))
    )
    flagged_records = join_on_partition(unread, stop_offsets).withColumn(
        "is_consumed", F.coalesce(offset < F.col("stop_offset"), F.lit(True))
    )
    consumed = (
        flagged_records.filter("is_consumed").select(*topics.RECORD_COLUMNS).distinct()
    )
    overwrite_partition(
        decode_records(consumed).drop("reason"), output_dir, "ingested", "run", run_id
    )
    position_store.commit(run_id, _advance_positions(committed, flagged_records))

    status = position_store.read().drop("last_offset")
    stopped_count = status.filter(F.col("stop_offset").isNotNull()).count()
    if stopped_count:
        error_message = f"{stopped_count} partitions stopped at a bad record; see {output_dir}/positions"
        if fail:
            raise StoppedOnBadInput(error_message)
        logger.warning(error_message)
    return status


def open_positions(spark: SparkSession, output_dir: str) -> VersionedStore:
    """Open the per-partition offset store. ``strict_ingest`` resumes after ``last_offset``."""
    schema = (
        "topic string, partition_id int, last_offset bigint, stop_offset bigint,"
        " consumed bigint, waiting bigint"
    )
    return VersionedStore(spark, f"{output_dir}/positions", schema, _PARTITION_KEY)


def _find_bad_records(records: DataFrame) -> DataFrame:
    decoded = decode_records(records)
    return decoded.filter(F.col("reason").isNotNull()).select(
        *topics.RECORD_COLUMNS, "reason"
    )


def _advance_positions(committed: DataFrame, flagged_records: DataFrame) -> DataFrame:
    """Return updated positions, summing consumed counts and discarding previous stop offsets."""
    is_consumed = F.col("is_consumed")
    progress = (
        flagged_records.select(
            *_PARTITION_KEY, "record_offset", "stop_offset", is_consumed
        )
        .distinct()
        .withColumns(
            {
                "last_offset": F.when(is_consumed, F.col("record_offset")),
                "consumed": is_consumed.cast("int"),
                "waiting": (~is_consumed).cast("int"),
            }
        )
    )
    previous = committed.select(
        *_PARTITION_KEY, "last_offset", "consumed", F.lit(0).alias("waiting")
    )
    return (
        progress.unionByName(previous, allowMissingColumns=True)
        .groupBy(*_PARTITION_KEY)
        .agg(
            F.max("last_offset").alias("last_offset"),
            F.min("stop_offset").alias("stop_offset"),
            F.sum("consumed").alias("consumed"),
            F.sum("waiting").alias("waiting"),
        )
    )


def _ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None,
    topic: str,
    fields: Sequence[str],
) -> DataFrame:
    output_dir = output_dir or new_scratch_dir(spark, topic)
    records = topics.read_topics(spark, data_dir, [topic]).distinct()
    classified = classify_records(decode_records(records, topic), fields)
    write_routes(classified, output_dir, topic, "status", [ACCEPTED, QUARANTINED])
    written = read_output(spark, output_dir, topic, classified.schema)
    return written.filter(F.col("status") == ACCEPTED).select(
        *topics.POSITION, "ts", *fields
    )
