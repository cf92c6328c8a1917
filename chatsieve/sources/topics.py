"""Read and write topics of raw keyed records, backed by Parquet or Kafka.

A location is either a directory with a ``topic_records`` table or ``kafka://host:port[,...]``,
which requires Spark's Kafka connector on the classpath. Both yield the ``topic_records`` schema.

In a directory, each job writes only to its own ``topic=NAME/producer=JOB`` partitions.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.plans.scratch import checkpoint_with_metrics
from chatsieve.sources.files import StoragePath
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.tables import (
    read_output,
    read_table,
    stream_table,
    table_path,
    write_routes,
)

# The names of the service's topics.
WORD_FLAGS = "cenz_words"
NEW_MESSAGES = "new_messages"
BLOCK_LISTS = "user_info"
UNBLOCKED_MESSAGES = "unblocked_messages"
BLOCKED_MESSAGES = "blocked_messages"
PROCESSED_MESSAGES = "processed_messages"

POLICY_TOPICS = (BLOCK_LISTS, WORD_FLAGS)
MODERATED_TOPICS = (BLOCKED_MESSAGES, UNBLOCKED_MESSAGES, PROCESSED_MESSAGES)

# Suffix of the dead-letter topic that holds a topic's invalid records, each with a ``reason``.
QUARANTINE_SUFFIX = ".quarantine"

RECORDS_TABLE = "topic_records"
RECORD_COLUMNS = (
    "topic",
    "partition_id",
    "record_offset",
    "ts",
    "key_bytes",
    "value_bytes",
)
POSITION = ("partition_id", "record_offset")

RECORDS_PER_SEND = 20_000_000

_KAFKA_SCHEME = "kafka://"


def get_quarantine_topics(*topics: str) -> list[str]:
    return [topic + QUARANTINE_SUFFIX for topic in topics]


def is_kafka(location: str) -> bool:
    return str(location).startswith(_KAFKA_SCHEME)


def read_topics(
    spark: SparkSession,
    location: str,
    topics: Sequence[str] | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read records from the given topics, or all by default. An archive may contain duplicates."""
    if is_kafka(location):
        options = kafka_source_options(location, topics)
        return from_kafka(spark.read.format("kafka").options(**options).load())
    records = read_table(spark, location, RECORDS_TABLE, spread=spread).select(
        *RECORD_COLUMNS
    )
    return records if topics is None else records.filter(F.col("topic").isin(*topics))


def stream_topics(
    spark: SparkSession,
    location: str,
    topics: Sequence[str],
    files_per_batch: int | None = None,
    records_per_batch: int | None = None,
) -> DataFrame:
    """Stream the given topics, starting from the earliest record.

    Micro-batches are limited by file count for a directory and by record count for Kafka.
    """
    if is_kafka(location):
        if files_per_batch is not None and records_per_batch is None:
            raise ValueError(
                "Kafka has no files; limit its batches with records_per_batch"
            )
        options = kafka_source_options(location, topics, records_per_batch)
        return from_kafka(spark.readStream.format("kafka").options(**options).load())
    records = stream_table(spark, location, RECORDS_TABLE, files_per_batch)
    return records.select(*RECORD_COLUMNS).filter(F.col("topic").isin(*topics))


@dataclass(frozen=True)
class Producer:
    """Writes a job's records to Parquet-backed topics.

    If ``broker`` is set, the records are then also sent to Kafka. Kafka writes cannot be rolled
    back, so that delivery is at-least-once.
    """

    spark: SparkSession
    name: str
    folder: str
    broker: str | None = None

    def write(
        self, records: DataFrame, topics: Sequence[str], batch_id: int = 0
    ) -> None:
        """Write records to ``topics`` at their existing offsets; a rerun overwrites its batch."""
        subpartition = {"producer": self.name, "batch": batch_id}
        write_routes(records, self.folder, RECORDS_TABLE, "topic", topics, subpartition)
        if self.broker is not None:
            self._send(self.read(topics, records.schema, F.col("batch") == batch_id))

    def append(
        self, records: DataFrame, topics: Sequence[str], id_cols: Sequence[str]
    ) -> DataFrame:
        """Append records this producer has not yet published; return all ``records`` as published.

        Records are matched on ``id_cols``, key and value. New records keep their offset order, but
        their offsets are shifted above the topics' highest offset where needed, because consumers
        treat a previously seen partition and offset as a duplicate.
        """
        if self.is_first_to_write(*topics):
            self.add_batch(records, topics)
            return self.read(topics, records.schema)

        def join_on_identity(left: DataFrame, right: DataFrame, how: str) -> DataFrame:
            digest = F.xxhash64("key_bytes", "value_bytes").alias("_content")
            keys = right.select("topic", *id_cols, digest)
            return (
                left.select("*", digest)
                .join(keys, keys.columns, how)
                .select(*left.columns)
            )

        unpublished = join_on_identity(
            records, self.read(topics, records.schema), "anti"
        )
        unpublished, metrics = checkpoint_with_metrics(
            unpublished, lowest=F.min("record_offset")
        )
        existing = read_topics(self.spark, self.folder, topics)
        overlapping = existing.filter(F.col("record_offset") >= metrics["lowest"])
        (max_offset,) = overlapping.agg(F.max("record_offset")).first()
        if max_offset is not None:
            shifted_offset = F.col("record_offset") - metrics["lowest"] + max_offset + 1
            unpublished = unpublished.withColumn("record_offset", shifted_offset)
        self.add_batch(unpublished, topics)
        return join_on_identity(self.read(topics, records.schema), records, "semi")

    def is_first_to_write(self, *topics: str) -> bool:
        """Return True if none of the topics exist yet, so appended records keep their offsets."""
        return not {f"topic={topic}" for topic in topics} & set(self._topic_folders())

    def add_batch(self, records: DataFrame, topics: Sequence[str] = ()) -> None:
        """Write records as a new batch. The broker also gets any that a failed run left unsent."""
        paths = (
            self._location(f"{topic}/producer={self.name}")
            for topic in self._topic_folders()
        )
        batch_ids = [
            int(name.removeprefix("batch=")) for path in paths for name in path.names()
        ]
        marker_dir = f"{self.folder}/_sent/{'+'.join([self.name, *topics])}"
        last_sent_id = max(
            map(int, StoragePath(self.spark, marker_dir).names()), default=-1
        )
        batch_id = max([last_sent_id, *batch_ids]) + 1
        Producer(self.spark, self.name, self.folder).write(records, topics, batch_id)
        if self.broker is not None:
            self._send(self.read(topics, records.schema, F.col("batch") > last_sent_id))
            StoragePath(self.spark, f"{marker_dir}/{batch_id}").touch()

    def read(
        self,
        topics: Sequence[str],
        schema: StructType | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read this producer's records from ``topics``, or from all topics if it is empty.

        The ``where`` predicate may reference the ``batch`` column.
        """
        schema_ddl = (
            SCHEMAS[RECORDS_TABLE] if schema is None else schema.toNullable().toDDL()
        )
        stored_schema = f"{schema_ddl}, producer string, batch bigint"
        df = read_output(self.spark, self.folder, RECORDS_TABLE, stored_schema)
        records = df.filter(F.col("producer") == self.name)
        records = records.filter(F.col("topic").isin(*topics)) if topics else records
        return (records if where is None else records.filter(where)).drop(
            "producer", "batch"
        )

    def _send(self, records: DataFrame) -> None:
        for chunk in _split_by_offset_range(records):
            send_to_kafka(to_kafka(chunk), self.broker)

    def _topic_folders(self) -> list[str]:
        return [
            name for name in self._location("").names() if name.startswith("topic=")
        ]

    def _location(self, subpath: str) -> StoragePath:
        return StoragePath(
            self.spark, f"{table_path(self.folder, RECORDS_TABLE)}/{subpath}"
        )


def send_to_kafka(rows: DataFrame, broker: str) -> None:
    servers = broker.removeprefix(_KAFKA_SCHEME)
    rows.write.format("kafka").option("kafka.bootstrap.servers", servers).save()


def kafka_source_options(
    location: str, topics: Sequence[str] | None, records_per_batch: int | None = None
) -> dict[str, str]:
    limit = (
        {}
        if records_per_batch is None
        else {"maxOffsetsPerTrigger": str(records_per_batch)}
    )
    return {
        "kafka.bootstrap.servers": location.removeprefix(_KAFKA_SCHEME),
        "subscribe": ",".join(
            topics or (NEW_MESSAGES, *POLICY_TOPICS, *MODERATED_TOPICS)
        ),
        "startingOffsets": "earliest",
        **limit,
    }


def from_kafka(rows: DataFrame) -> DataFrame:
    """Convert rows from Spark's Kafka source to topic records."""
    return rows.select(
        "topic", "partition", "offset", "timestamp", "key", "value"
    ).toDF(*RECORD_COLUMNS)


def to_kafka(records: DataFrame) -> DataFrame:
    """Convert topic records to Kafka sink rows; a quarantine ``reason`` becomes a header.

    Records with the same key are sent by one task, in offset order. Null keys need no ordering.
    """
    reason = F.col("reason") if "reason" in records.columns else F.lit(None)
    header = F.struct(
        F.lit("reason").alias("key"), reason.cast("binary").alias("value")
    )
    return (
        records.repartition(
            "key_bytes", F.when(F.isnull("key_bytes"), F.col("record_offset"))
        )
        .sortWithinPartitions("record_offset")
        .select(
            "topic",
            F.col("key_bytes").alias("key"),
            F.col("value_bytes").alias("value"),
            F.when(reason.isNotNull(), F.array(header)).alias("headers"),
        )
    )


def _split_by_offset_range(records: DataFrame) -> Iterator[DataFrame]:
    """Yield bounded chunks of records in offset order, to limit the task size for a hot key."""
    num_chunks = ceil(records.count() / RECORDS_PER_SEND)
    offset = F.col("record_offset")
    if num_chunks > 1:
        quantiles = [n / num_chunks for n in range(1, num_chunks)]
        (bounds,) = records.agg(
            F.approx_percentile(offset, quantiles, 100 * num_chunks)
        ).first()
        remaining = records
        for bound in sorted(set(bounds)):
            yield remaining.filter(offset <= bound)
            remaining = records.filter(offset > bound)
        records = remaining
    yield records
