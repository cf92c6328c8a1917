"""The moderation service as three concurrent streaming queries, one per input topic.

The two policy queries commit to the policy stores independently. The message query reads the
latest committed versions at the start of each batch, so a slow or idle policy topic never delays
messages. Those versions are recorded before any output is written, which makes retries
deterministic and leaves an audit trail of the policy each batch used.
"""

import time
from functools import partial

from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from chatsieve.jobs.backfill import read_routed
from chatsieve.operators.policy import Clock
from chatsieve.operators.records import accepted, get_dead_letters, decode_records
from chatsieve.operators.relay import fail_on_bad_record, moderate_records
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources import topics
from chatsieve.streaming.memory import PolicyState, SeenPositions
from chatsieve.streaming.runner import BACKLOG, BatchHandler, Pace, StreamJob


class LiveService:
    """The live moderation service. Use it as a context manager to start and stop its queries."""

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        output_dir: str | None = None,
        state_dir: str | None = None,
        interval_seconds: int = 1,
        broker: str | None = None,
        strict: bool = False,
        records_per_batch: int | None = None,
    ):
        pace = Pace(
            interval_seconds=interval_seconds, records_per_batch=records_per_batch
        )
        self._job = StreamJob(
            spark, "stream_moderate_live", output_dir, state_dir, pace
        )
        self._source = source
        self._producer = self._job.producer(broker)
        self._strict = strict
        self._policy = PolicyState(self._job, Clock.SNAPSHOT)
        self._policy.blocks.keep_from = self._policy.words.keep_from = -1
        self._queries: list[StreamingQuery] = []
        self.policy_versions = self._job.state(
            "policy_versions", "batch bigint, blocks bigint, words bigint", ["batch"]
        )

    def __enter__(self) -> "LiveService":
        """Process the policy backlog before starting the message query."""
        try:
            self._follow_policy(BACKLOG)
            for bootstrap_query in self._queries:
                bootstrap_query.awaitTermination()
            self._queries.clear()
            self._follow(topics.NEW_MESSAGES, self._moderate, self._job.pace)
            self._follow_policy(self._job.pace)
        except BaseException:
            self.__exit__()
            raise
        return self

    def __exit__(self, *exc_info: object) -> None:
        while self._queries:
            self._queries.pop().stop()

    def catch_up(self) -> None:
        """Wait for each query to process all available input. May block forever on a busy topic."""
        for query in self._queries:
            query.processAllAvailable()

    def serve(self) -> None:
        """Run until one of the queries stops; if it failed, raise its error."""
        while all(query.isActive for query in self._queries):
            time.sleep(1)
        for query in self._queries:
            if query.exception() is not None:
                raise query.exception()

    def routed(self) -> DataFrame:
        """Return each message published so far with its final destination topic."""
        return read_routed(self._producer)

    def _follow(self, topic: str, process_decoded: BatchHandler, pace: Pace) -> None:
        seen_offsets = SeenPositions(self._job, f"positions_{topic}")

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            unseen = seen_offsets.take_new(batch_df, batch_id)
            records = (
                unseen.updates if topic in topics.POLICY_TOPICS else unseen.messages
            )
            process_decoded(decode_records(records, topic), batch_id)

        if topic in topics.POLICY_TOPICS:
            stream = topics.stream_topics(self._job.spark, self._source, [topic])
        else:
            stream = self._job.topic(self._source, topic)
        self._queries.append(self._job.start(stream, process_batch, topic, pace))

    def _follow_policy(self, pace: Pace) -> None:
        for topic in topics.POLICY_TOPICS:
            self._follow(topic, partial(self._learn, topic), pace)

    def _learn(self, topic: str, decoded: DataFrame, batch_id: int) -> None:
        updates = checkpoint_rows(decoded)
        if topic == topics.BLOCK_LISTS:
            self._policy.learn_blocks(accepted(updates, topic), batch_id)
        else:
            self._policy.learn_words(accepted(updates, topic), batch_id)
        self._publish(
            get_dead_letters(updates), topics.get_quarantine_topics(topic), batch_id
        )

    def _moderate(self, messages: DataFrame, batch_id: int) -> None:
        versions = self._versions_for(batch_id)
        self._policy.blocks.keep_from = versions.blocks
        self._policy.words.keep_from = versions.words
        blocks = self._policy.blocks_for(messages, versions.blocks)
        words = self._policy.words_for(messages, versions.words)
        sink_topics = [
            *topics.MODERATED_TOPICS,
            *topics.get_quarantine_topics(topics.NEW_MESSAGES),
        ]
        self._publish(moderate_records(messages, blocks, words), sink_topics, batch_id)

    def _publish(
        self, records: DataFrame, sink_topics: list[str], batch_id: int
    ) -> None:
        output_df = fail_on_bad_record(records) if self._strict else records
        self._producer.write(output_df, sink_topics, batch_id)

    def _versions_for(self, batch_id: int) -> Row:
        """Pin and return the latest policy versions; a retry reuses those pinned for its batch."""
        latest_versions = self._job.spark.range(
            batch_id, batch_id + 1, numPartitions=1
        ).select(
            F.col("id").alias("batch"),
            F.lit(self._policy.blocks.latest_version()).cast("bigint").alias("blocks"),
            F.lit(self._policy.words.latest_version()).cast("bigint").alias("words"),
        )
        self.policy_versions.commit(batch_id, latest_versions)
        return self.policy_versions.read().filter(F.col("batch") == batch_id).first()


def stream_moderate_live(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    state_dir: str | None = None,
    *,
    keep_running: bool = False,
    strict: bool = False,
    records_per_batch: int | None = None,
    broker: str | None = None,
) -> DataFrame:
    """Run the live service until it has caught up, or with ``keep_running`` until it is stopped.

    With ``strict``, an invalid record on any topic fails the service before its batch is published.
    """
    interval_seconds = 1 if keep_running else 0
    options = interval_seconds, broker, strict, records_per_batch
    with LiveService(spark, data_dir, output_dir, state_dir, *options) as service:
        if keep_running:
            service.serve()
        else:
            service.catch_up()
    return service.routed()
