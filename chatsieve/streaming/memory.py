"""Streaming state persisted across batches and restarts: policy rules and processed offsets."""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.operators.masking import explode_tokens
from chatsieve.operators.policy import (
    BLOCK_PAIR,
    Clock,
    Rules,
    banned_words,
    block_pairs,
)
from chatsieve.plans.lookups import Lookup, get_broadcast_limit
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.store import VersionedStore
from chatsieve.sources.topics import POLICY_TOPICS
from chatsieve.streaming.runner import StreamJob

# Approximate ratio of a policy's in-memory size to its Parquet size. Only affects read strategy.
_BYTES_PER_STORED_BYTE = 4


class PolicyState:
    """The block pairs and banned words seen by a stream, each with its earliest effective time.

    A batch's updates are committed before its messages are moderated. Effective times prevent an
    update from applying to earlier messages, so results do not depend on batch boundaries.
    """

    def __init__(self, job: StreamJob, clock: Clock):
        self._spark = job.spark
        self._clock = clock
        self._prepared: dict[VersionedStore, tuple[int, Rules]] = {}
        pair_schema = "record_key string, blocked_user string, since bigint"
        self.blocks = job.state("block_pairs", pair_schema, BLOCK_PAIR, F.min)
        self.words = job.state(
            "banned_words", "word string, since bigint", ["word"], F.min
        )

    def learn_blocks(self, block_updates: DataFrame, version: int) -> None:
        self.blocks.commit(version, block_pairs(block_updates, self._clock))

    def learn_words(self, word_updates: DataFrame, version: int) -> None:
        self.words.commit(version, banned_words(word_updates, self._clock))

    def blocks_for(self, messages: DataFrame, version: int) -> Rules:
        pairs = messages.select("record_key", fold_case("sender").alias("blocked_user"))
        return self._rules(self.blocks, version, pairs)

    def words_for(self, messages: DataFrame, version: int) -> Rules:
        words = explode_tokens(messages.select("content")).select("word")
        return self._rules(self.words, version, words)

    def _rules(
        self, store: VersionedStore, version: int, lookup_keys: DataFrame
    ) -> Rules:
        """Load all rules of a small policy, or only those matching ``lookup_keys`` of a large one.

        A small policy is cached and reloaded only when it changes.
        """
        if store.size(version) * _BYTES_PER_STORED_BYTE > get_broadcast_limit(
            self._spark
        ):
            return Rules.of(store.read(version, lookup_keys), self._clock)
        latest_version = store.latest_version(version)
        if store not in self._prepared or self._prepared[store][0] != latest_version:
            self._prepared[store] = (
                latest_version,
                Rules.of(store.read(version), self._clock),
            )
        return self._prepared[store][1]


class NewRecords(NamedTuple):
    """A batch's new records: ``updates`` from policy topics and ``messages`` from other topics."""

    updates: DataFrame
    messages: DataFrame


class SeenPositions:
    """Tracks processed topic offsets to deduplicate records captured more than once.

    A duplicate can arrive at any time, so offsets never expire. They are nearly consecutive and
    are stored as one 64-bit bitmap per span, whereas ``dropDuplicates`` would store a row for each.
    """

    _SPAN = ["topic", "partition_id", "span"]

    def __init__(self, job: StreamJob, name: str = "positions"):
        schema = "topic string, partition_id int, span bigint, seen bigint"
        self._store = job.state(name, schema, self._SPAN, F.bit_or)

    def take_new(self, records: DataFrame, batch_id: int) -> NewRecords:
        """Store a batch's offsets and return the distinct records not seen in earlier batches.

        Filters are not pushed down to the source, so every use of a batch rescans all of it. One
        pass therefore builds a summary with a row per distinct update and per span of messages.
        Only the messages themselves need a second pass.
        """
        records_with_span = records.withColumn("span", F.shiftright("record_offset", 6))
        is_update = F.col("topic").isin(*POLICY_TOPICS)
        non_key_columns = [name for name in records.columns if name not in self._SPAN]
        update_columns = (
            F.when(is_update, F.col(name)).alias(name) for name in non_key_columns
        )
        bitmap = F.bit_or(_offset_bit()).alias("bits")
        summary_df = checkpoint_rows(
            records_with_span.groupBy(*self._SPAN, *update_columns).agg(bitmap)
        )
        spans = summary_df.groupBy(*self._SPAN).agg(F.bit_or("bits").alias("seen"))
        previous_spans = self._seen_before(batch_id, spans)
        self._store.commit(batch_id, spans)

        def filter_unseen(df: DataFrame) -> DataFrame:
            is_new = F.coalesce("seen", F.lit(0)).bitwiseAND(_offset_bit()) == 0
            return (
                df.join(previous_spans, self._SPAN, "left")
                .filter(is_new)
                .select(*records.columns)
            )

        updates = summary_df.filter(is_update)
        messages = records_with_span.filter(~is_update).distinct()
        return NewRecords(filter_unseen(updates), filter_unseen(messages))

    def _seen_before(self, batch_id: int, spans: DataFrame) -> DataFrame:
        """Read earlier batches' bitmaps for these spans: few rows, unless a topic is replayed."""
        if self._store.latest_version(batch_id - 1) < 0:
            return self._store.read(batch_id - 1)
        previous_spans = self._store.read(
            batch_id - 1, spans.select(*self._SPAN), _span_range_filter(spans)
        )
        return Lookup.of(previous_spans).join_side


def _span_range_filter(spans: DataFrame) -> Column:
    """Build a scan filter for the batch's span range in each topic. Assumes few topics."""
    condition = F.lit(False)
    for topic, min_span, max_span in (
        spans.groupBy("topic").agg(F.min("span"), F.max("span")).collect()
    ):
        condition |= (F.col("topic") == topic) & F.col("span").between(
            min_span, max_span
        )
    return condition


def _offset_bit() -> Column:
    return F.expr("shiftleft(1L, int(record_offset & 63))")
