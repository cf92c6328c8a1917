"""Topic maintenance: compact policy topics and forward records to new topics."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.records import (
    TOPIC_PARTITIONS,
    accepted,
    get_dead_letters,
    decode_records,
)
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import (
    checkpoint_rows,
    checkpoint_with_metrics,
    new_scratch_dir,
)
from chatsieve.sources import topics
from chatsieve.sources.tables import require_distinct_dirs

_RECORD_KEY_COLUMNS = ["topic", *topics.POSITION]
_SOURCE_KEY_COLUMNS = ["topic", "source_partition", "source_offset"]
_HEX_COLUMN_EXPRS = ("hex(key_bytes) AS key_hex", "hex(value_bytes) AS value_hex")


def compact_policy_topics(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Copy the policy topics without redundant records to speed up cold starts.

    For each key in a partition, retain a word's first ban and latest flag, or an owner's first list
    and every list that adds an entry. Positions and bytes are preserved, so merged lists, latest
    flags and the set of words ever banned are unchanged. Invalid values are quarantined.
    """
    output_dir = output_dir or new_scratch_dir(spark, "compact_policy_topics")
    _require_separate_output_dir(spark, data_dir, output_dir)
    records = topics.read_topics(spark, data_dir, topics.POLICY_TOPICS).distinct()
    decoded = checkpoint_rows(decode_records(records, *topics.POLICY_TOPICS))
    retained = decoded.join(
        _get_retained_positions(decoded), _RECORD_KEY_COLUMNS, "semi"
    )
    producer = topics.Producer(spark, "compact_policy_topics", output_dir)
    producer.write(
        retained.select(*topics.RECORD_COLUMNS, "reason").union(
            get_dead_letters(decoded)
        ),
        [*topics.POLICY_TOPICS, *topics.get_quarantine_topics(*topics.POLICY_TOPICS)],
    )
    return producer.read(topics.POLICY_TOPICS).selectExpr(
        *_RECORD_KEY_COLUMNS, "ts", *_HEX_COLUMN_EXPRS
    )


def forward_topics(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    broker: str | None = None
) -> DataFrame:
    """Forward raw archived records to new topics and return their source and target positions.

    Records are hashed into three partitions by key, or by offset if the key is null. Target offsets
    are contiguous from 0 and follow source offset order, as do the output files. Each record keeps
    its source position, so later runs append only new records. The returned positions refer to
    the output directory; a ``broker`` assigns its own.
    """
    output_dir = output_dir or new_scratch_dir(spark, "forward_topics")
    _require_separate_output_dir(spark, data_dir, output_dir)
    partition_hash = F.when(F.isnull("key_bytes"), F.hash("record_offset")).otherwise(
        F.hash("key_bytes")
    )
    records = topics.read_topics(spark, data_dir).withColumns(
        {
            "source_partition": F.col("partition_id"),
            "source_offset": F.col("record_offset"),
            "partition_id": F.pmod(partition_hash, TOPIC_PARTITIONS),
        }
    )
    producer = topics.Producer(spark, "forward_topics", output_dir, broker)
    sent = producer.read((), records.schema)
    partition_cols = ["topic", "partition_id"]
    unsent, metrics = checkpoint_with_metrics(
        records.distinct().join(sent, _SOURCE_KEY_COLUMNS, "anti"), count=F.count("*")
    )
    order_cols = ["source_offset", "source_partition"]
    sum_exprs = {"ahead": F.lit(1)}
    ranked = with_preceding_aggregates(
        unsent, partition_cols, order_cols, sums=sum_exprs, most_rows=metrics["count"]
    )
    end_offsets = sent.groupBy(*partition_cols).agg(F.count("*").alias("end"))
    with_offsets = lookup_join(
        ranked, end_offsets, partition_cols, "left", spread_by=order_cols
    ).withColumn("record_offset", F.zeroifnull("end") + F.col("ahead"))
    producer.add_batch(
        with_offsets.select(*records.columns).orderBy(*_RECORD_KEY_COLUMNS)
    )
    return producer.read((), records.schema).selectExpr(
        "topic",
        "source_partition AS partition_id",
        "source_offset AS record_offset",
        "partition_id AS new_partition",
        "record_offset AS new_offset",
        "ts",
        *_HEX_COLUMN_EXPRS,
    )


def _get_retained_positions(decoded: DataFrame) -> DataFrame:
    key_cols = ["topic", "partition_id", "key_bytes"]
    offset = F.col("record_offset")
    retained_offsets = F.array(F.min(F.when(F.col("banned"), offset)), F.max(offset))
    flags = (
        accepted(decoded, topics.WORD_FLAGS)
        .groupBy(*key_cols)
        .agg(retained_offsets.alias("both"))
    )
    # Add an empty sentinel entry to every list so that an owner's first list is always retained.
    entries = F.transform(
        F.coalesce("blocked_users", F.array()), lambda name: F.array(name)
    )
    exploded = accepted(decoded, topics.BLOCK_LISTS).withColumn(
        "entry", F.explode(F.concat(entries, F.array(F.array())))
    )
    additions = exploded.groupBy(*key_cols, "entry").agg(
        F.min(offset).alias("record_offset")
    )
    return additions.select(*_RECORD_KEY_COLUMNS).union(
        flags.select(*key_cols[:2], F.explode("both"))
    )


def _require_separate_output_dir(
    spark: SparkSession, data_dir: str, output_dir: str
) -> None:
    if not topics.is_kafka(data_dir):
        require_distinct_dirs(spark, data_dir, output_dir)
