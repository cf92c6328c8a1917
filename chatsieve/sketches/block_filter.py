"""A Bloom filter over all block pairs, so that only candidate messages need the exact lookup.

The filter is a table. Each pair sets a few bits within one 64-bit word, and words are stored in
fixed-size shards. It is therefore built by aggregation, never held whole in one task, and probed
with a single join. It stays small enough to broadcast far longer than the block lists do.
"""

from dataclasses import dataclass
from functools import reduce
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.text import fold_case
from chatsieve.operators.policy import BLOCK_PAIR, explode_block_lists
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_with_metrics, new_scratch_dir
from chatsieve.sources.tables import read_output, read_table, write_table

FILTER_TABLE = "block_filter"

# These settings give a false positive rate of about 0.2%.
_BITS_PER_PAIR = 20
_BITS_SET_PER_PAIR = 7
_WORDS_PER_SHARD = 32


@dataclass(frozen=True)
class BlockFilter:
    """A Bloom filter of ``shard_count`` shards, with a ``(shard, words)`` row per non-empty one."""

    shards: DataFrame
    shard_count: int

    @classmethod
    def build(cls, block_updates: DataFrame) -> "BlockFilter":
        hashes, metrics = checkpoint_with_metrics(
            explode_block_lists(block_updates)
            .select(F.xxhash64(*BLOCK_PAIR).alias("hash"))
            .distinct(),
            pairs=F.count("*"),
        )
        shard_count = max(
            1, ceil(metrics["pairs"] * _BITS_PER_PAIR / (64 * _WORDS_PER_SHARD))
        )
        slots = F.sequence(F.lit(0), F.lit(_WORDS_PER_SHARD - 1))
        words = F.transform(
            slots, lambda slot: F.coalesce(F.col("filled")[slot], F.lit(0))
        )
        shards = (
            hashes.withColumns(_bloom_position(F.col("hash"), shard_count))
            .groupBy("shard", "slot")
            .agg(F.bit_or("bits").alias("bits"))
            .groupBy("shard")
            .agg(
                F.map_from_entries(F.collect_list(F.struct("slot", "bits"))).alias(
                    "filled"
                )
            )
            .select("shard", words.alias("words"))
        )
        return cls(shards, shard_count)

    @classmethod
    def load(cls, spark: SparkSession, output_dir: str) -> "BlockFilter":
        schema = "shard bigint, words array<bigint>, shard_count bigint"
        filter_table = read_output(spark, output_dir, FILTER_TABLE, schema)
        first_row = filter_table.select("shard_count").first()
        return cls(
            filter_table.drop("shard_count"), first_row.shard_count if first_row else 1
        )

    def save(self, output_dir: str) -> None:
        filter_table = self.shards.withColumn(
            "shard_count", F.lit(self.shard_count).cast("bigint")
        )
        write_table(filter_table, output_dir, FILTER_TABLE)

    def suspects(self, messages: DataFrame) -> DataFrame:
        """Return messages that may be blocked, with rare false positives and no false negatives."""
        pair_hash = F.xxhash64("record_key", fold_case("sender"))
        with_positions = (
            messages.dropna(subset=["record_key", "sender"])
            .select("*", evaluate_once(pair_hash, "hash"))
            .withColumns(_bloom_position(F.col("hash"), self.shard_count))
        )
        all_bits_set = F.get("words", "slot").bitwiseAND(F.col("bits")) == F.col("bits")
        probed = lookup_join(with_positions, self.shards, ["shard"])
        return probed.filter(all_bits_set).select(*messages.columns)


def approx_block_filter(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write a Bloom filter of all block lists to ``block_filter`` and return matching messages."""
    output_dir = output_dir or new_scratch_dir(spark, "approx_block_filter")
    BlockFilter.build(read_table(spark, data_dir, "block_updates")).save(output_dir)
    messages = read_table(spark, data_dir, "messages").select(
        "seq", "record_key", "sender"
    )
    return BlockFilter.load(spark, output_dir).suspects(messages)


def _bloom_position(pair_hash: Column, shard_count: int) -> dict[str, Column]:
    """Map a pair's hash to its shard, its word index in that shard, and its bitmask."""
    one = F.lit(1).cast("bigint")
    bitmasks = (
        F.call_function(
            "shiftleft", one, F.pmod(F.hash(pair_hash, F.lit(i)), F.lit(64))
        )
        for i in range(_BITS_SET_PER_PAIR)
    )
    return {
        "shard": F.pmod(F.shiftright(pair_hash, 8), F.lit(shard_count)),
        "slot": F.pmod(pair_hash, F.lit(_WORDS_PER_SHARD)).cast("int"),
        "bits": reduce(lambda a, b: a.bitwiseOR(b), bitmasks),
    }
