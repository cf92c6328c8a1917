"""Lookup joins that handle any lookup table size and skewed join keys.

Block lists and dictionaries grow with the service, so none is assumed to be small. Each lookup
table is measured first. If it fits the limit, it is broadcast to avoid shuffling the large side.
Otherwise both sides are shuffled, and hot keys are salted to spread them across tasks.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from functools import cached_property

from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType

from chatsieve.plans.scratch import checkpoint_rows, checkpoint_with_metrics

BROADCAST_LIMIT_SETTING = "spark.chatsieve.broadcastLimitBytes"
DEFAULT_BROADCAST_LIMIT = 64 * 1024 * 1024

_ROW_OVERHEAD_BYTES = 32
_SAMPLE_FRACTION = 0.01
_MAX_HOT_KEYS = 500_000
_SALTS_PER_TASK = 4


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum broadcast size in bytes, or -1 if broadcast joins are disabled."""
    if spark.conf.get("spark.sql.autoBroadcastJoinThreshold").startswith("-"):
        return -1
    return int(spark.conf.get(BROADCAST_LIMIT_SETTING, str(DEFAULT_BROADCAST_LIMIT)))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def total_bytes(table: DataFrame) -> Column:
    """Return an aggregate that estimates the in-memory size of a table of scalars and arrays."""
    column_sizes = (
        _estimate_bytes(F.col(field.name), field.dataType) for field in table.schema
    )
    return F.zeroifnull(
        F.sum(sum(column_sizes, F.lit(_ROW_OVERHEAD_BYTES).cast("bigint")))
    )


@dataclass(frozen=True)
class Lookup:
    """A materialized lookup table with size statistics, reusable across joins.

    ``count`` and ``bytes`` are either measured values or upper bounds.
    """

    rows: DataFrame
    count: int
    bytes: int

    @classmethod
    def of(cls, table: DataFrame) -> "Lookup":
        """Checkpoint ``table`` and measure its size in the same pass."""
        df, metrics = checkpoint_with_metrics(
            table, count=F.count("*"), bytes=total_bytes(table)
        )
        return cls(df, metrics["count"], metrics["bytes"])

    def renamed(self, *columns: str) -> "Lookup":
        return Lookup(self.rows.toDF(*columns), self.count, self.bytes)

    @property
    def fits_broadcast(self) -> bool:
        return self.bytes <= get_broadcast_limit(self.rows.sparkSession)

    @property
    def join_side(self) -> DataFrame:
        """The rows with a broadcast or sort-merge join hint, depending on their size."""
        return self.rows.hint("broadcast" if self.fits_broadcast else "merge")

    @cached_property
    def arrow_broadcast(self) -> Broadcast:
        """The rows broadcast as a sorted Arrow table. They must fit the broadcast limit."""
        if not self.fits_broadcast:
            raise ValueError(f"A table of {self.bytes} bytes is too large to broadcast")
        table = self.rows.toArrow().sort_by(
            [(name, "ascending") for name in self.rows.columns]
        )
        return self.rows.sparkSession.sparkContext.broadcast(table.combine_chunks())


def lookup_join(
    facts: DataFrame,
    table: DataFrame | Lookup,
    on: Sequence[str],
    how: str = "inner",
    spread_by: Sequence[str] = ("seq",),
    sample: DataFrame | None = None,
) -> DataFrame:
    """Join ``facts`` to a table with one row per key; ``how`` is inner, left, semi or anti.

    ``spread_by`` names columns of ``facts`` that vary within a join key. Hot keys are salted with
    a hash of these columns rather than a random number, so task retries are deterministic.

    Hot keys are detected from a sample, which affects partitioning but never the join result.
    If ``facts`` is expensive to compute, apply the same transformations to ``sample_rows`` of its
    source and pass the result as ``sample``.
    """
    lookup = table if isinstance(table, Lookup) else Lookup.of(table)
    on = list(on)
    if lookup.fits_broadcast:
        return facts.join(lookup.join_side, on, how)

    cast_keys = (F.col(name).try_cast(lookup.rows.schema[name].dataType) for name in on)
    key_hash = F.xxhash64(*cast_keys).alias("_key_hash")
    hot_keys = _find_hot_keys(
        (sample_rows(facts) if sample is None else sample).select(key_hash)
    )
    if how in ("inner", "semi"):
        hot_keys = _clear_unmatched_salts(hot_keys, lookup.rows.select(key_hash))
    # The limit is never reached; it only caps Spark's size estimate. Without it, Spark multiplies
    # the sizes of both sides, and in iterative joins the estimate grows until planning stalls.
    salt_overrides = F.broadcast(
        hot_keys.filter(F.col("_salts") != 1).limit(_MAX_HOT_KEYS)
    )
    num_salts = F.coalesce("_salts", F.lit(1))

    def with_salt(df: DataFrame, salt: Column) -> DataFrame:
        joined = df.select("*", key_hash).join(salt_overrides, "_key_hash", "left")
        return joined.filter(num_salts > 0).select(*df.columns, salt.alias("_salt"))

    salted_facts = with_salt(
        facts, F.pmod(F.hash(*spread_by), F.greatest(num_salts, F.lit(1)))
    )
    salted_lookup = with_salt(
        lookup.rows, F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    return salted_facts.join(salted_lookup.hint("merge"), [*on, "_salt"], how).drop(
        "_salt"
    )


def sample_rows(df: DataFrame) -> DataFrame:
    return df.sample(_SAMPLE_FRACTION, seed=0)


def _find_hot_keys(sampled_hashes: DataFrame) -> DataFrame:
    """Return the hot key hashes with the number of salts each needs to avoid skew.

    A key is hot if it accounts for more than ``1 / _MAX_HOT_KEYS`` of the sample. There are
    therefore always fewer than ``_MAX_HOT_KEYS`` of them, so the result is safe to broadcast.
    """
    counts, metrics = checkpoint_with_metrics(
        sampled_hashes.groupBy("_key_hash").count(), size=F.sum("count")
    )
    share = F.col("count") / (metrics["size"] or 1)
    num_salts = F.ceil(
        share * _SALTS_PER_TASK * get_shuffle_partitions(counts.sparkSession)
    ).cast("int")
    hot_keys = counts.filter(share > 1 / _MAX_HOT_KEYS)
    return hot_keys.select("_key_hash", num_salts.alias("_salts"))


def _clear_unmatched_salts(hot_keys: DataFrame, lookup_hashes: DataFrame) -> DataFrame:
    """Set the salt count to 0 for hot keys missing from the lookup, so their rows are dropped.

    Most tokens in any text are a few common words that are not banned. This filters them out
    before the shuffle even when the dictionary is too large to broadcast.
    """
    matched_keys = lookup_hashes.join(F.broadcast(hot_keys), "_key_hash")
    return checkpoint_rows(
        matched_keys.unionByName(hot_keys.withColumn("_salts", F.lit(0)))
        .groupBy("_key_hash")
        .agg(F.max("_salts").alias("_salts"))
    )


def _estimate_bytes(value: Column, data_type: DataType) -> Column:
    """Estimate a value's size in a row: 8 bytes plus any variable-length payload."""
    if isinstance(data_type, (StringType, BinaryType)):
        return F.coalesce(F.octet_length(value), F.lit(0)) + 8
    if isinstance(data_type, ArrayType):
        payload_bytes = F.aggregate(
            value,
            F.lit(0),
            lambda acc, x: acc + _estimate_bytes(x, data_type.elementType),
        )
        return F.coalesce(payload_bytes, F.lit(0)) + 8
    return F.lit(8)
