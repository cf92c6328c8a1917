"""Moderation policy: blocked users, banned words and when each rule took effect.

Both rule sets are append-only. Users cannot be unblocked, and lifting a ban does not unmask its
word, so only the first occurrence of each rule needs to be tracked.
"""

from dataclasses import dataclass
from enum import Enum

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case, user_id
from chatsieve.plans.lookups import Lookup

BLOCK_PAIR = ("record_key", "blocked_user")

_MAX_TICK = 2**63 - 1


class Clock(Enum):
    """Time semantics for rules: an update applies to messages with a greater tick."""

    SNAPSHOT = "all updates, whenever they came"
    ARRIVAL = "updates with a smaller seq"
    TIMESTAMP = "updates with an equal or earlier ts"

    def update_tick(self) -> Column:
        if self is Clock.SNAPSHOT:
            return F.lit(0).cast("bigint")
        return F.col("seq") if self is Clock.ARRIVAL else F.unix_micros("ts")

    def message_tick(self) -> Column:
        if self is Clock.SNAPSHOT:
            return F.lit(_MAX_TICK)
        return F.col("seq") if self is Clock.ARRIVAL else F.unix_micros("ts") + 1


@dataclass(frozen=True)
class Rules:
    """A lookup table of block pairs or banned words, each effective after its ``since`` tick."""

    table: Lookup
    clock: Clock

    @classmethod
    def of(cls, rules: DataFrame, clock: Clock) -> "Rules":
        return cls(Lookup.of(rules), clock)

    def in_force(self) -> Column:
        """Return whether a message joined to ``table`` matched a rule in effect at its tick."""
        return F.coalesce(F.col("since") < self.clock.message_tick(), F.lit(False))

    def as_of_today(self) -> "Rules":
        """Return the same rules as a snapshot that applies retroactively to all messages."""
        return Rules(self.table, Clock.SNAPSHOT)


def explode_block_lists(block_updates: DataFrame) -> DataFrame:
    """Explode block lists into rows of ``listed_as``, ``list_position`` and ``blocked_user``.

    ``blocked_user`` is the case-folded name. Null owners and names block nobody and are dropped.
    """
    other_cols = [name for name in block_updates.columns if name != "blocked_users"]
    return (
        block_updates.filter(F.col("record_key").isNotNull())
        .select(
            *other_cols,
            F.posexplode("blocked_users").alias("list_position", "listed_as")
        )
        .filter(F.col("listed_as").isNotNull())
        .withColumn("blocked_user", fold_case("listed_as"))
    )


def block_pairs(block_updates: DataFrame, clock: Clock = Clock.ARRIVAL) -> DataFrame:
    """Return ``since`` per case-sensitive owner (``record_key``) and case-folded ``blocked_user``.

    Blocks are stored as pairs rather than lists, so a large list never produces an oversized row.
    """
    since = F.min(clock.update_tick()).alias("since")
    return explode_block_lists(block_updates).groupBy(*BLOCK_PAIR).agg(since)


def user_blocks(block_updates: DataFrame) -> DataFrame:
    """Return case-folded (``owner``, ``blocked_user``) entries, without self-blocks or empty names."""
    return (
        explode_block_lists(block_updates)
        .select(user_id("record_key").alias("owner"), "blocked_user", "seq")
        .filter(
            (F.col("blocked_user") != "") & (F.col("owner") != F.col("blocked_user"))
        )
    )


def find_mutual_blocks(block_updates: DataFrame) -> DataFrame:
    """Find users who block each other (``user_a < user_b``), with each direction's first ``seq``."""
    user_cols = ("owner", "blocked_user")
    is_forward = F.col("owner") < F.col("blocked_user")
    return (
        user_blocks(block_updates)
        .groupBy(
            F.least(*user_cols).alias("user_a"), F.greatest(*user_cols).alias("user_b")
        )
        .agg(
            F.min(F.when(is_forward, F.col("seq"))).alias("a_seq"),
            F.min(F.when(~is_forward, F.col("seq"))).alias("b_seq"),
        )
        .dropna()
    )


def filter_bans(word_updates: DataFrame) -> DataFrame:
    """Return the updates that ban a non-empty word, with ``word`` case-folded."""
    return word_updates.filter(F.col("banned") & (F.col("word") != "")).withColumn(
        "word", fold_case("word")
    )


def banned_words(word_updates: DataFrame, clock: Clock = Clock.SNAPSHOT) -> DataFrame:
    """Return one row per case-folded ``word`` that was ever banned, with its ``since`` tick."""
    return (
        filter_bans(word_updates)
        .groupBy("word")
        .agg(F.min(clock.update_tick()).alias("since"))
    )


def build_block_rules(block_updates: DataFrame, clock: Clock = Clock.SNAPSHOT) -> Rules:
    return Rules.of(block_pairs(block_updates, clock), clock)


def build_word_rules(word_updates: DataFrame, clock: Clock = Clock.SNAPSHOT) -> Rules:
    return Rules.of(banned_words(word_updates, clock), clock)
