"""Automatic blocking: a receiver blocks the sender of a delivered message with too many masks."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import count_masks, fold_case
from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.moderation import BLOCKED, is_delivered
from chatsieve.operators.policy import BLOCK_PAIR, Clock, Rules
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_with_metrics

# A delivered message with more masks than this triggers an automatic block.
MAX_ALLOWED_MASKS = 2


def offends(content_col: str = "content") -> Column:
    """Return whether a message would trigger an automatic block of its sender if delivered.

    Masks typed by the sender also count, since the receiver cannot tell them from masked words.
    """
    exceeds_limit = F.coalesce(
        count_masks(content_col) > MAX_ALLOWED_MASKS, F.lit(False)
    )
    return F.col("receiver").isNotNull() & exceeds_limit


def to_block_updates(violations: DataFrame) -> DataFrame:
    """Convert each offending message to the block-list update it triggers."""
    return violations.select(
        "seq",
        "ts",
        F.col("receiver").alias("record_key"),
        F.col("receiver").alias("user_name"),
        F.array("sender").alias("blocked_users"),
    )


def apply_feedback(provisional: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Apply the blocks these messages trigger; return the updated messages and the new blocks.

    ``provisional`` holds each message's ``outcome`` under all other blocks and its ``offends``
    flag. It is scanned more than once. The updated messages gain a ``triggers_block`` column.
    """
    is_violation = is_delivered() & F.col("offends")
    new_blocks = Rules.of(
        _derive_automatic_blocks(provisional.filter(is_violation)), Clock.ARRIVAL
    )
    final_outcomes = (
        flag_blocked(provisional, new_blocks)
        .withColumn(
            "outcome", F.when(F.col("blocked"), BLOCKED).otherwise(F.col("outcome"))
        )
        .withColumn("triggers_block", is_violation)
    )
    return final_outcomes, new_blocks.table.rows


def _derive_automatic_blocks(violations: DataFrame) -> DataFrame:
    """Derive the block pairs that result when each delivered violation blocks later messages.

    ``violations`` are offending messages not covered by any other block. Usually a message is
    checked against the same block list it would update, so each pair's first violation creates
    the block. A misrouted message is checked against one list but updates another, so its
    delivery can depend on a chain of earlier misrouted messages. These are resolved by
    fixed-point iteration on the delivered set. A message depends only on earlier ones, so every
    iteration resolves at least the earliest unresolved message of each sender.
    """
    is_misrouted = F.coalesce(F.col("record_key") != F.col("receiver"), F.lit(False))
    # Keep only the first violation per route: if it is blocked, so are the later ones.
    routes, route_metrics = checkpoint_with_metrics(
        violations.groupBy(
            "record_key", "receiver", fold_case("sender").alias("blocked_user")
        ).agg(F.min("seq").alias("seq")),
        misrouted=F.count_if(is_misrouted),
    )
    direct = routes.filter(~is_misrouted)
    misrouted = routes.filter(is_misrouted)
    delivered = misrouted
    previous_count = route_metrics["misrouted"]
    while route_metrics["misrouted"]:
        joined = lookup_join(
            misrouted, _get_earliest_blocks(direct, delivered), BLOCK_PAIR, "left"
        )
        is_blocked = F.coalesce(F.col("since") < F.col("seq"), F.lit(False))
        delivered, metrics = checkpoint_with_metrics(
            joined.filter(~is_blocked).drop("since"), count=F.count("*")
        )
        # Iterations alternate between supersets and subsets, so equal counts imply convergence.
        if metrics["count"] == previous_count:
            break
        previous_count = metrics["count"]
    return _get_earliest_blocks(direct, delivered)


def _get_earliest_blocks(direct: DataFrame, misrouted: DataFrame) -> DataFrame:
    return (
        direct.unionByName(misrouted)
        .groupBy(F.col("receiver").alias("record_key"), "blocked_user")
        .agg(F.min("seq").alias("since"))
    )
