"""Sending quotas: limit the total number of messages each account can send."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_with_metrics

SENT = "sent"
INVALID = "invalid"
OVER_QUOTA = "over_quota"


def quotas_to_credits(user_quotas: DataFrame) -> DataFrame:
    """Convert each quota to a ``credit`` for its case-sensitive ``sender``, floored at 0."""
    credit = F.greatest("quota", F.lit(0)).cast("bigint")
    return user_quotas.select(
        F.col("user_name").alias("sender"), credit.alias("credit")
    )


def apply_quotas(
    messages: DataFrame, credits: DataFrame, num_messages: int | None = None
) -> DataFrame:
    """Charge messages to their senders in ``seq`` order; add ``admitted`` and ``remaining``.

    A sender's initial balance is the sum of their ``credits``, or 0 if they have none. Credits
    and messages are unioned into a ledger with a running balance, so a skewed sender is never
    joined or sorted in a single task. Pass ``num_messages`` if the message count is known.
    """
    ledger = messages.unionByName(credits, allowMissingColumns=True)
    deltas = {"balance": F.coalesce("credit", F.lit(-1))}
    balances = with_preceding_aggregates(
        ledger, ["sender"], ["seq"], sums=deltas, most_rows=num_messages
    )
    return balances.filter(F.col("credit").isNull()).select(
        *messages.columns,
        (F.col("balance") > 0).alias("admitted"),
        F.greatest(F.col("balance") - 1, F.lit(0)).cast("int").alias("remaining"),
    )


def key_drafts_by_receiver(drafts: DataFrame) -> DataFrame:
    """Set ``record_key`` to the receiver and ``blocked`` to false, overwriting existing values."""
    return drafts.withColumns(
        {"record_key": F.col("receiver"), "blocked": F.lit(False)}
    )


def is_incomplete() -> Column:
    return (
        F.col("sender").isNull()
        | F.col("receiver").isNull()
        | F.col("content").isNull()
    )


def validate_drafts(drafts: DataFrame, user_quotas: DataFrame) -> DataFrame:
    """Key drafts by receiver and add their ``status``.

    A draft with a null sender, receiver or content is invalid and uses no quota. Each sender's
    last admitted ``seq`` is computed from only ``sender`` and ``seq`` to avoid sorting content.
    """
    attempts, metrics = checkpoint_with_metrics(
        drafts.filter(~is_incomplete()).select("sender", "seq"), count=F.count("*")
    )
    admitted = apply_quotas(
        attempts, quotas_to_credits(user_quotas), metrics["count"]
    ).filter("admitted")
    cutoffs = admitted.groupBy("sender").agg(F.max("seq").alias("cutoff"))
    status = F.when(is_incomplete(), INVALID).when(F.expr("seq <= cutoff"), SENT)
    return lookup_join(
        key_drafts_by_receiver(drafts), cutoffs, ["sender"], "left"
    ).select(*drafts.columns, status.otherwise(OVER_QUOTA).alias("status"))
