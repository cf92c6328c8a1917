"""End-to-end moderation: reject, block, or mask and deliver each message."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.policy import Rules

REJECTED = "rejected"
BLOCKED = "blocked"
DELIVERED = "delivered"
OUTCOMES = (REJECTED, BLOCKED, DELIVERED)

NULL_SENDER = "null_sender"
NULL_CONTENT = "null_content"


def is_delivered() -> Column:
    return F.col("outcome") == DELIVERED


def route_messages(
    messages: DataFrame,
    block_rules: Rules,
    id_cols: Sequence[str] = ("seq",),
    *,
    by_id: bool = False
) -> DataFrame:
    """Recompute ``blocked`` and add the ``outcome`` and rejection ``reason``.

    The block-list check requires a sender, but only masking requires content. A blocked message
    with null content is therefore blocked rather than rejected.
    """
    is_blocked = F.col("blocked")
    reason = F.when(F.col("sender").isNull(), NULL_SENDER).when(
        ~is_blocked & F.col("content").isNull(), NULL_CONTENT
    )
    outcome = (
        F.when(is_blocked, BLOCKED)
        .when(reason.isNotNull(), REJECTED)
        .otherwise(DELIVERED)
    )
    flagged = flag_blocked(messages, block_rules, id_cols, by_id=by_id)
    return flagged.withColumns({"outcome": outcome, "reason": reason})


def moderate_messages(
    messages: DataFrame,
    block_rules: Rules,
    word_rules: Rules,
    id_cols: Sequence[str] = ("seq",),
) -> DataFrame:
    """Route all messages and mask the delivered ones, returning one row per input row.

    ``content`` is masked only if the message is delivered, and ``hits`` is 0 otherwise.
    ``original_content`` preserves the unmasked text.
    """
    routed = route_messages(
        messages, block_rules, id_cols, by_id=not word_rules.table.fits_broadcast
    )
    masked = mask_words(
        routed, word_rules, id_cols, only=is_delivered(), source=messages
    )
    return masked.withColumns(
        {
            "original_content": F.col("content"),
            "content": F.coalesce("masked_content", "content"),
        }
    ).drop("masked_content")


def outcome_counts() -> list[Column]:
    """Return aggregate expressions for the message count per outcome and the ``masked`` count."""
    per_outcome = [
        F.count_if(F.col("outcome") == name).alias(name) for name in OUTCOMES
    ]
    return [*per_outcome, F.count_if(F.col("hits") > 0).alias("masked")]
