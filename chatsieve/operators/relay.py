"""Service stages that transform decoded records into output records for publishing."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.masking import mask_words
from chatsieve.operators.moderation import NULL_CONTENT
from chatsieve.operators.policy import Rules
from chatsieve.operators.records import forward_messages, is_accepted
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources import topics


def moderate_records(
    decoded: DataFrame, block_rules: Rules, word_rules: Rules
) -> DataFrame:
    """Block and mask new-message records.

    Valid records are routed unmasked to the blocked or unblocked topic. Unblocked records are
    also masked and routed to the processed topic, or quarantined if their content is null.
    """
    is_valid = F.col("good")
    is_blocked = F.col("blocked")
    decoded = _prepare_for_policy(decoded, block_rules, word_rules).withColumn(
        "good", is_accepted()
    )
    flagged = flag_blocked(
        decoded, block_rules, topics.POSITION, by_id=not word_rules.table.fits_broadcast
    )
    validated = _reject_null_content(flagged, is_valid & ~is_blocked)
    is_deliverable = is_accepted() & ~is_blocked
    return forward_messages(
        mask_words(
            validated, word_rules, topics.POSITION, only=is_deliverable, source=decoded
        ),
        {
            topics.BLOCKED_MESSAGES: is_valid & is_blocked,
            topics.UNBLOCKED_MESSAGES: is_valid & ~is_blocked,
            topics.PROCESSED_MESSAGES: is_deliverable,
        },
    )


def block_records(decoded: DataFrame, block_rules: Rules) -> DataFrame:
    """Route new-message records to the blocked or unblocked topic, allowing null content."""
    flagged = flag_blocked(
        _prepare_for_policy(decoded, block_rules), block_rules, topics.POSITION
    )
    return forward_messages(
        flagged,
        {
            topics.BLOCKED_MESSAGES: is_accepted() & F.col("blocked"),
            topics.UNBLOCKED_MESSAGES: is_accepted() & ~F.col("blocked"),
        },
    )


def mask_records(decoded: DataFrame, word_rules: Rules) -> DataFrame:
    """Mask unblocked-message records for the processed topic; quarantine any with null content."""
    validated = _reject_null_content(
        _prepare_for_policy(decoded, word_rules), is_accepted()
    )
    masked = mask_words(validated, word_rules, topics.POSITION, only=is_accepted())
    return forward_messages(masked, {topics.PROCESSED_MESSAGES: is_accepted()})


def fail_on_bad_record(records: DataFrame) -> DataFrame:
    """Add an assertion that fails the write, publishing nothing, if any record is quarantined."""
    template = "%s: partition %d, offset %d is %s"
    error_msg = F.format_string(template, "topic", *topics.POSITION, "reason")
    return records.withColumn(
        "reason", F.assert_true(F.isnull("reason"), error_msg).cast("string")
    )


def _prepare_for_policy(decoded: DataFrame, *rule_sets: Rules) -> DataFrame:
    """Checkpoint when rules are too large to broadcast, so the extra scans do not decode again."""
    return (
        decoded
        if all(rules.table.fits_broadcast for rules in rule_sets)
        else checkpoint_rows(decoded)
    )


def _reject_null_content(decoded: DataFrame, requires_content: Column) -> DataFrame:
    null_content_reason = F.when(
        requires_content & F.col("content").isNull(), NULL_CONTENT
    )
    return decoded.withColumn("reason", F.coalesce("reason", null_content_reason))
