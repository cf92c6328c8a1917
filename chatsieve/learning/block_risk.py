"""Predict which senders a recipient is likely to block."""

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.functions.times import DAY, WEEK
from chatsieve.learning.models import fit_classifier, report_quality, with_probability
from chatsieve.operators.masking import mask_words
from chatsieve.operators.policy import (
    BLOCK_PAIR,
    Clock,
    Rules,
    block_pairs,
    build_word_rules,
)
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_rows, new_scratch_dir
from chatsieve.sources.tables import read_table, read_texts

_DAY_MICROS = DAY * 1_000_000
_WEEK_MICROS = WEEK * 1_000_000

FEATURES = (
    "volume",
    "offence_volume",
    "recent_offences",
    "blocks_recipient",
    "sender_block_rate",
    "sender_rudeness",
    "recipient_popularity",
)


def learn_block_risk(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the ``risk`` of a block within a week for each unblocked recipient-sender pair.

    The prediction cutoff is one week before the latest message. Features use only earlier rows,
    and ``blocked_later`` holds the actual outcome. The model is trained on a cutoff one week before
    that and saved as ``model``. Its evaluation metrics for the last week go to ``quality``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "learn_block_risk")
    max_ts = (
        read_table(spark, data_dir, "messages")
        .agg(F.unix_micros(F.max("ts")))
        .first()[0]
    )
    cutoff = (max_ts or 0) - _WEEK_MICROS
    pairs = build_pair_features(
        read_texts(spark, data_dir),
        read_table(spark, data_dir, "block_updates"),
        read_table(spark, data_dir, "word_updates"),
        [cutoff - _WEEK_MICROS, cutoff],
    )
    blocked_before_cutoff = F.coalesce(F.col("since") < cutoff, F.lit(False))
    train_df = pairs.filter(F.col("cutoff") < cutoff).select(
        *FEATURES, blocked_before_cutoff.cast("double").alias("label")
    )
    stages = [
        VectorAssembler(inputCols=FEATURES, outputCol="features"),
        LogisticRegression(regParam=0.001, maxIter=30),
    ]
    model = fit_classifier(stages, train_df, output_dir)

    predictions = with_probability(
        model, pairs.filter(F.col("cutoff") == cutoff), "risk"
    ).select(
        "record_key",
        F.col("blocked_user").alias("sender"),
        "risk",
        F.col("since").isNotNull().alias("blocked_later"),
    )
    labeled_predictions = predictions.withColumn(
        "label", F.col("blocked_later").cast("double")
    )
    report_quality(labeled_predictions, "risk", output_dir)
    return predictions


def build_pair_features(
    messages: DataFrame,
    block_updates: DataFrame,
    word_updates: DataFrame,
    cutoffs: list[int],
) -> DataFrame:
    """Compute ``FEATURES`` for each pair with messages but no block before each ``cutoff``.

    Cutoffs are in microseconds since the epoch, and features use only rows before them. ``since``
    is when the pair was blocked, if ever. An offence is a message with a word banned at the time.
    """
    blocks = checkpoint_rows(block_pairs(block_updates, Clock.TIMESTAMP))
    word_rules = build_word_rules(word_updates, Clock.TIMESTAMP)
    history = checkpoint_rows(
        _aggregate_pair_history(messages, word_rules, cutoffs).join(
            blocks, list(BLOCK_PAIR), "left"
        )
    )

    def is_before_cutoff(time_col: str) -> Column:
        return F.coalesce(F.col(time_col) < F.col("cutoff"), F.lit(False))

    # Smooth the denominators to avoid extreme rates for senders with only one or two messages.
    sender_features = history.groupBy("cutoff", "blocked_user").agg(
        (F.count_if(is_before_cutoff("since")) / (F.count("*") + 1)).alias(
            "sender_block_rate"
        ),
        F.sqrt(F.sum("offences") / (F.sum("sent") + 3)).alias("sender_rudeness"),
    )
    recipient_features = history.groupBy("cutoff", "record_key").agg(
        F.log1p(F.count("*")).alias("recipient_popularity")
    )
    reverse_blocks = blocks.groupBy(
        fold_case("record_key").alias("blocked_user"),
        F.col("blocked_user").alias("recipient"),
    ).agg(F.min("since").alias("reverse_since"))

    pairs = history.filter(~is_before_cutoff("since")).withColumn(
        "recipient", fold_case("record_key")
    )
    for lookup_df in (sender_features, recipient_features, reverse_blocks):
        pairs = lookup_join(
            pairs, lookup_df, lookup_df.columns[:2], "left", spread_by=BLOCK_PAIR
        )
    return pairs.withColumns(
        {
            "volume": F.log1p("sent"),
            "offence_volume": F.log1p("offences"),
            "blocks_recipient": is_before_cutoff("reverse_since"),
        }
    )


def _aggregate_pair_history(
    messages: DataFrame, word_rules: Rules, cutoffs: list[int]
) -> DataFrame:
    """Aggregate each pair's messages before each cutoff. Recency decays with a 1-day half-life."""
    age_days = (F.col("cutoff") - F.unix_micros("ts")) / _DAY_MICROS
    is_offence = F.col("hits") > 0
    recency_weight = F.when(is_offence, F.pow(0.5, age_days)).otherwise(0)
    past_messages = messages.filter(F.unix_micros("ts") < max(cutoffs))
    return (
        mask_words(past_messages.dropna(subset=["record_key", "sender"]), word_rules)
        .withColumn("cutoff", F.explode(F.lit(cutoffs)))
        .filter(age_days > 0)
        .groupBy("cutoff", "record_key", fold_case("sender").alias("blocked_user"))
        .agg(
            F.count("*").alias("sent"),
            F.count_if(is_offence).alias("offences"),
            F.log1p(F.sum(recency_weight)).alias("recent_offences"),
        )
    )
