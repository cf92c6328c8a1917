"""Word usage reports for maintaining the banned word list."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import case_folded_tokens
from chatsieve.functions.times import utc_day
from chatsieve.operators.corpus import (
    count_words,
    count_words_and_documents,
    sample_distinct_words,
    split_sentences,
    exclude_listed_words,
)
from chatsieve.operators.policy import banned_words
from chatsieve.plans.ordered import top_n_per_group
from chatsieve.sources.tables import read_table, read_texts


def sentences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split documents at every period into untrimmed sentences, indexed from 0."""
    return split_sentences(read_table(spark, data_dir, "documents"), "text")


def vocabulary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute case-sensitive term and document frequencies for the words in the documents."""
    return count_words_and_documents(
        read_table(spark, data_dir, "documents", spread=True), "text"
    )


def unlisted_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in messages that no ban covers yet, preserving case."""
    banned = banned_words(read_table(spark, data_dir, "word_updates"))
    return exclude_listed_words(
        count_words(read_texts(spark, data_dir), "content"), "word", banned
    )


def sample_words(
    spark: SparkSession, data_dir: str, *, size: int = 100, seed: int = 42
) -> DataFrame:
    """Sample unlisted words for manual review. The result is deterministic for a given seed."""
    return sample_distinct_words(unlisted_words(spark, data_dir), size, seed)


def trending_tokens(spark: SparkSession, data_dir: str, *, size: int = 10) -> DataFrame:
    """Return each UTC day's top unbanned tokens by day-over-day increase in message count."""
    token = F.explode(F.array_distinct(case_folded_tokens("content"))).alias("token")
    daily_counts = (
        read_texts(spark, data_dir)
        .withColumn("utc_day", utc_day("ts"))
        .select("utc_day", token)
        .groupBy("utc_day", "token")
        .agg(F.count("*").alias("message_count"))
    )
    # Each token now has one row per day, so frequent tokens cannot skew the steps below.
    banned = banned_words(read_table(spark, data_dir, "word_updates"))
    token_window = Window.partitionBy("token").orderBy("utc_day")
    is_consecutive_day = F.lag("utc_day").over(token_window) == F.date_sub("utc_day", 1)
    previous_count = F.when(
        is_consecutive_day, F.lag("message_count").over(token_window)
    ).otherwise(0)
    increase = F.col("message_count") - F.col("previous_count")
    trending = (
        daily_counts.withColumn("previous_count", previous_count)
        .filter(increase > 0)
        .join(banned, F.col("token") == F.col("word"), "left")
        .filter(F.col("word").isNull())
    )
    return top_n_per_group(
        trending, ["utc_day"], [increase.desc(), F.col("token")], size
    ).select("utc_day", "place", "token", "message_count", "previous_count")
