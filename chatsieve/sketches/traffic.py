"""Approximate reach, latency and frequent tokens, computed from fixed-size sketches."""

from datetime import date
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import case_folded_tokens
from chatsieve.functions.times import utc_day
from chatsieve.inputs import read_finish_times
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources.tables import read_output, read_table, read_texts, write_table

REACH_TABLE = "daily_reach"

# 2^14 registers give a standard error of 0.8% in about 8 KB.
_HLL_PRECISION = 14
# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2_000
_MERGE_GROUPS = 256


def approx_daily_reach(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Estimate active senders and sender-recipient pairs per UTC day and per trailing week.

    Writes two HyperLogLog sketches per day, which ``estimate_reach`` can merge over any date range
    without rescanning the messages.
    """
    output_dir = output_dir or new_scratch_dir(spark, "approx_daily_reach")
    # Names are hashed first because the sketch would skip an empty string.
    sketches = write_table(
        read_table(spark, data_dir, "messages")
        .dropna(subset=["sender", "receiver"])
        .groupBy(utc_day("ts").alias("utc_day"))
        .agg(
            F.count("*").alias("message_count"),
            F.hll_sketch_agg(F.xxhash64("sender"), _HLL_PRECISION).alias("senders"),
            F.hll_sketch_agg(F.xxhash64("sender", "receiver"), _HLL_PRECISION).alias(
                "pairs"
            ),
        ),
        output_dir,
        REACH_TABLE,
    )
    is_same_day = F.col("age") == 0
    return (
        sketches.withColumn("age", F.explode(F.sequence(F.lit(0), F.lit(6))))
        .groupBy(F.date_add("utc_day", F.col("age")).alias("utc_day"))
        .agg(
            F.sum(F.when(is_same_day, F.col("message_count"))).alias("message_count"),
            _estimate_distinct(F.when(is_same_day, F.col("senders"))).alias("senders"),
            _estimate_distinct(F.when(is_same_day, F.col("pairs"))).alias("pairs"),
            _estimate_distinct(F.col("senders")).alias("senders_7d"),
            _estimate_distinct(F.col("pairs")).alias("pairs_7d"),
        )
        .filter(F.col("message_count").isNotNull())
    )


def estimate_reach(
    spark: SparkSession, output_dir: str, start_date: date, end_date: date
) -> DataFrame:
    """Return one row estimating distinct ``senders`` and ``pairs`` over an inclusive date range."""
    schema = "utc_day date, senders binary, pairs binary"
    sketches = read_output(spark, output_dir, REACH_TABLE, schema)
    estimates = (
        _estimate_distinct(F.col(name)).alias(name) for name in ("senders", "pairs")
    )
    return sketches.filter(F.col("utc_day").between(start_date, end_date)).agg(
        *estimates
    )


def approx_finish_latency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate p50, p95 and p99 latency from send to first receipt for each UTC day.

    The two timestamps come from different clocks, so negative latencies are clamped to 0.
    """
    percentiles = (50, 95, 99)
    latency_us = F.greatest(
        F.unix_micros("finished_ts") - F.unix_micros("ts"), F.lit(0)
    )
    latency_ms = F.call_function("div", latency_us, F.lit(1000))
    quantiles = F.percentile_approx(
        latency_ms, [p / 100 for p in percentiles], _QUANTILE_ACCURACY
    )
    return (
        read_finish_times(spark, data_dir)
        .dropna()
        .groupBy(utc_day("ts").alias("utc_day"))
        .agg(
            F.count("*").alias("finished"),
            *(
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ),
        )
    )


def approx_frequent_tokens(
    spark: SparkSession, data_dir: str, *, share: float = 0.001, error: float = 0.0002
) -> DataFrame:
    """Find the case-folded tokens that make up at least ``share`` of all tokens.

    Counts are accurate to within ``error`` times the total token count, and no token with a
    frequency below ``share - error`` is reported. The frequent-items sketch never underestimates a
    tracked token, and overestimates by at most ``3.5 / sketch_size`` of the total. Sketches are
    merged in two stages, so no task has to merge one from every input split.
    """
    sketch_size = F.lit(ceil(3.5 / error))
    all_tokens = read_texts(spark, data_dir).select(
        (F.spark_partition_id() % _MERGE_GROUPS).alias("group"),
        F.explode(case_folded_tokens("content")).alias("token"),
    )
    partial_sketches = all_tokens.groupBy("group").agg(
        F.call_function("approx_top_k_accumulate", F.col("token"), sketch_size).alias(
            "sketch"
        ),
        F.count("*").alias("tokens"),
    )
    merged = partial_sketches.groupBy(F.lit("all")).agg(
        F.call_function("approx_top_k_combine", F.col("sketch"), sketch_size).alias(
            "sketch"
        ),
        F.sum("tokens").alias("total_tokens"),
    )
    max_results = F.lit(ceil(1 / (share - error)))
    top_tokens = F.call_function("approx_top_k_estimate", F.col("sketch"), max_results)
    return merged.select(
        F.inline(top_tokens).alias("token", "occurrences"), "total_tokens"
    ).filter(F.col("occurrences") / F.col("total_tokens") >= share)


def _estimate_distinct(sketch: Column) -> Column:
    return F.hll_sketch_estimate(F.hll_union_agg(sketch))
