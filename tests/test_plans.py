"""Scalability tests for broadcast size limits, data skew handling and query plan efficiency."""

import re
from types import SimpleNamespace

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from chatsieve.inputs import read_moderated
from chatsieve.operators.quotas import validate_drafts
from chatsieve.operators.records import accepted, decode_records
from chatsieve.plans.lookups import BROADCAST_LIMIT_SETTING, Lookup, lookup_join
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import get_shared_dir
from chatsieve.reports import dictionary
from chatsieve.reports.blocks import block_evidence
from chatsieve.reports.evasion import find_candidate_ngrams
from chatsieve.reports.outcomes import inbox_latest
from chatsieve.sources.tables import read_table
from chatsieve.sources.topics import read_topics
from tests.support import (
    assert_same_rows,
    append_input_files,
    load,
    collect_rows,
    settings,
)

ROWS = 300_000
NUM_PARTITIONS = 32


@pytest.fixture
def skewed(spark):
    """Yield a skewed DataFrame in which a third of the rows have key 0.

    AQE is disabled so that Spark does not coalesce or split shuffle partitions.
    """
    shuffle_conf = {
        "spark.sql.shuffle.partitions": NUM_PARTITIONS,
        "spark.sql.adaptive.enabled": False,
    }
    key = F.when(F.col("id") < ROWS // 3, 0).otherwise(F.col("id") % 5000)
    with settings(spark, shuffle_conf):
        yield spark.range(ROWS).select(F.col("id").alias("seq"), key.alias("key"))


@pytest.fixture
def folder_tables(awkward_dir, tmp_path):
    """Write each log as a directory of files, matching the layout of large tables."""
    logs = ("messages", "block_updates", "word_updates")
    return append_input_files(tmp_path, **{log: load(awkward_dir, log) for log in logs})


def get_max_partition_fraction(df):
    sizes = [size for _, size in df.groupBy(F.spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


def get_query_plan(df, capsys):
    df.explain()
    return capsys.readouterr().out


def test_lookup_is_broadcast_only_within_size_limit(spark):
    def make_lookup_df(width):
        return spark.range(100).select("id", F.repeat(F.lit("x"), width).alias("text"))

    with settings(spark, {BROADCAST_LIMIT_SETTING: "10000"}):
        assert Lookup.of(make_lookup_df(10)).fits_broadcast
        assert not Lookup.of(make_lookup_df(1000)).fits_broadcast
        array_df = make_lookup_df(10).select(F.array_repeat("text", 100).alias("texts"))
        assert not Lookup.of(array_df).fits_broadcast


def test_shuffle_lookup_join_distributes_skewed_key(spark, skewed, without_broadcasts):
    lookup_df = spark.range(0, 5000, 2).selectExpr("id AS key", "id + 1 AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], "left")
    baseline_df = skewed.join(lookup_df, "key", "left")
    assert get_max_partition_fraction(baseline_df) > 1 / 3
    assert get_max_partition_fraction(joined_df) < 2.5 / NUM_PARTITIONS
    assert_same_rows(collect_rows(joined_df), collect_rows(baseline_df))


@pytest.mark.parametrize("how", ["inner", "left", "semi", "anti"])
def test_lookup_join_handles_unmatched_skewed_key(
    spark, skewed, without_broadcasts, how
):
    lookup_df = spark.range(1, 5000, 2).selectExpr("int(id) AS key", "id + 1 AS value")
    joined_df = lookup_join(skewed, lookup_df, ["key"], how)
    baseline_df = skewed.join(lookup_df, "key", how)
    assert (
        joined_df.toArrow().sort_by("seq").to_pydict()
        == baseline_df.toArrow().sort_by("seq").to_pydict()
    )


def test_size_estimates_do_not_compound_across_chained_lookups(
    spark, without_broadcasts
):
    facts_df = spark.range(100).selectExpr("id AS seq", "id % 10 AS key")
    lookup_df = facts_df.select("key").distinct()
    digit_counts = []
    for _ in range(4):
        lookup_df = lookup_join(facts_df, lookup_df, ["key"]).select("key").distinct()
        estimate = lookup_df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
        digit_counts.append(len(str(estimate)))
    assert digit_counts[3] - digit_counts[2] <= digit_counts[1] - digit_counts[0] + 2


def test_running_aggregates_distribute_skewed_key_and_match_window_functions(skewed):
    value = F.hash("seq")
    result_df = with_preceding_aggregates(
        skewed, ["key"], ["seq"], sums={"total": value}, maxima={"peak": value}
    )
    window = (
        Window.partitionBy("key")
        .orderBy("seq")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    baseline_df = skewed.withColumns(
        {"total": F.sum(value).over(window), "peak": F.max(value).over(window)}
    ).fillna(0, ["total"])
    assert (
        get_max_partition_fraction(result_df.filter("total IS NOT NULL AND peak <> 0"))
        < 2.5 / NUM_PARTITIONS
    )
    assert_same_rows(collect_rows(result_df), collect_rows(baseline_df))


def test_moderation_with_small_policy_avoids_shuffle(spark, folder_tables, capsys):
    plan = get_query_plan(
        read_moderated(spark, folder_tables).filter("hits > 0"), capsys
    )
    assert not re.search(r"\bExchange\b", plan)
    assert plan.count("ArrowEvalPython") == plan.count("FileScan") == 1


def test_moderation_with_large_policy_uses_equi_joins_and_shuffles_content_once(
    spark, folder_tables, without_broadcasts, capsys
):
    plan = get_query_plan(read_moderated(spark, folder_tables), capsys)
    assert not re.search("Python|Cartesian|NestedLoop", plan)
    assert (
        len(re.findall(r"Exchange hashpartitioning.*\n.*\[[^\]]*\bcontent#\d+,", plan))
        == 1
    )


def test_block_evidence_prunes_content_column(spark, folder_tables, capsys):
    assert "content" not in get_query_plan(block_evidence(spark, folder_tables), capsys)


def test_inbox_latest_applies_window_limit_before_shuffle(spark, folder_tables, capsys):
    plan = get_query_plan(inbox_latest(spark, folder_tables), capsys)
    assert re.search("WindowGroupLimit.*Partial", plan)


def test_decoding_pushes_down_topic_filter_and_parses_payload_once(
    spark, awkward_dir, capsys
):
    messages_df = accepted(
        decode_records(read_topics(spark, awkward_dir)), "new_messages"
    )
    plan = get_query_plan(messages_df, capsys)
    assert re.search(r"PushedFilters: .*EqualTo\(topic,new_messages\)", plan)
    assert (
        len(re.findall(r"from_json\(ArrayType\(StructType\(StructField\(content", plan))
        == 1
    )


def test_shared_dir_must_be_configured_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_quota_validation_does_not_sort_content(spark, awkward_dir, capsys):
    tables = (
        read_table(spark, awkward_dir, name) for name in ("messages", "user_quotas")
    )
    plan = get_query_plan(validate_drafts(*tables), capsys)
    assert plan.count("FileScan") == 1 and not re.search(
        "Window|Sort|hashpartitioning", plan
    )


def test_candidate_ngrams_require_matching_first_token(spark, either_join):
    tokens_df = spark.range(100).withColumn(
        "items", F.split(F.lit("plain " * 500 + "bad day"), " ")
    )
    phrases_df = spark.createDataFrame(
        [("bad word",), ("bad old word",), ("no way",)], ["entry"]
    )
    ngrams = collect_rows(find_candidate_ngrams(tokens_df, phrases_df, " ", 1))
    assert_same_rows(ngrams, [(n, 501, "bad day") for n in range(100)])


def test_proposed_ban_impact_scales_partition_count_with_text_size(
    spark, awkward_dir, monkeypatch, capsys
):
    expected = collect_rows(dictionary.proposed_ban_impact(spark, awkward_dir))
    text_bytes = sum(
        len((m.content or "").encode()) for m in load(awkward_dir, "messages")
    )
    monkeypatch.setattr(dictionary, "_TEXT_BYTES_PER_TASK", text_bytes // 20 + 1)
    impact_df = dictionary.proposed_ban_impact(spark, awkward_dir)
    plan = get_query_plan(impact_df, capsys)
    assert re.search(r"Exchange hashpartitioning\(seq#\w+, 20\)", plan)
    assert not re.search(r"Exchange hashpartitioning\(seq#\w+, word", plan)
    assert_same_rows(collect_rows(impact_df), expected)
