"""Message graph analytics: banned word propagation, mutual abuse and community detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case, user_id
from chatsieve.graphs.algorithms import (
    symmetrize_edges,
    detect_communities,
    find_forest_roots,
    k_core,
)
from chatsieve.inputs import read_moderated, read_words
from chatsieve.operators.masking import mask_words, find_word_hits
from chatsieve.operators.moderation import outcome_counts
from chatsieve.operators.policy import Clock
from chatsieve.plans.lookups import Lookup, lookup_join
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.tables import read_texts

_HUB_DEGREE_THRESHOLD = 25
# Scale weights to integers so their sums do not depend on aggregation order.
_WEIGHT_SCALE = 1_000_000


def word_spread(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trace the propagation of each banned word back to the users who introduced it.

    A user's ``parent`` is the last user who sent them the word before they first used it.
    """
    messages = read_texts(spark, data_dir).filter(F.col("sender").isNotNull())
    word_hits = checkpoint_rows(
        find_word_hits(messages, read_words(spark, data_dir, Clock.SNAPSHOT)).select(
            "word",
            "seq",
            fold_case("sender").alias("sender"),
            fold_case("receiver").alias("node"),
        )
    )
    first_uses = Lookup.of(
        word_hits.groupBy("word", F.col("sender").alias("node")).agg(
            F.min("seq").alias("first_seq")
        )
    )
    parents = (
        lookup_join(word_hits, first_uses, ["word", "node"])
        .filter(F.col("seq") < F.col("first_seq"))
        .groupBy("word", "node")
        .agg(F.max_by("sender", "seq").alias("parent"))
    )
    propagation_trees = find_forest_roots(
        first_uses.rows.join(parents, ["word", "node"], "left"), ["word"]
    )
    return propagation_trees.withColumnsRenamed({"node": "user_name", "root": "origin"})


def abuse_core(
    spark: SparkSession, data_dir: str, *, min_partners: int = 3
) -> DataFrame:
    """Find the k-core of users who exchange banned words, with k set by ``min_partners``.

    Two users are partners if each sent the other a banned word, so a victim who never sends one
    back has no partners.
    """
    word_rules = read_words(spark, data_dir, Clock.SNAPSHOT)
    flagged_messages = mask_words(read_texts(spark, data_dir), word_rules).filter(
        F.col("hits") > 0
    )
    sender = F.col("sender")
    receiver = F.col("receiver")
    mutual_edges = checkpoint_rows(
        symmetrize_edges(
            flagged_messages.select(
                user_id(sender).alias("sender"), user_id(receiver).alias("receiver")
            )
            .filter(sender != receiver)
            .groupBy(
                F.least(sender, receiver).alias("node"),
                F.greatest(sender, receiver).alias("other"),
            )
            .agg(
                (F.bool_or(sender < receiver) & F.bool_or(sender > receiver)).alias(
                    "mutual"
                )
            )
            .filter("mutual")
            .drop("mutual")
        )
    )
    degrees = mutual_edges.groupBy("node").count()
    core = k_core(mutual_edges, min_partners).join(degrees, "node")
    return core.toDF("user_name", "core_partners", "partners")


def chat_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect user communities and rank them by their share of blocked or masked messages.

    Returns one row per user who exchanged a message with another, with their community's metrics.
    Of the messages its members sent to other users, ``internal_share`` is the fraction sent within
    the community and ``trouble_share`` the fraction blocked or masked. ``circle_rank`` is the dense
    rank by ``trouble_share``, with 1 for the highest.

    Communities come from label propagation run to convergence, and each is identified by one of
    its seed users.
    """
    traffic = checkpoint_rows(
        read_moderated(spark, data_dir)
        .groupBy(user_id("sender").alias("node"), user_id("receiver").alias("other"))
        .agg(F.count("*").alias("sent"), *outcome_counts())
        .filter(F.col("node") != F.col("other"))
    )
    labels = detect_communities(_build_weighted_edges(traffic))
    members = checkpoint_rows(labels.toDF("node", "circle_id"))
    communities = _with_dense_rank(
        checkpoint_rows(_compute_community_stats(traffic, members))
    )
    return lookup_join(members, communities, ["circle_id"], spread_by=["node"]).select(
        F.col("node").alias("user_name"), *communities.columns
    )


def _build_weighted_edges(traffic: DataFrame) -> DataFrame:
    """Weight edges by log message count, down-weighting those with a high-degree endpoint.

    This stops hubs such as help desks or bulk senders from merging all users into one community.
    """
    edges = checkpoint_rows(
        symmetrize_edges(traffic)
        .groupBy("node", "other")
        .agg(F.sum("sent").alias("exchanged"))
    )
    degrees = edges.groupBy("node").count()
    hubs = Lookup.of(degrees.filter(F.col("count") > _HUB_DEGREE_THRESHOLD))
    edges = edges.withColumn("reach", F.lit(_HUB_DEGREE_THRESHOLD))
    swapped_endpoints = {"node": F.col("other"), "other": F.col("node")}
    for _ in range(2):
        edges = lookup_join(
            edges, hubs, ["node"], "left", spread_by=["other"]
        ).withColumns(swapped_endpoints)
        edges = edges.withColumn("reach", F.greatest("reach", "count")).drop("count")
    weight = F.ceil(_WEIGHT_SCALE * F.log1p("exchanged") / F.col("reach"))
    return edges.select("node", "other", weight.alias("weight"))


def _with_dense_rank(communities: DataFrame) -> DataFrame:
    shares = (
        communities.select("trouble_share")
        .distinct()
        .withColumn("calm", -F.col("trouble_share"))
    )
    ranks = with_preceding_aggregates(
        shares, [], ["calm"], sums={"ahead": F.lit(1)}
    ).select("trouble_share", (F.col("ahead") + 1).alias("circle_rank"))
    ranked = lookup_join(communities, ranks, ["trouble_share"], spread_by=["circle_id"])
    return ranked.select(*communities.columns, "circle_rank")


def _compute_community_stats(traffic: DataFrame, members: DataFrame) -> DataFrame:
    sender_traffic = lookup_join(traffic, members, ["node"], spread_by=["other"])
    community_traffic = lookup_join(
        sender_traffic, members.toDF("other", "target"), ["other"], spread_by=["node"]
    )
    is_internal = F.col("circle_id") == F.col("target")
    totals = community_traffic.groupBy("circle_id").agg(
        *(F.sum(name).alias(name) for name in ("sent", "blocked", "masked")),
        (F.sum(F.when(is_internal, F.col("sent"))) / F.sum("sent")).alias(
            "internal_share"
        ),
        (F.sum(F.col("blocked") + F.col("masked")) / F.sum("sent")).alias(
            "trouble_share"
        ),
    )
    sizes = members.groupBy("circle_id").agg(F.count("*").alias("circle_size"))
    return sizes.join(totals, "circle_id", "left").fillna(0)
