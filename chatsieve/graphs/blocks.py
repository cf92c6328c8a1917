"""Block graph analytics: mutual-block groups, block suggestions and sender reputation."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.text import user_id
from chatsieve.graphs.algorithms import (
    symmetrize_edges,
    connected_components,
    count_paths,
)
from chatsieve.graphs.page_rank import page_rank
from chatsieve.operators.policy import find_mutual_blocks, user_blocks
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.tables import read_table


def feud_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of mutual blocks, each identified by its smallest user name."""
    mutual_blocks = find_mutual_blocks(
        read_table(spark, data_dir, "block_updates")
    ).select("user_a", "user_b")
    members = checkpoint_rows(
        connected_components(mutual_blocks.toDF("node", "other")).toDF(
            "user_name", "group_id"
        )
    )
    group_sizes = members.groupBy("group_id").agg(F.count("*").alias("group_size"))
    joined = lookup_join(members, group_sizes, ["group_id"], spread_by=["user_name"])
    return joined.select("user_name", "group_id", "group_size")


def sender_reputation(
    spark: SparkSession,
    data_dir: str,
    *,
    damping: float = 0.85,
    tolerance: float = 0.01
) -> DataFrame:
    """Score users by PageRank on the message graph, excluding pairs with a block between them."""
    message_edges = checkpoint_rows(_read_message_edges(spark, data_dir))
    users = symmetrize_edges(message_edges).select("node").dropna().distinct()
    blocked_pairs = symmetrize_edges(_read_block_edges(spark, data_dir)).distinct()
    edges = message_edges.filter(F.col("node") != F.col("other")).join(
        blocked_pairs, message_edges.columns, "anti"
    )
    return page_rank(
        users, checkpoint_rows(edges), damping, tolerance
    ).withColumnRenamed("node", "user_name")


def block_suggestions(
    spark: SparkSession, data_dir: str, *, min_contacts: int = 2
) -> DataFrame:
    """Suggest blocking senders who messaged a user and are blocked by several of their contacts.

    A user's contacts are the users they have messaged. Senders they already block are excluded.
    """
    join_keys = ["node", "other"]
    message_edges = checkpoint_rows(
        _read_message_edges(spark, data_dir).filter(F.col("node") != F.col("other"))
    )
    block_edges = checkpoint_rows(_read_block_edges(spark, data_dir).distinct())
    candidate_pairs = message_edges.toDF("other", "node").join(
        block_edges, join_keys, "anti"
    )
    return (
        count_paths(candidate_pairs, message_edges, block_edges)
        .filter(F.col("paths") >= min_contacts)
        .toDF("recipient", "suggested_user", "blocking_contacts")
    )


def _read_block_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read one edge from owner to blocked user per block list entry, keeping duplicates."""
    blocks = user_blocks(read_table(spark, data_dir, "block_updates"))
    return blocks.select("owner", "blocked_user").toDF("node", "other")


def _read_message_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read distinct sender-to-receiver edges with case-folded names; missing names are null."""
    endpoints = (user_id("sender").alias("node"), user_id("receiver").alias("other"))
    return read_table(spark, data_dir, "messages").select(*endpoints).distinct()
