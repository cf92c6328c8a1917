"""Deduplicated, case-sensitive block lists that preserve insertion order.

Entries are deduplicated as rows, with partial aggregation, before being collected into lists. This
limits skew: however many updates an owner has, one task's cost is bounded by the output list size.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.plans.lookups import lookup_join
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows


def merge_block_lists(stored: DataFrame, block_updates: DataFrame) -> DataFrame:
    """Append updates to stored lists in ``seq`` order; return one row per owner in either table.

    Each entry keeps its first position, and the first ``user_name`` seen is retained. ``updates``
    and ``last_seq`` summarize the owner's updates. ``merge_action`` is ``inserted`` for a new
    owner, ``updated`` if a stored list gained an entry, and ``unchanged`` otherwise.
    """
    columns = ["record_key", "user_name", "blocked_users"]
    # Stored lists get a null seq, which sorts before every update.
    lists = stored.select(
        *columns, F.lit(None).cast("bigint").alias("seq")
    ).unionByName(_drop_null_keys(block_updates).select(*columns, "seq"))
    owners = lists.groupBy("record_key").agg(
        F.min_by("user_name", F.struct("seq")).alias("user_name"),
        F.count("seq").alias("updates"),
        F.max("seq").alias("last_seq"),
        F.bool_or(F.col("seq").isNull()).alias("was_stored"),
    )
    merged = (
        _deduplicate_entries(lists)
        .groupBy("record_key")
        .agg(
            _collect_ordered_entries(["seq", "position"]).alias("entries"),
            F.count("seq").alias("gained"),
        )
    )
    action = F.when(~F.col("was_stored"), "inserted").when(
        F.col("gained") > 0, "updated"
    )
    return owners.join(merged, "record_key", "left").select(
        "record_key",
        "user_name",
        F.coalesce("entries", F.array()).alias("blocked_users"),
        "updates",
        "last_seq",
        action.otherwise("unchanged").alias("merge_action"),
    )


def build_list_history(block_updates: DataFrame) -> DataFrame:
    """Return one row per update with the entries it added and the resulting list size."""
    updates = _drop_null_keys(block_updates)
    added_entries = (
        _deduplicate_entries(updates)
        .groupBy("seq")
        .agg(_collect_ordered_entries(["position"]).alias("entries"))
    )
    changes = updates.join(added_entries, "seq", "left").select(
        "seq", "record_key", F.coalesce("entries", F.array()).alias("added_users")
    )
    num_added = F.size("added_users")
    changes_with_size = with_preceding_aggregates(
        checkpoint_rows(changes),
        ["record_key"],
        ["seq"],
        sums={"size_before": num_added},
    )
    user_names = updates.groupBy("record_key").agg(
        F.min_by("user_name", "seq").alias("user_name")
    )
    return lookup_join(changes_with_size, user_names, ["record_key"]).select(
        "seq",
        "record_key",
        "user_name",
        "added_users",
        (F.col("size_before") + num_added).alias("list_size"),
    )


def get_account_block_lists(user_quotas: DataFrame, stored: DataFrame) -> DataFrame:
    """Return each account's stored list, excluding the owner's name; empty if it has no list."""
    accounts = user_quotas.select(F.col("user_name").alias("record_key"), "user_name")
    other_users = F.filter(
        "blocked_users",
        lambda name: ~fold_case(name).eqNullSafe(fold_case("user_name")),
    )
    return accounts.join(stored.drop("user_name"), "record_key", "left").withColumn(
        "blocked_users", F.coalesce(other_users, F.array())
    )


def _drop_null_keys(block_updates: DataFrame) -> DataFrame:
    return block_updates.filter(F.col("record_key").isNotNull())


def _deduplicate_entries(lists: DataFrame) -> DataFrame:
    """Return each owner's distinct entries, including null, with their first seq and position."""
    return (
        lists.select(
            "record_key",
            "seq",
            F.posexplode("blocked_users").alias("position", "entry"),
        )
        .groupBy("record_key", "entry")
        .agg(F.min(F.struct("seq", "position")).alias("first"))
        .select("record_key", "entry", "first.*")
    )


def _collect_ordered_entries(order_by: Sequence[str]) -> Column:
    return F.sort_array(F.collect_list(F.struct(*order_by, "entry")))["entry"]
