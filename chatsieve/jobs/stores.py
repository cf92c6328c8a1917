"""Upsert the policy logs into the block-list and word-flag stores.

The first run loads the stored table from the data directory as version 0. After that only changed
rows are committed, so a rerun writes nothing and an interrupted run leaves the previous version
readable.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.operators.block_lists import merge_block_lists
from chatsieve.operators.word_flags import merge_flags
from chatsieve.plans.scratch import checkpoint_rows, new_scratch_dir
from chatsieve.sources.schemas import SCHEMAS
from chatsieve.sources.store import VersionedStore
from chatsieve.sources.tables import read_table


def merge_block_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append block-list updates to the stored lists; return all lists with ``merge_action``."""
    store = open_block_store(
        spark, output_dir or new_scratch_dir(spark, "merge_block_store")
    )
    distinct_users = F.array_distinct(F.coalesce("blocked_users", F.array()))
    stored = read_table(spark, data_dir, "stored_block_lists")
    store.commit(0, stored.withColumn("blocked_users", distinct_users))
    merged = merge_block_lists(
        store.read(), read_table(spark, data_dir, "block_updates")
    )
    return _upsert_changed(store, merged.drop("updates", "last_seq"))


def merge_word_store(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert word updates into the stored flags; return all words with ``merge_action``."""
    store = open_word_store(
        spark, output_dir or new_scratch_dir(spark, "merge_word_store")
    )
    store.commit(0, read_table(spark, data_dir, "stored_word_flags"))
    merged = merge_flags(store.read(), read_table(spark, data_dir, "word_updates"))
    return _upsert_changed(store, merged)


def open_block_store(spark: SparkSession, output_dir: str) -> VersionedStore:
    return VersionedStore(
        spark,
        f"{output_dir}/block_store",
        SCHEMAS["stored_block_lists"],
        ["record_key"],
    )


def open_word_store(spark: SparkSession, output_dir: str) -> VersionedStore:
    return VersionedStore(
        spark, f"{output_dir}/word_store", SCHEMAS["stored_word_flags"], ["word"]
    )


def _upsert_changed(store: VersionedStore, merged: DataFrame) -> DataFrame:
    merged = checkpoint_rows(merged)
    store.upsert(merged.filter(F.col("merge_action") != "unchanged"))
    return merged
