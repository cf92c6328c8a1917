"""Incremental exact deduplication against immutable snapshots of earlier batches.

Texts are duplicates if they are identical after removing ASCII whitespace. Each batch first groups
its own duplicates. Each group's digest is then probed against the binary fuse filters of every
snapshot, and only the positives are joined, with their content, to that snapshot's buckets. The
unmatched texts become the next snapshot. Snapshots are never rewritten and their texts are never
reshuffled.
"""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import reduce
from math import ceil

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.buckets import read_bucketed, write_bucketed
from chatsieve.llm.corpus import WHITESPACE_PATTERN, select_texts
from chatsieve.llm.fuse_filter import FuseFilter
from chatsieve.plans.lookups import Lookup, lookup_join, get_shuffle_partitions
from chatsieve.plans.scratch import (
    checkpoint_rows,
    checkpoint_with_metrics,
    new_scratch_dir,
)
from chatsieve.sources.tables import empty_table

KEYS_PER_FILTER = 500_000

_STORED_TEXTS_SCHEMA = "digest bigint, class_id bigint, content binary"
_FILTERS_SCHEMA = "shard bigint, seed bigint, segment bigint, cells binary"


@dataclass(frozen=True)
class Snapshot:
    """Distinct ``texts`` in ``shards`` buckets by digest, and an equal number of fuse filters."""

    texts: DataFrame
    filters: DataFrame
    shards: int

    @classmethod
    def open(cls, spark: SparkSession, folder: str) -> "Snapshot":
        num_shards = spark.read.parquet(f"{folder}/layout").first()["shards"]
        texts = read_bucketed(
            spark, f"{folder}/texts", _STORED_TEXTS_SCHEMA, "digest", num_shards
        )
        return cls(
            texts,
            spark.read.schema(_FILTERS_SCHEMA).parquet(f"{folder}/filters"),
            num_shards,
        )

    def screen(self, groups: DataFrame, count: int) -> DataFrame:
        """Return each ``digest`` in ``groups`` that may be in this snapshot.

        False positives are possible. ``count`` estimates the group count to size the probe batches.
        """
        splits_per_shard = ceil(max(count, 1) / self.shards / KEYS_PER_FILTER)
        grouped = groups.groupBy(
            _shard_column(self.shards), F.pmod(F.hash("digest"), splits_per_shard)
        )
        digests = grouped.agg(F.collect_list("digest").alias("digests")).select(
            "shard", "digests"
        )
        return digests.join(self.filters, "shard").mapInArrow(
            _probe_filters, "digest bigint"
        )


@dataclass(frozen=True)
class Batch:
    """A batch of documents matched against existing snapshots.

    ``members`` has each ``doc_id`` with ``text_sha256``, ``n_chars`` and ``class_id``: the smallest
    ``doc_id`` with the same text in the batch where that text first appeared.
    """

    texts: DataFrame
    members: DataFrame

    @classmethod
    def of(cls, docs: DataFrame, snapshots: Sequence[Snapshot] = ()) -> "Batch":
        texts = select_texts(docs)
        sha256 = F.sha2(_content(), 256).alias("text_sha256")
        doc_hashes, metrics = checkpoint_with_metrics(
            texts.select("doc_id", sha256, F.length("text").alias("n_chars")),
            count=F.count("*"),
        )
        groups = doc_hashes.groupBy("text_sha256").agg(
            F.min("doc_id").alias("doc_id"), F.count("*").alias("copies")
        )
        # Most documents are unique, so limit the lookup table to groups with duplicates.
        duplicate_groups = (
            groups.join(
                _lookup_existing_classes(texts, groups, metrics["count"], snapshots),
                "doc_id",
                "left",
            )
            .filter("copies > 1 OR class_id IS NOT NULL")
            .selectExpr("text_sha256", "coalesce(class_id, doc_id) AS class_id")
        )
        members = lookup_join(
            doc_hashes, duplicate_groups, ["text_sha256"], "left", spread_by=["doc_id"]
        )
        return cls(
            texts, members.withColumn("class_id", F.coalesce("class_id", "doc_id"))
        )

    def seal(self, folder: str) -> Snapshot:
        """Write the previously unseen texts to a new directory and return them as a snapshot."""
        spark = self.texts.sparkSession
        duplicate_ids = Lookup.of(
            self.members.filter("doc_id != class_id").select("doc_id")
        )
        num_new_texts = self.members.count() - duplicate_ids.count
        num_shards = max(
            ceil(num_new_texts / KEYS_PER_FILTER), get_shuffle_partitions(spark)
        )
        new_texts = (
            self.texts.join(duplicate_ids.join_side, "doc_id", "anti")
            .select(F.col("doc_id").alias("class_id"), _content().alias("content"))
            .withColumn("digest", digest_of(F.sha2("content", 256)))
        )
        write_bucketed(
            new_texts.repartition(num_shards, "digest"),
            f"{folder}/texts",
            "digest",
            num_shards,
        )
        stored_digests = spark.read.schema("digest bigint").parquet(f"{folder}/texts")
        by_shard = stored_digests.select(_shard_column(num_shards), "digest").groupBy(
            "shard"
        )
        by_shard.applyInArrow(_build_filter, _FILTERS_SCHEMA).write.parquet(
            f"{folder}/filters"
        )
        # Write the layout last as a commit marker, so an incomplete snapshot cannot be opened.
        spark.sql(f"SELECT {num_shards} AS shards").write.parquet(f"{folder}/layout")
        return Snapshot.open(spark, folder)


def find_exact_duplicates(docs: DataFrame, batches: int = 3) -> DataFrame:
    """Return each ``doc_id`` with its ``keep_id``, ``group_size``, ``kept`` and ``text_sha256``.

    Documents are processed in roughly equal ``batches`` by ascending ``doc_id``; the batch count
    does not affect the result. Null, empty and blank texts are duplicates of each other.
    """
    texts = select_texts(docs)
    fractions = [n / batches for n in range(1, batches + 1)]
    quantiles = texts.agg(F.approx_percentile("doc_id", fractions)).first()[0] or []
    snapshots, member_dfs, remaining = [], [], texts
    for upper_bound in sorted(set(quantiles[:-1])):
        batch = Batch.of(remaining.filter(F.col("doc_id") <= upper_bound), snapshots)
        snapshots.append(batch.seal(new_scratch_dir(docs.sparkSession, "snapshot")))
        member_dfs.append(batch.members)
        remaining = texts.filter(F.col("doc_id") > upper_bound)
    return select_canonical_documents(
        reduce(
            DataFrame.unionByName, member_dfs, Batch.of(remaining, snapshots).members
        )
    )


def select_canonical_documents(members: DataFrame) -> DataFrame:
    """Mark the text with the most code points per class as kept; break ties by lowest ``doc_id``."""
    keep_id = F.min_by("doc_id", F.struct(-F.col("n_chars"), "doc_id")).alias("keep_id")
    members = checkpoint_rows(members)
    groups = members.groupBy("class_id").agg(keep_id, F.count("*").alias("group_size"))
    duplicate_groups = groups.filter("group_size > 1")
    return lookup_join(
        members, duplicate_groups, ["class_id"], "left", spread_by=["doc_id"]
    ).selectExpr(
        "doc_id",
        "coalesce(keep_id, doc_id) AS keep_id",
        "coalesce(group_size, 1) AS group_size",
        "coalesce(keep_id = doc_id, true) AS kept",
        "text_sha256",
    )


def digest_of(sha256: Column) -> Column:
    """Return the 64-bit hash used as the filter and bucket key. Collisions are possible."""
    return F.xxhash64(sha256)


def _lookup_existing_classes(
    texts: DataFrame, groups: DataFrame, count: int, snapshots: Sequence[Snapshot]
) -> DataFrame:
    """Look up the ``class_id`` of each group whose content is in a snapshot, keyed by ``doc_id``."""
    if not snapshots:
        return empty_table(texts.sparkSession, "doc_id bigint, class_id bigint")
    groups = groups.select("doc_id", digest_of(F.col("text_sha256")).alias("digest"))
    filter_hits = (
        snapshot.screen(groups, count).withColumn("snapshot", F.lit(index))
        for index, snapshot in enumerate(snapshots)
    )
    positives = Lookup.of(
        groups.join(reduce(DataFrame.unionByName, filter_hits).distinct(), "digest")
    )
    candidates = texts.join(positives.join_side, "doc_id").withColumn(
        "content", _content()
    )
    candidates = checkpoint_rows(candidates.drop("text"))
    matches = []
    for index, snapshot in enumerate(snapshots):
        stored_texts = snapshot.texts.withColumnRenamed("content", "stored")
        pairs = candidates.filter(F.col("snapshot") == index).join(
            stored_texts, "digest"
        )
        # Compare content after the join: adding it to the join key would reshuffle the buckets.
        matches.append(
            pairs.selectExpr("doc_id", "IF(content = stored, class_id, NULL) class_id")
        )
    matches_by_doc = reduce(DataFrame.unionByName, matches).groupBy("doc_id")
    return matches_by_doc.agg(F.min("class_id").alias("class_id"))


def _content() -> Column:
    return F.regexp_replace("text", WHITESPACE_PATTERN, "").cast("binary")


def _shard_column(num_shards: int) -> Column:
    return F.pmod("digest", F.lit(num_shards)).alias("shard")


def _build_filter(shard: pa.Table) -> pa.Table:
    fuse_filter = FuseFilter.of(shard["digest"].to_numpy())
    return pa.Table.from_pylist(
        [{"shard": shard["shard"][0].as_py(), **fuse_filter._asdict()}]
    )


def _probe_filters(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for keys, filter_row in zip(
            batch["digests"], batch.select(FuseFilter._fields).to_pylist()
        ):
            digests = keys.values.to_numpy()
            yield pa.record_batch(
                {"digest": digests[FuseFilter(**filter_row).may_hold(digests)]}
            )
