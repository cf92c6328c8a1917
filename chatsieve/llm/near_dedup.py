"""Near-duplicate detection with MinHash, using an inverted index of signature coordinates.

Two signatures match at a coordinate with probability equal to the documents' Jaccard similarity.
Documents are indexed by (coordinate, value), and a pair is retained if it shares enough posting
lists. Prefix filtering and skip merging (Li, Lu and Lu, 2008) keep this cheap: with lists sorted by
ascending length, such a pair must share one of the first few, the *prefix*. Only these lists are
merged. Longer lists are only probed for the candidates generated from the prefix.

Each list is merged in the candidate group of its *home*, the document with the highest typicality
score, and a document is shuffled once per distinct home in its prefix. Oversized groups are split
into slices and joined within each slice, which connects most of a large cluster through the home
document; only documents still unconnected are then compared across slices. Tasks emit spanning
trees rather than all pairs. Documents with identical shingle sets share one representative.
"""

from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.graphs.algorithms import connected_components
from chatsieve.llm import arrays
from chatsieve.llm.corpus import select_texts
from chatsieve.llm.minhash import MinHash
from chatsieve.llm.parcels import (
    Blocks,
    Columns,
    get_block_bytes,
    map_tiles,
    materialize_bucketed,
)
from chatsieve.llm.tallies import (
    FirstDocuments,
    Totals,
    find_first_documents,
    count_hashes,
)
from chatsieve.plans.lookups import lookup_join, get_shuffle_partitions
from chatsieve.plans.scratch import checkpoint_rows, checkpoint_with_metrics

_PROFILES_SCHEMA = (
    "doc_id bigint, n_shingles bigint, original bigint, typicality double,"
    " coordinates array<smallint>, lists array<bigint>, signature binary, shingles binary"
)
_TREES_SCHEMA = "home bigint, doc_id bigint, root bigint, outside boolean"
# Per-document overhead in a tile, on top of its shingles. Bounds the number of pairs per tile.
_DOCUMENT_BYTES = 8192


class _SignatureBlock(NamedTuple):
    """``digest`` hashes the full shingle set; ``lists`` has one posting list key per coordinate."""

    doc_id: np.int64
    text: bytes
    n_shingles: np.int64
    digest: np.uint64
    lists: np.uint64


def find_near_duplicates(docs: DataFrame, minhash: MinHash = MinHash()) -> DataFrame:
    """Return each ``doc_id`` with its ``n_shingles``, ``component_id`` and ``kept`` flag.

    Text is split on ASCII whitespace, and only A-Z is lowercased. A text shorter than the shingle
    size yields one shingle of all its words; a null, empty or blank text has no shingles or edges.
    Every edge is verified against the full shingle sets. A component's ID is its smallest
    ``doc_id``, which is the document that is kept.
    """
    spark = docs.sparkSession
    blocks = Blocks.of(
        select_texts(docs), partial(_compute_signatures, minhash), _SignatureBlock
    )
    posting_bytes = 8 * minhash.coordinates * blocks.documents
    num_buckets = max(
        posting_bytes // get_block_bytes(spark), get_shuffle_partitions(spark)
    )
    firsts = find_first_documents(
        blocks, lambda block: (block.digest, block.doc_id), num_buckets
    ).stored()
    list_sizes = count_hashes(blocks, _build_postings, num_buckets, firsts)
    profiles = blocks.to_frame(
        partial(_build_profiles, minhash), _PROFILES_SCHEMA, firsts, list_sizes
    )
    # Bucket by ID so each pass over the tiles can look up shingle sets without shuffling them all.
    profiles = materialize_bucketed(profiles, "doc_id")

    edges = _find_spanning_edges(profiles.filter(F.size("lists") > 0), minhash)
    components = connected_components(edges.toDF("node", "other")).toDF(
        "original", "component"
    )
    shingle_counts = profiles.select("doc_id", "n_shingles", "original")
    return (
        lookup_join(
            shingle_counts, components, ["original"], "left", spread_by=["doc_id"]
        )
        .selectExpr(
            "doc_id", "n_shingles", "coalesce(component, original) AS component_id"
        )
        .withColumn("kept", F.col("doc_id") == F.col("component_id"))
    )


def _find_spanning_edges(profiles: DataFrame, minhash: MinHash) -> DataFrame:
    """Return (``doc_id``, ``root``) edges with the same connectivity as the similarity graph."""
    candidates = checkpoint_rows(_assign_candidate_groups(profiles))
    slice_counts = candidates.groupBy("home").agg(
        _count_slices(F.lit(True)).alias("slices")
    )
    oversized_groups, metrics = checkpoint_with_metrics(
        slice_counts.filter("slices > 1"), homes=F.count("*")
    )
    candidates = lookup_join(
        candidates, oversized_groups, ["home"], "left", spread_by=["doc_id"]
    )
    trees = checkpoint_rows(
        _join_tiles(
            _tile_within_slices(candidates.fillna({"slices": 1})), profiles, minhash
        )
    )
    if metrics["homes"]:
        # The home document was replicated to every slice, so deduplicate before the second pass.
        join_keys = ["home", "doc_id"]
        first_pass = checkpoint_rows(
            candidates.filter("slices > 1")
            .join(trees, join_keys)
            .dropDuplicates(join_keys)
        )
        trees = trees.unionByName(
            _join_tiles(_tile_across_slices(first_pass), profiles, minhash)
        )
    return trees.filter("doc_id != root").select("doc_id", "root")


def _assign_candidate_groups(profiles: DataFrame) -> DataFrame:
    """Return one row per document and ``home`` of its prefix lists, with their ``coordinates``."""
    tile_fraction = (8 * F.col("n_shingles") + _DOCUMENT_BYTES) / get_block_bytes(
        profiles.sparkSession
    )
    postings = profiles.select(
        "doc_id",
        "typicality",
        F.least(tile_fraction, F.lit(1.0)).alias("share_of_tile"),
        F.inline(F.arrays_zip("coordinates", "lists")).alias("coordinate", "list"),
    )
    home = F.max_by("doc_id", F.struct("typicality", "doc_id")).alias("home")
    posting_lists = (
        postings.groupBy("list")
        .agg(home, F.count("*").alias("size"))
        .filter("size > 1")
    )
    return (
        lookup_join(
            postings, posting_lists.drop("size"), ["list"], spread_by=["doc_id"]
        )
        .groupBy("home", "doc_id", "share_of_tile")
        .agg(F.collect_list("coordinate").alias("coordinates"))
    )


def _count_slices(condition: Column) -> Column:
    """Build an aggregate for the number of slices needed by candidates matching ``condition``."""
    return F.ceil(F.sum(F.col("share_of_tile") * condition.cast("int"))).cast("int")


def _tile_within_slices(candidates: DataFrame) -> DataFrame:
    """Assign one tile per slice, replicating the home document to all of them."""
    slice_ids_sql = (
        "IF(doc_id = home, sequence(0, slices - 1), array(pmod(hash(doc_id), slices)))"
    )
    tiles = F.expr(
        f"transform({slice_ids_sql}, slice -> struct(struct(home, slice), true, true))"
    )
    return candidates.withColumns({"root": F.col("doc_id"), "tiles": tiles})


def _tile_across_slices(first_pass: DataFrame) -> DataFrame:
    """Reassign slices, placing documents already ``linked`` to their home first.

    Each slice of unlinked documents probes itself and all earlier slices, with one tile per pair.
    """
    is_unlinked = F.col("outside")
    slice_counts = first_pass.groupBy("home").agg(
        _count_slices(~is_unlinked).alias("linked"),
        _count_slices(is_unlinked).alias("others"),
    )
    slice_id_sql = (
        "IF(outside, linked + pmod(hash(doc_id), others), pmod(hash(doc_id), linked))"
    )
    tiles_sql = """transform(
        sequence(IF(outside, 0, linked), linked + others - 1),
        other -> struct(struct(home, greatest(slice, other), least(slice, other)),
                        slice >= other, slice <= other))"""
    return (
        lookup_join(
            first_pass,
            slice_counts.filter("others > 0"),
            ["home"],
            spread_by=["doc_id"],
        )
        .withColumn("slice", F.expr(slice_id_sql))
        .withColumn("tiles", F.expr(tiles_sql))
    )


def _join_tiles(
    candidates: DataFrame, profiles: DataFrame, minhash: MinHash
) -> DataFrame:
    """Shuffle candidates and their shingles to their ``tiles``; run a similarity join per tile."""
    members = candidates.join(
        profiles.select("doc_id", "signature", "shingles"), "doc_id"
    ).select(
        *("home", "doc_id", "root", "coordinates", "signature", "shingles"),
        (F.col("doc_id") != F.col("home")).alias("guest"),
        F.inline("tiles").alias("tile", "probes", "posted"),
    )
    return map_tiles(
        members,
        ["probes", "guest", "doc_id"],
        partial(_build_spanning_trees, minhash),
        _TREES_SCHEMA,
    )


def _build_spanning_trees(minhash: MinHash, tiles: pa.RecordBatch) -> Columns:
    """Return each row's new ``root`` and whether it is still ``outside`` its home's tree."""
    starts = arrays.find_run_starts(tiles["tile"].to_numpy())
    is_home = ~tiles["guest"].to_numpy(zero_copy_only=False)
    roots = np.empty(len(tiles), np.int64)
    is_unlinked = np.empty(len(tiles), bool)
    for rows in map(slice, starts, [*starts[1:], len(tiles)]):
        roots[rows] = tile_roots = minhash.link(tiles[rows])
        is_unlinked[rows] = (tile_roots[:, None] != tile_roots[is_home[rows]]).all(
            axis=1
        )
    return {
        "home": tiles["home"],
        "doc_id": tiles["doc_id"],
        "root": roots,
        "outside": is_unlinked,
    }


def _compute_signatures(
    minhash: MinHash, doc_id: np.ndarray, text: pa.Array
) -> _SignatureBlock:
    shingle_counts = np.empty(len(text), np.int64)
    digests = np.empty((len(text), 2), np.uint64)
    signatures = np.empty((len(text), minhash.coordinates), np.uint64)
    for row, shingles in enumerate(minhash.shingle_sets(text)):
        shingle_counts[row], signatures[row] = len(shingles), minhash.signature(
            shingles
        )
        digests[row] = shingles.sum(), arrays.mix64(shingles).sum()
    list_keys = arrays.combine(signatures, np.arange(minhash.coordinates))
    return _SignatureBlock(doc_id, text, shingle_counts, digests, list_keys)


def _find_representatives(
    block: _SignatureBlock, firsts: FirstDocuments
) -> tuple[np.ndarray, np.ndarray]:
    """Return the first ID with each document's shingle set, and the representatives' indices."""
    has_shingles = block.n_shingles > 0
    representative_ids = np.where(has_shingles, firsts.of(block.digest), block.doc_id)
    return representative_ids, np.flatnonzero(
        has_shingles & (representative_ids == block.doc_id)
    )


def _build_postings(
    block: _SignatureBlock, firsts: FirstDocuments
) -> tuple[np.ndarray, np.ndarray]:
    list_keys = block.lists[_find_representatives(block, firsts)[1]].ravel()
    return list_keys, np.ones(len(list_keys), bool)


def _build_profiles(
    minhash: MinHash, block: _SignatureBlock, firsts: FirstDocuments, totals: Totals
) -> Columns:
    """Return each document's representative (``original``) and its shared prefix posting lists.

    Most documents share none, in which case their signature and shingles are left empty.
    """
    representative_ids, indexed_rows = _find_representatives(block, firsts)
    list_keys = block.lists[indexed_rows]
    list_sizes = totals.of(list_keys.ravel()).reshape(list_keys.shape)
    prefix = np.lexsort((list_keys, list_sizes))[:, : minhash.prefix_length]
    is_shared = np.zeros(block.lists.shape, bool)
    is_shared[indexed_rows[:, None], prefix] = (
        np.take_along_axis(list_sizes, prefix, axis=1) > 1
    )
    typicality = np.zeros(len(representative_ids))
    typicality[indexed_rows] = np.log(list_sizes).sum(axis=1)

    is_candidate = is_shared.any(axis=1)
    offsets = arrays.lengths_to_offsets(is_shared.sum(axis=1))
    signatures = block.lists[is_candidate].astype(np.uint32).ravel()
    shingles = np.concatenate(
        [list_keys[:0, 0], *minhash.shingle_sets(block.text.filter(is_candidate))]
    )
    return {
        "doc_id": block.doc_id,
        "n_shingles": block.n_shingles,
        "original": representative_ids,
        "typicality": typicality,
        "coordinates": arrays.to_list_array(np.nonzero(is_shared)[1], offsets),
        "lists": arrays.to_list_array(block.lists[is_shared].view(np.int64), offsets),
        "signature": arrays.to_binary_array(
            signatures, arrays.lengths_to_offsets(is_candidate * minhash.coordinates)
        ),
        "shingles": arrays.to_binary_array(
            shingles, arrays.lengths_to_offsets(is_candidate * block.n_shingles)
        ),
    }
