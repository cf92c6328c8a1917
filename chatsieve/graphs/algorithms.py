"""Graph algorithms as joins and aggregates. Edges are DataFrames of ``node`` and ``other``.

A hub can account for a large share of all edges. To handle this skew, edges are joined to node
values only with salted or broadcast joins, and are reduced only with map-side partial aggregation.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import count

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.plans.lookups import Lookup, lookup_join, total_bytes
from chatsieve.plans.scratch import (
    checkpoint_rows,
    checkpoint_with_metrics,
    table_and_measure,
)

_LINKS_PER_CHUNK = 10_000
_SELF_LOOP_DISCOUNT = 10
_SKIP_UPDATE_MODULUS = 4
_STEPS_BEFORE_SPLITTING = 12
_EDGES_PER_TASK = 500_000


@dataclass(frozen=True)
class Adjacency:
    """Adjacency lists: each node's ``degree``, and its ``neighbours`` in numbered, bounded chunks.

    Joining on node and chunk distributes a hub's neighbours across many tasks.
    """

    degrees: Lookup
    chunks: Lookup

    @classmethod
    def of(cls, edges: DataFrame) -> "Adjacency":
        """Build adjacency lists from ``edges``, which must be distinct and cheap to rescan."""
        degrees = Lookup.of(edges.groupBy("node").agg(F.count("*").alias("degree")))
        chunks = (
            lookup_join(edges, degrees, ["node"], spread_by=["other"])
            .groupBy(
                "node", (F.pmod(F.hash("other"), cls.chunk_count()) + 1).alias("chunk")
            )
            .agg(F.collect_list("other").alias("neighbours"))
        )
        return cls(degrees, Lookup.of(chunks))

    @staticmethod
    def chunk_count() -> Column:
        """Return the number of chunks for a node's ``degree``. Chunks are numbered from 1."""
        return F.ceil(F.col("degree") / _LINKS_PER_CHUNK).cast("int")

    def expand(self, rows: DataFrame, spread_by: Sequence[str]) -> DataFrame:
        """Explode rows with a ``node`` and its ``degree`` into one row per ``neighbour``."""
        chunked = rows.withColumn(
            "chunk", F.explode(F.sequence(F.lit(1), self.chunk_count()))
        )
        joined = lookup_join(
            chunked, self.chunks, ["node", "chunk"], spread_by=spread_by
        )
        return joined.select(*rows.columns, F.explode("neighbours").alias("neighbour"))


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions, preserving its other columns."""
    attribute_cols = [name for name in edges.columns if name not in ("node", "other")]
    reversed_edge = F.struct(F.col("other").alias("node"), F.col("node").alias("other"))
    return edges.select(
        F.inline(F.array(F.struct("node", "other"), reversed_edge)), *attribute_cols
    )


def count_paths(
    pairs: DataFrame, first_hops: DataFrame, second_hops: DataFrame
) -> DataFrame:
    """Count the two-hop ``paths`` from ``node`` to ``other`` for each pair.

    All inputs must be distinct edges, and both hop inputs must be cheap to rescan. Pairs with no
    path are omitted. Either endpoint can have a very high degree, so each pair is expanded from
    its lower-degree endpoint and joined to the remaining hop. As in triangle counting, this bounds
    the work by edges^1.5 regardless of skew.
    """
    forward = Adjacency.of(first_hops)
    backward = Adjacency.of(_reverse_edges(second_hops))
    out_degrees = forward.degrees.renamed("node", "leaving")
    in_degrees = backward.degrees.renamed("other", "arriving")
    pair_degrees = lookup_join(pairs, out_degrees, ["node"], spread_by=["other"])
    pair_degrees = checkpoint_rows(
        lookup_join(pair_degrees, in_degrees, ["other"], spread_by=["node"])
    )

    forward_pairs = pair_degrees.where("leaving <= arriving").withColumnRenamed(
        "leaving", "degree"
    )
    backward_pairs = pair_degrees.where("leaving > arriving").withColumnRenamed(
        "arriving", "degree"
    )
    paths = _find_two_hop_paths(forward_pairs, forward, second_hops).unionByName(
        _reverse_edges(
            _find_two_hop_paths(
                _reverse_edges(backward_pairs), backward, _reverse_edges(first_hops)
            )
        )
    )
    return paths.groupBy("node", "other").agg(F.count("*").alias("paths"))


def find_forest_roots(parents: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Add ``root`` and ``depth`` to rows of ``node`` and ``parent`` (null for a root).

    ``group_cols`` identify independent forests. Uses pointer jumping: in each iteration a node
    takes the pointer of its furthest known ancestor, so a chain of length n takes log₂ n steps.
    """
    active = parents.withColumns(
        {
            "root": F.coalesce("parent", "node"),
            "depth": F.col("parent").isNotNull().cast("int"),
            "settled": F.col("parent").isNull(),
        }
    )
    resolved = active.limit(0)
    rows_written = 0
    bytes_written = 0
    while True:
        active, metrics = table_and_measure(
            active,
            count=F.count("*"),
            bytes=total_bytes(active),
            settled=F.count_if("settled"),
        )
        all_nodes = active.unionByName(resolved)
        if metrics["settled"] == metrics["count"]:
            return all_nodes.drop("settled")
        # Resolved nodes are not rewritten, so use cumulative writes to bound the lookup size.
        rows_written = rows_written + metrics["count"]
        bytes_written = bytes_written + metrics["bytes"]
        ancestor_cols = (
            F.col(name).alias(f"next_{name}") for name in ("root", "depth", "settled")
        )
        ancestors = all_nodes.select(
            *group_cols, F.col("node").alias("root"), *ancestor_cols
        )
        resolved = active.where("settled").unionByName(resolved)
        active = lookup_join(
            active.where(~F.col("settled")),
            Lookup(ancestors, rows_written, bytes_written),
            [*group_cols, "root"],
            spread_by=["node"],
        ).select(
            *parents.columns,
            F.col("next_root").alias("root"),
            (F.col("depth") + F.col("next_depth")).alias("depth"),
            F.col("next_settled").alias("settled"),
        )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Each node takes its smallest neighbour as its parent, if that is smaller than itself. The
    resulting trees are contracted into their roots, and the process repeats on the remaining edges.
    The number of non-isolated nodes at least halves every two iterations, regardless of diameter.
    """
    levels = []
    while True:
        edges, metrics = checkpoint_with_metrics(
            symmetrize_edges(edges).distinct(), count=F.count("*")
        )
        if levels and not metrics["count"]:
            return _resolve_roots(levels).toDF("node", "component")
        min_neighbour = F.min(F.when(F.col("other") < F.col("node"), F.col("other")))
        trees = find_forest_roots(
            edges.groupBy("node").agg(min_neighbour.alias("parent"))
        )
        levels.append(Lookup.of(trees.select("node", "root")))
        edges = _contract_edges(edges.where(F.col("node") < F.col("other")), levels[-1])
        edges = edges.where(F.col("node") != F.col("other"))


def k_core(edges: DataFrame, k: int) -> DataFrame:
    """Return the nodes of the largest subgraph with all degrees >= ``k``, with ``core_degree``.

    ``edges`` must be distinct, symmetric and cheap to rescan. Each iteration removes the nodes with
    degree below ``k`` and updates the remaining degrees incrementally. A chain-like graph would
    take one iteration per node, so each time the iteration count doubles, components that have
    converged or are small enough to peel in a single task are finalized and removed.
    """
    is_below_k = f"core_degree < {k}"
    degrees = edges.groupBy("node").agg(F.count("*").alias("core_degree"))
    resolved = degrees.limit(0)
    next_split_step = _STEPS_BEFORE_SPLITTING
    for step in count(1):
        degrees, metrics = table_and_measure(
            degrees, weak=F.count_if(F.expr(is_below_k)), bytes=total_bytes(degrees)
        )
        if not metrics["weak"]:
            return resolved.unionByName(degrees)
        if step == next_split_step:
            newly_resolved, edges, degrees = _resolve_small_or_converged_components(
                edges, degrees, k
            )
            resolved = resolved.unionByName(newly_resolved)
            next_split_step = 2 * step
        pruned_nodes = degrees.where(is_below_k).select(F.col("node").alias("other"))
        # The size of ``degrees`` is an upper bound, so the pruned nodes need not be measured.
        if (
            estimated_lookup := Lookup(pruned_nodes, metrics["weak"], metrics["bytes"])
        ).fits_broadcast:
            pruned_nodes = estimated_lookup
        pruned_edges = lookup_join(
            edges, pruned_nodes, ["other"], "semi", spread_by=["node"]
        )
        degrees = degrees.where(f"NOT {is_below_k}").join(
            pruned_edges.groupBy("node").count(), "node", "left"
        )
        degrees = degrees.selectExpr(
            "node", "core_degree - zeroifnull(count) AS core_degree"
        )


def _resolve_small_or_converged_components(
    edges: DataFrame, degrees: DataFrame, k: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the k-core of small or converged components, and the edges and degrees of the rest."""
    active_nodes = Lookup.of(degrees.select("node"))
    for _ in range(2):
        edges = _reverse_edges(
            lookup_join(edges, active_nodes, ["node"], "semi", spread_by=["other"])
        )
    edges = checkpoint_rows(edges)
    members = checkpoint_rows(connected_components(edges).join(degrees, "node"))
    component_kinds = members.groupBy("component").agg(
        F.when(F.min("core_degree") >= k, "settled")
        .when(F.sum("core_degree") <= _EDGES_PER_TASK, "small")
        .otherwise("open")
        .alias("kind")
    )
    members = checkpoint_rows(
        lookup_join(members, component_kinds, ["component"], spread_by=["node"])
    )
    edges = checkpoint_rows(lookup_join(edges, members, ["node"], spread_by=["other"]))

    def compute_local_core(component: pd.DataFrame) -> pd.DataFrame:
        adjacency = component.groupby("node")["other"].agg(set).to_dict()
        removal_queue = [
            node for node, neighbours in adjacency.items() if len(neighbours) < k
        ]
        for node in removal_queue:
            for neighbour in adjacency.pop(node):
                adjacency[neighbour].remove(node)
                if len(adjacency[neighbour]) == k - 1:
                    removal_queue.append(neighbour)
        return pd.DataFrame(
            [(node, len(neighbours)) for node, neighbours in adjacency.items()]
        )

    local_cores = (
        edges.where("kind = 'small'")
        .groupBy("component")
        .applyInPandas(compute_local_core, degrees.schema)
    )
    return (
        local_cores.unionByName(
            members.where("kind = 'settled'").select(*degrees.columns)
        ),
        edges.where("kind = 'open'").select("node", "other"),
        members.where("kind = 'open'").select(*degrees.columns),
    )


def detect_communities(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``community``, given symmetric edges with an integer ``weight``.

    Label propagation alone converges to many small, dense communities. As in the Louvain method,
    these are contracted into nodes and propagation repeats until a level has no merges. Whether
    two communities merge depends only on their own edges, so unlike with modularity maximization,
    community size does not grow with the size of the graph.
    """
    levels = []
    while True:
        edges, metrics = checkpoint_with_metrics(
            edges.groupBy("node", "other").agg(F.sum("weight").alias("weight")),
            count=F.count("*"),
        )
        vote_edges = _build_vote_edges(edges, metrics["count"]).persist()
        try:
            labels, labels_changed = _propagate_labels(vote_edges)
        finally:
            vote_edges.unpersist()
        if levels and not labels_changed:
            return _resolve_roots(levels).toDF("node", "community")
        levels.append(labels)
        edges = _contract_edges(edges, labels)


def _build_vote_edges(edges: DataFrame, edge_count: int) -> DataFrame:
    """Build edges with the ``weight`` of each vote from ``node`` to ``other``, with self-loops.

    The result is partitioned by node and ``chunk``. A hub has several ``chunks``, numbered from 1.
    """
    is_self_loop = F.col("node") == F.col("other")
    weight = F.col("weight") * F.when(is_self_loop, 1).otherwise(_SELF_LOOP_DISCOUNT)
    degrees = checkpoint_rows(edges.groupBy("node").agg(F.count("*").alias("degree")))
    self_loops = degrees.select(
        "node", F.col("node").alias("other"), F.lit(0).alias("weight")
    )
    hubs = degrees.select("node", Adjacency.chunk_count().alias("chunks")).where(
        "chunks > 1"
    )
    vote_edges = edges.withColumn("weight", weight).unionByName(self_loops)
    parallelism = edges.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(
        edge_count // _EDGES_PER_TASK + 1,
        min(edge_count // _LINKS_PER_CHUNK, parallelism),
    )
    return (
        lookup_join(vote_edges, hubs, ["node"], "left", spread_by=["other"])
        .fillna({"chunks": 1})
        .withColumn("chunk", F.pmod(F.hash("other"), F.col("chunks")) + 1)
        .repartition(num_partitions, "node", "chunk")
    )


def _propagate_labels(vote_edges: DataFrame) -> tuple[Lookup, bool]:
    """Propagate labels until each ``node`` has the label (``root``) with the highest vote weight.

    Self-loops vote for the current label at a discounted weight, and the current label wins ties.
    Each iteration skips a hash-selected subset of nodes to prevent label oscillation between
    neighbours. Returns the labels and whether any node preferred a different label.

    Labels are shuffled to match the partitioning of the persisted vote edges. A broadcast join
    would collect all labels on the driver in every iteration.
    """
    is_self_loop = F.col("node") == F.col("other")
    votes = vote_edges.withColumn("root", F.col("node"))
    for step in count():
        skip_update = F.pmod(F.hash(F.lit(step), "node"), _SKIP_UPDATE_MODULUS) == 0
        candidates = (
            votes.groupBy("other", "root")
            .agg(
                F.sum("weight").alias("weight"),
                F.max(F.when(is_self_loop, F.col("chunks"))).alias("chunks"),
            )
            .withColumn("own", F.col("chunks").isNotNull())
            .groupBy(F.col("other").alias("node"))
            .agg(
                F.max(F.struct("weight", "own", "root"))["root"].alias("best"),
                F.max_by("root", "own").alias("root"),
                F.max("chunks").alias("chunks"),
            )
        )
        has_pending_updates = F.bool_or(F.col("best") != F.col("root"))
        candidates, metrics = table_and_measure(
            candidates,
            count=F.count("*"),
            bytes=total_bytes(candidates),
            restless=has_pending_updates,
        )
        updated = candidates.withColumn(
            "root", F.when(skip_update, F.col("root")).otherwise(F.col("best"))
        )
        if not metrics["restless"]:
            return (
                Lookup(
                    updated.select("node", "root"), metrics["count"], metrics["bytes"]
                ),
                step > 0,
            )
        chunk = F.explode(F.sequence(F.lit(1), "chunks")).alias("chunk")
        labels = updated.select("node", chunk, "root")
        votes = vote_edges.join(labels.hint("shuffle_hash"), ["node", "chunk"])


def _find_two_hop_paths(
    pairs: DataFrame, first_hops: Adjacency, second_hops: DataFrame
) -> DataFrame:
    """Return each pair once per two-hop path from its ``node`` to its ``other``."""
    partial_paths = first_hops.expand(
        pairs.select("node", "other", "degree"), spread_by=["other"]
    )
    closing_edges = second_hops.withColumnRenamed("node", "neighbour")
    paths = lookup_join(
        partial_paths, closing_edges, ["neighbour", "other"], "semi", spread_by=["node"]
    )
    return paths.select("node", "other")


def _reverse_edges(edges: DataFrame) -> DataFrame:
    return edges.withColumns({"node": F.col("other"), "other": F.col("node")})


def _contract_edges(edges: DataFrame, roots: Lookup) -> DataFrame:
    """Replace both endpoints of each edge with their roots."""
    for _ in range(2):
        joined = lookup_join(edges, roots, ["node"], spread_by=["other"])
        edges = _reverse_edges(joined.withColumn("node", F.col("root")).drop("root"))
    return edges


def _resolve_roots(levels: Sequence[Lookup]) -> DataFrame:
    """Map each node in the first level to its root in the last level."""
    members = levels[0].rows.toDF("member", "node")
    for level in levels[1:]:
        joined = lookup_join(members, level, ["node"], "left", spread_by=["member"])
        members = joined.select("member", F.coalesce("root", "node").alias("node"))
    return members
