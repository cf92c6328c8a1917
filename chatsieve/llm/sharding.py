"""Consistent hashing with bounded loads (Mirrokni, Thorup and Zadimoghaddam, 2018), all in SQL.

Shards own virtual nodes on a ring. A document goes clockwise from its hash to the first node whose
shard still has room. Documents take their turns in ring order, so each node receives a consecutive
range of them, and the ranges follow from one pass over the nodes alone.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.llm.corpus import deduplicate_documents, select_texts
from chatsieve.plans.lookups import get_shuffle_partitions
from chatsieve.plans.scratch import checkpoint_rows, checkpoint_with_metrics

MAX_RING_NODES = 65_536

_SECTORS_PER_TASK = 8


def assign_shards(
    docs: DataFrame, shards: int, virtual_nodes: int = 128, slack: float = 0.0
) -> DataFrame:
    """Each document's ``shard`` and ``slot`` in it, both from 0, its ``size`` and ``text_crc32``.

    Without ``slack`` the shards' row counts are at most one apart. With it a shard takes up to
    ``1 + slack`` times its share, and fewer documents move when shards or documents are added.

    Only ``doc_id`` places a document, so copies of a text are spread like any other rows, and it
    also breaks ties between hashes. ``size`` is the text's UTF-8 bytes plus 8 for the id; a null
    text has no bytes.
    """
    nodes = shards * virtual_nodes
    if min(shards, virtual_nodes) < 1 or nodes > MAX_RING_NODES or slack < 0:
        raise ValueError(
            f"A ring has 1 to {MAX_RING_NODES} nodes, and slack is not negative"
        )
    keys = select_texts(docs).select(
        "doc_id",
        (F.octet_length("text").cast("bigint") + 8).alias("size"),
        F.crc32("text").alias("text_crc32"),
        F.xxhash64("doc_id").alias("position"),
    )
    ring = docs.sparkSession.range(nodes, numPartitions=1).select(
        F.floor(F.col("id") / virtual_nodes).cast("int").alias("shard"),
        F.xxhash64(F.lit("node"), "id").alias("position"),
    )
    points, found = checkpoint_with_metrics(
        keys.unionByName(ring, allowMissingColumns=True), documents=F.count("doc_id")
    )
    total = found["documents"]
    points = checkpoint_rows(_with_ring_rank(points))
    stays = _assign_node_ranges(
        points.filter(F.col("doc_id").isNull()),
        _compute_shard_capacities(total, shards, slack),
        total,
    )

    # A range join made an equi-join: the stays, cut at stretches, are at most 3 rows for each node.
    def stretch(turn: Column) -> Column:
        return F.floor(turn / (total // nodes + 1))

    stretches = F.explode(F.sequence(stretch(F.col("first")), stretch(F.col("last"))))
    waiting = points.filter(F.col("doc_id").isNotNull()).drop("shard")
    return (
        waiting.withColumn("stretch", stretch(F.col("turn")))
        .join(F.broadcast(stays.withColumn("stretch", stretches)), "stretch")
        .filter("turn BETWEEN first AND last")
        .selectExpr(
            "doc_id", "size", "text_crc32", "shard", "first_slot + turn - first AS slot"
        )
    )


def write_shards(
    docs: DataFrame, assignment: DataFrame, folder: str, rows_per_file: int = 100_000
) -> None:
    """Write a new folder of ``slot`` and ``document``, as Parquet files under ``shard=S/part=P``.

    Each part is one file of consecutive slots, in order, so no task has to write a whole shard.
    """
    rows = deduplicate_documents(docs).select("doc_id", F.struct("*").alias("document"))
    placed = rows.join(assignment.select("doc_id", "shard", "slot"), "doc_id").drop(
        "doc_id"
    )
    parts = placed.withColumn("part", F.floor(F.col("slot") / rows_per_file))
    in_order = parts.repartition("shard", "part").sortWithinPartitions(
        "shard", "part", "slot"
    )
    in_order.write.partitionBy("shard", "part").parquet(folder)


def _with_ring_rank(points: DataFrame) -> DataFrame:
    """Add ``turn``: how many documents lie before a document or node on the ring.

    The ring is sorted in equal sectors. Only one count for each sector meets in a single task.
    """
    bits = (
        _SECTORS_PER_TASK * get_shuffle_partitions(points.sparkSession)
    ).bit_length()
    points = points.withColumn("sector", F.shiftright("position", 64 - bits))
    sizes = points.groupBy("sector").agg(F.count("doc_id").alias("documents"))
    earlier = F.sum("documents").over(Window.orderBy("sector")) - F.col("documents")
    sector = Window.partitionBy("sector").orderBy("position", "doc_id", "shard")
    within = F.count("doc_id").over(sector.rowsBetween(Window.unboundedPreceding, -1))
    return (
        points.join(
            F.broadcast(sizes.select("sector", earlier.alias("earlier"))), "sector"
        )
        .withColumn("turn", F.col("earlier") + within)
        .drop("sector", "earlier")
    )


def _compute_shard_capacities(total: int, shards: int, slack: float) -> Column:
    """An array of how many documents each shard may take."""
    share, spare = divmod(total + int(total * slack), shards)
    numbers = F.sequence(F.lit(0), F.lit(shards - 1))
    return F.transform(numbers, lambda shard: (shard < spare).cast("bigint") + share)


def _assign_node_ranges(nodes: DataFrame, capacities: Column, total: int) -> DataFrame:
    """For each node that takes documents: ``shard``, turns ``first`` to ``last``, ``first_slot``.

    A node takes as many of the documents that have reached it as its shard has room for, and the
    rest go on. Those left at the end of the ring find room on a second lap.
    """

    def visit(state: Column, node: Column) -> Column:
        shard = node["shard"]
        room = state["room"]
        placed = state["placed"]
        taken = F.least(node["turn"] - placed, room[shard])
        stay = F.struct(
            shard.alias("shard"),
            placed.alias("first"),
            (placed + taken - 1).alias("last"),
            (F.col("capacities")[shard] - room[shard]).alias("first_slot"),
        )
        less_room = F.transform(
            room, lambda n, i: F.when(i == shard, n - taken).otherwise(n)
        )
        after = F.struct(
            less_room.alias("room"),
            (placed + taken).alias("placed"),
            F.concat(state["stays"], F.array(stay)).alias("stays"),
        )
        return F.when(taken > 0, after).otherwise(state)

    laps = nodes.withColumn("lap", F.explode(F.lit([1, 2])))
    reached = F.when(F.col("lap") == 1, F.col("turn")).otherwise(total).alias("turn")
    route = F.sort_array(F.collect_list(F.struct("lap", "position", "shard", reached)))
    no_stays = F.array().cast(
        "array<struct<shard:int,first:bigint,last:bigint,first_slot:bigint>>"
    )
    start = F.struct(
        F.col("capacities").alias("room"),
        F.lit(0).cast("bigint").alias("placed"),
        no_stays.alias("stays"),
    )
    ring = laps.agg(route.alias("route"), capacities.alias("capacities"))
    return ring.select(F.inline(F.aggregate("route", start, visit)["stays"]))
