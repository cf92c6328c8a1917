"""Segment-based blocking for fuzzy line matching, with recursive subdivision of skewed keys.

Millions of templated lines can share a segment, and comparing all pairs would be quadratic.
However, removing a segment that the edits leave intact, or a common prefix or suffix, preserves the
edit distance between two lines. The remaining strings, called *cores*, are therefore split into
segments again until no key is skewed. No matches are lost.

An *entry* is a line paired with one blocking ``key``. Its ``choice`` is an index into
``enumerate_shifts`` that identifies which substring of its ``core`` the key represents.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.llm.parcels import get_block_bytes
from chatsieve.plans.lookups import lookup_join

# Per-line overhead added to the text size when sizing tiles. It bounds the pairs per tile.
LINE_WEIGHT_BYTES = 4096
DEFERRED_SCHEMA = (
    "struct<key: bigint, indexed: boolean, surplus: int,"
    " doc_id: bigint, text: string, core: string>"
)

# Up to this many slices, replicating each to all the others is cheaper than subdividing again.
_MOST_SLICES = 8


def enumerate_shifts(max_edits: int) -> list[tuple[int, int, int]]:
    """List the positions at which a line can contain a segment of a shorter line.

    Each is a ``(length_diff, segment, shift)`` tuple. At least one intact segment has no more edits
    before it than segments before it, and likewise after it.
    """
    return [
        (length_diff, before, shift)
        for length_diff in range(max_edits + 1)
        for before, after in enumerate(range(max_edits, -1, -1))
        for shift in range(
            max(-before, length_diff - after), min(before, length_diff + after) + 1
        )
    ]


def defer_skewed_keys(entries: DataFrame, max_edits: int) -> DataFrame:
    """Move entries with skewed keys into the ``deferred`` struct, removing the shared segment.

    Entries whose cores are too short to split again are not deferred and are compared in tiles.
    """
    length_diff, target_length, start, end = _chosen_substring_bounds(max_edits)
    should_defer = F.least("index_slices", "probe_slices") > _MOST_SLICES
    should_defer &= target_length - (end - start) > max_edits
    core = F.concat(F.left("core", start), F.substr("core", end + 1))
    entry = F.struct("key", "indexed", length_diff, "doc_id", "text", core).cast(
        DEFERRED_SCHEMA
    )
    return entries.withColumns(
        {
            "deferred": F.when(should_defer, entry),
            "indexed": F.col("indexed") & ~should_defer,
            "index_slices": F.when(should_defer, 1).otherwise(F.col("index_slices")),
            "text": F.when(should_defer, "").otherwise(F.col("text")),
        }
    )


def subdivide_deferred(deferred: DataFrame, max_edits: int) -> DataFrame:
    """Split deferred cores into segment entries, keeping only keys with candidate pairs."""
    choices = F.explode(
        F.sequence(F.lit(0), F.lit(len(enumerate_shifts(max_edits)) - 1))
    )
    chosen_shift = _chosen_shift(max_edits)
    length_diff, target_length, start, end = _chosen_substring_bounds(max_edits)
    probes = (
        _trim_common_affixes(deferred)
        .withColumn("choice", choices)
        .filter(F.col("surplus") == length_diff)
        .filter((target_length >= 0) & (start >= 0) & (end <= F.length("core")))
        .withColumn(
            "key",
            F.xxhash64(
                "key", chosen_shift[1], F.substr("core", start + 1, end - start)
            ),
        )
        .withColumn("indexed", F.col("indexed") & (chosen_shift[2] == 0))
        .drop("surplus")
    )
    tile_bytes = get_block_bytes(deferred.sparkSession)
    entry_bytes = F.least(F.octet_length("text") + LINE_WEIGHT_BYTES, F.lit(tile_bytes))
    key_stats = probes.groupBy("key").agg(
        F.ceil(F.sum(F.when(F.col("indexed"), entry_bytes)) / tile_bytes).cast("int"),
        F.ceil(F.sum(entry_bytes) / tile_bytes).cast("int"),
        F.count("*"),
    )
    key_stats = key_stats.toDF("key", "index_slices", "probe_slices", "entries")
    candidate_keys = key_stats.filter("index_slices > 0 AND entries > 1").drop(
        "entries"
    )
    return lookup_join(probes, candidate_keys, ["key"], spread_by=["doc_id", "line"])


def _chosen_shift(max_edits: int) -> Column:
    return F.lit([list(shift) for shift in enumerate_shifts(max_edits)])[
        F.col("choice")
    ]


def _chosen_substring_bounds(max_edits: int) -> tuple[Column, ...]:
    """Return an entry's length difference, target core length, and substring start and end."""
    length_diff, segment, shift = (_chosen_shift(max_edits)[i] for i in range(3))
    target_length = F.length("core") - length_diff
    bounds = (
        F.floor(n * target_length / (max_edits + 1)).cast("int")
        for n in (segment, segment + 1)
    )
    return length_diff, target_length, *(shift + bound for bound in bounds)


def _trim_common_affixes(deferred: DataFrame) -> DataFrame:
    """Trim the prefix and suffix common to all cores of a key, which preserves edit distances."""
    core = F.col("core")
    prefix_len, suffix_len = (
        _common_prefix_length(F.min(c), F.max(c)) for c in (core, F.reverse(core))
    )
    affix_lengths = deferred.groupBy("key").agg(
        prefix_len.alias("head"),
        F.least(prefix_len + suffix_len, F.min(F.length(core))).alias("trimmed"),
    )
    trimmed_core = F.expr("substr(core, head + 1, length(core) - trimmed)")
    # Deduplicate: a periodic line matches one segment at several shifts, each giving the same core.
    joined = lookup_join(
        deferred.distinct(), affix_lengths, ["key"], spread_by=["doc_id", "line"]
    )
    return joined.withColumn("core", trimmed_core).drop("head", "trimmed")


def _common_prefix_length(a: Column, b: Column) -> Column:
    matches = F.zip_with(F.split(a, ""), F.split(b, ""), lambda x, y: x.eqNullSafe(y))
    return (
        F.when(a == b, F.length(a))
        .otherwise(F.array_position(matches, False) - 1)
        .cast("int")
    )
