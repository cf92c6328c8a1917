"""Masking: replace each token that matches a banned word, after case folding, with ``***``.

Trailing spaces are always trimmed from the output; the rest of the text is preserved.
"""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.text import MASK, fold_case, pieces
from chatsieve.operators.policy import Rules
from chatsieve.plans.lookups import Lookup, lookup_join, sample_rows


def mask_words(
    messages: DataFrame,
    word_rules: Rules,
    id_cols: Sequence[str] = ("seq",),
    only: Column | None = None,
    source: DataFrame | None = None,
) -> DataFrame:
    """Add ``masked_content`` and a ``hits`` count to messages uniquely keyed by ``id_cols``.

    Rows that have null content or do not match the ``only`` predicate get null and 0.

    A dictionary small enough to broadcast is applied without a shuffle. A larger one is joined to
    the tokens, and the hits are joined back. This scans the content separately, so if
    ``messages`` is expensive to compute, pass its upstream DataFrame as ``source``.
    """
    only = F.lit(True) if only is None else only
    if word_rules.table.fits_broadcast:
        return _mask_with_arrow(messages, word_rules, only)
    hits = find_word_hits(
        messages.filter(only) if source is None else source, word_rules, id_cols
    )
    return mask_positions(messages, hits, id_cols, only)


def explode_tokens(messages: DataFrame) -> DataFrame:
    """Explode ``content`` into one row per token, with its case-folded ``word`` and ``position``."""
    other_cols = [name for name in messages.columns if name not in ("content", "word")]
    exploded = F.posexplode(pieces(fold_case("content"))).alias("position", "word")
    return messages.select(*other_cols, exploded).filter(F.col("word") != "")


def join_tokens(
    messages: DataFrame, lookup: Lookup, id_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Inner-join the output of ``explode_tokens`` to a lookup table on ``word``."""
    tokens = explode_tokens(messages)
    sample = explode_tokens(sample_rows(messages))
    if lookup.fits_broadcast:
        # Prefilter by hash: few tokens match, and Spark probes numbers much faster than strings.
        hashes = lookup.join_side.select(F.xxhash64("word").alias("hash"))
        tokens = tokens.join(hashes, F.xxhash64("word") == F.col("hash"), "semi")
    return lookup_join(tokens, lookup, ["word"], spread_by=id_cols, sample=sample)


def find_word_hits(
    messages: DataFrame, word_rules: Rules, id_cols: Sequence[str] = ("seq",)
) -> DataFrame:
    """Return the ``explode_tokens`` rows that match a ban in effect for their message."""
    return (
        join_tokens(messages, word_rules.table, id_cols)
        .filter(word_rules.in_force())
        .drop("since")
    )


def mask_positions(
    messages: DataFrame,
    hits: DataFrame,
    id_cols: Sequence[str] = ("seq",),
    only: Column | None = None,
) -> DataFrame:
    """Mask messages as ``mask_words`` does, using ``hits`` selected from ``explode_tokens``."""
    positions = hits.groupBy(*id_cols).agg(
        F.sort_array(F.collect_list("position")).alias("_positions")
    )
    only = F.lit(True) if only is None else only
    text = F.when(only, F.rtrim("content"))
    has_hits = F.col("_positions").isNotNull() & only
    masked = F.when(
        has_hits, _apply_masks_at(F.col("_pieces"), F.col("_positions"))
    ).otherwise(text)
    return (
        messages.join(positions.hint("merge"), list(id_cols), "left")
        .withColumn("_pieces", F.when(has_hits, pieces(text)))
        .select(
            *messages.columns,
            masked.alias("masked_content"),
            F.when(has_hits, F.size("_positions")).otherwise(0).alias("hits"),
        )
    )


def _apply_masks_at(tokens: Column, positions: Column) -> Column:
    """Rebuild the text with masks at ``positions``, in time linear in the text length."""

    def build_segment(position: Column, index: Column) -> Column:
        start = F.coalesce(F.get(positions, index - 1) + 1, F.lit(0))
        return F.concat(
            F.slice(tokens, start + 1, position - start), F.array(F.lit(MASK))
        )

    tail = F.slice(tokens, F.array_max(positions) + 2, F.size(tokens))
    return F.array_join(
        F.concat(F.flatten(F.transform(positions, build_segment)), tail), " "
    )


def _mask_with_arrow(messages: DataFrame, word_rules: Rules, only: Column) -> DataFrame:
    """Mask messages with a vectorized Arrow UDF to avoid a shuffle.

    Spark's array functions can only search a dictionary linearly, and a join has to explode every
    message and shuffle to reassemble it. The UDF references nothing in this package, so executors
    do not need the package installed.
    """
    broadcast_rules = word_rules.table.arrow_broadcast
    mask = MASK

    def lookup_ban_ticks(folded_tokens: pa.Array) -> pa.Array:
        """Look up ``since`` per token, first pruning a much larger dictionary by binary search."""
        rules = broadcast_rules.value
        if len(rules) > len(folded_tokens) * len(rules).bit_length():
            sorted_words = rules["word"].chunk(0)
            keys = folded_tokens.cast(rules["word"].type)
            indices = np.zeros(len(folded_tokens), np.int64)
            for bit in reversed(range(len(rules).bit_length())):
                probes = np.minimum(indices + (1 << bit), len(rules) - 1)
                indices = np.where(
                    pc.less_equal(sorted_words.take(probes), keys), probes, indices
                )
            rules = rules.take(indices)
        matched = rules.filter(pc.is_in(rules["word"], folded_tokens))
        return (
            matched["since"]
            .combine_chunks()
            .take(pc.index_in(folded_tokens, matched["word"]))
        )

    @F.arrow_udf("text string, hits int")
    def mask_texts(texts: pa.Array, ticks: pa.Array) -> pa.Array:
        tokens = pc.split_pattern(texts.fill_null(""), " ")
        # Dictionary-encode so each distinct token is case-folded and looked up once per batch.
        encoded = tokens.values.dictionary_encode()
        ban_ticks = lookup_ban_ticks(pc.utf8_lower(pc.utf8_upper(encoded.dictionary)))
        token_ticks = ticks.take(tokens.value_parent_indices())
        is_hit = pc.less(ban_ticks.take(encoded.indices), token_ticks).fill_null(False)

        running_hits = pc.cumulative_sum(
            pa.concat_arrays([pa.array([False]), is_hit]).cast("int32")
        )
        hits = pc.pairwise_diff(running_hits.take(tokens.offsets))[1:]
        masked = pa.ListArray.from_arrays(
            tokens.offsets, pc.if_else(is_hit, mask, tokens.values)
        )
        joined = pc.binary_join(masked, pa.scalar(" ", texts.type))
        # Return null for texts without hits to avoid serializing them back to the JVM.
        changed = pc.if_else(pc.greater(hits, 0), joined, None)
        return pa.StructArray.from_arrays([changed, hits], ["text", "hits"])

    text = F.when(only, F.rtrim("content"))
    # Arrow rejects invalid UTF-8, and one malformed message must not fail the whole job.
    masked = mask_texts(F.make_valid_utf8(text), word_rules.clock.message_tick())
    return messages.select("*", evaluate_once(masked, "_changed", "hits")).select(
        *messages.columns,
        F.coalesce("_changed", text).alias("masked_content"),
        "hits",
    )
