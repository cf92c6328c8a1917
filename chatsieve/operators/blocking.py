"""Flag a message as blocked when its sender is on the block list for its record key."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from chatsieve.functions.text import fold_case
from chatsieve.operators.policy import BLOCK_PAIR, Rules
from chatsieve.plans.lookups import Lookup, lookup_join


def join_block_pairs(
    messages: DataFrame,
    pairs: DataFrame | Lookup,
    how: str = "inner",
    id_columns: Sequence[str] = ("seq",),
) -> DataFrame:
    """Join messages to a table with one row per block pair.

    The record key is matched exactly and the sender case-insensitively. ``receiver`` is not part of
    the join key, and nulls never match.
    """
    keyed_messages = messages.withColumn("blocked_user", fold_case("sender"))
    return lookup_join(keyed_messages, pairs, BLOCK_PAIR, how, spread_by=id_columns)


def flag_blocked(
    messages: DataFrame,
    block_rules: Rules,
    id_columns: Sequence[str] = ("seq",),
    *,
    by_id: bool = False
) -> DataFrame:
    """Set the non-null ``blocked`` flag, overwriting any value supplied by the producer.

    Pass ``by_id`` if the messages are about to be shuffled by ``id_columns`` anyway. Block lists too
    large to broadcast are then joined to the key columns only, so the texts are not shuffled twice.
    """
    other_columns = [name for name in messages.columns if name != "blocked"]
    if by_id and not block_rules.table.fits_broadcast:
        matches = join_block_pairs(
            messages, block_rules.table, "inner", id_columns
        ).select(*id_columns, "since")
        joined = messages.join(matches.hint("merge"), list(id_columns), "left")
    else:
        joined = join_block_pairs(messages, block_rules.table, "left", id_columns)
    return joined.select(*other_columns, block_rules.in_force().alias("blocked"))
