"""Word ban state with lifts applied. Words are case-sensitive: lifting ``e`` does not lift ``E``."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from chatsieve.functions.text import fold_case
from chatsieve.plans.ordered import with_preceding_aggregates
from chatsieve.plans.scratch import checkpoint_rows


def batches_to_word_updates(word_batches: DataFrame) -> DataFrame:
    """Explode administrator batches into word updates, numbered per batch by ``send_order``.

    Bans are ordered first. A lift is dropped if the same batch bans the word, ignoring case. Null,
    empty and duplicate words are also dropped. A batch is one row, so it always fits in a task.
    """
    words_by_flag = F.create_map(F.lit(True), "ban_words", F.lit(False), "lift_words")
    is_banned_in_batch = F.bool_or("banned").over(
        Window.partitionBy("batch_id", fold_case("word"))
    )
    send_order_window = Window.partitionBy("batch_id").orderBy(
        F.desc("banned"), "position"
    )
    return (
        word_batches.repartition("batch_id")
        .select("batch_id", "ts", F.explode(words_by_flag).alias("banned", "words"))
        .select(
            "batch_id", "ts", "banned", F.posexplode("words").alias("position", "word")
        )
        .filter(F.col("word") != "")
        .groupBy("batch_id", "ts", "banned", "word")
        .agg(F.min("position").alias("position"))
        .withColumn("is_banned_too", is_banned_in_batch)
        .filter(F.col("banned") | ~F.col("is_banned_too"))
        .withColumn("send_order", F.row_number().over(send_order_window))
        .select("batch_id", "send_order", "ts", "word", "banned")
    )


def get_latest_flags(word_updates: DataFrame) -> DataFrame:
    """Return each word's latest flag, ``last_seq`` and ``first_ban_seq``; supports streaming."""
    return (
        _drop_incomplete_updates(word_updates)
        .groupBy("word")
        .agg(
            F.max_by("banned", "seq").alias("banned"),
            F.max("seq").alias("last_seq"),
            F.min(F.when(F.col("banned"), F.col("seq"))).alias("first_ban_seq"),
        )
        .withColumn("ever_banned", F.col("first_ban_seq").isNotNull())
    )


def merge_flags(stored_flags: DataFrame, word_updates: DataFrame) -> DataFrame:
    """Upsert updates into the stored flags and add ``merge_action``, ignoring stale updates."""
    flag = F.struct("banned", "last_seq")
    existing = stored_flags.select("word", flag.alias("old"))
    incoming = get_latest_flags(word_updates).select("word", flag.alias("new"))
    action = (
        F.when(F.col("old").isNull(), "inserted")
        .when(F.col("new.last_seq") > F.col("old.last_seq"), "updated")
        .otherwise("unchanged")
    )
    merged_flag = F.when(action == "unchanged", F.col("old")).otherwise(F.col("new"))
    return existing.join(incoming, "word", "full").select(
        "word",
        merged_flag["banned"].alias("banned"),
        merged_flag["last_seq"].alias("last_seq"),
        action.alias("merge_action"),
    )


def get_flag_changes(word_updates: DataFrame) -> DataFrame:
    """Return the updates that change a word's flag. Every word starts unbanned."""
    updates = _drop_incomplete_updates(word_updates)
    previous = {"previous": F.struct("seq", "banned")}
    was_banned = F.coalesce("previous.banned", F.lit(False))
    with_previous = with_preceding_aggregates(
        updates, ["word"], ["seq"], maxima=previous
    )
    return with_previous.filter(F.col("banned") != was_banned).select(*updates.columns)


def build_ban_periods(word_updates: DataFrame) -> DataFrame:
    """Return one row per period in which a word was banned; open periods have a null end.

    Updates are grouped by their most recent preceding lift. Each group holds a run of bans and at
    most one closing lift, so it aggregates to a single period.
    """
    is_ban = F.col("banned")
    is_lift = ~F.col("banned")
    seq = F.col("seq")
    with_last_lift = with_preceding_aggregates(
        _drop_incomplete_updates(word_updates),
        ["word"],
        ["seq"],
        maxima={"last_lift": F.when(is_lift, seq)},
    )
    return (
        with_last_lift.groupBy("word", "last_lift")
        .agg(
            F.min(F.when(is_ban, seq)).alias("from_seq"),
            F.max(F.when(is_lift, seq)).alias("to_seq"),
            F.min_by("ts", "seq").alias("from_ts"),
            F.max(F.when(is_lift, F.col("ts"))).alias("to_ts"),
        )
        .filter(F.col("from_seq").isNotNull())
        .drop("last_lift")
    )


def with_ban_state(occurrences: DataFrame, word_updates: DataFrame) -> DataFrame:
    """Add ``active``: whether any case variant of the case-folded ``word`` was banned at ``seq``.

    Joining to ban periods would multiply a frequent word's rows by its number of flag changes.
    Instead, occurrences and changes form one timeline per word with a running count of bans.
    """
    deltas = get_flag_changes(word_updates).select(
        fold_case("word").alias("word"),
        "seq",
        F.when(F.col("banned"), 1).otherwise(-1).alias("_step"),
    )
    timeline = checkpoint_rows(
        occurrences.unionByName(deltas, allowMissingColumns=True)
    )
    ban_counts = with_preceding_aggregates(
        timeline, ["word"], ["seq", "_step"], sums={"_banned": F.col("_step")}
    )
    return ban_counts.filter(F.col("_step").isNull()).select(
        *occurrences.columns, (F.col("_banned") > 0).alias("active")
    )


def _drop_incomplete_updates(word_updates: DataFrame) -> DataFrame:
    """Drop updates with a null word or flag; they are never treated as tombstones."""
    return word_updates.filter(F.col("word").isNotNull() & F.col("banned").isNotNull())
