"""Reports that apply one moderation stage to all messages, to preview it or compare policies."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.inputs import read_blocks, read_words
from chatsieve.operators.blocking import flag_blocked
from chatsieve.operators.masking import mask_positions, mask_words, find_word_hits
from chatsieve.operators.policy import Clock, build_word_rules
from chatsieve.operators.word_flags import get_latest_flags, with_ban_state
from chatsieve.sources.tables import read_table, read_texts


def block_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each message is blocked under the current block lists."""
    block_rules = read_blocks(spark, data_dir, Clock.SNAPSHOT)
    flagged = flag_blocked(read_table(spark, data_dir, "messages"), block_rules)
    return flagged.select("seq", "record_key", "sender", "blocked")


def mask_words_ever_banned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask every word that was ever banned, even if later unbanned, as the service does."""
    word_rules = read_words(spark, data_dir, Clock.SNAPSHOT)
    return _select_masked_output(
        mask_words(_read_non_null_texts(spark, data_dir), word_rules)
    )


def mask_words_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the words whose latest update is a ban."""
    word_rules = build_word_rules(
        get_latest_flags(read_table(spark, data_dir, "word_updates"))
    )
    return _select_masked_output(
        mask_words(_read_non_null_texts(spark, data_dir), word_rules)
    )


def mask_words_asof_latest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mask the words with an active ban as of each message's arrival."""
    texts = _read_non_null_texts(spark, data_dir)
    candidate_hits = find_word_hits(texts, read_words(spark, data_dir, Clock.ARRIVAL))
    active_hits = with_ban_state(
        candidate_hits, read_table(spark, data_dir, "word_updates")
    ).filter("active")
    return _select_masked_output(mask_positions(texts, active_hits))


def _read_non_null_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    return (
        read_texts(spark, data_dir)
        .select("seq", "content")
        .filter(F.col("content").isNotNull())
    )


def _select_masked_output(masked: DataFrame) -> DataFrame:
    return masked.select("seq", F.col("masked_content").alias("content"), "hits")
