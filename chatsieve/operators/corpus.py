"""Sentence and vocabulary extraction, used by administrators to choose which words to ban."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.text import fold_case, case_folded_tokens, extract_letter_runs
from chatsieve.plans.lookups import Lookup, lookup_join
from chatsieve.plans.ordered import top_n_overall


def split_sentences(df: DataFrame, text_col: str) -> DataFrame:
    """Split ``text_col`` on periods into one untrimmed sentence per row, and drop the column.

    Trailing empty sentences are dropped; other empty sentences are kept.
    """
    body = F.rtrim(text_col, F.lit("."))
    sentences = F.posexplode(F.split(body, r"\.")).alias("sentence_no", "sentence")
    return df.filter(body != "").select("*", sentences).drop(text_col)


def count_tokens(messages: DataFrame) -> DataFrame:
    """Count the ``occurrences`` of each case-folded ``token`` in the message content."""
    all_tokens = messages.select(
        F.explode(case_folded_tokens("content")).alias("token")
    )
    return all_tokens.groupBy("token").agg(F.count("*").alias("occurrences"))


def count_words(df: DataFrame, text_col: str) -> DataFrame:
    """Count the ``occurrences`` of each word (a run of letters), case-sensitively."""
    words = df.select(F.explode(extract_letter_runs(text_col)).alias("word"))
    return words.groupBy("word").agg(F.count("*").alias("occurrences"))


def count_words_and_documents(df: DataFrame, text_col: str) -> DataFrame:
    """Count words as ``count_words`` does, adding the document frequency as ``document_count``.

    Each document emits all its words followed by its distinct words, so both counts are plain
    sums. Only each task's vocabulary is shuffled, rather than every (word, document) pair.
    """
    exploded = F.posexplode(F.concat("words", F.array_distinct("words"))).alias(
        "position", "word"
    )
    is_occurrence = F.col("position") < F.col("length")
    return (
        df.select(evaluate_once(extract_letter_runs(text_col), "words"))
        .withColumn("length", F.size("words"))
        .select("length", exploded)
        .groupBy("word")
        .agg(
            F.count_if(is_occurrence).alias("occurrences"),
            F.count_if(~is_occurrence).alias("document_count"),
        )
    )


def exclude_listed_words(
    df: DataFrame, word_col: str, exclusions: DataFrame | Lookup
) -> DataFrame:
    """Drop rows whose case-folded ``word_col`` matches a ``word`` in ``exclusions``."""
    keyed = df.select(
        F.struct(*df.columns).alias("row"), fold_case(word_col).alias("word")
    )
    return lookup_join(keyed, exclusions, ["word"], "anti", spread_by=["row"]).select(
        "row.*"
    )


def sample_distinct_words(words: DataFrame, size: int, seed: int) -> DataFrame:
    """Sample distinct words without replacement, in an order that depends only on the seed."""
    sort_key = F.md5(F.concat(F.lit(str(seed)), "word"))
    sampled = top_n_overall(
        words.select("word", sort_key.alias("ticket")), ["ticket", "word"], size
    )
    return sampled.select(F.col("place").alias("draw_no"), "word")
