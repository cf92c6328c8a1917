"""Reports on uses of banned words that whole-token masking misses.

Every search is an equi-join on keys shared only by true matches, so the cost scales with the
input and output sizes rather than with the cross product of tokens and words.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.functions.evaluation import evaluate_once
from chatsieve.functions.text import (
    fold_case,
    case_folded_tokens,
    extract_letter_runs,
    pieces,
    tokens,
)
from chatsieve.inputs import read_words
from chatsieve.operators.corpus import count_tokens, exclude_listed_words
from chatsieve.operators.policy import Clock, filter_bans
from chatsieve.plans.lookups import Lookup, lookup_join
from chatsieve.plans.scratch import checkpoint_rows
from chatsieve.sources.tables import read_table, read_texts

_PREFIX_LENGTH = 4


def punctuation_evasions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count banned words per message that evade masking through adjacent non-letter characters."""
    banned_lookup = read_words(spark, data_dir, Clock.SNAPSHOT).table
    candidates = (
        read_texts(spark, data_dir)
        .select("seq", F.explode(pieces("content")).alias("token"))
        .filter(F.col("token").rlike(r"\P{L}"))
    )
    candidates = exclude_listed_words(candidates, "token", banned_lookup).select(
        "seq", F.explode(extract_letter_runs("token")).alias("run")
    )
    return (
        lookup_join(
            candidates.select("seq", fold_case("run").alias("word")),
            banned_lookup,
            ["word"],
            "semi",
        )
        .groupBy("seq", "word")
        .agg(F.count("*").cast("int").alias("evasions"))
    )


def lookalike_tokens(
    spark: SparkSession, data_dir: str, *, min_length: int = 5
) -> DataFrame:
    """Find unbanned tokens at edit distance 1 from a banned word, as candidates for new bans.

    Two distinct strings are one edit apart if and only if they share the prefix and suffix around
    a gap of at most one character in each. The join key is a hash of that prefix and suffix. Pairs
    are then verified by Levenshtein distance, so hash collisions cannot cause false positives.
    """
    banned_lookup = read_words(spark, data_dir, Clock.SNAPSHOT).table
    words = banned_lookup.rows.select("word").filter(F.length("word") >= min_length)
    candidate_lengths = words.select(
        F.explode(F.sequence(F.length("word") - 1, F.length("word") + 1)).alias(
            "length"
        )
    )
    candidates = lookup_join(
        _count_unbanned_tokens(spark, data_dir, banned_lookup).withColumn(
            "length", F.length("token")
        ),
        candidate_lengths.distinct(),
        ["length"],
        "semi",
        spread_by=["token"],
    )
    wildcard_lookup = Lookup.of(_explode_wildcard_keys(words, "word"))
    return (
        _explode_wildcard_keys(candidates, "token")
        .join(wildcard_lookup.join_side, "gap")
        .filter(F.levenshtein("token", "word", 1) == 1)
        .select("token", "word", "occurrences")
        .distinct()
    )


def embedded_banned_words(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find unbanned tokens that contain a banned word, which substring matching would also mask.

    Positions and substrings carry a numeric ID instead of the full token, so space stays linear in
    the token length, even for very long tokens.
    """
    banned_lookup = read_words(spark, data_dir, Clock.SNAPSHOT).table
    vocabulary = checkpoint_rows(
        _count_unbanned_tokens(spark, data_dir, banned_lookup).withColumn(
            "id", F.monotonically_increasing_id()
        )
    )
    token_chars = vocabulary.select("id", evaluate_once(F.split("token", ""), "items"))
    word_lookup = Lookup(
        banned_lookup.rows.select("word"), banned_lookup.count, banned_lookup.bytes
    )
    matches = (
        _find_occurrences(token_chars, word_lookup, "", _PREFIX_LENGTH)
        .toDF("id", "word")
        .distinct()
    )
    return matches.join(vocabulary, "id").select("token", "word", "occurrences")


def banned_phrase_hits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count banned multi-word phrases per message, which token-level masking cannot match."""
    phrase_lookup = Lookup.of(
        filter_bans(read_table(spark, data_dir, "word_updates"))
        .filter(F.size(tokens("word")) >= 2)
        .select(F.array_join(tokens("word"), " ").alias("phrase"))
        .distinct()
    )
    tokenized = read_texts(spark, data_dir).select(
        "seq", evaluate_once(case_folded_tokens("content"), "items")
    )
    return (
        _find_occurrences(tokenized.toDF("id", "items"), phrase_lookup, " ", 1)
        .toDF("seq", "phrase")
        .groupBy("seq", "phrase")
        .agg(F.count("*").cast("int").alias("occurrences"))
    )


def _count_unbanned_tokens(
    spark: SparkSession, data_dir: str, banned_lookup: Lookup
) -> DataFrame:
    token_counts = count_tokens(read_texts(spark, data_dir))
    return token_counts.join(
        banned_lookup.join_side, F.col("token") == F.col("word"), "anti"
    )


def _explode_wildcard_keys(df: DataFrame, text_col: str) -> DataFrame:
    """Emit one row per character and insertion point, keyed by a hash of its prefix and suffix.

    Strings that share a key differ only at the wildcard position, so each key has at most one
    string per character of the alphabet and cannot skew the join.
    """
    step = F.col("step")
    prefix = F.left(text_col, F.shiftright(step, 1))
    suffix = F.substr(text_col, F.shiftright(step + 1, 1) + 1)
    exploded = df.withColumn(
        "step", F.explode(F.sequence(F.lit(0), 2 * F.length(text_col)))
    )
    return exploded.select(*df.columns, F.xxhash64(prefix, suffix).alias("gap"))


def find_candidate_ngrams(
    df: DataFrame, entries: DataFrame, separator: str, prefix_length: int
) -> DataFrame:
    """Return each n-gram of ``items`` that may match an ``entry``, with its ``id`` and ``start``.

    N-grams are built only at positions that match an entry's prefix of up to ``prefix_length``
    items, and only for the lengths of the entries with that prefix.
    """

    def build_ngram(start: Column, length: Column) -> Column:
        return F.array_join(F.slice("items", start, length), separator)

    prefix_lookup = Lookup.of(
        entries.select(F.split("entry", separator).alias("items"))
        .withColumn("width", F.least(F.size("items"), F.lit(prefix_length)))
        .groupBy("width", build_ngram(F.lit(1), F.col("width")).alias("head"))
        .agg(F.collect_set(F.size("items")).alias("lengths"))
    )
    prefix_widths = F.lit(
        prefix_lookup.rows.agg(F.collect_set("width")).first()[0]
    ).cast("array<int>")
    last_start = F.size("items") - F.col("width") + 1
    positions = (
        df.withColumn("width", F.explode(prefix_widths))
        .filter(last_start >= 1)
        .withColumn("start", F.explode(F.sequence(F.lit(1), last_start)))
        .select(
            "id",
            "start",
            "width",
            build_ngram(F.col("start"), F.col("width")).alias("head"),
        )
    )
    spans = (
        lookup_join(
            positions, prefix_lookup, ["width", "head"], spread_by=["id", "start"]
        )
        .withColumn("length", F.explode("lengths"))
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "length")).alias("spans"))
    )
    return (
        lookup_join(df, spans, ["id"], spread_by=["id"])
        .select("id", "items", F.inline("spans"))
        .filter("start + length - 1 <= size(items)")
        .select(
            "id", "start", build_ngram(F.col("start"), F.col("length")).alias("entry")
        )
    )


def _find_occurrences(
    df: DataFrame, entries: Lookup, separator: str, prefix_length: int
) -> DataFrame:
    """Return an ``id`` and ``entry`` row for each occurrence of an entry in ``items``."""
    entries = entries.renamed("entry")
    ngrams = find_candidate_ngrams(df, entries.rows, separator, prefix_length)
    return lookup_join(ngrams, entries, ["entry"], "semi", ["id", "start"]).select(
        "id", "entry"
    )
