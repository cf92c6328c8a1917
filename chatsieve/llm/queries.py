"""Queries that run each operator with production settings on a directory's ``documents`` table.

Where an operator returns texts or token ids, the query returns their sizes and digests, which are
enough to compare two runs.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm import byte_bpe, packing
from chatsieve.llm.corpus import (
    assign_fold,
    read_documents,
    read_labels,
    resolve_tokenizer_path,
)
from chatsieve.llm.exact_dedup import find_exact_duplicates
from chatsieve.llm.language_model import LanguageModel, tokenize
from chatsieve.llm.line_dedup import remove_repeated_lines
from chatsieve.llm.near_dedup import find_near_duplicates
from chatsieve.llm.quality import evaluate_quality
from chatsieve.llm.sharding import assign_shards
from chatsieve.llm.suffix_dedup import remove_repeated_passages
from chatsieve.llm.toxicity import train_toxicity
from chatsieve.llm.word_shuffle import count_ids

SEQUENCE_TOKENS = 2048
SHARDS = 24


def quality_rules(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply quality rules to every document, bounding the false rejection rate per language."""
    return evaluate_quality(
        read_documents(spark, data_dir), read_labels(spark, data_dir)
    )


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 50-byte substrings that also occur in an earlier document."""
    return remove_repeated_passages(read_documents(spark, data_dir)).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        F.size("span_starts").cast("bigint").alias("n_spans"),
        F.sha2("remaining", 256).alias("kept_sha256"),
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document for toxicity, holding out the labels of one of five folds."""
    docs = read_documents(spark, data_dir)
    held_out = assign_fold(5) == 0
    model = train_toxicity(docs, read_labels(spark, data_dir).filter(~held_out))
    return model.score(docs).select(
        "doc_id", held_out.alias("held_out"), "score", "predicted"
    )


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that duplicate an earlier line, exactly or within an edit distance of two."""
    return remove_repeated_lines(read_documents(spark, data_dir))


def exact_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that differ only in whitespace and select one representative per group."""
    return find_exact_duplicates(read_documents(spark, data_dir))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group documents that share 75% of their five-word shingles and keep the first per group."""
    return find_near_duplicates(read_documents(spark, data_dir))


def packed_pieces(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Pack all documents into 2,048-token sequences using best-fit bin packing."""
    return build_sequence_layout(read_documents(spark, data_dir), tokenizer_dir)


def build_sequence_layout(
    docs: DataFrame, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return each document piece with the CRC-32 of its token ids and its sequence position."""
    tokens = packing.tokenize(
        docs, resolve_tokenizer_path("word_bpe_49k.json", tokenizer_dir)
    )
    pieces = packing.split_into_pieces(tokens, SEQUENCE_TOKENS)
    with_checksums = pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
    return packing.assign_pieces_to_sequences(with_checksums, SEQUENCE_TOKENS)


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score every document with a Pitman-Yor corpus model, holding out one of seven folds."""
    held_out = assign_fold(7) == 2
    tokens = tokenize(read_documents(spark, data_dir), training=~held_out)
    scores = LanguageModel.fit(tokens).score(tokens)
    return scores.select("doc_id", held_out.alias("held_out"), *scores.columns[1:])


def shard_assignment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign every document to one of 24 shards whose row counts differ by at most one."""
    return assign_shards(read_documents(spark, data_dir), SHARDS).selectExpr(
        "doc_id",
        "size",
        "text_crc32",
        "'rows' law",
        "shard",
        "slot",
        "int(NULL) grown_shard",
    )


def bpe_round_trip(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode every text with byte-level BPE and decode it again."""
    ranks = byte_bpe.read_ranks(
        resolve_tokenizer_path("byte_bpe_50k.tiktoken", tokenizer_dir)
    )
    return byte_bpe.encode(read_documents(spark, data_dir), ranks).select(
        "doc_id",
        count_ids("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(byte_bpe.decode_token_ids(spark, F.col("ids"), ranks), 256).alias(
            "decoded_sha256"
        ),
    )
