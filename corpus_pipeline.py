"""Build training sequences from raw documents: filter, deduplicate at three granularities, and pack.

Each stage consumes the previous stage's output. All but the last preserve the document columns and
return one row per ``doc_id``; rows with a null id are dropped by whichever stage runs first. Empty
input produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.llm.corpus import (
    pack_passthrough_columns,
    filter_documents,
    read_documents,
    read_labels,
    replace_texts,
)
from chatsieve.llm.line_dedup import remove_repeated_lines
from chatsieve.llm.near_dedup import find_near_duplicates
from chatsieve.llm.parcels import temporary_blocks
from chatsieve.llm.quality import evaluate_quality
from chatsieve.llm.queries import build_sequence_layout
from chatsieve.llm.suffix_dedup import remove_repeated_passages
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources.tables import table_path


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents with null or empty text, or that fail the rules calibrated on ``labels``."""
    return filter_documents(docs, evaluate_quality(docs, read_labels(spark, sf_dir)))


def dedup_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate lines, then drop any document that contains no words."""
    return replace_texts(
        docs, remove_repeated_lines(docs, carry=[pack_passthrough_columns(docs)])
    )


def dedup_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the first document of each near-duplicate cluster, and all documents with no words."""
    return filter_documents(docs, find_near_duplicates(docs))


def dedup_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove duplicate passages at character boundaries and drop documents left with no words."""
    deduplicated_df = remove_repeated_passages(
        docs, whole_characters=True, carry=[pack_passthrough_columns(docs)]
    )
    return replace_texts(
        docs, deduplicated_df.withColumn("text", F.col("remaining").cast("string"))
    )


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Assign each document chunk a position in a sequence. Empty text counts as one token."""
    return build_sequence_layout(docs)


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", dedup_lines),
    ("minhash_near_dedup", dedup_documents),
    ("suffix_array_dedup", dedup_passages),
    ("best_fit_packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final result.

    Each stage's output is written to a new table in ``output_dir``, named after the stage, and
    then read back. ``output_dir`` defaults to a new directory under ``spark.checkpoint.dir``.
    """
    output_dir = output_dir or new_scratch_dir(spark, "corpus")
    docs = read_documents(spark, sf_dir)
    for name, stage in STAGES:
        with temporary_blocks():
            stage(spark, docs, sf_dir).write.parquet(table_path(output_dir, name))
        docs = spark.read.parquet(table_path(output_dir, name))
    return docs
