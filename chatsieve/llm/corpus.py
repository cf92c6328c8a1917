"""Read documents and labels, and apply operator results to the documents."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.plans.lookups import Lookup
from chatsieve.sources.tables import table_path

WHITESPACE_PATTERN = r"[\x20\x09-\x0D]"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def read_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "documents"))


def read_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(data_dir, "labels"))


def resolve_tokenizer_path(filename: str, tokenizer_dir: str | None = None) -> str:
    """Return the path of a vocabulary file in ``tokenizer_dir`` (default: ``$TOKENIZER_DIR``)."""
    return os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], filename)


def assign_fold(num_folds: int) -> Column:
    """Assign a zero-based fold: the CRC-32 of ``doc_id`` as a string, modulo ``num_folds``."""
    return F.crc32(F.col("doc_id").cast("string")) % num_folds


def deduplicate_documents(docs: DataFrame) -> DataFrame:
    """Keep one full row per non-null ``doc_id``. Texts are shuffled only if an id is duplicated."""
    valid_docs = docs.filter(F.col("doc_id").isNotNull())
    if valid_docs.groupBy("doc_id").count().filter("count > 1").isEmpty():
        return valid_docs
    row = F.struct("*")
    max_row = F.max_by(row, F.struct("text", F.to_json(row))).alias("row")
    return valid_docs.groupBy("doc_id").agg(max_row).select("row.*")


def select_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Select non-null ``doc_id`` and ``text`` plus ``extra_cols``, deduplicated by ``doc_id``."""
    text = F.coalesce(F.col("text").cast("string"), F.lit("")).alias("text")
    return deduplicate_documents(
        docs.select(F.col("doc_id").cast("bigint"), text, *extra_cols)
    )


def select_utf8_texts(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    """Like ``select_texts``, but replace invalid UTF-8 with U+FFFD."""
    return select_texts(docs, *extra_cols).withColumn("text", F.make_valid_utf8("text"))


def select_labels(labels: DataFrame, label_col: str) -> DataFrame:
    """Return one boolean ``label`` per ``doc_id``. Nulls are dropped; conflicts resolve to true."""
    labeled = labels.select(
        "doc_id", (F.col(label_col).cast("int") != 0).alias("label")
    ).dropna()
    return labeled.groupBy("doc_id").agg(F.max("label").alias("label"))


def filter_documents(docs: DataFrame, filter_results: DataFrame) -> DataFrame:
    """Deduplicate documents by id and drop those with ``kept`` false in ``filter_results``."""
    dropped_ids = Lookup.of(filter_results.filter(~F.col("kept")).select("doc_id"))
    return (
        deduplicate_documents(docs)
        .join(dropped_ids.join_side, "doc_id", "anti")
        .select(_columns(docs))
    )


def pack_passthrough_columns(docs: DataFrame) -> Column:
    """Pack all columns except ``text`` into a ``carried`` struct for operators to pass through."""
    return F.struct(*_columns(docs.drop("text"))).alias("carried")


def with_passthrough_schema(schema: str, texts: DataFrame) -> str:
    """Extend a DDL schema with any columns of ``texts`` other than ``doc_id`` and ``text``."""
    extra_schema = texts.drop("doc_id", "text").schema.toNullable()
    return f"{schema}, {extra_schema.toDDL()}" if extra_schema.fields else schema


def replace_texts(docs: DataFrame, rewritten: DataFrame) -> DataFrame:
    """Rebuild documents from their rewritten ``text`` and ``carried`` passthrough columns.

    ``n_chars`` is recomputed if present. Documents whose new text is blank are dropped.
    """
    columns = {name: F.col("carried")[name] for name in docs.columns} | {
        "text": F.col("text")
    }
    if "n_chars" in columns:
        columns["n_chars"] = F.length("text").cast(docs.schema["n_chars"].dataType)
    non_blank_docs = rewritten.filter(F.col("text").rlike(WORD_PATTERN))
    return non_blank_docs.select(
        *(value.alias(name) for name, value in columns.items())
    )


def _columns(df: DataFrame) -> list[Column]:
    return [F.col("`" + name.replace("`", "``") + "`") for name in df.columns]
