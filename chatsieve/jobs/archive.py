"""Apply the current policy to messages that were delivered under an earlier policy."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from chatsieve.inputs import read_blocks, read_words
from chatsieve.operators.moderation import is_delivered, moderate_messages
from chatsieve.operators.policy import Clock, Rules
from chatsieve.plans.scratch import new_scratch_dir
from chatsieve.sources.store import DELETED, VersionedStore
from chatsieve.sources.tables import read_output, read_texts, overwrite_partition

WITHDRAWN = "withdrawn"
REMASKED = "remasked"

_ENVELOPE_SCHEMA = (
    "seq bigint, ts timestamp, record_key string, receiver string, sender string"
)
_REVISIONS_TABLE = "revisions"


def remoderate_archive(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Withdraw or re-mask delivered messages according to the current policy.

    Deliveries missing from the archive are inserted as originally delivered. Required changes are
    then logged to the ``revisions`` table, partitioned by the archive version they produce, and
    merged into the archive. Returns the revisions from all runs.
    """
    output_dir = output_dir or new_scratch_dir(spark, "remoderate_archive")
    archive = open_archive(spark, output_dir)
    blocks = read_blocks(spark, data_dir, Clock.ARRIVAL)
    words = read_words(spark, data_dir, Clock.ARRIVAL)
    deliveries = moderate_messages(read_texts(spark, data_dir), blocks, words).filter(
        is_delivered()
    )
    if archive.latest_version() < 0:
        archive.commit(0, deliveries)
    else:
        # Withdrawn messages are deleted from the archive; check the log to avoid reinserting them.
        seen_seqs = (
            archive.read()
            .select("seq")
            .union(_read_revisions(spark, output_dir).select("seq"))
        )
        archive.upsert(deliveries.join(seen_seqs, "seq", "anti"))

    version = archive.latest_version() + 1
    new_revisions = find_revisions(
        archive.read(), blocks.as_of_today(), words.as_of_today()
    )
    overwrite_partition(new_revisions, output_dir, _REVISIONS_TABLE, "version", version)
    revisions = _read_revisions(spark, output_dir)
    changes = {"content": F.col("new_content"), DELETED: F.col("revision") == WITHDRAWN}
    archive.commit(
        version, revisions.filter(F.col("version") == version).withColumns(changes)
    )
    return revisions.select("seq", "revision", "old_content", "new_content")


def open_archive(spark: SparkSession, output_dir: str) -> VersionedStore:
    """Open the versioned store of messages as their recipients see them."""
    return VersionedStore(
        spark, f"{output_dir}/archive", f"{_ENVELOPE_SCHEMA}, content string", ["seq"]
    )


def find_revisions(archived: DataFrame, blocks: Rules, words: Rules) -> DataFrame:
    """Return a revision for each archived message that the rules block or mask further.

    The dictionary only grows and existing masks are preserved, so re-masking the archived text
    is equivalent to masking the original. The archive does not need to store the original.
    """
    return (
        moderate_messages(archived, blocks, words)
        .filter(~is_delivered() | (F.col("content") != F.col("original_content")))
        .select(
            *archived.drop("content").columns,
            F.when(is_delivered(), REMASKED).otherwise(WITHDRAWN).alias("revision"),
            F.col("original_content").alias("old_content"),
            F.when(is_delivered(), F.col("content")).alias("new_content"),
        )
    )


def _read_revisions(spark: SparkSession, output_dir: str) -> DataFrame:
    schema = f"{_ENVELOPE_SCHEMA}, revision string, old_content string, new_content string, version bigint"
    return read_output(spark, output_dir, _REVISIONS_TABLE, schema)
