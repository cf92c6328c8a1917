"""Bucketed Parquet I/O for shuffle-free joins and aggregations on the bucket key.

Bucketing can only be declared in the catalog, so a table is registered just long enough to plan
the read or write. The table is external, so dropping it does not delete its files.
"""

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

_SHUFFLE_CLEANUP_SETTING = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def write_bucketed(
    df: DataFrame,
    path: str,
    bucket_key: str,
    num_buckets: int,
    compression: str = "zstd",
) -> None:
    """Write bucketed Parquet to a new directory. Each task writes one file per non-empty bucket."""
    writer = df.write.bucketBy(num_buckets, bucket_key).option(
        "parquet.enable.dictionary", "false"
    )
    with _temporary_table_name(df.sparkSession) as table_name, _enable_shuffle_cleanup(
        df.sparkSession
    ):
        writer.saveAsTable(
            table_name, format="parquet", path=path, compression=compression
        )


def read_bucketed(
    spark: SparkSession, path: str, schema: str, bucket_key: str, num_buckets: int
) -> DataFrame:
    escaped_path = path.replace("\\", "\\\\").replace("'", "\\'")
    with _temporary_table_name(spark) as table_name:
        spark.sql(
            f"CREATE TABLE {table_name} ({schema}) USING parquet"
            f" CLUSTERED BY ({bucket_key}) INTO {num_buckets} BUCKETS LOCATION '{escaped_path}'"
        )
        return spark.table(table_name)


@contextmanager
def _temporary_table_name(spark: SparkSession) -> Iterator[str]:
    table_name = f"chatsieve_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")


@contextmanager
def _enable_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Have Spark delete shuffle files right after a write, as its output makes them redundant."""
    previous_value = spark.conf.get(_SHUFFLE_CLEANUP_SETTING)
    spark.conf.set(_SHUFFLE_CLEANUP_SETTING, "true")
    try:
        yield
    finally:
        spark.conf.set(_SHUFFLE_CLEANUP_SETTING, previous_value)
