"""Parquet table I/O. Table ``name`` is stored as the file or subdirectory ``name.parquet``.

Writers overwrite the previous output of the same job or batch, so reruns and retries are
idempotent. They modify only the target table, never the rest of the directory.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from chatsieve.sources.files import StoragePath
from chatsieve.sources.schemas import SCHEMAS


def table_path(base_dir: str, name: str) -> str:
    return f"{str(base_dir).rstrip('/')}/{name}.parquet"


def read_table(
    spark: SparkSession, data_dir: str, name: str, *, spread: bool = False
) -> DataFrame:
    """Read an input table with its declared schema.

    Set ``spread`` before expensive per-row work to repartition a single file that has too few row
    groups to use the available cores. Any other table is read as stored, without a shuffle.
    """
    path = table_path(data_dir, name)
    df = spark.read.schema(SCHEMAS[name]).parquet(path)
    return _repartition_if_needed(df, path) if spread else df


def read_texts(
    spark: SparkSession, data_dir: str, together: Column | None = None
) -> DataFrame:
    """Read the ``messages`` table, repartitioning it if needed to parallelize text processing.

    ``together`` is the partitioning expression to use if the table is repartitioned.
    """
    messages = read_table(spark, data_dir, "messages")
    return _repartition_if_needed(messages, table_path(data_dir, "messages"), together)


def stream_table(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int | None = None,
    *,
    spread: bool = False,
) -> DataFrame:
    """Read an input table as a file stream, oldest files first."""
    path = table_path(data_dir, name)
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if StoragePath(spark, path).is_file():
        # The file source rejects a single-file path but accepts a glob that matches it.
        df = reader.parquet(table_path(data_dir, f"{{{name}}}"))
        return _repartition_if_needed(df, path) if spread else df
    return reader.parquet(path)


def empty_table(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can prune from joins and unions."""
    return spark.createDataFrame([], schema).limit(0)


def read_output(
    spark: SparkSession, base_dir: str, name: str, schema: StructType | str
) -> DataFrame:
    """Read the given columns of an output table; the result is empty before the first write."""
    empty_df = empty_table(spark, schema)
    path = table_path(base_dir, name)
    if not StoragePath(spark, path).exists():
        return empty_df
    return spark.read.schema(schema).parquet(path).select(*empty_df.columns)


def require_distinct_dirs(spark: SparkSession, data_dir: str, output_dir: str) -> None:
    """Raise if the input and output directories are the same.

    Needed by jobs that name their outputs after input tables so downstream jobs can read them.
    """
    if StoragePath(spark, data_dir).uri() == StoragePath(spark, output_dir).uri():
        raise ValueError(f"This job would write over the input tables in {data_dir}")


def write_table(
    df: DataFrame, base_dir: str, name: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Overwrite a table and read it back."""
    df.write.mode("overwrite").partitionBy(*partition_by).parquet(
        table_path(base_dir, name)
    )
    return read_output(df.sparkSession, base_dir, name, df.schema)


def overwrite_partition(
    df: DataFrame, base_dir: str, name: str, column: str, value: object
) -> None:
    """Overwrite only the ``column=value`` partition of a table, even if ``df`` is empty."""
    partition_path = f"{table_path(base_dir, name)}/{column}={value}"
    df.drop(column).write.mode("overwrite").parquet(partition_path)


def write_routes(
    df: DataFrame,
    base_dir: str,
    name: str,
    route_col: str,
    routes: Sequence[str],
    subpartition: Mapping[str, object] | None = None,
) -> dict[str, int]:
    """Write ``df`` partitioned by ``route_col`` and return the row count per route.

    Each route has its own Parquet directory, ``name.parquet/route_col=route``, and all routes are
    written in a single pass. ``subpartition`` gives static partition values, such as a batch ID,
    and only that subpartition of each route is overwritten. Stale output from an earlier run is
    also cleared for routes that now receive no rows.
    """
    table_dir = table_path(base_dir, name)
    observation = Observation()
    aggs = [F.count_if(F.col(route_col) == r).alias(r) for r in routes]
    observed_df = df.observe(observation, *aggs) if routes else df
    subpartition = subpartition or {}
    output_df = observed_df.withColumns(
        {key: F.lit(value) for key, value in subpartition.items()}
    )
    subpath = "".join(f"/{key}={value}" for key, value in subpartition.items())
    writer = output_df.write.partitionBy(route_col, *subpartition)
    writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(
        table_dir
    )

    counts = observation.get if routes else {}
    for route, count in counts.items():
        path = f"{table_dir}/{route_col}={route}{subpath}"
        if count == 0 and StoragePath(df.sparkSession, path).exists():
            df.drop(route_col).limit(0).write.mode("overwrite").parquet(path)
    return counts


def _repartition_if_needed(
    df: DataFrame, path: str, key: Column | None = None
) -> DataFrame:
    parallelism = df.sparkSession.sparkContext.defaultParallelism
    source_path = StoragePath(df.sparkSession, path)
    if source_path.is_file() and 2 * source_path.row_groups() < parallelism:
        id_col = next(name for name, dtype in df.dtypes if dtype == "bigint")
        return df.repartition(parallelism, id_col if key is None else key)
    return df
