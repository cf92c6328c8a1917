"""Materialize intermediate results in shared storage so they survive executor loss."""

import atexit
import shutil
import tempfile
import uuid
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

SHARED_DIR_SETTING = "spark.checkpoint.dir"


def get_shared_dir(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``.

    Only a local session may leave that unset. It then gets a temporary folder, which is removed
    when the process ends.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        path = spark.conf.get(SHARED_DIR_SETTING, None)
        if path is None:
            if not sc.master.startswith("local"):
                raise ValueError(
                    f"Set {SHARED_DIR_SETTING} to a folder that all executors reach"
                )
            path = tempfile.mkdtemp(prefix="chatsieve-")
            atexit.register(shutil.rmtree, path, ignore_errors=True)
        sc.setCheckpointDir(path)
    return sc.getCheckpointDir()


def new_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def checkpoint_rows(rows: DataFrame) -> DataFrame:
    """Eagerly materialize ``rows`` to a reliable checkpoint."""
    get_shared_dir(rows.sparkSession)
    return rows.checkpoint()


def get_checkpoint_path(rows: DataFrame) -> str:
    """Return the checkpoint directory of a DataFrame returned by ``checkpoint_rows``."""
    return rows._jdf.logicalPlan().rdd().getCheckpointFile().get()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and compute aggregate metrics in the same pass."""
    observed, observation = _observe_metrics(rows, metrics)
    return checkpoint_rows(observed), observation.get


def table_and_measure(
    rows: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like ``checkpoint_with_metrics``, but materialize ``rows`` as Parquet.

    A checkpoint inherits its plan's size estimate, which iterative self-joins square at every
    step until query planning stalls. A Parquet table reports its actual size.
    """
    spark = rows.sparkSession
    path = new_scratch_dir(spark, "step")
    observed, observation = _observe_metrics(rows, metrics)
    observed.write.parquet(path)
    return spark.read.schema(rows.schema).parquet(path), observation.get


def _observe_metrics(
    rows: DataFrame, metrics: dict[str, Column]
) -> tuple[DataFrame, Observation]:
    observation = Observation()
    metric_exprs = (metric.alias(name) for name, metric in metrics.items())
    return rows.observe(observation, *metric_exprs), observation
