"""Intermediate tables in the cluster's shared checkpoint directory.

A materialized result survives executor loss, truncates the lineage of iterative jobs, and gives the planner
accurate size statistics. Each scratch directory gets a unique random name, and no other directory is ever deleted.
"""

import tempfile
import uuid
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from typing import Any

from pyspark.sql import Column, DataFrame, Observation, SparkSession

from tallyweave.errors import ConfigurationError
from tallyweave.sources import folders

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_current_scope: ContextVar[str | None] = ContextVar("scratch_scope", default=None)


def get_shared_dir(spark: SparkSession) -> str:
    """Return the checkpoint directory shared by all executors. It must be configured except in local mode."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if not sc.master.startswith("local"):
        raise ConfigurationError(
            f"set {CHECKPOINT_SETTING} to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="tallyweave-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a directory that is deleted when the current scope ends, or on application exit if there is no scope."""
    scope_dir = _current_scope.get()
    scratch_dir = folders.join(
        scope_dir or get_shared_dir(spark), f"{prefix}-{uuid.uuid4().hex}"
    )
    fs, hadoop_path = folders.get_filesystem_and_path(spark, scratch_dir)
    fs.mkdirs(hadoop_path)
    if scope_dir is None:
        fs.deleteOnExit(hadoop_path)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created in the block on exit, so long-running jobs don't accumulate them."""
    scope_dir = create_scratch_dir(spark, "scope")
    token = _current_scope.set(scope_dir)
    try:
        yield
    finally:
        _current_scope.reset(token)
        fs, hadoop_path = folders.get_filesystem_and_path(spark, scope_dir)
        fs.cancelDeleteOnExit(hadoop_path)
        fs.delete(hadoop_path, True)


def materialize(df: DataFrame, read_with: SparkSession | None = None) -> DataFrame:
    """Compute ``df`` once, write it to a scratch directory, and return a DataFrame that reads it back."""
    spark = read_with or df.sparkSession
    path = folders.join(create_scratch_dir(spark, "table"), "rows")
    df.write.parquet(path, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_cleanup(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of a multi-pass computation and delete its intermediate tables."""
    path = folders.join(create_scratch_dir(spark, "result"), "rows")
    with scratch_scope(spark):
        df = compute()
        df.write.parquet(path, compression="snappy")
    return spark.read.schema(df.schema).parquet(path)


def materialize_with_metrics(
    df: DataFrame, **metrics: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize a DataFrame and compute aggregate metrics over it in the same pass."""
    observation = Observation()
    materialized_df = materialize(
        df.observe(observation, *(expr.alias(name) for name, expr in metrics.items()))
    )
    return materialized_df, observation.get
