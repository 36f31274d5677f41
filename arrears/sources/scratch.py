"""Intermediate tables stored in the cluster's shared directory, so they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator, Mapping
from contextlib import contextmanager
from functools import cache
from uuid import uuid4

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

from arrears.parallel import map_concurrently
from arrears.sources.files import Folder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

# Parquet v2 delta-encodes integers, so counters and sorted keys compress very well.
_COMPACT_WRITE_OPTIONS = {"compression": "zstd", "parquet.writer.version": "v2"}


def is_local_mode(spark: SparkSession) -> bool:
    """Return whether Spark is running in local mode, with all tasks in a single process."""
    return spark.sparkContext.master.partition("[")[0] == "local"


def shared_folder(spark: SparkSession) -> str:
    """Return the session's checkpoint directory.

    It is required except in local mode, which falls back to a temporary directory that is
    deleted when the application exits.
    """
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None)
        or spark.sparkContext.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not is_local_mode(spark):
        raise RuntimeError(
            f"set {SHARED_FOLDER_SETTING} to a folder that all executors can reach"
        )
    return _get_app_scratch_dir(spark, f"file:{tempfile.gettempdir()}")


def new_output_path(spark: SparkSession, purpose: str) -> str:
    """Return a unique path in the shared directory for output with no explicit location."""
    return f"{shared_folder(spark)}/{purpose}-{uuid4().hex}"


@cache
def _get_app_scratch_dir(spark: SparkSession, shared: str) -> str:
    return Folder(spark, shared).make_temporary("scratch")


def new_scratch_path(spark: SparkSession) -> str:
    """Return a unique path in the shared directory that is deleted when the application exits."""
    return f"{_get_app_scratch_dir(spark, shared_folder(spark))}/{uuid4().hex}"


def materialize(df: DataFrame, compact: bool = False) -> DataFrame:
    """Write ``df`` to Parquet and read it back, truncating its lineage.

    Unlike a checkpoint, this gives downstream steps column pruning and accurate size statistics.
    ``compact`` saves storage, but makes the file size unreliable for broadcast decisions.
    """
    path = new_scratch_path(df.sparkSession)
    df.write.options(**(_COMPACT_WRITE_OPTIONS if compact else {})).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize_all(dfs: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Materialize several DataFrames concurrently."""
    spark = next(iter(dfs.values())).sparkSession
    return dict(zip(dfs, map_concurrently(spark, materialize, dfs.values())))


def materialize_with_count(df: DataFrame) -> tuple[DataFrame, int]:
    """Materialize ``df`` and return it with the row count observed during the write."""
    observation = Observation()
    return (
        materialize(df.observe(observation, expr("count(*) AS n"))),
        observation.get["n"],
    )


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Persist ``df`` for the duration of the block. Lost partitions are recomputed."""
    df.persist()
    try:
        yield df
    finally:
        df.unpersist()
