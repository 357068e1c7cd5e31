"""Materialize intermediate results on shared storage so that they survive executor loss."""

from __future__ import annotations

import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession

from siltline.sources.filesystem import SUCCESS_MARKER_CONF, UniqueFolder

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"

_run_folders: dict[tuple[str, str], str] = {}
_scoped_temp_folder: ContextVar[UniqueFolder | None] = ContextVar(
    "passing_folder", default=None
)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may go without, and gets its own."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if sc.getCheckpointDir() is None:
        if not configured_dir and sc.master.partition("[")[0] != "local":
            raise ValueError(
                f"set {CHECKPOINT_DIR_CONF} to a folder that every executor can reach"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="siltline-"))
    return configured_dir or sc.getCheckpointDir()


def make_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in this application's shared scratch folder, which is deleted on exit."""
    return f"{_get_run_folder(spark)}/{prefix}-{uuid4().hex[:12]}"


@contextmanager
def passing_stages(spark: SparkSession) -> Iterator[None]:
    """On exit, delete everything the current thread materialized inside the block."""
    folder = UniqueFolder(spark, _get_run_folder(spark), "stages")
    token = _scoped_temp_folder.set(folder)
    try:
        yield
    finally:
        _scoped_temp_folder.reset(token)
        folder.delete()


def materialize(df: DataFrame, partition_by: str | None = None) -> DataFrame:
    """Write a DataFrame to temporary Parquet files and read it back, so that it is computed only once.

    This truncates the lineage and gives the planner accurate size statistics for choosing a join strategy.
    ``partition_by`` enables partition pruning for filters on that column.
    """
    spark = df.sparkSession
    temp_folder = _scoped_temp_folder.get()
    path = (
        f"{temp_folder.path}/{uuid4().hex[:12]}"
        if temp_folder
        else make_scratch_path(spark, "stage")
    )
    df.write.option(SUCCESS_MARKER_CONF, "false").parquet(
        path, partitionBy=partition_by
    )
    return spark.read.schema(df.schema).parquet(path)


def checkpoint(df: DataFrame) -> DataFrame:
    """Create an eager, reliable checkpoint, which preserves partitioning and ordering but not size statistics."""
    get_shared_folder(df.sparkSession)
    return df.checkpoint()


def _get_run_folder(spark: SparkSession) -> str:
    shared_folder = get_shared_folder(spark)
    run_key = (spark.sparkContext.applicationId, shared_folder)
    if run_key not in _run_folders:
        folder = UniqueFolder(spark, shared_folder, "siltline")
        folder.delete_on_exit()
        _run_folders[run_key] = folder.path
    return _run_folders[run_key]
