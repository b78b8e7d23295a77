"""Checkpointing and caching for reused intermediate results that must survive executor loss."""

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from flightlens.sources.folders import Folder, ManagedFolder

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
# Compression codec for scratch data and tables.
COMPRESSION = "zstd"

_scoped_folders: ContextVar[list[ManagedFolder] | None] = ContextVar(
    "scratch", default=None
)


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a folder in the shared checkpoint directory that is deleted on application exit."""
    return _create_folder(spark).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, truncating its lineage.

    The data is deleted when the innermost ``scratch_scope`` exits, or otherwise on application exit.
    """
    folder = _create_folder(rows.sparkSession)
    if (created_folders := _scoped_folders.get()) is not None:
        created_folders.append(folder)
    rows.write.parquet(f"{folder.path}/rows", compression=COMPRESSION)
    return rows.sparkSession.read.schema(rows.schema).parquet(f"{folder.path}/rows")


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Delete all data materialized in the block on exit, even if the block raises."""
    created_folders: list[ManagedFolder] = []
    token = _scoped_folders.set(created_folders)
    try:
        yield
    finally:
        _scoped_folders.reset(token)
        for folder in created_folders:
            folder.remove()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame within the block. Lost partitions are recomputed from lineage."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()


def _create_folder(spark: SparkSession) -> ManagedFolder:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="flightlens-"))
        checkpoint_dir = sc.getCheckpointDir()
    folder = Folder(spark, checkpoint_dir).make(f"flightlens-{uuid.uuid4().hex}")
    folder.remove_at_exit()
    return folder
