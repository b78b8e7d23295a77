"""Retention policy that bounds the storage used by long-running jobs.

A batch run inside ``bounded_storage`` deletes its scratch data when it ends. Table data that it
supersedes is retained for a grace period, counted in later batches that modify the same table (one
by default, configurable per session). Readers have at least that long to finish.

Only folders created by this process are deleted. Data from earlier processes is retained even when
superseded. That amount is bounded per restart, and ``Table.superseded`` lists it.
"""

from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import SparkSession

from flightlens.sources.folders import ManagedFolder
from flightlens.sources.scratch import scratch_scope

GRACE_BATCHES_SETTING = "spark.flightlens.retention.graceBatches"

PathsInUseFn = Callable[[], set[str]]

# Table -> folder created by this process -> number of batches the folder has been unused.
_made: dict[str, dict[ManagedFolder, int]] = defaultdict(dict)
_changed_in_batch: ContextVar[dict[str, PathsInUseFn] | None] = ContextVar(
    "changed", default=None
)


def track_written_folders(
    table: str, folders: Iterable[ManagedFolder], get_paths_in_use: PathsInUseFn
) -> None:
    """Track a finished write's folders for cleanup. ``get_paths_in_use`` returns paths to keep."""
    _made[table] |= dict.fromkeys(folders, 0)
    if (changed_tables := _changed_in_batch.get()) is not None:
        changed_tables[table] = get_paths_in_use


@contextmanager
def bounded_storage(spark: SparkSession) -> Iterator[None]:
    """Run one batch, then clean up. Data materialized in the block must not be read after it."""
    changed_tables: dict[str, PathsInUseFn] = {}
    token = _changed_in_batch.set(changed_tables)
    try:
        with scratch_scope():
            yield
    finally:
        _changed_in_batch.reset(token)
    grace_batches = int(spark.conf.get(GRACE_BATCHES_SETTING, "1"))
    for table, get_paths_in_use in changed_tables.items():
        _remove_expired_folders(_made[table], get_paths_in_use(), grace_batches)


def _remove_expired_folders(
    unused_batch_counts: dict[ManagedFolder, int],
    paths_in_use: set[str],
    grace_batches: int,
) -> None:
    for folder in [
        folder for folder in unused_batch_counts if folder.path not in paths_in_use
    ]:
        unused_batch_counts[folder] += 1
        if unused_batch_counts[folder] > grace_batches:
            folder.remove()
            del unused_batch_counts[folder]
