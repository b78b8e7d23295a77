"""Versioned Parquet tables with atomic commits.

Plain Parquet has no transactions, and a job cannot overwrite the files that it is reading. Each
write therefore goes to a new version folder, which becomes visible once it has a commit marker::

    flight_status/00000001-update-batch/_day=2026-03-28/part-*.parquet
    flight_status/00000001-update-batch/_day=2026-03-29/part-*.parquet
    flight_status/00000002-update-cycle7/_day=2026-03-29/part-*.parquet

The marker holds a manifest that maps each day partition to its folders. A reader opens only the
latest marker and the partitions it needs, and a merge rewrites only the partitions that its batch
touches. ``retention`` deletes the data that a long-running job has superseded. A table supports one
writer at a time.

The folder name of a bucketed version includes the bucket count, as in
``00000003-update.64-cycle8``.
"""

import json
import posixpath
import uuid
from collections.abc import Callable, Collection, Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from datetime import date
from functools import partial
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from flightlens.operators.columns import (
    conform_to_schema,
    with_columns,
    observe_metrics,
)
from flightlens.operators.keyed import (
    LookupFn,
    look_up,
    look_up_in_buckets,
    split_by_bloom_filter,
    split_by_keys,
)
from flightlens.operators.periods import PERIOD_COLUMN, Periods
from flightlens.schemas import TableSchema, to_ddl
from flightlens.session import tuned
from flightlens.sources.buckets import BucketSpec, enable_bucketed_joins
from flightlens.sources.folders import Folder, escape_glob
from flightlens.sources.retention import track_written_folders
from flightlens.sources.scratch import COMPRESSION

MergeFn = Callable[[DataFrame, DataFrame], DataFrame]
# Days are formatted like 2026-03-29. Rows with a null day go to Spark's default partition.
Day = date | str
NULL_DAY_PARTITION = "__HIVE_DEFAULT_PARTITION__"

_COMMIT_MARKER = "_COMMITTED"
_PERIODS = "_PERIODS"
_JOINT = "joint"
# Lookups in a sorted file read whole pages, so keep pages small unless the session overrides this.
_PAGE_ROWS_SETTING = "parquet.page.row.count.limit"
_PAGE_ROWS = "1024"
# Number of candidate sizes for Parquet's adaptive Bloom filter, halving from 1 MB down to 1 kB.
_FILTER_SIZES = 11


@contextmanager
def joint_run(spark: SparkSession, root: str) -> Iterator[str]:
    """Yield a run ID whose writes to tables under ``root`` commit atomically on successful exit."""
    run_id = f"{_JOINT}{uuid.uuid4().hex}"
    yield run_id
    Folder(spark, f"{root}/commits").touch(run_id)


class Table:
    """A versioned Parquet table.

    With a ``table_schema``, a table that was never written reads as empty. ``day`` is the date
    expression to partition by; if the table is merged into, it must depend only on the merge key.
    Passing that ``key`` lets unaffected rows bypass the merge. ``run`` is the run ID used in version
    folder names. Files are sorted by the string column ``indexed`` and have Bloom filters on it, so
    that reads filtered on that column can skip data.

    With a ``bucket_key``, each day partition can be bucketed so that joins on that key avoid
    shuffling the table. A unique key avoids skewed buckets. ``buckets`` sets the bucket count (0
    disables bucketing) and takes effect at the next full write. If it is omitted, and on all partial
    writes, the table keeps its current bucket count.

    Rows are shuffled by day before writing to avoid small files. Pass ``grouped`` to skip the
    shuffle when each day is already clustered in a few Spark partitions. Flights partitioned into
    ``Periods`` also count as grouped. Overwriting a table with them stores each period as a bucket
    until the next write, unless the table is already bucketed by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        table_schema: TableSchema | None = None,
        day: str | None = None,
        key: Sequence[str] = (),
        run: str = "batch",
        indexed: str | None = None,
        bucket_key: Sequence[str] = (),
        buckets: int | None = None,
    ):
        if buckets and (buckets < 0 or not bucket_key):
            raise ValueError("buckets need a key and a positive number")
        self._spark = spark
        self._folder = Folder(spark, path)
        self._layout = table_schema
        self._schema: StructType | str | None = (
            to_ddl(table_schema) if table_schema else None
        )
        self._day = day
        self._key = key
        self._run = run
        self._indexed = indexed
        self._bucket_key = bucket_key
        self._new_bucket_count = buckets

    def exists(self) -> bool:
        return self._current() is not None

    def days(self) -> list[str]:
        """Return the non-empty day partitions in sorted order."""
        return sorted(self._current() or ())

    def versions(self) -> dict[str, str]:
        """Map each non-empty day partition to a token that changes whenever it is written."""
        return {
            day: " ".join(folders) for day, folders in (self._current() or {}).items()
        }

    def last_run(self) -> str | None:
        """Return the run ID of the latest commit."""
        version, _ = self._last_commit()
        return version and _parse_run_id(version)

    def bucket_count(self) -> int:
        """Return the number of buckets per day partition, or 0 if the table is not bucketed."""
        version, _ = self._last_commit() if self._bucket_key else (None, None)
        return _parse_bucket_count(version) if version else 0

    def joiner(self) -> LookupFn:
        """Return the cheapest lookup join against this table, for inputs without skewed keys."""
        return (
            partial(look_up_in_buckets, self._bucket_key)
            if self.bucket_count()
            else look_up
        )

    def read(
        self, days: Collection[Day] | None = None, wanted: Collection[str] | None = None
    ) -> DataFrame:
        """Read the table, opening only the partitions in ``days`` if given.

        ``wanted`` filters the indexed column to the given values.
        """
        df = self._rows_of(days)
        return (
            df if wanted is None else df.filter(col(self._indexed).isin(list(wanted)))
        )

    @contextmanager
    def dealt(self) -> Iterator[tuple[DataFrame, Periods | None]]:
        """Yield all rows and the periods they are bucketed by, if any.

        With periods, the rows include ``PERIOD_COLUMN``, and jobs that run inside the block reuse
        the stored bucketing without a shuffle.
        """
        version, manifest = self._last_commit()
        df = self.read()
        periods_json = version and self._folder.read_text(f"{version}/{_PERIODS}")
        if not periods_json:
            yield df, None
            return
        periods = Periods.from_json(periods_json)
        schema = StructType([*df.schema]).add(PERIOD_COLUMN, "integer")
        location = self._folder.qualified(), [
            name for folders in manifest.values() for name in folders
        ]
        with self._listing():
            df = _buckets(periods).scan(self._spark, schema, *location)
        with enable_bucketed_joins(self._spark):
            yield df, periods

    def replace(
        self,
        df: DataFrame,
        allow_empty: bool = False,
        grouped: bool = False,
        periods: Periods | None = None,
    ) -> int:
        """Overwrite the table and return the number of rows written.

        Empty input leaves the table unchanged unless ``allow_empty`` is set. ``periods`` are the
        periods, created with ``for_storage``, that ``df`` is already partitioned by.
        """
        grouped = grouped or periods is not None
        return self._write(df, "replace", allow_empty, grouped=grouped, periods=periods)

    def append(self, df: DataFrame, grouped: bool = False) -> int:
        """Append rows and return the number written."""
        return self._write(df, "append", grouped=grouped)

    def replace_days(
        self, df: DataFrame, days: Collection[str] = (), grouped: bool = False
    ) -> int:
        """Overwrite only the day partitions that are present in ``df`` or listed in ``days``."""
        return self._write(
            df, "update", allow_empty=bool(days), cleared=days, grouped=grouped
        )

    def merge(self, batch: DataFrame, merge_fn: MergeFn, grouped: bool = False) -> int:
        """Write ``merge_fn(existing, batch)``, where ``existing`` is the rows the batch may affect.

        The batch must match the table's schema, because the first batch is written as is. Later
        batches are evaluated more than once. Returns the number of rows written.
        """
        if not self.exists():
            return self._write(
                batch, "update", allow_empty=self._layout is None, grouped=grouped
            )
        days = self.days_of(batch) if self._day else None
        if self._day and not days:
            return 0
        if not self._key:
            return self._write(merge_fn(self.read(days), batch), "update")
        # An exact join would shuffle the unchanged rows, making every task write to every day.
        candidates, unchanged = split_by_bloom_filter(
            self.read(days), batch, *self._key
        )
        matched, false_positives = split_by_keys(candidates, batch, *self._key)
        merged = merge_fn(matched, batch)
        merged = conform_to_schema(merged, self._layout) if self._layout else merged
        return self._write(
            merged.unionByName(false_positives), "update", carried=unchanged
        )

    def days_of(self, df: DataFrame) -> set[str]:
        """Return the day partitions that ``df`` maps to. Distinct dates are few enough to collect."""
        days = df.selectExpr(f"{self._day} AS day").distinct().selectExpr("string(day)")
        return {day or NULL_DAY_PARTITION for (day,) in days.collect()}

    def superseded(self) -> list[str]:
        """Return older version folders, from any run, that the latest commit does not reference."""
        (latest, _), in_use = self._last_commit(), self._in_use()
        older_paths = (
            f"{self._folder.path}/{name}"
            for name in self._changes()
            if name < (latest or "")
        )
        return [path for path in older_paths if path not in in_use]

    def _in_use(self) -> set[str]:
        """Return the paths that hold current data or the latest commit marker."""
        latest, manifest = self._last_commit()
        partitions = [
            folder.rstrip("/")
            for folders in (manifest or {}).values()
            for folder in folders
        ]
        names = {
            latest,
            *partitions,
            *(folder.partition("/")[0] for folder in partitions),
        }
        return {f"{self._folder.path}/{name}" for name in names}

    def _rows_of(self, days: Collection[Day] | None) -> DataFrame:
        manifest = self._current() or {}
        selected_days = (
            manifest if days is None else sorted(manifest.keys() & map(str, days))
        )
        if folders := [folder for day in selected_days for folder in manifest[day]]:
            return self._scan(folders)
        if self._layout:
            return conform_to_schema(self._spark.range(1).limit(0), self._layout)
        if not manifest:
            raise FileNotFoundError(f"no table at {self._folder.path}")
        return self._scan(manifest[max(manifest)]).limit(0)

    def _scan(self, folders: list[str]) -> DataFrame:
        reader = (
            self._spark.read.schema(self._schema) if self._schema else self._spark.read
        )
        paths = [escape_glob(f"{self._folder.path}/{name}") for name in folders]
        with self._listing():
            # Unlike a bucketed scan, this read fails if a folder is missing.
            df = reader.parquet(*paths).drop(PERIOD_COLUMN)
            if bucket_spec := self._buckets_of(*folders):
                return bucket_spec.scan(
                    self._spark, df.schema, self._folder.qualified(), folders
                )
        return df

    def _listing(self) -> AbstractContextManager:
        """Limit file listing to one task per core. Spark would launch one per day on every read."""
        cores = str(self._spark.sparkContext.defaultParallelism)
        return tuned(
            self._spark,
            "spark.sql.sources.parallelPartitionDiscovery.parallelism",
            cores,
        )

    def _buckets_of(self, *folders: str) -> BucketSpec | None:
        """Return the bucket spec shared by all the folders, or None if there is none."""
        count, *other_counts = set(map(_parse_bucket_count, folders))
        has_common_spec = count and self._bucket_key and not other_counts
        return BucketSpec(self._bucket_key, count) if has_common_spec else None

    def _next_change(self, mode: str) -> str:
        version_numbers = [int(name.partition("-")[0]) for name in self._changes()]
        num_buckets = self._new_bucket_count
        if num_buckets is None or (mode != "replace" and self.exists()):
            num_buckets = self.bucket_count()
        mode_label = f"{mode}.{num_buckets}" if num_buckets else mode
        return f"{max(version_numbers, default=0) + 1:08d}-{mode_label}-{self._run}"

    def _changes(self) -> list[str]:
        return [name for (name,) in self._folder.find("[0-9]*-*")]

    def _current(self) -> dict[str, list[str]] | None:
        """Return the latest commit's manifest, which maps each day to its folders."""
        return self._last_commit()[1]

    def _last_commit(self) -> tuple[str, dict[str, list[str]]] | tuple[None, None]:
        for version in reversed(self._changes()):
            marker = self._folder.read_text(f"{version}/{_COMMIT_MARKER}")
            if marker is not None and self._has_ended(_parse_run_id(version)):
                return version, json.loads(marker)
        return None, None

    def _has_ended(self, run: str) -> bool:
        root = posixpath.dirname(self._folder.path)
        return (
            not run.startswith(_JOINT)
            or Folder(self._spark, f"{root}/commits/{run}").exists()
        )

    def _write(
        self,
        df: DataFrame,
        mode: str,
        allow_empty: bool = False,
        carried: DataFrame | None = None,
        cleared: Collection[str] = (),
        grouped: bool = False,
        periods: Periods | None = None,
    ) -> int:
        version = self._next_change(mode)
        if bucket_spec := self._buckets_of(version):
            df, periods = df.drop(PERIOD_COLUMN), None
        elif periods:
            bucket_spec = _buckets(periods)
        if self._layout:
            df = conform_to_schema(
                df, self._layout | ({PERIOD_COLUMN: "int"} if periods else {})
            )
        target, day_folders = self._folder.make(version), []
        try:
            row_count = self._write_files(df, carried, target, bucket_spec, grouped)
            if row_count and periods:
                target.write(_PERIODS, periods.to_json().encode())
            if row_count or allow_empty:
                day_folders = target.subfolders("_day=*")
                partition_names = (
                    [posixpath.basename(f.path) for f in day_folders]
                    if self._day
                    else [""]
                )
                previous_manifest = {} if mode == "replace" else self._current() or {}
                manifest = {
                    day: folders
                    for day, folders in previous_manifest.items()
                    if day not in cleared
                }
                for name in partition_names:
                    day = unquote(name.partition("=")[2]) or NULL_DAY_PARTITION
                    existing_folders = manifest.get(day, []) if mode == "append" else []
                    manifest[day] = [*existing_folders, f"{version}/{name}"]
                target.write(_COMMIT_MARKER, json.dumps(manifest).encode())
                self._schema = df.drop(PERIOD_COLUMN).schema
        finally:
            track_written_folders(
                self._folder.path, [*day_folders, target], self._in_use
            )
        return row_count

    def _write_files(
        self,
        df: DataFrame,
        carried: DataFrame | None,
        target: Folder,
        buckets: BucketSpec | None,
        grouped: bool,
    ) -> int:
        """Write the data files and return the row count.

        ``carried`` rows come from the table's own files, so they are already clustered by day.
        """
        partition_cols = {"_day": self._day} if self._day else {}
        options = {"compression": COMPRESSION}
        if grouped:
            df = with_columns(df, **partition_cols)
        elif buckets:
            # Repartition the carried rows too, or every merge would add a file to each bucket.
            df = df if carried is None else df.unionByName(carried)
            carried = None
            bucketed = with_columns(df, **partition_cols, _bucket=buckets.number)
            # Bucketing already splits large days, so write each bucket as a single file.
            df = bucketed.repartition(*partition_cols, "_bucket").drop("_bucket")
        elif partition_cols:
            # Rebalancing coalesces small days and splits large ones, keeping the file count low.
            df = with_columns(df, **partition_cols).hint("rebalance", *partition_cols)
        if carried is not None:
            df = df.unionByName(with_columns(carried, **partition_cols))
        # Count in the write tasks, where Spark includes only one attempt per task in the metric.
        df, get_metrics = observe_metrics(df, rows="count(*)")
        if self._indexed:
            df = df.sortWithinPartitions(*partition_cols, self._indexed)
            options |= {
                f"parquet.bloom.filter.enabled#{self._indexed}": True,
                "parquet.bloom.filter.adaptive.enabled": True,
                f"parquet.bloom.filter.candidates.number#{self._indexed}": _FILTER_SIZES,
                _PAGE_ROWS_SETTING: self._spark.conf.get(
                    _PAGE_ROWS_SETTING, _PAGE_ROWS
                ),
            }
        writer = df.write.options(**options).partitionBy(list(partition_cols))
        if buckets:
            buckets.save(self._spark, writer, target.qualified(), self._indexed)
        else:
            writer.parquet(target.path, mode="append")
        return get_metrics()["rows"]


def _buckets(periods: Periods) -> BucketSpec:
    return BucketSpec([PERIOD_COLUMN], len(periods.labels))


def _parse_run_id(version: str) -> str:
    return version.split("-", 2)[2]


def _parse_bucket_count(version: str) -> int:
    return int(version.split("-", 2)[1].partition(".")[2] or 0)
