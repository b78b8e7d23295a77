"""Read and write bucketed Parquet folders, so that joins on the bucket key avoid a shuffle.

Spark supports bucketing only through its catalog, so each write and scan registers an external
table in the session's current database for the duration of the call. Dropping that table leaves
the files intact and nothing in the metastore: the data lives only in the folders.
"""

import uuid
from collections.abc import Iterator, Sequence
from contextlib import AbstractContextManager, contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameWriter, SparkSession
from pyspark.sql.types import StructType

from flightlens.session import tuned
from flightlens.sources.folders import escape_glob


@dataclass(frozen=True)
class BucketSpec:
    """Specification for hashing rows into ``count`` buckets by their ``key`` columns."""

    key: Sequence[str]
    count: int

    @property
    def number(self) -> str:
        """SQL expression for the bucket ID that Spark assigns to a row."""
        return f"pmod(hash({', '.join(self.key)}), {self.count})"

    def save(
        self,
        spark: SparkSession,
        writer: DataFrameWriter,
        path: str,
        order: str | None = None,
    ) -> None:
        """Write bucketed files to a new, empty folder, each sorted by column ``order`` if given."""
        writer = writer.bucketBy(self.count, *self.key)
        with _temp_catalog_table(spark) as table_name:
            (writer.sortBy(order) if order else writer).saveAsTable(
                table_name, "parquet", path=path
            )

    def scan(
        self, spark: SparkSession, schema: StructType, root: str, folders: Sequence[str]
    ) -> DataFrame:
        """Read folders under ``root`` as one table. All must have been written with this spec."""
        location = f"{escape_glob(root)}/{{{','.join(folders)}}}"
        with _temp_catalog_table(spark) as table_name:
            spark.sql(
                f"""CREATE TABLE {table_name} ({schema.toDDL()}) USING parquet
                CLUSTERED BY ({", ".join(self.key)}) INTO {self.count} BUCKETS LOCATION :path""",
                {"path": location},
            )
            return spark.table(table_name)


def enable_bucketed_joins(spark: SparkSession) -> AbstractContextManager:
    """Return a context in which joins on a superset of the bucket key also avoid a shuffle."""
    return tuned(spark, "spark.sql.requireAllClusterKeysForCoPartition", "false")


@contextmanager
def _temp_catalog_table(spark: SparkSession) -> Iterator[str]:
    table_name = f"flightlens_{uuid.uuid4().hex}"
    try:
        yield table_name
    finally:
        spark.sql(f"DROP TABLE IF EXISTS {table_name}")
