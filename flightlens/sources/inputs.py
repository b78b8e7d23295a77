"""Batch and streaming readers that load input tables with their declared schemas."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from flightlens.schemas import INPUT_SCHEMAS, to_ddl
from flightlens.sources.folders import Folder, escape_glob


@dataclass(frozen=True)
class InputTables:
    """A folder with one ``NAME.parquet`` per table, each a single file or a folder of files."""

    spark: SparkSession
    folder: str

    def has(self, name: str) -> bool:
        return Folder(self.spark, f"{self.folder}/{name}.parquet").exists()

    def read(self, name: str) -> DataFrame:
        reader = self.spark.read.schema(to_ddl(INPUT_SCHEMAS[name]))
        return reader.parquet(f"{escape_glob(str(self.folder))}/{name}.parquet")

    def stream(self, name: str, files_per_batch: int | None = None) -> DataFrame:
        """Read the table as a file stream, processing files in arrival order."""
        reader = self.spark.readStream.schema(to_ddl(INPUT_SCHEMAS[name]))
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # Streaming treats a plain path as a directory; a glob can also match a single file.
        return reader.parquet(f"{escape_glob(str(self.folder))}/{{{name}}}.parquet")
