"""Readers for historical data: nested folders of flight Parquet files and hourly weather CSVs."""

from collections import defaultdict
from concurrent.futures import ThreadPoolExecutor
from functools import reduce
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession

from flightlens.functions.times import parse_utc
from flightlens.operators.columns import conform_to_schema, with_columns
from flightlens.schemas import FLIGHTS_SCHEMA, WEATHER_HOURLY_SCHEMA, to_ddl
from flightlens.sources.folders import Folder, escape_glob

_PARQUET_GLOB = "*." + "".join(f"[{letter}{letter.upper()}]" for letter in "parquet")


def read_flights_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read Parquet files recursively, matching columns by name. Missing columns are null."""
    flights = spark.read.schema(to_ddl(FLIGHTS_SCHEMA)).parquet(
        escape_glob(folder), recursiveFileLookup=True, pathGlobFilter=_PARQUET_GLOB
    )
    if not flights.inputFiles():
        raise FileNotFoundError(f"no Parquet file under {folder}")
    return flights


def read_weather_csv(
    spark: SparkSession, path: str, multiline: bool = False
) -> DataFrame:
    """Read a weather CSV file or folder, casting columns by header name. Invalid values are null.

    Spark applies one header to every file in a scan, so files are grouped by header first.
    ``multiline`` allows line breaks inside quoted fields, but limits reads to one task per file.
    """
    file_groups = (
        _group_files_by_header(spark, path) if Folder(spark, path).exists() else []
    )
    if not file_groups:
        raise FileNotFoundError(f"no weather file at {path}")

    def read_group(files: list[str]) -> DataFrame:
        raw_df = spark.read.csv(files, header=True, escape='"', multiLine=multiline)
        return conform_to_schema(
            with_columns(raw_df, hour_utc=parse_utc("hour_utc")), WEATHER_HOURLY_SCHEMA
        )

    return reduce(DataFrame.unionByName, map(read_group, file_groups))


def _group_files_by_header(spark: SparkSession, path: str) -> list[list[str]]:
    """Group the files Spark lists by header, reading only that line and skipping empty files."""
    files = sorted(map(unquote, spark.read.text(escape_glob(path)).inputFiles()))
    files_by_header = defaultdict(list)
    with ThreadPoolExecutor() as pool:
        for file, header in zip(
            files, pool.map(lambda f: Folder(spark, f).first_line(), files)
        ):
            files_by_header[header].append(escape_glob(file))
    return [group for header, group in files_by_header.items() if header]
