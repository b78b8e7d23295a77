"""Read WARC records from ZIP packages, such as WACZ files, without extracting them.

There are three stages, each producing a DataFrame: list the package members from the ZIP
directories, get the record locations from the CDXJ indexes among those members, and fetch the
records with range reads. Filter the locations to read a subset of the records. Uncompressed indexes
are read in splits and records are partitioned by byte range, so many tasks share one large package.

Tasks open packages through PyArrow, so paths must use a file system it supports (local, HDFS, S3,
GCS, Azure). Null and duplicate paths are ignored, and empty input gives no records. A corrupt
package raises an error that names it. So does an archive that is ZIP-compressed, has no index
entry, or is referenced by an ambiguous name. A record that is indexed twice is read once, and very
long records are read in full.
"""

import gzip
import io
import json
import os
import zlib
from collections import defaultdict
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from itertools import groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    explode,
    floor,
    least,
    lit,
    sequence,
    struct,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from flightlens.llm.partitioning import shuffle_partition_count
from flightlens.llm.zip_directory import DEFLATED, STORED, ZipMember, iter_zip_members
from flightlens.shipping import distribute_library
from flightlens.sources.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
_RECORD_SCHEMA = (
    "package string, offset long, record_id string, record_type string, page_id long, url string, "
    "date string, refers_to string, payload_digest string, payload binary"
)
_READ_BYTES = 1 << 20
_BATCH_BYTES = 4 << 20


def list_packages(
    spark: SparkSession, folder: str, pattern: str = "*.{wacz,zip}"
) -> DataFrame:
    """Recursively list the paths of matching files under ``folder`` in a ``package`` column."""
    files = spark.read.load(
        folder, "binaryFile", pathGlobFilter=pattern, recursiveFileLookup=True
    )
    return files.select(col("path").alias("package"))


def read_packages(packages: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read all indexed records from the packages. See ``read_records`` for the output."""
    return read_records(
        locate_records(list_package_members(packages), split_bytes), split_bytes
    )


def list_package_members(packages: DataFrame) -> DataFrame:
    """Return ``package``, ``name``, ``method``, ``start`` and ``size`` for each ZIP member."""

    def read_members(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            with _opened(row["package"]) as file:
                yield from (row | member._asdict() for member in iter_zip_members(file))

    paths = packages.select("package").dropna().distinct()
    schema = "package string, name string, method int, start long, size long"
    return map_rows(
        paths.repartition(shuffle_partition_count(paths), "package"),
        read_members,
        schema,
    )


def locate_records(members: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Return each indexed record's ``package``, ``url``, ``offset`` in the package and ``length``."""
    is_index = col("name").rlike(r"\.cdxj?(\.gz)?$")
    is_stored = col("method") == STORED
    is_archive = col("name").rlike(r"\.warc(\.gz)?$")
    members = materialize(members)
    archive = when(is_archive & is_stored, struct("name", "start"))
    split_size = when(is_stored & ~col("name").endswith(".gz"), split_bytes).otherwise(
        col("size")
    )
    splits = (
        members.withColumn(
            "archives", collect_list(archive).over(Window.partitionBy("package"))
        )
        .where(is_index)
        .where(col("size") > 0)
        .withColumn("first", explode(sequence(lit(0), col("size") - 1, split_size)))
        .withColumn("stop", least(col("first") + split_size, "size"))
        .repartition(shuffle_partition_count(members), "package", "name", "first")
    )

    def read_index_entries(rows: Iterable[dict]) -> Iterator[dict]:
        for row in rows:
            member = ZipMember(*(row[field] for field in ZipMember._fields))
            archive_offsets = _archive_offsets_by_name(row["archives"])
            with _opened(row["package"]) as file:
                for line in _read_lines(file, member, row["first"], row["stop"]):
                    if line.strip() and not line.startswith(b"!"):
                        yield {"package": row["package"]} | _place(
                            line, archive_offsets
                        )

    schema = "package string, url string, offset long, length long, start long"
    locations = materialize(
        map_rows(splits, read_index_entries, schema).dropDuplicates(
            ["package", "offset"]
        )
    )
    indexed_archives = locations.select("package", "start").distinct()
    archives = members.where(is_archive & (col("size") > 0))
    if unindexed := archives.join(
        indexed_archives, indexed_archives.columns, "left_anti"
    ).first():
        raise ValueError(
            f"{unindexed['package']} has no index entry for {unindexed['name']}"
        )
    return locations.drop("start")


def read_records(locations: DataFrame, split_bytes: int = 4 << 20) -> DataFrame:
    """Read the record at each location, returning its main headers and ``payload``.

    The payload of an HTTP record is its raw body. Missing headers are null. A revisit record has no
    payload; its ``refers_to`` holds the ``record_id`` of the response that contains it.
    """

    def read_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for package, package_locations in groupby(rows, lambda row: row["package"]):
            with _opened(package) as file:
                # Buffer so that adjacent records share one range read.
                buffered = io.BufferedReader(file, _READ_BYTES)
                for location in package_locations:
                    buffered.seek(location["offset"])
                    yield location | _parse_record(buffered.read(location["length"]))

    ranges = locations.select("package", "offset", "length").repartition(
        shuffle_partition_count(locations),
        "package",
        floor(col("offset") / split_bytes),
    )
    return map_rows(
        ranges.sortWithinPartitions("package", "offset"), read_partition, _RECORD_SCHEMA
    )


def resolve_filesystem(path: str) -> tuple[fs.FileSystem, str]:
    """Return a path's file system and the path within it. As in Spark, paths are not URL-encoded."""
    uri = quote(path, safe=":/@") if ":/" in path else os.path.abspath(path)
    return fs.FileSystem.from_uri(uri)


def map_rows(df: DataFrame, func, schema: str) -> DataFrame:
    """Stream each partition's rows as dictionaries through ``func``, in batches of bounded size."""
    distribute_library()
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def map_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch.slice(offset, 256)
            for batch in batches
            for offset in range(0, batch.num_rows, 256)
        )
        buffer, buffer_bytes = [], 0
        for row in func(row for chunk in chunks for row in chunk.to_pylist()):
            buffer.append(row)
            buffer_bytes += 512 + len(row.get("payload", b""))
            if buffer_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_pylist(buffer, arrow_schema)
                buffer, buffer_bytes = [], 0
        yield pa.RecordBatch.from_pylist(buffer, arrow_schema)

    return df.mapInArrow(map_batches, schema)


def _archive_offsets_by_name(archives: list[dict]) -> dict[str, list[int]]:
    """Map each name an index may use to archive offsets, preferring full paths to path suffixes."""
    by_suffix = defaultdict(list)
    by_full_path = defaultdict(list)
    for archive in archives:
        parts = archive["name"].split("/")
        for i in range(1, len(parts)):
            by_suffix["/".join(parts[i:])].append(archive["start"])
        # By convention, an index refers to an archive by its path relative to ``archive/``.
        for name in {archive["name"], archive["name"].removeprefix("archive/")}:
            by_full_path[name].append(archive["start"])
    return by_suffix | by_full_path


def _place(line: bytes, archive_offsets: dict[str, list[int]]) -> dict:
    entry = json.loads(b"{" + line.partition(b" {")[2])
    if not entry.keys() >= {"filename", "offset", "length"}:
        raise ValueError("an index entry lacks its file name, offset or length")
    matches = archive_offsets.get(entry["filename"]) or archive_offsets.get(
        entry["filename"].rpartition("/")[2]
    )
    if not matches:
        raise ValueError(
            f"the indexed archive {entry['filename']} is missing or not stored"
        )
    if len(matches) > 1:
        raise ValueError(f"several archives are named {entry['filename']}")
    offset = matches[0] + int(entry["offset"])
    length = int(entry["length"])
    return {
        "url": entry.get("url"),
        "offset": offset,
        "length": length,
        "start": matches[0],
    }


@contextmanager
def _opened(package: str) -> Iterator[pa.NativeFile]:
    filesystem, path = resolve_filesystem(package)
    with filesystem.open_input_file(path) as file:
        try:
            yield file
        except (ValueError, EOFError, zlib.error) as error:
            raise ValueError(f"{package} cannot be read: {error}") from error


def _read_lines(
    file: pa.NativeFile, member: ZipMember, start: int, stop: int
) -> Iterator[bytes]:
    """Yield the lines that start in a byte range of a member, or all lines if it is compressed."""
    if member.method not in (STORED, DEFLATED):
        raise ValueError(
            f"{member.name} has the unknown compression method {member.method}"
        )
    offset = max(start - 1, 0)
    stream = io.BufferedReader(
        file.get_stream(member.start + offset, member.size - offset), _READ_BYTES
    )
    if member.method == DEFLATED:
        stream = io.BufferedReader(_DeflateReader(stream))
    if member.name.endswith(".gz"):
        stream = gzip.GzipFile(fileobj=stream)
    if start:
        offset += len(stream.readline())
    for line in stream:
        if offset >= stop < member.size:
            return
        yield line
        offset += len(line)


class _DeflateReader(io.RawIOBase):
    """File-like reader that decompresses a raw deflate stream."""

    def __init__(self, stream: io.BufferedIOBase):
        self._packed = stream
        self._inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        while not self._inflater.eof:
            compressed = self._inflater.unconsumed_tail or self._packed.read(
                len(buffer)
            )
            if data := self._inflater.decompress(compressed, len(buffer)):
                buffer[: len(data)] = data
                return len(data)
            if not compressed:
                raise EOFError("a compressed member is cut off")
        return 0


def _parse_record(data: bytes) -> dict:
    if data.startswith(b"\x1f\x8b"):
        data = zlib.decompress(data, 16 + zlib.MAX_WBITS)
    raw_headers, _, body = data.partition(b"\r\n\r\n")
    version, *fields = raw_headers.decode(errors="replace").split("\r\n")
    pairs = (field.partition(":") for field in fields)
    headers = {name.lower(): value.strip(" \t") for name, _, value in pairs}
    length = int(headers.get("content-length", -1))
    if not version.startswith("WARC/") or not 0 <= length <= len(body):
        raise ValueError("an index entry does not point at a whole WARC record")
    block = body[:length]
    is_http = headers.get("content-type", "").startswith("application/http")
    page_id = headers.get(PAGE_ID_HEADER.lower(), "")
    return {
        "record_id": headers.get("warc-record-id"),
        "record_type": headers.get("warc-type"),
        "page_id": int(page_id) if page_id.removeprefix("-").isdecimal() else None,
        "url": headers.get("warc-target-uri"),
        "date": headers.get("warc-date"),
        "refers_to": headers.get("warc-refers-to"),
        "payload_digest": headers.get("warc-payload-digest"),
        "payload": block.partition(b"\r\n\r\n")[2] if is_http else block,
    }
