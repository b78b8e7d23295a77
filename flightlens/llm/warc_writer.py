"""Write pages as WARC records to ZIP packages that follow the WACZ layout.

A package contains one archive of individually gzipped records and its CDXJ index, both stored
without ZIP compression to allow range reads. Repeated payloads are deduplicated.

A null ``html`` is written as an empty payload and a null ``url`` as ``about:blank``. Whitespace in
URLs is percent-encoded. Every row produces a record. Rows with the same ``page_id`` and payload
share a record type and record id. A null ``page_id`` sorts first and is never the target of a
revisit. Very long pages are not split. Other columns are ignored, and empty input writes no package.
"""

import hashlib
import json
import re
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain, islice
from urllib.parse import quote

from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, octet_length, sha1

from flightlens.llm.partitioning import join_lookup
from flightlens.llm.text import null_to_empty
from flightlens.llm.warc_reader import PAGE_ID_HEADER, resolve_filesystem, map_rows
from flightlens.sources.folders import Folder
from flightlens.sources.scratch import materialize

ARCHIVE = "archive/data.warc.gz"
INDEX = "indexes/index.cdxj"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PATTERN = re.compile(r"(?:[a-z][a-z0-9+.-]*://)?(?:www\.)?([^/?#]*)([^#]*)")


def write_packages(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 1000,
    package_records: int = 50_000,
    captured_at: datetime | None = None,
) -> DataFrame:
    """Archive ``page_id``, ``url`` and ``html``; return each ``package`` and its ``records`` count.

    Among pages that share a payload of at least ``min_revisit_bytes``, the one with the largest id
    is written as the response and the others as revisits. ``folder`` must be shared by all
    executors. A package is renamed to its final path only once complete, and retries are
    idempotent: a retried task writes the same rows to the same paths.
    """
    captured_at = (captured_at or datetime.now(UTC)).astimezone(UTC)
    # Qualify the path: without a scheme, tasks would resolve it to their local disk.
    folder, run_id = (
        Folder(pages.sparkSession, folder).qualified(),
        uuid.uuid4().hex[:12],
    )
    payloads = pages.select(
        col("page_id").cast("long"),
        "url",
        null_to_empty("html").cast("binary").alias("payload"),
    ).withColumn("digest", sha1("payload"))
    duplicate_digests = materialize(
        payloads.filter(octet_length("payload") >= min_revisit_bytes)
        .groupBy(col("digest").alias("key"))
        .agg(F.max("page_id").alias("response"), count("*").alias("pages"))
        .filter(col("pages") > 1)
        .drop("pages")
    )
    with_response_ids = join_lookup(
        payloads, col("digest"), duplicate_digests, col("page_id"), lit(96)
    )

    def write_partition(rows: Iterable[dict]) -> Iterator[dict]:
        for package_num, first_row in enumerate(rows):
            package = f"{folder}/pages-{run_id}-{TaskContext.get().partitionId():06}-{package_num:03}.wacz"
            package_rows = chain([first_row], islice(rows, package_records - 1))
            yield {
                "package": package,
                "records": _write_package(package, package_rows, captured_at),
            }

    sorted_pages = with_response_ids.sortWithinPartitions("page_id", "digest", "url")
    return materialize(
        map_rows(sorted_pages, write_partition, "package string, records long")
    )


def _write_package(package: str, pages: Iterable[dict], captured_at: datetime) -> int:
    filesystem, path = resolve_filesystem(package)
    filesystem.create_dir(path.rpartition("/")[0])
    temp_path = f"{path}.{uuid.uuid4().hex}.open"
    index_lines: list[bytes] = []

    def generate_records() -> Iterator[bytes]:
        offset = 0
        for page in pages:
            url = re.sub(
                r"[\x00-\x20\x7f]", lambda m: quote(m[0]), page["url"] or "about:blank"
            )
            record = zlib.compress(
                _serialize_record(page, url, captured_at), 1, 16 + zlib.MAX_WBITS
            )
            index_lines.append(
                _format_cdxj_line(url, captured_at, page["digest"], offset, len(record))
            )
            offset += len(record)
            yield record

    with filesystem.open_output_stream(temp_path) as stream, zipfile.ZipFile(
        stream, "w"
    ) as zip_file:
        resources = [_write_member(zip_file, ARCHIVE, generate_records())]
        resources.append(_write_member(zip_file, INDEX, sorted(index_lines)))
        manifest = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        zip_file.writestr("datapackage.json", json.dumps(manifest))
    filesystem.move(temp_path, path)
    return len(index_lines)


def _write_member(
    zip_file: zipfile.ZipFile, path: str, chunks: Iterable[bytes]
) -> dict:
    digest, size = hashlib.sha256(), 0
    with zip_file.open(path, "w", force_zip64=True) as member:
        for chunk in chunks:
            digest.update(chunk)
            size += member.write(chunk)
    name = path.rpartition("/")[2]
    return {
        "name": name,
        "path": path,
        "hash": f"sha256:{digest.hexdigest()}",
        "bytes": size,
    }


def _serialize_record(page: dict, url: str, captured_at: datetime) -> bytes:
    def make_record_id(page_id: int | None) -> str:
        return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{page_id}/{page["digest"]}').urn}>"

    is_revisit = page["response"] not in (None, page["page_id"])
    block = _HTTP_HEADER_TEMPLATE % len(page["payload"]) + (
        b"" if is_revisit else page["payload"]
    )
    headers = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": make_record_id(page["page_id"]),
        "WARC-Date": f"{captured_at:%Y-%m-%dT%H:%M:%SZ}",
        "WARC-Target-URI": url,
        "WARC-Payload-Digest": f"sha1:{page['digest']}",
        "WARC-Profile": _REVISIT_PROFILE if is_revisit else None,
        "WARC-Refers-To": make_record_id(page["response"]) if is_revisit else None,
        PAGE_ID_HEADER: page["page_id"],
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    header_text = "".join(
        f"{name}: {value}\r\n" for name, value in headers.items() if value is not None
    )
    return b"WARC/1.1\r\n%b\r\n%b\r\n\r\n" % (header_text.encode(), block)


def _format_cdxj_line(
    url: str, captured_at: datetime, digest: str, offset: int, length: int
) -> bytes:
    """Format a CDXJ line. The key reverses the host (SURT) so a site's pages sort together."""
    host, path_and_query = _URL_PATTERN.match(url.lower()).groups()
    fields = {
        "url": url,
        "digest": f"sha1:{digest}",
        "filename": ARCHIVE.rpartition("/")[2],
        "offset": str(offset),
        "length": str(length),
    }
    key = quote(
        ",".join(reversed(host.split("."))) + ")" + (path_and_query or "/"),
        safe=",)/?&=%:",
    )
    return f"{key} {captured_at:%Y%m%d%H%M%S} {json.dumps(fields)}\n".encode()
