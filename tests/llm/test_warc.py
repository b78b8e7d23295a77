"""Test reading and writing WARC archives in ZIP (WACZ) packages.

All pages are synthetic, and some packages are deliberately corrupted.
"""

import gzip
import hashlib
import json
import zipfile
from collections.abc import Iterator
from contextlib import nullcontext
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from flightlens.llm import queries, warc_reader
from flightlens.llm.statements import ARCHIVED_PAGES_SQL
from flightlens.llm.warc_writer import ARCHIVE, INDEX, write_packages
from flightlens.llm.zip_directory import iter_zip_members
from tests.building import settings, values
from tests.llm.corpus import (
    NO_BROADCAST_CONF,
    PAGE_SCHEMA,
    assert_matches_sql,
    make_df_with_extra_columns,
)


def make_warc_record(record_id: int) -> bytes:
    body = b"note %d" % record_id
    header = b"WARC/1.0\r\nwarc-type: resource\r\nWARC-Target-URI: urn:%03d\r\nContent-Length: %d"
    return header % (record_id, len(body)) + b"\r\n\r\n" + body + b"\r\n\r\n"


def write_third_party_package(
    path, index_name="index.cdx", index_method=0, archive_method=0
) -> None:
    """Write a package as another tool would, with one uncompressed and one gzipped archive."""
    lines = ['!meta 0 {"format": "cdxj"}']
    with zipfile.ZipFile(path, "w") as zip_file:
        for name, encode, first_id in (
            ("ä.warc", bytes, 0),
            ("b.warc.gz", gzip.compress, 20),
        ):
            data = b""
            for record_id in range(first_id, first_id + 20):
                encoded = encode(make_warc_record(record_id))
                entry = {
                    "url": f"urn:{record_id:03}",
                    "offset": len(data),
                    "length": len(encoded),
                }
                lines.append(
                    f"urn:{record_id} 2026 {json.dumps(entry | {'filename': name})}"
                )
                data += encoded
            zip_file.writestr(f"archive/{name}", data, archive_method)
        index = "\n".join(lines).encode()
        index = gzip.compress(index) if index_name.endswith(".gz") else index
        zip_file.writestr(f"indexes/{index_name}", index, index_method)
        zip_file.comment = b"a comment with a false end record PK\x05\x06" + bytes(30)


@pytest.mark.parametrize("zip64", [False, True])
def test_locates_zip_members_and_rejects_corrupt_files(tmp_path, monkeypatch, zip64):
    if zip64:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    contents = {"empty": b"", "größer": b"x" * 100, "late": b"y"}
    with zipfile.ZipFile(tmp_path / "a.zip", "w") as zip_file:
        for name, data in contents.items():
            zip_file.writestr(name, data)
    data = (tmp_path / "a.zip").read_bytes()
    assert (b"PK\x06\x06" in data) == zip64
    members = iter_zip_members(pa.BufferReader(data))
    assert {m.name: data[m.start : m.start + m.size] for m in members} == contents
    for corrupted in (b"", data[:-1], data[40:]):
        with pytest.raises(ValueError):
            list(iter_zip_members(pa.BufferReader(corrupted)))


def test_all_index_formats_are_read_completely_across_splits(
    spark, tmp_path, monkeypatch
):
    folder = tmp_path / "a folder"
    folder.mkdir()
    write_third_party_package(folder / "stored.wacz")
    write_third_party_package(
        folder / "deflated.wacz", index_method=zipfile.ZIP_DEFLATED
    )
    monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 10)
    write_third_party_package(folder / "gzipped 100%.zip", "index.cdx.gz")
    packages = warc_reader.list_packages(spark, str(folder))
    records = warc_reader.read_packages(packages.union(packages), split_bytes=37)
    expected = [b"note %d" % record_id for record_id in range(40) for _ in range(3)]
    assert values(records, "payload", by=["url"]) == expected

    locations = warc_reader.locate_records(warc_reader.list_package_members(packages))
    selected = warc_reader.read_records(locations.filter("url = 'urn:033'"))
    assert values(selected, "record_type", "payload") == [("resource", b"note 33")] * 3


@pytest.mark.parametrize(
    ("options", "problem"),
    [
        ({"index_name": "notes.txt"}, "has no index"),
        ({"archive_method": 8}, "not stored"),
    ],
)
def test_unreadable_package_raises(spark, tmp_path, options, problem):
    write_third_party_package(tmp_path / "bad.wacz", **options)
    with pytest.raises(Exception, match=f"bad.wacz .*{problem}"):
        warc_reader.read_packages(
            warc_reader.list_packages(spark, str(tmp_path))
        ).count()


@pytest.mark.parametrize(
    ("indexes", "problem"),
    [
        ([["a/x.warc", "archive/b/x.warc"], ["a/x.warc"]], None),
        ([["a/x.warc"]], "no index entry for archive/b/x.warc"),
        ([[]], "no index entry"),
        ([["x.warc"]], "several archives"),
    ],
)
def test_records_are_never_silently_dropped_or_duplicated(
    spark, tmp_path, indexes, problem
):
    with zipfile.ZipFile(tmp_path / "two.wacz", "w") as zip_file:
        for i, folder in enumerate("ab"):
            zip_file.writestr(f"archive/{folder}/x.warc", make_warc_record(i))
        for i, names in enumerate(indexes):
            entries = (
                {"filename": name, "offset": 0, "length": len(make_warc_record(0))}
                for name in names
            )
            zip_file.writestr(
                f"{i}.cdxj", "".join(f"k 1 {json.dumps(e)}\n" for e in entries)
            )
    with pytest.raises(Exception, match=problem) if problem else nullcontext():
        records = warc_reader.read_packages(
            warc_reader.list_packages(spark, str(tmp_path))
        )
        assert values(records, "payload", by=["url"]) == [b"note 0", b"note 1"]


def read_payloads_sequentially(package: Path) -> Iterator[bytes]:
    """Extract the archive and yield its payloads in order, without using the index."""
    with zipfile.ZipFile(package) as zip_file:
        remaining = gzip.decompress(zip_file.read(ARCHIVE))
    while remaining:
        header, _, remaining = remaining.partition(b"\r\n\r\n")
        length = int(header.rpartition(b"Content-Length: ")[2])
        yield remaining[:length].partition(b"\r\n\r\n")[2]
        remaining = remaining[length + 4 :]


def test_pages_round_trip_byte_for_byte(spark, tmp_path):
    pages = [
        (None, "http://h/anonymous", "x"),
        (-1, None, None),
        (2, "http://h/a b\r\nWARC-Type: forged", ""),
        (3, "http://h/é?{", "ü😀\x00\r\n\r\nWARC/1.1\r\n\r\n"),
        (4, "http://h/long", "long " * 2_000_000),
    ]
    single_partition_df = make_df_with_extra_columns(
        spark, PAGE_SCHEMA, pages
    ).coalesce(1)
    written = write_packages(single_partition_df, str(tmp_path), package_records=2)
    assert values(written, "records") == [2, 2, 1]
    records = values(
        warc_reader.read_packages(written), "url", "payload", by=["page_id"]
    )
    assert [payload for _, payload in records] == [
        (html or "").encode() for *_, html in pages
    ]
    assert (records[1][0], records[2][0]) == (
        "about:blank",
        "http://h/a%20b%0D%0AWARC-Type:%20forged",
    )

    packages = sorted(tmp_path.iterdir())
    assert values(written, "package") == [f"file:{package}" for package in packages]
    assert [p for package in packages for p in read_payloads_sequentially(package)] == [
        p for _, p in records
    ]
    with zipfile.ZipFile(packages[0]) as zip_file:
        assert zip_file.testzip() is None and zip_file.read(INDEX).count(b"\n") == 2
        assert gzip.decompress(zip_file.read(ARCHIVE)).startswith(
            b"WARC/1.1\r\nWARC-Type: response"
        )
        for resource in json.loads(zip_file.read("datapackage.json"))["resources"]:
            assert (
                resource["hash"][7:]
                == hashlib.sha256(zip_file.read(resource["path"])).hexdigest()
            )


def test_empty_input_writes_no_packages(spark, tmp_path):
    written = write_packages(
        make_df_with_extra_columns(spark, PAGE_SCHEMA, []), str(tmp_path)
    )
    null_path_df = written.union(spark.range(1).select(lit(None), "id"))
    assert warc_reader.read_packages(null_path_df).isEmpty() and not list(
        tmp_path.iterdir()
    )


def test_revisit_records_refer_to_last_page_with_same_payload(spark, tmp_path):
    large, small = "é" * 500, "x" * 999
    htmls = [large, small, large, small, None, "", large]
    pages = [
        *((n, "http://h/", html) for n, html in enumerate(htmls)),
        (6, None, large),
    ]
    make_df_with_extra_columns(
        spark, PAGE_SCHEMA, [*pages, (None, None, large)]
    ).write.parquet(f"{tmp_path}/pages.parquet")
    with settings(spark, NO_BROADCAST_CONF):
        result = queries.archived_pages(spark, str(tmp_path))
        assert values(result, "payload_bytes", "record_type", "refers_to") == [
            *[(1000, "revisit", 6)] * 2,
            (999, "response", None),
            (1000, "revisit", 6),
            (999, "response", None),
            *[(0, "response", None)] * 2,
            *[(1000, "response", None)] * 2,
        ]


def test_query_matches_reference_sql(spark, small_dir):
    result = queries.archived_pages(spark, small_dir)
    assert_matches_sql(result, small_dir, ARCHIVED_PAGES_SQL)
