"""List the members of a ZIP or ZIP64 archive using range reads."""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8

# Signature and struct layout of each ZIP record; unused fields are skipped as padding.
_END_OF_CENTRAL_DIR = b"PK\x05\x06", struct.Struct("<10xHIIH")
_ZIP64_LOCATOR = b"PK\x06\x07", struct.Struct("<8xQ4x")
_ZIP64_END_OF_CENTRAL_DIR = b"PK\x06\x06", struct.Struct("<32xQQQ")
_CENTRAL_HEADER = b"PK\x01\x02", struct.Struct("<8xHH8xIIHHH8xI")
_LOCAL_HEADER = b"PK\x03\x04", struct.Struct("<26xHH")
_ZIP64_EXTRA_ID = 0x0001
_ZIP64_SENTINEL = 0xFFFFFFFF
_MAX_COMMENT_LENGTH = 0xFFFF
_ENCRYPTED, _UTF8_NAME = 1 << 0, 1 << 11


class ZipMember(NamedTuple):
    """An archive member: ``size`` bytes at offset ``start``, compressed with ``method``."""

    name: str
    method: int
    start: int
    size: int


def iter_zip_members(file: pa.NativeFile) -> Iterator[ZipMember]:
    """Yield members in central directory order. Raise ``ValueError`` if the file is corrupt."""
    n_entries, directory_size, directory_offset = _locate_central_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    pos = 0
    for _ in range(n_entries):
        flags, method, compressed_size, uncompressed_size, *lengths, header_offset = (
            _unpack_record(_CENTRAL_HEADER, directory, pos)
        )
        name_pos = pos + _CENTRAL_HEADER[1].size
        extra_pos = name_pos + lengths[0]
        name = directory[name_pos:extra_pos].decode(
            "utf-8" if flags & _UTF8_NAME else "cp437"
        )
        if flags & _ENCRYPTED:
            raise ValueError(f"the ZIP member {name} is encrypted")
        extra = directory[extra_pos : extra_pos + lengths[1]]
        _, compressed_size, header_offset = _resolve_zip64_values(
            [uncompressed_size, compressed_size, header_offset], extra
        )
        header_size = _LOCAL_HEADER[1].size
        data_offset = (
            header_offset
            + header_size
            + sum(
                _unpack_record(_LOCAL_HEADER, file.read_at(header_size, header_offset))
            )
        )
        yield ZipMember(name, method, data_offset, compressed_size)
        pos = name_pos + sum(lengths)


def _locate_central_directory(file: pa.NativeFile) -> tuple[int, int, int]:
    """Return the central directory's entry count, size and offset."""
    eocd_size = _END_OF_CENTRAL_DIR[1].size
    locator_size = _ZIP64_LOCATOR[1].size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The signature can also appear in the archive comment; the real record's comment ends at EOF.
    pos = tail.rfind(
        _END_OF_CENTRAL_DIR[0],
        0,
        max(tail_size - eocd_size + len(_END_OF_CENTRAL_DIR[0]), 0),
    )
    while (
        pos >= 0
        and pos + eocd_size + _unpack_record(_END_OF_CENTRAL_DIR, tail, pos)[-1]
        != tail_size
    ):
        pos = tail.rfind(_END_OF_CENTRAL_DIR[0], 0, pos)
    if pos < 0:
        raise ValueError("no ZIP directory found")
    if pos >= locator_size and tail.startswith(_ZIP64_LOCATOR[0], pos - locator_size):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, pos - locator_size)
        return _unpack_record(
            _ZIP64_END_OF_CENTRAL_DIR,
            file.read_at(_ZIP64_END_OF_CENTRAL_DIR[1].size, offset),
        )
    return _unpack_record(_END_OF_CENTRAL_DIR, tail, pos)[:3]


def _resolve_zip64_values(values: list[int], extra: bytes) -> list[int]:
    """Replace overflowed values, in order, with the 64-bit values in the ZIP64 extra field."""
    n_overflowed = values.count(_ZIP64_SENTINEL)
    pos = 0
    while n_overflowed and pos + 4 + 8 * n_overflowed <= len(extra):
        header_id, size = struct.unpack_from("<HH", extra, pos)
        if header_id == _ZIP64_EXTRA_ID:
            zip64_values = iter(struct.unpack_from(f"<{n_overflowed}Q", extra, pos + 4))
            return [
                next(zip64_values) if value == _ZIP64_SENTINEL else value
                for value in values
            ]
        pos += 4 + size
    if n_overflowed:
        raise ValueError("a ZIP64 extra field is missing")
    return values


def _unpack_record(
    record: tuple[bytes, struct.Struct], data: bytes, offset: int = 0
) -> tuple:
    signature, layout = record
    if not data.startswith(signature, offset) or offset + layout.size > len(data):
        raise ValueError(f"expected the ZIP record {signature!r}")
    return layout.unpack_from(data, offset)
