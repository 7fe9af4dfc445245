"""Locate the members of a ZIP file by parsing its central directory (see PKWARE's APPNOTE).

Only the end of the file, the central directory and each member's local header are read.
"""

import struct
from collections.abc import Iterator
from typing import NamedTuple

import pyarrow as pa

STORED, DEFLATED = 0, 8


class _Layout(NamedTuple):
    signature: bytes
    fields: str

    @property
    def size(self) -> int:
        return struct.calcsize(self.fields)


# Record signatures and struct formats. Unused fields are skipped as padding.
_END = _Layout(b"PK\x05\x06", "<4xH4xHIIH")
_ZIP64_LOCATOR = _Layout(b"PK\x06\x07", "<8xQ4x")
_ZIP64_END = _Layout(b"PK\x06\x06", "<16xI12xQQQ")
_DIRECTORY_ENTRY = _Layout(b"PK\x01\x02", "<8xHH4xIIIHHH8xI")
_LOCAL_HEADER = _Layout(b"PK\x03\x04", "<26xHH")
_ZIP64_EXTRA, _SEE_ZIP64 = 1, 0xFFFFFFFF
_ENCRYPTED_FLAG, _UTF8_FLAG = 0x1, 0x800
_MAX_COMMENT_LENGTH = 0xFFFF


class ZipEntry(NamedTuple):
    """A ZIP member whose data occupies ``stored_size`` bytes starting at ``data_offset``."""

    name: str
    method: int
    data_offset: int
    stored_size: int
    size: int
    crc32: int


def read_directory(file: pa.NativeFile) -> Iterator[ZipEntry]:
    """Yield members in directory order. Raise ValueError for a corrupt, split or encrypted ZIP."""
    n_entries, directory_size, directory_offset = _locate_directory(file)
    directory = file.read_at(directory_size, directory_offset)
    position = 0
    for _ in range(n_entries):
        (
            flags,
            method,
            crc32,
            stored_size,
            size,
            name_len,
            extra_len,
            comment_len,
            header_offset,
        ) = _unpack_record(_DIRECTORY_ENTRY, directory, position)
        name_offset = position + _DIRECTORY_ENTRY.size
        extra_offset = name_offset + name_len
        position = extra_offset + extra_len + comment_len
        name = directory[name_offset:extra_offset].decode(
            "utf-8" if flags & _UTF8_FLAG else "cp437"
        )
        if flags & _ENCRYPTED_FLAG:
            raise ValueError(f"{name} is encrypted")
        size, stored_size, header_offset = _apply_zip64_extra(
            (size, stored_size, header_offset),
            directory[extra_offset : extra_offset + extra_len],
        )
        # The local header's extra field often differs in length from the central directory's.
        header = file.read_at(_LOCAL_HEADER.size, header_offset)
        data_offset = (
            header_offset + len(header) + sum(_unpack_record(_LOCAL_HEADER, header))
        )
        yield ZipEntry(name, method, data_offset, stored_size, size, crc32)


def _locate_directory(file: pa.NativeFile) -> list[int]:
    """Return the central directory's entry count, size and offset."""
    locator_size = _ZIP64_LOCATOR.size
    eocd_size = _END.size
    tail_size = min(file.size(), locator_size + eocd_size + _MAX_COMMENT_LENGTH)
    tail = file.read_at(tail_size, file.size() - tail_size)
    # The end of central directory (EOCD) signature can also appear in the archive comment, so
    # accept only a record whose comment ends exactly at EOF.
    eocd_pos = max(0, len(tail) - eocd_size + len(_END.signature))
    while (eocd_pos := tail.rfind(_END.signature, 0, eocd_pos)) >= 0:
        disk_number, *directory_info, comment_len = _unpack_record(_END, tail, eocd_pos)
        if eocd_pos + eocd_size + comment_len == len(tail):
            break
    else:
        raise ValueError("it has no ZIP directory")
    if eocd_pos >= locator_size and tail.startswith(
        _ZIP64_LOCATOR.signature, eocd_pos - locator_size
    ):
        (offset,) = _unpack_record(_ZIP64_LOCATOR, tail, eocd_pos - locator_size)
        disk_number, *directory_info = _unpack_record(
            _ZIP64_END, file.read_at(_ZIP64_END.size, offset)
        )
    if disk_number:
        raise ValueError("it is one part of a split ZIP")
    return directory_info


def _apply_zip64_extra(values: tuple[int, ...], extra: bytes) -> list[int]:
    """Replace the values that overflowed with those in the ZIP64 extra field."""
    zip64_data = b""
    while len(extra) >= 4:
        header_id, size = struct.unpack_from("<HH", extra)
        if header_id == _ZIP64_EXTRA:
            zip64_data = extra[4 : 4 + size]
        extra = extra[4 + size :]
    n_overflowed = values.count(_SEE_ZIP64)
    if len(zip64_data) < 8 * n_overflowed:
        raise ValueError("a ZIP64 field is missing")
    replacements = iter(struct.unpack_from(f"<{n_overflowed}Q", zip64_data))
    return [next(replacements) if value == _SEE_ZIP64 else value for value in values]


def _unpack_record(layout: _Layout, data: bytes, position: int = 0) -> tuple[int, ...]:
    if (
        not data.startswith(layout.signature, position)
        or len(data) < position + layout.size
    ):
        raise ValueError("its ZIP directory is damaged")
    return struct.unpack_from(layout.fields, data, position)
