"""Format, parse and locate WARC 1.1 records (ISO 28500) and their CDXJ index lines."""

import gzip
import io
import json
import re
import zlib
from collections.abc import Iterator
from typing import BinaryIO, NamedTuple

_BLANK_LINE = b"\r\n\r\n"
_GZIP_MAGIC = b"\x1f\x8b"
_MAX_HEAD_BYTES = 2**20
# Small enough that a single chunk cannot decompress to more than about 16 MB.
_READ_CHUNK_BYTES = 2**14
_URL_PARTS = re.compile(r"[a-z]+://(?:www\d*\.)?([^/?#:]*)([^/?#]*)/?([^#]*)")


class Record(NamedTuple):
    """A parsed record: WARC fields keyed by lowercase name, HTTP headers (if any) and payload."""

    fields: dict[str, str]
    http_head: str | None
    payload: bytes


def format_record(fields: dict[str, str | None], block: bytes) -> bytes:
    """Serialize a record as its own gzip member to allow random access. Null fields are omitted."""
    field_lines = (
        f"{name}: {value}" for name, value in fields.items() if value is not None
    )
    header = "\r\n".join(
        ["WARC/1.1", *field_lines, f"Content-Length: {len(block)}"]
    ).encode()
    return gzip.compress(
        header + _BLANK_LINE + block + _BLANK_LINE, compresslevel=1, mtime=0
    )


def parse_record(data: bytes) -> Record:
    """Parse one uncompressed or gzipped record. The payload is returned without decoding."""
    if data.startswith(_GZIP_MAGIC):
        data = gzip.decompress(data)
    header, _, body = data.partition(_BLANK_LINE)
    fields = _parse_head(header)
    length = int(fields["content-length"])
    if len(body) < length:
        raise ValueError("a WARC record is cut off")
    if not fields.get("content-type", "").startswith("application/http"):
        return Record(fields, None, body[:length])
    http_head, _, payload = body[:length].partition(_BLANK_LINE)
    return Record(fields, http_head.decode("latin-1"), payload)


def record_ranges(warc: BinaryIO) -> Iterator[tuple[int, int]]:
    """Yield each record's offset and stored length in a single pass with bounded memory."""
    stream = io.BufferedReader(warc, _READ_CHUNK_BYTES)
    offset = 0
    while peeked := stream.peek(1):
        length = (
            _skip_gzipped(stream)
            if peeked[0] == _GZIP_MAGIC[0]
            else _skip_plain(stream)
        )
        yield offset, length
        offset += length


def format_index_line(url: str, timestamp: str, **metadata: object) -> bytes:
    """Format a CDXJ line. The key reverses the host labels so that a site's URLs sort together."""
    key = url.lower()
    if url_match := _URL_PARTS.match(key):
        host, port, path_and_query = url_match.groups()
        key = f"{','.join(reversed(host.split('.')))}{port})/{path_and_query}"
    return f"{key} {timestamp} {json.dumps({'url': url, **metadata})}\n".encode()


def parse_index_line(line: bytes) -> tuple[str, int, int]:
    """Parse the file name, offset and length from a CDXJ line."""
    _key, _timestamp, metadata = line.split(b" ", 2)
    metadata = json.loads(metadata)
    return metadata["filename"], int(metadata["offset"]), int(metadata["length"])


def _parse_head(header: bytes) -> dict[str, str]:
    unfolded = (
        header.decode(errors="replace").replace("\r\n ", " ").replace("\r\n\t", " ")
    )
    version, *lines = unfolded.split("\r\n")
    parts = (line.partition(":") for line in lines)
    fields = {name.lower(): value.strip() for name, _, value in parts}
    if (
        not version.startswith("WARC/")
        or not fields.get("content-length", "").isdecimal()
    ):
        raise ValueError("no WARC record starts where one should")
    return fields


def _plain_length(prefix: bytes) -> int:
    """Return the uncompressed length of the record that starts with ``prefix``."""
    header = prefix.partition(_BLANK_LINE)[0]
    return (
        len(header) + int(_parse_head(header)["content-length"]) + 2 * len(_BLANK_LINE)
    )


def _skip_plain(stream: io.BufferedReader) -> int:
    header = b""
    while not header.endswith(_BLANK_LINE) and (
        line := stream.readline(_MAX_HEAD_BYTES - len(header))
    ):
        header += line
    length = _plain_length(header)
    n_skipped = len(header)
    while data := stream.read(min(length - n_skipped, _READ_CHUNK_BYTES)):
        n_skipped += len(data)
    if n_skipped < length:
        raise ValueError("a WARC record is cut off")
    return length


def _skip_gzipped(stream: io.BufferedReader) -> int:
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    prefix = b""
    n_stored = 0
    n_inflated = 0
    while not inflater.eof:
        if not (peeked := stream.peek(1)):
            raise ValueError("a WARC record is cut off")
        data = inflater.decompress(peeked)
        n_stored += len(stream.read(len(peeked) - len(inflater.unused_data)))
        n_inflated += len(data)
        prefix += data[: _MAX_HEAD_BYTES - len(prefix)]
    if n_inflated > _plain_length(prefix):
        raise ValueError("a WARC file is gzipped as a whole, not record by record")
    return n_stored
