"""Read and write ZIP-packaged web archives (WACZ) without extracting them.

A package contains WARC files, stored without ZIP compression, and CDXJ indexes of their records.
The reader locates both through the ZIP central directory, converts index lines to byte ranges in
the package, and distributes the ranges across tasks, so even a single large package is read in
parallel. Unindexed WARC files are scanned once to find their ranges. Tasks access files through
``pyarrow.fs``, which supports shared mounts, HDFS, S3, GCS and Azure.
"""

import gzip
import hashlib
import io
import json
import posixpath
import re
import string
import uuid
import zipfile
import zlib
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from functools import partial
from itertools import batched, chain, groupby
from urllib.parse import quote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from petrichor.llm.frames import materialize_lookup
from petrichor.llm.warc import (
    format_index_line,
    format_record,
    parse_index_line,
    parse_record,
    record_ranges,
)
from petrichor.llm.zip_directory import DEFLATED, STORED, ZipEntry, read_directory
from petrichor.sources.workspace import materialize, qualified_uri

PACKAGE_BYTES = 2**30
PACKAGE_RECORDS = 200_000
RANGE_BYTES = 2**20

_INDEX_NAME = re.compile(r"indexes/.*\.cdxj?(\.gz)?")
_WARC_NAME = re.compile(r"(?!__MACOSX/).*\.warc(\.gz)?")
_HTTP_HEAD = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_PAGE_LIST_HEAD = b'{"format": "json-pages-1.0", "id": "pages", "title": "All Pages"}\n'

_MANIFEST_SCHEMA = "package string, n_records bigint"
_LOCATIONS_SCHEMA = "package string, offset bigint, length bigint"
_RECORDS_SCHEMA = "package string, offset bigint, fields map<string,string>, http_head string, payload binary"


def list_packages(spark: SparkSession, folder: str) -> DataFrame:
    """Recursively list WACZ and ZIP files as URIs in a ``package`` column, without opening them."""
    options = {"pathGlobFilter": "*.{wacz,zip}", "recursiveFileLookup": "true"}
    files = spark.read.load(folder, "binaryFile", **options)
    return files.select(F.col("_metadata.file_path").alias("package"))


def locate_records(packages: DataFrame) -> DataFrame:
    """Return (package, offset, length) for indexed records and all records in unindexed WARC files.

    Null and duplicate packages are dropped. If a package is corrupt, or its WARC files are
    compressed as a whole and cannot be read by byte range, the job fails with an error naming the
    package rather than silently losing records.
    """
    parallelism = packages.sparkSession.sparkContext.defaultParallelism
    unique_packages = (
        packages.select("package")
        .dropna()
        .repartition(parallelism, "package")
        .distinct()
    )
    return unique_packages.mapInArrow(_locate_partition, _LOCATIONS_SCHEMA)


def read_records(locations: DataFrame) -> DataFrame:
    """Read the record at each distinct location returned by ``locate_records``.

    Returns package, offset, record_type, record_id, refers_to, url, fields (all WARC header fields,
    keyed by lowercase name), http_head and payload. Records that start in the same ``RANGE_BYTES``
    block of a package are fetched in a single read.
    """
    ranges = locations.groupBy("package", F.floor(F.col("offset") / RANGE_BYTES)).agg(
        F.sort_array(F.collect_set(F.struct("offset", "length"))).alias("records")
    )
    # Each row is small but triggers a large read, so stop Spark coalescing them into a few tasks.
    parallelism = locations.sparkSession.sparkContext.defaultParallelism
    partitioned_ranges = ranges.repartition(4 * parallelism).sortWithinPartitions(
        "package"
    )
    fields = F.col("fields")
    return partitioned_ranges.mapInArrow(_read_ranges, _RECORDS_SCHEMA).select(
        "package",
        "offset",
        fields["warc-type"].alias("record_type"),
        fields["warc-record-id"].alias("record_id"),
        fields["warc-refers-to"].alias("refers_to"),
        fields["warc-target-uri"].alias("url"),
        "fields",
        "http_head",
        "payload",
    )


def write_packages(
    pages: DataFrame,
    folder: str,
    revisit_from_bytes: int = 0,
    captured_at: datetime | None = None,
    package_bytes: int = PACKAGE_BYTES,
) -> DataFrame:
    """Write one record per (page_id, url, html) row to a new folder and return the manifest.

    The payload is the UTF-8 encoded HTML (empty if null), and WARC-Page-ID holds the page ID.
    Identical payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the
    largest page_id becomes a response record and the others become revisit records referring to
    it. Duplicate rows are all written, with the same record ID. Characters that are invalid in a
    URI are percent-encoded, and pages without a URL are assigned a URN.

    The manifest (package, n_records) is committed last, to ``folder/manifest``. It excludes
    orphaned packages left by failed or duplicate task attempts.
    """
    spark = pages.sparkSession
    payload = F.coalesce("html", F.lit("")).cast("binary")
    keyed = pages.select("page_id", "url", payload.alias("payload")).withColumn(
        "key", F.struct(F.unhex(F.sha2("payload", 256)).alias("content"), "page_id")
    )
    revisits = _find_revisits(
        keyed.filter(F.length("payload") >= revisit_from_bytes).select("key")
    )
    records = keyed.join(revisits, "key", "left").select(
        F.col("page_id").cast("string"),
        F.make_valid_utf8("url").alias("url"),
        _record_id("key").alias("record_id"),
        _record_id("original").alias("refers_to"),
        base32_sha1(F.col("payload")).alias("digest"),
        F.when(F.isnull("original"), F.col("payload")).alias("payload"),
    )
    captured_at_utc = (captured_at or datetime.now(UTC)).astimezone(UTC)
    write = partial(
        _write_partition, qualified_uri(spark, folder), captured_at_utc, package_bytes
    )
    records.mapInArrow(write, _MANIFEST_SCHEMA).write.parquet(f"{folder}/manifest")
    return spark.read.schema(_MANIFEST_SCHEMA).parquet(f"{folder}/manifest")


def base32_sha1(data: Column) -> Column:
    """Return the SHA-1 digest in uppercase Base32, the encoding used in WARC files."""
    hex_chunks = F.regexp_extract_all(F.sha1(data), F.lit(".{10}"), 0)
    digits = F.transform(
        hex_chunks, lambda chunk: F.lpad(F.conv(chunk, 16, 32), 8, "0")
    )
    letters = string.ascii_uppercase
    return F.translate(
        F.array_join(digits, ""), (string.digits + letters)[:32], letters + "234567"
    )


def _find_revisits(keys: DataFrame) -> DataFrame:
    """Return (key, original) for pages duplicating another's payload. Only digests are shuffled."""
    pages = materialize(keys.select("key", "key.content"))
    originals = pages.groupBy("content").agg(
        F.max("key.page_id").alias("page_id"), F.count("*").alias("copies")
    )
    original = F.struct("content", "page_id").alias("original")
    joined = pages.join(materialize_lookup(originals.filter("copies > 1")), "content")
    return materialize_lookup(
        joined.select("key", original).filter("key <> original").distinct()
    )


def _record_id(key_col: str) -> Column:
    """Derive a name-based UUID, so a revisit record can refer to its original without a lookup."""
    pattern = "(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return F.regexp_replace(
        F.md5(F.to_json(key_col)), pattern, "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _file_system(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


@contextmanager
def _open_package(package: str) -> Iterator[pa.NativeFile]:
    file_system, path = _file_system(package)
    try:
        with file_system.open_input_file(path) as file:
            yield file
    except (ValueError, KeyError, EOFError, gzip.BadGzipFile, zlib.error) as error:
        raise ValueError(f"Cannot read {package}: {error}") from error


def _locate_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for package in chain.from_iterable(
        batch["package"].to_pylist() for batch in batches
    ):
        with _open_package(package) as file:
            for ranges in batched(_package_ranges(file), 2**14):
                offsets, lengths = zip(*ranges, strict=True)
                columns = {
                    "package": [package] * len(ranges),
                    "offset": offsets,
                    "length": lengths,
                }
                yield pa.record_batch(columns)


def _package_ranges(file: pa.NativeFile) -> Iterator[tuple[int, int]]:
    """Yield each record's (offset, length), with offsets relative to the start of the package."""
    members = list(read_directory(file))
    indexes = [member for member in members if _INDEX_NAME.fullmatch(member.name)]
    warcs = [member for member in members if _WARC_NAME.fullmatch(member.name)]
    for warc in warcs:
        if warc.method != STORED:
            raise ValueError(f"{warc.name} is compressed by ZIP")
    warcs_by_name = {posixpath.basename(warc.name): warc for warc in warcs}
    if indexes and len(warcs_by_name) < len(warcs):
        raise ValueError("its indexes cannot tell WARC files of the same name apart")
    indexed_warcs = set()
    for line in chain.from_iterable(
        _read_member_lines(file, index) for index in indexes
    ):
        if line.isspace() or line.startswith(b"!"):
            continue
        name, offset, length = parse_index_line(line)
        warc = warcs_by_name.get(posixpath.basename(name))
        if warc is None or not 0 <= offset <= warc.size - length:
            raise ValueError(f"{name} is missing, or shorter than indexed")
        indexed_warcs.add(warc)
        yield warc.data_offset + offset, length
    for warc in warcs:
        if warc not in indexed_warcs:
            for offset, length in record_ranges(_open_member(file, warc)):
                yield warc.data_offset + offset, length


class _MemberStream(io.RawIOBase):
    """A readable stream over a stored or deflated ZIP member that verifies the CRC-32 at EOF."""

    def __init__(self, file: pa.NativeFile, member: ZipEntry):
        if member.method not in (STORED, DEFLATED):
            raise ValueError(f"{member.name} has an unknown compression method")
        self.member, self.crc32 = member, 0
        self.stored = file.get_stream(member.data_offset, member.stored_size)
        self.inflater = zlib.decompressobj(-zlib.MAX_WBITS)

    def readable(self) -> bool:
        return True

    def readinto(self, buffer) -> int:
        read = self.stored.read if self.member.method == STORED else self._inflate
        data = read(len(buffer))
        self.crc32 = zlib.crc32(data, self.crc32)
        if not data and self.crc32 != self.member.crc32:
            raise ValueError(f"{self.member.name} fails its checksum")
        buffer[: len(data)] = data
        return len(data)

    def _inflate(self, size: int) -> bytes:
        while not self.inflater.eof:
            compressed = self.inflater.unconsumed_tail or self.stored.read(size)
            if (data := self.inflater.decompress(compressed, size)) or not compressed:
                return data
        return b""


def _open_member(file: pa.NativeFile, member: ZipEntry) -> io.BufferedReader:
    return io.BufferedReader(_MemberStream(file, member), RANGE_BYTES)


def _read_member_lines(file: pa.NativeFile, member: ZipEntry) -> Iterable[bytes]:
    stream = _open_member(file, member)
    return gzip.GzipFile(fileobj=stream) if member.name.endswith(".gz") else stream


def _read_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    ranges = chain.from_iterable(
        zip(batch["package"].to_pylist(), batch["records"], strict=True)
        for batch in batches
    )
    for package, package_ranges in groupby(ranges, key=lambda pair: pair[0]):
        with _open_package(package) as file:
            for _, locations in package_ranges:
                offsets, lengths = (
                    column.to_numpy() for column in locations.values.flatten()
                )
                starts = offsets - offsets[0]
                data = file.read_at(int((starts + lengths).max()), int(offsets[0]))
                spans = zip(starts.tolist(), lengths.tolist(), strict=True)
                records = (
                    parse_record(data[start : start + length])
                    for start, length in spans
                )
                fields, http_heads, payloads = zip(*records, strict=True)
                yield pa.record_batch(
                    {
                        "package": [package] * len(offsets),
                        "offset": offsets,
                        "fields": pa.array(fields, pa.map_(pa.string(), pa.string())),
                        "http_head": pa.array(http_heads, pa.string()),
                        "payload": pa.array(payloads, pa.binary()),
                    }
                )


def _write_partition(
    folder: str,
    captured_at: datetime,
    package_bytes: int,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    file_system, path = _file_system(f"{folder}/packages")
    rows = chain.from_iterable(batch.to_pylist() for batch in batches)
    for first in rows:
        name = uuid.uuid4().hex
        file_system.create_dir(path)
        with file_system.open_output_stream(
            f"{path}/{name}.wacz", buffer_size=RANGE_BYTES
        ) as file:
            n_records = _write_package(
                file, name, chain([first], rows), captured_at, package_bytes
            )
        yield pa.record_batch(
            {"package": [f"{folder}/packages/{name}.wacz"], "n_records": [n_records]}
        )


def _write_package(
    file: pa.NativeFile,
    name: str,
    rows: Iterator[dict],
    captured_at: datetime,
    package_bytes: int,
) -> int:
    """Stream rows into one package until it hits the size or record limit; return the row count."""
    date = f"{captured_at:%Y-%m-%dT%H:%M:%SZ}"
    timestamp = f"{captured_at:%Y%m%d%H%M%S}"
    warc_name = f"{name}.warc.gz"
    warc_hash = hashlib.sha256()
    warc_size = 0
    index_lines, page_lines = [], [_PAGE_LIST_HEAD]
    with zipfile.ZipFile(file, "w") as package:
        with package.open(f"archive/{warc_name}", "w", force_zip64=True) as warc:
            for row in rows:
                url = quote(
                    row["url"] or row["record_id"].strip("<>"), safe=string.punctuation
                )
                record = _format_page_record(row, url, date)
                warc.write(record)
                warc_hash.update(record)
                location = {
                    "filename": warc_name,
                    "offset": warc_size,
                    "length": len(record),
                }
                mime = "warc/revisit" if row["refers_to"] else "text/html"
                metadata = {
                    "mime": mime,
                    "status": 200,
                    "digest": f"sha1:{row['digest']}",
                }
                index_lines.append(
                    format_index_line(url, timestamp, **metadata, **location)
                )
                page_lines.append(json.dumps({"url": url, "ts": date}).encode() + b"\n")
                warc_size += len(record)
                if warc_size >= package_bytes or len(index_lines) >= PACKAGE_RECORDS:
                    break
        resources = [
            _resource_descriptor(
                f"archive/{warc_name}", warc_hash.hexdigest(), warc_size
            )
        ]
        lines_by_path = {
            "indexes/index.cdxj": sorted(index_lines),
            "pages/pages.jsonl": page_lines,
        }
        for path, lines in lines_by_path.items():
            data = b"".join(lines)
            package.writestr(path, data, zipfile.ZIP_DEFLATED, compresslevel=1)
            resources.append(
                _resource_descriptor(path, hashlib.sha256(data).hexdigest(), len(data))
            )
        descriptor = {
            "profile": "data-package",
            "wacz_version": "1.1.1",
            "resources": resources,
        }
        package.writestr("datapackage.json", json.dumps(descriptor))
    return len(index_lines)


def _format_page_record(row: dict, url: str, date: str) -> bytes:
    fields = {
        "WARC-Type": "revisit" if row["refers_to"] else "response",
        "WARC-Record-ID": row["record_id"],
        "WARC-Date": date,
        "WARC-Target-URI": url,
        "WARC-Page-ID": row["page_id"] and quote(row["page_id"]),
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Profile": row["refers_to"] and _REVISIT_PROFILE,
        "WARC-Refers-To": row["refers_to"],
        "Content-Type": "application/http; msgtype=response",
    }
    return format_record(fields, _HTTP_HEAD + (row["payload"] or b""))


def _resource_descriptor(path: str, sha256: str, size: int) -> dict:
    name = posixpath.basename(path)
    return {"name": name, "path": path, "hash": f"sha256:{sha256}", "bytes": size}
