import base64
import gzip
import hashlib
import io
import json
import random
import shutil
import zipfile
from itertools import accumulate
from pathlib import Path

import pyarrow as pa
import pytest
from pyspark.errors import PythonException

from petrichor.llm.warc import (
    format_index_line,
    format_record,
    parse_record,
    record_ranges,
)
from petrichor.llm.web_archives import (
    list_packages,
    locate_records,
    read_records,
    write_packages,
)
from petrichor.llm.zip_directory import read_directory
from petrichor.sources.workspace import create_local_df
from tests.llm.builders import PAGES_SCHEMA, generate_text


@pytest.fixture(params=[False, True], ids=["zip", "zip64"])
def zip_flavour(request, monkeypatch):
    """Run with ZIP and ZIP64. Zeroing the ``zipfile`` limits forces ZIP64 for every field."""
    if request.param:
        monkeypatch.setattr(zipfile, "ZIP64_LIMIT", 0)
        monkeypatch.setattr(zipfile, "ZIP_FILECOUNT_LIMIT", 0)


def write_third_party_package(
    path: Path, method=zipfile.ZIP_STORED, indexed=True
) -> None:
    """Write a third-party-style WACZ with a plain WARC, a gzipped WARC and optionally two indexes."""
    gzipped_record = format_record(
        {"WARC-Type": "resource", "WARC-Target-URI": "urn:a"}, b"one"
    )
    plain_record = gzip.decompress(
        format_record({"WARC-Type": "metadata"}, b"two\r\n\r\n")
    )
    unindexed_bytes = b"not in any index"
    location = {
        "filename": "b.warc",
        "offset": len(unindexed_bytes),
        "length": len(plain_record),
    }
    index_lines = [
        b"!meta 0 {}\n",
        format_index_line(
            "urn:a", "0", filename="a.warc.gz", offset="0", length=len(gzipped_record)
        ),
        format_index_line("urn:b", "0", **location),
    ]
    with zipfile.ZipFile(path, "w") as package:
        package.writestr("archive/a.warc.gz", gzipped_record, method)
        package.writestr("archive/b.warc", unindexed_bytes + plain_record)
        if indexed:
            package.writestr(
                "indexes/a.cdx.gz", b"".join(map(gzip.compress, index_lines[:2]))
            )
            package.writestr("indexes/b.cdxj", b"\n".join(index_lines[1:]))


def test_read_directory_locates_every_zip_member(zip_flavour):
    contents = {"empty": b"", "folder/é.txt": b"PK\x05\x06" * 9, "last": b"x" * 999}
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as package:
        package.comment = (
            b"PK\x05\x06 is the signature of the record that this comment ends"
        )
        for name, content in contents.items():
            package.writestr(name, content)
    members = read_directory(pa.BufferReader(buffer.getvalue()))
    assert {
        m.name: buffer.getvalue()[m.data_offset :][: m.size] for m in members
    } == contents

    # The file is deliberately corrupted.
    for corrupted in (b"", buffer.getvalue()[:-1], buffer.getvalue()[5:]):
        with pytest.raises(ValueError, match="ZIP directory"):
            list(read_directory(pa.BufferReader(corrupted)))


def test_reads_third_party_packages(spark, tmp_path, zip_flavour):
    write_third_party_package(tmp_path / "with space %41.wacz")
    packages_df = list_packages(spark, str(tmp_path))
    records_df = read_records(locate_records(packages_df.union(packages_df)))
    actual = records_df.select("record_type", "url", "http_head", "payload").collect()
    assert sorted(actual) == [
        ("metadata", None, None, b"two\r\n\r\n"),
        ("resource", "urn:a", None, b"one"),
    ]


@pytest.mark.parametrize(
    ("flaw", "complaint"),
    [
        ({"method": zipfile.ZIP_DEFLATED}, "compressed by ZIP"),
        ({"indexed": False}, "no WARC"),
    ],
)
def test_unsupported_range_read_raises_with_package_name(
    spark, tmp_path, flaw, complaint
):
    write_third_party_package(tmp_path / "flawed.wacz", **flaw)
    with pytest.raises(PythonException, match=f"flawed.wacz.*{complaint}"):
        locate_records(list_packages(spark, str(tmp_path))).collect()


def test_unindexed_warc_files_are_fully_scanned(spark, tmp_path, zip_flavour):
    blocks = [b"", b"WARC/1.1\r\n\r\n", generate_text(0, 50_000).encode()]
    gzipped = b"".join(
        format_record({"WARC-Type": "conversion"}, block) for block in blocks
    )
    write_third_party_package(tmp_path / "partly indexed.wacz")
    with zipfile.ZipFile(tmp_path / "partly indexed.wacz", "a") as package:
        package.writestr("archive/c.warc.gz", gzipped)
    with zipfile.ZipFile(tmp_path / "bare.zip", "w") as package:
        package.writestr("monday/crawl.warc", gzip.decompress(gzipped))
        package.writestr("tuesday/crawl.warc", gzip.decompress(gzipped))
        package.writestr("empty.warc", b"")
    records_df = read_records(locate_records(list_packages(spark, str(tmp_path))))
    payloads = [record.payload for record in records_df.select("payload").collect()]
    assert sorted(payloads) == sorted([b"one", b"two\r\n\r\n", *blocks * 3])


def test_record_ranges_match_written_offsets_and_lengths():
    rng = random.Random(0)
    records = [
        format_record({}, rng.randbytes(rng.randrange(2**n))) for n in [*range(18)] * 20
    ]
    records = [rng.choice([record, gzip.decompress(record)]) for record in records]
    lengths = list(map(len, records))
    expected = list(zip(accumulate(lengths, initial=0), lengths))
    assert list(record_ranges(io.BytesIO(b"".join(records)))) == expected


def test_record_ranges_raises_instead_of_dropping_records():
    gzipped = format_record({}, b"0123456789")
    plain = gzip.decompress(gzipped)
    # The files are deliberately malformed.
    expected_errors = {
        gzipped[:-1]: "cut off",
        plain[:-6]: "cut off",
        plain.replace(b": 10", b": -9"): "no WARC record",
        gzipped + b"junk": "no WARC record",
        gzip.compress(plain * 2): "as a whole",
    }
    for data, message in expected_errors.items():
        with pytest.raises(ValueError, match=message):
            list(record_ranges(io.BytesIO(data)))


def test_parse_record_rejects_truncated_record():
    with pytest.raises(ValueError, match="cut off"):
        parse_record(gzip.decompress(format_record({}, b"0123456789"))[:-6])


def test_pages_round_trip_and_duplicates_become_revisit_records(spark, tmp_path):
    adversarial_html = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n\0"
    pages = [
        (1, "http://www.example.org/a b\r\nX: é", adversarial_html),
        (3, "http://example.org/", adversarial_html),
        (2, None, adversarial_html),
        (None, "http://example.org/", adversarial_html),
        (4, "", None),
        (5, "http://example.org/5", ""),
        *[(6, "http://example.org/6", generate_text(0, 400_000))] * 2,
    ]
    pages_df = create_local_df(spark, pages, PAGES_SCHEMA).coalesce(1)
    manifest_df = write_packages(
        pages_df, str(tmp_path / "a b"), revisit_from_bytes=1, package_bytes=900
    )
    files = list(tmp_path.rglob("*.wacz"))
    assert manifest_df.count() == len(files) > 2
    shutil.copy(files[0], files[0].with_name("left by a lost task.wacz"))

    records = read_records(locate_records(manifest_df)).collect()
    records_by_page = {record.fields.get("warc-page-id"): record for record in records}
    payloads_by_id = {record.record_id: record.payload for record in records}
    assert len(records) == len(pages)
    for page_id, _, html in pages:
        record, payload = (
            records_by_page[page_id and str(page_id)],
            (html or "").encode(),
        )
        assert payloads_by_id[record.refers_to or record.record_id] == payload
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        assert record.fields["warc-payload-digest"] == f"sha1:{digest}"
    revisits = {
        page: record
        for page, record in records_by_page.items()
        if record.record_type == "revisit"
    }
    assert set(revisits) == {"1", "2", None}
    assert {(r.refers_to, r.payload) for r in revisits.values()} == {
        (records_by_page["3"].record_id, b"")
    }
    assert records_by_page["1"].url == "http://www.example.org/a%20b%0D%0AX:%20%C3%A9"

    with zipfile.ZipFile(files[0]) as package:
        for resource in json.loads(package.read("datapackage.json"))["resources"]:
            digest = hashlib.sha256(package.read(resource["path"])).hexdigest()
            assert resource["hash"] == f"sha256:{digest}"
