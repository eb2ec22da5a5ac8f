"""Tests for writing and reading WARC archives. All pages and archive corruption are synthetic."""

import base64
import gzip
import hashlib
import random

import pyarrow as pa
import pytest

from changefold.llm.warc import read_archives, write_archives
from changefold.llm.warc_records import (
    GZIP_MAGIC,
    ArchiveReader,
    CorruptArchiveError,
    encode_gzip_record,
)
from changefold.session import create_local_df
from tests.comparing import assert_rows
from tests.llm.corpora import collect_by_id, make_random_text

SCHEMA = "page_id long, url string, html string"


def make_archive(blocks, level):
    return b"".join(
        encode_gzip_record({"WARC-Type": "resource"}, block, level) for block in blocks
    )


def read_in_ranges(data, size):
    reader = ArchiveReader(pa.BufferReader(data), "test")
    return [
        record.block
        for offset in range(0, len(data), size)
        for record in reader.records_starting_in(offset, offset + size)
    ]


@pytest.mark.parametrize("size", [1, 2, 97, 8190, 10**6])
def test_range_reads_return_each_record_exactly_once(size):
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        gzip.compress(b"WARC/1.1 but no record"),
        random.Random(0).randbytes(9000),
        b"end",
    ]
    assert read_in_ranges(make_archive(blocks, level=0), size) == blocks


@pytest.mark.parametrize("size", [1500, 40_000])
def test_archive_nested_in_payload_is_not_parsed_as_records(size):
    inner_blocks = [random.Random(n).randbytes(4000) for n in range(50)]
    blocks = [
        b"first",
        make_archive(inner_blocks, 6),
        b"between",
        make_archive(inner_blocks[:2], 6),
    ]
    assert read_in_ranges(make_archive(blocks, level=0), size) == blocks


@pytest.mark.parametrize("place", [0, 5000, 100_000, -3])
@pytest.mark.parametrize("size", [3000, 10**6])
def test_corrupt_or_truncated_archive_raises(place, size):
    data = bytearray(
        make_archive([random.Random(n).randbytes(4000) for n in range(50)], level=6)
    )
    data[place] ^= 0xFF
    for corrupted in (data, data[: place or 9]):
        with pytest.raises(CorruptArchiveError):
            read_in_ranges(bytes(corrupted), size)


def test_pages_round_trip_with_duplicates_as_revisits(spark, tmp_path):
    def make_expected_row(page_id, html, refers_to=None):
        payload = html.encode()
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        record_type, stored_payload = (
            ("response", payload) if refers_to is None else ("revisit", None)
        )
        return record_type, page_id, refers_to, len(payload), digest, stored_payload

    long_text = make_random_text("long", 300_000)
    output_dir = tmp_path / "odd [folder] %20"
    rows = [(n, f"https://example.org/{n}", "<p>hot é</p>") for n in range(10, 60)]
    rows += [
        (1, None, None),
        (2, "", ""),
        (3, "https://example.org/a b\r\nWARC-Type: x", long_text),
        (None, "x", long_text),
    ]
    pages = create_local_df(spark, rows + rows[:2], SCHEMA).selectExpr(
        "*", "1 as payload", "2 as digest"
    )
    manifest = write_archives(pages.repartition(3, "page_id"), output_dir).collect()

    records = read_archives(spark, output_dir, range_bytes=5000)
    expected = [
        make_expected_row(n, "<p>hot é</p>", 10 if n > 10 else None)
        for n in (10, 11, *range(10, 60))
    ]
    expected += [
        make_expected_row(1, ""),
        make_expected_row(2, "", 1),
        make_expected_row(3, long_text),
        make_expected_row(None, long_text),
    ]
    assert_rows(records.drop("archive", "offset", "url"), expected)
    assert (
        collect_by_id(records.drop("payload"), "page_id")[3].url
        == "https://example.org/a%20b%0D%0AWARC-Type:%20x"
    )
    assert sorted(row.bytes for row in manifest) == sorted(
        path.stat().st_size for path in output_dir.iterdir()
    )
    assert sum(
        gzip.decompress(path.read_bytes()).count(b"WARC/1.1\r\n")
        for path in output_dir.iterdir()
    ) == len(expected)
    with pytest.raises(FileExistsError):
        write_archives(pages, output_dir)


def test_small_payloads_are_not_deduplicated(spark, tmp_path):
    pages = create_local_df(
        spark, [(n, "u", "x" * (n // 2 + 3)) for n in range(4)], SCHEMA
    )
    write_archives(pages, tmp_path, min_revisit_bytes=4)
    records = read_archives(spark, tmp_path)
    assert_rows(
        records.select("page_id", "refers_to"),
        [(0, None), (1, None), (2, None), (3, 2)],
    )


def test_empty_input_writes_no_archives(spark, tmp_path):
    assert write_archives(create_local_df(spark, [], SCHEMA), tmp_path).collect() == []
    assert read_archives(spark, tmp_path).collect() == []
