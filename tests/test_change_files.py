"""Tests for reading CSV change files. All malformed inputs are synthetic."""

import csv
import io
import random

import pytest
from pyspark.errors import PySparkException

from changefold.plans.files import detect_header_drift, get_pending_files
from changefold.schema import CHANGE_FIELDS
from changefold.session import MAX_WHOLE_FILE_BYTES, create_local_df
from changefold.sources import change_files
from changefold.sources import incoming as incoming_module
from changefold.sources.incoming import IncomingFolder
from tests import plain
from tests.comparing import assert_rows, to_multiset, column
from tests.feeds import HEADER, SAMPLE_FEED, write_change_files


def make_random_csv(rng, num_rows):
    """Generate well-formed CSV with a random header, ragged and empty rows, and fields that need quoting."""
    values = [
        "",
        "U",
        " 7 ",
        "a,b",
        'say "hi"',
        '"',
        "two\nlines",
        "gap\n\nhere",
        "crlf\r\nhere",
        "back\\",
        "ünï",
    ]
    buffer = io.StringIO()
    quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
    writer = csv.writer(
        buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
    )
    writer.writerow(
        rng.choices([*CHANGE_FIELDS, "note", "Status", "op "], k=rng.randint(1, 12))
    )
    writer.writerows(rng.choices(values, k=rng.randint(0, 12)) for _ in range(num_rows))
    return buffer.getvalue() if rng.random() < 0.5 else buffer.getvalue().rstrip("\r\n")


@pytest.mark.parametrize("in_splits", [False, True])
def test_records_match_reference_csv_reader(new_session, inbox, in_splits):
    session = new_session(as_if_large=in_splits)
    rng = random.Random(8)
    if in_splits:
        session.conf.set(MAX_WHOLE_FILE_BYTES, "0")
        session.conf.set("spark.sql.files.maxPartitionBytes", "4096")
        session.conf.set("spark.sql.files.openCostInBytes", "0")
    texts = {f"file_{i}": make_random_csv(rng, rng.randint(0, 9)) for i in range(60)}
    texts |= {
        "long": make_random_csv(rng, 1500),
        "empty": "",
        "blank": "\n\nI,1\n",
        "wide": f'op\n"{"x" * 100_000}"\n',
    }
    for name, text in texts.items():
        (inbox / f"{name}.csv").write_bytes(text.encode())
    expected = [
        record for name, text in texts.items() for record in plain.records(name, text)
    ]
    assert_rows(IncomingFolder(session, inbox).files().records(), expected)


def test_whole_file_and_split_reads_agree_on_malformed_quoting(
    spark, new_session, inbox
):
    session = new_session(as_if_large=True)
    rng = random.Random(5)
    session.conf.set(MAX_WHOLE_FILE_BYTES, "0")
    tokens = ['"', '"', '""', ",", ",", "\n", "\n", "\r\n", "a", "op"]
    for i in range(300):
        header = rng.choice(
            ["op,status,amount\n", "op,status,amount\n", '\ufeff"x\n",op\n', "op,"]
        )
        (inbox / f"{i}.csv").write_bytes(
            (header + "".join(rng.choices(tokens, k=i % 60))).encode()
        )
    whole_file_records, split_records = (
        to_multiset(IncomingFolder(reader, inbox).files().records())
        for reader in (spark, session)
    )
    assert whole_file_records == split_records and whole_file_records.total() > 1000


@pytest.mark.parametrize("status", ['5" pipe', 'a ""b', '"never closed'])
def test_stray_quote_does_not_drop_records(any_size, inbox, status):
    statuses = [status if i == 9 else "paid" for i in range(1000)]
    (inbox / "a.csv").write_text(
        "op,status\n" + "".join(f"U,{value}\n" for value in statuses)
    )
    records = IncomingFolder(any_size, inbox).files().records()
    assert_rows(records.select("row_num", "status"), enumerate(statuses, start=1))


def test_oversized_record_raises(any_size, inbox, monkeypatch):
    monkeypatch.setattr(change_files, "MAX_RECORD_BYTES", 2000)
    (inbox / "a.csv").write_text('op\n"' + "U\n" * 1000 + '"\n')
    with pytest.raises(PySparkException, match="a has a record of over 2000 bytes"):
        IncomingFolder(any_size, inbox).files().records().collect()


def test_repeated_unpack_preserves_special_file_names(spark, tmp_path):
    names = [
        "a b [1]",
        "100%25",
        "a+b",
        "_first",
        ".hidden",
        "up/../down",
        "c:d",
        "{x,y}*?",
        "ünï",
        "",
        "x.csv",
    ]
    files = [(f"{name}.csv", f"op\n{i}") for i, name in enumerate(names)] + [
        ("notcsv", "op\nI")
    ]
    archive = create_local_df(spark, files, "file_name string, file_text string")
    for _ in range(2):
        restored = IncomingFolder.unpack(archive, tmp_path / "odd [folder] %20").files()
    assert column(restored.listing(), "source_file") == sorted(names)
    assert_rows(
        restored.records().select("source_file", "op"),
        [(name, str(i)) for i, name in enumerate(names)],
    )


@pytest.mark.parametrize("names_known_to_the_scan", [1, 1000])
def test_reads_only_requested_files(
    spark, inbox, incoming, monkeypatch, names_known_to_the_scan
):
    monkeypatch.setattr(
        incoming_module, "MAX_FILES_PICKED_BY_NAME", names_known_to_the_scan
    )
    write_change_files(inbox, **SAMPLE_FEED)
    requested_df = create_local_df(
        spark, [("day_1",), ("day_3",), ("gone",)], "source_file string"
    )
    assert (
        column(incoming.files().records(among=requested_df), "source_file")
        == ["day_1"] * 3 + ["day_3"] * 2
    )


def test_pending_files_are_in_byte_order_and_include_empty_files(
    spark, inbox, incoming
):
    for name in (
        "feed_10.csv",
        "feed_2.csv",
        "feed_2-b.csv",
        "loaded.csv",
        "feed_1.csv.tmp",
        "feed_0.CSV",
    ):
        (inbox / name).touch()
    pending_df = get_pending_files(
        incoming.files().listing(),
        create_local_df(spark, [("loaded",)], "source_file string"),
    )
    assert_rows(
        pending_df.select("queue_position", "source_file"),
        [(1, "feed_10"), (2, "feed_2-b"), (3, "feed_2")],
    )


def test_header_drift_reports_missing_extra_and_reordered_columns(spark):
    texts = {
        "exact": f'"{HEADER}"\r\n'.replace(",", '","'),
        "renamed": HEADER.replace("status", "Status"),
        "moved": "tx_seq,note," + HEADER + ",note",
        "empty": "",
    }
    drift = detect_header_drift(
        create_local_df(spark, texts.items(), "source_file string, file_text string")
    )
    expected = [
        ("renamed", "status", "Status", False),
        ("moved", None, "note,note", True),
        ("empty", HEADER, None, False),
    ]
    assert_rows(drift, expected)
