import math
import random
import shutil
from datetime import timedelta

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import desc, lit

from changefold import apply_changes
from changefold.schema import (
    AUDIT,
    CHECK_FAILURES,
    DIM_ORDER,
    FACT,
    LEDGER,
    LEDGER_SCHEMA,
    ORDER_STATE,
    RAW_LANDING,
    LINEAGE_COLUMNS,
)
from changefold.session import (
    MAX_BACKFILL_BATCH_ROWS,
    MAX_WHOLE_FILE_BYTES,
    create_local_df,
    session_settings,
)
from changefold.sinks.warehouse import Warehouse
from changefold.sources.incoming import IncomingFolder
from changefold.streaming import alerts, audit, freshness, history, tables, totals
from changefold.streaming.backfill import SourceTableChangedError, backfill, read_feed
from changefold.streaming.consumer import CheckpointMismatchError
from changefold.workflows.build import WriteMode, build
from tests import plain
from tests.comparing import assert_rows, column
from tests.feeds import (
    SAMPLE_FEED,
    START,
    make_edge_case_landing,
    change,
    write_change_files,
    make_landing_rows,
    make_landing_df,
)


def stream(spark, warehouse, consumer, **files):
    """Stream one file per micro-batch. Files must be given in ascending or descending name order."""
    with session_settings(spark, {MAX_BACKFILL_BATCH_ROWS: "1"}):
        return backfill(
            make_landing_df(spark, make_landing_rows(**files)),
            consumer,
            warehouse,
            list(files) != sorted(files),
        )


def at_hour(hours):
    return START + timedelta(hours=hours)


def test_apply_changes_runs_as_streaming_aggregation(spark, tmp_path):
    feed_dir = str(tmp_path / "feed")
    make_landing_df(spark, make_landing_rows(day_3=SAMPLE_FEED["day_3"])).write.parquet(
        feed_dir
    )
    states_df = apply_changes(
        read_feed(spark, feed_dir), ["order_id"], "tx_seq"
    ).select("order_id", "tx_seq", "is_deleted")
    writer = (
        states_df.writeStream.format("memory")
        .queryName("live_states")
        .outputMode("complete")
    )
    query = writer.start(checkpointLocation=str(tmp_path / "progress"))
    try:
        query.processAllAvailable()
        make_landing_df(
            spark, make_landing_rows(day_2=SAMPLE_FEED["day_2"])
        ).write.mode("append").parquet(feed_dir)
        query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(
        spark.table("live_states"), [(10, 6, False), (20, 7, True), (30, 5, False)]
    )


def test_order_state_is_independent_of_micro_batch_boundaries(any_size, tmp_path):
    rows = make_edge_case_landing(seed=11)
    feed_dir = str(tmp_path / "feed")
    warehouse = Warehouse(any_size, tmp_path / "warehouse")
    for batch_index in range(4):
        make_landing_df(any_size, rows[batch_index::4]).write.mode("append").parquet(
            feed_dir
        )
        tables.ORDER_STATE_CONSUMER.run(read_feed(any_size, feed_dir), warehouse)
    assert_rows(
        warehouse.read(ORDER_STATE), plain.compute_order_states(plain.applied(rows))
    )


def test_backfill_accepts_appended_rows_and_rejects_other_source_changes(
    spark, warehouse
):
    rows = make_landing_rows(a=[change(index, "I", index) for index in range(6)])
    for source_rows in (rows[:3], rows, rows):
        live = backfill(
            make_landing_df(spark, source_rows), tables.ORDER_STATE_CONSUMER, warehouse
        )
    assert (live.number, column(live.read(ORDER_STATE), "order_id")) == (
        2,
        list(range(6)),
    )
    with pytest.raises(SourceTableChangedError, match="'a'"):
        backfill(
            make_landing_df(spark, rows[1:]), tables.ORDER_STATE_CONSUMER, warehouse
        )


def test_late_duplicate_from_earlier_sorting_file_retracts_delete(spark, warehouse):
    files = {
        "b": [change(1, "I", 10), change(2, "D", 10), change(3, "I", 20)],
        "a": [change(2, "U", 10), change(3, "U", 10)],
    }
    live = stream(spark, warehouse, tables.ORDER_STATE_CONSUMER, **files)
    assert_rows(
        warehouse.version(1).read(ORDER_STATE).select("order_id", "is_deleted"),
        [(10, True), (20, False)],
    )
    assert_rows(
        live.read(ORDER_STATE).select("order_id", "is_deleted", "deleted_at"),
        [(10, False, None)],
    )


@pytest.mark.parametrize(
    "committed", [False, True], ids=["before_commit", "after_commit"]
)
@pytest.mark.parametrize(
    ("consumer", "table", "counts", "expected"),
    [
        (
            tables.DEDUPE_CONSUMER,
            tables.COUNTED_CHANGE_LOG,
            "deliveries",
            [1, 1, 1, 1, 1, 1, 2],
        ),
        (tables.PUBLISH_CONSUMER, AUDIT, "row_count", [2, 2, 2, 2, 3, 3, 3, 5, 7]),
        (audit.AUDIT_CONSUMER, audit.BATCH_AUDIT, "fact_rows", [3, 5, 7]),
    ],
    ids=["dedupe", "publish", "audit"],
)
def test_micro_batch_replayed_after_crash_is_applied_exactly_once(
    spark, warehouse, monkeypatch, consumer, table, counts, expected, committed
):
    original_add_version = Warehouse.add_version

    def fail_on_second_commit(self, number, manifest):
        if number != 2 or committed:
            original_add_version(self, number, manifest)
        if number == 2:
            raise ConnectionError("power cut")

    with monkeypatch.context() as patched, pytest.raises(
        StreamingQueryException, match="power cut"
    ):
        patched.setattr(Warehouse, "add_version", fail_on_second_commit)
        stream(spark, warehouse, consumer, **SAMPLE_FEED)
    live = stream(spark, warehouse, consumer, **SAMPLE_FEED)
    assert live.number == 3
    assert column(live.read(table), counts) == expected


def test_open_totals_reflect_status_changes_and_late_deletes(spark, warehouse):
    files = {
        "a": [change(1, "I", 10), change(5, "U", 20, "paid", "7.00")],
        "b": [change(6, "U", 10, "paid", None), change(2, "I", 20)],
        "c": [change(3, "D", 20)],
    }
    stream(spark, warehouse, totals.OPEN_TOTALS_CONSUMER, **files)
    expected_by_version = [
        [("pending", 1, 10), ("paid", 1, 7)],
        [("paid", 2, 7)],
        [("paid", 1, 0)],
    ]
    for version, expected in enumerate(expected_by_version, start=1):
        assert_rows(warehouse.version(version).read(totals.OPEN_TOTALS), expected)


def test_hourly_counts_include_late_changes_and_ignore_redeliveries_of_any_age(
    any_size, tmp_path
):
    files = {
        "a": [change(seq, "I", 10, at=5) for seq in (1, 1_000, 2**40, None)],
        "b": [change(2**41, "U", 10, at=65), change(1_000, "D", 10, at=65)],
        "c": [
            change(2, "D", 10, at=5),
            change(1, "U", 10),
            change(None, "U", 10),
            change(2**41, "U", 10, at=65),
        ],
    }
    live = stream(
        any_size, Warehouse(any_size, tmp_path), totals.HOURLY_CHANGES_CONSUMER, **files
    )
    assert_rows(
        live.read(totals.HOURLY_CHANGES),
        [(at_hour(0), 4, 0, 1, 0), (at_hour(1), 0, 1, 0, 0)],
    )


def test_late_delete_splits_validity_range_and_marks_later_ranges_deleted(
    spark, warehouse
):
    files = {
        "a": [change(seq, "U", 10) for seq in (1, 2, 6, 8)],
        "b": [change(4, "D", 10)],
        "c": [change(9, "U", 10)],
    }
    history_df = stream(spark, warehouse, history.HISTORY_CONSUMER, **files).read(
        history.ORDER_HISTORY
    )
    expected = [
        (1, 2, False),
        (2, 4, False),
        (4, 6, True),
        (6, 8, True),
        (8, 9, True),
        (9, None, True),
    ]
    assert_rows(
        history_df.select("valid_from_seq", "valid_to_seq", "is_deleted"), expected
    )


def test_late_change_rewrites_only_affected_validity_range(spark, warehouse):
    files = {
        "a": [change(seq, "U", 10) for seq in range(0, 400, 2)],
        "b": [change(5, "U", 10)],
    }
    live = stream(spark, warehouse, history.HISTORY_CONSUMER, **files)
    upserted_df = spark.read.parquet(live.folders(history.ORDER_HISTORY)[0])
    assert_rows(upserted_df.select("valid_from_seq", "valid_to_seq"), [(4, 5), (5, 6)])
    assert live.row_count(history.ORDER_HISTORY) == 201


def test_history_is_not_rewritten_when_no_validity_range_is_split(spark, warehouse):
    files = {
        "a": [change(seq, "U", 10) for seq in (1, 4)],
        "b": [change(seq, "U", 20) for seq in (2, 3)],
    }
    live = stream(spark, warehouse, history.HISTORY_CONSUMER, **files)
    assert set(warehouse.version(1).folders(history.ORDER_HISTORY)) < set(
        live.folders(history.ORDER_HISTORY)
    )
    history_df = live.read(history.ORDER_HISTORY).select(
        "valid_from_seq", "valid_to_seq"
    )
    assert_rows(history_df, [(1, 4), (2, 3), (3, None), (4, None)])


def test_each_post_delete_change_raises_one_alert(spark, warehouse):
    files = {
        "a": [change(3, "U", 10), change(6, "U", 10)],
        "b": [change(5, "D", 10)],
        "c": [
            change(2, "D", 10),
            change(6, "U", 10),
            change(7, None, 10),
            change(1, "I", 10),
        ],
    }
    alerts_df = stream(spark, warehouse, alerts.POST_DELETE_CONSUMER, **files).read(
        alerts.POST_DELETE_ALERTS
    )
    assert_rows(
        alerts_df.select("tx_seq", "detected_in"), [(6, "b"), (3, "c"), (7, "c")]
    )


def test_late_arriving_payment_clears_unpaid_order_alert(spark, warehouse):
    files = {
        "a": [
            change(1, "I", 10, at=0),
            change(2, "I", 20, at=0),
            change(9, "I", 30, at=2000),
        ],
        "b": [change(3, "U", 10, "paid", at=1440), change(4, "U", 20, "paid", at=1441)],
    }
    live = stream(spark, warehouse, alerts.SETTLEMENT_CONSUMER, **files)
    assert column(alerts.find_unpaid_orders(warehouse.version(1)), "order_id") == [
        10,
        20,
    ]
    assert column(alerts.find_unpaid_orders(live), "order_id") == [20]


def test_consumer_without_retraction_support_rejects_out_of_order_files(
    spark, warehouse
):
    with pytest.raises(StreamingQueryException, match="OutOfOrderError"):
        stream(
            spark,
            warehouse,
            audit.AUDIT_CONSUMER,
            b=[change(1, "?", 10)],
            a=[change(1, "I", 10)],
        )
    assert column(warehouse.read(audit.BATCH_AUDIT), "source_file") == ["b"]
    assert column(warehouse.read(audit.FAILING_ROWS), "reasons") == ["bad_op"]


def test_warehouse_allows_one_consumer_and_reprocesses_after_reset(spark, warehouse):
    stream(spark, warehouse, tables.PUBLISH_CONSUMER, day_1=SAMPLE_FEED["day_1"])
    with pytest.raises(ValueError, match="needs its own"):
        stream(
            spark, warehouse, tables.ORDER_STATE_CONSUMER, day_1=SAMPLE_FEED["day_1"]
        )
    build(warehouse, mode=WriteMode.RESET)
    assert (
        stream(
            spark, warehouse, tables.PUBLISH_CONSUMER, day_1=SAMPLE_FEED["day_1"]
        ).row_count(FACT)
        == 3
    )


def test_resume_fails_when_tables_are_restored_without_checkpoint(
    spark, warehouse, tmp_path
):
    stream(spark, warehouse, totals.HOURLY_CHANGES_CONSUMER, day_1=SAMPLE_FEED["day_1"])
    shutil.copytree(
        tmp_path / "warehouse",
        tmp_path / "restored",
        ignore=shutil.ignore_patterns("_progress"),
    )
    with pytest.raises(CheckpointMismatchError, match="is gone"):
        stream(
            spark,
            Warehouse(spark, tmp_path / "restored"),
            totals.HOURLY_CHANGES_CONSUMER,
            **SAMPLE_FEED,
        )


@pytest.mark.parametrize("whole_file_bytes", [160, 10**6])
def test_file_stream_lands_each_file_once_without_relisting_folder(
    new_session, inbox, monkeypatch, whole_file_bytes
):
    session = new_session()
    session.conf.set(MAX_WHOLE_FILE_BYTES, whole_file_bytes)
    warehouse = Warehouse(session)
    incoming = IncomingFolder(session, inbox)
    monkeypatch.setattr(
        IncomingFolder,
        "files",
        lambda *_: pytest.fail("A micro-batch listed the folder."),
    )
    write_change_files(inbox, day_2=SAMPLE_FEED["day_2"], day_3=SAMPLE_FEED["day_3"])
    (inbox / "day_1.csv.tmp").write_text("op\nI\n")
    for _ in range(2):
        tables.make_landing_consumer(incoming).run(
            incoming.arrivals(files_per_batch=1), warehouse
        )
        write_change_files(inbox, day_1=SAMPLE_FEED["day_1"])
    assert warehouse.live().number == 3
    assert_rows(
        warehouse.read(RAW_LANDING).select(*LINEAGE_COLUMNS),
        [row[:2] for row in make_landing_rows(**SAMPLE_FEED)],
    )


def test_file_stream_handles_empty_files_and_glob_characters_in_names(
    warehouse, inbox, incoming
):
    for file_contents in ({"empty": ""}, {"a": "op\nI\n", "a [again]": "op\nU\n"}):
        for name, content in file_contents.items():
            (inbox / f"{name}.csv").write_text(content)
        tables.make_landing_consumer(incoming).run(incoming.arrivals(), warehouse)
    assert_rows(
        warehouse.read(RAW_LANDING).select("source_file", "op"),
        [("a", "I"), ("a [again]", "U")],
    )


def test_streaming_load_publishes_new_files_and_stops_on_failed_checks(
    warehouse, inbox, incoming, tmp_path
):
    def deliver_and_process(name, changes):
        write_change_files(tmp_path, **{name: changes})
        (tmp_path / f"{name}.csv").rename(inbox / f"{name}.csv")
        query.processAllAvailable()

    query = tables.make_load_consumer(incoming).start(
        incoming.arrivals(), warehouse, every="100 milliseconds"
    )
    try:
        deliver_and_process("day_1", SAMPLE_FEED["day_1"])
        with pytest.raises(StreamingQueryException, match="checks failed"):
            deliver_and_process("day_2", [change(9, "X", 10)])
            query.awaitTermination(60)
    finally:
        query.stop()
    assert column(warehouse.read(LEDGER), "source_file") == ["day_1"]
    assert column(warehouse.read(DIM_ORDER), "latest_tx_seq") == [2, 3]
    assert column(warehouse.read(CHECK_FAILURES), "target") == [
        "change.op",
        "fact.op",
        "stage.op",
    ]


@pytest.fixture
def file_events(spark):
    arrivals = [
        ("a", at_hour(0)),
        ("b", at_hour(0.5)),
        ("c", at_hour(1)),
        ("waiting", at_hour(1)),
    ]
    loads = [
        ("a", 1, at_hour(0.25)),
        ("c", 2, None),
        ("b", 3, at_hour(4)),
        ("gone", 4, None),
    ]
    files_df = create_local_df(
        spark, arrivals, "source_file string, modified_at timestamp_ntz"
    )
    ledger_df = create_local_df(
        spark, loads, "source_file string, load_no int, loaded_at timestamp_ntz"
    )
    return freshness.build_file_events(files_df, ledger_df)


def test_freshness_monitor_tracks_backlog_delay_and_stalls(warehouse, file_events):
    freshness.monitor_freshness(file_events, warehouse, now=at_hour(4))
    streaming_health_df = warehouse.version(warehouse.live().number - 1).read(
        freshness.FEED_HEALTH
    )
    assert_rows(
        streaming_health_df.select("hour_start", "alarms").dropna(),
        [(at_hour(4), "slow_publication")],
    )
    health_df = freshness.compute_feed_health(
        warehouse.read(freshness.FEED_ACTIVITY), stall_hours=2
    )
    assert_rows(
        health_df.select(
            "hour_start",
            "backlog",
            "oldest_waiting_hours",
            "max_delay_seconds",
            "alarms",
        ),
        [
            (at_hour(0), 1, 0, 900, None),
            (at_hour(1), 2, 1, None, None),
            (at_hour(2), 2, 2, None, "file_overdue"),
            (at_hour(3), 2, 3, None, "feed_stalled,loading_stalled"),
            (at_hour(4), 1, 3, 12_600, "feed_stalled,file_overdue,slow_publication"),
        ],
    )


def test_backlog_size_and_age_match_brute_force(any_size):
    rng = random.Random(14)
    arrivals = {str(index): rng.randrange(120) for index in range(40)}
    loads = {
        name: hour + rng.choice([0, 0, 1, 3, 9])
        for name, hour in arrivals.items()
        if hour < 110
    }
    files = [(name, at_hour(hour)) for name, hour in arrivals.items()]
    events_df = freshness.build_file_events(
        create_local_df(
            any_size, files, "source_file string, modified_at timestamp_ntz"
        ),
        create_local_df(
            any_size,
            [(name, int(name), at_hour(hour)) for name, hour in loads.items()],
            LEDGER_SCHEMA,
        ),
    )
    expected = []
    for now in range(
        min(arrivals.values()), max(*arrivals.values(), *loads.values()) + 1
    ):
        ages = [
            now - hour
            for name, hour in arrivals.items()
            if hour <= now < loads.get(name, math.inf)
        ]
        expected.append((at_hour(now), len(ages), max(ages, default=None)))
    health_df = freshness.compute_feed_health(freshness.hourly_activity(events_df))
    assert_rows(
        health_df.select("hour_start", "backlog", "oldest_waiting_hours"), expected
    )


def test_ongoing_stall_is_detected_from_wall_clock_time(file_events):
    now = lit(str(at_hour(10.5))).cast("timestamp_ntz")
    health_df = freshness.compute_feed_health(
        freshness.hourly_activity(file_events), now
    )
    latest_row = health_df.orderBy(desc("hour_start")).first()
    assert (latest_row.hour_start, latest_row.hours_since_arrival) == (at_hour(10), 9)
    assert latest_row.alarms == "feed_stalled,loading_stalled"
