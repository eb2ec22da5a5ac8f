from collections import Counter

import pytest
from pyspark.sql.functions import substring_index

from changefold.jobs.publish import reset_and_full_refresh
from changefold.plans.batches import compute_batch_cutoffs
from changefold.plans.runs import recent_runs
from changefold.quality import suite
from changefold.schema import (
    AUDIT,
    CHANGE_LOG,
    CHECK_FAILURES,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LEDGER,
    MODELS,
    OPEN_ORDERS,
    ORDER_AS_OF,
    ORDER_STATE,
    PUBLISHED_SCHEMAS,
    RUN_LOG,
    STATE_COLUMNS,
)
from changefold.session import create_local_df
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.workflows.adopt import migrate_tables
from changefold.workflows.bad_files import (
    BLOCKING_ROWS,
    WITHDRAWN_FILES,
    PublishResult,
    publish_until_check_failure,
    rebuild_without_bad_files,
)
from changefold.workflows.build import WriteMode, build
from changefold.workflows.marts import read_model, store_as_of
from tests import plain
from tests.comparing import assert_rows, to_multiset, column
from tests.feeds import (
    SAMPLE_FEED,
    make_edge_case_landing,
    change,
    make_landing_rows,
    make_landing_df,
    write_inputs,
)


def test_passing_build_is_published_and_failing_build_does_not_replace_it(
    spark, warehouse
):
    rows = make_landing_rows(**SAMPLE_FEED)
    assert build(warehouse, make_landing_df(spark, rows)).is_live
    published = warehouse.live()
    assert_rows(
        published.read(DIM_ORDER).select(*STATE_COLUMNS),
        plain.compute_order_states(plain.applied(rows)),
    )
    assert column(read_model(published, OPEN_ORDERS), "order_id") == [10, 30]
    # Change 5 arrives late, in the third file, but falls before the second file's cutoff.
    second_day = (
        read_model(published, ORDER_AS_OF)
        .where("batch = 'day_2'")
        .select("order_id", "status", "is_deleted")
    )
    assert_rows(
        second_day,
        [(10, "shipped", False), (20, "pending", True), (30, "pending", False)],
    )
    expected_counts = {
        DIM_ORDER: 3,
        DIM_CUSTOMER: 3,
        FACT: 7,
        OPEN_ORDERS: 2,
        ORDER_AS_OF: 8,
    }
    assert_rows(
        published.read(AUDIT).select("model_name", "row_count"),
        list(expected_counts.items()),
    )

    failed_build = build(
        warehouse,
        make_landing_df(
            spark, rows + make_landing_rows(day_4=[change(8, "I", 40, "lost")])
        ),
    )
    live = warehouse.live()
    assert not failed_build.is_live
    assert failed_build.tables.row_count(DIM_ORDER) == 4
    assert all(
        live.folders(name) == published.folders(name) for name in PUBLISHED_SCHEMAS
    )
    assert column(live.read(CHECK_FAILURES), "target") == [
        "change.status",
        "dim_order.status",
        "fact.status",
    ]
    runs = live.read(RUN_LOG).drop("run_id", "run_at", "run_action", "loaded_file")
    assert_rows(runs, [(38, 0, 3, 2, 1, 7, 1), (35, 3, None, None, None, None, None)])


def test_incremental_keeps_old_rows_full_refresh_drops_them_and_reset_truncates(
    spark, warehouse
):
    build(
        warehouse,
        make_landing_df(spark, make_landing_rows(day_0=[change(0, "I", 99)])),
        checked=False,
    )
    migrate_tables(
        warehouse, {LANDING: make_landing_df(spark, make_landing_rows(**SAMPLE_FEED))}
    )
    assert_rows(
        warehouse.read(LEDGER).select("load_no", "source_file"),
        list(enumerate(SAMPLE_FEED, start=1)),
    )

    for _ in range(2):
        build(warehouse, mode=WriteMode.INCREMENTAL, checked=False)
        assert column(warehouse.read(DIM_ORDER), "order_id") == [10, 20, 30, 99]
        assert column(warehouse.read(FACT), "tx_seq") == list(range(8))
    assert len(set(column(warehouse.read(DIM_ORDER), "published_at"))) == 2

    build(warehouse, mode=WriteMode.FULL_REFRESH, checked=False)
    assert column(warehouse.read(DIM_ORDER), "order_id") == [10, 20, 30]

    live = build(warehouse, mode=WriteMode.RESET).tables
    assert {
        name: live.row_count(name) for name in live.names() if live.row_count(name)
    } == {AUDIT: 25, RUN_LOG: 1}
    assert column(recent_runs(live.read(RUN_LOG)), "run_action") == ["reset"]
    for name, schema in PUBLISHED_SCHEMAS.items():
        assert live.read(name).dtypes == create_local_df(spark, [], schema).dtypes


def test_incremental_and_full_refresh_share_change_log_but_write_separate_tables(
    spark, tmp_path, monkeypatch
):
    find_failures = suite.find_failures
    times_checked = Counter()

    def spy_find_failures(layers, checks):
        times_checked.update({check.layer for check in checks})
        return find_failures(layers, checks)

    monkeypatch.setattr(suite, "find_failures", spy_find_failures)
    warehouse = Warehouse(spark, tmp_path / "warehouse")
    reset_and_full_refresh(
        spark,
        write_inputs(
            spark, tmp_path, {"order_changes": make_landing_rows(**SAMPLE_FEED)}
        ),
        warehouse.root,
    )
    upserted = warehouse.version(2)
    refreshed = warehouse.version(3)
    assert all(
        upserted.folders(name) == refreshed.folders(name)
        for name in (CHANGE_LOG, ORDER_STATE)
    )
    assert all(
        set(upserted.folders(name)).isdisjoint(refreshed.folders(name))
        for name in PUBLISHED_SCHEMAS
    )
    assert times_checked == Counter(
        stage=1, change=1, current=1, dim_order=2, dim_customer=2, fact=2, open=2
    )
    assert column(refreshed.read(RUN_LOG), "passed") == [38, 38]


@pytest.mark.parametrize(
    ("copies", "first_checked"), [(2, True), (1, False), (0, True)]
)
def test_reused_build_matches_rebuild_on_edge_case_duplicate_and_empty_input(
    spark, warehouse, copies, first_checked
):
    landing = make_landing_df(spark, make_edge_case_landing(seed=3, size=150) * copies)
    # Seed a synthetic invalid order that only the full refresh drops.
    build(
        warehouse,
        make_landing_df(
            spark, make_landing_rows(old=[change(9000, "I", 9000, "lost")])
        ),
        checked=False,
    )
    first_build = build(warehouse, landing, checked=first_checked, blocking=False)
    reused = build(
        warehouse, mode=WriteMode.FULL_REFRESH, blocking=False, reusing=first_build
    )
    rebuilt = build(warehouse, landing, WriteMode.FULL_REFRESH, blocking=False)

    assert reused.checks == rebuilt.checks != first_build.checks
    assert reused.tables.marks == rebuilt.tables.marks
    for name in MODELS:
        actual, expected = (
            read_model(result.tables, name).drop("published_at")
            for result in (reused, rebuilt)
        )
        assert to_multiset(actual) == to_multiset(expected)
    without_timestamp = substring_index("failure", '"published_at"', 1)
    actual, expected = (
        result.tables.read(CHECK_FAILURES).withColumn("failure", without_timestamp)
        for result in (reused, rebuilt)
    )
    assert to_multiset(actual) == to_multiset(expected)
    for name in PUBLISHED_SCHEMAS:
        assert set(column(reused.tables.read(name), "published_at")) <= {
            reused.tables.run_at
        }


def test_unpublished_or_superseded_build_cannot_be_reused(spark, warehouse):
    superseded = build(
        warehouse,
        make_landing_df(spark, make_landing_rows(**SAMPLE_FEED)),
        checked=False,
    )
    unpublished = build(
        warehouse, make_landing_df(spark, make_landing_rows(day=[change(1, "I", None)]))
    )
    for result in (superseded, unpublished):
        with pytest.raises(ValueError, match="live version"):
            build(warehouse, mode=WriteMode.FULL_REFRESH, reusing=result)


def test_build_enables_shuffle_cleanup_and_restores_config(
    spark, warehouse, monkeypatch
):
    cleanup_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    conf_by_table = {}
    original_append = Transaction.append

    def spy_append(txn, name, df):
        conf_by_table[name] = spark.conf.get(cleanup_key)
        return original_append(txn, name, df)

    monkeypatch.setattr(Transaction, "append", spy_append)
    assert build(
        warehouse, make_landing_df(spark, make_landing_rows(**SAMPLE_FEED))
    ).is_live
    assert (
        conf_by_table[CHANGE_LOG],
        conf_by_table[CHECK_FAILURES],
        spark.conf.get(cleanup_key),
    ) == ("true", "true", "false")


def test_newer_fact_table_supersedes_materialized_point_in_time_mart(spark, warehouse):
    first_day = make_landing_df(spark, make_landing_rows(day_1=SAMPLE_FEED["day_1"]))
    txn = warehouse.draft()
    store_as_of(txn, first_day, compute_batch_cutoffs(first_day))
    txn.commit()
    assert column(read_model(warehouse.live(), ORDER_AS_OF), "status") == [
        "paid",
        "pending",
    ]
    build(
        warehouse,
        make_landing_df(spark, make_landing_rows(**SAMPLE_FEED)),
        checked=False,
    )
    assert set(column(read_model(warehouse.live(), ORDER_AS_OF), "batch")) == set(
        SAMPLE_FEED
    )


def test_publish_stops_before_first_failing_file(spark, warehouse):
    files = SAMPLE_FEED | {
        "day_2": [
            *SAMPLE_FEED["day_2"],
            change(1, "I", 10, "harmless on a dropped copy"),
        ],
        "day_2b": [change(20, "I", 50), change(21, "I", 60, customer_id=None)],
        "day_4": [change(None, "I", 70)],
    }
    result = publish_until_check_failure(
        warehouse, make_landing_df(spark, make_landing_rows(**files))
    )
    assert result == PublishResult(
        published_through="day_2", red_file="day_2b", blocking_rows=1
    )
    assert_rows(
        warehouse.read(BLOCKING_ROWS).select("tx_seq", "reasons"),
        [(21, "null_customer_id")],
    )
    assert column(warehouse.read(DIM_ORDER), "order_id") == [10, 20]


def test_duplicate_replaces_change_from_withdrawn_file(spark, warehouse):
    rows = make_landing_rows(
        bad=[change(1, "D", 10), change(2, "?", 20)], good=[change(1, "I", 10)]
    )
    orders = rebuild_without_bad_files(warehouse, make_landing_df(spark, rows))
    assert_rows(orders.select("order_id", "is_deleted"), [(10, False)])
    assert column(warehouse.read(WITHDRAWN_FILES), "source_file") == ["bad"]
