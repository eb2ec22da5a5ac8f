"""What a job does when it finds its own earlier tables in the warehouse."""

from concurrent.futures import ThreadPoolExecutor

import pytest

from changefold.jobs import ingest, publish, state, streams
from changefold.jobs.catalog import get_all_jobs, get_reference_sql
from changefold.plans.stored import find_inconsistencies
from changefold.schema import AUDIT, DIM_ORDER, LEDGER, OPEN_ORDERS
from changefold.sources.tables import read_table
from tests.comparing import assert_same_table, to_multiset, column, run_sql
from tests.feeds import HEADER, make_edge_case_inputs, at_minute, write_inputs


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    return write_inputs(
        spark, tmp_path_factory.mktemp("awkward"), make_edge_case_inputs(seed=15)
    )


@pytest.fixture
def run(spark, data_dir, warehouse):
    return lambda job: job(spark, data_dir, warehouse.root)


@pytest.mark.parametrize(
    "job",
    [
        publish.publish_dim_order,
        publish.publish_dim_customer,
        publish.publish_fact_order_change,
    ],
)
def test_a_repeated_upsert_changes_no_value_and_is_audited_again(run, warehouse, job):
    first = to_multiset(run(job))
    assert to_multiset(run(job)) == first
    assert column(warehouse.read(AUDIT), "row_count") == [first.total()] * 2
    assert len(set(column(warehouse.read(AUDIT), "invocation_id"))) == 2


@pytest.mark.parametrize(
    "job",
    [
        state.dedupe_changes,
        state.merge_log_into_stored_state,
        streams.stream_land_files,
    ],
)
def test_a_rerun_doubles_nothing(run, job):
    assert to_multiset(run(job)) == to_multiset(run(job))


def test_every_stream_takes_in_what_its_input_has_gained(
    spark, new_session, data_dir, tmp_path
):
    tables = make_edge_case_inputs(seed=15)
    earlier = {
        "order_changes": [
            row for row in tables["order_changes"] if row.source_file == ""
        ],
        "change_files": tables["change_files"][:1],
    }
    earlier_dir = write_inputs(spark, tmp_path / "earlier", earlier)

    def grow(job):
        session = new_session()
        warehouse_dir = str(tmp_path / job.__name__)
        job(session, earlier_dir, warehouse_dir)
        assert_same_table(
            job(session, data_dir, warehouse_dir),
            run_sql(data_dir, get_reference_sql(job)),
        )

    with ThreadPoolExecutor(5) as pool:
        list(
            pool.map(
                grow,
                [
                    job
                    for name, job in get_all_jobs().items()
                    if name.startswith("stream_") and get_reference_sql(job)
                ],
            )
        )


def test_the_monitor_sees_a_present_stall_and_its_end(spark, warehouse, tmp_path):
    files = [("a.csv", at_minute(0), HEADER), ("b.csv", at_minute(600), HEADER)]
    latest = []
    for count in (1, 2):
        folder = write_inputs(
            spark,
            tmp_path / str(count),
            {"change_files": files[:count], "load_ledger": [("a", 1)]},
        )
        health = streams.stream_freshness_monitor(
            spark, folder, warehouse.root, now=at_minute(610)
        )
        assert column(health, "max_delay_seconds") == [None] * 11
        latest.append(
            health.orderBy("hour_start").select("backlog", "alarms").tail(1)[0]
        )
    assert latest == [(0, "feed_stalled"), (1, None)]


def test_each_run_lands_one_more_file(run, warehouse):
    picked = [
        set(column(run(ingest.land_next_file).where("is_new"), "source_file"))
        for _ in range(2)
    ]
    assert picked == [{""}, {"_damaged"}]
    assert column(warehouse.read(LEDGER), "load_no") == [1, 2, 2, 5, 6, 7]


def test_the_open_orders_mart_leaves_the_dimension_alone_and_gives_way_to_a_newer_one(
    run, warehouse
):
    run(publish.publish_dim_order)
    published = to_multiset(warehouse.read(DIM_ORDER))
    run(state.open_orders)
    assert to_multiset(warehouse.read(DIM_ORDER)) == published
    run(publish.publish_dim_order)
    assert OPEN_ORDERS not in warehouse.live()


def test_a_backfill_keeps_the_audit_rows_that_are_there(run, warehouse):
    run(state.open_orders)
    earlier = to_multiset(warehouse.read(AUDIT))
    backfilled = run(publish.audit_trail_by_load).count()
    assert to_multiset(warehouse.read(AUDIT)) > earlier
    assert warehouse.live().row_count(AUDIT) == earlier.total() + backfilled


def test_a_repair_undoes_no_delete_and_leaves_nothing_to_repair(
    run, spark, data_dir, warehouse
):
    assert not run(publish.repair_stored_orders).isEmpty()
    assert run(publish.repair_stored_orders).isEmpty()
    before = read_table(spark, data_dir, "stored_orders")
    after = warehouse.read(DIM_ORDER)
    assert set(column(before.where("is_deleted"), "order_id")) <= set(
        column(after.where("is_deleted"), "order_id")
    )
    problems = set(
        column(
            find_inconsistencies(after, read_table(spark, data_dir, "stored_changes")),
            "problem",
        )
    )
    assert not problems & {"missing_order", "repeated_order", "wrong_values"}
