import gzip
import json

import pytest
from pyspark.sql.functions import col, expr, max_by

from changefold.operators.as_of import BatchCutoffs
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans.runs import detect_row_count_drift
from changefold.schema import (
    AUDIT,
    CHECK_FAILURES,
    DIM_CUSTOMER,
    DIM_ORDER,
    FACT,
    LANDING,
    LEDGER,
    MODELS,
    OPEN_ORDERS,
    ORDER_AS_OF,
    QUARANTINE,
    RAW_LANDING,
    RUN_LOG,
    STATE_COLUMNS,
)
from changefold.sinks.warehouse import Version, Warehouse
from changefold.sources.incoming import IncomingFolder
from changefold.workflows.build import build
from changefold.workflows.landing import land_next, rebuild_typed_landing
from changefold.workflows.load import CheckScope, LoadResult, load
from changefold.workflows.marts import count_model_rows, read_model, store_as_of
from tests import plain
from tests.comparing import assert_rows, to_multiset, column
from tests.feeds import (
    HEADER,
    SAMPLE_FEED,
    make_edge_case_landing,
    change,
    write_change_files,
    make_landing_rows,
    make_landing_df,
)

# Synthetic records: one valid, one with malformed values, and one with a missing op.
MALFORMED_CSV = f"{HEADER}\nI,1,1,paid,5,,1\nI,2,n/a,paid,1.234,,2\n,3,1,paid,5,,3\n"


def crash(*_):
    raise ConnectionError("storage went away")


def test_out_of_order_loads_match_full_build(any_size, inbox, tmp_path):
    warehouse = Warehouse(any_size, tmp_path / "warehouse")
    incoming = IncomingFolder(any_size, inbox)
    # This file sorts first but arrives last. It retracts the delete of order 20 and removes order 30 and its customer.
    # Its exact duplicate of change 1 leaves order 10 unchanged.
    late_file = {
        "day_0": [
            change(4, "U", 20, customer_id=2),
            change(5, "I", 40),
            change(5, "I", 40),
            SAMPLE_FEED["day_1"][0],
        ]
    }
    files = {}
    for name, changes in (SAMPLE_FEED | late_file).items():
        files[name] = changes
        write_change_files(inbox, **files)
        assert load(warehouse, incoming, checks=CheckScope.NONE) == LoadResult(
            files=1, last_file=name
        )

        live, applied = warehouse.live(), plain.applied(make_landing_rows(**files))
        assert_rows(
            live.read(DIM_ORDER).select(*STATE_COLUMNS),
            plain.compute_order_states(applied),
        )
        assert_rows(
            live.read(FACT).select("tx_seq", "source_file"),
            [(row.tx_seq, row.source_file) for row in applied],
        )
        assert column(live.read(DIM_CUSTOMER), "customer_id") == sorted(
            {row.customer_id for row in applied}
        )
        run_log_df = (
            live.read(RUN_LOG)
            .where(f"loaded_file = '{name}'")
            .select("changes_applied", "redelivered_ignored")
        )
        assert_rows(
            run_log_df, [(len(applied), plain.redelivered(make_landing_rows(**files)))]
        )
    assert_rows(
        live.read(LEDGER).select("load_no", "source_file"),
        list(enumerate(files, start=1)),
    )
    order_loads_df = (
        warehouse.version(3)
        .read(DIM_ORDER)
        .join(live.read(LEDGER), expr("published_at = loaded_at"))
    )
    assert_rows(
        order_loads_df.select("order_id", "source_file"),
        [(10, "day_2"), (20, "day_3"), (30, "day_3")],
    )
    assert column(live.read(AUDIT).where(f"model_name = '{FACT}'"), "row_count") == [
        3,
        5,
        7,
        7,
    ]


def test_interrupted_load_processes_each_file_exactly_once(
    spark, warehouse, inbox, incoming, tmp_path, monkeypatch
):
    exports = Warehouse(spark, tmp_path / "exports")
    write_change_files(inbox, **SAMPLE_FEED)
    assert (
        load(warehouse, incoming, max_files=1, checks=CheckScope.NONE).last_file
        == "day_1"
    )
    for failing_warehouse in (warehouse, exports):
        with monkeypatch.context() as patched, pytest.raises(ConnectionError):
            patched.setattr(failing_warehouse, "add_version", crash)
            load(warehouse, incoming, checks=CheckScope.NONE, export_to=exports)

    files_before = set((tmp_path / "warehouse").rglob("*"))
    for _ in range(2):
        assert load(warehouse, incoming, export_to=exports) == LoadResult()
        assert (warehouse.live().number, exports.live().number) == (2, 1)
    assert set((tmp_path / "warehouse").rglob("*")) == files_before
    assert_rows(warehouse.read(LANDING), make_landing_rows(**SAMPLE_FEED))
    assert column(exports.read(OPEN_ORDERS), "order_id") == [10, 30]


@pytest.mark.parametrize("scope", [CheckScope.TOUCHED, CheckScope.ALL])
def test_failed_checks_block_publishing_until_file_is_fixed(
    warehouse, inbox, incoming, scope
):
    write_change_files(
        inbox, day_1=SAMPLE_FEED["day_1"], day_2=[change(9, "U", 10, "mislaid")]
    )
    load(warehouse, incoming, max_files=1, checks=CheckScope.NONE)
    assert not load(warehouse, incoming, checks=scope).checks.passed
    assert column(warehouse.read(CHECK_FAILURES), "target") == [
        "change.status",
        "dim_order.status",
        "fact.status",
    ]
    assert column(warehouse.read(LEDGER), "source_file") == ["day_1"]
    assert column(warehouse.read(DIM_ORDER), "status") == ["paid", "pending"]

    write_change_files(inbox, day_2=[change(9, "U", 10, "shipped")])
    assert load(warehouse, incoming, checks=scope).checks.passed
    assert column(warehouse.read(DIM_ORDER), "status") == ["pending", "shipped"]


def test_non_blocking_load_stores_failures_and_audits_and_exports_all_models(
    spark, warehouse, inbox, incoming
):
    write_change_files(inbox, **SAMPLE_FEED, day_4=[change(9, "U", 10, "mislaid")])
    exports = Warehouse(spark)
    assert not load(
        warehouse, incoming, export_to=exports, blocking=False
    ).checks.passed
    assert_rows(
        warehouse.read(RUN_LOG).select("passed", "failed", "changes_applied"),
        [(35, 3, 8)],
    )
    assert warehouse.live().row_count(CHECK_FAILURES) == 3
    assert (
        column(detect_row_count_drift(warehouse.read(AUDIT)), "build_complete")
        == [True] * 5
    )
    for name in MODELS:
        assert to_multiset(read_model(exports.live(), name)) == to_multiset(
            read_model(warehouse.live(), name)
        )


def test_load_quarantines_invalid_records(warehouse, inbox, incoming):
    (inbox / "a.csv").write_text(MALFORMED_CSV)
    load(warehouse, incoming, checks=CheckScope.NONE)
    quarantined_df = warehouse.read(QUARANTINE).select(
        "row_num", "amount", "bad_fields", "missing_fields"
    )
    assert_rows(
        quarantined_df, [(2, "1.234", "customer_id,amount", None), (3, "5", None, "op")]
    )
    assert column(warehouse.read(DIM_ORDER), "order_id") == [1]


def test_rebuild_typed_landing_is_idempotent(warehouse, inbox, incoming):
    (inbox / "a.csv").write_text(MALFORMED_CSV)
    for _ in range(2):
        rebuild_typed_landing(warehouse, incoming)
    assert column(warehouse.read(LANDING), "row_num") == [1, 3]
    assert column(warehouse.read(QUARANTINE), "customer_id") == ["n/a"]


def test_build_reads_incrementally_landed_files(warehouse, inbox, incoming):
    write_change_files(inbox, **SAMPLE_FEED)
    assert [land_next(warehouse, incoming) for _ in range(4)] == [*SAMPLE_FEED, None]
    assert (warehouse.live().number, warehouse.live().row_count(RAW_LANDING)) == (3, 8)
    with pytest.raises(ValueError, match="raw landing"):
        load(warehouse, incoming)
    build(warehouse, checked=False)
    assert_rows(
        warehouse.read(DIM_ORDER).select(*STATE_COLUMNS),
        plain.compute_order_states(plain.applied(make_landing_rows(**SAMPLE_FEED))),
    )


def test_gzipped_export_is_standard_json_lines(
    spark, warehouse, inbox, incoming, tmp_path
):
    write_change_files(inbox, day_1=SAMPLE_FEED["day_1"])
    load(
        warehouse,
        incoming,
        checks=CheckScope.NONE,
        export_to=Warehouse(spark, tmp_path / "export"),
        gzip=True,
    )
    file_contents = [
        gzip.decompress(path.read_bytes())
        for path in (tmp_path / "export" / FACT).rglob("*.json.gz")
    ]
    assert sorted(
        json.loads(line)["tx_seq"]
        for content in file_contents
        for line in content.splitlines()
    ) == [1, 2, 3]


@pytest.mark.parametrize(
    "changes",
    [make_edge_case_landing(seed=5, size=150) * 2, []],
    ids=["odd_and_repeated", "empty"],
)
def test_load_computes_cutoffs_once_and_export_count_needs_no_scan(
    spark, warehouse, inbox, incoming, changes
):
    exports = Warehouse(spark)
    original_init = BatchCutoffs.__init__
    init_calls = []
    for name, rows in {"b": changes, "a": SAMPLE_FEED["day_1"]}.items():
        write_change_files(inbox, **{name: rows})
        with pytest.MonkeyPatch.context() as patched:
            patched.setattr(
                BatchCutoffs,
                "__init__",
                lambda *args: init_calls.append(args) or original_init(*args),
            )
            load(warehouse, incoming, checks=CheckScope.NONE, export_to=exports)
            patched.setattr(Version, "read", crash)
            exported_count = count_model_rows(exports.live(), ORDER_AS_OF)
        audit_df = warehouse.read(AUDIT).where(col("model_name") == ORDER_AS_OF)
        audited_count = audit_df.agg(max_by("row_count", "loaded_at")).first()[0]
        assert (
            exported_count
            == audited_count
            == read_model(exports.live(), ORDER_AS_OF).count()
        )
    assert len(init_calls) == 2


def test_as_of_row_count_tracks_stored_spans_with_or_without_mark(spark, warehouse):
    draft = warehouse.draft()
    for rows, expected_count in [
        ([], 0),
        (make_landing_rows(day_1=SAMPLE_FEED["day_1"]), 2),
        (make_landing_rows(**SAMPLE_FEED), 8),
    ]:
        store_as_of(draft, make_landing_df(spark, rows))
        assert count_model_rows(draft, ORDER_AS_OF) == expected_count
    draft.marks.clear()
    assert count_model_rows(draft, ORDER_AS_OF) == 8


@pytest.mark.parametrize(
    "changes",
    [make_edge_case_landing(seed=6, size=150) * 2, []],
    ids=["odd_and_repeated", "empty"],
)
def test_initial_load_checks_all_changes_and_orders_without_key_lookup(
    spark, inbox, incoming, monkeypatch, changes
):
    original_rows_of = BatchKeyFilter.rows_of
    searched_dfs = []
    monkeypatch.setattr(
        BatchKeyFilter,
        "rows_of",
        lambda key_filter, df: searched_dfs.append(df)
        or original_rows_of(key_filter, df),
    )
    write_change_files(inbox, a=changes)
    touched_result, full_result = (
        load(Warehouse(spark), incoming, checks=scope)
        for scope in (CheckScope.TOUCHED, CheckScope.ALL)
    )
    differing_results = set(touched_result.checks.results) ^ set(
        full_result.checks.results
    )
    # CheckScope.TOUCHED does not include an order's previous customers.
    assert all(result.target.startswith(DIM_CUSTOMER) for result in differing_results)
    assert [df.columns[0] for df in searched_dfs] == ["customer_key"]
