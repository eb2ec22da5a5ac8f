"""End-to-end tests for the CLI."""

import re
from pathlib import Path

import pytest

from changefold.cli import main
from changefold.jobs.catalog import get_all_jobs
from changefold.jobs.publish import publish_run_report
from changefold.schema import DIM_ORDER, LEDGER, MODELS, RAW_LANDING
from changefold.sinks.warehouse import Warehouse
from tests.comparing import assert_rows, to_multiset, column, run_sql
from tests.feeds import (
    SAMPLE_FEED,
    change,
    write_change_files,
    make_landing_rows,
    make_landing_df,
)


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to ``tmp_path``, checks the exit code and returns stdout."""

    def run_command(command, *extra_args, exit_code=0):
        assert (
            main(
                [
                    *(arg.replace("@", str(tmp_path)) for arg in command.split()),
                    *extra_args,
                ]
            )
            == exit_code
        )
        return capsys.readouterr().out

    return run_command


def test_load_exports_and_reports(run, spark, inbox, tmp_path):
    write_change_files(inbox, **SAMPLE_FEED)
    path_args = "--incoming @/incoming --warehouse @/warehouse"
    assert "day_1" in run(f"report {path_args} --to @/report")
    assert "all 38 checks passed" in run(
        f"load {path_args} --files 2 --export @/export --report @/report"
    )
    assert column(
        Warehouse(spark, tmp_path / "export").read(DIM_ORDER), "order_id"
    ) == [10, 20]
    report = Warehouse(spark, tmp_path / "report").live()
    assert_rows(
        report.read("summary").drop("generated_at"), [(2, 1, "day_3", 2, 1, 1, 5, 1)]
    )
    history = report.read("run_history").drop(
        "run_id", "entry_no", "run_at", "run_action"
    )
    assert_rows(history, [("day_2", 38, 0, 2, 2, 1, 0, 1, 5, 1)])
    assert [report.row_count(f"sample_{layer}") for layer in ("landing", "stage")] == [
        6,
        6,
    ]

    assert "shipped" in run(
        "sql --warehouse @/warehouse",
        "select status from dm_order_as_of where batch = 'day_2'",
    )
    run("job batch_report --data @/warehouse --output @/batches")
    batches = spark.read.parquet(str(tmp_path / "batches")).select(
        "source_file", "inserts", "deletes", "redelivered"
    )
    assert_rows(batches, [("day_1", 2, 0, 0), ("day_2", 0, 1, 1)])
    assert "fact_order_change: 5 rows" in run("tables --warehouse @/warehouse")
    assert "dim_order" not in run("unused --warehouse @/warehouse --keep 1")
    assert "as_of_spans" in run("export --warehouse @/warehouse --to @/export")
    assert "backlog" in run(f"health {path_args}")
    assert "feed_stalled" in run(f"health {path_args} --stall-hours 0", exit_code=1)


def test_land_build_and_reset(run, inbox, warehouse):
    write_change_files(inbox, **SAMPLE_FEED)
    path_args = "--incoming @/incoming --warehouse @/warehouse"
    run(f"land {path_args} --action reset")
    assert run(f"land {path_args} --action load_next") == "day_1\n"
    run("build --warehouse @/warehouse --unchecked")
    assert warehouse.live().row_count(DIM_ORDER) == 2
    run("build --warehouse @/warehouse --mode reset")
    assert [
        warehouse.live().row_count(name) for name in (LEDGER, RAW_LANDING, DIM_ORDER)
    ] == [0, 0, 0]
    run(f"watch {path_args} --land-only")
    assert warehouse.live().row_count(RAW_LANDING) == 8


def test_commands_accept_landing_table_input(run, spark, tmp_path):
    make_landing_df(
        spark, make_landing_rows(day_0=[change(0, "?", 10)], **SAMPLE_FEED)
    ).write.parquet(str(tmp_path / "landing"))
    assert "3 of 38 checks failed" in run(
        "build --landing @/landing --warehouse @/a", exit_code=1
    )
    assert "red_file='day_0'" in run(
        "publish-green --landing @/landing --warehouse @/b", exit_code=1
    )
    run("consume open_totals --feed @/landing --warehouse @/c")
    assert column(Warehouse(spark, tmp_path / "c").read("open_totals"), "status") == [
        "pending",
        "shipped",
    ]
    run("apply --log @/landing --key customer_id --seq tx_seq --output @/customers")
    customers = spark.read.parquet(str(tmp_path / "customers")).select(
        "customer_id", "latest_tx_seq", "is_deleted"
    )
    assert_rows(customers, [(1, 6, False), (2, 7, True), (3, 5, False)])


def test_jobs_run_by_name(run, data_root, warehouse):
    assert "entry_no" in run("job recent_runs --data", str(data_root / "sf0.001"))
    for _ in range(2):
        run(
            "job batch_offsets --warehouse @/warehouse --data",
            str(data_root / "sf0.001"),
        )
    assert warehouse.live().row_count("batch_offsets") == 30


@pytest.mark.parametrize("job", ["run_build_checks", "gated_publish"])
def test_job_exits_with_1_when_checks_fail(run, spark, tmp_path, job):
    make_landing_df(spark, make_landing_rows(a=[change(1, "?", 10)])).write.parquet(
        str(tmp_path / "order_changes.parquet")
    )
    assert re.search("checks failed|held back", run(f"job {job} --data @", exit_code=1))


def test_every_job_is_documented():
    job_docs = (Path(__file__).parents[1] / "docs" / "jobs.md").read_text()
    assert set(get_all_jobs()) <= set(
        re.findall(r"^\| `(\w+)` \|", job_docs, re.MULTILINE)
    )


def test_run_report_matches_input_tables(spark, data_root, warehouse):
    data_dir = str(data_root / "sf0.001")
    sections = dict(
        publish_run_report(spark, data_dir, warehouse.root)
        .groupBy("section")
        .count()
        .collect()
    )
    assert [sections[f"sample_{name}"] for name in MODELS] == [120] * 5
    assert (sections["summary"], sections["row_counts"]) == (1, 5)
    summary = warehouse.read("summary").select(
        "files_loaded", "orders_total", "orders_open", "changes_applied"
    )
    sql = """select (select count(*) from load_ledger), count(*), count(*) filter (not is_deleted),
             (select count(*) from stored_changes) from stored_orders"""
    assert to_multiset(summary) == to_multiset(run_sql(data_dir, sql))
