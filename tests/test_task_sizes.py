"""Larger tables must increase the number of tasks, not the size of each task."""

import pytest

from changefold.jobs import publish
from changefold.quality.suite import run_checks, unique
from changefold.schema import CHANGE_LOG, CHECK_FAILURES
from changefold.session import ROWS_PER_TASK, shuffle_partitions
from changefold.sinks.warehouse import Transaction, Warehouse
from changefold.streaming.backfill import backfill
from changefold.streaming.history import HISTORY_CONSUMER, ORDER_HISTORY
from changefold.streaming.tables import ORDER_STATE_CONSUMER
from changefold.workflows.bad_files import BLOCKING_ROWS, publish_until_check_failure
from changefold.workflows.build import build
from tests.feeds import change, make_landing_rows, make_landing_df

INSERTS = [change(number, "I", number) for number in range(600)]


@pytest.fixture
def session(new_session):
    """Return a session in which ``INSERTS`` needs six tasks, two more than the configured shuffle partitions."""
    session = new_session()
    session.conf.set(ROWS_PER_TASK, "100")
    return session


@pytest.fixture
def partitions(monkeypatch):
    """Record the number of shuffle partitions used to write each table."""
    partition_counts = {}
    original_append = Transaction.append

    def spy_append(txn, name, df):
        partition_counts[name] = shuffle_partitions(df.sparkSession)
        return original_append(txn, name, df)

    monkeypatch.setattr(Transaction, "append", spy_append)
    return partition_counts


def test_build_scales_shuffle_partitions_and_restores_config(
    session, partitions, tmp_path
):
    config_keys = (
        "shuffle.partitions",
        "files.maxPartitionBytes",
        "adaptive.advisoryPartitionSizeInBytes",
    )
    original_values = [session.conf.get(f"spark.sql.{key}") for key in config_keys]
    assert build(
        Warehouse(session, tmp_path),
        make_landing_df(session, make_landing_rows(day=INSERTS)),
    ).is_live
    assert partitions[CHANGE_LOG] == partitions[CHECK_FAILURES] == 6
    assert [
        session.conf.get(f"spark.sql.{key}") for key in config_keys
    ] == original_values


def test_publish_until_check_failure_scales_shuffle_partitions(
    session, partitions, tmp_path
):
    landing_df = make_landing_df(
        session, make_landing_rows(day=[*INSERTS[1:], change(0, "I", 0, "lost")])
    )
    assert (
        publish_until_check_failure(
            Warehouse(session, tmp_path), landing_df
        ).blocking_rows
        == 1
    )
    assert partitions[BLOCKING_ROWS] == 6


def test_standalone_checks_scale_shuffle_partitions(session, partitions, tmp_path):
    txn = Warehouse(session, tmp_path).draft()
    numbers_df = txn.replace("numbers", session.range(600).selectExpr("id % 599 as id"))
    assert run_checks(
        txn, {"numbers": numbers_df}, [unique("numbers.id")]
    ).failures == [("unique", "numbers.id", 2)]
    assert partitions[CHECK_FAILURES] == 6


def test_point_in_time_mart_sample_scales_shuffle_partitions(
    session, partitions, tmp_path
):
    make_landing_df(session, make_landing_rows(day=INSERTS)).write.parquet(
        str(tmp_path / "order_changes.parquet")
    )
    assert (
        publish.sample_every_layer(session, str(tmp_path))
        .where("layer = 'dm_order_as_of'")
        .count()
        == 120
    )
    assert partitions["sample_dm_order_as_of"] == 6


def test_order_state_backfill_scales_shuffle_partitions(session, partitions, tmp_path):
    version = backfill(
        make_landing_df(session, make_landing_rows(day=INSERTS)),
        ORDER_STATE_CONSUMER,
        Warehouse(session, tmp_path),
    )
    assert (version.row_count("order_state"), partitions["order_state"]) == (600, 6)


def test_order_history_backfill_scales_shuffle_partitions(
    session, partitions, tmp_path
):
    version = backfill(
        make_landing_df(session, make_landing_rows(day=INSERTS)),
        HISTORY_CONSUMER,
        Warehouse(session, tmp_path),
    )
    assert (version.row_count(ORDER_HISTORY), partitions[ORDER_HISTORY]) == (600, 6)
