"""Test the physical plan properties that the jobs need in order to scale."""

import re

import pytest

from changefold.jobs import analysis, feed, publish, state
from changefold.operators.as_of import BatchCutoffs
from changefold.operators.bloom import BloomFilter
from changefold.operators.keyed import broadcast_if_small
from changefold.operators.lookup import BatchKeyFilter
from changefold.plans import batches, files, log, models
from changefold.session import MAX_BROADCAST_BYTES, MAX_BROADCAST_ROWS, checkpoint
from changefold.sinks.warehouse import Warehouse
from changefold.sources.tables import read_change_files, read_landing, read_table
from tests.comparing import column
from tests.feeds import change, make_landing_rows, make_landing_df


@pytest.fixture
def plan_of(capsys):
    def capture_plan(df):
        df.explain("formatted")
        return capsys.readouterr().out

    return capture_plan


@pytest.fixture
def sample(data_root):
    return str(data_root / "sf0.001")


def shuffle_keys(plan):
    """Return the first partitioning key of each hash shuffle, ordered from the scan upwards."""
    return re.findall(r"Arguments: hashpartitioning\((?:coalesce\()?(\w+)", plan)


def test_current_state_uses_two_shuffles_with_map_side_reduction(
    spark, sample, plan_of
):
    plan = plan_of(
        models.build_order_states(log.deduplicate_changes(read_landing(spark, sample)))
    )
    assert shuffle_keys(plan) == ["tx_seq", "order_id"]
    assert "row_number(), 1, Partial" in plan
    assert "partial_max" in plan


def test_job_prunes_columns_and_pushes_down_filters(spark, sample, plan_of):
    plan = plan_of(analysis.clock_regressions(spark, sample))
    assert "PushedFilters: [IsNotNull(tx_seq)]" in plan
    [schema] = re.findall(r"ReadSchema: struct<(.*)>", plan)
    assert re.findall(r"(\w+):", schema) == [
        "source_file",
        "row_num",
        "order_id",
        "changed_at",
        "tx_seq",
    ]


@pytest.mark.parametrize(
    "job",
    [
        state.order_as_of_batch,
        analysis.point_in_time_lookup,
        feed.open_book_by_batch,
        feed.as_of_restatements,
    ],
)
def test_point_in_time_jobs_avoid_range_joins_and_python_udfs(
    spark, sample, plan_of, job
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython", plan_of(job(spark, sample))
    )


def test_stored_point_in_time_mart_is_read_without_shuffle(spark, sample, plan_of):
    assert shuffle_keys(plan_of(state.order_as_of_batch(spark, sample))) == []


def test_table_above_threshold_is_not_broadcast(new_session, plan_of):
    session = new_session(as_if_large=True)
    for row_count, expected in ((2, True), (3, False)):
        joined_df = session.range(9).join(
            broadcast_if_small(session.range(row_count), row_count), "id"
        )
        assert ("BroadcastHashJoin" in plan_of(joined_df)) is expected


def test_batch_above_broadcast_row_limit_does_not_shuffle_stored_table(
    new_session, tmp_path, plan_of
):
    session = new_session(as_if_large=True)
    session.conf.set(MAX_BROADCAST_ROWS, "100")
    warehouse = Warehouse(session, tmp_path)
    warehouse.save("log", session.range(20_000))
    matched_df = warehouse.live().read(
        "log", BatchKeyFilter(session.range(10_000, 15_000, 2), "id").rows_of
    )
    assert matched_df.count() == 2_500
    assert "BroadcastHashJoin" in plan_of(matched_df)
    assert "SortMergeJoin" not in plan_of(matched_df)


def test_build_totals_do_not_explode_point_in_time_mart(spark, sample, plan_of):
    assert "Generate" not in plan_of(publish.build_warehouse(spark, sample))


def test_preview_shuffles_only_duplicates_of_incoming_changes(spark, sample, plan_of):
    ledger_df = read_table(spark, sample, "load_ledger")
    incoming_seqs_df = spark.range(9).toDF("tx_seq")
    plan = plan_of(
        files.find_applied_files(
            read_change_files(spark, sample), ledger_df, incoming_seqs_df
        )
    )
    assert shuffle_keys(plan) == ["_groupingexpression", "tx_seq"]


def test_audit_backfill_expands_only_late_arriving_changes(spark, monkeypatch):
    changes_by_file = {
        f"file_{index:03}": [change(10 * index, "I", index)] for index in range(300)
    }
    changes_by_file["file_299"].append(change(2965, "I", 1000))
    original_expand = BatchCutoffs.expand
    expanded_dfs = []
    monkeypatch.setattr(
        BatchCutoffs,
        "expand",
        lambda *args: expanded_dfs.append(original_expand(*args)) or expanded_dfs[-1],
    )
    row_counts_df = batches.count_model_rows_by_load(
        make_landing_df(spark, make_landing_rows(**changes_by_file))
    )
    assert [df.count() for df in expanded_dfs] == [2]
    assert column(row_counts_df.where("model_name = 'dm_order_as_of'"), "row_count")[
        -2:
    ] == [299 * 150, 301 * 150 + 3]


def test_large_bloom_filter_broadcasts_only_probed_ranges(new_session, plan_of):
    session = new_session(as_if_large=True)
    session.conf.set(MAX_BROADCAST_BYTES, "50000")
    bloom = BloomFilter(
        checkpoint(BloomFilter.build(session.range(0, 2_000_000, 10), "id").ranges)
    )
    recent_df = session.range(1_990_000, 2_010_000)
    scattered_df = session.range(0, 2_000_000, 1000)
    assert shuffle_keys(plan_of(bloom.screen(recent_df, "id", "maybe"))) == []
    assert "Broadcast" not in plan_of(bloom.screen(scattered_df, "id", "maybe"))


def test_scan_filter_for_scattered_keys_is_small_enough_for_codegen(spark, plan_of):
    matched_df = BatchKeyFilter(spark.range(0, 100 << 21, 1 << 21), "id").rows_of(
        spark.range(0, 100 << 21, 1 << 20)
    )
    assert matched_df.count() == 100
    assert 0 < plan_of(matched_df).count(">=") <= 8
