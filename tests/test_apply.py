"""Core CDC rules: deduplication keeps the earliest landed row, the last write wins, and deletes are permanent."""

from decimal import Decimal

from hypothesis import given, settings
from hypothesis import strategies as st

from changefold import apply_changes, current_state, upsert
from changefold.plans import log, models, runs, stored
from changefold.session import create_local_df
from tests import plain
from tests.comparing import assert_rows, to_multiset, column
from tests.feeds import (
    make_edge_case_landing,
    change,
    make_landing_rows,
    make_landing_df,
    at_minute,
)

CHANGES = st.builds(
    change,
    tx_seq=st.none() | st.integers(-2, 8),
    op=st.sampled_from(["I", "U", "D", "d", None]),
    order_id=st.none() | st.integers(1, 3),
    status=st.sampled_from(["pending", "paid", None]),
    at=st.integers(0, 5),
)


def states_of(spark, rows):
    return models.build_order_states(
        log.deduplicate_changes(make_landing_df(spark, rows))
    )


@settings(max_examples=25, deadline=None, derandomize=True, database=None)
@given(
    files=st.dictionaries(
        st.sampled_from(["feed_10", "feed_7", "Z", "é"]), st.lists(CHANGES, max_size=8)
    )
)
def test_order_states_match_python_reference(spark, files):
    rows = make_landing_rows(**files)
    assert_rows(states_of(spark, rows), plain.compute_order_states(plain.applied(rows)))


def test_deduplication_keeps_entire_first_row_by_file_byte_order_then_row_num(spark):
    rows = make_landing_rows(
        feed_7=[change(1, "D", 10)],
        feed_10=[change(1, "U", 20, None), change(1, "U", 30, "paid")],
    )
    staged_df = log.stage_landing(log.deduplicate_changes(make_landing_df(spark, rows)))
    assert_rows(
        staged_df.select("record_key", "op", "order_id", "status"),
        [("feed_10:1", "U", 20, None)],
    )


def test_update_after_delete_sets_values_but_keeps_delete_flag(spark):
    deletes = [change(2, "D", 10, at=9), change(3, "D", 10, at=4)]
    rows = make_landing_rows(
        a=[change(1, "I", 10), *deletes, change(4, "U", 10, "paid")]
    )
    assert_rows(
        states_of(spark, rows),
        [(10, 1, "paid", Decimal(10), at_minute(4), 4, True, at_minute(4))],
    )


def test_changes_apply_by_sequence_not_timestamp_or_arrival_order(spark):
    rows = make_landing_rows(
        a=[change(9, "U", 10, "shipped", at=1)], b=[change(2, "U", 10, "paid", at=50)]
    )
    assert column(states_of(spark, rows), "status") == ["shipped"]


def test_open_orders_require_non_null_op_and_no_applied_delete(spark):
    rows = make_landing_rows(
        a=[change(1, None, 10), change(2, "U", 20, "cancelled"), change(3, "D", 30)],
        b=[change(2, "D", 20)],
    )
    assert column(models.get_open_orders(states_of(spark, rows)), "order_id") == [20]


def test_current_state_supports_custom_columns(spark):
    rows = [
        ("eu", 1, 5, "D", 50),
        ("eu", 1, 6, "U", 60),
        ("us", 1, 7, "I", 70),
        ("us", 1, 7, "D", 71),
    ]
    changes = create_local_df(
        spark, rows, "region string, sku int, lsn int, action string, seen int"
    )
    states = current_state(
        changes, ["region", "sku"], "lsn", op="action", time="seen", first_by=["seen"]
    )
    assert states.columns == [
        "region",
        "sku",
        "latest_lsn",
        "action",
        "seen",
        "is_deleted",
        "deleted_at",
    ]
    assert_rows(
        states, [("eu", 1, 6, "U", 60, True, 50), ("us", 1, 7, "I", 70, False, None)]
    )


def test_apply_changes_supports_non_orderable_value_columns(spark):
    changes = spark.range(3).selectExpr(
        "1 as sku", "id", "'U' as op", "id as changed_at", "map('size', id) as traits"
    )
    assert apply_changes(changes, ["sku"], "id").first().traits == {"size": 2}


def test_compaction_preserves_state_and_is_idempotent(spark):
    rows = make_edge_case_landing(seed=5)
    landing = make_landing_df(spark, rows)
    compacted = log.compact_changes(landing)
    assert compacted.count() < len(plain.applied(rows)) / 2
    assert to_multiset(models.build_order_states(compacted)) == to_multiset(
        models.build_order_states(log.get_valid_changes(landing))
    )
    assert to_multiset(log.compact_changes(compacted)) == to_multiset(compacted)


def test_point_in_time_preview_yields_same_sample_as_full_mart(spark):
    early_files = {
        "a": [change(1, "I", None)],
        "b": [change(2, "I", 10)],
        "c": [change(4, "I", 20)],
    }
    changes = make_landing_df(
        spark,
        make_landing_rows(
            **early_files, d=[change(3, "D", 10)], e=[change(9, "U", 20)]
        ),
    )
    full_df = models.build_order_as_of(changes)
    preview_df = models.preview_order_as_of(changes, 2)
    assert to_multiset(runs.sample(preview_df, 2)) == to_multiset(
        runs.sample(full_df, 2)
    )


def test_upsert_orders_preserves_existing_delete_and_is_idempotent(spark):
    existing_states = states_of(
        spark, make_landing_rows(a=[change(1, "D", 10), change(8, "U", 20, "shipped")])
    )
    new_changes = make_landing_df(
        spark,
        make_landing_rows(b=[change(5, "U", 10, "paid"), change(6, "U", 20, "paid")]),
    )
    merged = stored.upsert_orders(existing_states, new_changes)
    assert_rows(
        merged.select("order_id", "status", "is_deleted"),
        [(10, "paid", True), (20, "shipped", False)],
    )
    assert to_multiset(stored.upsert_orders(merged, new_changes)) == to_multiset(merged)


def test_upsert_replaces_all_rows_per_key_and_is_null_safe(spark):
    target_df = create_local_df(
        spark,
        [(1, "a"), (1, "b"), (2, "c"), (2, "c"), (None, "d")],
        "id int, value string",
    )
    updates_df = create_local_df(
        spark, [(1, "x"), (3, "y"), (None, "z")], target_df.schema
    )
    assert_rows(
        upsert(target_df, updates_df, ["id"]),
        [(1, "x"), (2, "c"), (2, "c"), (3, "y"), (None, "z")],
    )
