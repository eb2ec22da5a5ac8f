"""Check each job's output against hand-calculated results for a small synthetic change feed.

Order 10 is paid, then gets a no-op update with an earlier timestamp. Order 20 is deleted, then
updated and reassigned to another customer. Order 30 arrives one file late. Changes 1 and 3 are redelivered, and
change 7 has a conflicting duplicate marked as a delete.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date
from decimal import Decimal

import pytest

from changefold.jobs.catalog import get_all_jobs
from changefold.schema import DIM_ORDER, MODELS, OPEN_ORDERS
from tests.comparing import assert_rows
from tests.feeds import (
    START,
    as_csv,
    change,
    make_landing_rows,
    at_minute,
    write_inputs,
)

FEED = {
    "a": [
        change(1, "I", 10, "pending", "10.00", customer_id=1, at=0),
        change(2, "I", 20, "pending", "50.00", customer_id=2, at=10),
        change(3, "U", 10, "paid", "10.00", customer_id=1, at=60),
    ],
    "b": [
        change(3, "U", 10, "paid", "10.00", customer_id=1, at=60),
        change(4, "D", 20, "pending", "50.00", customer_id=2, at=1440),
        change(6, "U", 10, "paid", "10.00", customer_id=1, at=30),
    ],
    "c": [
        change(5, "I", 30, "pending", "5.00", customer_id=3, at=1500),
        change(7, "U", 20, "paid", "77.70", customer_id=3, at=5760),
        change(7, "D", 20, "paid", "77.70", customer_id=3, at=5760),
        change(1, "I", 10, "pending", "10.00", customer_id=1, at=0),
    ],
}
PENDING_CHANGES = [
    FEED["a"][2],
    FEED["c"][0],
    FEED["b"][1],
    FEED["b"][1],
    change(8, None, 10),
]
INCOMING_FILES = {
    "a.csv": FEED["a"],
    "b.csv": PENDING_CHANGES,
    "c.csv": FEED["c"],
    "d.csv": FEED["a"],
    "e.tmp": FEED["a"],
}
INPUTS = {
    "order_changes": make_landing_rows(**FEED),
    "change_files": [
        (name, START, as_csv(changes)) for name, changes in INCOMING_FILES.items()
    ]
    + [("f.part", START, "")],
    "load_ledger": [("c", 1), ("gone", 2), ("a", 5)],
    "asof_requests": [(1, 10, 5), (2, 20, 4), (3, 30, 4), (4, 20, None), (5, 20, 99)],
    "stored_orders": [
        (10, 1, "paid", Decimal(10), at_minute(30), 6, False, None, START),
        (30, 3, "paid", Decimal(5), at_minute(30), 9, True, at_minute(30), START),
        (40, 1, "paid", Decimal(1), at_minute(30), 0, False, None, START),
    ],
    "model_audit": [
        *((model, 5, "whole", at_minute(0)) for model in MODELS),
        (DIM_ORDER, 4, "broken", at_minute(1)),
        (OPEN_ORDERS, 3, "broken", at_minute(1)),
        (DIM_ORDER, 0, "reset", at_minute(1)),
    ],
    "run_log": [
        (9, at_minute(0), "load_next", "a", 38, 0, 2, 2, 0, 3, 0),
        (2, at_minute(1), "load_next", "b", 37, 1, None, None, None, None, None),
        (3, at_minute(1), "load_next", "b", 38, 0, 3, 2, 1, 5, 1),
        (4, at_minute(2), "reset", None, 38, 0, 0, 0, 0, 0, 0),
        (5, at_minute(3), "load_next", "a", 38, 0, 2, 2, 0, 3, None),
    ],
}

# Maps each job to the columns to compare and the expected rows.
EXPECTED_RESULTS = {
    "order_timeline": (
        "order_id step tx_seq after_delete is_current",
        [
            (10, 1, 1, False, False),
            (10, 2, 3, False, False),
            (10, 3, 6, False, True),
            (20, 1, 2, False, False),
            (20, 2, 4, False, False),
            (20, 3, 7, True, True),
            (30, 1, 5, False, True),
        ],
    ),
    "noop_updates": ("*", [(6, 10, 3, at_minute(30), "b")]),
    "column_level_changes": (
        "*",
        [
            (3, 10, "status", "pending", "paid"),
            (7, 20, "customer_id", "2", "3"),
            (7, 20, "status", "pending", "paid"),
            (7, 20, "amount", "50.00", "77.70"),
        ],
    ),
    "order_history_intervals": (
        "order_id version_no is_deleted valid_from_seq valid_to_seq change_count is_current",
        [
            (10, 1, False, 1, 3, 1, False),
            (10, 2, False, 3, None, 2, True),
            (20, 1, False, 2, 4, 1, False),
            (20, 2, True, 4, 7, 1, False),
            (20, 3, True, 7, None, 1, True),
            (30, 1, False, 5, None, 1, True),
        ],
    ),
    "point_in_time_lookup": (
        "request_id found matched_tx_seq status is_deleted",
        [
            (1, True, 3, "paid", False),
            (2, True, 4, "pending", True),
            (3, False, None, None, None),
            (4, False, None, None, None),
            (5, True, 7, "paid", True),
        ],
    ),
    "clock_regressions": ("*", [(6, 10, at_minute(30), at_minute(60), 1800, True)]),
    "lifecycle_anomalies": ("*", [(7, "change_after_delete", 20, "U", "c")]),
    "post_delete_overwrites": (
        "*",
        [(20, 4, 7, 1, "pending", 50, "paid", Decimal("77.70"), True)],
    ),
    "status_transitions": ("*", [("pending", "paid", 2, 2, 174_300, 174_300)]),
    "open_order_aging": ("*", [(10, 1, "paid", 10, at_minute(60), 95)]),
    "daily_amount_movements": (
        "*",
        [
            (date(2025, 3, 1), 60, 0, 60, 60),
            (date(2025, 3, 2), 5, -50, -45, 15),
            (date(2025, 3, 5), 0, 0, 0, 15),
        ],
    ),
    "batch_offsets": (
        "*",
        [
            ("a", 3, 1, 3, 3, 0, None),
            ("b", 2, 4, 6, 6, 0, None),
            ("c", 2, 5, 7, 7, 1, 1),
        ],
    ),
    "batch_net_changes": (
        "batch order_id change_kind old_status status is_deleted",
        [
            ("a", 10, "added", None, "paid", False),
            ("a", 20, "added", None, "pending", False),
            ("b", 20, "deleted", "pending", "pending", True),
            ("c", 20, "updated", "pending", "paid", True),
            ("c", 30, "added", None, "pending", False),
        ],
    ),
    "orders_touched_by_batch": (
        "*",
        [(10, 6, "b", False), (20, 7, "c", True), (30, 5, "c", True)],
    ),
    "open_book_by_batch": (
        "*",
        [
            ("a", "paid", 3, 1, 10),
            ("a", "pending", 3, 1, 50),
            ("b", "paid", 6, 1, 10),
            ("b", "pending", 6, 1, 5),
            ("c", "paid", 7, 1, 10),
            ("c", "pending", 7, 1, 5),
        ],
    ),
    "as_of_restatements": (
        "*",
        [("b", 30, False, None, None, None, "pending", 5, False)],
    ),
    "audit_trail_by_load": (
        "*",
        [
            (batch, model, row_count)
            for batch, row_counts in {
                "a": (2, 2, 3, 2, 2),
                "b": (2, 2, 5, 1, 4),
                "c": (3, 3, 7, 2, 8),
            }.items()
            for model, row_count in zip(MODELS, row_counts, strict=True)
        ],
    ),
    "feed_summary": ("*", [(3, 2, 1, 7, 2)]),
    "classify_deliveries": (
        "record_key delivery_rank applied_record_key outcome",
        [
            *(
                (key, 1, key, "applied")
                for key in ("a:1", "a:2", "a:3", "b:2", "b:3", "c:1", "c:2")
            ),
            ("b:1", 2, "a:3", "redelivered"),
            ("c:3", 2, "c:2", "repeat"),
            ("c:4", 2, "a:1", "redelivered"),
        ],
    ),
    "conflicting_redeliveries": ("*", [("c", 3, 7, "c", 2, "op", True)]),
    "redelivery_delays": ("*", [(1, 1, 0.5), (2, 1, 1.0)]),
    "order_funnel_by_day": (
        "*",
        [(date(2025, 3, 1), 2, 60, 2, 0, 0, 1), (date(2025, 3, 2), 1, 5, 0, 0, 0, 0)],
    ),
    "customer_order_summary": (
        "*",
        [
            (1, 1, 1, 0, 10, at_minute(30), 1),
            (2, 0, 0, 0, 0, None, 3),
            (3, 2, 1, 1, 5, at_minute(5760), 2),
        ],
    ),
    "apply_changes_composite_key": (
        "customer_id order_id latest_tx_seq is_deleted deleted_at",
        [
            (1, 10, 6, False, None),
            (2, 20, 4, True, at_minute(1440)),
            (3, 20, 7, False, None),
            (3, 30, 5, False, None),
        ],
    ),
    "upsert_dry_run": (
        "*",
        [
            (10, "same_values", 1, False, False),
            (20, "insert", 0, False, False),
            (30, "replace", 1, True, True),
            (40, "keep", 1, False, False),
        ],
    ),
    "preview_next_file": (
        "row_num effect",
        [
            (1, "redelivered"),
            (2, "replaces"),
            (3, "new"),
            (4, "repeat"),
            (5, "quarantined"),
        ],
    ),
    "run_history_with_outcomes": (
        "*",
        [
            (1, "c", 2, 1, 1, 0, 0, 3, 3),
            (2, "gone", 0, 0, 0, 0, 0, 3, 3),
            (3, "a", 2, 1, 0, 0, 0, 5, 3),
        ],
    ),
    "audit_and_export_every_run": (
        "*",
        [
            (run_no, model, row_count, row_count)
            for run_no, row_counts in enumerate(
                [(3, 3, 5, 3, 5), (3, 3, 6, 2, 8), (3, 3, 6, 2, 8)], start=1
            )
            for model, row_count in zip(MODELS, row_counts, strict=True)
        ],
    ),
    "check_folder_against_ledger": (
        "*",
        [
            ("d.csv", "resent", "a.csv", None),
            ("e.tmp", "never_picked_up", None, None),
            ("f.part", "never_picked_up", None, None),
            ("gone.csv", "missing_file", None, 2),
        ],
    ),
    "recent_audit_rows": (
        "recency invocation_id model_name",
        [
            (1, "broken", DIM_ORDER),
            (2, "broken", OPEN_ORDERS),
            (3, "reset", DIM_ORDER),
            *(
                (recency, "whole", model)
                for recency, model in enumerate(sorted(MODELS), start=4)
            ),
        ],
    ),
    "run_deltas": (
        "*",
        [
            (9, at_minute(0), "a", None, 2, 0, 0),
            (3, at_minute(1), "b", 9, 1, 1, 1),
            (5, at_minute(3), "a", 4, 2, 0, 0),
        ],
    ),
    "audit_row_count_drift": (
        "model_name invocation_id previous_count row_delta shrank build_complete",
        [
            *((model, "whole", None, None, False, True) for model in MODELS),
            (DIM_ORDER, "broken", 5, -1, True, False),
            (OPEN_ORDERS, "broken", 5, -2, False, False),
            (DIM_ORDER, "reset", 4, -4, False, False),
        ],
    ),
}


@pytest.fixture(scope="module")
def results(request, spark, new_session, tmp_path_factory):
    """Run the selected jobs concurrently and yield their futures, keyed by job name."""
    data_dir = write_inputs(spark, tmp_path_factory.mktemp("worked"), INPUTS)

    def run_job(name):
        return (
            get_all_jobs()[name](new_session(), data_dir)
            .select(EXPECTED_RESULTS[name][0].split())
            .toArrow()
        )

    selected_jobs = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    with ThreadPoolExecutor(6) as pool:
        yield {name: pool.submit(run_job, name) for name in sorted(selected_jobs)}


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_job_output_matches_expected_rows(results, name):
    assert_rows(results[name].result(), EXPECTED_RESULTS[name][1])
