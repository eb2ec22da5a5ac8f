"""Test that every data quality check passes on valid tables and fails on synthetic invalid data."""

import json
import re
from collections import Counter

import pytest
from pyspark.sql.functions import count, lit, localtimestamp

from changefold.plans import log, models
from changefold.quality import checks, rules
from changefold.quality.suite import (
    BUILD_CHECKS,
    Check,
    accepted_values,
    find_failures,
    build_layers,
    run_checks,
)
from changefold.schema import CHECK_FAILURES, LANDING_COLUMNS
from changefold.session import checkpoint, create_local_df
from tests.comparing import assert_rows
from tests.feeds import (
    SAMPLE_FEED,
    make_edge_case_landing,
    change,
    make_landing_rows,
    make_landing_df,
)

ORDER_TARGETS = (
    "dim_order.order_id",
    "open.order_id",
    "fact.order_id",
    "open.no_deleted",
    "dim_order.no_resurrection",
)
ORDER_CHECKS = [
    check for check in BUILD_CHECKS if check.query and check.target in ORDER_TARGETS
]


@pytest.fixture(scope="module")
def sound(spark):
    landing = make_landing_df(spark, make_landing_rows(**SAMPLE_FEED))
    now = localtimestamp()
    changes = log.deduplicate_changes(landing)
    tables = (
        models.dim_order(models.build_order_states(changes), now),
        models.build_dim_customer(models.get_distinct_customers(changes), now),
        models.build_fact_order_change(changes, now),
    )
    return build_layers(landing, *map(checkpoint, tables))


def test_build_declares_38_distinct_checks():
    assert len({(check.kind, check.target) for check in BUILD_CHECKS}) == 38
    kinds = Counter(check.kind for check in BUILD_CHECKS)
    assert kinds == {
        "unique": 9,
        "not_null": 19,
        "accepted_values": 6,
        "relationships": 2,
        "rule": 2,
    }


def test_valid_layers_pass_all_checks(sound, warehouse):
    txn = warehouse.draft()
    report = run_checks(txn, sound)
    assert (report.passed, str(report), txn.row_count(CHECK_FAILURES)) == (
        True,
        "all 38 checks passed",
        0,
    )


def test_every_check_fails_on_invalid_data_and_stores_failing_rows(sound, warehouse):
    overrides_by_layer = {
        "fact": {"order_id": 404},
        "dim_order": {"customer_id": 404, "is_deleted": False},
        "open": {"order_id": 20},
    }

    def add_invalid_rows(layer, df):
        invalid_values = {"op": "X", "status": "Paid"} | overrides_by_layer.get(
            layer, {}
        )
        invalid_df = df.withColumns(
            {
                name: lit(value)
                for name, value in invalid_values.items()
                if name in df.columns
            }
        )
        null_df = df.limit(1).select(*(lit(None).alias(name) for name in df.columns))
        return checkpoint(df.union(invalid_df).union(null_df))

    txn = warehouse.draft()
    report = run_checks(
        txn, {layer: add_invalid_rows(layer, df) for layer, df in sound.items()}
    )
    assert report.failures == list(report.results)
    stored_failures = (
        txn.read(CHECK_FAILURES)
        .where("check_kind = 'relationships' and target = 'fact.order_id'")
        .collect()
    )
    assert [(json.loads(row.failure), row.failing_rows) for row in stored_failures] == [
        ({"order_id": 404}, 7)
    ]


def test_supports_custom_checks(sound, warehouse):
    custom_checks = [
        Check("rule", "fact.modest_amount", "amount > 50"),
        accepted_values("open.status", ["shipped", "it's\\"]),
    ]
    report = run_checks(warehouse.draft(), sound, custom_checks)
    assert report.failures == [
        ("rule", "fact.modest_amount", 1),
        ("accepted_values", "open.status", 1),
    ]
    with pytest.raises(ValueError, match="invoices"):
        run_checks(warehouse.draft(), sound, [Check("rule", "invoices.paid", "false")])


def test_supports_custom_query_checks(sound, warehouse):
    def find_frequently_changed_orders(layers):
        return (
            layers["fact"]
            .groupBy("order_id")
            .agg(count("*").alias("failing_rows"))
            .where("failing_rows > 2")
        )

    report = run_checks(
        warehouse.draft(),
        sound,
        [
            Check("rule", "fact.quiet", query=find_frequently_changed_orders),
            *ORDER_CHECKS,
        ],
    )
    assert report.failures == [("rule", "fact.quiet", 6)]


def test_order_checks_share_one_shuffle_and_scan_each_layer_once(sound, capsys):
    find_failures(sound, ORDER_CHECKS).explain()
    operator_counts = Counter(re.findall("Scan|Exchange|Join", capsys.readouterr().out))
    assert (len(ORDER_CHECKS), operator_counts) == (5, {"Scan": 3, "Exchange": 1})


@pytest.mark.parametrize("is_empty", [False, True])
def test_shared_aggregation_isolates_checks_on_null_duplicate_and_empty_input(
    spark, is_empty
):
    def rows_or_empty(rows):
        return [] if is_empty else rows

    states = [(1, True), (1, False)] * 2 + [
        (2, None),
        (3, False),
        (5, True),
        (None, True),
        (None, False),
    ]
    history = [
        (1, "I", 1),
        (1, "D", 7),
        (1, "D", 5),
        (1, "D", 5),
        (2, "D", 2),
        (3, "D", None),
        (5, "d", 3),
    ]
    history += [(4, None, 8), (4, "D", 9), (None, "D", 10)]
    orders = create_local_df(
        spark, rows_or_empty(states), "order_id long, is_deleted boolean"
    )
    facts = create_local_df(
        spark, rows_or_empty(history), "order_id long, op string, tx_seq long"
    )
    layers = {
        "dim_order": orders,
        "open": orders.where(models.is_open()),
        "fact": facts,
    }
    expected = [
        ("unique", "dim_order.order_id", '{"order_id":1}', 4),
        ("unique", "open.order_id", '{"order_id":1}', 2),
        ("relationships", "fact.order_id", '{"order_id":4}', 2),
        ("rule", "open.no_deleted", '{"order_id":1}', 4),
        (
            "rule",
            "dim_order.no_resurrection",
            '{"order_id":1,"first_delete_tx_seq":5}',
            6,
        ),
        (
            "rule",
            "dim_order.no_resurrection",
            '{"order_id":3,"first_delete_tx_seq":null}',
            1,
        ),
    ]
    assert_rows(find_failures(layers, ORDER_CHECKS), rows_or_empty(expected))
    assert_rows(
        checks.check_lost_deletes(facts, orders).failures(),
        rows_or_empty([(1, 6, 5), (3, 1, None)]),
    )


def test_each_landed_row_is_either_valid_or_quarantined(spark):
    rows = make_edge_case_landing(seed=7)
    landing = make_landing_df(spark, rows)
    assert_rows(
        rules.get_valid_rows(landing).union(
            rules.get_invalid_rows(landing).select(*LANDING_COLUMNS)
        ),
        rows,
    )


def test_quarantined_rows_include_reasons_and_valid_copy_flag(spark):
    rows = make_landing_rows(
        a=[change(1, " U", None), change(2, "U", 10, "PAID"), change(None, None, 10)],
        b=[change(2, "U", 10)],
    )
    invalid_df = rules.get_invalid_rows(make_landing_df(spark, rows)).select(
        "row_num", "reasons", "has_valid_copy"
    )
    assert_rows(
        invalid_df,
        [
            (1, "bad_op,null_order_id", False),
            (2, "bad_status", True),
            (3, "null_op,null_tx_seq", False),
        ],
    )
