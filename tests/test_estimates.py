"""Compare approximate results with exact values and evaluate models on held-out data."""

import math
import random
from collections import Counter, defaultdict
from datetime import timedelta
from decimal import Decimal

import pytest
from pyspark.sql.functions import split

from changefold.jobs import estimates as jobs
from changefold.learning import deletion, forecast, outliers
from changefold.plans import estimates
from changefold.session import create_local_df
from changefold.sinks.warehouse import Warehouse
from changefold.workflows.summaries import sketch_new_files
from tests import plain
from tests.comparing import assert_rows, to_multiset, column, run_sql
from tests.feeds import (
    START,
    Change,
    make_edge_case_inputs,
    change,
    make_landing_rows,
    make_landing_df,
    write_inputs,
)


@pytest.fixture(scope="module", params=["sample", "awkward"])
def inputs(request, new_session, data_root, tmp_path_factory):
    """Return a Spark session and a directory of input tables."""
    if request.param == "sample":
        return new_session(), str(data_root / "sf0.01")
    session = new_session(as_if_large=True)
    return session, write_inputs(
        session, tmp_path_factory.mktemp("awkward"), make_edge_case_inputs(seed=12)
    )


@pytest.fixture(scope="module")
def landing(inputs):
    return [
        Change(**row) for row in run_sql(inputs[1], "from order_changes").to_pylist()
    ]


def roc_area(labels, scores):
    """Compute ROC AUC: the probability that a deleted order outscores a non-deleted one, with ties counting half."""
    positives = [score for score, label in zip(scores, labels, strict=True) if label]
    negatives = [
        score for score, label in zip(scores, labels, strict=True) if not label
    ]
    return sum(
        (pos > neg) + (pos == neg) / 2 for pos in positives for neg in negatives
    ) / (len(positives) * len(negatives))


def test_distinct_counts_are_within_five_percent(inputs, landing):
    rows = jobs.approx_distinct_by_batch(*inputs).collect()
    assert {row.source_file: row.landed_rows for row in rows} == Counter(
        row.source_file for row in landing
    )
    for row in rows:
        cumulative = [
            record for record in landing if record.source_file <= row.source_file
        ]
        scopes = {
            "so_far": cumulative,
            "in_batch": [
                record for record in cumulative if record.source_file == row.source_file
            ],
        }
        for scope, records in scopes.items():
            for name, field in (("orders", "order_id"), ("customers", "customer_id")):
                exact = len({getattr(record, field) for record in records} - {None})
                assert row[f"{name}_{scope}"] == pytest.approx(exact, rel=0.05, abs=2)


def test_sketches_new_files_incrementally(spark, warehouse):
    old_rows = make_landing_rows(a=[change(1, "I", 10), change(2, "I", 20)])
    new_rows = make_landing_rows(
        b=[change(3, "U", 20), change(4, "I", 30)], c=[change(5, "U", None)]
    )
    for rows in (old_rows, new_rows, old_rows + new_rows):
        sketches = sketch_new_files(warehouse, make_landing_df(spark, rows))
    actual = estimates.estimate_distinct_ids(sketches).select(
        "source_file", "orders_in_batch", "orders_so_far"
    )
    assert_rows(actual, [("a", 2, 2), ("b", 2, 3), ("c", 0, 3)])


def test_quantiles_are_observed_amounts_within_rank_tolerance(inputs, landing):
    amounts = defaultdict(list)
    valid_changes = [
        row
        for row in plain.applied(landing)
        if row.tx_seq is not None and row.order_id is not None
    ]
    for _, _, status, amount, _, _, is_deleted, _ in plain.compute_order_states(
        valid_changes
    ):
        if is_deleted is False and amount is not None:
            amounts[status].append(amount)

    rows = jobs.approx_amount_quantiles(*inputs).collect()
    assert {row.status: row.order_count for row in rows} == {
        status: len(values) for status, values in amounts.items()
    }
    for row in rows:
        for estimate, quantile in ((row.p50, 0.5), (row.p90, 0.9), (row.p99, 0.99)):
            assert estimate in amounts[row.status]
            assert (
                sum(amount < estimate for amount in amounts[row.status])
                <= (quantile + 0.005) * row.order_count
            )
            assert (
                sum(amount <= estimate for amount in amounts[row.status])
                >= (quantile - 0.005) * row.order_count
            )


def test_reports_all_hot_keys_and_no_infrequent_keys(inputs, landing):
    keys = [
        key
        for row in landing
        for key in (("order", row.order_id), ("customer", row.customer_id))
    ]
    exact_counts = Counter(key for key in keys if key[1] is not None)
    total = len(landing)
    reported = {
        (row.key_kind, row.key_value): row
        for row in jobs.approx_hot_orders(*inputs).collect()
    }
    assert (
        set()
        < {key for key, count in exact_counts.items() if count >= 0.01 * total}
        <= set(reported)
    )
    for key, row in reported.items():
        assert exact_counts[key] >= 0.005 * total
        assert (row.estimated_rows, row.total_rows) == (
            pytest.approx(exact_counts[key], abs=0.005 * total),
            total,
        )


def test_sequence_filter_has_no_false_negatives_and_few_false_positives(
    inputs, landing
):
    published = set(
        run_sql(inputs[1], "select tx_seq from stored_changes")["tx_seq"].to_pylist()
    )
    rows = jobs.approx_seen_sequence_filter(*inputs).collect()
    assert len(rows) == sum(row.tx_seq is not None for row in landing)
    assert all(row.maybe_published for row in rows if row.tx_seq in published)
    unpublished = {
        row.tx_seq: row.maybe_published for row in rows if row.tx_seq not in published
    }
    assert sum(unpublished.values()) <= max(0.01 * len(unpublished), 5)


def test_deletion_model_beats_base_rate_and_amount_baselines_on_holdout(
    spark, data_root, warehouse
):
    data_dir = str(data_root / "sf0.01")
    scored = jobs.predict_order_deletion(spark, data_dir, warehouse.root)
    labelled_inserts = deletion.get_labelled_inserts(
        spark.read.parquet(f"{data_dir}/order_changes.parquet")
    )
    rows = scored.join(labelled_inserts.drop("was_deleted"), "order_id").collect()
    assert len(rows) == labelled_inserts.where("order_id % 5 = 0").count()

    labels = [row.was_deleted for row in rows]
    probabilities = [row.delete_probability for row in rows]
    auc = roc_area(labels, probabilities)
    assert auc >= roc_area(
        labels, [-math.inf if row.amount is None else float(row.amount) for row in rows]
    )
    log_loss = -sum(
        math.log(p if deleted else 1 - p)
        for p, deleted in zip(probabilities, labels, strict=True)
    ) / len(rows)
    metrics = warehouse.read("deletion_model_quality").first()
    assert (metrics.log_loss, metrics.roc_area) == (
        pytest.approx(log_loss),
        pytest.approx(auc, abs=1e-3),
    )
    assert metrics.log_loss < metrics.baseline_log_loss

    null_features_df = make_landing_df(spark, [Change("later", 1, "I", *[None] * 6)])
    assert (
        0
        < deletion.DeletionModel.load(warehouse.live())
        .score(null_features_df)
        .first()
        .delete_probability
        < 1
    )


def test_deletion_model_learns_from_amount_feature(spark):
    rng = random.Random(3)
    amounts = [rng.randint(10_000, 500_000) for _ in range(3000)]
    rows = [
        (n, n, Decimal(amount), START, rng.random() < amount / 600_000)
        for n, amount in enumerate(amounts)
    ]
    schema = "order_id long, customer_id long, amount decimal(10,2), changed_at timestamp_ntz, was_deleted boolean"
    orders = create_local_df(spark, rows, schema)
    scored = (
        deletion.DeletionModel.fit(orders.where("order_id >= 600"))
        .score(orders.where("order_id < 600"))
        .collect()
    )
    labels = [row.was_deleted for row in scored]
    amount_auc = roc_area(labels, [row.amount for row in scored])
    assert (
        roc_area(labels, [row.delete_probability for row in scored])
        > amount_auc - 0.005
        > 0.7
    )


def test_deletion_model_handles_single_class_training_data(spark):
    orders = deletion.get_labelled_inserts(
        make_landing_df(
            spark, make_landing_rows(a=[change(n, "I", n) for n in range(9)])
        )
    )
    probabilities = column(
        deletion.DeletionModel.fit(orders).score(orders), "delete_probability"
    )
    assert probabilities == pytest.approx([0.05] * 9)


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_forecast_beats_seasonal_naive_baseline(spark, data_root, tmp_path, scale):
    rows = jobs.forecast_hourly_changes(
        spark, str(data_root / scale), str(tmp_path)
    ).collect()
    sql = """select date_trunc('hour', changed_at)
             from (select distinct on (tx_seq) * from order_changes order by tx_seq, source_file, row_num)"""
    hourly_counts = to_multiset(run_sql(data_root / scale, sql))
    assert len(rows) == 168
    assert all(row.actual_changes == hourly_counts[(row.hour_start,)] for row in rows)

    mae = sum(abs(row.forecast_changes - row.actual_changes) for row in rows) / 168
    naive_mae = (
        sum(
            abs(
                hourly_counts[(row.hour_start - timedelta(weeks=1),)]
                - row.actual_changes
            )
            for row in rows
        )
        / 168
    )
    assert mae < naive_mae
    assert tuple(
        Warehouse(spark, tmp_path).read("forecast_errors").first()
    ) == pytest.approx((mae, naive_mae))


def test_forecast_ignores_outlier_day_and_holdout_week(spark):
    def baseline_volume(hour):
        return (1 + hour % 24) * (3 if hour // 24 % 7 < 5 else 1)

    def observed_volume(hour):
        return baseline_volume(hour) * (9 if hour // 24 == 16 or hour >= 504 else 1)

    counts = [
        (START + timedelta(hours=hour), observed_volume(hour)) for hour in range(672)
    ]
    forecast_df = forecast.forecast_week(
        create_local_df(spark, counts, "hour_start timestamp_ntz, changes long"),
        held_out=True,
    )
    predicted = [
        row.forecast_changes for row in forecast_df.orderBy("hour_start").collect()
    ]
    assert predicted == pytest.approx(
        [baseline_volume(hour) for hour in range(504, 672)]
    )


def evenings_at_weekends(hour):
    peak_hours = range(9, 17) if hour // 24 % 7 < 5 else range(18, 23)
    return 20 if hour % 24 in peak_hours else 2


@pytest.mark.parametrize(
    ("volume", "weeks", "method"),
    [
        (evenings_at_weekends, 4, "weekly_shape"),
        (lambda hour: 3 ** (hour // 168), 5, "daily_shape"),
        (lambda hour: 50 if hour // 168 in (6, 7) else 5, 10, "daily_shape"),
        (
            lambda hour: evenings_at_weekends(hour + 5 * (hour >= 3 * 168)),
            6,
            "week_before",
        ),
    ],
    ids=[
        "weekend_shape",
        "threefold_growth",
        "two_odd_weeks_in_a_long_history",
        "a_new_shape",
    ],
)
def test_forecast_has_zero_error_on_regular_patterns(spark, volume, weeks, method):
    counts = [
        (START + timedelta(hours=hour), volume(hour)) for hour in range(168 * weeks)
    ]
    forecast_df = forecast.forecast_week(
        create_local_df(spark, counts, "hour_start timestamp_ntz, changes long"),
        held_out=True,
    )
    assert forecast.compute_forecast_errors(forecast_df).first().forecast_error == 0
    assert column(forecast_df, "method") == [method] * 168


def test_flags_only_injected_outlier_batches(spark):
    rng = random.Random(13)
    tx_seqs = iter(range(1_000, 100_000))

    def make_batch(size=200, ops="IUUU"):
        return [
            change(next(tx_seqs), rng.choice(ops), rng.randrange(500))
            for _ in range(size + rng.randint(-9, 9))
        ]

    files = {f"day_{day:02d}": make_batch() for day in range(15)}
    files |= {
        "day_20": make_batch(size=2000),
        "day_21": make_batch(ops="IUUD"),
        "day_22": files["day_03"],
    }
    files["day_23"] = [
        row._replace(tx_seq=tx_seq) for tx_seq, row in enumerate(make_batch())
    ]
    files["day_24"] = [row._replace(amount=None) for row in make_batch()]
    scored = outliers.score_batches(
        outliers.profile_batches(make_landing_df(spark, make_landing_rows(**files)))
    )
    flagged = dict(
        scored.where("is_unusual")
        .select("source_file", split("unusual_traits", ","))
        .collect()
    )
    expected_features = [
        "size",
        "delete_share",
        "redelivered_share",
        "late_share",
        "null_share",
    ]
    assert sorted(flagged) == [f"day_{day}" for day in range(20, 25)]
    assert all(
        feature in flagged[name]
        for name, feature in zip(sorted(flagged), expected_features, strict=True)
    )
