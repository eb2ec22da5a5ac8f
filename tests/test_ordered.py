"""Test that segmented windows return the same results as native Spark windows."""

import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    first,
    lag,
    lead,
    row_number,
    spark_partition_id,
    struct,
    to_json,
)

from changefold.operators import ordered
from changefold.session import MIN_SEGMENT_ROWS, create_local_df
from tests.comparing import to_multiset


@pytest.fixture
def skewed(any_size):
    rng = random.Random(3)
    rows = [
        (
            rng.choice(["hot", None, str(rng.randint(0, 40))]),
            position or None,
            rng.choice([None, rng.randint(-9, 9)]),
        )
        for position in range(-100, 300)
    ]
    return create_local_df(any_size, rows, "key string, place int, value bigint")


@pytest.mark.parametrize("key", [["key"], []])
def test_window_functions_match_native_window(skewed, key):
    window = Window.partitionBy(*key).orderBy("place")
    row_struct = struct("place", "value")
    pairs = {
        "position": (ordered.row_number(), row_number().over(window)),
        "previous": (ordered.lag("place", "value"), lag(row_struct).over(window)),
        "following": (ordered.lead("place", "value"), lead(row_struct).over(window)),
        "first": (ordered.first("place", "value"), first(row_struct).over(window)),
    }
    for index, frame in enumerate(
        (ordered.CUMULATIVE_FRAME, ordered.PRECEDING_FRAME, ordered.UNBOUNDED_FRAME)
    ):
        for segmented_agg, native_agg in (
            (ordered.total, F.sum),
            (ordered.highest, F.max),
            (ordered.lowest, F.min),
        ):
            native_expr = native_agg("value").over(window.rowsBetween(*frame))
            pairs[f"{segmented_agg.__name__}_{index}"] = (
                segmented_agg("value", frame),
                native_expr,
            )

    segmented = ordered.build_window(skewed, key, ["place"]).calculate(
        **{name: pair[0] for name, pair in pairs.items()}
    )
    expected_df = skewed.withColumns({name: pair[1] for name, pair in pairs.items()})
    assert to_multiset(segmented.rows().select(to_json(struct("*")))) == to_multiset(
        expected_df.select(to_json(struct("*")))
    )


def test_lag_skips_segments_emptied_by_filter(skewed):
    selective_filter = col("step") % 37 == 1
    segmented = (
        ordered.build_window(skewed, ["key"], ["place"])
        .calculate(step=ordered.row_number())
        .where(selective_filter)
        .calculate(before=ordered.lag("step"))
    )
    window = Window.partitionBy("key").orderBy("place")
    expected_df = skewed.withColumn("step", row_number().over(window)).where(
        selective_filter
    )
    assert to_multiset(segmented.rows().select("place", "before.step")) == to_multiset(
        expected_df.select("place", lag("step").over(window))
    )


def test_unrepresentative_sampling_source_does_not_change_results(skewed):
    unrepresentative_df = skewed.withColumn("place", col("place") % 7 * 50)
    segmented = ordered.build_window(
        skewed, ["key"], ["place"], like=unrepresentative_df
    ).calculate(step=ordered.row_number())
    assert to_multiset(segmented.rows()) == to_multiset(
        skewed.select(
            "*", row_number().over(Window.partitionBy("key").orderBy("place"))
        )
    )


def test_hot_key_is_spread_across_partitions(new_session):
    session, row_count = new_session(), 60_000
    session.conf.set(MIN_SEGMENT_ROWS, "100")
    session.conf.set("spark.sql.shuffle.partitions", "16")
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    df = session.range(row_count).selectExpr("if(id % 3 = 0, -1, id) as key", "id")
    numbered_df = (
        ordered.build_window(df, ["key"], ["id"])
        .calculate(step=ordered.row_number())
        .rows()
    )
    partition_stats_df = numbered_df.groupBy(spark_partition_id()).agg(
        count("*").alias("rows"), F.max("step").alias("step")
    )
    max_partition_rows, max_row_number = partition_stats_df.agg(
        F.max("rows"), F.max("step")
    ).first()
    assert max_row_number == row_count / 3
    assert max_partition_rows < row_count / 8
