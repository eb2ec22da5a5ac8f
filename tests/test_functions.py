import hashlib
from bisect import bisect_left
from datetime import datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col, lit, timestamp_seconds
from pyspark.sql.types import LongType

from changefold.functions.compare import explode_matching_names, concat_matching_names
from changefold.functions.keys import surrogate_key
from changefold.functions.measures import hour_start, to_utc_ntz, seconds_between
from changefold.functions.search import count_below
from changefold.functions.typed import parse_strict
from changefold.session import create_local_df
from tests.comparing import assert_rows


def little_endian_md5(text):
    return int.from_bytes(hashlib.md5(text.encode()).digest()[:8], "little")


def test_surrogate_key_is_unsigned_little_endian_md5_prefix(spark):
    keys = spark.range(-20, 200).select("id", surrogate_key("id"))
    expected = [(number, little_endian_md5(str(number))) for number in range(-20, 200)]
    assert any(key >= 2**63 for _, key in expected)
    assert_rows(keys, expected)


def test_surrogate_key_concatenates_columns_and_is_never_null(spark):
    df = create_local_df(
        spark, [(7, "é"), (None, "x"), (None, None)], "a bigint, b string"
    )
    assert_rows(
        df.select(surrogate_key("a", "b")),
        [(little_endian_md5(text),) for text in ("7|é", "|x", "|")],
    )


# The rejected values are intentionally malformed.
@pytest.mark.parametrize(
    ("data_type", "accepted", "rejected"),
    [
        (
            "bigint",
            {"007": 7, "-0": 0, "9" * 18: 10**18 - 1},
            ["9" * 19, "+1", " 1", "1\n", "1.0", "1e3", "٣", "-"],
        ),
        (
            "decimal(10,2)",
            {
                "12": Decimal(12),
                "-0.5": Decimal("-0.50"),
                "99999999.99": Decimal("99999999.99"),
            },
            ["100000000", "1.234", "1.", ".5", "12,50", "NaN"],
        ),
        (
            "timestamp_ntz",
            {
                "2024-02-29T23:59:59Z": datetime(2024, 2, 29, 23, 59, 59),
                "0001-01-01T00:00:00Z": datetime.min,
            },
            [
                "2025-02-29T00:00:00Z",
                "2025-01-01T24:00:00Z",
                "2025-01-01 00:00:00",
                "2025-01-01T00:00:00+01:00",
            ],
        ),
    ],
)
def test_parse_strict_casts_only_well_formed_strings(
    spark, data_type, accepted, rejected
):
    expected = [*accepted.items(), *((text, None) for text in [*rejected, None])]
    df = create_local_df(spark, [(text,) for text, _ in expected], "text string")
    assert_rows(df.select("text", parse_strict(col("text"), data_type)), expected)


@pytest.mark.parametrize(
    "bounds", [[], [5], [1, 5, 5, 9], list(range(0, 21, 3)), list(range(0, 24, 3))]
)
def test_count_below_matches_bisect_left(spark, bounds):
    actual = spark.range(-1, 25).select(
        "id", count_below(col("id"), [str(bound) for bound in bounds], LongType())
    )
    assert_rows(
        actual, [(value, bisect_left(bounds, value)) for value in range(-1, 25)]
    )


def test_time_functions_ignore_session_time_zone_and_dst(new_session):
    session = new_session()
    session.conf.set("spark.sql.session.timeZone", "America/St_Johns")
    row = (datetime(2025, 3, 9, 1, 30), datetime(2025, 3, 9, 2, 45, 0, 500_000))
    actual = create_local_df(
        session, [row], "start timestamp_ntz, end timestamp_ntz"
    ).select(
        hour_start(col("end")),
        seconds_between(col("start"), col("end")),
        to_utc_ntz(timestamp_seconds(lit(60))),
    )
    assert_rows(
        actual,
        [(datetime(2025, 3, 9, 2), Decimal("4500.5"), datetime(1970, 1, 1, 0, 1))],
    )


def test_matching_condition_names_preserve_input_order(spark):
    conditions = {
        "odd": col("id") % 2 == 1,
        "large": col("id") > 2,
        "unknown": lit(None).cast("boolean"),
    }
    assert_rows(
        spark.range(1, 4).select("id", concat_matching_names(conditions)),
        [(1, "odd"), (2, None), (3, "odd,large")],
    )
    assert_rows(
        spark.range(1, 4).select("id", explode_matching_names(conditions)),
        [(1, "odd"), (3, "odd"), (3, "large")],
    )
