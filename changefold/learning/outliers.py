"""Detect outlier batches using robust z-scores.

Each feature is centered on its median and scaled by its median absolute deviation (MAD). Both statistics
are robust, so outliers do not skew the baseline they are compared against.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    count_if,
    greatest,
    lit,
    log,
    percentile_approx,
    sqrt,
)

from changefold.functions.compare import any_of, concat_matching_names
from changefold.plans.batches import op_count_aggregates, compute_watermarks, with_lag
from changefold.plans.deliveries import APPLIED, REDELIVERED, with_delivery_outcomes
from changefold.schema import CHANGE_FIELDS

# Maps each share column to the count column it is derived from.
_SHARES = {
    "insert_share": "inserts",
    "update_share": "updates",
    "delete_share": "deletes",
    "other_op_share": "other_ops",
    "null_share": "with_nulls",
    "late_share": "late",
    "redelivered_share": "redelivered",
}
_MAD_TO_SIGMA = 1.4826
_MIN_SIZE_SPREAD = 0.1
_MIN_SHARE_SPREAD = 0.001


def profile_batches(landing: DataFrame) -> DataFrame:
    """Compute ``landed_rows`` per file, plus the share of rows by op, with nulls, late and redelivered."""
    has_null = any_of(F.col(name).isNull() for name in CHANGE_FIELDS)
    deliveries = with_lag(
        with_delivery_outcomes(landing.withColumn("has_null", has_null)),
        compute_watermarks(landing),
    )
    counts = deliveries.groupBy("source_file").agg(
        F.count("*").alias("landed_rows"),
        *op_count_aggregates(),
        count_if("has_null").alias("with_nulls"),
        count_if((F.col("outcome") == APPLIED) & F.col("lag").isNotNull()).alias(
            "late"
        ),
        count_if(F.col("outcome") == REDELIVERED).alias("redelivered"),
    )
    shares = (
        (F.col(count) / F.col("landed_rows")).alias(share)
        for share, count in _SHARES.items()
    )
    return counts.select("source_file", "landed_rows", *shares)


def _compute_medians(
    profiles: DataFrame, columns: dict[str, Column]
) -> dict[str, float]:
    medians = (
        coalesce(percentile_approx(col, 0.5), lit(0.0)).alias(name)
        for name, col in columns.items()
    )
    return profiles.agg(*medians).first().asDict()


def score_batches(profiles: DataFrame, threshold: float = 4.0) -> DataFrame:
    """Add each batch's ``score`` (its largest absolute z-score) and flag the features that reach ``threshold``.

    Small batches are noisier, so sampling error sets a lower bound on the scale of each share.
    """
    features = {"size": log("landed_rows")} | {name: F.col(name) for name in _SHARES}
    medians = _compute_medians(profiles, features)
    deviations = {name: F.abs(col - medians[name]) for name, col in features.items()}
    mads = _compute_medians(profiles, deviations)

    def estimate_scale(name: str) -> Column:
        sigma = _MAD_TO_SIGMA * mads[name]
        if name == "size":
            return lit(max(sigma, _MIN_SIZE_SPREAD))
        row_count = F.col("landed_rows")
        sampling_error = (
            sqrt(medians[name] * (1 - medians[name]) / row_count) + 1 / row_count
        )
        return greatest(lit(max(sigma, _MIN_SHARE_SPREAD)), sampling_error)

    z_scores = {
        name: deviation / estimate_scale(name) for name, deviation in deviations.items()
    }
    score = greatest(*z_scores.values())
    return profiles.withColumns(
        {
            "score": score,
            "is_unusual": score >= threshold,
            "unusual_traits": concat_matching_names(
                {name: z_score >= threshold for name, z_score in z_scores.items()}
            ),
        }
    )
