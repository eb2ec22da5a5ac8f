"""Predict the probability that a newly inserted order will later be deleted.

Uses logistic regression on features of the insert record: the amount's percentile rank, the time of
day, and the delete rate of the customer's other orders.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    isnull,
    lit,
    log,
    percentile_approx,
    pmod,
    rint,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import DoubleType

from changefold.functions.compare import is_true
from changefold.functions.search import count_below
from changefold.operators import ordered
from changefold.operators.apply import is_delete
from changefold.operators.keyed import broadcast_if_small
from changefold.plans.log import get_valid_changes
from changefold.schema import INSERT
from changefold.session import checkpoint
from changefold.sinks.warehouse import Transaction, Version

_CUSTOMER_RISK_TABLE = "deletion_model_customers"
_PARAMETERS_TABLE = "deletion_model"
# Smoothing strength: at this many orders, a customer's delete rate and the base rate have equal weight.
_PRIOR_ORDERS = 15
_NUM_FOLDS = 10
_DAY_PART_HOURS = 3
_SCORE_BINS = 10_000


def get_labelled_inserts(landing: DataFrame) -> DataFrame:
    """Return the insert values and ``was_deleted`` label for each order whose first change is an insert."""
    feature_cols = ("customer_id", "amount", "changed_at")
    orders = (
        get_valid_changes(landing, "op", *feature_cols)
        .groupBy("order_id")
        .agg(
            F.min(struct("tx_seq", "op", *feature_cols)).alias("first"),
            bool_or(is_true(is_delete())).alias("was_deleted"),
        )
    )
    inserts = orders.where(col("first.op") == INSERT)
    return inserts.select(
        "order_id", *(f"first.{name}" for name in feature_cols), "was_deleted"
    )


def _build_features(amount_percentiles: Sequence[str]) -> dict[str, Column]:
    """Build the feature columns, encoding amount as its training-set decile for robustness to scale and outliers.

    Null features are imputed with 0.
    """
    percentile = count_below(
        col("amount").cast("double"), amount_percentiles, DoubleType()
    )
    hour_bucket = floor(F.hour("changed_at") / _DAY_PART_HOURS) * _DAY_PART_HOURS
    features = {
        "amount_decile": percentile / 10,
        "no_amount": isnull("amount"),
        "customer_risk": col("customer_risk"),
        **{
            f"from_hour_{hour}": hour_bucket == hour
            for hour in range(0, 24, _DAY_PART_HOURS)
        },
    }
    return {
        name: coalesce(value.cast("double"), lit(0.0))
        for name, value in features.items()
    }


def _log_odds(rate: float) -> float:
    return math.log(rate / (1 - rate))


def _customer_risk(
    order_count: Column, deleted_count: Column, base_rate: float
) -> Column:
    """Return the log odds ratio of a customer's smoothed delete rate to the base rate."""
    odds = (deleted_count + _PRIOR_ORDERS * base_rate) / (
        order_count - deleted_count + _PRIOR_ORDERS * (1 - base_rate)
    )
    return (log(odds) - _log_odds(base_rate)).alias("customer_risk")


@dataclass(frozen=True)
class DeletionModel:
    """A fitted order deletion model. ``customers`` is a DataFrame because it grows with the data."""

    base_rate: float
    intercept: float
    weights: dict[str, float]
    amount_steps: Sequence[str]
    """Percentile boundaries of the order amounts in the training set."""
    customers: DataFrame

    @staticmethod
    def fit(train_df: DataFrame) -> DeletionModel:
        """Fit the model on the output of :func:`get_labelled_inserts`. The input is scanned several times."""
        train_with_folds = train_df.withColumn(
            "fold", pmod(xxhash64("order_id"), lit(_NUM_FOLDS))
        )
        count_exprs = {"orders": count("*"), "deleted": count_if("was_deleted")}
        fold_counts = checkpoint(
            train_with_folds.groupBy("customer_id", "fold").agg(
                *(expr.alias(name) for name, expr in count_exprs.items())
            )
        )
        sum_exprs = (zeroifnull(F.sum(name)) for name in count_exprs)
        group_count, order_count, deleted_count = fold_counts.agg(
            count("*"), *sum_exprs
        ).first()
        base_rate = (deleted_count + 0.5) / (order_count + 1)
        fold_counts = fold_counts.where("customer_id is not null")
        customers = fold_counts.groupBy("customer_id").agg(
            _customer_risk(F.sum("orders"), F.sum("deleted"), base_rate)
        )
        if not 0 < deleted_count < order_count:
            return DeletionModel(base_rate, _log_odds(base_rate), {}, [], customers)

        # Use out-of-fold target encoding so an order's own label does not leak into its features.
        out_of_fold_counts = [
            F.sum(name).over(Window.partitionBy("customer_id")) - col(name)
            for name in count_exprs
        ]
        out_of_fold_risks = fold_counts.select(
            "customer_id", "fold", _customer_risk(*out_of_fold_counts, base_rate)
        )
        percentiles_expr = percentile_approx(
            "amount", [percent / 100 for percent in range(1, 100)]
        )
        amount_percentiles = [
            str(amount) for amount in train_df.agg(percentiles_expr).first()[0] or ()
        ]
        features = _build_features(amount_percentiles)
        # Round the features and aggregate matching orders into weighted examples. This bounds the training
        # set size, so the cost of each optimizer iteration does not grow with the data.
        rounded_features = array(
            *(rint(value * 10) / 10 for value in features.values())
        ).alias("features")
        examples = checkpoint(
            train_with_folds.join(
                broadcast_if_small(out_of_fold_risks, group_count),
                ["customer_id", "fold"],
                "left",
            )
            .groupBy(rounded_features, col("was_deleted").cast("double").alias("label"))
            .count()
            .sortWithinPartitions("features", "label")
            .withColumn("features", array_to_vector("features"))
        )
        # Regularization acts as a fixed prior: its effect shrinks as the number of orders grows.
        lr_model = LogisticRegression(
            weightCol="count", regParam=30 / order_count, maxIter=30, tol=1e-5
        ).fit(examples)
        weights = dict(
            zip(features, lr_model.coefficients.toArray().tolist(), strict=True)
        )
        return DeletionModel(
            base_rate, lr_model.intercept, weights, amount_percentiles, customers
        )

    def save(self, txn: Transaction) -> None:
        """Save the model alongside the other tables in a transaction."""
        txn.replace(_CUSTOMER_RISK_TABLE, self.customers)
        txn.marks[_PARAMETERS_TABLE] = {
            name: value for name, value in vars(self).items() if name != "customers"
        }

    @staticmethod
    def load(version: Version) -> DeletionModel:
        """Load the model saved in a warehouse version."""
        return DeletionModel(
            **version.marks[_PARAMETERS_TABLE],
            customers=version.read(_CUSTOMER_RISK_TABLE),
        )

    def score(self, inserts: DataFrame) -> DataFrame:
        """Add ``delete_probability`` to rows that have ``customer_id``, ``amount`` and ``changed_at``."""
        features = _build_features(self.amount_steps)
        log_odds = sum(
            (weight * features[name] for name, weight in self.weights.items()),
            lit(self.intercept),
        )
        inserts_with_risk = inserts.join(
            broadcast_if_small(self.customers, self.customers.count()),
            "customer_id",
            "left",
        )
        return inserts_with_risk.select(
            *inserts.columns, (1 / (1 + exp(-log_odds))).alias("delete_probability")
        )


def evaluate_predictions(predictions: DataFrame, base_rate: float) -> DataFrame:
    """Return one row with the log loss, the baseline log loss of always predicting ``base_rate``, and ROC AUC.

    AUC is approximated from a histogram of the scores with a fixed number of bins.
    """

    def sum_log_loss(probability: Column) -> Column:
        return F.sum(
            -log(when(col("was_deleted"), probability).otherwise(1 - probability))
        )

    histogram = predictions.groupBy(
        floor(col("delete_probability") * _SCORE_BINS).alias("step")
    ).agg(
        count_if("was_deleted").alias("deleted"),
        count_if(~col("was_deleted")).alias("kept"),
        sum_log_loss(col("delete_probability")).alias("loss"),
        sum_log_loss(lit(base_rate)).alias("baseline_loss"),
    )
    negatives_below = (
        F.sum("kept").over(
            Window.orderBy("step").rowsBetween(*ordered.CUMULATIVE_FRAME)
        )
        - col("kept") / 2
    )
    order_count = F.sum("deleted") + F.sum("kept")
    return histogram.withColumn("ranked_right", col("deleted") * negatives_below).agg(
        zeroifnull(order_count).alias("orders"),
        (F.sum("loss") / order_count).alias("log_loss"),
        (F.sum("baseline_loss") / order_count).alias("baseline_log_loss"),
        try_divide(
            F.sum("ranked_right"), F.sum("deleted").cast("double") * F.sum("kept")
        ).alias("roc_area"),
    )
