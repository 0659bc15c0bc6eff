"""Predict whether users will return, using a model trained on their event history."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.linalg import Matrices
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    exp,
    floor,
    isnotnull,
    lit,
    log1p,
    to_date,
    when,
)

from martwright.functions.times import timestamp_literal, seconds_between
from martwright.session import checkpoint, checkpoint_with_metrics

_ACTIVITY_WINDOW = timedelta(days=28)

# Coefficient bounds enforce monotonicity: more idle days never raise the return probability, and
# more active days never lower it. This keeps the model sensible on small training sets.
_WEIGHT_BOUNDS = {
    "idle_days": (float("-inf"), -0.01),
    "active_days": (0.0, float("inf")),
}


def return_scores(
    events: DataFrame, as_of: datetime, horizon: timedelta = timedelta(days=14)
) -> DataFrame:
    """Predict the return probability within ``horizon`` for each user known at midnight ``as_of``.

    Only rows that arrived before ``as_of`` are read. Training features are computed as of one
    horizon earlier, and the labels indicate whether each user returned after that cutoff.
    """
    daily_activity = checkpoint(
        events.filter(
            isnotnull("user_id") & (col("arrived_at") < timestamp_literal(as_of))
        )
        .groupBy("user_id", to_date("arrived_at").alias("day"))
        .agg(count("*").alias("rows"), F.max("arrived_at").alias("last_seen"))
    )
    probability = _fit_logistic_regression(
        _build_user_features(daily_activity, as_of - horizon)
    )
    return _build_user_features(daily_activity, as_of).select(
        "user_id", "history_rows", probability.alias("score")
    )


def _build_user_features(daily_activity: DataFrame, cutoff: datetime) -> DataFrame:
    """Build features for users seen before ``cutoff`` and label whether they returned later."""
    is_before = col("last_seen") < timestamp_literal(cutoff)
    is_recent = is_before & (
        col("last_seen") >= timestamp_literal(cutoff - _ACTIVITY_WINDOW)
    )
    idle_seconds = seconds_between(
        F.max(when(is_before, col("last_seen"))), timestamp_literal(cutoff)
    )
    user_features = daily_activity.groupBy("user_id").agg(
        F.sum("rows").alias("history_rows"),
        (floor(idle_seconds / 3600) / 24).alias("idle_days"),
        count_if(is_recent).alias("active_days"),
        F.max(~is_before).cast("int").alias("label"),
    )
    return user_features.filter(isnotnull("idle_days"))


def _fit_logistic_regression(user_features: DataFrame) -> Column:
    """Fit a logistic regression and return its predicted probability as a column expression.

    Users with identical features and labels form one weighted example, so training time does not
    grow with the user count. Falls back to a smoothed base rate unless both classes are present.
    """
    examples, metrics = checkpoint_with_metrics(
        user_features.groupBy(*_WEIGHT_BOUNDS, "label").count(),
        users=coalesce(F.sum("count"), lit(0)),
        returned=coalesce(F.sum(col("count") * col("label")), lit(0)),
    )
    if metrics["returned"] in (0, metrics["users"]):
        return lit((metrics["returned"] + 1) / (metrics["users"] + 2))

    features = {name: log1p(name) for name in _WEIGHT_BOUNDS}
    lower, upper = zip(*_WEIGHT_BOUNDS.values())
    assembler = VectorAssembler(inputCols=list(features), outputCol="features")
    model = LogisticRegression(
        weightCol="count",
        regParam=1 / metrics["users"],
        lowerBoundsOnCoefficients=Matrices.dense(1, len(features), lower),
        upperBoundsOnCoefficients=Matrices.dense(1, len(features), upper),
    ).fit(assembler.transform(examples.withColumns(features)))

    terms = [
        float(weight) * value
        for weight, value in zip(model.coefficients, features.values())
    ]
    return F.round(1 / (1 + exp(-sum(terms, lit(model.intercept)))), 6)
