"""Predict attempt failures using only features available at start time."""

from __future__ import annotations

from datetime import datetime

import numpy as np
from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from tidemark.functions.times import minute_index, timestamp_literal
from tidemark.model import ERROR, OK, TABLE_ID_COLUMNS
from tidemark.monitoring.reports import failed
from tidemark.session import materialize

FEATURES = ["just_failed", "lately_failed", "table_odds", "source_odds"]

# Failure rates are smoothed towards this prior, weighted as `PRIOR_ATTEMPTS` attempts.
PRIOR_RATE = 0.05
PRIOR_ATTEMPTS = 4

# Lookback windows for a table's recent attempts and for an ongoing source outage.
RECENT_ATTEMPTS = 4
OUTAGE_MINUTES = 15

# Features are clipped and quantized to keep the number of combinations under 100,000.
MAX_LOG_ODDS = 7
FEATURE_STEP = 0.25

NEWTON_STEPS = 25


def predict_failures(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return `failed` and a 0-1 `failure_score` for each attempt from `training_cutoff` onwards.

    Trains a logistic regression on the earlier attempts. Its features are the table's last and
    recent outcomes, its long-term failure rate, and the current failure rate of its source.
    """
    attempts = runs.where(F.col("status").isin(OK, ERROR)).select(
        "id",
        *TABLE_ID_COLUMNS,
        minute_index(F.col("started_at")).alias("minute"),
        failed().alias("failed"),
        (F.col("started_at") < timestamp_literal(training_cutoff)).alias("known"),
    )
    features_df = _with_features(attempts).select("id", "failed", "known", *FEATURES)
    features_df = materialize(features_df, "features")
    intercept, *weights = _fit_logistic_regression(features_df.where("known"))
    logit = sum(
        (weight * F.col(name) for weight, name in zip(weights, FEATURES)),
        F.lit(intercept),
    )
    score = 1 / (1 + F.exp(-logit))
    return features_df.where("NOT known").select(
        "id", "failed", score.alias("failure_score")
    )


def _with_features(attempts: DataFrame) -> DataFrame:
    """Add features computed only from the minutes before each attempt, to avoid target leakage.

    To limit skew, the windows run over one row per minute and the join keys include the minute,
    which spreads a high-volume table or source across many tasks.
    """

    def aggregate_by_minute(group_columns: list[str]) -> tuple[DataFrame, WindowSpec]:
        counts = attempts.groupBy(*group_columns, "minute").agg(
            F.count("*").alias("attempts"), F.count_if("failed").alias("failures")
        )
        return counts, Window.partitionBy(group_columns).orderBy("minute")

    counts, table_window = aggregate_by_minute(TABLE_ID_COLUMNS)
    failure_rate = F.col("failures") / F.col("attempts")
    table_features = counts.select(
        *TABLE_ID_COLUMNS,
        "minute",
        F.lag(failure_rate).over(table_window).alias("just_failed"),
        F.avg(failure_rate)
        .over(table_window.rowsBetween(-RECENT_ATTEMPTS, -1))
        .alias("lately_failed"),
        _log_odds(table_window.rowsBetween(Window.unboundedPreceding, -1)).alias(
            "table_odds"
        ),
    )
    counts, source_window = aggregate_by_minute(["source_alias"])
    source_log_odds = _log_odds(source_window.rangeBetween(-OUTAGE_MINUTES, -1))
    source_features = counts.select(
        "source_alias", "minute", source_log_odds.alias("source_odds")
    )
    return (
        attempts.join(table_features, [*TABLE_ID_COLUMNS, "minute"], "left")
        .join(source_features, ["source_alias", "minute"], "left")
        .fillna(0.0, FEATURES)
    )


def _log_odds(window: WindowSpec) -> Column:
    failures, attempts = (
        F.coalesce(F.sum(name).over(window), F.lit(0))
        for name in ("failures", "attempts")
    )
    rate = (failures + PRIOR_RATE * PRIOR_ATTEMPTS) / (attempts + PRIOR_ATTEMPTS)
    return F.greatest(
        F.least(F.log(rate / (1 - rate)), F.lit(MAX_LOG_ODDS)), F.lit(-MAX_LOG_ODDS)
    )


def _fit_logistic_regression(training_df: DataFrame) -> list[float]:
    """Fit an L2-regularized logistic regression and return its intercept and weights.

    Spark counts attempts and failures per feature combination in one pass. These counts are
    sufficient statistics for the likelihood, so the iterations never rescan the run log.
    """
    bins = [F.rint(F.col(name) / FEATURE_STEP) * FEATURE_STEP for name in FEATURES]
    counts = (
        training_df.groupBy(F.lit(1.0), *bins)
        .agg(F.count("*"), F.count_if("failed"))
        .collect()
    )
    matrix = np.array(sorted(counts), dtype=float).reshape(-1, len(FEATURES) + 3)
    inputs = matrix[:, :-2]
    attempts = matrix[:, -2]
    failures = matrix[:, -1]

    # Regularize towards a baseline that predicts each table's historical failure rate.
    prior = np.array([0.0, *(float(name == "table_odds") for name in FEATURES)])
    weights = np.zeros_like(prior)
    for _ in range(NEWTON_STEPS):
        probs = 1 / (1 + np.exp(-inputs @ weights))
        gradient = inputs.T @ (failures - attempts * probs) - (weights - prior)
        hessian = (inputs.T * attempts * probs * (1 - probs)) @ inputs + np.eye(
            len(prior)
        )
        weights += np.linalg.solve(hessian, gradient)
    return weights.tolist()
