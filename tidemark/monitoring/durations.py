"""Predict load durations so that runs can be planned within their time limit."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import timestamp_literal
from tidemark.monitoring.reports import duration_seconds, is_successful
from tidemark.operators.skew import skew_aware_join
from tidemark.session import materialize

GROUP_COLUMNS = ["source_alias", "mode"]

# Weight of the pooled cross-source data in each source's fit, as an equivalent number of loads.
POOLED_WEIGHT = 0.001
MIN_DURATION_SECONDS = 0.001
DEFAULT_DURATION_SECONDS = 1.0


def predict_durations(runs: DataFrame, training_cutoff: datetime) -> DataFrame:
    """Return `actual_seconds` and `predicted_seconds` for successful loads since `training_cutoff`.

    Duration is modelled as a fixed cost plus a cost per row, both fitted per source and mode on
    earlier loads. Loads with an unknown row count fall back to their group's typical duration.
    """
    loads = runs.where(
        is_successful() & (F.col("finished_at") > F.col("started_at"))
    ).select(
        "id",
        *GROUP_COLUMNS,
        F.when(F.col("rows_loaded") >= 0, F.col("rows_loaded").cast("double")).alias(
            "size"
        ),
        duration_seconds().alias("seconds"),
        (F.col("started_at") < timestamp_literal(training_cutoff)).alias("known"),
    )
    cost_model = materialize(_fit_cost_model(loads), "costs")
    estimate = F.coalesce(
        F.expr("fixed_seconds + seconds_per_row * size"),
        "typical_seconds",
        F.lit(DEFAULT_DURATION_SECONDS),
    )
    return skew_aware_join(
        loads.where("NOT known"), cost_model, GROUP_COLUMNS, ["id"], "left"
    ).select(
        "id",
        F.col("seconds").alias("actual_seconds"),
        F.greatest(F.round(estimate, 6), F.lit(MIN_DURATION_SECONDS)).alias(
            "predicted_seconds"
        ),
    )


def _fit_cost_model(loads: DataFrame) -> DataFrame:
    """Fit `fixed_seconds`, `seconds_per_row` and `typical_seconds` for each source and mode.

    Training loads are first reduced to geometric means per log2 size bucket, which dampens outliers
    and leaves a few dozen points per group. A linear fit then minimises the squared relative error,
    which needs only five weighted sums. A small fraction of the sums pooled across all sources is
    added, so that a source without history falls back to the pooled fit.
    """
    training_seconds = F.when(F.col("known"), F.col("seconds"))
    buckets = loads.groupBy(*GROUP_COLUMNS, F.floor(F.log2(F.col("size") + 1))).agg(
        F.count(training_seconds).alias("weight"),
        F.exp(F.avg(F.log(training_seconds))).alias("seconds"),
        F.expm1(F.avg(F.when(F.col("known"), F.log1p("size")))).alias("size"),
    )
    # With x = 1 / seconds and y = size / seconds, a perfect fit has fixed * x + per_row * y = 1.
    x = F.when(F.isnotnull("size"), 1 / F.col("seconds"))
    y = F.col("size") / F.col("seconds")
    terms = {"x": x, "y": y, "xx": x * x, "xy": x * y, "yy": y * y}
    terms |= {"logs": F.log("seconds"), "loads": F.lit(1)}
    sums = buckets.groupBy(GROUP_COLUMNS).agg(
        *(
            F.sum(F.coalesce(term * F.col("weight"), F.lit(0))).alias(n)
            for n, term in terms.items()
        )
    )
    mode_window = Window.partitionBy("mode")
    pooled_fraction = F.try_divide(
        F.lit(POOLED_WEIGHT), F.sum("loads").over(mode_window)
    )
    sums = sums.withColumns(
        {
            name: F.col(name) + pooled_fraction * F.sum(name).over(mode_window)
            for name in terms
        }
    )
    return sums.selectExpr(
        *GROUP_COLUMNS,
        """IF(xx * yy > xy * xy * (1 + 1e-9),
              least(greatest((xx * y - xy * x) / (xx * yy - xy * xy), 0), y / yy),
              0) AS seconds_per_row""",
        "try_divide(x - seconds_per_row * xy, xx) AS fixed_seconds",
        "exp(logs / loads) AS typical_seconds",
    )
