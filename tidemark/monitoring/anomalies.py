"""Detect load volume anomalies that do not show up as failed attempts."""

from __future__ import annotations

import math
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tidemark.functions.times import hour_start, minutes_between
from tidemark.model import FULL_REFRESH, TABLE_ID_COLUMNS
from tidemark.monitoring.reports import is_successful
from tidemark.operators.state import attempt_order

HOURS_PER_BUCKET = 4

# A spike must exceed the baseline by this factor, this many standard deviations and this many rows.
SPIKE_FACTOR = 5
SPIKE_DEVIATIONS = 4
MIN_ROWS = 30

# A table is silent after this many consecutive missed loads, or as many empty loads if at least
# `MIN_ROWS` rows were expected.
MISSED_LOADS_THRESHOLD = 3
# A batch counts as daily once seen on this many days. It may arrive early or late, so it is only
# overdue after being missing for the same number of days.
DAILY_BATCH_DAYS = 2

# Converts a median absolute deviation to the standard deviation of a normal distribution.
_MAD_SCALE = 1.4826
_MIN_DISPERSION = 0.05

# Each table is evaluated separately per load mode.
SERIES_KEY = [*TABLE_ID_COLUMNS, "mode"]

# Approximate cap on attempts per task, since a task buffers its hourly rows once per window sort
# order. Spark sizes tasks by their compressed input, which greatly underestimates memory use.
ATTEMPTS_PER_TASK = 125_000


def detect_volume_anomalies(runs: DataFrame) -> DataFrame:
    """Return one row per table, hour and `anomaly`, with the attempt that triggered it.

    * `spike`: far more rows than the table usually loads at that time of day.
    * `empty_refresh`: a full refresh loaded nothing although the table usually has rows.
    * `silent`: an incremental table repeatedly loads nothing during normally active hours.
      A table that is no longer attempted at all is silent too; its row has no attempt or score.

    Baselines are medians, so they are robust to the anomalies themselves. `score` is the distance
    from `expected_rows` in the table's own standard deviations, on a log scale. Any table with
    another load to compare against is evaluated; `history_hours` is the baseline's sample size.

    The run log is counted eagerly, so that a longer log gets more tasks instead of larger ones.
    """
    return _find_anomalous_loads(runs).unionByName(
        _find_inactive_tables(runs), allowMissingColumns=True
    )


def _find_inactive_tables(runs: DataFrame) -> DataFrame:
    """Find tables that have missed several expected loads as of the end of the run log."""
    hourly = runs.groupBy(*TABLE_ID_COLUMNS, hour_start(F.col("started_at"))).agg(
        F.max(attempt_order().withField("mode", F.col("mode"))).alias("latest"),
        F.max(F.when(is_successful(), F.col("rows_loaded"))).alias("rows"),
    )
    table_stats = hourly.groupBy(TABLE_ID_COLUMNS).agg(
        F.max("latest")["mode"].alias("mode"),
        F.min("latest.started_at").alias("first"),
        F.max("latest.started_at").alias("last"),
        F.count("*").alias("history_hours"),
        F.percentile_approx("rows", 0.5).alias("expected_rows"),
    )
    active_minutes = minutes_between(F.col("first"), F.col("last"))
    load_interval = F.greatest(
        F.try_divide(active_minutes, F.col("history_hours") - 1), F.lit(60)
    )
    idle_minutes = minutes_between(
        F.col("last"), runs.agg(F.max("started_at")).scalar()
    )
    is_overdue = (F.col("history_hours") > 1) & (
        idle_minutes > (MISSED_LOADS_THRESHOLD + 1) * load_interval
    )
    first_missed = hour_start(F.col("last")) + F.lit(timedelta(hours=1))
    return table_stats.where(is_overdue).select(
        *SERIES_KEY,
        first_missed.alias("hour_start"),
        F.lit("silent").alias("anomaly"),
        "expected_rows",
        "history_hours",
    )


def _find_anomalous_loads(runs: DataFrame) -> DataFrame:
    load = F.struct("rows_loaded", "id")
    parallelism = runs.sparkSession.sparkContext.defaultParallelism
    num_partitions = max(parallelism, math.ceil(runs.count() / ATTEMPTS_PER_TASK))
    # Pre-aggregate so the windows below see one row per table and hour, whatever the attempt count.
    hourly = (
        runs.where(is_successful() & (F.col("rows_loaded") >= 0))
        .groupBy(*SERIES_KEY, hour_start(F.col("started_at")).alias("hour_start"))
        .agg(F.max(load).alias("largest"), F.min(load).alias("smallest"))
        .repartition(num_partitions, *SERIES_KEY)
        .withColumn("rows", F.col("largest.rows_loaded"))
    )
    score = (F.log1p("rows_loaded") - F.log1p("expected_rows")) / F.col("scatter")
    metric_columns = ["rows_loaded", "expected_rows", "score", "history_hours"]
    return (
        _with_volume_gaps(_with_dispersion(_with_baseline_volumes(hourly)))
        .select(
            *SERIES_KEY,
            "hour_start",
            "scatter",
            "history_hours",
            F.inline(_build_anomaly_checks()),
        )
        .where(F.isnotnull("anomaly"))
        .withColumn("score", score)
        .select("id", *SERIES_KEY, "hour_start", "anomaly", *metric_columns)
    )


def _with_baseline_volumes(hourly: DataFrame) -> DataFrame:
    """Add `usual_low` and `usual_high`, the expected volume range for each row's time of day.

    One bound is the median of the same hour on other days, which captures daily batches. The other
    is the median of the surrounding hours, which is more stable on a short history. Hours after the
    last non-empty load are excluded from `baseline`, so an ongoing outage does not become the norm.
    `daily` is the same-hour median alone, set only when enough days support it.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    rows = F.col("rows")
    last_active = F.max(F.when(rows > 0, F.col("hour_start"))).over(series_window)
    hourly = hourly.withColumns(
        {
            "baseline": F.when(F.col("hour_start") <= last_active, rows),
            "when_filled": F.percentile_approx(F.when(rows > 0, rows), 0.5).over(
                series_window
            ),
            "clock_hour": F.hour("hour_start"),
            "band": F.floor(F.hour("hour_start") / HOURS_PER_BUCKET),
        }
    )
    hourly = _with_leave_one_out_median(hourly, "overall", 1)
    hourly = _with_leave_one_out_median(hourly, "nearby", 3, "band")
    hourly = _with_leave_one_out_median(hourly, "same_hour", 1, "clock_hour")
    return hourly.withColumn("around", F.coalesce("nearby", "overall")).withColumns(
        {
            "usual_low": F.least("around", "same_hour"),
            "usual_high": F.greatest("around", "same_hour"),
            "daily": F.when(F.col("others") >= DAILY_BATCH_DAYS, F.col("same_hour")),
        }
    )


def _with_leave_one_out_median(
    hourly: DataFrame, output_column: str, min_samples: int, *group_columns: str
) -> DataFrame:
    """Add the lower median of the group's other baseline hours, given at least `min_samples`.

    The current hour is excluded because it would become its own baseline on a short history.
    """
    window = Window.partitionBy(*SERIES_KEY, *group_columns)
    baseline = F.col("baseline")
    row_rank = F.when(
        baseline.isNotNull(), F.row_number().over(window.orderBy(baseline.desc()))
    )
    num_others = F.count(baseline).over(window) - baseline.isNotNull().cast("int")
    rank = F.col("rank")
    midpoint = F.floor(F.col("others") / 2) + 1
    median_rank = midpoint + F.coalesce((rank <= midpoint).cast("int"), F.lit(0))
    # Only values ranked near the midpoint can be the median.
    candidate = F.when(
        F.abs(rank - midpoint) <= 1, F.struct(rank.cast("long"), baseline)
    )
    values_by_rank = F.map_from_entries(F.collect_list(candidate).over(window))
    ranked = hourly.withColumns({"rank": row_rank, "others": num_others})
    return ranked.withColumn(
        output_column,
        F.when(F.col("others") >= min_samples, values_by_rank[median_rank]),
    )


def _with_dispersion(hourly: DataFrame) -> DataFrame:
    """Add each hour's log `excess` over `usual_high`, plus `scatter` and `history_hours`.

    `scatter` is the table's scaled median absolute deviation. `mostly_filled` is true if at least
    half of the other baseline hours had rows.
    """
    series_window = Window.partitionBy(SERIES_KEY)
    baseline = F.col("baseline")
    mad = F.median(F.abs(F.log1p(baseline) - F.log1p("around"))).over(series_window)
    vote = F.when(baseline > 0, 1).when(baseline == 0, -1).otherwise(0)
    return hourly.withColumns(
        {
            "excess": F.log1p("rows") - F.log1p("usual_high"),
            "scatter": F.greatest(mad * _MAD_SCALE, F.lit(_MIN_DISPERSION)),
            "history_hours": F.count(baseline).over(series_window) - F.abs(vote),
            "mostly_filled": F.sum(vote).over(series_window) - vote >= 0,
        }
    )


def _with_volume_gaps(hourly: DataFrame) -> DataFrame:
    """Add expected rows (`due`) and flag long empty streaks missing many rows (`in_long_lull`)."""
    is_empty = F.col("rows") == 0
    gap_id = F.count_if(~is_empty).over(
        Window.partitionBy(SERIES_KEY).orderBy("hour_start")
    )
    gap_window = Window.partitionBy(*SERIES_KEY, "lull")
    empty_days = F.count_if(is_empty).over(
        Window.partitionBy(*SERIES_KEY, "lull", "clock_hour")
    )
    missed_batch_rows = F.when(empty_days >= DAILY_BATCH_DAYS, F.col("daily"))
    gap_length = F.count_if(is_empty).over(gap_window)
    missing_rows = F.sum(F.when(is_empty, F.col("due"))).over(gap_window)
    return (
        hourly.withColumn("lull", gap_id)
        .withColumn("due", F.greatest("usual_low", missed_batch_rows))
        .withColumn(
            "in_long_lull",
            is_empty
            & (gap_length >= MISSED_LOADS_THRESHOLD)
            & (missing_rows >= MIN_ROWS),
        )
    )


def _build_anomaly_checks() -> Column:
    """Build an array with one struct per anomaly type; `anomaly` is null unless it is detected."""

    def build_check(
        anomaly: str, condition: Column, load_column: str, expected_column: str
    ) -> Column:
        return F.struct(
            F.when(condition, anomaly).alias("anomaly"),
            F.col(f"{load_column}.id").alias("id"),
            F.col(f"{load_column}.rows_loaded").alias("rows_loaded"),
            F.col(expected_column).alias("expected_rows"),
        )

    is_full_refresh = F.col("mode") == FULL_REFRESH
    expects_rows = F.col("due") > 0
    usually_has_rows = F.col("mostly_filled") & (F.col("when_filled") > 0)
    is_empty_refresh = (
        is_full_refresh & usually_has_rows & (F.col("smallest.rows_loaded") == 0)
    )
    is_silent = ~is_full_refresh & expects_rows & F.col("in_long_lull")
    is_spike = (
        (F.col("excess") >= math.log(SPIKE_FACTOR))
        & (F.col("excess") >= SPIKE_DEVIATIONS * F.col("scatter"))
        & (F.col("rows") - F.col("usual_high") >= MIN_ROWS)
    )
    return F.array(
        build_check("spike", is_spike, "largest", "usual_high"),
        build_check("empty_refresh", is_empty_refresh, "smallest", "when_filled"),
        build_check("silent", is_silent, "largest", "due"),
    )
