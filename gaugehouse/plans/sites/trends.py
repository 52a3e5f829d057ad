"""Weekly time series of the review metrics per site, with week-over-week and year-over-year changes."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, unix_date, when

from gaugehouse.functions.dates import week_start
from gaugehouse.functions.metrics import percent_variance, total
from gaugehouse.functions.numbers import round_half_even
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.quantiles import group_median
from gaugehouse.plans.sites.review import (
    RATE_METRIC,
    SUMMED_METRICS,
    select_metric_readings,
)

DECIMAL_PLACES = 3

# Lag in days for each comparison. 364 days is exactly 52 weeks, which keeps Monday week starts aligned.
COMPARISON_LAG_DAYS = {"wow_pct": 7, "yoy_pct": 364}


def compute_weekly_series(volumes: DataFrame) -> DataFrame:
    """Compute the median rate and the sum of each other metric per site and week. A metric with no rows is null."""
    dated_volumes = filter_not_null(volumes, ["metric_date"])
    medians = group_median(
        select_metric_readings(dated_volumes, [RATE_METRIC]),
        ["metric", "site", "week"],
        "value",
        name="value",
    )
    amounts = (
        select_metric_readings(dated_volumes, SUMMED_METRICS)
        .select(medians.columns)
        .fillna(0, ["value"])
    )
    # Each site-week has a single median, so a conditional sum pivots both medians and amounts without a join.
    measures = [
        F.sum(when(col("metric") == metric, col("value"))).alias(metric)
        for metric in (RATE_METRIC, *SUMMED_METRICS)
    ]
    series = medians.union(amounts).groupBy("site", "week").agg(*measures)
    return series.withColumn(
        "metric_b_value", round_half_even("metric_b_value", DECIMAL_PLACES)
    )


def compute_weekly_changes(volumes: DataFrame) -> DataFrame:
    """Compute each summed metric's weekly total per site, with its week-over-week and year-over-year change.

    The baseline week is matched by date, so a gap in a series gives null instead of a comparison with an older week.
    """
    totals = (
        select_metric_readings(
            filter_not_null(volumes, ["facility_id", "metric_date"]), SUMMED_METRICS
        )
        .groupBy("metric", "site", week_start("metric_date").alias("week_start"))
        .agg(round_half_even(total("value"), DECIMAL_PLACES).alias("total"))
    )
    # Each window partition has one row per week, regardless of how many readings the site reports.
    window = Window.partitionBy("metric", "site").orderBy("day_number")
    changes = {
        name: percent_variance(
            "total", F.max("total").over(window.rangeBetween(-lag_days, -lag_days))
        )
        for name, lag_days in COMPARISON_LAG_DAYS.items()
    }
    return (
        totals.withColumn("day_number", unix_date("week_start"))
        .withColumns(changes)
        .drop("day_number")
    )
