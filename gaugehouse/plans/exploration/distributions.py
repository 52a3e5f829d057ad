"""Queries that summarize column distributions as chart-ready tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, year

from gaugehouse.functions.dates import quarter_name
from gaugehouse.functions.metrics import days_to_years
from gaugehouse.operators import charts, density, sketches
from gaugehouse.operators.encoding import quantile_bin
from gaugehouse.operators.outliers import trim_outliers_iteratively
from gaugehouse.sources.tables import Warehouse, read_table

SIZE_BINS = ("low", "mid_low", "mid_high", "high")


def histogram_equal_width(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of buffer event durations with 30 equal-width bins over the observed range."""
    return charts.histogram(
        read_table(spark, data_dir, "fact_buffer_events"), "minutes_affected", bins=30
    )


def histogram_auto(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of founding years with the bin width chosen from the data."""
    return charts.histogram_auto(
        read_table(spark, data_dir, "companies"), "year_founded"
    )


def histogram_fixed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a histogram of body weights from 40 to 100 kg in 5 kg bins."""
    low, high = 40, 100
    in_range_df = Warehouse(spark, data_dir).table(
        "health_survey", where=col("weight").between(low, high)
    )
    return charts.histogram_fixed(in_range_df, "weight", low, high, bins=12)


def kernel_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact kernel density estimate of age in years."""
    return density.kernel_density(
        read_table(spark, data_dir, "health_survey"), days_to_years("age")
    )


def approx_density(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute a binned density estimate of ``forecast_value_a``, whose values are nearly all distinct."""
    return density.binned_density(
        read_table(spark, data_dir, "fact_forecast"), "forecast_value_a"
    )


def approx_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles and trimming bounds of booked hours per process group."""
    performance = read_table(spark, data_dir, "fact_performance")
    return sketches.approx_quantiles(
        performance,
        "total_hours",
        ["process_group"],
        permilles=[25, 250, 500, 750, 975],
    )


def quantile_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each quality event to a quartile of ``event_units``."""
    events = read_table(spark, data_dir, "fact_quality_events")
    return events.select(
        "event_id",
        "event_units",
        quantile_bin(events, "event_units", SIZE_BINS).alias("size_bin"),
    )


def iterated_outlier_trim(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the inlier range of buffer event durations per process, trimming outliers until convergence."""
    return trim_outliers_iteratively(
        read_table(spark, data_dir, "fact_buffer_events"),
        "minutes_affected",
        ["process_path"],
    )


def bar_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean and maximum of affected units per quarter, with one bar per year."""
    events = read_table(spark, data_dir, "fact_quality_events")
    with_periods = events.withColumns(
        {"quarter": quarter_name("event_date"), "year": year("event_date")}
    )
    series = charts.compute_bar_series(with_periods, ["quarter", "year"], "event_units")
    return series.withColumnsRenamed(
        {stat: f"{stat}_units" for stat in ("sum", "mean", "max")}
    )


def stacked_hours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum each hours column per process group for a stacked bar chart."""
    return charts.compute_stacked_totals(
        read_table(spark, data_dir, "fact_performance"), ["process_group"]
    )
