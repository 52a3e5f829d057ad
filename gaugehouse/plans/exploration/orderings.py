"""Row numbering, running total and top-k queries on ``fact_performance``, the largest table."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ordered import number_rows, running_total
from gaugehouse.operators.ranking import descending, top_k
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.sources.tables import read_table

_BOOKING_COLUMNS = ("facility_id", "start_time", "total_hours")


def sorted_row_numbers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign global row numbers to bookings, ordered by facility, start time (descending) and hours."""
    return number_rows(
        _read_bookings(spark, data_dir),
        ["facility_id", descending("start_time"), "total_hours"],
    )


def running_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum hours by facility and start time, and add per-facility and network-wide running totals."""
    totals = summarize(
        _read_bookings(spark, data_dir),
        ["facility_id", "start_time"],
        {"hours": total("total_hours")},
        drop_null_keys=True,
    )
    per_facility = running_total(
        totals, "hours", ["start_time"], "facility_running_hours", by=["facility_id"]
    )
    return running_total(
        per_facility, "hours", ["start_time", "facility_id"], "network_running_hours"
    )


def extreme_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 10 and bottom 20 bookings by hours, and the 5 earliest by start time."""
    bookings = _read_bookings(spark, data_dir)
    with_hours = filter_not_null(bookings, ["total_hours"])
    with_start_time = filter_not_null(bookings, ["start_time"])
    rankings = {
        "largest": top_k(
            with_hours,
            10,
            [descending("total_hours"), "facility_id", "start_time"],
            "position",
        ),
        "smallest": top_k(
            with_hours, 20, ["total_hours", "facility_id", "start_time"], "position"
        ),
        "first": top_k(
            with_start_time, 5, ["start_time", "facility_id", "total_hours"], "position"
        ),
    }
    return union_with_source_label(rankings, "list_name")


def _read_bookings(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "fact_performance").select(*_BOOKING_COLUMNS)
