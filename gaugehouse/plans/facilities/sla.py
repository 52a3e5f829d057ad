"""SLA targets and attainment per process."""

from collections.abc import Sequence
from datetime import date
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, count_if

from gaugehouse.functions.dates import extract_date, minutes_between
from gaugehouse.functions.metrics import percentage
from gaugehouse.operators.filters import filter_after_day
from gaugehouse.plans.facilities.metrics import CUTOFF
from gaugehouse.sources.tables import create_inline_table


class SlaTarget(NamedTuple):
    """Maximum allowed duration of a process at a facility."""

    facility_id: str
    process_name: str
    sla_minutes: int


# The agreed SLA targets.
SLA_TARGETS = (
    SlaTarget("FAC001", "ProcessA", 90),
    SlaTarget("FAC001", "ProcessB", 120),
    SlaTarget("FAC002", "ProcessA", 90),
    SlaTarget("FAC002", "ProcessB", 120),
    SlaTarget("FAC003", "ProcessA", 95),
    SlaTarget("FAC003", "ProcessB", 120),
)


def build_target_table(spark: SparkSession, targets: Sequence[SlaTarget]) -> DataFrame:
    """Build a DataFrame of SLA targets. Spark knows its size and broadcasts it automatically if it is small."""
    return create_inline_table(
        spark, targets, "facility_id string, process_name string, sla_minutes int"
    )


def compute_daily_attainment(
    performance: DataFrame,
    targets: Sequence[SlaTarget] = SLA_TARGETS,
    cutoff: date = CUTOFF,
) -> DataFrame:
    """Compute daily SLA attainment over distinct completed intervals for each facility and process with a target."""
    duration_minutes = minutes_between("start_time", "end_time")
    within_sla_count = count_if(duration_minutes <= col("sla_minutes"))
    return (
        filter_after_day(performance, "start_time", cutoff)
        # The join below implies this filter, but only a literal list is pushed down to the file scan.
        .filter(
            col("facility_id").isin(sorted({target.facility_id for target in targets}))
        )
        .filter(col("end_time") >= col("start_time"))
        .join(
            build_target_table(performance.sparkSession, targets),
            ["facility_id", "process_name"],
        )
        .select("facility_id", "process_name", "sla_minutes", "start_time", "end_time")
        .distinct()
        .groupBy(
            "facility_id",
            "process_name",
            extract_date("start_time").alias("date"),
            "sla_minutes",
        )
        .agg(
            count("*").alias("intervals"),
            within_sla_count.alias("within_sla"),
            percentage(within_sla_count, count("*")).alias("attainment_pct"),
            avg(duration_minutes).alias("mean_minutes"),
        )
    )
