"""Monthly and per-process breakdowns that give context to the scorecard's daily metrics."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from gaugehouse.functions.dates import period_label
from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import compute_subtotals, summarize
from gaugehouse.operators.filters import filter_since
from gaugehouse.operators.joins import compute_ratio_by_key
from gaugehouse.plans.facilities.metrics import (
    CUTOFF,
    get_approved_events,
    work_intervals,
)
from gaugehouse.plans.volumes.counts import filter_units_processed


def compute_monthly_defect_rates(
    events: DataFrame, statuses: DataFrame, volumes: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Compute approved defective units per million processed, by facility and month (0 if no defects, null if no volume).

    The scorecard's quality metric is a raw sum of units. Normalizing by volume makes facilities comparable.
    """
    keys = ["facility_id", "month"]

    def aggregate_monthly(
        df: DataFrame, date_column: str, units_column: str
    ) -> DataFrame:
        with_month = df.withColumn("month", period_label(date_column, "month"))
        return summarize(
            with_month, keys, {"units": F.sum(units_column)}, drop_null_keys=True
        )

    defective = aggregate_monthly(
        get_approved_events(events, statuses, cutoff), "event_date", "event_units"
    )
    processed = aggregate_monthly(
        filter_since(filter_units_processed(volumes), "metric_date", cutoff),
        "metric_date",
        "volume_metric",
    )
    defect_rates = compute_ratio_by_key(
        defective, processed, keys, "units", missing_numerator=0
    )
    return defect_rates.select(
        *keys, (col("units") * 1_000_000).alias("defects_per_million")
    )


def aggregate_hours_by_process(
    performance: DataFrame, cutoff: date = CUTOFF
) -> DataFrame:
    """Count distinct work intervals and sum their hours per process, with a subtotal for each process group."""
    grouping_sets = {
        "process": ["process_group", "process_name"],
        "process_group": ["process_group"],
    }
    aggregations = {"intervals": count("*"), "hours": total("total_hours")}
    return compute_subtotals(
        work_intervals(performance, cutoff), grouping_sets, aggregations
    )
