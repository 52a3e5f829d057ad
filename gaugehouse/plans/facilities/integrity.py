"""Data quality audit for warehouse rows that the scorecard would silently drop or misreport."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, count, lit

from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.operators.validation import count_violations, rule_violations
from gaugehouse.session import map_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import materialize

# Fact tables that reference a facility, mapped to their (start, end) time columns. Only intervals have an end column.
FACILITY_FACTS = {
    "fact_volume": ("metric_date", None),
    "fact_performance": ("start_time", "end_time"),
    "fact_quality_events": ("event_date", None),
    "fact_buffer_events": ("event_start", "event_end"),
}

# Referential integrity checks on event_id: table -> (referenced table, rule violated by unmatched rows).
EVENT_LINKS = {
    "fact_quality_events": ("fact_event_status", "no_status"),
    "fact_event_status": ("fact_quality_events", "unknown_event"),
}

AUDITED_TABLES = (*FACILITY_FACTS, "fact_event_status", "dim_facility")


def audit_table(name: str, tables: dict[str, DataFrame]) -> tuple[DataFrame, DataFrame]:
    """Return a table's invalid rows, labeled by ``rule``, and the number of ``violations`` per rule."""
    df = tables[name]
    rules: dict[str, Column] = {}
    if "facility_id" in df.columns:
        grouped_facilities = tables["dim_facility"].distinct().groupBy("facility_id")
        facility_counts = grouped_facilities.agg(
            count("*").alias("_listings"), count("hub_id").alias("_hubs")
        )
        df = lookup_join(df, facility_counts, ["facility_id"])
    if name == "dim_facility":
        rules["conflicting_facility"] = col("_listings") > 1
    if name in FACILITY_FACTS:
        rules |= _fact_rules(*FACILITY_FACTS[name])
    if name in EVENT_LINKS:
        ref_table, rule_name = EVENT_LINKS[name]
        df = lookup_join(
            df,
            tables[ref_table].select("event_id", lit(True).alias("_known")).distinct(),
            ["event_id"],
        )
        rules[rule_name] = col("_known").isNull()

    violations = materialize(
        rule_violations(df, rules).select("rule", *tables[name].columns)
    )
    return violations, count_violations(violations, rules)


def publish_integrity_audit(
    warehouse: Warehouse, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish the warehouse rows that the scorecard would silently drop or misreport.

    The report contains each table's invalid rows under that table's name, and a ``summary`` of violation counts per
    table and rule.
    """
    tables = warehouse.tables_by_name(*AUDITED_TABLES)
    results = map_concurrently(
        warehouse.spark, partial(audit_table, tables=tables), tables
    )
    violations = {name: violations_df for name, (violations_df, _) in results.items()}
    counts = {name: counts_df for name, (_, counts_df) in results.items()}
    return publish_report(
        {"summary": union_with_source_label(counts, "table_name"), **violations},
        output,
        file_format,
    )


def _fact_rules(start_col: str, end_col: str | None) -> dict[str, Column]:
    rules = {
        "missing_facility": col("facility_id").isNull(),
        "unknown_facility": col("facility_id").isNotNull() & col("_listings").isNull(),
        "no_hub": col("_hubs") == 0,
        "missing_time": col(start_col).isNull(),
    }
    return (
        rules
        if end_col is None
        else {**rules, "ends_before_start": col(end_col) < col(start_col)}
    )
