"""Audit missing values in the companies table, measure the impact of dropping them, and backward-fill them."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.expressions import any_of
from gaugehouse.operators.aggregates import summarize, value_counts
from gaugehouse.operators.duplicates import copy_counts, count_copies, summarize_copies
from gaugehouse.operators.missing import (
    has_nulls,
    count_nulls,
    compute_null_drop_impact,
    null_flags,
    filter_rows_with_nulls,
)
from gaugehouse.operators.ordered import back_fill
from gaugehouse.operators.reshape import melt, union_with_source_label, union_by_name
from gaugehouse.plans.companies.listings import ROW_ID
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

WAS_INCOMPLETE = "was_incomplete"


def audit_missing_values(companies: DataFrame) -> DataFrame:
    """Report nulls per column, incomplete rows per country, duplicates and drop impact as ``measure, item, value``.

    All metrics are derived from row counts per country and null pattern, which are materialized eagerly.
    """
    data_df = companies.drop(ROW_ID)
    flagged = count_copies(data_df).withColumn("gaps", null_flags(data_df.columns))
    counts = materialize(summarize(flagged, ["country_region", "gaps"], copy_counts()))
    null_mask = counts.select("gaps.*", "row_count")
    incomplete = counts.filter(any_of(col("gaps")[name] for name in data_df.columns))
    breakdowns = {
        "missing_cells": count_nulls(null_mask, "row_count").toDF("item", "value"),
        "incomplete_rows": value_counts(incomplete, "country_region", "row_count").toDF(
            "item", "value"
        ),
    }
    totals = [
        summarize_copies(counts).select("duplicate_rows"),
        compute_null_drop_impact(null_mask, "row_count"),
    ]
    return union_by_name(
        [
            union_with_source_label(breakdowns, "measure"),
            *(melt(df, [], df.columns, "measure") for df in totals),
        ]
    )


def back_fill_listings(companies: DataFrame) -> DataFrame:
    """Fill each null with the next non-null value in file order, and flag the rows that had nulls."""
    data_columns = [name for name in companies.columns if name != ROW_ID]
    return back_fill(
        companies.withColumn(WAS_INCOMPLETE, has_nulls(data_columns)),
        data_columns,
        ROW_ID,
    )


def publish_missing_audit(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish an audit of missing values in the companies table, including the impact of dropping them.

    The report contains the ``audit`` and ``incomplete_rows`` tables.
    """
    companies = source.table("companies")
    tables = {
        "audit": audit_missing_values(companies),
        "incomplete_rows": filter_rows_with_nulls(companies),
    }
    return publish_report(tables, output, file_format)


def publish_filled(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish the companies table with nulls backward-filled in file order.

    The report contains the ``filled`` table.
    """
    return publish_report(
        {"filled": back_fill_listings(source.table("companies"))}, output, file_format
    )
