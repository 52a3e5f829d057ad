"""Apply a corrections table to the companies table."""

from collections.abc import Sequence

from pyspark.sql import DataFrame

from gaugehouse.operators.corrections import apply_corrections
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.operators.validation import count_violations, rule_violations
from gaugehouse.plans.companies.listings import ROW_ID, parse_listings
from gaugehouse.plans.companies.validation import repairable_rules
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import stage


def validate_repairs(before_df: DataFrame, after_df: DataFrame) -> DataFrame:
    """Count negative durations and unknown industries before and after a repair, as ``stage, rule, violations``."""
    rules = repairable_rules()
    listings = {"before": parse_listings(before_df), "after": parse_listings(after_df)}
    violation_counts = {
        name: count_violations(rule_violations(df, rules), rules)
        for name, df in listings.items()
    }
    return union_with_source_label(violation_counts, "stage")


def publish_corrected(
    companies: DataFrame,
    corrections: DataFrame,
    output: str,
    file_format: FileFormat = "parquet",
) -> Report:
    """Publish the corrected ``companies`` with all columns, and the validation ``checks`` before and after.

    The most specific correction takes precedence: a match on row ID, then on company name, then on the old value.
    """
    corrected = stage(
        apply_corrections(
            companies, corrections, _order_by_specificity(companies.columns)
        ),
        "corrected",
    )
    return publish_report(
        {"companies": corrected, "checks": validate_repairs(companies, corrected)},
        output,
        file_format,
    )


def publish_corrections(
    warehouse: Warehouse, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish the companies table with ``company_corrections`` applied."""
    return publish_corrected(
        *warehouse.tables("companies", "company_corrections"), output, file_format
    )


def _order_by_specificity(columns: Sequence[str]) -> list[str]:
    return list(dict.fromkeys([ROW_ID, "company", *columns]))
