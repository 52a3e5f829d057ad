"""Cohort analysis of companies by when they were founded and when they joined the list."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import avg, col, count_if, lit, month, when, year

from gaugehouse.functions.dates import MONTH_NAMES, calendar_name, period_label
from gaugehouse.operators.duplicates import duplicate_report
from gaugehouse.operators.outliers import compute_box_stats
from gaugehouse.operators.ranking import sort_summary
from gaugehouse.operators.reshape import stack_rows
from gaugehouse.plans.companies.listings import ROW_ID, parse_listings
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource

FOCUS_YEAR = 2021


def compute_cohort_sizes(
    companies: DataFrame, focus_year: int = FOCUS_YEAR
) -> DataFrame:
    """Compute ``cohort, bucket, company_count, mean_value`` for four cohort definitions in a single pass.

    Listings are grouped by founding year (with mean years to join), year joined, week joined in the focus year
    (counting non-null company names), and quarter joined in the focus year or the year before (with mean valuation).
    """
    year_joined = year("joined_on")

    def build_row(
        name: str, bucket: Column, avg_col: str | None = None, count_col: str = ROW_ID
    ) -> dict[str, Column]:
        value = lit(None) if avg_col is None else col(avg_col)
        return {
            "cohort": lit(name),
            "bucket": bucket.cast("string"),
            "counts": col(count_col).isNotNull(),
            "value": value.cast("double"),
        }

    week = when(year_joined == focus_year, period_label("joined_on", "week"))
    quarter = when(
        year_joined.between(focus_year - 1, focus_year),
        period_label("joined_on", "quarter"),
    )
    cohort_rows = [
        build_row("founded_year", col("year_founded"), avg_col="years_to_join"),
        build_row("joined_year", year_joined),
        build_row(f"week_{focus_year}", week, count_col="company"),
        build_row("quarter", quarter, avg_col="valuation_billions"),
    ]
    return (
        stack_rows(parse_listings(companies), [], cohort_rows)
        .filter(col("bucket").isNotNull())
        .groupBy("cohort", "bucket")
        .agg(
            count_if("counts").alias("company_count"), avg("value").alias("mean_value")
        )
    )


def compute_years_to_join_box_stats(companies: DataFrame) -> DataFrame:
    """Compute box plot statistics of the years from founding to joining, per month joined, in calendar order."""
    listings = parse_listings(companies).withColumn("month_number", month("joined_on"))
    box_stats = compute_box_stats(listings, "years_to_join", ["month_number"]).drop(
        "mean"
    )
    month_name = calendar_name("month_number", MONTH_NAMES).alias("month_name")
    return sort_summary(
        box_stats.select("month_number", month_name, *box_stats.columns[1:]),
        ["month_number"],
    )


def publish_cohorts(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    focus_year: int = FOCUS_YEAR,
) -> Report:
    """Publish company counts by founding year and by year, quarter and week joined.

    The report contains ``cohorts``, partitioned by cohort, and ``duplicates``, the row counts before and after
    deduplication.
    """
    companies = source.table("companies")
    tables = {
        "cohorts": compute_cohort_sizes(companies, focus_year),
        "duplicates": duplicate_report(companies.drop(ROW_ID)),
    }
    return publish_report(tables, output, file_format, split_by={"cohorts": ["cohort"]})
