"""Fit and extrapolate long-term and recent linear trends of valuation against founding year."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, col, explode, lit, when

from gaugehouse.functions.expressions import column
from gaugehouse.operators.regression import fit_line, project_line
from gaugehouse.plans.companies.listings import parse_listings
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource, create_inline_table
from gaugehouse.workspace import materialize

FIRST_YEAR = 1880
RECENT_START_YEAR = 2000
LAST_YEAR = 2050


def fit_trend_lines(
    df: DataFrame,
    year_column: str,
    value_column: str,
    first_year: int = FIRST_YEAR,
    recent_start_year: int = RECENT_START_YEAR,
) -> DataFrame:
    """Fit ``all`` and ``recent`` trend lines to a yearly measure, each with the ``first_year`` of its projection."""
    fit_labels = array(
        lit("all"), when(column(year_column) >= recent_start_year, "recent")
    )
    coefficients = fit_line(
        df.withColumn("fit", explode(fit_labels)), year_column, value_column, ["fit"]
    )
    first_years = [("all", first_year), ("recent", recent_start_year)]
    fits = create_inline_table(
        df.sparkSession, first_years, "fit string, first_year int"
    )
    return fits.join(coefficients, "fit", "left").fillna(0, ["n"])


def project_trends(coefficients: DataFrame, last_year: int = LAST_YEAR) -> DataFrame:
    """Return yearly predictions up to ``last_year`` for each line from ``fit_trend_lines``."""
    predictions = project_line(coefficients, col("first_year"), last_year, "year")
    return predictions.select("fit", "year", "slope", "intercept", "predicted")


def publish_valuation_trend(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish the long-term and recent trends of valuation against founding year, projected to 2050.

    The report contains the regression ``coefficients`` and the ``projection``.
    """
    listings = parse_listings(source.table("companies"))
    coefficients = materialize(
        fit_trend_lines(listings, "year_founded", "valuation_billions")
    )
    return publish_report(
        {"coefficients": coefficients, "projection": project_trends(coefficients)},
        output,
        file_format,
    )
