"""The company reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from gaugehouse.functions import text
from gaugehouse.operators.columns import split_column
from gaugehouse.operators.encoding import add_category_codes
from gaugehouse.plans.companies import cohorts, gaps, investors, markets
from gaugehouse.plans.companies.listings import ROW_ID
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path


def company_years_to_join_boxes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute box plot statistics for the years from founding to joining, by month joined."""
    return cohorts.compute_years_to_join_box_stats(
        read_table(spark, data_dir, "companies")
    )


def company_back_fill(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the backward-filled companies table and return the rows that originally had nulls."""
    filled = gaps.publish_filled(
        Warehouse(spark, data_dir), new_scratch_path(spark, "filled")
    ).table("filled")
    return filled.filter(gaps.WAS_INCOMPLETE).drop(gaps.WAS_INCOMPLETE)


def company_screen(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the listings that meet the investor's industry and city criteria."""
    return markets.screen_listings(read_table(spark, data_dir, "companies"))


def investor_portfolios(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish and return the investor profiles."""
    report = investors.publish_investors(
        Warehouse(spark, data_dir), new_scratch_path(spark, "investors")
    )
    return report.table("investors")


def company_name_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Label-encode each listing's company name, assigning dense codes in sorted order."""
    return add_category_codes(
        read_table(spark, data_dir, "companies").select(ROW_ID, "company"),
        "company",
        "name_code",
    )


def text_cleanup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim, title-case, slice, split and concatenate the listings' string columns for display."""
    cleaned = read_table(spark, data_dir, "companies").select(
        ROW_ID,
        length("company").alias("name_length"),
        text.slice_text("company", stop=3).alias("name_prefix"),
        text.slice_text("company", start=-2).alias("name_suffix"),
        text.title_case("city").alias("city_title"),
        text.replace_text("industry", "&", "and").alias("industry_plain"),
        text.strip_chars("valuation", "$B").alias("valuation_core"),
        "select_investors",
        text.concat_text("city", "country_region", separator=", ").alias("place_label"),
    )
    return split_column(cleaned, "select_investors", ", ", ["investor_1", "investor_2"])
