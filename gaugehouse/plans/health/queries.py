"""The health reports with their standard settings. Jobs publish to a new folder under ``spark.checkpoint.dir``."""

from pyspark.sql import DataFrame, SparkSession

from gaugehouse.operators.aggregates import count_by_band
from gaugehouse.plans.health import demographics, examinations, risk
from gaugehouse.sources.tables import Warehouse, read_table
from gaugehouse.workspace import new_scratch_path

# Sentiment bands for satisfaction scores from 1 to 10.
SCORE_BANDS = {"Negative": (1, 5), "Neutral": (6, 8), "Positive": (9, 10)}


def high_earner_share_by_country(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the percentage of high earners per country in the deduplicated census."""
    groups = demographics.aggregate_census(
        read_table(spark, data_dir, "health_survey"), ["native_country", "salary"]
    )
    return demographics.compute_country_shares(groups)


def examination_violations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return examinations with swapped blood pressures or out-of-range values, one row per violated rule."""
    return examinations.find_implausible_examinations(
        read_table(spark, data_dir, "health_survey")
    )


def health_first_look(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cholesterol flag statistics by glucose flag, and examination counts by weight."""
    return examinations.build_exploratory_summary(
        read_table(spark, data_dir, "health_survey")
    )


def score_bands(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count negative, neutral and positive satisfaction scores."""
    return count_by_band(
        read_table(spark, data_dir, "health_survey"), "score", SCORE_BANDS
    )


def cardio_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train, save and reload the heart disease model, and return its risk scores for the holdout set."""
    return risk.publish_risk_model(
        Warehouse(spark, data_dir), new_scratch_path(spark, "risk")
    ).table("scores")
