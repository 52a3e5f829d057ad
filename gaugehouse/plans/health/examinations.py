"""Risk indicators and measure correlations from medical examinations."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.metrics import binary_flag, body_mass_index, days_to_years
from gaugehouse.operators.aggregates import value_counts
from gaugehouse.operators.charts import count_by_facet
from gaugehouse.operators.correlation import correlation_matrix
from gaugehouse.operators.outliers import compute_box_stats, trim_quantiles
from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.operators.validation import rule_violations
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import stage

OVERWEIGHT_BMI_THRESHOLD = 25
NORMAL_LEVEL = 1

# Plausible adult ranges for height (cm), weight (kg) and blood pressure (mmHg).
PLAUSIBLE_RANGES = {
    "height": (100, 230),
    "weight": (30, 300),
    "ap_hi": (60, 260),
    "ap_lo": (30, 180),
}

INDICATORS = ("cholesterol", "gluc", "smoke", "alco", "active")

# Measures in the correlation heatmap, in row and column order.
_RAW_MEASURES = ("age", "height", "weight", "ap_hi", "ap_lo", *INDICATORS, "cardio")
MEASURES = (*_RAW_MEASURES, "bmi", "overweight", "years_old")


def with_indicators(examinations: DataFrame) -> DataFrame:
    """Add ``bmi, overweight, years_old``, and recode cholesterol and glucose to 0 if normal, 1 if abnormal or null."""
    abnormal_flags = {
        name: binary_flag(col(name) != NORMAL_LEVEL, when_missing=1)
        for name in ("cholesterol", "gluc")
    }
    return (
        examinations.withColumn("bmi", body_mass_index("weight", "height"))
        .withColumns(
            {
                "overweight": binary_flag(col("bmi") > OVERWEIGHT_BMI_THRESHOLD),
                "years_old": days_to_years("age"),
            }
        )
        .withColumns(abnormal_flags)
    )


def find_implausible_examinations(examinations: DataFrame) -> DataFrame:
    """Return measurements with likely data entry errors, one row per examination and violated ``rule``."""
    rules = {
        "pressures_swapped": col("ap_lo") > col("ap_hi"),
        **{
            f"{name}_out_of_range": ~col(name).between(*bounds)
            for name, bounds in PLAUSIBLE_RANGES.items()
        },
    }
    return rule_violations(examinations, rules).select(
        "person_id", "rule", *PLAUSIBLE_RANGES
    )


def count_indicators(examinations: DataFrame) -> DataFrame:
    """Count examinations by diagnosis for each value of the five indicators."""
    return count_by_facet(with_indicators(examinations), "cardio", INDICATORS)


def build_exploratory_summary(examinations: DataFrame) -> DataFrame:
    """Union two chart datasets: cholesterol flag box plot statistics by glucose flag, and row counts by weight."""
    indicators = with_indicators(examinations).withColumn(
        "x", col("gluc").cast("double")
    )
    charts = {
        "cholesterol_by_gluc": compute_box_stats(indicators, "cholesterol", ["x"]).drop(
            "mean"
        ),
        "weight_counts": value_counts(examinations, "weight").toDF("x", "n"),
    }
    return union_with_source_label(charts, "chart")


def compute_measure_correlations(examinations: DataFrame) -> DataFrame:
    """Compute pairwise correlations for rows with ``ap_lo <= ap_hi`` and height and weight in the central 95%."""
    filtered = trim_quantiles(examinations, ["height", "weight"]).filter(
        col("ap_lo") <= col("ap_hi")
    )
    return correlation_matrix(with_indicators(filtered), MEASURES)


def publish_indicators(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish BMI and risk flags for each examination, and indicator counts by heart disease diagnosis.

    The report contains the ``examinations`` and ``counts`` tables.
    """
    examinations = source.table("health_survey")
    tables = {
        "examinations": with_indicators(examinations),
        "counts": count_indicators(examinations),
    }
    return publish_report(tables, output, file_format)


def publish_correlations(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish a correlation matrix of examination measures for a heatmap, excluding outliers.

    The report contains the ``correlations`` table.
    """
    examinations = stage(source.table("health_survey", _RAW_MEASURES), "examinations")
    return publish_report(
        {"correlations": compute_measure_correlations(examinations)},
        output,
        file_format,
    )
