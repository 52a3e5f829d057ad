"""High-earner demographics by education, working hours, country and occupation."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit, min_by, nullif, try_divide, when

from gaugehouse.functions.expressions import is_not_in
from gaugehouse.functions.metrics import (
    conditional_rate,
    days_to_years,
    percentage,
    total,
)
from gaugehouse.operators.aggregates import arg_max, summarize, value_counts
from gaugehouse.operators.conversion import tokens_to_null
from gaugehouse.operators.duplicates import copy_counts, count_copies, summarize_copies
from gaugehouse.operators.missing import count_nulls, null_flags
from gaugehouse.operators.reshape import melt, union_with_source_label, union_by_name
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

# Census codes for unknown values, the high salary bracket and higher education degrees.
UNKNOWN = "?"
HIGH_SALARY = ">50K"
HIGHER_EDUCATION = ("Bachelors", "Masters", "Doctorate")

FOCUS_COUNTRY = "India"
REPORT_KEYS = (
    "sex",
    "race",
    "education",
    "occupation",
    "native_country",
    "hours_per_week",
    "salary",
    "gaps",
)

_PEOPLE_COUNT_COLUMN = "distinct_rows"


def aggregate_census(census: DataFrame, keys: Sequence[str] = REPORT_KEYS) -> DataFrame:
    """Deduplicate the census and aggregate it by ``keys``, treating unknown values as null.

    The ``gaps`` key is a struct of per-column null flags. Each group has its person count in ``distinct_rows``, the
    other ``copy_counts`` aggregates, and the sum and count of non-null ages.
    """
    deduplicated = count_copies(tokens_to_null(census, [UNKNOWN])).withColumn(
        "gaps", null_flags(census.columns)
    )
    age_aggs = {"total_age": F.sum("age"), "known_ages": count("age")}
    return summarize(deduplicated, keys, {**copy_counts(), **age_aggs})


def compute_country_shares(groups: DataFrame) -> DataFrame:
    """Compute ``people, high_earners, share_pct`` per country. The share is null, not 0, with no high earners."""
    count_aggs = {
        "people": F.sum(_PEOPLE_COUNT_COLUMN),
        "high_earners": total(when(_is_high_earner(), col(_PEOPLE_COUNT_COLUMN))),
    }
    country_counts = summarize(
        groups, ["native_country"], count_aggs, drop_null_keys=True
    )
    return country_counts.withColumn(
        "share_pct", percentage(nullif("high_earners", lit(0)), "people")
    )


def compute_demographic_measures(
    groups: DataFrame, focus_country: str = FOCUS_COUNTRY
) -> DataFrame:
    """Compute ``measure, label, value`` from ``aggregate_census`` output. Measures with no matching rows are null."""
    education = col("education")
    is_male = col("sex") == "Male"
    high_earner_rate = partial(
        conditional_rate, _is_high_earner(), weight=_PEOPLE_COUNT_COLUMN
    )
    mean_age_men = try_divide(
        F.sum(when(is_male, col("total_age"))), F.sum(when(is_male, col("known_ages")))
    )
    overall_stats = groups.agg(
        days_to_years(mean_age_men).alias("mean_age_men"),
        conditional_rate(
            education == "Bachelors", education.isNotNull(), _PEOPLE_COUNT_COLUMN
        ).alias("bachelors_pct"),
        high_earner_rate(given=education.isin(*HIGHER_EDUCATION)).alias(
            "higher_education_rich_pct"
        ),
        high_earner_rate(given=is_not_in(education, HIGHER_EDUCATION)).alias(
            "lower_education_rich_pct"
        ),
    )
    rates_by_hours = summarize(
        groups, ["hours_per_week"], {"rate": high_earner_rate()}, drop_null_keys=True
    )
    min_hours_stats = rates_by_hours.agg(
        F.min("hours_per_week").alias("min_hours"),
        min_by("rate", "hours_per_week").alias("min_hours_rich_pct"),
    )
    focus_high_earners = groups.filter(
        _is_high_earner() & (col("native_country") == focus_country)
    )
    occupation_counts = value_counts(
        focus_high_earners, "occupation", _PEOPLE_COUNT_COLUMN
    )
    labelled_measures = {
        "race_count": value_counts(groups, "race", _PEOPLE_COUNT_COLUMN).toDF(
            "label", "value"
        ),
        "top_country": arg_max(
            compute_country_shares(groups), "native_country", "share_pct"
        ),
        f"top_occupation_{focus_country.lower()}": arg_max(
            occupation_counts, "value", "row_count"
        ),
    }
    unlabelled_measures = [
        melt(df, [], df.columns, "measure") for df in (overall_stats, min_hours_stats)
    ]
    return union_by_name(
        [union_with_source_label(labelled_measures, "measure"), *unlabelled_measures]
    )


def publish_demographics(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish high-earner demographics by education, working hours, country and occupation.

    The report contains the measures in ``report``, plus the ``missing_values`` and ``duplicates`` data quality tables.
    """
    groups = materialize(aggregate_census(source.table("health_survey")))
    tables = {
        "report": compute_demographic_measures(groups),
        "missing_values": count_nulls(
            groups.select("gaps.*", "row_count"), "row_count"
        ),
        "duplicates": summarize_copies(groups),
    }
    return publish_report(tables, output, file_format)


def _is_high_earner() -> Column:
    return col("salary") == HIGH_SALARY
