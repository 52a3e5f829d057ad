"""Clean the companies table and encode it as features."""

from collections.abc import Mapping
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.expressions import lookup
from gaugehouse.operators.duplicates import flag_duplicates
from gaugehouse.operators.encoding import (
    code_table,
    one_hot_encode,
    quantile_bin,
    apply_code_table,
)
from gaugehouse.operators.reshape import column_levels
from gaugehouse.operators.validation import patch_by_key, recode_values
from gaugehouse.plans.companies.corrections import validate_repairs
from gaugehouse.plans.companies.listings import ROW_ID, parse_listings
from gaugehouse.session import run_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

# Overrides for founding years known to be wrong in the source data.
FOUNDING_YEAR_CORRECTIONS = {"Zelmorvique Labs": 2011}

# Maps misspelled industries to their canonical names.
INDUSTRY_CORRECTIONS = {
    "Artificial Intelligence": "Artificial intelligence",
    "Data management and analytics": "Data management & analytics",
    "FinTech": "Fintech",
}

# Ordinal codes for continents, in descending order of listing count.
CONTINENT_CODES = {
    "North America": 1,
    "Asia": 2,
    "Europe": 3,
    "South America": 4,
    "Oceania": 5,
    "Africa": 6,
}

# The feature table's leading columns, followed by the one-hot industry columns.
SCALAR_FEATURES = (
    ROW_ID,
    "year_founded",
    "industry",
    "years_to_join",
    "repeated_name",
    "valuation_billions",
    "valuation_half",
    "continent_number",
    "country_code",
)


def repair_listings(
    companies: DataFrame,
    founding_years: Mapping[str, int] = FOUNDING_YEAR_CORRECTIONS,
    spellings: Mapping[str, str] = INDUSTRY_CORRECTIONS,
) -> DataFrame:
    """Correct founding years by company name and standardize industry spellings."""
    return recode_values(
        patch_by_key(companies, "year_founded", "company", founding_years),
        "industry",
        spellings,
    )


def encode_listings(companies: DataFrame) -> DataFrame:
    """Return one feature row per listing: ``SCALAR_FEATURES``, then one-hot industry columns in sorted order.

    The encodings are fitted on the full input eagerly, in concurrent jobs.
    """
    listings = parse_listings(companies)
    flagged, valuation_half, country_codes, industries = run_concurrently(
        companies.sparkSession,
        [
            partial(flag_duplicates, listings, ["company"], ROW_ID, "repeated_name"),
            partial(quantile_bin, listings, "valuation_billions", ["low", "high"]),
            partial(code_table, listings, "country_region"),
            partial(column_levels, listings, "industry"),
        ],
    )
    encoded_columns = {
        "valuation_half": valuation_half,
        "continent_number": lookup("continent", CONTINENT_CODES),
        "country_code": col("country_code").cast("int"),
    }
    features = apply_code_table(flagged, country_codes, "country_code").withColumns(
        encoded_columns
    )
    return one_hot_encode(features.select(*SCALAR_FEATURES), "industry", industries)


def publish_features(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    founding_years: Mapping[str, int] = FOUNDING_YEAR_CORRECTIONS,
    spellings: Mapping[str, str] = INDUSTRY_CORRECTIONS,
) -> Report:
    """Repair the companies table and publish its encoded features.

    The report contains ``features`` and ``checks`` (invalid duration and industry counts before and after the repair).
    """
    raw = materialize(source.table("companies").drop("city", "select_investors"))
    repaired = repair_listings(raw, founding_years, spellings)
    tables = {
        "features": encode_listings(repaired),
        "checks": validate_repairs(raw, repaired),
    }
    return publish_report(tables, output, file_format)
