"""Profile the companies table and compute per-industry maxima on a small sample."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.profile import describe_numeric, table_shape
from gaugehouse.operators.sampling import sample_n
from gaugehouse.plans.companies.listings import ROW_ID, parse_listings
from gaugehouse.session import run_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

SAMPLE_SIZE = 50


def sample_listings(
    companies: DataFrame, size: int = SAMPLE_SIZE, seed: int = 1
) -> DataFrame:
    """Return a deterministic sample with each listing's industry, years to join and valuation."""
    sampled = sample_n(companies, size, ROW_ID, seed)
    return parse_listings(sampled).select(
        ROW_ID, "industry", "years_to_join", "valuation_billions"
    )


def industry_maxima(listings: DataFrame) -> DataFrame:
    """Return the maximum years to join and valuation per industry from parsed listings."""
    aggregations = {
        "industry_max_years": F.max("years_to_join"),
        "industry_max_valuation": F.max("valuation_billions"),
    }
    return summarize(listings, ["industry"], aggregations, drop_null_keys=True)


def publish_overview(
    source: TableSource, output: str, file_format: FileFormat = "parquet", seed: int = 1
) -> Report:
    """Publish a profile of the companies table and per-industry maxima from a sample.

    The report contains the full table's ``profile`` and ``numeric_summary``, the ``sample`` and its ``industry_maxima``.
    """
    companies = source.table("companies")
    lazy_sample = sample_listings(companies, seed=seed)
    sample, numeric_summary = run_concurrently(
        companies.sparkSession,
        [
            partial(materialize, lazy_sample),
            partial(describe_numeric, companies.drop(ROW_ID)),
        ],
    )
    maxima = industry_maxima(sample)
    tables = {
        "profile": table_shape(companies),
        "numeric_summary": numeric_summary,
        "sample": sample.join(maxima, "industry", "left").select(
            *sample.columns, *maxima.columns[1:]
        ),
        "industry_maxima": maxima,
    }
    return publish_report(tables, output, file_format)
