"""Rank markets by total valuation and screen company listings against investment criteria."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from gaugehouse.functions.expressions import any_of
from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ordered import number_rows
from gaugehouse.operators.ranking import descending
from gaugehouse.plans.companies.listings import ROW_ID, parse_listings
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource

# The top few markets dominate the totals, so a second ranking excludes them.
NUM_LEADERS = 4

# The investor's target cities for each target industry.
SCREENING_CRITERIA = {
    "Hardware": ("Beijing", "San Francisco", "London"),
    "Artificial intelligence": ("London",),
}


def rank_markets(companies: DataFrame, leaders: int = NUM_LEADERS) -> DataFrame:
    """Rank countries by total valuation as ``market_rank``; ``rank_without_leaders`` excludes the top ``leaders``."""
    totals = summarize(
        parse_listings(companies),
        ["country_region"],
        {"total_billions": total("valuation_billions")},
        drop_null_keys=True,
    )
    rank = col("market_rank")
    return number_rows(
        totals, [descending("total_billions"), "country_region"], "market_rank"
    ).select(
        *totals.columns,
        rank,
        when(rank > leaders, rank - leaders).alias("rank_without_leaders")
    )


def screen_listings(
    companies: DataFrame,
    cities_by_industry: Mapping[str, Sequence[str]] = SCREENING_CRITERIA,
) -> DataFrame:
    """Return the listings whose industry and city match ``cities_by_industry``."""
    predicate = any_of(
        (col("industry") == industry) & col("city").isin(list(cities))
        for industry, cities in cities_by_industry.items()
    )
    matches = parse_listings(companies.filter(predicate))
    return matches.select(
        ROW_ID, "company", "industry", "city", "country_region", "valuation_billions"
    )


def publish_markets(
    source: TableSource,
    output: str,
    file_format: FileFormat = "parquet",
    leaders: int = NUM_LEADERS,
) -> Report:
    """Publish countries ranked by the total valuation of their companies.

    The report contains the full ``ranking`` and ``without_leaders``, which excludes the top markets.
    """
    ranking = rank_markets(source.table("companies"), leaders)
    tables = {
        "ranking": ranking,
        "without_leaders": filter_not_null(ranking, ["rank_without_leaders"]),
    }
    return publish_report(tables, output, file_format)
