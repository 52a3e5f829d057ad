"""Build one profile per investor, summarizing its portfolio companies and co-investors."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_remove,
    col,
    count,
    explode,
    isnotnull,
    lit,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    trim,
    when,
)

from gaugehouse.functions.metrics import total
from gaugehouse.functions.numbers import parse_billions
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.duplicates import keep_first
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.plans.companies.listings import ROW_ID
from gaugehouse.session import get_cluster_parallelism
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import TableSource
from gaugehouse.workspace import materialize

REQUIRED_COLUMNS = (ROW_ID, "company", "valuation", "industry", "select_investors")

# Split long investor lists into blocks of this size to spread pair generation across tasks.
_NAMES_PER_BLOCK = 64


def build_investor_profiles(companies: DataFrame) -> DataFrame:
    """Return each investor's company count, total valuation in whole billions, top industry and top co-investor.

    Companies are deduplicated to their first listing. Names are matched exactly, and ties break in code point order.
    """
    listings = keep_first(
        filter_not_null(companies.select(*REQUIRED_COLUMNS), ["company"]),
        ["company"],
        ROW_ID,
    )
    names = array_remove(
        transform(split("select_investors", ", "), lambda name: trim(name)), ""
    )
    investors = sort_array(array_distinct(names)).alias("investors")
    company_investors = materialize(
        listings.select(
            "industry", parse_billions("valuation").alias("billions"), investors
        )
    )

    investments = company_investors.withColumn("investor", explode("investors"))
    industry_totals = summarize(
        investments,
        ["investor", "industry"],
        {"companies": count("*"), "billions": F.sum("billions")},
    )
    portfolio_aggs = {
        "company_count": F.sum("companies"),
        "total_billions": total("billions"),
        "top_industry": _arg_max_by_company_count("industry"),
    }
    partner_aggs = {
        "co_investors": count("*"),
        "top_partner": _arg_max_by_company_count("partner"),
        "shared_companies": F.max("companies"),
    }
    return (
        summarize(industry_totals, ["investor"], portfolio_aggs)
        .join(
            summarize(
                _count_co_investments(company_investors), ["investor"], partner_aggs
            ),
            "investor",
            "left",
        )
        .fillna(0, ["co_investors", "shared_companies"])
    )


def publish_investors(
    source: TableSource, output: str, file_format: FileFormat = "parquet"
) -> Report:
    """Publish one profile per investor, with a portfolio summary and its most frequent co-investor.

    The report contains the ``investors`` table.
    """
    profiles = build_investor_profiles(source.table("companies", REQUIRED_COLUMNS))
    return publish_report({"investors": profiles}, output, file_format)


def _count_co_investments(company_investors: DataFrame) -> DataFrame:
    """Count shared ``companies`` per ``investor, partner``. Identical lists are pre-aggregated to expand each once."""
    syndicates = summarize(
        company_investors.filter(size("investors") > 1),
        ["investors"],
        {"companies": count("*")},
    )
    block_starts = sequence(lit(1), size("investors"), lit(_NAMES_PER_BLOCK))
    pairs = (
        syndicates.withColumn("first", explode(block_starts))
        .repartition(
            get_cluster_parallelism(company_investors.sparkSession),
            "investors",
            "first",
        )
        .withColumn(
            "investor", explode(F.slice("investors", col("first"), _NAMES_PER_BLOCK))
        )
        .withColumn("partner", explode("investors"))
        .filter(col("investor") != col("partner"))
    )
    return summarize(pairs, ["investor", "partner"], {"companies": F.sum("companies")})


def _arg_max_by_company_count(column_name: str) -> Column:
    return F.min(when(isnotnull(column_name), struct(-col("companies"), column_name)))[
        column_name
    ]
