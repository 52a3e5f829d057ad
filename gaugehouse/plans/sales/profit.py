"""Profit per sale and its distribution by country and by month."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, month, try_divide, when, year

from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.joins import lookup_join, salted_join
from gaugehouse.operators.outliers import compute_box_stats, with_box_band
from gaugehouse.operators.skew import find_hot_keys
from gaugehouse.plans.sales.breakdowns import SalesTables
from gaugehouse.plans.sales.revenue import FOCUS_YEAR
from gaugehouse.session import map_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import materialize, stage


def compute_sales_profit(
    tables: SalesTables, focus_year: int = FOCUS_YEAR
) -> DataFrame:
    """Return each sale with its country, category, cost, price and profit, plus its ``month`` if in the focus year.

    Sales with unmatched join keys or missing values are retained, with nulls in the affected columns.
    """
    countries = tables.nation.join(
        tables.region, col("n_regionkey") == col("r_regionkey")
    )
    customers = tables.customer.join(
        countries, col("c_nationkey") == col("n_nationkey")
    )
    enriched_orders = lookup_join(
        tables.orders,
        customers.select(col("c_custkey").alias("o_custkey"), "r_name"),
        ["o_custkey"],
    )
    orders = enriched_orders.select(col("o_orderkey").alias("l_orderkey"), "r_name")
    lookups = {
        "l_orderkey": orders,
        "l_partkey": tables.part.withColumnRenamed("p_partkey", "l_partkey"),
    }

    hot_keys = map_concurrently(
        orders.sparkSession,
        lambda join_key: find_hot_keys(tables.lineitem, [join_key]),
        lookups,
    )
    sales = tables.lineitem
    for join_key, lookup in lookups.items():
        sales = salted_join(sales, lookup, [join_key], hot_keys[join_key])

    revenue = col("l_extendedprice") * (1 - col("l_discount"))
    return sales.select(
        "l_orderkey",
        "l_linenumber",
        col("r_name").alias("country"),
        col("p_type").alias("category"),
        col("p_brand").alias("sub_category"),
        col("l_quantity").alias("quantity"),
        col("p_retailprice").alias("unit_cost"),
        try_divide(revenue, "l_quantity").alias("unit_price"),
        (revenue - col("l_quantity") * col("p_retailprice")).alias("profit"),
        when(year("l_shipdate") == focus_year, month("l_shipdate")).alias("month"),
    )


def publish_profit_study(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    focus_year: int = FOCUS_YEAR,
) -> Report:
    """Publish cost, price and profit of every sale, with box-plot statistics of profit per country and month.

    The report contains ``sales`` (the data for both scatter plots) and the sale counts of all ``sub_categories``. Each
    sale is labeled with its band in ``country_boxes`` and in the focus year's ``month_boxes``, which are also included.
    """
    sales = stage(
        compute_sales_profit(SalesTables.read(warehouse), focus_year), "sales"
    )
    box_stats = map_concurrently(
        warehouse.spark, partial(_profit_box_stats, sales), ["country", "month"]
    )
    with_bands = sales
    for group, stats in box_stats.items():
        with_bands = with_box_band(
            with_bands, "profit", stats, [group], f"{group}_band"
        )
    tables = {
        "sales": with_bands.drop("month"),
        **{f"{group}_boxes": stats for group, stats in box_stats.items()},
        "sub_categories": summarize(
            sales, ["category", "sub_category"], {"sale_count": count("*")}
        ),
    }
    return publish_report(tables, output, file_format)


def _profit_box_stats(sales: DataFrame, group: str) -> DataFrame:
    return materialize(
        compute_box_stats(filter_not_null(sales, [group]), "profit", [group])
    )
