"""Counts and shares of sales by time, location, product and category.

Sales are pre-aggregated by join key: per order, then per customer, then per nation. This avoids skew, because a hot
order, customer or product key is a single row by the time it is joined.
"""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple, Self

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, month, try_divide, when, year

from gaugehouse.functions.dates import extract_date, month_name, period_label
from gaugehouse.functions.expressions import alias_columns
from gaugehouse.functions.metrics import total
from gaugehouse.operators.aggregates import category_shares, summarize
from gaugehouse.operators.joins import salted_join
from gaugehouse.operators.ranking import descending, top_k
from gaugehouse.operators.reshape import melt, union_with_source_label, union_by_name
from gaugehouse.operators.skew import (
    ROWS_PER_TASK,
    HotKeys,
    find_hot_keys_from_counts,
    is_auto_broadcastable,
)
from gaugehouse.session import run_concurrently
from gaugehouse.sources.reports import FileFormat, Report, publish_report
from gaugehouse.sources.tables import Warehouse
from gaugehouse.workspace import materialize

TOP_PRODUCTS = 10


class SalesTables(NamedTuple):
    """The sales fact table and its dimension tables. A sale is one row of ``lineitem``."""

    lineitem: DataFrame
    orders: DataFrame
    customer: DataFrame
    nation: DataFrame
    region: DataFrame
    part: DataFrame

    @classmethod
    def read(cls, warehouse: Warehouse) -> Self:
        """Read all six tables and validate their schemas."""
        return cls(*warehouse.tables(*cls._fields))


class SalesFocus(NamedTuple):
    """Filter values for the report's drill-downs."""

    states_of: str = "EUROPE"
    sub_categories_of: str = "ECONOMY"
    two_countries: Sequence[str] = ("AMERICA", "EUROPE")
    country: str = "AMERICA"
    sub_category: str = "Brand#2"
    summer_year: int = 1998
    summer_months: Sequence[int] = (5, 6, 7)


class SalesCounts(NamedTuple):
    """Materialized ``sales`` counts per day, product and location. Every breakdown is derived from these."""

    days: DataFrame
    products: DataFrame
    places: DataFrame


STANDARD_FOCUS = SalesFocus()


def count_sales(tables: SalesTables, focus: SalesFocus = STANDARD_FOCUS) -> SalesCounts:
    """Count sales by day, product and location, with one scan each. Unmatched join keys give null labels or no row."""
    spark = tables.lineitem.sparkSession
    focus_parts = tables.part.filter(
        col("p_brand") == focus.sub_category
    ).withColumnRenamed("p_partkey", "l_partkey")
    actions = [
        partial(materialize, df)
        for df in (_count_by_day(tables), _count_by_product(tables))
    ]
    if is_auto_broadcastable(focus_parts):
        return SalesCounts(
            *run_concurrently(
                spark,
                [*actions, partial(materialize, _count_by_nation(tables, focus_parts))],
            )
        )
    day_counts, product_counts = run_concurrently(spark, actions)
    hot_part_keys = find_hot_keys_from_counts(
        product_counts, ["l_partkey"], col("sales"), ROWS_PER_TASK
    )
    return SalesCounts(
        day_counts,
        product_counts,
        materialize(_count_by_nation(tables, focus_parts, hot_part_keys)),
    )


def sales_breakdowns(
    counts: SalesCounts, focus: SalesFocus = STANDARD_FOCUS
) -> DataFrame:
    """Return ``breakdown, label, sale_count, share``. The ``filter`` breakdown holds three counts without shares."""
    day_counts, product_counts, location_counts = counts
    compute_shares = partial(category_shares, weight="sales")
    in_summer = (year("day") == focus.summer_year) & month("day").isin(
        list(focus.summer_months)
    )
    location_totals = location_counts.agg(
        total(when(col("country").isin(list(focus.two_countries)), col("sales"))).alias(
            "two_countries"
        ),
        total(when(col("country") == focus.country, col("focus_sales"))).alias(
            "country_and_sub_category"
        ),
    )
    summer_total = day_counts.agg(
        total(when(in_summer, col("sales"))).alias("early_summer")
    )
    breakdowns = {
        "year": compute_shares(day_counts, period_label("day", "year")),
        "month": compute_shares(day_counts, month_name("day")),
        "date": compute_shares(day_counts, period_label("day", "day")),
        "country": compute_shares(location_counts, "country"),
        "state": compute_shares(
            location_counts.filter(col("country") == focus.states_of), "state"
        ),
        "product": top_k(
            compute_shares(product_counts, "product"),
            TOP_PRODUCTS,
            [descending("row_count"), "value"],
        ),
        "sub_category": compute_shares(
            product_counts.filter(col("category") == focus.sub_categories_of),
            "sub_category",
        ),
        "filter": union_by_name(
            melt(df, [], df.columns, "value", "row_count")
            for df in (location_totals, summer_total)
        ),
    }
    return union_with_source_label(breakdowns, "breakdown").toDF(
        "breakdown", "label", "sale_count", "share"
    )


def publish_sales_breakdowns(
    warehouse: Warehouse,
    output: str,
    file_format: FileFormat = "parquet",
    focus: SalesFocus = STANDARD_FOCUS,
) -> Report:
    """Publish counts and shares of sales by time, place, product and category.

    The report contains ``breakdowns`` (one directory each), the distinct ``products`` sold and ``mean_quantity``.
    """
    counts = count_sales(SalesTables.read(warehouse), focus)
    tables = {
        "breakdowns": sales_breakdowns(counts, focus),
        "products": counts.products.select("product").distinct(),
        "mean_quantity": counts.days.agg(
            try_divide(F.sum("quantity"), F.sum("quantities")).alias("mean_quantity")
        ),
    }
    return publish_report(
        tables, output, file_format, split_by={"breakdowns": ["breakdown"]}
    )


def _count_by_day(tables: SalesTables) -> DataFrame:
    measures = {
        "sales": count("*"),
        "quantity": F.sum("l_quantity"),
        "quantities": count("l_quantity"),
    }
    return summarize(
        tables.lineitem.withColumn("day", extract_date("l_shipdate")), ["day"], measures
    )


def _count_by_product(tables: SalesTables) -> DataFrame:
    per_part = summarize(tables.lineitem, ["l_partkey"], {"sales": count("*")})
    with_parts = per_part.join(
        tables.part, col("l_partkey") == col("p_partkey"), "left"
    )
    aliases = {"product": "p_name", "category": "p_type", "sub_category": "p_brand"}
    return with_parts.select("l_partkey", *alias_columns(aliases), "sales")


def _count_by_nation(
    tables: SalesTables, focus_parts: DataFrame, hot_part_keys: HotKeys | None = None
) -> DataFrame:
    sales = salted_join(tables.lineitem, focus_parts, ["l_partkey"], hot_part_keys)
    measures = {"sales": F.sum("sales"), "focus_sales": F.sum("focus_sales")}
    per_order = summarize(
        sales, ["l_orderkey"], {"sales": count("*"), "focus_sales": count("p_brand")}
    )
    with_orders = per_order.join(tables.orders, col("l_orderkey") == col("o_orderkey"))
    with_customers = summarize(with_orders, ["o_custkey"], measures).join(
        tables.customer, col("o_custkey") == col("c_custkey")
    )
    return (
        summarize(with_customers, ["c_nationkey"], measures)
        .join(tables.nation, col("c_nationkey") == col("n_nationkey"))
        .join(tables.region, col("n_regionkey") == col("r_regionkey"))
        .select(col("r_name").alias("country"), col("n_name").alias("state"), *measures)
    )
