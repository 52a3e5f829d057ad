"""Distribution of revenue per sale."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from gaugehouse.functions.dates import month_name
from gaugehouse.operators.filters import filter_years
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.outliers import compute_box_stats
from gaugehouse.operators.reshape import union_with_source_label

# A flat charge that is added to the revenue of every sale.
SURCHARGE = 50
FOCUS_YEAR = 1998


def compute_revenue_box_stats(
    lineitem: DataFrame,
    orders: DataFrame,
    customer: DataFrame,
    nation: DataFrame,
    focus_year: int = FOCUS_YEAR,
) -> DataFrame:
    """Compute box-plot statistics of revenue plus surcharge, per customer nation and per month of the focus year."""
    sales = lineitem.select(
        "l_orderkey",
        "l_shipdate",
        (col("l_extendedprice") + SURCHARGE).alias("revenue"),
    )
    nations = nation.select(
        col("n_nationkey").alias("c_nationkey"), col("n_name").alias("label")
    )
    customer_nations = customer.join(nations, "c_nationkey").select(
        col("c_custkey").alias("o_custkey"), "label"
    )
    enriched_orders = lookup_join(
        orders, customer_nations, ["o_custkey"], "inner"
    ).withColumnRenamed("o_orderkey", "l_orderkey")
    focus_year_sales = filter_years(sales, "l_shipdate", focus_year)
    breakdowns = {
        "nation": lookup_join(
            sales.drop("l_shipdate"), enriched_orders, ["l_orderkey"], "inner"
        ),
        f"month_{focus_year}": focus_year_sales.withColumn(
            "label", month_name("l_shipdate")
        ),
    }
    return compute_box_stats(
        union_with_source_label(breakdowns, "breakdown"),
        "revenue",
        ["breakdown", "label"],
    ).drop("mean")
