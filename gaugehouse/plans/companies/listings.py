"""Parse typed values from the string columns of the companies table."""

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import parse_date, years_since
from gaugehouse.functions.numbers import parse_billions

# Unique and monotonically increasing in file order.
ROW_ID = "row_id"


def parse_listings(companies: DataFrame) -> DataFrame:
    """Add ``joined_on``, ``valuation_billions`` and ``years_to_join``, which are null where parsing fails."""
    parsed_columns = {
        "joined_on": parse_date("date_joined"),
        "valuation_billions": parse_billions("valuation"),
    }
    return companies.withColumns(parsed_columns).withColumn(
        "years_to_join", years_since("joined_on", "year_founded")
    )
