"""Load CSV files with schema inference."""

from collections.abc import Mapping

from pyspark.sql import SparkSession

from gaugehouse.operators.reshape import union_with_source_label
from gaugehouse.session import map_concurrently
from gaugehouse.sources.csv import read_csv_inferred
from gaugehouse.sources.reports import FileFormat, Report, publish_report

INFERRED_COLUMNS = "inferred_columns"


def publish_inferred(
    spark: SparkSession,
    sources: Mapping[str, str],
    output: str,
    file_format: FileFormat = "parquet",
) -> Report:
    """Load and publish CSV files, inferring each column's type from all of its values.

    The report contains one table per source name, and the inference result for each column in ``inferred_columns``.
    """
    if INFERRED_COLUMNS in sources:
        raise ValueError(f"{INFERRED_COLUMNS} is the name of the report's own table")
    results = map_concurrently(
        spark, lambda name: read_csv_inferred(spark, sources[name]), sources
    )
    tables = {name: typed_df for name, (typed_df, _) in results.items()}
    inferred_schemas = {name: schema_df for name, (_, schema_df) in results.items()}
    return publish_report(
        {
            **tables,
            INFERRED_COLUMNS: union_with_source_label(inferred_schemas, "table_name"),
        },
        output,
        file_format,
    )
