"""Read and write UTF-8 CSV with a header row, escaping quotes inside a field by doubling them.

An empty field is null and ``""`` is an empty string, so tables round-trip unchanged. The one exception is the
NUL character, which Spark's CSV parser does not preserve.
"""

import csv
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count_if,
    get,
    lit,
    octet_length,
    posexplode,
    replace,
)
from pyspark.sql.types import StructField, StructType

from gaugehouse.functions.expressions import columns, first_match
from gaugehouse.functions.numbers import PLAIN_DECIMAL
from gaugehouse.operators.conversion import cast_strict, tokens_to_null
from gaugehouse.sources.schemas import (
    BIGINT,
    DOUBLE,
    STRING,
    SchemaError,
    conform_to_schema,
    get_declared_schema,
)
from gaugehouse.sources.tables import create_inline_table

# Strings that exports commonly use for a missing value.
MISSING_TOKENS = ("", "null", "NA", "NaN", "n/a", "?")

# Tables whose exports also use missing-value tokens in string columns.
MISSING_TOKENS_BY_TABLE = {"health_survey": ("?",)}

WRITE_OPTIONS = {
    "header": "true",
    "escape": '"',
    "lineSep": "\n",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}

# Spark reads an empty field as nullValue, then converts every field equal to nullValue to null. Using a sentinel that
# cannot occur in a file therefore keeps quoted empty strings distinct from missing values.
_NULL_VALUE = "\0missing\0"

READ_OPTIONS = {
    "header": "true",
    "escape": '"',
    "nullValue": _NULL_VALUE,
    "mode": "FAILFAST",
}

_FILE_PATH_COLUMN = "_metadata.file_path"

# Candidate types for schema inference, ordered from narrowest to widest.
_INFERRED_TYPES = {"bigint": BIGINT, "double": DOUBLE, "string": STRING}


@dataclass(frozen=True)
class CsvSource:
    """A single table backed by a CSV file, or a directory of CSV files, with header rows.

    ``multiline`` specifies whether fields contain line breaks. It is auto-detected by default; see ``read_raw_csv``.
    """

    spark: SparkSession
    path: str
    multiline: bool | None = None

    def table(
        self,
        table_name: str,
        column_names: Sequence[str] | None = None,
        where: Column | None = None,
    ) -> DataFrame:
        """Read the table's declared columns, or only ``column_names``. Other columns in the files are ignored."""
        schema = get_declared_schema(table_name, column_names)
        df = read_csv(
            self.spark,
            self.path,
            schema,
            MISSING_TOKENS_BY_TABLE.get(table_name, ()),
            self.multiline,
        )
        return df if where is None else df.filter(where)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType,
    missing_tokens: Sequence[str] = (),
    multiline: bool | None = None,
) -> DataFrame:
    """Read the columns of ``schema`` from a CSV file or directory by header name, ignoring other columns.

    Fails on a missing column, inconsistent column order across files, or a value that cannot be cast to its type.
    Files without multiline fields may differ in trailing columns that are not read.
    """
    # Spark's header check sees a blank column name, such as that of an exported row index, as the null value.
    header = [name or _NULL_VALUE for name in read_header(spark, path)] or schema.names
    missing_columns = [name for name in schema.names if name not in header]
    if missing_columns:
        raise SchemaError(f"{path}: the header lacks {', '.join(missing_columns)}")
    return cast_to_schema(
        read_raw_csv(spark, path, header, multiline), schema, missing_tokens
    )


def read_header(spark: SparkSession, path: str) -> list[str]:
    """Return one file's raw header, including blank and duplicate names, which Spark would rename."""
    first_line = spark.read.text(path).first()
    return [] if first_line is None else next(csv.reader([first_line.value]))


def validate_headers_match(spark: SparkSession, path: str) -> None:
    """Raise unless every file has the same header as the first, ignoring quotes. Scans all lines in one job."""
    lines = spark.read.text(path).select(
        col(_FILE_PATH_COLUMN).alias("file"), replace("value", lit('"')).alias("line")
    )
    if (first := lines.first()) is not None:
        header_checks = lines.groupBy("file").agg(
            bool_or(col("line") == first.line).alias("has_header")
        )
        if (mismatch := header_checks.filter(~col("has_header")).first()) is not None:
            raise SchemaError(f"{mismatch.file} is not headed like {first.file}")


def find_multiline_files(spark: SparkSession, path: str) -> list[str]:
    """Return the files with a line break inside a quoted field. Scans all lines in one job, using splittable reads.

    The collected list is no larger than Spark's own index of the input files.
    """
    quote_count = octet_length("value") - octet_length(replace("value", lit('"')))
    unbalanced_lines = spark.read.text(path).filter(
        col("value").contains('"') & (quote_count % 2 == 1)
    )
    return [
        row[0]
        for row in unbalanced_lines.select(_FILE_PATH_COLUMN).distinct().collect()
    ]


def read_raw_csv(
    spark: SparkSession,
    path: str,
    column_names: Sequence[str],
    multiline: bool | None = None,
    check_headers: bool = True,
) -> DataFrame:
    """Read CSV as string columns named ``column_names``. With ``check_headers``, a header mismatch fails the job.

    Spark can split a file across tasks only if no field contains a line break. Unless ``multiline`` is set explicitly
    for all files, it is detected per file, and only files with multiline fields are read unsplit.
    """

    def read(is_multiline: bool) -> DataFrame:
        reader = spark.read.options(
            **READ_OPTIONS, multiLine=is_multiline, enforceSchema=not check_headers
        )
        return reader.schema(build_string_schema(column_names)).csv(path)

    if multiline is not None:
        return read(multiline)
    multiline_files = find_multiline_files(spark, path)
    splittable_df = read(False)
    if not multiline_files:
        return splittable_df
    if len(multiline_files) == len(splittable_df.inputFiles()):
        return read(True)
    return splittable_df.filter(~col(_FILE_PATH_COLUMN).isin(multiline_files)).union(
        read(True).filter(col(_FILE_PATH_COLUMN).isin(multiline_files))
    )


def infer_types(
    raw_df: DataFrame, missing_tokens: Sequence[str] = MISSING_TOKENS
) -> DataFrame:
    """Return ``column_name, position, inferred_type, missing_cells`` for each string column, in a single pass.

    The inferred type is the first of ``bigint``, ``double`` and ``string`` that fits every non-missing value.
    """
    cell = col("cell")
    is_missing = cell.isNull() | cell.isin(list(missing_tokens))
    bigint_rank, double_rank, string_rank = range(len(_INFERRED_TYPES))
    is_integer = ~cell.contains(".") & cell.try_cast("bigint").isNotNull()
    type_rank = first_match(
        [
            (is_missing, None),
            (~cell.rlike(PLAIN_DECIMAL), string_rank),
            (is_integer, bigint_rank),
        ],
        double_rank,
    )
    # Add a neutral placeholder row per column so that every column gets a type even if the input is empty.
    placeholder_df = raw_df.sparkSession.range(
        len(raw_df.columns), numPartitions=1
    ).select("id", lit(None), lit(False))
    return (
        raw_df.select(posexplode(array(columns(raw_df.columns))).alias("index", "cell"))
        .select("index", type_rank.alias("needed"), is_missing.alias("is_missing"))
        .union(placeholder_df)
        .groupBy(col("index").cast("int").alias("index"))
        .agg(
            F.max("needed").alias("needed"),
            count_if("is_missing").alias("missing_cells"),
        )
        .fillna(string_rank, ["needed"])
        .select(
            get(lit(raw_df.columns), "index").alias("column_name"),
            (col("index") + 1).alias("position"),
            get(lit(list(_INFERRED_TYPES)), "needed").alias("inferred_type"),
            "missing_cells",
        )
    )


def read_csv_inferred(
    spark: SparkSession,
    path: str,
    missing_tokens: Sequence[str] = MISSING_TOKENS,
    multiline: bool | None = None,
) -> tuple[DataFrame, DataFrame]:
    """Read CSV with an inferred schema, returning the typed DataFrame and the results of ``infer_types``."""
    raw_df = read_raw_csv(spark, path, read_header(spark, path), multiline)
    types_df = infer_types(raw_df, missing_tokens)
    type_rows = types_df.orderBy("position").take(len(raw_df.columns))
    schema = StructType(
        [
            StructField(row.column_name, _INFERRED_TYPES[row.inferred_type])
            for row in type_rows
        ]
    )
    return cast_to_schema(raw_df, schema, missing_tokens), create_inline_table(
        spark, type_rows, types_df.schema
    )


def build_string_schema(column_names: Sequence[str]) -> StructType:
    """Build a schema in which every column is a string."""
    return StructType([StructField(name, STRING) for name in column_names])


def cast_to_schema(
    raw_df: DataFrame, schema: StructType, missing_tokens: Sequence[str] = ()
) -> DataFrame:
    """Cast string columns to ``schema``, failing on any non-missing value that cannot be cast.

    ``missing_tokens`` become null in every column; ``MISSING_TOKENS`` become null only in non-string columns.
    """
    target_types = {
        field.name: field.dataType for field in schema if field.dataType != STRING
    }
    typed_df = cast_strict(raw_df, target_types, [*MISSING_TOKENS, *missing_tokens])
    return conform_to_schema(
        tokens_to_null(typed_df, missing_tokens), schema, "CSV input"
    )
