"""Lenient and strict type conversion for string columns."""

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, concat, lit, raise_error, when
from pyspark.sql.types import DataType

from gaugehouse.functions.expressions import ColumnOrName, column, first_match
from gaugehouse.functions.numbers import parse_number
from gaugehouse.operators.columns import text_columns


def tokens_to_null(
    df: DataFrame, tokens: Sequence[str], names: Sequence[str] | None = None
) -> DataFrame:
    """Replace exact matches of ``tokens`` with null in the named columns, or in all string columns by default."""
    if not tokens:
        return df
    names = text_columns(df) if names is None else names
    return df.withColumns(
        {name: when(~column(name).isin(list(tokens)), column(name)) for name in names}
    )


def coerce_numeric(
    df: DataFrame, names: Sequence[str], data_type: str = "double"
) -> DataFrame:
    """Convert string columns to numbers. Values that are not plain decimals become null."""
    return df.withColumns({name: parse_number(name, data_type) for name in names})


def cast_column_strict(
    text: ColumnOrName, data_type: DataType | str, name: str | None = None
) -> Column:
    """Cast strings to ``data_type``, preserving nulls. An invalid value fails the job with an error citing ``name``."""
    cast_error = raise_error(
        concat(lit(f"cannot convert {name or text}: "), column(text))
    )
    return when(
        column(text).isNotNull(), coalesce(column(text).try_cast(data_type), cast_error)
    )


def cast_strict(
    df: DataFrame,
    types: Mapping[str, DataType | str],
    missing_tokens: Sequence[str] = (),
) -> DataFrame:
    """Cast string columns, treating ``missing_tokens`` as null. Invalid values fail the job regardless of ANSI mode."""
    present = {name: _is_present(column(name), missing_tokens) for name in types}
    return df.withColumns(
        {
            name: when(present[name], cast_column_strict(name, dtype))
            for name, dtype in types.items()
        }
    )


def parse_and_validate(
    df: DataFrame,
    parsers: Mapping[str, Callable[[Column], Column]],
    missing_tokens: Sequence[str] = (),
    prefix: str = "parsed_",
) -> DataFrame:
    """Add ``<prefix><name>`` for each parsed column, and ``bad_column``, naming the first whose parser returned null.

    Null inputs and ``missing_tokens`` are not errors. Raw columns are kept so rejected rows can be shown as received.
    """
    present = {name: _is_present(column(name), missing_tokens) for name in parsers}
    parsed = {
        prefix + name: when(present[name], parse(column(name)))
        for name, parse in parsers.items()
    }
    parse_failures = [
        (present[name] & column(prefix + name).isNull(), name) for name in parsers
    ]
    return df.withColumns(parsed).withColumn("bad_column", first_match(parse_failures))


def _is_present(text: Column, missing_tokens: Sequence[str]) -> Column:
    return text.isNotNull() & ~text.isin(list(missing_tokens))
