"""Row filters whose time boundaries or null handling are easy to get wrong.

The time filters compare the stored column directly with literals, so Spark can push the predicates down to the source.
"""

from collections.abc import Collection, Iterable, Sequence
from datetime import date, datetime, time, timedelta
from typing import Any

from pyspark.sql import DataFrame

from gaugehouse.functions.dates import extract_date, timestamp_ntz_literal
from gaugehouse.functions.expressions import all_of, column


def filter_not_null(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Keep rows where all named columns are non-null. Unlike ``dropna``, this allows predicate pushdown."""
    return df.filter(all_of(column(name).isNotNull() for name in names))


def filter_since(
    df: DataFrame, name: str, start: date | datetime, inclusive: bool = True
) -> DataFrame:
    """Keep rows at or after ``start``, or strictly after it if not ``inclusive``. A date is treated as midnight."""
    return df.filter(
        column(name) >= timestamp_ntz_literal(start)
        if inclusive
        else column(name) > timestamp_ntz_literal(start)
    )


def filter_after_day(df: DataFrame, name: str, day: date) -> DataFrame:
    """Keep rows dated after ``day``."""
    return filter_since(df, name, day + timedelta(days=1))


def filter_years(
    df: DataFrame, name: str, first_year: int, last_year: int | None = None
) -> DataFrame:
    """Keep rows in one calendar year, or from ``first_year`` through ``last_year`` inclusive."""
    end = date((first_year if last_year is None else last_year) + 1, 1, 1)
    return filter_since(df, name, date(first_year, 1, 1)).filter(
        column(name) < timestamp_ntz_literal(end)
    )


def filter_days(df: DataFrame, name: str, days: Collection[date]) -> DataFrame:
    """Keep rows on any of the given days. The enclosing date range is pushed down to the scan."""
    if not days:
        return df.limit(0)
    in_range_df = filter_since(df, name, min(days)).filter(
        column(name) <= timestamp_ntz_literal(datetime.combine(max(days), time.max))
    )
    return in_range_df.filter(extract_date(name).isin(sorted(days)))


def filter_lookback(df: DataFrame, name: str, days: int, as_of: datetime) -> DataFrame:
    """Keep rows from ``days`` days before ``as_of`` onwards. ``as_of`` is explicit so that runs are reproducible."""
    return filter_since(df, name, as_of - timedelta(days=days))


def filter_sentinel(df: DataFrame, names: Sequence[str], sentinel: str) -> DataFrame:
    """Drop rows where any named column equals ``sentinel``. Unlike with ``!=``, nulls are kept."""
    return df.filter(all_of(~column(name).eqNullSafe(sentinel) for name in names))


def filter_by_key(df: DataFrame, name: str, key: Any) -> DataFrame:
    """Keep rows where the named column equals ``key``."""
    return df.filter(column(name) == key)


def split_by_value(
    df: DataFrame, name: str, values: Iterable[Any]
) -> dict[Any, DataFrame]:
    """Return a lazily filtered DataFrame for each of the given column values."""
    return {value: filter_by_key(df, name, value) for value in values}
