"""Helpers for building column expressions."""

import operator
from collections.abc import Iterable, Mapping
from functools import reduce
from typing import Any

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, struct, when

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Quote a column name with backticks so that dots, spaces and slashes are treated literally."""
    return "`" + name.replace("`", "``") + "`"


def column(col: ColumnOrName) -> Column:
    """Convert ``col`` to a Column. A string is treated as a literal column name, never a nested field path."""
    return col if isinstance(col, Column) else F.col(quoted(col))


def columns(cols: Iterable[ColumnOrName]) -> list[Column]:
    """Convert each item in ``cols`` to a Column."""
    return [column(col) for col in cols]


def alias_columns(expressions: Mapping[str, ColumnOrName]) -> list[Column]:
    """Alias each expression to its key."""
    return [column(expression).alias(name) for name, expression in expressions.items()]


def struct_of(**fields: ColumnOrName) -> Column:
    """Build a struct from the named fields, in the order given."""
    return struct(*alias_columns(fields))


def all_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with AND; true if there are none."""
    return reduce(operator.and_, conditions, lit(True))


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR; false if there are none."""
    return reduce(operator.or_, conditions, lit(False))


def first_match(cases: Iterable[tuple[Column, Any]], default: Any = None) -> Column:
    """Build a CASE WHEN expression from ordered ``(condition, value)`` pairs, falling back to ``default``."""
    case_expr = None
    for condition, value in cases:
        case_expr = (
            when(condition, value)
            if case_expr is None
            else case_expr.when(condition, value)
        )
    return lit(default) if case_expr is None else case_expr.otherwise(default)


def lookup(
    col: ColumnOrName, mapping: Mapping[Any, Any], default: Any = None
) -> Column:
    """Look up each value in a small literal ``mapping``, returning ``default`` for unmapped and null values."""
    key_col = column(col)
    return first_match(
        ((key_col == key, value) for key, value in mapping.items()), default
    )


def is_not_in(col: ColumnOrName, values: Iterable[Any]) -> Column:
    """Return true unless the value is in ``values``. Unlike SQL's NOT IN, a null input returns true."""
    return ~coalesce(column(col).isin(list(values)), lit(False))
