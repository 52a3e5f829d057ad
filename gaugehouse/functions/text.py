"""Text cleaning. Lengths and positions are measured in code points, and nulls propagate."""

import re
from typing import Literal

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    concat,
    get,
    greatest,
    initcap,
    lit,
    ltrim,
    regexp_replace,
    replace,
    rtrim,
    split,
    trim,
)

from gaugehouse.functions.expressions import ColumnOrName, column

OUTER_WHITE_SPACE = r"(?U)\A\s+|(?<!\s)\s+\z"

_TRIM_FUNCTIONS = {"both": trim, "left": ltrim, "right": rtrim}


def strip_chars(
    text: ColumnOrName, chars: str, side: Literal["both", "left", "right"] = "both"
) -> Column:
    """Strip ``chars`` from one or both ends. ``chars`` is a set of characters, not a prefix or suffix."""
    return _TRIM_FUNCTIONS[side](column(text), lit(chars))


def strip_whitespace(text: ColumnOrName) -> Column:
    """Strip leading and trailing whitespace, including the tabs and line breaks that ``trim`` leaves."""
    return regexp_replace(column(text), OUTER_WHITE_SPACE, "")


def title_case(text: ColumnOrName) -> Column:
    """Trim the text and convert each space-separated word to title case."""
    return initcap(strip_whitespace(text))


def replace_text(text: ColumnOrName, old: str, new: str) -> Column:
    """Replace every occurrence of ``old``, matched literally rather than as a regex."""
    return replace(column(text), lit(old), lit(new))


def concat_text(*parts: ColumnOrName, separator: str = "") -> Column:
    """Concatenate the parts with ``separator``. Unlike ``concat_ws``, returns null if any part is null."""
    exprs = [expr for part in parts for expr in (lit(separator), column(part))]
    return concat(*exprs[1:])


def slice_text(text: ColumnOrName, start: int = 0, stop: int | None = None) -> Column:
    """Slice like Python's ``text[start:stop]``: zero-based, end-exclusive, negative indices counted from the end."""
    text = column(text)
    length = F.length(text)

    def resolve_index(index: int) -> Column:
        return lit(index) if index >= 0 else greatest(length + index, lit(0))

    end = length if stop is None else resolve_index(stop)
    return text.substr(resolve_index(start) + 1, end - resolve_index(start))


def split_piece(text: ColumnOrName, separator: str, index: int) -> Column:
    """Split on a literal separator and return the part at the zero-based ``index``; null if out of range."""
    return get(split(column(text), re.escape(separator), index + 2), index)
