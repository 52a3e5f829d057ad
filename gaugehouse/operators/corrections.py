"""Apply cell-level updates from a corrections table, which may be as large as the target table.

Each correction sets ``column_name`` to ``new_value`` in the rows where ``key_column`` equals ``key_value``. Both values
are strings and are cast to their column's type. Conflicting corrections for a cell are resolved by ``priority``.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, isnotnull, lit, struct, when

from gaugehouse.functions.expressions import column, first_match
from gaugehouse.operators.conversion import cast_column_strict
from gaugehouse.operators.joins import salted_join
from gaugehouse.operators.skew import find_hot_keys
from gaugehouse.session import map_concurrently
from gaugehouse.sources.schemas import SchemaError
from gaugehouse.sources.tables import collect_bounded

CHANGED_CELLS = "changed_cells"


def apply_corrections(
    df: DataFrame, corrections: DataFrame, key_columns: Sequence[str]
) -> DataFrame:
    """Return the corrected table, with a ``changed_cells`` count for each row.

    Corrections match the original values exactly, and null keys never match. Conflicts are resolved by the earliest key
    in ``key_columns``, then the highest priority, then the greatest new value, so ordering and duplicates do not affect
    the result. Raises ``SchemaError`` if a correction uses any other key or targets an unknown column.
    """
    types = {field.name: field.dataType for field in df.schema}
    key_target_pairs = corrections.select("key_column", "column_name").distinct()
    targets_by_key: dict[str, list[str]] = {}
    for key, name in collect_bounded(
        key_target_pairs, len(types) ** 2, "kinds of corrections"
    ):
        if key not in key_columns or name not in types:
            raise SchemaError(f"cannot correct {name} by {key}")
        targets_by_key.setdefault(key, []).append(name)

    hot_keys = map_concurrently(
        df.sparkSession, lambda key: find_hot_keys(df, [key]), targets_by_key
    )
    entry = struct("priority", "new_value")
    candidates = {name: [] for name in types}
    joined = df
    for key_index, key in enumerate(
        key for key in key_columns if key in targets_by_key
    ):
        aliases = {
            name: f"_entry_{key_index}_{target_index}"
            for target_index, name in enumerate(targets_by_key[key])
        }
        resolved_corrections = (
            corrections.filter(col("key_column") == key)
            .groupBy(cast_column_strict("key_value", types[key]).alias(key))
            .agg(
                *(
                    F.max(when(col("column_name") == name, entry)).alias(alias)
                    for name, alias in aliases.items()
                )
            )
        )
        joined = salted_join(joined, resolved_corrections, [key], hot_keys[key])
        for name, alias in aliases.items():
            candidates[name].append(
                (
                    isnotnull(alias),
                    cast_column_strict(col(alias)["new_value"], types[name], name),
                )
            )

    corrected = {name: first_match(candidates[name], column(name)) for name in types}
    change_count = sum(
        (
            (~corrected[name].eqNullSafe(column(name))).cast("int")
            for name in types
            if candidates[name]
        ),
        lit(0),
    )
    return joined.select(
        *(value.alias(name) for name, value in corrected.items()),
        change_count.alias(CHANGED_CELLS),
    )
