"""Exact quantiles for groups of any size.

Spark's ``percentile`` holds all of a group's distinct values in one task's memory. This module instead aggregates rows
to value counts, computes cumulative ranks within each group, and derives quantiles from those ranks. A group with too
many distinct values for one task is ranked across multiple tasks.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from typing import Self

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc_nulls_last,
    broadcast,
    coalesce,
    col,
    lit,
    struct,
    when,
)

from gaugehouse.functions.expressions import ColumnOrName, column, columns
from gaugehouse.functions.metrics import total
from gaugehouse.operators.joins import lookup_join
from gaugehouse.operators.ordered import running_total
from gaugehouse.operators.skew import ROWS_PER_TASK, join_null_safe
from gaugehouse.workspace import materialize

VALUE = "_value"
FREQUENCY = "_frequency"

MAX_BROADCAST_GROUPS = 50_000

QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}


@dataclass(frozen=True)
class Distribution:
    """Per-group frequency distribution of a numeric column.

    ``counts`` is materialized and has the ``by`` columns, ``VALUE`` and ``FREQUENCY``. ``compact`` is true if no group
    has more than ``rows_per_task`` distinct values. ``few_groups`` is true if a table with one row per group is small
    enough to broadcast.
    """

    counts: DataFrame
    by: Sequence[str]
    compact: bool
    few_groups: bool
    rows_per_task: int

    @classmethod
    def of(
        cls,
        df: DataFrame,
        value: ColumnOrName,
        by: Sequence[str] = (),
        weight: ColumnOrName | None = None,
        rows_per_task: int = ROWS_PER_TASK,
    ) -> Self:
        """Compute value counts in a single pass over ``df``. ``weight`` is an optional frequency weight per row."""
        frequency = F.count("*") if weight is None else F.sum(column(weight))
        grouped = df.groupBy(*columns(by), column(value).cast("double").alias(VALUE))
        counts = materialize(grouped.agg(frequency.alias(FREQUENCY)))
        group_sizes = counts.groupBy(columns(by)).agg(F.count("*").alias("_size"))
        num_groups, max_group_size = group_sizes.agg(
            F.count("*"), coalesce(F.max("_size"), lit(0))
        ).first()
        return cls(
            counts,
            by,
            max_group_size <= rows_per_task,
            num_groups <= MAX_BROADCAST_GROUPS,
            rows_per_task,
        )

    def summary(
        self, quantiles: Mapping[str, float | Fraction] = QUARTILES
    ) -> DataFrame:
        """Return ``n, missing, mean, min_value``, the named quantiles and ``max_value`` for each group.

        Quantile p is interpolated linearly at position p * (n - 1) of the sorted values.
        """
        value = col(VALUE)
        non_null_count = self._present
        min_value, max_value = F.min(value), F.max(value)
        mean = F.sum(value * non_null_count) / F.sum(non_null_count)
        return (
            self._ranked()
            .groupBy(columns(self.by))
            .agg(
                total(non_null_count).alias("n"),
                (total(FREQUENCY) - total(non_null_count)).alias("missing"),
                when(min_value == max_value, min_value).otherwise(mean).alias("mean"),
                min_value.alias("min_value"),
                *(
                    _quantile(probability).alias(name)
                    for name, probability in quantiles.items()
                ),
                max_value.alias("max_value"),
            )
        )

    def beside(self, group_df: DataFrame) -> DataFrame:
        """Join ``counts`` to a DataFrame with one row per group, such as the summary."""
        if not self.by:
            stats = group_df.select(struct("*")).scalar()
            return self.counts.withColumn("_figures", stats).select(
                VALUE, FREQUENCY, "_figures.*"
            )
        if self.few_groups:
            return join_null_safe(self.counts, broadcast(group_df), self.by)
        if self.compact:
            return join_null_safe(self.counts, group_df, self.by)
        return lookup_join(
            self.counts,
            group_df,
            self.by,
            "inner",
            nulls_match=True,
            rows_per_task=self.rows_per_task,
        )

    @property
    def _present(self) -> Column:
        return when(col(VALUE).isNotNull(), col(FREQUENCY))

    def _ranked(self) -> DataFrame:
        """Return ``counts`` with the inclusive cumulative count ``_rank`` and the group's non-null total ``_n``."""
        if not self.compact:
            return running_total(
                self.counts, self._present, [VALUE], "_rank", self.by, total_name="_n"
            )
        window = Window.partitionBy(columns(self.by)).orderBy(asc_nulls_last(VALUE))
        running_window = window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        full_window = window.rowsBetween(
            Window.unboundedPreceding, Window.unboundedFollowing
        )
        count = F.sum(self._present)
        return self.counts.withColumns(
            {"_rank": count.over(running_window), "_n": count.over(full_window)}
        )


def group_median(
    df: DataFrame, by: Sequence[str], value: ColumnOrName, name: str = "median"
) -> DataFrame:
    """Return each group's exact median, or null if all its values are null. Materializes the value counts."""
    return (
        Distribution.of(df, value, by).summary({name: 0.5}).select(columns([*by, name]))
    )


def _quantile(probability: float | Fraction) -> Column:
    """Build a quantile aggregate over ranked counts. The position stays an integer ratio to avoid rounding errors."""
    numerator, denominator = (
        Fraction(probability).limit_denominator().as_integer_ratio()
    )
    scaled_position = (col("_n") - 1) * numerator
    last_index = col("_rank") - 1
    lower = F.min(when((last_index + 1) * denominator > scaled_position, col(VALUE)))
    upper = F.min(when(last_index * denominator >= scaled_position, col(VALUE)))
    interpolated = lower + (upper - lower) * (
        F.max(scaled_position) % denominator / denominator
    )
    return when(lower == upper, lower).otherwise(interpolated)
