"""Merge overlapping time intervals and find the intervals that cover a timestamp.

Intervals are half-open: ``[start, end)``. Neither operator compares rows pairwise, so cost scales with the row count
rather than the amount of overlap. Groups that are too large for one task are split across several.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    bit_get,
    bool_or,
    call_function,
    coalesce,
    col,
    collect_set,
    count,
    explode,
    greatest,
    least,
    length,
    lit,
    when,
)

from gaugehouse.functions.dates import to_epoch_micros
from gaugehouse.functions.expressions import column, columns
from gaugehouse.operators.aggregates import summarize
from gaugehouse.operators.filters import filter_not_null
from gaugehouse.operators.ordered import SLICE, running_total
from gaugehouse.operators.ranking import sort_keys
from gaugehouse.operators.reshape import stack_rows, union_by_name
from gaugehouse.operators.skew import split_by_group_size
from gaugehouse.workspace import materialize, stage

_MICROS_PER_MINUTE = 60_000_000


def merge_intervals(
    df: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    """Merge transitively overlapping or adjacent intervals into episodes, returning one row per group and episode.

    Outputs ``episode_start, episode_end``, the count of ``intervals``, their maximum concurrency ``peak_intervals``,
    the episode's ``elapsed_minutes`` and the summed interval durations ``booked_minutes``. Rows with a null key or
    without a positive duration are dropped.

    Reads ``df`` once. Each small group is shuffled once, before its intervals are expanded into start and end events,
    and runs its sweep-line pass in one task. Only large groups are processed in slices.
    """
    duration_micros = (to_epoch_micros(end) - to_epoch_micros(start)).cast("double")
    start_event = {
        "moment": column(start),
        "started": lit(1),
        "change": lit(1),
        "micros": duration_micros,
    }
    end_event = {
        "moment": column(end),
        "started": lit(0),
        "change": lit(-1),
        "micros": lit(0.0),
    }
    events = [event | {"until": column(end)} for event in (start_event, end_event)]

    valid_df = materialize(
        _filter_valid_intervals(df, by, start, end).select(columns([*by, start, end]))
    )
    [small_df], [large_df] = split_by_group_size(
        [valid_df], by, [2], 2 * valid_df.count()
    )
    episode_dfs = [
        _sweep_small_groups(stack_rows(small_df, by, events), by),
        _sweep_large_groups(stack_rows(large_df, by, events), by),
    ]
    return union_by_name(episode_dfs).select(
        *columns(by),
        col("moment").alias("episode_start"),
        col("until").alias("episode_end"),
        col("started").alias("intervals"),
        col("running").alias("peak_intervals"),
        (
            (to_epoch_micros("until") - to_epoch_micros("moment")) / _MICROS_PER_MINUTE
        ).alias("elapsed_minutes"),
        (col("micros") / _MICROS_PER_MINUTE).alias("booked_minutes"),
    )


def find_covering_intervals(
    timestamps: DataFrame,
    intervals: DataFrame,
    by: Sequence[str],
    at: str,
    start: str,
    end: str,
    preference: Column,
    deduplicate: Callable[[DataFrame], DataFrame] = lambda df: df,
) -> DataFrame:
    """Count the intervals ``covering`` each distinct group and timestamp ``at``, and select the ``preferred`` one.

    ``preferred`` is the minimum of ``preference``, an expression on the intervals. Uncovered timestamps are omitted.
    ``intervals`` is read several times, so it should be a stored table. If it has duplicate rows for an interval,
    ``deduplicate`` reduces them to one. That function must group by at least ``by``, ``start``, ``end`` and the columns
    of ``preference``, in which case it needs no extra shuffle for small groups.

    Uses a centred interval tree: each interval is assigned to the highest node whose centre it spans. A timestamp
    before a node's centre is covered by the node's intervals that have started, and one after it by those that have not
    ended. A running count and minimum towards the centre from each side therefore answer all queries at once.

    Each small group is shuffled once, before its rows are exploded, and one task scans its whole tree. Large groups are
    partitioned by node, and only nodes that are themselves large are scanned in slices.
    """
    first = col("first")
    last = col("last")
    node_keys = [*by, "level", "node"]
    side_keys = [*node_keys, "side"]

    def assign_levels(df: DataFrame) -> DataFrame:
        """Return each interval's ``first`` and ``last`` microsecond and the ``level`` of its tree node."""
        bounds_df = df.select(
            *columns(by),
            to_epoch_micros(start).alias("first"),
            (to_epoch_micros(end) - 1).alias("last"),
            preference.alias("preference"),
        )
        # The tree has a separate root on each side of the epoch, so split intervals that cross it.
        pre_epoch = {"first": first, "last": least(last, lit(-1))}
        post_epoch = {"first": greatest(first, lit(0)), "last": last}
        split_df = stack_rows(
            bounds_df, [*by, "preference"], [pre_epoch, post_epoch]
        ).filter(first <= last)
        return split_df.withColumn("level", length(F.bin(first.bitwiseXOR(last))) - 1)

    valid_df = _filter_valid_intervals(intervals, by, start, end)
    levels, interval_count = (
        assign_levels(valid_df).agg(collect_set("level"), count("*")).first()
    )
    queries_df = materialize(
        filter_not_null(timestamps, [*by, at]).select(*columns([*by, at])).distinct()
    )

    def assign_nodes(
        intervals_df: DataFrame, timestamps_df: DataFrame
    ) -> list[DataFrame]:
        """Add the ``node`` index to each interval, and to a copy of each timestamp for every level."""
        exploded_df = timestamps_df.withColumn(
            "level", explode(lit(levels).cast("array<int>"))
        )
        return [
            df.withColumn("node", call_function("shiftright", micros, col("level") + 1))
            for df, micros in [
                (intervals_df, first),
                (exploded_df, to_epoch_micros(at)),
            ]
        ]

    def select_scan_keys(df: DataFrame, *extra_cols: Column | str) -> DataFrame:
        """Select the node keys, ``side`` (0 before the centre, 1 after) and ``way`` (increasing towards the centre)."""
        side = bit_get("micros", "level")
        scan_order = when(side == 0, col("micros")).otherwise(-col("micros"))
        return df.select(
            *columns(node_keys),
            side.alias("side"),
            scan_order.alias("way"),
            *extra_cols,
        )

    def scan_nodes(
        intervals_df: DataFrame, timestamps_df: DataFrame, small_groups: bool
    ) -> DataFrame:
        """Return the probes (one per timestamp and level) covered by at least one interval in their node."""
        endpoints_df = select_scan_keys(
            intervals_df.withColumn(
                "micros", explode(array_distinct(array(first, last)))
            ),
            "preference",
        )
        probes_df = select_scan_keys(
            timestamps_df.withColumn("micros", to_epoch_micros(at)), column(at)
        )
        if small_groups:
            counts_df = endpoints_df.withColumn("count", lit(1))
        else:
            # Pre-aggregate identical endpoints, which would otherwise all land in one slice.
            counts_df = summarize(
                endpoints_df,
                [*side_keys, "way"],
                {"count": count("*"), "preference": F.min("preference")},
            )
        events_df = union_by_name([counts_df, probes_df]).withColumn(
            "is_probe", column(at).isNotNull()
        )
        order_by = ["way", "is_probe"]
        minima = {"preferred": col("preference")}
        scanned_df = running_total(
            events_df,
            "count",
            order_by,
            "covering",
            side_keys,
            minima=minima,
            small_groups=small_groups,
        )
        return scanned_df.filter(col("is_probe") & (col("covering") > 0))

    tree_row_count = 2 * interval_count + len(levels) * queries_df.count()
    (small_df, small_queries_df), (large_df, large_queries_df) = split_by_group_size(
        [valid_df, queries_df], by, [2, len(levels)], tree_row_count
    )
    large_tree = assign_nodes(
        stage(assign_levels(deduplicate(large_df)), "intervals"),
        materialize(large_queries_df),
    )
    small_nodes, large_nodes = split_by_group_size(
        large_tree, node_keys, [2, 1], tree_row_count
    )
    match_dfs = [
        scan_nodes(
            *assign_nodes(assign_levels(deduplicate(small_df)), small_queries_df),
            small_groups=True,
        ),
        scan_nodes(*small_nodes, small_groups=True),
        scan_nodes(*large_nodes, small_groups=False),
    ]
    return summarize(
        union_by_name(match_dfs),
        [*by, at],
        {"covering": F.sum("covering"), "preferred": F.min("preferred")},
    )


def _filter_valid_intervals(
    df: DataFrame, by: Sequence[str], start: str, end: str
) -> DataFrame:
    return filter_not_null(df, by).filter(column(end) > column(start))


def _episode_aggregates() -> dict[str, Column]:
    """Return aggregates over an episode's events. They keep their input names, so they also merge partial episodes."""
    extremes = {
        "moment": F.min("moment"),
        "until": F.max("until"),
        "running": F.max("running"),
    }
    return extremes | {"started": F.sum("started"), "micros": F.sum("micros")}


def _sweep_small_groups(events_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute episodes for small groups. An episode ends when the number of active intervals drops to zero."""
    running_df = running_total(
        events_df, "change", ["moment"], "running", by, small_groups=True
    )
    is_idle = (col("running") == 0).cast("int")
    numbered_df = running_total(
        running_df, is_idle, ["moment"], "episode", by, small_groups=True
    )
    return summarize(
        numbered_df.filter(col("started") > 0), [*by, "episode"], _episode_aggregates()
    )


def _sweep_large_groups(events_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute episodes for large groups per slice. Only a slice's first and last episodes may need merging."""
    deltas_df = summarize(
        events_df,
        [*by, "moment"],
        {name: F.sum(name) for name in ("started", "change", "micros")},
    )
    running_df = running_total(
        deltas_df, "change", ["moment"], "running", by, keep_slice=True
    )

    # A part is the portion of an episode within one slice, identified by its first timestamp.
    was_idle = col("running") == col("change")
    window = Window.partitionBy(SLICE, *columns(by)).orderBy(sort_keys(["moment"]))
    part_id = coalesce(
        F.max(when(was_idle, col("moment"))).over(window), F.min("moment").over(window)
    )
    bounds = {
        "until": F.max("moment"),
        "opens": bool_or(was_idle),
        "closes": F.min("running") == 0,
    }
    parts_df = materialize(
        summarize(
            running_df.withColumn("part", part_id),
            [*by, "part"],
            _episode_aggregates() | bounds,
        )
    )

    starts_episode = col("opens")
    is_complete = starts_episode & col("closes")
    partial_df = running_total(
        parts_df.filter(~is_complete),
        starts_episode.cast("int"),
        ["moment"],
        "episode",
        by,
        small_groups=True,
    )
    return union_by_name(
        [
            parts_df.filter(is_complete),
            summarize(partial_df, [*by, "episode"], _episode_aggregates()),
        ]
    )
