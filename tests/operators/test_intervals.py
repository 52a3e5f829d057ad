import random
from datetime import datetime, timedelta

import pytest
from pyspark.sql.functions import col

from gaugehouse.operators import ordered
from gaugehouse.operators.intervals import find_covering_intervals, merge_intervals
from gaugehouse.sources.tables import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

INTERVALS_SCHEMA = "site string, start timestamp_ntz, end timestamp_ntz, name int"


def at(micros):
    return datetime(1970, 1, 1) + timedelta(microseconds=micros)


@pytest.fixture(scope="module")
def spans():
    """Generate microsecond-scale intervals around the epoch so endpoints often coincide. Some are empty or reversed."""
    rng = random.Random(1)
    starts = [rng.randrange(-900, 900) for _ in range(500)]
    ends = [start + rng.choice([-1, 0, 1, 1, 2, 3, 4, 9, 33]) for start in starts]
    sites = rng.choices(["hot", "hot", "hot", "cold", None], k=500)
    return [
        *zip(sites, map(at, starts), map(at, ends), range(500)),
        ("cold", at(-300), at(10**15), 500),
    ]


@pytest.fixture(scope="module")
def many_sites():
    """Generate intervals skewed toward one of many sites, with duplicates, shared endpoints and null sites or timestamps."""
    rng = random.Random(2)
    sites = ["hot"] * 200 + [f"site {number}" for number in range(100)] * 6
    starts = [
        rng.randrange(-150, 150) if site == "hot" else rng.randrange(-4, 4)
        for site in sites
    ]
    ends = [start + rng.randrange(-1, 4) for start in starts]
    rows = [*zip(sites, map(at, starts), map(at, ends), range(len(sites)))]
    rows_with_nulls = [
        (None, at(0), at(5), 0),
        ("site 1", None, at(5), 0),
        ("site 1", at(0), None, 0),
        ("hot", at(0), None, 0),
    ]
    return [*rows, *rows[::7], *rows_with_nulls, ("site 2", at(1), at(10**15), 0)]


def test_merge_intervals_matches_sequential_reference(spark, spans):
    valid_intervals = sorted(
        interval[:3] for interval in spans if interval[0] and interval[1] < interval[2]
    )
    episodes = []
    for site, start, end in valid_intervals:
        concurrency = sum(
            other[0] == site and other[1] <= start < other[2]
            for other in valid_intervals
        )
        if episodes and episodes[-1][0] == site and start <= episodes[-1][2]:
            _, episode_start, episode_end, count, peak = episodes.pop()
            episodes.append(
                (
                    site,
                    episode_start,
                    max(episode_end, end),
                    count + 1,
                    max(peak, concurrency),
                )
            )
        else:
            episodes.append((site, start, end, 1, concurrency))
    merged = merge_intervals(
        create_inline_table(spark, spans, INTERVALS_SCHEMA), ["site"], "start", "end"
    )
    assert [row[:5] for row in collect_sorted_rows(merged)] == episodes


def test_merge_intervals_counts_duplicates_and_skips_nulls_in_skewed_data(
    spark, many_sites
):
    valid_intervals = sorted(
        interval[:3]
        for interval in many_sites
        if None not in interval and interval[1] < interval[2]
    )
    episodes = []
    for site, start, end in valid_intervals:
        concurrency = sum(
            other[0] == site and other[1] <= start < other[2]
            for other in valid_intervals
        )
        should_merge = episodes and episodes[-1][0] == site and start <= episodes[-1][2]
        _, episode_start, episode_end, count, peak, duration_sum = (
            episodes.pop() if should_merge else (site, start, end, 0, 0, timedelta())
        )
        episodes.append(
            (
                site,
                episode_start,
                max(episode_end, end),
                count + 1,
                max(peak, concurrency),
                duration_sum + (end - start),
            )
        )
    minute = timedelta(minutes=1)
    expected = [
        (*episode[:5], (episode[2] - episode[1]) / minute, episode[5] / minute)
        for episode in episodes
    ]
    merged = merge_intervals(
        create_inline_table(spark, many_sites, INTERVALS_SCHEMA),
        ["site"],
        "start",
        "end",
    )
    assert_same_rows(merged.collect(), expected)


def test_merge_intervals_slices_only_hot_keys_in_one_pass(
    spark, many_sites, monkeypatch
):
    original_ordered_slices = ordered.ordered_slices
    sliced_sites = []

    def ordered_slices_spy(df, order_by):
        sliced = original_ordered_slices(df, order_by)
        sliced_sites.append({row.site for row in sliced.collect()})
        return sliced

    monkeypatch.setattr(ordered, "ordered_slices", ordered_slices_spy)
    merge_intervals(
        create_inline_table(spark, many_sites, INTERVALS_SCHEMA),
        ["site"],
        "start",
        "end",
    )
    assert sliced_sites == [{"hot"}]


def test_intervals_merge_across_partition_boundaries(spark):
    overlapping_intervals = [
        ("a", at(micros), at(micros + 2), 0)
        for micros in [*range(200), *range(300, 500)]
    ]
    merged = merge_intervals(
        create_inline_table(spark, overlapping_intervals, INTERVALS_SCHEMA),
        ["site"],
        "start",
        "end",
    )
    assert [row[:5] for row in collect_sorted_rows(merged)] == [
        ("a", at(0), at(201), 200, 2),
        ("a", at(300), at(501), 200, 2),
    ]


def test_merge_intervals_handles_ungrouped_and_empty_input(spark):
    adjacent = create_inline_table(
        spark, [("a", at(0), at(2), 0), (None, at(2), at(3), 1)], INTERVALS_SCHEMA
    )
    assert [
        row[:4]
        for row in collect_sorted_rows(merge_intervals(adjacent, [], "start", "end"))
    ] == [(at(0), at(3), 2, 1)]
    assert merge_intervals(adjacent.limit(0), ["site"], "start", "end").count() == 0


def test_covering_intervals_match_brute_force_reference(spark, spans):
    points = [
        (site, at(micros))
        for site in ("hot", "cold", "other", None)
        for micros in range(-950, 950)
    ]
    covering = {
        (point_site, ts): [
            name
            for site, start, end, name in spans
            if point_site and site == point_site and start <= ts < end
        ]
        for point_site, ts in points
    }
    points_df = create_inline_table(
        spark,
        [*points, *points[:9], ("hot", None)],
        "site string, moment timestamp_ntz",
    )
    intervals_df = create_inline_table(spark, spans, INTERVALS_SCHEMA)
    actual = find_covering_intervals(
        points_df, intervals_df, ["site"], "moment", "start", "end", col("name")
    )
    assert collect_sorted_rows(actual) == sorted(
        (*point, len(names), min(names)) for point, names in covering.items() if names
    )


@pytest.mark.parametrize("copies_count", [True, False])
def test_covering_intervals_count_duplicates_unless_deduplicated(
    spark, many_sites, copies_count
):
    candidates = [
        interval
        for interval in (many_sites if copies_count else set(many_sites))
        if None not in interval
    ]
    points = [
        (site, at(micros))
        for site in {interval[0] for interval in many_sites}
        for micros in (-3, 0, 0, 1, 9)
    ]
    covering = {
        (point_site, ts): [
            name
            for site, start, end, name in candidates
            if site == point_site and start <= ts < end
        ]
        for point_site, ts in points
    }
    points_df = create_inline_table(spark, points, "site string, moment timestamp_ntz")
    intervals_df = create_inline_table(spark, many_sites, INTERVALS_SCHEMA)
    options = {} if copies_count else {"deduplicate": lambda df: df.distinct()}
    actual = find_covering_intervals(
        points_df,
        intervals_df,
        ["site"],
        "moment",
        "start",
        "end",
        col("name"),
        **options,
    )
    assert collect_sorted_rows(actual) == sorted(
        (*point, len(names), min(names)) for point, names in covering.items() if names
    )
