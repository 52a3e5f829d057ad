import numpy as np
import pytest

from gaugehouse.operators import outliers, profile
from gaugehouse.operators.quantiles import Distribution, group_median
from gaugehouse.sources.tables import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows

pytestmark = pytest.mark.usefixtures("like_a_cluster")

RNG = np.random.default_rng(1)
GROUPS = {
    "continuous": list(RNG.lognormal(0, 0.6, 400)),
    "tied": [float(value) for value in RNG.poisson(3, 300)],
    None: [1.0, 2.0, 3.0, 4.0],
    "single": [0.1],
    "constant": [0.1] * 7,
}

# Every group fits in one task at the first size; the continuous group exceeds the second.
TASK_SIZES = [1_000, 50]


@pytest.fixture
def values(spark):
    rows = [
        (group, value)
        for group, samples in GROUPS.items()
        for value in [*samples, None]
    ]
    return create_inline_table(
        spark, [*rows, ("empty", None)], "group string, value double"
    )


def within_whiskers(samples):
    q1, q3 = np.quantile(samples, [0.25, 0.75])
    return [
        value
        for value in samples
        if q1 - 1.5 * (q3 - q1) <= value <= q3 + 1.5 * (q3 - q1)
    ]


@pytest.mark.parametrize("rows_per_task", TASK_SIZES)
def test_summary_stats_match_numpy(values, rows_per_task):
    probabilities = {"low": 0.025, "third": 1 / 3, "median": 0.5, "top": 1.0}
    distribution = Distribution.of(
        values, "value", ["group"], rows_per_task=rows_per_task
    )
    expected = [
        (
            group,
            len(samples),
            1,
            np.mean(samples),
            *np.quantile(samples, [0, *probabilities.values(), 1]),
        )
        for group, samples in GROUPS.items()
    ]
    assert distribution.compact == (rows_per_task == TASK_SIZES[0])
    assert_same_rows(
        distribution.summary(probabilities).collect(),
        [*expected, ("empty", 0, 1, *[None] * 7)],
    )


@pytest.mark.parametrize("broadcast_groups", [1_000, 0])
@pytest.mark.parametrize("rows_per_task", TASK_SIZES)
def test_box_stats_match_numpy(values, monkeypatch, rows_per_task, broadcast_groups):
    monkeypatch.setattr(
        "gaugehouse.operators.quantiles.MAX_BROADCAST_GROUPS", broadcast_groups
    )
    expected = []
    for group, samples in GROUPS.items():
        inliers = within_whiskers(samples)
        quartiles = np.quantile(samples, [0.25, 0.5, 0.75])
        n = len(samples)
        expected.append(
            (
                group,
                n,
                np.mean(samples),
                *quartiles,
                min(inliers),
                max(inliers),
                n - len(inliers),
            )
        )
    assert_same_rows(
        outliers.compute_box_stats(values, "value", ["group"], rows_per_task).collect(),
        expected,
    )


@pytest.mark.parametrize("rows_per_task", [*TASK_SIZES, 390])
def test_iterative_trimming_matches_sequential_reference(values, rows_per_task):
    expected = []
    for group, samples in GROUPS.items():
        retained, iterations = samples, 0
        while len(inliers := within_whiskers(retained)) < len(retained):
            retained, iterations = inliers, iterations + 1
        expected.append(
            (
                group,
                iterations,
                len(retained),
                len(samples) - len(retained),
                min(retained),
                max(retained),
                np.mean(retained),
            )
        )
    assert max(row[1] for row in expected) > 1
    assert_same_rows(
        outliers.trim_outliers_iteratively(
            values, "value", ["group"], rows_per_task
        ).collect(),
        expected,
    )


def test_median_averages_two_middle_values(values):
    medians = dict(group_median(values, ["group"], "value").collect())
    assert (medians[None], medians["empty"]) == (2.5, None)


def test_trim_quantiles_uses_inclusive_bounds_from_unfiltered_input(spark):
    rows = [(number, (number + 20) % 41) for number in range(41)]
    trimmed = outliers.trim_quantiles(
        create_inline_table(spark, [*rows, (None, None)], "a int, b int"), ["a", "b"]
    )
    assert collect_sorted_rows(trimmed) == [
        (a, b) for a, b in rows if 1 <= a <= 39 and 1 <= b <= 39
    ]


def test_stddev_is_numerically_stable_with_large_offset(spark):
    df = create_inline_table(
        spark, [(1e9 + step,) for step in (1, 2, 3, 4)], "x double"
    )
    stats = profile.describe_numeric(df).first()
    assert (stats.q1 - 1e9, stats.std) == pytest.approx(
        (1.75, np.std([1, 2, 3, 4], ddof=1))
    )
