import numpy as np
import pytest

from gaugehouse.operators import charts, density
from gaugehouse.sources.tables import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows, reference_kde

RNG = np.random.default_rng(1)
SKEWED_VALUES = RNG.lognormal(3, 0.7, 3_000)


def make_values_df(spark, values):
    return create_inline_table(
        spark, [(value,) for value in [*values, None]], "x double"
    )


def numpy_bins(values, bins):
    counts, edges = np.histogram(values, bins)
    return [
        (index, edges[index], edges[index + 1], int(count))
        for index, count in enumerate(counts)
    ]


def test_equal_width_bins_match_numpy(spark):
    assert_same_rows(
        charts.histogram(make_values_df(spark, SKEWED_VALUES), "x", 30).collect(),
        numpy_bins(SKEWED_VALUES, 30),
    )


@pytest.mark.parametrize(
    ("values", "rule"),
    [(SKEWED_VALUES, "fd"), ([0.0] * 30 + [1.0, 7.0], "sturges"), ([4.0] * 5, 1)],
)
def test_auto_binning_uses_rule_with_narrower_bins(spark, values, rule):
    assert_same_rows(
        charts.histogram_auto(make_values_df(spark, values), "x").collect(),
        numpy_bins(values, rule),
    )


def test_bins_are_right_open_except_the_last(spark):
    bins = charts.histogram_fixed(
        make_values_df(spark, [39.9, 40.0, 45.0, 60.0, 60.1]), "x", 40, 60, 4
    )
    assert collect_sorted_rows(bins) == [
        (0, 40, 45, 1),
        (1, 45, 50, 1),
        (2, 50, 55, 0),
        (3, 55, 60, 1),
    ]


@pytest.mark.parametrize(
    "chart", [charts.histogram, charts.histogram_auto, density.kernel_density]
)
def test_all_null_input_returns_no_rows(spark, chart):
    assert chart(make_values_df(spark, []), "x").count() == 0


@pytest.mark.parametrize("curve", [density.kernel_density, density.binned_density])
def test_density_is_empty_for_constant_input(spark, curve):
    assert curve(make_values_df(spark, [0.1] * 9), "x").count() == 0


@pytest.mark.parametrize(
    "values", [SKEWED_VALUES.round(), np.array([1.0, 2.0]), SKEWED_VALUES * 1e-9]
)
def test_kernel_density_matches_reference_kde(spark, values):
    grid, expected = reference_kde(values)
    _, x, actual = np.array(
        collect_sorted_rows(density.kernel_density(make_values_df(spark, values), "x"))
    ).T
    assert x == pytest.approx(grid, rel=1e-9, abs=1e-20)
    assert actual == pytest.approx(
        np.where(expected < 1e-12, 0, expected), rel=1e-9, abs=0
    )


@pytest.mark.parametrize("values", [SKEWED_VALUES, np.append(SKEWED_VALUES, 1e7)])
def test_binned_density_approximates_reference_kde(spark, values):
    _, expected = reference_kde(values)
    actual = np.array(
        collect_sorted_rows(density.binned_density(make_values_df(spark, values), "x"))
    )[:, 2]
    assert np.abs(actual - expected).max() < 0.001 * expected.max()


def test_point_series_drops_null_coordinates(spark):
    df = create_inline_table(
        spark, [(1, 1, 2), (2, None, 3), (3, 4, 5)], "id int, a int, b int"
    )
    assert collect_sorted_rows(charts.build_point_series(df, "a", "b", "id")) == [
        (1, 1, 2),
        (3, 4, 5),
    ]
    assert charts.build_point_series(df, "a", "b", "id", max_points=1).count() == 1
