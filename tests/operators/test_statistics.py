import numpy as np
import pandas as pd
import pytest

from gaugehouse.operators import regression
from gaugehouse.operators.correlation import correlation_matrix
from gaugehouse.sources.tables import create_inline_table
from tests.support import assert_same_rows, collect_sorted_rows


def test_correlation_matrix_matches_pandas(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(
        rng.normal(size=(200, 3)).cumsum(axis=1) + 1e4, columns=list("abc")
    )
    pdf = pdf.mask(rng.random(pdf.shape) < 0.2)
    rows = [
        [None if np.isnan(value) else value for value in row] for row in pdf.to_numpy()
    ]
    matrix_df = correlation_matrix(
        create_inline_table(spark, rows, "a double, b double, c double"),
        list("abc"),
        full=True,
    )
    expected = [
        (x, y, int((pdf[x] + pdf[y]).count()), pdf.corr()[x][y])
        for x in "abc"
        for y in "abc"
    ]
    assert_same_rows(matrix_df.collect(), expected)


def test_correlation_is_null_when_column_is_constant_over_complete_pairs(spark):
    rows = [("constant", 0.1, float(i)) for i in range(30)] + [
        ("constant", 5.0, None),
        ("single", 1.0, 2.0),
    ]
    matrix_df = correlation_matrix(
        create_inline_table(spark, rows, "site string, a double, b double"),
        ["a", "b"],
        ["site"],
    )
    assert collect_sorted_rows(matrix_df) == [
        ("constant", "b", "a", 30, None),
        ("single", "b", "a", 1, None),
    ]


def test_correlation_merges_batches_with_different_means_and_preserves_zero_variance(
    spark,
):
    df = spark.range(30_000, numPartitions=6).selectExpr(
        "1e9 + id div 5000 AS step",
        "sin(id) + id / 9000 AS wave",
        "if(id % 2 = 0, 0.1, id) AS even",
        "if(id % 2 = 0, id, null) AS gaps",
    )
    correlations = {
        (row[0], row[1]): row.correlation
        for row in correlation_matrix(df, df.columns).collect()
    }
    pdf = df.toPandas()
    assert correlations["wave", "step"] == pytest.approx(
        np.corrcoef(pdf.wave, pdf.step)[0, 1], rel=1e-7
    )
    assert correlations["gaps", "even"] is None


def test_empty_input_returns_null_correlations(spark):
    assert collect_sorted_rows(
        correlation_matrix(create_inline_table(spark, [], "a int, b int"), ["a", "b"])
    ) == [("b", "a", 0, None)]


def test_fit_line_requires_two_distinct_x_values(spark):
    constant_x_rows = [("pole", 1, 1.0), ("pole", 1, 2.0)]
    rows = [
        ("line", 1, 3.0),
        ("line", 3, 7.0),
        ("line", None, 50.0),
        ("line", 9, None),
        *constant_x_rows,
    ]
    fits_df = regression.fit_line(
        create_inline_table(spark, rows, "kind string, x int, y double"),
        "x",
        "y",
        ["kind"],
    )
    projected_df = regression.project_line(fits_df, 4, 5).select(
        "kind", "n", "x", "predicted"
    )
    expected = [
        ("line", 2, 4, 9.0),
        ("line", 2, 5, 11.0),
        ("pole", 2, 4, None),
        ("pole", 2, 5, None),
    ]
    assert_same_rows(projected_df.collect(), expected)


# Two-sided 95% critical values of Student's t-distribution, from published tables.
T_CRITICAL_VALUES = {
    1: 12.706204736,
    2: 4.302652730,
    5: 2.570581836,
    10: 2.228138852,
    30: 2.042272456,
    1000: 1.962339081,
}


@pytest.mark.parametrize(
    ("degrees", "bound"), [*T_CRITICAL_VALUES.items(), (1e15, 1.959963985)]
)
def test_t_critical_value_matches_published_tables(degrees, bound):
    assert regression.student_t_critical_value(0.95, degrees) == pytest.approx(
        bound, abs=2e-9
    )


def test_t_critical_value_is_continuous_at_method_threshold():
    below, above = (
        regression.student_t_critical_value(0.95, dof) for dof in (10_000, 10_000.001)
    )
    assert below == pytest.approx(above, abs=1e-9)


def test_weighted_confidence_band_matches_fit_on_repeated_points(spark):
    rows = [
        (1, 1.0, 2.0),
        (1, 2.0, 5.0),
        (2, 4.0, 4.0),
        (2, 7.0, 11.0),
        (3, 3.0, 9.0),
        (3, 9.0, 10.0),
    ]
    points_df = create_inline_table(spark, rows, "repeats int, x double, y double")
    moments_df = regression.compute_line_moments(points_df, "x", "y", ["repeats"])
    band = np.array(
        collect_sorted_rows(
            regression.fit_confidence_band(moments_df, weight="repeats", points=5)
        )
    )

    x, y = np.array([(x, y) for repeats, x, y in rows for _ in range(repeats)]).T
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.vander(np.linspace(1, 9, 5), 2)
    fitted = grid @ coefficients
    margin = T_CRITICAL_VALUES[len(x) - 2] * np.sqrt(
        np.diag(grid @ covariance @ grid.T)
    )
    assert band == pytest.approx(
        np.column_stack(
            [range(5), grid[:, 0], fitted, fitted - margin, fitted + margin]
        )
    )


@pytest.mark.parametrize("points", [[], [(1, 1), (2, 2)], [(1, 1), (1, 2), (1, 3)]])
def test_confidence_band_is_empty_for_too_few_points_or_constant_x(spark, points):
    moments_df = regression.compute_line_moments(
        create_inline_table(spark, points, "x int, y int"), "x", "y"
    )
    assert regression.fit_confidence_band(moments_df).count() == 0
