"""Tests of invariants and error bounds for samples, estimates and models, which have no single expected output."""

import numpy as np
import pandas as pd
import pytest
from pyspark.sql.functions import col

from gaugehouse.operators.regression import student_t_critical_value
from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.exploration import distributions, profiles
from gaugehouse.plans.facilities.queries import weekday_pairing_fit_band
from gaugehouse.plans.health import risk
from gaugehouse.plans.rates.queries import rate_export_sample, scatter_points
from gaugehouse.sources.tables import Warehouse, read_table
from tests.support import (
    data_folder,
    make_table,
    collect_sorted_rows,
    run_sql,
    reference_kde,
)


@pytest.fixture(params=["sample", "odd"])
def folder(request, odd_folder):
    return data_folder("sf0.01") if request.param == "sample" else odd_folder


def test_exact_sample_returns_ten_percent_of_rows(spark, folder):
    rows = run_sql(
        "SELECT line_id, export_file, process_group, actual_rate FROM rate_exports",
        folder,
    ).fetchall()
    sample = collect_sorted_rows(rate_export_sample(spark, folder))
    assert len(set(sample)) == len(sample) == len(rows) // 10
    assert set(sample) <= set(rows)


def test_scatter_sample_is_capped_at_500_points_per_process(spark, folder):
    sql = f"""
        SELECT line_id, process_group, predicted_exact / 1e9 AS x, actual_exact / 1e9 AS y
        FROM ({load_sql_definition("parsed_lines")}) WHERE process_group IS NOT NULL AND x + y IS NOT NULL
    """
    all_points = run_sql(sql, folder)
    sample_df = scatter_points(spark, folder)
    assert set(collect_sorted_rows(sample_df)) <= set(all_points.fetchall())
    expected_sizes = all_points.aggregate(
        "process_group, least(count(*), 500)"
    ).fetchall()
    assert collect_sorted_rows(
        sample_df.distinct().groupBy("process_group").count()
    ) == sorted(expected_sizes)


def test_approx_quantiles_stay_within_rank_error_bound(spark, folder):
    sql = "SELECT process_group, list(total_hours) FROM fact_performance WHERE total_hours IS NOT NULL GROUP BY 1"
    hours_by_group = {
        group: np.array(values) for group, values in run_sql(sql, folder).fetchall()
    }
    estimates = distributions.approx_quantiles(spark, folder).collect()
    assert len(estimates) == 5 * len(hours_by_group)
    for group, permille, n, estimate in estimates:
        rank = permille / 1000 * n
        tolerance = 0.001 * n + 1
        assert n == len(hours_by_group[group])
        assert (
            (hours_by_group[group] < estimate).sum() - tolerance
            <= rank
            <= (hours_by_group[group] <= estimate).sum() + tolerance
        )


def test_approx_distinct_counts_are_within_tolerance(spark, folder):
    sql = """
        SELECT coalesce(month, 'all'), count(*), count(DISTINCT [facility_id]),
               count(DISTINCT (facility_id, process_name, start_time, end_time))
        FROM (SELECT *, strftime(start_time, '%Y-%m') AS month FROM fact_performance WHERE start_time IS NOT NULL)
        GROUP BY ROLLUP (month) ORDER BY 1
    """
    estimates = collect_sorted_rows(profiles.approx_distinct_counts(spark, folder))
    for estimate, exact in zip(estimates, run_sql(sql, folder).fetchall(), strict=True):
        assert estimate[:2] == exact[:2]
        assert estimate[2:] == pytest.approx(exact[2:], rel=0.03)


def test_approx_hot_spots_match_exact_heavy_hitters(spark, folder):
    sql = """
        SELECT facility_id, process_name, count(*) AS n FROM fact_performance
        WHERE facility_id IS NOT NULL AND process_name IS NOT NULL
        GROUP BY 1, 2 QUALIFY 200 * n >= sum(n) OVER ()
    """
    assert collect_sorted_rows(profiles.approx_hot_spots(spark, folder)) == sorted(
        run_sql(sql, folder).fetchall()
    )


def test_approx_density_is_close_to_reference_kde(spark, folder):
    values = (
        pd.read_parquet(f"{folder}/fact_forecast.parquet")["forecast_value_a"]
        .dropna()
        .to_numpy()
    )
    grid, exact = reference_kde(values)
    _, x, estimate = np.array(
        collect_sorted_rows(distributions.approx_density(spark, folder))
    ).T
    assert x == pytest.approx(grid)
    assert np.abs(estimate - exact).max() < 0.001 * exact.max()


def test_confidence_band_matches_fit_over_all_pairs(spark, folder):
    pairs_sql = load_sql_definition("weekday_pairs")
    sql = f"SELECT minutes_affected AS x, impact_bps AS y FROM ({pairs_sql}) WHERE x + y IS NOT NULL"
    x, y = run_sql(sql, folder).fetchnumpy().values()
    coefficients, covariance = np.polyfit(x, y, 1, cov=True)
    grid = np.vander(np.linspace(x.min(), x.max(), 80), 2)
    fitted = grid @ coefficients
    margin = student_t_critical_value(0.95, len(x) - 2) * np.sqrt(
        np.diag(grid @ covariance @ grid.T)
    )
    expected = np.column_stack(
        [range(80), grid[:, 0], fitted, fitted - margin, fitted + margin]
    )
    assert np.array(
        collect_sorted_rows(weekday_pairing_fit_band(spark, folder))
    ) == pytest.approx(expected, rel=1e-8)


def area_under_roc(scores, labels):
    ranks = scores.rank(na_option="top")
    is_positive = labels == 1
    return (ranks[is_positive].mean() - (is_positive.sum() + 1) / 2) / (
        ~is_positive
    ).sum()


def test_risk_model_outperforms_blood_pressure_baseline(spark, tmp_path):
    warehouse_dir = data_folder("sf0.01")
    report = risk.publish_risk_model(Warehouse(spark, warehouse_dir), str(tmp_path))
    scores_pdf = report.table("scores").toPandas()
    quality = report.table("quality").first()
    test_pdf = pd.read_parquet(f"{warehouse_dir}/health_survey.parquet").query(
        "person_id % 5 == 0 and cardio in (0, 1)"
    )

    assert quality.rows == len(scores_pdf) == len(test_pdf)
    assert quality.area_under_roc == pytest.approx(
        area_under_roc(scores_pdf.risk, scores_pdf.cardio)
    )
    assert quality.area_under_roc > area_under_roc(test_pdf.ap_hi, test_pdf.cardio)
    assert quality.mean_risk == pytest.approx(test_pdf.cardio.mean(), abs=0.05)

    # Synthetic examinations: one with all measurements missing, one with out-of-range values.
    invalid_df = make_table(
        spark,
        "health_survey",
        [{}, {"height": 0, "weight": 70.0, "ap_hi": 16_000, "age": -1}],
    )
    risks = [
        row.risk
        for row in risk.score(
            risk.load_model(spark, f"{tmp_path}/model"), invalid_df
        ).collect()
    ]
    assert 0 < risks[0] == risks[1] < 1


def test_train_test_split_is_disjoint_and_covers_all_labeled_rows(spark, odd_folder):
    examinations_df = read_table(spark, odd_folder, "health_survey")
    train_df, test_df = risk.split_train_test(examinations_df)
    assert train_df.join(test_df, "person_id").count() == 0
    assert (
        train_df.count() + test_df.count()
        == examinations_df.where(col("cardio").isin(0, 1)).count()
    )


@pytest.mark.parametrize("people", [0, 3])
def test_risk_uses_laplace_smoothing_without_positive_labels(spark, people):
    negatives_df = make_table(
        spark, "health_survey", [{"person_id": 1, "cardio": 0, "ap_hi": 120}] * 3
    )
    scores_df = risk.score(risk.train(negatives_df.limit(people)), negatives_df)
    assert [row.risk for row in scores_df.collect()] == pytest.approx(
        [1 / (people + 2)] * 3
    )
