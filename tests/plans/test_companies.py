import pytest

from gaugehouse.plans.companies import cohorts, features, gaps, markets, overview, trend
from gaugehouse.sources.csv import CsvSource
from tests.support import assert_same_rows, collect_sorted_rows

# Synthetic companies with a duplicate, a misspelling, a wrong founding year, unparseable text and missing values.
COMPANIES_CSV = """\
row_id,company,valuation,date_joined,industry,city,country_region,continent,year_founded,select_investors
1,Alder,$4B,2021-01-01,Fintech,Oslo,Norland,Europe,2001,"A, B"
2,Alder,$4B,2021-01-01,Fintech,Oslo,Norland,Europe,2001,"A, B"
3,Zelmorvique Labs,$2B,7/4/2020,FinTech,,Southia,Asia,2021,C
4,,$9B,1/4/2021,Mining,"",Southia,Atlantis,1991,
5,Cedar,$1.5B,TBD,,Lima,,,,D
"""


@pytest.fixture
def publish(spark, tmp_path):
    (tmp_path / "companies.csv").write_text(COMPANIES_CSV)
    source = CsvSource(spark, str(tmp_path / "companies.csv"))
    return lambda job, **options: job(source, str(tmp_path / "out"), **options)


def test_overview(publish):
    report = publish(overview.publish_overview)
    assert collect_sorted_rows(report.table("industry_maxima")) == [
        ("FinTech", -1, 2),
        ("Fintech", 20, 4),
        ("Mining", 30, 9),
    ]
    assert collect_sorted_rows(report.table("sample"))[3:] == [
        (4, "Mining", 30, 9, 30, 9),
        (5, *[None] * 5),
    ]
    assert ("city", 6, "string", 5, 50, 4) in collect_sorted_rows(
        report.table("profile")
    )
    assert collect_sorted_rows(
        report.table("numeric_summary").select("column_name", "n", "median")
    ) == [("year_founded", 4, 2001)]


def test_cohorts(publish):
    report = publish(cohorts.publish_cohorts)
    assert collect_sorted_rows(report.table("cohorts")) == [
        ("founded_year", "1991", 1, 30),
        ("founded_year", "2001", 2, 20),
        ("founded_year", "2021", 1, -1),
        ("joined_year", "2020", 1, None),
        ("joined_year", "2021", 3, None),
        ("quarter", "2020-Q3", 1, 2),
        ("quarter", "2021-Q1", 3, 17 / 3),
        ("week_2021", "2021-W01", 0, None),
        ("week_2021", "2021-W53", 2, None),
    ]
    assert collect_sorted_rows(report.table("duplicates")) == [(5, 4, 1, 2)]


def test_missing_value_audit(publish):
    report = publish(gaps.publish_missing_audit)
    audit = {
        (measure, item): value
        for measure, item, value in report.table("audit").collect()
    }
    assert len(audit) == 13
    assert (audit["missing_cells", "city"], audit["missing_cells", "valuation"]) == (
        1,
        0,
    )
    assert (audit["incomplete_rows", "Southia"], audit["duplicate_rows", None]) == (
        2,
        1,
    )
    assert audit["pct_lost_dropping_rows", None] == 60
    assert audit["pct_lost_dropping_columns", None] == pytest.approx(700 / 9)
    assert [row[0] for row in collect_sorted_rows(report.table("incomplete_rows"))] == [
        3,
        4,
        5,
    ]


def test_markets(publish):
    report = publish(markets.publish_markets, leaders=1)
    assert collect_sorted_rows(report.table("ranking")) == [
        ("Norland", 8, 2, 1),
        ("Southia", 11, 1, None),
    ]
    assert collect_sorted_rows(report.table("without_leaders")) == [
        ("Norland", 8, 2, 1)
    ]


def test_features(publish):
    report = publish(features.publish_features)
    assert report.table("features").columns[-2:] == [
        "industry_Fintech",
        "industry_Mining",
    ]
    assert collect_sorted_rows(report.table("features")) == [
        (1, 2001, "Fintech", 20, False, 4, "low", 3, 0, 1, 0),
        (2, 2001, "Fintech", 20, True, 4, "low", 3, 0, 1, 0),
        (3, 2011, "Fintech", 9, False, 2, "low", 2, 1, 1, 0),
        (4, 1991, "Mining", 30, False, 9, "high", None, 1, 0, 1),
        (5, None, None, None, False, None, None, None, -1, 0, 0),
    ]
    assert collect_sorted_rows(report.table("checks")) == [
        ("after", "negative_duration", 0),
        ("after", "unknown_industry", 1),
        ("before", "negative_duration", 1),
        ("before", "unknown_industry", 2),
    ]


def test_data_corrections_are_configurable(publish):
    report = publish(
        features.publish_features,
        founding_years={},
        spellings={"Mining": "Other", "FinTech": "Other"},
    )
    assert collect_sorted_rows(report.table("checks"))[:2] == [
        ("after", "negative_duration", 1),
        ("after", "unknown_industry", 0),
    ]


def test_valuation_trend(publish):
    report = publish(trend.publish_valuation_trend)
    slopes_df = report.table("coefficients").select("fit", "n", "slope")
    assert_same_rows(slopes_df.collect(), [("all", 4, -39 / 190), ("recent", 3, -0.1)])
    projection = {
        (row.fit, row.year): row.predicted
        for row in report.table("projection").collect()
    }
    assert len(projection) == 222
    assert projection["recent", 2050] == pytest.approx(-0.9)
