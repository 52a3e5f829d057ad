"""Test queries on small synthetic datasets against hand-calculated results."""

from datetime import date, datetime, timedelta

import pytest
from gaugehouse.plans.exploration import profiles
from gaugehouse.plans.facilities import queries as facilities
from gaugehouse.plans.forecasts import queries as forecasts
from gaugehouse.plans.health import queries as health
from gaugehouse.plans.rates import queries as rates
from gaugehouse.plans.sales import queries as sales
from gaugehouse.plans.sales.breakdowns import publish_sales_breakdowns
from gaugehouse.plans.sales.profit import publish_profit_study
from gaugehouse.plans.sites import queries as sites
from gaugehouse.plans.volumes import queries as volumes
from gaugehouse.plans.volumes.counts import UNITS_PROCESSED
from gaugehouse.sources.tables import Warehouse
from tests.support import (
    assert_same_rows,
    collect_sorted_rows,
    save_warehouse,
    session_settings,
)

MONDAY = datetime(2025, 1, 6)
MAY = datetime(1998, 5, 1)
AUGUST = datetime(1998, 8, 1)
NEXT_MAY = datetime(1999, 5, 1)


def make_records(column_names, *rows, **shared_fields):
    return [
        dict(zip(column_names.split(), row, strict=True)) | shared_fields
        for row in rows
    ]


def offset_from_monday(days=0, minutes=0):
    return MONDAY + timedelta(days=days, minutes=minutes)


def make_volume_rows(*rows):
    return make_records("facility_id metric_type metric_date volume_metric", *rows)


@pytest.fixture(scope="module")
def shop(tmp_path_factory):
    """Create a warehouse with four sales to France, one to Peru, and one with no matching order or part."""
    return save_warehouse(
        tmp_path_factory.mktemp("shop"),
        region=make_records("r_regionkey r_name", (1, "EUROPE"), (2, "AMERICA")),
        nation=make_records(
            "n_nationkey n_name n_regionkey", (1, "France", 1), (2, "Peru", 2)
        ),
        customer=make_records("c_custkey c_nationkey", (1, 1), (2, 2)),
        orders=make_records("o_orderkey o_custkey", (1, 1), (2, 2)),
        part=make_records(
            "p_partkey p_name p_brand p_type p_retailprice",
            (1, "bell", "Brand#1", "ECONOMY", 5),
            (2, "lamp", "Brand#2", "LARGE", 20),
        ),
        lineitem=make_records(
            "l_linenumber l_orderkey l_partkey l_quantity l_extendedprice l_discount l_shipdate",
            (1, 1, 1, 1, 10, 0, MAY),
            (2, 1, 1, 2, 20, 0, MAY),
            (3, 1, 1, 3, 30, 0, MAY),
            (4, 1, 1, 4, 1_000, 0.5, AUGUST),
            (5, 2, 2, 5, 50, 0, NEXT_MAY),
            (6, 9, 9, 61, None, 0, None),
        ),
    )


@pytest.mark.parametrize("broadcast_bytes", ["10m", "-1"])
def test_sales_breakdowns_and_auxiliary_tables(spark, shop, tmp_path, broadcast_bytes):
    with session_settings(
        spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_bytes}
    ):
        report = publish_sales_breakdowns(Warehouse(spark, shop), str(tmp_path))
    expected = {
        "year": [("1998", 4, 0.8), ("1999", 1, 0.2)],
        "month": [("May", 4, 0.8), ("August", 1, 0.2)],
        "date": [
            ("1998-05-01", 3, 0.6),
            ("1998-08-01", 1, 0.2),
            ("1999-05-01", 1, 0.2),
        ],
        "country": [("EUROPE", 4, 0.8), ("AMERICA", 1, 0.2)],
        "state": [("France", 4, 1.0)],
        "product": [("bell", 4, 0.8), ("lamp", 1, 0.2)],
        "sub_category": [("Brand#1", 4, 1.0)],
        "filter": [
            ("two_countries", 5, None),
            ("country_and_sub_category", 1, None),
            ("early_summer", 3, None),
        ],
    }
    assert_same_rows(
        report.table("breakdowns").collect(),
        [(name, *row) for name, rows in expected.items() for row in rows],
    )
    assert collect_sorted_rows(report.table("products")) == [
        (None,),
        ("bell",),
        ("lamp",),
    ]
    assert collect_sorted_rows(report.table("mean_quantity")) == [(76 / 6,)]


def test_sales_distributions(spark, shop):
    assert collect_sorted_rows(sales.sales_revenue_box_stats(spark, shop)) == [
        ("month_1998", "August", 1, 1_050, 1_050, 1_050, 1_050, 1_050, 0),
        ("month_1998", "May", 3, 65, 70, 75, 60, 80, 0),
        ("nation", "France", 4, 67.5, 75, 322.5, 60, 80, 1),
        ("nation", "Peru", 1, 100, 100, 100, 100, 100, 0),
    ]
    assert collect_sorted_rows(sales.sales_quantity_box_stats(spark, shop)) == [
        (6, 76 / 6, 2.25, 3.5, 4.75, 1, 5, 1)
    ]
    bins = collect_sorted_rows(sales.sales_quantity_histogram(spark, shop))
    assert len(bins) == 30
    assert [row for row in bins if row[-1]] == [
        (0, 1, 3, 2),
        (1, 3, 5, 2),
        (2, 5, 7, 1),
        (29, 59, 61, 1),
    ]


def test_sales_profits(spark, shop, tmp_path):
    report = publish_profit_study(Warehouse(spark, shop), str(tmp_path))
    profit_df = report.table("sales").select(
        "l_linenumber", "unit_price", "profit", "country_band", "month_band"
    )
    assert collect_sorted_rows(profit_df) == [
        (1, 10, 5, 1, 1),
        (2, 10, 10, 2, 2),
        (3, 10, 15, 3, 4),
        (4, 125, 480, 5, 1),
        (5, 10, -50, 1, None),
        (6, None, None, None, None),
    ]
    assert collect_sorted_rows(report.table("country_boxes"))[1] == (
        "EUROPE",
        4,
        127.5,
        8.75,
        12.5,
        131.25,
        5,
        15,
        1,
    )
    assert collect_sorted_rows(report.table("month_boxes").select("month", "n")) == [
        (5, 3),
        (8, 1),
    ]
    counts = collect_sorted_rows(report.table("sub_categories"))
    assert counts == [
        (None, None, 1),
        ("ECONOMY", "Brand#1", 4),
        ("LARGE", "Brand#2", 1),
    ]


def test_sla_attainment_and_process_subtotals(spark, tmp_path):
    intervals = make_records(
        "process_name end_time total_hours",
        ("ProcessA", offset_from_monday(minutes=90.9), 1),
        ("ProcessA", offset_from_monday(minutes=90.9), 3),
        ("ProcessA", offset_from_monday(minutes=91), 4),
        ("ProcessB", offset_from_monday(minutes=-1), None),
        ("ProcessC", offset_from_monday(minutes=5), 10),
        facility_id="FAC001",
        facility_type="hub",
        process_group="G",
        start_time=MONDAY,
    )
    folder = save_warehouse(tmp_path, fact_performance=intervals)
    attainment = collect_sorted_rows(facilities.sla_attainment(spark, folder))
    assert attainment == [("FAC001", "ProcessA", MONDAY.date(), 90, 2, 1, 50, 90.5)]
    assert collect_sorted_rows(facilities.process_hours_subtotals(spark, folder)) == [
        ("process", "G", "ProcessA", 2, 6),
        ("process", "G", "ProcessB", 1, 0),
        ("process", "G", "ProcessC", 1, 10),
        ("process_group", "G", None, 4, 16),
    ]


def test_site_weekly_trends_and_week_over_week_changes(spark, tmp_path):
    rows = [("S", "metric_a_rate", MONDAY, rate) for rate in (0.25, 0.5, 0.75, 4)]
    values_by_day = {0: 4, 6: 6, 7: 15, 21: 1, 364: 5}
    rows += [
        ("S", "metric_b_value", offset_from_monday(days), value)
        for days, value in values_by_day.items()
    ]
    folder = save_warehouse(
        tmp_path,
        fact_volume=make_volume_rows(*rows, ("S", "metric_c_count", MONDAY, None)),
    )
    assert collect_sorted_rows(sites.site_weekly_trends(spark, folder)) == [
        ("S", 202502, 0.625, 10, 0, None),
        ("S", 202503, None, 15, None, None),
        ("S", 202505, None, 1, None, None),
        ("S", 202602, None, 5, None, None),
    ]
    assert collect_sorted_rows(
        sites.site_week_over_week(spark, folder).drop("site")
    ) == [
        ("metric_b_value", date(2025, 1, 6), 10, None, None),
        ("metric_b_value", date(2025, 1, 13), 15, 50, None),
        ("metric_b_value", date(2025, 1, 27), 1, None, None),
        ("metric_b_value", date(2026, 1, 5), 5, None, -50),
        ("metric_c_count", date(2025, 1, 6), 0, None, None),
    ]


def test_volume_trends_and_largest_reports(spark, tmp_path):
    trend_rows = [
        ("A", UNITS_PROCESSED, datetime(2025, 1, 1 + day), 100 + 2 * day)
        for day in range(11)
    ]
    other_rows = [("B", UNITS_PROCESSED, MONDAY, 7), ("C", "another type", MONDAY, 999)]
    folder = save_warehouse(
        tmp_path, fact_volume=make_volume_rows(*trend_rows, *other_rows)
    )
    expected = [
        ("A", 11, 2.0, 100.0, date(2025, 2, 8), 176.0),
        ("B", 1, None, None, date(2025, 2, 3), None),
    ]
    assert_same_rows(volumes.facility_volume_trends(spark, folder).collect(), expected)
    assert sorted(
        row[-1] for row in volumes.largest_volume_reports(spark, folder).collect()
    ) == [*range(102, 121, 2)]


def test_defect_rate_is_zero_for_month_without_defects(spark, tmp_path):
    dates_by_month = {month: datetime(2025, month, 9) for month in (1, 2, 3, 4)}
    volume_rows = [
        ("A", UNITS_PROCESSED, dates_by_month[month], units)
        for month, units in [(1, 2_000), (2, 500), (3, 0)]
    ]
    folder = save_warehouse(
        tmp_path,
        fact_volume=make_volume_rows(*volume_rows),
        fact_quality_events=make_records(
            "event_id event_date",
            *dates_by_month.items(),
            facility_id="A",
            event_units=3,
        ),
        fact_event_status=make_records("event_id", (1,), (3,), (4,), status="approved"),
    )
    actual = collect_sorted_rows(
        facilities.defects_per_million(spark, folder).drop("facility_id")
    )
    assert actual == [
        ("2025-01", 1_500),
        ("2025-02", 0),
        ("2025-03", None),
        ("2025-04", None),
    ]


def test_same_day_pairing_joins_on_date_not_weekday(spark, tmp_path):
    hours = [(MONDAY, 1), (MONDAY, 2), (offset_from_monday(7), 50)]
    folder = save_warehouse(
        tmp_path,
        fact_performance=make_records(
            "start_time metric_a_hours", *hours, facility_id="A"
        ),
        fact_buffer_events=make_records(
            "minutes_affected", (10,), (20,), (30,), facility_id="A", event_start=MONDAY
        ),
    )
    actual = collect_sorted_rows(
        facilities.same_day_pairing_totals(spark, folder).filter("total > 0")
    )
    assert actual == [
        ("Monday", "metric_a_hours", 9, 6, 1),
        ("Monday", "minutes_affected", 120, 6, 1),
    ]


def test_downtime_episodes_and_incidents(spark, tmp_path):
    intervals = [
        ("Pick", 0, 60),
        ("Sort", 10, 20),
        ("Pack", 10, 30),
        ("Load", 60, 90),
        ("Pick", 91, 100),
    ]
    downtimes = [
        (process, offset_from_monday(minutes=start), offset_from_monday(minutes=end))
        for process, start, end in intervals
    ] * 2
    events = [(minute, offset_from_monday(minutes=minute)) for minute in (10, 30, 90)]
    folder = save_warehouse(
        tmp_path,
        fact_performance=make_records(
            "process_name start_time end_time",
            *downtimes,
            facility_id="A",
            facility_type="hub",
        ),
        fact_quality_events=make_records(
            "event_id event_date", *events, facility_id="A"
        ),
        fact_event_status=make_records(
            "event_id", (10,), (30,), (90,), status="approved"
        ),
    )
    assert collect_sorted_rows(forecasts.downtime_episodes(spark, folder)) == [
        ("A", MONDAY, offset_from_monday(minutes=90), 4, 3, 90, 120),
        (
            "A",
            offset_from_monday(minutes=91),
            offset_from_monday(minutes=100),
            1,
            1,
            9,
            9,
        ),
    ]
    incidents = forecasts.incidents_during_downtime(spark, folder)
    actual = collect_sorted_rows(
        incidents.select("event_id", "running_downtimes", "process_name")
    )
    assert actual == [(10, 3, "Pack"), (30, 1, "Pick"), (90, 0, None)]


def test_shift_variance_readings_skip_first_five_lines(spark, tmp_path):
    lines = make_records(
        "line_id interval_start_local",
        *((n, f"2025-01-06 10:{29 + n}:00") for n in range(7)),
        export_file="a",
        planned_rate="100",
        actual_rate="n/a",
    )
    assert collect_sorted_rows(
        rates.shift_variance_readings(
            spark, save_warehouse(tmp_path, rate_exports=lines)
        )
    ) == [
        (5, "a", datetime(2025, 1, 6, 10, 34), "P1", "Day", 100, None),
        (6, "a", datetime(2025, 1, 6, 10, 35), None, "Day", 100, None),
    ]


def test_examination_violations_and_summary_stats(spark, tmp_path):
    people = make_records(
        "person_id height weight ap_hi ap_lo cholesterol",
        (1, 100, 300, 260, 180, 1),
        (2, 99, 70, 80, 120, 3),
        (3, None, 70, None, 1_000, None),
        gluc=1,
    )
    folder = save_warehouse(tmp_path, health_survey=people)
    violations = collect_sorted_rows(
        health.examination_violations(spark, folder).select("person_id", "rule")
    )
    assert violations == [
        (2, "height_out_of_range"),
        (2, "pressures_swapped"),
        (3, "ap_lo_out_of_range"),
    ]
    box_stats, *weight_counts = collect_sorted_rows(
        health.health_first_look(spark, folder)
    )
    assert box_stats == ("cholesterol_by_gluc", 0, 3, 0.5, 1, 1, 0, 1, 0)
    assert [row[1:3] for row in weight_counts] == [(70, 2), (300, 1)]


def test_describe_forecasts_computes_stats_by_column_type(spark, tmp_path):
    rows = [
        ("north", 1, MONDAY),
        ("south", 3, offset_from_monday(4)),
        ("south", 5, None),
    ]
    folder = save_warehouse(
        tmp_path,
        fact_forecast=make_records("region forecast_value_a forecast_timestamp", *rows),
    )
    profile_rows = profiles.describe_forecasts(spark, folder).collect()
    stats = {
        name: [value for value in values if value is not None]
        for name, *values in profile_rows
    }
    assert stats["region"] == [3, 2, "south", 2]
    assert stats["forecast_value_a"] == [3, 3, 2, 1, 2, 3, 4, 5]
    assert stats["forecast_timestamp"] == [
        2,
        1,
        *(offset_from_monday(days).date() for days in (0, 1, 2, 2, 3, 4)),
    ]
