"""Tests for incidents during downtime, using synthetic data skewed toward one facility among many."""

import random
import re
from datetime import datetime, timedelta

import pytest

from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.plans.forecasts import queries
from tests.support import assert_matches_sql, save_warehouse

pytestmark = pytest.mark.usefixtures("like_a_cluster")

FIRST_DAY = datetime(2025, 1, 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    """Write a warehouse with duplicate intervals, events and timestamps, null keys, and start times spanning the cutoff."""
    rng = random.Random(3)
    facilities = ["busy"] * 40 + [f"quiet {i}" for i in range(100)] + [None]

    def random_timestamp():
        return FIRST_DAY + timedelta(hours=rng.randrange(-2, 8))

    downtimes = [
        {
            "facility_id": rng.choice(facilities),
            "facility_type": rng.choice(["hub", "hub", "hub", None]),
            "process_name": rng.choice(["Pack", "Pick", None]),
            "process_group": rng.choice(["inbound", None]),
            "start_time": random_timestamp(),
            "end_time": rng.choice(
                [random_timestamp(), random_timestamp(), datetime(9999, 12, 31), None]
            ),
        }
        for _ in range(1_500)
    ]
    events = [
        {
            "event_id": i % 250,
            "facility_id": rng.choice(facilities),
            "event_date": random_timestamp(),
        }
        for i in range(300)
    ]
    return save_warehouse(
        tmp_path_factory.mktemp("downtime"),
        fact_performance=[
            *downtimes,
            *(downtime | {"total_hours": 1.0} for downtime in downtimes[::3]),
        ],
        fact_quality_events=[
            *events,
            *events[::4],
            {"event_id": 1, "facility_id": "busy"},
        ],
        fact_event_status=[
            {"event_id": i % 200, "status": "approved"} for i in range(250)
        ],
    )


def test_downtimes_are_deduplicated_for_skewed_and_unskewed_facilities(spark, folder):
    incidents_df = queries.incidents_during_downtime(spark, folder)
    assert_matches_sql(
        incidents_df, load_sql_definition("incidents_during_downtime"), folder
    )


def test_unskewed_facilities_are_deduplicated_without_extra_shuffle(
    spark, folder, written_plans
):
    queries.incidents_during_downtime(spark, folder)
    plan = written_plans[-1]
    assert re.search(r"Keys .*process_group", plan)
    assert not re.search(r"hashpartitioning\(.*process_group", plan)
