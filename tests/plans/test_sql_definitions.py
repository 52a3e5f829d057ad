"""Check that each query with a SQL definition matches that SQL on sample, edge-case and empty tables."""

import inspect
from functools import partial
from importlib import import_module
from pathlib import Path

import pytest

from gaugehouse.plans.definitions import load_sql_definition
from gaugehouse.session import run_concurrently
from tests.support import (
    UNSCALABLE_OPERATORS,
    assert_matches_sql,
    data_folder,
    get_physical_plan,
)

SUBJECTS = (
    "companies",
    "exports",
    "facilities",
    "forecasts",
    "health",
    "prices",
    "rates",
    "sales",
    "sites",
    "volumes",
)
EXPLORATIONS = ("distributions", "labels", "orderings", "profiles")
MODULES = [
    *(import_module(f"gaugehouse.plans.{subject}.queries") for subject in SUBJECTS),
    *(import_module(f"gaugehouse.plans.exploration.{name}") for name in EXPLORATIONS),
]
QUERIES = {
    name: query
    for module in MODULES
    for name, query in inspect.getmembers(module, inspect.isfunction)
    if query.__module__ == module.__name__
    and Path(module.__file__).with_name(f"{name}.sql").exists()
}


@pytest.mark.parametrize("name", QUERIES)
def test_query_matches_sql_definition(
    spark, odd_folder, empty_folder, written_plans, name
):
    def check_query(folder):
        result = QUERIES[name](spark, folder)
        written_plans.append(get_physical_plan(result))
        assert_matches_sql(result, load_sql_definition(name), folder)

    run_concurrently(
        spark,
        [
            partial(check_query, folder)
            for folder in (data_folder("sf0.001"), odd_folder, empty_folder)
        ],
    )
    assert not [
        operator
        for operator in UNSCALABLE_OPERATORS
        for plan in written_plans
        if operator in plan
    ]
