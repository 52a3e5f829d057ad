"""Synthetic edge-case tables for the tests.

Each column is sampled from a small pool of mostly boundary values, so key collisions, ties and rows near cutoffs are far
more common than in real data. Any non-identifying column may be null, and some rows are duplicated.
"""

import json
import random
from datetime import datetime, timedelta
from typing import Any

from gaugehouse.plans.forecasts.accuracy import VALUE_COLUMNS as FORECAST_VALUES

FACILITIES = [
    "FAC001",
    "FAC001",
    "FAC001",
    "FAC002",
    "FAC003",
    "FAC0020",
    "fac001",
    "FAC001 ",
    "",
    "Ｆ",
    "📦",
]
MIDNIGHTS = [
    datetime(*day)
    for day in [
        (2024, 12, 31),
        (2025, 1, 1),
        (2025, 6, 3),
        (2025, 12, 30),
        (2026, 1, 1),
    ]
]
TIMESTAMPS = [
    *MIDNIGHTS,
    datetime(2024, 12, 30, 23, 59, 59),
    datetime(2024, 12, 31, 0, 0, 0, 1),
    datetime(2024, 12, 31, 23, 59, 59),
    datetime(2024, 12, 31, 23, 59, 59, 500_000),
    datetime(2025, 1, 1, 1, 30, 59),
    datetime(2025, 3, 30, 2, 30),
    datetime(2026, 1, 1, 2),
]
FREE_TEXT = [
    "",
    " padded ",
    "null",
    "n/a",
    'said "stop", twice',
    "a\\",
    "two\nlines",
    "cr\r\nlf",
    "\ttab",
    "#1",
    "科技",
]
HOURS = [0.0, 0.25, 1.5, 1.5, 2.0, 7.125, 400.0, -1.0]
RATES = [
    "100",
    "100.25",
    " 99.5 ",
    "+104.125",
    "-3.5",
    "0",
    "250.01",
    "120.5",
    "null",
    "NaN",
    "",
    "1d",
    "12,5",
    "?",
]
TIMES_OF_DAY = [
    "08:00:00",
    "10:34:59",
    "10:35:00",
    "18:32:00",
    "18:40:00",
    "19:00:00",
    "01:49:00",
    "02:30:00",
    "05:02:00",
]
ISO_TIMES = [
    *(f"2025-03-30T{time_of_day}.000Z" for time_of_day in TIMES_OF_DAY),
    *(f"2025-03-31 {time_of_day}" for time_of_day in TIMES_OF_DAY),
    "2025-02-30T08:00:00Z",
    "pending",
    "",
]

COLUMN_VALUE_POOLS: dict[str, dict[str, list]] = {
    "dim_facility": {
        "facility_id": FACILITIES[:7],
        "facility_type": ["warehouse", "hub"],
        "region_code": ["R01", "R02"],
        "country": ["Country1", "Country1", "Country2", "Country6"],
        "hub_id": ["H1", "H2", None],
    },
    "fact_volume": {
        "facility_id": FACILITIES,
        "metric_type": [
            *["type.category.subcategory"] * 3,
            *[
                "metric_a_rate",
                "metric_b_value",
                "metric_c_count",
                "metric_d_units",
                "Type.Category.Subcategory",
            ],
        ],
        "metric_date": [*TIMESTAMPS, datetime(2025, 1, 7)],
        "volume_metric": [0.0, 0.125, 0.875, 3.0, -3.0, 250_000.0],
    },
    "fact_daily_value": {
        "country_code": ["C1", "C2", "Country1", "Country6", "c1", "C8"],
        "snapshot_date": [*TIMESTAMPS, datetime(2025, 8, 1)],
        "total_value": [1.0, 20.5, 0.0],
    },
    "fact_performance": {
        "facility_id": FACILITIES,
        "country": ["Country1"],
        "facility_type": ["warehouse"],
        "process_name": ["ProcessA", "ProcessB", "processa"],
        "process_group": ["PROCESS_A", ""],
        "start_time": TIMESTAMPS,
        "end_time": TIMESTAMPS[-4:],
        **{
            f"{kind}_hours": HOURS
            for kind in ["total", *(f"metric_{letter}" for letter in "abcd")]
        },
        "metric_e_hours": [0.1],
    },
    "fact_quality_events": {
        "event_id": [1] * 20 + list(range(60)),
        "facility_id": FACILITIES,
        "event_date": [*TIMESTAMPS, datetime(1969, 12, 31, 23, 59, 59, 500_000)],
        "shift_id": ["Day"],
        "event_units": [0, 1, 1, 1, 5, -2, 2**40],
        "category": ["Damage"],
        "root_cause": FREE_TEXT,
    },
    "fact_event_status": {
        "event_id": list(range(1, 80)),
        "status": ["approved", "approved", "Approved", "approved "],
    },
    "fact_buffer_events": {
        "facility_id": FACILITIES,
        "process_path": ["Pick", "pick", ""],
        "event_start": TIMESTAMPS,
        "event_end": TIMESTAMPS[-3:],
        "event_family": ["Buffer"],
        "event_cause": ["Jam", "jam", "Jam "],
        "event_description": [*FREE_TEXT, "long " * 2_000],
        "minutes_affected": [
            float(minutes) for minutes in [*range(30), 45, 50, 55, 60, 90, 600]
        ],
        "impact_bps": HOURS,
    },
    "fact_forecast": {
        "facility_id": FACILITIES,
        "region": ["R01", "R02"],
        "forecast_timestamp": TIMESTAMPS,
        "last_update_date": MIDNIGHTS,
        **dict.fromkeys(FORECAST_VALUES, [*[101.0, 107.0, 113.0] * 4, 0.0, -1.0]),
    },
    "rate_exports": {
        "export_file": [*["large.csv"] * 60, *["small.csv"] * 10, "tiny.csv"],
        "shift": ["Day", "Night", " Day\t", "day", " ", ""],
        "day_text": ISO_TIMES,
        "process_group": ["PROCESS_A", "PROCESS_A", "PROCESS_D", "process_a", "TEST"],
        "interval_start_local": ISO_TIMES,
        "interval_end_local": ISO_TIMES[-5:-1],
        "dow": ["Sun", " wed ", "SAT", "Monday"],
        "week_number": [1, 53],
        "year_number_sun": [2025],
        **dict.fromkeys(["predicted_rate", "actual_rate", "planned_rate"], RATES),
        "variance_flag": FREE_TEXT,
    },
    "companies": {
        "company": [
            *FREE_TEXT,
            *["Zelmorvique Labs"] * 3,
            "ZELMORVIQUE LABS",
            "📦",
            "～",
        ],
        "valuation": ["$1B", "$1B", "$2B", "$12B", "$180B", "$1.5B", "$900M", "$B", ""],
        "date_joined": [
            "2021-01-01",
            "12/31/2021",
            "2020-02-29",
            "2/29/2021",
            "7/4/2010",
            "2022-07-27",
            "TBD",
            "",
        ],
        "industry": [
            "Hardware",
            "hardware",
            "Artificial Intelligence",
            "Artificial intelligence",
            "FinTech",
            "a.`b`&",
        ],
        "city": ["London", "London ", "san  FRANCISCO\t", "Beijing", "", "åbo-north"],
        "country_region": [*"abcdefB", ""],
        "continent": ["Asia", "Africa", "asia"],
        "year_founded": [1880, 1999, 2000, 2011, 2015, 2015, 2023],
        "select_investors": ["A, B, C", "A", "A,B", ", B", ""],
    },
    "health_survey": {
        "person_id": list(range(200)),
        "age": [14_600, 18_250, 18_251, 23_000],
        "sex": ["Male", "Female", "male", "?"],
        "race": ["Group A", "Group B", "?", ""],
        "education": ["Bachelors", "Masters", "Primary", "?"],
        "occupation": ["Clerk", "Cook", "?"],
        "native_country": ["India", "India", "Otherland", "?"],
        "hours_per_week": [2, 40],
        "salary": [">50K", "<=50K", "?"],
        "height": [0, 140, 160, 170, 170, 181, 250],
        "weight": [39.5, 40.0, 49.0, 64.0, 72.25, 100.0, 130.0],
        "ap_hi": [-120, 80, 120, 160, 1400],
        "ap_lo": [0, 80, 90, 1000],
        **dict.fromkeys(["cholesterol", "gluc"], [1, 2, 3]),
        **dict.fromkeys(["smoke", "active"], [0, 1]),
        "alco": [0],
        "cardio": [0, 1, 0, 1, 2],
        "score": [0, 1, 5, 9, 10, 99],
    },
    "price_responses": {
        "symbol": ["btc", "BTC", "xbt", "eth"],
        "currency": ["USD", "GBP"],
        "fetched_at": [datetime(2026, 2, day) for day in (1, 15, 23)],
    },
    "lineitem": {
        "l_orderkey": [0] * 20 + list(range(45)),
        "l_partkey": list(range(25)),
        "l_linenumber": [1, 2],
        "l_quantity": [0.0, 1.0, 2.0, 50.0],
        "l_discount": [0.0, 0.25],
        "l_extendedprice": [10.0, 20.5, 21.0, 22.0, 900.0],
        "l_shipdate": [
            datetime(1998, 5, 1),
            datetime(1998, 7, 31, 23),
            datetime(1998, 8, 1),
            datetime(1999, 5, 1),
        ],
    },
    "orders": {"o_custkey": list(range(12))},
    "customer": {"c_nationkey": list(range(5))},
    "part": {
        "p_name": list("abcdefghijklmno"),
        "p_brand": ["Brand#2", "Brand#22"],
        "p_type": ["ECONOMY", "LARGE"],
        "p_retailprice": [0.5, 8.0],
    },
}

ROW_COUNTS = {
    "dim_facility": 12,
    "fact_event_status": 90,
    "price_responses": 60,
    "orders": 40,
    "customer": 10,
    "part": 22,
}
UNIQUE_KEYS = {
    "rate_exports": "line_id",
    "companies": "row_id",
    "price_responses": "response_id",
    "orders": "o_orderkey",
    "customer": "c_custkey",
    "part": "p_partkey",
}
NON_NULL_COLUMNS = {
    "event_id",
    "export_file",
    "person_id",
    "symbol",
    "currency",
    "fetched_at",
    "l_orderkey",
}


def candle(hour: datetime, price: float | str = "10.5") -> list:
    """Build a synthetic OHLC candle in the price API's format."""
    return [
        (hour - datetime(1970, 1, 1)) // timedelta(seconds=1),
        price,
        price,
        price,
        price,
        "0",
        "2.5",
        7,
    ]


def payload(*candles: list, **overrides: Any) -> str:
    """Build a synthetic JSON response from the price API."""
    return json.dumps(
        {
            "error": [],
            "result": {"last": 1, "ZMARKET": candles, "AOTHER": [[]]},
            **overrides,
        }
    )


def generate_edge_case_tables(seed: int = 1) -> dict[str, list[dict[str, Any]]]:
    """Generate records for every table, keyed by table name."""
    rng = random.Random(seed)
    tables = {name: _generate_records(name, rng) for name in COLUMN_VALUE_POOLS}
    for response in tables["price_responses"]:
        response["payload"] = _random_payload(rng)
    tables["nation"] = [
        {"n_nationkey": key, "n_name": f"NATION_{key}", "n_regionkey": key % 3}
        for key in range(4)
    ]
    tables["region"] = [
        {"r_regionkey": key, "r_name": name}
        for key, name in enumerate(["EUROPE", "AMERICA", "ASIA"])
    ]
    return tables


def _generate_records(table: str, rng: random.Random) -> list[dict[str, Any]]:
    required = NON_NULL_COLUMNS | (
        {"facility_id"} if table == "dim_facility" else set()
    )

    def sample_value(name: str) -> Any:
        return (
            rng.choice(COLUMN_VALUE_POOLS[table][name])
            if name in required or rng.random() > 0.08
            else None
        )

    records = [
        {name: sample_value(name) for name in COLUMN_VALUE_POOLS[table]}
        for _ in range(ROW_COUNTS.get(table, 300))
    ]
    records += rng.choices(records[:3], k=len(records) // 5)
    rng.shuffle(records)
    if table in UNIQUE_KEYS:
        keys = rng.sample(range(len(records)), len(records))
        return [
            {**record, UNIQUE_KEYS[table]: key}
            for key, record in zip(keys, records, strict=True)
        ]
    return records


def _random_payload(rng: random.Random) -> str | None:
    hours = [
        datetime(2026, 2, 21, 22) + timedelta(hours=offset)
        for offset in (0, 1, 2, 3, 26, 27)
    ]
    candles = [
        candle(rng.choice(hours), rng.choice(["10.5", 11, 0.00001])) for _ in range(3)
    ]
    invalid_payloads = [
        None,
        "<html>busy</html>",
        payload(*candles)[:-9],
        payload(*candles) + "{}",
        payload(*candles, error=["Stale", "Later"]),
        payload(result={"last": 1}),
        payload(*candles, candle(hours[0], "n/a")),
        payload(candles[0][:7]),
    ]
    return rng.choice([payload(), *[payload(*candles)] * 10, *invalid_payloads])
