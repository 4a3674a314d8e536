"""Synthetic edge-case tables with deliberately corrupted values.

Only the guarantees of the real tables hold (ids, and redeliveries being exact duplicates). One hot meter
has a third of all rows, timestamps tie and fall on day and month boundaries, and the zones overlap.
"""

from __future__ import annotations

import math
import random
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from tests.tables import at
from wattwarden.sources import tables as stored

NAN, INF = math.nan, math.inf
REGISTERED_METER_IDS = [
    "A-hot",
    "A-1",
    "A-2",
    "B-1",
    "B-2",
    "B-3",
    "É-1",
    "",
    "A-silent",
    "—",
]
METER_IDS = ["A-hot"] * 6 + [
    "A-1",
    "A-2",
    "B-1",
    "B-2",
    "B-3",
    "É-1",
    "",
    "a-1",
    " A-1",
    "Z-new",
    None,
    None,
]
STATUSES = (
    ["Normal"] * 4
    + ["Theft"] * 4
    + ["Fault"] * 3
    + ["theft", "FAULT", "Normal ", "", None]
)
NUMERIC_STRINGS = [
    "0",
    "0.0",
    "-0.0",
    "0.18",
    "0.54",
    "-0.54",
    "5",
    "5.001",
    " 4.5 ",
    "+.5",
    "7.",
    "1.5e1",
    "-2E-1",
]
INVALID_NUMERIC_STRINGS = [
    "3,75",
    "4 kW",
    "NaN",
    "Infinity",
    "-inf",
    "1e999",
    "4f",
    "2d",
    "0x1p3",
    "",
    " ",
    "n/a",
    None,
]
TEXTS = [
    "NO LOAD",
    "HIGH LOAD now",
    "NO LOAD then HIGH LOAD",
    "no load",
    'say "é",\nthen\\',
    "",
    "x" * 5000,
    None,
]
FLAGS = ["0"] * 12 + [
    "1",
    "1",
    "1.0",
    "Theft",
    "0.9",
    " 1 ",
    "1.4",
    "1.5",
    "0.5",
    "2",
    "theft",
    "Normal",
    "",
    None,
]
NULLABLE_BOOLEANS = [True, False, False, None]
BOUNDING_BOXES = [
    ("Émile", "É-", -1.0, 1.0),
    ("Beta", "B-", 0.0, 2.0),
    ("Alpha", "A-", 1.0, 1.5),
]


def tables(seed: int = 7) -> dict[stored.StoredTable, list[dict]]:
    """Generate rows for every stored table."""
    rng = random.Random(seed)
    choice = rng.choice

    def random_ts(days: int = 5) -> datetime:
        jitter_us = choice([0, 0, 0, -1, 1, 123_456, 420_000_000])
        return at(
            days=rng.randrange(days) - 2,
            hours=choice([0, 0, 5, 6, 7, 10, 11, 12, 17, 18]),
            microseconds=jitter_us,
        )

    def random_nullable_ts(days: int = 5) -> datetime | None:
        return random_ts(days) if rng.random() < 0.9 else None

    def random_coordinates() -> dict:
        if rng.random() < 0.7:
            return {
                "lat": rng.randrange(-6, 6) / 1000,
                "lng": rng.randrange(-6, 6) / 1000,
            }
        return {
            "lat": choice([1.0, 2.0, 1.5, 3.0, 90.0, 91.0, NAN, None]),
            "lng": choice([1.0, 2.0, -180.0, INF, None]),
        }

    def add_duplicates(rows: list[dict]) -> list[dict]:
        all_rows = (
            rows + rng.sample(rows, len(rows) // 10) + [rows[0]] * (len(rows) // 3)
        )
        return rng.sample(all_rows, len(all_rows))

    def make_reading(reading_id: int) -> dict:
        ts = random_nullable_ts()
        delay = timedelta(
            hours=choice([0, 0, 0, -1, 1, 2, 24, 30, 48]),
            microseconds=choice([0, 0, 1]),
        )
        load = choice(
            [
                choice(NUMERIC_STRINGS),
                choice(INVALID_NUMERIC_STRINGS),
                f"{rng.uniform(0, 9):.3f}",
                f"{rng.uniform(0, 9):.2f}",
            ]
        )
        fields = {
            "meter_id": choice(METER_IDS),
            "current_load": load,
            "status": choice(STATUSES),
            "ts": ts,
        }
        return {
            "reading_id": reading_id,
            "received_at": (ts or random_ts()) + delay,
            **fields,
            **random_coordinates(),
        }

    readings = [make_reading(i) for i in range(-5, 600)]
    incidents = [row for row in readings if row["status"] in ("Theft", "Fault")]
    retries = [{**row, "reading_id": 1000 + row["reading_id"]} for row in readings[::9]]
    stale_reading = {
        "reading_id": 5000,
        "meter_id": "A-silent",
        "ts": at(days=-70),
        "received_at": at(days=-70),
    }
    action_kinds = ["report", "resolve", "acknowledge", "read_alert"] * 8 + [
        "REPORT",
        "open_screen",
    ]
    actions = [
        {
            "action_id": i,
            "meter_id": choice(METER_IDS),
            "ts": random_ts(),
            "kind": choice(action_kinds),
            "alert_id": choice([3, None, 999, *rng.sample(range(120), 4)]),
            "report_text": choice(TEXTS),
        }
        for i in range(400)
    ]
    archive_actions = [
        {
            "action_id": 900 + i,
            "meter_id": meter_id,
            "ts": random_ts(),
            "kind": "archive",
        }
        for i, meter_id in enumerate(["A-1", "A-1", "B-2", "never-faulty", None])
    ]
    return {
        stored.READINGS: add_duplicates([*readings, *retries, stale_reading]),
        stored.ACTIONS: add_duplicates(actions + archive_actions),
        stored.METERS: [
            {
                "meter_id": meter_id,
                "current_load": choice([0.0, 5.0, 5.5, -1.0, NAN, None]),
                "units": choice([12.3456, -3.5, 0.0, 100.25, NAN, INF, None]),
                "bill_est": choice([7, None]),
                "status": choice(STATUSES),
                "area": choice(["Old Town", "", None]),
                "city": choice(["Alpha", "Alpha", "Beta", "Unknown", None]),
                "ts": choice([None, at(days=-9), at(days=2, hours=18), at(days=30)]),
                **random_coordinates(),
            }
            for meter_id in [*REGISTERED_METER_IDS, *(f"idle-{i}" for i in range(20))]
        ],
        stored.LOGS: [
            {
                "log_id": i,
                "meter_id": choice(METER_IDS),
                "load_value": choice([rng.uniform(-1, 9), 0.0, NAN, INF, None]),
                "status": choice(STATUSES),
                "title": choice(["Check", "", None]),
                "description": choice(TEXTS),
                "is_critical": choice(NULLABLE_BOOLEANS),
                "ts": random_nullable_ts(),
                "ml_confidence": choice([88, None]),
            }
            for i in range(-3, 300)
        ],
        stored.ALERTS: [
            {
                "alert_id": i,
                "meter_id": choice(METER_IDS),
                "status": choice(STATUSES),
                "alert_type": choice(["Warning", "Critical", "critical", None]),
                "description": choice(TEXTS),
                "is_read": choice(NULLABLE_BOOLEANS),
                "address": choice(["Old Town, Alpha", "", None]),
                "location_text": choice(["1 Mill Lane", "", None, None]),
                "ts": random_nullable_ts(),
                **random_coordinates(),
                # Every other alert matches an incident in the readings feed.
                **{
                    name: incidents[i][name]
                    for name in ("meter_id", "status", "ts")
                    if i % 2 == 0
                },
            }
            for i in range(-3, 200)
        ],
        stored.FAULTS: [
            {
                "fault_id": i,
                "meter_id": choice([*METER_IDS, "A-silent", f"idle-{i % 9}"]),
                "ts": random_nullable_ts(),
                "status": choice(
                    [
                        "Pending",
                        "Resolved",
                        "Resolved",
                        "Resolved",
                        "Resolved",
                        "pending",
                        None,
                    ]
                ),
                "fault_type": choice(
                    ["POWER_FAULT", "NO_LOAD", "A_B_C", "Unknown", None]
                ),
                "description": choice(TEXTS),
                "resolved_at": random_nullable_ts(),
                "resolved_by": choice(["Night desk", None]),
                "consumer_ack": choice([True, *NULLABLE_BOOLEANS]),
            }
            for i in range(200)
        ],
        stored.STATEMENTS: [
            {
                "usage_id": i,
                "meter_id": choice([*METER_IDS, f"idle-{i % 20}"]) or "A-hot",
                "ts": random_nullable_ts(choice([3, 100])),
                "month_name": choice(["May", "", None]),
                "period_label": choice(["May 2024", "", None]),
                "units": choice([10.0, 50.0, 333.3, 500.0, 900.0, -4.0, NAN, None]),
                "amount": choice([1200, -50, 0, None]),
                "is_paid": choice(NULLABLE_BOOLEANS),
                "theft_risk": choice(["High", "Low", "high", None]),
                "confidence": choice([70, None]),
            }
            for i in range(200)
        ],
        stored.REGISTER_READS: add_duplicates(
            [
                {
                    "meter_id": choice(METER_IDS),
                    "ts": random_nullable_ts(choice([3, 160])),
                    "register_kwh": choice(
                        [
                            100.0,
                            100.01,
                            NAN,
                            INF,
                            None,
                            *[rng.randrange(-99, 99999) / 100] * 9,
                        ]
                    ),
                }
                for _ in range(300)
            ]
        ),
        stored.USERS: [
            {
                "uid": f"user-{i}",
                "user_role": choice(["consumer", "admin", "Admin", "multi", None]),
                "meter_id": choice(METER_IDS),
                "admin_id": choice(["ADMIN-007", None]),
            }
            for i in range(80)
        ],
        stored.ZONES: [
            dict(
                city=city,
                id_prefix=prefix,
                area=f"{city} Park",
                lat_min=low,
                lat_max=high,
                lng_min=low,
                lng_max=high,
            )
            for city, prefix, low, high in BOUNDING_BOXES
        ],
        stored.GRID_METRICS: [
            {"doc_id": "overall_metrics"},
            {"doc_id": "draft", "total_revenue": 1.0},
        ],
    }


def write_export(data_dir: Path, seed: int = 7) -> None:
    """Write a wide consumption export with shuffled columns, duplicate and constant series, and an all-null day."""
    rng = random.Random(seed)
    day_columns = [
        f"d_{date(2024, 2, 24) + timedelta(offset):%Y_%m_%d}" for offset in range(9)
    ]

    def random_value(baseline: float) -> str | None:
        return rng.choice(
            [
                rng.choice(NUMERIC_STRINGS),
                rng.choice(INVALID_NUMERIC_STRINGS),
                *[f"{baseline * rng.uniform(0.5, 2):.3f}"] * 6,
            ]
        )

    series = [
        [random_value(baseline) for _ in day_columns]
        for baseline in [rng.lognormvariate(1, 1.3) for _ in range(90)]
    ]
    series += (
        [["0"] * len(day_columns)] * 40
        + [[None] * len(day_columns)] * 8
        + [["0.1"] * len(day_columns)] * 3
        + series[:5]
    )
    columns = {
        day: [row[index] for row in series] for index, day in enumerate(day_columns)
    }
    columns |= {
        "d_2023_12_31": [None] * len(series),
        "cons_no": [f"{rng.choice('aBé#')}{i}" * (i > 0) for i in range(len(series))],
        "flag": [rng.choice(FLAGS) for _ in series],
    }
    shuffled_columns = {
        name: pa.array(columns[name], pa.string())
        for name in rng.sample(list(columns), len(columns))
    }
    pq.write_table(pa.table(shuffled_columns), data_dir / "consumption_wide.parquet")
