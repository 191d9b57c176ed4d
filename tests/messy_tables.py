"""Generate a small synthetic version of every input table, covering edge cases.

The data is skewed towards one route and one item, repeats one row hundreds of times, has nulls in every
nullable column, and puts timestamps on and around the business rules' boundaries.
"""

from __future__ import annotations

import json
from datetime import datetime, timedelta
from itertools import product
from pathlib import Path
from random import Random
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq

from doorstep.sources import tables

Rows = list[dict[str, Any]]

AS_OF = datetime(2024, 4, 10, 3)
CUTOFF = AS_OF - timedelta(days=90)
CLOCK_RESET_TIME = datetime(2000, 1, 1)
ONE_MICROSECOND = timedelta(microseconds=1)
BUSY_ROUTE, BUSY_ITEM = 900, 7

AREAS = [
    "North",
    "north",
    "North ",
    "",
    "벼루재",
    "Ｗ２",
    "￮",
    "\U0001f69a",
    "Café",
    "x" * 2000,
]
GAP_SECONDS = [0, 0, 30, 59.999999, 60, 1259.999999, 1260, 4000, *range(70, 900, 45)]
VERSIONS = [f"202404{day:02}T120000" for day in range(1, 21)]

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "double": pa.float64(),
    "string": pa.string(),
    "timestamp_ntz": pa.timestamp("us"),
}


def write_messy_tables(output_dir: Path, seed: int = 1) -> None:
    """Write the seven input tables to `output_dir` as Parquet files."""
    rng = Random(seed)
    items = _generate_items(rng)
    table_rows = [
        (tables.DELIVERY_ITEMS, items),
        (tables.ITEM_CHANGES, _generate_changes(rng, items)),
        (tables.EXTRACT_ROWS, _generate_depot_rows(rng)),
        (tables.PLANNED_STOPS, _generate_stops(rng)),
        (tables.SERVED_PREDICTIONS, _generate_predictions(rng, items)),
        (tables.ARTIFACT_FILES, _generate_artifacts(rng)),
        (tables.BOOSTING_ROUNDS, _generate_losses(rng)),
    ]
    for table, rows in table_rows:
        schema = pa.schema(
            (name, _ARROW_TYPES[data_type]) for name, data_type in table.columns.items()
        )
        shuffled = pa.Table.from_pylist(rng.sample(rows, len(rows)), schema)
        pq.write_table(shuffled, output_dir / f"{table.name}.parquet")


def _inject_nulls(rng: Random, rows: Rows, *non_nullable: str) -> Rows:
    return [
        {name: row[name] for name in row if name in non_nullable or rng.random() > 0.02}
        for row in rows
    ]


def _inject_duplicates(rng: Random, rows: Rows) -> Rows:
    return rows + rng.sample(rows, len(rows) // 20)


def _generate_shift_items(
    rng: Random, driver_id: int, route_id: int, assigned_at: datetime, num_items: int
) -> Rows:
    rows = []
    event_time = assigned_at + timedelta(hours=rng.choice([0, 1, 3]))
    area = rng.choice(AREAS)
    for _ in range(num_items):
        event_time += timedelta(seconds=rng.choice(GAP_SECONDS))
        status = rng.choice(
            20 * ["DELIVERY_COMPLETE"]
            + ["DELIVERY_FAILED", "delivery_complete", "ASSIGNED"]
        )
        rows.append(
            {
                "item_id": BUSY_ITEM if rng.random() < 0.1 else rng.randrange(10_000),
                "driver_id": driver_id,
                "route_id": route_id,
                "sector_code": f"{rng.choice(['', '0'])}{area}{rng.randrange(3)}",
                "status": status,
                "route_type": rng.choice(
                    20 * ["NORMAL"] + ["EXCLUDED", "excluded", ""]
                ),
                "box_assigned_at": assigned_at
                - rng.choice(5 * [timedelta(0)] + [ONE_MICROSECOND]),
                "delivery_completed_at": rng.choice(
                    50 * [event_time]
                    + [CLOCK_RESET_TIME, event_time + timedelta(days=2)]
                ),
                "delivery_failed_at": (
                    event_time
                    if status == "DELIVERY_FAILED" or rng.random() < 0.02
                    else None
                ),
            }
        )
    return rows


def _generate_items(rng: Random) -> Rows:
    dst_transition = datetime(2024, 3, 10, 1)
    shift_starts = 3 * [
        CUTOFF,
        CUTOFF + timedelta(days=1),
        AS_OF,
        AS_OF - timedelta(days=3),
        dst_transition,
    ]
    for days_back in (*rng.sample(range(1, 100), 30), *range(1, 25)):
        shift_starts.append(
            AS_OF
            - timedelta(days=days_back)
            + timedelta(hours=rng.choice([3, 5, 9, 12]))
        )
    rows: Rows = []
    for shift_index, start in enumerate(shift_starts):
        route_id = BUSY_ROUTE if rng.random() < 0.35 else shift_index
        rows += _generate_shift_items(
            rng,
            rng.randrange(12),
            route_id,
            start,
            rng.choice([4, 5, 6, 30, 50, 70, 71, 72]),
        )
    duplicate_row = {
        **rows[-1],
        "item_id": None,
        "status": "DELIVERY_COMPLETE",
        "delivery_failed_at": None,
    }
    return _inject_duplicates(rng, _inject_nulls(rng, rows)) + 600 * [duplicate_row]


def _generate_changes(rng: Random, items: Rows) -> Rows:
    source_items = rng.sample(items, 150)
    for route_id in (BUSY_ROUTE, *range(200, 208)):
        source_items += _generate_shift_items(
            rng,
            rng.randrange(4),
            route_id,
            AS_OF + timedelta(hours=rng.choice([4, 28])),
            20,
        )
    rows = []
    for change_id in range(900):
        row = {
            **rng.choice(source_items),
            "change_type": rng.choice(5 * ["UPDATE"] + ["INSERT", "DELETE", "delete"]),
        }
        row |= rng.choice(
            [{}, {}, {"driver_id": 3}, {"route_id": 201}, {"status": "IN_DELIVERY"}]
        )
        changed_at = (
            AS_OF
            + timedelta(hours=change_id // 12)
            + rng.choice([-ONE_MICROSECOND, timedelta(0), ONE_MICROSECOND])
        )
        rows.append({**row, "change_id": change_id, "changed_at": changed_at})
    return _inject_duplicates(
        rng, _inject_nulls(rng, rows, "change_id", "change_type", "changed_at")
    )


def _generate_depot_rows(rng: Random) -> Rows:
    invalid_timestamps = [
        "",
        "n/a",
        "2024-02-30 10:00:00",
        "2024-03-01",
        "2024-03-01 24:00:00",
        "2024-03-01 10:00:00Z",
    ]
    edge_case_numbers = [
        "",
        "NaN",
        "inf",
        "4,5",
        "1e1",
        "+5",
        "-0",
        "2.",
        ".5",
        "3d",
        "３",
        "\t3",
        "3\n",
        "6.5",
        "99",
    ]

    def format_with_noise(value: Any, edge_cases: list[str]) -> str:
        return rng.choice(20 * [f"{value}"] + [f" {value} ", rng.choice(edge_cases)])

    rows = [
        {
            "item_id": rng.randrange(900),
            "area": rng.choice(AREAS),
            "route_id": rng.randrange(5),
            "completed_at": format_with_noise(
                (
                    CUTOFF
                    + timedelta(
                        hours=rng.randrange(1500), milliseconds=rng.randrange(2)
                    )
                ).isoformat(rng.choice(" T")),
                invalid_timestamps,
            ),
            "weekday": format_with_noise(
                rng.choice([0, 2.7, 3, 6.0]), edge_case_numbers
            ),
            "hour": format_with_noise(
                rng.choice([0, 3, 4, 16, 16.0, 23]), edge_case_numbers
            ),
            "service_minutes": format_with_noise(
                rng.choice([0, 5, 20, 4 + rng.random() / 1e6, rng.uniform(0, 21)]),
                edge_case_numbers,
            ),
        }
        for _ in range(1500)
    ]
    duplicate_row = {
        **rows[0],
        "completed_at": "2024-03-01 10:00:00",
        "weekday": "1",
        "hour": "1",
        "service_minutes": "6",
    }
    return _inject_duplicates(rng, _inject_nulls(rng, rows)) + 400 * [duplicate_row]


def _generate_stops(rng: Random) -> Rows:
    rows = [
        {
            "stop_id": stop_id,
            "route_id": rng.choice([BUSY_ROUTE, rng.randrange(20)]),
            "stop_seq": rng.choice([1, 2**31 - 1, rng.randrange(40)]),
            "area": rng.choice([*AREAS, "Unseen"]),
            "weekday": rng.randrange(8),
            "hour": rng.randrange(-1, 25),
            "departs_at": AS_OF + timedelta(minutes=rng.randrange(500)),
            "travel_seconds": rng.choice([-1, 0, rng.randrange(900)]),
            "item_count": rng.randrange(-1, 4),
            "note": 'ring "twice"\nthen wait',
        }
        for stop_id in range(600)
    ]
    return _inject_nulls(rng, rows, "stop_id")


def _generate_predictions(rng: Random, items: Rows) -> Rows:
    day = timedelta(hours=24)
    lead_times = [
        timedelta(0),
        -ONE_MICROSECOND,
        day,
        day + ONE_MICROSECOND,
        timedelta(hours=2),
        timedelta(hours=2),
    ]
    completed = [item for item in items[:-600] if item.get("delivery_completed_at")][
        -700:
    ]
    rows = [
        {
            "prediction_id": prediction_id,
            "item_id": item.get("item_id"),
            "deployment": rng.choice(["prod", "prod", "beta", "beta", "Prod"]),
            "model_version": rng.choice(VERSIONS),
            "served_at": item["delivery_completed_at"] - rng.choice(lead_times),
            "area": rng.choice(AREAS),
            "weekday": rng.randrange(7),
            "hour": rng.randrange(16, 24),
            "quoted_minutes": rng.choice(
                [float("nan"), float("inf"), -1.0, 25.5, 5.5, *range(2, 12)]
            ),
        }
        for prediction_id, item in enumerate(rng.choices(completed, k=2500))
    ]
    return _inject_duplicates(
        rng, _inject_nulls(rng, rows, "prediction_id", "deployment", "served_at")
    )


def _generate_artifacts(rng: Random) -> Rows:
    bodies: dict[str, str | None] = {
        "prod/artifacts/notes.txt": "{}",
        f"/artifacts/{VERSIONS[0]}/model_bundle": None,
        f"old/prod/artifacts/{VERSIONS[0]}/model_bundle": None,
        f"trial/artifacts/{VERSIONS[0]}/nested/metadata.json": "{}",
        f"trial/artifacts/{VERSIONS[0]}/model_bundle": None,
    }
    for deployment, version in product(("prod", "beta"), VERSIONS):
        prefix = f"{deployment}/artifacts/{version}"
        text = json.dumps(
            {
                "model_version": rng.choice(12 * [version] + [VERSIONS[0], None, 5]),
                "trained_at": rng.choice(["2024-04-01T12:00:00+09:00", 12, None]),
                "dataset": rng.choice(
                    [
                        [1],
                        *(
                            {"raw_rows": raw_rows, "processed_rows": 5}
                            for raw_rows in (9, "9", 9.5, {})
                        ),
                    ]
                ),
                "metrics": {
                    "test_rmse": rng.choice([0, 1, 0.75, "0.5", "NaN", True, [2]]),
                    "test_mae": 0.25,
                },
            },
            indent=2,
        )
        malformed = [
            text[:-9],
            f"{text} junk",
            f"{text},{text}",
            f"[{text}]",
            text.replace('"', "'"),
            "",
            "null",
            None,
        ]
        files = {
            "metadata.json": rng.choice(
                3 * [text] + [f"\n{text}\n", rng.choice(malformed)]
            ),
            "model_bundle": None,
            "metadata.json.bak": text,
        }
        bodies |= {
            f"{prefix}/{name}": body
            for name, body in files.items()
            if rng.random() > 0.07
        }
    return [
        {
            "object_key": key,
            "written_at": AS_OF - timedelta(hours=rng.randrange(500)),
            "size_bytes": rng.randrange(5000),
            "body": body,
        }
        for key, body in bodies.items()
    ]


def _generate_losses(rng: Random) -> Rows:
    rows = [
        {"fit_id": 0, "round_no": 1, "valid_loss": 1.0},
        {"fit_id": 1, "round_no": 7, "valid_loss": float("nan")},
    ]
    for fit_id in range(2, 12):
        for round_no in rng.sample(range(1, 60 * fit_id), 40):
            loss = rng.choice(
                9 * [round(rng.random() - round_no / 500, 1)]
                + [float("nan"), float("-inf")]
            )
            rows.append(
                {
                    "fit_id": fit_id,
                    "round_no": round_no,
                    "train_loss": 1.0,
                    "valid_loss": loss,
                }
            )
    return _inject_duplicates(rng, _inject_nulls(rng, rows, "fit_id", "round_no"))
