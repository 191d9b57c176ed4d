"""Tests that a route's departure time is the minimum across its stops, regardless of slicing."""

from datetime import datetime, timedelta

import pytest

from doorstep.operators.eta import route_arrivals
from doorstep.sources.tables import create_small_df
from tests.measuring import measure_task_metrics

STOPS_SCHEMA = (
    "stop_id bigint, route_id bigint, stop_seq int, departs_at timestamp_ntz, "
    "travel_seconds int, item_count int, minutes double"
)
EARLY_DEPARTURE = datetime(2024, 4, 10, 7)
LATE_DEPARTURE = EARLY_DEPARTURE + timedelta(hours=1)


def compute_sample_arrivals(spark, early_stop):
    """Compute arrivals for a sample of long and short routes.

    Route 0 has 300 stops, with an early departure at index ``early_stop``. Route 1 has 300 stops with null
    departure times. Another 700 routes have two stops each.
    """
    departures = [
        (0, EARLY_DEPARTURE if i == early_stop else LATE_DEPARTURE if i % 2 else None)
        for i in range(300)
    ]
    departures += 300 * [(1, None)] + [
        (route_id, ts) for route_id in range(2, 702) for ts in (None, LATE_DEPARTURE)
    ]
    stops = [
        (i, route_id, i, ts, 60, 1, 2.0) for i, (route_id, ts) in enumerate(departures)
    ]
    return route_arrivals(create_small_df(spark, stops, STOPS_SCHEMA), "minutes")


@pytest.mark.parametrize("early_stop", [0, 150, 299])
def test_route_departure_propagates_to_all_stops_in_one_shuffle(
    strained_spark, tmp_path, early_stop
):
    arrivals_df = compute_sample_arrivals(strained_spark, early_stop)
    rows = []
    metrics = measure_task_metrics(
        strained_spark, tmp_path, lambda: rows.extend(arrivals_df.collect())
    )
    assert [row.route_departs_at for row in sorted(rows)] == 300 * [
        EARLY_DEPARTURE
    ] + 300 * [None] + 1400 * [LATE_DEPARTURE]
    assert metrics.shuffled < 1.1 * len(rows)


def test_short_routes_use_one_window_and_one_decimal_cast(spark):
    arrivals_df = compute_sample_arrivals(spark, early_stop=150)
    plan = arrivals_df._jdf.queryExecution().optimizedPlan().toString()
    assert (plan.count("Window ["), plan.count("as decimal(27,15)")) == (1, 1)
    assert tuple(arrivals_df.filter("stop_id = 299").first()) == (
        299,
        0,
        300,
        EARLY_DEPARTURE,
        2.0,
        898.0,
        900.0,
    )
