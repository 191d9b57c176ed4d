"""Test that streaming results match batch results despite failures around commits."""

from dataclasses import dataclass, field

import pytest
from doorstep.sources.commits import LogStructuredTable
from doorstep.sources.tables import (
    DELIVERY_ITEMS,
    EXTRACT_ROWS,
    ITEM_CHANGES,
    PLANNED_STOPS,
    SERVED_PREDICTIONS,
)
from doorstep.streaming.completions import DriverSessions, RouteGaps
from tests.building import ASSIGNED_AT, build, make_item, values

NUM_BATCHES = 4


@dataclass(frozen=True)
class FailingLogStructuredTable(LogStructuredTable):
    """Table that fails once just before committing batch 1 and once just after committing batch 2."""

    failed: set[int] = field(default_factory=set)

    def append(self, batch_id, entries):
        self._fail_once(batch_id, at=1)
        committed = super().append(batch_id, entries)
        self._fail_once(batch_id, at=2)
        return committed

    def _fail_once(self, batch_id, at):
        if batch_id == at and at not in self.failed:
            self.failed.add(at)
            raise RuntimeError("stopped on purpose")


def feed_stream(spark, stream, input_dir, completion_times):
    build(
        spark,
        DELIVERY_ITEMS,
        [make_item(1, completed_at) for completed_at in completion_times],
    ).write.mode("append").parquet(str(input_dir))
    stream.start(DELIVERY_ITEMS.read_stream(spark, str(input_dir))).awaitTermination()
    return stream.read()


def test_late_completion_on_separate_day_updates_next_route_gap(spark, tmp_path):
    stream = RouteGaps(spark, str(tmp_path / "table"))
    first, late, last = (ASSIGNED_AT.replace(day=day) for day in (1, 2, 4))
    feed_stream(spark, stream, tmp_path / "inbox", [first, last, last])
    assert values(
        feed_stream(spark, stream, tmp_path / "inbox", [late]),
        "completed_at",
        "previous_at",
    ) == [
        (first, None),
        (late, first),
        (last, late),
        (last, last),
    ]


def test_late_completion_merges_sessions_across_midnight(spark, tmp_path):
    stream = DriverSessions(spark, str(tmp_path / "table"))
    first = ASSIGNED_AT.replace(day=1, hour=23, minute=50)
    late, last = (
        ASSIGNED_AT.replace(day=2, hour=0, minute=minute) for minute in (10, 30)
    )
    assert feed_stream(spark, stream, tmp_path / "inbox", [first, last]).count() == 2
    assert values(feed_stream(spark, stream, tmp_path / "inbox", [late])) == [
        (1, first, last, 3, 20.0)
    ]
