"""Streaming jobs on small frame tables made up for the tests."""

import datetime as dt
import os
import tempfile

from lattix.schema import FRAMES
from lattix.streaming.jobs import stream_home_error_alerts

UTC = dt.timezone.utc


def _frame(i, home, day, target, late_days=0, minute=0):
    start = dt.datetime(2026, 3, day, 8, minute, tzinfo=UTC)
    loaded = start + dt.timedelta(days=late_days, minutes=7)
    return (i, home, start, loaded, 1, 0, 0, 1, 0, "2.5.0", 10.0, 21.0, 500, 0, target, None)


def test_home_day_alerts(spark):
    # made-up frames: home 1 on day 2 has 25 frames, 10 false negatives (alert);
    # home 2 on day 2 has 25 frames, 5 (no alert); home 1 on day 3 has 19 (too few);
    # home 3 on day 4 reaches 20 frames only if late rows or repeated copies count
    rows, i = [], 0
    for j in range(25):
        i += 1
        rows.append(_frame(i, 1, 2, 1 if j < 10 else 0, minute=j))
    for j in range(25):
        i += 1
        rows.append(_frame(i, 2, 2, 1 if j < 5 else 0, minute=j))
    for j in range(19):
        i += 1
        rows.append(_frame(i, 1, 3, 1, minute=j))
    for j in range(18):
        i += 1
        rows.append(_frame(i, 3, 4, 1, minute=j))
    rows.append(rows[-1])  # a repeated delivery counts once
    rows.append(_frame(i + 1, 3, 4, 1, late_days=3, minute=40))  # late, ignored
    rows.append(_frame(i + 2, 3, 4, 1, late_days=3, minute=41))
    folder = tempfile.mkdtemp(prefix="lattix-alerts-")
    spark.createDataFrame(rows, FRAMES).coalesce(1).write.parquet(os.path.join(folder, "room_frames.parquet"))
    spark.conf.set("lattix.output.dir", os.path.join(folder, "out"))
    try:
        got = [(r["home_id"], r["day"], r["frames"], r["positives"], r["rate"])
               for r in stream_home_error_alerts(spark, folder).collect()]
    finally:
        spark.conf.unset("lattix.output.dir")
    assert got == [(1, dt.date(2026, 3, 2), 25, 10, 0.4)]
