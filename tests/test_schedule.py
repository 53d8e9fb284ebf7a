"""Run-log replay: the as-of assignment against a brute-force search, and watermarks."""

from datetime import datetime, timedelta
import random

from pyspark.sql import functions as F

from orderflow.operators.lateness import batch_watermarks, flag_late
from orderflow.operators.schedule import assign_next_attempt


def test_assignment_matches_brute_force(spark):
    rnd = random.Random(7)
    base = datetime(2024, 5, 6)
    # Attempts every ~30 minutes with a four-hour pause; events before, between, on and after them.
    starts, t = [], base + timedelta(minutes=30)
    for i in range(40):
        t += timedelta(minutes=30 if i != 20 else 240, seconds=rnd.randint(0, 90))
        starts.append(t)
    attempts = [(100 + i, s) for i, s in enumerate(starts)]
    events = [(i, base + timedelta(seconds=rnd.randint(0, 40 * 3600))) for i in range(500)]
    events += [(1000, starts[3]), (1001, starts[-1]), (1002, starts[-1] + timedelta(hours=1)), (1003, base - timedelta(days=3))]
    a = spark.createDataFrame(attempts, "attempt_id long, started_at timestamp")
    e = spark.createDataFrame(events, "event_id long, ts timestamp")
    got = {r.event_id: r.x_attempt_id for r in assign_next_attempt(e, "ts", a, "x").collect()}

    def brute(ts):
        later = [(s, i) for i, s in attempts if s > ts]
        return min(later)[1] if later else None

    assert got == {i: brute(ts) for i, ts in events}


def test_watermark_and_lateness_per_window(spark):
    # Three batches of one key: [10:01, 10:31], [10:02], [10:03, 10:16, 10:20, 10:32].
    def t(m):
        return datetime(2024, 1, 1, 10, 0) + timedelta(minutes=m)

    rows = [(1, t(1)), (1, t(31)), (2, t(2)), (3, t(3)), (3, t(16)), (3, t(20)), (3, t(32))]
    df = spark.createDataFrame(rows, "b long, ts timestamp")
    w = F.window("ts", "5 minutes")
    df = df.withColumns({"window_start": w.start, "window_end": w.end})
    batches = spark.createDataFrame([(1, t(100)), (2, t(200)), (3, t(300))], "b long, at timestamp")
    wm = batch_watermarks(df, batches, "b", "at", "ts", "10 minutes")
    assert {r.b: r.watermark for r in wm.collect()} == {1: None, 2: t(21), 3: t(21)}
    flagged = flag_late(df, wm, "b", "window_end")
    late = sorted(r.ts for r in flagged.where("is_late").collect())
    assert late == [t(2), t(3), t(16)]
    counted = flagged.where("not is_late").groupBy("window_start").count()
    assert {r.window_start: r["count"] for r in counted.collect()} == {t(0): 1, t(20): 1, t(30): 2}
