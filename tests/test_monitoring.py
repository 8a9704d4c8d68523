import datetime as dt
import random

from marketlake.operators import monitoring
from marketlake.streaming.derived import _event
from tests.helpers import ts

LOG = ("entry_id long, coordinator_id string, ts timestamp, batch_id long, sink string, status string, "
       "rows long, latency_s double, queue_size long, capacity long")


def brute_force_events(samples, high_of, low_of):
    """Reference state machine: samples are (coordinator, entry_id, ts, size, capacity)."""
    out = []
    by = {}
    for s in sorted(samples, key=lambda x: (x[0], x[2], x[1])):
        by.setdefault(s[0], []).append(s)
    for coord, rows in by.items():
        soft = hard = False
        for c, eid, t, size, cap in rows:
            high, low = high_of(cap), low_of(cap)
            if not hard and size >= high:
                out.append((coord, eid, "hard"))
                hard = soft = True
            elif not soft and low < size < high:
                out.append((coord, eid, "soft"))
                soft = True
            elif (soft or hard) and size <= low:
                out.append((coord, eid, "ok"))
                soft = hard = False
    return sorted(out)


def log_df(spark, samples):
    rows = [(eid, c, t, 1, "bars", "success", 1, 0.1, size, cap) for c, eid, t, size, cap in samples]
    return spark.createDataFrame(rows, LOG)


def test_hysteresis_matches_state_machine(spark):
    rnd = random.Random(7)
    samples = []
    eid = 0
    for coord in ("c1", "c2", "c3"):
        cap = rnd.choice([10, 100, 1000])
        for i in range(300):
            eid += 1
            minute = i * rnd.choice([1, 7, 45])
            samples.append((coord, eid, ts("2025-03-03 00:00:00") + dt.timedelta(minutes=minute),
                            rnd.randint(0, cap), cap))
    df = log_df(spark, samples)
    want = brute_force_events(samples, lambda c: max(1, int(c * 0.8)), lambda c: int(c * 0.5))
    for block in ("hour", "day", "week"):
        got = sorted(tuple(r) for r in monitoring.backlog_transitions(df, block=block)
                     .select("coordinator_id", "entry_id", "level").collect())
        assert got == want


def test_marks_meet_at_capacity_two(spark):
    rnd = random.Random(8)
    samples = [(c, 100 * k + i, ts("2025-03-03 00:00:00") + dt.timedelta(minutes=25 * i), rnd.choice([0, 1, 1, 1, 2, 7]), rnd.choice([2, 2, 2, 3, 10]))
               for k, c in enumerate(("c1", "c2", "c3")) for i in range(90)]
    samples += [("c4", 900 + i, ts("2025-03-03 00:00:00") + dt.timedelta(hours=i), 1, 2) for i in range(4)]
    want = brute_force_events(samples, lambda c: max(1, int(c * 0.8)), lambda c: int(c * 0.5))
    assert [e[2] for e in want if e[0] == "c4"] == ["hard", "ok", "hard", "ok"]
    got = monitoring.backlog_transitions(log_df(spark, samples)).select("coordinator_id", "entry_id", "level").collect()
    assert sorted(map(tuple, got)) == want
    level, events = 0, []
    for _ in range(4):
        event, level = _event(level, 1, 2)
        events.append(event)
    assert events == ["hard", "ok", "hard", "ok"]


def test_different_broken_documents_drift(spark):
    rows = [(1, "local", "v1", "a", "1", "{broken", 1.0), (2, "registry", "v1", "a", "1", "{other", 1.0),
            (3, "local", "v1", "b", "1", "{same", 1.0), (4, "registry", "v1", "b", "1", "{same", 1.0), (5, "local", "v1", "c", "1", "{}", 1.0)]
    snapshots = spark.createDataFrame(rows, "snapshot_id long, side string, track string, name string, version string, document string, fetched_at double")
    found = {r["name"]: r["status"] for r in monitoring.schema_drift(snapshots).collect()}
    assert found == {"a": "drift", "b": "synced", "c": "missing_in_registry"}


def test_unit_steps_capacity_ten(spark):
    sizes = list(range(1, 9)) + list(range(7, 2, -1)) + list(range(4, 9))
    samples = [("c", i + 1, ts("2025-03-03 00:00:00").replace(second=i), s, 10) for i, s in enumerate(sizes)]
    got = monitoring.backlog_transitions(log_df(spark, samples)).orderBy("entry_id").collect()
    levels = [(r["level"], r["queue_size"]) for r in got]
    # watermarks for capacity 10: high 8, low 5
    assert levels == [("soft", 6), ("hard", 8), ("ok", 5), ("soft", 6), ("hard", 8)]
    assert got[2]["reason"] == "queue_recovered" and got[0]["reason"] is None
    assert got[1]["utilization"] == 0.8


def test_latency_histogram_and_quantiles(spark):
    lat = [0.005, 0.02, 0.02, 0.07, 0.3, 0.3, 0.9, 3.0, 12.0, None]
    rows = [(i, "c", ts("2025-03-03 00:00:00"), i, "bars", "success", 1, x, 0, 10) for i, x in enumerate(lat)]
    rows.append(rows[1])  # an exact repeat of a log row counts once
    df = spark.createDataFrame(rows, LOG)
    h = monitoring.latency_histogram(df).first()
    assert h["counts"] == [1, 3, 3, 4, 4, 6, 7, 7, 8, 8, 9]
    # p50: rank 4.5 falls in (0.25, 0.5] holding 2 attempts above 4
    assert abs(h["p50"] - (0.25 + 0.25 * 0.5 / 2)) < 1e-12
    assert h["p99"] == 10.0
    q = monitoring.latency_quantiles_approx(df).first()
    assert q["n"] == 9 and q["p50"] == 0.3


def test_write_stats(spark):
    rows = [(1, "c", ts("2025-03-03 10:05:00"), 1, "bars", "success", 10, 0.1, 0, 10),
            (1, "c", ts("2025-03-03 10:05:00"), 1, "bars", "success", 10, 0.1, 0, 10),
            (2, "c", ts("2025-03-03 10:06:00"), 1, "bars", "failure", 5, 0.1, 0, 10),
            (3, "c", ts("2025-03-03 11:00:00"), 2, "bars", "success", 7, 0.1, 0, 10)]
    out = {r["bucket"].hour: r for r in monitoring.write_stats(spark.createDataFrame(rows, LOG)).collect()}
    assert (out[10]["attempts"], out[10]["failures"], out[10]["rows_written"]) == (2, 1, 10)
    assert out[10]["success_ratio"] == 0.5 and out[11]["rate_per_s"] == 1 / 3600
