from marketlake.operators import runs
from tests.helpers import ts

SCHEMA = ("event_id long, run_id long, kind string, ts timestamp, job_name string, dataset_name string, "
          "provider string, mode string, config string, pipeline_version string, rows_written long, "
          "rows_failed long, symbols array<string>, min_ts timestamp, max_ts timestamp, heartbeat boolean, "
          "status string, error_message string")


def ev(eid, run, kind, t, **kw):
    base = dict(job_name=None, dataset_name=None, provider=None, mode=None, config=None, pipeline_version=None,
                rows_written=None, rows_failed=None, symbols=None, min_ts=None, max_ts=None, heartbeat=None,
                status=None, error_message=None)
    base.update(kw)
    return (eid, run, kind, ts(t), *base.values())


EVENTS = [
    ev(1, 10, "progress", "2025-01-01 00:00:00", rows_written=99),          # before its start: ignored
    ev(2, 10, "start", "2025-01-01 00:00:01", job_name="j", mode="live", config='{"b": 1, "a": 2}'),
    ev(3, 10, "progress", "2025-01-01 00:00:02", rows_written=5, rows_failed=None, symbols=["A"],
       min_ts=ts("2025-02-01 00:00:00"), heartbeat=True),
    ev(4, 10, "progress", "2025-01-01 00:00:03", rows_written=None, rows_failed=2, symbols=None,
       max_ts=ts("2025-02-03 00:00:00"), min_ts=ts("2025-01-15 00:00:00")),
    ev(5, 10, "complete", "2025-01-01 00:00:04.0016", status="failure", error_message="boom"),
    ev(6, 10, "progress", "2025-01-01 00:00:05", rows_written=1, symbols=["B", "C"]),
    ev(7, 10, "complete", "2025-01-01 00:00:06", status="success"),
    ev(8, 11, "start", "2025-01-01 00:00:07", job_name="k", mode="backfill", config='{"a": 2, "b": 1}'),
    ev(9, 12, "progress", "2025-01-01 00:00:08", rows_written=3),             # unknown run
]


def test_fold_applies_calls_in_order(spark):
    df = spark.createDataFrame(EVENTS, SCHEMA)
    out = {r["id"]: r for r in runs.fold_runs(df).collect()}
    assert set(out) == {10, 11}
    r = out[10]
    assert (r["rows_written"], r["rows_failed"]) == (6, 2)
    assert r["symbols"] == ["B", "C"]
    assert r["min_ts"] == ts("2025-01-15 00:00:00") and r["max_ts"] == ts("2025-02-03 00:00:00")
    assert r["status"] == "success" and r["error_message"] is None
    assert r["completed_at"] == ts("2025-01-01 00:00:06") and r["elapsed_ms"] == 5000
    assert r["last_heartbeat"] == ts("2025-01-01 00:00:02")
    assert '"last_heartbeat"' in r["metadata"]
    assert out[11]["status"] == "running" and out[11]["elapsed_ms"] is None and out[11]["metadata"] == "{}"
    assert out[10]["config_fingerprint"] == out[11]["config_fingerprint"] and len(out[11]["config_fingerprint"]) == 16


def test_fold_in_batches_equals_fold_at_once(spark):
    whole = runs.fold_runs(spark.createDataFrame(EVENTS, SCHEMA))
    state = None
    for part in (EVENTS[:3], EVENTS[3:6], EVENTS[6:]):
        folded = runs.fold_runs(spark.createDataFrame(part, SCHEMA), state)
        state = spark.createDataFrame(folded.collect(), whole.schema)
    assert sorted(map(str, state.collect())) == sorted(map(str, whole.collect()))


def test_stuck_and_cleanup(spark):
    df = runs.fold_runs(spark.createDataFrame(EVENTS, SCHEMA))
    stuck = [r["id"] for r in runs.stuck_runs(df, "2025-01-01 00:30:00", 15).collect()]
    assert stuck == [11]
    expired = df.where(runs.expired_runs(df, "2025-04-05 00:00:00", 90)).collect()
    assert [r["id"] for r in expired] == [10]
