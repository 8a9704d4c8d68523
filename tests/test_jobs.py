"""Jobs without reference SQL, checked against brute force in pandas or against their laws."""

from __future__ import annotations

import hashlib
import json
import math

from pyspark.sql import functions as F

from marketlake import specs
from marketlake.plans import market, monitoring, outbox, store
from marketlake.sources.feeds import built_table, load


def test_tenant_scopes_partition_the_table(spark, small_dir):
    bars = built_table(spark, small_dir, "bars")
    ids = [r[0] for r in load(spark, small_dir, "tenants").select(F.lower("id")).collect()]
    total = sum(market.tenant_scope(spark, small_dir, t).count() for t in ids)
    assert total == bars.count()
    assert market.tenant_scope(spark, small_dir, "").count() == 0
    assert market.tenant_scope(spark, small_dir, "00000000-0000-0000-0000-000000000000").count() == 0


def test_filtered_slice_edges(spark, small_dir):
    out = market.filtered_slice(spark, small_dir, vendor=None, timeframe=None,
                                start="2025-04-01 00:00:00", end="2025-04-15 00:00:00").collect()
    assert out and all(str(r["ts"]) >= "2025-04-01" and str(r["ts"]) < "2025-04-15" for r in out)
    assert [r["ts"] for r in out] == sorted(r["ts"] for r in out)


def test_approximate_quantiles_within_rank_error(spark, small_dir):
    log = load(spark, small_dir, "coordinator_log").toPandas().drop_duplicates("entry_id")
    log = log[log.latency_s.notna()]
    log["day"] = log.ts.dt.date
    for r in monitoring.latency_quantiles_approx(spark, small_dir).collect():
        vals = sorted(log[(log.sink == r["sink"]) & (log.day == r["day"])].latency_s)
        n = len(vals)
        assert r["n"] == n

        def exact(q):
            q = min(max(q, 0.0), 1.0)
            return vals[max(0, math.ceil(q * n) - 1)]

        for q, name in ((0.5, "p50"), (0.95, "p95"), (0.99, "p99")):
            assert exact(q - 0.01) <= r[name] <= exact(q + 0.01) and r[name] in vals


def test_schema_drift_matches_python(spark, small_dir):
    snaps = load(spark, small_dir, "schema_snapshots").toPandas()
    snaps["sha"] = [hashlib.sha256(json.dumps(json.loads(d), sort_keys=True).encode()).hexdigest() for d in snaps.document]
    snaps = snaps.sort_values(["fetched_at", "snapshot_id"]).groupby(["side", "track", "name"]).tail(1)
    local = snaps[snaps.side == "local"].set_index(["track", "name"])
    reg = snaps[snaps.side == "registry"].set_index(["track", "name"])
    got = {(r["track"], r["name"]): r for r in monitoring.schema_drift(spark, small_dir).collect()}
    assert set(got) == set(local.index)
    for k, row in local.iterrows():
        if k not in reg.index:
            assert got[k]["status"] == "missing_in_registry" and got[k]["registry_sha"] is None
        else:
            assert got[k]["status"] == ("synced" if reg.loc[k, "sha"] == row["sha"] else "drift")
            assert got[k]["local_sha"] == row["sha"]
    summary = {r["track"]: r for r in monitoring.drift_summary(spark, small_dir).collect()}
    for track, r in summary.items():
        assert r["total_schemas"] == r["synced"] + r["drifted"] + r["missing"]


def test_enqueue_jobs_matches_pandas(spark, small_dir):
    req = load(spark, small_dir, "job_requests").toPandas().sort_values("request_id")
    known = {t.lower() for t in load(spark, small_dir, "tenants").toPandas().id}

    def ok(r):
        try:
            json.loads(r.payload) if r.payload is not None else None
        except ValueError:
            return False
        status = r.status or "queued"
        priority = r.priority or "medium"
        return (r.payload is not None and r.tenant_id is not None and r.tenant_id.lower() in known
                and status in specs.OUTBOX_STATUSES and priority in specs.OUTBOX_PRIORITIES)

    good = req[[ok(r) for r in req.itertuples()]].groupby("idempotency_key").head(1)
    got = {r["idempotency_key"]: r for r in outbox.enqueue_jobs(spark, small_dir).collect()}
    assert set(got) == set(good.idempotency_key)
    for r in good.itertuples():
        assert got[r.idempotency_key]["id"] == r.request_id
        assert got[r.idempotency_key]["tenant_id"] == r.tenant_id.lower()


def test_layout_jobs_keep_rows(spark, small_dir, scratch):
    bars = built_table(spark, small_dir, "bars")
    st = f"{scratch}/store"
    written = store.chunked_write(spark, small_dir, store=st)
    assert written.count() == bars.count()
    before = sorted(map(tuple, spark.read.parquet(f"{st}/bars").select(*specs.BARS.key, "close_price").collect()))
    cold = store.compact_cold_chunks(spark, small_dir, store=st).collect()
    after = sorted(map(tuple, spark.read.parquet(f"{st}/bars").select(*specs.BARS.key, "close_price").collect()))
    assert before == after and cold
    stats = {r["chunk_start"]: r for r in store.chunk_stats(spark, small_dir, store=st).collect()}
    assert sum(r["rows"] for r in stats.values()) == len(before) and all(r["files"] > 0 for r in stats.values())
    kept = store.apply_retention(spark, small_dir, store=st).collect()
    assert sum(r["rows_after"] for r in kept) == spark.read.parquet(f"{st}/bars").count()
    assert all(r["rows_after"] in (0, r["rows_before"]) for r in kept)


def test_merge_by_key_equals_whole_ingest(spark, small_dir, scratch):
    cols = list(specs.BARS.key) + list(specs.BARS.measures)
    got = sorted(map(tuple, store.merge_by_key(spark, small_dir, store=f"{scratch}/m").select(*cols).collect()))
    want = sorted(map(tuple, built_table(spark, small_dir, "bars").select(*cols).collect()))
    assert got == want


def test_cascade_delete_removes_only_the_tenant(spark, small_dir, scratch):
    out = {r["table_name"]: r for r in store.tenant_cascade_delete(spark, small_dir, store=f"{scratch}/c").collect()}
    tenants = load(spark, small_dir, "tenants")
    birch = tenants.where("tenant_id = 'birch-quant'").select(F.lower("id")).first()[0]
    owned = built_table(spark, small_dir, "bars").where(F.col("tenant_id") == birch).count()
    assert out["bars"]["rows_before"] - out["bars"]["rows_after"] == owned
    assert out["tenants"]["rows_before"] - out["tenants"]["rows_after"] == 1


def test_check_constraints_lists_each_refused_delivery_once(spark, small_dir):
    from marketlake.plans import files
    from marketlake.sources.feeds import checked_feed

    got = market.check_constraints(spark, small_dir)
    assert got.count() == got.select("feed", "seq").distinct().count()
    for feed in ("bar_feed", "signal_feed", "ohlcv_feed"):
        refused = checked_feed(spark, small_dir, feed).where(F.size("_broken") > 0).select("_seq").distinct().count()
        assert got.where(F.col("feed") == feed).count() == refused
    lines = files.coerce_records(spark, small_dir)
    assert lines.count() == files.ndjson_read(spark, small_dir).count()
    assert lines.where("coerced").count() <= files.ndjson_read(spark, small_dir).where("decoded").count()


def test_tracked_backfill_records_the_run(spark, small_dir, scratch):
    from marketlake.plans import backfill

    feed = load(spark, small_dir, "ohlcv_feed").toPandas().drop_duplicates("seq")
    feed = feed[(feed.ts >= "2025-04-01") & (feed.ts < "2025-04-08")]
    ok = feed[["open", "high", "low", "close", "volume"]].notna().all(axis=1)
    run = backfill.tracked_backfill(spark, small_dir, store=f"{scratch}/b").collect()
    assert len(run) == 1
    r = run[0]
    assert (r["mode"], r["status"], r["job_name"]) == ("backfill", "success", "ohlcv_backfill")
    assert r["rows_written"] == int(ok.sum()) and r["rows_failed"] == int((~ok).sum())
    assert r["symbols"] == sorted(set(feed[ok].symbol.str.upper()))
    assert r["min_ts"] == feed[ok].ts.min().to_pydatetime() and r["max_ts"] == feed[ok].ts.max().to_pydatetime()
