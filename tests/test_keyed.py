import os

from pyspark.sql import functions as F

from marketlake import specs
from marketlake.operators.keyed import build_table, latest_by
from marketlake.operators.validate import check_bars, check_ohlcv, split
from marketlake.plans import layout
from tests.helpers import bar, bars_df, tenants_df, ts


def valid_bars(spark, rows):
    v, _ = split(check_bars(bars_df(spark, rows), tenants_df(spark)))
    return v


def table_rows(spark, path, spec=specs.BARS):
    df = layout.read_table(spark, spec, path)
    return {tuple(r[k] for k in spec.key): r for r in df.collect()}


def files_by_chunk(path):
    out = {}
    for d in os.listdir(path):
        if d.startswith("chunk="):
            out[d] = sorted(f for f in os.listdir(os.path.join(path, d)) if f.endswith(".parquet"))
    return out


def test_last_delivery_wins_in_batch(spark):
    rows = [bar(1, c=1.0), bar(3, c=3.0), bar(2, c=2.0), bar(4, symbol="aaa", c=None)]
    t = build_table(valid_bars(spark, rows), specs.BARS).collect()
    assert len(t) == 1 and t[0]["close_price"] is None and t[0]["_seq"] == 4


def test_merge_replace_nulls_late_rows_and_replay(spark, scratch):
    path = f"{scratch}/bars"
    first = [bar(1, c=1.0), bar(2, t="2025-04-20 10:00:00", c=5.0)]
    res = layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, first), specs.BARS.key))
    assert res.inserted == 2
    before = table_rows(spark, path)
    k1 = next(k for k in before if k[0] == ts("2025-03-03 10:00:00"))
    # a newer delivery sets the close to NULL; an older (late) one must not win
    change = [bar(5, c=None, vol=None), bar(0, c=9.0)]
    v = latest_by(valid_bars(spark, change), specs.BARS.key)
    res = layout.merge_into(spark, specs.BARS, path, v)
    after = table_rows(spark, path)
    assert after[k1]["close_price"] is None and after[k1]["volume"] is None
    assert after[k1]["id"] == before[k1]["id"] and after[k1]["created_at"] == before[k1]["created_at"]
    # replaying the same change is a no-op and rewrites no chunk
    snapshot = files_by_chunk(path)
    res = layout.merge_into(spark, specs.BARS, path, v)
    assert res.inserted == 0 and res.updated == 0 and res.chunks_rewritten == 0
    assert files_by_chunk(path) == snapshot
    assert table_rows(spark, path) == after


def test_merge_rewrites_only_touched_chunks(spark, scratch):
    path = f"{scratch}/bars"
    rows = [bar(1, t="2025-03-03 10:00:00"), bar(2, t="2025-04-20 10:00:00")]
    layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, rows), specs.BARS.key))
    snapshot = files_by_chunk(path)
    layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, [bar(3, t="2025-03-04 10:00:00")]), specs.BARS.key))
    now = files_by_chunk(path)
    changed = {k for k in now if now[k] != snapshot.get(k)}
    assert changed == {"chunk=2025-02-27"}
    assert len(table_rows(spark, path)) == 3


def test_diff_mode_leaves_unchanged_rows_alone(spark, scratch):
    schema = ("seq long, received_at timestamp, provider string, symbol string, interval string, ts timestamp, "
              "open double, high double, low double, close double, volume double")
    t = ts("2025-01-01 09:30:00")
    first = [(1, ts("2025-01-01 09:31:00"), "test_provider", "spy", "5min", t, 450.0, 451.0, 449.0, 450.5, 1e6)]
    same = [(2, ts("2025-01-01 10:00:00"), "test_provider", "SPY", "5min", t, 450.0, 451.0, 449.0, 450.5, 1e6)]
    negzero = [(3, ts("2025-01-01 11:00:00"), "test_provider", "SPY", "5min", t, 450.0, 451.0, 449.0, 450.5, 1e6)]
    fix = [(4, ts("2025-01-01 12:00:00"), "test_provider", "SPY", "5min", t, 450.0, 451.0, 449.0, 451.0, 1e6)]
    path = f"{scratch}/ohlcv"

    def apply(rows):
        v, _ = split(check_ohlcv(spark.createDataFrame(rows, schema)))
        return layout.merge_into(spark, specs.OHLCV, path, latest_by(v, specs.OHLCV.key), mode="diff")

    apply(first)
    stamp = table_rows(spark, path, specs.OHLCV)
    r = apply(same)
    assert r.unchanged == 1 and r.updated == 0
    r = apply(negzero)
    assert table_rows(spark, path, specs.OHLCV)[next(iter(stamp))]["updated_at"] == ts("2025-01-01 09:31:00")
    r = apply(fix)
    row = next(iter(table_rows(spark, path, specs.OHLCV).values()))
    assert r.updated == 1 and row["close"] == 451.0 and row["updated_at"] == ts("2025-01-01 12:00:00")
    assert row["symbol"] == "SPY"


def test_nan_and_signed_zero_compare_equal(spark):
    df = spark.createDataFrame([(float("nan"), float("nan"), 0.0, -0.0)], "a double, b double, c double, d double")
    r = df.select(F.col("a").eqNullSafe(F.col("b")).alias("x"), F.col("c").eqNullSafe(F.col("d")).alias("y")).first()
    assert r["x"] and r["y"]


def test_first_mode_keeps_existing_rows(spark, scratch):
    path = f"{scratch}/bars"
    layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, [bar(5, c=5.0)]), specs.BARS.key))
    changes = latest_by(valid_bars(spark, [bar(1, c=1.0), bar(2, t="2025-03-03 11:00:00", c=2.0)]), specs.BARS.key, first=True)
    res = layout.merge_into(spark, specs.BARS, path, changes, mode="first")
    assert res.inserted == 1
    closes = sorted(float(r["close_price"]) for r in table_rows(spark, path).values())
    assert closes == [2.0, 5.0]


def test_large_shuffle_writes_are_clustered_by_chunk(spark, scratch):
    rows = [bar(i, t=f"2025-03-{3 + i % 20:02d} 10:00:00", symbol=f"s{i % 7}", c=float(i)) for i in range(1, 200)]
    spark.conf.set("spark.sql.shuffle.partitions", "100")
    try:
        path = f"{scratch}/bars"
        layout.write_table(build_table(valid_bars(spark, rows), specs.BARS), specs.BARS, path)
        more = latest_by(valid_bars(spark, [bar(500, t="2025-03-05 11:00:00", c=9.0)]), specs.BARS.key)
        layout.merge_into(spark, specs.BARS, path, more)
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    chunks = files_by_chunk(path)
    # without clustering each of the 100 shuffle partitions would write a file into every chunk
    assert sum(len(f) for f in chunks.values()) < 10 * len(chunks)
    assert len(table_rows(spark, path)) == len({(r[6], r[4]) for r in rows}) + 1


def test_inserts_are_appended_without_rewriting(spark, scratch):
    path = f"{scratch}/bars"
    layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, [bar(1), bar(2, t="2025-03-04 10:00:00")]), specs.BARS.key))
    old = files_by_chunk(path)["chunk=2025-02-27"]
    res = layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, [bar(3, t="2025-03-05 10:00:00")]), specs.BARS.key))
    now = files_by_chunk(path)["chunk=2025-02-27"]
    assert res.inserted == 1 and res.chunks_rewritten == 0
    assert set(old) < set(now)
    assert len(table_rows(spark, path)) == 3


def test_merge_appends_new_keys_and_rewrites_changed_chunks(spark, scratch):
    first = [bar(1, c=1.0), bar(2, t="2025-04-20 10:00:00", c=5.0), bar(3, t="2025-03-04 10:00:00")]
    later = [bar(5, c=None), bar(6, t="2025-05-20 10:00:00"), bar(0, t="2025-03-04 10:00:00", c=7.0)]
    path = f"{scratch}/bars"
    for rows in (first, later):
        layout.merge_into(spark, specs.BARS, path, latest_by(valid_bars(spark, rows), specs.BARS.key))
    found = {str(r["ts"]): (r["close_price"], r["_seq"]) for r in table_rows(spark, path).values()}
    assert {k: (None if c is None else float(c), s) for k, (c, s) in found.items()} == {
        "2025-03-03 10:00:00": (None, 5), "2025-03-04 10:00:00": (1.5, 3),
        "2025-04-20 10:00:00": (5.0, 2), "2025-05-20 10:00:00": (1.5, 6),
    }


def test_rows_without_a_delivery_number_win_but_later_deliveries_still_apply(spark, scratch):
    path = f"{scratch}/bars"

    def write(row, numbered=True):
        rows = latest_by(valid_bars(spark, [row]), specs.BARS.key)
        rows = rows if numbered else rows.withColumn("_seq", F.lit(None).cast("long"))
        layout.merge_into(spark, specs.BARS, path, rows, mode="diff")
        (stored,) = table_rows(spark, path).values()
        return float(stored["close_price"]), stored["_seq"]

    assert write(bar(7, c=1.1)) == (1.1, 7)
    assert write(bar(0, c=1.2), numbered=False) == (1.2, 7)
    assert write(bar(6, c=1.3)) == (1.2, 7)
    assert write(bar(8, c=1.4)) == (1.4, 8)


def ohlcv(spark, path, *rows):
    """Write provider bars, given as (delivery, minute, close), by the write-on-change rule."""
    schema = ("seq long, received_at timestamp, provider string, symbol string, interval string, ts timestamp, "
              "open double, high double, low double, close double, volume double")
    made = [(n, ts("2025-01-02 00:00:00"), "p", "SPY", "1m", ts(f"2025-01-01 09:{m:02d}:00"), 1.0, 9.0, 0.5, c, 1.0) for n, m, c in rows]
    valid, _ = split(check_ohlcv(spark.createDataFrame(made, schema)))
    return layout.merge_into(spark, specs.OHLCV, path, latest_by(valid, specs.OHLCV.key), mode="diff")


def test_equal_resends_rewrite_no_chunk_and_still_beat_older_deliveries(spark, scratch, monkeypatch):
    path = f"{scratch}/ohlcv"
    closes = lambda: sorted((r["ts"].minute, r["close"]) for r in table_rows(spark, path, specs.OHLCV).values())
    ohlcv(spark, path, (1, 0, 2.0), (2, 1, 3.0))
    snapshot = files_by_chunk(path)
    res = ohlcv(spark, path, (10, 0, 2.0), (11, 1, 3.0))
    assert (res.unchanged, res.updated, res.chunks_rewritten) == (2, 0, 0) and files_by_chunk(path) == snapshot
    # deliveries 5 and 6 are older than the resend, though newer than the stored rows
    assert ohlcv(spark, path, (5, 0, 7.0), (6, 1, 7.0)).updated == 0 and files_by_chunk(path) == snapshot
    # a correction of one row writes the chunk anew; the other row keeps the number of its resend
    assert ohlcv(spark, path, (12, 0, 4.0)).chunks_rewritten == 1
    assert ohlcv(spark, path, (9, 1, 7.0)).updated == 0 and closes() == [(0, 4.0), (1, 3.0)]
    # compaction keeps the numbers as well
    ohlcv(spark, path, (20, 1, 3.0))
    layout.compact_chunks(spark, specs.OHLCV, path, layout.chunk_dirs(spark, path))
    assert ohlcv(spark, path, (19, 1, 7.0)).updated == 0 and closes() == [(0, 4.0), (1, 3.0)]
    # a chunk that gathered too many numbers takes them in
    monkeypatch.setattr(layout, "_MOST_NEWER", 1)
    assert [ohlcv(spark, path, (n, 1, 3.0)).chunks_rewritten for n in (30, 31, 32)] == [0, 1, 0]
    assert ohlcv(spark, path, (29, 1, 7.0)).updated == 0 and ohlcv(spark, path, (33, 1, 5.0)).updated == 1


def test_one_series_is_read_without_the_others(spark, scratch):
    path = f"{scratch}/bars"
    rows = bars_df(spark, [bar(0)]).crossJoin(spark.range(20000).select(F.col("id").alias("k")))
    rows = rows.withColumn("seq", F.col("k")).withColumn("symbol", F.format_string("S%02d", F.col("k") % 40)).withColumn(
        "ts", F.col("ts") + F.make_dt_interval(secs=F.col("k").cast("decimal(18,6)"))).drop("k")
    valid, _ = split(check_bars(rows, tenants_df(spark)))
    spark.conf.set("parquet.page.row.count.limit", "500")
    try:
        layout.write_table(build_table(valid, specs.BARS), specs.BARS, path)
    finally:
        spark.conf.unset("parquet.page.row.count.limit")
    one = layout.read_table(spark, specs.BARS, path).where("symbol = 'S07'").select("symbol", "close_price")
    assert len(one.collect()) == 500
    plan = one._jdf.queryExecution().executedPlan()
    scan = plan.collectLeaves().head()
    assert scan.metrics().apply("numOutputRows").value() <= 2000
