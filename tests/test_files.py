import gzip
import os

import pytest

from pyspark.sql import functions as F
from pyspark.sql import types as T

from marketlake import specs
from marketlake.operators.validate import check_bars, split
from marketlake.plans import files, layout
from marketlake.sources import deadletter
from tests.helpers import TENANT_A, bar, bars_df, tenants_df, ts

# made-up ingest lines for the test: blanks, comments, broken JSON and mixed spellings
LINES = [
    '{"tenant_id": "%s", "vendor": "v", "symbol": "aaa", "timeframe": "1m", "ts": "2025-03-03T10:00:00Z", '
    '"open_price": "1.5", "close_price": 2, "volume": "12.0", "extra": true}' % TENANT_A,
    "",
    "   \t",
    "# a comment",
    "   # indented comment",
    '{"tenant_id": "%s", "vendor": "v", "symbol": "aaa", "timeframe": "1m", "ts": "2025-03-03T12:00:00+02:00", '
    '"close_price": 3, "volume": 12.0}' % TENANT_A,
    '{"tenant_id": "%s", "vendor": "v", "symbol": "bbb", "timeframe": "1m", "ts": "yesterday"}' % TENANT_A,
    '{"tenant_id": "%s", "vendor": "v", "symbol": "bbb", "timeframe": "1m", "ts": "2025-03-03T10:00:00", "volume": "12.5"}' % TENANT_A,
    '{"tenant_id": "%s", "vendor": "v", "timeframe": "1m", "ts": "2025-03-03T10:00:00"}' % TENANT_A,
    '{"tenant_id": "%s", "vendor": "v", "symbol": "ccc", "timeframe": "1m", "ts": "2025-03-03T10:00:00"' % TENANT_A,
    '[1, 2]',
    '{"a": 1, "a": 2, "b": null}',
]


def write_files(folder):
    os.makedirs(folder, exist_ok=True)
    with open(f"{folder}/one.ndjson", "w") as f:
        f.write("\n".join(LINES) + "\n")
    with gzip.open(f"{folder}/two.ndjson.gz", "wt") as f:
        f.write("\n".join(LINES) + "\n")


def test_csv_round_trip_keeps_text(spark, scratch):
    # made-up article rows with awkward text
    rows = [(ts("2025-03-03 10:00:00.000001"), TENANT_A, "v", "i1", None, 'He said "hi", then left\nnew line', "", None),
            (ts("2025-03-03 11:00:00"), TENANT_A, "v", "i2", "", "  padded  ", "http://x/?a=1,2", None),
            (ts("2025-03-03 12:00:00"), TENANT_A, "v", "i3", "ABC", "Zürich 東京 🚀", None, None)]
    schema = T.StructType([T.StructField(c, specs.NEWS.dtype(c)) for c in files.NEWS_CSV_COLUMNS])
    df = spark.createDataFrame(rows, schema)
    dest = f"{scratch}/news.csv"
    files.write_csv_file(df, list(specs.NEWS.key), dest)
    back = files.read_csv_file(spark, dest, schema)
    assert sorted(map(tuple, back.collect())) == sorted(map(tuple, df.collect()))
    with open(dest) as f:
        text = f.read()
    assert text.splitlines()[0] == ",".join(files.NEWS_CSV_COLUMNS) and "\\N" in text and '""' in text


def test_csv_restore_checks_without_fixing(spark, scratch):
    rows = [("2025-03-03T10:00:00Z", TENANT_A.upper(), "v", "AAA", "1m", "1.5", None, None, "2", "7"),
            ("2025-03-03T10:00:00Z", TENANT_A, "v", "AAA", "1m", None, None, None, "3", None),
            ("2025-03-03T11:00:00Z", TENANT_A, "v", "aaa", "1m", None, None, None, "3", None),
            ("not a time", TENANT_A, "v", "BBB", "1m", None, None, None, "3", None)]
    schema = ",".join(f"{c} string" for c in files.BAR_CSV_COLUMNS)
    dest = f"{scratch}/bars.csv"
    files.write_csv_file(spark.createDataFrame(rows, schema).coalesce(1), [], dest)
    table = f"{scratch}/bars"
    files.restore_bars_csv(spark, dest, tenants_df(spark), table)
    files.restore_bars_csv(spark, dest, tenants_df(spark), table)
    got = layout.read_table(spark, specs.BARS, table).collect()
    assert len(got) == 1 and got[0]["tenant_id"] == TENANT_A and float(got[0]["close_price"]) == 3.0
    assert got[0]["open_price"] is None


def test_dead_letters_replace_on_retry_and_replay(spark, scratch):
    rows = [bar(1, tenant=None), bar(2, vendor="v" * 60), bar(3)]
    checked = check_bars(bars_df(spark, rows), tenants_df(spark))
    rejects = checked.where(F.size("_broken") > 0)
    items = ["ts", "tenant_id", "vendor", "symbol", "timeframe", "close_price", "_seq"]
    for _ in range(2):  # a retried batch rewrites its own records
        deadletter.write_dead_letters(deadletter.dead_letter_records(rejects, items, "bars", 7, max_items=1),
                                      f"{scratch}/dl", 7)
    recs = deadletter.read_dead_letters(spark, f"{scratch}/dl").collect()
    assert sum(len(r["items"]) for r in recs) == 2 and len(recs) == 2
    assert all(r["metadata"] == '{"sink":"bars","batch_id":7}' for r in recs)


def test_strict_mode_names_the_first_bad_line(spark, small_dir):
    out = files.ndjson_read(spark, small_dir)
    if out.where(~F.col("decoded")).count() == 0:
        pytest.skip("no undecodable line in this data set")
    with pytest.raises(ValueError, match=r"\.ndjson(\.gz)?:\d+: line is not a JSON object"):
        files.ndjson_read(spark, small_dir, mode="strict")


def test_csv_refuses_text_equal_to_the_null_marker(spark, tmp_path):
    rows = spark.createDataFrame([(1, "\\N"), (2, None), (3, "")], "id long, title string")
    with pytest.raises(Exception, match="marks NULL"):
        files.write_csv_file(rows, ["id"], f"{tmp_path}/refused.csv")
    files.write_csv_file(rows, ["id"], f"{tmp_path}/kept.csv", null_marker="<null>")
    back = files.read_csv_file(spark, f"{tmp_path}/kept.csv", rows.schema, null_marker="<null>")
    assert sorted(map(tuple, back.collect())) == [(1, "\\N"), (2, None), (3, "")]


def test_csv_without_line_breaks_is_read_by_many_tasks(spark, scratch):
    path, n = f"{scratch}/bars.csv", 3000
    with open(path, "w") as file:
        file.write(",".join(files.BAR_CSV_COLUMNS) + "\n")
        for k in range(n):  # every key comes twice; the later line wins
            file.write(f'2025-03-03T10:{k % (n // 2) // 60:02d}:{k % 60:02d}.000000Z,{TENANT_A},"v ""1""",AAA,1m,1,2,0.5,{1 + k / 10000},\\N\n')
    spark.conf.set("spark.sql.files.maxPartitionBytes", "20000")
    try:
        assert files.read_csv_file(spark, path, specs.BARS.schema).rdd.getNumPartitions() > 5
        res = files.restore_bars_csv(spark, path, tenants_df(spark), f"{scratch}/bars")
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    stored = layout.read_table(spark, specs.BARS, f"{scratch}/bars")
    assert res.inserted == n // 2 == stored.count() and float(stored.agg(F.min("close_price")).first()[0]) == 1 + n / 2 / 10000
    with open(path, "a") as file:
        file.write(f'2025-03-03T11:00:00.000000Z,{TENANT_A},"two\nlines",AAA,1m,1,2,0.5,1,\\N\n')
    files.restore_bars_csv(spark, path, tenants_df(spark), f"{scratch}/bars")
    assert layout.read_table(spark, specs.BARS, f"{scratch}/bars").where("vendor = 'two\\nlines'").count() == 1
