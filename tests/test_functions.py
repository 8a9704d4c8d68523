import json

from pyspark.sql import functions as F

from marketlake.functions.jsonfn import canonical_text_of, json_fingerprint, json_value_key, value_key_of
from marketlake.functions.scalars import chunk_of, elapsed_ms
from tests.helpers import ts


def test_value_key_ignores_order_spacing_and_number_spelling():
    a = value_key_of('{"window": "1m", "lookback": 54}')
    assert a == value_key_of('{ "lookback" : 54.0 ,  "window" : "1m" }') == value_key_of('{"lookback":54e0,"window":"1m"}')
    assert a != value_key_of('{"lookback": 54, "window": "1M"}')
    assert value_key_of('{"a": "\\u00e9"}') == value_key_of('{"a": "é"}')
    assert value_key_of("not json") is None and value_key_of('{"a": NaN}') is None


def test_canonical_text_matches_sorted_dump():
    doc = {"b": [1, 2.5, {"z": None, "y": "ü"}], "a": 1e-05, "c": 54.0}
    text = json.dumps(doc, indent=2)
    assert canonical_text_of(text) == json.dumps(doc, sort_keys=True)
    assert canonical_text_of('{"a": 54}') != canonical_text_of('{"a": 54.0}')


def test_fingerprint_column(spark):
    df = spark.createDataFrame([('{"b": 1, "a": [1, 2]}',), ('{"a":[1,2],"b":1}',), ("{broken",)], "doc string")
    out = [r[0] for r in df.select(json_fingerprint(F.col("doc"), 16)).collect()]
    assert out[0] == out[1] and len(out[0]) == 16 and out[2] is None
    keys = [r[0] for r in df.select(json_value_key(F.col("doc"))).collect()]
    assert keys[0] == keys[1]


def test_elapsed_ms_rounds_half_away_from_zero(spark):
    start = ts("2025-01-01 00:00:00")
    rows = [(start, ts("2025-01-01 00:00:00.001600")), (start, ts("2025-01-01 00:00:00.001500")),
            (start, ts("2025-01-01 00:00:00.001400")), (start, None)]
    df = spark.createDataFrame(rows, "a timestamp, b timestamp")
    assert [r[0] for r in df.select(elapsed_ms(F.col("a"), F.col("b"))).collect()] == [2, 2, 1, None]


def test_chunks_align_to_epoch(spark):
    df = spark.createDataFrame([(ts("1970-01-07 23:59:59"),), (ts("1970-01-08 00:00:00"),), (ts("2025-03-03 00:00:00"),),
                                (ts("1969-12-31 12:00:00"),)], "t timestamp")
    got = [str(r[0]) for r in df.select(chunk_of(F.col("t"), 7)).collect()]
    assert got == ["1970-01-01", "1970-01-08", "2025-02-27", "1969-12-25"]
