from decimal import Decimal

from pyspark.sql import functions as F

from marketlake.operators.validate import check_bars, check_news, check_options, check_signals, split
from tests.helpers import TENANT_A, bar, bars_df, tenants_df, ts


def broken(df):
    return {r["_seq"]: r["_broken"] for r in df.select("_seq", "_broken").collect()}


def test_bar_rules(spark):
    rows = [
        bar(1),
        bar(2, tenant=TENANT_A.upper()),           # upper-case tenant is the same tenant
        bar(3, tenant=None),
        bar(4, tenant="99999999-9999-4999-8999-999999999999"),
        bar(5, vendor="v" * 51),
        bar(6, symbol="a" * 21),
        bar(7, symbol=""),                          # empty symbol is allowed
        bar(8, timeframe="x" * 17),
        bar(9, o=float("nan")),
        bar(10, h=1e12),
        bar(11, lo=999999999999.99),
        bar(12, c=1.123456785),
        bar(13, c=None, vol=None),
        bar(14, symbol=" spy\t"),
    ]
    out = check_bars(bars_df(spark, rows), tenants_df(spark))
    b = broken(out)
    assert b[1] == [] and b[2] == [] and b[7] == [] and b[11] == [] and b[13] == [] and b[14] == []
    assert b[3] == ["tenant_id"] and b[4] == ["tenant_id"]
    assert b[5] == ["vendor"] and b[6] == ["symbol"] and b[8] == ["timeframe"]
    assert b[9] == ["open_price"] and b[10] == ["high_price"]
    got = {r["_seq"]: r for r in out.collect()}
    assert got[2]["tenant_id"] == TENANT_A
    assert got[12]["close_price"] == Decimal("1.12345679")
    assert got[14]["symbol"] == " SPY\t"


def test_option_rules(spark):
    schema = ("seq long, received_at timestamp, tenant_id string, vendor string, symbol string, expiry date, "
              "option_type string, strike double, ts timestamp, iv double, delta double, gamma double, "
              "oi long, volume long, spot double, id string")
    t = ts("2025-03-03 10:00:00")
    e = ts("2025-12-20 00:00:00").date()
    rows = [
        (1, t, TENANT_A, "v", "aaa", e, "C", 150.001, t, 0.25, 0.55, 0.01, 1, 1, 100.0, None),
        (2, t, TENANT_A, "v", "aaa", e, "C", 150.004, t, 0.26, 0.55, 0.01, 1, 1, 100.0, None),
        (3, t, TENANT_A, "v", "aaa", e, "c", 150.0, t, 0.25, 0.55, 0.01, 1, 1, 100.0, None),
        (4, t, TENANT_A, "v", "aaa", e, "call", 150.0, t, 0.25, 0.55, 0.01, 1, 1, 100.0, None),
        (5, t, TENANT_A, "v", "aaa", e, "P", 150.0, t, 100.0, 0.55, 0.01, 1, 1, 100.0, None),
        (6, t, TENANT_A, "v", "aaa", e, "P", 150.0, t, None, None, float("nan"), None, None, None, None),
    ]
    out = check_options(spark.createDataFrame(rows, schema), tenants_df(spark))
    b = broken(out)
    assert b[1] == [] and b[2] == []
    assert b[3] == ["option_type"] and b[4] == ["option_type"]
    assert b[5] == ["iv"] and b[6] == ["gamma"]
    strikes = {r["_seq"]: r["strike"] for r in out.collect()}
    assert strikes[1] == strikes[2] == Decimal("150.00")


def test_news_rules_and_ids(spark):
    schema = ("seq long, received_at timestamp, tenant_id string, vendor string, published_at timestamp, "
              "title string, id string, symbol string, url string, sentiment_score double")
    t = ts("2025-03-03 10:00:00.123456")
    rows = [
        (1, t, TENANT_A, "v", t, "Headline", None, None, None, 0.8),
        (2, t, TENANT_A, "v", t, "Headline", None, None, None, 0.8),
        (3, t, TENANT_A, "v", t, "Headline", None, "", None, 1.01),
        (4, t, TENANT_A, "v", t, "Other", "given-id", "abc", "u", 1.00004),
        (5, t, TENANT_A, "v", t, "Headline", None, "x" * 21, None, float("nan")),
    ]
    out = check_news(spark.createDataFrame(rows, schema), tenants_df(spark))
    b = broken(out)
    assert b[1] == [] and b[2] == [] and b[4] == []
    assert b[3] == ["sentiment_score"]
    assert b[5] == ["sentiment_score", "symbol"]
    got = {r["_seq"]: r for r in out.collect()}
    assert got[1]["id"] == got[2]["id"] != got[3]["id"]
    assert got[4]["id"] == "given-id" and got[4]["symbol"] == "ABC"
    assert got[3]["symbol"] == ""


def test_signal_rules(spark):
    schema = ("seq long, received_at timestamp, provider string, symbol string, ts timestamp, name string, "
              "value double, score double, metadata string")
    t = ts("2025-03-03 10:00:00")
    rows = [
        (1, t, "p", "abc", t, "n", 1.0, None, None),
        (2, t, "p", "abc", t, "n", None, 0.5, "{}"),
        (3, t, "p", "abc", t, "n", 1.0, 0.5, '{"a": 1'),
        (4, t, "p", "abc", t, "n", 1.0, 0.5, '{"a": NaN}'),
    ]
    out = check_signals(spark.createDataFrame(rows, schema))
    b = broken(out)
    assert b == {1: [], 2: ["value"], 3: ["metadata"], 4: ["metadata"]}
    valid, rejects = split(out)
    assert valid.count() == 1 and rejects.count() == 3
    assert valid.select(F.col("symbol")).first()[0] == "ABC"
