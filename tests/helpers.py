"""Small helpers for building test rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

TENANT_A = "11111111-1111-4111-8111-111111111111"
TENANT_B = "22222222-2222-4222-8222-222222222222"


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s)


def tenants_df(spark):
    rows = [(TENANT_A, "alpha", "Alpha", ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00")),
            (TENANT_B, "beta", None, ts("2024-01-01 00:00:00"), ts("2024-01-01 00:00:00"))]
    return spark.createDataFrame(rows, "id string, tenant_id string, name string, created_at timestamp, updated_at timestamp")


BAR_FEED_SCHEMA = T.StructType([
    T.StructField("seq", T.LongType()), T.StructField("received_at", T.TimestampType()),
    T.StructField("tenant_id", T.StringType()), T.StructField("vendor", T.StringType()),
    T.StructField("symbol", T.StringType()), T.StructField("timeframe", T.StringType()),
    T.StructField("ts", T.TimestampType()), T.StructField("open_price", T.DoubleType()),
    T.StructField("high_price", T.DoubleType()), T.StructField("low_price", T.DoubleType()),
    T.StructField("close_price", T.DoubleType()), T.StructField("volume", T.LongType()),
    T.StructField("id", T.StringType()),
])


def bar(seq, tenant=TENANT_A, vendor="v1", symbol="AAA", timeframe="1m", t="2025-03-03 10:00:00",
        o=1.0, h=2.0, lo=0.5, c=1.5, vol=10, ident=None, received=None):
    return (seq, received or ts(t), tenant, vendor, symbol, timeframe, ts(t), o, h, lo, c, vol, ident)


def bars_df(spark, rows):
    return spark.createDataFrame(rows, BAR_FEED_SCHEMA)
