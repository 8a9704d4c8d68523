"""Reads from a stored table, the drift history and derived signals, on small rows."""

import json

from marketlake.operators.monitoring import schema_drift_history
from tests.helpers import ts


def _rows(df):
    return sorted(tuple(r) for r in df.collect())


def test_drift_history_compares_with_the_local_document_of_the_time(spark):
    # Made-up schema documents.
    rows = [
        (1, "v1", "bars", "local", '{"a": 1, "b": 2}', 10.0),
        (2, "v1", "bars", "registry", '{"b":2,"a":1}', 5.0),   # older than every local copy: no check
        (3, "v1", "bars", "registry", '{"b":2,  "a":1}', 10.0),  # same value, same time: in sync
        (4, "v1", "bars", "registry", '{"a": 1}', 11.0),       # drifts
        (5, "v1", "bars", "local", '{"a": 1}', 12.0),
        (6, "v1", "bars", "registry", '{"a": 1}', 13.0),       # in sync again
        (7, "v1", "text", "local", "not json", 1.0),
        (8, "v1", "text", "registry", "not  json", 2.0),       # compared as text
        (9, "v1", "alone", "local", "{}", 1.0),
        (10, "v1", "unknown", "registry", "{}", 1.0),          # no local schema: no row
    ]
    df = spark.createDataFrame(rows, "snapshot_id long, track string, name string, side string, document string, fetched_at double")
    assert _rows(schema_drift_history(df)) == [("v1", "alone", 0, 0, None), ("v1", "bars", 3, 1, 11.0), ("v1", "text", 1, 1, 2.0)]
