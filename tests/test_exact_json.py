"""Exact decoding of JSON lines and comparison of JSON values."""

from __future__ import annotations

import pytest

from marketlake.functions.jsonfn import value_key_of

BAR = '{{"tenant_id": "t", "vendor": "v", "symbol": "S", "timeframe": "1m", "ts": "{ts}", "close_price": {price}, "volume": {volume}}}'


def test_json_values_of_any_size_compare_exactly():
    assert value_key_of('{"a": 1e1000000}') == value_key_of('{"a": 10e999999}')
    assert value_key_of("1.000000000000000000000000000001") != value_key_of("1.000000000000000000000000000002")
    assert value_key_of("54") == value_key_of("54.0") == value_key_of("540e-1")
    assert value_key_of("-0.0") == value_key_of("0")
