"""Properties of the keyed writes, checked on generated delivery sets."""

from __future__ import annotations

import itertools
import math
import uuid

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from marketlake import specs
from marketlake.operators.keyed import build_table, latest_by
from marketlake.operators.validate import check_bars, split
from marketlake.plans import layout
from tests.helpers import bar, bars_df, tenants_df

SETTINGS = settings(max_examples=6, deadline=None, suppress_health_check=list(HealthCheck))

prices = st.one_of(st.none(), st.sampled_from([1.0, 1.5, 2.25, float("nan"), 1e13]))
deliveries = st.lists(
    st.tuples(st.sampled_from(["2025-03-03 10:00:00", "2025-03-20 10:00:00", "2025-05-01 00:00:00"]),
              st.sampled_from(["aaa", "AAA", "bbb"]), prices, prices),
    min_size=1, max_size=14,
)


def as_rows(items):
    return [bar(i + 1, t=t, symbol=s, o=o, c=c) for i, (t, s, o, c) in enumerate(items)]


def table_of(spark, path):
    cols = list(specs.BARS.key) + list(specs.BARS.measures)
    return sorted(tuple(str(x) for x in r) for r in layout.read_table(spark, specs.BARS, path).select(*cols).collect())


@SETTINGS
@given(items=deliveries, cuts=st.lists(st.integers(0, 14), max_size=3), data=st.randoms())
def test_batch_split_and_replay_do_not_change_the_table(spark, tmp_path_factory, items, cuts, data):
    rows = as_rows(items)
    data.shuffle(rows)  # batches arrive in any order: late deliveries count like others
    tenants = tenants_df(spark)
    bounds = sorted({min(c, len(rows)) for c in cuts} | {0, len(rows)})
    path = str(tmp_path_factory.mktemp("p")) + f"/bars-{uuid.uuid4().hex[:6]}"
    for lo, hi in itertools.pairwise(bounds):
        valid, _ = split(check_bars(bars_df(spark, rows[lo:hi]), tenants))
        layout.merge_into(spark, specs.BARS, path, latest_by(valid, specs.BARS.key))
    once = table_of(spark, path)
    valid, _ = split(check_bars(bars_df(spark, rows), tenants))
    layout.merge_into(spark, specs.BARS, path, latest_by(valid, specs.BARS.key))
    assert table_of(spark, path) == once
    whole = build_table(valid, specs.BARS)
    cols = list(specs.BARS.key) + list(specs.BARS.measures)
    assert sorted(tuple(str(x) for x in r) for r in whole.select(*cols).collect()) == once


def same(a, b):
    if a is None or b is None:
        return a is None and b is None
    return (math.isnan(a) and math.isnan(b)) or a == b


values = st.one_of(st.none(), st.sampled_from([0.0, -0.0, 1.0, float("nan")]))
