"""Distributed exact percentiles agree with numpy's linear interpolation."""

from __future__ import annotations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tenderlake.operators.profiling import exact_percentiles

groups = st.dictionaries(
    st.sampled_from(["a", "b", "c"]),
    st.lists(st.integers(min_value=-5, max_value=40).map(lambda x: x * 2.5), min_size=1, max_size=60),
    min_size=1,
)


@settings(max_examples=6, deadline=None)
@given(groups, st.integers(min_value=1, max_value=7))
def test_exact_percentiles_match_numpy(spark, data, partitions):
    rows = [(g, v) for g, vs in data.items() for v in vs]
    df = spark.createDataFrame(rows, "g string, v double")
    wanted = {"p0": 0.0, "p50": 0.5, "p90": 0.9, "p99": 0.99, "p100": 1.0}
    got = {r.g: r for r in exact_percentiles(df, "g", "v", wanted, partitions).collect()}
    assert set(got) == set(data)
    for g, vs in data.items():
        for name, p in wanted.items():
            assert abs(getattr(got[g], name) - float(np.percentile(vs, p * 100))) < 1e-9
