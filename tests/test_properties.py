"""Properties: results do not depend on partitioning or row order; matrices are symmetric;
splits are disjoint and complete."""

from __future__ import annotations

import numpy as np
import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from kpilens.operators import correlation as cr
from kpilens.operators import statistics as stats
from kpilens.operators import timeseries as ts

BASE = 1_700_000_000 * 10**9

points = st.lists(
    st.tuples(
        st.sampled_from(["a", "b"]),
        st.integers(min_value=0, max_value=40 * 10**9),
        st.one_of(st.none(), st.floats(min_value=-1e3, max_value=1e3, allow_nan=False)),
        st.one_of(st.none(), st.integers(min_value=0, max_value=3)),
    ),
    min_size=1,
    max_size=60,
)


def _df(spark, rows, parts):
    data = [(e, BASE + t, v, it) for e, t, v, it in rows]
    df = spark.createDataFrame(data, "experiment_id string, time bigint, v double, iteration bigint")
    return df.repartition(parts)


def _rows(df):
    return sorted(tuple(round(x, 9) if isinstance(x, float) else x for x in r) for r in df.collect())


@settings(max_examples=15, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points, parts=st.integers(min_value=1, max_value=5))
def test_bucket_means_ignore_partitioning_and_order(spark, rows, parts):
    one = ts.bucket_mean(_df(spark, rows, 1), ["v"])
    many = ts.bucket_mean(_df(spark, list(reversed(rows)), parts), ["v"])
    assert _rows(one) == _rows(many)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points, parts=st.integers(min_value=1, max_value=5))
def test_iteration_statistics_ignore_partitioning(spark, rows, parts):
    def run(df):
        wide = stats.iteration_samples(df, ["v"])
        return stats.iteration_statistics(stats.long_samples(wide, ["v"]).drop("kpi"))

    assert _rows(run(_df(spark, rows, 1))) == _rows(run(_df(spark, rows[::-1], parts)))


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(rows=points)
def test_split_is_disjoint_and_complete(spark, rows):
    frame = ts.bucket_mean(_df(spark, rows, 3), ["v"])
    split = ts.tail_split(frame).toPandas()
    n = split.groupby("experiment_id").size()
    tests = split.groupby("experiment_id").is_test.sum()
    for e in n.index:
        assert tests[e] == round(0.2 * n[e])
        part = split[split.experiment_id == e].sort_values("time")
        assert list(part.position) == list(range(1, n[e] + 1))
        flags = part.is_test.tolist()
        assert flags == sorted(flags)  # test rows form the tail


@pytest.mark.parametrize("method", ["pearson", "spearman", "kendall"])
def test_matrices_are_symmetric(spark, method):
    rng = np.random.default_rng(21)
    rows = [("e", i, float(rng.normal()), float(rng.integers(0, 5)), None if i % 4 else float(i)) for i in range(80)]
    frame = spark.createDataFrame(rows, "experiment_id string, time bigint, x double, y double, z double")
    m = {(r["field_a"], r["field_b"]): r["correlation"] for r in cr.correlation_matrix(frame, ["x", "y", "z"], method).collect()}
    assert len(m) == 9
    for (a, b), v in m.items():
        w = m[(b, a)]
        assert (v is None and w is None) or v == pytest.approx(w, abs=1e-12)


def test_positions_do_not_depend_on_partitioning(spark):
    rows = [("e", BASE + i * 7 * 10**9) for i in range(500)]
    frame = ts.bucket_mean(spark.createDataFrame(rows, "experiment_id string, time bigint").withColumn("v", F.lit(1.0)), ["v"])
    a = _rows(ts.time_positions(frame.repartition(1), block_seconds=300).select("time", "position"))
    b = _rows(ts.time_positions(frame.repartition(7), block_seconds=300).select("time", "position"))
    assert a == b
