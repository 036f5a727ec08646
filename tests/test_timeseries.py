"""Bucketing, alignment, paging, splitting and outlier flags on small built inputs."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from kpilens.operators import outliers as ol
from kpilens.operators import timeseries as ts

BASE = 1_738_600_200  # 2025-02-03 16:30:00 UTC, in seconds
# Made-up sampling times in seconds after BASE: a fast, a slow and a rare series.
SERIES = {
    "a": [0.1, 0.6, 2.3, 3.9, 5.5, 7.2, 7.7, 9.4],
    "b": [1.5, 3.2, 4.8, 7.4, 10.9],
    "c": [7.1, 8.6, 12.0],
}


def _series(spark, name, extra=()):
    rows = [("x", int(round((BASE + t) * 1e9)), float(i)) for i, t in enumerate(list(SERIES[name]) + list(extra))]
    return spark.createDataFrame(rows, f"experiment_id string, time bigint, {name} double")


def test_three_series_share_one_second(spark):
    series = {n: _series(spark, n) for n in SERIES}
    merged = ts.synchronize_merge(series, {n: [n] for n in SERIES}).collect()
    assert len(merged) == 1
    row = merged[0]
    assert row["time"].timestamp() == BASE + 7
    assert (row["a"], row["b"], row["c"]) == (6.0, 3.0, 0.0)


def test_two_series_share_two_seconds(spark):
    series = {n: _series(spark, n) for n in ("a", "b")}
    merged = ts.synchronize_merge(series, {"a": ["a"], "b": ["b"]})
    assert sorted(r["time"].timestamp() - BASE for r in merged.collect()) == [3, 7]


def test_empty_intersection_stays_empty(spark):
    a = _series(spark, "a").filter(F.col("time") < (BASE + 1) * 10**9)
    b = _series(spark, "b")
    c = _series(spark, "c")
    assert ts.synchronize_merge({"a": a, "b": b, "c": c}, {"a": ["a"], "b": ["b"], "c": ["c"]}).count() == 0


def test_synchronize_filter_keeps_every_point_in_shared_buckets(spark):
    series = {n: _series(spark, n, extra=[7.9] if n == "b" else []) for n in SERIES}
    out = ts.synchronize_filter(series).collect()
    assert sorted((r["measurement"], r["time"].timestamp() - BASE) for r in out) == [("a", 7), ("a", 7), ("b", 7), ("b", 7), ("c", 7)]


def test_keep_last_keeps_a_whole_row(spark):
    t = BASE * 10**9
    rows = [("x", t + 100, 1.0, True), ("x", t + 900, 2.0, False), ("x", t + 900, 3.0, True), ("x", t + 2 * 10**9, float("nan"), None)]
    df = spark.createDataFrame(rows, "experiment_id string, time bigint, delay_ms double, Success boolean")
    out = {r["time"].timestamp() - BASE: r for r in ts.keep_last_per_bucket(df, ["delay_ms", "Success"]).collect()}
    assert out[0]["point_time"] == t + 900
    assert (out[0]["delay_ms"], out[0]["Success"]) in {(2.0, False), (3.0, True)}
    assert out[2]["delay_ms"] is None


def test_bucket_mean_is_epoch_aligned_and_skips_nan(spark):
    t = BASE * 10**9
    rows = [("x", t - 1, 1.0), ("x", t, float("nan")), ("x", t + 999_999_999, 3.0), ("x", t + 10**9, None)]
    df = spark.createDataFrame(rows, "experiment_id string, time bigint, v double")
    out = {r["time"].timestamp() - BASE: r["v"] for r in ts.bucket_mean(df, ["v"]).collect()}
    assert out == {-1: 1.0, 0: 3.0, 1: None}


def test_time_positions_match_a_window_across_blocks(spark):
    rows = [(e, BASE * 10**9 + i * 37 * 10**9) for e in ("p", "q") for i in range(300)]
    df = spark.createDataFrame(rows, "experiment_id string, time bigint")
    frame = ts.bucket_mean(df.withColumn("v", F.lit(1.0)), ["v"])
    got = ts.time_positions(frame, ["experiment_id"], block_seconds=600)
    want = frame.withColumn("want", F.row_number().over(Window.partitionBy("experiment_id").orderBy("time")))
    joined = got.join(want, ["experiment_id", "time"])
    assert joined.filter("position != want").count() == 0
    assert joined.filter("n != 300").count() == 0


def test_tail_split_rounds_and_can_mark_nothing(spark):
    rows = [("big", BASE * 10**9 + i * 10**9) for i in range(12)] + [("tiny", BASE * 10**9 + i * 10**9) for i in range(2)]
    frame = ts.bucket_mean(spark.createDataFrame(rows, "experiment_id string, time bigint").withColumn("v", F.lit(1.0)), ["v"])
    split = ts.tail_split(frame).groupBy("experiment_id").agg(F.sum(F.col("is_test").cast("int")).alias("t")).collect()
    assert {r["experiment_id"]: r["t"] for r in split} == {"big": 2, "tiny": 0}


def test_limit_offset_pages_in_time_order(spark):
    rows = [(BASE * 10**9 + (i * 7919) % 500,) for i in range(500)]
    df = spark.createDataFrame(rows, "time bigint").repartition(5)
    page = ts.limit_offset(df, limit=20, offset=10).orderBy("position").collect()
    ordered = sorted(r[0] for r in rows)
    assert [r["position"] for r in page] == list(range(11, 31))
    assert [r["time"] for r in page] == ordered[10:30]


def test_union_experiments_repeats_requests(spark):
    frame = spark.createDataFrame([("a", 1), ("b", 2)], "experiment_id string, time int")
    out = ts.union_experiments(frame, ["b", "a", "b"]).orderBy("request_order").collect()
    assert [(r["request_order"], r["experiment_id"]) for r in out] == [(1, "b"), (2, "a"), (3, "b")]


def test_align_pairs_elapsed_time(spark):
    a = spark.createDataFrame([("a", BASE * 10**9 + s * 10**9, float(s)) for s in (0, 1, 3)], "experiment_id string, time bigint, v double")
    b = spark.createDataFrame([("b", (BASE + 100) * 10**9 + s * 10**9, 10.0 + s) for s in (0, 3, 4)], "experiment_id string, time bigint, v double")
    out = ts.align_experiments(ts.bucket_mean(a, ["v"]), ts.bucket_mean(b, ["v"]), ["v"]).collect()
    assert sorted((r["elapsed_us"], r["value_a"], r["value_b"]) for r in out) == [(0, 0.0, 10.0), (3_000_000, 3.0, 13.0)]


def _spike(spark):
    """Thirty quiet rows, of which one in the middle jumps in the second column."""
    rows = [("e", i, 40.0 + i % 7, 9_000.0 if i == 12 else 20.0 + (i * 5) % 11) for i in range(30)]
    return spark.createDataFrame(rows, "experiment_id string, time bigint, a double, b double")


@pytest.mark.parametrize("fn", [ol.flag_outliers_zscore, ol.flag_outliers_mad])
def test_spike_flags_only_its_row(spark, fn):
    flagged = [r["time"] for r in fn(_spike(spark), ["a", "b"]).filter("outliers").collect()]
    assert flagged == [12]


def test_remove_outliers_modes(spark):
    df = _spike(spark)
    assert ol.remove_outliers(df, ["a", "b"], "ZScore").count() == 29
    assert ol.remove_outliers(df, ["a", "b"], "MAD").count() == 29
    assert ol.remove_outliers(df, ["a", "b"], "none").count() == 30
    with pytest.raises(ValueError):
        ol.remove_outliers(df, ["a", "b"], "iqr")


def test_nulls_and_constants_never_flag(spark):
    rows = [("e", i, None if i % 2 else 5.0) for i in range(10)]
    df = spark.createDataFrame(rows, "experiment_id string, time bigint, v double")
    assert ol.flag_outliers_zscore(df, ["v"]).filter("outliers").count() == 0
    assert ol.flag_outliers_mad(df, ["v"]).filter("outliers").count() == 0
