"""Exports, CSV loading, validated ingest, metadata merges and point de-duplication."""

from __future__ import annotations

import os

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpilens.operators import filters as fl
from kpilens.plans import metadata_jobs as mj
from kpilens.sources import exports, ingest


def test_csv_round_trip_keeps_awkward_text(spark, workdir):
    # made-up text for the test: commas, quotes, line breaks, tabs and non-ASCII
    rows = [(1, 'a, "quoted"\nsecond line', 1.5, True), (2, None, float("nan"), None), (3, "tab\there ü", -0.0, False)]
    df = spark.createDataFrame(rows, "time bigint, message string, delay_ms double, Success boolean")
    back = exports.csv_round_trip(df, os.path.join(workdir, "csv")).orderBy("time").collect()
    assert back[0]["message"] == 'a, "quoted"\nsecond line'
    assert back[1]["delay_ms"] is None and back[1]["message"] is None
    assert back[2]["message"] == "tab\there ü" and back[2]["Success"] is False


def test_json_round_trip_nan_becomes_null(spark, workdir):
    df = spark.createDataFrame([(1, float("nan"), 7), (2, 2.5, None)], "time bigint, SNR double, total_ram bigint")
    back = exports.json_round_trip(df, os.path.join(workdir, "json")).orderBy("time").collect()
    assert back[0]["SNR"] is None and back[0]["total_ram"] == 7
    assert back[1]["SNR"] == 2.5 and back[1]["total_ram"] is None


def _write_text(path, text):
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w", encoding="utf-8") as fh:
        fh.write(text)


def test_read_measurement_csv_infers_types(spark, workdir):
    path = os.path.join(workdir, "m", "part.csv")
    _write_text(
        path,
        "time,ExecutionId,host,Delay (ms),iteration,Success,note\n"
        "1739253387454807123,52,7,NaN,0,true,x\n"
        "1739253388454807999,520,,1.5,,false,\n",
    )
    df = exports.read_measurement_csv(spark, path)
    types = dict(df.dtypes)
    assert types == {
        "time": "timestamp",
        "ExecutionId": "string",
        "host": "string",
        "Delay (ms)": "double",
        "iteration": "bigint",
        "Success": "boolean",
        "note": "string",
    }
    rows = df.orderBy("time").collect()
    assert rows[0]["Delay (ms)"] is None and rows[1]["Delay (ms)"] == 1.5
    assert rows[0]["time"].microsecond == 454807
    assert rows[1]["host"] is None and rows[1]["iteration"] is None


def test_read_measurement_csv_header_only_and_empty(spark, workdir):
    header = os.path.join(workdir, "h", "part.csv")
    _write_text(header, "time,ExecutionId,delay_ms\n")
    assert exports.read_measurement_csv(spark, header).count() == 0
    empty = os.path.join(workdir, "e", "part.csv")
    _write_text(empty, "")
    assert exports.read_measurement_csv(spark, empty).count() == 0


def _points_file(workdir, rows, time_type=pa.int64()):
    names = [f.name for f in ingest.THROUGHPUT_SCHEMA.fields]
    cols = {n: [r.get(n) for r in rows] for n in names}
    types = {f.name: (pa.int64() if f.dataType.simpleString() == "bigint" else pa.float64() if f.dataType.simpleString() == "double" else pa.string()) for f in ingest.THROUGHPUT_SCHEMA.fields}
    types["time"] = time_type
    table = pa.table({n: pa.array(cols[n], type=types[n]) for n in names})
    path = os.path.join(workdir, "points.parquet")
    pq.write_table(table, path)
    return path


def test_ingest_quarantines_and_reruns_idempotently(spark, workdir):
    ok_time = 1_740_000_000 * 10**9
    rows = [
        {"time": ok_time, "datasource": " A ", "ExecutionId": "52", "dl_avg_thput_kbps": float("nan"), "dl_byte_count": float("inf")},
        {"time": ok_time, "datasource": " A ", "ExecutionId": "52", "dl_avg_thput_kbps": float("nan"), "dl_byte_count": float("inf")},
        {"time": ok_time, "datasource": "B", "ExecutionId": None, "ExperimentId": None},
        {"time": 5, "datasource": "B", "ExperimentId": "9"},
    ]
    src = _points_file(workdir, rows)
    target = os.path.join(workdir, "ingested")
    first = ingest.ingest(spark, src, target)
    assert first.count() == 2
    row = first.first()
    assert row["datasource"] == " A " and row["dl_avg_thput_kbps"] is None and row["dl_byte_count"] is None
    assert row["time_ns"] == ok_time
    quarantine = spark.read.parquet(os.path.join(target, "quarantine")).collect()
    assert sorted(r["reason"] for r in quarantine) == ["no experiment id", "time out of range"]
    assert ingest.ingest(spark, src, target).count() == 2


def test_ingest_rejects_a_wrong_type(spark, workdir):
    src = _points_file(workdir, [{"time": 1.0, "datasource": "A", "ExecutionId": "1"}], time_type=pa.float64())
    with pytest.raises(TypeError):
        ingest.ingest(spark, src, os.path.join(workdir, "bad"))


META = "ExecutionId string, time bigint, datasource string, ExperimentId string, test_case string, Operator string, Network string, awgn_state string, cell_id string, Iterations bigint, DateTime string, Verdict string, Comments string"


def _meta(spark, rows):
    full = [r + (None,) * (13 - len(r)) for r in rows]
    return spark.createDataFrame(full, META)


def test_metadata_merge_is_order_independent_and_repeatable(spark, workdir):
    start = ("7", 100, "ds", None, "TC-1", "Op", "5G", "On", "c1", 25, "2025-01-01", None, "first")
    end = ("7", 200, "ds", None, None, None, None, None, None, None, None, "PASS", None)
    other = ("8", 50, "ds2")
    a, b = _meta(spark, [start, other]), _meta(spark, [end])
    t1 = os.path.join(workdir, "t1")
    mj.merge_metadata_batch(spark, a, t1, "a")
    mj.merge_metadata_batch(spark, b, t1, "b")
    once = mj.merge_metadata_batch(spark, b, t1, "b")
    t2 = os.path.join(workdir, "t2")
    mj.merge_metadata_batch(spark, b, t2, "b")
    other_order = mj.merge_metadata_batch(spark, a, t2, "a")
    cols = ["ExecutionId", *mj.META_COLUMNS, "first_time", "last_time", "points"]
    r1 = sorted(tuple(r) for r in once.select(*cols).collect())
    r2 = sorted(tuple(r) for r in other_order.select(*cols).collect())
    assert r1 == r2
    seven = [r for r in once.collect() if r["ExecutionId"] == "7"][0]
    assert (seven["Verdict"], seven["Comments"], seven["Iterations"], seven["points"]) == ("PASS", "first", 25, 2)
    assert (seven["first_time"], seven["last_time"]) == (100, 200)


def test_dedupe_points_keeps_whole_rows(spark):
    rows = [
        (1, "d", "52", None, "h", 0, 1.0, True),
        (1, "d", "52", None, "h", 0, 1.0, True),
        (1, "d", "52", None, "h", 0, 9.0, False),
        (1, "d", None, None, "h", 0, 2.0, None),
        (1, "d", None, None, "h", 0, 2.0, None),
        (1, "d", "52", None, "H", 0, 3.0, True),
    ]
    df = spark.createDataFrame(rows, "time bigint, datasource string, ExecutionId string, ExperimentId string, host string, iteration bigint, delay_ms double, Success boolean")
    out = {(r["ExecutionId"], r["host"]): r for r in mj.dedupe_points(df).collect()}
    assert len(out) == 3
    assert out[("52", "h")]["duplicates"] == 2
    assert (out[("52", "h")]["delay_ms"], out[("52", "h")]["Success"]) in {(1.0, True), (9.0, False)}
    assert out[(None, "h")]["duplicates"] == 1


def test_filter_clause_treats_nan_as_missing(spark):
    df = spark.createDataFrame([(1, float("nan")), (2, 20000.0), (3, None)], "time bigint, v double")
    out = fl.filter_clause(df, "v > 10000").collect()
    assert [r["time"] for r in out] == [2]


def test_scope_counts_each_point_once(spark):
    pts = spark.createDataFrame([("52", "52"), ("7", None), ("9", "7"), ("8", None)], "ExecutionId string, ExperimentId string")
    allowed = spark.createDataFrame([("7",), ("7",), ("52",)], "experiment_id string")
    out = fl.scope_experiments(pts, allowed).collect()
    assert sorted(r["ExecutionId"] for r in out) == ["52", "7", "9"]


def test_standardize_uses_population_deviation(spark):
    df = spark.createDataFrame([("e", 1.0), ("e", 3.0), ("e", None), ("f", 4.0)], "experiment_id string, v double")
    out = fl.standardize(df, ["v"]).collect()
    values = sorted((r["experiment_id"], r["v"]) for r in out if r["v"] is not None)
    assert values == [("e", -1.0), ("e", 1.0)]
    assert sum(1 for r in out if r["v"] is None) == 2


def test_filter_experiment_regex_is_unanchored(spark):
    df = spark.createDataFrame([("52",), ("520",), ("1052_1",), ("5",), (None,)], "ExecutionId string").withColumn("ExperimentId", F.lit(None).cast("string"))
    assert fl.filter_experiment_regex(df, "52").count() == 3
    assert fl.filter_experiment(df, "52").count() == 1
