"""Cases that once gave wrong values: constant targets, odd features, spaces in text, folders of part files."""

from __future__ import annotations

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from kpilens.operators import regression as rg
from kpilens.operators.timeseries import experiment_bucket_mean, kpi_series
from kpilens.sources import exports
from kpilens.sources.tables import THROUGHPUT, THROUGHPUT_FIELDS, read_table
from kpilens.streaming import jobs as sj

FORMS = [{"epsilon": 0.2}, {"penalize_intercept": True}, {"nu": 0.1}]


def test_constant_targets_score_zero_or_one(spark):
    rows = [(str(k), i, 0.1 + k / 7, k / 7 + (0.1 if k % 2 else i)) for k in range(200) for i in range(20)]
    df = spark.createDataFrame(rows, "experiment_id string, i int, y double, y_pred double").withColumn("is_test", F.lit(True)).repartition(7, "i")
    scores = rg.regression_metrics(df, ("experiment_id",), y="y").where("metric in ('r2', 'explained_variance')").collect()
    assert {r["value"] for r in scores if int(r["experiment_id"]) % 2} == {1.0}
    assert {r["value"] for r in scores if not int(r["experiment_id"]) % 2} == {0.0}


def test_csv_keeps_spaces_and_empty_text(spark, workdir):
    rows = [(" lead", 1), ("trail ", 2), ("", 3), (None, 4), ('a "b", c\nd', 5)]
    df = spark.createDataFrame(rows, "t string, n int")
    assert sorted(exports.csv_round_trip(df, os.path.join(workdir, "csv")).collect(), key=lambda r: r.n) == [tuple(r) for r in rows]


def test_series_come_in_time_order(spark):
    df = spark.createDataFrame([("e", 3, 1.0), ("e", 1, 2.0), ("e", 2, 3.0)], "experiment_id string, time int, v double")
    assert [r["time"] for r in kpi_series(df, ["v"]).collect()] == [1, 2, 3]


def test_streams_read_tables_of_part_files(spark, sf001, workdir):
    points = read_table(spark, sf001, THROUGHPUT)
    points.repartition(3).write.parquet(os.path.join(workdir, "t", f"{THROUGHPUT}.parquet"))
    got = sj.stream_bucket_means(spark, os.path.join(workdir, "t"), out=os.path.join(workdir, "o"), files_per_batch=2)
    assert got.count() == experiment_bucket_mean(points, THROUGHPUT_FIELDS).count()
