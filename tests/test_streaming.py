"""Streaming jobs: several micro-batches, late files and restarts give the batch answers."""

from __future__ import annotations

import os

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from kpilens.operators.timeseries import experiment_bucket_mean
from kpilens.sources.tables import PING, SYSLOG, THROUGHPUT, THROUGHPUT_FIELDS, read_table
from kpilens.streaming import jobs as sj

from .compare import assert_same_rows


def _split(source_root, name, target_root, parts, write=None):
    """Copy a table into ``parts`` files, rows shuffled so later files hold earlier times.

    ``write`` lists which parts to write now (all by default).
    """
    table = pq.read_table(os.path.join(source_root, f"{name}.parquet"))
    n = table.num_rows
    order = sorted(range(n), key=lambda i: (i * 7919) % n)
    table = table.take(order)
    os.makedirs(target_root, exist_ok=True)
    size = -(-n // parts)
    for k in range(parts) if write is None else write:
        pq.write_table(table.slice(k * size, size), os.path.join(target_root, f"{name}.parquet.part{k}"))


@pytest.fixture()
def staged(sf001, workdir):
    root = os.path.join(workdir, "tables")
    for name in (PING, SYSLOG):
        _split(sf001, name, root, 3)
    _split(sf001, THROUGHPUT, root, 3)
    return root


def test_bucket_means_over_batches_and_restart(spark, sf001, workdir):
    root = os.path.join(workdir, "late")
    out = os.path.join(workdir, "means")
    # the first run sees two files; the third arrives after a stop
    _split(sf001, THROUGHPUT, root, 3, write=[0, 1])
    sj.stream_bucket_means(spark, root, out=out, files_per_batch=1)
    _split(sf001, THROUGHPUT, root, 3, write=[2])
    got = sj.stream_bucket_means(spark, root, out=out, files_per_batch=1)
    want = experiment_bucket_mean(read_table(spark, sf001, THROUGHPUT), THROUGHPUT_FIELDS)
    cols = ["experiment_id", "time", *THROUGHPUT_FIELDS]
    assert_same_rows(got.toPandas(), want.toPandas(), cols, rel=1e-9)
    again = sj.stream_bucket_means(spark, root, out=out, files_per_batch=1)
    assert again.count() == want.count()


def test_dedupe_stream_writes_each_key_once(spark, sf001, workdir, staged):
    out = os.path.join(workdir, "dedupe")
    got = sj.stream_dedupe_points(spark, staged, out=out, files_per_batch=1)
    key = ["time", "datasource", "ExecutionId", "ExperimentId", "host"]
    distinct = read_table(spark, sf001, PING).select(*key).distinct().count()
    assert got.count() == distinct
    assert got.groupBy(*key).count().filter("count > 1").count() == 0
    assert sj.stream_dedupe_points(spark, staged, out=out, files_per_batch=1).count() == distinct


def test_syslog_counts_and_progress(spark, sf001, workdir, staged):
    counts = sj.stream_syslog_severity_counts(spark, staged, out=os.path.join(workdir, "sev"), files_per_batch=1)
    assert counts.agg(F.sum("messages")).first()[0] == read_table(spark, sf001, SYSLOG).count()
    progress = sj.stream_execution_progress(spark, staged, out=os.path.join(workdir, "prog"), files_per_batch=1)
    pts = read_table(spark, sf001, THROUGHPUT)
    want = pts.groupBy(F.coalesce("ExecutionId", "ExperimentId").alias("experiment_id")).agg(
        F.count(F.lit(1)).alias("points"), F.count_distinct("iteration").alias("iterations"), F.max("time").alias("last_time")
    )
    assert_same_rows(
        progress.select("experiment_id", "points", "iterations", "last_time").toPandas(),
        want.toPandas(),
        ["experiment_id", "points", "iterations", "last_time"],
    )


def test_compacted_partials_give_the_same_means(spark, sf001, workdir):
    root = os.path.join(workdir, "many")
    out = os.path.join(workdir, "compacting")
    _split(sf001, THROUGHPUT, root, 6, write=[0, 1, 2, 3])
    sj.stream_bucket_means(spark, root, out=out, files_per_batch=1, every=3)
    assert os.path.isdir(os.path.join(out, "compacted"))
    _split(sf001, THROUGHPUT, root, 6, write=[4, 5])
    got = sj.stream_bucket_means(spark, root, out=out, files_per_batch=1, every=3)
    want = experiment_bucket_mean(read_table(spark, sf001, THROUGHPUT), THROUGHPUT_FIELDS)
    cols = ["experiment_id", "time", *THROUGHPUT_FIELDS]
    assert_same_rows(got.toPandas(), want.toPandas(), cols, rel=1e-9)
