"""Reports by host, on request and between runs, against figures worked out by hand or with NumPy."""

from __future__ import annotations

import numpy as np
import pytest

from kpilens.operators import statistics as st
from kpilens.plans import statistics_jobs

SECOND = 1_000_000_000


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    """Two made-up executions: 7 with two hosts, 8 with one."""
    folder = str(tmp_path_factory.mktemp("reports"))
    pings = [("7", i, h, s * SECOND, 10.0 * i + s + (100.0 if h == "b" else 0.0)) for i in range(2) for h in ("a", "b") for s in range(3)]
    pings += [("8", 0, None, s * SECOND, float(s)) for s in range(4)]
    rows = [(t, "x", e, None, i, h, d, True) for e, i, h, t, d in pings]
    schema = "time long, datasource string, ExecutionId string, ExperimentId string, iteration long, host string, delay_ms double, Success boolean"
    spark.createDataFrame(rows, schema).write.parquet(f"{folder}/adb_ping_agent.parquet")
    ids = "time long, ExecutionId string, ExperimentId string, iteration long"
    spark.createDataFrame([], f"{ids}, host string, ul_avg_thput_kbps double").write.parquet(f"{folder}/throughput_measures.parquet")
    spark.createDataFrame([], f"{ids}, hostname string, SNR double").write.parquet(f"{folder}/adb_resource_agent.parquet")
    catalog = [("delay_ms", "adb_ping_agent", "ms"), ("SNR", "adb_resource_agent", None)]
    spark.createDataFrame(catalog, "kpi string, measurement string, unit string").write.parquet(f"{folder}/kpi_catalog.parquet")
    return folder


def test_hosts_are_never_mixed(spark, root):
    rows = statistics_jobs.kpi_report_by_host(spark, root).filter("statistic = 'mean'").collect()
    got = {(r.experiment_id, r.host): (r.label, r.value, r.confidence_interval) for r in rows}
    half = 12.706204736 * np.std([1, 11], ddof=1) / np.sqrt(2)
    assert got[("7", "a")] == ("delay_ms - (ms)", 6.0, pytest.approx(half, rel=1e-6))
    assert got[("7", "b")][1] == 106.0
    assert got[("8", None)][1:] == (1.5, None)
    assert len(got) == 3


def test_requested_report_has_both_levels_and_only_what_was_asked(spark, root):
    ask = dict(experiments=["7", "none"], kpis=["delay_ms", "missing"], units=["ms"])
    rows = statistics_jobs.report_requested_kpis(spark, root, **ask).filter("statistic = 'max'").collect()
    got = {(r.experiment_id, r.label, r.level, r.iteration): r.value for r in rows}
    assert got == {("7", "delay_ms - (ms)", "iteration", 0): 52.0, ("7", "delay_ms - (ms)", "iteration", 1): 62.0, ("7", "delay_ms - (ms)", "test_case", None): 57.0}
    single = statistics_jobs.report_requested_kpis(spark, root, single_sample=True, **ask)
    row = single.filter("statistic = 'max' and level = 'test_case'").first()
    assert (row.value, row.confidence_interval) == (62.0, None)


def test_changes_need_separate_intervals(spark):
    runs = [("1", 1, 10.0, 1.0), ("2", 2, 12.5, 1.0), ("3", 3, 11.0, 1.0), ("4", 4, 5.0, 1.0), ("5", 5, 9.0, None), ("6", 5, 90.0, 1.0)]
    means = spark.createDataFrame([("t", *r) for r in runs], "series string, experiment_id string, at int, value double, confidence_interval double")
    rows = st.changes_between_runs(means, ["series"], ["at", "experiment_id"]).orderBy("at", "experiment_id").collect()
    assert [r.change for r in rows] == [None, "higher", "none", "lower", None, None]
    assert [r.previous_id for r in rows] == [None, "1", "2", "3", "4", "5"]
