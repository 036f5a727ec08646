"""Nearest readings, level shifts, signal bands and column profiles against plain versions."""

from __future__ import annotations

import math
import os
from datetime import datetime, timedelta, timezone

import duckdb
import numpy as np
import pytest

from kpilens.operators.nearest import match_nearest
from kpilens.operators.shifts import find_level_shifts
from kpilens.plans import diagnosis_jobs, frames, metadata_jobs

SECOND = 10**9
START = datetime(2025, 2, 3, 11, 58, tzinfo=timezone.utc)


def test_nearest_readings_match_a_full_search(spark):
    rng = np.random.default_rng(3)
    grid = SECOND // 4  # a coarse grid makes equal times and equal distances common
    points = [(str(k), int(t) * grid + 5 * SECOND, i) for i, (k, t) in enumerate(zip(rng.integers(0, 3, 300), rng.integers(0, 400, 300)))]
    points += points[:5]
    readings = [
        (str(k), int(t) * grid + 5 * SECOND, None if v < 0.2 else float("nan") if v < 0.3 else float(v), None if v > 0.9 else bool(v > 0.6))
        for k, t, v in zip(rng.integers(0, 2, 200), rng.integers(0, 400, 200), rng.random(200))
    ]
    got = match_nearest(
        spark.createDataFrame(points, "experiment_id string, time long, row int").repartition(3),
        spark.createDataFrame(readings, "experiment_id string, time long, `a b` double, ok boolean"),
        ["a b", "ok"],
        block_ns=7 * SECOND,
    ).collect()

    def nearest(key, time, at):
        known = [(abs(r[1] - time), r[1], float(r[at])) for r in readings if r[0] == key and r[at] is not None and not math.isnan(r[at])]
        known = [r for r in known if r[0] <= SECOND]
        if not known:
            return None
        best = min(known)[:2]
        return float(np.mean([v for *when, v in known if tuple(when) == best]))

    assert sorted((r[0], r[1], r[2]) for r in got) == sorted(points)
    for key, time, _, a, ok in got:
        assert a == pytest.approx(nearest(key, time, 2)) and ok == pytest.approx(nearest(key, time, 3))


def test_level_shifts_match_every_split(spark):
    rng = np.random.default_rng(4)
    n = 300
    stepped = np.where(np.arange(n) < 120, 5.0, 9.0) + rng.normal(size=n)
    series = {"stepped": stepped * 1e6, "equal": np.arange(n) % 2.0, "constant": np.full(n, 7.1), "ends": np.array([1.0] + [2.0] * (n - 1))}
    rows = [
        ("run", START + timedelta(seconds=40 * i), *(float(v[i]) if (i + k) % 7 or not i else None for k, v in enumerate(series.values()))) for i in range(n)
    ]
    frame = spark.createDataFrame(rows, "experiment_id string, time timestamp, " + ", ".join(f"{c} double" for c in series))
    got = {r["field"]: r for r in find_level_shifts(frame.repartition(3), list(series)).collect()}
    assert set(got) == {"stepped", "equal", "ends"}
    for k, name in enumerate(series):
        if name not in got:
            continue
        known = [(r[1], r[2 + k]) for r in rows if r[2 + k] is not None]
        v = np.array([x for _, x in known])
        total = ((v - v.mean()) ** 2).sum()
        share = [1 - sum(((p - p.mean()) ** 2).sum() for p in (v[:i], v[i:])) / total for i in range(1, len(v))]
        at = 1 + next(i for i, s in enumerate(share) if s >= max(share) - 1e-9)
        r = got[name]
        assert r["time"].replace(tzinfo=None) == known[at][0].replace(tzinfo=None)
        assert (r["buckets_before"], r["buckets_after"]) == (at, len(v) - at)
        assert (r["mean_before"], r["mean_after"], r["explained"]) == pytest.approx((v[:at].mean(), v[at:].mean(), share[at - 1]), rel=1e-9)


def test_signal_bands(spark, sf001):
    got = diagnosis_jobs.throughput_by_signal(spark, sf001).toPandas()
    rows = frames.build_experiment_frames(spark, sf001).toPandas().dropna(subset=["SNR", "dl_avg_thput_kbps"])
    executions = metadata_jobs.current_executions(spark, sf001).toPandas()
    rows["network"] = rows["experiment_id"].map(executions.set_index("ExecutionId")["Network"])
    rows["snr_from"] = np.floor(rows["SNR"].round(6) / 5) * 5
    runs = rows.groupby(["network", "snr_from", "experiment_id"], dropna=False)["dl_avg_thput_kbps"].agg(["median", "size"]).reset_index()
    want = {
        (None if isinstance(k[0], float) else k[0], k[1]): (len(g), g["size"].sum(), g["median"].mean())
        for k, g in runs.groupby(["network", "snr_from"], dropna=False)
    }
    found = {(r.network if isinstance(r.network, str) else None, r.snr_from): (r.experiments, r.buckets, r.throughput_kbps) for r in got.itertuples()}
    assert set(found) == set(want)
    assert all(found[k] == pytest.approx(want[k]) for k in want)


@pytest.mark.parametrize("name", ["throughput_measures", "syslog", "execution_metadata"])
def test_profile_counts_every_column(spark, odd, name):
    profile = [r for r in diagnosis_jobs.profile_measurements(spark, odd).collect() if r["measurement"] == name]
    points = duckdb.sql(f"SELECT * FROM read_parquet('{os.path.join(odd, name)}.parquet')")
    seen = set()
    for r in profile:
        field = r["field"]
        kind = str(points.types[points.columns.index(field)])
        nan, low, high = ("isnan(v)", "min(v)", "max(v)") if kind == "DOUBLE" else ("false", "min(v)", "max(v)") if kind == "BIGINT" else ("false", "NULL", "NULL")
        want = duckdb.sql(
            f"WITH t AS (SELECT datasource, \"{field}\" AS v FROM points) SELECT count(*), count(*) FILTER (v IS NULL), count(*) FILTER ({nan}), "
            f"count(DISTINCT v) FILTER (NOT {nan}), {low} FILTER (NOT {nan}), {high} FILTER (NOT {nan}) FROM t WHERE datasource = '{r['datasource']}'".replace(
                "NULL FILTER (NOT false)", "NULL"
            )
        ).fetchall()[0]
        assert tuple(r)[3:] == pytest.approx(want), field
        seen.add((r["datasource"], field))
    sources = {r[0] for r in duckdb.sql("SELECT DISTINCT datasource FROM points").fetchall()}
    assert seen == {(s, c) for s in sources for c in points.columns if c != "datasource"}


def test_level_shifts_keep_rows_wide(spark):
    start = datetime(2025, 2, 3, 11, 58, tzinfo=timezone.utc)
    frame = spark.createDataFrame([("e", start + timedelta(seconds=t), float(t > 5), float(t % 2)) for t in range(9)], "experiment_id string, time timestamp, a double, b double")
    assert "Generate" not in find_level_shifts(frame, ["a", "b"])._jdf.queryExecution().optimizedPlan().toString()
