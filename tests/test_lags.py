"""Lagged correlations against a pairing of every row with every lag."""

from __future__ import annotations

import math
from datetime import datetime, timedelta, timezone

import numpy as np
import pytest

from kpilens.operators.lags import _exact_moments, _lagged_moments, correlate_with_lag

START = datetime(2025, 2, 3, 11, 58, tzinfo=timezone.utc)


def test_lagged_correlations_match_all_pairs(spark):
    rng = np.random.default_rng(6)
    rows, series = [], {}
    for key, length in (("long", 400), ("short", 3), ("single", 1)):
        x = rng.normal(size=length + 9).cumsum() + 1e5
        for t in range(length):
            if key == "long" and t % 11 == 0:
                continue  # a missing second
            delayed = None if t % 13 == 0 else float(x[t]) if t % 17 else float("nan")
            row = (float(x[t + 4]), delayed, 7.1, None)  # the first field follows the target by four seconds
            series[key, t] = row
            rows.append((key, START + timedelta(seconds=t), *row))
    frame = spark.createDataFrame(rows, "experiment_id string, time timestamp, y double, `delayed dB` double, constant double, missing double")
    fields = ["delayed dB", "constant", "missing"]
    got = {(r.experiment_id, r.field, r.lag_s): r for r in correlate_with_lag(frame.repartition(3), "y", fields, most=6, block_seconds=60).collect()}
    assert len(got) == 3 * 3 * 13
    for (key, field, lag), r in got.items():
        pairs = [(row[0], series[key, t + lag][1 + fields.index(field)]) for (k, t), row in series.items() if k == key and (key, t + lag) in series]
        pairs = [(a, b) for a, b in pairs if b is not None and not math.isnan(b)]
        assert r.pairs == len(pairs)
        if len(pairs) < 2 or len({b for _, b in pairs}) == 1:
            assert r.correlation is None
        else:
            assert r.correlation == pytest.approx(np.corrcoef(*zip(*pairs))[0, 1], abs=1e-9)
    assert max((r.correlation, r.lag_s) for (k, f, _), r in got.items() if k == "long" and f == "delayed dB")[1] == 4


def test_moments_of_all_lags_match_single_pairs_beside_a_spike():
    rng = np.random.default_rng(8)
    x, y = rng.normal(50.0, 1.0, 90), rng.normal(-3.0, 2.0, (110, 2))
    x[rng.random(90) < 0.3], y[rng.random(110) < 0.3, 0] = np.nan, np.nan
    x[4] = y[7, 1] = 1e15
    found = _lagged_moments(x, y, 21)
    for lag in range(21):
        for field in range(2):
            assert found[:, lag, field] == pytest.approx(_exact_moments(x, y[lag : lag + 90, field]), rel=1e-6, abs=1e-6 * np.sqrt(found[3, lag, field] * found[4, lag, field]))


def test_blocks_are_measured_once(spark):
    frame = spark.createDataFrame([("a", START + timedelta(seconds=t), float(t), float(t % 3)) for t in range(9)], "experiment_id string, time timestamp, y double, x double")
    assert "MapInArrow" not in correlate_with_lag(frame, "y", ["x"], most=2)._jdf.queryExecution().optimizedPlan().toString()
