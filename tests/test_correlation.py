"""Kendall, Spearman and Pearson against brute-force NumPy versions."""

from __future__ import annotations

import itertools
import math

import numpy as np
import pytest

from kpilens.operators import correlation as cr
from kpilens.plans import correlation_jobs
from kpilens.sources.tables import ALL_FIELDS


def brute_tau_b(x, y):
    n = len(x)
    conc = disc = tx = ty = 0
    for i, j in itertools.combinations(range(n), 2):
        dx, dy = np.sign(x[i] - x[j]), np.sign(y[i] - y[j])
        if dx == 0 and dy == 0:
            tx += 1
            ty += 1
        elif dx == 0:
            tx += 1
        elif dy == 0:
            ty += 1
        elif dx == dy:
            conc += 1
        else:
            disc += 1
    n0 = n * (n - 1) / 2
    den = math.sqrt((n0 - tx) * (n0 - ty))
    return float("nan") if den == 0 else (conc - disc) / den


def brute_rank(v):
    return np.array([np.sum(v < a) + (np.sum(v == a) + 1) / 2 for a in v])


@pytest.mark.parametrize("seed", range(6))
def test_count_inversions_matches_brute_force(seed):
    rng = np.random.default_rng(seed)
    a = rng.integers(0, 7, size=rng.integers(0, 60))
    brute = sum(1 for i, j in itertools.combinations(range(len(a)), 2) if a[i] > a[j])
    assert cr.count_inversions(a) == brute


@pytest.mark.parametrize("seed", range(8))
def test_tau_b_matches_brute_force_with_ties(seed):
    rng = np.random.default_rng(seed)
    n = int(rng.integers(2, 80))
    x = rng.integers(0, 6, n).astype(float)
    y = (x + rng.integers(-3, 4, n)).astype(float)
    want = brute_tau_b(x, y)
    got = cr.kendall_tau_b(x, y)
    assert (math.isnan(want) and math.isnan(got)) or got == pytest.approx(want, abs=1e-12)


def _frame(spark, rng, n=60):
    rows = []
    for e in ("e1", "e2"):
        for t in range(n):
            a = float(rng.integers(0, 10))
            b = None if t % 7 == 0 else float(a + rng.integers(-4, 5))
            c = 5.0  # constant field: never defined
            d = None if t % 3 else float(rng.normal())
            rows.append((e, t, a, b, c, d))
    return spark.createDataFrame(rows, "experiment_id string, time bigint, a double, b double, c double, d double")


def _expected(pdf, method):
    out = {}
    for e, g in pdf.groupby("experiment_id"):
        for fa in "abcd":
            for fb in "abcd":
                m = g[[fa]].assign(other=g[fb]).dropna()
                x, y = m[fa].to_numpy(), m["other"].to_numpy()
                if len(x) < 2 or np.ptp(x) == 0 or np.ptp(y) == 0:
                    out[(e, fa, fb)] = None
                    continue
                if method == "kendall":
                    r = brute_tau_b(x, y)
                else:
                    if method == "spearman":
                        x, y = brute_rank(x), brute_rank(y)
                    r = float(np.corrcoef(x, y)[0, 1])
                out[(e, fa, fb)] = r
    return out


@pytest.mark.parametrize("method", ["pearson", "spearman", "kendall", "approx_kendall"])
def test_matrix_matches_brute_force(spark, method):
    rng = np.random.default_rng(3)
    frame = _frame(spark, rng)
    got = {
        (r["experiment_id"], r["field_a"], r["field_b"]): r["correlation"]
        for r in cr.correlation_matrix(frame, ["a", "b", "c", "d"], method).collect()
    }
    want = _expected(frame.toPandas(), "kendall" if method == "approx_kendall" else method)
    assert set(got) == set(want)
    tol = 0.02 if method == "approx_kendall" else 1e-9
    for k, w in want.items():
        if w is None:
            assert got[k] is None, k
        else:
            assert got[k] == pytest.approx(w, abs=tol), k
        if k[1] == k[2] and w is not None:
            assert got[k] == 1.0


def test_approx_kendall_on_long_series(spark):
    rng = np.random.default_rng(11)
    n = 6000
    x = rng.normal(size=n)
    y = 0.5 * x + rng.normal(size=n)
    rows = [("e", i, float(a), float(b)) for i, (a, b) in enumerate(zip(x, y))]
    frame = spark.createDataFrame(rows, "experiment_id string, time bigint, a double, b double")
    got = {(r["field_a"], r["field_b"]): r["correlation"] for r in cr.correlation_matrix(frame, ["a", "b"], "approx_kendall").collect()}
    exact = cr.kendall_tau_b(x, y)
    assert abs(got[("a", "b")] - exact) <= 0.02
    assert got[("a", "b")] == got[("b", "a")]


@pytest.mark.parametrize("share", [0.001, 0.003, 0.01])
def test_approx_kendall_keeps_rare_values(spark, share):
    rng = np.random.default_rng(12)
    x = rng.normal(size=8000)
    rare = (x > np.quantile(x, share)).astype(float)  # almost always 1
    tail = np.where(x < np.quantile(x, share), x, 0.0)
    frame = spark.createDataFrame([("e", *map(float, r)) for r in zip(x, rare, tail)], "experiment_id string, a double, b double, c double")
    got = {(r["field_a"], r["field_b"]): r["correlation"] for r in cr.correlation_matrix(frame, ["a", "b", "c"], "approx_kendall").collect()}
    for pair, u, v in ((("a", "b"), x, rare), (("a", "c"), x, tail), (("b", "c"), rare, tail)):
        assert abs(got[pair] - cr.kendall_tau_b(u, v)) <= 0.02


def test_approx_kendall_counts_short_and_long_keys_alike(spark):
    rng = np.random.default_rng(14)
    x = rng.normal(size=1200)
    columns = {"a": x, "b": np.round(x + rng.normal(size=1200)), "c": np.where(rng.random(1200) < 0.8, -0.0, x), "d": np.full(1200, np.nan)}
    rows = [(f"e{i % 2}", *(float(v[i]) if (i + k) % 7 else None for k, v in enumerate(columns.values()))) for i in range(1100)]
    rows += [("one", 1.0, 2.0, None, 4.0)]
    frame = spark.createDataFrame(rows, "experiment_id string, a double, b double, c double, d double")
    one_task, cells = (
        {tuple(r)[:3]: r["correlation"] for r in cr.approx_kendall_matrix_long(frame, list(columns), ["experiment_id"], 16, most).collect()}
        for most in (1000, 100)
    )
    assert {k: v for k, v in one_task.items() if v is not None} == pytest.approx({k: v for k, v in cells.items() if v is not None}, abs=1e-12)
    assert sum(v is not None for v in one_task.values()) == 2 * 6


def test_kendall_by_blocks_is_exact(spark):
    rng = np.random.default_rng(13)
    n = 1500
    columns = {"a": rng.normal(size=n), "b": rng.integers(0, 3, n), "c": np.where(rng.random(n) < 0.7, 0.0, rng.normal(size=n))}
    columns["d"] = columns["a"] + columns["c"]
    rows = [("long", *(float(v[i]) if (i + k) % 9 else None for k, v in enumerate(columns.values()))) for i in range(n)]
    rows += [("short", 1.0, 2.0, None, 4.0), ("short", 2.0, 1.0, None, 4.0)]
    frame = spark.createDataFrame(rows, "experiment_id string, a double, b double, c double, d double")
    whole, blocks = (
        {tuple(r)[:3]: r["correlation"] for r in result.collect()}
        for result in (
            cr.kendall_matrix_long(frame, list(columns), ["experiment_id"]),
            cr.kendall_matrix_long(frame, list(columns), ["experiment_id"], task_rows=100),
        )
    )
    assert len(whole) == 10 + 6 and blocks == pytest.approx(whole, abs=1e-12)


def test_kendall_in_one_task_or_one_per_pair(spark):
    rng = np.random.default_rng(15)
    rows = [("long" if i % 4 else "short", *(float(v) if v < 8 else None for v in rng.integers(0, 10, 3))) for i in range(400)]
    frame = spark.createDataFrame(rows, "experiment_id string, a double, b double, c double")
    results = [
        {tuple(r)[:3]: r["correlation"] for r in cr.kendall_matrix_long(frame, ["a", "b", "c"], ["experiment_id"], whole_rows=most).collect()}
        for most in (1000, 200, 10)
    ]
    assert len(results[0]) == 2 * 6 and results[0] == results[1] == results[2]


def test_prune_drops_fields_without_defined_pairs(spark):
    rng = np.random.default_rng(5)
    frame = _frame(spark, rng)
    pruned = cr.prune_correlations(cr.correlation_matrix(frame, ["a", "b", "c", "d"], "pearson"))
    fields = {r["field_a"] for r in pruned.collect()}
    assert "c" not in fields and {"a", "b"} <= fields


@pytest.mark.parametrize("ranked", [False, True])
def test_short_and_long_experiments_agree(spark, ranked):
    rng = np.random.default_rng(12)
    rows = [(f"e{t % 2}", t, *[None if rng.random() < 0.2 else float(v) for v in rng.integers(0, 9, 3)], 5.0) for t in range(120)]
    frame = spark.createDataFrame(rows, "experiment_id string, time long, a double, b double, c double, d double")
    short, mixed = (
        {(r.experiment_id, r.field_a, r.field_b): r.correlation for r in cr._square_correlations(frame, ["a", "b", "c", "d"], ["experiment_id"], ranked, n).collect()}
        for n in (1000, 10)
    )
    assert len(short) == 32 and short == pytest.approx(mixed, abs=1e-12)


def test_rows_of_a_short_experiment_are_not_expanded(spark):
    frame = spark.createDataFrame([("e", t, float(t), float(t % 5)) for t in range(20)], "experiment_id string, time long, a double, b double")
    for ranked in (False, True):
        plan = cr._square_correlations(frame, ["a", "b"], ["experiment_id"], ranked)._jdf.queryExecution().optimizedPlan().toString()
        assert "Generate" not in plan


def test_pruning_measures_the_matrix_once(spark, monkeypatch):
    frame = spark.createDataFrame([("e", t, *[float(t * k % 7) for k in range(len(ALL_FIELDS))]) for t in range(20)], ["experiment_id", "time", *ALL_FIELDS])
    monkeypatch.setattr(correlation_jobs, "merged_frame", lambda *_: frame)
    pruned = correlation_jobs.prune_correlations(spark, "")
    assert "InArrow" not in pruned._jdf.queryExecution().optimizedPlan().toString()
    assert 0 < pruned.count() < len(ALL_FIELDS) ** 2
