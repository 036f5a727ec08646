"""Least squares, cross-validation, selection and SVR against NumPy versions."""

from __future__ import annotations

import datetime

import numpy as np
import pandas as pd
import pytest

from kpilens.functions import linalg
from kpilens.operators import regression as rg
from kpilens.operators import selection as sl

FEATURES = ["f1", "f2", "f3", "f4"]


def _data(seed=0, n=200, collinear=False):
    rng = np.random.default_rng(seed)
    x = rng.normal(size=(n, 4)) * np.array([1.0, 1000.0, 0.01, 5.0])
    if collinear:
        x[:, 3] = 2.0 * x[:, 0]
    y = 3.0 * x[:, 0] - 0.002 * x[:, 1] + 50.0 * x[:, 2] + 7.0 + rng.normal(scale=0.5, size=n)
    return x, y


def _frame(spark, x, y, key="e"):
    pdf = pd.DataFrame(x, columns=FEATURES).assign(y=y, experiment_id=key, time=pd.Timestamp("2025-01-01") + pd.to_timedelta(np.arange(len(y)), unit="s"))
    return spark.createDataFrame(pdf)


def _min_norm(x, y):
    xc, yc = x - x.mean(0), y - y.mean()
    beta = np.linalg.lstsq(xc, yc, rcond=None)[0]
    return beta, y.mean() - beta @ x.mean(0)


@pytest.mark.parametrize("collinear", [False, True])
def test_ols_matches_lstsq(spark, collinear):
    x, y = _data(1, collinear=collinear)
    coefs = {r["feature"]: r["value"] for r in rg.fit_ols(_frame(spark, x, y), FEATURES, "y", ["experiment_id"]).collect()}
    beta, intercept = _min_norm(x, y)
    for f, b in zip(FEATURES, beta):
        assert coefs[f] == pytest.approx(b, rel=1e-6, abs=1e-9)
    assert coefs["intercept"] == pytest.approx(intercept, rel=1e-6)


def test_split_metrics_and_predictions(spark):
    x, y = _data(2, n=53)
    frame = _frame(spark, x, y)
    data = rg.split_for_training(frame, FEATURES, "y", ["experiment_id"], 0.2)
    assert data.filter("is_test").count() == round(0.2 * 53)
    test_rows = data.filter("is_test").orderBy("time").toPandas()
    assert (test_rows["position"] > 53 - 11).all()
    coefs = rg.fit_ols(data.filter("not is_test"), FEATURES, "y", ["experiment_id"])
    scored = rg.predict(data, coefs, FEATURES, ["experiment_id"])
    metrics = {r["metric"]: r["value"] for r in rg.regression_metrics(scored, ["experiment_id"]).collect()}
    beta, b0 = _min_norm(x[:42], y[:42])
    pred = x[42:] @ beta + b0
    yt = y[42:]
    assert metrics["mse"] == pytest.approx(np.mean((yt - pred) ** 2), rel=1e-6)
    assert metrics["mae"] == pytest.approx(np.mean(np.abs(yt - pred)), rel=1e-6)
    assert metrics["r2"] == pytest.approx(1 - np.sum((yt - pred) ** 2) / np.sum((yt - yt.mean()) ** 2), rel=1e-6)
    assert metrics["explained_variance"] == pytest.approx(1 - np.var(yt - pred) / np.var(yt), rel=1e-6)
    assert metrics["train_std"] == pytest.approx(np.std(y[:42]), rel=1e-9)


def test_constant_test_target_scores(spark):
    start = datetime.datetime(2025, 1, 1)
    rows = [("e", start + datetime.timedelta(seconds=i), float(i), 4.0 if i >= 8 else float(i)) for i in range(10)]
    df = spark.createDataFrame(rows, "experiment_id string, time timestamp, f1 double, y double")
    data = rg.split_for_training(df, ["f1"], "y", ["experiment_id"], 0.2)
    scored = rg.predict(data, rg.fit_ols(data.filter("not is_test"), ["f1"], "y", ["experiment_id"]), ["f1"], ["experiment_id"])
    m = {r["metric"]: r["value"] for r in rg.regression_metrics(scored, ["experiment_id"]).collect()}
    assert m["r2"] == 0.0 and m["explained_variance"] == 0.0


def test_cross_validation_matches_numpy(spark):
    x, y = _data(3, n=47)
    frame = _frame(spark, x, y)
    got = {r["fold"]: r for r in rg.cross_validate(frame, FEATURES, "y", ["experiment_id"], 10).collect()}
    sizes = [5] * 7 + [4] * 3  # 47 rows: the first 7 folds hold one extra
    edges = np.cumsum([0] + sizes)
    r2s = []
    for k in range(10):
        test = np.arange(edges[k], edges[k + 1])
        train = np.setdiff1d(np.arange(47), test)
        beta, b0 = _min_norm(x[train], y[train])
        pred = x[test] @ beta + b0
        r2 = 1 - np.sum((y[test] - pred) ** 2) / np.sum((y[test] - y[test].mean()) ** 2)
        r2s.append(r2)
        assert got[k + 1]["r2"] == pytest.approx(r2, rel=1e-6)
    assert got[None]["r2"] == pytest.approx(np.mean(r2s), rel=1e-6)


def test_too_short_for_folds_gives_nothing(spark):
    x, y = _data(4, n=9)
    assert rg.cross_validate(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], 10).count() == 0


def test_backward_elimination_keeps_the_signal(spark):
    x, y = _data(5, n=400)
    rows = {r["feature"]: r for r in sl.select_features(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], "backward").collect()}
    assert rows["f1"]["selected"] and rows["f2"]["selected"] and rows["f3"]["selected"]
    assert not rows["f4"]["selected"] and rows["f4"]["score"] == 0.0


def test_constant_target_selects_nothing(spark):
    x, _ = _data(6, n=50)
    y = np.full(50, 2.0)
    for method in ("backward", "lasso"):
        rows = sl.select_features(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], method).collect()
        assert rows and not any(r["selected"] for r in rows) and all(r["score"] == 0 for r in rows)


def test_constant_candidate_is_dropped(spark):
    x, y = _data(7, n=60)
    x[:, 3] = 1.0
    rows = sl.select_features(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], "rfe").collect()
    assert {r["feature"] for r in rows} == {"f1", "f2", "f3"}


def test_rfe_matches_numpy_elimination(spark):
    x, y = _data(8, n=120)
    rows = {r["feature"]: r for r in sl.select_features(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], "rfe", keep=2).collect()}
    kept = list(range(4))
    while len(kept) > 2:
        beta, _ = _min_norm(x[:, kept], y)
        kept.pop(int(np.argmin(np.abs(beta))))
    beta, _ = _min_norm(x[:, kept], y)
    assert {f for f, r in rows.items() if r["selected"]} == {FEATURES[i] for i in kept}
    for i, b in zip(kept, beta):
        assert rows[FEATURES[i]]["score"] == pytest.approx(b, rel=1e-6)


def test_lasso_satisfies_optimality(spark):
    x, y = _data(9, n=300)
    rows = {r["feature"]: r for r in sl.select_features(_frame(spark, x, y), FEATURES, "y", ["experiment_id"], "lasso").collect()}
    xs = (x - x.mean(0)) / x.std(0)
    ys = (y - y.mean()) / y.std()
    w = np.array([rows[f]["score"] for f in FEATURES])
    grad = xs.T @ (ys - xs @ w) / len(ys)
    for j in range(4):
        if abs(w[j]) > 1e-6:
            assert grad[j] == pytest.approx(0.1 * np.sign(w[j]), abs=1e-6)
        else:
            assert abs(grad[j]) <= 0.1 + 1e-6


def test_combine_moments_matches_direct():
    rng = np.random.default_rng(12)
    parts = [rng.normal(size=(k, 3)) for k in (5, 9, 2)]
    ns = np.array([len(p) for p in parts])
    means = np.array([p.mean(0) for p in parts])
    covs = np.array([np.cov(p.T, bias=True) for p in parts])
    n, mean, cov = linalg.combine_moments(ns, means, covs)
    whole = np.vstack(parts)
    assert n == 16
    assert np.allclose(mean, whole.mean(0)) and np.allclose(cov, np.cov(whole.T, bias=True))


def test_linear_model_round_trip(spark, workdir):
    model = rg.LinearModel({"f1": 0.5, "f2": -2.0}, 3.0)
    model.save(spark, workdir + "/model")
    loaded = rg.LinearModel.load(spark, workdir + "/model")
    df = spark.createDataFrame([(1.0, 2.0)], "f1 double, f2 double")
    assert loaded.transform(df).first()["prediction"] == model.transform(df).first()["prediction"] == 3.0 + 0.5 - 4.0


def test_forest_finds_the_planted_feature(spark):
    from kpilens.operators.forest import fit_forests, importances

    rng = np.random.default_rng(13)
    n = 300
    rows = []
    for key, const in (("signal", False), ("flat", True)):
        x = rng.normal(size=(n, 3))
        y = np.full(n, 1.5) if const else 10 * np.sign(x[:, 1]) + 0.1 * rng.normal(size=n)
        rows += [(key, *map(float, r), float(t)) for r, t in zip(x, y)]
    df = spark.createDataFrame(rows, "experiment_id string, a double, b double, c double, y double")
    forests = fit_forests(df, ["a", "b", "c"], "y", "experiment_id", ["a", "b", "c"], trees=20, bins=64)
    out = importances(forests, ["a", "b", "c"], "experiment_id")
    imp = {(r["experiment_id"], r["feature"]): r["importance"] for r in out.collect()}
    assert imp[("signal", "b")] > 0.9
    assert sum(v for (k, _), v in imp.items() if k == "signal") == pytest.approx(1.0)
    assert all(v == 0.0 for (k, _), v in imp.items() if k == "flat")


def test_feature_count_scores_match_numpy(spark):
    from pyspark.sql import functions as F

    x, y = _data(14, n=400)
    frame = _frame(spark, x, y)
    got = {r["k"]: r for r in sl.feature_count_scores(frame, FEATURES, "y", ["experiment_id"]).collect()}
    assert sorted(got) == [1, 2, 3]
    bucket = F.pmod(F.xxhash64(F.lit(42), F.col("time")), F.lit(10_000)) < 3000
    flags = frame.orderBy("time").select(bucket.alias("t")).toPandas()["t"].to_numpy()
    tr, te = ~flags, flags
    kept = list(range(4))
    best, first = -np.inf, None
    while len(kept) > 1:
        beta, _ = _min_norm(x[tr][:, kept], y[tr])
        kept.pop(int(np.argmin(np.abs(beta))))
        beta, b0 = _min_norm(x[tr][:, kept], y[tr])
        pred = x[te][:, kept] @ beta + b0
        r2 = 1 - np.sum((y[te] - pred) ** 2) / np.sum((y[te] - y[te].mean()) ** 2)
        assert got[len(kept)]["r2"] == pytest.approx(r2, rel=1e-6)
        assert got[len(kept)]["features"] == [FEATURES[i] for i in kept]
    scores = {k: r["r2"] for k, r in got.items()}
    best = max(scores.values())
    first = min(k for k, v in scores.items() if v == best)
    assert [k for k, r in got.items() if r["chosen"]] == ([first] if best > 0 else [])
