"""Forests grown from histograms: independent of packing, equal after loading, exact on planted splits."""

from __future__ import annotations

import numpy as np
import pytest

from kpilens.operators import forest as fr
from kpilens.operators import regression as rg
from kpilens.plans import training_jobs

FEATURES = ["a", "b", "c"]
SCHEMA = "k string, t long, a double, b double, c double, y double"


@pytest.fixture(scope="module")
def rows(spark):
    """Whole-number targets, so that sums don't depend on the order of additions."""
    rng = np.random.default_rng(3)
    x = rng.normal(size=(900, 3))
    y = np.round(100 * (x[:, 0] > 0.3) + 10 * (x[:, 1] > 0) + rng.integers(0, 5, 900))
    data = [("many" if i < 700 else "few", i, *map(float, x[i]), float(y[i])) for i in range(900)]
    data += [("constant", i, float(i), 0.0, 1.0, 5.0) for i in range(20)]
    return spark.createDataFrame(data, SCHEMA).checkpoint()


@pytest.fixture(scope="module")
def forests(rows):
    return fr.fit_forests(rows, FEATURES, "y", "k", ["t"], trees=12, depth=4, bins=64)


def test_a_key_in_many_blocks_gets_the_same_forest(rows, forests):
    split = fr.fit_forests(rows, FEATURES, "y", "k", ["t"], trees=12, depth=4, bins=64, block_rows=100)
    nodes = lambda f: {(r.k, r.tree, r.node): (r.feature, r.threshold, r.value) for r in f.collect()}
    assert nodes(split) == nodes(forests)


def test_searching_filled_bins_alone_finds_the_splits_of_whole_histograms():
    rng = np.random.default_rng(5)
    bins = np.stack([rng.integers(0, 200, 500), rng.integers(0, 3, 500), np.zeros(500, int)])
    y, weights = np.round(rng.normal(size=500) * 50) + bins[0], rng.poisson(1, (4, 500)).astype(float)
    y[7] = 3e31
    grown = fr._grow_trees(bins, y, weights, 6, 3, 201)
    for tree, drawn in enumerate(weights):
        node, reached = np.zeros(500, int), np.ones(1, bool)
        for level, splits in enumerate(grown):
            whole = fr._best_splits(fr._histograms(bins.T, y, drawn, node, 1 << level, 201), 3)
            np.testing.assert_allclose(splits[:, tree, reached], whole[:, reached], rtol=1e-12)
            node, reached = fr._descend(node, bins.T, whole), np.repeat(reached & (whole[0] >= 0), 2)
        assert reached.any()


def test_first_split_is_the_best_of_all_thresholds(rows, forests):
    own = rows.where("k = 'few'").toPandas()
    ids = np.array([r[0] for r in rows.where("k = 'few'").selectExpr("xxhash64(t)").collect()])
    root = forests.where("k = 'few' and tree = 3 and node = 1").first()
    w, y = fr._weights(ids, np.array([3]), 7)[0], own["y"].to_numpy()

    def drop(side):
        parts = [(w[s].sum(), (w[s] * y[s]).sum()) for s in (side, ~side)]
        if min(n for n, _ in parts) < 3:
            return 0.0
        return sum(s * s / n for n, s in parts) - (w * y).sum() ** 2 / w.sum()

    best = max(drop(own[f].to_numpy() <= cut) for f in FEATURES for cut in own[f])
    assert root.gain <= best * (1 + 1e-9)
    assert root.gain == pytest.approx(drop(own[FEATURES[root.feature]].to_numpy() <= root.threshold))
    assert root.gain > 0.95 * best  # 64 thresholds per feature come close to all of them


def test_importances(forests):
    got = {(r.k, r.feature): r.importance for r in fr.importances(forests, FEATURES, "k").collect()}
    assert len(got) == 9
    assert got["many", "a"] > 0.9
    assert sum(v for (k, _), v in got.items() if k == "many") == pytest.approx(1)
    assert [got["constant", f] for f in FEATURES] == [0, 0, 0]


def test_saved_forest_predicts_the_same_and_stays_in_range(spark, rows, forests, workdir):
    own = rows.where("k = 'many'")
    forest = forests.where("k = 'many'").drop("k")
    fr.ForestModel.save(forest, FEATURES, f"{workdir}/forest")
    loaded = training_jobs.load_model(spark, f"{workdir}/forest")
    before = {r.t: r.prediction for r in fr.ForestModel.of(forest, FEATURES).transform(own).collect()}
    scored = loaded.transform(own).toPandas()
    assert before == dict(zip(scored["t"], scored["prediction"]))
    assert scored["prediction"].between(scored["y"].min(), scored["y"].max()).all()
    assert 1 - ((scored["y"] - scored["prediction"]) ** 2).mean() / scored["y"].var(ddof=0) > 0.97
    missing = spark.createDataFrame([(None, float("nan"), 0.0)], "a double, b double, c double")
    zeros = spark.createDataFrame([(0.0, 0.0, 0.0)], "a double, b double, c double")
    assert loaded.transform(missing).first().prediction == loaded.transform(zeros).first().prediction


def test_keyed_predictions_use_each_rows_own_forest(rows, forests):
    models = {k: fr.ForestModel.of(forests.where(f"k = '{k}'"), FEATURES) for k in ("many", "constant")}
    scored = {r.t: r for r in fr.predict_by_key(rows, models, rows["k"]).where("k <> 'many'").collect()}
    assert {r.prediction for r in scored.values() if r.k == "constant"} == {5.0}
    assert {r.prediction for r in scored.values() if r.k == "few"} == {None}


@pytest.fixture(scope="module")
def comparison(spark, sf001, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("comparison"))
    chosen = ("linear_regression", "random_forest")
    table = training_jobs.compare_prediction_algorithms(spark, sf001, algorithms=chosen, folds=4, out=folder)
    return folder, {r.algorithm: r for r in table.collect()}


def test_comparison_matches_numpy(spark, sf001, comparison):
    rows, features = training_jobs.training_rows(spark, sf001, ("520", "52"), dropped=("dl_byte_count",))
    data = rows.orderBy("position").toPandas()
    assert "dl_byte_count" not in features and len(features) == 5
    assert data["request_order"].is_monotonic_increasing
    x, y = np.column_stack([data[features], np.ones(len(data))]), data[training_jobs.TARGET].to_numpy()

    def score(train, test):
        scale = np.abs(x[train]).max(0) + 1e-300
        beta = np.linalg.lstsq(x[train] / scale, y[train], rcond=1e-12)[0] / scale
        return 1 - ((y[test] - x[test] @ beta) ** 2).mean() / y[test].var()

    cut = len(data) - round(0.2 * len(data))
    at = np.arange(len(data))
    got = comparison[1]["linear_regression"]
    assert (got.train_rows, got.test_rows) == (cut, len(data) - cut)
    assert got.r2 == pytest.approx(score(at < cut, at >= cut), rel=1e-6)
    folds = np.array_split(at, 4)
    assert got.cv_r2 == pytest.approx(np.mean([score(~np.isin(at, f), f) for f in folds]), rel=1e-6)


def test_comparison_saves_what_it_compares(spark, comparison):
    folder, figures = comparison
    kept = spark.read.parquet(f"{folder}/holdout_predictions").toPandas()
    for name, kind in (("linear_regression", rg.LinearModel), ("random_forest", fr.ForestModel)):
        own = kept[kept["algorithm"] == name]
        assert len(own) == figures[name].test_rows
        assert ((own["y"] - own["y_pred"]) ** 2).mean() == pytest.approx(figures[name].mse)
        assert figures[name].mse < ((own["y"] - figures[name].train_mean) ** 2).mean()
        assert isinstance(training_jobs.load_model(spark, f"{folder}/models/{name}"), kind)
    assert spark.read.parquet(f"{folder}/fold_scores").count() == 8
    assert spark.read.parquet(f"{folder}/weights").groupBy("algorithm").count().count() == 2


def test_requests_that_cannot_be_trained_are_refused(spark, sf001):
    with pytest.raises(ValueError, match="no field"):
        training_jobs.training_rows(spark, sf001, ("52",), target="unheard_of")
    with pytest.raises(ValueError, match="too few rows"):
        training_jobs.training_rows(spark, sf001, ("no such experiment",))
