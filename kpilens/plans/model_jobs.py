"""Model jobs: feature selection, least squares, forests and SVR per experiment.

Every job predicts downlink throughput from the six other throughput fields
of each experiment's one-second frame, trained on the time-ordered head and
tested on the last fifth.
"""

from __future__ import annotations

import os
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.operators import forest as fr
from kpilens.operators import regression as rg
from kpilens.operators import selection as sl
from kpilens.operators import svr as sv
from kpilens.operators import timeseries as ts
from kpilens.operators.filters import zero_fill
from kpilens.plans.frames import throughput_frame
from kpilens.session import output_dir
from kpilens.sources.tables import TARGET, THROUGHPUT_FIELDS

FEATURES = tuple(f for f in THROUGHPUT_FIELDS if f != TARGET)
KEYS = ("experiment_id",)
TEST_SHARE = 0.2


def training_split(spark: SparkSession, root: str) -> DataFrame:
    """Zero-filled frames with ``is_test`` marking each experiment's tail; empty test sets rejected."""
    return rg.split_for_training(throughput_frame(spark, root), FEATURES, TARGET, KEYS, TEST_SHARE)


def linear_regression(spark: SparkSession, root: str) -> DataFrame:
    """Least-squares coefficients per experiment, with an intercept row."""
    data = training_split(spark, root)
    return rg.fit_ols(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS)


def _scored(spark: SparkSession, root: str) -> DataFrame:
    data = training_split(spark, root)
    coefs = rg.fit_ols(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS)
    return rg.predict(data, coefs, FEATURES, KEYS)


def holdout_predictions(spark: SparkSession, root: str) -> DataFrame:
    """Actual and predicted throughput of every test bucket."""
    scored = _scored(spark, root).filter(F.col("is_test"))
    return scored.select("experiment_id", "time", F.col(TARGET).alias("y_test"), "y_pred")


def regression_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Hold-out quality figures of each experiment's least-squares model."""
    return rg.regression_metrics(_scored(spark, root), KEYS, y=TARGET)


def cross_validate(spark: SparkSession, root: str, folds: int = 10) -> DataFrame:
    """Ten-fold contiguous cross-validation of least squares per experiment."""
    return rg.cross_validate(throughput_frame(spark, root), FEATURES, TARGET, KEYS, folds)


def _svr(spark: SparkSession, root: str, **kw) -> DataFrame:
    data = training_split(spark, root)
    return sv.fit_svr_groups(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS, **kw)


def epsilon_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVR, C = 1, epsilon = 0.2, unpenalised intercept."""
    return _svr(spark, root, c=1.0, epsilon=0.2)


def linear_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear SVR, C = 1, epsilon = 0, penalised intercept."""
    return _svr(spark, root, c=1.0, epsilon=0.0, penalize_intercept=True)


def nu_svr(spark: SparkSession, root: str) -> DataFrame:
    """Linear nu-SVR, C = 1, nu = 0.1, tube width learned."""
    return _svr(spark, root, c=1.0, nu=0.1)


def random_forest(spark: SparkSession, root: str, trees: int = 100, depth: int = 7, min_rows: int = 3, seed: int = 7) -> DataFrame:
    """Random forest importances of each experiment's throughput model, trained on the time-ordered head."""
    train = training_split(spark, root).filter(~F.col("is_test"))
    forests = fr.fit_forests(train, FEATURES, TARGET, KEYS[0], ["time"], trees, depth, min_rows, seed=seed, checkpoint=False)
    return fr.importances(forests, FEATURES, KEYS[0])


def rbf_svr(spark: SparkSession, root: str, nu: float | None = None, components: int = 100, seed: int = 0) -> DataFrame:
    """Kernel (RBF) SVR per experiment on random Fourier features; hold-out metrics, no weights.

    ``nu`` switches from epsilon = 0.2 to the nu form.
    """
    data = training_split(spark, root)
    kernel = sv.FourierFeatures(FEATURES, components, seed)
    data = kernel.with_width(data, KEYS, fit_rows=data.filter(~F.col("is_test")))
    kw = dict(nu=nu) if nu is not None else dict(epsilon=0.2)
    coefs = sv.fit_svr_groups(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS, kernel=kernel, **kw)
    scored = rg.predict(data, coefs.filter(F.col("feature") != sv.EPSILON), kernel.names, KEYS, made=kernel.columns())
    return rg.regression_metrics(scored, KEYS, y=TARGET)


def rfe_feature_count(spark: SparkSession, root: str) -> DataFrame:
    """Per experiment, test R2 of recursive elimination to each feature count on a seeded 70/30 split."""
    return sl.feature_count_scores(throughput_frame(spark, root), FEATURES, TARGET, KEYS)


REGRESSORS = {
    "linreg": linear_regression,
    "linear_regression": linear_regression,
    "rf": random_forest,
    "random_forest": random_forest,
    "svr": epsilon_svr,
    "linear_svr": linear_svr,
    "nu_svr": nu_svr,
}


def train(spark: SparkSession, root: str, algorithm: str) -> DataFrame:
    """Run a regressor by its accepted name (linreg, linear_regression, rf, random_forest, svr, linear_svr, nu_svr)."""
    key = str(algorithm).strip()
    if key not in REGRESSORS:
        raise ValueError(f"unknown algorithm {algorithm!r}")
    return REGRESSORS[key](spark, root)


def select(spark: SparkSession, root: str, algorithm: str) -> DataFrame:
    """Run a selector by its accepted name (backward, backward_elimination, rfe, RFE, lasso, Lasso, LASSO)."""
    return _selection(throughput_frame(spark, root), algorithm)


def _selection(frame: DataFrame, method: str, keys=KEYS) -> DataFrame:
    return sl.select_features(frame, FEATURES, TARGET, keys, method)


def backward_elimination(spark: SparkSession, root: str) -> DataFrame:
    """Features kept by backward elimination on p-values, per experiment."""
    return _selection(throughput_frame(spark, root), "backward")


def rfe_select(spark: SparkSession, root: str) -> DataFrame:
    """Three features kept by recursive elimination, per experiment."""
    return _selection(throughput_frame(spark, root), "rfe")


def lasso_select(spark: SparkSession, root: str) -> DataFrame:
    """Features with a non-zero standardised Lasso coefficient, per experiment."""
    return _selection(throughput_frame(spark, root), "lasso")


def select_features_for_experiments(spark: SparkSession, root: str, experiments=("520", "52"), method: str = "backward") -> DataFrame:
    """Pool the requested experiments and run one selector over the pooled frame."""
    frame = throughput_frame(spark, root, list(experiments)).withColumn("pool", F.lit("pooled"))
    return _selection(frame, method, ("pool",)).select("feature", "selected", "score")


def select_then_train(spark: SparkSession, root: str) -> DataFrame:
    """Backward elimination per experiment, then least squares on the selected features.

    Unselected features are zeroed per experiment, which gives them a zero
    coefficient and leaves the fit of the others unchanged; their rows are
    then removed from the output.
    """
    frame = throughput_frame(spark, root)
    chosen = _selection(frame, "backward").filter("selected")
    flags = chosen.groupBy(*KEYS).pivot("feature", list(FEATURES)).agg(F.count(F.lit(1)))
    flags = flags.select(*KEYS, *[F.col(f"`{f}`").alias(f"__sel_{i}") for i, f in enumerate(FEATURES)])
    masked = frame.join(flags, list(KEYS), "left").select(
        *KEYS,
        "time",
        F.col(TARGET),
        *[
            F.when(F.coalesce(F.col(f"__sel_{i}"), F.lit(0)) > 0, F.col(f"`{f}`")).otherwise(F.lit(0.0)).alias(f)
            for i, f in enumerate(FEATURES)
        ],
    )
    data = rg.split_for_training(masked, FEATURES, TARGET, KEYS, TEST_SHARE)
    coefs = rg.fit_ols(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS)
    keep = chosen.select(*KEYS, "feature")
    intercepts = coefs.filter(F.col("feature") == rg.INTERCEPT)
    return coefs.join(keep, [*KEYS, "feature"], "left_semi").unionByName(intercepts)


def train_and_save_model(spark: SparkSession, root: str, experiments=("520", "52"), out: str | None = None) -> DataFrame:
    """Pool the requested experiments in order, fit least squares on the time-ordered head, save it.

    Writes the model (coefficient table), the hold-out predictions and the
    metrics next to each other and returns the coefficients.
    """
    base = out or output_dir(spark, root, "trained_model")
    frame = throughput_frame(spark, root, list(experiments))
    stacked = ts.union_experiments(frame, list(experiments))
    filled = stacked.select("request_order", "experiment_id", "time", *FEATURES, TARGET)
    filled = zero_fill(filled, [*FEATURES, TARGET])
    ranked = ts.stacked_positions(filled)
    total_rows = ranked.agg(F.max("n")).first()[0] or 0
    if round(TEST_SHARE * total_rows) < 1:
        raise ValueError(f"{total_rows} rows leave an empty test set")
    k = F.bround(F.col("n") * F.lit(TEST_SHARE))
    data = ranked.withColumn("is_test", F.col("position") > F.col("n") - k).withColumn("pool", F.lit("pooled"))
    coefs = rg.fit_ols(data.filter(~F.col("is_test")), FEATURES, TARGET, ("pool",))
    rows = [(r.feature, r.value) for r in coefs.collect()]
    model = rg.LinearModel.from_rows(rows)
    model_path = os.path.join(base, "model")
    model.save(spark, model_path)
    loaded = rg.LinearModel.load(spark, model_path)
    scored = loaded.transform(data, "y_pred")
    scored.filter("is_test").select("experiment_id", "request_order", "time", F.col(TARGET).alias("y_test"), "y_pred").write.mode(
        "overwrite"
    ).parquet(os.path.join(base, "holdout_predictions"))
    rg.regression_metrics(scored, ("pool",), y=TARGET).drop("pool").write.mode("overwrite").parquet(os.path.join(base, "metrics"))
    return spark.read.parquet(model_path)


def save_and_score_model(spark: SparkSession, root: str, experiment: str = "52", out: str | None = None) -> DataFrame:
    """Save one experiment's least-squares model, load it back and score every experiment's frame."""
    path = out or output_dir(spark, root, f"model_{experiment}")
    data = rg.split_for_training(throughput_frame(spark, root, [experiment]), FEATURES, TARGET, KEYS, TEST_SHARE)
    rows = rg.fit_ols(data.filter(~F.col("is_test")), FEATURES, TARGET, KEYS).collect()
    if not rows:
        raise ValueError(f"experiment {experiment} has no rows to train on")
    rg.LinearModel.from_rows([(r.feature, r.value) for r in rows]).save(spark, path)
    model = rg.LinearModel.load(spark, path)
    frame = zero_fill(throughput_frame(spark, root), list(FEATURES))
    return model.transform(frame).select("experiment_id", "time", "prediction")


__all__ = [
    "backward_elimination",
    "cross_validate",
    "epsilon_svr",
    "holdout_predictions",
    "lasso_select",
    "linear_regression",
    "linear_svr",
    "nu_svr",
    "random_forest",
    "regression_metrics",
    "rfe_select",
    "save_and_score_model",
    "select_features_for_experiments",
    "select_then_train",
    "train_and_save_model",
]
