"""Training on requested experiments: one model of any algorithm, or all algorithms side by side.

A request names the experiments, the measurements, the target, features to leave
out, the outlier rule and the bucket width.  Its rows are the experiments' cleaned
buckets, stacked in request order.  The hold-out model and the model of every fold
are fitted in the same pass, keyed by their number.
"""

from __future__ import annotations

import os
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import col, nan_to_null
from kpilens.operators import forest as fr
from kpilens.operators import regression as rg
from kpilens.operators import svr as sv
from kpilens.operators import timeseries as ts
from kpilens.operators.filters import zero_fill
from kpilens.operators.outliers import remove_outliers
from kpilens.plans.frames import merged_frame, reusable, throughput_frame
from kpilens.session import output_dir
from kpilens.sources.tables import FIELDS, TARGET, THROUGHPUT

#: Models are keyed by the fold they leave out; this one leaves out the hold-out rows.
HOLDOUT = 0

LINEAR = {
    "linear_regression": rg.fit_ols,
    "svr": partial(sv.fit_svr_groups, c=1.0, epsilon=0.2),
    "linear_svr": partial(sv.fit_svr_groups, c=1.0, epsilon=0.0, penalize_intercept=True),
    "nu_svr": partial(sv.fit_svr_groups, c=1.0, nu=0.1),
}
FOREST = "random_forest"
ALGORITHMS = ("linear_regression", FOREST, "svr", "linear_svr", "nu_svr")


def training_rows(
    spark: SparkSession,
    root: str,
    experiments: Sequence[str],
    measurements: Sequence[str] = (THROUGHPUT,),
    target: str = TARGET,
    dropped: Sequence[str] = (),
    outliers: str | None = "mad",
    width_seconds: float = 1.0,
    test_share: float = 0.2,
) -> tuple[DataFrame, list[str]]:
    """The requested experiments' rows with ``position``, ``n`` and ``is_test``, and the names of their features.

    Outlier buckets are judged by all fields of the measurements, dropped ones
    included.  Missing features and targets become 0.
    """
    fields = [f for m in measurements for f in FIELDS[m]]
    unknown = {target, *dropped} - set(fields)
    if unknown:
        raise ValueError(f"no field of {', '.join(measurements)}: {', '.join(sorted(unknown))}")
    features = [f for f in fields if f != target and f not in dropped]
    frame = merged_frame(spark, root, measurements, None, list(dict.fromkeys(experiments)), width_seconds)
    stacked = ts.union_experiments(remove_outliers(frame, fields, outliers), list(experiments))
    wanted = stacked.select("request_order", "experiment_id", "time", *map(col, features), col(target))
    rows = ts.stacked_positions(zero_fill(wanted, [*features, target]))
    held_out = F.bround(F.col("n") * F.lit(test_share))
    rows = reusable(rows.withColumn("is_test", F.col("position") > F.col("n") - held_out))
    if rows.where("is_test").isEmpty():
        raise ValueError(f"experiments {', '.join(experiments)} have too few rows to hold some out")
    return rows, features


def compare_prediction_algorithms(
    spark: SparkSession,
    root: str,
    experiments: Sequence[str] = ("520", "52"),
    measurements: Sequence[str] = (THROUGHPUT,),
    target: str = TARGET,
    dropped: Sequence[str] = ("dl_byte_count",),
    outliers: str | None = "mad",
    width_seconds: float = 1.0,
    folds: int = 10,
    algorithms: Sequence[str] = ALGORITHMS,
    out: str | None = None,
) -> DataFrame:
    """Hold-out and cross-validation figures of every algorithm on the same rows, to choose the model to keep.

    Besides the returned comparison, ``out`` gets the weights or importances, the
    hold-out predictions, the scores of every fold and, below ``models``, every
    hold-out model, ready for ``load_model``.
    """
    unknown = set(algorithms) - set(ALGORITHMS)
    if unknown:
        raise ValueError(f"unknown algorithms: {', '.join(sorted(unknown))}")
    base = out or output_dir(spark, root, "algorithm_comparison")
    rows, features = training_rows(spark, root, experiments, measurements, target, dropped, outliers, width_seconds)
    folded = rows.withColumn("fold", rg.fold_of(F.col("position"), F.col("n"), folds))
    numbered = folded.withColumn("model", F.explode(F.sequence(F.lit(HOLDOUT), F.lit(folds))))
    in_training = F.when(F.col("model") == HOLDOUT, ~F.col("is_test")).otherwise(F.col("fold") != F.col("model"))
    train = reusable(numbered.where(in_training))
    scored_rows = numbered.where((F.col("model") == HOLDOUT) | (F.col("fold") == F.col("model")))
    scored_rows = reusable(scored_rows.withColumn("is_test", F.col("is_test") | (F.col("model") != HOLDOUT)))

    weights, predictions = [], []
    for name in algorithms:
        path = os.path.join(base, "models", name)
        if name == FOREST:
            fitted = fr.fit_forests(train, features, target, "model", ["request_order", "time"])
            fr.ForestModel.save(fitted.where(F.col("model") == HOLDOUT).drop("model"), features, path)
            own = fr.importances(fitted, features, "model").withColumnRenamed("importance", "value")
            models = {k: fr.ForestModel.of(fitted.where(F.col("model") == k), features) for k in range(folds + 1)}
            scored = fr.predict_by_key(scored_rows, models, F.col("model"), "y_pred")
        else:
            own = fitted = reusable(LINEAR[name](train, features, target, ("model",)))
            coefficients = fitted.where(F.col("feature") != sv.EPSILON)
            holdout = coefficients.where(F.col("model") == HOLDOUT).select("feature", "value")
            rg.LinearModel.from_rows([tuple(r) for r in holdout.collect()]).save(spark, path)
            scored = rg.predict(scored_rows, coefficients, features, ("model",))
        weights.append(own.where(F.col("model") == HOLDOUT).select(F.lit(name).alias("algorithm"), "feature", "value"))
        predictions.append(scored.select(F.lit(name).alias("algorithm"), "model", "experiment_id", "request_order", "time", "is_test", col(target).alias("y"), "y_pred"))

    def written(parts: list[DataFrame], name: str) -> DataFrame:
        everything = parts[0]
        for part in parts[1:]:
            everything = everything.unionByName(part)
        everything.write.mode("overwrite").parquet(os.path.join(base, name))
        return spark.read.parquet(os.path.join(base, name))

    written(weights, "weights")
    scored = reusable(written(predictions, "all_predictions"))
    written([scored.where((F.col("model") == HOLDOUT) & F.col("is_test")).drop("model", "is_test")], "holdout_predictions")
    metrics = rg.regression_metrics(scored, ("algorithm", "model"))
    figures = ["train_mean", "train_std", "test_mean", "test_std", "pred_mean", "pred_std", "mse", "mae", "r2", "explained_variance"]
    wide = reusable(metrics.groupBy("algorithm", "model").pivot("metric", figures).agg(F.first("value")))
    scores = [c for c in ("r2", "explained_variance")]
    per_fold = written([wide.where(F.col("model") != HOLDOUT).select("algorithm", F.col("model").alias("fold"), *scores)], "fold_scores")
    means = per_fold.groupBy("algorithm").agg(*[F.avg(c).alias(f"cv_{c}") for c in scores])
    counts = rows.agg(F.count_if(~F.col("is_test")).alias("train_rows"), F.count_if("is_test").alias("test_rows")).first()
    sizes = [F.lit(counts[c]).cast("long").alias(c) for c in ("train_rows", "test_rows")]
    compared = wide.where(F.col("model") == HOLDOUT).join(means, "algorithm")
    return compared.select("algorithm", *sizes, *figures, *[f"cv_{c}" for c in scores])


def load_model(spark: SparkSession, path: str) -> rg.LinearModel | fr.ForestModel:
    """A saved model of any algorithm; its ``transform`` adds predictions."""
    kind = fr.ForestModel if "threshold" in spark.read.parquet(path).columns else rg.LinearModel
    return kind.load(spark, path)


def predict_with_saved_forest(spark: SparkSession, root: str, experiments: Sequence[str] = ("52", "520"), out: str | None = None) -> DataFrame:
    """Train a forest on some experiments, save it, and predict every experiment's throughput with the loaded one."""
    path = out or output_dir(spark, root, "saved_forest")
    rows, features = training_rows(spark, root, experiments)
    train = rows.where("not is_test").withColumn("pool", F.lit("pooled"))
    forest = fr.fit_forests(train, features, TARGET, "pool", ["request_order", "time"])
    fr.ForestModel.save(forest.drop("pool"), features, path)
    scored = load_model(spark, path).transform(throughput_frame(spark, root))
    return scored.select("experiment_id", "time", nan_to_null(col(TARGET)).alias("actual"), "prediction")
