"""Least-squares models per experiment, from moments computed by Spark.

A least-squares fit with intercept depends on the rows only through their
count, means and covariance matrix.  One grouped aggregation computes these
per experiment (``covar_pop`` is numerically stable and merges partial
results, so a long experiment is reduced in parallel); a grouped pandas
function then solves each experiment's p x p system.  Cross-validation needs
one aggregation for all folds: per-fold moments are merged into each fold's
training complement.
"""

from __future__ import annotations

import itertools
from collections.abc import Mapping, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions import linalg
from kpilens.functions.columns import col, varies
from kpilens.operators.filters import zero_fill
from kpilens.operators.timeseries import tail_split, time_positions

INTERCEPT = "intercept"


def moments(df: DataFrame, columns: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Per key: ``_n``, means ``_m{i}`` and population covariances ``_c{i}_{j}`` (i <= j) of complete rows."""
    d = len(columns)
    cs = [col(c).cast(T.DoubleType()) for c in columns]
    aggs = [F.count(F.lit(1)).alias("_n")]
    aggs += [F.avg(cs[i]).alias(f"_m{i}") for i in range(d)]
    aggs += [F.covar_pop(cs[i], cs[j]).alias(f"_c{i}_{j}") for i, j in itertools.combinations_with_replacement(range(d), 2)]
    return df.groupBy(*keys).agg(*aggs)


def unpack_moments(row: pd.Series, d: int) -> tuple[float, np.ndarray, np.ndarray]:
    n = float(row["_n"])
    mean = np.array([row[f"_m{i}"] for i in range(d)], dtype=float)
    cov = np.zeros((d, d))
    for i, j in itertools.combinations_with_replacement(range(d), 2):
        v = row[f"_c{i}_{j}"]
        v = 0.0 if v is None or (isinstance(v, float) and np.isnan(v)) else float(v)
        cov[i, j] = cov[j, i] = v
    return n, mean, cov


def _coef_schema(df: DataFrame, keys: Sequence[str], extra: Sequence[T.StructField] = ()) -> T.StructType:
    return T.StructType(
        [*[df.schema[k] for k in keys], *extra, T.StructField("feature", T.StringType()), T.StructField("value", T.DoubleType())]
    )


def fit_ols(train: DataFrame, features: Sequence[str], label: str, keys: Sequence[str]) -> DataFrame:
    """Least-squares coefficients per key: rows ``(*keys, feature, value)`` plus ``intercept``."""
    feats = list(features)
    d = len(feats) + 1
    mom = moments(train, [*feats, label], keys)
    schema = _coef_schema(mom, keys)

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            _, mean, cov = unpack_moments(row, d)
            beta, intercept = linalg.ols_from_moments(mean, cov)
            kv = [row[k] for k in keys]
            out += [(*kv, f, float(b)) for f, b in zip(feats, beta)]
            out.append((*kv, INTERCEPT, intercept))
        return pd.DataFrame(out, columns=[*keys, "feature", "value"])

    return mom.groupBy(*keys).applyInPandas(solve, schema)


def coefficient_columns(coefs: DataFrame, features: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Coefficients of each key as one wide row ``(*keys, __b_<feature>..., __b_intercept)``."""
    names = [*features, INTERCEPT]
    wide = coefs.groupBy(*keys).pivot("feature", names).agg(F.first("value", ignorenulls=True))
    return wide.select(*keys, *[F.coalesce(col(n), F.lit(0.0)).alias(f"__b_{n}") for n in names])


def predict(
    df: DataFrame,
    coefs: DataFrame,
    features: Sequence[str],
    keys: Sequence[str],
    out: str = "y_pred",
    made: Mapping[str, Column] | None = None,
) -> DataFrame:
    """Add the linear prediction of each row from its key's coefficients.

    ``made`` gives features that ``df`` doesn't hold but its columns yield; they are
    made after the join, which so moves no more than ``df``.
    """
    made = made or {}
    wide = coefficient_columns(coefs, features, keys)
    pred = F.col(f"__b_{INTERCEPT}")
    for f in features:
        pred = pred + F.col(f"`__b_{f}`") * (made[f] if f in made else col(f))
    joined = df.join(wide, list(keys))
    return joined.withColumn(out, pred).drop(*[c for c in wide.columns if c.startswith("__b_")])


def split_for_training(frame: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], test_share: float = 0.2) -> DataFrame:
    """Zero-fill, then mark the time-ordered tail of each key as test rows.

    Keys whose test set would be empty are rejected (left out).
    """
    filled = zero_fill(frame.select(*keys, "time", *[col(f) for f in features], col(label)), [*features, label])
    split = tail_split(filled, test_share, keys)
    k = F.bround(F.col("n") * F.lit(test_share))
    return split.filter(k >= 1)


def regression_metrics(scored: DataFrame, keys: Sequence[str], y: str = "y", y_pred: str = "y_pred", is_test: str = "is_test") -> DataFrame:
    """Hold-out figures per key as rows ``(*keys, metric, value)``.

    Population deviations; r2 is ``1 - SSE/SST`` and explained variance
    ``1 - var(y - y_pred) / var(y)`` over test rows.  For a constant test
    target both are 1 when their numerator is 0, else 0.
    """
    t = F.col(is_test)
    yv, pv = F.col(y), F.col(y_pred)
    err = yv - pv
    agg = scored.groupBy(*keys).agg(
        F.avg(F.when(~t, yv)).alias("train_mean"),
        F.stddev_pop(F.when(~t, yv)).alias("train_std"),
        F.avg(F.when(t, yv)).alias("test_mean"),
        F.stddev_pop(F.when(t, yv)).alias("test_std"),
        F.avg(F.when(t, pv)).alias("pred_mean"),
        F.stddev_pop(F.when(t, pv)).alias("pred_std"),
        F.avg(F.when(t, err * err)).alias("mse"),
        F.avg(F.when(t, F.abs(err))).alias("mae"),
        F.var_pop(F.when(t, yv)).alias("_vy"),
        F.var_pop(F.when(t, err)).alias("_ve"),
    )
    agg = agg.withColumn("r2", _score(F.col("mse"), F.col("_vy"), F.col("test_mean"))).withColumn("explained_variance", _score(F.col("_ve"), F.col("_vy"), F.col("test_mean")))
    names = ["train_mean", "train_std", "test_mean", "test_std", "pred_mean", "pred_std", "mse", "mae", "r2", "explained_variance"]
    return agg.unpivot([col(k) for k in keys], names, "metric", "value")


def _score(num, var_y, mean_y):
    """``1 - num / var_y``; for a constant target 1 if nothing is left to explain, else 0.

    Merged partial variances of a constant leave rounding noise, which counts as 0.
    """
    real = varies(F.sqrt(var_y), mean_y)
    return F.when(real, 1 - num / var_y).when(~varies(F.sqrt(num), mean_y), F.lit(1.0)).otherwise(F.lit(0.0))


def fold_of(position, n, folds: int = 10):
    """1-based contiguous fold of a 1-based position; the first ``n mod folds`` folds hold one extra row."""
    base = (n / F.lit(folds)).cast(T.LongType())
    extra = n - base * folds
    boundary = extra * (base + 1)
    first = F.floor((position - 1) / (base + 1)) + 1
    later = extra + F.floor((position - boundary - 1) / F.greatest(base, F.lit(1))) + 1
    return F.when(position <= boundary, first).otherwise(later).cast(T.IntegerType())


def cross_validate(frame: DataFrame, features: Sequence[str], label: str, keys: Sequence[str], folds: int = 10) -> DataFrame:
    """Contiguous k-fold cross-validation of least squares per key.

    One aggregation gives every (key, fold)'s moments; each fold's training
    fit merges the other folds' moments.  Rows ``(*keys, fold, r2,
    explained_variance)`` plus one row per key with ``fold`` null holding
    the means.  Keys with fewer rows than folds give no rows.
    """
    feats = list(features)
    d = len(feats) + 1
    filled = zero_fill(frame.select(*keys, "time", *[col(f) for f in feats], col(label)), [*feats, label])
    pos = time_positions(filled, keys).filter(F.col("n") >= folds)
    data = pos.withColumn("fold", fold_of(F.col("position"), F.col("n"), folds))
    mom = moments(data, [*feats, label], [*keys, "fold"])
    schema = _coef_schema(mom, keys, [T.StructField("fold", T.IntegerType())])

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("fold")
        parts = [unpack_moments(r, d) for _, r in pdf.iterrows()]
        ns = np.array([p[0] for p in parts])
        means = np.array([p[1] for p in parts])
        covs = np.array([p[2] for p in parts])
        kv = [pdf[k].iloc[0] for k in keys]
        out = []
        for idx, fold in enumerate(pdf["fold"].tolist()):
            rest = np.arange(len(parts)) != idx
            _, mean, cov = linalg.combine_moments(ns[rest], means[rest], covs[rest])
            beta, intercept = linalg.ols_from_moments(mean, cov)
            out += [(*kv, int(fold), f, float(b)) for f, b in zip(feats, beta)]
            out.append((*kv, int(fold), INTERCEPT, intercept))
        return pd.DataFrame(out, columns=[*keys, "fold", "feature", "value"])

    coefs = mom.groupBy(*keys).applyInPandas(solve, schema)
    scored = predict(data, coefs, feats, [*keys, "fold"])
    err = F.col(label) - F.col("y_pred")
    per_fold = scored.groupBy(*keys, "fold").agg(
        F.avg(err * err).alias("_mse"), F.var_pop(err).alias("_ve"), F.var_pop(col(label)).alias("_vy"), F.avg(col(label)).alias("_my")
    )
    per_fold = per_fold.select(
        *keys,
        "fold",
        _score(F.col("_mse"), F.col("_vy"), F.col("_my")).alias("r2"),
        _score(F.col("_ve"), F.col("_vy"), F.col("_my")).alias("explained_variance"),
    )
    means = per_fold.groupBy(*keys).agg(F.avg("r2").alias("r2"), F.avg("explained_variance").alias("explained_variance"))
    means = means.select(*keys, F.lit(None).cast(T.IntegerType()).alias("fold"), "r2", "explained_variance")
    return per_fold.unionByName(means)


class LinearModel:
    """A fitted linear model: named coefficients and an intercept, saved as a Parquet table."""

    def __init__(self, coefficients: dict[str, float], intercept: float):
        self.coefficients = dict(coefficients)
        self.intercept = float(intercept)

    @classmethod
    def from_rows(cls, rows: Sequence[tuple[str, float]]) -> "LinearModel":
        d = {f: float(v) for f, v in rows}
        return cls({f: v for f, v in d.items() if f != INTERCEPT}, d.get(INTERCEPT, 0.0))

    def save(self, spark, path: str) -> None:
        rows = [(f, v) for f, v in self.coefficients.items()] + [(INTERCEPT, self.intercept)]
        spark.createDataFrame(rows, "feature string, value double").coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark, path: str) -> "LinearModel":
        return cls.from_rows([(r.feature, r.value) for r in spark.read.parquet(path).collect()])

    def prediction(self):
        """Column expression of the prediction; features read as double, missing ones as 0."""
        out = F.lit(self.intercept)
        for f, b in self.coefficients.items():
            out = out + F.lit(b) * col(f)
        return out

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        return df.withColumn(out, self.prediction())
