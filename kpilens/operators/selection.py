"""Feature selection per experiment: backward elimination, recursive elimination and Lasso.

Selection works on each key's covariance matrix only.  Spark computes, per
key, which candidates are constant (at most one distinct value), drops rows
missing the target or a kept candidate, and aggregates the moments of the
remaining rows; a grouped pandas function then runs the selection on the
small p x p matrix.
"""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions import linalg
from kpilens.functions.columns import col, nan_to_null
from kpilens.operators.regression import moments, unpack_moments

METHODS = {
    "backward": "backward",
    "backward_elimination": "backward",
    "rfe": "rfe",
    "lasso": "lasso",
}
SELECTED_LIMIT = 1e-6


def method_name(name: str) -> str:
    """Canonical selector for an accepted algorithm name (backward, rfe, lasso in any case)."""
    key = str(name).strip().lower()
    if key not in METHODS:
        raise ValueError(f"unknown selection algorithm {name!r}")
    return METHODS[key]


def _prepared(frame: DataFrame, candidates: Sequence[str], target: str, keys: Sequence[str], carry: Sequence[str] = ()) -> DataFrame:
    """Rows with per-key constant flags ``__k{i}`` (1 = kept) and the missing-value filter applied."""
    vals = {c: nan_to_null(col(c)) for c in [*candidates, target]}
    flags = frame.groupBy(*keys).agg(
        *[(F.count_distinct(vals[c]) > 1).cast(T.IntegerType()).alias(f"__k{i}") for i, c in enumerate(candidates)]
    )
    rows = frame.select(*keys, *[col(c) for c in carry], *[vals[c].alias(c) for c in [*candidates, target]]).join(flags, list(keys))
    ok = col(target).isNotNull()
    for i, c in enumerate(candidates):
        ok = ok & ((F.col(f"__k{i}") == 0) | col(c).isNotNull())
    return rows.filter(ok)


def select_features(
    frame: DataFrame,
    candidates: Sequence[str],
    target: str,
    keys: Sequence[str],
    method: str = "backward",
    alpha: float = 0.1,
    keep: int = 3,
    threshold: float = 0.05,
) -> DataFrame:
    """Rows ``(*keys, feature, selected, score)``, one per non-constant candidate of each key."""
    how = method_name(method)
    cands = [c for c in candidates if c != target]
    p = len(cands)
    rows = _prepared(frame, cands, target, keys)
    mom = moments(rows, [*cands, target], keys)
    kept = rows.groupBy(*keys).agg(*[F.max(f"__k{i}").alias(f"__k{i}") for i in range(p)])
    table = mom.join(kept, list(keys))
    schema = T.StructType(
        [
            *[table.schema[k] for k in keys],
            T.StructField("feature", T.StringType()),
            T.StructField("selected", T.BooleanType()),
            T.StructField("score", T.DoubleType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        out = []
        for _, row in pdf.iterrows():
            n, mean, cov = unpack_moments(row, p + 1)
            live = [i for i in range(p) if int(row[f"__k{i}"]) == 1]
            idx = live + [p]
            sub_mean, sub_cov = mean[idx], cov[np.ix_(idx, idx)]
            kv = [row[k] for k in keys]
            scores = {i: 0.0 for i in live}
            chosen: set[int] = set()
            if how == "backward":
                for j in linalg.backward_elimination(n, sub_cov, threshold, sub_mean):
                    chosen.add(live[j])
                    scores[live[j]] = 1.0
            elif how == "rfe":
                kept_idx, beta, _ = linalg.recursive_elimination(sub_mean, sub_cov, keep)
                for j, b in zip(kept_idx, beta):
                    chosen.add(live[j])
                    scores[live[j]] = float(b)
            else:
                w = linalg.lasso_standardized(sub_cov, alpha, mean=sub_mean)
                for j, b in enumerate(w):
                    scores[live[j]] = float(b)
                    if abs(b) > SELECTED_LIMIT:
                        chosen.add(live[j])
            out += [(*kv, cands[i], i in chosen, scores[i]) for i in live]
        return pd.DataFrame(out, columns=[*keys, "feature", "selected", "score"])

    return table.groupBy(*keys).applyInPandas(solve, schema)


def feature_count_scores(
    frame: DataFrame,
    candidates: Sequence[str],
    target: str,
    keys: Sequence[str],
    test_share: float = 0.3,
    seed: int = 42,
    order: Sequence[str] = ("time",),
) -> DataFrame:
    """Test R2 of recursive elimination to k features, for k = 1 .. p-1, per key.

    Rows are split into train and test by a seeded hash of ``order`` (no
    random state to carry, the same split on every run).  One aggregation
    gives train and test moments per key; the elimination path is computed
    once on the train moments and every k is scored on the test moments.
    ``chosen`` marks the first k with the highest positive R2 (none when no
    k scores above 0).
    """
    cands = [c for c in candidates if c != target]
    p = len(cands)
    rows = _prepared(frame, cands, target, keys, [c for c in order if c not in keys])
    bucket = F.pmod(F.xxhash64(F.lit(seed), *[col(c) for c in order]), F.lit(10_000))
    rows = rows.withColumn("__test", bucket < F.lit(int(round(test_share * 10_000))))
    mom = moments(rows, [*cands, target], [*keys, "__test"])
    kept = rows.groupBy(*keys).agg(*[F.max(f"__k{i}").alias(f"__k{i}") for i in range(p)])
    table = mom.join(kept, list(keys))
    schema = T.StructType(
        [
            *[table.schema[k] for k in keys],
            T.StructField("k", T.IntegerType()),
            T.StructField("features", T.ArrayType(T.StringType())),
            T.StructField("r2", T.DoubleType()),
            T.StructField("chosen", T.BooleanType()),
        ]
    )

    def solve(pdf: pd.DataFrame) -> pd.DataFrame:
        parts = {bool(r["__test"]): unpack_moments(r, p + 1) for _, r in pdf.iterrows()}
        if True not in parts or False not in parts:
            return pd.DataFrame([], columns=[*keys, "k", "features", "r2", "chosen"])
        live = [i for i in range(p) if int(pdf.iloc[0][f"__k{i}"]) == 1]
        idx = live + [p]
        _, mean_tr, cov_tr = parts[False]
        _, mean_te, cov_te = parts[True]
        sub_tr_m, sub_tr_c = mean_tr[idx], cov_tr[np.ix_(idx, idx)]
        sub_te_m, sub_te_c = mean_te[idx], cov_te[np.ix_(idx, idx)]
        path = linalg.elimination_path(sub_tr_m, sub_tr_c)
        kv = [pdf.iloc[0][k] for k in keys]
        scored = []
        for subset in path:
            if len(subset) >= len(live):
                continue  # k runs from 1 to p - 1
            sel = subset + [len(live)]
            beta, intercept = linalg.ols_from_moments(sub_tr_m[sel], sub_tr_c[np.ix_(sel, sel)])
            r2 = linalg.holdout_r2(sub_te_m, sub_te_c, subset, beta, intercept)
            scored.append((len(subset), [cands[live[j]] for j in subset], r2))
        scored.sort(key=lambda t: t[0])
        best = max((r2 for _, _, r2 in scored), default=0.0)
        first = next((k for k, _, r2 in scored if r2 > 0 and r2 == best), None)
        return pd.DataFrame(
            [(*kv, k, feats, r2, k == first) for k, feats, r2 in scored],
            columns=[*keys, "k", "features", "r2", "chosen"],
        )

    return table.groupBy(*keys).applyInPandas(solve, schema)
