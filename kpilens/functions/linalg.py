"""Small dense linear algebra on per-group moment matrices (NumPy).

Row-scale work never reaches this module: Spark reduces each group's rows to
its count, means and population covariance matrix (p x p for p features).
These helpers turn such moments into least-squares, Lasso and elimination
results.  They run inside grouped pandas functions, one small row per group.
"""

from __future__ import annotations

import numpy as np

from kpilens.functions.tdist import t_sf_two_sided

TINY_VARIANCE = 1e-300
RCOND = 1e-10
# A variance below (this share of the mean)^2 is the rounding residue of merged
# partial moments of a constant column, not a real spread.
CONSTANT_SPREAD = 1e-12


def constant_variance(var, mean):
    """Variances that are zero up to rounding, elementwise."""
    return np.asarray(var) <= np.maximum(TINY_VARIANCE, (CONSTANT_SPREAD * np.abs(mean)) ** 2)


def combine_moments(ns: np.ndarray, means: np.ndarray, covs: np.ndarray) -> tuple[float, np.ndarray, np.ndarray]:
    """Merge (n, mean, population covariance) of disjoint parts into the whole's moments."""
    ns = np.asarray(ns, dtype=float)
    n = ns.sum()
    if n == 0:
        d = means.shape[1]
        return 0.0, np.zeros(d), np.zeros((d, d))
    mean = (ns[:, None] * means).sum(0) / n
    dev = means - mean
    comoment = (ns[:, None, None] * covs).sum(0) + np.einsum("k,ki,kj->ij", ns, dev, dev)
    return float(n), mean, comoment / n


def ols_from_moments(mean: np.ndarray, cov: np.ndarray) -> tuple[np.ndarray, float]:
    """Least squares with intercept from means and population covariance of ``[x..., y]``.

    Returns (coefficients, intercept).  Collinear features get the
    minimum-norm solution, as ``lstsq`` on the centred data would.  The solve
    happens in standardised coordinates, so features of very different
    scales keep their precision.
    """
    p = len(mean) - 1
    cxx, cxy = cov[:p, :p], cov[:p, p]
    beta = np.zeros(p)
    var = np.diag(cxx).copy()
    live = np.where(~constant_variance(var, mean[:p]))[0]
    if len(live):
        sd = np.sqrt(var[live])
        r = cxx[np.ix_(live, live)] / np.outer(sd, sd)
        rxy = cxy[live] / sd
        w, v = np.linalg.eigh(r)
        keep = w > RCOND * max(w.max(), 1.0)
        inv = (v[:, keep] / w[keep]) @ v[:, keep].T
        b_std = inv @ rxy
        b = b_std / sd
        null = v[:, ~keep]
        if null.shape[1]:
            # minimum norm in the original coordinates: remove the raw null-space part
            basis = null / sd[:, None]
            q, _ = np.linalg.qr(basis)
            b = b - q @ (q.T @ b)
        beta[live] = b
    intercept = float(mean[p] - beta @ mean[:p])
    return beta, intercept


def ols_pvalues(n: float, cov: np.ndarray, beta: np.ndarray) -> np.ndarray:
    """Two-sided t-test p-values of the slopes of a least-squares fit with intercept.

    ``cov`` is the population covariance of ``[x..., y]`` over the n rows;
    degrees of freedom are n - p - 1.  Uses a pseudo-inverse for collinear input.
    """
    p = len(beta)
    cxx, cxy, vyy = cov[:p, :p], cov[:p, p], cov[p, p]
    df = n - p - 1
    out = np.full(p, np.nan)
    if df <= 0 or p == 0:
        return out
    sse = n * max(vyy - 2 * beta @ cxy + beta @ cxx @ beta, 0.0)
    s2 = sse / df
    sd = np.sqrt(np.maximum(np.diag(cxx), TINY_VARIANCE))
    r = cxx / np.outer(sd, sd)
    inv_diag = np.diag(np.linalg.pinv(r, rcond=RCOND, hermitian=True)) / (sd * sd)
    se = np.sqrt(np.maximum(s2 * inv_diag / n, 0.0))
    for j in range(p):
        if se[j] > 0:
            out[j] = t_sf_two_sided(abs(beta[j]) / se[j], df)
        elif beta[j] != 0:
            out[j] = 0.0
        else:
            out[j] = 1.0
    return out


def backward_elimination(n: float, cov: np.ndarray, threshold: float = 0.05, mean: np.ndarray | None = None) -> list[int]:
    """Indices of features kept by dropping the largest p-value while it exceeds ``threshold``."""
    p = cov.shape[0] - 1
    mean = np.zeros(p + 1) if mean is None else mean
    if constant_variance(cov[p, p], mean[p]):
        return []
    kept = list(range(p))
    while kept:
        idx = kept + [p]
        sub = cov[np.ix_(idx, idx)]
        beta, _ = ols_from_moments(mean[idx], sub)
        pv = ols_pvalues(n, sub, beta)
        pv = np.where(np.isnan(pv), 1.0, pv)
        worst = int(np.argmax(pv))
        if pv[worst] <= threshold:
            break
        kept.pop(worst)
    return kept


def recursive_elimination(mean: np.ndarray, cov: np.ndarray, keep: int) -> tuple[list[int], np.ndarray, float]:
    """Drop the smallest absolute least-squares coefficient until ``keep`` features remain.

    Returns (kept indices, their coefficients, intercept) of the final fit.
    """
    p = len(mean) - 1
    kept = list(range(p))
    while True:
        idx = kept + [p]
        beta, intercept = ols_from_moments(mean[idx], cov[np.ix_(idx, idx)])
        if len(kept) <= keep:
            return kept, beta, intercept
        kept.pop(int(np.argmin(np.abs(beta))))


def lasso_standardized(
    cov: np.ndarray, alpha: float, tol: float = 1e-12, max_iter: int = 100000, mean: np.ndarray | None = None
) -> np.ndarray:
    """Lasso on standardised features and target (population deviation), no intercept.

    Minimises ``SSE / (2n) + alpha * |w|_1`` by coordinate descent on the
    correlation matrix, which is all the objective depends on.
    """
    p = cov.shape[0] - 1
    w = np.zeros(p)
    mean = np.zeros(p + 1) if mean is None else mean
    flat = constant_variance(np.diag(cov), mean)
    sd = np.sqrt(np.maximum(np.diag(cov), 0.0))
    if flat[p] or p == 0:
        return w
    live = ~flat[:p]
    r = np.zeros((p, p))
    rxy = np.zeros(p)
    r[np.ix_(live, live)] = cov[:p, :p][np.ix_(live, live)] / np.outer(sd[:p][live], sd[:p][live])
    rxy[live] = cov[:p, p][live] / (sd[:p][live] * sd[p])
    for _ in range(max_iter):
        delta = 0.0
        for j in np.where(live)[0]:
            rho = rxy[j] - r[j] @ w + r[j, j] * w[j]
            new = np.sign(rho) * max(abs(rho) - alpha, 0.0) / r[j, j]
            delta = max(delta, abs(new - w[j]))
            w[j] = new
        if delta < tol:
            break
    return w


def holdout_r2(mean_test: np.ndarray, cov_test: np.ndarray, idx: list[int], beta: np.ndarray, intercept: float) -> float:
    """R2 on a test set, from the test rows' means and population covariance of ``[x..., y]``."""
    p = len(mean_test) - 1
    cxx = cov_test[np.ix_(idx, idx)]
    cxy = cov_test[idx, p]
    vyy = cov_test[p, p]
    bias = mean_test[p] - intercept - beta @ mean_test[idx]
    sse = vyy - 2 * beta @ cxy + beta @ cxx @ beta + bias * bias
    if constant_variance(vyy, mean_test[p]):
        return 1.0 if sse <= TINY_VARIANCE else 0.0
    return float(1.0 - sse / vyy)


def elimination_path(mean: np.ndarray, cov: np.ndarray) -> list[list[int]]:
    """Feature sets visited by recursive elimination, from all p features down to one."""
    p = len(mean) - 1
    kept = list(range(p))
    path = [list(kept)]
    while len(kept) > 1:
        idx = kept + [p]
        beta, _ = ols_from_moments(mean[idx], cov[np.ix_(idx, idx)])
        kept.pop(int(np.argmin(np.abs(beta))))
        path.append(list(kept))
    return path
