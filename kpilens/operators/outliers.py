"""Outlier flags for bucket frames: z-score and median absolute deviation rules.

Per-key moments and medians are computed by one grouped aggregation, whose
result (one row per experiment) is broadcast back onto the rows.  A row is an
outlier when any field is; nulls never flag.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kpilens.functions.columns import col, nan_to_null, varies

ZSCORE_LIMIT = 3.0
MAD_LIMIT = 3.5
MAD_SCALE = 0.6745  # normal quantile that makes MAD comparable to a standard deviation


def _any(conds: list[Column]) -> Column:
    out = F.lit(False)
    for c in conds:
        out = out | F.coalesce(c, F.lit(False))
    return out


def flag_outliers_zscore(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",), flag: str = "outliers") -> DataFrame:
    """Add ``flag``: some field lies strictly more than 3 sample deviations from its key's mean."""
    stats = frame.groupBy(*keys).agg(
        *[F.avg(nan_to_null(col(f))).alias(f"_m{i}") for i, f in enumerate(fields)],
        *[F.stddev_samp(nan_to_null(col(f))).alias(f"_s{i}") for i, f in enumerate(fields)],
    )
    conds = []
    for i, f in enumerate(fields):
        s = F.col(f"_s{i}")
        z = F.try_divide(F.abs(nan_to_null(col(f)) - F.col(f"_m{i}")), s)
        conds.append(F.when(varies(s, F.col(f"_m{i}")), z > F.lit(ZSCORE_LIMIT)))
    out = frame.join(stats, list(keys)).withColumn(flag, _any(conds))
    return out.select(*frame.columns, flag)


def flag_outliers_mad(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",), flag: str = "outliers") -> DataFrame:
    """Add ``flag``: some field has ``0.6745 * |x - median| / MAD > 3.5``.

    MAD is the median of absolute deviations from the median; when it is 0,
    every value other than the median flags.
    """
    med = frame.groupBy(*keys).agg(*[F.median(nan_to_null(col(f))).alias(f"_med{i}") for i, f in enumerate(fields)])
    with_med = frame.join(med, list(keys))
    dev = [F.abs(nan_to_null(col(f)) - F.col(f"_med{i}")) for i, f in enumerate(fields)]
    mad = with_med.groupBy(*keys).agg(*[F.median(d).alias(f"_mad{i}") for i, d in enumerate(dev)])
    scored = with_med.join(mad, list(keys))
    conds = []
    for i, f in enumerate(fields):
        x = nan_to_null(col(f))
        m, d = F.col(f"_med{i}"), F.col(f"_mad{i}")
        conds.append(
            F.when(d == 0, x != m).otherwise(F.try_divide(F.lit(MAD_SCALE) * F.abs(x - m), d) > F.lit(MAD_LIMIT))
        )
    return scored.withColumn(flag, _any(conds)).select(*frame.columns, flag)


def remove_outliers(frame: DataFrame, fields: Sequence[str], mode: str | None = "zscore", keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Drop flagged rows.  ``mode`` is ``zscore`` or ``mad`` in any letter case, or ``none``."""
    m = "none" if mode is None else str(mode).strip().lower()
    if m == "none":
        return frame
    if m == "zscore":
        flagged = flag_outliers_zscore(frame, fields, keys, "_outlier")
    elif m == "mad":
        flagged = flag_outliers_mad(frame, fields, keys, "_outlier")
    else:
        raise ValueError(f"unknown outlier mode {mode!r}; use zscore, mad or none")
    return flagged.filter(~F.col("_outlier")).drop("_outlier")
