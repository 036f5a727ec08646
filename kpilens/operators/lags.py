"""Correlation of one series with others that are shifted in time.

Rows are packed into time blocks of one key.  Each block also gets the rows up to
the largest lag beyond its borders, so one exchange of the rows serves all lags and
a long key spreads over many tasks.  A block yields moments per field and lag, which
Spark adds up.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kpilens.functions.columns import col, nan_to_null
from kpilens.operators.correlation import pearson_from_moments
from kpilens.session import scratch_dir

BLOCK_SECONDS = 6 * 3600

_MOMENTS = ("n", "x", "y", "xx", "yy", "xy")


def _exact_moments(x: np.ndarray, y: np.ndarray) -> tuple:
    """Number of complete pairs, their means and their squared and mixed deviations."""
    both = ~(np.isnan(x) | np.isnan(y))
    a, b = x[both], y[both]
    mean_a, mean_b = a.mean(), b.mean()
    a, b = a - mean_a, b - mean_b
    return len(a), mean_a, mean_b, a @ a, b @ b, a @ b


def _lagged_moments(x: np.ndarray, y: np.ndarray, lags: int) -> np.ndarray:
    """Per lag and column of ``y``: number of pairs, their means and their squared and mixed deviations.

    ``y`` starts at the time of the first ``x`` plus the first lag.  One matrix product
    sums all lags; where the pairs differ too little for its precision, they are
    measured by themselves.
    """
    centre_x = np.nanmean(x)
    centre_y = np.where(np.isnan(y), 0.0, y).sum(0) / np.maximum((~np.isnan(y)).sum(0), 1)
    dx, dy = np.where(np.isnan(x), 0.0, x - centre_x), np.where(np.isnan(y), 0.0, y - centre_y)
    left = np.pad(np.stack([~np.isnan(x), dx, dx * dx]), ((0, 0), (lags - 1, lags - 1)))
    shifted = np.lib.stride_tricks.sliding_window_view(left, len(y), 1)[:, ::-1].reshape(3 * lags, len(y))
    sums = (shifted @ np.hstack([~np.isnan(y), dy, dy * dy])).reshape(3, lags, 3, -1)
    n, sx, sy = np.rint(sums[0, :, 0]), sums[1, :, 0], sums[0, :, 1]
    some = np.maximum(n, 1)
    xx, yy, xy = sums[2, :, 0] - sx * sx / some, sums[0, :, 2] - sy * sy / some, sums[1, :, 1] - sx * sy / some
    out = np.array([n, centre_x + sx / some, centre_y + sy / some, xx, yy, xy])
    fine = (xx > 1e-6 * (dx @ dx)) & (yy > 1e-6 * (dy * dy).sum(0))
    for lag, field in zip(*np.nonzero((n > 0) & ~fine)):
        out[:, lag, field] = _exact_moments(x, y[lag : lag + len(x), field])
    return out


def correlate_with_lag(
    frame: DataFrame, target: str, fields: Sequence[str], most: int = 30, key: str = "experiment_id", block_seconds: int = BLOCK_SECONDS
) -> DataFrame:
    """Pearson coefficient of ``target`` with each field ``lag_s`` seconds later, from ``-most`` to ``most``.

    ``frame`` has at most one row per key and second.  A pair needs both rows and both
    values; gaps are never filled.  Returns ``key``, ``field``, ``lag_s``, ``pairs`` and
    ``correlation``, which is null with fewer than two pairs or a constant side, for
    every combination.
    """
    second = F.unix_seconds(F.col("time"))
    # the blocks whose stretch, widened by the largest lag, holds the row
    blocks = F.sequence(F.floor((second - most) / block_seconds), F.floor((second + most) / block_seconds))
    values = F.struct(second.alias("second"), *[nan_to_null(col(f)).alias(f"v{i}") for i, f in enumerate([target, *fields])])
    packed = frame.select(key, F.explode(blocks).alias("block"), values.alias("row")).groupBy(key, "block").agg(F.collect_list("row").alias("rows"))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows = batch.column(2)[i].values
                at = rows.field("second").to_numpy() - batch.column(1)[i].as_py() * block_seconds
                values = np.stack([rows.field(f"v{c}").to_numpy(zero_copy_only=False) for c in range(len(fields) + 1)], 1)
                targets = at[(at >= 0) & (at < block_seconds) & ~np.isnan(values[:, 0])]
                if not len(targets):
                    continue
                first, length = targets.min(), int(np.ptp(targets)) + 1
                near = (at >= first - most) & (at < first + length + most)
                grid = np.full((length + 2 * most, len(fields) + 1), np.nan)
                grid[at[near] - first + most] = values[near]
                found = _lagged_moments(grid[most : most + length, 0], grid[:, 1:], 2 * most + 1)
                lag, field = np.nonzero(found[0])
                moments = found[:, lag, field]
                yield pa.record_batch(
                    [pa.repeat(batch.column(0)[i], len(lag)), field, lag - most, moments[0].astype(np.int64), *moments[1:]],
                    [key, "number", "lag_s", *_MOMENTS],
                )

    kind = frame.schema[key].dataType.simpleString()
    parts = packed.mapInArrow(measure, f"`{key}` {kind}, number long, lag_s long, n long, x double, y double, xx double, yy double, xy double")
    scratch_dir(frame.sparkSession)
    parts = parts.checkpoint()  # read twice below
    groups = [key, "number", "lag_s"]
    # means relative to one block's keep the sums small
    base = parts.groupBy(*groups).agg(F.min("x").alias("x0"), F.min("y").alias("y0"))
    dx, dy = F.col("x") - F.col("x0"), F.col("y") - F.col("y0")
    totals = parts.join(base, groups).groupBy(*groups).agg(
        F.sum("n").alias("pairs"),
        F.min("x0").alias("x0"),
        F.min("y0").alias("y0"),
        *[F.sum(F.col("n") * d).alias(name) for name, d in (("sx", dx), ("sy", dy))],
        *[F.sum(F.col(c) + F.col("n") * a * b).alias(c) for c, a, b in (("xx", dx, dx), ("yy", dy, dy), ("xy", dx, dy))],
    )
    n = F.col("pairs")
    spread = [F.col(c) - F.col(a) * F.col(b) / n for c, a, b in (("xx", "sx", "sx"), ("yy", "sy", "sy"), ("xy", "sx", "sy"))]
    means = [F.col(o) + F.col(s) / n for o, s in (("x0", "sx"), ("y0", "sy"))]
    known = totals.select(*groups, "pairs", pearson_from_moments(n, *spread, *means).alias("correlation"))
    names = F.posexplode(F.array(*map(F.lit, fields))).alias("number", "field")
    everything = frame.select(key).distinct().select(key, names).withColumn("lag_s", F.explode(F.sequence(F.lit(-most), F.lit(most))))
    return everything.join(known, groups, "left").select(key, "field", "lag_s", F.coalesce("pairs", F.lit(0)).alias("pairs"), "correlation")
