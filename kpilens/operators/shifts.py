"""The moment at which a series' level changed most."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kpilens.functions.columns import CONSTANT_SPREAD, col, nan_to_null

BLOCK_SECONDS = 6 * 3600
#: Splits whose explained shares differ by less are equally good.
EQUAL = 1e-9


def find_level_shifts(frame: DataFrame, fields: Sequence[str], key: str = "experiment_id", block_seconds: int = BLOCK_SECONDS) -> DataFrame:
    """Per key and field, the split in time that explains most of the values' squared deviations.

    ``frame`` has one row per key and ``time``.  Returns ``time``, where the later
    part starts, both parts' ``buckets_*`` and ``mean_*``, and the share
    ``explained``; the earliest of equally good splits counts.  Nulls are left out,
    and fields without two different values give no row.

    Rows stay wide and are grouped into time blocks of one key.  A block's running sums
    start from the totals of earlier blocks, so no task needs a whole series.
    """
    key_type = frame.schema[key].dataType.simpleString()
    block = F.floor(F.unix_seconds("time") / block_seconds).alias("block")
    values = frame.select(key, block, "time", *[nan_to_null(col(f)).cast("double").alias(f"_v{i}") for i, f in enumerate(fields)])

    def measure(rows: pa.Table) -> pa.Table:
        found = []
        for i in range(len(fields)):
            v = rows[f"_v{i}"].drop_null().to_numpy()
            if len(v):
                found.append((i, len(v), v.sum(), ((v - v.mean()) ** 2).sum(), v.min(), v.max()))
        columns = np.array(found, float).reshape(-1, 6).T
        own = [pa.repeat(rows[c][0], len(found)) for c in (key, "block")]
        return pa.table([*own, *(c.astype(np.int64) for c in columns[:2]), *columns[2:]], [key, "block", "number", "rows", "total", "squares", "least", "most"])

    def split(rows: pa.Table, series: pa.Table) -> pa.Table:
        time = rows["time"].combine_chunks()
        order, found, times = np.argsort(time.cast(pa.int64()).to_numpy()), [], []
        for one in series.to_pylist() if len(rows) else []:
            v = rows[f"_v{one['number']}"].to_numpy()[order]
            known = np.flatnonzero(~np.isnan(v))
            z = (v[known] - one["mean"]) / one["spread"]
            before = one["rows_before"] + np.arange(len(z))
            total = one["total_before"] + np.concatenate([[0.0], np.cumsum(z)[:-1]])
            possible = before > 0
            known, before, total = known[possible], before[possible], total[possible]
            if not len(known):
                continue
            share = np.fmin(1.0, total * total / (before * (one["n"] - before)))
            # the earliest split that is good enough is better than all before it
            better = np.concatenate([[True], share[1:] > np.maximum.accumulate(share)[:-1]])
            for k in np.flatnonzero(better & (share >= share.max() - EQUAL)):
                times.append(order[known[k]])
                found.append((one["number"], one["n"], before[k], one["mean"], one["spread"], total[k], share[k]))
        columns = np.array(found, float).reshape(-1, 7).T
        own = pa.repeat(series[key][0], len(found)) if len(series) else rows[key].slice(0, 0)
        at = time.take(pa.array(times, pa.int64()))
        return pa.table([own, at, *(c.astype(np.int64) for c in columns[:3]), *columns[3:]], [key, "time", "number", "n", "before", "mean", "spread", "sum", "explained"])

    parts = values.groupBy(key, "block").applyInArrow(
        measure, f"`{key}` {key_type}, block long, number long, rows long, total double, squares double, least double, most double"
    )
    whole = Window.partitionBy(key, "number")
    earlier = whole.orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    n, mean = F.col("n"), F.col("mean")
    series = (
        parts.withColumns({"n": F.sum("rows").over(whole), "least": F.min("least").over(whole), "most": F.max("most").over(whole)})
        .withColumn("mean", F.sum("total").over(whole) / n)
        .withColumn("spread", F.sqrt(F.sum(F.col("squares") + F.col("rows") * F.pow(F.col("total") / F.col("rows") - mean, 2)).over(whole) / n))
        .where((F.col("least") < F.col("most")) & (F.col("spread") > CONSTANT_SPREAD * F.abs(mean)))
        .select(
            key, "block", "number", "n", "mean", "spread",
            F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
            F.coalesce(F.sum((F.col("total") - F.col("rows") * mean) / F.col("spread")).over(earlier), F.lit(0.0)).alias("total_before"),
        )
    )
    rated = values.groupBy(key, "block").cogroup(series.groupBy(key, "block")).applyInArrow(
        split, f"`{key}` {key_type}, time timestamp, number long, n long, before long, mean double, spread double, sum double, explained double"
    )
    chosen = rated.withColumn("_best", F.max("explained").over(whole)).where(F.col("explained") >= F.col("_best") - EQUAL)
    first = chosen.groupBy(key, "number").agg(F.min_by(F.struct("time", "n", "mean", "spread", "before", "sum", "explained"), "time").alias("s"))
    s = F.col("s")
    levels = [s["mean"] + s["spread"] * part for part in (s["sum"] / s["before"], -s["sum"] / (s["n"] - s["before"]))]
    names = F.element_at(F.array(*map(F.lit, fields)), (F.col("number") + 1).cast("int"))
    return first.select(
        key, names.alias("field"), s["time"].alias("time"), s["before"].alias("buckets_before"), (s["n"] - s["before"]).alias("buckets_after"),
        levels[0].alias("mean_before"), levels[1].alias("mean_after"), s["explained"].alias("explained"),
    )
