"""Time bucketing, alignment and ordering of experiment series.

Raw points are first reduced to one row per experiment and time bucket.  That
aggregation is keyed by (experiment, bucket), so a hot experiment spreads over
many reducers and the partial (map-side) aggregation shrinks the shuffle to one
row per bucket per input partition.  Later steps work on these bucket frames,
whose size is bounded by an experiment's duration, not by its point count.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kpilens.functions.columns import (
    as_double,
    bucket_start,
    col,
    nan_to_null,
    with_experiment_id,
)


def match_experiment(ids: Sequence[str]):
    """Filter condition: the point's experiment (ExecutionId, else ExperimentId) is one of ``ids``.

    Written as plain equalities so the condition reaches the Parquet reader.
    """
    ids = list(ids)
    exe, old = F.col("ExecutionId"), F.col("ExperimentId")
    return exe.isin(ids) | (exe.isNull() & old.isin(ids))


def bucket_mean(
    points: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str] = ("experiment_id",),
    time_col: str = "time",
    width_seconds: float = 1.0,
    out_time: str = "time",
) -> DataFrame:
    """Mean of each field per key and epoch-aligned time bucket; one wide row per bucket.

    ``time_col`` holds epoch nanoseconds.  NaN counts as missing and booleans
    average as 0/1.  Buckets without points do not appear.
    """
    types = {f.name: f.dataType for f in points.schema.fields}
    grouped = points.groupBy(*[col(k) for k in keys], bucket_start(time_col, width_seconds).alias(out_time))
    return grouped.agg(*[F.avg(as_double(f, types[f])).alias(f) for f in fields])


def experiment_bucket_mean(points: DataFrame, fields: Sequence[str], width_seconds: float = 1.0) -> DataFrame:
    """Bucket means per experiment (ExecutionId, else ExperimentId; points with neither dropped)."""
    return bucket_mean(with_experiment_id(points), fields, ("experiment_id",), "time", width_seconds)


def rebase_time(frame: DataFrame, keys: Sequence[str] = ("experiment_id",), time_col: str = "time") -> DataFrame:
    """Add ``elapsed_us``: microseconds since the first bucket of the same key."""
    micros = F.unix_micros(col(time_col))
    first = frame.groupBy(*keys).agg(F.min(micros).alias("_first_us"))
    return (
        frame.join(first, list(keys))
        .withColumn("elapsed_us", micros - F.col("_first_us"))
        .drop("_first_us")
    )


def kpi_series(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",), time_col: str = "time") -> DataFrame:
    """Long form of a wide frame: one row per key, field and bucket with a value, each series in time order."""
    long = frame.unpivot(
        [col(k) for k in (*keys, time_col)],
        [col(f).cast(T.DoubleType()).alias(f) for f in fields],
        "kpi",
        "value",
    )
    return long.filter(F.col("value").isNotNull()).select(*keys, "kpi", time_col, "value").sort(*keys, "kpi", time_col)


def keep_last_per_bucket(
    points: DataFrame,
    fields: Sequence[str],
    keys: Sequence[str] = ("experiment_id",),
    width_seconds: float = 1.0,
    keep_point_time: bool = True,
) -> DataFrame:
    """The latest point of each key and bucket, whole (ties at that time: any one of them).

    ``max_by`` over a struct keeps the row's values together and aggregates
    partially, so no bucket is sorted.
    """
    types = {f.name: f.dataType for f in points.schema.fields}
    values = [
        (nan_to_null(col(f)) if isinstance(types[f], (T.DoubleType, T.FloatType)) else col(f)).alias(f) for f in fields
    ]
    agg = [F.max_by(F.struct(*values), F.col("time")).alias("_last")]
    if keep_point_time:
        agg.append(F.max("time").alias("point_time"))
    out = points.groupBy(*[col(k) for k in keys], bucket_start("time", width_seconds).alias("time")).agg(*agg)
    cols = [*keys, "time"] + (["point_time"] if keep_point_time else []) + [F.col("_last")[f].alias(f) for f in fields]
    return out.select(*cols)


def synchronize_merge(series: Mapping[str, DataFrame], fields: Mapping[str, Sequence[str]], width_seconds: float = 1.0) -> DataFrame:
    """Inner-join several series on shared (experiment, bucket), keeping each one's last point per bucket.

    Each series must carry ``experiment_id`` and a nanosecond ``time``.  Field
    names that clash between series get the series name as suffix.  An empty
    intersection stays empty.
    """
    seen: set[str] = set()
    out = None
    for name, df in series.items():
        last = keep_last_per_bucket(df, list(fields[name]), width_seconds=width_seconds, keep_point_time=False)
        renamed = []
        for f in fields[name]:
            target = f if f not in seen else f"{f}_{name}"
            seen.add(target)
            renamed.append(col(f).alias(target))
        last = last.select("experiment_id", "time", *renamed)
        out = last if out is None else out.join(last, ["experiment_id", "time"], "inner")
    return out


def synchronize_filter(series: Mapping[str, DataFrame], width_seconds: float = 1.0) -> DataFrame:
    """Cut each series to the (experiment, bucket) keys present in all of them; every point there stays.

    Returns one long table tagged with ``measurement`` (the series name),
    ``time`` (the bucket) and ``point_time`` (the raw nanosecond time).  The
    series are stacked and each (experiment, bucket) counts its distinct
    series in a window, so every input is scanned once; a window partition
    is one bucket of one experiment, never a whole experiment.
    """
    parts = [
        df.select(
            F.lit(name).alias("measurement"),
            "experiment_id",
            bucket_start("time", width_seconds).alias("time"),
            F.col("time").alias("point_time"),
        )
        for name, df in series.items()
    ]
    stacked = parts[0]
    for p in parts[1:]:
        stacked = stacked.unionByName(p)
    per_bucket = Window.partitionBy("experiment_id", "time")
    counted = stacked.withColumn("_series", F.size(F.collect_set("measurement").over(per_bucket)))
    return counted.filter(F.col("_series") == len(parts)).drop("_series")


def align_experiments(frame_a: DataFrame, frame_b: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Pair two experiments' buckets by elapsed time since each one's first bucket.

    One row per shared elapsed value and field with both experiments' values.
    """
    def long(frame, suffix):
        rebased = rebase_time(frame.withColumn("_k", F.lit(1)), ("_k",))
        return rebased.unpivot(["elapsed_us"], [col(f).cast(T.DoubleType()).alias(f) for f in fields], "field", f"value_{suffix}")

    return long(frame_a, "a").join(long(frame_b, "b"), ["elapsed_us", "field"], "inner")


def limit_offset(points: DataFrame, limit: int | None = None, offset: int | None = None, order_col: str = "time") -> DataFrame:
    """Page points in ``order_col`` order: skip ``offset``, keep ``limit``; 0 or None means unset.

    Adds ``position`` (1-based, counted before the offset).  Each partition
    keeps only its first ``offset + limit`` rows (a top-k), so the page never
    needs a total sort of the table.
    """
    offset = int(offset or 0)
    ordered = points.orderBy(col(order_col))
    if limit:
        ordered = ordered.limit(offset + int(limit))
    w = Window.orderBy(col(order_col))
    ranked = ordered.withColumn("position", F.row_number().over(w).cast(T.LongType()))
    return ranked.filter(F.col("position") > offset)


def time_positions(
    frame: DataFrame,
    keys: Sequence[str] = ("experiment_id",),
    time_col: str = "time",
    block_seconds: int = 3600,
) -> DataFrame:
    """Add ``position`` (1-based, by time within each key) and ``n`` (rows of the key).

    A window over a whole key would put a long experiment into one task.
    Rows are instead cut into time blocks: blocks are counted, running
    offsets are taken over the small block table, and rows are numbered
    inside their block only.  ``time_col`` must be unique within a key.
    """
    block = F.floor(F.unix_micros(col(time_col)) / F.lit(block_seconds * 1_000_000)).cast(T.LongType())
    with_block = frame.withColumn("_block", block)
    counts = with_block.groupBy(*keys, "_block").agg(F.count(F.lit(1)).alias("_rows"))
    running = Window.partitionBy(*keys).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    whole = Window.partitionBy(*keys)
    offsets = counts.select(
        *keys,
        "_block",
        F.coalesce(F.sum("_rows").over(running), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(whole).alias("n"),
    )
    inner = Window.partitionBy(*keys, "_block").orderBy(col(time_col))
    return (
        with_block.join(offsets, [*keys, "_block"])
        .withColumn("position", (F.col("_offset") + F.row_number().over(inner)).cast(T.LongType()))
        .drop("_block", "_offset")
    )


def tail_split(frame: DataFrame, test_share: float = 0.2, keys: Sequence[str] = ("experiment_id",), time_col: str = "time") -> DataFrame:
    """Mark the last ``round(test_share * n)`` rows of each key, by time, as ``is_test``.

    Adds ``position`` and ``n``.  No shuffling of rows: the split is by time.
    """
    pos = time_positions(frame, keys, time_col)
    k = F.bround(F.col("n") * F.lit(test_share)).cast(T.LongType())
    return pos.withColumn("is_test", F.col("position") > F.col("n") - k)


def union_experiments(frame: DataFrame, requested: Sequence[str], key: str = "experiment_id") -> DataFrame:
    """Stack the frames of the requested experiments in request order, repeats kept.

    One pass over the frame: it is joined to the small request list, so an id
    asked for twice appears twice with its two ``request_order`` values.
    """
    spark = frame.sparkSession
    req = spark.createDataFrame(
        [(i + 1, str(e)) for i, e in enumerate(requested)],
        T.StructType([T.StructField("request_order", T.IntegerType()), T.StructField(key, T.StringType())]),
    )
    # The request list is a handful of literal rows, so broadcasting it is safe.
    return frame.join(F.broadcast(req), key).select("request_order", *frame.columns)


def stacked_positions(stacked: DataFrame) -> DataFrame:
    """Add ``position`` and ``n`` over all rows of stacked experiments: by request order, then by time."""
    pos = time_positions(stacked, ("request_order",))
    # one row per requested experiment: running offsets over this tiny table
    counts = pos.groupBy("request_order").agg(F.max("n").alias("_rows"))
    everything = Window.orderBy("request_order")
    offsets = counts.select(
        "request_order",
        F.coalesce(F.sum("_rows").over(everything.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_offset"),
        F.sum("_rows").over(everything.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_total"),
    )
    placed = pos.join(offsets, "request_order").withColumn("position", F.col("_offset") + F.col("position"))
    return placed.withColumn("n", F.col("_total")).drop("_offset", "_total")


__all__ = [
    "align_experiments",
    "bucket_mean",
    "experiment_bucket_mean",
    "keep_last_per_bucket",
    "kpi_series",
    "limit_offset",
    "match_experiment",
    "rebase_time",
    "stacked_positions",
    "synchronize_filter",
    "synchronize_merge",
    "tail_split",
    "time_positions",
    "union_experiments",
]
