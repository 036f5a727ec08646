"""Row filters, projections and column cleaning for measurement points.

All are narrow transformations (no shuffle) except the per-key moments of
``standardize`` and the distinct counts of ``constant_columns``.
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kpilens.functions.columns import ID_TAGS, col, nan_to_null, varies

FLOATING = (T.DoubleType, T.FloatType)


def _or(conds: list[Column]) -> Column:
    out = conds[0]
    for c in conds[1:]:
        out = out | c
    return out


def filter_experiment(points: DataFrame, experiment: str) -> DataFrame:
    """Points of one experiment: exact text match under either id tag.

    A null tag makes its comparison null, which a filter treats as false; the
    plain equalities are pushed down to the Parquet reader.
    """
    tags = [t for t in ID_TAGS if t in points.columns]
    return points.filter(_or([F.col(t) == F.lit(experiment) for t in tags]))


def filter_experiment_regex(points: DataFrame, pattern: str) -> DataFrame:
    """Points whose id tags contain a match of an unanchored, case-sensitive regular expression."""
    tags = [t for t in ID_TAGS if t in points.columns]
    return points.filter(_or([F.coalesce(F.col(t).rlike(pattern), F.lit(False)) for t in tags]))


def select_fields(points: DataFrame, fields: Sequence[str] = (), time_col: str = "time") -> DataFrame:
    """Project ``time`` and the named fields; no fields keeps every column."""
    if not fields:
        return points
    return points.select(col(time_col), *[col(f) for f in fields if f != time_col])


def filter_clause(points: DataFrame, condition: str | Column) -> DataFrame:
    """Keep points where a caller's condition is true.

    The condition sees NaN as NULL, so a NaN value fails a comparison as a
    missing one does; the kept rows are returned unchanged.
    """
    floats = [f.name for f in points.schema.fields if isinstance(f.dataType, FLOATING)]
    if not floats:
        return points.filter(condition)
    hidden = {c: f"__orig_{i}" for i, c in enumerate(floats)}
    staged = points.select(
        *[col(c) for c in points.columns if c not in hidden],
        *[nan_to_null(col(c)).alias(c) for c in floats],
        *[col(c).alias(h) for c, h in hidden.items()],
    )
    cond = F.expr(condition) if isinstance(condition, str) else condition
    kept = staged.filter(F.coalesce(cond, F.lit(False)))
    return kept.select(*[F.col(hidden[c]).alias(c) if c in hidden else col(c) for c in points.columns])


def scope_experiments(points: DataFrame, allowed_ids: DataFrame) -> DataFrame:
    """Points whose ExecutionId or ExperimentId is one of ``allowed_ids.experiment_id``.

    Two equi-joins against the distinct allowed ids (no OR join, which would
    fall back to a nested loop); a point matching both tags appears once.
    """
    allowed = allowed_ids.select(F.col("experiment_id")).distinct()
    out = points
    flags = []
    for i, t in enumerate(ID_TAGS):
        if t not in points.columns:
            continue
        flag = f"__ok_{i}"
        hit = allowed.select(F.col("experiment_id").alias(f"__id_{i}"), F.lit(True).alias(flag))
        out = out.join(hit, F.col(t) == F.col(f"__id_{i}"), "left").drop(f"__id_{i}")
        flags.append(F.coalesce(F.col(flag), F.lit(False)))
    return out.filter(_or(flags)).select(*points.columns)


def numeric_features(points: DataFrame, target: str, drop: Sequence[str] = (), exclude: Sequence[str] = ("time", "iteration")) -> DataFrame:
    """Numeric feature columns plus the target as ``label``; text and listed columns dropped."""
    skip = set(exclude) | set(drop) | {target}
    feats = [
        f.name
        for f in points.schema.fields
        if isinstance(f.dataType, (T.NumericType, T.BooleanType)) and f.name not in skip
    ]
    return points.select(*[col(f) for f in feats], col(target).alias("label"))


def constant_columns(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Per key and field: distinct non-null values and whether the field is constant (at most one).

    Each field is counted on its own, from its own column, so that no task has to
    hold the values of all fields at once.
    """

    def values(f: str) -> DataFrame:
        own = frame.select(*[col(k) for k in keys], nan_to_null(col(f)).alias("_value")).distinct()
        return own.select(*[col(k) for k in keys], F.lit(f).alias("field"), F.col("_value").isNotNull().alias("_present"))

    counts = reduce(DataFrame.unionByName, map(values, fields)).groupBy(*keys, "field").agg(F.count_if("_present").alias("distinct_values"))
    return counts.withColumn("dropped", F.col("distinct_values") <= 1)


def drop_incomplete_rows(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Rows where every listed field is present (not null, not NaN)."""
    types = {f.name: f.dataType for f in points.schema.fields}
    conds = [
        (nan_to_null(col(f)).isNotNull() if isinstance(types[f], FLOATING) else col(f).isNotNull()) for f in fields
    ]
    out = F.lit(True)
    for c in conds:
        out = out & c
    return points.filter(out)


def zero_fill(points: DataFrame, fields: Sequence[str]) -> DataFrame:
    """Missing (null or NaN) values of the listed fields become 0.0."""
    fill = set(fields)
    return points.select(
        *[F.coalesce(nan_to_null(col(c)), F.lit(0.0)).alias(c) if c in fill else col(c) for c in points.columns]
    )


def standardize(points: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Each field centred per key and divided by its population deviation; null when that is 0.

    The per-key moments are a partial aggregation joined back to the rows, so
    the input is read twice; a window over the key would read it once but put
    a whole experiment into one task.
    """
    moments = points.groupBy(*keys).agg(
        *[F.avg(nan_to_null(col(f))).alias(f"__m{i}") for i, f in enumerate(fields)],
        *[F.stddev_pop(nan_to_null(col(f))).alias(f"__s{i}") for i, f in enumerate(fields)],
    )
    joined = points.join(moments, list(keys))
    scaled = {
        f: F.when(
            varies(F.col(f"__s{i}"), F.col(f"__m{i}")), F.try_divide(nan_to_null(col(f)) - F.col(f"__m{i}"), F.col(f"__s{i}"))
        ).alias(f)
        for i, f in enumerate(fields)
    }
    return joined.select(*[scaled.get(c, col(c)) for c in points.columns])
