"""Readings nearest in time to each row of another table, found in overlapping time blocks.

Every reading also goes to the neighbouring block if that is within reach, so a
block holds all that its rows can match and a long key spreads over many tasks.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpilens.functions.columns import NS_PER_SECOND, as_double, col, q

BLOCK_NS = 60 * NS_PER_SECOND


def _block(time: Column, block_ns: int) -> Column:
    return F.floor(time / F.lit(block_ns))


def match_nearest(
    points: DataFrame, readings: DataFrame, fields: Sequence[str], within_ns: int = NS_PER_SECOND, key: str = "experiment_id", block_ns: int = BLOCK_NS
) -> DataFrame:
    """``points`` with, for each of ``fields``, the value that ``readings`` hold nearest in time.

    Both tables have ``key`` and ``time`` in nanoseconds.  Each field is matched on
    its own among the key's readings where it is neither null nor NaN.  Readings of
    the same time count as their mean, the earlier of two equally near times wins,
    and nothing further than ``within_ns`` away matches.  All rows of ``points``
    stay, repeated ones too.
    """
    values = [as_double(f, readings.schema[f].dataType) for f in fields]
    means = readings.groupBy(key, "time").agg(*[F.avg(v).alias(f"_v{i}") for i, v in enumerate(values)])
    reach = F.sequence(_block(F.col("time") - within_ns, block_ns), _block(F.col("time") + within_ns, block_ns))
    found = [F.when(F.col(f"_v{i}").isNotNull(), F.struct("time", F.col(f"_v{i}").alias("value"))).alias(f"_r{i}") for i in range(len(fields))]
    offered = means.select(key, "time", F.explode(reach).alias("_block"), *found)
    asking = points.select(key, "time", _block(F.col("time"), block_ns).alias("_block"), F.struct(*map(col, points.columns)).alias("_row"))
    both = asking.unionByName(offered, allowMissingColumns=True)
    # rows of equal time share a frame, so a reading at the very time counts on both sides
    block = Window.partitionBy(key, "_block")
    for side, order in (("a", F.col("time").asc()), ("b", F.col("time").desc())):
        both = both.select("*", *[F.last(f"_r{i}", ignorenulls=True).over(block.orderBy(order)).alias(f"_{side}{i}") for i in range(len(fields))])
    nearest = [
        F.expr(
            f"CASE WHEN time - _a{i}.time <= coalesce(_b{i}.time - time, {within_ns} + 1) AND time - _a{i}.time <= {within_ns} THEN _a{i}.value"
            f" WHEN _b{i}.time - time <= {within_ns} THEN _b{i}.value END AS {q(f)}"
        )
        for i, f in enumerate(fields)
    ]
    return both.where("_row IS NOT NULL").select(*[F.col("_row").getField(c).alias(c) for c in points.columns], *nearest)
