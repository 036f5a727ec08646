"""Global order without a single sorting task: ranges, running totals and row numbers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpilens.llm.tables import stored


def range_starts(df: DataFrame, key: str, ranges: int) -> list[int]:
    """First keys of at most ``ranges`` consecutive key ranges holding about equally many rows.

    Every start is a key that occurs, the smallest one included.  At most
    ``ranges`` numbers reach the driver.
    """
    shares = [i / ranges for i in range(1, ranges)]
    row = df.agg(
        F.min(key).alias("least"),
        F.percentile_approx(key, shares, max(10_000, 20 * ranges)).alias("cuts") if shares else F.lit(None).alias("cuts"),
    ).first()
    if row is None or row["least"] is None:
        return []
    return sorted({row["least"], *(row["cuts"] or [])})


def range_number(key: Column, starts: list[int]) -> Column:
    """Index of the range that holds ``key``, by binary search; 0 for keys below every start and for null."""
    bounds = F.lit(starts)
    steps = [1 << i for i in reversed(range(len(starts).bit_length()))]
    found = F.aggregate(
        F.lit(steps),
        F.lit(0),
        lambda at, step: F.when((at + step <= len(starts)) & (F.get(bounds, at + step - 1) <= key), at + step).otherwise(at),
    )
    return F.greatest(found - 1, F.lit(0))


def running_total(df: DataFrame, groups: list[str], order: list[str], value: str, out: str, name: str) -> DataFrame:
    """Adds ``out``: the sum of ``value`` over all earlier rows of the same group, in ``order``.

    Rows are range-sorted by group and order, so one large group spreads over
    many partitions.  Each partition's totals give the later ones their
    offsets; only then are the rows of one partition summed in order.  ``order``
    must leave no ties for the totals to be repeatable.
    """
    ranged = df.repartitionByRange(*groups, *order).withColumn("_part", F.spark_partition_id())
    ranged = stored(ranged, name)
    totals = ranged.groupBy(*groups, "_part").agg(F.sum(value).alias("_total"))
    before = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(
        *(F.col(g).alias(f"_group{i}") for i, g in enumerate(groups)),
        F.col("_part").alias("_at"),
        F.coalesce(F.sum("_total").over(before), F.lit(0)).alias("_offset"),
    )
    same = F.col("_part") == F.col("_at")
    for i, g in enumerate(groups):
        same &= F.col(g).eqNullSafe(F.col(f"_group{i}"))
    within = Window.partitionBy(*groups, "_part").orderBy(*order).rowsBetween(Window.unboundedPreceding, -1)
    return (
        ranged.withColumn("_within", F.coalesce(F.sum(value).over(within), F.lit(0)))
        .join(offsets, same)
        .withColumn(out, F.col("_offset") + F.col("_within"))
        .drop("_part", "_at", "_offset", "_within", *(f"_group{i}" for i in range(len(groups))))
    )
