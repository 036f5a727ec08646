"""Column expressions shared by every job.  All are JVM-side Spark expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

NS_PER_SECOND = 1_000_000_000
NS_PER_MICRO = 1_000

# Id tags that name an experiment, newest first.
ID_TAGS = ("ExecutionId", "ExperimentId")


def q(name: str) -> str:
    """Quote a column name for Spark SQL (names may hold spaces, dots and brackets)."""
    return "`" + name.replace("`", "``") + "`"


def col(name: str) -> Column:
    return F.col(q(name))


def experiment_id(df: DataFrame) -> Column:
    """The experiment of a point: ExecutionId, else ExperimentId (those present).

    A table without id tags that already carries ``experiment_id`` keeps it.
    """
    tags = [col(t) for t in ID_TAGS if t in df.columns]
    if not tags and "experiment_id" in df.columns:
        return col("experiment_id")
    if not tags:
        raise ValueError("table has no experiment id tag")
    return F.coalesce(*tags) if len(tags) > 1 else tags[0]


def with_experiment_id(df: DataFrame, name: str = "experiment_id") -> DataFrame:
    """Add the experiment id and drop points that carry no id."""
    return df.withColumn(name, experiment_id(df)).filter(F.col(name).isNotNull())


def nan_to_null(c: Column) -> Column:
    """NaN becomes NULL; Spark orders NaN above every number and lets it poison averages."""
    return F.nanvl(c.cast(T.DoubleType()), F.lit(None).cast(T.DoubleType()))


def finite_or_null(c: Column) -> Column:
    """NaN and infinities become NULL."""
    d = c.cast(T.DoubleType())
    return F.when(F.isnan(d) | (F.abs(d) == F.lit(float("inf"))), F.lit(None).cast(T.DoubleType())).otherwise(d)


def floor_multiple(name: str, step: int) -> Column:
    """Largest multiple of ``step`` not above the BIGINT column ``name`` (exact integer math)."""
    c = q(name)
    return F.expr(f"{c} - pmod({c}, {int(step)})")


def ns_to_timestamp(name: str) -> Column:
    """Epoch nanoseconds to a TIMESTAMP, truncated (floored) to microseconds, exactly."""
    c = q(name)
    return F.expr(f"timestamp_micros(({c} - pmod({c}, {NS_PER_MICRO})) div {NS_PER_MICRO})")


def bucket_start(name: str, width_seconds: float = 1.0) -> Column:
    """Start of the epoch-aligned bucket (closed on the left) holding a nanosecond time."""
    step = int(round(width_seconds * NS_PER_SECOND))
    if step <= 0 or step % NS_PER_MICRO:
        raise ValueError("bucket width must be a positive whole number of microseconds")
    c = q(name)
    return F.expr(f"timestamp_micros(({c} - pmod({c}, {step})) div {NS_PER_MICRO})")


def timestamp_to_micros(c: Column) -> Column:
    return F.unix_micros(c)


def numeric_columns(df: DataFrame, exclude: tuple[str, ...] | list[str] = ()) -> list[str]:
    """Names of numeric and boolean columns not in ``exclude``, in schema order."""
    keep = (T.NumericType, T.BooleanType)
    return [f.name for f in df.schema.fields if isinstance(f.dataType, keep) and f.name not in exclude]


def as_double(name: str, dtype: T.DataType) -> Column:
    """A field as DOUBLE for averaging: booleans as 0/1, NaN as NULL."""
    c = col(name)
    if isinstance(dtype, T.BooleanType):
        c = c.cast(T.IntegerType())
    return nan_to_null(c)


# A deviation below this share of the mean's magnitude is a rounding residue:
# merged partial moments of a constant column are not always exactly zero.
CONSTANT_SPREAD = 1e-12


def varies(deviation: Column, mean: Column) -> Column:
    """True when a deviation is a real spread rather than rounding noise around ``mean``."""
    return deviation > F.lit(CONSTANT_SPREAD) * F.abs(mean)
