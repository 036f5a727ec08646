"""The corpus tables and intermediate tables on the session's shared storage."""

from __future__ import annotations

import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.session import scratch_dir

#: A word is a run of anything but the space and the ASCII controls from tab to carriage return.
WORD = r"[^\x20\x09-\x0D]+"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def documents(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "documents")


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written once to the shared checkpoint folder and read back.

    Cuts the lineage, so that a lost executor costs a reread and not a rerun.
    Every call writes to a new folder; the checkpoint folder's own retention
    removes it after the application.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark)}/{name}-{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def fresh_name(df: DataFrame, stem: str) -> str:
    """A column name that ``df`` does not use yet, so that working columns never clash."""
    taken = {c.lower() for c in df.columns}
    name = stem
    while name.lower() in taken:
        name = f"_{name}"
    return name


def crc_fold(id_column: str, folds: int) -> Column:
    """Fold of a row, from the CRC-32 of its id written as text."""
    return F.crc32(F.col(id_column).cast("string").cast("binary")) % folds
