"""Exact duplicates of documents, with the most frequent texts settled before the shuffle.

Texts are compared by the SHA-256 digest of their normalised form.  Misra-Gries
counters name every digest that could make up more than ``SHARE`` of all rows;
one exact count of just those gives their winners, at most ``1 / SHARE`` rows,
which are broadcast.  Rows of frequent texts are settled by that broadcast where
they lie.  Only the others are shuffled, so no task receives a larger group than
``SHARE`` of the rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpilens.llm.tables import documents, fresh_name, stored

#: Share of all rows from which on a text counts as frequent.
SHARE = 1e-4


def normalised(text: Column) -> Column:
    """``text`` with every run of spaces and ASCII white space as one space; null is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), r"[\x20\x09-\x0D]+", " ")


def exact_duplicates(docs: DataFrame, share: float = SHARE) -> DataFrame:
    """For every row of ``docs`` the row that stays in its place.

    Returns ``doc_id``, ``keep_id`` (the smallest id among equal texts),
    ``group_size`` (rows with that text), ``kept`` and ``text_sha256``.  A null
    text equals the empty one.  Rows without an id count in ``group_size`` and
    never stay; where no row of a group has an id, ``keep_id`` is null.  Rows that
    repeat an id and a text are all marked alike.
    """
    digests = docs.select("doc_id", F.unhex(F.sha2(normalised(F.col("text")), 256)).alias("digest"))
    digests = stored(digests, "digests").select("doc_id", F.lower(F.hex("digest")).alias("text_sha256"))
    frequent = digests.freqItems(["text_sha256"], share).select(F.explode("text_sha256_freqItems").alias("text_sha256"))
    size = [F.min("doc_id").alias("keep_id"), F.count("*").alias("group_size")]
    winners = digests.join(F.broadcast(frequent), "text_sha256").groupBy("text_sha256").agg(*size)
    winners = stored(winners, "frequent-texts")

    rows = digests.join(F.broadcast(winners), "text_sha256", "left")
    same = Window.partitionBy("text_sha256")
    others = rows.where("group_size is null").select("text_sha256", "doc_id", F.min("doc_id").over(same).alias("keep_id"), F.count("*").over(same).alias("group_size"))
    settled = rows.where("group_size is not null").unionByName(others)
    kept = F.coalesce(F.col("doc_id") == F.col("keep_id"), F.lit(False))
    return settled.select("doc_id", "keep_id", "group_size", kept.alias("kept"), "text_sha256")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` without the rows whose text a row with a smaller id has as well; rows without an id stay."""
    gone = fresh_name(docs, "gone")
    dropped = exact_duplicates(docs).where("not kept and doc_id is not null").select(F.col("doc_id").alias(gone))
    return docs.join(dropped, F.col("doc_id") == F.col(gone), "left_anti")


def find_exact_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents whose texts differ in white space at most."""
    return exact_duplicates(documents(spark, root))
