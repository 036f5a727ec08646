"""Preparing a training corpus: the stages that turn stored documents into packed batches.

Every stage takes ``(spark, docs, root)`` and returns a table; its output is
written before the next stage reads it, so a lost executor costs no more than
the stage it was working on.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kpilens.llm import minhash, mixing, packing, secrets, toxicity
from kpilens.llm.tables import documents, stored


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leaves out documents whose lexicon score marks them as toxic."""
    return toxicity.drop_toxic_documents(spark, docs, root)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keeps one document of each group of near copies."""
    return minhash.drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replaces passwords, keys and tokens by a mark."""
    return secrets.redact(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Lifts small sources over their natural share and holds back large ones."""
    return mixing.mix_documents(docs)


def pack_batches(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Assigns every piece of every document to a batch of similar lengths."""
    return packing.pack_documents(docs)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("secrets", redact_secrets),
    ("mixing", mix_sources),
    ("packing", pack_batches),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = documents(spark, root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, root), f"corpus-{name}")
    return docs
