"""Mixing sources to target weights.

Each source gets a budget of words.  Its documents are put in a random but
repeatable order by a hash key, range-sorted, and numbered by a distributed
running total of their sizes; the mix takes every document that lies before the
budget and cuts the one it ends in.  A source smaller than its budget is taken
again from the start, up to ``max_epochs`` times.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.ordering import running_total
from kpilens.llm.tables import WORD, documents, stored

MAX_EPOCHS = 3
_SPACE_CLASS = r"[\x20\x09-\x0D]"


def word_count(text: Column) -> Column:
    return F.coalesce(F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long")


def capped_shares(sources: DataFrame, total: int, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """Adds ``target``: ``total`` words shared by ``weight``, none above ``max_epochs`` times ``source_size``.

    What capped sources leave over is shared among the others by weight until
    no share exceeds its cap.  Only sums reach the driver, so there may be any
    number of sources.
    """
    cap = F.col("source_size") * F.lit(float(max_epochs))
    rate, capped = 0.0, -1
    while True:
        full = (cap <= F.col("weight") * F.lit(rate)) if capped >= 0 else F.lit(False)
        row = sources.agg(
            F.count_if(full).alias("n"),
            F.coalesce(F.sum(F.when(full, cap)), F.lit(0.0)).alias("spent"),
            F.coalesce(F.sum(F.when(~full, F.col("weight"))), F.lit(0.0)).alias("weight"),
        ).first()
        if row["n"] == capped or not row["weight"]:
            break
        capped, rate = row["n"], (total - row["spent"]) / row["weight"]
    return sources.withColumn("target", F.least(cap, F.col("weight") * F.lit(rate)).cast("double"))


def cyclic_weights(sources: DataFrame, weights: tuple[float, ...] = (5.0, 2.0, 1.0)) -> DataFrame:
    """Adds ``weight``: the given weights in turn over the sources by code point, null last."""
    keyed = sources.withColumns({"_last": F.col("source").isNull(), "_one": F.lit(1)})
    placed = running_total(keyed, [], ["_last", "source"], "_one", "_place", "source-order")
    turn = F.element_at(F.array(*map(F.lit, weights)), (F.col("_place") % len(weights) + 1).cast("int"))
    return placed.withColumn("weight", turn).drop("_last", "_one", "_place")


def mix_plan(sizes: DataFrame, weigh=cyclic_weights, max_epochs: float = MAX_EPOCHS, seed: int = 17) -> DataFrame:
    """How many words the mix takes of each document.

    ``sizes`` has ``doc_id``, ``source`` and ``size``; ``weigh`` adds a ``weight``
    to a table of sources with their ``source_size``.  Returns ``sizes`` with
    ``source_size``, ``target``, ``taken`` and the whole ``epochs`` taken.  A null
    source is a source of its own; empty documents are taken with 0 words.
    """
    sources = stored(sizes.groupBy("source").agg(F.sum("size").alias("source_size")), "source-sizes")
    total = sources.agg(F.sum("source_size")).first()[0] or 0
    budgets = stored(capped_shares(weigh(sources), total, max_epochs), "source-budgets")
    keyed = sizes.withColumn("_key", F.xxhash64(F.col("doc_id"), F.lit(seed)))
    placed = running_total(keyed, ["source"], ["_key", "doc_id", "size"], "size", "_before", "mix-order").drop("_key")
    budget = F.round("target").cast("long")
    whole = F.when(F.col("source_size") > 0, F.floor(budget / F.col("source_size"))).otherwise(0)
    rest = budget - F.col("epochs") * F.col("source_size") - F.col("_before")
    budgets = budgets.select(F.col("source").alias("_source"), "source_size", "target")
    return (
        placed.join(budgets, F.col("source").eqNullSafe(F.col("_source")))
        .withColumn("epochs", whole.cast("long"))
        .withColumn("taken", F.col("epochs") * F.col("size") + F.greatest(F.lit(0), F.least(F.col("size"), rest)))
        .drop("_before", "_source")
    )


def first_words(text: Column, n: Column) -> Column:
    """``text`` up to the end of its ``n``-th word and the space after it."""
    pieces = F.split(text, f"(?<={_SPACE_CLASS})(?=[^\\x20\\x09-\\x0D])")
    lead = F.when(text.rlike(f"^{_SPACE_CLASS}"), 1).otherwise(0)
    return F.array_join(F.slice(pieces, F.lit(1), (n + lead).cast("int")), "")


def tempered_weights(sources: DataFrame, power: float = 0.7) -> DataFrame:
    """Adds ``weight``: the source's size to ``power``, which lifts small sources over their natural share."""
    return sources.withColumn("weight", F.pow(F.col("source_size").cast("double"), F.lit(power)))


def mix_documents(docs: DataFrame, weigh=tempered_weights, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """The mixed corpus: documents repeated for every epoch taken, the last one of a source cut to fit.

    Keeps the columns of ``docs``; ``n_chars`` follows the text where it is cut.
    Documents without words stay once; rows that share an id are taken as often as the largest of them.
    """
    sizes = docs.select("doc_id", "source", word_count(F.col("text")).alias("size"))
    plan = mix_plan(sizes, weigh, max_epochs).groupBy("doc_id").agg(
        F.max("size").alias("_size"), F.max("taken").alias("_taken")
    )
    # the row stays whole in one column, so that no column of ``docs`` can clash with those of the plan
    whole, text = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row")), F.col("row.text")
    joined = whole.join(plan, F.col("row.doc_id").eqNullSafe(F.col("doc_id")))
    copies = F.when(F.col("_size") > 0, F.ceil(F.col("_taken") / F.col("_size"))).otherwise(1).cast("int")
    rows = joined.withColumn("_copies", copies).where("_copies > 0")
    rows = rows.withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_copies"))))
    part = F.col("_taken") - (F.col("_copy") - 1) * F.col("_size")
    rows = rows.withColumn("_text", F.when(part < F.col("_size"), first_words(text, part)).otherwise(text))
    out = {"text": F.col("_text")}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(part < F.col("_size"), F.char_length("_text").cast("long")).otherwise(F.col("row.n_chars"))
    return rows.select(*(out.get(c, F.col("row").getField(c)).alias(c) for c in docs.columns))


def mix_sources(spark: SparkSession, root: str) -> DataFrame:
    """Words that a mix of all documents takes of each one, with sources weighed 5, 2, 1 in turn."""
    sizes = documents(spark, root).select("doc_id", "source", word_count(F.col("text")).alias("size"))
    return mix_plan(stored(sizes, "document-sizes")).select("doc_id", "size", "source_size", "target", "taken", "source", "epochs")
