"""Batches of similar length with the least padding.

Lengths are token ids of a public byte-level BPE, the ones that token files hold.
Texts longer than the context are cut into pieces that fit.  The histogram of
piece lengths, which has at most ``context`` bars, goes to the driver; dynamic
programming picks the bucket lengths that waste the fewest padding tokens.
Inside a bucket, pieces in random order fill batches of a fixed token budget.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.ordering import running_total
from kpilens.llm.tables import documents, stored
from kpilens.llm.textkernel import slices
from kpilens.llm.tokens import TokenCounter, tokenizer_file

CONTEXT = 2048
BUCKETS = 16
BATCH_TOKENS = 65_536


def bucket_lengths(counts: dict[int, int], buckets: int) -> list[int]:
    """Padded lengths of at most ``buckets`` buckets that minimise all padding for these length counts."""
    lengths = np.array(sorted(counts), np.int64)
    if not len(lengths):
        return []
    n = np.array([counts[int(k)] for k in lengths], np.float64)
    number = np.concatenate([[0], np.cumsum(n)])
    tokens = np.concatenate([[0], np.cumsum(n * lengths)])
    m = len(lengths)
    best = np.full(m + 1, np.inf)
    best[0] = 0
    choices = []
    for _ in range(min(buckets, m)):
        chosen, after = np.zeros(m + 1, np.int64), np.full(m + 1, np.inf)
        after[0] = 0
        for j in range(1, m + 1):
            cost = best[:j] + (number[j] - number[:j]) * lengths[j - 1] - (tokens[j] - tokens[:j])
            chosen[j] = np.argmin(cost)
            after[j] = cost[chosen[j]]
        best = after
        choices.append(chosen)
    ends, at = [], m
    for chosen in reversed(choices):
        if at == 0:
            break
        ends.append(int(lengths[at - 1]))
        at = int(chosen[at])
    return ends[::-1]


def pack(sizes: DataFrame, context: int = CONTEXT, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 29) -> DataFrame:
    """Batch of every piece of every document.

    ``sizes`` has ``doc_id`` and ``n_tokens``.  Returns a row per piece:
    ``doc_id``, ``piece`` (from 0), ``start`` (its first token), ``length``,
    ``padded_length`` (the bucket), ``batch`` (numbered inside the bucket) and
    ``slot`` (place in the batch).  A document without tokens has one piece of
    length 0, so that no document is lost; null counts as no tokens.
    """
    n = F.greatest(F.coalesce("n_tokens", F.lit(0)), F.lit(0))
    pieces = sizes.select(
        "doc_id", n.alias("_n"), F.explode(F.sequence(F.lit(0).cast("long"), F.greatest(F.ceil(n / context) - 1, F.lit(0)))).alias("piece")
    ).select(
        "doc_id", "piece", (F.col("piece") * context).alias("start"), F.least(F.lit(context), F.col("_n") - F.col("piece") * context).cast("int").alias("length")
    )
    return place_pieces(stored(pieces, "pieces"), "doc_id", buckets, batch_tokens, seed)


def place_pieces(pieces: DataFrame, row: str, buckets: int = BUCKETS, batch_tokens: int = BATCH_TOKENS, seed: int = 29) -> DataFrame:
    """``pieces`` with ``padded_length``, ``batch`` and ``slot``, in an order drawn from ``row`` and ``piece``.

    ``pieces`` is a stored table with ``length``, in which ``row`` and ``piece`` name a piece.
    """
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    ends = bucket_lengths(counts, buckets) or [0]
    padded = F.element_at(F.filter(F.lit(ends), lambda e: e >= F.col("length")), 1)
    keyed = pieces.withColumns({"padded_length": padded, "_key": F.xxhash64(row, "piece", F.lit(seed)), "_one": F.lit(1)})
    placed = running_total(keyed, ["padded_length"], ["_key", row, "piece"], "_one", "_place", "bucket-order")
    rows = F.greatest(F.lit(1), F.floor(F.lit(batch_tokens) / F.greatest(F.col("padded_length"), F.lit(1)))).cast("long")
    return placed.select(
        *pieces.columns, "padded_length",
        F.floor(F.col("_place") / rows).cast("long").alias("batch"), (F.col("_place") % rows).cast("int").alias("slot"),
    )


def token_counts(docs: DataFrame, folder: str | None = None) -> DataFrame:
    """``doc_id`` and ``n_tokens`` of every text; null has none.  ``folder`` holds the tokenizer, by default TOKENIZER_DIR."""
    files = [tokenizer_file(f"byte_bpe_50k.{kind}", folder) for kind in ("json", "tiktoken")]

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*files)
        for batch in batches:
            sizes = pa.array((counter(text.as_py() or "") for text in batch.column(1)), pa.int64())
            yield pa.record_batch([batch.column(0), sizes], ["doc_id", "n_tokens"])

    return docs.select("doc_id", "text").mapInArrow(count, f"doc_id {dict(docs.dtypes)['doc_id']}, n_tokens long")


def token_pieces(docs: DataFrame, context: int = CONTEXT, folder: str | None = None) -> DataFrame:
    """Token ids of every text, cut into pieces of at most ``context``.

    ``row`` numbers the rows of ``docs``, so that pieces of repeated documents can be
    told apart.  A text without tokens, or null, has one empty piece.
    """
    files = [tokenizer_file(f"byte_bpe_50k.{kind}", folder) for kind in ("json", "tiktoken")]
    names = ["row", "doc_id", "piece", "start", "length", "tokens"]

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = TokenCounter(*files)
        for batch in batches:
            for first, last in slices(batch.column(2)):
                part = batch.slice(first, last - first)
                ids = [counter.ids(text or "") for text in part.column(2).to_pylist()]
                sizes = np.array([len(i) for i in ids], np.int64)
                pieces = np.maximum(-(-sizes // context), 1)
                owner = np.repeat(np.arange(len(ids)), pieces)
                piece = np.arange(len(owner)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                length = np.minimum(sizes[owner] - piece * context, context).astype(np.int32)
                ends = pa.array(np.concatenate([[0], np.cumsum(length)]), pa.int32())
                tokens = pa.ListArray.from_arrays(ends, pa.array(np.concatenate(ids).astype(np.int32)))
                yield pa.record_batch([part.column(0).take(owner), part.column(1).take(owner), piece, piece * context, length, tokens], names)

    numbered = docs.select(F.monotonically_increasing_id().alias("row"), "doc_id", "text")
    return numbered.mapInArrow(cut, f"row long, doc_id {dict(docs.dtypes)['doc_id']}, piece long, start long, length int, tokens array<int>")


def pack_documents(docs: DataFrame) -> DataFrame:
    """Batches with the token ids of every document of ``docs``, repeated ones in places of their own.

    Places are found from the lengths alone; the token ids move once, to meet them.
    """
    pieces = stored(token_pieces(docs), "pieces")
    places = place_pieces(pieces.select("row", "piece", "length"), "row").drop("length")
    return pieces.join(places, ["row", "piece"]).select(*pieces.columns, "padded_length", "batch", "slot")


def pack_length_buckets(spark: SparkSession, root: str) -> DataFrame:
    """Length buckets and token-budget batches for all stored documents, a row per piece of a document."""
    return pack(token_counts(documents(spark, root)))
