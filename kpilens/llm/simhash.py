"""SimHash fingerprints of documents, and search within a Hamming radius.

Every term of a text has a hash; each bit of the fingerprint is the sign of a
vote in which a term's weight counts for or against it.  Similar texts differ in
few bits.  To find all fingerprints within a radius of ``r`` bits, the bits are cut into
more than ``r / 2`` blocks: two such fingerprints differ by at most one bit in at
least one block.  One table per block, keyed by it, is asked for the block itself
and for all values one bit away, and so gives every match.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.ordering import range_number, range_starts
from kpilens.llm.tables import documents, stored
from kpilens.llm.textkernel import Words, mixed, slices, text_bytes

BITS = 128
#: Finds 98 % of texts with one word in a hundred changed, and 99 % of those with a single changed word; unrelated
#: texts are 44 bits or more apart (measured on 2,500 texts of 50 words or more).
RADIUS = 13
#: Documents that one range of consecutive ids holds about, and the most ranges.
RANGE_ROWS, MOST_RANGES = 5000, 50_000


def fingerprints(column: pa.Array) -> np.ndarray:
    """128-bit fingerprints, as 16 bytes each, of the texts in ``column``.

    Terms are pairs of words in a row, regardless of the case of A-Z; a text of
    one word has that word.  A term that occurs n times weighs 1 + log2(n).  Texts
    without words have a fingerprint of zeros.
    """
    out = np.zeros((len(column), BITS // 8), np.uint8)
    for first, last in slices(column):
        hashes, at = Words(*text_bytes(column.slice(first, last - first)), fold_case=True).shingles(2)
        for i, (a, b) in enumerate(zip(at[:-1], at[1:]), first):
            if a == b:
                continue
            terms = np.sort(hashes[a:b])
            new = np.flatnonzero(np.concatenate([[True], terms[1:] != terms[:-1]]))
            weight = (1 + np.log2(np.diff(np.append(new, len(terms))))).astype(np.float32)
            terms = terms[new]
            for half, part in enumerate((terms, mixed(terms + np.uint64(0x9E3779B97F4A7C15)))):
                votes = np.zeros(64, np.float32)
                for k in range(0, len(part), 1 << 14):
                    bits = np.unpackbits(part[k : k + (1 << 14)].view(np.uint8).reshape(-1, 8), axis=1)
                    votes += weight[k : k + (1 << 14)] @ bits.astype(np.float32)
                out[i, 8 * half : 8 * half + 8] = np.packbits(2 * votes > weight.sum())
    return out


def likeness(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Share of equal bits, from 0 to 1."""
    return 1 - np.unpackbits(one ^ other, axis=1).sum(1) / BITS


def in_ranges(docs: DataFrame, rows: int) -> DataFrame:
    """``docs`` in partitions of whole ranges of ids, sorted by ``_range``, ``_after`` and ``doc_id``.

    Behind each range follows, marked by ``_after``, the document that comes next;
    the very first document follows the last.
    """
    starts = range_starts(docs, "doc_id", min(MOST_RANGES, max(1, rows // RANGE_ROWS)))
    number = range_number(F.col("doc_id"), starts)
    places = F.array(F.struct(number.alias("range"), F.lit(0).alias("after")))
    before = F.struct(F.when(number == 0, len(starts) - 1).otherwise(number - 1).alias("range"), F.lit(1).alias("after"))
    copied = F.when(F.get(F.lit(starts or [0]), number) == F.col("doc_id"), F.concat(places, F.array(before))).otherwise(places)
    spread = docs.select("doc_id", "text", F.explode(copied).alias("_at")).select("doc_id", "text", F.col("_at.range").alias("_range"), F.col("_at.after").alias("_after"))
    return spread.repartition("_range").sortWithinPartitions("_range", "_after", "doc_id")


_FIELDS = "doc_id long, n_chars long, edited_sha256 string, fingerprint string, edited_fingerprint string, near_edited double, near_next double"


def _with_next(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compares each document with its edited text and the next document."""
    held: list[tuple] = []

    def compared(rows: list[tuple]) -> pa.RecordBatch:
        # rows of a range follow each other; the one after a range belongs to no pair of its own
        pairs = [(a, b) for a, b in zip(rows[:-1], rows[1:]) if not a[3]]
        own = fingerprints(pa.array([r[1] for r in rows], pa.large_string()))
        at = np.array([i for i, r in enumerate(rows[:-1]) if not r[3]], np.int64)
        edited = [a[1][: len(a[1]) - len(a[1]) // 2] + b[1][: len(a[1]) // 2] for a, b in pairs]
        changed = fingerprints(pa.array(edited, pa.large_string()))
        return pa.record_batch(
            [
                pa.array([a[0] for a, _ in pairs], pa.int64()),
                pa.array([len(a[1]) for a, _ in pairs], pa.int64()),
                pa.array([hashlib.sha256(t.encode()).hexdigest() for t in edited], pa.string()),
                pa.array([own[i].tobytes().hex() for i in at], pa.string()),
                pa.array([f.tobytes().hex() for f in changed], pa.string()),
                likeness(own[at], changed),
                likeness(own[at], own[at + 1]),
            ],
            [f.split()[0] for f in _FIELDS.split(", ")],
        )

    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            rows = held + [(i, t or "", r, a) for i, t, r, a in zip(*(part.column(c).to_pylist() for c in range(4)))]
            yield compared(rows)
            held = rows[-1:]


def fingerprint_documents(docs: DataFrame) -> DataFrame:
    """Fingerprint of every document, and how near it is to an edit of itself and to the next document.

    The edit replaces the second half of a text by the start of the next one, in
    the order of ids; both likenesses show how well fingerprints separate
    related from unrelated texts.  A null text counts as empty.  Ids must be
    unique and not null.
    """
    return in_ranges(docs, docs.count()).mapInArrow(_with_next, _FIELDS)


def _half(fingerprint: Column, i: int) -> Column:
    """The first or second 64 bits of a fingerprint in hexadecimal, as a signed number."""
    return F.conv(F.substr(fingerprint, F.lit(16 * i + 1), F.lit(16)), 16, -10).cast("long")


def _block(high: Column, low: Column, start: int, end: int) -> Column:
    """Bits ``start`` to ``end`` of a fingerprint given as two halves."""
    if end <= 64:
        bits = F.shiftrightunsigned(high, 64 - end)
    elif start >= 64:
        bits = F.shiftrightunsigned(low, 128 - end)
    else:
        bits = F.shiftleft(high, end - 64).bitwiseOR(F.shiftrightunsigned(low, 128 - end))
    return bits.bitwiseAND(F.lit((1 << (end - start)) - 1))


def within_radius(queries: DataFrame, corpus: DataFrame, radius: int = RADIUS) -> DataFrame:
    """All pairs ``(query, match)`` of distinct fingerprints at most ``radius`` bits apart.

    Both tables have a column ``fingerprint`` of distinct values.  Every pair is
    found, once, by the first block in which the two differ by at most one bit.
    """
    # blocks of at most 32 bits leave room for their number in the key
    n = max(4, radius // 2 + 1)
    cuts = [BITS * i // n for i in range(n + 1)]
    blocks = list(zip(cuts[:-1], cuts[1:]))

    def table(df: DataFrame, name: str, flips: bool) -> DataFrame:
        halves = df.select(_half(F.col("fingerprint"), 0).alias(f"{name}_high"), _half(F.col("fingerprint"), 1).alias(f"{name}_low"))
        high, low = F.col(f"{name}_high"), F.col(f"{name}_low")
        keys = []
        for i, (start, end) in enumerate(blocks):
            key = _block(high, low, start, end).bitwiseOR(F.lit(i << 32))
            changes = [0, *(1 << k for k in range(end - start))] if flips else [0]
            keys += [key.bitwiseXOR(F.lit(change)) for change in changes]
        return halves.select(high, low, F.explode(F.array(*keys)).alias("_key"))

    high = F.col("query_high").bitwiseXOR(F.col("match_high"))
    low = F.col("query_low").bitwiseXOR(F.col("match_low"))
    # a query has more than a hundred keys, which size estimates leave out: broadcast, they could fill the driver
    near = table(queries, "query", True).join(table(corpus, "match", False).hint("merge"), "_key").where(F.bit_count(high) + F.bit_count(low) <= radius)
    first = F.lit(True)
    for i, (start, end) in enumerate(blocks[:-1]):
        first &= (F.shiftright("_key", 32) <= i) | (F.bit_count(_block(high, low, start, end)) > 1)
    written = [F.lower(F.concat(*(F.lpad(F.hex(f"{name}_{half}"), 16, "0") for half in ("high", "low")))).alias(name) for name in ("query", "match")]
    return near.where(first).select(*written)


def compare_fingerprints(spark: SparkSession, root: str) -> DataFrame:
    """Fingerprints of all stored documents.

    For every twentieth id, ``n_near`` counts the documents whose fingerprint is
    within the radius, itself included; it is null for the others.
    """
    found = stored(fingerprint_documents(documents(spark, root)), "fingerprints")
    counts = stored(found.groupBy("fingerprint").agg(F.count("*").alias("n")), "distinct-fingerprints")
    asked = found.where("doc_id % 20 = 0").select("fingerprint").distinct()
    near = within_radius(asked, counts.select("fingerprint")).join(counts, F.col("match") == F.col("fingerprint"))
    near = near.groupBy("query").agg(F.sum("n").alias("_n"))
    return found.join(near, F.col("fingerprint") == F.col("query"), "left").select(
        *found.columns, F.when(F.col("doc_id") % 20 == 0, F.col("_n")).alias("n_near")
    )
