"""Token ids as compact files: canonical, length-limited Huffman codes from global counts.

A file row is a block of consecutive documents in ascending id order and can be
read on its own.  It holds each document's id, number of tokens and size, the coded
bits (every document starts on a byte), and the bit offset of every
``CHECKPOINT``-th token.  Decoding runs from all checkpoints at once, one table
look-up per token.  The code table is stored beside the blocks.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpilens.llm.tables import documents
from kpilens.llm.tokens import TextEncoder, tokenizer_file
from kpilens.session import scratch_dir

LONGEST_CODE = 20
CHECKPOINT = 128
BLOCK_TOKENS = 1 << 18
_PART_TOKENS = 1 << 20

_BLOCKS = "part int, block int, before long, n_tokens long, doc_ids array<long>, lengths array<long>, sizes array<long>, bits binary, checkpoints binary"


def code_lengths(counts: np.ndarray, longest: int = LONGEST_CODE) -> np.ndarray:
    """Bits of each symbol's code, at most ``longest``, for the least total size; 0 for unused symbols.

    Package-merge: pairs of the cheapest items of one level compete with single
    symbols on the next.  Tracing back how many symbols were chosen on each level
    gives the lengths.
    """
    used = np.flatnonzero(counts)
    lengths = np.zeros(len(counts), np.int64)
    if len(used) < 2:
        lengths[used] = 1
        return lengths
    longest = max(longest, int(len(used) - 1).bit_length())
    used = used[np.argsort(counts[used], kind="stable")]
    single = counts[used].astype(np.float64)
    items, levels = single, [np.ones(len(single), bool)]
    for _ in range(longest - 1):
        pairs = items[: len(items) // 2 * 2].reshape(-1, 2).sum(1)
        both = np.concatenate([single, pairs])
        order = np.argsort(both, kind="stable")
        items = both[order]
        levels.append(order < len(single))
    take = 2 * len(used) - 2
    for alone in reversed(levels):
        symbols = int(alone[:take].sum())
        lengths[used[:symbols]] += 1
        take = 2 * (take - symbols)
    return lengths


class Code:
    """Canonical code: shorter codes first, equal lengths by symbol."""

    def __init__(self, lengths: np.ndarray):
        self.length = lengths.astype(np.int64)
        self.width = int(self.length.max(initial=1))
        order = np.lexsort((np.arange(len(lengths)), self.length))
        order = order[self.length[order] > 0]
        share = 1 << (self.width - self.length[order])
        first = np.cumsum(share) - share
        self.code = np.zeros(len(lengths), np.uint64)
        self.code[order] = first >> (self.width - self.length[order])
        rest = (1 << self.width) - int(share.sum())
        self.symbol = np.concatenate([np.repeat(order, share), np.zeros(rest, np.int64)]).astype(np.uint32)
        self.step = np.concatenate([np.repeat(self.length[order], share), np.ones(rest, np.int64)])

    def encode(self, ids: np.ndarray, counts: np.ndarray) -> tuple[bytes, np.ndarray, np.ndarray]:
        """Bits of several documents, the byte where each starts, and each token's bit offset in its document."""
        length = self.length[ids]
        total = np.concatenate([[0], np.cumsum(length)])
        at = np.concatenate([[0], np.cumsum(counts)])
        size = (total[at[1:]] - total[at[:-1]] + 7) // 8
        start = np.concatenate([[0], np.cumsum(size)])
        offset = total[:-1] - np.repeat(total[at[:-1]], counts)
        place = offset + np.repeat(start[:-1] * 8, counts)
        value = self.code[ids] << (64 - (place & 31) - length).astype(np.uint64)
        word, n = place >> 5, int(start[-1]) // 4 + 2
        sums = np.bincount(word, (value >> np.uint64(32)).astype(np.float64), n) + np.bincount(word + 1, (value & np.uint64(0xFFFFFFFF)).astype(np.float64), n)
        return sums.astype(">u4").tobytes()[: int(start[-1])], start, offset

    def decode(self, bits: bytes, starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
        """Tokens of consecutive stretches, each from its bit offset, all stretches side by side."""
        words = np.frombuffer(bits + bytes(12 - len(bits) % 4), ">u4").astype(np.uint64)
        out = np.empty(int(counts.sum()), np.uint32)
        to = np.cumsum(counts) - counts
        order = np.argsort(-counts, kind="stable")
        place, to, sorted_counts = starts[order].astype(np.int64), to[order], counts[order]
        for i in range(int(counts.max(initial=0))):
            n = int(np.searchsorted(-sorted_counts, -i, "left"))
            place, to = place[:n], to[:n]
            word = place >> 5
            seen = ((words[word] << np.uint64(32)) | words[word + 1]) << (place & 31).astype(np.uint64)
            at = seen >> np.uint64(64 - self.width)
            out[to + i] = self.symbol[at]
            place = place + self.step[at]
        return out


@lru_cache(1)
def _encoder(path: str) -> TextEncoder:
    """One memory of words for all tasks of a Python worker."""
    return TextEncoder(path)


def tokenize(docs: DataFrame, path: str, end_id: int) -> DataFrame:
    """``doc_id`` and ``ids``: the text's token ids and ``end_id``, as little-endian unsigned 32-bit integers."""

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, end = _encoder(path), np.array([end_id], "<u4").tobytes()
        for batch in batches:
            for first in range(0, len(batch), 1000):
                part = batch.slice(first, 1000)
                ids = pa.array([encoder(text or "") + end for text in part.column(1).to_pylist()], pa.binary())
                yield pa.record_batch([part.column(0), ids], ["doc_id", "ids"])

    return docs.select("doc_id", "text").mapInArrow(encode, "doc_id long, ids binary")


def _count_ids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(1, np.int64)
    for batch in batches:
        for first in range(0, len(batch), 500):
            found = np.bincount(np.frombuffer(b"".join(batch.column(0).slice(first, 500).to_pylist()), "<u4"))
            size = max(len(found), len(counts))
            counts = np.pad(counts, (0, size - len(counts))) + np.pad(found, (0, size - len(found)))
    used = np.flatnonzero(counts)
    yield pa.record_batch([used, counts[used]], ["id", "n"])


def _document_bits(batches: Iterator[pa.RecordBatch], code: Code) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, len(batch), 500):
            part = batch.slice(first, 500)
            raw = part.column(1).to_pylist()
            counts = np.array([len(x) // 4 for x in raw], np.int64)
            bits, start, offset = code.encode(np.frombuffer(b"".join(raw), "<u4"), counts)
            at = np.concatenate([[0], np.cumsum(counts)])
            marks = [offset[a:b:CHECKPOINT].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])]
            yield pa.record_batch(
                [part.column(0), counts, pa.array([bits[a:b] for a, b in zip(start[:-1], start[1:])], pa.binary()), pa.array(marks, pa.binary())],
                ["doc_id", "n_tokens", "bits", "checkpoints"],
            )


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Gathers the sorted documents of one partition into blocks."""
    part, block, before, rows, size = TaskContext.get().partitionId(), 0, 0, [], 0

    def closed() -> pa.RecordBatch:
        ids, lengths, bits, marks = zip(*rows)
        values = [part], [block], [before], [size], [ids], [lengths], [[*map(len, bits)]], [b"".join(bits)], [b"".join(marks)]
        return pa.record_batch([pa.array(v, f.type) for v, f in zip(values, _BLOCK_SCHEMA)], schema=_BLOCK_SCHEMA)

    for batch in batches:
        for row in zip(*(c.to_pylist() for c in batch.columns)):
            rows.append(row)
            size += row[1]
            if size >= BLOCK_TOKENS:
                yield closed()
                block, before, rows, size = block + 1, before + size, [], 0
    if rows:
        yield closed()


_BLOCK_SCHEMA = pa.schema([
    ("part", pa.int32()), ("block", pa.int32()), ("before", pa.int64()), ("n_tokens", pa.int64()),
    ("doc_ids", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int64())), ("sizes", pa.list_(pa.int64())), ("bits", pa.binary()), ("checkpoints", pa.binary()),
])


def write_token_files(docs: DataFrame, folder: str, tokenizer: str, end_id: int = 0) -> None:
    """Writes the token ids of all texts below ``folder``, which must not exist yet.

    ``folder/codes`` gets the code length of every id in use, ``folder/blocks`` the
    blocks; their ``part`` and ``block`` numbers follow ascending ``doc_id``.  A null
    text has only the end id.
    """
    spark = docs.sparkSession
    tokenize(docs, tokenizer, end_id).write.option("compression", "zstd").parquet(f"{folder}/ids")
    ids = spark.read.parquet(f"{folder}/ids")
    # at most one row per id of the vocabulary reaches the driver
    counted = ids.select("ids").mapInArrow(_count_ids, "id long, n long").groupBy("id").agg(F.sum("n").alias("n")).toPandas()
    counts = np.zeros(int(counted["id"].max()) + 1 if len(counted) else 1, np.int64)
    counts[counted["id"]] = counted["n"]
    lengths = code_lengths(counts)
    used = np.flatnonzero(lengths)
    table = spark.createDataFrame([(int(i), int(lengths[i])) for i in used], "id long, bits int")
    table.coalesce(1).write.parquet(f"{folder}/codes")
    coded = ids.mapInArrow(lambda b: _document_bits(b, Code(lengths)), "doc_id long, n_tokens long, bits binary, checkpoints binary")
    parts = max(1, int(counts.sum()) // (8 * _PART_TOKENS))
    ordered = coded.repartitionByRange(parts, "doc_id").sortWithinPartitions("doc_id")
    ordered.mapInArrow(_blocks, _BLOCKS).write.option("compression", "uncompressed").parquet(f"{folder}/blocks")


def read_token_files(spark: SparkSession, folder: str) -> DataFrame:
    """``doc_id``, ``start`` (ids of all documents before it) and ``ids`` of every document."""
    rows = spark.read.parquet(f"{folder}/codes").collect()
    lengths = np.zeros(max((r["id"] for r in rows), default=0) + 1, np.int64)
    for r in rows:
        lengths[r["id"]] = r["bits"]

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code = Code(lengths)
        for batch in batches:
            for offset, ids, counts, sizes, bits, marks in zip(*(c.to_pylist() for c in batch.columns)):
                counts = np.array(counts, np.int64)
                marks = np.frombuffer(marks, "<u4").astype(np.int64)
                stretches = -(-counts // CHECKPOINT)
                last = np.cumsum(stretches) - 1
                n = np.full(len(marks), CHECKPOINT, np.int64)
                n[last] = counts - (stretches - 1) * CHECKPOINT
                sizes = np.array(sizes, np.int64)
                tokens = code.decode(bits, marks + np.repeat(np.cumsum(sizes) - sizes, stretches) * 8, n)
                at = np.concatenate([[0], np.cumsum(counts)])
                yield pa.record_batch(
                    [pa.array(ids), offset + at[:-1], pa.array([tokens[a:b].astype("<u4").tobytes() for a, b in zip(at[:-1], at[1:])], pa.binary())],
                    ["doc_id", "start", "ids"],
                )

    blocks = spark.read.parquet(f"{folder}/blocks")
    totals = blocks.groupBy("part").agg(F.sum("n_tokens").alias("total"))
    earlier = F.sum("total").over(Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals.select("part", F.coalesce(earlier, F.lit(0)).alias("offset"))
    placed = blocks.join(offsets, "part").select((F.col("offset") + F.col("before")).alias("offset"), "doc_ids", "lengths", "sizes", "bits", "checkpoints")
    return placed.mapInArrow(decode, "doc_id long, start long, ids binary")


def token_file_digests(spark: SparkSession, root: str) -> DataFrame:
    """Writes all stored documents as token files and returns what reading them back gives, as a digest per document."""
    folder = f"{scratch_dir(spark)}/tokens-{uuid.uuid4().hex}"
    write_token_files(documents(spark, root), folder, tokenizer_file("byte_bpe_50k.json"))
    # plain columns: a second Python step would keep twice as many workers in memory
    n_tokens = (F.length("ids") / 4).cast("long")
    return read_token_files(spark, folder).select("doc_id", "start", n_tokens.alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))
