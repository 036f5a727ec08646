"""Alignment of two tokenizers over a corpus, scored from inverted pair bitmaps.

Both tokenizers cut the same bytes.  Wherever both end a token, a group ends, and
tokens of the two that share a byte are linked.  For every linked pair of ids, a
bitmap holds the documents it is linked in.  The bitmaps of a pair cover blocks of
documents that don't overlap, so OR-merging them is setting them side by side, and
the pair's document count is the sum of their set bits.  Multiplicity planes hold,
bit by bit, how often the pair is linked in each of those documents.  Joined with
the counts, the bitmaps return every document's scores, without a second pass over
the texts.

A word between two places where neither tokenizer joins text is always cut alike,
so words are aligned once and looked up from then on.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from itertools import chain

import numpy as np
import pyarrow as pa
import sentencepiece
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from sentencepiece import sentencepiece_model_pb2

from kpilens.llm.tables import documents, stored
from kpilens.llm.textkernel import slices
from kpilens.llm.tokens import TokenCounter, tokenizer_file

#: A block ends with this many documents or, at a document's end, with this many entries of its bitmaps.
BLOCK_DOCUMENTS = 1 << 16
BLOCK_ENTRIES = 1 << 22
#: Characters of a text that are cut into words at a time, and words remembered from text to text.
STRETCH = 1 << 20
MOST_WORDS = 250_000

_LETTER, _MARK = "A-Za-zÀ-ÖØ-öø-ɏ", r"!-/:-@\[-`{-~"
#: Where no token may cross: before a space or line feed that follows a word, and between a Latin letter and ASCII punctuation.
_BORDER = re.compile(rf"(?<=\S)(?=[ \n])|(?<=[{_LETTER}])(?=[{_MARK}])")
#: White space and what follows it up to a border.
_WORD = re.compile(rf"\s*(?:[{_LETTER}]+(?=[ \n{_MARK}]|$)|\S+(?:[^\S \n]\s*\S*)*)|\s+")

_ROWS = (
    "block long, place int, doc_id long, n_a long, n_b long, n_groups long, n_links long, groups_sha256 string, "
    "a int, b int, documents long, links long, bitmap binary, planes binary"
)
_DOCUMENT = ["block", "place", "doc_id", "n_a", "n_b", "n_groups", "n_links", "groups_sha256"]


class Words(dict):
    """Numbers words in order of appearance and keeps how the two tokenizers cut each of them."""

    def __init__(self, byte_level: str, ranks: str, pieces: str):
        super().__init__()
        self.first = TokenCounter(byte_level, ranks).model
        self.first_size = np.array([len(self.first.decode_single_token_bytes(i)) for i in range(self.first.n_vocab)])
        model = sentencepiece_model_pb2.ModelProto()
        with open(pieces, "rb") as file:
            model.ParseFromString(file.read())
        model.normalizer_spec.add_dummy_prefix = False  # texts come with their space
        self.second = sentencepiece.SentencePieceProcessor(model_proto=model.SerializeToString())
        self.second_bytes = [self._bytes(i) for i in range(self.second.get_piece_size())]
        self.second_size = np.array([len(piece) for piece in self.second_bytes])
        special = (self.second.is_byte, self.second.is_control, self.second.is_unknown)
        plain = [piece for i, piece in enumerate(self.second_bytes) if not any(test(i) for test in special)]
        self.whole = any(_BORDER.search(piece.decode()) for piece in plain)  # then texts are aligned in one piece
        self.decimal = np.array([str(i) for i in range(max(self.first.n_vocab, len(self.second_bytes)))], object)
        self.forget()

    def _bytes(self, number: int) -> bytes:
        piece = self.second.id_to_piece(number)
        return bytes([int(piece[3:5], 16)]) if self.second.is_byte(number) else piece.replace("▁", " ").encode()

    def forget(self) -> None:
        """Starts over without any word."""
        self.clear()
        self.new: list[str] = []
        #: for each word: its groups as text, each followed by a semicolon, and whether both tokenizers spell it
        self.groups: list[str] = []
        self.spelt = np.zeros(0, bool)
        #: for each word: numbers of tokens, groups and links; and the linked pairs of all words in a row
        self.sizes = np.zeros((0, 4), np.int64)
        self.pairs = np.zeros(0, np.int64)

    def __missing__(self, word: str) -> int:
        self[word] = number = len(self.groups) + len(self.new)
        self.new.append(word)
        return number

    def cut(self, text: str) -> Iterator[list[int]]:
        """Numbers of the words of ``text``, one stretch at a time."""
        at = 0
        while at < len(text):
            border = None if self.whole else _BORDER.search(text, at + STRETCH)
            end = border.start() if border else len(text)
            part = text[at:end]
            yield [self[word] for word in ([part] if self.whole else _WORD.findall(part))]
            at = end

    def align_new(self) -> None:
        """Aligns the words met since the last call, all of them at once."""
        words, self.new = self.new, []
        if not words:
            return
        tokens = [*map(self.first.encode_ordinary, words)], self.second.encode(words, num_threads=1)
        spelt = np.array([b"".join([self.second_bytes[i] for i in ids]) == word.encode() for word, ids in zip(words, tokens[1])])
        first, second = ([ids if good else [] for ids, good in zip(side, spelt)] for side in tokens)
        n_first, n_second = (np.array([len(ids) for ids in side]) for side in (first, second))
        first, second = (np.fromiter(chain.from_iterable(side), np.int64) for side in (first, second))
        # both sides spell the same bytes, so their ends are places in one string of all words
        end_first, end_second = np.cumsum(self.first_size[first]), np.cumsum(self.second_size[second])
        word_end = np.concatenate([[0], end_first])[np.cumsum(n_first)]
        ends, common = np.union1d(end_first, end_second), np.intersect1d(end_first, end_second)
        # between two neighbouring ends lies one token of each side: a link
        pairs = first[np.searchsorted(end_first, ends)] << 32 | second[np.searchsorted(end_second, ends)]
        n_groups, n_links = (np.diff(np.searchsorted(at, word_end, "right"), prepend=0) for at in (common, ends))

        group = np.concatenate([np.searchsorted(common, end_first) * 2, np.searchsorted(common, end_second) * 2 + 1])
        closes = np.concatenate([np.isin(end_first, common) * 1, np.isin(end_second, common) * 2])
        text = self.decimal[np.concatenate([first, second])] + np.array([",", "|", ";"], object)[closes]
        text = text[np.argsort(group, kind="stable")].tolist()
        at = np.concatenate([[0], np.cumsum(n_first + n_second)]).tolist()
        self.groups += ["".join(text[x:y]) for x, y in zip(at, at[1:])]
        self.spelt = np.concatenate([self.spelt, spelt])
        self.sizes = np.concatenate([self.sizes, np.stack([n_first, n_second, n_groups, n_links], 1)])
        self.pairs = np.concatenate([self.pairs, pairs])


@lru_cache(1)
def _words(byte_level: str, ranks: str, pieces: str) -> Words:
    """One memory of words for all tasks of a Python worker."""
    return Words(byte_level, ranks, pieces)


def pack_places(places: np.ndarray, size: int) -> bytes:
    """A set of places below ``size``: two bytes for each, or a bitmap if that is shorter."""
    if 2 * len(places) <= (size + 7) // 8:
        return places.astype("<u2").tobytes()
    flags = np.zeros(size, bool)
    flags[places] = True
    return np.packbits(flags).tobytes()


def unpack_places(packed: bytes, n: int) -> np.ndarray:
    """The ``n`` places in ascending order."""
    return np.frombuffer(packed, "<u2") if len(packed) == 2 * n else np.flatnonzero(np.unpackbits(np.frombuffer(packed, np.uint8)))


def pack_planes(times: np.ndarray) -> bytes:
    """Numbers from 1 on, less one, as one row of bits per binary digit; none if all are 1."""
    return b"".join(np.packbits((times - 1 >> k) & 1).tobytes() for k in range(int(times.max() - 1).bit_length()))


def unpack_planes(packed: bytes, n: int) -> np.ndarray:
    planes = np.unpackbits(np.frombuffer(packed, np.uint8).reshape(-1, (n + 7) // 8), axis=1)[:, :n].astype(np.int64)
    return 1 + (planes << np.arange(len(planes))[:, None]).sum(0)


def _block_rows(block: int, documents_in: int, entries: list[np.ndarray]) -> Iterator[pa.RecordBatch]:
    """One row for each pair linked in a block, from its entries of pair, place and times."""
    pair, place, times = np.concatenate(entries, axis=1)
    order = np.lexsort((place, pair))
    pair, place, times = pair[order], place[order], times[order]
    new = np.flatnonzero(np.concatenate([[True], (pair[1:] != pair[:-1]) | (place[1:] != place[:-1])]))
    pair, place, times = pair[new], place[new], np.add.reduceat(times, new)
    at = np.flatnonzero(np.concatenate([[True], pair[1:] != pair[:-1]]))
    ends = [*at[1:], len(pair)]
    columns = {
        "block": np.full(len(at), block),
        "a": (pair[at] >> 32).astype(np.int32),
        "b": (pair[at] & 0xFFFFFFFF).astype(np.int32),
        "documents": np.diff([*at, len(pair)]),
        "links": np.add.reduceat(times, at),
        "bitmap": pa.array([pack_places(place[x:y], documents_in) for x, y in zip(at, ends)], pa.binary()),
        "planes": pa.array([pack_planes(times[x:y]) for x, y in zip(at, ends)], pa.binary()),
    }
    yield _filled(columns, len(at))


_SCHEMA = pa.schema([(name, {"int": pa.int32(), "long": pa.int64(), "string": pa.string(), "binary": pa.binary()}[kind]) for name, kind in map(str.split, _ROWS.split(", "))])


def _filled(columns: dict, n: int) -> pa.RecordBatch:
    """A batch of all columns, those that aren't given null."""
    return pa.record_batch([pa.array(columns[f.name], f.type) if f.name in columns else pa.nulls(n, f.type) for f in _SCHEMA], schema=_SCHEMA)


def aligned_blocks(docs: DataFrame, byte_level: str, ranks: str, pieces: str) -> DataFrame:
    """A row for every document, and for every block of documents a row for every pair linked in it."""

    def align(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words = _words(byte_level, ranks, pieces)
        block, used, entries, size = TaskContext.get().partitionId() << 32, 0, [], 0
        for batch in batches:
            for first, last in slices(batch.column(1)):
                for offset in range(0, last - first, BLOCK_DOCUMENTS):
                    rows = batch.slice(first + offset, min(last - first - offset, BLOCK_DOCUMENTS))
                    if used + len(rows) > BLOCK_DOCUMENTS or size > BLOCK_ENTRIES:
                        if entries:
                            yield from _block_rows(block, used, entries)
                        block, used, entries, size = block + 1, 0, [], 0
                    table, found = _align_rows(words, rows)
                    places = np.arange(used, used + len(rows))
                    yield _filled({**table, "block": np.full(len(rows), block), "place": places.astype(np.int32)}, len(rows))
                    if found.shape[1]:
                        found[1] += used
                        entries.append(found)
                        size += found.shape[1]
                    used += len(rows)
                    if len(words) > MOST_WORDS:
                        words.forget()
        if entries:
            yield from _block_rows(block, used, entries)

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(align, _ROWS)


def _align_rows(words: Words, rows: pa.RecordBatch) -> tuple[dict, np.ndarray]:
    """Columns of the documents in ``rows``, and their entries: pair, row number and times linked."""
    cut = [[*words.cut(f" {text}")] if text else [] for text in rows.column(1).to_pylist()]
    words.align_new()
    digests, used, times, docs = [], [], [], []
    for number, stretches in enumerate(cut):
        counted = [np.unique(stretch, return_counts=True) for stretch in stretches]
        if not stretches or not all(words.spelt[numbers].all() for numbers, _ in counted):
            digests.append("")
            continue
        digest, before = sha256(), ""
        for stretch in stretches:
            groups = before + "".join([words.groups[i] for i in stretch])
            digest.update(groups[:-1].encode())
            before = ";"
        digests.append(digest.hexdigest())
        for numbers, counts in counted:
            used.append(numbers)
            times.append(counts)
            docs.append(np.full(len(numbers), number))
    columns = {"doc_id": rows.column(0), "groups_sha256": digests}
    if not used:
        return columns | {c: np.zeros(len(rows), np.int64) for c in ("n_a", "n_b", "n_groups", "n_links")}, np.zeros((3, 0), np.int64)
    used, times, docs = map(np.concatenate, (used, times, docs))
    for column, values in zip(("n_a", "n_b", "n_groups", "n_links"), words.sizes.T):
        columns[column] = np.bincount(docs, times * values[used], len(rows)).astype(np.int64)
    n = words.sizes[used, 3]
    start = (np.cumsum(words.sizes[:, 3]) - words.sizes[:, 3])[used]
    place = np.arange(n.sum()) + np.repeat(start - np.cumsum(n) + n, n)
    return columns, np.array([words.pairs[place], np.repeat(docs, n), np.repeat(times, n)])


def pair_counts(blocks: DataFrame) -> DataFrame:
    """For every linked pair ``a``, ``b``: its ``documents`` and ``links``, and whether it is ``best`` for its ``a``."""
    counts = blocks.where("a is not null").groupBy("a", "b").agg(F.sum("documents").alias("documents"), F.sum("links").alias("links"))
    counts = stored(counts, "pair-counts")
    highest = counts.groupBy("a").agg(F.max("documents").alias("highest"))
    return counts.join(highest, "a").select("a", "b", "documents", "links", (F.col("documents") == F.col("highest")).alias("best"))


def _return_scores(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds up what the pairs of a block give its documents; rows come sorted by block."""
    current, total = None, np.zeros((2, BLOCK_DOCUMENTS), np.int64)

    def closed() -> pa.RecordBatch:
        place = np.flatnonzero(total[0])
        return pa.record_batch([np.full(len(place), current), place.astype(np.int32), *total[:, place]], ["at_block", "at_place", "count_sum", "n_best"])

    for batch in batches:
        for block, n, bitmap, planes, count, best in zip(*(c.to_pylist() for c in batch.columns)):
            if block != current:
                if current is not None:
                    yield closed()
                current, total[:] = block, 0
            place = unpack_places(bitmap, n)
            times = unpack_planes(planes, n) if planes else 1
            total[0, place] += times * count
            if best:
                total[1, place] += times
    if current is not None:
        yield closed()


def align_tokenizers(docs: DataFrame, byte_level: str, ranks: str, pieces: str) -> DataFrame:
    """How the tokens of two tokenizers line up in every document.

    ``byte_level`` is the file of a byte-level BPE and ``ranks`` its rank file, ``pieces`` a
    sentencepiece model with byte fallback; both read a space before the text.  Returns ``doc_id``, the tokens
    ``n_a`` and ``n_b``, the groups between common ends, the links (pairs of tokens that
    share a byte), ``n_best``, the links whose pair is linked in as many documents as any
    pair of its first id, ``count_sum``, the links' document counts added up, and a digest
    of the groups.

    Null and empty texts, and those that the tokens of ``pieces`` don't spell byte by byte,
    have no tokens: their numbers are 0 and their digest is empty.  Every row counts as a
    document of its own, whether or not its id is null or repeated.
    """
    blocks = stored(aligned_blocks(docs, byte_level, ranks, pieces), "aligned-blocks")
    counts = pair_counts(blocks).select("a", "b", F.col("documents").alias("count"), "best")
    bitmaps = blocks.where("a is not null").select("a", "b", "block", "documents", "bitmap", "planes")
    bitmaps = bitmaps.join(counts.hint("merge"), ["a", "b"])  # the counts grow with the corpus
    ordered = bitmaps.select("block", "documents", "bitmap", "planes", "count", "best").repartition("block").sortWithinPartitions("block")
    scores = ordered.mapInArrow(_return_scores, "at_block long, at_place int, count_sum long, n_best long")
    same = (F.col("block") == F.col("at_block")) & (F.col("place") == F.col("at_place"))
    score = [F.coalesce(c, F.lit(0)).alias(c) for c in ("n_best", "count_sum")]
    return blocks.where("place is not null").select(*_DOCUMENT).join(scores, same, "left").select(*_DOCUMENT[2:7], *score, "groups_sha256")


def align_documents(spark: SparkSession, root: str) -> DataFrame:
    """Alignment of a 50k byte-level vocabulary with a 32k piece vocabulary over the stored documents."""
    files = map(tokenizer_file, ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model"))
    return align_tokenizers(documents(spark, root), *files)
