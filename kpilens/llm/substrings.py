"""Exact removal of repeated passages with a distributed, sparse suffix sort.

Every string of ``length`` bytes that also starts earlier in the corpus is
removed.  To find them without sorting a suffix per byte, each such string is
owned by its anchor, the position in it whose following ``GRAM`` bytes hash lowest.
Equal strings have equal anchors, so only suffixes at anchors are sorted, and only those
whose first ``GRAM`` bytes occur more than once.

Tasks sort their suffixes and exchange them as front-coded runs: each entry has
the length of the prefix it shares with the one before, and the rest.  A loser
tree merges the runs of one range; it remembers how much every waiting suffix
shares with the last one put out and never compares those bytes again.  The
merged order brings together the suffixes that may hold equal strings.
"""

from __future__ import annotations

import hashlib
import zlib
from bisect import bisect_left
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.tables import documents, stored
from kpilens.llm.textkernel import rolling_hashes, slices, text_bytes

LENGTH = 100
GRAM = 32
#: Suffixes per range that one task merges, and per sorted run.
RANGE_SUFFIXES, RUN_SUFFIXES = 200_000, 200_000
#: Size that stands for the left context of the entry before.
SAME = 0xFFFF
#: Text hashed at once; the working arrays then stay in the processor's cache.
SLICE_BYTES = 1 << 17
#: Distinct contexts compared at once.
COMPARED = 10_000


def _anchors(data: np.ndarray, offsets: np.ndarray, length: int) -> tuple[np.ndarray, ...]:
    """Text, position, first and last owned string start of every anchor, and the hash of its first bytes."""
    none = np.zeros(0, np.int64)
    if len(data) < length:
        return none, none, none, none, none.astype(np.uint64)
    grams = rolling_hashes(data, GRAM)
    # the hash decides, then the leftmost position
    least = (grams >> np.uint64(32) << np.uint64(32)) | np.arange(len(grams), dtype=np.uint64)
    width, span = length - GRAM + 1, 1
    while span * 2 <= width:
        least = np.minimum(least[:-span], least[span:])
        span *= 2
    if width > span:
        least = np.minimum(least[: len(least) - (width - span)], least[width - span :])
    size = np.diff(offsets)
    starts = np.maximum(size - length + 1, 0)
    text = np.repeat(np.arange(len(size)), starts)
    at = np.arange(starts.sum()) - np.repeat(np.cumsum(starts) - starts, starts) + offsets[text]
    anchor = (least[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (text[1:] != text[:-1])])) if len(at) else none
    last = np.append(new[1:], len(at)) - 1 if len(new) else none
    return text[new], anchor[new], at[new], at[last], grams[anchor[new]]


def _anchor_rows(batches: Iterator[pa.RecordBatch], length: int) -> Iterator[pa.RecordBatch]:
    """Anchors as ``gram`` and ``place``: the position, and the distances to the first and last string start."""
    for batch in batches:
        ids = batch.column(0).to_numpy(zero_copy_only=False)
        for begin, end in slices(batch.column(1), SLICE_BYTES):
            data, offsets = text_bytes(batch.column(1).slice(begin, end - begin))
            text, at, first, last, gram = _anchors(data, offsets, length)
            place = (at - offsets[text]) << 20 | (at - first) << 10 | (at - last)
            yield pa.record_batch([gram.view(np.int64), ids[begin:end][text], place], ["gram", "doc_id", "place"])


_RUN = pa.schema([
    ("range", pa.int32()), ("shared", pa.binary()), ("sizes", pa.binary()), ("rest", pa.binary()), ("left_sizes", pa.binary()),
    ("left", pa.binary()), ("doc_ids", pa.binary()), ("starts", pa.binary()),
])
_RUN_FIELDS = ", ".join(f"{f.name} {'int' if f.name == 'range' else 'binary'}" for f in _RUN)


def shared_prefix(a: bytes, b: bytes, known: int = 0) -> int:
    """Length of the common prefix, given that the first ``known`` bytes are equal."""
    end = min(len(a), len(b))
    while known + 16 <= end and a[known : known + 16] == b[known : known + 16]:
        known += 16
    while known < end and a[known] == b[known]:
        known += 1
    return known


def _front_coded(number: int, items: list[tuple]) -> pa.RecordBatch:
    """A sorted run of ``(suffix, left context, doc_id, start of the left context)``."""
    shared, last = [], b""
    for item in items:
        shared.append(shared_prefix(last, item[0]))
        last = item[0]
    suffixes, left, docs, starts = zip(*items)
    fresh = [a != b for a, b in zip(left, (None, *left))]
    values = (
        number, np.array(shared, "<u2").tobytes(), np.array([*map(len, suffixes)], "<u2").tobytes(),
        zlib.compress(b"".join(s[n:] for s, n in zip(suffixes, shared)), 1),
        np.array([len(x) if new else SAME for x, new in zip(left, fresh)], "<u2").tobytes(),
        zlib.compress(b"".join(x for x, new in zip(left, fresh) if new), 1),
        np.array(docs, "<i8").tobytes(), np.array(starts, "<i8").tobytes(),
    )
    return pa.record_batch([pa.array([v], f.type) for v, f in zip(values, _RUN)], schema=_RUN)


def _runs(batches: Iterator[pa.RecordBatch], length: int, cuts: list[bytes]) -> Iterator[pa.RecordBatch]:
    """Sorts the suffixes of a task in runs and cuts each run at the range borders."""
    def sorted_runs(items: list[tuple]) -> Iterator[pa.RecordBatch]:
        items.sort()
        borders = [0, *(bisect_left(items, (cut,)) for cut in cuts), len(items)]
        for number, (a, b) in enumerate(zip(borders[:-1], borders[1:])):
            if a < b:
                yield _front_coded(number, items[a:b])

    items: list[tuple] = []
    for batch in batches:
        for doc, text, places in zip(*(c.to_pylist() for c in batch.columns)):
            raw = text.encode()
            for place in places:
                at = place >> 20
                first, last = at - (place >> 10 & 1023), at - (place & 1023)
                items.append((raw[at : last + length], raw[first:at], doc, first))
            if len(items) >= RUN_SUFFIXES:
                yield from sorted_runs(items)
                items = []
    if items:
        yield from sorted_runs(items)


def _entries(run: dict) -> Iterator[tuple]:
    """``(suffix, prefix shared with the entry before, left context, doc_id, start)`` of a front-coded run."""
    columns = [np.frombuffer(run[c], t).tolist() for c, t in (("shared", "<u2"), ("sizes", "<u2"), ("left_sizes", "<u2"), ("doc_ids", "<i8"), ("starts", "<i8"))]
    rest, left, at, left_at, last, context = zlib.decompress(run["rest"]), zlib.decompress(run["left"]), 0, 0, b"", b""
    for shared, size, left_size, doc, start in zip(*columns):
        last = last[:shared] + rest[at : at + size - shared]
        at += size - shared
        if left_size != SAME:
            context = left[left_at : left_at + left_size]
            left_at += left_size
        yield last, shared, context, doc, start


def merged(runs: list[Iterator[tuple]]) -> Iterator[tuple]:
    """All entries in order of their suffixes, each with the prefix it shares with the entry before it.

    A loser tree whose waiting entries know how much they share with the last
    winner.  Of two entries, the one that shares more comes first; only if both
    share the same are bytes compared, and only those behind the shared ones.
    """
    size = 1 << max(0, len(runs) - 1).bit_length()
    heads: list[tuple | None] = [next(r, None) for r in runs] + [None] * (size - len(runs))
    known = [0] * size
    losers = [0] * size

    def better(a: int, b: int) -> tuple[int, int]:
        """Winner and loser; the loser then knows what it shares with the winner."""
        one, other = heads[a], heads[b]
        if other is None:
            return a, b
        if one is None:
            return b, a
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        x, y = one[0], other[0]
        n = shared_prefix(x, y, known[a])
        first = n == len(x) or (n < len(y) and x[n] < y[n])
        known[b if first else a] = n
        return (a, b) if first else (b, a)

    level = list(range(size))
    base = size
    while len(level) > 1:
        base //= 2
        winners = []
        for i in range(base):
            winner, losers[base + i] = better(level[2 * i], level[2 * i + 1])
            winners.append(winner)
        level = winners
    top = level[0]
    while heads[top] is not None:
        entry = heads[top]
        yield entry[0], known[top], *entry[2:]
        heads[top] = following = next(runs[top], None)
        known[top] = following[1] if following else 0
        node = (top + size) // 2
        while node:
            top, losers[node] = better(top, losers[node])
            node //= 2


def _repeats(contexts: list[tuple], length: int) -> Iterator[tuple[int, int, int]]:
    """Runs ``(doc_id, first, last)`` of string starts that occur earlier in another context."""
    sizes = np.array([len(c[0]) for c in contexts])
    hashes = rolling_hashes(np.frombuffer(b"".join(c[0] for c in contexts), np.uint8), length)
    n = sizes - length + 1
    owner = np.repeat(np.arange(len(n)), n)
    inside = np.arange(n.sum()) - np.repeat(np.cumsum(n) - n, n)
    hashes = hashes[np.repeat(np.cumsum(sizes) - sizes, n) + inside]
    docs, start = np.array([c[1] for c in contexts])[owner], np.array([c[2] for c in contexts])[owner] + inside
    order = np.lexsort((start, docs, hashes))
    later = np.zeros(len(order), bool)
    later[order[1:]] = hashes[order[1:]] == hashes[order[:-1]]
    edge = np.diff(np.concatenate([[0], later.astype(np.int8), [0]]))
    opens, closes = np.flatnonzero(edge == 1), np.flatnonzero(edge == -1) - 1
    for a, b in zip(opens, closes):
        while owner[a] != owner[b]:  # a run never spans two contexts
            end = int(np.searchsorted(owner, owner[a], "right")) - 1
            yield int(docs[a]), int(start[a]), int(start[end])
            a = end + 1
        yield int(docs[a]), int(start[a]), int(start[b])


def _merge_range(table: pa.Table, length: int) -> pa.Table:
    """String starts that repeat an earlier string, among the suffixes of one range."""
    found: list[tuple[int, int, int]] = []
    pending: list[tuple] = []

    def close(group: dict[bytes, list[tuple[int, int]]]) -> None:
        for context, places in group.items():
            places.sort()
            found.extend((doc, start, start + len(context) - length) for doc, start in places[1:])
            if len(group) > 1:
                pending.append((context, *places[0]))

    group: dict[bytes, list[tuple[int, int]]] = {}
    for suffix, shared, left, doc, start in merged([_entries(run) for run in table.to_pylist()]):
        if shared < GRAM:
            close(group)
            group = {}
            if len(pending) >= COMPARED:
                found.extend(_repeats(pending, length))
                pending.clear()
        group.setdefault(left + suffix, []).append((doc, start))
    close(group)
    if pending:
        found.extend(_repeats(pending, length))
    columns = zip(*found) if found else ((), (), ())
    return pa.table([pa.array(c, pa.int64()) for c in columns], ["doc_id", "first", "last"])


def _texts(docs: DataFrame) -> DataFrame:
    """Ids and texts in one form, so that joins on the id can share one exchange of the texts."""
    return docs.where("doc_id is not null").select("doc_id", F.coalesce("text", F.lit("")).alias("text"))


def repeated_strings(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """Runs of string starts, ``doc_id``, ``first`` and ``last``, whose ``length`` bytes also start earlier.

    Earlier means in a document with a smaller id, or before in the same one.
    """
    texts = _texts(docs)
    anchors = texts.mapInArrow(lambda b: _anchor_rows(b, length), "gram long, doc_id long, place long")
    # counted before the exchange and stored, so that the join can split a very common passage over many tasks
    repeated = stored(anchors.groupBy("gram").agg(F.count("*").alias("n")).where("n > 1").select("gram"), "repeated-grams")
    shared = anchors.join(repeated, "gram", "left_semi")
    places = stored(shared.groupBy("doc_id").agg(F.collect_list("place").alias("places")), "anchors")
    total = places.agg(F.sum(F.size("places"))).first()[0] or 0
    work = texts.join(places, "doc_id").select("doc_id", "text", "places")
    cuts = _range_cuts(texts, places, total) if total > RANGE_SUFFIXES else []
    runs = work.mapInArrow(lambda b: _runs(b, length, cuts), _RUN_FIELDS)
    return runs.groupBy("range").applyInArrow(lambda t: _merge_range(t, length), "doc_id long, first long, last long")


def _range_cuts(texts: DataFrame, places: DataFrame, total: int) -> list[bytes]:
    """Borders between ranges of about ``RANGE_SUFFIXES`` suffixes, from a sample of about 100 per range."""
    ranges = total // RANGE_SUFFIXES
    one_in = max(1, total // (100 * ranges))
    drawn = places.select("doc_id", F.explode("places").alias("place")).where(F.pmod(F.xxhash64("doc_id", "place"), F.lit(one_in)) == 0)
    drawn = drawn.limit(200 * ranges)
    gram = F.expr(f"substring(cast(text as binary), cast((place >> 20) + 1 as int), {GRAM})")
    # the sample has at most 200 rows per range, so that texts stay where they are
    rows = texts.join(F.broadcast(drawn), "doc_id").select(gram.alias("gram")).collect()
    sample = sorted(bytes(r["gram"]) for r in rows)
    return sorted({sample[i * len(sample) // ranges] for i in range(1, ranges)}) if sample else []


_FIELDS = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


def _kept(raw: bytes, runs: list[dict] | None, length: int) -> tuple[bytes, int]:
    """The text without its repeated strings, and the number of removed stretches."""
    parts, at, spans = [], 0, 0
    end = -1
    for first, last in sorted((r["first"], r["last"]) for r in runs or ()):
        if first > end:
            spans += 1
            parts.append(raw[at:first])
        end = max(end, last + length)
        at = end
    return b"".join(parts) + raw[at:], spans


def removed_repeats(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """What is left of every text, as sizes and a digest; null is an empty text.

    Ids must be unique and not null.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc, text, runs in zip(*(c.to_pylist() for c in batch.columns)):
                raw = text.encode()
                kept, spans = _kept(raw, runs, length)
                rows.append((doc, len(raw), len(raw) - len(kept), spans, hashlib.sha256(kept).hexdigest()))
            if rows:
                yield pa.record_batch([pa.array(c) for c in zip(*rows)], [f.split()[0] for f in _FIELDS.split(", ")])

    runs = repeated_strings(docs, length).groupBy("doc_id").agg(F.collect_list(F.struct("first", "last")).alias("runs"))
    return _texts(docs).join(runs, "doc_id", "left").select("doc_id", "text", "runs").mapInArrow(cut, _FIELDS)


def remove_repeated_passages(spark: SparkSession, root: str) -> DataFrame:
    """All stored documents without the strings of 100 bytes that occur earlier in the corpus."""
    return removed_repeats(documents(spark, root))
