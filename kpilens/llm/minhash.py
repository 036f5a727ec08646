"""Near-duplicate documents by MinHash with sequential Bayesian verification.

Documents are compared as sets of word shingles.  Equal sets form a class with
one representative.  Representatives that agree on a band of MinHash values are
candidates.  A candidate pair's signatures are compared batch by batch; as soon
as a Jaccard likeness at the threshold has become less probable than the chosen
miss probability, the pair is dropped.  What survives is verified on the full
shingle sets.

A shingle that only one candidate has lies in no intersection.  Counting those
bounds the size of every partner a document can still have, so documents that
merely share a passage leave their buckets before any pair is formed.

Groups of near copies never turn into all their pairs.  Each bucket first
compares its members with one hub; members that are still in different components
after that meet again only if they share a shingle that a hub lacks.  What is left at
the end is compared pair by pair, so no link that joins two components is lost.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.components import components
from kpilens.llm.tables import documents, stored
from kpilens.llm.textkernel import Words, distinct, mixed, slices, text_bytes

#: At a likeness of 0.8, all 32 bands of 5 values differ with a probability of 3e-6.
BANDS = 32
BAND_ROWS = 5
BATCH = 32
MISS_PROBABILITY = 1e-6

_rng = np.random.default_rng(5)
_FLIP = _rng.integers(0, 2**32, BANDS * BAND_ROWS, dtype=np.uint32)
_TIMES = _rng.integers(0, 2**31, BANDS * BAND_ROWS, dtype=np.uint32) * np.uint32(2) + np.uint32(1)
_ROW_TIMES = _rng.integers(0, 2**63, BAND_ROWS, dtype=np.uint64) * np.uint64(2) + np.uint64(1)

_FEATURES = "doc_id long, n_shingles long, set1 long, set2 long, bands array<long>, sketch binary"


def signatures(docs: DataFrame, shingle: int) -> DataFrame:
    """Per document: the size of its shingle set, a 128-bit digest of the set, band keys and one byte per MinHash value."""

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                ids, text = batch.column(0).slice(first, last - first), batch.column(1).slice(first, last - first)
                hashes, at = Words(*text_bytes(text), fold_case=True).shingles(shingle)
                full = np.flatnonzero(np.diff(at))
                least = np.zeros((len(_FLIP), len(ids)), np.uint32)
                if len(full):
                    short = (hashes >> np.uint64(32)).astype(np.uint32)
                    for i, (flip, times) in enumerate(zip(_FLIP, _TIMES)):
                        least[i, full] = np.minimum.reduceat((short ^ flip) * times, at[full])
                digest = np.zeros((3, len(ids)), np.int64)
                for k in full:
                    own = distinct(hashes[at[k] : at[k + 1]])
                    digest[:, k] = len(own), own.sum(dtype=np.uint64).view(np.int64), mixed(own).sum(dtype=np.uint64).view(np.int64)
                keys = least.reshape(BANDS, BAND_ROWS, -1).astype(np.uint64)
                keys = mixed((keys * _ROW_TIMES[None, :, None]).sum(1, dtype=np.uint64) + np.arange(BANDS, dtype=np.uint64)[:, None])
                bands = pa.ListArray.from_arrays(np.arange(0, BANDS * len(ids) + 1, BANDS, dtype=np.int32), keys.T.ravel().view(np.int64))
                # minima of large sets are small numbers, so a byte of a mixed value tells more than their first one
                sketch = np.ascontiguousarray((least * np.uint32(0x9E3779B1) >> np.uint32(24)).astype(np.uint8).T)
                yield pa.record_batch(
                    [ids, *map(pa.array, digest), bands, pa.array([row.tobytes() for row in sketch], pa.binary())],
                    ["doc_id", "n_shingles", "set1", "set2", "bands", "sketch"],
                )

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), F.coalesce("text", F.lit("")).alias("text")).mapInArrow(sign, _FEATURES)


def least_matches(threshold: float, miss: float, batch: int = BATCH, total: int = BANDS * BAND_ROWS) -> list[int]:
    """For each number of compared batches, the fewest equal values that keep a pair.

    With a uniform prior, the posterior that the match rate reaches the
    threshold's is a binomial tail.  Values are compared by one byte, so unequal
    ones agree once in 256.
    """
    rate = threshold + (1 - threshold) / 256
    out = []
    for n in range(batch, total + 1, batch):
        tail, m = 0.0, -1
        while tail < miss:
            m += 1
            tail += comb(n + 1, m) * rate**m * (1 - rate) ** (n + 1 - m)
        out.append(m)
    return out


def partner_bounds(texts: DataFrame, shingle: int, percent: int) -> DataFrame:
    """For each text ``n``, the size of its set, and ``reach``, the largest set it can share ``percent`` of the union with.

    Two sets of ``n`` and ``m`` shingles need ``percent / (100 + percent) * (n + m)``
    in common, and have at most those of ``n`` that any other text has as well.
    """

    def spread(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, last in slices(batch.column(1)):
                sets = [*_sets(batch.column(1).slice(first, last - first), shingle)]
                ids = np.repeat(batch.column(0).slice(first, last - first).to_numpy(), [len(own) for own in sets])
                yield pa.record_batch([pa.array(ids), pa.array(np.concatenate(sets).view(np.int64))], ["doc_id", "hash"])

    hashes = texts.select("doc_id", "text").mapInArrow(spread, "doc_id long, hash long")
    held = hashes.groupBy("hash").agg(F.count("*").alias("texts"), F.min("doc_id").alias("doc_id"))
    sizes = hashes.groupBy("doc_id").agg(F.count("*").alias("n"))
    alone = held.where("texts = 1").groupBy("doc_id").agg(F.count("*").alias("alone"))
    reach = F.expr(f"({100 + percent} * (n - coalesce(alone, 0))) div {percent} - n")
    return sizes.join(alone, "doc_id", "left").select("doc_id", "n", reach.alias("reach"))


def _beside(rows: DataFrame, table: DataFrame, sides: tuple[str, str] = ("a", "b")) -> DataFrame:
    """Adds the other columns of ``table`` for both ids of a pair, where the table has them."""
    more = [c for c in table.columns if c != "doc_id"]
    for side in sides:
        rows = rows.join(table.select(F.col("doc_id").alias(side), *(F.col(c).alias(f"{c}_{side}") for c in more)), side)
    return rows


def _sets(column: pa.Array, shingle: int) -> Iterator[np.ndarray]:
    """The shingle set of every text."""
    for first, last in slices(column):
        hashes, at = Words(*text_bytes(column.slice(first, last - first)), fold_case=True).shingles(shingle)
        yield from (distinct(hashes[x:y]) for x, y in zip(at[:-1], at[1:]))


def _refined(labelled: DataFrame, texts: DataFrame, shingle: int, percent: int) -> tuple[DataFrame, DataFrame]:
    """Links of each bucket's members to one hub, and finer buckets for what the hub leaves open.

    The hub is the middle of the bucket's largest component.  If ``x`` has no link to
    the hub, then neither has it one to any ``b`` with which it shares no shingle beyond
    the hub's, because ``x`` would then have at least as much in common with the hub.
    So members of a group of near copies only meet again where they share a change.
    The few ``b`` that are so much smaller than the hub that this doesn't hold get
    buckets of their own.
    """
    middle = labelled.groupBy("component").agg(F.min(F.struct(F.col("n") - F.col("reach"), "doc_id")).alias("middle"))
    parts = labelled.groupBy("key", "component").agg(F.count("*").alias("rows"))
    largest = parts.groupBy("key").agg(F.min(F.struct(-F.col("rows"), "component")).alias("largest"))
    hubs = largest.join(middle, F.col("largest.component") == F.col("component")).select("key", F.col("middle.doc_id").alias("hub"))
    groups = labelled.join(hubs, "key").select("hub", "doc_id", "n", "reach").distinct()

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            common, size, beyond = [], [], []
            for own, hub in zip(_sets(batch.column(4), shingle), _sets(batch.column(5), shingle)):
                inside = np.isin(own, hub, assume_unique=True)
                common.append(int(inside.sum()))
                size.append(len(hub))
                beyond.append(own[~inside].view(np.int64))
            yield pa.record_batch([*batch.columns[:4], pa.array(common, pa.int64()), pa.array(size, pa.int64()), pa.array(beyond, pa.list_(pa.int64()))], ["hub", "doc_id", "n", "reach", "common", "hub_n", "beyond"])

    paired = _beside(groups.withColumn("own", F.col("doc_id")), texts, ("own", "hub")).select("hub", "doc_id", "n", "reach", "text_own", "text_hub")
    near = stored(paired.mapInArrow(compare, "hub long, doc_id long, n long, reach long, common long, hub_n long, beyond array<long>"), "hub-overlaps")
    linked = F.expr(f"{100 + percent} * common >= {percent} * (n + hub_n)")
    links = near.where(linked & (F.col("doc_id") != F.col("hub"))).select(F.least("doc_id", "hub").alias("a"), F.greatest("doc_id", "hub").alias("b"))

    member = ["doc_id", "n", "reach"]
    finer = near.select("hub", *member, F.explode("beyond").alias("hash")).select(F.xxhash64("hub", "hash").alias("key"), *member)
    shared = finer.groupBy("key").agg(F.count("*").alias("rows")).where("rows > 1").select("key")
    apart = near.where(~linked).select("hub", *(F.col(c).alias(f"{c}_x") for c in member), F.expr(f"{100 + percent} * common div {percent} - n").alias("most"))
    small = near.select("hub", *member).join(apart.where("most > 0"), "hub").where("n <= most and doc_id <> doc_id_x")
    both = F.explode(F.array(F.struct(*member), F.struct(*(F.col(f"{c}_x").alias(c) for c in member)))).alias("member")
    small = small.select(F.xxhash64("hub", "doc_id_x", F.lit("small")).alias("key"), both).select("key", "member.*")
    return links, finer.join(shared, "key").union(small).distinct()


def _verified(pairs: DataFrame, sketches: DataFrame, texts: DataFrame, shingle: int, percent: int, miss: float) -> DataFrame:
    """The pairs ``(a, b)`` whose sets share at least ``percent`` of their union."""
    cuts = least_matches(percent / 100, miss)

    def prune(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            left, right = (np.frombuffer(b"".join(batch.column(c).to_pylist()), np.uint8).reshape(len(batch), -1) for c in (2, 3))
            alive, equal = np.arange(len(batch)), np.zeros(len(batch), np.int64)
            for i, cut in enumerate(cuts):
                part = slice(i * BATCH, (i + 1) * BATCH)
                equal = equal + (left[alive, part] == right[alive, part]).sum(1)
                alive, equal = alive[equal >= cut], equal[equal >= cut]
            yield batch.select(["a", "b"]).take(pa.array(alive))

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keep = []
            for own, other in zip(_sets(batch.column(2), shingle), _sets(batch.column(3), shingle)):
                both = len(own) + len(other) - len(distinct(np.concatenate([own, other])))
                keep.append(100 * both >= percent * (len(own) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    sized = _beside(pairs, sketches).where(
        f"100 * least(n_shingles_a, n_shingles_b) >= {percent} * greatest(n_shingles_a, n_shingles_b)"
    )
    likely = sized.select("a", "b", "sketch_a", "sketch_b").mapInArrow(prune, "a long, b long")
    return _beside(likely, texts).select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long")


def near_duplicates(docs: DataFrame, shingle: int = 5, percent: int = 80, miss: float = MISS_PROBABILITY) -> DataFrame:
    """Components of documents linked by a Jaccard likeness of ``percent`` or more.

    Returns for each document ``doc_id``, ``n_shingles``, ``component_id`` (the
    smallest id it can reach) and ``kept``, true for that smallest one.  Case of
    A-Z is ignored.  A text with fewer words than a shingle is one shingle; null
    and empty texts have none and are linked with nothing.  Rows without an id
    are left out; exact repeats of a row count once.
    """
    docs = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    features = stored(signatures(docs, shingle), "signatures")
    digest = ["n_shingles", "set1", "set2"]
    filled = features.where("n_shingles > 0")
    classes = filled.groupBy(*digest).agg(F.min("doc_id").alias("class_id"))
    members = stored(features.select("doc_id", *digest).distinct().join(classes, digest, "left").drop("set1", "set2"), "classes")
    heads = members.where("doc_id = class_id").select("doc_id").distinct()
    filled = filled.join(heads, "doc_id", "left_semi")

    keys = filled.select("doc_id", F.explode("bands").alias("key"))
    shared = keys.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    buckets = stored(keys.join(shared, "key").distinct(), "buckets")
    involved = buckets.select("doc_id").distinct()
    sketches = stored(filled.join(involved, "doc_id", "left_semi").select("doc_id", "n_shingles", "sketch"), "sketches")
    texts = stored(docs.join(involved, "doc_id", "left_semi").dropDuplicates(["doc_id"]), "candidate-texts")
    buckets = buckets.join(partner_bounds(texts, shingle, percent), "doc_id")
    limits = buckets.groupBy("key").agg(F.min("n").alias("least"), F.max("reach").alias("most"))
    buckets = stored(buckets.join(limits, "key").where("least <= reach and n <= most").drop("least", "most"), "open-buckets")

    spark = docs.sparkSession
    links = tried = spark.createDataFrame([], "a long, b long")
    found = spark.createDataFrame([], "node long, component long")
    rows, first, before = buckets.count(), True, float("inf")
    while True:
        labelled = buckets.join(found, F.col("doc_id") == F.col("node"), "left").select(
            "key", "doc_id", "n", "reach", F.coalesce("component", "doc_id").alias("component")
        )
        parts = labelled.groupBy("key", "component").agg(F.count("*").alias("rows"))
        apart = F.expr("(sum(rows) * sum(rows) - sum(rows * rows)) / 2")
        open_keys = parts.groupBy("key").agg(F.count("*").alias("parts"), apart.alias("pairs")).where("parts > 1")
        left = open_keys.agg(F.coalesce(F.sum("pairs"), F.lit(0))).first()[0]
        if not left:
            break
        labelled = labelled.join(open_keys.select("key"), "key", "left_semi")
        last = left <= 4 * rows or 2 * left > before  # few enough to compare all at once, or hardly fewer by another round
        if first or last:
            if last:
                other = labelled.toDF("key", "b", "n_b", "reach_b", "component_b")
                apart = "a < b and component <> component_b and n <= reach_b and n_b <= reach"
                pairs = labelled.withColumnRenamed("doc_id", "a").join(other, "key").where(apart)
            else:
                # the hub is the member with the fewest shingles of its own, near the middle of its group
                hubs = labelled.groupBy("key").agg(F.min(F.struct(F.col("n") - F.col("reach"), "doc_id", "component", "n", "reach")).alias("hub"))
                pairs = labelled.join(hubs, "key").where("component <> hub.component and n <= hub.reach and hub.n <= reach")
                pairs = pairs.select(F.least("doc_id", "hub.doc_id").alias("a"), F.greatest("doc_id", "hub.doc_id").alias("b"))
            pairs = stored(pairs.select("a", "b").distinct().join(tried, ["a", "b"], "left_anti"), "pairs")
            new, tried, first = _verified(pairs, sketches, texts, shingle, percent, miss), pairs, False
        else:
            new, buckets = _refined(labelled, texts, shingle, percent)
            buckets, before = stored(buckets, "finer-buckets"), left
        new = stored(new, "links")
        if not new.isEmpty():
            links = links.union(new)
            found = stored(components(links), "components")
        if last:
            break

    joined = members.join(found, F.col("class_id") == F.col("node"), "left")
    component = F.coalesce("component", "class_id", "doc_id")
    return joined.select("doc_id", "n_shingles", component.alias("component_id"), (component == F.col("doc_id")).alias("kept"))


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one document of each group of near copies, the one with the smallest id.

    Documents without an id stay.  Rows that repeat an id and its text are kept once.
    """
    gone = near_duplicates(docs).where("not kept").select(F.col("doc_id").alias("_gone"))
    left = docs.join(gone, F.col("doc_id") == F.col("_gone"), "left_anti")
    repeated = stored(docs.groupBy("doc_id").count().where("count > 1 and doc_id is not null").select(F.col("doc_id").alias("_twice")), "repeated-ids")
    if repeated.isEmpty():
        return left
    again = F.col("doc_id") == F.col("_twice")
    return left.join(repeated, again, "left_anti").union(left.join(repeated, again, "left_semi").dropDuplicates(["doc_id", "text"]))


def find_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Groups of stored documents that share 80% or more of their four-word shingles."""
    return near_duplicates(documents(spark, root), shingle=4)
