"""Hard negatives for contrastive training, found with an STR-packed R-tree.

For an anchor and one of its positives, a hard negative is a vector of another
label that scores almost as high as the positive.  Vectors are sorted and tiled
into blocks by their first two coordinates, and inside a block into leaves by
the following ones.  A leaf's bounding box gives, coordinate by coordinate, an
interval for its inner products with an anchor.  Each search visits the leaves
best first and leaves out those whose interval misses the score window or ends
strictly below the last score it would still keep.

Anchors meet the vectors in blocks: every group of anchors is searched in every
block, and only the few best of each pass on.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import ceil, sqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kpilens.llm.ordering import range_number, range_starts
from kpilens.llm.tables import stored

LEAF_ROWS = 128
#: Bounds of a block's rows; in between, blocks grow with the square root of the table, as their number does.
BLOCK_ROWS = (1024, 32768)

_ROW = "struct<id: long, label: long, vector: array<long>>"
_FOUND = "anchor_id long, window int, id long, score long"


def _matrix(vectors: pa.ListArray) -> np.ndarray:
    """Rows of a list column; shorter vectors are filled up with zeros."""
    sizes = vectors.value_lengths().to_numpy()
    out = np.zeros((len(sizes), int(sizes.max(initial=0))))
    out[np.arange(out.shape[1]) < sizes[:, None]] = vectors.flatten().to_numpy()
    return out


def tile_order(points: np.ndarray, leaf: int) -> np.ndarray:
    """Order of the rows in which every ``leaf`` neighbours form a tile: sort by a coordinate, cut, go on with the next."""
    parts = [np.arange(len(points))]
    for axis in range(points.shape[1]):
        if all(len(p) <= leaf for p in parts):
            break
        halves = []
        for part in parts:
            tiles = ceil(len(part) / leaf)
            part = part[np.argsort(points[part, axis], kind="stable")]
            cut = tiles // 2 * leaf
            halves += [part[:cut], part[cut:]] if cut else [part]
        parts = halves
    return np.concatenate(parts)


class Tree:
    """The leaves of one block, each with its rows in ascending id order and its bounding box."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, points: np.ndarray, leaf: int = LEAF_ROWS):
        order = tile_order(points, leaf)
        self.leaves = []
        for first in range(0, len(order), leaf):
            rows = order[first : first + leaf]
            rows = rows[np.argsort(ids[rows], kind="stable")]
            self.leaves.append((ids[rows], labels[rows], points[rows]))
        self.low = np.array([p.min(0) for _, _, p in self.leaves])
        self.high = np.array([p.max(0) for _, _, p in self.leaves])

    def intervals(self, vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Least and greatest inner product that each vector can have with any row of each leaf."""
        plus, minus = np.maximum(vectors, 0), np.minimum(vectors, 0)
        return plus @ self.low.T + minus @ self.high.T, plus @ self.high.T + minus @ self.low.T

    def search(self, own: np.ndarray, label: np.ndarray, vectors: np.ndarray, at: np.ndarray, low: np.ndarray, high: np.ndarray, same: bool, k: int):
        """The ``k`` best rows for each score window ``low`` to ``high`` of the anchor ``at`` it belongs to.

        Takes rows of the anchor's label if ``same``, else those of other labels;
        higher scores come first, then smaller ids.  Returns scores and ids, where
        a score of minus infinity marks an unused place.
        """
        least, most = (side[at] for side in self.intervals(vectors))
        reach = np.where((most < low[:, None]) | (least > high[:, None]), -np.inf, np.minimum(most, high[:, None]))
        order = np.argsort(-reach, 1, kind="stable")
        best, best_id = np.full((len(at), k), -np.inf), np.zeros((len(at), k), np.int64)
        for turn in range(len(self.leaves)):
            leaf = order[:, turn]
            bound = reach[np.arange(len(at)), leaf]
            open_ = np.flatnonzero((bound > -np.inf) & (bound >= best[:, -1]))
            if not len(open_):
                break
            for number in np.unique(leaf[open_]):
                q = open_[leaf[open_] == number]
                ids, labels, points = self.leaves[number]
                anchors, row = np.unique(at[q], return_inverse=True)
                fits = (labels == label[anchors, None]) == same
                fits &= ids != own[anchors, None]
                score = np.where(fits, vectors[anchors] @ points.T, -np.inf)[row]
                score[(score < low[q, None]) | (score > high[q, None])] = -np.inf
                found, found_id = [best[q]], [best_id[q]]
                for _ in range(min(k, len(ids))):
                    top = score.argmax(1)[:, None]  # the first of equal scores has the smallest id
                    found.append(np.take_along_axis(score, top, 1))
                    found_id.append(ids[top])
                    np.put_along_axis(score, top, -np.inf, 1)
                found, found_id = np.hstack(found), np.hstack(found_id)
                ranks = np.lexsort((found_id, -found), axis=1)[:, :k]
                best[q], best_id[q] = np.take_along_axis(found, ranks, 1), np.take_along_axis(found_id, ranks, 1)
        return best, best_id


def _search_blocks(same: bool, k: int):
    """Searches each row's block of vectors for its group of anchors and their score windows."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                rows, anchors = (batch.column(c)[i].values for c in ("rows", "anchors"))
                points, vectors = _matrix(rows.field("vector")), _matrix(anchors.field("vector"))
                shared = min(points.shape[1], vectors.shape[1])
                vectors = vectors[:, :shared]
                tree = Tree(rows.field("id").to_numpy(), rows.field("label").to_numpy(), points[:, :shared])
                own, label = anchors.field("id").to_numpy(), anchors.field("label").to_numpy()
                windows = anchors.field("windows")
                at = np.repeat(np.arange(len(own)), windows.value_lengths().to_numpy())
                window = windows.flatten()
                low, high = (window.field(c).to_numpy() for c in ("low", "high"))
                score, ids = tree.search(own, label, vectors, at, low, high, same, k)
                q, place = np.nonzero(score > -np.inf)
                yield pa.record_batch(
                    [own[at[q]], window.field("number").to_numpy()[q], ids[q, place], score[q, place].astype(np.int64)],
                    ["anchor_id", "window", "id", "score"],
                )

    return search


def _paired(blocks: DataFrame, anchors: DataFrame, n_blocks: int, n_groups: int) -> DataFrame:
    """Every block of vectors beside every group of anchors.

    Written blocks take a fraction of their size in memory, and copies for each
    partner are not in the estimate at all, so neither side may be broadcast.
    """
    left = blocks.withColumn("group", F.explode(F.sequence(F.lit(0), F.lit(n_groups - 1))))
    right = anchors.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))))
    return left.join(right.hint("merge"), ["block", "group"])


def _best(blocks: DataFrame, anchors: DataFrame, counts: tuple[int, int], same: bool, k: int) -> DataFrame:
    """The ``k`` best rows of all blocks for every window of every anchor, with their ``rank``."""
    n_blocks, n_groups = counts
    # a pair of blocks is little data but much work, so the pairs are dealt out evenly by number
    pairs = _paired(blocks, anchors, n_blocks, n_groups).repartition(min(n_blocks * n_groups, 20_000))
    found = stored(pairs.select("rows", "anchors").mapInArrow(_search_blocks(same, k), _FOUND), "block-results")
    order = Window.partitionBy("anchor_id", "window").orderBy(F.desc("score"), "id")
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)


def mine_hard_negatives(
    vectors: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, low: int = 50, high: int = 95, scale: int = 256
) -> DataFrame:
    """Hard negatives of every anchor among all rows ``vec_id``, ``embedding``, ``label``.

    Components count as whole numbers, ``floor(scale * x)``, so scores are exact inner
    products and don't depend on the order of additions.  An anchor's positives are
    its ``positives`` best other rows of the same label.  For each of them, the
    ``negatives`` best rows of other labels that score ``low`` to ``high`` percent of
    the positive are returned: ``anchor_id``, ``positive_id``, ``rank``,
    ``negative_id``, ``positive_score`` and ``negative_score``.  Equal scores are
    ordered by id.

    Rows without an id, a label or a vector, or with a component that is null or not
    finite, take no part.  Shorter vectors count as filled up with zeros.  A row that
    repeats an id is another candidate for other anchors, but none for its own id.
    Scores are exact up to 2^53.
    """
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("long"))
    rows = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    rows = rows.select(F.col("vec_id").cast("long").alias("id"), F.col("label").cast("long").alias("label"), whole.alias("vector"), is_anchor.alias("is_anchor"))
    rows = stored(rows, "vectors")
    n, n_anchors = rows.agg(F.count("*"), F.count_if("is_anchor")).first()
    size = min(max(int(10 * sqrt(n)), BLOCK_ROWS[0]), BLOCK_ROWS[1])
    n_groups = max(1, ceil(n_anchors / size))

    first, second = (F.coalesce(F.get("vector", F.lit(i)), F.lit(0)) for i in (0, 1))
    slabs = range_starts(rows.select(first.alias("x")), "x", ceil(sqrt(n / size)) or 1)
    tiled = rows.withColumn("slab", range_number(first, slabs) if slabs else F.lit(0)).withColumn("second", second)
    tiled = tiled.repartitionByRange(max(1, ceil(n / size)), "slab", "second", "id")
    packed = F.collect_list(F.struct("id", "label", "vector").cast(_ROW))
    blocks = stored(tiled.withColumn("block", F.spark_partition_id()).groupBy("block").agg(packed.alias("rows")), "vector-blocks")
    n_blocks = 1 + (blocks.agg(F.max("block")).first()[0] or 0)

    def grouped(anchors: DataFrame) -> DataFrame:
        member = F.struct("id", "label", "vector", "windows")
        return anchors.groupBy(F.pmod(F.xxhash64("id"), F.lit(n_groups)).cast("int").alias("group")).agg(F.collect_list(member).alias("anchors"))

    anchors = rows.where("is_anchor").dropDuplicates(["id"]).drop("is_anchor")
    everything = F.array(F.struct(F.lit(0).alias("number"), F.lit(float("-inf")).alias("low"), F.lit(float("inf")).alias("high")))
    near = stored(_best(blocks, grouped(anchors.withColumn("windows", everything)), (n_blocks, n_groups), True, positives), "positives")

    # the whole numbers s with low * score <= 100 * s <= high * score
    least = F.expr(f"-((-{low} * score - pmod(-{low} * score, 100)) div 100)")
    most = F.expr(f"({high} * score - pmod({high} * score, 100)) div 100")
    bounds = F.struct(F.col("rank").alias("number"), least.cast("double").alias("low"), most.cast("double").alias("high"))
    windows = near.groupBy(F.col("anchor_id").alias("id")).agg(F.collect_list(bounds).alias("windows"))
    found = _best(blocks, grouped(anchors.join(windows, "id")), (n_blocks, n_groups), False, negatives)
    chosen = near.select("anchor_id", F.col("rank").alias("window"), F.col("id").alias("positive_id"), F.col("score").alias("positive_score"))
    return found.join(chosen, ["anchor_id", "window"]).select(
        "anchor_id", "positive_id", "rank", F.col("id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
