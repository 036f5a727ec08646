"""Random forests of many keys at once, grown level by level from split histograms.

Rows are packed into blocks of one key.  For every tree and open node, a block
counts its rows and sums their targets per feature and bin; added up over the
key's blocks, these histograms give the best split of every node on the level.
A key that fits into one block needs no exchange, so its trees are grown to the
end where the block lies; for larger keys only histograms travel, one level at a
time, and no task ever holds the key.  Both ways choose the same splits.

A row enters a tree as often as a hash of the row and the tree says (Poisson with
mean 1, the bootstrap of a large table), so a forest depends neither on the order
nor on the packing of its rows.

A forest is a plain table with one row per node, which any scorer can read.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from functools import reduce
from operator import add

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.functions.columns import col, nan_to_null
from kpilens.session import scratch_dir

BLOCK_ROWS = 1 << 16
#: Trees grown in one go: enough to share the cost of reading a block, few enough to spread a key over tasks.
TREES_AT_ONCE = 10
#: Training rows that a task reads, so that its blocks fit into memory.
TASK_ROWS = 1 << 18

_SEED_STEP = 0x9E3779B97F4A7C15
#: Poisson(1): chance of at most 0, 1, 2, ... draws.
_DRAWS = np.cumsum(np.exp(-1) / np.cumprod([1, *range(1, 12)]))

NODES = "tree int, node int, feature int, threshold double, value double, gain double, rows double"


def _weights(ids: np.ndarray, trees: np.ndarray, seed: int) -> np.ndarray:
    """How often each tree draws each row."""
    h = ids.view(np.uint64)[None, :] ^ (trees.astype(np.uint64)[:, None] + np.uint64(seed * 1_000_003 + 1)) * np.uint64(_SEED_STEP)
    for shift, factor in ((33, 0xFF51AFD7ED558CCD), (29, 0xC4CEB9FE1A85EC53), (32, 1)):
        h = (h ^ (h >> np.uint64(shift))) * np.uint64(factor)
    return np.searchsorted(_DRAWS, (h >> np.uint64(11)) / 2**53, "right").astype(float)


def _histograms(bins: np.ndarray, y: np.ndarray, weights: np.ndarray, node: np.ndarray, width: int, size: int) -> np.ndarray:
    """Rows and target sums per node, feature and bin of one tree; ``node`` is -1 where a row has reached its leaf."""
    open_ = np.flatnonzero((node >= 0) & (weights > 0))
    w, at = weights[open_], node[open_] * size
    out = np.empty((2, width, bins.shape[1], size))
    for f in range(bins.shape[1]):
        place = at + bins[open_, f]
        out[0, :, f] = np.bincount(place, w, width * size).reshape(width, size)
        out[1, :, f] = np.bincount(place, w * y[open_], width * size).reshape(width, size)
    return out


def _best_cuts(parts: np.ndarray, total: np.ndarray, min_rows: int) -> tuple[np.ndarray, ...]:
    """Per line of consecutive bins: the best last bin on the left, its gain and the means of both sides.

    ``parts`` holds a bin's rows as real and its target sum as imaginary part, so that
    one pass adds up both.  The gain is the drop in squared error.  Both sides are summed
    from their own end, so that one huge target spoils no sum it doesn't belong to.
    """
    left_parts = np.cumsum(parts, 1)
    left = left_parts.real.copy()
    right = total[:, None] - left
    high = np.zeros_like(left)
    high[:, :-1] = np.cumsum(parts.imag[:, :0:-1], 1)[:, ::-1]
    with np.errstate(divide="ignore", invalid="ignore"):
        low = left_parts.imag / left
        high /= right
        gain = left * right
        gain /= total[:, None]
        gain *= (low - high) ** 2
    gain[(left < min_rows) | (right < min_rows)] = 0.0
    pick = np.arange(len(parts))
    while True:
        best = gain.argmax(1)
        top, below, above = gain[pick, best], low[pick, best], high[pick, best]
        # differences within the rounding of the means are none
        if not ((top > 0) & _equal(below, above)).any():
            return best, top, below, above
        gain[_equal(low, high)] = 0.0


def _equal(low: np.ndarray, high: np.ndarray) -> np.ndarray:
    return np.abs(low - high) <= 1e-12 * (np.abs(low) + np.abs(high))


def _leaves(total: np.ndarray, sums: np.ndarray) -> np.ndarray:
    """Per node: feature (-1 for a leaf), last bin on the left, gain, mean and rows of the node, means of both sides."""
    mean = np.where(total > 0, sums / np.maximum(total, 1), 0.0)
    none = np.zeros(len(total))
    return np.array([none - 1, none, none, mean, total, mean, mean])


def _best_splits(histograms: np.ndarray, min_rows: int) -> np.ndarray:
    """The nodes' best splits, in the form of ``_leaves``, from whole histograms."""
    rows, sums = histograms
    width, features, size = rows.shape
    splits = _leaves(rows[:, 0].sum(1), sums[:, 0].sum(1))
    parts = np.empty((width * features, size), complex)
    parts.real, parts.imag = rows.reshape(-1, size), sums.reshape(-1, size)
    found = np.array(_best_cuts(parts, np.repeat(splits[4], features), min_rows)).reshape(4, width, features)
    _choose(splits, np.arange(width), found)
    return splits


def _choose(splits: np.ndarray, nodes: np.ndarray, found: np.ndarray) -> None:
    """Enters the best feature's cut, gain and means for those of ``nodes`` that have a gain."""
    feature = found[1].argmax(1)
    cut, gain, low, high = found[:, np.arange(len(nodes)), feature]
    real = gain > 0
    splits[:3, nodes[real]] = feature[real], cut[real], gain[real]
    splits[5:, nodes[real]] = low[real], high[real]


def _grow_trees(bins: np.ndarray, y: np.ndarray, weights: np.ndarray, depth: int, min_rows: int, size: int) -> list[np.ndarray]:
    """Splits per level, tree and node of several trees over the same rows; ``bins`` has a line per feature.

    Deep nodes have few rows and so leave most of their bins empty.  Only bins with
    rows are searched, in groups of nodes with about as many of them.
    """
    features, shift = len(bins), max((size - 1).bit_length(), 1)
    slot, row = np.nonzero(weights)
    parts = np.empty(len(row), complex)
    parts.real = weights[slot, row]
    parts.imag = parts.real * y[row]
    bins, levels = bins[:, row], []
    sums, used = np.zeros(len(weights) << (depth - 1 + shift), complex), np.zeros(len(weights) << (depth - 1 + shift), bool)
    for level in range(depth):
        width = len(weights) << level  # rows whose node is a leaf wait in one more slot
        splits = _leaves(*(np.bincount(slot, part, width + 1)[:width] for part in (parts.real, parts.imag)))
        levels.append(splits.reshape(7, len(weights), -1))
        nodes = np.flatnonzero(splits[4] >= 2 * min_rows)
        number = np.full(width + 1, -1)
        number[nodes] = np.arange(len(nodes))
        at = number[slot]
        stay = np.flatnonzero(at >= 0)
        slot, at, parts, bins = slot[stay], at[stay], parts[stay], bins.take(stay, 1)
        if not features or not len(nodes):
            continue
        held, places, starts, n = [], [], [], 0
        for own in bins:
            place = (at << shift) + own
            np.add.at(sums, place, parts)
            used[place] = True
            filled = np.flatnonzero(used[: len(nodes) << shift])
            held.append(sums[filled])
            places.append(filled)
            starts.append(n + np.searchsorted(filled, np.arange(len(nodes) + 1) << shift))
            sums[filled], used[filled] = 0, False
            n += len(filled)
        held, places = np.concatenate([*held, [0]]), np.concatenate(places)
        first, many = np.stack(starts, 1)[:-1].ravel(), np.diff(np.stack(starts, 1), axis=0).ravel()
        total, found, length = np.repeat(splits[4, nodes], features), np.zeros((4, len(many))), 2
        while length < 2 * many.max():
            group = np.flatnonzero((many > length // 2) & (many <= length))
            if len(group):
                step = np.arange(length)
                lines = np.where(step < many[group, None], first[group, None] + step, n)
                best, *figures = _best_cuts(held[lines], total[group], min_rows)
                found[:, group] = places[first[group] + best] & ((1 << shift) - 1), *figures
            length *= 2
        _choose(splits, nodes, found.reshape(4, len(nodes), features))
        feature, cut = (part.astype(np.int64)[slot] for part in splits[:2])
        right = bins[np.maximum(feature, 0), np.arange(len(slot))] > cut
        slot = np.where(feature >= 0, 2 * slot + right, 2 * width)
    return levels


def _descend(node: np.ndarray, bins: np.ndarray, splits: np.ndarray) -> np.ndarray:
    """Each row's node on the next level, -1 once it has reached a leaf."""
    feature, cut = splits[0].astype(np.int64), splits[1].astype(np.int64)
    at = np.maximum(node, 0)
    right = bins[np.arange(len(bins)), np.maximum(feature[at], 0)] > cut[at]
    return np.where((node >= 0) & (feature[at] >= 0), 2 * node + right, -1)


def _node_table(trees: np.ndarray, levels: list[np.ndarray], cuts: list[np.ndarray]) -> pa.RecordBatch:
    """Nodes of the trees, numbered 1 for the root and 2k, 2k + 1 for the children of k; the last splits end in leaves."""
    out, reached = [], np.ones((len(trees), 1), bool)
    edges = np.full((len(cuts) + 1, max(map(len, cuts), default=0) + 1), np.nan)  # the last line is for leaves
    for f, own in enumerate(cuts):
        edges[f, : len(own)] = own
    for splits in levels:
        tree, node = np.nonzero(reached)
        feature, cut, gain, mean, total, low, high = splits[:, tree, node]
        number = node + reached.shape[1]
        out.append([trees[tree], number, feature, edges[feature.astype(np.int64), cut.astype(np.int64)], mean, gain, total])
        reached = np.repeat(reached & (splits[0] >= 0), 2, 1)
    inner, missing = feature >= 0, np.full(np.count_nonzero(feature >= 0), np.nan)
    for side, mean in enumerate((low, high)):
        out.append([trees[tree[inner]], 2 * number[inner] + side, missing, missing, mean[inner], np.zeros(len(missing)), missing])
    tree, number, feature, threshold, value, gain, total = map(np.concatenate, zip(*out))
    leaf = ~(feature >= 0)
    columns = [pa.array(tree.astype(np.int32)), pa.array(number.astype(np.int32)), pa.array(np.where(leaf, 0, feature).astype(np.int32), mask=leaf)]
    columns += [pa.array(threshold, mask=leaf), pa.array(value), pa.array(gain), pa.array(total, mask=np.isnan(total))]
    return pa.record_batch(columns, [c.split()[0] for c in NODES.split(", ")])


class _Block:
    """One packed row: its targets, row hashes and binned features."""

    def __init__(self, rows: pa.StructArray, cuts: pa.ListArray):
        self.ids, self.y = rows.field("id").to_numpy(), rows.field("y").to_numpy()
        x = rows.field("x").flatten().to_numpy().reshape(len(self.y), -1)
        self.cuts = [np.unique(cuts[f].values.to_numpy()) for f in range(x.shape[1])]
        self.bins = np.stack([np.searchsorted(c, v) for c, v in zip(self.cuts, x.T)], 1) if x.shape[1] else np.zeros(x.shape, np.int64)
        # values above the last cut share the last bin's right neighbour
        self.size = 1 + max((len(c) for c in self.cuts), default=0)


def _with_key(batch: pa.RecordBatch, i: int, rows: pa.RecordBatch) -> pa.RecordBatch:
    return pa.record_batch([pa.repeat(batch.column(0)[i], len(rows)), *rows.columns], [batch.schema.names[0], *rows.schema.names])


def fit_forests(
    train: DataFrame,
    features: Sequence[str],
    label: str,
    key: str,
    row_id: Sequence[str],
    trees: int = 100,
    depth: int = 7,
    min_rows: int = 3,
    bins: int = 256,
    seed: int = 7,
    block_rows: int = BLOCK_ROWS,
    checkpoint: bool = True,
) -> DataFrame:
    """A forest for every value of ``key``: its nodes as rows ``(key, tree, node, feature, threshold, value, gain, rows)``.

    ``row_id`` names the columns that tell a key's rows apart.  Every feature is tried
    at each split, at ``bins`` thresholds spread evenly over the key's rows.  Features
    and target must not be null.  Without ``checkpoint``, the trees grow anew each time the
    result is read.
    """
    spark = train.sparkSession
    scratch_dir(spark)
    x = F.array(*[col(f).cast("double") for f in features]) if features else F.expr("cast(array() as array<double>)")
    shares = F.array(*[F.lit(i / bins) for i in range(1, bins)])
    thresholds = F.array(*[F.percentile_approx(col(f).cast("double"), shares, F.lit(20 * bins)) for f in features])
    y = col(label).cast("double")
    spread = train.groupBy(key).agg(F.count("*").alias("_n"), F.ceil(F.count("*") / block_rows).alias("_blocks"), thresholds.alias("_cuts"), F.min(y).alias("_least"), F.max(y).alias("_most"))
    spread = spread.checkpoint()
    packed = F.struct(F.xxhash64(*row_id).alias("id"), x.alias("x"), y.alias("y"))
    blocks = (
        train.select(key, packed.alias("_row"))
        .join(spread.select(key, "_blocks"), key)
        .groupBy(key, "_blocks", F.pmod(F.col("_row.id"), F.col("_blocks")).alias("_block"))
        .agg(F.collect_list("_row").alias("_rows"))
        .join(spread.select(key, "_cuts"), key)
        .checkpoint()
    )
    columns = [key, "_rows", "_cuts"]
    schema = f"`{key}` {train.schema[key].dataType.simpleString()}, {NODES}"

    # a key's trees are shared out only where there are too few keys to keep all cores busy
    keys, rows = spread.where("_blocks = 1").agg(F.count("*"), F.coalesce(F.sum("_n"), F.lit(0))).first()
    tasks = spark.sparkContext.defaultParallelism * 4
    at_once = max(TREES_AT_ONCE, -(-trees * keys // tasks))
    at_once = min(-(-at_once // TREES_AT_ONCE) * TREES_AT_ONCE, trees)

    def grow(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block, start = _Block(batch.column(1)[i].values, batch.column(2)[i].values), batch.column(3)[i].as_py()
                bins = np.ascontiguousarray(block.bins.T)
                for first in range(start, min(start + at_once, trees), TREES_AT_ONCE):
                    numbers = np.arange(first, min(first + TREES_AT_ONCE, start + at_once, trees))
                    levels = _grow_trees(bins, block.y, _weights(block.ids, numbers, seed), depth, min_rows, block.size)
                    for splits in levels:
                        # a mean may leave the range of its targets by a rounding error
                        splits[[3, 5, 6]] = np.clip(splits[[3, 5, 6]], block.y.min(), block.y.max())
                    yield _with_key(batch, i, _node_table(numbers, levels, block.cuts))

    starts = F.explode(F.sequence(F.lit(0), F.lit(trees - 1), F.lit(at_once)))
    alone = blocks.where("_blocks = 1").select(*columns, starts.alias("_first"))
    alone = alone.repartition(max(tasks, -(-trees // at_once) * rows // TASK_ROWS))  # few rows of much work each
    forests = alone.mapInArrow(grow, schema)
    large = blocks.where("_blocks > 1").select(*columns)
    if not large.isEmpty():
        grown = _grow_by_levels(large, key, schema, trees, depth, min_rows, seed)
        bounded = F.greatest(F.least("value", "_most"), F.col("_least"))
        grown = grown.join(spread.select(key, "_least", "_most"), key).withColumn("value", bounded).drop("_least", "_most")
        forests = forests.unionByName(grown)
    return forests.checkpoint() if checkpoint else forests


def _grow_by_levels(blocks: DataFrame, key: str, schema: str, trees: int, depth: int, min_rows: int, seed: int) -> DataFrame:
    """Forests of keys with several blocks: each level adds up the blocks' histograms and splits every node once."""
    keyed = schema.split(", ")[0]
    starts = F.explode(F.sequence(F.lit(0), F.lit(trees - 1)))
    levels = blocks.select(key, "_cuts").dropDuplicates([key]).select(key, starts.alias("tree"), F.expr("cast(array() as array<binary>)").alias("levels"))

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                block = _Block(batch.column(1)[i].values, batch.column(2)[i].values)
                for state in batch.column(3)[i].as_py():
                    node = np.zeros(len(block.y), np.int64)
                    for splits in state["levels"]:
                        node = _descend(node, block.bins, np.frombuffer(splits).reshape(7, -1))
                    weights = _weights(block.ids, np.array([state["tree"]]), seed)[0]
                    found = _histograms(block.bins, block.y, weights, node, 1 << len(state["levels"]), block.size)
                    yield _with_key(batch, i, pa.record_batch([pa.array([state["tree"]], pa.int32()), pa.array([found.tobytes()], pa.binary())], ["tree", "part"]))

    def split(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in parts:
            for part in batch.column(2):
                own = np.frombuffer(part.as_buffer())
                total = own.copy() if total is None else total + own
        width = 1 << int(batch.column(3)[0].as_py())
        splits = _best_splits(total.reshape(2, width, n_features, -1), min_rows)
        yield _with_key(batch, 0, pa.record_batch([pa.array([batch.column(1)[0].as_py()], pa.int32()), pa.array([splits.tobytes()], pa.binary())], ["tree", "splits"]))

    n_features = len(blocks.select("_cuts").first()[0])
    for level in range(depth):
        states = levels.withColumn("_part", F.expr(f"tree div {TREES_AT_ONCE}")).groupBy(key, "_part").agg(F.collect_list(F.struct("tree", "levels")).alias("_states"))
        parts = blocks.join(states, key).select(key, "_rows", "_cuts", "_states").mapInArrow(count, f"{keyed}, tree int, part binary")
        chosen = parts.withColumn("level", F.lit(level)).groupBy(key, "tree").applyInArrow(split, f"{keyed}, tree int, splits binary")
        levels = levels.join(chosen, [key, "tree"]).select(key, "tree", F.concat("levels", F.array("splits")).alias("levels")).checkpoint()

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(len(batch)):
                cuts = [np.unique(c) for c in batch.column(3)[i].as_py()]
                found = [np.frombuffer(s).reshape(7, 1, -1) for s in batch.column(2)[i].as_py()]
                yield _with_key(batch, i, _node_table(np.array([batch.column(1)[i].as_py()]), found, cuts))

    return levels.join(blocks.select(key, "_cuts").dropDuplicates([key]), key).mapInArrow(finish, schema)


def importances(forests: DataFrame, features: Sequence[str], key: str) -> DataFrame:
    """Rows ``(key, feature, importance)``: the features' shares of the drop in squared error, averaged over trees.

    They sum to 1 per key, or are all 0 where no tree has a split.
    """
    parts = [f"_{i}" for i in range(len(features))]
    gains = [F.coalesce(F.sum(F.when(F.col("feature") == i, F.col("gain"))), F.lit(0.0)).alias(part) for i, part in enumerate(parts)]
    of_all = reduce(add, map(F.col, parts), F.lit(0.0))
    share = lambda part: F.when(of_all > 0, F.col(part) / of_all).otherwise(F.lit(0.0))
    shares = forests.groupBy(key, "tree").agg(*gains).groupBy(key).agg(*[F.sum(share(part)).alias(part) for part in parts])
    rows = F.inline(F.array(*[F.struct(F.lit(name).alias("feature"), share(part).alias("importance")) for name, part in zip(features, parts)]))
    return shares.select(key, rows)


class ForestModel:
    """One fitted forest, saved as its table of nodes.

    A forest has at most ``trees * 2^(depth + 1)`` nodes, whatever it was trained on,
    so it travels with the scoring tasks and rows are scored where they lie.
    """

    def __init__(self, features: Sequence[str], nodes: pa.Table):
        self.features = list(features)
        tree, node = nodes["tree"].to_numpy(), nodes["node"].to_numpy()
        shape = int(tree.max()) + 1, int(node.max()) + 1
        self.feature, self.threshold, self.value = np.full(shape, -1), np.zeros(shape), np.zeros(shape)
        self.feature[tree, node] = nodes["feature"].fill_null(-1).to_numpy()
        self.threshold[tree, node] = nodes["threshold"].fill_null(0.0).to_numpy()
        self.value[tree, node] = nodes["value"].to_numpy()
        leaves = self.value[tree, node][nodes["feature"].is_null().to_numpy()]
        self.range = leaves.min(), leaves.max()

    @staticmethod
    def save(forest: DataFrame, features: Sequence[str], path: str) -> None:
        """Writes the nodes of one forest with the names of its features."""
        names = F.array(*map(F.lit, features))
        forest.withColumn("feature_name", F.get(names, F.col("feature"))).withColumn("features", names).coalesce(1).write.mode("overwrite").parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "ForestModel":
        return cls.of(spark.read.parquet(path))

    @classmethod
    def of(cls, forest: DataFrame, features: Sequence[str] | None = None) -> "ForestModel":
        features = features or forest.select("features").first()[0]
        return cls(features, forest.select("tree", "node", "feature", "threshold", "value").toArrow())

    def predict(self, x: np.ndarray) -> np.ndarray:
        """Mean of the leaves that each row of ``x`` reaches."""
        tree, out = np.arange(len(self.feature))[:, None], np.empty(len(x))
        for first in range(0, len(x), 4096):
            part = x[first : first + 4096]
            node = np.ones((len(tree), len(part)), np.int64)
            while (inner := self.feature[tree, node] >= 0).any():
                right = part[np.arange(len(part)), np.maximum(self.feature[tree, node], 0)] > self.threshold[tree, node]
                node = np.where(inner, 2 * node + right, node)
            out[first : first + 4096] = self.value[tree, node].mean(0)
        return np.clip(out, *self.range)

    def transform(self, df: DataFrame, out: str = "prediction") -> DataFrame:
        """``df`` with the forest's prediction; missing features count as 0."""
        return predict_by_key(df, {None: self}, F.lit(None), out)


def predict_by_key(df: DataFrame, models: dict[object, ForestModel], key: Column, out: str = "prediction") -> DataFrame:
    """``df`` with the prediction of the model that ``key`` names, null where there is none.  All models have the same features."""
    features = next(iter(models.values())).features
    x = F.array(*[F.coalesce(nan_to_null(col(f)), F.lit(0.0)) for f in features])
    target = df.withColumn(out, F.lit(None).cast("double")).schema

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys, rows = batch.column(batch.num_columns - 2).to_pylist(), batch.column(batch.num_columns - 1)
            rows, found = rows.flatten().to_numpy().reshape(len(batch), len(features)), np.full(len(batch), np.nan)
            for k in set(keys) & set(models):
                own = np.array([other == k for other in keys])
                found[own] = models[k].predict(rows[own])
            yield pa.record_batch([*batch.columns[:-2], pa.array(found, from_pandas=True)], [*batch.schema.names[:-2], out])

    return df.select("*", key.alias("_model"), x.alias("_x")).mapInArrow(score, target)
