"""Correlation matrices and paired correlations: Pearson, Spearman and Kendall tau-b.

Nulls are dropped per pair of fields (pairwise-complete).  A pair with fewer
than two complete rows, or a constant side, has no correlation (null).

* A wide frame is first turned into a long table of (key, field pair, x, y)
  rows by a narrow ``inline`` of the fixed pair list, keeping complete rows
  only.  Grouping by (key, pair) then spreads a long experiment over one
  group per pair.  (A single aggregation with hundreds of co-moment
  columns was measured to be about ten times slower: its generated code is
  too large to compile.)
* Pearson and Spearman matrices of a key of ordinary length are measured in one
  task from its wide rows.  A very long key spreads over many tasks, as follows.
* Pearson is one grouped aggregation of the co-moments ``regr_sxx``,
  ``regr_syy`` and ``regr_sxy``; these skip rows where either side is null,
  which is exactly pairwise-complete.
* Spearman ranks each pair's surviving values (average rank for ties) with
  running counts in one window sort per (key, anchor field), then applies
  Pearson to the ranks.
* Kendall tau-b has no Spark built-in.  Discordant pairs are counted by an
  O(n log^2 n) vectorised merge count, in one task for all field pairs of a
  key, or in one task per pair where a key has many rows.  A very long key is cut into value blocks first:
  pairs of rows in different blocks are counted from a grid of cell counts,
  the others block by block.
* The approximate Kendall counts from the grid alone, which has at most
  ``(2 * blocks)^2`` cells whatever the number of rows.  One task counts all
  field pairs of a key from the wide rows, unless the key is very long.
"""

from __future__ import annotations

import itertools
from collections.abc import Callable, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.window import Window

from kpilens.functions.columns import CONSTANT_SPREAD, col, nan_to_null, q

METHODS = ("pearson", "spearman", "kendall")


def _pairs(fields: Sequence[str]) -> list[tuple[int, int]]:
    return [(i, j) for i, j in itertools.combinations_with_replacement(range(len(fields)), 2)]


def _varies(n, ss, mean):
    """A sum of squared deviations that is a real spread, not a rounding residue."""
    return ss > n * F.pow(F.lit(CONSTANT_SPREAD) * F.abs(mean), 2)


def pearson_from_moments(n, sxx, syy, sxy, mx=None, my=None):
    mx = F.lit(0.0) if mx is None else mx
    my = F.lit(0.0) if my is None else my
    ok = (n >= 2) & (sxx > 0) & (syy > 0) & _varies(n, sxx, mx) & _varies(n, syy, my)
    return F.when(ok, F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(sxy, F.sqrt(sxx * syy)))))


def _square(upper: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Mirror an upper-triangle (field_a <= field_b by position) table into the full square."""
    lower = upper.filter(F.col("field_a") != F.col("field_b")).select(
        *keys, F.col("field_b").alias("field_a"), F.col("field_a").alias("field_b"), "correlation"
    )
    return upper.unionByName(lower)


def _sql_str(text: str) -> str:
    """A SQL string literal."""
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _sql_value(name: str) -> str:
    """SQL for a field read as DOUBLE with NaN as NULL."""
    return f"nanvl(CAST({q(name)} AS DOUBLE), CAST(NULL AS DOUBLE))"


def _anchored_correlations(anchored: DataFrame, keys: Sequence[str], fields: Sequence[str], xs: Sequence[str], ys: Sequence[str]) -> DataFrame:
    """Pearson coefficients of (field_a, field j) from an anchored table.

    ``anchored`` has one row per key, original row and anchor field
    ``field_a``; ``xs[j]`` and ``ys[j]`` are SQL expressions giving the
    pair's two values on that row (null when missing).  One grouped
    aggregation per (key, field_a) yields the co-moments with every field j.
    The expressions are written as SQL text: a few hundred of them built
    column by column would cost more in plan construction than in running.
    """
    aggs = []
    for j in range(len(fields)):
        x, y = xs[j], ys[j]
        for name, fn in (("n", "regr_count"), ("xx", "regr_sxx"), ("yy", "regr_syy"), ("xy", "regr_sxy"), ("mx", "regr_avgx"), ("my", "regr_avgy")):
            aggs.append(F.expr(f"{fn}({y}, {x}) AS {name}{j}"))
    mom = anchored.groupBy(*keys, "field_a").agg(*aggs)
    cells = []
    for j, field in enumerate(fields):
        n, xx, yy, xy, mx, my = (f"{p}{j}" for p in ("n", "xx", "yy", "xy", "mx", "my"))
        ok = (
            f"{n} >= 2 AND {xx} > 0 AND {yy} > 0"
            f" AND {xx} > {n} * pow({CONSTANT_SPREAD!r} * abs({mx}), 2)"
            f" AND {yy} > {n} * pow({CONSTANT_SPREAD!r} * abs({my}), 2)"
        )
        r = f"CASE WHEN {ok} THEN least(1.0D, greatest(-1.0D, try_divide({xy}, sqrt({xx} * {yy})))) END"
        cells.append(f"named_struct('field_b', {_sql_str(field)}, 'correlation', CAST({r} AS DOUBLE))")
    return mom.select(*keys, "field_a", F.expr(f"inline(array({', '.join(cells)}))"))


def _average_ranks(values: np.ndarray) -> np.ndarray:
    """Ranks from 1, ties sharing their average rank."""
    _, place, counts = np.unique(values, return_inverse=True, return_counts=True)
    return (np.cumsum(counts) - (counts - 1) / 2)[place]


def _paired_ranks(values: np.ndarray) -> Callable[[int], tuple[np.ndarray, np.ndarray]]:
    """For a field, its ranks among the rows that hold each other field, and the other fields' ranks among its own rows."""
    patterns, pattern = np.unique(~np.isnan(values), axis=1, return_inverse=True)
    pattern = pattern.reshape(-1)
    ranks = np.full((values.shape[1], patterns.shape[1], len(values)), np.nan)
    for i in range(values.shape[1]):
        for k in range(patterns.shape[1]):
            both = patterns[:, k] & patterns[:, pattern[i]]
            ranks[i, k, both] = _average_ranks(values[both, i])
    return lambda i: (ranks[i, pattern].T, ranks[:, pattern[i]].T)


def _whole_correlations(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], ranked: bool) -> DataFrame:
    """Pearson coefficients of the values or their ranks, with all pairs of a key measured in one task."""
    names = ("__n", "__xx", "__yy", "__xy", "__mx", "__my")
    pair = [T.StructField(c, T.StringType()) for c in ("field_a", "field_b")]
    schema = T.StructType([*[frame.schema[k] for k in keys], *pair, *[T.StructField(c, T.DoubleType()) for c in names]])

    def measure(rows: pa.Table) -> pa.Table:
        values = np.stack([rows[f"__v{i}"].to_numpy() for i in range(len(fields))], 1)
        sides = _paired_ranks(values) if ranked else lambda i: (values[:, [i]], values)
        found = []
        for i in range(len(fields)):
            x, y = sides(i)
            both = ~(np.isnan(x) | np.isnan(y))
            n = both.sum(0)
            mx, my = (np.where(both, v, 0.0).sum(0) / np.maximum(n, 1) for v in (x, y))
            dx, dy = np.where(both, x - mx, 0.0), np.where(both, y - my, 0.0)
            found.append([n, (dx * dx).sum(0), (dy * dy).sum(0), (dx * dy).sum(0), mx, my])
        moments = np.concatenate(found, 1)
        own_keys = [pa.repeat(rows[k][0], len(fields) ** 2) for k in keys]
        named = [pa.array([a for a in fields for _ in fields]), pa.array([*fields] * len(fields))]
        return pa.table([*own_keys, *named, *map(pa.array, moments)], names=schema.names)

    moments = _plain_values(frame, fields, keys).groupBy(*keys).applyInArrow(measure, schema)
    return moments.select(*keys, "field_a", "field_b", pearson_from_moments(*map(F.col, names)).alias("correlation"))


def _square_correlations(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], ranked: bool, task_rows: int = 1 << 17) -> DataFrame:
    """Pearson or Spearman coefficients of all ordered field pairs.

    A key with up to ``task_rows`` rows is measured in one task, so its rows move
    once and unexpanded; a longer one spreads over many tasks.
    """
    spread = spearman_matrix if ranked else pearson_matrix
    sizes = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    if sizes.where(F.col("__rows") > task_rows).isEmpty():
        return _whole_correlations(frame, fields, keys, ranked)
    sized = frame.join(sizes, list(keys))
    short, long = (sized.where(c).drop("__rows") for c in (F.col("__rows") <= task_rows, F.col("__rows") > task_rows))
    return _whole_correlations(short, fields, keys, ranked).unionByName(spread(long, fields, keys))


def pearson_matrix(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Pearson matrix per key, anchored on one field at a time.

    Each wide row becomes one row per non-null field ``a`` (its value ``x``)
    that still carries every field's value as a plain column; grouping by
    (key, a) then aggregates the co-moments of ``x`` with each field ``b``
    over the rows where ``b`` is present.  For 14 fields this is a 14-fold
    rather than a 105-fold row expansion.
    """
    n = len(fields)
    vals = [_sql_value(f) for f in fields]
    entries = ", ".join(f"named_struct('field_a', {_sql_str(f)}, '__x', {vals[i]})" for i, f in enumerate(fields))
    anchored = frame.select(
        *[col(k) for k in keys],
        *[F.expr(f"{v} AS __v{j}") for j, v in enumerate(vals)],
        F.expr(f"inline(array({entries}))"),
    ).filter(F.col("__x").isNotNull())
    return _anchored_correlations(anchored, keys, fields, ["__x"] * n, [f"__v{j}" for j in range(n)])


def spearman_matrix(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",), row_key: Sequence[str] = ("time",)) -> DataFrame:
    """Spearman matrix per key with ranks taken within each pair's complete rows.

    Rows are anchored on each non-null field ``a`` (a 14-fold expansion for
    14 fields) and sorted once by ``a``'s value within (key, a).  Running
    counts of the rows where field ``b`` is present then give the average
    rank of ``a`` among the pair's complete rows, for every ``b`` at once.
    The ranks are regrouped per original row (``row_key`` must identify a
    row within a key) so that each pair's two ranks meet, and the Pearson
    coefficient of the ranks is aggregated as in :func:`pearson_matrix`.
    """
    n = len(fields)
    vals = [_sql_value(f) for f in fields]
    entries = ", ".join(f"named_struct('__a', {i}, '__x', {vals[i]})" for i in range(n))
    anchored = frame.select(
        *[col(k) for k in (*keys, *row_key)],
        *[F.expr(f"{v} AS __v{j}") for j, v in enumerate(vals)],
        F.expr(f"inline(array({entries}))"),
    ).filter(F.col("__x").isNotNull())
    part = ", ".join(q(k) for k in keys)
    upto = f"PARTITION BY {part}, __a ORDER BY __x RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW"
    same = f"PARTITION BY {part}, __a, __x"
    ranks = []
    for j in range(n):
        m = f"CASE WHEN __v{j} IS NOT NULL THEN 1 ELSE 0 END"
        ranks.append(f"CASE WHEN __v{j} IS NOT NULL THEN sum({m}) OVER ({upto}) - (sum({m}) OVER ({same}) - 1) / 2.0D END")
    ranked = anchored.select(*[col(k) for k in (*keys, *row_key)], "__a", F.expr(f"array({', '.join(ranks)}) AS __r"))
    wide = ranked.groupBy(*keys, *row_key).pivot("__a", list(range(n))).agg(F.first("__r", ignorenulls=True))
    regrouped = ", ".join(
        f"named_struct('field_a', {_sql_str(fields[a])}, 'xs', `{a}`, 'ys', array({', '.join(f'`{b}`[{a}]' for b in range(n))}))"
        for a in range(n)
    )
    pairs = wide.select(*[col(k) for k in keys], F.expr(f"inline(array({regrouped}))")).filter(F.col("xs").isNotNull())
    return _anchored_correlations(pairs, keys, fields, [f"xs[{j}]" for j in range(n)], [f"ys[{j}]" for j in range(n)])


def pair_long(frame: DataFrame, fields: Sequence[str], keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Long table ``(*keys, field_a, field_b, x, y)`` of complete rows for every pair a <= b."""
    vals = [_sql_value(f) for f in fields]
    entries = ", ".join(
        f"named_struct('field_a', {_sql_str(fields[i])}, 'field_b', {_sql_str(fields[j])}, 'x', {vals[i]}, 'y', {vals[j]})"
        for i, j in _pairs(fields)
    )
    long = frame.select(*[col(k) for k in keys], F.expr(f"inline(array({entries}))"))
    return long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())


def pearson_long(long: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Pearson coefficient per group of a long ``(keys, x, y)`` table with complete rows."""
    yc, xc = nan_to_null(F.col(y)), nan_to_null(F.col(x))
    mom = long.groupBy(*keys).agg(
        F.regr_count(yc, xc).alias("_n"),
        F.regr_sxx(yc, xc).alias("_xx"),
        F.regr_syy(yc, xc).alias("_yy"),
        F.regr_sxy(yc, xc).alias("_xy"),
        F.regr_avgx(yc, xc).alias("_mx"),
        F.regr_avgy(yc, xc).alias("_my"),
    )
    r = pearson_from_moments(F.col("_n"), F.col("_xx"), F.col("_yy"), F.col("_xy"), F.col("_mx"), F.col("_my"))
    return mom.select(*keys, r.alias("correlation"))


def average_rank(long: DataFrame, keys: Sequence[str], value: str, out: str) -> DataFrame:
    """Rank of ``value`` within its group, ties sharing their average rank (1-based)."""
    order = Window.partitionBy(*keys).orderBy(value)
    ties = Window.partitionBy(*keys, value)
    return long.withColumn(out, F.rank().over(order) + (F.count(F.lit(1)).over(ties) - 1) / 2.0)


def spearman_long(long: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Spearman coefficient per group: Pearson of average ranks."""
    ranked = average_rank(average_rank(long, keys, x, "_rx"), keys, y, "_ry")
    return pearson_long(ranked, keys, "_rx", "_ry")


def count_inversions(a: np.ndarray) -> int:
    """Pairs i < j with a[i] > a[j], by a bottom-up merge count vectorised per level."""
    a = np.asarray(a, dtype=np.int64)
    n = len(a)
    if n < 2:
        return 0
    a = a - a.min()
    m = int(a.max()) + 1
    idx = np.arange(n, dtype=np.int64)
    inv = 0
    width = 1
    while width < n:
        run = idx // width
        pair = run // 2
        right = (run % 2) == 1
        key = pair * m + a
        left_keys = key[~right]
        rk = key[right]
        rp = pair[right]
        le = np.searchsorted(left_keys, rk, side="right")
        end = np.searchsorted(left_keys, (rp + 1) * m, side="left")
        inv += int((end - le).sum())
        a = np.sort(key) - pair * m
        width *= 2
    return inv


def _tie_pairs(values: np.ndarray) -> int:
    _, counts = np.unique(values, return_counts=True)
    return int((counts * (counts - 1) // 2).sum())


def _untied_score(x: np.ndarray, y: np.ndarray) -> tuple[int, int, int]:
    """Concordant less discordant pairs, where ties count as neither, and the pairs tied in x and in y."""
    order = np.lexsort((y, x))
    xs, ys = x[order], y[order]
    joint = np.ones(len(xs), dtype=bool)
    joint[1:] = (xs[1:] != xs[:-1]) | (ys[1:] != ys[:-1])
    n, tied_x, tied_y = len(xs), _tie_pairs(xs), _tie_pairs(ys)
    untied = n * (n - 1) // 2 - tied_x - tied_y + _tie_pairs(np.cumsum(joint))
    return untied - 2 * count_inversions(np.unique(ys, return_inverse=True)[1]), tied_x, tied_y


def kendall_tau_b(x: np.ndarray, y: np.ndarray) -> float:
    """Kendall tau-b of two complete samples; NaN when undefined."""
    score, tied_x, tied_y = _untied_score(x, y)
    pairs = len(x) * (len(x) - 1) // 2
    if pairs in (tied_x, tied_y):
        return float("nan")
    return float(score / np.sqrt(float(pairs - tied_x) * float(pairs - tied_y)))


def kendall_long(long: DataFrame, keys: Sequence[str], x: str = "x", y: str = "y") -> DataFrame:
    """Kendall tau-b per group of a long ``(keys, x, y)`` table with complete rows."""
    key_fields = [long.schema[k] for k in keys]
    schema = T.StructType([*key_fields, T.StructField("correlation", T.DoubleType())])

    def tau(pdf: pd.DataFrame) -> pd.DataFrame:
        r = kendall_tau_b(pdf[x].to_numpy(dtype=float), pdf[y].to_numpy(dtype=float))
        row = {k: [pdf[k].iloc[0]] for k in keys}
        row["correlation"] = [None if np.isnan(r) else r]
        return pd.DataFrame(row)

    return long.select(*keys, x, y).groupBy(*keys).applyInPandas(tau, schema)


def block_bounds(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], blocks: int = 256, accuracy: int = 5000) -> DataFrame:
    """The boundaries of each field's value blocks per key, ``__q0``, ``__q1``, ..., from one sketch of bounded size each."""
    probs = ", ".join(repr(i / blocks) for i in range(1, blocks))
    return frame.groupBy(*keys).agg(
        *[F.expr(f"percentile_approx({_sql_value(f)}, array({probs}), {accuracy}) AS __q{i}") for i, f in enumerate(fields)]
    )


def block_index(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], blocks: int = 256, accuracy: int = 5000) -> DataFrame:
    """Add ``__b_<field>``: the value block (0 .. 2 * blocks - 2) of each value within its key, in value order.

    Boundaries come from one ``percentile_approx`` sketch per key and field
    (bounded memory); equal values always share a block.  Twice the number of
    boundaries below a value gives its block, found by a two-level search:
    first among every ``step``-th boundary, then within one run of ``step``.
    A value so common that it fills several boundaries has the odd block after
    that to itself, so rare values next to it are not lost in its block.
    """
    step = max(1, int(round(blocks**0.5)))
    bounds = block_bounds(frame, fields, keys, blocks, accuracy).select(
        *keys,
        *[F.col(f"__q{i}") for i in range(len(fields))],
        *[F.expr(f"filter(__q{i}, (__bound, __k) -> (__k + 1) % {step} = 0) AS __c{i}") for i in range(len(fields))],
    )
    # only few keys are long enough for blocks; broadcasting their bounds leaves the rows of each spread over tasks
    joined = frame.join(F.broadcast(bounds), list(keys))
    below, idx = [], []
    for i, f in enumerate(fields):
        v = _sql_value(f)
        # the lambda variable must not shadow a field name
        coarse = f"size(filter(__c{i}, __bound -> __bound < {v}))"
        fine = f"size(filter(slice(__q{i}, {coarse} * {step} + 1, {step - 1}), __bound -> __bound < {v}))" if step > 1 else "0"
        below.append(F.expr(f"{coarse} * {step} + {fine} AS __n{i}"))
        common = f"coalesce(get(__q{i}, __n{i}) = {v} AND get(__q{i}, __n{i} + 1) = {v}, false)"
        idx.append(F.expr(f"2 * __n{i} + int({common}) AS `__b_{f}`"))
    return joined.select("*", *below).select(*[col(c) for c in frame.columns], *idx)


def _grid_score(grid: np.ndarray) -> float:
    """Concordant less discordant pairs of rows that differ in both blocks, from the number of rows per cell."""
    # cum[i, j] = rows in the first i blocks of x and the first j blocks of y
    cum = np.zeros((grid.shape[0] + 1, grid.shape[1] + 1))
    cum[1:, 1:] = grid.cumsum(0).cumsum(1)
    concordant = (grid * cum[:-1, :-1]).sum()
    discordant = (grid * (cum[:-1, -1][:, None] - cum[:-1, 1:])).sum()
    return concordant - discordant


def _tied_pairs(frame: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Complete rows ``_n`` of each ordered field pair, and their pairs ``_t`` that are tied in ``field_a``.

    Rows are grouped by one field's value at a time, where they count for every other field at once.
    """
    vals = [_sql_value(f) for f in fields]
    entries = ", ".join(f"named_struct('field_a', {_sql_str(f)}, '__x', {v})" for f, v in zip(fields, vals))
    present = [F.expr(f"{v} IS NOT NULL AS __p{j}") for j, v in enumerate(vals)]
    anchored = frame.select(*[col(k) for k in keys], *present, F.expr(f"inline(array({entries}))")).where("__x IS NOT NULL")
    counts = anchored.groupBy(*keys, "field_a", "__x").agg(*[F.count_if(f"__p{j}").alias(f"__c{j}") for j in range(len(fields))])
    sums = [F.expr(f"named_struct('field_b', {_sql_str(f)}, '_n', sum(__c{j}), '_t', sum(__c{j} * (__c{j} - 1) / 2)) AS __s{j}") for j, f in enumerate(fields)]
    names = ", ".join(f"__s{j}" for j in range(len(fields)))
    return counts.groupBy(*keys, "field_a").agg(*sums).select(*[col(k) for k in keys], "field_a", F.expr(f"inline(array({names}))")).where("_n > 0")


def _plain_values(frame: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """The keys and the fields' values ``__v0``, ``__v1``, ..., null where missing."""
    return frame.select(*[col(k) for k in keys], *[F.expr(f"{_sql_value(f)} AS __v{i}") for i, f in enumerate(fields)])


def _pair_schema(frame: DataFrame, keys: Sequence[str]) -> T.StructType:
    names = [T.StructField(c, T.StringType()) for c in ("field_a", "field_b")]
    return T.StructType([*[frame.schema[k] for k in keys], *names, T.StructField("correlation", T.DoubleType())])


def _pair_table(rows: pa.Table, keys: Sequence[str], found: Sequence[tuple[str, str, float]], schema: T.StructType) -> pa.Table:
    """The correlations of field pairs of the key that ``rows`` belong to; NaN becomes null."""
    named = [pa.array([pair[side] for pair in found], pa.string()) for side in (0, 1)]
    own_keys = [pa.repeat(rows[k][0], len(found)) for k in keys]
    return pa.table([*own_keys, *named, pa.array(np.array([r for _, _, r in found], float), from_pandas=True)], names=schema.names)


def _grid_kendall(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], blocks: int) -> DataFrame:
    """Kendall tau-b per (key, field pair) between value blocks, with all pairs of a key counted in one task."""
    pairs = _pairs(fields)
    schema = _pair_schema(frame, keys)

    def tau(rows: pa.Table, bounds: pa.Table) -> pa.Table:
        known, value, block = [], [], []
        for i in range(len(fields)):
            v = rows[f"__v{i}"].to_numpy()
            cuts = np.array(bounds[f"__q{i}"][0].as_py() or [], float)
            below, after = np.searchsorted(cuts, v), np.append(cuts, [np.nan, np.nan])
            own = (after[below] == v) & (after[below + 1] == v)
            known.append(~np.isnan(v))
            value.append(np.unique(v, return_inverse=True)[1])
            block.append(np.unique(2 * below + own, return_inverse=True)[1])
        found = []
        for i, j in pairs:
            both = np.flatnonzero(known[i] & known[j])
            if not len(both):
                continue
            n = len(both) * (len(both) - 1) // 2
            tied_x, tied_y = (int((c * (c - 1) // 2).sum()) for c in (np.bincount(value[k][both]) for k in (i, j)))
            if n in (tied_x, tied_y):
                found.append((fields[i], fields[j], np.nan))
                continue
            shape = int(block[i].max()) + 1, int(block[j].max()) + 1
            grid = np.bincount(block[i][both] * shape[1] + block[j][both], minlength=shape[0] * shape[1]).reshape(shape).astype(float)
            tau_b = _grid_score(grid) / (np.sqrt(float(n - tied_x)) * np.sqrt(float(n - tied_y)))
            found.append((fields[i], fields[j], max(-1.0, min(1.0, tau_b))))
        return _pair_table(rows, keys, found, schema)

    values = _plain_values(frame, fields, keys)
    bounds = block_bounds(frame, fields, keys, blocks).withColumnsRenamed({k: f"__k{i}" for i, k in enumerate(keys)})
    return values.groupBy(*keys).cogroup(bounds.groupBy(*[f"__k{i}" for i in range(len(keys))])).applyInArrow(tau, schema)


def approx_kendall_matrix_long(frame: DataFrame, fields: Sequence[str], keys: Sequence[str], blocks: int = 256, task_rows: int = 1 << 20) -> DataFrame:
    """Kendall tau-b per (key, field pair), counted between value blocks only.

    A key with up to ``task_rows`` rows is counted in one task; the cells of a
    longer one are counted where its rows lie and added up.
    """
    sizes = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    if sizes.where(F.col("__rows") > task_rows).isEmpty():
        return _grid_kendall(frame, fields, keys, blocks)
    sized = frame.join(sizes, list(keys))
    short, long = (sized.where(c).drop("__rows") for c in (F.col("__rows") <= task_rows, F.col("__rows") > task_rows))
    return _grid_kendall(short, fields, keys, blocks).union(blocked_kendall_matrix_long(long, fields, keys, blocks, inside=False))


def blocked_kendall_matrix_long(
    frame: DataFrame, fields: Sequence[str], keys: Sequence[str], blocks: int = 256, inside: bool = True
) -> DataFrame:
    """Kendall tau-b per (key, field pair), counted between and inside value blocks.

    A pair of rows in different blocks on both sides is counted from the grid
    of cell counts.  With ``inside``, pairs that share a block of x are counted
    among the rows of that block, and those that share only a block of y among
    the rows of that one, where the block of x stands for x.  The result is
    then exact, and no task holds more than about ``2 / blocks`` of a key's
    rows.  Without it such pairs are left out, at most about one in ``blocks``
    untied pairs per side.  Tie corrections are exact either way.
    """
    blocked = block_index(frame, fields, keys, blocks)
    vals = [_sql_value(f) for f in fields]
    entries = ", ".join(
        f"named_struct('field_a', {_sql_str(fields[i])}, 'field_b', {_sql_str(fields[j])}, 'x', {vals[i]}, 'y', {vals[j]},"
        f" 'bx', {q('__b_' + fields[i])}, 'by', {q('__b_' + fields[j])})"
        for i, j in _pairs(fields)
    )
    long = blocked.select(*[col(k) for k in keys], F.expr(f"inline(array({entries}))")).filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    gk = [*keys, "field_a", "field_b"]
    cells = long.groupBy(*gk, "bx", "by").agg(F.count(F.lit(1)).alias("c"))
    ties = _tied_pairs(frame, fields, keys)
    ties_x = ties.select(*gk, F.col("_t").alias("_tx"), "_n")
    ties_y = ties.select(*keys, F.col("field_b").alias("field_a"), F.col("field_a").alias("field_b"), F.col("_t").alias("_ty"))
    schema = T.StructType([*[long.schema[k] for k in gk], T.StructField("_s", T.DoubleType())])

    def scored(pdf: pd.DataFrame, score: float) -> pd.DataFrame:
        return pd.DataFrame({**{k: [pdf[k].iloc[0]] for k in gk}, "_s": [float(score)]})

    def between(pdf: pd.DataFrame) -> pd.DataFrame:
        rows, i = np.unique(pdf["bx"].to_numpy(), return_inverse=True)
        columns, j = np.unique(pdf["by"].to_numpy(), return_inverse=True)
        g = np.zeros((len(rows), len(columns)))
        g[i, j] = pdf["c"].to_numpy(dtype=float)
        return scored(pdf, _grid_score(g))

    def within(pdf: pd.DataFrame) -> pd.DataFrame:
        return scored(pdf, _untied_score(pdf["u"].to_numpy(dtype=float), pdf["v"].to_numpy(dtype=float))[0])

    s = cells.groupBy(*gk).applyInPandas(between, schema)
    if inside:
        sides = "inline(array(named_struct('side', 0, 'block', bx, 'u', x, 'v', y), named_struct('side', 1, 'block', by, 'u', double(bx), 'v', y)))"
        # an odd block holds a single value, so all its pairs are tied
        shared = long.select(*gk, F.expr(sides)).where("block % 2 = 0")
        s = s.union(shared.groupBy(*gk, "side", "block").applyInPandas(within, schema)).groupBy(*gk).agg(F.sum("_s").alias("_s"))
    out = s.join(ties_x, gk).join(ties_y, gk)
    n0 = F.col("_n") * (F.col("_n") - 1) / 2
    den = F.sqrt(n0 - F.col("_tx")) * F.sqrt(n0 - F.col("_ty"))
    ok = (F.col("_n") >= 2) & (n0 > F.col("_tx")) & (n0 > F.col("_ty"))
    tau = F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col("_s"), den)))
    return out.select(*gk, F.when(ok, tau).alias("correlation"))


def _whole_kendall(frame: DataFrame, fields: Sequence[str], keys: Sequence[str]) -> DataFrame:
    """Exact Kendall tau-b per (key, field pair), with all pairs of a key counted in one task."""
    pairs = _pairs(fields)
    schema = _pair_schema(frame, keys)

    def tau(rows: pa.Table) -> pa.Table:
        values = [rows[f"__v{i}"].to_numpy() for i in range(len(fields))]
        found = []
        for i, j in pairs:
            both = ~(np.isnan(values[i]) | np.isnan(values[j]))
            if both.any():
                found.append((fields[i], fields[j], kendall_tau_b(values[i][both], values[j][both])))
        return _pair_table(rows, keys, found, schema)

    return _plain_values(frame, fields, keys).groupBy(*keys).applyInArrow(tau, schema)


def kendall_matrix_long(
    frame: DataFrame, fields: Sequence[str], keys: Sequence[str], task_rows: int = 1 << 20, whole_rows: int = 1 << 15
) -> DataFrame:
    """Exact Kendall tau-b per (key, field pair).

    A key with up to ``whole_rows`` rows is counted in one task, one with up to
    ``task_rows`` in one task per field pair, a longer one between and inside
    value blocks.
    """
    gk = [*keys, "field_a", "field_b"]
    sizes = frame.groupBy(*keys).agg(F.count(F.lit(1)).alias("__rows"))
    most = sizes.agg(F.max("__rows")).first()[0] or 0
    if most <= min(whole_rows, task_rows):
        return _whole_kendall(frame, fields, keys)
    sized, rows = frame.join(sizes, list(keys)), F.col("__rows")
    whole_rows = min(whole_rows, task_rows)
    short, medium, long = (sized.where(c).drop("__rows") for c in (rows <= whole_rows, (rows > whole_rows) & (rows <= task_rows), rows > task_rows))
    out = _whole_kendall(short, fields, keys).union(kendall_long(pair_long(medium, fields, keys), gk))
    return out.union(blocked_kendall_matrix_long(long, fields, keys)) if most > task_rows else out


def correlate_long(long: DataFrame, keys: Sequence[str], method: str = "pearson") -> DataFrame:
    m = method.strip().lower()
    if m == "pearson":
        return pearson_long(long, keys)
    if m == "spearman":
        return spearman_long(long, keys)
    if m == "kendall":
        return kendall_long(long, keys)
    raise ValueError(f"unknown correlation method {method!r}; use pearson, spearman or kendall")


def correlation_matrix(frame: DataFrame, fields: Sequence[str], method: str = "pearson", keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Full square matrix ``(*keys, field_a, field_b, correlation)`` including the diagonal.

    ``method`` is pearson, spearman, kendall or approx_kendall.
    """
    gk = [*keys, "field_a", "field_b"]
    m = method.strip().lower()
    diag_fix = F.expr("CASE WHEN field_a = field_b THEN CASE WHEN correlation IS NOT NULL THEN 1.0D END ELSE correlation END")
    if m in ("pearson", "spearman"):
        square = _square_correlations(frame, fields, keys, m == "spearman").withColumn("correlation", diag_fix)
        names = ", ".join(f"named_struct('field_a', {_sql_str(a)}, 'field_b', {_sql_str(b)})" for a in fields for b in fields)
        grid = frame.select(*keys).distinct().select(*keys, F.expr(f"inline(array({names}))"))
        return grid.join(square, gk, "left")
    if m == "approx_kendall":
        upper = approx_kendall_matrix_long(frame, fields, keys)
    elif m == "kendall":
        upper = kendall_matrix_long(frame, fields, keys)
    else:
        upper = correlate_long(pair_long(frame, fields, keys), gk, method)
    upper = upper.withColumn("correlation", diag_fix)
    # pairs without any complete row form no group: add them back as null
    names = ", ".join(f"named_struct('field_a', {_sql_str(fields[i])}, 'field_b', {_sql_str(fields[j])})" for i, j in _pairs(fields))
    grid = frame.select(*keys).distinct().select(*keys, F.expr(f"inline(array({names}))"))
    full = grid.join(upper, gk, "left")
    return _square(full, keys)


def correlate_paired(aligned: DataFrame, method: str = "pearson", key: str = "field") -> DataFrame:
    """Per field, the correlation of ``value_a`` with ``value_b`` over rows where both are present."""
    long = aligned.select(key, nan_to_null(F.col("value_a")).alias("x"), nan_to_null(F.col("value_b")).alias("y"))
    complete = long.filter(F.col("x").isNotNull() & F.col("y").isNotNull())
    fields = aligned.select(key).distinct()
    return fields.join(correlate_long(complete, [key], method), key, "left")


def prune_correlations(matrix: DataFrame, keys: Sequence[str] = ("experiment_id",)) -> DataFrame:
    """Drop fields whose off-diagonal correlations are all null, per key."""
    defined = (
        matrix.filter((F.col("field_a") != F.col("field_b")) & F.col("correlation").isNotNull())
        .select(*keys, F.col("field_a").alias("field"))
        .distinct()
    )
    a = defined.withColumnRenamed("field", "field_a")
    b = defined.withColumnRenamed("field", "field_b")
    kept = matrix.join(a, [*keys, "field_a"], "left_semi").join(b, [*keys, "field_b"], "left_semi")
    return kept.select(*keys, "field_a", "field_b", "correlation")
