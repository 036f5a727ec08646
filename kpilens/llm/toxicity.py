"""Toxicity scores from a weighted lexicon.

Texts are folded first: lower case, look-alike letters of other scripts and
digits that stand for letters become plain letters, anything else a space.  An
Aho-Corasick automaton then finds all lexicon terms at the starts of words in
one pass; terms inside an exception phrase don't count.  The summed weight, also
taken per word, gives the score.

Terms are words or word beginnings that occur far more often in documents
labelled toxic.  Terms, weights and score curve are learned from a bounded sample
of labelled rows.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import groupby

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.tables import crc_fold, documents, read_table, stored
from kpilens.llm.textkernel import Words, slices, text_bytes

#: Most labelled rows that a lexicon is learned from: those not toxic, and those toxic.
SAMPLE_ROWS = (12_000, 4000)
#: Least likelihood ratio statistic of a term; chance reaches it less than once in a million terms.
EVIDENCE = 25.0
SHORTEST, LONGEST = 4, 8
#: Harmless phrases that contain words of abuse.
EXCEPTIONS = ("trash can", "trash bag", "trash bin", "clown fish", "circus clown", "idiot proof")

_LOOK_ALIKE = str.maketrans("0134579@$аеорсухіјѕԁһαεικνορτυ", "oieastgasaeopcyxijsdhaeiknoptu")
_JOINED = {ord(c) for c in "'’"}


class _Folding(dict):
    """Translation of one character, worked out when it is first met."""

    def __missing__(self, code: int) -> str | int | None:
        letter = chr(code).lower().translate(_LOOK_ALIKE)
        out = None if code in _JOINED else letter if letter.isalpha() else " "
        self[code] = out
        return out


_folding = _Folding()


def folded(text: str) -> str:
    """Letters in lower case without disguises, all else as spaces, a space at each end."""
    return f" {text.translate(_folding)} "


@dataclass(frozen=True)
class Lexicon:
    """Weights of word beginnings, harmless phrases, and the curve from matched weight to score."""

    weights: dict[str, float] = field(default_factory=dict)
    exceptions: tuple[str, ...] = EXCEPTIONS
    curve: tuple[float, float, float] = (-4.0, 1.0, 1.0)

    def automaton(self) -> ahocorasick.Automaton:
        out = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            out.add_word(f" {term}", (weight, len(term)))
        for phrase in self.exceptions:
            if (plain := folded(phrase)).strip():
                out.add_word(plain, (0.0, len(plain) - 1))
        if len(out):
            out.make_automaton()
        return out


def _matched(text: str, automaton: ahocorasick.Automaton) -> tuple[float, int]:
    """Weight of all terms outside exception phrases, and the number of words."""
    plain = folded(text)
    words = len(plain.split())
    if not len(automaton):
        return 0.0, words
    found = [(end - size, end, weight) for end, (weight, size) in automaton.iter(plain)]
    found.sort()
    total, harmless = 0.0, -1  # how far the exception phrases met so far reach
    for at, phrases in groupby(found, lambda hit: hit[0]):
        hits = list(phrases)
        harmless = max([harmless, *(end for _, end, weight in hits if weight == 0.0)])
        if at >= harmless:
            total += sum(weight for _, _, weight in hits)
    return total, words


def _features(weight: np.ndarray, words: np.ndarray) -> np.ndarray:
    return np.stack([np.ones(len(weight)), np.log1p(weight), np.log1p(100 * weight / np.maximum(words, 1))], 1)


def _scores(found: np.ndarray, curve: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(_features(found[:, 0], found[:, 1]) @ curve, -30, 30)))


def _families(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Adds the smallest hash of three words in a row, which near copies mostly share."""
    for batch in batches:
        for first, last in slices(batch.column(0)):
            part = batch.slice(first, last - first)
            hashes, at = Words(*text_bytes(part.column(0))).shingles(3)
            least, full = np.zeros(len(part), np.uint64), np.flatnonzero(np.diff(at))
            if len(full):
                least[full] = np.minimum.reduceat(hashes, at[full])
            yield pa.record_batch([*part.columns, least.view(np.int64)], ["text", "label", "family"])


def _term_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts: dict[int, Counter] = {0: Counter(), 1: Counter()}
    for batch in batches:
        for text, label in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            words = set(folded(text).split())
            counts[label].update({w[:n] for w in words for n in range(SHORTEST, min(len(w), LONGEST) + 1)})
    for label, found in counts.items():
        yield pa.record_batch(
            [pa.array(list(found), pa.string()), pa.array(list(found.values()), pa.int64()), pa.array([label] * len(found), pa.int32())],
            ["term", "n", "label"],
        )


def _evidence(toxic: int, clean: int) -> Column:
    """Likelihood ratio statistic (G) of a term being equally common in ``toxic`` and ``clean`` texts."""
    rate = (F.col("toxic") + F.col("clean")) / (toxic + clean)

    def part(n: Column, expected: Column) -> Column:
        return F.when(n > 0, n * F.log(n / expected)).otherwise(0.0)

    sides = ((F.col("toxic"), toxic), (F.col("clean"), clean))
    return 2 * sum(part(n, of * rate) + part(of - n, of * (1 - rate)) for n, of in sides)


def _shortest_terms(odds: dict[str, float]) -> dict[str, float]:
    """Log odds of the terms that begin with no other one."""
    return {t: math.log(o) for t, o in odds.items() if not any(t[:n] in odds for n in range(SHORTEST, len(t)))}


def _fitted_curve(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float, float]:
    """Logistic regression by Newton steps with a small ridge penalty."""
    beta, ridge = np.zeros(x.shape[1]), np.diag([1e-3, 1e-1, 1e-1])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        step = np.linalg.solve(x.T @ (x * (weight * p * (1 - p))[:, None]) + ridge, x.T @ (weight * (y - p)) - ridge @ beta)
        beta = beta + step
        if np.abs(step).max() < 1e-8:
            break
    return tuple(map(float, beta))


def learn_lexicon(docs: DataFrame, labels: DataFrame, rows: tuple[int, int] = SAMPLE_ROWS, exceptions: tuple[str, ...] = EXCEPTIONS) -> Lexicon:
    """Lexicon from at most ``rows`` clean and toxic rows, drawn by a hash of their ids.

    ``labels`` has ``doc_id`` and ``toxic``; null labels are ignored.  Near copies
    are thinned by the smallest hash of three words in a row, so that one much-copied text does
    not teach all its words.  Without toxic labels the lexicon is empty.
    """
    picks = [labels.where(F.col("toxic") == k).orderBy(F.xxhash64("doc_id"), "doc_id").limit(rows[k]) for k in (0, 1)]
    picked = picks[0].union(picks[1]).select(F.col("doc_id").alias("_id"), F.col("toxic").cast("int").alias("label")).distinct()
    sample = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).select("text", "label").where("text is not null")
    sample = stored(sample.mapInArrow(_families, "text string, label int, family long").dropDuplicates(["family", "label"]), "toxicity-sample")
    sizes = {r["label"]: r["count"] for r in sample.groupBy("label").count().collect()}
    if not sizes.get(1) or not sizes.get(0):
        return Lexicon(exceptions=exceptions, curve=(-4.0, 1.0, 1.0))
    counts = sample.mapInArrow(_term_counts, "term string, n long, label int").groupBy("term").agg(
        F.sum(F.expr("if(label = 1, n, 0)")).alias("toxic"), F.sum(F.expr("if(label = 0, n, 0)")).alias("clean")
    )
    odds = (F.col("toxic") / sizes[1]) / ((F.col("clean") + 1) / sizes[0])
    marks = counts.where((F.col("toxic") > 2) & (odds >= 6) & (_evidence(sizes[1], sizes[0]) >= EVIDENCE))
    weights = _shortest_terms({r["term"]: r["odds"] for r in marks.select("term", odds.alias("odds")).toLocalIterator()})
    lexicon = Lexicon(weights, exceptions)
    seen = np.array([(r["weight"], r["words"], r["label"]) for r in _weighed(sample, lexicon, ["label"]).collect()], float)
    every = {r["toxic"]: r["count"] for r in labels.groupBy("toxic").count().collect()}
    share = np.where(seen[:, 2] == 1, every[1] / sizes[1], every[0] / sizes[0])
    curve = _fitted_curve(_features(seen[:, 0], seen[:, 1]), seen[:, 2], share * len(seen) / share.sum())
    return Lexicon(weights, exceptions, curve)


def _weighed(docs: DataFrame, lexicon: Lexicon, keep: list[str]) -> DataFrame:
    """``keep`` and, for each text, the matched ``weight``, its ``words`` and the ``score``."""
    curve = np.array(lexicon.curve)

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([_matched(t or "", automaton) for t in batch.column(0).to_pylist()], float).reshape(-1, 2)
            yield pa.record_batch([*batch.columns[1:], found[:, 0], found[:, 1].astype(np.int64), _scores(found, curve)], [*keep, "weight", "words", "score"])

    types = dict(docs.dtypes)
    return docs.select("text", *keep).mapInArrow(weigh, ", ".join([*(f"`{c}` {types[c]}" for c in keep), "weight double, words long, score double"]))


def score_toxicity(docs: DataFrame, lexicon: Lexicon) -> DataFrame:
    """``doc_id`` and ``score`` from 0 to 1 for every row; null and empty texts match nothing and score lowest."""
    return _weighed(docs, lexicon, ["doc_id"]).select("doc_id", "score")


def _training_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of four fifths of the documents; the rest is held out for measuring."""
    return read_table(spark, root, "labels").where((crc_fold("doc_id", 5) != 0) & F.col("toxic").isNotNull()).select("doc_id", "toxic")


def drop_toxic(docs: DataFrame, labels: DataFrame, at_least: float = 0.5) -> DataFrame:
    """``docs`` without the documents that score ``at_least`` or more, with a lexicon learned from ``labels``."""
    lexicon = learn_lexicon(docs, labels)
    curve = np.array(lexicon.curve)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = lexicon.automaton()
        for batch in batches:
            found = np.array([_matched(t or "", automaton) for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield batch.filter(pa.array(_scores(found, curve) < at_least))

    return docs.mapInArrow(keep, docs.schema)


def drop_toxic_documents(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """``docs`` without toxic documents, judged by the stored labels' lexicon."""
    return drop_toxic(docs, _training_labels(spark, root))


def score_documents(spark: SparkSession, root: str) -> DataFrame:
    """Toxicity of every stored document; ``held_out`` marks those whose labels were not learned from."""
    docs = documents(spark, root)
    scored = score_toxicity(docs, learn_lexicon(docs, _training_labels(spark, root)))
    return scored.select(
        "doc_id", (crc_fold("doc_id", 5) == 0).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted")
    )
