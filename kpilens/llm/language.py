"""Language identification, down to the spans of mixed-language text.

Each word gets a score per language from its hash and its ending, both learned
from labelled documents.  The script a word is written in narrows down the
languages it can belong to.  The Viterbi algorithm then labels all words of a text at once,
where a change of language costs a fixed penalty, so that single borrowed words
don't split a span.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kpilens.llm.tables import crc_fold, documents, stored
from kpilens.llm.textkernel import Words, slices, text_bytes

UNKNOWN = "und"
#: Documents learned from, at most, per language.
SAMPLE_ROWS = 3000
SWITCH_PENALTY = 12.0
_WORD_SLOTS, _END_SLOTS = 1 << 16, 1 << 13

#: Lower-case letters for A-Z, and a space for all other ASCII characters.
_LETTER = np.arange(256, dtype=np.uint8)
_LETTER[:128] = 32
_LETTER[65:91] = _LETTER[97:123] = np.arange(97, 123)

#: First bytes (in UTF-8) from which a new range of scripts starts: Latin, Greek, Cyrillic, Armenian and
#: Hebrew, Arabic and its neighbours, Indic and South-East Asian, Georgian and others, symbols, East Asian, rare ones.
SCRIPT_STARTS = (0x00, 0xCD, 0xD0, 0xD4, 0xD8, 0xE0, 0xE1, 0xE2, 0xE3, 0xEE)
SCRIPT = np.searchsorted(SCRIPT_STARTS, np.arange(256), "right") - 1


class _Scan:
    """Words of several texts with what a model looks at."""

    def __init__(self, column: pa.Array):
        data, offsets = text_bytes(column)
        data = _LETTER[data]
        words = Words(data, offsets)
        self.count = words.count
        self.slot = (words.hash % np.uint64(_WORD_SLOTS)).astype(np.int64)
        end = np.zeros(len(words.end), np.int64)
        for i in (1, 2, 3):
            end = end * 257 + np.where(words.end - i >= words.start, data[np.maximum(words.end - i, 0)], 0)
        self.end = end * 2654435761 % (1 << 32) % _END_SLOTS
        self.script = SCRIPT[data[words.start]]


@dataclass(frozen=True)
class LanguageModel:
    languages: list[str]
    word: np.ndarray
    end: np.ndarray
    allowed: np.ndarray

    @classmethod
    def from_counts(cls, counts: dict[str, np.ndarray]) -> LanguageModel:
        languages = sorted(counts)
        table = np.stack([counts[k] for k in languages], 1).astype(np.float64)
        word, end, script = np.split(table, [_WORD_SLOTS, _WORD_SLOTS + _END_SLOTS])

        def scores(part: np.ndarray) -> np.ndarray:
            share = np.log((part + 0.5) / (part.sum(0) + 0.5 * len(part)))
            return np.clip(share - share.max(1, keepdims=True), -6, 0).astype(np.float32)

        allowed = script >= 0.005 * np.maximum(script.sum(0), 1)
        allowed[~allowed.any(1)] = True
        return cls(languages, scores(word), scores(end), allowed)

    def label(self, scan: _Scan) -> np.ndarray:
        """Index of the language of every word."""
        score = self.word[scan.slot] + self.end[scan.end]
        score[~self.allowed[scan.script]] -= 50
        # word by word through all texts at once, the longest text first
        order = np.argsort(-scan.count, kind="stable")[: np.count_nonzero(scan.count)]
        start, length = (np.cumsum(scan.count) - scan.count)[order], scan.count[order]
        steps = int(length.max(initial=0))
        active = [int(np.searchsorted(-length, -t, "left")) for t in range(steps + 1)]
        source = np.zeros(len(score), np.int32)
        stays = np.ones(score.shape, bool)
        last = np.zeros(len(start), np.int32)
        best = score[start]
        for t in range(1, steps + 1):
            n = active[t]
            last[n : len(best)] = best[n:].argmax(1)
            best = best[:n]
            if not n:
                break
            at = start[:n] + t
            source[at] = best.argmax(1)
            switched = best.max(1, keepdims=True) - SWITCH_PENALTY
            stays[at] = best >= switched
            best = np.maximum(best, switched) + score[at]
        label = np.zeros(len(score), np.int32)
        state = last.copy()
        for t in range(steps - 1, -1, -1):
            n = active[t]
            at = start[:n] + t
            label[at] = state[:n]
            state[:n] = np.where(stays[at, state[:n]], state[:n], source[at])
        return label


def learn_languages(docs: DataFrame, rows: int = SAMPLE_ROWS) -> LanguageModel:
    """Model from at most ``rows`` documents per language, drawn by a hash of their ids.

    ``docs`` has ``doc_id``, ``text`` and ``lang``; rows with a null in ``lang`` teach nothing.
    """
    drawn = F.row_number().over(Window.partitionBy("lang").orderBy(F.xxhash64("doc_id"), "doc_id"))
    named = docs.select("doc_id", "lang").where("lang is not null")
    # the lowest hashes are drawn; about twice as many as needed are ranked, however common a language is
    place = F.xxhash64("doc_id") / F.lit(2.0**64) + 0.5
    low = named.join(named.groupBy("lang").agg(F.count("*").alias("_of")), "lang").where(place * F.col("_of") <= 2 * rows + 100)
    picked = low.withColumn("_n", drawn).where(F.col("_n") <= rows)
    picked = picked.select(F.col("doc_id").alias("_id")).distinct()
    sample = docs.join(F.broadcast(picked), F.col("doc_id") == F.col("_id")).where("lang is not null").select("text", "lang")

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, np.ndarray] = {}
        size = _WORD_SLOTS + _END_SLOTS + len(SCRIPT_STARTS)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                scan = _Scan(batch.column(0).slice(first, last - first))
                owner = np.repeat(np.array(batch.column(1).slice(first, last - first).to_pylist(), object), scan.count)
                for lang in set(owner):
                    own = owner == lang
                    slots = np.concatenate([scan.slot[own], _WORD_SLOTS + scan.end[own], _WORD_SLOTS + _END_SLOTS + scan.script[own]])
                    found[lang] = found.get(lang, 0) + np.bincount(slots, minlength=size)
        yield pa.record_batch([pa.array(list(found), pa.string()), pa.array([c.astype("<u4").tobytes() for c in found.values()], pa.binary())], ["lang", "counts"])

    # the sample is bounded, so a few tables of fixed size reach the driver
    counts: dict[str, np.ndarray] = {}
    for row in stored(sample, "language-sample").coalesce(8).mapInArrow(count, "lang string, counts binary").toLocalIterator():
        counts[row["lang"]] = counts.get(row["lang"], 0) + np.frombuffer(row["counts"], "<u4").astype(np.int64)
    return LanguageModel.from_counts(counts or {UNKNOWN: np.zeros(_WORD_SLOTS + _END_SLOTS + len(SCRIPT_STARTS))})


_FIELDS = "doc_id long, lang_pred string, score double, spans array<struct<lang:string,n_words:long>>"


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``lang_pred``, the language of most words, its share of them as ``score``, and all ``spans`` in order.

    Texts that are null or have no letter are ``und`` with score 0 and no spans.
    """

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*model.languages, UNKNOWN], object)
        size = (64 << 20) // max(8, len(model.languages))  # a word has a score per language
        for batch in batches:
            for first, last in slices(batch.column(1), size):
                part = batch.slice(first, last - first)
                scan = _Scan(part.column(1))
                label, n = model.label(scan), len(part)
                owner = np.repeat(np.arange(n), scan.count)
                votes = np.bincount(owner * len(model.languages) + label, minlength=n * len(model.languages)).reshape(n, -1)
                winner, share = votes.argmax(1), votes.max(1) / np.maximum(scan.count, 1)
                data, offsets = text_bytes(part.column(1))
                plain = np.concatenate([[0], np.cumsum((_LETTER[data] != 32) & (data < 128))])
                for i in np.flatnonzero((plain[offsets[1:]] == plain[offsets[:-1]])):
                    if not any(map(str.isalpha, part.column(1)[i].as_py() or "")):
                        winner[i], share[i] = len(model.languages), 0.0
                opens = np.ones(len(label), bool)
                opens[1:] = (label[1:] != label[:-1]) | (owner[1:] != owner[:-1])
                opens &= winner[owner] < len(model.languages)
                at = np.flatnonzero(opens)
                ends = np.minimum(np.append(at[1:], len(label)), np.cumsum(scan.count)[owner[at]]) if len(at) else at
                spans = pa.StructArray.from_arrays([pa.array(names[label[at]], pa.string()), pa.array(ends - at, pa.int64())], ["lang", "n_words"])
                bounds = np.searchsorted(owner[at], np.arange(n + 1)).astype(np.int32)
                yield pa.record_batch(
                    [part.column(0), pa.array(names[winner], pa.string()), share, pa.ListArray.from_arrays(bounds, spans)],
                    ["doc_id", "lang_pred", "score", "spans"],
                )

    return docs.select("doc_id", "text").mapInArrow(predict, _FIELDS)


def identify_document_languages(spark: SparkSession, root: str) -> DataFrame:
    """Language of every stored document; ``held_out`` marks the third that the model did not learn from."""
    docs = documents(spark, root)
    model = learn_languages(docs.where(crc_fold("doc_id", 3) != 1))
    found = identify_languages(docs, model)
    return found.select("doc_id", (crc_fold("doc_id", 3) == 1).alias("held_out"), "lang_pred", "score", "spans")
