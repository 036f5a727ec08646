"""Quality rules for documents, with the fertility of a public tokenizer as the main test.

Text that a vocabulary was not made for falls apart: few characters per token,
many single-byte tokens, or, where a text repeats itself, little variety among
its tokens.  The bands that normal documents of a language keep to are learned
from all documents of that language.  A language with few documents takes the
bands of its script, a rare script those of the whole corpus.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.language import SCRIPT, SCRIPT_STARTS
from kpilens.llm.tables import WORD, documents, stored
from kpilens.llm.textkernel import Words, slices, text_bytes
from kpilens.llm.tokens import PieceEncoder, tokenizer_file

#: Quartile distances outside the quartiles that a document may lie.
BAND = 6.0
#: Documents with fewer tokens vary too much by chance to set bands.
SETTLED_TOKENS = 100
#: Documents that must be left to set bands of their own for a language or script.
SETTLED_DOCUMENTS = 100
WINDOW = 5

_MEASURES = ("chars_per_token", "byte_share", "token_entropy")
_FIELDS = "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, n_tokens long, chars_per_token double, byte_share double, token_entropy double, script int"
_WORD = re.compile(WORD)
_SYMBOL = np.zeros(256, np.int64)
_SYMBOL[[ord(c) for c in "#*$%&|<>"]] = 1
_BLANK = " \t\n\v\f\r"


def _repeated_words(hashes: np.ndarray) -> int:
    """Words inside windows that occur at least twice."""
    ordered = np.sort(hashes)
    twice = ordered[1:][ordered[1:] == ordered[:-1]]
    if not len(twice):
        return 0
    covered = np.zeros(len(hashes) + WINDOW, np.int64)
    at = np.flatnonzero(np.isin(hashes, twice))
    np.add.at(covered, at, 1)
    np.add.at(covered, at + WINDOW, -1)
    return int((np.cumsum(covered) > 0).sum())


def _repeated_lines(text: str) -> int:
    lines = [line for line in text.split("\n") if line.strip(_BLANK)]
    return len(lines) - len(set(lines))


def _per_text(values: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    total = np.concatenate([[0], np.cumsum(values)])
    return total[offsets[1:]] - total[offsets[:-1]]


def measure(docs: DataFrame, model: str, keep: list[str]) -> DataFrame:
    """``keep``, the measures of each text and the number of its main ``script``.  Texts without words have 0 of everything."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = PieceEncoder(model)
        for batch in batches:
            for first, last in slices(batch.column(0)):
                part = batch.slice(first, last - first)
                data, offsets = text_bytes(part.column(0))
                words = Words(data, offsets)
                windows, at = words.shingles(WINDOW, short=False)
                inside = np.zeros(len(data) + 1, np.int64)
                np.add.at(inside, words.start, 1)
                np.add.at(inside, words.end, -1)
                chars = _per_text((np.cumsum(inside)[:-1] > 0) & ((data & 0xC0) != 0x80), offsets)
                texts = [t or "" for t in part.column(0).to_pylist()]
                shape, tokens = np.zeros((3, len(texts))), np.zeros(len(texts), np.int64)
                for i, text in enumerate(texts):
                    ids = encoder(_WORD.findall(text))
                    tokens[i] = len(ids)
                    if len(ids):
                        counts = np.bincount(ids)
                        counts = counts[counts > 0] / len(ids)
                        spread = -(counts * np.log2(counts)).sum() / max(1.0, np.log2(len(ids)))
                        shape[:, i] = chars[i] / len(ids), encoder.is_byte[ids].mean(), spread
                scripts = np.bincount(words.text_index() * len(SCRIPT_STARTS) + SCRIPT[data[words.start]], minlength=len(texts) * len(SCRIPT_STARTS))
                repeats = [_repeated_words(windows[a:b]) for a, b in zip(at[:-1], at[1:])]
                yield pa.record_batch(
                    [*part.columns[1:], words.count, chars, _per_text(_SYMBOL[data], offsets), pa.array(map(_repeated_lines, texts), pa.int64()), pa.array(repeats, pa.int64()), tokens, *shape, scripts.reshape(len(texts), -1).argmax(1).astype(np.int32)],
                    names,
                )

    types = dict(docs.dtypes)
    names = [*keep, *(f.split()[0] for f in _FIELDS.split(", "))]
    return docs.select("text", *keep).mapInArrow(run, ", ".join([*(f"`{c}` {types[c]}" for c in keep), _FIELDS]))


def judge(measured: DataFrame, group: str, band: float = BAND) -> DataFrame:
    """Adds ``base_failed`` and ``kept`` to measured documents.

    Fails at the base are fewer than 10 words, or over a fifth of the words in
    repeated windows.  The others are kept if every token measure lies within
    ``band`` quartile distances of its group's quartiles.  The byte share may
    always reach a tenth.  For documents with fewer tokens than the group's median
    the bands widen as the chance spread of a mean does, and variety has no upper
    limit, since short texts hardly repeat a token.  Null is a group of its own.
    Groups are told apart by script, too; one with fewer than ``SETTLED_DOCUMENTS``
    long enough documents is judged by its script's bands, else by all documents'.
    """
    settled = F.col("n_tokens") >= SETTLED_TOKENS
    wider = F.sqrt(F.greatest(F.lit(1.0), F.col("_band._median_tokens") / F.greatest(F.col("n_tokens"), F.lit(1))))
    quartiles = [F.percentile_approx(F.when(settled, F.col(m)), [0.25, 0.75], 1000).alias(f"_{m}") for m in _MEASURES]
    quartiles.append(F.percentile_approx(F.when(settled, F.col("n_tokens")), 0.5, 1000).alias("_median_tokens"))
    levels = measured.rollup(F.col("script").alias("_script"), F.col(group).alias("_group")).agg(
        F.grouping_id().alias("_level"), F.count_if(settled).alias("_settled"), F.struct(*quartiles).alias("_band")
    )
    enough = levels.where(F.col("_settled") >= SETTLED_DOCUMENTS)
    own = enough.where("_level = 0").select("_script", "_group", F.col("_band").alias("_own"))
    scripts = F.explode(F.sequence(F.lit(0), F.lit(len(SCRIPT_STARTS) - 1)))
    broader = enough.where("_level = 1").select("_script", "_level", "_band").union(levels.where("_level = 3").select(scripts, "_level", "_band"))
    broader = broader.groupBy(F.col("_script").alias("_any")).agg(F.min_by("_band", "_level").alias("_broader"))
    joined = measured.join(own, (F.col("script") == F.col("_script")) & F.col(group).eqNullSafe(F.col("_group")), "left")
    joined = joined.join(broader, F.col("script") == F.col("_any"), "left").withColumn("_band", F.coalesce("_own", "_broader"))
    fits = F.lit(True)
    for m in _MEASURES:
        low, high = F.get(f"_band._{m}", F.lit(0)), F.get(f"_band._{m}", F.lit(1))
        # close quartiles, as in small groups, still leave a tenth of the value on both sides
        room = wider * band * F.greatest(high - low, 0.1 * high / band)
        top = F.greatest(high + room, F.lit(0.1)) if m == "byte_share" else high + room
        below = (F.col(m) <= top) | (F.lit(m == "token_entropy") & (wider > 1))
        fits &= F.coalesce(below & (F.lit(m == "byte_share") | (F.col(m) >= low - room)), F.lit(True))
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return joined.withColumns({"base_failed": failed, "kept": ~failed & fits}).select(*measured.columns, "base_failed", "kept")


def judge_documents(spark: SparkSession, root: str) -> DataFrame:
    """Quality measures and verdict for every stored document, with bands per language."""
    measured = stored(measure(documents(spark, root), tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang"]), "quality")
    fields = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", *_MEASURES]
    return judge(measured, "lang").select("doc_id", *fields)
