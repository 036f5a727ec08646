"""Exact duplicates, hard negatives and tokenizer alignment against brute force, on small built tables."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import sentencepiece
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpilens.llm import alignment, exactdups, hardnegatives
from kpilens.llm.tables import stored
from kpilens.llm.tokens import _byte_letters, tokenizer_file

DOCS = "doc_id long, text string, keep_id string"


def test_exact_duplicates(spark):
    texts = ["a b", "a \t\n b", "a b ", None, "", " ", "x" * 100_000, "a b", "A b"] + ["often"] * 50 + [f"t{i % 30}" for i in range(40)]
    docs = spark.createDataFrame([(i * 3, t, "clash") for i, t in enumerate(texts)], DOCS).repartition(4)
    digest = [hashlib.sha256(re.sub(r"[ \t-\r]+", " ", t or "").encode()).hexdigest() for t in texts]
    groups = defaultdict(list)
    for i, d in enumerate(digest):
        groups[d].append(i * 3)
    expected = {(i * 3, min(groups[d]), len(groups[d]), i * 3 == min(groups[d]), d) for i, d in enumerate(digest)}
    for share in (1e-4, 0.3, 1.0):  # from every text settled by the broadcast to none
        assert {tuple(r) for r in exactdups.exact_duplicates(docs, share).collect()} == expected
    left = exactdups.drop_exact_duplicates(docs)
    assert left.columns == docs.columns
    assert {r.doc_id for r in left.collect()} == {min(g) for g in groups.values()}


def test_exact_duplicates_without_ids_or_rows(spark):
    rows = spark.createDataFrame([(None, "a", ""), (None, "b", ""), (4, "b", ""), (4, "b", "")], DOCS)
    got = Counter((r.doc_id, r.keep_id, r.group_size, r.kept) for r in exactdups.exact_duplicates(rows).collect())
    assert got == {(None, None, 1, False): 1, (None, 4, 3, False): 1, (4, 4, 3, True): 2}
    assert exactdups.drop_exact_duplicates(rows).count() == 4
    assert exactdups.exact_duplicates(rows.limit(0)).count() == 0


def _negatives(rows, every):
    """All anchors against all rows, one by one."""
    clean = [(i, v, label) for i, v, label in rows if None not in (i, v, label) and all(x is not None and np.isfinite(x) for x in v)]
    ids, labels = np.array([r[0] for r in clean]), np.array([r[2] for r in clean])
    points = np.array([[int(np.floor(256 * x)) for x in r[1]] for r in clean])
    out = set()
    for a in np.flatnonzero(ids % every == 0):
        score = points @ points[a]
        order = np.lexsort((ids, -score))
        for p in [j for j in order if labels[j] == labels[a] and j != a][:5]:
            fits = [j for j in order if labels[j] != labels[a] and 50 * score[p] <= 100 * score[j] <= 95 * score[p]][:3]
            out |= {(ids[a], ids[p], rank, ids[j], score[p], score[j]) for rank, j in enumerate(fits, 1)}
    return out


@pytest.mark.parametrize("spread", [1.0, 0.02])
def test_hard_negatives(spark, spread):
    rng = np.random.default_rng(8)
    centres = rng.normal(size=(6, 5))
    rows = [(i, [float(x) for x in centres[i % 6] + spread * rng.normal(size=5)], int(rng.integers(0, 4))) for i in range(1500)]
    rows += [(i, rows[3][1], i % 3) for i in range(1500, 1900)]  # one very common vector
    rows += [(1900, None, 1), (1950, rows[0][1], None), (2000, [1.0, None, 0.0, 0.0, 0.0], 1), (2050, [float("nan")] * 5, 1), (2100, [float("inf")] * 5, 2), (2150, [0.0] * 5, 9)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int").repartition(3)
    got = hardnegatives.mine_hard_negatives(table, F.col("vec_id") % 50 == 0)
    assert {tuple(r) for r in got.collect()} == _negatives(rows, 50)
    assert hardnegatives.mine_hard_negatives(table.limit(0), F.col("vec_id") % 50 == 0).count() == 0


def test_blocks_of_vectors_are_never_broadcast(spark):
    blocks = stored(spark.range(3).selectExpr("int(id) AS block", "array(id) AS rows"), "few-blocks")
    anchors = stored(spark.range(2).selectExpr("int(id) AS group", "array(id) AS anchors"), "few-anchors")
    pairs = hardnegatives._paired(blocks, anchors, 3, 2)
    assert "Broadcast" not in pairs._jdf.queryExecution().executedPlan().toString()
    assert {(r["block"], r["group"]) for r in pairs.collect()} == {(b, g) for b in range(3) for g in range(2)}


def test_boxes_hold_every_inner_product():
    rng = np.random.default_rng(2)
    points, queries = rng.integers(-50, 50, (500, 7)).astype(float), rng.integers(-50, 50, (20, 7)).astype(float)
    tree = hardnegatives.Tree(np.arange(500), np.zeros(500), points, leaf=16)
    low, high = tree.intervals(queries)
    assert sum(len(ids) for ids, _, _ in tree.leaves) == 500
    for i, (_, _, inside) in enumerate(tree.leaves):
        score = queries @ inside.T
        assert (low[:, i] <= score.min(1)).all() and (score.max(1) <= high[:, i]).all()


FILES = ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")


def _aligned(texts):
    """Token by token, with both tokenizers' own encodings of the whole texts."""
    first = Tokenizer.from_file(tokenizer_file(FILES[0]))
    first.encode_special_tokens = True
    second = sentencepiece.SentencePieceProcessor(model_file=tokenizer_file(FILES[2]))
    letters = {letter: byte for byte, letter in _byte_letters().items()}
    spell_first = lambda i: bytes(letters[c] for c in first.id_to_token(i))
    spell_second = lambda i: bytes([int(second.id_to_piece(i)[3:5], 16)]) if second.is_byte(i) else second.id_to_piece(i).replace("▁", " ").encode()
    found, counts = {}, Counter()
    for number, text in texts.items():
        sides = []
        for ids, spell in ((first.encode(f" {text}").ids, spell_first), (second.encode(text or ""), spell_second)):
            ends = np.cumsum([len(spell(i)) for i in ids]).astype(int)
            sides.append((ids, [*ends], b"".join(map(spell, ids))))
        (a, ends_a, spelt_a), (b, ends_b, spelt_b) = sides
        if not text or not spelt_a == spelt_b == f" {text}".encode():
            found[number] = None
            continue
        links = Counter((x, y) for x, s, e in zip(a, [0, *ends_a], ends_a) for y, t, u in zip(b, [0, *ends_b], ends_b) if s < u and t < e)
        groups, before = [], 0
        for end in sorted(set(ends_a) & set(ends_b)):
            groups.append("|".join(",".join(str(i) for i, e in zip(ids, ends) if before < e <= end) for ids, ends in ((a, ends_a), (b, ends_b))))
            before = end
        found[number] = (len(a), len(b), groups, links)
        counts.update(links.keys())
    highest = {x: max(n for (a, _), n in counts.items() if a == x) for x, _ in counts}
    out = {}
    for number, entry in found.items():
        if entry is None:
            out[number] = (0, 0, 0, 0, 0, 0, "")
            continue
        n_a, n_b, groups, links = entry
        best = sum(n for pair, n in links.items() if counts[pair] == highest[pair[0]])
        digest = hashlib.sha256(";".join(groups).encode()).hexdigest()
        out[number] = (n_a, n_b, len(groups), sum(links.values()), best, sum(n * counts[pair] for pair, n in links.items()), digest)
    return out


def _texts():
    rng = random.Random(1)
    known = [None, "", " ", "a  b", "x\r\n  y\t z \n", "<|endoftext|> <s>", "▁a", "it's, don't!", "日本語 é 😀", "a\x1c b\xa0 c", "word " * 40, "1,000.50 x_y"]
    known += ["".join(rng.choices("ab \n\t\r.,'s1é日▁<", k=rng.randint(1, 25))) for _ in range(150)]
    return dict(enumerate(known))


def test_tokenizer_alignment(spark):
    texts = _texts()
    docs = spark.createDataFrame([(i, t, "clash") for i, t in texts.items()], DOCS).repartition(3)
    got = {r.doc_id: tuple(r)[1:] for r in alignment.align_tokenizers(docs, *map(tokenizer_file, FILES)).collect()}
    assert got == _aligned(texts)
    assert alignment.align_tokenizers(docs.limit(0), *map(tokenizer_file, FILES)).count() == 0


def test_long_texts_are_cut_at_borders(monkeypatch):
    words = alignment.Words(*map(tokenizer_file, FILES))
    text = " one, two\n three's \r\n four" * 20
    whole = [*words.cut(text)]
    monkeypatch.setattr(alignment, "STRETCH", 7)
    parts = [*words.cut(text)]
    assert len(whole) == 1 and len(parts) > 20
    assert [n for part in parts for n in part] == whole[0]


def test_bitmaps_and_planes_round_trip():
    rng = np.random.default_rng(1)
    for n in (1, 5, 60, 900):
        places, times = np.sort(rng.choice(1000, n, replace=False)), rng.integers(1, 40, n)
        assert (alignment.unpack_places(alignment.pack_places(places, 1000), n) == places).all()
        assert (alignment.unpack_planes(alignment.pack_planes(times), n) == times).all()
    assert alignment.pack_planes(np.ones(9, np.int64)) == b""
