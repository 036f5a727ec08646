"""Corpus operators against brute force, exact round trips and labelled rows, on small built tables.

All texts, credentials and insults below are made up for the tests.
"""

from __future__ import annotations

import hashlib
import random
import re
import zlib

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from kpilens.llm import language, minhash, mixing, ordering, packing, quality, secrets, simhash, substrings, tokenfiles, toxicity
from kpilens.llm.components import components
from kpilens.llm.tables import stored
from kpilens.llm.tokens import TokenCounter, tokenizer_file

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long"


def _words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randint(2, 6))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(4)
    base, passage = _words(rng, 200), _words(rng, 40)
    out = {i: _words(rng, rng.randint(1, 120)) for i in range(20)}
    out |= {20: base, 21: base, 22: base.replace("a", "b", 3), 23: f"{base[:300]} {passage}", 24: f"{_words(rng, 30)}\n{passage}"}
    out |= {25: None, 26: "", 27: "  \n\t ", 28: "é ü 東京 😀" * 30, 29: "x" * 500, 30: _words(rng, 9000), 31: base.upper()}
    return out


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None if i % 7 == 0 else "en", None if i % 5 == 0 else f"s{i % 3}", len(t or "")) for i, t in texts.items()]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def nothing(spark):
    return spark.createDataFrame([], SCHEMA)


def test_near_duplicates_match_all_pairs(docs, texts):
    sets = {}
    for i, text in texts.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
        sets[i] = {tuple(w[k : k + 4]) for k in range(max(1, len(w) - 3))} if w else set()
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    got = {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in minhash.near_duplicates(docs, shingle=4).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in sets}


def test_large_group_of_copies_with_changes_of_their_own(spark):
    rng = random.Random(9)
    base = _words(rng, 150).split()
    shared = [(rng.randrange(150), _words(rng, 1)) for _ in range(6)]
    rows, sets = [], {}
    for i in range(260):
        words = list(base)
        for at, word in rng.sample(shared, 3) + [(rng.randrange(150), f"own{i}{k}") for k in range(i % 5)]:
            words[at] = word
        words = words[: 150 - i % 7]
        rows.append((i, " ".join(words)))
        sets[i] = {tuple(words[k : k + 5]) for k in range(len(words) - 4)}
    group = {i: i for i in sets}
    for a in sets:
        for b in sets:
            if a < b and group[a] != group[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = {k: new if v == old else v for k, v in group.items()}
    assert 1 < len(set(group.values())) < 200
    got = minhash.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string"))
    assert {r.doc_id: r.component_id for r in got.collect()} == group


def test_partner_bounds_count_shingles_no_other_text_has(spark):
    rows = [(1, "a b c d"), (2, "A b c e"), (3, "v w x y"), (4, "p q r s t"), (5, "t s r q p")]
    got = minhash.partner_bounds(spark.createDataFrame(rows, "doc_id long, text string"), shingle=1, percent=80)
    assert {tuple(r) for r in got.collect()} == {(1, 4, 2), (2, 4, 2), (3, 4, -4), (4, 5, 6), (5, 5, 6)}


def test_components_of_a_long_chain(spark):
    links = [(i, i + 1) for i in range(50, 90)] + [(7, 3), (3, 9)]
    random.Random(1).shuffle(links)
    got = {r.node: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 50 for i in range(50, 91)}, 3: 3, 7: 3, 9: 3}


def test_repeated_strings_match_brute_force(docs, texts):
    seen, want = set(), {}
    for i, text in sorted(texts.items()):
        raw = (text or "").encode()
        gone = np.zeros(len(raw), bool)
        for at in range(len(raw) - 99):
            part = raw[at : at + 100]
            gone[at : at + 100] |= part in seen
            seen.add(part)
        kept = bytes(np.frombuffer(raw, np.uint8)[~gone])
        want[i] = len(raw), int(gone.sum()), int((np.diff(gone.astype(int), prepend=0) == 1).sum()), hashlib.sha256(kept).hexdigest()
    assert {r.doc_id: tuple(r)[1:] for r in substrings.removed_repeats(docs).collect()} == want


def test_loser_tree_merges_and_knows_shared_prefixes():
    rng = random.Random(2)
    runs = [sorted(bytes(rng.choices(b"ab", k=rng.randint(0, 9))) for _ in range(rng.randint(0, 30))) for _ in range(5)]
    coded = [iter([(s, substrings.shared_prefix(r[i - 1], s) if i else 0, b"", 0, 0) for i, s in enumerate(r)]) for r in runs]
    got = [(e[0], e[1]) for e in substrings.merged(coded)]
    want = sorted(s for r in runs for s in r)
    assert got == [(s, substrings.shared_prefix(want[i - 1], s) if i else 0) for i, s in enumerate(want)]


def test_token_files_give_back_every_id(spark, docs, texts, workdir):
    path = tokenizer_file("byte_bpe_50k.json")
    tokenfiles.write_token_files(docs, f"{workdir}/tokens", path)
    got = {r.doc_id: (r.start, bytes(r.ids)) for r in tokenfiles.read_token_files(spark, f"{workdir}/tokens").collect()}
    tokenizer, start = Tokenizer.from_file(path), 0
    for i, text in sorted(texts.items()):
        ids = np.array([*tokenizer.encode(text or "", add_special_tokens=False).ids, 0], "<u4")
        assert got[i] == (start, ids.tobytes())
        start += len(ids)


def test_token_file_digests_take_one_python_step(spark, docs, texts, workdir):
    docs.write.parquet(f"{workdir}/documents.parquet")
    digests = tokenfiles.token_file_digests(spark, workdir)
    assert digests._jdf.queryExecution().optimizedPlan().toString().count("MapInArrow") == 1
    tokenizer, start = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json")), 0
    for r in digests.orderBy("doc_id").collect():
        ids = np.array([*tokenizer.encode(texts[r.doc_id] or "", add_special_tokens=False).ids, 0], "<u4")
        assert (r.start, r.n_tokens, r.ids_crc32) == (start, len(ids), zlib.crc32(ids.tobytes()))
        start += len(ids)


def test_code_lengths_are_bounded_and_complete():
    counts = np.array([1, 0, 1, 2, 3, 5, 8, 13, 21, 34, 55])
    lengths = tokenfiles.code_lengths(counts, 5)
    assert lengths[1] == 0 and lengths.max() == 5
    assert sum(2.0 ** -n for n in lengths if n) == 1


def test_secrets_match_a_plain_search(spark):
    rows = [
        (1, 'password = "hunter2hunter" and token:abc secret=token:abcdefgh'), (2, "AKIA" + "Q" * 16 + " é AKIA123"),
        (3, "deadbeef" * 4 + " ü API_key: 'xyz123'"), (4, None), (5, ""), (6, "nothing here"), (7, "PASSWD=aaaaaa passwd=bb"),
    ]
    want = {}
    for i, text in rows:
        want[i] = ",".join(
            f"{r.kind}:{m.start()}:{m.end()}"
            for _, _, r, m in sorted(
                ((m.start(), k, r, m) for k, r in enumerate(secrets.BASE_RULES) for m in re.finditer(r.pattern, text or "") if len(m[r.group]) >= r.at_least),
                key=lambda x: x[:2],
            )
        )
    found = secrets.find_secrets(spark.createDataFrame(rows, "doc_id long, text string"), secrets.BASE_RULES)
    spans = F.array_join(F.transform("_secrets", lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")
    assert {r[0]: r[1] for r in found.select("doc_id", spans).collect()} == want


def test_redaction_leaves_nothing_of_a_private_key(spark):
    rng = random.Random(8)
    # random characters, made up for the test
    lines = ["".join(rng.choices("abcXYZ0189+/", k=64)) for _ in range(20_000)] + ["Qx7="]
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    headers = ["Proc-Type: 4,ENCRYPTED", "DEK-Info: AES-128-CBC,00FF", ""]
    few = lines[-9:]
    keys = [
        "\n".join([begin, *lines, end]), "\n".join([begin, *lines]), "\r\n".join([begin, *headers, *few, end]), "\n".join([begin, *headers, *few]),
        "\\n".join([begin, *few, end]), "\\n".join([begin, *few]), "\n".join(f"-  {x}" for x in [begin, *few, end])[3:], " ".join([begin, *few[:-1]]), begin,
    ]
    rows = [(i, f"see {key}\nand more - text") for i, key in enumerate(keys)]
    got = {r[0]: r[1] for r in secrets.redact(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == {i: "see [secret]\nand more - text" for i in range(len(keys))}


def test_mix_meets_budgets(docs):
    sizes = docs.select("doc_id", "source", mixing.word_count(F.col("text")).alias("size"))
    rows = mixing.mix_plan(sizes).collect()
    assert all(r["taken"] <= 3 * r["size"] for r in rows)
    for source in {r["source"] for r in rows}:
        own = [r for r in rows if r["source"] == source]
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
    assert sorted(map(tuple, rows), key=str) == sorted(map(tuple, mixing.mix_plan(sizes.repartition(5)).collect()), key=str)


def test_buckets_waste_least():
    counts = {1: 5, 3: 2, 4: 7, 9: 1, 10: 3}
    from itertools import combinations

    def waste(ends):
        return sum(n * (min(e for e in ends if e >= k) - k) for k, n in counts.items())

    best = min(waste([*c, 10]) for c in combinations([1, 3, 4, 9], 2))
    assert waste(packing.bucket_lengths(counts, 3)) == best


def test_packing_keeps_every_token(docs, texts):
    rows = packing.pack_documents(docs).collect()
    total = {}
    for r in rows:
        total[r["doc_id"]] = total.get(r["doc_id"], 0) + r["length"]
        assert r["length"] <= r["padded_length"]
        assert r["length"] <= packing.CONTEXT
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    assert total == {i: len(tokenizer.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}
    assert len({(r["padded_length"], r["batch"], r["slot"]) for r in rows}) == len(rows)


def test_packed_tokens_give_back_the_mixed_texts(docs):
    mixed = stored(mixing.mix_documents(docs), "mixed")
    rows = packing.pack_documents(mixed).collect()
    tokenizer = Tokenizer.from_file(tokenizer_file("byte_bpe_50k.json"))
    tokens = {}
    for r in sorted(rows, key=lambda r: (r["row"], r["piece"])):
        assert len(r["tokens"]) == r["length"] and r["start"] == len(tokens.setdefault((r["row"], r["doc_id"]), []))
        tokens[r["row"], r["doc_id"]] += r["tokens"]
    texts = sorted((doc_id, tokenizer.decode(ids, skip_special_tokens=False)) for (_, doc_id), ids in tokens.items())
    assert texts == sorted((r["doc_id"], r["text"] or "") for r in mixed.collect())


def test_places_are_found_without_moving_token_ids(docs, monkeypatch):
    kept = []
    monkeypatch.setattr(ordering, "stored", lambda df, name: kept.append(df.columns) or stored(df, name))
    assert packing.pack_documents(docs).columns == ["row", "doc_id", "piece", "start", "length", "tokens", "padded_length", "batch", "slot"]
    assert kept and all("tokens" not in columns for columns in kept)


def test_copies_are_packed_apart(spark):
    copies = spark.range(1000).select(F.lit(7).cast("long").alias("doc_id"), F.lit("a b c").alias("text"))
    other = spark.range(1000).select((F.col("id") + 8).alias("doc_id"), F.lit("d e f").alias("text"))
    rows = packing.place_pieces(stored(packing.token_pieces(copies.union(other)), "pieces"), "row", batch_tokens=300).collect()
    batches = {}
    for r in rows:
        batches.setdefault(r["batch"], []).append(r["doc_id"] == 7)
    assert len(batches) == 20 and all(20 < sum(b) < 80 for b in batches.values())


def test_token_counts_of_unusual_texts():
    files = [tokenizer_file(f"byte_bpe_50k.{kind}") for kind in ("json", "tiktoken")]
    counter, tokenizer = TokenCounter(*files), Tokenizer.from_file(files[0])
    for text in ("x" * 50_000, "a<|endoftext|>b", " \n\t  a\r\n\n b  ", "it's 東京 😀\x85 12ab!?", " " * 1_000_001 + "a"):
        assert counter(text) == len(tokenizer.encode(text, add_special_tokens=False).ids)


def test_fingerprints_and_radius(spark, docs, texts):
    got = {r["doc_id"]: r for r in simhash.fingerprint_documents(docs).collect()}
    assert set(got) == set(texts)
    assert got[20]["fingerprint"] == got[21]["fingerprint"] == got[31]["fingerprint"]
    values = [f"{int(got[20]['fingerprint'], 16) ^ flip:032x}" for flip in (0, 1, 0b111 << 60, 0b1111 << 90)]
    table = spark.createDataFrame([(v,) for v in values], "fingerprint string")
    near = simhash.within_radius(table.limit(1), table, 3)
    assert {r["match"] for r in near.collect()} == set(values[:3])


def test_radius_search_matches_all_pairs(spark):
    rng = random.Random(9)
    values = {rng.getrandbits(128) for _ in range(40)}
    values |= {v ^ sum(1 << b for b in rng.sample(range(128), rng.randint(1, 18))) for v in list(values) for _ in range(8)}
    table = spark.createDataFrame([(f"{v:032x}",) for v in values], "fingerprint string")
    for radius in (3, simhash.RADIUS):
        got = [tuple(r) for r in simhash.within_radius(table, table, radius).collect()]
        want = {(f"{a:032x}", f"{b:032x}") for a in values for b in values if (a ^ b).bit_count() <= radius}
        assert len(got) == len(want) and set(got) == want


def test_radius_search_broadcasts_neither_side(spark):
    table = stored(spark.createDataFrame([(f"{i:032x}",) for i in range(5)], "fingerprint string"), "few-fingerprints")
    plan = simhash.within_radius(table, table)._jdf.queryExecution().executedPlan().toString()
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_a_changed_word_stays_within_the_radius():
    rng = random.Random(10)
    texts = [_words(rng, 300).split() for _ in range(100)]
    changed = [[*t[:150], "changed", *t[151:]] for t in texts]
    prints = [simhash.fingerprints(pa.array(map(" ".join, x), pa.large_string())) for x in (texts, changed)]
    assert (np.unpackbits(prints[0] ^ prints[1], axis=1).sum(1) <= simhash.RADIUS).mean() >= 0.95


def test_languages_and_spans(spark):
    rng = random.Random(6)
    lists = {"aa": [_words(rng, 1) for _ in range(60)], "bb": [_words(rng, 1) + "ö" for _ in range(60)]}
    rows = [(i, " ".join(rng.choices(lists[k], k=50)), k) for i in range(60) for k in [("aa", "bb")[i % 2]]]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    new = [(1, " ".join(rng.choices(lists["aa"], k=60) + rng.choices(lists["bb"], k=40))), (2, None), (3, "12 — !")]
    got = {r["doc_id"]: r for r in language.identify_languages(spark.createDataFrame(new, "doc_id long, text string"), model).collect()}
    assert [s["lang"] for s in got[1]["spans"]] == ["aa", "bb"] and got[1]["lang_pred"] == "aa"
    assert got[2]["lang_pred"] == got[3]["lang_pred"] == "und"


def test_one_borrowed_word_never_splits_a_long_text(spark):
    rng = random.Random(7)
    lists = {f"l{k:03}": [_words(rng, 1) + chr(0x100 + k) for _ in range(5)] for k in range(200)}
    rows = [(i, " ".join(rng.choices(words, k=30)), lang) for i, (lang, words) in enumerate(list(lists.items()) * 3)]
    model = language.learn_languages(spark.createDataFrame(rows, "doc_id long, text string, lang string"))
    words = rng.choices(lists["l199"], k=5000)
    words[1024] = words[2500] = lists["l000"][0]
    got = language.identify_languages(spark.createDataFrame([(1, " ".join(words))], "doc_id long, text string"), model).first()
    assert [tuple(s) for s in got["spans"]] == [("l199", 5000)]


def test_lexicon_learns_what_marks_toxic_texts(spark):
    rng = random.Random(8)
    rows = [(i, _words(rng, 30) + (" blorging" if i % 4 == 0 else " friendly"), int(i % 4 == 0)) for i in range(400)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.learn_lexicon(table.select("doc_id", "text"), table.select("doc_id", "toxic"))
    assert "blor" in lexicon.weights and not any(t.startswith("frie") for t in lexicon.weights)
    kept = toxicity.drop_toxic(table, table.select("doc_id", "toxic")).collect()
    assert {r["doc_id"] for r in kept} == {i for i, _, toxic in rows if not toxic}


def test_many_exception_phrases_take_linear_time():
    automaton = toxicity.Lexicon({"trash": 5.0}).automaton()
    text = "trash can " * 100_000
    assert toxicity._matched(text + "trash", automaton) == (5.0, 200_001)


def test_toxicity_folds_disguises_and_spares_phrases(spark):
    lexicon = toxicity.Lexicon({"blorg": 5.0, "trash": 5.0})
    rows = [(1, "you Bl0rg"), (2, "you blоrg"), (3, "the trash can is full"), (4, None), (5, "")]
    got = {r["doc_id"]: r["score"] for r in toxicity.score_toxicity(spark.createDataFrame(rows, "doc_id long, text string"), lexicon).collect()}
    assert min(got[1], got[2]) > 0.5 > max(got[3], got[4], got[5])


def test_quality_measures(docs, texts):
    rows = quality.judge(quality.measure(docs, tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang"]), "lang").collect()
    assert {r["doc_id"]: r["n_words"] for r in rows} == {i: len((t or "").split()) for i, t in texts.items()}
    assert all(r["base_failed"] and not r["kept"] for r in rows if r["n_words"] < 10)


def test_few_words_of_many_tokens_are_judged(spark):
    rng = random.Random(11)
    common = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were when we there can".split()
    rows = [(i, " ".join(rng.choices(common, k=200)), "en") for i in range(40)]
    rows += [(40, " ".join(rng.sample(common, 15)), "en"), (41, "\n".join("".join(rng.choices("abcXYZ0189+/", k=64)) for _ in range(25)), "en")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang"])
    assert {r["doc_id"] for r in quality.judge(measured, "lang").collect() if not r["kept"]} == {41}


def test_small_languages_are_judged_by_their_script(spark):
    rng = random.Random(12)
    common = "the of and to in is that it was for on are with as his they at be this from have or by one had not but what all were".split()
    junk = "\n".join("".join(rng.choices("abcXYZ0189+/", k=64)) for _ in range(25))
    rows = [(i, " ".join(rng.choices(common, k=200)), "en") for i in range(150)] + [(150, junk, "xx"), (151, " ".join(rng.choices(common, k=200)), "yy")]
    measured = quality.measure(spark.createDataFrame(rows, "doc_id long, text string, lang string"), tokenizer_file("piece_bpe_32k.model"), ["doc_id", "lang"])
    assert {r["doc_id"] for r in quality.judge(measured, "lang").collect() if not r["kept"]} == {150}


def test_empty_tables(nothing):
    assert minhash.near_duplicates(nothing).count() == 0
    assert substrings.removed_repeats(nothing).count() == 0
    assert packing.pack_documents(nothing).count() == 0
    assert simhash.fingerprint_documents(nothing).count() == 0
    assert secrets.redact(nothing).columns == nothing.columns
    assert mixing.mix_documents(nothing).count() == 0
    assert toxicity.drop_toxic(nothing, nothing.select("doc_id", F.lit(1).alias("toxic"))).count() == 0
