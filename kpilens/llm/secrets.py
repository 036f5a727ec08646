"""Secret scans with a trigram inverted index.

Every rule's regular expression is turned into a Boolean query over the
trigrams that any match must contain.  One pass over the texts builds posting
lists for those trigrams, per input partition and in lower case.  Intersecting
and uniting them gives the documents worth checking for each rule; only there does the
regular expression run.  Rules without mandatory trigrams run on every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kpilens.llm.tables import documents

MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """``pattern`` finds candidates from left to right; those whose ``group`` is shorter than ``at_least`` are no secrets."""

    kind: str
    pattern: str
    group: int = 0
    at_least: int = 1


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", r"[0-9a-f]+", 0, 24),
)
#: What follows the first line of a private key: all up to its END line or, without one, headers and base64 up to the
#: last line of it.  Less than 20 characters of base64 count only if they fill a line; line ends may be escaped.
#: Possessive repeats keep long keys off the stack.
_KEY_BODY = (
    r"""(?:[^-]*+(?:-(?!----)[^-]*+)*+-{5,}END [A-Z ]{0,20}PRIVATE KEY-----"""
    r"""|(?:(?:[\x20\t\r\n"'>#*|,-]|\\[nrt])*+(?:(?:Proc-Type|DEK-Info):[^\r\n\\]*+|[A-Za-z0-9+/=]{20,}+)"""
    r"""|(?:\r?\n|(?:\\r)?\\n)[\x20\t"'>#*|-]*+[A-Za-z0-9+/=]++(?=[\x20\t"',;]*+(?:[\r\n\\]|\Z)))*+)"""
)
RULES = (
    *BASE_RULES,
    Rule("private_key", r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----" + _KEY_BODY),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]+\.eyJ[A-Za-z0-9_-]+\.[A-Za-z0-9_-]+", 0, 40),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]+", 0, 40),
)

#: All of: any of: all of these trigrams.
Query = list[list[frozenset[str]]]


def _strings(op, value) -> set[str] | None:
    """Every string that a part of a pattern matches, in lower case; None if there are too many."""
    if op is sre.LITERAL:
        return {chr(value).lower()}
    if op is sre.AT:
        return {""}
    if op is sre.IN and all(kind is sre.LITERAL for kind, _ in value):
        return {chr(v).lower() for _, v in value}
    if op is sre.SUBPATTERN:
        return _sequence(value[-1])
    if op is sre.BRANCH:
        options = [_sequence(part) for part in value[1]]
        return None if None in options else set().union(*options)
    if op is sre.MAX_REPEAT and value[1] <= 4 and (item := _sequence(value[2])) is not None:
        found, run = ({""} if value[0] == 0 else set()), {""}
        for n in range(1, value[1] + 1):
            run = {a + b for a in run for b in item}
            found |= run if n >= value[0] else set()
        return found
    return None


def _sequence(parts) -> set[str] | None:
    found = {""}
    for op, value in parts:
        options = _strings(op, value)
        if options is None or len(found) * len(options) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in options}
    return found


def trigram_query(pattern: str) -> Query:
    """Trigrams that every match of ``pattern`` contains, ignoring case; empty if none is certain."""
    query: Query = []
    run = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in run):
            every = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in run}
            # an alternative that asks for more than another one adds nothing
            query.append(sorted((a for a in every if not any(b < a for b in every)), key=sorted))

    for op, value in sre_parser.parse(pattern):
        options = _strings(op, value)
        if options is not None and len(run) * len(options) <= MOST_STRINGS:
            run = {a + b for a in run for b in options}
            continue
        close()
        run = options if options is not None and len(options) <= MOST_STRINGS else {""}
    close()
    return query


def posting_lists(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """For each partition of ``docs`` a row with a column per trigram: the ids of the documents that contain it."""
    folded = docs.select("doc_id", F.lower("text").alias("_folded"), F.spark_partition_id().alias("_block"))
    lists = [F.collect_list(F.when(F.col("_folded").contains(g), F.col("doc_id"))).alias(f"g{i}") for i, g in enumerate(trigrams)]
    return folded.groupBy("_block").agg(*lists)


def _answer(query: Query, column: dict[str, Column]) -> Column:
    def meet(lists: list[Column]) -> Column:
        out = lists[0]
        for x in lists[1:]:
            out = F.array_intersect(out, x)
        return out

    def join(lists: list[Column]) -> Column:
        out = lists[0]
        for x in lists[1:]:
            out = F.array_union(out, x)
        return out

    return meet([join([meet([column[g] for g in sorted(every)]) for every in any_of]) for any_of in query])


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame | None:
    """``_doc`` and ``_rules``: for each document that can match, the kinds to check.  None if no rule has trigrams."""
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    trigrams = sorted({g for q in queries.values() for any_of in q for every in any_of for g in every})
    if not trigrams:
        return None
    lists = posting_lists(docs, trigrams)
    column = {g: F.col(f"g{i}") for i, g in enumerate(trigrams)}
    answers = [F.struct(F.lit(kind).alias("kind"), _answer(q, column).alias("ids")) for kind, q in queries.items()]
    found = lists.select(F.explode(F.array(*answers)).alias("a")).select("a.kind", F.explode("a.ids").alias("_doc"))
    return found.groupBy("_doc").agg(F.collect_set("kind").alias("_rules"))


def matches(text: Column, rule: Rule) -> Column:
    """Spans of ``rule`` in ``text``, as structs of ``start`` and ``end`` in code points.

    The text between matches and the matches themselves alternate, so their
    lengths add up to the positions.
    """
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    secret = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    gaps = F.split(text, rule.pattern, -1)
    steps = F.zip_with(
        F.zip_with(F.slice(gaps, F.lit(1), F.size(found)), found, lambda g, m: F.struct(F.char_length(g).alias("gap"), F.char_length(m).alias("n"))),
        secret,
        lambda s, k: F.struct(s["gap"].alias("gap"), s["n"].alias("n"), (F.char_length(k) >= rule.at_least).alias("keep")),
    )
    none = F.array().cast("array<struct<start:int,end:int>>")
    walk = F.aggregate(
        steps,
        F.struct(F.lit(0).alias("at"), none.alias("spans")),
        lambda acc, s: F.struct(
            (acc["at"] + s["gap"] + s["n"]).alias("at"),
            F.when(
                s["keep"],
                F.concat(acc["spans"], F.array(F.struct((acc["at"] + s["gap"]).alias("start"), (acc["at"] + s["gap"] + s["n"]).alias("end")))),
            )
            .otherwise(acc["spans"])
            .alias("spans"),
        ),
    )
    return walk["spans"]


def _labelled(spans: Column, order: int, kind: str) -> Column:
    return F.transform(spans, lambda s: F.struct(s["start"].alias("start"), F.lit(order).alias("order"), s["end"].alias("end"), F.lit(kind).alias("kind")))


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """``docs`` with ``_secrets``: all spans as ``(start, order, end, kind)``, sorted by start and rule order.

    A null or empty text has none.  Documents without an id are checked against
    every rule, since the index cannot name them.
    """
    checked = candidates(docs, rules)
    text = F.coalesce("text", F.lit(""))
    joined = docs if checked is None else docs.join(checked, F.col("doc_id") == F.col("_doc"), "left")
    found = []
    for i, rule in enumerate(rules):
        spans = _labelled(matches(text, rule), i, rule.kind)
        none = F.array().cast("array<struct<start:int,order:int,end:int,kind:string>>")
        if trigram_query(rule.pattern):
            wanted = F.array_contains("_rules", rule.kind) | F.col("doc_id").isNull()
            spans = F.when(wanted & text.rlike(rule.pattern), spans).otherwise(none)
        else:
            # one cheap search for a long enough match spares most texts the full listing
            hit = text.rlike(f"(?:{rule.pattern[:-1]}{{{rule.at_least},}})") if rule.pattern.endswith("]+") else text.rlike(rule.pattern)
            spans = F.when(hit, spans).otherwise(none)
        found.append(spans)
    out = joined.withColumn("_secrets", F.array_sort(F.concat(*found)))
    return out if checked is None else out.drop("_doc", "_rules")


def redact(docs: DataFrame, rules: tuple[Rule, ...] = RULES, mark: str = "[secret]") -> DataFrame:
    """``docs`` with every secret in ``text`` replaced by ``mark``; overlapping ones become one mark.

    Other texts are unchanged; ``n_chars``, if present, follows the text.
    """
    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("out"))
    text = F.col("text")
    walk = F.aggregate(
        "_secrets",
        start,
        lambda acc, s: F.struct(
            F.greatest(acc["at"], s["end"]).alias("at"),
            F.when(s["start"] >= acc["at"], F.concat(acc["out"], F.substr(text, acc["at"] + 1, s["start"] - acc["at"]), F.lit(mark)))
            .otherwise(acc["out"])
            .alias("out"),
        ),
        lambda acc: F.concat(acc["out"], F.substr(text, acc["at"] + 1)),
    )
    found = find_secrets(docs, rules)
    hit = F.size("_secrets") > 0
    columns = {"text": F.when(hit, walk).otherwise(text)}
    clean = found.withColumn("_clean", columns["text"])
    out = {"text": F.col("_clean")}
    if "n_chars" in docs.columns:
        out["n_chars"] = F.when(hit, F.char_length("_clean").cast("long")).otherwise(F.col("n_chars"))
    return clean.select(*(out[c].alias(c) if c in out else F.col(c) for c in docs.columns))


def _count(kind: str) -> Column:
    return F.size(F.filter("_secrets", lambda s: s["kind"] == kind)).cast("long")


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Secrets in every stored document: counts by kind, a digest of the base spans, and all spans."""
    docs = documents(spark, root).select("doc_id", "text")
    found = find_secrets(docs).drop("text")
    base = F.filter("_secrets", lambda s: s["order"] < len(BASE_RULES))
    counts = [_count(r.kind).alias(f"n_{r.kind}") for r in BASE_RULES]
    return found.select("doc_id", *counts, F.sha2(_joined(base).cast("binary"), 256).alias("base_sha256"), _joined(F.col("_secrets")).alias("spans"))
