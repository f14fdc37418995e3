"""Find credentials in documents with a trigram inverted index, in DataFrame operations alone.

Each rule is a regular expression. Strings that every match must contain give the rule a Boolean
trigram query: one of several sets of trigrams must be there in full. The index lists the documents
of each trigram that some rule asks for; intersecting these lists leaves few candidates, and only
those meet the expression itself. Rules without such strings read every document.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as parts
from re import _parser as expressions  # the only parser of regular expressions that Python has

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds a secret if its ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    SecretRule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    SecretRule("access", r"AKIA[A-Z0-9]+", 0, 20),
    # The same runs as [0-9a-f]+ with 24 characters or more, without listing all the short ones.
    SecretRule("hex", r"[0-9a-f]{24,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
#: The kinds that the digest covers.
BASE_KINDS = ("assign", "access", "hex")
#: Alternatives of a literal beyond which it counts as unknown.
MOST_STRINGS = 64


def _strings(item: tuple) -> set[str] | None:
    """All strings that one part of an expression matches, or None if they are too many."""
    kind, value = item
    if kind is parts.LITERAL:
        return {chr(value)}
    if kind is parts.IN and all(k is parts.LITERAL for k, _ in value):
        return {chr(c) for _, c in value}
    if kind is parts.BRANCH:
        every = [_product(branch) for branch in value[1]]
        return None if None in every else set().union(*every)
    if kind is parts.SUBPATTERN:
        return _product(value[-1])
    if kind is parts.MAX_REPEAT and value[1] == 1:
        inner = _product(value[2])
        return inner and inner | ({""} if value[0] == 0 else set())
    return None


def _product(items: list) -> set[str] | None:
    found = {""}
    for item in items:
        more = _strings(item)
        if more is None or len(found) * len(more) > MOST_STRINGS:
            return None
        found = {a + b for a in found for b in more}
    return found


def trigram_query(pattern: str) -> list[list[str]]:
    """Sets of lower-case trigrams, of which each match contains one in full; empty if none must be there."""
    best: set[str] = set()
    run = {""}
    for item in [*expressions.parse(pattern), (parts.ANY, None)]:
        more = _strings(item)
        if more is not None and len(run) * len(more) <= MOST_STRINGS:
            run = {a + b for a in run for b in more}
            continue
        if min(map(len, run)) > min(map(len, best), default=2):
            best = run
        run = more or {""}
    sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in map(str.lower, best)}
    return sorted(sorted(s) for s in sets if not any(other < s for other in sets))


def trigram_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Inverted index of the given lower-case trigrams: one row per trigram and document with it."""
    lowered = texts.select("doc_id", F.lower("text").alias("lowered"))
    present = F.array_compact(F.array(*[F.when(F.contains("lowered", F.lit(t)), F.lit(t)) for t in trigrams]))
    return lowered.select("doc_id", F.explode(present).alias("trigram"))


def rule_candidates(index: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Documents that satisfy a rule's trigram query, with the ``kinds`` of those rules."""
    asked = [(kind, n, t, len(s)) for kind, sets in queries.items() for n, s in enumerate(sets) for t in s]
    terms = index.sparkSession.createDataFrame(asked, "kind string, choice int, trigram string, needed long")
    met = index.join(F.broadcast(terms), "trigram").groupBy("doc_id", "kind", "choice", "needed").agg(F.count_distinct("trigram").alias("found"))
    return met.where("found = needed").groupBy("doc_id").agg(F.collect_set("kind").alias("kinds"))


def match_spans(rule: SecretRule, order: int) -> Column:
    """Accepted matches of a rule in ``text`` as structs (first, order, last) in code points."""
    pattern = F.lit(rule.pattern)
    found, between = F.regexp_extract_all("text", pattern, F.lit(0)), F.split("text", rule.pattern, -1)
    pieces = F.arrays_zip(
        F.transform(found, F.length).alias("length"),
        F.transform(F.slice(between, 1, F.size(found)), F.length).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), F.length).alias("inner"),
    )
    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<struct<first:int,order:int,last:int>>").alias("spans"))

    def place(seen: Column, piece: Column) -> Column:
        first = seen["at"] + piece["gap"]
        last = first + piece["length"]
        own = F.array(F.struct(first.alias("first"), F.lit(order).alias("order"), last.alias("last")))
        return F.struct(last.alias("at"), F.when(piece["inner"] >= rule.least, F.concat(seen["spans"], own)).otherwise(seen["spans"]).alias("spans"))

    return F.aggregate(pieces, start, place)["spans"]


def find_secrets(docs: DataFrame, rules: tuple[SecretRule, ...] = RULES) -> DataFrame:
    """Secrets in every whole text: ``doc_id`` and ``secrets``, an array of (kind, first, last).

    Positions count code points, ``last`` is exclusive; matches of one rule never overlap, those of
    different rules may. The array is in order of position, then of the rules. Null and empty texts
    have none. One row comes out for each row that goes in; other columns are ignored.
    """
    texts = pk.documents(docs)
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    index = trigram_index(texts, sorted({t for sets in queries.values() for s in sets for t in s}))
    candidates = rule_candidates(index, {k: q for k, q in queries.items() if q})
    none = F.array().cast("array<struct<first:int,order:int,last:int>>")
    found = []
    for order, rule in enumerate(rules):
        asked = F.array_contains("kinds", rule.kind) if queries[rule.kind] else F.lit(True)
        found.append(F.when(asked & F.col("text").rlike(rule.pattern), match_spans(rule, order)).otherwise(none))
    names = F.array(*[F.lit(r.kind) for r in rules])
    spans = F.transform(F.array_sort(F.concat(*found)), lambda s: F.struct(names[s["order"]].alias("kind"), s["first"].alias("first"), s["last"].alias("last")))
    return texts.join(candidates, "doc_id", "left").select(pk.real_id(), spans.alias("secrets"))


def span_text(spans: Column) -> Column:
    """Spans as ``kind:first:last``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["first"].cast("string"), s["last"].cast("string"))), ",")


def secret_scan_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Secrets of all ``documents``: counts by kind, a digest of the base kinds, and every span."""
    found = find_secrets(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def of(*kinds: str) -> Column:
        return F.filter("secrets", lambda s: s["kind"].isin(*kinds))

    base, counts = of(*BASE_KINDS), [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(base).cast("binary"), 256).alias("base_sha256"), span_text(F.col("secrets")).alias("spans"))
