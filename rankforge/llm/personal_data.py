"""Find and remove personal data, and terms that give it away.

Addresses and numbers are found by their form. Each such value is an entity to protect, and the
corpus tells which terms reveal it: a term discloses an entity if seeing the term leaves little
uncertainty about it. A probability of one quarter leaves two bits; such terms are generalised, and
terms that leave one bit or less removed. Text without the term or the entity changes nothing, so the
limits mean the same in a corpus of any size. Every entity is judged, also one that the corpus has
once: a term counts as seen once more without the entity than it was, which weighs much against one
meeting and little against many.
"""

from __future__ import annotations

import re
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.llm import packing as pk
from rankforge.llm import wordhash as wh
from rankforge.llm.secrets import span_text

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "term", "removed")
#: Probability of an entity, given a term, from which the term is generalised, and removed.
GENERALISE, REMOVE = 0.25, 0.5
#: Characters on each side of an entity that are its context.
CONTEXT = 60
#: Disclosing terms that one pass over the texts looks for.
TERMS_PER_PASS = 500_000
#: Texts that a task holds as Python strings at once.
TEXTS_AT_ONCE = 256

_LOCAL = re.compile(r"[A-Za-z0-9._%+-]*\Z")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
_DIGIT = re.compile(r"[0-9]")
_TERM = re.compile(r"[^\W\d_]{3,}")

_SPANS = "array<struct<kind:int,first:int,last:int>>"
_MENTIONS = "entity long, term string, word long"


def passes_luhn(digits: str) -> bool:
    doubled = sum(sum(divmod(2 * int(d), 10)) for d in digits[-2::-2])
    return (doubled + sum(map(int, digits[-1::-2]))) % 10 == 0


def find_emails(text: str) -> Iterator[tuple[int, int]]:
    """Leftmost addresses; looking back from each @ keeps long texts without one cheap."""
    end, at = 0, text.find("@")
    while at >= 0:
        start = at
        while start > end and (piece := _LOCAL.search(text, max(end, start - 64), start)[0]):
            start -= len(piece)
        domain = _DOMAIN.match(text, at + 1) if start < at else None
        if domain:
            end = domain.end()
            yield start, end
        at = text.find("@", max(at + 1, end))


def base_spans(text: str) -> list[tuple[int, int, int]]:
    """(kind, first, last) of everything that has the form of personal data."""
    found = [(0, *span) for span in find_emails(text)] if "@" in text else []
    if _DIGIT.search(text):
        found += [(1, *m.span()) for m in _IP.finditer(text) if all(len(p) < 4 and int(p or 0) < 256 for p in (q.lstrip("0") for q in m[0].split(".")))]
        for m in _CARD.finditer(text):
            digits = m[0].replace(" ", "").replace("-", "")
            if 12 <= len(digits) <= 19 and passes_luhn(digits):
                found.append((2, *m.span()))
        if "+" in text:
            found += [(3, *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return sorted(found, key=lambda s: (s[1], s[0]))


def _hash(words: list[str]) -> np.ndarray:
    """The hash that a word has in ``wordhash.word_hashes``."""
    data, offsets = "".join(words).encode("utf-8", "replace"), np.cumsum([0, *(len(w.encode("utf-8", "replace")) for w in words)])
    return wh.span_hashes(wh.prefix_sums(np.frombuffer(data, np.uint8).astype(np.uint64) + np.uint64(1)), offsets[:-1], offsets[1:])


def _terms_near(text: str, first: int, last: int) -> Iterator[tuple[int, str]]:
    """Position and lower-case form of the whole terms that reach into the context of a span."""
    low, high = max(0, first - CONTEXT), min(len(text), last + CONTEXT)
    while low and text[low - 1].isalpha():
        low -= 1
    while high < len(text) and text[high].isalpha():
        high += 1
    for begin, end in ((low, first), (last, high)):
        for m in _TERM.finditer(text, begin, end):
            yield m.start(), m[0].lower()


def _mentions(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One row for each entity and occurrence of a term near it."""
    for batch in batches:
        entities, terms = [], []
        for value in batch.column("text"):
            text = value.as_py()
            # A term between two mentions of an entity is one occurrence.
            near = {(text[first:last], *term) for _, first, last in base_spans(text) for term in _terms_near(text, first, last)}
            entities += [entity for entity, _, _ in near]
            terms += [term for _, _, term in near]
        if terms:
            hashes = [pa.array(_hash(v).view(np.int64)) for v in (entities, terms)]
            yield pa.RecordBatch.from_arrays([hashes[0], pa.array(terms), hashes[1]], ["entity", "term", "word"])
        pk.release_memory()


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Occurrences of each lower-case run of letters (by bytes), summed over a few million."""
    held: list[np.ndarray] = []

    def flush() -> pa.RecordBatch:
        words, counts = np.unique(np.concatenate(held), return_counts=True)
        held.clear()
        # Words seen once in a chunk are most of them; one row carries all words of a count.
        out = pk.pack(pk.bucket_of(words, 64), docs=counts, words=words)
        return pa.RecordBatch.from_arrays([out["bucket"], out["docs"], out["words"]], ["bucket", "counts", "words"])

    letters = np.array([chr(b).isalpha() or b >= 0x80 for b in range(256)])
    for batch in batches:
        for _, _, data, offsets in wh.text_slices(batch.column("text")):
            data = np.where(letters[data], wh.ascii_lower(data), 0x20).astype(np.uint8)
            held.append(wh.word_hashes(data, offsets)[0])
            if sum(map(len, held)) >= pk.CHUNK_VALUES:
                yield flush()
    if held:
        yield flush()


def _counts_of(left: pa.Table, right: pa.Table) -> pa.Table:
    """Corpus counts of the candidate words (left) in one bucket of packed counts (right)."""
    asked = np.unique(left["word"].to_numpy().view(np.uint64))
    words, counts = pk.unpack(right["words"], np.uint64), pk.unpack(right["counts"], np.int64)
    at = np.minimum(np.searchsorted(asked, words), max(len(asked) - 1, 0))
    hit = asked[at] == words if len(asked) else np.zeros(len(words), bool)
    total = np.bincount(at[hit], counts[hit], len(asked)).astype(np.int64)
    return pa.table([pa.array(asked.view(np.int64)), pa.array(total)], names=["word", "total"])


def disclosing_terms(docs: DataFrame, generalise: float = GENERALISE) -> DataFrame:
    """Terms that reveal a protected entity: ``term`` and ``share``, how likely it makes the entity.

    Occurrences near the entity and in the whole corpus are counted alike, copies included.
    """
    texts = pk.documents(docs)
    mentions = texts.select("text").mapInArrow(_mentions, _MENTIONS)
    pairs = mentions.groupBy("entity", "term", "word").agg(F.count("*").alias("together"))
    bucket = F.shiftrightunsigned(F.shiftrightunsigned("word", 32) * 64, 32).cast("int")  # as packing.bucket_of
    letters = texts.select(F.regexp_replace(F.lower("text"), r"[^\p{L}]+", " ").alias("text"))
    counts = letters.mapInArrow(_count_words, "bucket int, counts binary, words binary")
    totals = pairs.select("word", bucket.alias("bucket")).distinct().groupBy("bucket").cogroup(counts.groupBy("bucket")).applyInArrow(_counts_of, "word long, total long")
    shares = pairs.join(totals, "word").withColumn("share", F.col("together") / (F.greatest("total", "together") + 1))
    return shares.where(F.col("share") >= generalise).groupBy("term").agg(F.max("share").alias("share"))


def _with_spans(docs: DataFrame, terms: DataFrame, finish: Callable[[str, list[dict]], str] | None = None) -> DataFrame:
    """Add ``_spans`` to whole rows, looking for a bounded number of terms in each pass.

    With ``finish`` the rows keep their columns, and the last pass puts what ``finish`` makes of a
    text and its spans in place of ``text``.
    """
    names, rows = docs.columns, docs
    schema = T.StructType([*docs.schema.fields, T.StructField("_spans", T.DataType.fromDDL(_SPANS))])
    kind = pa.list_(pa.struct([("kind", pa.int32()), ("first", pa.int32()), ("last", pa.int32())]))
    passes = max(1, -(-terms.count() // TERMS_PER_PASS))
    for number in range(passes):
        own = terms.where(F.pmod(F.xxhash64("term"), F.lit(passes)) == number)
        kinds = docs.sparkSession.sparkContext.broadcast({r.term: KINDS.index("removed" if r.share >= REMOVE else "term") for r in own.toLocalIterator()})
        end = finish if number == passes - 1 else None

        def scan(batches: Iterator[pa.RecordBatch], kinds=kinds, end=end) -> Iterator[pa.RecordBatch]:
            def find(text: str) -> list[dict]:
                found = [] if "_spans" in part.schema.names else base_spans(text)
                found += [(kinds.value[w], *m.span()) for m in _TERM.finditer(text) if (w := m[0].lower()) in kinds.value]
                return [{"kind": k, "first": a, "last": b} for k, a, b in found]

            for batch in batches:
                for at in range(0, batch.num_rows, TEXTS_AT_ONCE):
                    part = batch.slice(at, TEXTS_AT_ONCE)
                    texts = part.column("text").to_pylist()
                    spans = [find(t or "") for t in texts]
                    if "_spans" in part.schema.names:
                        spans = [before + own for before, own in zip(part.column("_spans").to_pylist(), spans, strict=True)]
                    columns = {n: part.column(n) for n in names}
                    if end:
                        columns["text"] = pa.array([end(t, s) if s else t for t, s in zip(texts, spans, strict=True)], pa.string())
                    else:
                        columns["_spans"] = pa.array(spans, kind)
                    yield pa.RecordBatch.from_pydict(columns)
                pk.release_memory()

        rows = rows.mapInArrow(scan, docs.schema if end else schema)
    return rows


def find_personal_data(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``spans`` (kind, first, last) of every whole text, by position, then kind.

    Positions count code points, ``last`` is exclusive; spans of different kinds may overlap. Null
    and empty texts have none. One row comes out for each row that goes in; other columns are
    ignored. Needs ``spark.checkpoint.dir``.
    """
    texts = pk.documents(docs)
    found = _with_spans(texts, disclosing_terms(texts).checkpoint())
    ordered = F.array_sort(F.transform("_spans", lambda s: F.struct(s["first"].alias("first"), s["kind"].alias("kind"), s["last"].alias("last"))))
    names = F.array(*map(F.lit, KINDS))
    return found.select(pk.real_id(), F.transform(ordered, lambda s: F.struct(names[s["kind"]].alias("kind"), s["first"].alias("first"), s["last"].alias("last"))).alias("spans"))


def _replace(text: str, spans: list[dict]) -> str:
    out, end = [], 0
    for span in sorted(spans, key=lambda s: (s["first"], -s["last"])):
        if span["first"] >= end:
            out += [text[end : span["first"]], "" if KINDS[span["kind"]] == "removed" else f"[{KINDS[span['kind']]}]"]
        end = max(end, span["last"])
    return "".join([*out, text[end:]])


def sanitise(docs: DataFrame) -> DataFrame:
    """The same rows and columns, with personal data in ``text`` replaced by its kind in brackets.

    Overlapping finds become one replacement; removed terms leave nothing. Null texts stay null.
    """
    if "_spans" in docs.columns:
        raise ValueError("the column name _spans is taken by this operation")
    return _with_spans(docs, disclosing_terms(docs).checkpoint(), _replace)


def personal_data_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Personal data of all ``documents``: counts by kind, a digest of the base kinds, every span."""
    found = find_personal_data(spark.read.parquet(f"{sf_dir}/documents.parquet"))

    def of(*kinds: str) -> Column:
        return F.filter("spans", lambda s: s["kind"].isin(*kinds))

    counts = [F.size(of(kind)).cast("long").alias(f"n_{kind}") for kind in BASE_KINDS]
    return found.select("doc_id", *counts, F.sha2(span_text(of(*BASE_KINDS)).cast("binary"), 256).alias("base_sha256"), span_text(F.col("spans")).alias("spans"))
