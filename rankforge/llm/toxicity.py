"""Toxicity of documents from a learned lexicon that also catches misspelled terms.

The lexicon holds words and word stems that set toxic documents apart. Its trie is intersected with
Levenshtein automata: the product is one state table that accepts every word within one edit of a
long term. All words of a slice of text step through the table together. A hit between quotation
marks counts as quoted, not as abuse, and a small logistic model weighs the kinds of hits.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk

#: About so many labelled documents, chosen by a hash of their id, teach the model.
SAMPLE_ROWS = 12_000
#: A term stands in this many toxic documents at least, and this many times likelier there.
LEAST_DOCUMENTS = 3
LEAST_ODDS = 20.0
#: Terms shorter than this allow no misspelling.
FUZZY_LENGTH = 5
STEM_LENGTHS = range(4, 9)
#: Characters on either side of a hit in which quotation marks count.
QUOTE_WINDOW = 60
#: Terms that should meet a toxic document.
COVER = 6

_OPENING, _CLOSING = (np.array([ord(c) for c in marks], np.uint32) for marks in ("„«‟", "”»"))
_QUOTES = np.concatenate([_OPENING, _CLOSING, np.array([ord(c) for c in "\"“"], np.uint32)])
_LETTERS = np.array([chr(c).isalnum() for c in range(0x10000)])
_STEM, _WORD, _NEAR = 3, 2, 1
_HITS = "doc_id long, whole double, near double, stems double, quoted double"


def compile_lexicon(terms: Iterable[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """State table of the terms' trie intersected with Levenshtein automata of one edit.

    A term that ends in ``*`` is a stem: it takes any ending, but no edit. Returns the table (state
    by letter class), what each state accepts (0 nothing, 1 a misspelling, 2 a word, 3 a stem) and
    the class of each code point below 65536. State 0 is dead, state 1 the start.
    """
    children: list[dict[str, int]] = [{}]
    ends: dict[int, int] = {}
    fuzzy, long_ends = [False], set()
    for term in sorted(set(terms)):
        node, stem = 0, term.endswith("*")
        for letter in term.rstrip("*"):
            if letter not in children[node]:
                children[node][letter] = len(children)
                children.append({})
                fuzzy.append(False)
            node = children[node][letter]
            fuzzy[node] |= not stem and len(term) >= FUZZY_LENGTH
        ends[node] = max(ends.get(node, 0), _STEM if stem else _WORD)
        if not stem and len(term) >= FUZZY_LENGTH:
            long_ends.add(node)
    fuzzy[0] = any(fuzzy)
    letters = sorted({c for node in children for c in node})

    def closed(states: set[tuple[int, int]]) -> frozenset:
        """Add what leaving out one letter of the term reaches; an exact path covers an edited one."""
        more = {(child, 1) for node, edits in states if not edits for child in children[node].values() if fuzzy[child]}
        return frozenset((n, e) for n, e in states | more if not (e and (n, 0) in states))

    def step(states: frozenset, letter: str | None) -> frozenset:
        after: set[tuple[int, int]] = set()
        for node, edits in states:
            if ends.get(node) == _STEM and not edits:
                after.add((node, edits))
            if letter in children[node] and (not edits or fuzzy[children[node][letter]]):
                after.add((children[node][letter], edits))
            if not edits:
                after.update((child, 1) for child in [*children[node].values(), node] if fuzzy[child])
        return closed(after)

    start = closed({(0, 0)})
    number, queue, table = {frozenset(): 0, start: 1}, [start], [[0] * (len(letters) + 1)]
    for states in queue:
        row = []
        for letter in [None, *letters]:
            after = step(states, letter)
            if after not in number:
                number[after] = len(number)
                queue.append(after)
            row.append(number[after])
        table.append(row)
    accepts = np.zeros(len(number), np.int8)
    for states, index in number.items():
        found = [(ends[n] if not e else _NEAR) for n, e in states if n in ends and not (e and (ends[n] == _STEM or n not in long_ends))]
        accepts[index] = max(found, default=0)
    classes = np.zeros(0x10000, np.int32)
    for index, letter in enumerate(letters, 1):
        if ord(letter) < len(classes):
            classes[ord(letter)] = index
    return np.array(table, np.int32), accepts, classes


def count_hits(texts: list[str], lexicon: tuple[np.ndarray, np.ndarray, np.ndarray]) -> np.ndarray:
    """For each text: hits of whole words, misspellings and stems outside quotes, and quoted hits."""
    table, accepts, classes = lexicon
    lowered = [t.lower() for t in texts]
    points = np.frombuffer(" ".join(lowered).encode("utf-32-le", "replace"), np.uint32)
    offsets = np.cumsum([0, *(len(t) + 1 for t in lowered)])
    points = np.append(points, np.uint32(32))
    points = np.where(points < 0x10000, points, 0)
    letter = np.append(_LETTERS[points], False)
    change = np.flatnonzero(letter[1:] != letter[:-1]) + 1
    if letter[0]:
        change = np.append(0, change)
    starts, ends = change[::2], change[1::2]
    kinds = classes[points]
    state, active, at = np.ones(len(starts), np.int32), np.arange(len(starts)), starts.copy()
    while len(active):
        after = table[state[active], kinds[at[active]]]
        state[active] = after
        at[active] += 1
        active = active[(after > 0) & (at[active] < ends[active])]
    kind = accepts[state]
    hit = np.flatnonzero(kind)
    marks = np.append(np.flatnonzero(np.isin(points, _QUOTES)), 1 << 60)
    following = np.searchsorted(marks, starts[hit])
    before = np.where(following > 0, marks[following - 1], -(1 << 60))
    text = np.searchsorted(offsets, starts[hit], "right") - 1
    quoted = (starts[hit] - before <= QUOTE_WINDOW) & (marks[following] - ends[hit] <= QUOTE_WINDOW)
    quoted &= (before >= offsets[text]) & (marks[following] < offsets[text + 1])
    # The mark before must open a quotation and the one after close it: they touch what is quoted.
    left, right = np.maximum(before, 0), np.minimum(marks[following], len(points) - 1)
    opens = np.isin(points[left], _OPENING) | (points[left + 1] > 32) & ~np.isin(points[left], _CLOSING)
    quoted &= opens & (np.isin(points[right], _CLOSING) | (points[right - 1] > 32))
    column = np.where(quoted, 3, np.array([0, 1, 0, 2])[kind[hit]])
    out = np.zeros((len(texts), 4))
    np.add.at(out, (text, column), 1)
    return out


def _terms_of(text: str) -> set[str]:
    words = "".join(c if c.isalnum() else " " for c in text.lower()).split()
    return {w for w in set(words) if len(w) > 3} | {w[:n] + "*" for w in set(words) for n in STEM_LENGTHS if len(w) > n}


def _count_terms(texts: DataFrame, only: frozenset[str] | None = None) -> DataFrame:
    """In how many documents each term (of ``only``) stands."""

    def count(frames: Iterator) -> Iterator:
        import pandas as pd

        for frame in frames:
            found: Counter = Counter()
            for text in frame["text"]:
                found.update(_terms_of(text) if only is None else _terms_of(text) & only)
            yield pd.DataFrame({"term": list(found), "n": list(found.values())})
            del found
            pk.release_memory()

    return texts.select("text").mapInPandas(count, "term string, n long").groupBy("term").agg(F.sum("n").alias("n"))


def telling_terms(toxic: dict[str, int], clean: dict[str, int], n_toxic: int, n_clean: int) -> frozenset[str]:
    """Terms that are much likelier in toxic documents."""
    return frozenset(t for t, n in toxic.items() if (n / n_toxic) / ((clean.get(t, 0) + 0.5) / (n_clean + 1)) >= LEAST_ODDS)


def choose_terms(documents: list[set[str]]) -> list[str]:
    """Fewest terms that meet each toxic document COVER times, the most frequent first.

    Copies of one toxic document share its rare words too, so of documents with mostly the same
    terms only the first counts.
    """
    distinct: list[set[str]] = []
    for terms in documents:
        if not any(2 * len(terms & other) > len(terms | other) for other in distinct if len(terms) > COVER):
            distinct.append(terms)
    documents = distinct
    holders: dict[str, list[int]] = {}
    for index, terms in enumerate(documents):
        for term in terms:
            holders.setdefault(term, []).append(index)
    missing, chosen = np.full(len(documents), COVER), []
    while holders:
        gain = {t: int((missing[own] > 0).sum()) for t, own in holders.items()}
        best = max(gain, key=lambda t: (gain[t], not t.endswith("*"), len(t), t))
        if gain[best] < LEAST_DOCUMENTS:
            break
        missing[holders.pop(best)] -= 1
        chosen.append(best)
        holders = {t: own for t, own in holders.items() if gain[t] >= LEAST_DOCUMENTS and not nested(t, best)}
    return chosen


def nested(term: str, other: str) -> bool:
    """Whether two terms accept some of the same words because one begins the other."""
    return (term.endswith("*") or other.endswith("*")) and (term.startswith(other.rstrip("*")) or other.startswith(term.rstrip("*")))


@dataclass(frozen=True)
class ToxicityModel:
    terms: tuple[str, ...]
    weights: tuple[float, ...]  # whole words, misspellings, stems, quoted hits, constant

    def score(self, hits: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-(np.log1p(hits) @ np.array(self.weights[:-1]) + self.weights[-1])))


def _fit_weights(hits: np.ndarray, toxic: np.ndarray) -> tuple[float, ...]:
    """Logistic regression with a small ridge penalty, by Newton steps."""
    x = np.column_stack([np.log1p(hits), np.ones(len(hits))])
    weights, ridge = np.zeros(x.shape[1]), np.diag([0.1] * (x.shape[1] - 1) + [1e-3])
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        change = np.linalg.solve((x.T * (p * (1 - p))) @ x + ridge, x.T @ (toxic - p) - ridge @ weights)
        weights = weights + np.clip(change, -2, 2)
        if np.abs(change).max() < 1e-6:
            break
    return tuple(weights)


def find_hits(docs: DataFrame, terms: Iterable[str]) -> DataFrame:
    """Hits of the lexicon in every whole text, by kind."""
    lexicon = docs.sparkSession.sparkContext.broadcast(compile_lexicon(terms))

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows, 128):
                part = batch.slice(first, 128)
                hits = count_hits(part.column("text").to_pylist(), lexicon.value)
                yield pa.RecordBatch.from_arrays([part.column("doc_id"), *map(pa.array, hits.T)], ["doc_id", "whole", "near", "stems", "quoted"])
            pk.release_memory()

    return pk.documents(docs).mapInArrow(search, _HITS)


def train_toxicity(docs: DataFrame, labels: DataFrame, sample_rows: int = SAMPLE_ROWS) -> ToxicityModel:
    """Learn lexicon and weights from about ``sample_rows`` labelled documents.

    ``labels`` has ``doc_id`` and ``toxic`` (0 or 1; null: no label). Without toxic examples, or
    terms that set them apart, the lexicon is empty and every text gets the same low score.
    """
    known = labels.where("doc_id is not null and toxic is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    share = sample_rows / max(known.count(), 1)
    known = known.where(F.pmod(F.xxhash64("doc_id"), F.lit(1_000_000)) < int(min(share, 1) * 1_000_000))
    texts = pk.documents(docs).join(F.broadcast(known), "doc_id")  # a sample of bounded size
    sizes = {r[0]: r[1] for r in texts.groupBy("toxic").count().collect()}
    n_toxic, n_clean = sizes.get(1, 0), sizes.get(0, 0)
    least = max(LEAST_DOCUMENTS, n_toxic // 200)
    toxic = {r[0]: r[1] for r in _count_terms(texts.where("toxic = 1")).where(F.col("n") >= least).collect()}
    clean = {r[0]: r[1] for r in _count_terms(texts.where("toxic = 0"), frozenset(toxic)).collect()} if toxic else {}
    telling = telling_terms(toxic, clean, max(n_toxic, 1), n_clean)
    held = texts.where("toxic = 1").select("text").toLocalIterator() if telling else ()
    terms = choose_terms([_terms_of(r[0]) & telling for r in held])
    rows = find_hits(texts, terms).join(F.broadcast(known), "doc_id").toPandas()
    if not terms:
        return ToxicityModel(tuple(terms), (0.0, 0.0, 0.0, 0.0, -3.0))
    return ToxicityModel(tuple(terms), _fit_weights(rows[["whole", "near", "stems", "quoted"]].to_numpy(), rows["toxic"].to_numpy()))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """``doc_id``, hits by kind and ``score`` (0 to 1) of every whole text.

    Null and empty texts have no hits. One row comes out for each row that goes in; other columns
    are never an input.
    """
    hits = find_hits(docs, model.terms)
    names = ["whole", "near", "stems", "quoted"]
    total = sum((F.log1p(n) * float(w) for n, w in zip(names, model.weights, strict=False)), F.lit(float(model.weights[-1])))
    return hits.select(pk.real_id(), *names, (1 / (1 + F.exp(-total))).alias("score"))


def in_test_share(parts: int) -> Column:
    """Documents held out from training: a checksum of the id, modulo ``parts``, is 0."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == 0, F.lit(False))


def toxicity_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score all ``documents``, learning from four fifths of the labelled ones."""
    docs, labels = spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/labels.parquet")
    scored = score_toxicity(docs, train_toxicity(docs, labels.where(~in_test_share(5))))
    return scored.select("doc_id", in_test_share(5).alias("held_out"), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))
