"""Find passages of test items in training documents, edited copies included.

Each test item is known by its rare runs of a few words. A first pass counts in how many documents
each run stands; phrases that stand in far more documents than the item's rarest one are left out, and
all others kept, so that any rare run that an edited copy left whole leads to the item. They join
passages of the documents to items, and a Smith-Waterman alignment of the words then scores how much of
the item a passage holds, whatever was changed, added or left out.
Passages that have too few of the item's words for the least score are not aligned.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm import wordhash as wh

#: Words in a seed.
SEED = 4
#: A seed is common if it stands in this many times more documents than the item's rarest seed that the
#: corpus has, and in more than this share of all documents.
COMMON_TIMES, COMMON_SHARE = 20, 1e-4
#: Least part of an item that a passage must hold: matches less changes, over the item's words.
LEAST_SCORE = 0.5
#: Test items that one pass over the documents looks for.
ITEMS_PER_PASS = 20_000

_MATCHES = "doc_id long, item_id long, first int, last int, score double"
_LETTERS = np.array([b >= 0x80 or chr(b).isalnum() for b in range(256)])


def _word_runs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words without punctuation, and each text's offset."""
    return wh.word_hashes(np.where(_LETTERS[data], data, np.uint8(0x20)), offsets)


def align(passage: np.ndarray, item: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: matches less changes over the item's length, and its end and start.

    A match counts 1; a changed, added or missing word takes 1 off.
    """
    steps = np.arange(len(passage) + 1)
    above, origin = np.zeros(len(passage) + 1, np.int64), steps.copy()
    best = (0, 0, 0)
    for word in item:
        diagonal = np.append(0, above[:-1] + np.where(passage == word, 1, -1))
        row = np.maximum(np.maximum(diagonal, above - 1), 0)
        begin = np.where(row == 0, steps, np.where(row == diagonal, np.append(0, origin[:-1]), origin))
        # Added words: the best cell to the left, less one for each step away from it.
        reach = np.maximum.accumulate(row + steps)
        source = np.maximum.accumulate(np.where(row + steps == reach, steps, 0))
        above, origin = reach - steps, begin[source]
        end = int(above.argmax())
        if above[end] > best[0]:
            best = (int(above[end]), int(origin[end]), end)
    return best[0] / max(len(item), 1), best[1], best[2]


class SeedTable:
    """Words and seeds of a bounded number of test items."""

    def __init__(self, ids: list[int], texts: list[str], seed: int = SEED) -> None:
        self.ids, self.words = np.array(ids, np.int64), []
        hashes, items, places = [], [], []
        for first, _, data, offsets in wh.text_slices(pa.array(texts, pa.string())):
            words, at = _word_runs(data, offsets)
            runs, starts = wh.window_hashes(words, at, seed)
            own = np.searchsorted(at, starts, "right") - 1
            self.words += np.split(words, at[1:-1])
            hashes.append(runs)
            items.append(own + first)
            places.append(starts - at[own])
        self.seeds, self.items, self.places = map(np.concatenate, (hashes, items, places))
        order = np.argsort(self.seeds, kind="stable")
        self._take(order)

    def keep_rare(self, counts: np.ndarray, documents: int) -> None:
        """Leave out common seeds, given in how many documents each one stands. An item that is itself
        copied often has no rare seeds and keeps those that stand in little more than its copies."""
        rarest = np.full(len(self.words), np.iinfo(np.int64).max)
        present = counts > 0
        np.minimum.at(rarest, self.items[present], counts[present])
        limit = np.maximum(COMMON_TIMES * rarest[self.items[present]], COMMON_SHARE * documents)
        self._take(np.flatnonzero(present)[counts[present] <= limit])

    def _take(self, order: np.ndarray) -> None:
        self.seeds, self.items, self.places = self.seeds[order], self.items[order], self.places[order]
        # A small table of the low bits settles nearly all other runs without a search.
        self.filter = np.zeros(1 << 20, bool)
        self.filter[self.seeds & np.uint64(0xFFFFF)] = True

    def hits(self, runs: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs of (index into runs, index into seeds) that are equal."""
        maybe = np.flatnonzero(self.filter[runs & np.uint64(0xFFFFF)])
        low, high = np.searchsorted(self.seeds, runs[maybe]), np.searchsorted(self.seeds, runs[maybe], "right")
        times = high - low
        return np.repeat(maybe, times), np.repeat(low - (np.cumsum(times) - times), times) + np.arange(int(times.sum()))


def _count_seeds(texts: DataFrame, shared: Broadcast, seed: int) -> np.ndarray:
    """In how many documents each seed of the table stands."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(len(shared.value.seeds), np.int64)
        for batch in batches:
            for _, _, data, offsets in wh.text_slices(batch.column(0)):
                words, at = _word_runs(data, offsets)
                runs, starts = wh.window_hashes(words, at, seed)
                run, hit = shared.value.hits(runs)
                text = np.searchsorted(at, starts[run], "right") - 1
                total += np.bincount(np.unique(np.stack([text, hit]), axis=1)[1], minlength=len(total))
        found = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(found), pa.array(total[found])], ["place", "n"])

    out = np.zeros(len(shared.value.seeds), np.int64)
    for row in texts.select("text").mapInArrow(count, "place long, n long").groupBy("place").agg(F.sum("n").alias("n")).toLocalIterator():
        out[row["place"]] = row["n"]
    return out


def _find(batches: Iterator[pa.RecordBatch], table: SeedTable, seed: int, least: float) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        ids, found = batch.column("doc_id").to_numpy(), []
        for first, _, data, offsets in wh.text_slices(batch.column("text")):
            words, at = _word_runs(data, offsets)
            runs, starts = wh.window_hashes(words, at, seed)
            run, hit = table.hits(runs)
            if not len(run):
                continue
            place, item = starts[run], table.items[hit]
            text = np.searchsorted(at, place, "right") - 1
            begin = place - table.places[hit]  # where the item would start without any change before
            order = np.lexsort((begin, item, text))
            place, item, text, begin = place[order], item[order], text[order], begin[order]
            size = np.array([len(w) for w in table.words])[item]
            new = np.ones(len(item), bool)
            new[1:] = (item[1:] != item[:-1]) | (text[1:] != text[:-1]) | (begin[1:] > begin[:-1] + size[1:] // 2 + 1)
            cuts = np.flatnonzero(new)
            for a, b in zip(cuts, np.append(cuts[1:], len(item)), strict=True):
                own = table.words[item[a]]
                low = max(at[text[a]], begin[a] - len(own) // 2)
                high = min(at[text[a] + 1], begin[b - 1] + len(own) + len(own) // 2)
                if np.isin(own, words[low:high]).mean() < least:
                    continue
                score, start, end = align(words[low:high], own)
                if score >= least:
                    base = low - at[text[a]]
                    found.append((int(ids[first + text[a]]), int(table.ids[item[a]]), int(base + start), int(base + end), score))
        if found:
            yield pa.RecordBatch.from_pylist([dict(zip(("doc_id", "item_id", "first", "last", "score"), f, strict=True)) for f in found], _SCHEMA)


_SCHEMA = pa.schema([("doc_id", pa.int64()), ("item_id", pa.int64()), ("first", pa.int32()), ("last", pa.int32()), ("score", pa.float64())])


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, least_score: float = LEAST_SCORE, seed: int = SEED) -> DataFrame:
    """Passages of ``docs`` that hold most of an item of ``benchmark`` (``item_id``, ``text``).

    Returns one row per document and item: ``doc_id``, ``item_id``, ``first`` and ``last`` (word
    positions of the best passage, end exclusive) and ``score`` (1: the whole item, unchanged).
    Words are compared without case and ASCII punctuation.

    Null and empty texts hold nothing, and items of fewer than ``seed`` words have no seeds, so
    nothing matches them. Repeated items count as one each. Documents without an id are found too,
    with a null ``doc_id``. Of equally good passages the first counts. Other columns are ignored. The
    documents are read twice for every ITEMS_PER_PASS items.
    """
    texts = pk.documents(docs).withColumn("text", F.lower("text"))
    items = benchmark.where("text is not null").select(F.col("item_id").cast("long"), F.lower("text").alias("text"))
    passes = max(1, -(-items.count() // ITEMS_PER_PASS))
    found, documents = texts.sparkSession.createDataFrame([], _MATCHES), texts.count()
    for number in range(passes):
        own = items.where(F.pmod(F.xxhash64("text"), F.lit(passes)) == number).toPandas()
        if own.empty:
            continue
        table = SeedTable(own["item_id"].fillna(-1).astype("int64").tolist(), own["text"].tolist(), seed)
        table.keep_rare(_count_seeds(texts, texts.sparkSession.sparkContext.broadcast(table), seed), documents)
        shared = texts.sparkSession.sparkContext.broadcast(table)
        found = found.union(texts.mapInArrow(lambda batches, shared=shared: _find(batches, shared.value, seed, least_score), _MATCHES))
    best = found.groupBy("doc_id", "item_id").agg(F.max(F.struct("score", (-F.col("first")).alias("earliest"), "last")).alias("best"))
    return best.select(pk.real_id(), "item_id", (-F.col("best.earliest")).alias("first"), "best.last", "best.score")


def decontamination_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Passages of ``documents`` that copy an item of ``benchmark``, edited or not."""
    return contaminated_passages(spark.read.parquet(f"{sf_dir}/documents.parquet"), spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
