"""The language of a text by prediction by partial matching: whichever language codes it shortest.

Each language has a context tree: for every string of up to four bytes in its sample, how often each
byte followed. A byte is coded in the longest context that the language knows. If it never followed
there, an escape is coded and the next shorter context tried, in which bytes of the longer one no
longer count. The trees are frozen after learning, so a text's code length is the same everywhere.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm.wordhash import text_slices

#: Bytes of context.
ORDER = 4
#: Each language learns from about so many documents, chosen by a hash of their id ...
SAMPLE_DOCUMENTS = 600
#: ... and stops at the document that passes this much text.
SAMPLE_BYTES = 600_000
#: Text that is scored at once.
SLICE_BYTES = 1 << 20
#: Languages whose trees share one table.
TABLE_LANGUAGES = 16

UNKNOWN = "und"


def byte_strings(data: np.ndarray, offsets: np.ndarray, before: np.ndarray) -> np.ndarray:
    """For each byte, the ``ORDER`` bytes before it and itself as one number.

    ``before`` holds the bytes before the first text; each later text starts after zeros."""
    texts = len(offsets) - 1
    padded = np.zeros(len(data) + ORDER * texts, np.uint64)
    padded[:ORDER] = before
    at = np.arange(len(data)) + ORDER * np.repeat(np.arange(1, texts + 1), np.diff(offsets))
    padded[at] = data
    strings = np.zeros(len(data), np.uint64)
    for back in range(ORDER, -1, -1):
        strings = strings << np.uint64(8) | padded[at - back]
    return strings


def _ending(strings: np.ndarray, length: int) -> np.ndarray:
    return strings & np.uint64((1 << 8 * length) - 1)


def _find(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Where each key stands; the last place, which is empty, for absent ones."""
    at = np.searchsorted(sorted_keys, keys)
    at[at == len(sorted_keys)] = 0
    return np.where(sorted_keys[at] == keys, at, len(sorted_keys)) if len(sorted_keys) else np.zeros(len(keys), np.int64)


@dataclass(frozen=True)
class ContextTrees:
    """Trees of several languages, one column each. For each length of context: the strings seen,
    their counts, and for each context its byte total and distinct bytes, first in full and then
    what remains of the next shorter context without the bytes seen here."""

    strings: list[np.ndarray]
    counts: list[np.ndarray]
    contexts: list[np.ndarray]
    full: list[np.ndarray]
    remaining: list[np.ndarray]

    @staticmethod
    def learn(samples: list[list[str]]) -> ContextTrees:
        """One list of texts per language."""
        seen = []
        for texts in samples:
            parts = [s for _, _, data, offsets in text_slices(pa.array(texts, pa.string())) for s in [byte_strings(data, offsets, np.zeros(ORDER))]]
            seen.append(np.concatenate([np.zeros(0, np.uint64), *parts]))
        trees = ContextTrees([], [], [], [], [])
        for length in range(ORDER + 1):
            per_language = [np.unique(_ending(s, length + 1), return_counts=True) for s in seen]
            strings = np.unique(np.concatenate([keys for keys, _ in per_language]))
            counts = np.zeros((len(strings) + 1, len(samples)), np.float64)
            for language, (keys, n) in enumerate(per_language):
                counts[np.searchsorted(strings, keys), language] = n
            contexts, own = np.unique(strings >> np.uint64(8), return_inverse=True)
            full, remaining = np.zeros((2, len(contexts) + 1, 2, len(samples)))
            np.add.at(full, own, np.stack([counts[:-1], counts[:-1] > 0], axis=1))
            if length:
                shorter = counts_of(trees.strings[-1], trees.counts[-1], _ending(strings, length)) * (counts[:-1] > 0)
                parent = trees.full[-1][_find(trees.contexts[-1], _ending(contexts, length - 1))]
                np.add.at(remaining, own, -np.stack([shorter, shorter > 0], axis=1))
                remaining[:-1] += parent
            for column, values in zip(
                (trees.strings, trees.counts, trees.contexts, trees.full, trees.remaining),
                (strings, counts, contexts, full, remaining), strict=True,
            ):
                column.append(values)
        return trees

    def bits(self, strings: np.ndarray) -> np.ndarray:
        """Code length of each string's last byte after the others, by language."""
        languages = self.counts[0].shape[1]
        cost, coded = np.zeros((len(strings), languages)), np.zeros((len(strings), languages), bool)
        # Totals left by the longer context; -1 as long as no context was known.
        left = np.full((len(strings), 2, languages), -1.0)
        for length in range(ORDER, -1, -1):
            context = _find(self.contexts[length], _ending(strings >> np.uint64(8), length))
            count = counts_of(self.strings[length], self.counts[length], _ending(strings, length + 1))
            full = self.full[length][context]
            total, distinct = np.moveaxis(np.where(left < 0, full, left), 1, 0)
            known, here = ~coded & (full[:, 0] > 0), count > 0
            size = np.where(total + distinct > 0, total + distinct, 1)
            cost += np.where(known, np.log2(size / np.where(here, count, np.maximum(distinct, 1))) * (here | (distinct > 0)), 0)
            coded |= known & here
            left = np.where(known[:, None], self.remaining[length][context], left)
        seen = self.full[0][0][1] if len(self.contexts[0]) else np.zeros(languages)
        return cost + np.where(coded, 0, np.log2(np.maximum(256 - seen, 1)))

    def code_lengths(self, data: np.ndarray, offsets: np.ndarray, before: np.ndarray) -> np.ndarray:
        """Bits that each language needs for each text."""
        strings, place = np.unique(byte_strings(data, offsets, before), return_inverse=True)
        text = np.repeat(np.arange(len(offsets) - 1), np.diff(offsets))
        bits = self.bits(strings)
        return np.stack([np.bincount(text, column[place], len(offsets) - 1) for column in bits.T], axis=1)


def counts_of(strings: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    return counts[_find(strings, keys)]


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    tables: tuple[ContextTrees, ...]

    def code_lengths(self, texts: pa.Array) -> np.ndarray:
        """Bits that each language needs for each whole text."""
        out = np.zeros((len(texts), len(self.languages)))
        if not self.languages:
            return out
        for first, last, data, offsets in text_slices(texts, SLICE_BYTES):
            # Only a text longer than a slice comes in parts; each part knows the bytes before it.
            for begin in range(0, max(len(data), 1), 2 * SLICE_BYTES):
                part = data[begin : begin + 2 * SLICE_BYTES]
                bounds = np.clip(offsets - begin, 0, len(part))
                before = data[begin - ORDER : begin] if begin else np.zeros(ORDER)
                out[first:last] += np.hstack([table.code_lengths(part, bounds, before) for table in self.tables])
        return out


def learn_languages(
    docs: DataFrame, sample_documents: int = SAMPLE_DOCUMENTS, sample_bytes: int = SAMPLE_BYTES
) -> LanguageModel:
    """Learn from a bounded sample of the rows that have a ``lang`` and a text."""
    known = docs.where("lang is not null and text is not null").select("doc_id", "lang", "text")
    shares = known.groupBy("lang").count().select("lang", (F.lit(float(sample_documents)) / F.col("count")).alias("share"))
    draw = F.pmod(F.xxhash64(F.col("doc_id").cast("string")), F.lit(1 << 40))
    drawn = known.join(F.broadcast(shares), "lang").withColumn("draw", draw).where(F.col("draw") < F.col("share") * float(1 << 40))
    earlier = Window.partitionBy("lang").orderBy("draw", "text").rowsBetween(Window.unboundedPreceding, -1)
    sample = drawn.withColumn("earlier", F.coalesce(F.sum(F.octet_length("text")).over(earlier), F.lit(0)))
    texts: dict[str, list[str]] = {}
    for row in sample.where(F.col("earlier") < sample_bytes).select("lang", "text").toLocalIterator():
        texts.setdefault(row["lang"], []).append(row["text"])
    languages = sorted(texts)
    groups = [languages[i : i + TABLE_LANGUAGES] for i in range(0, len(languages), TABLE_LANGUAGES)]
    return LanguageModel(tuple(languages), tuple(ContextTrees.learn([texts[name] for name in group]) for group in groups))


def predict_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``doc_id, lang_pred, score`` for every row: the language that codes the whole text shortest, and
    its probability if all were equally likely before.

    A null text, or one without any letter, gives ``und`` and 0, as does every text if nothing was
    learned. Of languages with equal code lengths the first by name wins. Repeated rows each get a row;
    other columns are never an input."""
    shared = docs.sparkSession.sparkContext.broadcast(model)

    def predict(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN])
        for batch in batches:
            bits = shared.value.code_lengths(batch.column(1))
            usable = batch.column(2).to_numpy(zero_copy_only=False) & (bits.shape[1] > 0)
            best = bits.argmin(axis=1) if bits.shape[1] else np.zeros(len(bits), int)
            odds = np.exp2(bits.min(axis=1, initial=np.inf)[:, None] - bits).sum(axis=1)
            columns = [pa.array(names[np.where(usable, best, -1)]), pa.array(np.where(usable, 1 / np.maximum(odds, 1), 0.0))]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns], ["doc_id", "lang_pred", "score"])
            pk.release_memory()

    letter = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)).alias("letter")
    rows = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text", letter)
    return rows.mapInArrow(predict, "doc_id long, lang_pred string, score double")


def held_out(parts: int = 3, rest: int = 1) -> Column:
    """Documents kept from learning: a checksum of the id, modulo ``parts``, is ``rest``."""
    return F.coalesce(F.crc32(F.col("doc_id").cast("string").cast("binary")) % parts == rest, F.lit(False))


def language_id_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Languages of all ``documents``, learned from two thirds of them."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    predicted = predict_languages(docs, learn_languages(docs.where(~held_out())))
    return predicted.select("doc_id", held_out().alias("held_out"), "lang_pred", "score")
