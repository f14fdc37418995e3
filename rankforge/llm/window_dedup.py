"""Remove long word passages that an earlier document already has.

Every window of ``size`` consecutive words gets a Rabin-Karp hash. Spark counts the windows: all
occurrences of a hash meet in one bucket, the document with the smallest id keeps its copy, and
the windows of the others come back to their documents, where they merge into maximal removal
intervals. A task first settles the copies that it sees itself, so a passage that a third of all
documents share reaches its bucket once per chunk of text and not once per document.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm import wordhash as wh

_SENT = "bucket int, settled boolean, docs binary, hashes binary"
_COPIES = "part int, docs binary, hashes binary"
_KEPT = "doc_id long, n_words long, n_removed long, spans array<struct<first:int,last:int>>, kept_text string"


def _owners(hashes: np.ndarray, docs: np.ndarray) -> tuple[np.ndarray, ...]:
    """Split (hash, document) pairs into each hash's first document and the later ones."""
    order = np.argsort(hashes)
    hashes, docs = hashes[order], docs[order]
    starts = pk.group_starts(hashes)
    if not len(starts):
        return hashes, docs, hashes, docs
    first = np.minimum.reduceat(docs, starts)
    later = docs > np.repeat(first, np.diff(np.append(starts, len(docs))))
    return hashes[starts], first, hashes[later], docs[later]


def _send_windows(batches: Iterator[pa.RecordBatch], size: int, buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, np.ndarray]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        hashes, docs, copied, copies = _owners(*map(np.concatenate, zip(*held, strict=True)))
        held.clear()
        for settled, bucket, h, d in (
            (False, pk.bucket_of(hashes, buckets), hashes, docs),
            (True, (copies % buckets).astype(np.int32), copied, copies),
        ):
            out = pk.pack(bucket, docs=d, hashes=h)
            flags = pa.array(np.full(len(out["bucket"]), settled))
            yield pa.RecordBatch.from_arrays([out["bucket"], flags, out["docs"], out["hashes"]], ["bucket", "settled", "docs", "hashes"])

    for batch in batches:
        ids = batch.column("doc_id").to_numpy()
        for first, last, data, offsets in wh.text_slices(batch.column("text")):
            words, at = wh.word_hashes(data, offsets)
            hashes, starts = wh.window_hashes(words, at, size)
            if len(hashes):
                held.append((hashes, ids[first:last][np.searchsorted(at, starts, "right") - 1]))
            if sum(len(h) for h, _ in held) >= pk.CHUNK_VALUES:
                yield from flush()
    if held:
        yield from flush()


def _find_copies(table: pa.Table, buckets: int) -> pa.Table:
    """For one bucket: the windows that a smaller document id also has, packed by document."""
    settled = table["settled"]
    open_rows, done = table.filter(pa.compute.invert(settled)), table.filter(settled)
    _, _, hashes, docs = _owners(pk.unpack(open_rows["hashes"], np.uint64), pk.unpack(open_rows["docs"], np.int64))
    hashes = np.concatenate([hashes, pk.unpack(done["hashes"], np.uint64)])
    docs = np.concatenate([docs, pk.unpack(done["docs"], np.int64)])
    out = pk.pack((docs % buckets).astype(np.int32), docs=docs, hashes=hashes)
    return pa.table([out["bucket"], out["docs"], out["hashes"]], names=["part", "docs", "hashes"])


def _cut(texts: pa.Table, copies: pa.Table, size: int) -> pa.Table:
    """Remove the copied windows of one bucket of documents."""
    copied = np.unique(pk.pair_keys(pk.unpack(copies["docs"], np.int64), pk.unpack(copies["hashes"], np.uint64)))
    ids, out = texts["doc_id"].to_numpy(), []
    for first, last, data, offsets in wh.text_slices(texts["text"]):
        own = ids[first:last]
        starts, ends, at = wh.word_bounds(data, offsets)
        removed = np.zeros(len(starts) + 1, np.int64)
        if len(copied):
            words = wh.span_hashes(wh.prefix_sums(data.astype(np.uint64) + np.uint64(1)), starts, ends)
            hashes, begin = wh.window_hashes(words, at, size)
            keys = pk.pair_keys(own[np.searchsorted(at, begin, "right") - 1], hashes)
            begin = begin[copied[np.minimum(np.searchsorted(copied, keys), len(copied) - 1)] == keys]
            removed[begin] += 1
            removed[begin + size] -= 1
        gone = np.cumsum(removed)[:-1] > 0
        kept, left = joined_words(data, offsets, starts, ends, at, ~gone)
        edge = np.zeros(len(gone) + 1, bool)
        edge[at] = True
        begins = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone[:-1])))
        stops = np.flatnonzero(gone & (edge[1:] | ~np.append(gone[1:], False))) + 1
        at_span = np.searchsorted(begins, at)
        base = at[np.searchsorted(at, begins, "right") - 1]
        spans = pa.ListArray.from_arrays(
            pa.array(at_span, pa.int32()),
            pa.StructArray.from_arrays([pa.array(begins - base, pa.int32()), pa.array(stops - base, pa.int32())], ["first", "last"]),
        )
        total = np.append(0, np.cumsum(gone))
        out.append(pa.table([own, np.diff(at), total[at[1:]] - total[at[:-1]], spans, pk.byte_array(kept, left, pa.string())], names=["doc_id", "n_words", "n_removed", "spans", "kept_text"]))
    return pa.concat_tables(out)


def joined_words(data: np.ndarray, offsets: np.ndarray, starts: np.ndarray, ends: np.ndarray, at: np.ndarray, keep: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The kept words of each text joined by one space, as bytes and offsets."""
    step = np.zeros(len(data) + 1, np.int8)
    step[starts[keep]] += 1
    step[ends[keep]] -= 1
    take = np.cumsum(step, dtype=np.int8)[:-1].astype(bool)
    index = np.flatnonzero(keep)
    text = np.searchsorted(at, index, "right")
    spaces = ends[index[:-1][text[1:] == text[:-1]]]
    take[spaces] = True
    data = data.copy()
    data[spaces] = 0x20
    return data[take], np.append(0, np.cumsum(take))[offsets]


def remove_repeated_windows(docs: DataFrame, size: int = 50) -> DataFrame:
    """Cut every word that lies in a window of ``size`` words that a smaller ``doc_id`` also has.

    Words are runs of anything but ASCII white space, compared exactly. Windows are judged on the
    input, so the result does not depend on the order of removals. Returns one row per document:
    ``doc_id``, ``n_words``, ``n_removed``, ``spans`` (maximal removed word intervals, end
    exclusive) and ``kept_text`` (kept words joined by one space).

    Null and empty texts have no words. Texts shorter than a window stay whole. Rows that share a
    ``doc_id`` never remove words from each other; rows without one come after all others. Other
    columns are ignored. An empty table gives an empty result.
    """
    texts = pk.documents(docs)
    buckets = pk.bucket_count(texts)
    sent = texts.mapInArrow(lambda batches: _send_windows(batches, size, buckets), _SENT)
    copies = sent.groupBy("bucket").applyInArrow(lambda table: _find_copies(table, buckets), _COPIES)
    cut = (
        pk.by_id(texts, buckets).groupBy("part").cogroup(copies.groupBy("part"))
        .applyInArrow(lambda left, right: _cut(left, right, size) if left.num_rows else _EMPTY, _KEPT)
    )
    return cut.withColumn("doc_id", pk.real_id())


_EMPTY = pa.table({
    "doc_id": pa.array([], pa.int64()), "n_words": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
    "spans": pa.array([], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), "kept_text": pa.array([], pa.string()),
})


def window_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut 50-word passages of ``documents`` that an earlier document has; digest of what stays."""
    cut = remove_repeated_windows(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_words", "n_removed", F.sha2(F.col("kept_text").cast("binary"), 256).alias("kept_sha256"))
