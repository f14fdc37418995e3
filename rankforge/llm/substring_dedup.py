"""Remove long byte strings that an earlier document already has, with sorted suffixes.

Sorting every suffix of a corpus would shuffle the text fifty times over, so two exact reductions
come first. Each window of ``size`` bytes is filed under the smallest hash among its inner
``gram``-byte strings; equal windows are filed alike, and neighbouring windows share the file, so a
document falls into runs of windows with one number each. A run that a smaller document id has in
full is removed at once. A number that several documents use for different runs marks the edges of
common passages: only the text of those runs is brought together, and there the sorted suffixes
show which windows are equal. Where a number has too many runs for one task, their windows are
compared by a hash of each whole window instead, which spreads them over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import packing as pk
from rankforge.llm import suffix_order as so
from rankforge.llm import wordhash as wh

#: Length of the inner strings under which windows are filed.
GRAM = 20
#: Suffix buckets for each bucket of documents; a sort takes about a hundred bytes per byte of text.
SUFFIX_BUCKETS = 8
#: Different runs of one file number, of some 70 bytes each, whose text one task brings together.
COMMON_RUNS = 20_000

_SENT = "bucket int, settled boolean, docs binary, runs binary, files binary"
_FOUND = "part int, settled boolean, docs binary, runs binary, common binary"
_TEXTS = "bucket int, docs binary, runs binary, lengths binary, texts binary"
_WINDOWS = "doc long, run long, first int, window long"
_RANGES = "part int, docs binary, runs binary, firsts binary, lasts binary"
_KEPT = "doc_id long, n_bytes long, n_removed long, spans array<struct<first:int,last:int>>, kept binary"


def window_runs(data: np.ndarray, offsets: np.ndarray, size: int, gram: int) -> tuple[np.ndarray, ...]:
    """Maximal runs of windows with the same smallest inner hash: (that hash, start, end, run hash).

    Start and end are byte positions; the last window of a run ends at its end.
    """
    n = len(data) - size + 1
    if n < 1:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.uint64)
    sums = wh.prefix_sums(data.astype(np.uint64) + np.uint64(1))
    least = wh.mix((sums[gram:] - sums[:-gram]) * wh.powers(len(sums))[1][: len(sums) - gram])
    width, span = size - gram + 1, 1
    while span < width:
        step = min(span, width - span)
        least = np.minimum(least[:-step], least[step:])
        span += step
    new = np.append(True, least[1:] != least[:-1])
    # No window starts in the last size - 1 bytes of a text.
    inside = np.zeros(len(data) + 1, np.int32)
    np.add.at(inside, offsets[:-1], 1)
    np.subtract.at(inside, np.maximum(offsets[1:] - size + 1, offsets[:-1]), 1)
    inside = np.cumsum(inside)[:n] > 0
    new[1:] |= inside[1:] != inside[:-1]
    new[np.minimum(offsets[:-1][offsets[:-1] < n], n - 1)] = True
    starts = np.flatnonzero(new)
    ends = np.append(starts[1:], n) + size - 1
    keep = inside[starts]
    starts, ends = starts[keep], ends[keep]
    return least[starts], starts, ends, wh.span_hashes(sums, starts, ends)


def _runs_of(texts: pa.ChunkedArray | pa.Array, ids: np.ndarray, size: int, gram: int) -> Iterator[tuple]:
    for first, last, data, offsets in wh.text_slices(texts):
        files, starts, ends, runs = window_runs(data, offsets, size, gram)
        yield first, last, data, offsets, files, starts, ends, runs, ids[first:last][np.searchsorted(offsets, starts, "right") - 1]


def _owners(runs: np.ndarray, docs: np.ndarray, files: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each run with its first document and file, then the (run, document) pairs of later copies."""
    order = np.argsort(runs)
    runs, docs, files = runs[order], docs[order], files[order]
    starts = pk.group_starts(runs)
    if not len(starts):
        return runs, docs, files, runs, docs
    first = np.minimum.reduceat(docs, starts)
    later = docs > np.repeat(first, np.diff(np.append(starts, len(docs))))
    return runs[starts], first, files[starts], runs[later], docs[later]


def _send_runs(batches: Iterator[pa.RecordBatch], size: int, gram: int, buckets: int) -> Iterator[pa.RecordBatch]:
    held: list[tuple[np.ndarray, ...]] = []

    def flush() -> Iterator[pa.RecordBatch]:
        runs, docs, files, copied, copies = _owners(*map(np.concatenate, zip(*held, strict=True)))
        held.clear()
        for settled, bucket, d, r, f in (
            (False, pk.bucket_of(wh.mix(files), buckets), docs, runs, files),
            (True, (copies % buckets).astype(np.int32), copies, copied, copied[:0]),
        ):
            # Within a bucket the low half of the file number is enough: a chance match only costs a look.
            out = pk.pack(bucket, docs=d, runs=r, **({} if settled else {"files": f.astype(np.uint32)}))
            rows = len(out["bucket"])
            columns = [out["bucket"], pa.array(np.full(rows, settled)), out["docs"], out["runs"], out.get("files", pa.nulls(rows, pa.binary()))]
            yield pa.RecordBatch.from_arrays(columns, ["bucket", "settled", "docs", "runs", "files"])

    for batch in batches:
        for *_, files, _, _, runs, docs in _runs_of(batch.column("text"), batch.column("doc_id").to_numpy(), size, gram):
            held.append((runs, docs, files))
            if sum(len(r) for r, *_ in held) >= pk.CHUNK_VALUES:
                yield from flush()
    if held:
        yield from flush()


def _compare_runs(table: pa.Table, buckets: int, common_runs: int) -> pa.Table:
    """For one bucket: runs to remove in full, runs whose text must be compared, and common file numbers."""
    open_rows, done = table.filter(pc.invert(table["settled"])), table.filter(table["settled"])
    runs, docs, files, copied, copies = _owners(pk.unpack(open_rows["runs"], np.uint64), pk.unpack(open_rows["docs"], np.int64), pk.unpack(open_rows["files"], np.uint32))
    copied = np.concatenate([copied, pk.unpack(done["runs"], np.uint64)])
    copies = np.concatenate([copies, pk.unpack(done["docs"], np.int64)])
    order = np.argsort(files)
    runs, docs, files = runs[order], docs[order], files[order]
    starts, common = pk.group_starts(files), files[:0]
    if len(starts):
        sizes = np.diff(np.append(starts, len(docs)))
        mixed = np.minimum.reduceat(docs, starts) < np.maximum.reduceat(docs, starts)
        common = files[starts[mixed & (sizes > common_runs)]]
        mixed = np.repeat(mixed & (sizes <= common_runs), sizes)
        runs, docs = runs[mixed], docs[mixed]
    names = ["part", "settled", "docs", "runs", "common"]
    out = [pa.table([pa.array([0], pa.int32()), pa.nulls(1, pa.bool_()), *[pa.nulls(1, pa.binary())] * 2, pa.array([common.tobytes()])], names=names)] if len(common) else []
    for settled, d, r in ((True, copies, copied), (False, docs, runs)):
        packed = pk.pack((d % buckets).astype(np.int32), docs=d, runs=r)
        out.append(pa.table([packed["bucket"], pa.array(np.full(len(packed["bucket"]), settled), pa.bool_()), packed["docs"], packed["runs"], pa.nulls(len(packed["bucket"]), pa.binary())], names=names))
    return pa.concat_tables(out)


def _gather(data: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The bytes of all spans, one after another."""
    before = np.cumsum(lengths) - lengths
    return data[np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))]


def _cut_out(texts: pa.Table, wanted: pa.Table, size: int, gram: int, buckets: int) -> pa.Table:
    """The text of the wanted runs, packed by file number."""
    keys = np.unique(pk.pair_keys(pk.unpack(wanted["docs"], np.int64), pk.unpack(wanted["runs"], np.uint64)))
    names, out = ["bucket", "docs", "runs", "lengths", "texts"], []
    ids = texts["doc_id"].to_numpy()
    asked = np.isin(ids, pk.unpack(wanted["docs"], np.int64))
    texts, ids = texts.filter(pa.array(asked)), ids[asked]
    parts = []
    for _, _, data, _, files, starts, ends, runs, docs in _runs_of(texts["text"], ids, size, gram):
        own = pk.pair_keys(docs, runs)
        hit = np.flatnonzero(keys[np.minimum(np.searchsorted(keys, own), len(keys) - 1)] == own)
        hit = hit[np.unique(own[hit], return_index=True)[1]]
        lengths = ends[hit] - starts[hit]
        parts.append((docs[hit], runs[hit], lengths, pk.bucket_of(wh.mix(files[hit]), buckets), _gather(data, starts[hit], lengths)))
    if parts:
        docs, runs, lengths, bucket, data = map(np.concatenate, zip(*parts, strict=True))
        starts, order = np.cumsum(lengths) - lengths, pk.packing_order(bucket, docs)
        packed = pk.pack(bucket, docs=docs, runs=runs, lengths=lengths)
        ends = np.append(0, np.cumsum(lengths[order]))
        rows = np.append(pk.group_starts(bucket[order]), len(order))
        text = pk.byte_array(_gather(data, starts[order], lengths[order]), ends[rows])
        out.append(pa.table([packed["bucket"], packed["docs"], packed["runs"], packed["lengths"], text], names=names))
    return pa.concat_tables(out) if out else pa.table([pa.array([], pa.int32()), *[pa.array([], pa.binary())] * 4], names=names)


def repeated_ranges(text: np.ndarray, lengths: np.ndarray, docs: np.ndarray, size: int) -> tuple[np.ndarray, ...]:
    """Byte ranges of each piece of text that lie in a window of a piece with a smaller document id.

    ``text`` holds the pieces one after another. Returns piece number, first and last (exclusive).
    """
    starts = np.cumsum(lengths) - lengths
    windows = np.maximum(lengths - size + 1, 0)
    positions = np.repeat(starts - (np.cumsum(windows) - windows), windows) + np.arange(int(windows.sum()))
    owner = np.zeros(len(text), np.int64)
    owner[positions] = np.repeat(docs, windows)
    keys = so.leading_bytes(text, size)
    gone = np.zeros(len(text) + 1, bool)
    for order in so.sorted_suffixes(text, positions, size):
        groups = np.flatnonzero(~so.same_start(keys, order, size))
        own = owner[order]
        least = np.minimum.reduceat(own, groups)
        gone[order[own > np.repeat(least, np.diff(np.append(groups, len(order))))]] = True
    gone[starts + lengths - 1] = False  # a piece ends here, and no window starts at its last byte
    first = np.flatnonzero(gone[:-1] & ~np.append(False, gone[:-2]))
    last = np.flatnonzero(gone[:-1] & ~gone[1:])
    piece = np.searchsorted(starts, first, "right") - 1
    return piece, first - starts[piece], last - starts[piece] + size


def _sort_bucket(table: pa.Table, size: int, buckets: int) -> pa.Table:
    docs, runs = pk.unpack(table["docs"], np.int64), pk.unpack(table["runs"], np.uint64)
    piece, first, last = repeated_ranges(pk.unpack(table["texts"], np.uint8), pk.unpack(table["lengths"], np.int64), docs, size)
    out = pk.pack((docs[piece] % buckets).astype(np.int32), docs=docs[piece], runs=runs[piece], firsts=first.astype(np.int32), lasts=last.astype(np.int32))
    return pa.table(list(out.values()), names=["part", *list(out)[1:]])


def _common_windows(batches: Iterator[pa.RecordBatch], common: np.ndarray, size: int, gram: int) -> Iterator[pa.RecordBatch]:
    """Every window of the runs with a common file number: its place in the run, and its hash."""
    for batch in batches:
        for _, _, data, _, files, starts, ends, runs, docs in _runs_of(batch.column("text"), batch.column("doc_id").to_numpy(), size, gram):
            hit = np.flatnonzero(np.isin(files.astype(np.uint32), common))
            if len(hit):
                windows = ends[hit] - starts[hit] - size + 1
                each = np.repeat(hit, windows)
                first = np.arange(len(each)) - np.repeat(np.cumsum(windows) - windows, windows)
                begin = starts[each] + first
                hashes = wh.span_hashes(wh.prefix_sums(data.astype(np.uint64) + np.uint64(1)), begin, begin + size)
                columns = [docs[each], runs[each].view(np.int64), first.astype(np.int32), hashes.view(np.int64)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["doc", "run", "first", "window"])


def _common_ranges(texts: DataFrame, common: np.ndarray, size: int, gram: int, buckets: int) -> DataFrame:
    """Windows of common file numbers that a smaller document id has, as ranges to remove."""
    windows = texts.mapInArrow(lambda batches: _common_windows(batches, common, size, gram), _WINDOWS)
    owners = windows.groupBy("window").agg(F.min("doc").alias("owner"))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            docs, runs, first = (batch.column(n).to_numpy() for n in ("doc", "run", "first"))
            out = pk.pack((docs % buckets).astype(np.int32), docs=docs, runs=runs, firsts=first, lasts=(first + size).astype(np.int32))
            yield pa.RecordBatch.from_arrays(list(out.values()), ["part", *list(out)[1:]])

    return windows.join(owners, "window").where("doc > owner").select("doc", "run", "first").mapInArrow(pack, _RANGES)


def _cut(texts: pa.Table, removals: pa.Table, size: int, gram: int) -> pa.Table:
    """Remove the marked ranges of one bucket of documents."""
    ranged = removals.filter(pc.is_valid(removals["firsts"]))
    whole = removals.filter(pc.is_null(removals["firsts"]))
    copied = np.unique(pk.pair_keys(pk.unpack(whole["docs"], np.int64), pk.unpack(whole["runs"], np.uint64)))
    ranges = pk.pair_keys(pk.unpack(ranged["docs"], np.int64), pk.unpack(ranged["runs"], np.uint64))
    firsts, lasts = pk.unpack(ranged["firsts"], np.int32), pk.unpack(ranged["lasts"], np.int32)
    touched = np.unique(pk.unpack(removals["docs"], np.int64))
    ids, out = texts["doc_id"].to_numpy(), []
    hit = np.isin(ids, touched)
    for some, own_texts, own_ids in ((True, texts.filter(pa.array(hit)), ids[hit]), (False, texts.filter(pa.array(~hit)), ids[~hit])):
        for first, last, data, offsets in wh.text_slices(own_texts["text"]):
            own, step = own_ids[first:last], np.zeros(len(data) + 1, np.int32)
            if some:
                _, starts, ends, runs = window_runs(data, offsets, size, gram)
                keys = pk.pair_keys(own[np.searchsorted(offsets, starts, "right") - 1], runs)
                full = np.isin(keys, copied)
                np.add.at(step, starts[full], 1)
                np.subtract.at(step, ends[full], 1)
                order = np.argsort(keys)
                low, high = np.searchsorted(keys[order], ranges), np.searchsorted(keys[order], ranges, "right")
                each = np.repeat(np.arange(len(ranges)), high - low)
                begin = starts[order[np.repeat(low - (np.cumsum(high - low) - (high - low)), high - low) + np.arange(len(each))]]
                np.add.at(step, begin + firsts[each], 1)
                np.subtract.at(step, begin + lasts[each], 1)
            gone = np.cumsum(step)[:-1] > 0
            edge = np.zeros(len(data) + 1, bool)
            edge[offsets] = True
            begins = np.flatnonzero(gone & (edge[:-1] | ~np.append(False, gone)[:-1]))
            stops = np.flatnonzero(gone & (edge[1:] | ~np.append(gone, False)[1:])) + 1
            base = offsets[np.searchsorted(offsets, begins, "right") - 1]
            spans = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(begins, offsets), pa.int32()),
                pa.StructArray.from_arrays([pa.array(begins - base, pa.int32()), pa.array(stops - base, pa.int32())], ["first", "last"]),
            )
            total = np.append(0, np.cumsum(gone))[offsets]
            kept = pk.byte_array(data[~gone], offsets - total)
            out.append(pa.table([own, np.diff(offsets), np.diff(total), spans, kept], names=["doc_id", "n_bytes", "n_removed", "spans", "kept"]))
    return pa.concat_tables(out)


def remove_repeated_substrings(docs: DataFrame, size: int = 50, gram: int = GRAM, common_runs: int = COMMON_RUNS) -> DataFrame:
    """Cut every byte that lies in a string of ``size`` bytes that a smaller ``doc_id`` also has.

    Texts are UTF-8 bytes, and strings are judged on the input. Returns one row per document:
    ``doc_id``, ``n_bytes``, ``n_removed``, ``spans`` (maximal removed byte intervals, end
    exclusive) and ``kept`` (the other bytes; a cut may fall inside a character).

    Null texts count as empty; texts shorter than ``size`` stay whole. Rows that share a ``doc_id``
    never remove bytes from each other; rows without one come after all others. Other columns are
    ignored. An empty table gives an empty result. Needs ``spark.checkpoint.dir``.
    """
    texts = pk.documents(docs)
    buckets = pk.bucket_count(texts)
    sent = texts.mapInArrow(lambda batches: _send_runs(batches, size, gram, buckets), _SENT)
    found = sent.groupBy("bucket").applyInArrow(lambda table: _compare_runs(table, buckets, common_runs), _FOUND).checkpoint()
    by_part = pk.by_id(texts, buckets).groupBy("part")
    pieces = by_part.cogroup(found.where("not settled").groupBy("part")).applyInArrow(
        lambda left, right: _cut_out(left, right, size, gram, SUFFIX_BUCKETS * buckets), _TEXTS
    )
    ranges = pieces.groupBy("bucket").applyInArrow(lambda table: _sort_bucket(table, size, buckets), _RANGES)
    common = [np.frombuffer(r.common, np.uint32) for r in found.where("common is not null").select("common").collect()]
    if common:
        ranges = ranges.union(_common_ranges(texts, np.concatenate(common), size, gram, buckets))
    removals = ranges.unionByName(found.where("settled").drop("settled", "common"), allowMissingColumns=True)
    cut = by_part.cogroup(removals.groupBy("part")).applyInArrow(
        lambda left, right: _cut(left, right, size, gram) if left.num_rows else _EMPTY, _KEPT
    )
    return cut.withColumn("doc_id", pk.real_id())


_EMPTY = pa.table({
    "doc_id": pa.array([], pa.int64()), "n_bytes": pa.array([], pa.int64()), "n_removed": pa.array([], pa.int64()),
    "spans": pa.array([], pa.list_(pa.struct([("first", pa.int32()), ("last", pa.int32())]))), "kept": pa.array([], pa.binary()),
})


def substring_dedup_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Cut 50-byte strings of ``documents`` that an earlier document has; digest of what stays."""
    cut = remove_repeated_substrings(spark.read.parquet(f"{sf_dir}/documents.parquet"))
    return cut.select("doc_id", "n_bytes", "n_removed", F.size("spans").cast("long").alias("n_spans"), F.sha2("kept", 256).alias("kept_sha256"))
