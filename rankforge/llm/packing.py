"""Packed exchange: NumPy arrays travel between Spark tasks as binary columns, one row per bucket.

A hash for every window of a corpus is too many rows for a shuffle of single values. Tasks collect
a few million values, drop what they can settle alone, and send one row of packed arrays to each
bucket. Spark still partitions, shuffles and recovers the work; only the row format is dense.
"""

from __future__ import annotations

import ctypes

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Text that one bucket stands for; with it a bucket's arrays fit a task at any corpus size.
BUCKET_BYTES = 8 << 20
#: Values that a task collects before it sends them on.
CHUNK_VALUES = 2_000_000
#: Documents without an id come after all others.
LAST_ID = (1 << 63) - 1


_SYSTEM = ctypes.CDLL(None)


def release_memory() -> None:
    """Give freed memory back to the system; Python workers outlive their tasks and would keep it."""
    pa.default_memory_pool().release_unused()
    if hasattr(_SYSTEM, "malloc_trim"):  # GNU systems
        _SYSTEM.malloc_trim(0)


def documents(docs: DataFrame) -> DataFrame:
    """Only ``doc_id`` (null: last) and ``text`` (null: empty); other columns never travel."""
    return docs.select(
        F.coalesce(F.col("doc_id").cast("long"), F.lit(LAST_ID)).alias("doc_id"),
        F.coalesce(F.col("text"), F.lit("")).alias("text"),
    )


def real_id(name: str = "doc_id") -> Column:
    """The id as the input had it."""
    return F.when(F.col(name) != LAST_ID, F.col(name)).alias(name)


def _prime_from(n: int) -> int:
    while any(n % d == 0 for d in range(2, int(n**0.5) + 1)):
        n += 1
    return n


def bucket_count(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Buckets for this corpus: more text gives more buckets, never larger ones.

    The count is prime, so that ids with a common factor still spread evenly.
    """
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    least = 2 * int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return _prime_from(max(least, size // bucket_bytes, 3))


def by_id(texts: DataFrame, buckets: int) -> DataFrame:
    """Add ``part``, the bucket of a document's id."""
    return texts.withColumn("part", F.pmod(F.col("doc_id"), F.lit(buckets)).cast("int"))


def bucket_of(hashes: np.ndarray, buckets: int) -> np.ndarray:
    return ((hashes >> np.uint64(32)) * np.uint64(buckets) >> np.uint64(32)).astype(np.int32)


def packing_order(bucket: np.ndarray, docs: np.ndarray) -> np.ndarray:
    """By bucket, then by document: equal ids side by side compress to almost nothing."""
    return np.lexsort((docs, bucket))


def pack(bucket: np.ndarray, **columns: np.ndarray) -> dict[str, pa.Array]:
    """One row per distinct bucket: ``bucket`` and each column's values there, by document."""
    order = packing_order(bucket, columns["docs"])
    bucket = bucket[order]
    cuts = np.flatnonzero(np.append(True, bucket[1:] != bucket[:-1])) if len(bucket) else np.zeros(0, np.int64)
    ends = np.append(cuts, len(bucket))
    out = {"bucket": pa.array(bucket[cuts], pa.int32())}
    for name, values in columns.items():
        out[name] = byte_array(np.ascontiguousarray(values[order]).view(np.uint8), ends * values.itemsize)
    return out


def byte_array(data: np.ndarray, offsets: np.ndarray, kind: pa.DataType | None = None) -> pa.Array:
    """An Arrow binary (or string) column from bytes and offsets."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(np.ascontiguousarray(data))]
    return pa.Array.from_buffers(kind or pa.binary(), len(offsets) - 1, buffers)


def unpack(column: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """All values of a packed column, row after row."""
    parts = []
    for chunk in column.chunks:
        if len(chunk):
            offsets = np.frombuffer(chunk.buffers()[1], np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            data = chunk.buffers()[2]
            if data is not None:
                parts.append(np.frombuffer(np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].tobytes(), dtype))
    return np.concatenate(parts) if parts else np.zeros(0, dtype)


def group_starts(*sorted_keys: np.ndarray) -> np.ndarray:
    """Where a new combination of the keys begins."""
    if not len(sorted_keys[0]):
        return np.zeros(0, np.int64)
    new = np.zeros(len(sorted_keys[0]), bool)
    new[0] = True
    for key in sorted_keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def pair_keys(docs: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """One 64-bit key for a value within a document."""
    from rankforge.llm.wordhash import mix

    return mix(hashes ^ mix(docs.astype(np.uint64)))
