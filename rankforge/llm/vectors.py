"""Embedding vectors as whole numbers, so that sums over them are exact in any order.

Sums add up the same however Spark splits the rows, and a lost task that runs again changes nothing.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.sources.paths import work_dir

#: Vectors handled at once in a task.
ROWS = 2048


def finite(vector: str) -> Column:
    """Whether a vector is there and holds only finite numbers."""
    def usable(v: Column) -> Column:
        return v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf"))

    return F.coalesce(F.col(vector).isNotNull() & F.forall(vector, usable), F.lit(False))


def whole_numbers(vector: str, scale: int) -> Column:
    """Each component c as the whole number floor(scale * c)."""
    return F.transform(vector, lambda v: F.floor(v.cast("double") * scale))


def written(rows: DataFrame, name: str) -> DataFrame:
    """``rows`` as a table in the shared folder, for jobs that read them several times."""
    path = work_dir(rows.sparkSession, name)
    rows.write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def matrix(column: pa.Array, size: int, dtype: type = np.int64) -> np.ndarray:
    """A list column whose lists all have ``size`` entries, one row each."""
    return column.flatten().to_numpy(zero_copy_only=False).astype(dtype, copy=False).reshape(len(column), size)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a list column."""
    offsets = np.arange(0, rows.size + 1, max(rows.shape[1], 1), dtype=np.int32)[: len(rows) + 1]
    return pa.ListArray.from_arrays(offsets, pa.array(np.ascontiguousarray(rows).ravel()))


def totals(rows: DataFrame, vector: str, size: int, add: Callable[[np.ndarray], np.ndarray], kind: str = "long") -> np.ndarray:
    """Sum over all rows of the matrices that ``add`` makes of blocks of vectors.

    A task adds up its own blocks and sends one matrix on. The result's size depends on the
    vectors' length alone, never on the number of rows."""

    def own_total(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = None
        for batch in batches:
            for first in range(0, batch.num_rows, ROWS):
                part = add(matrix(batch.column(0).slice(first, ROWS), size))
                total = part if total is None else total + part
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total))), lists(total)], ["line", "entries"])

    parts = rows.select(vector).mapInArrow(own_total, f"line long, entries array<{kind}>")
    cells = parts.select("line", F.posexplode("entries").alias("place", "entry"))
    found = cells.groupBy("line", "place").agg(F.sum("entry").alias("entry")).toPandas()
    if found.empty:
        return np.zeros((0, 0))
    out = np.zeros((found["line"].max() + 1, found["place"].max() + 1), np.int64 if kind == "long" else np.float64)
    out[found["line"], found["place"]] = found["entry"]
    return out
