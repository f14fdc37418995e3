"""Whitening of embeddings: components of unit variance that do not vary together.

Spark sums up the covariance of all distinct vectors. Its largest eigenvectors come from contour
integration; each vector is then projected on them and scaled by the spread along each.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.llm import vectors as vec
from rankforge.llm.contour_eigen import largest_eigenpairs

COMPONENTS = 4
#: Whole numbers per unit of a vector's entry.
SCALE = 256


@dataclass(frozen=True)
class Whitening:
    """Fitted on ``count`` distinct vectors with the exact per-dimension ``sums``."""

    count: int
    sums: np.ndarray
    variances: np.ndarray
    directions: np.ndarray  # one column per component
    explained: np.ndarray

    def apply(self, rows: np.ndarray) -> np.ndarray:
        return (rows - self.sums / self.count) @ self.directions / np.sqrt(self.variances)

    def deviations(self, rows: np.ndarray) -> list[int | None]:
        """Squared distance from the mean times the squared count, exact; null beyond 64 bits."""
        bound = float(np.abs(rows).max(initial=0)) * self.count + float(np.abs(self.sums).max(initial=0))
        if bound**2 * max(len(self.sums), 1) < 2.0**62:
            return ((self.count * rows - self.sums) ** 2).sum(axis=1).tolist()
        exact = ((self.count * rows.astype(object) - self.sums.astype(object)) ** 2).sum(axis=1)
        return [int(v) if v < 1 << 63 else None for v in exact]


def usable_vectors(table: DataFrame, scale: int = SCALE) -> tuple[DataFrame, int]:
    """``vec_id, x`` in whole numbers, and the vectors' length.

    Vectors that are null or not finite throughout are left out. Where lengths differ, so are all
    but the most frequent one (of equally frequent ones, the longest)."""
    usable = table.where(vec.finite("embedding"))
    length = F.size("embedding").alias("length")
    found = usable.groupBy(length).count().orderBy(F.desc("count"), F.desc("length")).first()
    size = found["length"] if found else 0
    return usable.where(length == size).select(F.col("vec_id").cast("long").alias("vec_id"), vec.whole_numbers("embedding", scale).alias("x")), size


def fit_whitening(rows: DataFrame, size: int, components: int = COMPONENTS) -> tuple[Whitening, float]:
    """Fit on each distinct vector of ``x`` once. Also returns the largest entry by which the
    covariance of the whitened vectors differs from the identity, measured on the vectors.

    There are fewer components where fewer directions have any spread."""
    fit = vec.written(rows.select("x").distinct(), "distinct-vectors")
    count, sums = fit.count(), vec.totals(fit, "x", size, lambda block: block.sum(axis=0, keepdims=True))
    sums = sums[0] if len(sums) else np.zeros(size, np.int64)
    mean = sums / max(count, 1)

    def products(block: np.ndarray) -> np.ndarray:
        return (block - mean).T @ (block - mean)

    covariance = vec.totals(fit, "x", size, products, "double") / max(count, 1)
    variances, directions = largest_eigenpairs(covariance, components)
    model = Whitening(count, sums, variances, directions, variances / (np.trace(covariance) or 1.0))
    if not len(variances):
        return model, 0.0

    def whitened_products(block: np.ndarray) -> np.ndarray:
        return model.apply(block).T @ model.apply(block)

    whitened = vec.totals(fit, "x", size, whitened_products, "double") / count
    return model, float(np.abs(whitened - np.eye(len(variances))).max())


def whiten(table: DataFrame, components: int = COMPONENTS, scale: int = SCALE) -> DataFrame:
    """``vec_id, component, n, deviation, whitened, explained, identity_error``: a row for each usable
    vector of the column ``embedding`` and each component, from 1 by falling variance.

    Repeated rows each get their own rows, but count once in the fit; rows without an id are treated
    like others. If all vectors are equal, or there are none, no component has any spread and no row
    comes out. ``deviation`` is null where it does not fit 64 bits. Other columns are ignored."""
    rows, size = usable_vectors(table, scale)
    model, error = fit_whitening(rows, size, components)
    kept = len(model.variances)

    def project(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, batch.num_rows if kept else 0, vec.ROWS):
                part = batch.slice(first, vec.ROWS)
                x = vec.matrix(part.column(1), size)
                each = np.repeat(np.arange(len(x)), kept)
                columns = [
                    part.column(0).take(pa.array(each)),
                    pa.array(np.tile(np.arange(1, kept + 1, dtype=np.int32), len(x))),
                    pa.array(model.deviations(x), pa.int64()).take(pa.array(each)),
                    pa.array(model.apply(x).ravel()),
                    pa.array(np.tile(model.explained, len(x))),
                ]
                yield pa.RecordBatch.from_arrays(columns, ["vec_id", "component", "deviation", "whitened", "explained"])

    out = rows.mapInArrow(project, "vec_id long, component int, deviation long, whitened double, explained double")
    return out.select(
        "vec_id", "component", F.lit(model.count).cast("long").alias("n"), "deviation", "whitened", "explained",
        F.lit(error).alias("identity_error"),
    )


def whitening_job(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All ``embeddings`` whitened to four components."""
    return whiten(spark.read.parquet(f"{sf_dir}/embeddings.parquet"))
