"""Weight of evidence: how strongly a feature's value speaks for ``y`` = 1.

Numbers are cut into tenths of the fit rows' values, each category level is a bin of its own, and so
is a missing value. A bin's weight compares its share of the ones with its share of the zeros, on a
log scale. Linear models can then use skewed amounts, gaps and many-level categories alike.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators.clean import to_long
from rankforge.operators.features import MISSING_LEVEL
from rankforge.operators.ranking import kth_values
from rankforge.sources.tables import NUMERIC

BINS = 10
DECIMALS = 12


def bin_bounds(fit: DataFrame, numerics: list[str], bins: int = BINS) -> dict[str, list[float]]:
    """For each number, the values that a member of bin 1, 2, ... must exceed.

    With ``m`` values in the fit rows, bin ``k`` begins above the value of which ``k m / bins`` values,
    rounded up, are not larger. Features without any value have no bounds.
    """
    if not numerics:
        return {}
    values = to_long(fit.select(*[null_if_missing(f).alias(f) for f in numerics]), numerics, keep=[]).where("value is not null")
    values = values.checkpoint()  # counted, cut into ranges and ranked
    wanted = values.groupBy("feature").agg(F.count("*").alias("_m")).withColumn("_k", F.explode(F.sequence(F.lit(1), F.lit(bins - 1))))
    ranks = wanted.select("feature", F.expr(f"(_k * _m + {bins - 1}) div {bins} - 1").alias("_place"))
    found: dict[str, list[float]] = {}
    for row in kth_values(values, ["feature"], "value", ranks, "_place").collect():  # bins - 1 for each feature
        found.setdefault(row["feature"], []).append(row["value"])
    return {f: sorted(bounds) for f, bounds in found.items()}


def bin_columns(entries: list[tuple[str, str]], bounds: dict[str, list[float]]) -> list[Column]:
    """The bin of each feature of a raw row: a tenth from 0, a category's level, or -1 for a missing value."""

    def one(feature: str, kind: str) -> Column:
        value = null_if_missing(feature)
        if kind == NUMERIC:
            passed = [(value.cast("double") > F.lit(b)).cast("int") for b in bounds.get(feature, [])]
            value = F.when(value.isNotNull(), reduce(Column.__add__, passed, F.lit(0)))
        return F.coalesce(value.cast("int"), F.lit(MISSING_LEVEL)).alias(feature)

    return [one(*entry) for entry in entries]


def bin_weights(binned: DataFrame, decimals: int = DECIMALS) -> DataFrame:
    """``feature, bin, woe`` from rows ``uid, feature, bin, y``, each labelled row having every feature.

    ``woe = ln((p + 0.5) / P) - ln((q + 0.5) / N)`` with ``p`` of all ``P`` ones and ``q`` of all ``N``
    zeros in the bin; NULL if a class is absent.
    """
    ones = F.sum("y").alias("p")
    counts = binned.groupBy("feature", "bin").agg(ones, F.sum(1 - F.col("y")).alias("q"))
    totals = counts.groupBy("feature").agg(F.sum("p").alias("P1"), F.sum("q").alias("N0"))
    woe = F.ln((F.col("p") + 0.5) / F.col("P1")) - F.ln((F.col("q") + 0.5) / F.col("N0"))
    both = (F.col("P1") > 0) & (F.col("N0") > 0)
    return counts.join(totals, "feature").select("feature", "bin", F.when(both, F.round(woe, decimals)).alias("woe"))


def encode(binned: DataFrame, weights: DataFrame) -> DataFrame:
    """Add ``woe`` to rows with ``feature`` and ``bin``: 0 for a bin that the fit rows lack, and NULL
    throughout if those rows lack a class."""
    known = weights.agg(F.coalesce(F.bool_and(F.col("woe").isNotNull()), F.lit(False))).first()[0]
    woe = F.coalesce("woe", F.lit(0.0)) if known else F.lit(None).cast("double")
    return binned.join(weights, ["feature", "bin"], "left").withColumn("woe", woe)
