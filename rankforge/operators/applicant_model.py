"""A ridge model together with its preparation, for scoring raw feature rows one by one.

Missing numbers are filled with the mean of the fit rows and categories become indicators of the
levels seen there. Everything the fit needs is in one matrix of sums: over the values (0 where
missing), over marks of which values are present, and over the indicators. Filling gaps with the mean
is a linear step on these columns, so it is done on the sums, after the mean is known. Sums of two sets
of rows add up to those of both, which keeps a model current without reading old rows again.

A fitted model turns a row into one contribution per feature, in column expressions alone. They add up
to the score, so the same model scores tables and streams, explains a score, and tells what is left of
it when one feature changes.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators.cross_products import Moments, cross_products
from rankforge.operators.features import collect_levels, indicator_columns
from rankforge.sources.tables import CATEGORY, NUMERIC

ALPHA = 3.3464

_SAVED = "feature string, level int, mean double, coefficient double"


def typical_values(rows: DataFrame, numerics: list[str]) -> dict[str, float]:
    """A value near the middle of each feature, from which sums are taken; 0 without any value."""
    found = rows.agg(*[F.avg(null_if_missing(f)).alias(f) for f in numerics]).first() if numerics else {}
    return {f: found[f] or 0.0 for f in numerics}


@dataclass(frozen=True)
class FitSums:
    """Sums of products of ``1``, each number less its typical value, whether it is present, each
    level's indicator, and ``y``, in this order."""

    typical: dict[str, float]
    levels: tuple[tuple[str, int], ...]
    sums: np.ndarray

    @staticmethod
    def of(rows: DataFrame, typical: dict[str, float], categories: list[str]) -> FitSums:
        """From labelled feature rows; each must have a ``y``."""
        return FitSums.of_groups(rows, typical, categories, [])[()]

    @staticmethod
    def of_groups(rows: DataFrame, typical: dict[str, float], categories: list[str], groups: list[str]) -> dict[tuple, FitSums]:
        """The same for each combination of the integer columns ``groups``, in one pass. All have the
        levels of all rows; one that a group lacks is 0 there."""
        found = collect_levels(rows, categories)
        levels = tuple((f, level) for f in categories for level in found[f])
        present = [null_if_missing(f) for f in typical]
        values = [F.coalesce(v - F.lit(m), F.lit(0.0)) for v, m in zip(present, typical.values(), strict=True)]
        marks = [v.isNotNull().cast("double") for v in present]
        indicators = [c.cast("double") for _, c in indicator_columns(found, categories)]
        size = 2 * len(typical) + len(levels)
        arrays = rows.select(*groups, F.array(*values, *marks, *indicators).alias("values"), "y")
        moments = cross_products(arrays, groups, np.zeros(size)) if size else {}
        sums = {key: FitSums(typical, levels, m.sums) for key, m in moments.items()}
        return sums if sums or groups else {(): FitSums(typical, levels, np.zeros((size + 2, size + 2)))}

    def __add__(self, other: FitSums) -> FitSums:
        """Sums of both sets of rows, which share their typical values; a level new to one is 0 there."""
        levels = tuple(sorted({*self.levels, *other.levels}))
        fixed = 1 + 2 * len(self.typical)
        total = np.zeros((fixed + len(levels) + 1,) * 2)
        for part in (self, other):
            place = [*range(fixed), *(fixed + levels.index(level) for level in part.levels), len(total) - 1]
            total[np.ix_(place, place)] += part.sums
        return FitSums(self.typical, levels, total)

    def fit(self, alpha: float = ALPHA) -> ApplicantModel:
        """Minimise ``RSS + alpha * sum(b^2)`` on centred columns of unit length, intercept free.
        Features without any value are left out; constant columns get no weight."""
        numbers, rows = len(self.typical), self.sums[0, 0]
        if not rows:
            raise ValueError("no labelled rows to fit a model on")
        present = self.sums[0, 1 + numbers : 1 + 2 * numbers]
        mean = self.sums[0, 1 : 1 + numbers] / np.maximum(present, 1)
        # Columns (1, filled numbers, levels, y) from (1, numbers, marks, levels, y).
        fill = np.delete(np.eye(len(self.sums)), np.s_[1 + numbers : 1 + 2 * numbers], axis=1)
        fill[0, 1 : 1 + numbers] = mean
        fill[1 + numbers : 1 + 2 * numbers, 1 : 1 + numbers] = -np.diag(mean)
        filled = fill.T @ self.sums @ fill
        coefficients = Moments(np.zeros(len(filled) - 2), filled).solve("ridge", [alpha])[0][:, 0].tolist()
        shares = (filled[0, 1 + numbers : -1] / rows).tolist()
        columns = [
            (f, None, float(m + start), b)
            for (f, start), m, b, n in zip(self.typical.items(), mean, coefficients[:numbers], present, strict=True) if n
        ]
        columns += [(f, level, share, b) for (f, level), share, b in zip(self.levels, shares, coefficients[numbers:], strict=True)]
        return ApplicantModel(float(filled[0, -1] / rows), tuple(columns))


@dataclass(frozen=True)
class ApplicantModel:
    """The mean label of the fit rows, and ``(feature, level, mean, coefficient)`` of each column;
    a number has no level."""

    label_mean: float
    columns: tuple[tuple[str, int | None, float, float], ...]

    def contributions(self, features: list[str]) -> list[Column]:
        """What each feature adds to a row's score, compared with the mean row. A missing number adds
        0; a feature that the model lacks, too."""
        own: dict[str, list] = {}
        for feature, *column in self.columns:
            own.setdefault(feature, []).append(column)

        def contribution(feature: str) -> Column:
            columns = own.get(feature, [])
            if not columns:
                return F.lit(0.0)
            if columns[0][0] is None:
                _, mean, coefficient = columns[0]
                return F.coalesce((null_if_missing(feature).cast("double") - F.lit(mean)) * F.lit(coefficient), F.lit(0.0))
            by_level = F.create_map(*[F.lit(v) for level, _, coefficient in columns for v in (level, coefficient)])
            usual = sum(mean * coefficient for _, mean, coefficient in columns)
            return F.coalesce(by_level[F.col(feature).cast("int")], F.lit(0.0)) - F.lit(usual)

        return [contribution(f) for f in features]

    def score(self) -> Column:
        """The score of a raw feature row; it depends on that row alone."""
        features = list(dict.fromkeys(f for f, *_ in self.columns))
        return reduce(Column.__add__, self.contributions(features), F.lit(self.label_mean))

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a table with a row per column and one, without a feature, for the label."""
        rows = [(None, None, self.label_mean, None), *self.columns]
        spark.createDataFrame(rows, _SAVED).coalesce(1).write.parquet(path)

    @staticmethod
    def load(spark: SparkSession, path: str) -> ApplicantModel:
        rows = [tuple(r) for r in spark.read.schema(_SAVED).parquet(path).collect()]
        return ApplicantModel(next(r[2] for r in rows if r[0] is None), tuple(r for r in rows if r[0] is not None))


def fit_applicant_model(rows: DataFrame, entries: list[tuple[str, str]], alpha: float = ALPHA) -> ApplicantModel:
    """Fit on labelled feature rows, with the features and types of the catalog."""
    numerics = [f for f, t in entries if t == NUMERIC]
    return FitSums.of(rows, typical_values(rows, numerics), [f for f, t in entries if t == CATEGORY]).fit(alpha)
