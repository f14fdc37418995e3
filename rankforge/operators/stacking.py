"""Learn from out-of-fold scores how to combine members into one score.

Members are put on one scale first: each member's scores become z-scores, those to learn from and
those to blend on their own, so a member that changes its scale or offset changes nothing. Ridge
regression of the label on them then needs only their sums of products.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.operators.applicant_model import ALPHA
from rankforge.operators.cross_products import cross_products
from rankforge.operators.predictions import with_labels

#: A spread this small beside the mean is rounding: the member gives everyone the same score.
CONSTANT = 1e-12


def member_scores(current: DataFrame, labels: DataFrame, tasks: int) -> DataFrame:
    """``stage, member, uid, score``: mean over repeats of out-of-fold scores with a label, and of test scores.

    The scores are dealt out to ``tasks`` tasks, so that more of them give more tasks, not larger ones."""
    out_of_fold = with_labels(current.where("stage = 'cv'"), labels).select("stage", "member", "uid", "pred")
    rows = out_of_fold.unionByName(current.where("stage = 'test'").select("stage", "member", "uid", "pred"))
    return rows.repartition(tasks, "stage", "uid").groupBy("stage", "member", "uid").agg(F.avg("pred").alias("score"))


@dataclass(frozen=True)
class Stack:
    """A weight for each member's z-score, and the intercept."""

    weights: dict[str, float]
    intercept: float

    def score(self, z: str = "z") -> Column:
        """Of a row whose array ``z`` is in the order of the members."""
        return sum((F.col(z)[i] * F.lit(w) for i, w in enumerate(self.weights.values())), F.lit(self.intercept))


def standardized_members(scores: DataFrame, tasks: int) -> tuple[list[str], DataFrame]:
    """The members that have both stages, and ``stage, uid, z``: their z-scores, 0 where one lacks the uid.

    ``tasks`` tasks put the scores of an applicant side by side."""
    stats = scores.groupBy("stage", "member").agg(F.avg("score").alias("mean"), F.stddev_pop("score").alias("std"))
    found = {(r["stage"], r["member"]): (r["mean"], r["std"]) for r in stats.collect()}  # two rows for each member
    members = sorted(m for stage, m in found if stage == "cv" and ("test", m) in found)

    def z(member: str) -> Column:
        def scaled(stage: str) -> Column:
            mean, std = found[stage, member]
            return F.lit(0.0) if std <= CONSTANT * abs(mean) else (F.col(f"`{member}`") - F.lit(mean)) / F.lit(std)

        return F.coalesce(F.when(F.col("stage") == "cv", scaled("cv")).otherwise(scaled("test")), F.lit(0.0))

    dealt = scores.where(F.col("member").isin(members)).repartition(tasks, "stage", "uid")
    wide = dealt.groupBy("stage", "uid").pivot("member", members or [""]).agg(F.first("score"))
    return members, wide.select("stage", "uid", F.array(*map(z, members)).cast("array<double>").alias("z"))


def fit_stack(rows: DataFrame, members: list[str], alpha: float = ALPHA) -> Stack:
    """Minimise ``RSS + alpha * sum(b^2)`` on columns of unit length with a free intercept.

    ``rows`` has ``y`` and the array ``z``. Without rows all weights are 0 and the intercept is NaN.
    """
    moments = cross_products(rows.select(F.col("z").alias("values"), "y"), [], np.zeros(len(members))) if members else {}
    if not moments:
        return Stack(dict.fromkeys(members, 0.0), float("nan"))
    weights, intercepts = moments[()].solve("ridge", [alpha])
    return Stack(dict(zip(members, weights[:, 0].tolist(), strict=True)), float(intercepts[0]))
