"""What a fitted applicant model relies on, overall and for a single applicant."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.applicant_model import ApplicantModel
from rankforge.operators.metrics import SCORE_DECIMALS, grouped_auc
from rankforge.operators.sampling import BASE_SEED, seeded_order
from rankforge.sources.tables import KEY


def permutation_importance(rows: DataFrame, model: ApplicantModel, features: list[str]) -> DataFrame:
    """``feature, auc_base, auc, importance``: the AUC lost when a feature's values are mixed up.

    Rows stand in a seeded shuffle and each takes the feature's value from the next one, the last from
    the first. Scores are sums of contributions, so only the feature's own one is exchanged. ``rows``
    has one row per uid, with ``y``. A feature that is constant, or that the model lacks, loses nothing."""
    own = rows.select(KEY, "y", F.array(*model.contributions(features)).alias("own")).checkpoint()
    placed = own.join(seeded_order(own.select(KEY), 1, lambda rep: F.lit(BASE_SEED)).select(KEY, "pos", "n"), KEY)
    following = placed.select(((F.col("pos") - 1 + F.col("n")) % F.col("n")).alias("pos"), F.col("own").alias("next"))
    score = F.aggregate("own", F.lit(model.label_mean), lambda total, c: total + c)
    # The ranking below reads these rows several times.
    pairs = placed.join(following, "pos").select("y", "own", "next", score.alias("score")).checkpoint()
    mixed = F.zip_with("own", "next", lambda a, b: F.col("score") - a + b)
    each = pairs.select(
        "y", F.posexplode(F.concat(F.array("score"), mixed)).alias("place", "pred")
    )
    aucs = grouped_auc(each, ["place"], "pred", "y", round_scores=SCORE_DECIMALS)
    names = rows.sparkSession.createDataFrame(list(enumerate(features, 1)), "place int, feature string")
    # One row per feature from here on.
    base = F.max(F.when(F.col("place") == 0, F.col("auc"))).alias("auc_base")
    found = aucs.agg(base, F.map_from_entries(F.collect_list(F.struct("place", "auc"))).alias("aucs"))
    listed = found.select("auc_base", F.explode("aucs").alias("place", "auc")).filter("place > 0")
    return names.join(listed, "place", "left").select("feature", "auc_base", "auc", (F.col("auc_base") - F.col("auc")).alias("importance"))


def score_reasons(rows: DataFrame, model: ApplicantModel, features: list[str], k: int = 4) -> DataFrame:
    """``uid, place, feature, value, contribution, pred``: the up to ``k`` features that lowered each
    row's score most, lowest first, ties by name. ``value`` is the value as stored."""
    parts = [
        F.struct(F.round(c, SCORE_DECIMALS).alias("contribution"), F.lit(f).alias("feature"), F.col(f).cast("double").alias("value"))
        for f, c in zip(features, model.contributions(features), strict=True)
    ]
    lowered = F.filter(F.array(*parts), lambda part: part["contribution"] < 0)
    chosen = rows.select(KEY, model.score().alias("pred"), F.posexplode(F.slice(F.array_sort(lowered), 1, k)).alias("place", "part"))
    return chosen.select(KEY, (F.col("place") + 1).alias("place"), "part.feature", "part.value", "part.contribution", "pred")
