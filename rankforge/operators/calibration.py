"""Turn a ranking score into a probability that rises with it."""

from __future__ import annotations

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.metrics import SCORE_DECIMALS


def _known(rows: DataFrame) -> DataFrame:
    known = rows.where(F.col("score").isNotNull() & ~F.isnan("score"))
    return known.withColumn("score", F.round("score", SCORE_DECIMALS) + F.lit(0.0))


def calibrated_probabilities(labelled: DataFrame, rows: DataFrame) -> DataFrame:
    """``rows`` with ``probability``: how often labelled rows of that ``score`` have ``y`` = 1.

    The curve is the non-decreasing one nearest to the labels in squares. It is linear between
    neighbouring labelled scores and level beyond the first and last. Rows without a score drop out;
    without labelled rows the probability is NULL. Only the steps of the curve pass through the
    Spark driver, one for each stretch of scores that share a probability.
    """
    # Rows that share a score count as one with their mean label; that has the same solution.
    points = _known(labelled).groupBy("score").agg(F.avg("y").alias("label"), F.count("*").cast("double").alias("weight"))
    rows, points = _known(rows), points.checkpoint()
    if points.isEmpty():
        return rows.withColumn("probability", F.lit(None).cast("double"))
    curve = IsotonicRegression(featuresCol="score", labelCol="label", weightCol="weight", predictionCol="probability").fit(points)
    return curve.transform(rows).withColumn("probability", F.greatest(F.lit(0.0), F.least(F.lit(1.0), "probability")))
