"""Jobs around one saved ridge model that scores raw applicant rows."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from rankforge.operators import explain
from rankforge.operators.applicant_model import ALPHA, ApplicantModel, FitSums, fit_applicant_model, typical_values
from rankforge.operators.clean import clean_rows
from rankforge.operators.metrics import SCORE_DECIMALS, grouped_auc
from rankforge.operators.predictions import distinct_labels
from rankforge.operators.sampling import holdout_split, repeated_kfold
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir
from rankforge.sources.tables import KEY


def labelled_rows(t: Inputs, split: str) -> DataFrame:
    """Clean feature rows of one part of the 90/10 split, with ``y``."""
    clean = clean_rows(t.train.select(KEY, *t.features))
    parts = holdout_split(clean.select(KEY).join(distinct_labels(t.labels), KEY))
    return clean.join(parts.filter(F.col("split") == split).select(KEY, "y"), KEY)


def saved_model(t: Inputs, path: str, alpha: float = ALPHA) -> ApplicantModel:
    """Fit on the train split and save; returns the model as read back."""
    # The rows are read for means, levels and sums.
    fit_applicant_model(labelled_rows(t, "train").checkpoint(), t.entries, alpha).save(t.spark, path)
    return ApplicantModel.load(t.spark, path)


def permutation_importance_job(spark: SparkSession, base: str, alpha: float = ALPHA) -> DataFrame:
    """AUC on the held-out rows that is lost when one feature's values are mixed up, per feature."""
    t = Inputs(spark, base)
    model = saved_model(t, work_dir(spark, "applicant-model"), alpha)
    return explain.permutation_importance(labelled_rows(t, "train_valid"), model, t.features)


def score_reasons_job(spark: SparkSession, base: str, k: int = 4, alpha: float = ALPHA) -> DataFrame:
    """The features that lowered each test applicant's score most."""
    t = Inputs(spark, base)
    model = saved_model(t, work_dir(spark, "applicant-model"), alpha)
    return explain.score_reasons(clean_rows(t.test.select(KEY, *t.features)), model, t.features, k)


def test_likeness_job(spark: SparkSession, base: str, folds: int = 9, alpha: float = ALPHA) -> DataFrame:
    """How much each applicant looks like a test one, and how well a model tells test from train rows.

    The model never saw the applicants that it judges: each fold is scored by a fit to the others. An
    ``auc`` near one half says that the splits are alike; otherwise the train applicants of the highest
    ``likeness`` are the ones to validate on. An applicant in both tables, or with two different rows,
    is left out. Without other folds there is no likeness.
    """
    t, path = Inputs(spark, base), work_dir(spark, "test-likeness")
    tables = [("train", t.train), ("test", t.test)]
    sides = [table.select(F.lit(name).alias("split"), F.lit(int(name == "test")).alias("y"), KEY, *t.features) for name, table in tables]
    rows = clean_rows(sides[0].unionByName(sides[1]))
    rows.join(repeated_kfold(rows.select(KEY), 1, folds).drop("rep"), KEY).write.partitionBy("fold").parquet(path)
    rows = spark.read.schema(T.StructType([*rows.schema, T.StructField("fold", T.IntegerType())])).parquet(path)
    sums = FitSums.of_groups(rows, typical_values(rows, t.numerics), t.categories, ["fold"])

    def scored(fold: int) -> DataFrame:
        others = [own for (f,), own in sums.items() if f != fold]
        likeness = reduce(FitSums.__add__, others).fit(alpha).score() if others else F.lit(None).cast("double")
        return rows.where(F.col("fold") == fold).select("split", F.col(KEY).cast("long").alias(KEY), "fold", likeness.alias("likeness"), "y")

    if not sums:
        return rows.select("split", KEY, "fold", F.lit(None).cast("double").alias("likeness"), F.lit(None).cast("double").alias("auc"))
    judged = reduce(DataFrame.unionByName, [scored(fold) for fold, in sorted(sums)]).checkpoint()
    auc = grouped_auc(judged, ["fold"], "likeness", "y", round_scores=SCORE_DECIMALS).agg(F.avg("auc")).first()[0]
    return judged.drop("y").withColumn("auc", F.lit(auc).cast("double"))
