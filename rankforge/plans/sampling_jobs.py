"""Shuffle, split, fold and subsample jobs over the labelled applicants."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import sampling
from rankforge.operators.predictions import distinct_labels
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir

_LABELLED = """
d AS (SELECT DISTINCT * FROM train_features),
clean_uids AS (SELECT uid FROM d GROUP BY uid HAVING count(*) = 1),
labelled AS (SELECT DISTINCT uid, y FROM train_labels WHERE uid IN (SELECT uid FROM clean_uids)),
ordered AS (
  SELECT *, row_number() OVER (ORDER BY md5('2016:' || CAST(uid AS VARCHAR)), uid) - 1 AS pos, count(*) OVER () AS n FROM labelled
),
holdout AS (SELECT uid, y, CASE WHEN pos < floor(0.9 * n) THEN 'train' ELSE 'train_valid' END AS split FROM ordered)"""

SEEDED_ORDER_SQL = """
SELECT 0 AS rep, uid, row_number() OVER (ORDER BY md5('2016:' || CAST(uid AS VARCHAR)), uid) - 1 AS pos
FROM (SELECT DISTINCT uid FROM train_labels)
"""

HOLDOUT_SPLIT_SQL = f"WITH {_LABELLED} SELECT uid, y, split FROM holdout"

REPEATED_KFOLD_SQL = f"""
WITH {_LABELLED}, tr AS (
  SELECT uid, row_number() OVER (ORDER BY md5('2016:' || CAST(uid AS VARCHAR)), uid) - 1 AS pos, count(*) OVER () AS n
  FROM holdout WHERE split = 'train'
)
SELECT 0 AS rep, uid, CAST(((pos + 1) * 9 - 1) // n AS INTEGER) AS fold FROM tr
"""

REPEATED_SUBSAMPLE_SQL = f"""
WITH {_LABELLED}, tr AS (SELECT uid FROM holdout WHERE split = 'train'),
reps AS (SELECT uid, i FROM tr, range(10) AS r(i)),
ranked AS (
  SELECT i, uid, row_number() OVER (PARTITION BY i ORDER BY md5(CAST(2016 + 100 * i AS VARCHAR) || ':' || CAST(uid AS VARCHAR)), uid) - 1 AS pos,
         count(*) OVER (PARTITION BY i) AS n
  FROM reps
)
SELECT CAST(i AS INTEGER) AS subset, uid FROM ranked WHERE pos < floor(0.8 * n)
"""

WRITE_FOLDS_SQL = """
WITH u AS (SELECT DISTINCT uid FROM train_labels), reps AS (SELECT uid, i FROM u, range(3) AS r(i)),
ranked AS (
  SELECT i, uid, row_number() OVER (PARTITION BY i ORDER BY md5(CAST(2016 + 100 * i AS VARCHAR) || ':' || CAST(uid AS VARCHAR)), uid) - 1 AS pos,
         count(*) OVER (PARTITION BY i) AS n
  FROM reps
), folded AS (SELECT i, uid, ((pos + 1) * 4 - 1) // n AS fold FROM ranked)
SELECT CAST(i AS INTEGER) AS rep, CAST(f AS INTEGER) AS fold, uid, CASE WHEN f = fold THEN 'valid' ELSE 'train' END AS role
FROM folded, range(4) AS g(f)
"""


def seeded_order_job(spark: SparkSession, base: str, repeats: int = 1) -> DataFrame:
    """Repeatable shuffle positions of the labelled uids per repeat."""
    t = Inputs(spark, base)
    return sampling.seeded_order(distinct_labels(t.labels).select("uid"), repeats).select("rep", "uid", "pos")


def train_split_uids(t: Inputs, rate: float = 0.9, seed: int = 2016) -> DataFrame:
    split = sampling.holdout_split(sampling.labelled_uids(t.train, t.labels), rate, seed)
    return split.filter(F.col("split") == "train").select("uid", "y")


def holdout_split_job(spark: SparkSession, base: str, rate: float = 0.9, seed: int = 2016) -> DataFrame:
    """Labelled applicants split 90% train, 10% train_valid."""
    t = Inputs(spark, base)
    return sampling.holdout_split(sampling.labelled_uids(t.train, t.labels), rate, seed).select("uid", "y", "split")


def repeated_kfold_job(spark: SparkSession, base: str, runs: int = 1, folds: int = 9, legacy: bool = False) -> DataFrame:
    """Fold of each train-split applicant in each repeat."""
    return sampling.repeated_kfold(train_split_uids(Inputs(spark, base)), runs, folds, legacy)


def repeated_subsample_job(spark: SparkSession, base: str, rate: float = 0.8, count: int = 10) -> DataFrame:
    """Overlapping exact-size subsets of the train split."""
    return sampling.repeated_subsample(train_split_uids(Inputs(spark, base)), rate, count)


def write_folds(spark: SparkSession, base: str, out: str, n_runs: int = 3, n_folds: int = 4) -> DataFrame:
    """Write the train and valid uids of every repeat and fold, partitioned by rep, fold and
    role, and return them as read back."""
    t = Inputs(spark, base)
    roles = sampling.fold_roles(distinct_labels(t.labels).select("uid"), n_runs, n_folds)
    roles.write.mode("errorifexists").partitionBy("rep", "fold", "role").parquet(out)
    back = spark.read.parquet(out)
    return back.select(F.col("rep").cast("int"), F.col("fold").cast("int"), "uid", "role")


def write_folds_job(spark: SparkSession, base: str) -> DataFrame:
    """Fold membership of the labelled uids, 3 repeats of 4 folds, written and read back."""
    return write_folds(spark, base, work_dir(spark, "folds"))
