"""How well does a small ridge model rank held-out labelled applicants?

The smallest complete job: clean the label-joined rows, split them 90/10 with the seeded
shuffle, mean-fill two features per split, fit ridge on the 90% and take the exact AUC of its
(rounded) scores on the 10%.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators.features import impute_mean_wide
from rankforge.operators.metrics import SCORE_DECIMALS, grouped_auc
from rankforge.operators.models import ModelSpec, fit_predict
from rankforge.operators.sampling import holdout_split, labelled_uids
from rankforge.plans.inputs import Inputs

# Closed-form check: two-feature ridge solved from population (co)variances, then the exact AUC.
HOLDOUT_RIDGE_AUC_SQL = """
WITH feats AS (
  SELECT uid, any_value(x1) AS x1, any_value(x2) AS x2, count(*) AS n_rows FROM (SELECT DISTINCT * FROM train_features) GROUP BY uid
), clean AS (
  SELECT f.uid,
         CASE WHEN f.x1 IS NULL OR (CAST(f.x1 AS VARCHAR) = 'nan') OR f.x1 IN (-1, -2) THEN NULL ELSE f.x1 END AS x1,
         CASE WHEN f.x2 IS NULL OR (CAST(f.x2 AS VARCHAR) = 'nan') OR f.x2 IN (-1, -2) THEN NULL ELSE f.x2 END AS x2, l.y
  FROM feats f JOIN (SELECT DISTINCT uid, y FROM train_labels) l USING (uid) WHERE f.n_rows = 1
), ordered AS (
  SELECT *, row_number() OVER (ORDER BY md5('2016:' || CAST(uid AS VARCHAR)), uid) - 1 AS pos, count(*) OVER () AS n FROM clean
), split AS (
  SELECT *, CASE WHEN pos < floor(0.9 * n) THEN 'train' ELSE 'valid' END AS part FROM ordered
), filled AS (
  SELECT uid, y, part, coalesce(x1, avg(x1) OVER (PARTITION BY part)) AS x1, coalesce(x2, avg(x2) OVER (PARTITION BY part)) AS x2 FROM split
), stats AS (
  SELECT var_pop(x1) AS v1, var_pop(x2) AS v2, covar_pop(x1, x2) AS c12, covar_pop(x1, y) AS c1y, covar_pop(x2, y) AS c2y,
         avg(x1) AS m1, avg(x2) AS m2, avg(y) AS my, count(*) AS n_train
  FROM filled WHERE part = 'train'
), coef AS (
  SELECT *, (1 + 3.3464) * v1 AS a11, (1 + 3.3464) * v2 AS a22 FROM stats
), solved AS (
  SELECT *, (c1y * a22 - c12 * c2y) / (a11 * a22 - c12 * c12) AS b1, (a11 * c2y - c12 * c1y) / (a11 * a22 - c12 * c12) AS b2 FROM coef
), scored AS (
  SELECT f.y, round(s.my + s.b1 * (f.x1 - s.m1) + s.b2 * (f.x2 - s.m2), 9) AS score FROM filled f, solved s WHERE f.part = 'valid'
), tied AS (
  SELECT score, sum(y) AS pos, sum(1 - y) AS neg FROM scored GROUP BY score
), running AS (
  SELECT *, sum(neg) OVER (ORDER BY score ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_le FROM tied
)
SELECT (SELECT n_train FROM stats) AS n_train, (SELECT count(*) FROM scored) AS n_valid,
       round(CAST(sum(pos * (2 * neg_le - neg)) AS DOUBLE) / nullif(2 * sum(pos) * sum(neg), 0), 6) AS auc
FROM running
"""


def holdout_ridge_auc(
    train: DataFrame, labels: DataFrame, features=("x1", "x2"), alpha: float = 3.3464, seed: int = 2016, rate: float = 0.9
) -> DataFrame:
    """``n_train, n_valid, auc``: ridge on the first ``rate`` share of the seeded shuffle of
    labelled applicants, AUC of its scores (rounded to 9 places) on the rest, rounded to 6."""
    features = list(features)
    uids = labelled_uids(train, labels)
    split = holdout_split(uids, rate, seed)
    rows = split.join(train.select("uid", *features).dropDuplicates(["uid"]), "uid", "inner").select(
        "uid", "y", "split", *[null_if_missing(f).cast("double").alias(f) for f in features]
    )
    filled = impute_mean_wide(rows, features)
    filled = filled.persist()
    fit_rows = filled.filter(F.col("split") == "train")
    valid = filled.filter(F.col("split") == "train_valid")
    preds = fit_predict(fit_rows, valid, features, ModelSpec("ridge", {"alpha": alpha}))
    scored = preds.join(valid.select("uid", "y"), "uid")
    auc = grouped_auc(scored.withColumn("_g", F.lit(0)), ["_g"], "pred", "y", round_scores=SCORE_DECIMALS)
    counts = filled.groupBy().agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("n_train"),
        F.sum(F.when(F.col("split") == "train_valid", 1).otherwise(0)).cast("long").alias("n_valid"),
        F.lit(0).alias("_g"),
    )
    return counts.join(auc.select("_g", F.round("auc", 6).alias("auc")), "_g", "left").select("n_train", "n_valid", "auc")


def holdout_ridge_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """Ridge on x1 and x2 (alpha 3.3464), seed 2016, 90/10: the held-out AUC."""
    t = Inputs(spark, base)
    return holdout_ridge_auc(t.train, t.labels)
