"""Jobs over the long prediction table: current rows, exact AUC, z-scores and checks."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import predictions as P
from rankforge.operators.metrics import binned_auc, fold_score_summary, fold_stability, grouped_auc
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir
from rankforge.sources.sinks import read_submission, write_submission

# Current rows: distinct rows of the latest written_at per (member, stage, rep, uid). NaN is
# tested through its text form because DuckDB may fold isnan() to false from parquet statistics.
CURRENT_SQL = """
cur AS (
  SELECT * FROM (SELECT DISTINCT * FROM member_predictions)
  QUALIFY written_at = max(written_at) OVER (PARTITION BY member, stage, rep, uid)
), scored AS (SELECT * FROM cur WHERE NOT (CAST(pred AS VARCHAR) = 'nan')),
labels AS (SELECT DISTINCT uid, y FROM train_labels)"""

_FOLD_AUC = f"""
{CURRENT_SQL},
s AS (SELECT c.*, l.y FROM scored c JOIN labels l USING (uid) WHERE c.stage IN ('cv', 'holdout')),
tied AS (SELECT member, stage, rep, fold, pred, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY member, stage, rep, fold, pred),
running AS (
  SELECT *, sum(neg) OVER (PARTITION BY member, stage, rep, fold ORDER BY pred ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS neg_le
  FROM tied
), fold_auc AS (
  SELECT member, stage, rep, fold, CAST(sum(pos) AS BIGINT) AS positives, CAST(sum(neg) AS BIGINT) AS negatives,
         CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN CAST(sum(pos * (2 * neg_le - neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
  FROM running GROUP BY member, stage, rep, fold
)"""

ROC_AUC_SQL = f"WITH {_FOLD_AUC} SELECT * FROM fold_auc"

SCORE_SUMMARY_SQL = f"""
WITH {_FOLD_AUC}, cvf AS (SELECT * FROM fold_auc WHERE stage = 'cv' AND auc IS NOT NULL)
SELECT 'rep' AS level, member, rep, avg(auc) AS auc_mean, CAST(NULL AS DOUBLE) AS auc_std, CAST(count(*) AS BIGINT) AS folds
FROM cvf GROUP BY member, rep
UNION ALL
SELECT 'member' AS level, member, CAST(NULL AS INTEGER) AS rep, avg(auc), stddev_pop(auc), CAST(count(*) AS BIGINT) FROM cvf GROUP BY member
"""

MEMBER_AUC_STREAM_SQL = f"""
WITH {_FOLD_AUC}
SELECT member, avg(auc) AS auc_mean, stddev_pop(auc) AS auc_std, CAST(count(*) AS BIGINT) AS folds
FROM fold_auc WHERE stage = 'cv' AND auc IS NOT NULL GROUP BY member
"""

_Z = f"""
{CURRENT_SQL},
st AS (SELECT member, stage, rep, fold, avg(pred) AS m, stddev_pop(pred) AS sd FROM scored GROUP BY member, stage, rep, fold),
zs AS (
  SELECT s.member, s.stage, s.rep, s.fold, s.uid, CASE WHEN st.sd = 0 THEN 0.0 ELSE (s.pred - st.m) / st.sd END AS z
  FROM scored s JOIN st ON s.member = st.member AND s.stage = st.stage AND s.rep = st.rep AND s.fold IS NOT DISTINCT FROM st.fold
)"""

STANDARDIZE_PREDICTIONS_SQL = f"WITH {_Z} SELECT * FROM zs"

ALIGN_PREDICTIONS_SQL = f"""
WITH {CURRENT_SQL},
t AS (SELECT * FROM cur WHERE stage = 'test' AND rep = 0),
m AS (SELECT DISTINCT member FROM t), u AS (SELECT DISTINCT uid FROM t)
SELECT u.uid, CAST(NULL AS INTEGER) AS y, list(t.pred ORDER BY m.member) AS preds
FROM u CROSS JOIN m LEFT JOIN t ON t.uid = u.uid AND t.member = m.member
GROUP BY u.uid
"""

PREDICTION_COVERAGE_SQL = """
WITH d AS (SELECT DISTINCT * FROM member_predictions),
latest AS (SELECT * FROM d QUALIFY written_at = max(written_at) OVER (PARTITION BY member, stage, rep, uid)),
keys AS (
  SELECT member, stage, rep, uid, count(*) AS n_rows, max(CASE WHEN (CAST(pred AS VARCHAR) = 'nan') THEN 1 ELSE 0 END) AS has_nan
  FROM latest GROUP BY member, stage, rep, uid
),
test_uids AS (SELECT DISTINCT uid FROM test_features),
exp_other AS (SELECT stage, rep, count(DISTINCT uid) AS e FROM keys WHERE stage <> 'test' GROUP BY stage, rep),
have AS (
  SELECT member, stage, rep, count(*) AS h FROM keys
  WHERE stage <> 'test' OR uid IN (SELECT uid FROM test_uids) GROUP BY member, stage, rep
),
stats AS (
  SELECT member, stage, rep, sum(has_nan) AS nan, sum(CASE WHEN n_rows > 1 THEN 1 ELSE 0 END) AS conflicts
  FROM keys GROUP BY member, stage, rep
)
SELECT s.member, s.stage, s.rep,
       CAST(CASE WHEN s.stage = 'test' THEN (SELECT count(*) FROM test_uids) ELSE coalesce(e.e, 0) END AS BIGINT) AS expected,
       CAST(CASE WHEN s.stage = 'test' THEN (SELECT count(*) FROM test_uids) ELSE coalesce(e.e, 0) END - coalesce(h.h, 0) AS BIGINT) AS missing,
       CAST(s.nan AS BIGINT) AS nan, CAST(s.conflicts AS BIGINT) AS conflicts
FROM stats s LEFT JOIN have h USING (member, stage, rep) LEFT JOIN exp_other e USING (stage, rep)
"""

SCORE_DRIFT_SQL = f"""
WITH {CURRENT_SQL}
SELECT member,
       round(avg(CASE WHEN stage = 'test' THEN pred END), 9) AS test_mean,
       round(stddev_pop(CASE WHEN stage = 'test' THEN pred END), 9) AS test_std,
       round(avg(CASE WHEN stage = 'holdout' THEN pred END), 9) AS holdout_mean,
       round(stddev_pop(CASE WHEN stage = 'holdout' THEN pred END), 9) AS holdout_std
FROM scored GROUP BY member
HAVING count(CASE WHEN stage = 'test' THEN 1 END) > 0 AND count(CASE WHEN stage = 'holdout' THEN 1 END) > 0
"""

CUMULATIVE_COUNT_SQL = f"""
WITH {CURRENT_SQL}
SELECT member, uid, pred, row_number() OVER (PARTITION BY member ORDER BY pred, uid) AS position
FROM scored WHERE stage = 'test'
"""

UPSERT_PREDICTIONS_SQL = f"WITH {CURRENT_SQL} SELECT member, stage, rep, fold, uid, pred, written_at FROM cur"

MEMBER_SUBMISSION_SQL = f"WITH {CURRENT_SQL} SELECT uid, pred AS score FROM cur WHERE stage = 'test' AND member = 'trees_feat0_0'"


def fold_aucs(t: Inputs) -> DataFrame:
    rows = P.scored(t.predictions).filter(F.col("stage").isin("cv", "holdout"))
    return grouped_auc(P.with_labels(rows, t.labels), P.GROUP, "pred", "y")


def roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """Exact AUC of each member's current scores per stage, repeat and fold."""
    return fold_aucs(Inputs(spark, base)).select("member", "stage", "rep", "fold", "positives", "negatives", "auc")


def score_summary_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean fold AUC per member and repeat, and mean and std over all folds per member."""
    aucs = fold_aucs(Inputs(spark, base)).filter(F.col("stage") == "cv")
    return fold_score_summary(aucs, ["member"])


def standardized(t: Inputs) -> DataFrame:
    return P.standardize_predictions(P.scored(t.predictions))


def standardize_predictions_job(spark: SparkSession, base: str) -> DataFrame:
    """Member scores z-scored within each stage, repeat and fold."""
    return standardized(Inputs(spark, base)).select("member", "stage", "rep", "fold", "uid", "z")


def align_predictions(spark: SparkSession, base: str, out: str, stage: str = "test", rep: int = 0) -> DataFrame:
    """Current scores of all members side by side per uid, NULL where a member lacks it. Members that
    lack rows are reported, with how many, in the table ``out/members_lacking_rows``."""
    t = Inputs(spark, base)
    current = P.current_predictions(t.predictions)
    P.members_lacking_rows(current, stage, rep).write.parquet(f"{out}/members_lacking_rows")
    return P.align_predictions(current, t.labels, stage, rep)


def align_predictions_job(spark: SparkSession, base: str) -> DataFrame:
    """The members' test scores lined up per applicant."""
    return align_predictions(spark, base, work_dir(spark, "aligned-predictions"))


def prediction_coverage_job(spark: SparkSession, base: str) -> DataFrame:
    """Per member, stage and repeat: expected, missing, NaN and conflicting current rows."""
    t = Inputs(spark, base)
    return P.prediction_coverage(t.predictions, t.test)


def score_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """Each member's test score distribution against its holdout scores."""
    return P.score_drift(P.scored(Inputs(spark, base).predictions))


def cumulative_count_job(spark: SparkSession, base: str) -> DataFrame:
    """Sorted current test scores with 1-based positions per member."""
    rows = P.scored(Inputs(spark, base).predictions).filter(F.col("stage") == "test").select("member", "uid", "pred")
    return P.cumulative_count(rows, ["member"]).select("member", "uid", "pred", "position")


def approx_roc_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """AUC per member and stage (repeats and folds pooled) from binned scores."""
    t = Inputs(spark, base)
    rows = P.with_labels(P.scored(t.predictions).filter(F.col("stage").isin("cv", "holdout")), t.labels)
    return binned_auc(rows, ["member", "stage"], "pred", "y")


def upsert_predictions(spark: SparkSession, store: str, new_rows: DataFrame) -> DataFrame:
    """Merge ``new_rows`` into the current prediction table at ``store`` (parquet partitioned by
    member), latest ``written_at`` winning per key. Only members present in ``new_rows`` are
    rewritten, through dynamic partition overwrite; merging the same rows twice changes nothing."""
    cols = ["member", "stage", "rep", "fold", "uid", "pred", "written_at"]
    incoming = new_rows.select(*cols)
    try:
        existing = spark.read.parquet(store).select(*cols)
        touched = incoming.select("member").distinct()
        base_rows = existing.join(touched, "member", "left_semi")
        merged = P.current_predictions(base_rows.unionByName(incoming))
    except Exception as exc:
        if "PATH_NOT_FOUND" not in str(exc) and "does not exist" not in str(exc):
            raise
        merged = P.current_predictions(incoming)
    # The merge reads what the write replaces, so it is finished first.
    ready = merged.select(*cols).checkpoint(eager=True)
    ready.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("member").parquet(store)
    return spark.read.parquet(store).select(*cols)


def upsert_predictions_job(spark: SparkSession, base: str) -> DataFrame:
    """The prediction files merged into a current table, one row per key."""
    t = Inputs(spark, base)
    return upsert_predictions(spark, work_dir(spark, "current-predictions"), t.predictions)


def member_submission(spark: SparkSession, base: str, member: str, out: str) -> DataFrame:
    """One member's current test scores written as a submission and read back."""
    t = Inputs(spark, base)
    rows = P.current_predictions(t.predictions).filter((F.col("member") == member) & (F.col("stage") == "test"))
    write_submission(rows.select("uid", F.col("pred").alias("score")), out)
    return read_submission(spark, out)


def member_submission_job(spark: SparkSession, base: str, member: str = "trees_feat0_0") -> DataFrame:
    """Current test scores of one member as a submission file."""
    return member_submission(spark, base, member, work_dir(spark, "member-submission"))


FOLD_STABILITY_SQL = """
WITH s AS (
  SELECT p.*, y FROM (SELECT DISTINCT * FROM repeat_predictions) p JOIN (SELECT DISTINCT uid, y FROM train_labels) USING (uid)
  WHERE CAST(pred AS VARCHAR) <> 'nan'
), tied AS (SELECT member, rep, fold, pred, sum(y) AS pos, sum(1 - y) AS neg FROM s GROUP BY ALL),
running AS (SELECT *, sum(neg) OVER (PARTITION BY member, rep, fold ORDER BY pred) AS neg_le FROM tied),
folds AS (
  SELECT member, rep, fold, CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN CAST(sum(pos * (2 * neg_le - neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
  FROM running GROUP BY member, rep, fold
), reps AS (SELECT member, rep, avg(auc) AS score FROM folds WHERE auc IS NOT NULL GROUP BY member, rep)
SELECT member, count(*) AS repeats, avg(score) AS auc_mean, CASE WHEN count(*) > 1 THEN stddev_pop(score) END AS auc_std,
       CASE WHEN count(*) > 1 THEN max(score) - min(score) END AS auc_range, CASE WHEN count(*) > 1 THEN stddev_pop(score) > 0.01 END AS unstable
FROM reps GROUP BY member
"""


def fold_stability_job(spark: SparkSession, base: str, threshold: float = 0.01) -> DataFrame:
    """Members whose cross-validated score depends on how the folds were cut."""
    t = Inputs(spark, base)
    rows = P.with_labels(t.repeat_predictions.select("member", "rep", "fold", "uid", "pred").distinct(), t.labels)
    return fold_stability(grouped_auc(rows, ["member", "rep", "fold"]), ["member"], threshold)
