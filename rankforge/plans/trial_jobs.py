"""Jobs over the hyper-parameter search log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import trials as T
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir

# Current trials: the rows logged last per (solution, trial); NaN is tested through its text
# form because DuckDB may fold isnan() to false from parquet statistics.
_CURRENT = """
cur AS (SELECT DISTINCT * FROM trial_log QUALIFY logged_at = max(logged_at) OVER (PARTITION BY solution, trial)),
scored AS (SELECT * FROM cur WHERE CAST(score_mean AS VARCHAR) <> 'nan')"""

RESUME_TRIAL_LOG_SQL = """
WITH d AS (SELECT DISTINCT * FROM trial_log),
o AS (SELECT *, lag(trial) OVER (PARTITION BY solution ORDER BY logged_at, trial) AS prev FROM d),
r AS (
  SELECT *, sum(CASE WHEN trial = 1 OR prev IS NULL OR trial <> prev + 1 THEN 1 ELSE 0 END)
              OVER (PARTITION BY solution ORDER BY logged_at, trial ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) - 1 AS run
  FROM o
)
SELECT solution, trial, CAST(run AS INTEGER) AS run, score_mean, score_std, seconds, logged_at
FROM r QUALIFY logged_at = max(logged_at) OVER (PARTITION BY solution, trial)
"""

TOP_K_TRIALS_SQL = f"""
WITH {_CURRENT}
SELECT CAST(row_number() OVER (ORDER BY score_mean DESC, solution, trial) AS INTEGER) AS rank, solution, trial, score_mean, score_std
FROM scored QUALIFY rank <= 30
"""

RANK_CANDIDATES_SQL = f"""
WITH {_CURRENT},
within AS (SELECT *, row_number() OVER (PARTITION BY solution ORDER BY score_mean DESC, trial) - 1 AS r FROM scored)
SELECT CAST(row_number() OVER (ORDER BY score_mean DESC, solution, trial) - 1 AS INTEGER) AS rank,
       solution || '_' || CAST(r AS VARCHAR) AS member, solution, trial, score_mean
FROM within WHERE r < 30
"""

PARAM_RESPONSE_SQL = f"""
WITH {_CURRENT}
SELECT trial, params.eta AS value, score_mean FROM cur WHERE solution = 'trees_feat0' AND params.eta IS NOT NULL
"""

SIMILAR_TRIALS_SQL = f"""
WITH {_CURRENT},
pairs AS (
  SELECT a.solution, a.trial AS trial_a, b.trial AS trial_b,
         CAST(coalesce(CAST(a.params.eta = b.params.eta AS INTEGER), 0)
            + coalesce(CAST(a.params.reg_lambda = b.params.reg_lambda AS INTEGER), 0)
            + coalesce(CAST(a.params.min_child_weight = b.params.min_child_weight AS INTEGER), 0)
            + coalesce(CAST(a.params.max_depth = b.params.max_depth AS INTEGER), 0)
            + coalesce(CAST(a.params.colsample_bytree = b.params.colsample_bytree AS INTEGER), 0) AS INTEGER) AS equal_params
  FROM cur a JOIN cur b ON a.solution = b.solution AND a.trial < b.trial
)
SELECT * FROM pairs WHERE equal_params >= 4
"""

UNION_TRIAL_LOGS_SQL = """
WITH flat AS (SELECT solution, trial, logged_at, score_mean, params.* FROM trial_log)
SELECT solution, trial, logged_at, score_mean, param, value
FROM flat UNPIVOT (value FOR param IN (COLUMNS(* EXCLUDE (solution, trial, logged_at, score_mean))))
"""

MEMBER_MANIFEST_SQL = f"""
WITH {_CURRENT},
within AS (SELECT *, row_number() OVER (PARTITION BY solution ORDER BY score_mean DESC, trial) - 1 AS r FROM scored)
SELECT solution || '_' || CAST(r AS VARCHAR) AS member, solution, trial, score_mean, w.weight,
       CAST(floor(score_mean * 10000) AS INTEGER) AS auc_code
FROM within LEFT JOIN blend_weights w ON w.member = solution || '_' || CAST(r AS VARCHAR)
"""


def resume_trial_log_job(spark: SparkSession, base: str) -> DataFrame:
    """One current row per solution and trial, with the search run that logged it."""
    return T.resume_trial_log(Inputs(spark, base).trial_log)


def top_k_trials_job(spark: SparkSession, base: str, k: int = 30, solution: str | None = None) -> DataFrame:
    """The k current trials with the highest mean CV AUC."""
    return T.top_k_trials(Inputs(spark, base).trial_log, k, solution).drop("params")


def rank_candidates_job(spark: SparkSession, base: str, per_solution: int = 30) -> DataFrame:
    """Members from the top trials of each solution, ranked by CV score."""
    return T.rank_candidates(Inputs(spark, base).trial_log, per_solution).drop("params")


def param_response_job(spark: SparkSession, base: str, solution: str = "trees_feat0", param: str = "eta") -> DataFrame:
    """One parameter of a solution against its CV score, sorted by the parameter."""
    return T.param_response(Inputs(spark, base).trial_log, solution, param)


def similar_trials_job(spark: SparkSession, base: str, threshold: int = 4) -> DataFrame:
    """Pairs of trials of one solution sharing at least ``threshold`` tree parameters."""
    return T.similar_trials(Inputs(spark, base).trial_log, threshold)


def union_trial_logs_job(spark: SparkSession, base: str) -> DataFrame:
    """The search logs combined and flattened to one row per set parameter."""
    return T.union_trial_logs([Inputs(spark, base).trial_log])


def member_manifest(spark: SparkSession, base: str, out: str) -> DataFrame:
    """Write the member manifest (rank, CV score, weight, AUC code) and return it reloaded."""
    t = Inputs(spark, base)
    manifest = T.member_manifest(t.trial_log, t.blend_weights)
    manifest.write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def member_manifest_job(spark: SparkSession, base: str) -> DataFrame:
    """Every current trial as a ranked member with its blend weight, written and reloaded."""
    return member_manifest(spark, base, work_dir(spark, "manifest"))
