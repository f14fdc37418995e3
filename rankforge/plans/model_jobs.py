"""Model fitting, scoring, cross-validation and tuning jobs.

Models read the feature set written by :func:`rankforge.plans.preparation.prepared_feature_set`
(fit on its ``train`` split, score its ``test`` split). Independent fits (folds, bags, trials,
members) are submitted side by side from a thread pool.
"""

from __future__ import annotations

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import boosting
from rankforge.operators import tuning as TU
from rankforge.operators.clean import clean_rows
from rankforge.operators.cross_products import LINEAR
from rankforge.operators.features import collect_levels, indicator_columns
from rankforge.operators.models import (
    DEFAULTS,
    VARIANT,
    CustomModel,
    ModelSpec,
    category_mean_model,
    fit_predict,
    fit_trees,
    params_from_log,
    solution_model,
    variant_of,
)
from rankforge.operators.predictions import current_predictions, distinct_labels
from rankforge.operators.sampling import holdout_split
from rankforge.operators.trials import top_k_trials
from rankforge.plans.inputs import Inputs
from rankforge.plans.preparation import prepared_feature_set
from rankforge.sources.paths import work_dir
from rankforge.sources.tables import KEY

# Search spaces as (low, high, step) per model, and the boosting rounds used while searching.
SEARCH_SPACES = {
    "ridge": {"alpha": (2.6, 2.9, 1e-4)},
    "lasso": {"alpha": (0.0, 9e-5, 1e-9)},
    "lr_l1": {"c": (0.019, 0.021, 1e-4)},
    "lr_l2": {"c": (2e-4, 3e-4, 1e-5)},
    "trees": {
        "eta": (0.2, 0.4, 0.02),
        "reg_lambda": (500, 900, 50),
        "min_child_weight": (0, 5, 1),
        "max_depth": (5, 12, 1),
        "colsample_bytree": (0.2, 0.5, 0.05),
        "rounds": 200,
    },
}
SEARCH_ROUNDS = 200

# Weight of the new positives when trees learn the flipped label, and the value kept for
# missing numerics in that baseline (the table's own missing marker).
FLIPPED_MINORITY_WEIGHT = 8.7
SENTINEL_FILL = -1.0


def member_spec(solution: str, params: dict | None = None) -> tuple[ModelSpec, str]:
    """Model and recipe of a solution, with trial parameters; tree trials use the rounds that
    their parameters or the solution's name carry, else the search's round count."""
    kind, recipe = solution_model(solution)
    p = dict(params or {})
    if kind in ("trees", "trees_flipped"):
        named = re.search(r"rounds(\d+)", solution)
        p.setdefault("rounds", int(named[1]) if named else SEARCH_ROUNDS)
        p.pop("reg_lambda", None)
    return ModelSpec(kind, p), recipe


def fit_test_scores(fs, spec: ModelSpec, fit_split: str = "train") -> DataFrame:
    variant = VARIANT[spec.kind]
    return fit_predict(fs.split(fit_split, variant), fs.split("test", variant), fs.columns, spec, vectors=True)


def model_score(spark: SparkSession, base: str, kind: str, params: dict | None = None, recipe: str = "feat3") -> DataFrame:
    t = Inputs(spark, base)
    fs = prepared_feature_set(spark, t, recipe)
    return fit_test_scores(fs, ModelSpec(kind, params or {}))


def ridge_score_job(spark: SparkSession, base: str, alpha: float = 3.3464) -> DataFrame:
    """Ridge least squares on the 0/1 label; unbounded test scores."""
    return model_score(spark, base, "ridge", {"alpha": alpha})


def lasso_score_job(spark: SparkSession, base: str, alpha: float = 4.05e-5) -> DataFrame:
    """Lasso least squares on the 0/1 label."""
    return model_score(spark, base, "lasso", {"alpha": alpha})


def logistic_l1_score_job(spark: SparkSession, base: str, c: float = 1.0) -> DataFrame:
    """Class-weighted L1 logistic regression on standardised features: P(y = 1)."""
    return model_score(spark, base, "lr_l1", {"c": c})


def logistic_l2_score_job(spark: SparkSession, base: str, c: float = 2.3e-4) -> DataFrame:
    """Class-weighted L2 logistic regression on standardised features: P(y = 1)."""
    return model_score(spark, base, "lr_l2", {"c": c})


def boosted_trees_score_job(spark: SparkSession, base: str, **params) -> DataFrame:
    """Boosted trees on the feat3 features with missing values kept: P(y = 1)."""
    return model_score(spark, base, "trees", params)


def flipped_baseline_frames(t: Inputs):
    """Train and test frames for the flipped-label trees: indicators of train levels except
    -1 and numerics with the missing markers left as values (NULL and NaN become -1)."""
    train = clean_rows(t.train.select(KEY, *t.features))
    test = clean_rows(t.test.select(KEY, *t.features))
    levels = collect_levels(t.train.select(KEY, *t.categories), t.categories, exclude=(-1,))
    ind = indicator_columns(levels, t.categories)
    def frame(df):
        nums = [F.when(F.col(f).isNull() | F.isnan(f), F.lit(SENTINEL_FILL)).otherwise(F.col(f)).cast("double").alias(f) for f in t.numerics]
        return df.select(KEY, *nums, *[c.cast("double").alias(n) for n, c in ind])
    columns = t.numerics + [n for n, _ in ind]
    labelled = frame(train).join(distinct_labels(t.labels), KEY, "inner")
    return labelled, frame(test), columns


def boosted_trees_flipped(spark: SparkSession, base: str, **params) -> DataFrame:
    t = Inputs(spark, base)
    fit_rows, test_rows, columns = flipped_baseline_frames(t)
    out = work_dir(spark, "flipped-frames")
    fit_rows.write.parquet(f"{out}/fit")
    test_rows.write.parquet(f"{out}/test")
    p = {"minority_weight": FLIPPED_MINORITY_WEIGHT, **params}
    return fit_predict(spark.read.parquet(f"{out}/fit"), spark.read.parquet(f"{out}/test"), columns, ModelSpec("trees_flipped", p))


def boosted_trees_flipped_job(spark: SparkSession, base: str) -> DataFrame:
    """Trees on 1 - y (minority weighted 8.7) with train-only levels; pred = 1 - p."""
    return boosted_trees_flipped(spark, base)


def bagged_score(fs, spec: ModelSpec, rate: float = 0.8, bags: int = 10) -> DataFrame:
    """Mean test score of ``bags`` models fitted on exact-size subsamples of the train split."""
    variant = variant_of(spec)
    return TU.bagged_predictions(fs.split("train", variant), fs.split("test", variant), fs.columns, spec, rate, bags, vectors=True)


def bagged_score_job(spark: SparkSession, base: str, kind: str = "ridge", rate: float = 0.8, bags: int = 10) -> DataFrame:
    """Mean test score of ridge models fitted on ten 80% subsamples."""
    t = Inputs(spark, base)
    fs = prepared_feature_set(spark, t, "feat3")
    return bagged_score(fs, ModelSpec(kind, {}), rate, bags)


def append_predictions(rows: DataFrame, store: str, stage: str, rep_col=None, fold_col=None) -> None:
    """Append ``member, uid, pred`` rows to a long prediction table partitioned by member."""
    rows.select(
        "member",
        F.lit(stage).alias("stage"),
        (F.col(rep_col) if rep_col else F.lit(0)).cast("int").alias("rep"),
        (F.col(fold_col) if fold_col else F.lit(None)).cast("int").alias("fold"),
        KEY,
        F.col("pred").cast("double").alias("pred"),
        F.current_timestamp().alias("written_at"),
    ).write.mode("append").partitionBy("member").parquet(store)


def top_trials_score(spark: SparkSession, base: str, solution: str, k: int, store: str) -> DataFrame:
    """Refit each of the top ``k`` trials of ``solution`` on the train split and score the test
    split; the scores are appended to the long prediction table at ``store``."""
    t = Inputs(spark, base)
    trials = top_k_trials(t.trial_log, k, solution).collect()
    if not trials:
        return spark.createDataFrame([], "rank int, trial int, uid bigint, pred double")
    _, recipe = member_spec(solution)
    fs = prepared_feature_set(spark, t, recipe)

    def one(tr):
        spec, _ = member_spec(solution, params_from_log(tr["params"]))
        return fit_test_scores(fs, spec).select(
            F.lit(tr["rank"]).cast("int").alias("rank"), F.lit(tr["trial"]).cast("int").alias("trial"), KEY, "pred"
        )

    parts = TU.run_parallel(one, trials)
    allp = parts[0]
    for p in parts[1:]:
        allp = allp.unionByName(p)
    scored = allp.withColumn("member", F.concat_ws("_", F.lit(solution), (F.col("rank") - 1).cast("string")))
    append_predictions(scored, store, "test")
    written = spark.read.parquet(store).join(scored.select("member").distinct(), "member", "left_semi")
    return current_predictions(written).filter(F.col("stage") == "test").select(
        (F.element_at(F.split("member", "_"), -1).cast("int") + 1).alias("rank"), KEY, "pred", "member"
    ).join(scored.select("rank", "trial").distinct(), "rank").select("rank", "trial", KEY, "pred")


def top_trials_score_job(spark: SparkSession, base: str, solution: str = "ridge_feat1", k: int = 30) -> DataFrame:
    """Test scores of the refitted top trials of one solution, appended to a prediction table."""
    return top_trials_score(spark, base, solution, k, work_dir(spark, "top-trials-predictions"))


def custom_model_scores(
    spark: SparkSession, base: str, model: CustomModel, columns: list[str], runs: int = 1, folds: int = 9, bags: int = 10
) -> DataFrame:
    """Scores of a user's model on raw feature ``columns``: each row of the train split by the
    model of the other folds (stage ``cv``), each test row by the mean of ``bags`` models on 80%
    subsets of the train split (stage ``test``). Uids with conflicting rows are left out."""
    t = Inputs(spark, base)
    clean = clean_rows(t.train)
    labelled = clean.select(KEY).join(distinct_labels(t.labels), KEY, "inner")
    chosen = holdout_split(labelled).filter(F.col("split") == "train").select(KEY, "y")
    # Read once for each fold and bag, so the cleaning is not repeated.
    train = clean.select(KEY, *columns).join(chosen, KEY, "inner").checkpoint()
    test = clean_rows(t.test).select(KEY, *columns).checkpoint()
    cv = TU.out_of_fold_predictions(TU.with_folds(train, runs, folds), columns, model, runs, folds)
    bagged = TU.bagged_predictions(train, test, columns, model, bags=bags)
    return cv.select(F.lit("cv").alias("stage"), KEY, "fold", "pred").unionByName(
        bagged.select(F.lit("test").alias("stage"), KEY, F.lit(None).cast("int").alias("fold"), "pred")
    )


def custom_model_scores_job(spark: SparkSession, base: str, category: str = "x28") -> DataFrame:
    """A model from outside the library, here the mean label of a category level, put through the
    same folds and bags as the built-in models."""
    return custom_model_scores(spark, base, category_mean_model(category), [category])


def cv_frame(spark: SparkSession, base: str, recipe: str, kind: str, runs: int, folds: int):
    t = Inputs(spark, base)
    fs = prepared_feature_set(spark, t, recipe)
    return fs, TU.with_folds(fs.split("train", VARIANT[kind]), runs, folds, arrays=kind in LINEAR)


def out_of_fold_predictions(spark: SparkSession, base: str, out: str, kind: str = "ridge", params=None, runs: int = 1, folds: int = 9) -> DataFrame:
    """Out-of-fold scores of every train-split row, written partitioned by rep and fold."""
    fs = prepared_feature_set(spark, Inputs(spark, base), "feat3")
    framed = TU.with_folds(fs.split("train", VARIANT[kind]), runs, folds)
    oof = TU.out_of_fold_predictions(framed, fs.columns, ModelSpec(kind, params or {}), runs, folds, vectors=True)
    oof.write.mode("errorifexists").partitionBy("rep", "fold").parquet(out)
    back = spark.read.parquet(out)
    return back.select(F.col("rep").cast("int"), F.col("fold").cast("int"), KEY, "y", "pred")


def out_of_fold_predictions_job(spark: SparkSession, base: str) -> DataFrame:
    """Ridge out-of-fold scores over 1 x 9 folds of the train split."""
    return out_of_fold_predictions(spark, base, work_dir(spark, "oof"))


def cross_validate_job(spark: SparkSession, base: str, kind: str = "ridge", runs: int = 1, folds: int = 9) -> DataFrame:
    """Mean and population std of fold AUC for ridge over 1 x 9 folds."""
    fs, framed = cv_frame(spark, base, "feat3", kind, runs, folds)
    _, score = TU.score_trials(framed, fs.columns, kind, runs, folds, vectors=True)
    found = [tuple(r[c] for c in ("folds", "auc_mean", "auc_std")) for r in score([{}])]
    framed.unpersist()
    return spark.createDataFrame(found, "folds long, auc_mean double, auc_std double")


def repeated_holdout_job(spark: SparkSession, base: str, times: int = 10, c: float = 1.0) -> DataFrame:
    """Mean train and validation AUC of class-weighted logistic regression on unscaled
    features over ten seeded 75/25 splits of the train split."""
    t = Inputs(spark, base)
    fs = prepared_feature_set(spark, t, "feat3")
    spec = ModelSpec("lr_l2", {"c": c, "scale": False})
    return TU.repeated_holdout(fs.split("train"), fs.columns, spec, times, vectors=True)


def param_sweep_job(
    spark: SparkSession, base: str, kind: str = "ridge", param: str = "alpha", start: float = 2.5, end: float = 3.3, step: float = 0.1
) -> DataFrame:
    """Cross-validated AUC (1 x 9 folds) at each value of one parameter, best first."""
    fs, framed = cv_frame(spark, base, "feat3", kind, 1, 9)
    _, score = TU.score_trials(framed, fs.columns, kind, vectors=True)
    values = TU.grid_values(start, end, step)
    rows = [(v, r["auc_mean"], r["auc_std"]) for v, r in zip(values, score([{param: v} for v in values]), strict=True)]
    framed.unpersist()
    out = spark.createDataFrame(rows, "value double, auc_mean double, auc_std double")
    return out.orderBy(F.desc("auc_mean"), "value")


def tune_solution(spark: SparkSession, base: str, solution: str, log_path: str, n: int = 100, space: dict | None = None, seed: int = 2016) -> DataFrame:
    """Seeded random search of one solution by 1 x 9 CV AUC, appending each trial to the log
    at ``log_path``; rerunning with the same log resumes without repeating logged trials."""
    kind, recipe = solution_model(solution)
    space = space or SEARCH_SPACES[kind if kind in SEARCH_SPACES else "trees"]
    fs, framed = cv_frame(spark, base, recipe, kind, 1, 9)
    log = TU.param_search(spark, framed, fs.columns, kind, solution, space, log_path, n, seed, vectors=True)
    framed.unpersist()
    return log


def tune_solution_job(spark: SparkSession, base: str, solution: str = "ridge_feat1", n: int = 100) -> DataFrame:
    """One hundred trials of the ridge search on feat1."""
    return tune_solution(spark, base, solution, work_dir(spark, "trial-log"), n)


def boosting_curve(spark: SparkSession, base: str, rounds: int = 600, **params) -> DataFrame:
    """``round, train_auc, valid_auc``: AUC of the first r trees for r = 1..rounds on the rows that
    they were fitted on and on the held-out ones."""
    fs = prepared_feature_set(spark, Inputs(spark, base), "feat3")
    model, _ = fit_trees(fs.split("train", "raw"), fs.columns, ModelSpec("trees", {**params, "rounds": rounds}), vectors=True)
    aucs = boosting.boosting_curve(fs.frame("raw"), boosting.Trees(model, work_dir(spark, "boosted-trees")), ["train", "train_valid"])
    return aucs.groupBy("round").agg(
        F.max(F.when(F.col("split") == "train", F.col("auc"))).alias("train_auc"),
        F.max(F.when(F.col("split") == "train_valid", F.col("auc"))).alias("valid_auc"),
    )


def boosting_curve_job(spark: SparkSession, base: str) -> DataFrame:
    """Per-round train and validation AUC of the default boosted trees."""
    return boosting_curve(spark, base)
