"""Exact ROC AUC per group, and summaries of fold scores.

AUC is the share of (positive, negative) pairs in which the positive scores higher, a tie counting
one half. Rows are first reduced to one row per distinct score with its positive and negative
counts (a map-side combined aggregation). With ``neg_le`` the running number of negatives scored
at or below a score, the numerator ``sum(pos * (2 * neg_le - neg))`` counts each pair twice, ties
once. The running sum comes from :mod:`rankforge.operators.ranking`, so a group holding a third of
all rows is still spread over many tasks. The numerator is summed as a 38-digit decimal, exact for
any group size a cluster can hold.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.operators.ranking import DEFAULT_BUCKETS, quantile_bucket, running_sum

SCORE_DECIMALS = 9


def grouped_auc(
    df: DataFrame,
    group_cols: list[str],
    score_col: str = "pred",
    label_col: str = "y",
    buckets: int = DEFAULT_BUCKETS,
    round_scores: int | None = None,
) -> DataFrame:
    """One row per group: ``positives``, ``negatives`` and ``auc`` (NULL when a class is absent).

    Rows with a NULL or NaN score or a label other than 0/1 are ignored. ``round_scores`` rounds
    scores first, so last-bit float noise cannot break a tie.
    """
    score = F.col(score_col)
    if round_scores is not None:
        score = F.round(score, round_scores)
    label = F.col(label_col)
    rows = df.select(*group_cols, score.alias("_s"), label.alias("_y")).filter(
        F.col("_s").isNotNull() & ~F.isnan("_s") & F.col("_y").isin(0, 1)
    )
    if buckets <= 1:
        return _auc_one_shuffle(rows, group_cols)
    tied = rows.groupBy(*group_cols, "_s").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    bucketed = quantile_bucket(tied, group_cols, "_s", buckets, "_bucket")
    run = running_sum(bucketed, group_cols, "_bucket", ["_s"], "_neg", "_neg_le")
    pair_term = F.col("_pos").cast("decimal(38,0)") * (2 * F.col("_neg_le") - F.col("_neg")).cast("decimal(38,0)")
    agg = run.groupBy(*group_cols).agg(
        F.sum("_pos").alias("positives"),
        F.sum("_neg").alias("negatives"),
        F.sum(pair_term).alias("_num"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*group_cols, "positives", "negatives", auc.alias("auc"))


def _auc_one_shuffle(rows: DataFrame, group_cols: list[str]) -> DataFrame:
    """Exact AUC for many groups that each fit in a task: one shuffle by group.

    A running RANGE frame counts negatives at or below each score (ties included) and a
    partition by (group, score) counts negatives at the score; the second window, the final
    aggregation and the first all reuse the hash partitioning by group.
    """
    neg = F.when(F.col("_y") == 0, 1).otherwise(0)
    upto = Window.partitionBy(*group_cols).orderBy("_s").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    same = Window.partitionBy(*group_cols, "_s")
    ranked = rows.withColumn("_neg_le", F.sum(neg).over(upto)).withColumn("_neg_eq", F.sum(neg).over(same))
    term = F.when(F.col("_y") == 1, (2 * F.col("_neg_le") - F.col("_neg_eq")).cast("decimal(38,0)"))
    agg = ranked.groupBy(*group_cols).agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(neg).cast("long").alias("negatives"),
        F.sum(term).alias("_num"),
    )
    auc = F.when(
        (F.col("positives") > 0) & (F.col("negatives") > 0),
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("positives").cast("double") * F.col("negatives").cast("double")),
    )
    return agg.select(*group_cols, "positives", "negatives", auc.alias("auc"))


def binned_auc(
    df: DataFrame, group_cols: list[str], score_col: str = "pred", label_col: str = "y", bins: int = 1024
) -> DataFrame:
    """Approximate AUC from scores cut into ``bins`` approximate-quantile bins per group.

    Pairs inside one bin count one half, so the error is at most the share of pairs that share a
    bin: about 1/``bins`` plus the quantile sketch error. Only groups x bins rows reach the window.
    """
    label = F.col(label_col)
    rows = df.select(*group_cols, F.col(score_col).alias("_s"), label.alias("_y")).filter(
        F.col("_s").isNotNull() & ~F.isnan("_s") & F.col("_y").isin(0, 1)
    )
    bucketed = quantile_bucket(rows, group_cols, "_s", bins, "_bin")
    per_bin = bucketed.groupBy(*group_cols, "_bin").agg(
        F.sum(F.when(F.col("_y") == 1, 1).otherwise(0)).cast("long").alias("_pos"),
        F.sum(F.when(F.col("_y") == 0, 1).otherwise(0)).cast("long").alias("_neg"),
    )
    run = running_sum(per_bin.withColumn("_one", F.lit(0)), group_cols, "_one", ["_bin"], "_neg", "_neg_le")
    pair_term = F.col("_pos").cast("decimal(38,0)") * (2 * F.col("_neg_le") - F.col("_neg")).cast("decimal(38,0)")
    agg = run.groupBy(*group_cols).agg(
        F.sum("_pos").alias("_p"), F.sum("_neg").alias("_n"), F.sum(pair_term).alias("_num")
    )
    auc = F.when(
        (F.col("_p") > 0) & (F.col("_n") > 0),
        F.col("_num").cast("double") / (F.lit(2.0) * F.col("_p").cast("double") * F.col("_n").cast("double")),
    )
    return agg.select(*group_cols, auc.alias("auc"))


def fold_score_summary(fold_aucs: DataFrame, key_cols: list[str], rep_col: str = "rep", auc_col: str = "auc") -> DataFrame:
    """Mean AUC per key and repeat (level ``rep``), and mean and population std per key (level
    ``member``), over non-null fold AUCs. Fold AUCs are averaged, never pooled."""
    valid = fold_aucs.filter(F.col(auc_col).isNotNull())
    per_rep = valid.groupBy(*key_cols, rep_col).agg(
        F.avg(auc_col).alias("auc_mean"), F.count(F.lit(1)).alias("folds")
    )
    per_key = valid.groupBy(*key_cols).agg(
        F.avg(auc_col).alias("auc_mean"), F.stddev_pop(auc_col).alias("auc_std"), F.count(F.lit(1)).alias("folds")
    )
    rep_level = per_rep.select(
        F.lit("rep").alias("level"), *key_cols, F.col(rep_col).cast("int").alias("rep"), "auc_mean",
        F.lit(None).cast("double").alias("auc_std"), "folds",
    )
    key_level = per_key.select(
        F.lit("member").alias("level"), *key_cols, F.lit(None).cast("int").alias("rep"), "auc_mean", "auc_std", "folds"
    )
    return rep_level.unionByName(key_level)


def fold_stability(fold_aucs: DataFrame, key_cols: list[str], threshold: float = 0.01) -> DataFrame:
    """How much the score of a repeat (the mean of its fold AUCs) differs between repeats.

    ``unstable`` says whether the standard deviation exceeds ``threshold``; with one repeat there is
    no spread and its columns are NULL.
    """
    per_rep = fold_aucs.filter(F.col("auc").isNotNull()).groupBy(*key_cols, "rep").agg(F.avg("auc").alias("_score"))
    spread = per_rep.groupBy(*key_cols).agg(
        F.count(F.lit(1)).alias("repeats"), F.avg("_score").alias("auc_mean"), F.stddev_pop("_score").alias("_std"),
        (F.max("_score") - F.min("_score")).alias("_range"),
    )
    several = F.col("repeats") > 1
    return spread.select(
        *key_cols, "repeats", "auc_mean", F.when(several, F.col("_std")).alias("auc_std"),
        F.when(several, F.col("_range")).alias("auc_range"), F.when(several, F.col("_std") > threshold).alias("unstable"),
    )
