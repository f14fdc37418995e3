"""Ranks of applicants in submission files, and what changed between two files."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.ranking import quantile_bucket, running_sum


def submission_ranks(submissions: DataFrame) -> DataFrame:
    """``submission, uid, rank, scored``: 1 plus the number of higher scores, and the uids of the file.

    Only distinct scores are ordered, so ties share a rank. Rows without a score are left out.
    """
    rows = submissions.select("submission", "uid", "score").where(F.col("score").isNotNull() & ~F.isnan("score")).distinct()
    tied = rows.groupBy("submission", "score").agg(F.count("*").alias("_n")).withColumn("_down", -F.col("score"))
    bucketed = quantile_bucket(tied, ["submission"], "_down")
    run = running_sum(bucketed, ["submission"], "_bucket", ["_down"], "_n", "_upto", total_out="scored")
    ranks = run.select("submission", "score", (F.col("_upto") - F.col("_n") + 1).alias("rank"), "scored")
    return rows.join(ranks, ["submission", "score"]).select("submission", "uid", "rank", "scored")


def submission_diff(submissions: DataFrame, old: str, new: str) -> DataFrame:
    """Each applicant's ranks in two files, and the share of the old top decile that left it."""
    ranks = submission_ranks(submissions.where(F.col("submission").isin(old, new)))

    def side(name: str, prefix: str) -> DataFrame:
        top = 10 * F.col("rank") <= F.col("scored")
        return ranks.where(F.col("submission") == name).select("uid", F.col("rank").alias(f"{prefix}_rank"), top.alias(f"_{prefix}_top"))

    both = side(old, "old").join(side(new, "new"), "uid", "full").withColumn("_k", F.lit(0))
    left = F.when(F.coalesce("_new_top", F.lit(False)), 0.0).otherwise(1.0)
    changed = both.where("_old_top").agg(F.avg(left).alias("top_decile_changed")).withColumn("_k", F.lit(0))
    rows = both.join(F.broadcast(changed), "_k")  # one row
    return rows.select("uid", "old_rank", "new_rank", (F.col("new_rank") - F.col("old_rank")).alias("change"), "top_decile_changed")
