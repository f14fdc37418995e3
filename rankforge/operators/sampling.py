"""Repeatable shuffles, holdouts, folds and subsamples with exact sizes.

Every shuffle orders uids by the MD5 of ``'<seed>:<uid>'`` (then uid). Positions come from the
two-level ranking with the hash's leading digits as buckets: the buckets are uniform, so no task
sorts more than about 1/65,536 of a repeat. ``sample`` and ``randomSplit`` only give approximate
sizes and depend on partitioning, so they are not used.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankforge.functions.hashing import hash_bucket, seeded_hash
from rankforge.operators.clean import clean_rows
from rankforge.operators.predictions import distinct_labels
from rankforge.operators.ranking import positions

BASE_SEED = 2016
SEED_STEP = 100


def seeded_order(uids: DataFrame, repeats: int = 1, seed_of_rep=None, key: str = "uid") -> DataFrame:
    """``(rep, uid, pos, n)``: 0-based position of each distinct uid in the shuffle of each
    repeat, and the repeat's size. Repeat ``i`` uses seed ``2016 + 100 i`` unless
    ``seed_of_rep`` maps the ``rep`` column to another seed."""
    seed_of_rep = seed_of_rep or (lambda rep: F.lit(BASE_SEED) + F.lit(SEED_STEP) * rep)
    reps = uids.select(F.col(key)).distinct().withColumn("rep", F.explode(F.sequence(F.lit(0), F.lit(repeats - 1))))
    hashed = reps.withColumn("_h", seeded_hash(seed_of_rep(F.col("rep")), key)).withColumn("_b", hash_bucket("_h"))
    ranked = positions(hashed, ["rep"], "_b", ["_h", key], "pos", total_out="n")
    return ranked.select(F.col("rep").cast("int").alias("rep"), key, "pos", "n")


def first_share(n: Column, rate: float) -> Column:
    """``floor(rate * n)`` as computed in double precision."""
    return F.floor(F.lit(float(rate)) * n.cast("double"))


def labelled_uids(train_features: DataFrame, labels: DataFrame) -> DataFrame:
    """Distinct labelled uids that have a feature row, conflicting uids excluded, with ``y``."""
    uids = clean_rows(train_features).select(F.col("uid").cast("long").alias("uid"))
    return uids.join(distinct_labels(labels), "uid", "inner")


def holdout_split(uids: DataFrame, rate: float = 0.9, seed: int = BASE_SEED) -> DataFrame:
    """``uid, y, split``: the first ``floor(rate n)`` uids of the seeded shuffle are ``train``,
    the rest ``train_valid``. Other columns of ``uids`` are kept."""
    order = seeded_order(uids.select("uid"), 1, lambda rep: F.lit(seed))
    split = F.when(F.col("pos") < first_share(F.col("n"), rate), F.lit("train")).otherwise(F.lit("train_valid"))
    return uids.join(order.select("uid", split.alias("split")), "uid", "inner")


def repeated_kfold(uids: DataFrame, runs: int = 1, folds: int = 9, legacy: bool = False) -> DataFrame:
    """``rep, uid, fold``: consecutive slices of each repeat's shuffle.

    ``fold = floor(((pos + 1) K - 1) / n)`` gives slices whose sizes differ by at most one and
    covers every row. ``legacy`` uses ``floor(pos / floor(n / K))`` and NULL from K up, so the
    last ``n mod K`` rows are never validated.
    """
    order = seeded_order(uids.select("uid"), runs)
    if legacy:
        size = F.floor(F.col("n") / folds)
        raw = F.when(size > 0, F.floor(F.col("pos") / size))
        fold = F.when(raw < folds, raw)
    else:
        fold = F.expr(f"((pos + 1) * {folds} - 1) div n")
    return order.select("rep", "uid", fold.cast("int").alias("fold"))


def repeated_subsample(uids: DataFrame, rate: float = 0.8, count: int = 10) -> DataFrame:
    """``subset, uid``: subset ``i`` holds the first ``floor(rate n)`` uids of the shuffle with
    seed ``2016 + 100 i``. Subsets overlap; each has exactly ``floor(rate n)`` uids."""
    order = seeded_order(uids.select("uid"), count)
    return order.filter(F.col("pos") < first_share(F.col("n"), rate)).select(F.col("rep").alias("subset"), "uid")


def fold_roles(uids: DataFrame, runs: int = 3, folds: int = 4) -> DataFrame:
    """``rep, fold, uid, role``: for each repeat and fold every uid is ``valid`` if it is in that
    fold, else ``train``; every uid is valid exactly once per repeat."""
    assigned = repeated_kfold(uids, runs, folds)
    expanded = assigned.withColumn("_f", F.explode(F.sequence(F.lit(0), F.lit(folds - 1))))
    role = F.when(F.col("_f") == F.col("fold"), F.lit("valid")).otherwise(F.lit("train"))
    return expanded.select("rep", F.col("_f").cast("int").alias("fold"), "uid", role.alias("role"))
