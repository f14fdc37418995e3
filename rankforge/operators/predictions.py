"""The long prediction table: one row per member, stage, repeat and applicant.

Model runs append files of scores; a rerun writes the same keys again in a later file. The
*current* table keeps, for each key (member, stage, rep, uid), the rows of the latest
``written_at``; exact repeated rows count once. It is computed with one aggregation keyed by the
full key, so a member holding a tenth of all rows causes no skew.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.joins import null_safe_join
from rankforge.operators.ranking import positions, quantile_bucket

PRED_KEY = ["member", "stage", "rep", "uid"]
GROUP = ["member", "stage", "rep", "fold"]
STAGES = ("cv", "holdout", "test")
#: Rows of the table that one task sorts or groups; a longer table gives more tasks, not larger ones.
TASK_ROWS = 500_000


def task_count(preds: DataFrame, task_rows: int = TASK_ROWS) -> int:
    """Tasks for the rows of a stored table; counting them reads no more than its metadata."""
    return max(preds.count() // task_rows + 1, preds.sparkSession.sparkContext.defaultParallelism)


def spread_by_key(preds: DataFrame, task_rows: int = TASK_ROWS) -> DataFrame:
    """A stored prediction table with all rows of a key in one partition.

    Hardly any rows of a file share a key, so grouping a file's rows before the shuffle would only
    hold them in memory.
    """
    return preds.repartition(task_count(preds, task_rows), *PRED_KEY)


def current_predictions(preds: DataFrame) -> DataFrame:
    """Latest row per (member, stage, rep, uid); NaN scores are kept."""
    latest = preds.groupBy(*PRED_KEY).agg(F.max(F.struct("written_at", "fold", "pred")).alias("_row"))
    return latest.select(
        "member", "stage", "rep", F.col("_row.fold").alias("fold"), "uid", F.col("_row.pred").alias("pred"),
        F.col("_row.written_at").alias("written_at"),
    )


def scored(preds: DataFrame) -> DataFrame:
    """Current rows of a stored table whose score is a number (NaN dropped)."""
    cur = current_predictions(spread_by_key(preds))
    return cur.filter(~F.isnan("pred"))


def distinct_labels(labels: DataFrame) -> DataFrame:
    """One row per labelled uid (repeated label rows are copies)."""
    return labels.select(F.col("uid").cast("long").alias("uid"), F.col("y").cast("int").alias("y")).distinct()


def with_labels(rows: DataFrame, labels: DataFrame) -> DataFrame:
    """Inner join to the labels on uid; unlabelled rows drop out."""
    return rows.join(distinct_labels(labels), "uid", "inner")


def standardize_predictions(rows: DataFrame, group_cols: list[str] | None = None, value_col: str = "pred") -> DataFrame:
    """Add ``z = (pred - mean) / std_pop`` per group (member, stage, rep, fold); 0 when std is 0.

    Group statistics are one small aggregated row per group, joined back (AQE broadcasts it when
    it is small); a NULL fold is a group of its own.
    """
    group_cols = group_cols or GROUP
    stats = rows.groupBy(*group_cols).agg(F.avg(value_col).alias("_mean"), F.stddev_pop(value_col).alias("_std"))
    joined = null_safe_join(rows, stats, group_cols)
    z = F.when(F.col("_std") == 0, F.lit(0.0)).otherwise((F.col(value_col) - F.col("_mean")) / F.col("_std"))
    return joined.withColumn("z", z).drop("_mean", "_std")


def member_ids(rows: DataFrame) -> list[str]:
    """Distinct member ids in byte order. Members are models, so the list is short."""
    return sorted(r["member"] for r in rows.select("member").distinct().collect())


def align_predictions(cur: DataFrame, labels: DataFrame, stage: str, rep: int, members: list[str] | None = None) -> DataFrame:
    """One row per uid scored by any member in ``stage`` and ``rep``: label and an array of
    scores in member id order, NULL where a member lacks the uid."""
    rows = cur.filter((F.col("stage") == stage) & (F.col("rep") == rep))
    members = members if members is not None else member_ids(rows)
    wide = rows.groupBy("uid").pivot("member", members).agg(F.first("pred"))
    preds = F.array(*[F.col(f"`{m}`").cast("double") for m in members]) if members else F.array().cast("array<double>")
    out = wide.select("uid", preds.alias("preds"))
    if stage == "test":
        return out.select("uid", F.lit(None).cast("int").alias("y"), "preds")
    lab = distinct_labels(labels)
    return out.join(lab, "uid", "left").select("uid", "y", "preds")


def members_lacking_rows(cur: DataFrame, stage: str, rep: int) -> DataFrame:
    """Members of ``stage``/``rep`` that lack some uid another member scored, with the count."""
    rows = cur.filter((F.col("stage") == stage) & (F.col("rep") == rep)).select("member", "uid")
    counts = rows.groupBy("member").agg(F.count(F.lit(1)).alias("have")).withColumn("_k", F.lit(0))
    total = rows.select("uid").distinct().agg(F.count(F.lit(1)).alias("expected")).withColumn("_k", F.lit(0))
    return (
        counts.join(total, "_k")
        .select("member", "expected", (F.col("expected") - F.col("have")).alias("missing"))
        .filter(F.col("missing") > 0)
    )


def prediction_coverage(preds: DataFrame, test_features: DataFrame) -> DataFrame:
    """Per member, stage and rep: expected uids, uids lacking a current row, current NaN scores,
    and keys with more than one distinct current row."""
    distinct = spread_by_key(preds).select("member", "stage", "rep", "fold", "uid", "pred", "written_at").dropDuplicates()
    per_time = distinct.groupBy(*PRED_KEY, "written_at").agg(
        F.count(F.lit(1)).alias("_rows"), F.max(F.isnan("pred").cast("int")).alias("_nan")
    )
    cur = per_time.groupBy(*PRED_KEY).agg(F.max(F.struct("written_at", "_rows", "_nan")).alias("_c")).select(
        *PRED_KEY, F.col("_c._rows").alias("_rows"), F.col("_c._nan").alias("_nan")
    )
    test_uids = test_features.select(F.col("uid").cast("long").alias("uid")).distinct()
    test_keys = cur.filter(F.col("stage") == "test").join(test_uids, "uid", "left_semi")
    other_keys = cur.filter(F.col("stage") != "test")
    have = test_keys.unionByName(other_keys).groupBy("member", "stage", "rep").agg(F.count(F.lit(1)).alias("_have"))
    stats = cur.groupBy("member", "stage", "rep").agg(
        F.sum("_nan").cast("long").alias("nan"),
        F.sum(F.when(F.col("_rows") > 1, 1).otherwise(0)).cast("long").alias("conflicts"),
    )
    exp_other = other_keys.select("stage", "rep", "uid").distinct().groupBy("stage", "rep").agg(
        F.count(F.lit(1)).alias("expected")
    )
    exp_test = test_uids.agg(F.count(F.lit(1)).alias("expected")).select(F.lit("test").alias("stage"), "expected")
    groups = stats.join(have, ["member", "stage", "rep"], "left")
    with_other = groups.join(exp_other.withColumnRenamed("expected", "_exp_o"), ["stage", "rep"], "left")
    with_test = with_other.join(exp_test.withColumnRenamed("expected", "_exp_t"), ["stage"], "left")
    expected = F.coalesce(F.when(F.col("stage") == "test", F.col("_exp_t")).otherwise(F.col("_exp_o")), F.lit(0))
    return with_test.select(
        "member", "stage", "rep", expected.cast("long").alias("expected"),
        (expected - F.coalesce(F.col("_have"), F.lit(0))).cast("long").alias("missing"), "nan", "conflicts",
    )


def score_drift(rows: DataFrame) -> DataFrame:
    """Per member with both stages: mean and population std of test and of holdout scores."""
    stats = rows.filter(F.col("stage").isin("test", "holdout")).groupBy("member").agg(
        F.avg(F.when(F.col("stage") == "test", F.col("pred"))).alias("test_mean"),
        F.stddev_pop(F.when(F.col("stage") == "test", F.col("pred"))).alias("test_std"),
        F.avg(F.when(F.col("stage") == "holdout", F.col("pred"))).alias("holdout_mean"),
        F.stddev_pop(F.when(F.col("stage") == "holdout", F.col("pred"))).alias("holdout_std"),
        F.count(F.when(F.col("stage") == "test", 1)).alias("_nt"),
        F.count(F.when(F.col("stage") == "holdout", 1)).alias("_nh"),
    )
    # Rounded to 9 places so the last bits of a float sum, which depend on summation order,
    # cannot move a value across a coarser rounding.
    out = stats.filter((F.col("_nt") > 0) & (F.col("_nh") > 0)).drop("_nt", "_nh")
    return out.select("member", *[F.round(c, 9).alias(c) for c in ("test_mean", "test_std", "holdout_mean", "holdout_std")])


def cumulative_count(rows: DataFrame, group_cols: list[str], value_col: str = "pred", tie_col: str = "uid") -> DataFrame:
    """Sorted values against their 1-based positions per group, ordered by value then ``tie_col``."""
    bucketed = quantile_bucket(rows, group_cols, value_col, 64, "_bucket")
    ranked = positions(bucketed, group_cols, "_bucket", [value_col, tie_col], "_pos")
    return ranked.withColumn("position", F.col("_pos") + 1).drop("_pos", "_bucket")
