"""Profiles of the raw feature tables: missingness, sentinels, levels and quantiles.

Per-column statistics are taken with one wide aggregation per table (one pass, one partial row per
task) and then unpivoted, so the data is read once whatever the number of columns.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankforge.functions.missing import is_below_markers, is_missing, null_if_missing, MISSING_MARKERS
from rankforge.operators.clean import distinct_rows, to_long
from rankforge.operators.metrics import grouped_auc
from rankforge.operators.ranking import quantile_bucket, running_sum
from rankforge.sources.tables import CATEGORY, KEY, NUMERIC

DECILES = [round(q / 10, 1) for q in range(1, 10)]


def splits_union(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    """Distinct rows of both tables, typed as doubles, with a ``split`` column."""
    def typed(df, name):
        return distinct_rows(df).select(F.lit(name).alias("split"), F.col(KEY), *[F.col(f) for f in features])
    return typed(train, "train").unionByName(typed(test, "test"))


def missing_counts(rows: DataFrame, features: list[str], group_cols: list[str]) -> DataFrame:
    """``(*group_cols, feature, missing, rows, rate)``.

    The rows are unpivoted inside the scan stage and aggregated map-side, so only one partial
    row per task, group and feature is shuffled; a small expression also keeps the stage within
    whole-stage code generation, which a 100-column aggregate would exceed.
    """
    long = to_long(rows, features, "double", keep=list(group_cols))
    return long.groupBy(*group_cols, "feature").agg(
        F.sum(is_missing("value").cast("long")).alias("missing"), F.count(F.lit(1)).alias("rows")
    ).select(*group_cols, "feature", "missing", "rows", (F.col("missing") / F.col("rows")).alias("rate"))


def missing_rate(train: DataFrame, test: DataFrame, features: list[str]) -> DataFrame:
    return missing_counts(splits_union(train, test, features), features, ["split"])


def missing_profile(rates: DataFrame, catalog: DataFrame) -> DataFrame:
    """Catalog joined to train and test missing rates."""
    pivoted = rates.groupBy("feature").agg(
        F.max(F.when(F.col("split") == "train", F.col("rate"))).alias("train_missing_rate"),
        F.max(F.when(F.col("split") == "test", F.col("rate"))).alias("test_missing_rate"),
    )
    return catalog.select("feature", "type").join(pivoted, "feature", "left")


def missing_rate_histogram(train_rates: DataFrame) -> DataFrame:
    """Number of features per distinct train missing count."""
    return train_rates.groupBy("missing").agg(
        F.first("rows").alias("_rows"), F.count(F.lit(1)).alias("features")
    ).select("missing", (F.col("missing") / F.col("_rows")).alias("rate"), "features")


def missing_rate_curve(rates: DataFrame, catalog: DataFrame, steps: int = 100) -> DataFrame:
    """Features with ``rate <= k / steps`` for k in 0..steps-1, per split and type.

    The comparison is done on integers (``steps * missing <= k * rows``), so no float rounding
    can move a feature across a threshold.
    """
    typed = rates.join(catalog.select("feature", "type"), "feature", "inner")
    k_min = F.expr(f"CAST((missing * {steps} + rows - 1) div rows AS INT)")
    first_k = typed.select("split", "type", k_min.alias("_k"))
    per_k = first_k.filter(F.col("_k") < steps).groupBy("split", "type", "_k").agg(F.count(F.lit(1)).alias("_n"))
    grid = typed.select("split", "type").distinct().withColumn("_k", F.explode(F.sequence(F.lit(0), F.lit(steps - 1))))
    filled = grid.join(per_k, ["split", "type", "_k"], "left").fillna(0, ["_n"])
    running = Window.partitionBy("split", "type").orderBy("_k").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return filled.select(
        "split", "type", (F.col("_k") / F.lit(float(steps))).alias("t"), F.sum("_n").over(running).cast("long").alias("features")
    )


def row_missing_rate(train: DataFrame, features: list[str]) -> DataFrame:
    """Per distinct train row: number of missing catalog features and its share."""
    missing = reduce(lambda a, b: a + b, [is_missing(f).cast("long") for f in features], F.lit(0).cast("long"))
    return distinct_rows(train).select(
        KEY, missing.alias("missing"), (missing / F.lit(float(len(features)))).alias("rate")
    )


def feature_type_counts(catalog: DataFrame) -> DataFrame:
    """Features per catalog type, with ``uid`` counted as numeric."""
    spark = catalog.sparkSession
    uid_row = spark.createDataFrame([(NUMERIC, 1)], "type string, _n int")
    per_type = catalog.groupBy("type").agg(F.count(F.lit(1)).cast("int").alias("_n"))
    return per_type.unionByName(uid_row).groupBy("type").agg(F.sum("_n").cast("long").alias("features"))


def class_balance(labels: DataFrame) -> DataFrame:
    d = labels.select("uid", "y").distinct()
    agg = d.agg(
        F.sum(F.when(F.col("y") == 1, 1).otherwise(0)).cast("long").alias("positives"),
        F.sum(F.when(F.col("y") == 0, 1).otherwise(0)).cast("long").alias("negatives"),
    )
    return agg.select(
        "positives", "negatives", F.when(F.col("positives") > 0, F.col("negatives") / F.col("positives")).alias("ratio")
    )


def below_sentinel_rows(rows: DataFrame, features: list[str]) -> DataFrame:
    """Rows (with ``split``) holding any real value below the missing markers."""
    n = reduce(lambda a, b: a + b, [is_below_markers(f).cast("long") for f in features], F.lit(0).cast("long"))
    return rows.select("split", KEY, n.alias("n_values")).filter(F.col("n_values") > 0)


def below_sentinel_by_feature(rows: DataFrame, features: list[str]) -> DataFrame:
    """Per split and feature: count and minimum of values below the markers."""
    aggs = []
    for f in features:
        below = is_below_markers(f)
        aggs.append(F.struct(F.sum(below.cast("long")).alias("n"), F.min(F.when(below, F.col(f).cast("double"))).alias("m")).alias(f))
    wide = rows.groupBy("split").agg(*aggs)
    long = wide.unpivot(["split"], features, "feature", "_s")
    return long.select("split", "feature", F.col("_s.n").alias("values"), F.col("_s.m").alias("min_value")).filter(
        F.col("values") > 0
    )


def category_levels(rows: DataFrame, categories: list[str]) -> DataFrame:
    """Per category feature and level: train and test row counts."""
    long = to_long(rows, categories, "int", keep=["split"])
    levels = long.filter(F.col("value").isNotNull() & ~F.col("value").isin(*MISSING_MARKERS))
    agg = levels.groupBy("feature", F.col("value").alias("level")).agg(
        F.sum(F.when(F.col("split") == "train", 1).otherwise(0)).cast("long").alias("train_rows"),
        F.sum(F.when(F.col("split") == "test", 1).otherwise(0)).cast("long").alias("test_rows"),
    )
    return agg.withColumn("test_only", F.col("train_rows") == 0)


def approx_feature_quantiles(train: DataFrame, numerics: list[str], quantiles=None, accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of non-missing values of each numeric feature (NULL when none).

    With the default accuracy the rank error is at most n / 10,000, inside the 1% target."""
    quantiles = quantiles or DECILES
    long = to_long(distinct_rows(train), numerics, "double")
    qs = long.groupBy("feature").agg(
        F.percentile_approx(null_if_missing("value"), quantiles, accuracy).alias("_qs")
    )
    pairs = F.array(*[F.struct(F.lit(q).alias("q"), F.try_element_at("_qs", F.lit(i + 1)).alias("value")) for i, q in enumerate(quantiles)])
    return qs.select("feature", F.inline(pairs))


def approx_level_counts(rows: DataFrame, categories: list[str], rsd: float = 0.01) -> DataFrame:
    """Approximate distinct levels per category feature over both splits (HyperLogLog++)."""
    long = to_long(rows, categories, "int", keep=["split"])
    levels = long.select("feature", F.when(~F.col("value").isin(*MISSING_MARKERS), F.col("value")).alias("level"))
    return levels.groupBy("feature").agg(F.approx_count_distinct("level", rsd).cast("long").alias("levels"))


def _present(rows: DataFrame, features: list[str], keep: list[str]) -> DataFrame:
    """Values of the features in long form, without missing ones."""
    long = to_long(rows, features, "double", keep=keep)
    return long.withColumn("value", null_if_missing("value")).filter(F.col("value").isNotNull())


def single_feature_auc(labelled: DataFrame, numerics: list[str]) -> DataFrame:
    """Exact AUC of each numeric feature against ``y``; features without values have no AUC."""
    aucs = grouped_auc(_present(labelled, numerics, ["y"]), ["feature"], "value", "y")
    names = labelled.sparkSession.createDataFrame([(f,) for f in numerics], "feature string")
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("positives", "negatives")]
    return names.join(aucs, "feature", "left").select("feature", *count, "auc")


def feature_drift(rows: DataFrame, catalog: DataFrame, features: list[str]) -> DataFrame:
    """Distance between each feature's distributions in train and test, from 0 to 1.

    Numeric features take the greatest gap between the two cumulative distributions, categories half
    the sum of the gaps between level shares. Gaps are summed as whole numbers, scaled by both row
    counts, so the result is exact and the order of a feature is spread over buckets.
    """
    def of(split: str):
        return F.sum(F.when(F.col("split") == split, 1).otherwise(0)).cast("decimal(38,0)")

    counts = _present(rows, features, ["split"]).groupBy("feature", "value").agg(of("train").alias("_a"), of("test").alias("_b"))
    totals = counts.groupBy("feature").agg(F.sum("_a").cast("long").alias("train_values"), F.sum("_b").cast("long").alias("test_values"))
    gap = (F.col("_a") * F.col("test_values") - F.col("_b") * F.col("train_values")).cast("decimal(38,0)")
    gaps = counts.join(F.broadcast(totals), "feature").withColumn("_gap", gap)  # one row for each feature
    run = running_sum(quantile_bucket(gaps, ["feature"], "value"), ["feature"], "_bucket", ["value"], "_gap", "_run")
    most = run.groupBy("feature").agg(F.max(F.abs("_run")).cast("double").alias("_most"), F.sum(F.abs("_gap")).cast("double").alias("_sum"))
    joined = catalog.select("feature", "type").join(totals, "feature", "left").join(most, "feature", "left")
    distance = F.when(F.col("type") == NUMERIC, F.col("_most")).otherwise(F.col("_sum") / 2)
    both = F.col("train_values").cast("double") * F.col("test_values")
    count = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("train_values", "test_values")]
    return joined.select("feature", "type", *count, F.when(both > 0, distance / both).alias("distance"))
