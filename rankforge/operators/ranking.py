"""Ranks and running sums that do not put a whole group on one task.

A window ``partitionBy(group).orderBy(x)`` sends every row of a group to one task, and one group
(a member, a repeat) can hold a third of all rows. Here the order is cut into buckets first: a
bucket is a non-decreasing function of the sort key, so all rows of a bucket come after all rows
of earlier buckets. Totals per bucket form a small table (groups x buckets rows) whose running sum
gives each bucket's offset; the window then runs within ``(group, bucket)``, a small slice of the
group. Buckets come either from a uniform hash (for seeded shuffles) or from approximate quantiles
of the sort key (for scores); either way they affect only balance, never the result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from rankforge.operators.joins import null_safe_join

DEFAULT_BUCKETS = 64
QUANTILE_ACCURACY = 10_000


def bounds_below(bounds_col: str, value_col: str, buckets: int) -> Column:
    """How many of the ascending bounds, fewer than ``buckets``, are below the value; 0 for NULL.

    A binary search, so that a row costs a few comparisons however many buckets there are."""
    bounds, value = F.col(bounds_col), F.col(value_col)
    steps = F.array(*[F.lit(1 << i) for i in reversed(range((buckets - 1).bit_length()))])
    return F.aggregate(steps, F.lit(0), lambda at, step: F.when(F.get(bounds, at + step - 1) < value, at + step).otherwise(at))


def quantile_bucket(
    df: DataFrame, group_cols: list[str], value_col: str, buckets: int = DEFAULT_BUCKETS, out: str = "_bucket"
) -> DataFrame:
    """Add ``out``: the number of approximate quantile bounds of the group below the value.

    Equal values always share a bucket, and the bucket never decreases as the value grows.
    With ``buckets`` 1 every row gets bucket 0 and no statistics are computed.
    """
    if buckets <= 1:
        return df.withColumn(out, F.lit(0))
    fractions = [i / buckets for i in range(1, buckets)]
    keys = list(group_cols) or ["_all"]
    if not group_cols:
        df = df.withColumn("_all", F.lit(0))
    bounds = df.groupBy(*keys).agg(F.percentile_approx(value_col, fractions, QUANTILE_ACCURACY).alias("_bounds"))
    joined = null_safe_join(df, bounds, keys)
    out_df = joined.withColumn(out, bounds_below("_bounds", value_col, buckets)).drop("_bounds")
    return out_df if group_cols else out_df.drop("_all")


def running_sum(
    df: DataFrame,
    group_cols: list[str],
    bucket_col: str,
    order_cols: list,
    value_col: str | None,
    out: str,
    total_out: str | None = None,
) -> DataFrame:
    """Inclusive running sum of ``value_col`` (or a running row count when it is None).

    Rows are ordered by ``bucket_col`` then ``order_cols`` within ``group_cols``; the bucket must
    be non-decreasing in that order. ``total_out`` optionally adds the group's total.
    """
    weight = F.lit(1).cast("long") if value_col is None else F.col(value_col)
    weighted = df.withColumn("_w", weight)
    per_bucket = weighted.groupBy(*group_cols, bucket_col).agg(F.sum("_w").alias("_bucket_total"))
    before = Window.partitionBy(*group_cols).orderBy(bucket_col).rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_bucket.withColumn("_offset", F.coalesce(F.sum("_bucket_total").over(before), F.lit(0)))
    keep = [*group_cols, bucket_col, "_offset"]
    if total_out:
        offsets = offsets.withColumn(total_out, F.sum("_bucket_total").over(Window.partitionBy(*group_cols)))
        keep.append(total_out)
    joined = null_safe_join(weighted, offsets.select(*keep), [*group_cols, bucket_col])
    within = (
        Window.partitionBy(*group_cols, bucket_col)
        .orderBy(*order_cols)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return joined.withColumn(out, F.col("_offset") + F.sum("_w").over(within)).drop("_w", "_offset")


def positions(
    df: DataFrame, group_cols: list[str], bucket_col: str, order_cols: list, out: str = "pos", total_out: str | None = None
) -> DataFrame:
    """0-based position of each row in its group, ordered by bucket then ``order_cols``.

    ``order_cols`` must make the order total within a group for positions to be repeatable.
    """
    ranked = running_sum(df, group_cols, bucket_col, order_cols, None, "_run", total_out)
    return ranked.withColumn(out, F.col("_run") - 1).drop("_run")


def kth_values(
    values: DataFrame,
    group_cols: list[str],
    value_col: str,
    targets: DataFrame,
    rank_col: str,
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Exact value at 0-based rank ``rank_col`` of ``targets`` within each group of ``values``.

    Only the buckets that hold a wanted rank are sorted, so the work beyond two aggregations is a
    sort of about 1/``buckets`` of each group. Returns ``group_cols``, ``rank_col``, ``value_col``.
    """
    b = quantile_bucket(values, group_cols, value_col, buckets, "_bucket")
    counts = b.groupBy(*group_cols, "_bucket").agg(F.count(F.lit(1)).alias("_n"))
    before = Window.partitionBy(*group_cols).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    spans = counts.withColumn("_lo", F.coalesce(F.sum("_n").over(before), F.lit(0))).withColumn(
        "_hi", F.col("_lo") + F.col("_n")
    )
    wanted = null_safe_join(spans, targets, group_cols).filter(
        (F.col(rank_col) >= F.col("_lo")) & (F.col(rank_col) < F.col("_hi"))
    )
    wanted_buckets = wanted.select(*group_cols, "_bucket", "_lo").distinct()
    slice_ = null_safe_join(b, wanted_buckets, [*group_cols, "_bucket"])
    w = Window.partitionBy(*group_cols, "_bucket").orderBy(value_col)
    ranked = slice_.withColumn("_rank", F.col("_lo") + F.row_number().over(w) - 1)
    picked = null_safe_join(
        ranked.select(*group_cols, "_bucket", "_rank", value_col),
        wanted.select(*group_cols, "_bucket", rank_col),
        [*group_cols, "_bucket"],
    ).filter(F.col("_rank") == F.col(rank_col))
    return picked.select(*group_cols, rank_col, value_col)


def exact_median(values: DataFrame, group_cols: list[str], value_col: str, out: str = "median") -> DataFrame:
    """Exact median per group; the mean of the two middle values when the count is even.

    ``values`` must hold only non-null values. Groups without values give no row.
    """
    n = values.groupBy(*group_cols).agg(F.count(F.lit(1)).alias("_count"))
    targets = n.select(
        *group_cols,
        F.explode(F.array_distinct(F.array(F.floor((F.col("_count") - 1) / 2), F.floor(F.col("_count") / 2)))).alias(
            "_k"
        ),
    ).withColumn("_k", F.col("_k").cast("long"))
    picked = kth_values(values, group_cols, value_col, targets, "_k")
    return picked.groupBy(*group_cols).agg(F.avg(value_col).alias(out))
