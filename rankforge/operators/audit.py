"""Checks of the raw tables against the catalog and against each other."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.operators.clean import conflicting_uids, distinct_rows
from rankforge.sources.tables import KEY

PROBLEM_SCHEMA = "kind string, table_name string, uid bigint, column string, count bigint"


def _problems(df: DataFrame, kind: str, table: str, uid=None, column=None, count=None) -> DataFrame:
    return df.select(
        F.lit(kind).alias("kind"),
        F.lit(table).alias("table_name"),
        (uid if uid is not None else F.lit(None)).cast("long").alias("uid"),
        (column if column is not None else F.lit(None)).cast("string").alias("column"),
        (count if count is not None else F.lit(None)).cast("long").alias("count"),
    )


def column_problems(spark, tables: dict[str, DataFrame], entries) -> DataFrame:
    """``missing_column`` and ``extra_column`` rows from the table schemas (no data is read)."""
    catalog = [f for f, _ in entries]
    rows = []
    for name, df in tables.items():
        cols = set(df.columns)
        rows += [("missing_column", name, None, f, None) for f in catalog if f not in cols]
        rows += [("extra_column", name, None, c, None) for c in df.columns if c != KEY and c not in set(catalog)]
    return spark.createDataFrame(rows, PROBLEM_SCHEMA)


def row_problems(name: str, df: DataFrame) -> DataFrame:
    """``repeated_row`` (count = copies) and ``conflicting_uid`` (count = distinct rows)."""
    cols = df.columns
    copies = df.groupBy(*cols).agg(F.count(F.lit(1)).alias("_copies")).filter(F.col("_copies") > 1)
    repeated = copies.groupBy(KEY).agg(F.sum("_copies").alias("_n"))
    conflicts = conflicting_uids(distinct_rows(df))
    return _problems(repeated, "repeated_row", name, F.col(KEY), count=F.col("_n")).unionByName(
        _problems(conflicts, "conflicting_uid", name, F.col(KEY), count=F.col("distinct_rows"))
    )


def label_orphans(train: DataFrame, labels: DataFrame) -> DataFrame:
    """``uid, kind, y``: labels without a train row (``orphan_label``) and train uids without a
    label (``unlabelled``)."""
    train_uids = train.select(KEY).distinct()
    lab = labels.select(KEY, "y").distinct()
    orphans = lab.join(train_uids, KEY, "left_anti").select(KEY, F.lit("orphan_label").alias("kind"), F.col("y").cast("int"))
    unlabelled = train_uids.join(lab.select(KEY), KEY, "left_anti").select(
        KEY, F.lit("unlabelled").alias("kind"), F.lit(None).cast("int").alias("y")
    )
    return orphans.unionByName(unlabelled)


def validate_feature_tables(spark, train: DataFrame, test: DataFrame, labels: DataFrame, entries) -> DataFrame:
    """Every problem of the raw tables, one row each (see :data:`PROBLEM_SCHEMA`)."""
    tables = {"train_features": train, "test_features": test}
    parts = [column_problems(spark, tables, entries)]
    parts += [row_problems(n, df) for n, df in tables.items()]
    train_uids = train.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    test_uids = test.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"))
    overlap_train = train_uids.join(test_uids.select(KEY), KEY, "left_semi")
    overlap_test = test_uids.join(train_uids.select(KEY), KEY, "left_semi")
    parts.append(_problems(overlap_train, "train_test_overlap", "train_features", F.col(KEY), count=F.col("_n")))
    parts.append(_problems(overlap_test, "train_test_overlap", "test_features", F.col(KEY), count=F.col("_n")))
    lab = labels.select(KEY, "y")
    lab_uids = lab.groupBy(KEY).agg(F.count(F.lit(1)).alias("_n"), F.countDistinct("y").alias("_ys"))
    unlabelled = train_uids.join(lab_uids.select(KEY), KEY, "left_anti")
    orphan = lab_uids.join(train_uids.select(KEY), KEY, "left_anti")
    parts.append(_problems(unlabelled, "unlabelled", "train_features", F.col(KEY), count=F.col("_n")))
    parts.append(_problems(orphan, "orphan_label", "train_labels", F.col(KEY), count=F.col("_n")))
    parts.append(
        _problems(lab_uids.filter(F.col("_ys") > 1), "conflicting_label", "train_labels", F.col(KEY), count=F.col("_ys"))
    )
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def duplicate_uid_audit(name: str, df: DataFrame) -> DataFrame:
    """Per uid occurring in two or more rows: copies, distinct rows (NULL equals NULL, NaN
    equals NaN) and the feature columns whose values differ among the copies, in table order."""
    features = [c for c in df.columns if c != KEY]
    copies = df.groupBy(KEY).agg(F.count(F.lit(1)).alias("copies")).filter(F.col("copies") > 1)
    d = distinct_rows(df).join(copies.select(KEY), KEY, "left_semi")
    aggs = [F.count(F.lit(1)).alias("distinct_rows")]
    for f in features:
        same = (F.count(f) == 0) | ((F.count(f) == F.count(F.lit(1))) & F.min(f).eqNullSafe(F.max(f)))
        aggs.append((~same).alias(f"_d_{f}"))
    per_uid = d.groupBy(KEY).agg(*aggs)
    differing = F.filter(F.array(*[F.when(F.col(f"_d_{f}"), F.lit(f)) for f in features]), lambda x: x.isNotNull())
    return per_uid.join(copies, KEY).select(
        F.lit(name).alias("table_name"), KEY, "copies", "distinct_rows", differing.alias("differing")
    )
