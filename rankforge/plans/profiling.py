"""Profiling and auditing jobs over the raw feature tables.

Each ``*_job(spark, base)`` reads the tables of the folder ``base`` and returns a DataFrame.
The ``*_SQL`` constants state the same results in plain SQL over tables named like the inputs;
the tests run them on DuckDB as an independent check.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.operators import audit, profile
from rankforge.operators.clean import clean_rows, distinct_rows, quarantined_rows
from rankforge.operators.predictions import with_labels
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir
from rankforge.sources.tables import catalog_typed_scan, missing_catalog_features

# Distinct rows of both feature tables in long form: split, uid, feature, value.
_LONG = """
both_splits AS (
  SELECT 'train' AS split, * FROM (SELECT DISTINCT * FROM train_features)
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM (SELECT DISTINCT * FROM test_features)
), long AS (
  SELECT * FROM both_splits UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (split, uid))))
  WHERE feature IN (SELECT feature FROM feature_catalog)
), rates AS (
  SELECT split, feature,
         CAST(sum(CASE WHEN value IS NULL OR isnan(value) OR value IN (-1, -2) THEN 1 ELSE 0 END) AS BIGINT) AS missing,
         CAST(count(*) AS BIGINT) AS rows
  FROM long GROUP BY split, feature
)"""

MISSING_RATE_SQL = f"""
WITH {_LONG}
SELECT split, feature, missing, rows, CAST(missing AS DOUBLE) / rows AS rate FROM rates
"""

MISSING_PROFILE_SQL = f"""
WITH {_LONG}
SELECT c.feature, c.type,
       max(CASE WHEN r.split = 'train' THEN CAST(r.missing AS DOUBLE) / r.rows END) AS train_missing_rate,
       max(CASE WHEN r.split = 'test' THEN CAST(r.missing AS DOUBLE) / r.rows END) AS test_missing_rate
FROM feature_catalog c LEFT JOIN rates r USING (feature)
GROUP BY c.feature, c.type
"""

MISSING_RATE_HISTOGRAM_SQL = f"""
WITH {_LONG}
SELECT missing, CAST(missing AS DOUBLE) / any_value(rows) AS rate, CAST(count(*) AS BIGINT) AS features
FROM rates WHERE split = 'train' GROUP BY missing
"""

MISSING_RATE_CURVE_SQL = f"""
WITH {_LONG}, typed AS (
  SELECT r.split, c.type, r.missing, r.rows FROM rates r JOIN feature_catalog c USING (feature)
), grid AS (
  SELECT DISTINCT split, type, k FROM typed, range(100) AS g(k)
)
SELECT g.split, g.type, g.k / 100 AS t,
       (SELECT CAST(count(*) AS BIGINT) FROM typed x
        WHERE x.split = g.split AND x.type = g.type AND x.missing * 100 <= g.k * x.rows) AS features
FROM grid g
"""

ROW_MISSING_RATE_SQL = """
WITH rows_ AS (
  SELECT row_number() OVER () AS rid, * FROM (SELECT DISTINCT * FROM train_features)
), long AS (
  SELECT * FROM rows_ UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rid, uid))))
  WHERE feature IN (SELECT feature FROM feature_catalog)
)
SELECT uid, CAST(sum(CASE WHEN value IS NULL OR isnan(value) OR value IN (-1, -2) THEN 1 ELSE 0 END) AS BIGINT) AS missing,
       sum(CASE WHEN value IS NULL OR isnan(value) OR value IN (-1, -2) THEN 1 ELSE 0 END) / (SELECT count(*) FROM feature_catalog) AS rate
FROM long GROUP BY rid, uid
"""

FEATURE_TYPE_COUNTS_SQL = """
SELECT type, CAST(sum(n) AS BIGINT) AS features
FROM (SELECT type, count(*) AS n FROM feature_catalog GROUP BY type UNION ALL SELECT 'numeric', 1)
GROUP BY type
"""

CLASS_BALANCE_SQL = """
SELECT CAST(sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) AS BIGINT) AS positives,
       CAST(sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS BIGINT) AS negatives,
       CASE WHEN sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) > 0
            THEN CAST(sum(CASE WHEN y = 0 THEN 1 ELSE 0 END) AS DOUBLE) / sum(CASE WHEN y = 1 THEN 1 ELSE 0 END) END AS ratio
FROM (SELECT DISTINCT uid, y FROM train_labels)
"""

BELOW_SENTINEL_ROWS_SQL = """
WITH both_splits AS (
  SELECT 'train' AS split, * FROM (SELECT DISTINCT * FROM train_features)
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM (SELECT DISTINCT * FROM test_features)
), rows_ AS (SELECT row_number() OVER () AS rid, * FROM both_splits
), long AS (
  SELECT * FROM rows_ UNPIVOT INCLUDE NULLS (value FOR feature IN (COLUMNS(* EXCLUDE (rid, split, uid))))
  WHERE feature IN (SELECT feature FROM feature_catalog)
)
SELECT split, uid, CAST(sum(CASE WHEN value < -2 THEN 1 ELSE 0 END) AS BIGINT) AS n_values
FROM long GROUP BY rid, split, uid HAVING sum(CASE WHEN value < -2 THEN 1 ELSE 0 END) > 0
"""

BELOW_SENTINEL_BY_FEATURE_SQL = f"""
WITH {_LONG}
SELECT split, feature, CAST(count(*) AS BIGINT) AS "values", min(value) AS min_value
FROM long WHERE value < -2 GROUP BY split, feature
"""

CATEGORY_LEVELS_SQL = f"""
WITH {_LONG}
SELECT l.feature, CAST(l.value AS INTEGER) AS level,
       CAST(sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) AS BIGINT) AS train_rows,
       CAST(sum(CASE WHEN split = 'test' THEN 1 ELSE 0 END) AS BIGINT) AS test_rows,
       sum(CASE WHEN split = 'train' THEN 1 ELSE 0 END) = 0 AS test_only
FROM long l JOIN feature_catalog c ON c.feature = l.feature AND c.type = 'category'
WHERE l.value IS NOT NULL AND l.value NOT IN (-1, -2)
GROUP BY l.feature, CAST(l.value AS INTEGER)
"""

CATALOG_TYPED_SCAN_SQL = "SELECT * FROM train_features"

LABEL_ORPHANS_SQL = """
SELECT uid, 'orphan_label' AS kind, y FROM (SELECT DISTINCT uid, y FROM train_labels)
WHERE uid NOT IN (SELECT uid FROM train_features)
UNION ALL
SELECT uid, 'unlabelled' AS kind, CAST(NULL AS INTEGER) AS y FROM (SELECT DISTINCT uid FROM train_features)
WHERE uid NOT IN (SELECT uid FROM train_labels)
"""


def missing_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Share of missing values per split and catalog feature over distinct rows."""
    t = Inputs(spark, base)
    return profile.missing_rate(t.train, t.test, t.features)


def missing_profile_job(spark: SparkSession, base: str) -> DataFrame:
    """Catalog with train and test missing rates."""
    t = Inputs(spark, base)
    return profile.missing_profile(profile.missing_rate(t.train, t.test, t.features), t.catalog)


def missing_rate_histogram_job(spark: SparkSession, base: str) -> DataFrame:
    """Number of features sharing each train missing count."""
    t = Inputs(spark, base)
    rates = profile.missing_counts(distinct_rows(t.train), t.features, [])
    return profile.missing_rate_histogram(rates)


def missing_rate_curve_job(spark: SparkSession, base: str) -> DataFrame:
    """Features with missing rate at most t = 0.00 .. 0.99, per split and type."""
    t = Inputs(spark, base)
    return profile.missing_rate_curve(profile.missing_rate(t.train, t.test, t.features), t.catalog)


def row_missing_rate_job(spark: SparkSession, base: str) -> DataFrame:
    """Missing catalog features per distinct train row."""
    t = Inputs(spark, base)
    return profile.row_missing_rate(t.train, t.features)


def feature_type_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Features per type, uid counted as numeric."""
    return profile.feature_type_counts(Inputs(spark, base).catalog)


def class_balance_job(spark: SparkSession, base: str) -> DataFrame:
    """Positive and negative labels and their ratio."""
    return profile.class_balance(Inputs(spark, base).labels)


def below_sentinel_rows_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct rows holding real values below -2."""
    t = Inputs(spark, base)
    return profile.below_sentinel_rows(profile.splits_union(t.train, t.test, t.features), t.features)


def below_sentinel_by_feature_job(spark: SparkSession, base: str) -> DataFrame:
    """Per split and feature, the count and minimum of values below -2."""
    t = Inputs(spark, base)
    return profile.below_sentinel_by_feature(profile.splits_union(t.train, t.test, t.features), t.features)


def category_levels_job(spark: SparkSession, base: str) -> DataFrame:
    """Levels of each category with train and test row counts."""
    t = Inputs(spark, base)
    return profile.category_levels(profile.splits_union(t.train, t.test, t.categories), t.categories)


def approx_feature_quantiles_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles of each numeric feature's non-missing train values."""
    t = Inputs(spark, base)
    return profile.approx_feature_quantiles(t.train, t.numerics)


def approx_level_counts_job(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of levels per category over both tables."""
    t = Inputs(spark, base)
    return profile.approx_level_counts(profile.splits_union(t.train, t.test, t.categories), t.categories)


def catalog_typed_scan_job(spark: SparkSession, base: str) -> DataFrame:
    """The train table with the catalog's types, in catalog order."""
    t = Inputs(spark, base)
    return catalog_typed_scan(t.train, t.entries)


def label_orphans_job(spark: SparkSession, base: str) -> DataFrame:
    """Labels without a train row and train rows without a label."""
    t = Inputs(spark, base)
    return audit.label_orphans(t.train, t.labels)


def duplicate_uid_audit_job(spark: SparkSession, base: str) -> DataFrame:
    """uids occurring in more than one row of a feature table, and how their copies differ."""
    t = Inputs(spark, base)
    return audit.duplicate_uid_audit("train_features", t.train).unionByName(
        audit.duplicate_uid_audit("test_features", t.test)
    )


def validate_feature_tables(spark: SparkSession, base: str, out: str, strict: bool = True) -> DataFrame:
    """Report every problem row or column, write the rows of conflicting uids to
    ``out/quarantine`` and the report to ``out/problems``. With ``strict`` a catalog feature
    missing from a table raises ``ValueError`` after the report is written."""
    t = Inputs(spark, base)
    report = audit.validate_feature_tables(spark, t.train, t.test, t.labels, t.entries)
    report.write.mode("errorifexists").parquet(f"{out}/problems")
    for name, df in (("train_features", t.train), ("test_features", t.test)):
        quarantined_rows(df).withColumn("table_name", F.lit(name)).write.mode("errorifexists").parquet(
            f"{out}/quarantine/{name}"
        )
    missing = {n: missing_catalog_features(df, t.entries) for n, df in (("train_features", t.train), ("test_features", t.test))}
    if strict and any(missing.values()):
        raise ValueError(f"catalog features missing from the feature tables: {missing}")
    return spark.read.parquet(f"{out}/problems")


def validate_feature_tables_job(spark: SparkSession, base: str) -> DataFrame:
    """Every problem of the raw tables, with quarantined rows written aside."""
    return validate_feature_tables(spark, base, work_dir(spark, "validate"))


_PRESENT = "value IS NOT NULL AND CAST(value AS VARCHAR) <> 'nan' AND value NOT IN (-1, -2)"

SINGLE_FEATURE_AUC_SQL = f"""
WITH {_LONG}, once AS (SELECT uid FROM (SELECT DISTINCT * FROM train_features) GROUP BY uid HAVING count(*) = 1),
tied AS (
  SELECT feature, value, sum(y) AS pos, sum(1 - y) AS neg
  FROM long JOIN once USING (uid) JOIN (SELECT DISTINCT uid, y FROM train_labels) USING (uid)
  WHERE split = 'train' AND {_PRESENT} GROUP BY feature, value
), running AS (SELECT *, sum(neg) OVER (PARTITION BY feature ORDER BY value) AS neg_le FROM tied)
SELECT c.feature, CAST(coalesce(sum(pos), 0) AS BIGINT) AS positives, CAST(coalesce(sum(neg), 0) AS BIGINT) AS negatives,
       CASE WHEN sum(pos) > 0 AND sum(neg) > 0 THEN CAST(sum(pos * (2 * neg_le - neg)) AS DOUBLE) / (2.0 * sum(pos) * sum(neg)) END AS auc
FROM feature_catalog c LEFT JOIN running r USING (feature) WHERE c.type = 'numeric' GROUP BY c.feature
"""

FEATURE_DRIFT_SQL = f"""
WITH {_LONG}, counts AS (
  SELECT feature, value, count(*) FILTER (split = 'train') AS a, count(*) FILTER (split = 'test') AS b
  FROM long WHERE {_PRESENT} GROUP BY feature, value
), gaps AS (SELECT *, a / sum(a) OVER (PARTITION BY feature) - b / sum(b) OVER (PARTITION BY feature) AS gap FROM counts),
running AS (SELECT *, sum(gap) OVER (PARTITION BY feature ORDER BY value) AS run FROM gaps)
SELECT c.feature, c.type, CAST(coalesce(sum(a), 0) AS BIGINT) AS train_values, CAST(coalesce(sum(b), 0) AS BIGINT) AS test_values,
       CASE WHEN sum(a) > 0 AND sum(b) > 0 THEN CASE WHEN c.type = 'numeric' THEN max(abs(run)) ELSE sum(abs(gap)) / 2 END END AS distance
FROM feature_catalog c LEFT JOIN running r USING (feature) GROUP BY c.feature, c.type
"""


def single_feature_auc_job(spark: SparkSession, base: str) -> DataFrame:
    """How well each numeric feature alone ranks the labelled train rows."""
    t = Inputs(spark, base)
    return profile.single_feature_auc(with_labels(clean_rows(t.train), t.labels), t.numerics)


def feature_drift_job(spark: SparkSession, base: str) -> DataFrame:
    """How far each feature's distribution differs between train and test rows."""
    t = Inputs(spark, base)
    return profile.feature_drift(profile.splits_union(t.train, t.test, t.features), t.catalog, t.features)
