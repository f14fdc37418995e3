"""Feature preparation jobs: cleaning, encoding, imputation, scaling and the feature set."""

from __future__ import annotations

from dataclasses import replace

from pyspark.ml.feature import VectorAssembler, VectorSizeHint
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators import evidence
from rankforge.operators import features as feat
from rankforge.operators.audit import column_problems
from rankforge.operators.clean import clean_rows, quarantined_rows
from rankforge.operators.models import TREE_MISSING_FILL
from rankforge.operators.predictions import distinct_labels
from rankforge.operators.sampling import holdout_split
from rankforge.plans.inputs import Inputs
from rankforge.sources.paths import work_dir
from rankforge.sources.tables import KEY

_TRAIN_LONG = """
long AS (
  SELECT l.* FROM train_features UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (uid)))) l
  WHERE l.feature IN (SELECT feature FROM feature_catalog)
)"""

# Clean rows (distinct, uids with conflicting rows excluded) of both tables in long form.
_CLEAN_LONG = """
dtrain AS (SELECT DISTINCT * FROM train_features),
dtest AS (SELECT DISTINCT * FROM test_features),
clean AS (
  SELECT 'train' AS split, * FROM dtrain WHERE uid IN (SELECT uid FROM dtrain GROUP BY uid HAVING count(*) = 1)
  UNION ALL BY NAME
  SELECT 'test' AS split, * FROM dtest WHERE uid IN (SELECT uid FROM dtest GROUP BY uid HAVING count(*) = 1)
), clong AS (
  SELECT l.split, l.uid, l.feature, l.raw, c.type,
         CASE WHEN l.raw IS NULL OR isnan(l.raw) OR l.raw IN (-1, -2) THEN NULL ELSE l.raw END AS v
  FROM clean UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (split, uid)))) l
  JOIN feature_catalog c ON c.feature = l.feature
)"""

SENTINEL_TO_NULL_SQL = f"""
WITH {_TRAIN_LONG}
SELECT DISTINCT uid, feature, raw, CASE WHEN raw IS NULL OR isnan(raw) OR raw IN (-1, -2) THEN NULL ELSE raw END AS value
FROM long
"""

SELECT_BY_TYPE_SQL = f"""
WITH {_TRAIN_LONG}
SELECT l.uid, l.feature, l.raw AS value, CAST(count(*) AS BIGINT) AS copies
FROM long l JOIN feature_catalog c ON c.feature = l.feature AND c.type = 'numeric'
GROUP BY l.uid, l.feature, l.raw
"""

FILL_CATEGORY_MISSING_SQL = f"""
WITH {_TRAIN_LONG}
SELECT l.uid, l.feature, CASE WHEN l.raw IS NULL OR l.raw IN (-1, -2) THEN -1 ELSE CAST(l.raw AS INTEGER) END AS value,
       CAST(count(*) AS BIGINT) AS copies
FROM long l JOIN feature_catalog c ON c.feature = l.feature AND c.type = 'category'
GROUP BY 1, 2, 3
"""

DROP_SPARSE_FEATURES_SQL = """
WITH d AS (SELECT DISTINCT * FROM train_features),
long AS (SELECT l.* FROM d UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (uid)))) l),
rates AS (
  SELECT feature, avg(CASE WHEN raw IS NULL OR isnan(raw) OR raw IN (-1, -2) THEN 1.0 ELSE 0.0 END) AS rate FROM long GROUP BY feature
)
SELECT c.feature, c.type, r.rate AS train_missing_rate FROM rates r JOIN feature_catalog c USING (feature) WHERE r.rate >= 1.0
"""

IMPUTE_MEAN_SQL = f"""
WITH {_CLEAN_LONG}, means AS (SELECT split, feature, avg(v) AS m FROM clong WHERE type = 'numeric' GROUP BY split, feature)
SELECT l.split, l.uid, l.feature, coalesce(l.v, m.m) AS value
FROM clong l JOIN means m USING (split, feature) WHERE l.type = 'numeric'
"""

IMPUTE_MEDIAN_SQL = f"""
WITH {_CLEAN_LONG}, meds AS (SELECT split, feature, median(v) AS m FROM clong WHERE type = 'numeric' GROUP BY split, feature)
SELECT l.split, l.uid, l.feature, coalesce(l.v, m.m) AS value
FROM clong l JOIN meds m USING (split, feature) WHERE l.type = 'numeric'
"""

STANDARDIZE_FEATURES_SQL = f"""
WITH {_CLEAN_LONG}, means AS (SELECT split, feature, avg(v) AS m FROM clong WHERE type = 'numeric' GROUP BY split, feature),
filled AS (SELECT l.split, l.uid, l.feature, coalesce(l.v, m.m) AS value FROM clong l JOIN means m USING (split, feature) WHERE l.type = 'numeric'),
stats AS (SELECT split, feature, avg(value) AS m, stddev_pop(value) AS s FROM filled GROUP BY split, feature)
SELECT f.split, f.uid, f.feature,
       CASE WHEN f.value IS NULL THEN NULL WHEN s.s = 0 THEN 0.0 ELSE (f.value - s.m) / s.s END AS z
FROM filled f JOIN stats s USING (split, feature)
"""

ONE_HOT_JOINT_SQL = f"""
WITH {_CLEAN_LONG},
alld AS (
  SELECT * FROM (SELECT * FROM dtrain UNION ALL BY NAME SELECT * FROM dtest) a
  UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (uid))))
),
levels AS (
  SELECT DISTINCT a.feature, CAST(a.raw AS INTEGER) AS level FROM alld a JOIN feature_catalog c ON c.feature = a.feature AND c.type = 'category'
  WHERE a.raw IS NOT NULL AND a.raw NOT IN (-1, -2)
)
SELECT l.split, l.uid, l.feature || '_' || CAST(v.level AS VARCHAR) AS indicator,
       CASE WHEN l.raw IS NOT NULL AND CAST(l.raw AS INTEGER) = v.level THEN 1 ELSE 0 END AS value
FROM clong l JOIN levels v ON v.feature = l.feature
"""

ONE_HOT_TRAIN_LEVELS_SQL = f"""
WITH {_CLEAN_LONG},
trd AS (SELECT * FROM dtrain UNPIVOT INCLUDE NULLS (raw FOR feature IN (COLUMNS(* EXCLUDE (uid))))),
levels AS (
  SELECT DISTINCT a.feature, CAST(a.raw AS INTEGER) AS level FROM trd a JOIN feature_catalog c ON c.feature = a.feature AND c.type = 'category'
  WHERE a.raw IS NOT NULL AND a.raw <> -1
)
SELECT l.split, l.uid, l.feature || '_' || CAST(v.level AS VARCHAR) AS indicator,
       CASE WHEN l.raw IS NOT NULL AND CAST(l.raw AS INTEGER) = v.level THEN 1 ELSE 0 END AS value
FROM clong l JOIN levels v ON v.feature = l.feature
"""

LABEL_JOIN_SQL = """
SELECT t.*, l.y FROM (SELECT DISTINCT * FROM train_features) t JOIN (SELECT DISTINCT uid, y FROM train_labels) l USING (uid)
"""

UNION_SPLITS_SQL = """
SELECT t.*, 'train' AS split, l.y FROM (SELECT DISTINCT * FROM train_features) t JOIN (SELECT DISTINCT uid, y FROM train_labels) l USING (uid)
UNION ALL
SELECT t.*, 'test' AS split, -100 AS y FROM (SELECT DISTINCT * FROM test_features) t
"""


def _clean_split_frame(t: Inputs, features: list[str]) -> DataFrame:
    return feat.clean_splits(t.train, t.test, features)


def sentinel_to_null_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct (uid, feature, raw) of the train table with missing markers turned into NULL."""
    t = Inputs(spark, base)
    return feat.sentinel_to_null(t.train, t.features)


def select_by_type_job(spark: SparkSession, base: str, type_: str = "numeric") -> DataFrame:
    """uid with the features of one catalog type, in long form with copy counts."""
    t = Inputs(spark, base)
    return feat.select_by_type(t.train, t.entries, type_)


def fill_category_missing_job(spark: SparkSession, base: str) -> DataFrame:
    """Category features with a missing value turned into its own level, -1."""
    t = Inputs(spark, base)
    return feat.fill_category_missing(t.train, t.categories)


def drop_sparse_features_job(spark: SparkSession, base: str, threshold: float = 1.0, scope: str | None = None) -> DataFrame:
    """Features whose train missing rate reaches the threshold."""
    t = Inputs(spark, base)
    return feat.drop_sparse_features(t.train, t.entries, threshold, scope)


def _long_filled(frame: DataFrame, features: list[str]) -> DataFrame:
    return frame.unpivot(["split", KEY], features, "feature", "value")


def impute_mean_job(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features with missing values filled by the mean of the same split."""
    t = Inputs(spark, base)
    rows = _clean_split_frame(t, t.numerics)
    return _long_filled(feat.impute_mean_wide(rows, t.numerics), t.numerics)


def impute_median_job(spark: SparkSession, base: str) -> DataFrame:
    """Numeric features with missing values filled by the exact median of the same split."""
    t = Inputs(spark, base)
    return feat.impute_median_long(_clean_split_frame(t, t.numerics), t.numerics)


def impute_median_approx_job(spark: SparkSession, base: str) -> DataFrame:
    """As the exact median fill, with an approximate median (rank error below 1%)."""
    t = Inputs(spark, base)
    return feat.impute_median_long(_clean_split_frame(t, t.numerics), t.numerics, approx=True)


def standardize_features_job(spark: SparkSession, base: str) -> DataFrame:
    """Mean-filled numeric features z-scored with their split's mean and population std."""
    t = Inputs(spark, base)
    filled = feat.impute_mean_wide(_clean_split_frame(t, t.numerics), t.numerics)
    z = feat.standardize_wide(filled, t.numerics)
    return _long_filled(z, t.numerics).withColumnRenamed("value", "z")


def one_hot_joint_job(spark: SparkSession, base: str) -> DataFrame:
    """Indicators of category levels taken from train and test together."""
    t = Inputs(spark, base)
    return feat.one_hot_joint(t.train, t.test, t.categories)


def one_hot_train_levels_job(spark: SparkSession, base: str) -> DataFrame:
    """Indicators of category levels seen in train, without -1."""
    t = Inputs(spark, base)
    return feat.one_hot_train_levels(t.train, t.test, t.categories)


def assemble_features_job(spark: SparkSession, base: str) -> DataFrame:
    """One mean-filled feature array per clean row of each split, in catalog order."""
    t = Inputs(spark, base)
    return feat.assemble_features(_clean_split_frame(t, t.features), t.features)


def label_join_job(spark: SparkSession, base: str) -> DataFrame:
    """Distinct train rows with their label; unlabelled rows drop out."""
    t = Inputs(spark, base)
    return feat.label_join(t.train, t.labels, [c for c in t.train.columns if c != KEY])


def union_splits_job(spark: SparkSession, base: str) -> DataFrame:
    """Labelled train rows and test rows (label -100) stacked with a split marker."""
    t = Inputs(spark, base)
    return feat.union_splits(t.train, t.test, t.labels, [c for c in t.train.columns if c != KEY])


def _vector(rows: DataFrame, values: str, size: int, out: str, fill: float | None = None) -> DataFrame:
    """``rows`` with the array ``values`` as the vector ``out`` (sparse where that is smaller). An array
    with gaps needs a ``fill`` for them."""
    dense = array_to_vector(values if fill is None else F.transform(values, lambda v: F.coalesce(v, F.lit(fill))))
    sized = VectorSizeHint(inputCol="_dense", size=size, handleInvalid="optimistic").transform(rows.withColumn("_dense", dense))
    return VectorAssembler(inputCols=["_dense"], outputCol=out, handleInvalid="keep").transform(sized).drop("_dense")


def write_feature_set(fs: feat.FeatureSet, out: str) -> feat.FeatureSet:
    """Write the rows of ``fs`` under ``out/rows``, partitioned by variant and split, and the list
    of dropped features; returns the feature set that reads the written rows.

    The mean-filled variant is derived from the written raw one, so cleaning, joins and shuffles
    run once. Each value is stored once; the vectors that models read are made from it when a fit
    asks for them: ``features`` (raw: missing as a value below every real one) and, for nonan,
    ``features_z`` (standardised within the split)."""
    spark, size = fs.raw.sparkSession, len(fs.columns)
    raw_path, nonan_path = f"{out}/rows/variant=raw", f"{out}/rows/variant=nonan"
    fs.raw.write.partitionBy("split").parquet(raw_path)
    raw = spark.read.parquet(raw_path)
    stats = feat.split_statistics(raw)
    feat.fill_gaps(raw, stats).write.partitionBy("split").parquet(nonan_path)
    spark.createDataFrame(fs.dropped, "feature string, type string, train_missing_rate double").write.parquet(f"{out}/dropped")
    filled = _vector(feat.scale_filled(spark.read.parquet(nonan_path), stats), "dense", size, "features")
    nonan = _vector(filled, "z", size, "features_z").drop("dense", "z")
    return replace(fs, raw=_vector(raw, "values", size, "features", TREE_MISSING_FILL), nonan=nonan)


def prepared_feature_set(spark: SparkSession, t: Inputs, recipe: str, out: str | None = None) -> feat.FeatureSet:
    """Build and write the feature set of ``recipe``; model jobs read the written copy, so their
    many fits never repeat the cleaning and encoding."""
    return write_feature_set(feat.build_feature_set(t.train, t.test, t.labels, t.entries, recipe), out or work_dir(spark, f"features-{recipe}"))


def build_feature_set_job(spark: SparkSession, base: str, recipe: str = "feat3") -> DataFrame:
    """The cleaned, encoded and split feature set, written by variant and split and returned in
    long form (variant, split, uid, column, value, y). Rows of uids with conflicting rows go to
    ``quarantined`` beside it, and columns that differ from the catalog to ``column_problems``."""
    t = Inputs(spark, base)
    out = work_dir(spark, f"features-{recipe}")
    fs = prepared_feature_set(spark, t, recipe, out)
    tables = {"train_features": t.train, "test_features": t.test}
    for name, table in tables.items():
        quarantined_rows(table).write.parquet(f"{out}/quarantined/{name}")
    column_problems(spark, tables, t.entries).write.parquet(f"{out}/column_problems")
    return feat.feature_set_long(fs)


WOE_FEATURE_SET_SQL = f"""
WITH {_CLEAN_LONG},
ordered AS (
  SELECT uid, y, row_number() OVER (ORDER BY md5('2016:' || CAST(uid AS VARCHAR)), uid) - 1 AS pos, count(*) OVER () AS n
  FROM (SELECT DISTINCT uid, y FROM train_labels) WHERE uid IN (SELECT uid FROM clean WHERE split = 'train')
), rows_ AS (
  SELECT CASE WHEN c.split = 'test' THEN 'test' WHEN o.pos < floor(0.9 * o.n) THEN 'train' ELSE 'train_valid' END AS part, c.*, o.y
  FROM clong c LEFT JOIN ordered o ON c.split = 'train' AND c.uid = o.uid WHERE c.split = 'test' OR o.uid IS NOT NULL
), fit AS (SELECT feature, v FROM rows_ WHERE part = 'train' AND type = 'numeric' AND v IS NOT NULL),
m AS (SELECT feature, count(*) AS m FROM fit GROUP BY feature),
below AS (
  SELECT d.feature, d.v, count(f.v) AS c FROM (SELECT DISTINCT feature, v FROM rows_ WHERE type = 'numeric' AND v IS NOT NULL) d
  LEFT JOIN fit f ON f.feature = d.feature AND f.v < d.v GROUP BY d.feature, d.v
), binned AS (
  SELECT r.part, r.uid, r.feature, r.y,
         CASE WHEN r.v IS NULL THEN -1 WHEN r.type = 'category' THEN CAST(r.v AS BIGINT) ELSE coalesce(least(9, 10 * b.c // m.m), 0) END AS bin
  FROM rows_ r LEFT JOIN below b ON r.type = 'numeric' AND b.feature = r.feature AND b.v = r.v LEFT JOIN m ON m.feature = r.feature
), totals AS (SELECT sum(y) AS p1, sum(1 - y) AS n0 FROM ordered WHERE pos < floor(0.9 * n)),
woe AS (
  SELECT feature, bin, round(ln((sum(y) + 0.5) / any_value(p1)) - ln((sum(1 - y) + 0.5) / any_value(n0)), 12) AS woe
  FROM binned, totals WHERE part = 'train' GROUP BY feature, bin
)
SELECT b.part AS split, b.uid, b.feature, coalesce(w.woe, 0) AS woe FROM binned b LEFT JOIN woe w USING (feature, bin)
"""


def woe_feature_set_job(spark: SparkSession, base: str) -> DataFrame:
    """Every feature as the weight of evidence of its value, learned from the train split alone.

    Written by split to ``features``, with the weight of each bin in ``weights`` and the bounds of
    the bins of numbers in ``bounds`` beside it, so that later rows can be encoded alike.
    """
    t, out = Inputs(spark, base), work_dir(spark, "woe")
    train, test = (clean_rows(table.select(KEY, *t.features)) for table in (t.train, t.test))
    parts = holdout_split(train.select(KEY).join(distinct_labels(t.labels), KEY))
    train = train.join(parts, KEY).checkpoint()  # read for the bounds and the bins
    bounds = evidence.bin_bounds(train.where("split = 'train'"), t.numerics)
    spark.createDataFrame(list(bounds.items()), "feature string, above array<double>").coalesce(1).write.parquet(f"{out}/bounds")
    rows = train.unionByName(test.withColumn("split", F.lit("test")), allowMissingColumns=True)
    bins = rows.select("split", F.col(KEY).cast("long").alias(KEY), "y", *evidence.bin_columns(t.entries, bounds))
    binned = bins.unpivot(["split", KEY, "y"], t.features, "feature", "bin")
    evidence.bin_weights(binned.where("split = 'train'")).write.parquet(f"{out}/weights")
    encoded = evidence.encode(binned, spark.read.parquet(f"{out}/weights")).select("split", KEY, "feature", "woe")
    encoded.write.partitionBy("split").parquet(f"{out}/features")
    return spark.read.schema(encoded.schema).parquet(f"{out}/features").select(encoded.columns)
