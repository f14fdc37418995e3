"""Feature preparation: projection, sparse-column dropping, category encoding, imputation,
standardisation, assembly, and the feature-set recipes that chain them.

Column statistics (missing rates, category levels, means) are aggregated in one pass and are
small - one value per column - so a ``fit`` step collects them and a lazy ``select`` applies them.
Per-split statistics are one row per split and are joined back by split (broadcast: the number of
splits is fixed by the recipe).
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, StructField, StructType

from rankforge.functions.missing import MISSING_MARKERS, null_if_missing
from rankforge.operators.clean import clean_rows, distinct_rows, to_long
from rankforge.operators.predictions import distinct_labels
from rankforge.operators.profile import missing_counts
from rankforge.operators.ranking import exact_median
from rankforge.operators.sampling import holdout_split
from rankforge.sources.tables import CATEGORY, KEY, NUMERIC, missing_catalog_features

# Largest number of one-hot indicators accepted; levels define output columns, so they are
# collected, and a category with more levels than this is not one-hot material.
MAX_INDICATORS = 20_000

#: Rows that a task encodes or fills at once.
BLOCK_ROWS = 1024

# Feature recipes: which features to drop by train missing rate, and how a missing category
# is encoded. ``scope`` limits the drop to one type.
RECIPES = {
    "feat0": {"threshold": 1.0, "scope": None, "missing_level": True},
    "feat1": {"threshold": 0.25, "scope": CATEGORY, "missing_level": False},
    "feat2": {"threshold": 0.1, "scope": None, "missing_level": False},
    "feat3": {"threshold": 1.0, "scope": None, "missing_level": False},
}

MISSING_LEVEL = -1


def select_by_type(train: DataFrame, entries, type_: str) -> DataFrame:
    """``uid, feature, value, copies`` per distinct (uid, feature, value) over features of one
    type; values unchanged, ``copies`` counts input rows."""
    features = [f for f, t in entries if t == type_]
    long = to_long(train, features, "double")
    return long.groupBy(KEY, "feature", "value").agg(F.count(F.lit(1)).alias("copies"))


def sentinel_to_null(train: DataFrame, features: list[str]) -> DataFrame:
    """``uid, feature, raw, value`` per distinct (uid, feature, raw); value is NULL where raw is
    missing (-1, -2, NULL, NaN)."""
    long = to_long(train, features, "double").withColumnRenamed("value", "raw").distinct()
    return long.select(KEY, "feature", "raw", null_if_missing("raw").alias("value"))


def drop_sparse_features(train: DataFrame, entries, threshold: float = 1.0, scope: str | None = None) -> DataFrame:
    """Catalog features (of ``scope``, if given) whose train missing rate is at least
    ``threshold``, over distinct train rows."""
    features = [f for f, t in entries if scope is None or t == scope]
    spark = train.sparkSession
    types = spark.createDataFrame([(f, t) for f, t in entries], "feature string, type string")
    rates = missing_counts(distinct_rows(train), features, [])
    return (
        rates.filter(F.col("rate") >= F.lit(float(threshold)))
        .join(F.broadcast(types), "feature")
        .select("feature", "type", F.col("rate").alias("train_missing_rate"))
    )


def fill_category_missing(train: DataFrame, categories: list[str]) -> DataFrame:
    """``uid, feature, value, copies``: -1, -2 and NULL become the level -1."""
    long = to_long(train, categories, "int")
    v = F.when(F.col("value").isNull() | F.col("value").isin(*MISSING_MARKERS), F.lit(MISSING_LEVEL)).otherwise(F.col("value"))
    return long.select(KEY, "feature", v.alias("value")).groupBy(KEY, "feature", "value").agg(
        F.count(F.lit(1)).alias("copies")
    )


# ---------------------------------------------------------------- levels and one-hot encoding


def collect_levels(rows: DataFrame, categories: list[str], exclude=(MISSING_MARKERS), keep_missing_level: bool = False):
    """``{feature: [levels ascending]}`` of non-null values not in ``exclude``. With
    ``keep_missing_level`` a feature with any missing value also gets the level -1."""
    if not categories:
        return {}
    long = to_long(rows, categories, "int", keep=[])
    vals = F.col("value")
    if keep_missing_level:
        vals = F.when(vals.isNull() | vals.isin(*MISSING_MARKERS), F.lit(MISSING_LEVEL)).otherwise(vals)
        levels = long.select("feature", vals.alias("level"))
    else:
        keep = vals.isNotNull()
        if exclude:
            keep = keep & ~vals.isin(*exclude)
        levels = long.filter(keep).select("feature", vals.alias("level"))
    found = levels.distinct().limit(MAX_INDICATORS + 1).collect()
    if len(found) > MAX_INDICATORS:
        raise ValueError(f"more than {MAX_INDICATORS} category levels; too many for one-hot encoding")
    out = {f: [] for f in categories}
    for r in found:
        out[r["feature"]].append(int(r["level"]))
    return {f: sorted(v) for f, v in out.items()}


def indicator_name(feature: str, level: int) -> str:
    return f"{feature}_{level}"


def indicator_columns(levels: dict, categories: list[str], missing_level: bool = False):
    """``(name, column)`` pairs: 1 where the row has that level, else 0. With ``missing_level``
    a missing value (-1, -2, NULL) counts as the level -1."""
    cols = []
    for f in categories:
        value = F.col(f)
        if missing_level:
            value = F.when(value.isNull() | value.isin(*MISSING_MARKERS), F.lit(MISSING_LEVEL)).otherwise(value)
        for level in levels.get(f, []):
            cols.append((indicator_name(f, level), F.coalesce((value == F.lit(level)).cast("int"), F.lit(0))))
    return cols


def one_hot_long(rows: DataFrame, levels: dict, categories: list[str]) -> DataFrame:
    """``split, uid, indicator, value`` from rows with ``split``, ``uid`` and category columns."""
    cols = indicator_columns(levels, categories)
    if not cols:
        return rows.select("split", KEY, F.lit(None).cast("string").alias("indicator"), F.lit(None).cast("int").alias("value")).limit(0)
    wide = rows.select("split", KEY, *[c.alias(n) for n, c in cols])
    return wide.unpivot(["split", KEY], [n for n, _ in cols], "indicator", "value")


def clean_splits(train: DataFrame, test: DataFrame, columns: list[str]) -> DataFrame:
    """Clean rows (distinct, conflicting uids excluded) of both tables with ``split``."""
    def one(df, name):
        return clean_rows(df).select(F.lit(name).alias("split"), KEY, *columns)
    return one(train, "train").unionByName(one(test, "test"))


def one_hot_joint(train: DataFrame, test: DataFrame, categories: list[str]) -> DataFrame:
    """Indicators of levels seen in either table (not -1, -2, NULL); missing gives all zeros."""
    levels = collect_levels(train.select(*categories).unionByName(test.select(*categories)), categories)
    return one_hot_long(clean_splits(train, test, categories), levels, categories)


def one_hot_train_levels(train: DataFrame, test: DataFrame, categories: list[str]) -> DataFrame:
    """Indicators of levels seen in train except -1 (-2 stays a level); -1, NULL and levels
    unseen in train give all zeros."""
    levels = collect_levels(train, categories, exclude=(MISSING_LEVEL,))
    return one_hot_long(clean_splits(train, test, categories), levels, categories)


# ---------------------------------------------------------------- imputation and scaling


def split_fill(rows: DataFrame, features: list[str], stats: dict, split_col: str = "split") -> DataFrame:
    """Replace each feature by ``coalesce(value, stat)`` where ``stats`` is a one-row-per-split
    frame with one column per feature."""
    renamed = stats.select(split_col, *[F.col(f).alias(f"_s_{f}") for f in features])
    joined = rows.join(F.broadcast(renamed), split_col, "left")
    out = joined.select(
        *[c for c in rows.columns if c not in features],
        *[F.coalesce(null_if_missing(f).cast("double"), F.col(f"_s_{f}")).alias(f) for f in features],
    )
    return out.select(*rows.columns)


def split_means(rows: DataFrame, features: list[str], split_col: str = "split") -> DataFrame:
    """One row per split with the mean of non-missing values of each feature."""
    return rows.groupBy(split_col).agg(*[F.avg(null_if_missing(f)).alias(f) for f in features])


def impute_mean_wide(rows: DataFrame, features: list[str], split_col: str = "split") -> DataFrame:
    """Fill missing values with the mean of the same split; a feature with no value in a split
    stays NULL."""
    return split_fill(rows, features, split_means(rows, features, split_col), split_col)


def impute_median_long(rows: DataFrame, features: list[str], approx: bool = False, accuracy: int = 10_000) -> DataFrame:
    """``split, uid, feature, value`` with missing values filled by the median of the same split
    (exact, with interpolation, or approximate)."""
    long = to_long(rows, features, "double", keep=["split", KEY]).withColumn("value", null_if_missing("value"))
    present = long.filter(F.col("value").isNotNull())
    if approx:
        medians = present.groupBy("split", "feature").agg(F.percentile_approx("value", 0.5, accuracy).alias("_fill"))
    else:
        medians = exact_median(present, ["split", "feature"], "value", "_fill")
    # One row per split and catalog feature at most, so the broadcast is bounded by the catalog.
    filled = long.join(F.broadcast(medians), ["split", "feature"], "left")
    return filled.select("split", KEY, "feature", F.coalesce("value", "_fill").alias("value"))


def standardize_wide(rows: DataFrame, features: list[str], split_col: str = "split") -> DataFrame:
    """Z-score each feature within its split: ``(v - mean) / std_pop``; 0 when the std is 0 and
    NULL when the feature has no value."""
    stats = rows.groupBy(split_col).agg(
        *[F.struct(F.avg(f).alias("m"), F.stddev_pop(f).alias("s")).alias(f"_st_{f}") for f in features]
    )
    joined = rows.join(F.broadcast(stats), split_col, "left")
    zs = []
    for f in features:
        m, s = F.col(f"_st_{f}.m"), F.col(f"_st_{f}.s")
        zs.append(F.when(F.col(f).isNull(), F.lit(None)).when(s == 0, F.lit(0.0)).otherwise((F.col(f) - m) / s).alias(f))
    return joined.select(*[c for c in rows.columns if c not in features], *zs).select(*rows.columns)


def assemble_features(rows: DataFrame, features: list[str], out: str = "features") -> DataFrame:
    """One array per row of the features in the given order, mean-filled per split and 0 where
    still missing; the same columns in the same order for every split."""
    filled = impute_mean_wide(rows, features)
    arr = F.array(*[F.coalesce(F.col(f).cast("double"), F.lit(0.0)) for f in features])
    return filled.select("split", KEY, arr.alias(out))


# ---------------------------------------------------------------- feature sets


@dataclass
class FeatureSet:
    """A prepared feature set. Its rows hold ``split, uid, y`` and ``values``, one array with an
    entry for each of ``columns``. Splits are ``train``, ``train_valid``, ``train_all`` and
    ``test``; variant ``raw`` keeps missing values as NULL, ``nonan`` fills numerics with split
    means and exists once the set is written."""

    recipe: str
    columns: list[str]
    numerics: list[str]
    indicators: list[str]
    dropped: list[tuple[str, str, float]]
    raw: DataFrame
    nonan: DataFrame | None = field(repr=False, default=None)

    def frame(self, variant: str = "nonan") -> DataFrame:
        return self.nonan if variant == "nonan" else self.raw

    def split(self, name: str, variant: str = "nonan") -> DataFrame:
        return self.frame(variant).filter(F.col("split") == name)


def build_feature_set(
    train: DataFrame,
    test: DataFrame,
    labels: DataFrame,
    entries,
    recipe: str = "feat3",
    rate: float = 0.9,
    seed: int = 2016,
) -> FeatureSet:
    """Clean, profile, encode and split raw tables following ``recipe``.

    Missing rates come from distinct train rows; category levels from both tables. Labelled
    clean train rows are split by the seeded shuffle; ``train_all`` is both parts. A table that
    lacks a catalog feature raises ``ValueError``.
    """
    if recipe not in RECIPES:
        raise ValueError(f"unknown recipe {recipe!r}; choose one of {sorted(RECIPES)}")
    for name, table in (("train", train), ("test", test)):
        if absent := missing_catalog_features(table, entries):
            raise ValueError(f"catalog features missing from the {name} table: {absent}")
    spec = RECIPES[recipe]
    features = [f for f, _ in entries]
    train, test = train.select(KEY, *features), test.select(KEY, *features)
    scope = [f for f, t in entries if spec["scope"] is None or t == spec["scope"]]
    rates = {r["feature"]: r["rate"] for r in missing_counts(distinct_rows(train), scope, []).collect()}
    dropped = [(f, t, rates[f]) for f, t in entries if rates.get(f, -1.0) >= spec["threshold"]]
    gone = {f for f, _, _ in dropped}
    numerics = [f for f, t in entries if t == NUMERIC and f not in gone]
    categories = [f for f, t in entries if t == CATEGORY and f not in gone]
    levels = collect_levels(
        train.select(*categories).unionByName(test.select(*categories)), categories, keep_missing_level=spec["missing_level"]
    )

    # Splits are settled on (uid, y) alone, so each wide row is shuffled once, for the join.
    clean = clean_rows(train)
    labelled = clean.select(KEY).join(distinct_labels(labels), KEY, "inner")
    splits = holdout_split(labelled, rate, seed).select(
        KEY, F.col("y").cast("int").alias("y"), F.array(F.col("split"), F.lit("train_all")).alias("splits")
    )
    test_rows = clean_rows(test).withColumns({"y": F.lit(None).cast("int"), "splits": F.array(F.lit("test"))})
    names = [indicator_name(f, level) for f in categories for level in levels[f]]
    # A row is encoded once and then repeated for the splits that it belongs to.
    encoded = encode_rows(clean.join(splits, KEY, "inner").unionByName(test_rows), numerics, levels, spec["missing_level"])
    raw = encoded.select(F.explode("splits").alias("split"), KEY, "y", "values")
    return FeatureSet(recipe, numerics + names, numerics, names, dropped, raw)


def _array_column(matrix: np.ndarray) -> pa.ListArray:
    """A list per line of ``matrix``, NULL for NaN."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(matrix.ravel(), from_pandas=True))


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first in range(0, batch.num_rows, BLOCK_ROWS):
            yield batch.slice(first, BLOCK_ROWS)


def _value_matrix(block: pa.RecordBatch) -> np.ndarray:
    return block.column("values").flatten().to_numpy(zero_copy_only=False).astype(float, copy=False).reshape(block.num_rows, -1)


def encode_rows(rows: DataFrame, numerics: list[str], levels: dict[str, list[int]], missing_level: bool = False) -> DataFrame:
    """``splits, uid, y, values`` from raw feature rows: the numbers, NULL where missing, then 1 or 0
    for each level of each category. With ``missing_level`` a missing category has the level -1."""
    known = {f: np.array(own, float) for f, own in levels.items() if own}
    size = len(numerics) + sum(map(len, known.values()))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            values, end = np.empty((block.num_rows, size)), len(numerics)
            for place, f in enumerate(numerics):
                values[:, place] = block.column(f).to_numpy(zero_copy_only=False)
            numbers = values[:, :end]
            numbers[np.isin(numbers, MISSING_MARKERS)] = np.nan
            for f, own in known.items():
                value = block.column(f).to_numpy(zero_copy_only=False).astype(float)
                if missing_level:
                    value[np.isnan(value) | np.isin(value, MISSING_MARKERS)] = MISSING_LEVEL
                values[:, end : end + len(own)] = value[:, None] == own
                end += len(own)
            yield pa.RecordBatch.from_arrays([*block.columns[:3], _array_column(values)], ["splits", KEY, "y", "values"])

    columns = [F.col(f).cast("double").alias(f) for f in [*numerics, *known]]
    typed = rows.select("splits", F.col(KEY).cast("long").alias(KEY), F.col("y").cast("int").alias("y"), *columns)
    return typed.mapInArrow(run, f"splits array<string>, {KEY} long, y int, values array<double>")


def _merged(one: np.ndarray, other: np.ndarray) -> np.ndarray:
    """Count, mean and squared deviations of two sets of values together. Equal means stay as they are,
    so that a constant column has no spread at all."""
    (n, mean, squares), (m, other_mean, other_squares) = one, other
    share, apart = m / np.maximum(n + m, 1), other_mean - mean
    return np.array([n + m, mean + apart * share, squares + other_squares + apart**2 * n * share])


def split_statistics(rows: DataFrame) -> dict[str, np.ndarray]:
    """For each split and entry of ``values``, the mean of its present values, NaN without any, and
    the population std that the column has once its gaps hold that mean."""
    schema = "split string, rows long, stats array<double>"

    def table(found: dict[str, tuple[int, np.ndarray]]) -> list[pa.Array]:
        return [
            pa.array(list(found), pa.string()), pa.array([n for n, _ in found.values()], pa.int64()),
            pa.array([stats.ravel() for _, stats in found.values()], pa.list_(pa.float64())),
        ]

    def own(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: dict[str, tuple[int, np.ndarray]] = {}
        for block in _blocks(batches):
            values, splits = _value_matrix(block), block.column("split").to_numpy(zero_copy_only=False)
            for split in set(splits):
                part = values[splits == split]
                present = (~np.isnan(part)).sum(axis=0)
                start = np.where(present > 0, np.fmin.reduce(part, axis=0), 0.0)
                mean = start + np.nansum(part - start, axis=0) / np.maximum(present, 1)
                stats = np.array([present, mean, np.nansum((part - mean) ** 2, axis=0)])
                rows_before, before = found.get(split, (0, np.zeros(stats.shape)))
                found[split] = rows_before + len(part), _merged(before, stats)
        yield pa.RecordBatch.from_arrays(table(found), ["split", "rows", "stats"])

    def together(parts: pa.Table) -> pa.Table:  # a row for each task that saw the split
        stats = [np.array(s, float).reshape(3, -1) for s in parts["stats"].to_pylist()]
        total = {parts["split"][0].as_py(): (sum(parts["rows"].to_pylist()), reduce(_merged, stats))}
        return pa.Table.from_arrays(table(total), ["split", "rows", "stats"])

    out = {}
    for row in rows.select("split", "values").mapInArrow(own, schema).groupBy("split").applyInArrow(together, schema).collect():
        present, mean, squares = np.array(row["stats"]).reshape(3, -1)
        out[row["split"]] = np.array([np.where(present > 0, mean, np.nan), np.sqrt(squares / row["rows"])])
    return out


def fill_gaps(rows: DataFrame, stats: dict[str, np.ndarray]) -> DataFrame:
    """``rows`` with missing ``values`` filled by the mean of their split in ``stats``; a column without
    any value in the split stays NULL."""
    kept = [c for c in rows.columns if c != "values"]

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for block in _blocks(batches):
            values, splits = _value_matrix(block), block.column("split").to_numpy(zero_copy_only=False)
            filled = values.copy()
            for split in set(splits):
                own = splits == split
                filled[own] = np.where(np.isnan(values[own]), stats[split][0], values[own])
            yield pa.RecordBatch.from_arrays([*(block.column(c) for c in kept), _array_column(filled)], [*kept, "values"])

    schema = StructType([rows.schema[c] for c in kept] + [StructField("values", ArrayType(DoubleType()))])
    return rows.select(*kept, "values").mapInArrow(run, schema)


def scale_filled(rows: DataFrame, stats: dict[str, np.ndarray]) -> DataFrame:
    """Filled ``rows`` with ``dense``, their values with 0 where a column has no value in the split, and
    ``z``, the values standardised within the split, 0 where a column is constant or has no value."""
    dense = F.transform("values", lambda v: F.coalesce(v, F.lit(0.0)))
    if not stats:
        return rows.withColumns({"dense": dense, "z": dense})
    mean, std = (
        F.create_map(*[F.lit(part) for split, own in stats.items() for part in (split, np.nan_to_num(own[i]))])[F.col("split")] for i in (0, 1)
    )
    apart = F.zip_with("values", mean, lambda v, m: v - m)
    return rows.withColumns({"dense": dense, "z": F.zip_with(apart, std, lambda d, s: F.coalesce(F.when(s != 0, d / s), F.lit(0.0)))})


def fill_and_scale(rows: DataFrame) -> DataFrame:
    """``rows`` with their gaps filled as :func:`fill_gaps` does, and the columns of :func:`scale_filled`."""
    stats = split_statistics(rows)
    return scale_filled(fill_gaps(rows, stats), stats)


def feature_set_long(fs: FeatureSet) -> DataFrame:
    """``variant, split, uid, column, value, y`` of both variants of a written feature set."""
    names = F.array(*[F.lit(c) for c in fs.columns])

    def long(variant):
        entries = fs.frame(variant).select("split", KEY, "y", F.posexplode("values").alias("_pos", "value"))
        return entries.select(F.lit(variant).alias("variant"), "split", KEY, F.get(names, F.col("_pos")).alias("column"), "value", "y")

    return long("raw").unionByName(long("nonan"))


def label_join(train: DataFrame, labels: DataFrame, features: list[str]) -> DataFrame:
    """Distinct train rows inner-joined to distinct labels: uid, features as given, y."""
    return distinct_rows(train.select(KEY, *features)).join(distinct_labels(labels), KEY, "inner").select(KEY, *features, "y")


def union_splits(train: DataFrame, test: DataFrame, labels: DataFrame, features: list[str], test_label: int = -100) -> DataFrame:
    """Labelled train rows and distinct test rows (label ``test_label``) stacked by name."""
    tr = label_join(train, labels, features).withColumn("split", F.lit("train"))
    te = distinct_rows(test.select(KEY, *features)).withColumn("split", F.lit("test")).withColumn("y", F.lit(test_label).cast("int"))
    return tr.unionByName(te).select(KEY, *features, "split", "y")


def impute_median_wide(rows: DataFrame, features: list[str], split_col: str = "split") -> DataFrame:
    """Fill missing values with the exact median of the same split (wide rows)."""
    long = to_long(rows, features, "double", keep=[split_col, KEY]).withColumn("value", null_if_missing("value"))
    medians = exact_median(long.filter(F.col("value").isNotNull()), [split_col, "feature"], "value", "_m")
    stats = medians.groupBy(split_col).pivot("feature", features).agg(F.first("_m"))
    for f in features:
        if f not in stats.columns:
            stats = stats.withColumn(f, F.lit(None).cast("double"))
    return split_fill(rows, features, stats, split_col)
