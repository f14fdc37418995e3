"""Input tables and the feature catalog.

The feature catalog (``feature``, ``type``) names every feature column of the feature tables and
says whether it is ``numeric`` (read as double) or ``category`` (read as int). It is schema
metadata, one row per column, so it is collected to the driver to build projections.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

NUMERIC = "numeric"
CATEGORY = "category"
KEY = "uid"

# Largest catalog accepted; a catalog is one row per column of a table.
MAX_CATALOG_ROWS = 100_000


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the parquet table ``name`` from the folder ``base``."""
    return spark.read.parquet(f"{base.rstrip('/')}/{name}.parquet")


def catalog_entries(catalog: DataFrame) -> list[tuple[str, str]]:
    """The catalog as ``(feature, type)`` pairs in catalog order (the table's row order).

    The order is kept with ``monotonically_increasing_id`` over the single small catalog file.
    """
    rows = (
        catalog.select("feature", "type", F.monotonically_increasing_id().alias("_order"))
        .limit(MAX_CATALOG_ROWS + 1)
        .collect()
    )
    if len(rows) > MAX_CATALOG_ROWS:
        raise ValueError(f"the feature catalog has more than {MAX_CATALOG_ROWS} rows")
    rows.sort(key=lambda r: r["_order"])
    return [(r["feature"], r["type"]) for r in rows]


def feature_columns(entries, type_: str | None = None) -> list[str]:
    """Catalog features, optionally of one type, in catalog order."""
    return [f for f, t in entries if type_ is None or t == type_]


def missing_catalog_features(df: DataFrame, entries) -> list[str]:
    present = set(df.columns)
    return [f for f, _ in entries if f not in present]


def catalog_typed_scan(df: DataFrame, entries, strict: bool = True) -> DataFrame:
    """``uid`` and the catalog's features in catalog order, numeric as double, category as int.

    Values are unchanged: NULL stays NULL and NaN stays NaN. Columns absent from the catalog are
    dropped. With ``strict`` a catalog feature missing from the table raises ``ValueError``.
    """
    missing = missing_catalog_features(df, entries)
    if missing and strict:
        raise ValueError(f"catalog features missing from the table: {missing}")
    cols = [F.col(KEY).cast("long").alias(KEY)]
    for feature, type_ in entries:
        target = "int" if type_ == CATEGORY else "double"
        if feature in missing:
            cols.append(F.lit(None).cast(target).alias(feature))
        else:
            cols.append(F.col(feature).cast(target).alias(feature))
    return df.select(*cols)
