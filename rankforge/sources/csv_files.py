"""Loaders for comma-separated text: raw feature and label tables, and flat parameter-search logs.

Columns are found by the names in the header, never by their place.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from rankforge.sources.tables import CATEGORY, KEY

BROKEN = "_broken_line"


def import_csv_table(spark: SparkSession, path: str, types: dict[str, str], out: str) -> DataFrame:
    """Load the CSV files of one table and write it as typed parquet under ``out``.

    ``types`` gives the Spark type of each column to keep; a header without one of them raises
    ``ValueError``. All files share one header; Spark stops at a file whose header differs. An empty
    field is NULL. A line with a field too few or too many, or with text where a number belongs, is
    set aside whole: it goes to the partition ``line=broken`` of ``out``, good rows to
    ``line=good``. Returns the good rows."""
    header = spark.read.csv(path, header=True).columns
    if absent := [c for c in types if c not in header]:
        raise ValueError(f"columns missing from the header of {path}: {absent}")
    schema = ", ".join(f"`{c}` {types.get(c, 'string')}" for c in [*header, BROKEN])
    rows = spark.read.csv(path, schema=schema, header=True, enforceSchema=False, mode="PERMISSIVE", columnNameOfCorruptRecord=BROKEN)
    # Every column is written, so every field of a line is parsed and checked.
    rows.withColumn("line", F.when(F.col(BROKEN).isNull(), "good").otherwise("broken")).write.partitionBy("line").parquet(out)
    return spark.read.parquet(out).filter(F.col("line") == "good").select(*types)


def import_csv_tables(spark: SparkSession, folder: str, entries, out: str) -> DataFrame:
    """Load ``train_features``, ``test_features`` and ``train_labels`` from CSV folders of these
    names. Returns ``table_name, uid, column, value``: a row per good line and column."""
    features = {KEY: "bigint"} | {f: "int" if t == CATEGORY else "double" for f, t in entries}
    tables = {"train_features": features, "test_features": features, "train_labels": {KEY: "bigint", "y": "int"}}
    parts = []
    for name, types in tables.items():
        loaded = import_csv_table(spark, f"{folder}/{name}", types, f"{out}/{name}")
        columns = [c for c in types if c != KEY]
        long = loaded.select(KEY, *[F.col(c).cast("double").alias(c) for c in columns]).unpivot(KEY, columns, "column", "value")
        parts.append(long.select(F.lit(name).alias("table_name"), KEY, "column", "value"))
    return reduce(DataFrame.unionByName, parts)


def import_trial_logs(spark: SparkSession, folder: str) -> DataFrame:
    """Load flat search logs, one ``<solution>.csv`` (a file or a folder of parts) per solution.

    The first four columns are the trial number, the mean and the spread of its score and the
    seconds it took; all others are parameters, which differ by solution. Returns a row per line
    and parameter that is not empty; a number goes to ``value``, other text to ``text_value``."""
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(folder)
    # One path per solution, not per row of a log.
    paths = files.select(F.regexp_extract("path", r"^(.*?/[^/]+\.csv)(/|$)", 1).alias("path")).distinct().collect()
    parts = []
    for path in sorted(r["path"] for r in paths if r["path"]):
        log = spark.read.csv(path, header=True)
        trial, mean, std, seconds, *params = [f"`{c}`" for c in log.columns]
        if not params:
            continue
        fixed = log.select(
            F.lit(path.rsplit("/", 1)[1].removesuffix(".csv")).alias("solution"),
            F.col(trial).cast("int").alias("trial"),
            F.col(mean).cast("double").alias("score_mean"),
            F.col(std).cast("double").alias("score_std"),
            F.col(seconds).cast("double").cast("int").alias("seconds"),
            F.explode(F.array(*[F.struct(F.lit(p.strip("`")).alias("param"), F.col(p).alias("text")) for p in params])).alias("p"),
        )
        parts.append(fixed.select("*", "p.*").drop("p").filter(F.col("text").isNotNull()))
    if not parts:
        raise ValueError(f"no search logs in {folder}")
    value = F.col("text").try_cast("double")
    return reduce(DataFrame.unionByName, parts).select(
        "solution", "trial", "score_mean", "score_std", "seconds", "param",
        value.alias("value"), F.when(value.isNull(), F.col("text")).alias("text_value"),
    )
