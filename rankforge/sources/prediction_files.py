"""Loader for prediction files of earlier model runs, which say what they hold in their paths alone.

Three layouts are known, each below a folder of its own:

* ``test/<member>.csv`` with columns ``uid`` and ``score``;
* ``holdout/solution_<member>_<rep>.csv`` with ``ori`` (the label) and ``pred``;
* ``cv/run<rep>_fold<fold, from 1>/<member>.csv`` with ``y_pred`` and ``y_label``.
"""

from __future__ import annotations

from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# Path below the layout's folder up to ``.csv``; a file may also be a folder of parts.
_NAME = r"/([^/]+)\.csv(?:/part-[^/]*)?$"
_LAYOUTS = {
    "test": {"member": (_NAME, 1), "uid": "uid", "pred": "score"},
    "holdout": {"member": (r"/solution_([^/]+)_\d+\.csv(?:/part-[^/]*)?$", 1), "rep": (r"_(\d+)\.csv(?:/part-[^/]*)?$", 1), "y": "ori", "pred": "pred"},
    "cv": {"member": (_NAME, 1), "rep": (r"/run(\d+)_fold\d+/", 1), "fold": (r"/run\d+_fold(\d+)/", 1), "y": "y_label", "pred": "y_pred"},
}


def _named_files(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    """``path`` of each file of a layout, with the member, repeat and fold that it names."""
    files = spark.read.format("binaryFile").load(f"{folder}/{stage}", recursiveFileLookup=True).select(F.col("_metadata.file_path").alias("path"))
    # File paths are escaped as in an address, except that a plus sign stands for itself.
    plain = F.url_decode(F.replace("path", F.lit("+"), F.lit("%2B")))
    parts = {name: F.nullif(F.regexp_extract(plain, *source), F.lit("")) for name, source in _LAYOUTS[stage].items() if isinstance(source, tuple)}
    return files.select("path", *[value.alias(name) for name, value in parts.items()])


def _load(spark: SparkSession, folder: str, stage: str) -> DataFrame:
    layout = _LAYOUTS[stage]
    lines = spark.read.csv(f"{folder}/{stage}", header=True, recursiveFileLookup=True)
    read = {name: F.col(source) for name, source in layout.items() if isinstance(source, str)}
    lines = lines.select(F.col("_metadata.file_path").alias("path"), *[value.alias(name) for name, value in read.items()])
    # A path is taken apart once for its file, not for each line; there is one row per file to send.
    rows = lines.join(F.broadcast(_named_files(spark, folder, stage)), "path", "left")

    def column(name: str, kind: str) -> Column:
        return (F.col(name) if name in layout else F.lit(None)).cast(kind).alias(name)

    columns = {"member": "string", "rep": "int", "fold": "int", "uid": "bigint", "y": "int", "pred": "double"}
    found = rows.select(F.lit(stage).alias("stage"), *[column(n, kind) for n, kind in columns.items()])
    unnamed = F.raise_error(F.lit(f"a {stage} prediction file does not follow the naming scheme"))
    return found.withColumns({
        "member": F.coalesce("member", unnamed.cast("string")),
        "rep": F.lit(0) if stage == "test" else F.col("rep"),
        "fold": F.col("fold") - 1,
    })


def import_prediction_files(spark: SparkSession, folder: str, out: str) -> DataFrame:
    """Load all prediction files below ``folder`` into one long table, written under ``out`` by stage.

    One row per line: ``member, stage, rep, fold, uid, y, pred``. What a layout lacks is NULL; test rows
    have ``rep`` 0, and folds count from 0. NaN scores stay, and equal lines stay apart. A layout without
    a folder is skipped; if there is none at all, ``ValueError`` is raised."""
    parts = []
    for stage in _LAYOUTS:
        try:
            parts.append(_load(spark, folder, stage))
        except AnalysisException as exc:
            if exc.getCondition() != "PATH_NOT_FOUND":
                raise
    if not parts:
        raise ValueError(f"no prediction files in {folder}")
    reduce(DataFrame.unionByName, parts).write.partitionBy("stage").parquet(out)
    return spark.read.parquet(out).select("member", "stage", "rep", "fold", "uid", "y", "pred")
