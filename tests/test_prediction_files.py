"""Prediction files in all three layouts become one table; the scores are made up for the test."""

import math
import os
import tempfile

import pytest

from pyspark.sql import functions as F

from rankforge.sources.prediction_files import _load, import_prediction_files


def write(folder, path, *lines):
    os.makedirs(os.path.dirname(f"{folder}/{path}"), exist_ok=True)
    with open(f"{folder}/{path}", "w") as f:
        f.write("\n".join(lines) + "\n")


def test_paths_name_member_and_resample(spark):
    folder = tempfile.mkdtemp(prefix="rankforge-files-")
    write(folder, "test/trees_feat0_12.csv", "uid,score", "10000000007,0.25", "3,NaN")
    write(folder, "holdout/solution_lr_l1+_2_7.csv", "ori,pred", "1,0.5", "1,0.5", "0,-1.5")
    write(folder, "cv/run2_fold1/lasso_3.csv", "y_pred,y_label", "0.125,0")
    write(folder, "cv/run0_fold9/a b.csv/part-0000.csv", "y_pred,y_label", "1e-9,1")
    rows = import_prediction_files(spark, folder, f"{folder}/out").collect()
    assert sorted(map(repr, [tuple(r) for r in rows if not math.isnan(r.pred)])) == sorted(map(repr, [
        ("trees_feat0_12", "test", 0, None, 10000000007, None, 0.25),
        ("lr_l1+_2", "holdout", 7, None, None, 1, 0.5),
        ("lr_l1+_2", "holdout", 7, None, None, 1, 0.5),
        ("lr_l1+_2", "holdout", 7, None, None, 0, -1.5),
        ("lasso_3", "cv", 2, 0, None, 0, 0.125),
        ("a b", "cv", 0, 8, None, 1, 1e-9),
    ]))
    assert [(r.uid, r.member) for r in rows if math.isnan(r.pred)] == [(3, "trees_feat0_12")]


def test_missing_or_misnamed_files(spark):
    folder = tempfile.mkdtemp(prefix="rankforge-files-")
    with pytest.raises(ValueError, match="no prediction files"):
        import_prediction_files(spark, folder, f"{folder}/out")
    write(folder, "holdout/lasso.csv", "ori,pred", "1,0.5")
    with pytest.raises(Exception, match="naming scheme"):
        import_prediction_files(spark, folder, f"{folder}/out")


def test_paths_are_taken_apart_once_per_file(spark, capsys):
    folder = tempfile.mkdtemp(prefix="rankforge-files-")
    write(folder, "cv/run2_fold1/lasso_3.csv", "y_pred,y_label", *["0.125,0"] * 50)
    lines = _load(spark, folder, "cv")
    lines.explain()
    plan = capsys.readouterr().out
    assert "regexp_extract" in plan and "regexp_extract" not in plan[: plan.index("FileScan csv")]
    assert [tuple(r) for r in lines.groupBy("member", "rep", "fold").agg(F.count("*").alias("n")).collect()] == [("lasso_3", 2, 0, 50)]
