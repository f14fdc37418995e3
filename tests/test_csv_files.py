"""CSV loaders on small files that the tests write; all values are made up."""

import math
import os
import tempfile

import pytest

from rankforge.sources.csv_files import import_csv_tables, import_trial_logs

ENTRIES = [("a", "numeric"), ("c", "category")]


def write(folder, name, text):
    path = os.path.join(folder, name)
    os.makedirs(os.path.dirname(path), exist_ok=True)
    with open(path, "w") as f:
        f.write(text)


def test_tables_by_header_with_broken_lines_aside(spark):
    folder, out = tempfile.mkdtemp(prefix="rankforge-csv-"), tempfile.mkdtemp(prefix="rankforge-out-") + "/typed"
    write(folder, "train_features/1.csv", "c,extra,uid,a\n3,x,1,0.5\n3,x,1,0.5\n-1,,2,\n")
    write(folder, "train_features/2.csv", "c,extra,uid,a\n4,x,3,NaN\n4,x,9\n4,x,9,zero\n4.5,x,9,1\n")
    write(folder, "test_features/1.csv", "uid,a,c\n7,-2,1\n")
    write(folder, "train_labels/1.csv", "y,uid\n1,1\n")
    rows = import_csv_tables(spark, folder, ENTRIES, out).collect()
    got = sorted((r.table_name, r.uid, r.column, str(r.value)) for r in rows)
    one = [("train_features", 1, "a", "0.5"), ("train_features", 1, "c", "3.0")]
    assert got == sorted(2 * one + [
        ("train_features", 2, "a", "None"), ("train_features", 2, "c", "-1.0"),
        ("train_features", 3, "a", "nan"), ("train_features", 3, "c", "4.0"),
        ("test_features", 7, "a", "-2.0"), ("test_features", 7, "c", "1.0"), ("train_labels", 1, "y", "1.0"),
    ])
    broken = spark.read.parquet(f"{out}/train_features").filter("line = 'broken'")
    assert sorted(r._broken_line for r in broken.collect()) == ["4,x,9", "4,x,9,zero", "4.5,x,9,1"]
    with pytest.raises(ValueError, match="missing from the header"):
        import_csv_tables(spark, folder, [*ENTRIES, ("b", "numeric")], out + "-2")


def test_flat_search_logs(spark):
    folder = tempfile.mkdtemp(prefix="rankforge-logs-")
    write(folder, "lasso_feat1.csv", "trail_counter,res_mean,res_std,time,alpha\n1,nan,0.1,5,0.25\n1,0.7,0.1,5,\n")
    write(folder, "trees_feat3.csv", "trail_counter,score_mean,res_std,time,booster,eta\n2,0.7,0.1,9,gbtree,0.3\n")
    rows = sorted(import_trial_logs(spark, folder).collect(), key=lambda r: r.param)
    assert math.isnan(rows[0].score_mean)
    assert [(r.solution, r.trial, r.seconds, r.param, r.value, r.text_value) for r in rows] == [
        ("lasso_feat1", 1, 5, "alpha", 0.25, None),
        ("trees_feat3", 2, 9, "booster", None, "gbtree"),
        ("trees_feat3", 2, 9, "eta", 0.3, None),
    ]
