"""Hand-built inputs with known answers, and brute-force comparisons.

All rows here are made up for the tests.
"""

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators import features as feat
from rankforge.operators import metrics as M
from rankforge.operators import predictions as P
from rankforge.operators import profile
from rankforge.operators import ranking as R
from rankforge.operators import sampling as S


def test_missing_markers_become_null(spark):
    df = spark.createDataFrame([(v,) for v in [-1.0, -2.0, -3.0, -1.5, 0.0, float("nan"), None]], "v double")
    got = [r[0] for r in df.select(null_if_missing("v")).collect()]
    assert got == [None, None, -3.0, -1.5, 0.0, None, None]


def test_drop_sparse_feature(spark):
    rows = [(i, None if i == 0 else float(i), 1.0) for i in range(10)]
    train = spark.createDataFrame(rows, "uid long, a double, b double")
    dropped = feat.drop_sparse_features(train, [("a", "numeric"), ("b", "numeric")], 0.1).collect()
    assert [(r["feature"], r["train_missing_rate"]) for r in dropped] == [("a", 0.1)]


def test_impute_mean_per_split(spark):
    rows = spark.createDataFrame(
        [("train", 1, 1.0), ("train", 2, 3.0), ("train", 3, None), ("test", 4, 10.0), ("test", 5, -1.0)],
        "split string, uid long, a double",
    )
    got = {r["uid"]: r["a"] for r in feat.impute_mean_wide(rows, ["a"]).collect()}
    assert got == {1: 1.0, 2: 3.0, 3: 2.0, 4: 10.0, 5: 10.0}


def test_exact_median_interpolates(spark):
    values = spark.createDataFrame([("g", v) for v in [1.0, 2.0, 3.0, 10.0]] + [("h", 5.0)], "g string, value double")
    got = {r["g"]: r["median"] for r in R.exact_median(values, ["g"], "value").collect()}
    assert got == {"g": 2.5, "h": 5.0}


def test_exact_median_matches_numpy(spark):
    rnd = random.Random(7)
    data = [(g, float(rnd.randint(-50, 50))) for g in range(4) for _ in range(rnd.randint(1, 400))]
    got = {r["g"]: r["median"] for r in R.exact_median(spark.createDataFrame(data, "g int, value double"), ["g"], "value").collect()}
    for g in range(4):
        assert got[g] == pytest.approx(float(np.median([v for gg, v in data if gg == g])))


def test_one_hot_levels_from_both_tables(spark):
    train = spark.createDataFrame([(1, 1), (2, 2), (3, None)], "uid long, c int")
    test = spark.createDataFrame([(4, 10)], "uid long, c int")
    out = feat.one_hot_joint(train, test, ["c"]).collect()
    names = sorted({r["indicator"] for r in out}, key=lambda n: int(n.split("_")[1]))
    assert names == ["c_1", "c_2", "c_10"]
    assert sum(r["value"] for r in out if r["uid"] == 3) == 0


def test_one_hot_train_levels(spark):
    train = spark.createDataFrame([(1, 1), (2, -1), (3, -2)], "uid long, c int")
    test = spark.createDataFrame([(4, 10)], "uid long, c int")
    out = feat.one_hot_train_levels(train, test, ["c"]).collect()
    assert sorted({r["indicator"] for r in out}) == ["c_-2", "c_1"]
    assert sum(r["value"] for r in out if r["uid"] in (2, 4)) == 0


def test_standardize_population_std(spark):
    rows = spark.createDataFrame([("s", i, float(i), 7.0) for i in (1, 2, 3)], "split string, uid long, a double, b double")
    got = sorted((r["a"], r["b"]) for r in feat.standardize_wide(rows, ["a", "b"]).collect())
    assert [round(a, 6) for a, _ in got] == [-1.224745, 0.0, 1.224745]
    assert all(b == 0.0 for _, b in got)


def brute_auc(pos, neg):
    if not pos or not neg:
        return None
    return sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg) / (len(pos) * len(neg))


@pytest.mark.parametrize("buckets", [1, 8, 64])
def test_auc_small_cases(spark, buckets):
    rows = [("a", 0.9, 1), ("a", 0.5, 1), ("a", 0.2, 1), ("a", 0.5, 0), ("a", 0.1, 0)]
    rows += [("b", 0.3, 1), ("b", 0.3, 0)] + [("c", 0.4, 1)]
    df = spark.createDataFrame(rows, "g string, pred double, y int")
    got = {r["g"]: r["auc"] for r in M.grouped_auc(df, ["g"], buckets=buckets).collect()}
    assert got == {"a": 0.75, "b": 0.5, "c": None}


@pytest.mark.parametrize("buckets", [1, 16])
def test_auc_matches_pair_count(spark, buckets):
    rnd = random.Random(3)
    rows = [(g, float(rnd.randint(0, 25)), rnd.randint(0, 1)) for g in range(3) for _ in range(150)]
    df = spark.createDataFrame(rows, "g int, pred double, y int")
    got = {r["g"]: r["auc"] for r in M.grouped_auc(df, ["g"], buckets=buckets).collect()}
    for g in range(3):
        pos = [p for gg, p, y in rows if gg == g and y == 1]
        neg = [p for gg, p, y in rows if gg == g and y == 0]
        assert got[g] == pytest.approx(brute_auc(pos, neg), abs=1e-12)
    # a strictly increasing change of the scores keeps the AUC
    shifted = {r["g"]: r["auc"] for r in M.grouped_auc(df.withColumn("pred", F.exp("pred")), ["g"], buckets=buckets).collect()}
    assert shifted == pytest.approx(got)


def test_binned_auc_close_to_exact(spark):
    rnd = random.Random(5)
    rows = [(0, rnd.random(), rnd.randint(0, 1)) for _ in range(3000)]
    df = spark.createDataFrame(rows, "g int, pred double, y int")
    exact = M.grouped_auc(df, ["g"]).first()["auc"]
    approx = M.binned_auc(df, ["g"]).first()["auc"]
    assert abs(exact - approx) <= 0.002


def test_seeded_order_and_holdout(spark):
    uids = spark.createDataFrame([(i, 1) for i in range(10)], "uid long, y int")
    order = S.seeded_order(uids, 2).collect()
    by_rep = {rep: [r["uid"] for r in sorted((r for r in order if r["rep"] == rep), key=lambda r: r["pos"])] for rep in (0, 1)}
    assert by_rep[0] == [7, 5, 9, 3, 8, 0, 4, 6, 2, 1]
    assert by_rep[1] == [2, 6, 0, 1, 4, 3, 7, 8, 9, 5]
    split = {r["uid"]: r["split"] for r in S.holdout_split(uids, 0.9, 2016).collect()}
    assert [u for u, s in split.items() if s == "train_valid"] == [1]


def test_positions_do_not_depend_on_partitioning(spark):
    uids = spark.range(0, 500).withColumnRenamed("id", "uid")
    a = {(r["rep"], r["uid"]): r["pos"] for r in S.seeded_order(uids.repartition(1), 2).collect()}
    b = {(r["rep"], r["uid"]): r["pos"] for r in S.seeded_order(uids.repartition(7), 2).collect()}
    assert a == b
    assert sorted(v for (rep, _), v in a.items() if rep == 0) == list(range(500))


def test_kfold_sizes(spark):
    uids = spark.createDataFrame([(i,) for i in range(10)], "uid long")
    sizes = sorted(r["count"] for r in S.repeated_kfold(uids, 1, 3).groupBy("fold").count().collect())
    assert sizes == [3, 3, 4]
    legacy = S.repeated_kfold(uids, 1, 3, legacy=True).groupBy("fold").count().collect()
    assert sorted((r["fold"] is None, r["count"]) for r in legacy) == [(False, 3), (False, 3), (False, 3), (True, 1)]


def test_subsample_sizes(spark):
    uids = spark.range(0, 101).withColumnRenamed("id", "uid")
    counts = {r["subset"]: r["count"] for r in S.repeated_subsample(uids, 0.8, 4).groupBy("subset").count().collect()}
    assert counts == {0: 80, 1: 80, 2: 80, 3: 80}


def _pair_auc(scores, labels):
    pos = [s for s, y in zip(scores, labels) if y == 1]
    neg = [s for s, y in zip(scores, labels) if y == 0]
    if not pos or not neg:
        return None
    wins = sum((p > n) + 0.5 * (p == n) for p in pos for n in neg)
    return wins / (len(pos) * len(neg))


def test_current_predictions_latest_wins(spark):
    from datetime import datetime

    t0, t1 = datetime(2016, 2, 1), datetime(2016, 2, 2)
    rows = [("m", "cv", 0, 1, 7, 0.1, t0), ("m", "cv", 0, 1, 7, 0.9, t1), ("m", "cv", 0, 1, 7, 0.9, t1), ("m", "cv", 0, 2, 8, float("nan"), t0)]
    df = spark.createDataFrame(rows, "member string, stage string, rep int, fold int, uid long, pred double, written_at timestamp")
    cur = {r["uid"]: r["pred"] for r in P.current_predictions(df).collect()}
    assert cur[7] == 0.9 and math.isnan(cur[8])
    twice = P.current_predictions(df.unionByName(df)).collect()
    assert len(twice) == 2


def test_distance_of_feature_distributions(spark):
    rows = [("train", v, c) for v, c in ((1.0, 1), (2.0, 1), (3.0, 2), (4.0, -1))] + [("test", 3.0, 1), ("test", 4.0, 3)]
    catalog = spark.createDataFrame([("a", "numeric"), ("b", "category")], "feature string, type string")
    found = {r["feature"]: r for r in profile.feature_drift(spark.createDataFrame(rows, "split string, a double, b int"), catalog, ["a", "b"]).collect()}
    assert found["a"]["distance"] == 0.5 and found["b"]["distance"] == 0.5 and found["b"]["train_values"] == 3
