"""Round trips through files and streams, and model fits against closed forms.

All rows here are made up for the tests.
"""

import os
import tempfile
from datetime import datetime

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankforge.operators.models import ModelSpec, fit_predict

SCHEMA = "member string, stage string, rep int, fold int, uid long, pred double, written_at timestamp"


def test_ridge_matches_closed_form(spark):
    rng = np.random.default_rng(0)
    n = 300
    x = rng.normal(size=(n, 2)) * [1.0, 3.0]
    y = (x[:, 0] + 0.2 * x[:, 1] + rng.normal(size=n) > 0).astype(int)
    rows = [(i, float(x[i, 0]), float(x[i, 1]), int(y[i])) for i in range(n)]
    df = spark.createDataFrame(rows, "uid long, a double, b double, y int")
    alpha = 3.3464
    pred = {r["uid"]: r["pred"] for r in fit_predict(df, df, ["a", "b"], ModelSpec("ridge", {"alpha": alpha})).collect()}
    cov = np.cov(x.T, bias=True)
    a = cov.copy()
    a[0, 0] *= 1 + alpha
    a[1, 1] *= 1 + alpha
    b = np.linalg.solve(a, [np.cov(x[:, 0], y, bias=True)[0, 1], np.cov(x[:, 1], y, bias=True)[0, 1]])
    want = y.mean() + (x - x.mean(axis=0)) @ b
    assert np.allclose([pred[i] for i in range(n)], want, atol=1e-8)


def test_logistic_scores_are_probabilities(spark):
    rng = np.random.default_rng(1)
    rows = [(i, float(v), int(v + rng.normal() > 0)) for i, v in enumerate(rng.normal(size=200))]
    df = spark.createDataFrame(rows, "uid long, a double, y int")
    for kind in ("lr_l1", "lr_l2"):
        preds = [r["pred"] for r in fit_predict(df, df, ["a"], ModelSpec(kind, {"c": 1.0})).collect()]
        assert all(0.0 <= p <= 1.0 for p in preds)


def test_trees_rank_better_than_chance(spark):
    rng = np.random.default_rng(2)
    rows = [(i, float(v), float(w), int(v + 0.3 * rng.normal() > 0)) for i, (v, w) in enumerate(rng.normal(size=(400, 2)))]
    df = spark.createDataFrame(rows, "uid long, a double, b double, y int")
    fit, held = df.filter("uid < 300"), df.filter("uid >= 300")
    preds = fit_predict(fit, held, ["a", "b"], ModelSpec("trees", {"rounds": 5, "max_depth": 3}))
    from rankforge.operators.metrics import grouped_auc

    auc = grouped_auc(preds.join(held.select("uid", "y"), "uid").withColumn("g", F.lit(0)), ["g"]).first()["auc"]
    assert auc > 0.7
