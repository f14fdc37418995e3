"""Feature sets and model jobs against plain pandas and NumPy versions, on made-up tables."""

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pytest
from pyspark.ml.regression import LinearRegression
from rankforge.operators.features import feature_set_long
from rankforge.operators.models import  category_mean_model, estimator_model, fit_predict
from rankforge.plans.inputs import Inputs
from rankforge.plans.model_jobs import custom_model_scores
from rankforge.plans.preparation import prepared_feature_set

NUMERICS, CATEGORIES = ["a", "b", "sparse"], ["c", "d"]


def shuffled(uids, seed):
    return sorted(uids, key=lambda u: (hashlib.md5(f"{seed}:{u}".encode()).hexdigest(), u))


@pytest.fixture(scope="module")
def tables():
    """Random rows with every kind of gap, one repeated row (uid 3) and one uid with two
    different rows (uid 5); uid 7 has no label."""
    rng = np.random.default_rng(5)

    def rows(first, n):
        out = pd.DataFrame({"uid": np.arange(first, first + n)})
        out["a"] = rng.choice([-1.0, -2.0, np.nan, 1.5, 2.5, 4.0], n)
        out["b"] = rng.normal(size=n).round(3) + 5
        out["sparse"] = np.where(rng.random(n) < 0.4, -1.0, 7.0 + rng.random(n))
        out["c"] = rng.choice([-2, 1, 2, 3], n)
        out["d"] = rng.choice([-1, 10], n, p=[0.05, 0.95])
        return out

    train, test = rows(0, 60), rows(100, 20)
    labels = pd.DataFrame({"uid": train.uid, "y": (train.b + rng.normal(size=60) > 5).astype(int)})
    train = pd.concat([train, train[train.uid == 3], train[train.uid == 5].assign(b=99.0)])
    folder = tempfile.mkdtemp(prefix="rankforge-tables-")
    catalog = pd.DataFrame({"feature": NUMERICS + CATEGORIES, "type": ["numeric"] * 3 + ["category"] * 2})
    for name, table in {
        "train_features": train, "test_features": test, "train_labels": labels[labels.uid != 7], "feature_catalog": catalog,
    }.items():
        table.to_parquet(os.path.join(folder, f"{name}.parquet"), index=False)
    return folder, train, test, labels[labels.uid != 7]


def plain_feature_set(train, test, labels, recipe):
    """``{(variant, split, uid, column): value}`` computed row by row."""
    def gap(v):
        return v in (-1, -2) or v != v

    distinct = train.drop_duplicates()
    limit, scope = {"feat0": (1.0, None), "feat1": (0.25, CATEGORIES), "feat2": (0.1, None), "feat3": (1.0, None)}[recipe]
    rate = {f: distinct[f].map(gap).mean() for f in NUMERICS + CATEGORIES}
    kept = [f for f in rate if not (rate[f] >= limit and (scope is None or f in scope))]
    clean = distinct[~distinct.uid.duplicated(keep=False)].merge(labels, on="uid")
    order = shuffled(clean.uid, 2016)
    head = set(order[: int(0.9 * len(order))])
    splits = {
        "train": clean[clean.uid.isin(head)], "train_valid": clean[~clean.uid.isin(head)], "train_all": clean, "test": test,
    }
    out = {}
    for split, rows in splits.items():
        for f in kept:
            if f in NUMERICS:
                mean = np.mean([v for v in rows[f] if not gap(v)])
                for u, v in zip(rows.uid, rows[f]):
                    out["raw", split, u, f] = None if gap(v) else v
                    out["nonan", split, u, f] = mean if gap(v) else v
                continue
            level = (lambda v: -1 if gap(v) else v) if recipe == "feat0" else (lambda v: None if gap(v) else v)
            for one in {level(v) for v in [*train[f], *test[f]]} - {None}:
                for u, v in zip(rows.uid, rows[f]):
                    out["raw", split, u, f"{f}_{one}"] = out["nonan", split, u, f"{f}_{one}"] = float(level(v) == one)
    return out


@pytest.mark.parametrize("recipe", ["feat0", "feat1", "feat2", "feat3"])
def test_feature_set_equals_plain_version(spark, tables, recipe):
    folder, *frames = tables
    rows = feature_set_long(prepared_feature_set(spark, Inputs(spark, folder), recipe)).collect()
    got = {(r.variant, r.split, r.uid, r.column): r.value for r in rows}
    want = plain_feature_set(*frames, recipe)
    assert len(rows) == len(got) and got.keys() == want.keys()
    assert all(got[k] == (want[k] if want[k] is None else pytest.approx(want[k])) for k in want)


def matrix(fs, split):
    rows = fs.split(split).select("uid", "y", "values").orderBy("uid").collect()
    return [r.uid for r in rows], np.array([r.y or 0 for r in rows], float), np.array([r["values"] for r in rows])


def ridge(x, y, rows, alpha):
    mean, norm = x.mean(axis=0), np.linalg.norm(x - x.mean(axis=0), axis=0)
    use = norm > 1e-9
    z = (x - mean)[:, use] / norm[use]
    b = np.linalg.solve(z.T @ z + alpha * np.eye(use.sum()), z.T @ (y - y.mean()))
    return y.mean() + (rows - mean)[:, use] / norm[use] @ b


def test_estimator_runs_as_model(spark, tables):
    fs = prepared_feature_set(spark, Inputs(spark, tables[0]), "feat3")
    model = estimator_model(LinearRegression(labelCol="y", regParam=0.5))
    preds = fit_predict(fs.split("train"), fs.split("test"), fs.columns, model, keep=["split"]).collect()
    assert len(preds) == 20 and len({r.pred for r in preds}) > 1


def test_category_means_never_see_the_rows_own_label(spark, tables):
    folder, train, test, labels = tables
    rows = custom_model_scores(spark, folder, category_mean_model("c"), ["c"], folds=3, bags=2).collect()
    clean = train.drop_duplicates()
    clean = clean[~clean.uid.duplicated(keep=False)].merge(labels, on="uid").set_index("uid")
    order = shuffled(clean.index, 2016)
    head = clean.loc[order[: int(0.9 * len(order))]]

    def mean(fit, level):
        same = fit[fit.c == level]
        return same.y.mean() if level != -2 and len(same) else fit.y.mean()

    fold = {u: ((i + 1) * 3 - 1) // len(head) for i, u in enumerate(shuffled(head.index, 2016))}
    want = {("cv", u): mean(head[[fold[v] != fold[u] for v in head.index]], head.c[u]) for u in head.index}
    bags = [head.loc[shuffled(head.index, 2016 + 100 * i)[: int(0.8 * len(head))]] for i in range(2)]
    want |= {("test", u): np.mean([mean(b, c) for b in bags]) for u, c in zip(test.uid, test.c)}
    assert {(r.stage, r.uid): r.pred for r in rows} == pytest.approx(want)
