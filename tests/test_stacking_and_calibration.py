"""Stacked members, calibrated scores and test likeness against plain versions, on made-up tables."""

import hashlib
import tempfile

import numpy as np
import pandas as pd
import pytest

from rankforge.operators.calibration import calibrated_probabilities
from rankforge.plans.applicant_jobs import test_likeness_job as likeness_job
from tests.test_applicant_model import ENTRIES, auc, feature_rows, plain_scores


def nondecreasing(y):
    """The least-squares fit by its min-max formula."""
    means = [[np.mean(y[a : b + 1]) if a <= b else None for b in range(len(y))] for a in range(len(y))]
    return [max(min(means[a][b] for b in range(i, len(y))) for a in range(i + 1)) for i in range(len(y))]


def test_probabilities_follow_the_nearest_rising_curve(spark):
    rng = np.random.default_rng(3)
    scores = np.round(np.sort(rng.normal(size=60)), 1)
    y = (scores + rng.normal(size=60) > 0).astype(int)
    # Equal scores share one probability: give each their mean label, in turn for every row.
    shared = [y[scores == s].mean() for s in scores]
    p = nondecreasing(shared)
    learn = spark.createDataFrame([*zip(scores.tolist(), y.tolist()), (None, 1), (float("nan"), 1)], "score double, y int")
    asked = [-99.0, 99.0, *scores[:5].tolist(), *np.linspace(-2, 2, 41).tolist(), None]
    got = calibrated_probabilities(learn, spark.createDataFrame([(s,) for s in asked], "score double")).collect()
    assert len(got) == len(asked) - 1
    assert [r.probability for r in got] == pytest.approx([np.interp(round(r.score, 9), scores, p) for r in got])
    small = spark.createDataFrame([(1.0, 0), (2.0, 1), (3.0, 0), (4.0, 1)], "score double, y int")
    assert calibrated_probabilities(small, spark.createDataFrame([(1.5,)], "score double")).first().probability == pytest.approx(0.25)
    assert calibrated_probabilities(small.limit(0), small).first().probability is None


def write_tables(**tables):
    base = tempfile.mkdtemp(prefix="rankforge-tables-")
    for name, rows in tables.items():
        rows.to_parquet(f"{base}/{name}.parquet", index=False)
    return base


def prediction_tables(change=lambda s: s):
    """Two repeats; ``b`` lacks some uids, ``flat`` is constant, and ``cv_only`` has no test rows."""
    rng = np.random.default_rng(8)
    y, rows = rng.integers(0, 2, 40), []
    for member in ("a", "b", "flat", "cv_only"):
        for stage, rep, uids in (("cv", 0, range(40)), ("cv", 1, range(40)), ("test", 0, range(100, 130))):
            if (member, stage) != ("cv_only", "test"):
                rows += [(member, stage, rep, u, 0.1 if member == "flat" else rng.normal() + (u < 40 and y[u % 40])) for u in uids if member != "b" or u % 7]
    frame = pd.DataFrame(rows, columns=["member", "stage", "rep", "uid", "pred"])
    frame.loc[frame.member == "a", "pred"] = change(frame.pred[frame.member == "a"])
    frame = frame.assign(fold=np.where(frame.stage == "cv", 0, None), written_at=pd.Timestamp("2016-03-01")).astype({"fold": "Int32", "rep": "int32"})
    older = frame[:1].assign(written_at=pd.Timestamp("2016-02-01"), pred=50.0)
    return pd.concat([frame, frame[:3], older]).astype({"written_at": "datetime64[us]"}), pd.DataFrame({"uid": range(38), "y": y[:38].astype("int32")})


def plain_stack(preds, labels, alpha):
    preds = preds[preds.pred != 50].drop_duplicates()
    preds = preds[(preds.stage == "test") | preds.uid.isin(labels.uid)]
    z = {}
    for stage in ("cv", "test"):
        wide = preds[preds.stage == stage].groupby(["uid", "member"]).pred.mean().unstack()[["a", "b", "flat"]]
        std = wide.std(ddof=0)
        z[stage] = ((wide - wide.mean()) / std.where(std > 1e-9, np.inf)).fillna(0)
    x, y = z["cv"].to_numpy(), labels.set_index("uid").y[z["cv"].index]
    length = np.linalg.norm(x, axis=0)
    unit = np.divide(x, length, out=np.zeros_like(x), where=length > 1e-9)
    b = np.linalg.solve(unit.T @ unit + alpha * np.eye(3), unit.T @ (y - y.mean()))
    return dict(zip(z["test"].index, y.mean() + z["test"].to_numpy() @ np.divide(b, length, out=np.zeros(3), where=length > 1e-9)))


def test_likeness_comes_from_models_of_the_other_folds(spark):
    """One uid is in both tables and another has two different rows; both are left out."""
    train, new = feature_rows(0, 60, [1, 2, 3]), feature_rows(500, 30, [1, 2, 9])
    new["b"] += 1
    odd = pd.concat([new, train[:1], new[:1].assign(a=9.0), new[5:7]])
    base = write_tables(train_features=train, test_features=odd, feature_catalog=pd.DataFrame(ENTRIES, columns=["feature", "type"]))
    got = likeness_job(spark, base, folds=3, alpha=2.0).toPandas().set_index("uid")
    rows = pd.concat([train[1:].assign(y=0), new[1:].assign(y=1)])
    rows = rows.iloc[np.argsort([hashlib.md5(f"2016:{u}".encode()).hexdigest() for u in rows.uid])].reset_index(drop=True)
    fold = ((np.arange(len(rows)) + 1) * 3 - 1) // len(rows)
    assert sorted(got.index) == sorted(rows.uid) and got.fold[rows.uid].tolist() == fold.tolist()
    aucs = []
    for f in range(3):
        own = rows[fold == f]
        want = plain_scores(rows[fold != f], own)
        assert got.likeness[own.uid].tolist() == pytest.approx(want.tolist(), abs=1e-8)
        aucs.append(auc(want, own.y.to_numpy()))
    assert got.auc.tolist() == pytest.approx([np.mean(aucs)] * len(rows)) and got.split[500 + 5] == "test"
