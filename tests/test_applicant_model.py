"""The saved applicant model, its explanations and its streams against plain versions, on made-up tables."""

import hashlib
import os
import tempfile

import numpy as np
import pandas as pd
import pytest

from rankforge.operators import explain
from rankforge.operators.applicant_model import ApplicantModel, FitSums, fit_applicant_model, typical_values
from rankforge.plans.inputs import Inputs
from rankforge.streaming.applicants import refresh_model_stream, score_applicant_stream

ENTRIES = [("a", "numeric"), ("b", "numeric"), ("never", "numeric"), ("flat", "numeric"), ("c", "category"), ("d", "category")]
FEATURES = [f for f, _ in ENTRIES]
ALPHA = 2.0


def feature_rows(first, n, levels):
    """Every kind of gap; ``never`` has no value at all and ``flat`` only one."""
    rng = np.random.default_rng(first + 1)
    return pd.DataFrame({
        "uid": np.arange(first, first + n), "a": rng.choice([-1.0, -2.0, np.nan, 1.5, 2.5, 4.0], n),
        "b": 1e5 + rng.normal(size=n).round(3), "never": -1.0, "flat": 7.0,
        "c": rng.choice([-2, *levels], n), "d": rng.choice([-1, 10], n),
    })


@pytest.fixture(scope="module")
def rows():
    fit, new = feature_rows(0, 80, [1, 2, 3]), feature_rows(500, 30, [1, 2, 9])
    return fit.assign(y=(fit.b + (fit.c == 2) + np.random.default_rng(0).normal(size=80) > 1e5).astype(int)), new


def gap(v):
    return v in (-1, -2) or v != v


def design(fit, rows):
    columns = []
    for f in FEATURES:
        known = [v for v in fit[f] if not gap(v)]
        if f in "cd":
            columns += [(f, [float(v == level) for v in rows[f]]) for level in sorted(set(known))]
        elif known:
            columns.append((f, [np.mean(known) if gap(v) else v for v in rows[f]]))
    return [f for f, _ in columns], np.array([c for _, c in columns]).T


def plain_model(fit):
    """Coefficients in own units, column means and the mean label."""
    names, x = design(fit, fit)
    mean, length = x.mean(axis=0), np.linalg.norm(x - x.mean(axis=0), axis=0)
    z = np.divide(x - mean, length, out=np.zeros_like(x), where=length > 1e-6)
    b = np.linalg.solve(z.T @ z + ALPHA * np.eye(len(names)), z.T @ (fit.y - fit.y.mean()))
    return np.divide(b, length, out=np.zeros_like(b), where=length > 1e-6), mean, fit.y.mean()


def plain_scores(fit, rows):
    b, mean, start = plain_model(fit)
    return start + (design(fit, rows)[1] - mean) @ b


def test_saved_model_equals_plain_version(spark, rows):
    fit, new = rows
    path = tempfile.mkdtemp(prefix="rankforge-model-") + "/model"
    fit_applicant_model(spark.createDataFrame(fit), ENTRIES, ALPHA).save(spark, path)
    got = spark.createDataFrame(new).select("uid", ApplicantModel.load(spark, path).score().alias("pred")).toPandas()
    assert got.set_index("uid").pred[new.uid].tolist() == pytest.approx(plain_scores(fit, new).tolist(), abs=1e-8)


def test_sums_of_parts_equal_sums_of_all(spark, rows):
    """One part lacks a level and every value of a feature."""
    fit = spark.createDataFrame(rows[0])
    typical = typical_values(fit, FEATURES[:4])
    parts = [FitSums.of(fit.filter(f), typical, ["c", "d"]) for f in ("c = 3", "c <> 3 and a > 0", "c <> 3 and not a > 0", "uid < 0")]
    parts = [parts[3] + parts[1], parts[0], parts[2]]
    total, whole = parts[0] + parts[1] + parts[2], FitSums.of(fit, typical, ["c", "d"])
    # NaN > 0 is true in Spark, so no row is in two parts or none.
    assert total.levels == whole.levels and total.sums == pytest.approx(whole.sums, abs=1e-6)
    with pytest.raises(ValueError, match="no labelled rows"):
        FitSums.of(fit.limit(0), typical, ["c", "d"]).fit()


def auc(scores, y):
    pairs = np.round(scores, 9)[y == 1][:, None] - np.round(scores, 9)[y == 0]
    return ((pairs > 0) + 0.5 * (pairs == 0)).mean()


def test_importance_equals_scoring_mixed_rows(spark, rows):
    fit, held = rows[0][:50], rows[0][50:].reset_index(drop=True)
    model = fit_applicant_model(spark.createDataFrame(fit), ENTRIES, ALPHA)
    got = {r.feature: r for r in explain.permutation_importance(spark.createDataFrame(held), model, FEATURES).collect()}
    order = sorted(range(len(held)), key=lambda i: hashlib.md5(f"2016:{held.uid[i]}".encode()).hexdigest())
    base = auc(plain_scores(fit, held), held.y.to_numpy())
    for f in FEATURES:
        mixed = held.copy()
        mixed.loc[order, f] = held[f].to_numpy()[np.roll(order, -1)]
        want = auc(plain_scores(fit, mixed), held.y.to_numpy())
        assert (got[f].auc_base, got[f].auc, got[f].importance) == pytest.approx((base, want, base - want))
    assert got["never"].importance == got["flat"].importance == 0


def test_reasons_are_the_lowest_contributions(spark, rows):
    fit, new = rows
    model = fit_applicant_model(spark.createDataFrame(fit), ENTRIES, ALPHA)
    got = explain.score_reasons(spark.createDataFrame(new), model, FEATURES, k=2).collect()
    b, mean, _ = plain_model(fit)
    names, x = design(fit, new)
    want, scores = [], plain_scores(fit, new)
    for i, uid in enumerate(new.uid):
        parts = {f: sum((x[i] - mean)[j] * b[j] for j, n in enumerate(names) if n == f) for f in set(names)}
        lowest = sorted((round(c, 9), f) for f, c in parts.items() if round(c, 9) < 0)[:2]
        want += [(uid, place, f, c, scores[i]) for place, (c, f) in enumerate(lowest, 1)]
    got = sorted((r.uid, r.place, r.feature, r.contribution, r.pred) for r in got)
    assert [g[:3] for g in got] == [w[:3] for w in want]
    assert np.array([g[3:] for g in got]) == pytest.approx(np.array([w[3:] for w in want]), abs=1e-8)


def test_stream_scores_each_row_once_across_restarts(spark, rows):
    """Files arrive in two runs; one is delivered twice, and one uid has two different rows."""
    fit, new = rows
    new = pd.concat([new, new[:1].assign(never=5.0)])
    out = tempfile.mkdtemp(prefix="rankforge-applicants-")
    fit_applicant_model(spark.createDataFrame(fit), ENTRIES, ALPHA).save(spark, f"{out}/model")
    schema = spark.createDataFrame(new).schema
    for run, parts in enumerate([[new[:12], new[10:20]], [new[:12], new[20:]]]):
        for i, part in enumerate(parts):
            part.to_parquet(os.path.join(out, f"in-{run}-{i}.parquet"), index=False)
        got = score_applicant_stream(spark, f"{out}/in-*.parquet", schema, f"{out}/model", out).toPandas()
        want = new[:20] if run == 0 else new
        assert sorted(got.uid) == sorted(want.uid)
    expected = dict(zip(new.uid, plain_scores(fit, new)))
    assert got.pred.tolist() == pytest.approx([expected[u] for u in got.uid], abs=1e-8)


def test_refreshed_model_equals_one_fit_to_all_labels(spark, rows):
    """Labels arrive in two runs, some twice and one without a feature row; another uid's rows conflict."""
    fit, _ = rows
    base, out = tempfile.mkdtemp(prefix="rankforge-tables-"), tempfile.mkdtemp(prefix="rankforge-refresh-")
    train = pd.concat([fit.drop(columns="y"), fit[:1].drop(columns="y").assign(b=5.0)])
    train.to_parquet(f"{base}/train_features.parquet", index=False)
    pd.DataFrame(ENTRIES, columns=["feature", "type"]).to_parquet(f"{base}/feature_catalog.parquet", index=False)
    labels = pd.concat([fit[["uid", "y"]], pd.DataFrame({"uid": [9999], "y": [1]})])
    t, schema = Inputs(spark, base), "uid long, y int"
    for run, parts in enumerate([[labels[:30], labels[:30]], [labels[20:55], labels[55:]]]):
        for i, part in enumerate(parts):
            pd.concat([part, part[:2]]).astype({"y": "int32"}).to_parquet(os.path.join(out, f"in-{run}-{i}.parquet"), index=False)
        model = refresh_model_stream(spark, t, f"{out}/in-*.parquet", schema, out, ALPHA)
    got = spark.createDataFrame(fit).select("uid", model.score().alias("pred")).toPandas().set_index("uid").pred[fit.uid]
    assert got.tolist() == pytest.approx(plain_scores(fit[1:], fit).tolist(), abs=1e-8)


def test_many_label_files_refresh_the_model_a_few_times(spark, rows):
    """Each batch looks up its rows in the feature table, so twenty files come in eight batches at most."""
    fit, _ = rows
    base, out = tempfile.mkdtemp(prefix="rankforge-tables-"), tempfile.mkdtemp(prefix="rankforge-refresh-")
    fit.drop(columns="y").to_parquet(f"{base}/train_features.parquet", index=False)
    pd.DataFrame(ENTRIES, columns=["feature", "type"]).to_parquet(f"{base}/feature_catalog.parquet", index=False)
    for i in range(20):
        fit[["uid", "y"]][i::20].astype({"y": "int32"}).to_parquet(f"{out}/in-{i}.parquet", index=False)
    model = refresh_model_stream(spark, Inputs(spark, base), f"{out}/in-*.parquet", "uid long, y int", out, ALPHA)
    assert 1 < len(os.listdir(f"{out}/models")) <= 8
    got = spark.createDataFrame(fit).select("uid", model.score().alias("pred")).toPandas().set_index("uid").pred[fit.uid]
    assert got.tolist() == pytest.approx(plain_scores(fit, fit).tolist(), abs=1e-8)
