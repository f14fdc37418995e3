"""Models as MLlib fits on wide DataFrames.

Each model is a :class:`ModelSpec` (``kind`` and parameters). :func:`fit_predict` fits it on one
DataFrame and scores another, returning ``uid, pred``. Penalties are stated as the objectives
below and converted to MLlib's parameters; ``n`` is the number of rows in the fit, ``sd_y`` the
population std of its label and ``s`` the row weight.

* ridge:  ``RSS + alpha * sum(b^2)`` on centred columns of unit L2 norm, intercept free.
  MLlib's normal-equation solver with standardisation and ``regParam = alpha * sd_y``.
* lasso:  ``RSS / (2n) + alpha * sum(|b|)`` on the same columns; ``regParam = alpha * sqrt(n)``.
* lr_l1 / lr_l2: ``C * sum(s * logloss)`` plus ``sum(|b|)`` or ``sum(b^2) / 2`` on features
  standardised per split; class weight ``s = 2 n_other / n``; ``regParam = 1 / (C * sum(s))``.
* trees:  gradient-boosted trees with logistic loss; positives weighted negatives / positives.
  Missing values are given a fill value below every real value so one split isolates them.
* trees_flipped: trees on ``1 - y`` with the new positives weighted 8.7; ``pred = 1 - p``.

MLlib's boosting is first-order and has no L2 leaf penalty, so tree scores follow the intent of
the parameters, not any other library's numbers.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass, field

from pyspark.ml import Estimator
from pyspark.ml.classification import GBTClassifier, LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.ml.linalg import VectorUDT
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rankforge.functions.missing import null_if_missing
from rankforge.operators.features import standardize_wide

KINDS = ("ridge", "lasso", "lr_l1", "lr_l2", "trees", "trees_flipped")

# Value given to a missing feature before boosting: MLlib trees reject NaN, and a value below
# every real one lets a single threshold separate missing from present.
TREE_MISSING_FILL = -1.0e9

DEFAULTS = {
    "ridge": {"alpha": 3.3464},
    "lasso": {"alpha": 4.05e-5},
    "lr_l1": {"c": 1.0, "scale": True},
    "lr_l2": {"c": 2.3e-4, "scale": True},
    "trees": {"rounds": 600, "eta": 0.3, "max_depth": 8, "colsample_bytree": 0.5, "min_child_weight": 5, "subsample": 1.0},
    "trees_flipped": {
        "rounds": 1520, "eta": 0.02, "max_depth": 8, "subsample": 0.7, "colsample_bytree": 0.3,
        "min_child_weight": 5, "minority_weight": 8.7,
    },
}

# Which feature-set variant each model reads: trees keep missing values, the others are filled.
VARIANT = {"ridge": "nonan", "lasso": "nonan", "lr_l1": "nonan", "lr_l2": "nonan", "trees": "raw", "trees_flipped": "raw"}


@dataclass(frozen=True)
class ModelSpec:
    kind: str
    params: dict = field(default_factory=dict)

    def __post_init__(self):
        if self.kind not in KINDS:
            raise ValueError(f"unknown model kind {self.kind!r}")

    def resolved(self) -> dict:
        out = dict(DEFAULTS[self.kind])
        out.update({k: v for k, v in self.params.items() if v is not None})
        return out


@dataclass(frozen=True)
class CustomModel:
    """A model of the user's own, to run wherever a :class:`ModelSpec` runs.

    ``score(fit, rows, params)`` learns from the labelled rows ``fit`` and returns ``rows`` with a
    ``pred`` column. ``variant`` names the feature-set variant that it reads."""

    score: Callable[[DataFrame, DataFrame, dict], DataFrame]
    params: dict = field(default_factory=dict)
    variant: str = "nonan"


def estimator_model(estimator: Estimator, prediction: str = "prediction", **options) -> CustomModel:
    """Any ``pyspark.ml`` estimator as a model. It reads the columns ``features`` and ``y``; its
    column ``prediction`` (of a vector: the last entry) is the score. Parameters are set by name."""
    def score(fit: DataFrame, rows: DataFrame, params: dict) -> DataFrame:
        chosen = estimator.copy({estimator.getParam(name): value for name, value in params.items()})
        out = chosen.fit(fit).transform(rows)
        vector = isinstance(out.schema[prediction].dataType, VectorUDT)
        return out.withColumn("pred", F.element_at(vector_to_array(prediction), -1) if vector else F.col(prediction))

    return CustomModel(score, **options)


def category_mean_model(category: str) -> CustomModel:
    """Scores a row by the mean label of the fit rows with its level of ``category``; where the
    level is missing or new, by the mean label of all fit rows."""
    def score(fit: DataFrame, rows: DataFrame, params: dict) -> DataFrame:
        level = null_if_missing(category)
        overall = fit.agg(F.avg("y")).first()[0]
        means = fit.filter(level.isNotNull()).groupBy(level.alias("_level")).agg(F.avg("y").alias("_mean"))
        joined = rows.join(means, null_if_missing(category) == F.col("_level"), "left")
        return joined.select(*rows.columns, F.coalesce("_mean", F.lit(overall).cast("double")).alias("pred"))

    return CustomModel(score)


def variant_of(spec: ModelSpec | CustomModel) -> str:
    """The feature-set variant that a model reads."""
    return spec.variant if isinstance(spec, CustomModel) else VARIANT[spec.kind]


def solution_model(solution: str) -> tuple[str, str]:
    """``(kind, recipe)`` of a solution id such as ``lr_l1_feat2`` or ``trees_r_feat3_...``."""
    if solution.startswith("trees_r"):
        return "trees_flipped", "feat3"
    for prefix, kind in (("ridge", "ridge"), ("lasso", "lasso"), ("lr_l1", "lr_l1"), ("lr_l2", "lr_l2"), ("trees", "trees")):
        if solution.startswith(prefix):
            recipe = next((p for p in solution.split("_") if p.startswith("feat")), "feat3")
            return kind, recipe
    raise ValueError(f"cannot tell the model of solution {solution!r}")


def params_from_log(params_row) -> dict:
    """Model parameters from a trial log ``params`` struct (NULL fields dropped)."""
    if params_row is None:
        return {}
    d = params_row.asDict() if hasattr(params_row, "asDict") else dict(params_row)
    return {k: v for k, v in d.items() if v is not None}


def _assemble(df: DataFrame, columns: list[str], fill: float | None = 0.0) -> DataFrame:
    filled = [F.coalesce(F.col(c).cast("double"), F.lit(fill)).alias(c) if fill is not None else F.col(c) for c in columns]
    keep = [c for c in df.columns if c not in columns]
    base = df.select(*keep, *filled)
    if not columns:
        raise ValueError("a model needs at least one feature column")
    return VectorAssembler(inputCols=columns, outputCol="features", handleInvalid="keep").transform(base)


def class_weight_column(train: DataFrame, label: str = "y"):
    """Row weight ``2 n_other / n`` per class and the total weight, from one aggregation."""
    r = train.agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos")
    ).first()
    n, pos = r["n"], r["pos"] or 0
    neg = n - pos
    w_pos = 2.0 * neg / n if n else 0.0
    w_neg = 2.0 * pos / n if n else 0.0
    total = pos * w_pos + neg * w_neg
    return F.when(F.col(label) == 1, F.lit(w_pos)).otherwise(F.lit(w_neg)), total


def _vectors(df: DataFrame, columns: list[str], vector: str | None, fill: float) -> DataFrame:
    """Rows with a ``features`` vector: the stored ``vector`` column when given, else one
    assembled from ``columns``."""
    if vector is None:
        return _assemble(df, columns, fill=fill)
    return df.withColumn("features", F.col(vector)) if vector != "features" else df


def fit_predict(
    train: DataFrame,
    score: DataFrame,
    columns: list[str],
    spec: ModelSpec | CustomModel,
    label: str = "y",
    key: str = "uid",
    keep=(),
    vectors: bool = False,
):
    """Fit ``spec`` on ``train`` and return ``key, *keep, pred`` for every row of ``score``.

    With ``vectors`` the frames carry the stored vectors of a written feature set
    (``features`` and, for scaled logistic models, ``features_z``) instead of being assembled
    from ``columns`` here."""
    keep = [c for c in keep if c != key]
    if isinstance(spec, CustomModel):
        return spec.score(train, score, spec.params).select(key, *keep, "pred")
    p = spec.resolved()
    kind = spec.kind
    if kind in ("ridge", "lasso"):
        stats = train.agg(F.count(F.lit(1)).alias("n"), F.stddev_pop(label).alias("sd")).first()
        n, sd = stats["n"], stats["sd"] or 0.0
        if kind == "ridge":
            est = LinearRegression(regParam=p["alpha"] * sd, elasticNetParam=0.0, solver="normal", standardization=True)
        else:
            est = LinearRegression(
                regParam=p["alpha"] * math.sqrt(n), elasticNetParam=1.0, standardization=True, maxIter=200, tol=1e-8
            )
        est = est.setFeaturesCol("features").setLabelCol("_label").setPredictionCol("_p")
        tr = _vectors(train, columns, "features" if vectors else None, 0.0)
        model = est.fit(tr.select(F.col(label).cast("double").alias("_label"), "features"))
        sc = _vectors(score, columns, "features" if vectors else None, 0.0)
        return model.transform(sc.select(*[c for c in dict.fromkeys([key, *keep])], "features")).select(
            key, *keep, F.col("_p").alias("pred")
        )
    if kind in ("lr_l1", "lr_l2"):
        if vectors:
            vec = "features_z" if p.get("scale", True) else "features"
            tr = _vectors(train, columns, vec, 0.0)
            sc = _vectors(score, columns, vec, 0.0)
        else:
            if p.get("scale", True):
                train = standardize_wide(train.withColumn("_grp", F.lit(0)), columns, "_grp").drop("_grp")
                score = standardize_wide(score.withColumn("_grp", F.lit(0)), columns, "_grp").drop("_grp")
            tr, sc = _assemble(train, columns), _assemble(score, columns)
        weight, total = class_weight_column(train, label)
        c = p["c"]
        est = LogisticRegression(
            regParam=1.0 / (c * total) if total else 0.0,
            elasticNetParam=1.0 if kind == "lr_l1" else 0.0,
            standardization=False,
            maxIter=200,
            tol=1e-7,
            featuresCol="features",
            labelCol="_label",
            weightCol="_w",
            probabilityCol="_prob",
            rawPredictionCol="_raw",
            predictionCol="_p",
        )
        model = est.fit(tr.select(F.col(label).cast("double").alias("_label"), weight.alias("_w"), "features"))
        out = model.transform(sc.select(*[c for c in dict.fromkeys([key, *keep])], "features"))
        return out.select(key, *keep, vector_to_array("_prob")[1].alias("pred"))
    if kind in ("trees", "trees_flipped"):
        model, _ = fit_trees(train, columns, spec, label, vectors=vectors)
        sc = _vectors(score, columns, "features" if vectors else None, TREE_MISSING_FILL)
        out = model.transform(sc.select(*[c for c in dict.fromkeys([key, *keep])], "features"))
        prob = vector_to_array("probability")[1]
        pred = (F.lit(1.0) - prob) if kind == "trees_flipped" else prob
        return out.select(key, *keep, pred.alias("pred"))
    raise ValueError(kind)


def tree_label_and_weight(train: DataFrame, spec: ModelSpec, label: str = "y"):
    p = spec.resolved()
    if spec.kind == "trees_flipped":
        target = F.lit(1) - F.col(label)
        weight = F.when(target == 1, F.lit(float(p["minority_weight"]))).otherwise(F.lit(1.0))
        return target, weight
    counts = train.agg(F.sum(F.when(F.col(label) == 1, 1).otherwise(0)).alias("pos"), F.count(F.lit(1)).alias("n")).first()
    pos, n = counts["pos"] or 0, counts["n"]
    ratio = (n - pos) / pos if pos else 1.0
    return F.col(label), F.when(F.col(label) == 1, F.lit(float(ratio))).otherwise(F.lit(1.0))


def fit_trees(train: DataFrame, columns: list[str], spec: ModelSpec, label: str = "y", vectors: bool = False):
    """Fit boosted trees; returns the model and the assembled training frame."""
    p = spec.resolved()
    target, weight = tree_label_and_weight(train, spec, label)
    data = _vectors(train, columns, "features" if vectors else None, TREE_MISSING_FILL).select(
        target.cast("double").alias("_label"), weight.alias("_w"), "features"
    )
    est = GBTClassifier(
        featuresCol="features",
        labelCol="_label",
        weightCol="_w",
        predictionCol="_p",
        maxIter=int(p["rounds"]),
        stepSize=float(p["eta"]),
        maxDepth=int(p["max_depth"]),
        subsamplingRate=float(p.get("subsample", 1.0)),
        featureSubsetStrategy=str(float(p.get("colsample_bytree", 1.0))),
        minInstancesPerNode=max(1, int(p.get("min_child_weight", 1))),
        maxBins=32,
        seed=2016,
        cacheNodeIds=False,
        checkpointInterval=10,
    )
    return est.fit(data), data
