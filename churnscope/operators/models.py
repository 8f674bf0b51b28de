"""Churn classifiers, cross-validation, tuning and selection on Spark MLlib.

Every candidate is a pipeline of the fitted ``Preprocessor`` (scaling and
one-hot slots learned on its own training rows) and an estimator:

* ``logistic_regression``  L2 logistic regression, balanced class weights
* ``random_forest``        balanced random forest
* ``boosted_trees``        gradient-boosted trees, churners up-weighted
* ``rbf_svm``              RBF kernel approximated by random Fourier
                           features, a linear SVM, and a logistic
                           calibration of the margin on held-out folds
* ``knn``                  exact 25 nearest neighbours, inverse distance

Fits run on executors; only model parameters and metrics come back.
Fold fits of one candidate are submitted from a small thread pool, as
``CrossValidator(parallelism=...)`` does, so independent Spark jobs
overlap.
"""

from __future__ import annotations

import itertools
import json
import math
import random
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark.ml.classification import GBTClassifier, LinearSVC, LogisticRegression, RandomForestClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from churnscope.functions.features import engineer_features
from churnscope.operators import evaluation
from churnscope.operators.prep import SEED, Preprocessor, weight_column
from churnscope.sources.tables import new_run_dir

CANDIDATES = ("logistic_regression", "random_forest", "boosted_trees", "rbf_svm", "knn")
KEY, LABEL = "customer_id", "churn_flag"
# Deepest tree MLlib accepts; an unlimited depth maps to it.
MAX_TREE_DEPTH = 30


@dataclass(frozen=True)
class Settings:
    """Model sizes and search effort."""

    lr_c: float = 1.0
    lr_iterations: int = 2000
    rf_trees: int = 400
    rf_depth: int | None = None
    rf_leaf: int = 3
    rf_features: str = "sqrt"
    gbt_rounds: int = 400
    gbt_rate: float = 0.05
    gbt_depth: int = 4
    gbt_rows: float = 0.9
    gbt_features: float = 0.8
    svm_c: float = 1.0
    svm_components: int = 300
    knn_k: int = 25
    knn_p: int = 2
    calibration_folds: int = 5
    folds: int = 5
    trials: int = 15
    parallelism: int = 4


FULL = Settings()
# The shipped forest: 500 trees, depth 8, leaf of at least 10, sqrt of the slots.
SHIPPED_FOREST_PARAMS = {"n_estimators": 500, "max_depth": 8, "min_samples_leaf": 10, "max_features": "sqrt"}

# Search grids of the tuning step.
GRIDS: dict[str, dict[str, list[Any]]] = {
    "logistic_regression": {"C": [float(10 ** (-3 + 5 * i / 19)) for i in range(20)]},
    "random_forest": {
        "n_estimators": [300, 500],
        "max_depth": [6, 8, 12, None],
        "min_samples_leaf": [1, 3, 5, 10],
        "max_features": ["sqrt", 0.4, 0.6],
    },
    "boosted_trees": {
        "n_estimators": [300, 500, 800],
        "max_depth": [3, 4, 5, 6],
        "learning_rate": [0.02, 0.05, 0.1],
        "subsample": [0.7, 0.85, 1.0],
        "colsample": [0.6, 0.8, 1.0],
    },
    "rbf_svm": {"C": [0.5, 1.0, 3.0, 10.0], "gamma": ["scale", 0.05, 0.1]},
    "knn": {"n_neighbors": [15, 25, 40, 60], "p": [1, 2]},
}


def default_params(name: str, s: Settings) -> dict[str, Any]:
    if name == "logistic_regression":
        return {"C": s.lr_c}
    if name == "random_forest":
        return {"n_estimators": s.rf_trees, "max_depth": s.rf_depth, "min_samples_leaf": s.rf_leaf,
                "max_features": s.rf_features}
    if name == "boosted_trees":
        return {"n_estimators": s.gbt_rounds, "max_depth": s.gbt_depth, "learning_rate": s.gbt_rate,
                "subsample": s.gbt_rows, "colsample": s.gbt_features}
    if name == "rbf_svm":
        return {"C": s.svm_c, "gamma": "scale"}
    if name == "knn":
        return {"n_neighbors": s.knn_k, "p": s.knn_p}
    raise ValueError(name)


def sample_grid(name: str, trials: int, seed: int = SEED) -> list[dict[str, Any]]:
    """``trials`` distinct settings drawn from the grid (all of it when smaller), seeded."""
    grid = GRIDS[name]
    keys = list(grid)
    combos = [dict(zip(keys, values)) for values in itertools.product(*(grid[k] for k in keys))]
    if len(combos) <= trials:
        return combos
    rng = random.Random(seed)
    return [combos[i] for i in sorted(rng.sample(range(len(combos)), trials))]


def params_text(params: dict[str, Any]) -> str:
    return json.dumps(params, sort_keys=True)


@dataclass
class Fitted:
    """A fitted candidate: preprocessing plus the estimator(s) it needs to score."""

    name: str
    params: dict[str, Any]
    pre: Preprocessor
    model: Any = None
    extra: dict[str, Any] = field(default_factory=dict)

    def score(self, rows: DataFrame) -> DataFrame:
        """Rows (engineered features) plus ``probability`` of churn."""
        return score_with(self, rows)


def model_rows(wide: DataFrame, model_scores: DataFrame) -> DataFrame:
    """Engineered customer_360 rows with the split and fold stored with earlier scores."""
    labels = model_scores.select(KEY, "split", "fold").distinct()
    return engineer_features(wide, keep=(KEY, LABEL)).join(labels, KEY)


def _prob(col: str = "probability") -> Any:
    return vector_to_array(F.col(col))[1]


def _reloaded(model: Any, rows: DataFrame) -> Any:
    """A fitted MLlib model without its training summary.

    The summary holds the session, which cannot be sent to tasks once it has
    observed a query; it is not saved, so a reloaded model has none.
    """
    path = f"{new_run_dir(rows.sparkSession, 'estimator')}/model"
    model.write().save(path)
    return type(model).load(path)


def fit(name: str, train: DataFrame, params: dict[str, Any] | None = None, s: Settings = FULL,
        fold_col: str | None = "fold") -> Fitted:
    """Fit a candidate on engineered training rows (preprocessing refitted on them)."""
    params = dict(params or default_params(name, s))
    pre = Preprocessor.fit(train)
    matrix = pre.transform(train)
    if name == "logistic_regression":
        weighted = matrix.withColumn("w", weight_column(train, "balanced"))
        total_w = weighted.agg(F.sum("w")).collect()[0][0]
        lr = LogisticRegression(featuresCol="vec", labelCol=LABEL, weightCol="w", maxIter=s.lr_iterations,
                                regParam=1.0 / (params["C"] * total_w), elasticNetParam=0.0,
                                standardization=False, tol=1e-6)
        return Fitted(name, params, pre, _reloaded(lr.fit(weighted), train))
    if name == "random_forest":
        depth = params["max_depth"]
        feats = params["max_features"]
        rf = RandomForestClassifier(
            featuresCol="vec", labelCol=LABEL, weightCol="w",
            numTrees=params["n_estimators"],
            maxDepth=MAX_TREE_DEPTH if depth is None else depth,
            minInstancesPerNode=params["min_samples_leaf"],
            featureSubsetStrategy=str(feats), seed=SEED, maxBins=32,
        )
        weighted = matrix.withColumn("w", weight_column(train, "balanced"))
        return Fitted(name, params, pre, _reloaded(rf.fit(weighted), train))
    if name == "boosted_trees":
        gbt = GBTClassifier(
            featuresCol="vec", labelCol=LABEL, weightCol="w",
            maxIter=params["n_estimators"], stepSize=params["learning_rate"],
            maxDepth=params["max_depth"], subsamplingRate=params["subsample"],
            featureSubsetStrategy=str(params["colsample"]), seed=SEED,
        )
        weighted = matrix.withColumn("w", weight_column(train, "boosting"))
        return Fitted(name, params, pre, gbt.fit(weighted))
    if name == "rbf_svm":
        return _fit_svm(train, pre, params, s, fold_col)
    if name == "knn":
        return Fitted(name, params, pre, None, {"train": matrix.select(KEY, LABEL, "features")})
    raise ValueError(name)


def score_with(f: Fitted, rows: DataFrame) -> DataFrame:
    matrix = f.pre.transform(rows)
    if f.name in ("logistic_regression", "random_forest", "boosted_trees"):
        out = f.model.transform(matrix)
        return out.withColumn("probability", _prob()).drop("vec", "rawPrediction", "prediction", "features")
    if f.name == "rbf_svm":
        return _score_svm(f, matrix)
    if f.name == "knn":
        from churnscope.operators.neighbours import knn_probability

        return knn_probability(
            matrix.drop("vec"), f.extra["train"], k=f.params["n_neighbors"], p=f.params["p"]
        ).drop("features")
    raise ValueError(f.name)


# --- kernel SVM by random Fourier features ------------------------------------


def _rff_udf(weights: np.ndarray, offsets: np.ndarray):
    scale = math.sqrt(2.0 / len(offsets))

    @F.pandas_udf(T.ArrayType(T.DoubleType()))
    def rff(x: pd.Series) -> pd.Series:
        m = np.stack(x.to_numpy())
        z = scale * np.cos(m @ weights + offsets)
        return pd.Series(list(z))

    return rff


def _svm_gamma(matrix: DataFrame, params: dict[str, Any], width: int) -> float:
    if params["gamma"] != "scale":
        return float(params["gamma"])
    flat = matrix.select(F.explode("features").alias("v")).agg(F.var_pop("v")).collect()[0][0] or 0.0
    return 1.0 / (width * flat) if flat > 0 else 1.0


def _svm_model(matrix: DataFrame, train: DataFrame, c: float) -> Any:
    weighted = matrix.withColumn("w", weight_column(train, "balanced"))
    total_w = weighted.agg(F.sum("w")).collect()[0][0]
    svc = LinearSVC(featuresCol="rvec", labelCol=LABEL, weightCol="w", regParam=1.0 / (c * total_w),
                    maxIter=100, standardization=False)
    return _reloaded(svc.fit(weighted), matrix)


def _fit_svm(train: DataFrame, pre: Preprocessor, params: dict[str, Any], s: Settings,
             fold_col: str | None) -> Fitted:
    matrix = pre.transform(train)
    width = len(pre.slot_names)
    gamma = _svm_gamma(matrix, params, width)
    rng = np.random.default_rng(SEED)
    weights = rng.normal(0.0, math.sqrt(2.0 * gamma), size=(width, s.svm_components))
    offsets = rng.uniform(0.0, 2.0 * math.pi, size=s.svm_components)
    rff = _rff_udf(weights, offsets)

    def lift(df: DataFrame) -> DataFrame:
        return df.withColumn("rvec", array_to_vector(rff(F.col("features"))))

    lifted = lift(matrix)
    final = _svm_model(lifted, train, params["C"])
    # Platt calibration on margins of rows held out from the SVM that scored them:
    # the given folds when there are enough of them, else two seeded halves.
    if fold_col and fold_col in train.columns and s.calibration_folds >= 3:
        part = F.col(fold_col)
        parts = sorted(r[0] for r in train.select(fold_col).distinct().collect() if r[0] is not None)
    else:
        part = F.pmod(F.xxhash64(F.lit("calibration"), F.col(KEY)), F.lit(2))
        parts = [0, 1]
    lifted = lifted.withColumn("_part", part)
    held = []
    for f in parts:
        inner = lifted.where(F.col("_part") != f)
        model = _svm_model(inner, inner, params["C"])
        held.append(model.transform(lifted.where(F.col("_part") == f)).select(LABEL, "rawPrediction"))
    margins = held[0]
    for h in held[1:]:
        margins = margins.unionByName(h)
    margins = margins.select(LABEL, array_to_vector(F.array(vector_to_array("rawPrediction")[1])).alias("m"))
    platt = LogisticRegression(featuresCol="m", labelCol=LABEL, regParam=0.0, maxIter=100).fit(margins)
    a, b = float(platt.coefficients[0]), float(platt.intercept)
    if a <= 0:
        a, b = 1.0, 0.0
    return Fitted("rbf_svm", params, pre, final, {"rff": rff, "a": a, "b": b})


def _score_svm(f: Fitted, matrix: DataFrame) -> DataFrame:
    lifted = matrix.withColumn("rvec", array_to_vector(f.extra["rff"](F.col("features"))))
    out = f.model.transform(lifted)
    margin = vector_to_array("rawPrediction")[1]
    p = F.lit(1.0) / (F.lit(1.0) + F.exp(-(F.lit(f.extra["a"]) * margin + F.lit(f.extra["b"]))))
    return out.withColumn("probability", p).drop("vec", "rvec", "rawPrediction", "prediction", "features")


# --- evaluation ------------------------------------------------------------------


def test_metrics(model: Fitted, test: DataFrame) -> dict[str, float]:
    scored = model.score(test).withColumn("run_id", F.lit(model.name))
    auc = evaluation.roc_auc(scored).collect()[0]["roc_auc"]
    ap = evaluation.average_precision(scored).collect()[0]["pr_auc"]
    m = evaluation.classification_metrics(scored, thresholds=(0.5,)).collect()[0]
    return {
        "test_roc_auc": None if auc is None else round(auc, 4),
        "test_pr_auc": None if ap is None else round(ap, 4),
        "test_accuracy": m["accuracy"],
        "test_precision": m["precision"],
        "test_recall": m["recall"],
        "test_f1": m["f1"],
    }
