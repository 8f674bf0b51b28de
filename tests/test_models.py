"""Splits, preprocessing, neighbour search, oversampling and tree explanations."""

from __future__ import annotations

import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.functions.features import engineer_features
from churnscope.operators import models, prep

from conftest import data_dir


@pytest.fixture(scope="module")
def wide(spark):
    return jobs.customer_360(spark, data_dir("sf0.01")).persist()


def test_split_is_exact_and_layout_free(spark, wide):
    split = prep.stratified_split(wide).select("customer_id", "churn_flag", "split")
    rows = split.collect()
    n = len(rows)
    tests = [r for r in rows if r.split == "test"]
    assert len(tests) == math.ceil(0.2 * n)
    for c in (0, 1):
        n_c = sum(1 for r in rows if r.churn_flag == c)
        t_c = sum(1 for r in tests if r.churn_flag == c)
        assert abs(t_c - 0.2 * n_c) <= 1
    shuffled = prep.stratified_split(wide.repartition(7, "tenure")).select("customer_id", "churn_flag", "split")
    assert sorted(map(tuple, shuffled.collect())) == sorted(map(tuple, rows))


def test_split_targets_largest_remainder():
    assert prep.split_targets({0: 7, 1: 3}) == {0: 1, 1: 1}
    got = prep.split_targets({0: 11351, 1: 3649})
    assert sum(got.values()) == 3000 and abs(got[1] - 729.8) <= 1


def test_folds_balanced_per_class(spark, wide):
    folds = prep.stratified_folds(wide.select("customer_id", "churn_flag"), 5)
    sizes = {(r.churn_flag, r.fold): r.n for r in folds.groupBy("churn_flag", "fold").agg(F.count("*").alias("n")).collect()}
    for c in (0, 1):
        per = [sizes.get((c, f), 0) for f in range(5)]
        assert max(per) - min(per) <= 1


def test_preprocessor_keeps_second_of_two_levels(spark, wide):
    feats = engineer_features(wide)
    pre = prep.Preprocessor.fit(feats)
    names = pre.slot_names
    assert "gender_Male" in names and "gender_Female" not in names
    assert names[:14] == list(prep.NUMERIC_FEATURES)
    z = prep.standard_scale_long(feats, pre).groupBy("feature").agg(F.avg("z").alias("m"), F.stddev_pop("z").alias("s"))
    for r in z.collect():
        assert abs(r.m) < 1e-9 and (abs(r.s - 1) < 1e-9 or r.s == 0)


def test_fitted_models_score_after_an_observed_query(spark):
    from pyspark.sql import Observation
    from pyspark.sql import functions as F

    from churnscope.operators import models

    counted = Observation()
    spark.range(3).observe(counted, F.count("*").alias("rows")).collect()
    assert counted.get == {"rows": 3}
    rows = models.model_rows(jobs.customer_360(spark, data_dir("sf0.001")), jobs._scores(spark, data_dir("sf0.001")))
    fitted = models.fit("logistic_regression", rows.where("split = 'train'"))
    test = rows.where("split = 'test'")
    assert len(fitted.score(test).collect()) == test.count()


def test_kernel_attributions_are_efficient(spark):
    from churnscope.operators import kernel_shap, models

    rows = models.model_rows(jobs.customer_360(spark, data_dir("sf0.001")), jobs._scores(spark, data_dir("sf0.001")))
    train = rows.where("split = 'train'")
    fitted = models.fit("logistic_regression", train, None)
    matrix = fitted.pre.transform(rows.orderBy("customer_id").limit(40), vector_col=None)
    train_matrix = fitted.pre.transform(train, vector_col=None).select("features")
    out = kernel_shap.kernel_attributions(matrix, fitted.model, train_matrix, k=5)
    probs = {r.customer_id: r.probability for r in fitted.score(rows.orderBy("customer_id").limit(40)).collect()}
    for r in out.collect():
        assert abs(r.base_value + sum(r.attributions) - probs[r.customer_id]) < 1e-9


def test_fits_read_the_joined_tables_once(spark, monkeypatch):
    seen = []

    def fit(name, train, s):
        seen.extend(train.inputFiles())
        raise InterruptedError

    monkeypatch.setattr(models, "fit", fit)
    with pytest.raises(InterruptedError):
        jobs.logistic_regression(spark, data_dir("sf0.001"))
    assert seen and not any("/customers.parquet" in path for path in seen)
