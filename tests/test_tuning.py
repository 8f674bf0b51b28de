"""Fits inside tasks: trees against exhaustive search, Shapley values against all subsets, and the training run."""

from __future__ import annotations

import math
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnscope import jobs
from churnscope.operators import classifiers, models, trees
from churnscope.plans import tuning

from conftest import data_dir

# Small fits, so that the whole run ends soon.
SMALL = models.Settings(rf_trees=20, rf_depth=6, gbt_rounds=30, trials=2)


def made_up_rows(seed, count, slots=4):
    draw = np.random.default_rng(seed)
    matrix = draw.integers(0, 6, (count, slots)).astype(float)
    labels = (matrix[:, 0] * matrix[:, 1] + draw.normal(0, 3, count) > 7).astype(np.int64)
    return matrix, labels


def best_split(matrix, labels, weights, least):
    """The lowest weighted squared error of any split, by trying them all."""
    error = lambda rows: (weights[rows] * (labels[rows] - np.average(labels[rows], weights=weights[rows])) ** 2).sum()
    found = [
        error(left) + error(~left)
        for slot in range(matrix.shape[1])
        for value in np.unique(matrix[:, slot])[:-1]
        if min((left := matrix[:, slot] <= value).sum(), (~left).sum()) >= least
    ]
    return min(found, default=error(np.ones(len(labels), bool)))


@pytest.mark.parametrize("least", [1, 5])
def test_every_split_is_the_best_one(least):
    matrix, labels = made_up_rows(1, 120)
    weights = np.where(labels == 1, 2.0, 1.0)
    edges = trees.bin_edges(matrix)
    bins = trees.to_bins(matrix, edges)
    grown = trees.grow(bins, np.arange(120), np.zeros(120, int), weights * labels, weights, 3, least_rows=least)
    at = {0: np.ones(120, bool)}
    for node in np.flatnonzero(grown.slot >= 0):
        rows = at[node]
        left = rows & (bins[:, grown.slot[node]] <= grown.cut[node])
        at |= {grown.left[node]: left, grown.right[node]: rows & ~left}
        error = sum((weights[r] * (labels[r] - np.average(labels[r], weights=weights[r])) ** 2).sum() for r in (left, rows & ~left))
        assert math.isclose(error, best_split(matrix[rows], labels[rows], weights[rows], least), abs_tol=1e-9)
    assert len(at) > 5


def test_attributions_match_all_subsets():
    matrix, labels = made_up_rows(2, 150)
    params = {"n_estimators": 5, "max_depth": None, "min_samples_leaf": 3, "max_features": 0.9}
    model = classifiers.Forest.fit(matrix, labels, params, 3)
    t, bins = model.trees, trees.to_bins(matrix, model.edges)

    def value(node, row, known):
        if t.slot[node] < 0:
            return t.value[node]
        if t.slot[node] in known:
            return value(t.left[node] if row[t.slot[node]] <= t.cut[node] else t.right[node], row, known)
        return sum(t.cover[c] * value(c, row, known) for c in (t.left[node], t.right[node])) / t.cover[node]

    got, base = model.attributions(matrix)
    assert np.allclose(base + got.sum(axis=1), model.probability(matrix))
    for i in range(8):
        whole = lambda known: sum(value(root, bins[i], known) for root in t.roots) / 5
        for slot in range(4):
            others = [s for s in range(4) if s != slot]
            want = sum(
                (whole({*known, slot}) - whole(set(known))) / (4 * math.comb(3, size))
                for size in range(4)
                for known in combinations(others, size)
            )
            assert math.isclose(got[i, slot], want, abs_tol=1e-12)


def test_looked_up_values_equal_those_of_each_row(monkeypatch):
    rng = np.random.default_rng(3)
    bins, labels = rng.integers(0, 6, (400, 12)).astype(np.uint8), rng.integers(0, 2, 400)
    forest = trees.grow_forest(bins, labels, np.ones(400), 4, 8, 2, 0.5, 1)
    found, base = trees.attributions(forest, bins, 12)
    monkeypatch.setattr(trees, "TABLED", 0)
    by_row, same_base = trees.attributions(forest, bins, 12)
    assert np.allclose(found, by_row, atol=1e-12) and base == same_base


def test_deep_trees_add_up():
    # One row a leaf: paths are as long as they get.
    matrix = np.random.default_rng(4).normal(size=(3000, 3)).cumsum(axis=0)
    labels = (np.arange(3000) % 2).astype(np.int64)
    params = {"n_estimators": 2, "max_depth": None, "min_samples_leaf": 1, "max_features": 0.4}
    model = classifiers.Forest.fit(matrix, labels, params, 5)
    values, base = model.attributions(matrix[::50])
    assert np.allclose(base + values.sum(axis=1), model.probability(matrix[::50]), atol=1e-9)


@pytest.mark.parametrize("name", models.CANDIDATES)
def test_candidates_rank_refit_and_reload(name):
    matrix, labels = made_up_rows(6, 900)
    params = models.default_params(name, SMALL)
    fit = lambda: classifiers.KINDS[name].fit(matrix[:700], labels[:700], params, 42)
    model = fit()
    probability = model.probability(matrix[700:])
    assert classifiers.held_out_metrics(labels[700:], probability)["roc_auc"] > 0.75
    assert np.array_equal(fit().probability(matrix[700:]), probability)
    assert np.array_equal(classifiers.load(name, classifiers.dump(model)).probability(matrix[700:]), probability)


def test_held_out_metrics_count_ties_half():
    got = classifiers.held_out_metrics(np.array([1, 0, 1, 0]), np.array([0.5, 0.5, 0.9, 0.1]))
    assert got == {"roc_auc": 0.875, "recall": 1.0, "precision": 2 / 3, "f1": 0.8}
    assert set(classifiers.held_out_metrics(np.zeros(2, int), np.zeros(2)).values()) == {0.0}


def test_new_churners_lie_between_known_ones():
    matrix, labels = made_up_rows(7, 60)
    matrix[labels == 1] += 100
    rows, all_labels = tuning.oversample(matrix, labels, 5, 1)
    assert np.bincount(all_labels).tolist() == [max(np.bincount(labels))] * 2
    assert rows[60:].min() >= 100 and (rows[:60] == matrix).all()
    for few in (0, 1, 2):
        some = np.append(np.zeros(5, int), np.ones(few, int))
        assert len(tuning.oversample(np.eye(5 + few), some, 5, 1)[1]) == (10 if few == 2 else 5 + few)


@pytest.fixture(scope="module")
def rows(spark):
    return tuning.workflow_rows(jobs.customer_360(spark, data_dir("sf0.001"))).persist()


def test_matrix_equals_that_of_spark(spark, rows):
    train = rows.where("split = 'train'")
    sample = tuning.gather(train)
    matrix, prepared = tuning.prepare(sample, sample.folds != 2)
    from churnscope.operators.prep import Preprocessor

    pre = Preprocessor.fit(train.where("fold <> 2"))
    want = np.array([r.features for r in pre.transform(train, vector_col=None).select("features").collect()])
    assert [list(v) for _, v in pre.levels] == prepared["levels"]
    order = lambda m: m[np.lexsort(np.round(m, 6).T)]
    assert np.allclose(order(matrix), order(want))


def test_stopped_run_goes_on_where_it_ended(spark, rows, tmp_path, monkeypatch):
    monkeypatch.setattr(tuning, "FITS_A_CORE", 1)
    sample = tuning.gather(rows.where("split = 'train'"))
    fits = [tuning.Fit("logistic_regression", {"C": c}, f) for c in (0.1, 1.0, 10.0) for f in range(5)]
    whole = tuning.finished_fits(spark, sample, fits, str(tmp_path / "whole"))
    ledger, run = str(tmp_path / "stopped"), tuning.run_fit

    def fails_at_last(sample, fit):
        if fit.params["C"] == 10.0 and fit.fold == 4:
            raise RuntimeError("stopped")
        return run(sample, fit)

    monkeypatch.setattr(tuning, "run_fit", fails_at_last)
    with pytest.raises(Exception, match="stopped"):
        tuning.finished_fits(spark, sample, fits, ledger)
    done = spark.read.schema(tuning.LEDGER).parquet(ledger).count()
    assert 0 < done < 15
    monkeypatch.setattr(tuning, "run_fit", run)
    again = tuning.finished_fits(spark, sample, fits, ledger)
    assert again == whole and spark.read.schema(tuning.LEDGER).parquet(ledger).count() == 15


def test_training_run(spark, rows, tmp_path):
    found = tuning.Tuning(rows, str(tmp_path / "fits"), SMALL)
    board = tuning.train_churn_model(found, str(tmp_path / "model")).collect()
    assert {r.model_name for r in board} == set(models.CANDIDATES)
    chosen = [r for r in board if r.selected]
    assert len(chosen) == 1 and chosen[0].tuned_cv_roc_auc == max(r.tuned_cv_roc_auc or 0 for r in board)
    card = spark.read.parquet(str(tmp_path / "model" / "card")).first()
    assert card.model_name == chosen[0].model_name and card.decision_threshold == chosen[0].threshold
    for point in (card.at_default, card.at_threshold):
        assert point.tn + point.fp + point.fn + point.tp == card.test_rows
    held = found.out_of_fold()
    assert held.count() == found.train.count() == card.trained_rows
    # The saved model scores the book at its own threshold.
    wide = jobs.customer_360(spark, data_dir("sf0.001"))
    scored = tuning.score_book(spark, wide, str(tmp_path / "model"), str(tmp_path / "book"))
    assert {r.decision_threshold for r in scored.select("decision_threshold").distinct().collect()} == {card.decision_threshold}
    assert scored.where(F.col("flagged_for_outreach") != (F.col("churn_probability") >= card.decision_threshold)).isEmpty()
    empty = tuning.score_book(spark, wide.limit(0), str(tmp_path / "model"), str(tmp_path / "no-book"))
    assert empty.isEmpty() and spark.read.parquet(str(tmp_path / "no-book" / "summary")).first().scored == 0


def test_reloaded_candidates_and_reasons(spark, rows, tmp_path):
    found = tuning.Tuning(rows, str(tmp_path / "fits"), SMALL)
    both = tuning.candidate_bundles(found, str(tmp_path / "candidates"))
    counts = both.groupBy("model_name").agg(F.count("*").alias("n"), F.count_if(F.expr("probability = reloaded_probability")).alias("same"))
    assert {(r.n, r.same) for r in counts.collect()} == {(found.test.count(),) * 2} and counts.count() == 5
    for model in found.candidates():
        got = tuning.with_model_reasons(model)(found.test).select("risk_factors", "protective_factors").collect()
        factors = [len(r.risk_factors) + len(r.protective_factors) for r in got]
        assert (max(factors) == 0) == (model.name in ("rbf_svm", "knn"))


def test_joined_columns_give_the_same_sums():
    rng = np.random.default_rng(3)
    level, value = rng.integers(0, 5, 400), rng.integers(0, 20, 400)
    bins = np.column_stack([value, *[level == i for i in range(5)], value > 9]).astype(np.uint8)
    packs = trees.Packs(bins)
    assert len(packs.parts) == 1
    at, weight = rng.integers(0, 3, 400), rng.random(400)
    (sums,) = packs.sums(np.arange(400), at, [weight], 3)
    for node in range(3):
        for slot in range(bins.shape[1]):
            for cut in range(trees.BINS):
                assert sums[node, slot, cut] == pytest.approx(weight[(at == node) & (bins[:, slot] <= cut)].sum())


def test_scoring_is_spread_over_all_cores(spark, tmp_path):
    rows = models.model_rows(jobs.customer_360(spark, data_dir("sf0.001")), jobs._scores(spark, data_dir("sf0.001")))
    found = tuning.Tuning(rows.coalesce(1), str(tmp_path / "fits"), SMALL)
    assert found.test.rdd.getNumPartitions() >= spark.sparkContext.defaultParallelism
    assert found.test.count() == rows.where("split = 'test'").count()


def test_absolute_distances_over_several_blocks_are_exact():
    matrix, labels = made_up_rows(5, 3 * classifiers.BLOCK + 7)
    model = classifiers.Neighbours.fit(matrix, labels, {"n_neighbors": 3, "p": 1}, 0)
    assert np.array_equal(model._distances(matrix[:9]), np.abs(matrix[:9, None] - matrix).sum(axis=2))


def test_equal_distances_to_neighbours_go_by_order():
    rng = np.random.default_rng(8)
    rows = rng.integers(0, 3, size=(2 * classifiers.COMPARED + 50, 6)).astype(float)
    labels = rng.integers(0, 2, size=len(rows))
    asked = rng.integers(0, 3, size=(300, 6)) + np.where(np.arange(300) % 2, 0.5, 0.0)[:, None]
    model = classifiers.Neighbours.fit(rows, labels, {"n_neighbors": 25, "p": 2}, 0)
    for row, found in zip(asked, model.probability(asked)):
        away = np.sqrt(((rows - row) ** 2).sum(axis=1))
        near = np.argsort(away, kind="stable")[:25]
        weight = away[near] == 0 if (away[near] == 0).any() else 1 / away[near]
        assert found == pytest.approx((weight * labels[near]).sum() / weight.sum(), abs=1e-12)
