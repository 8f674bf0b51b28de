"""Training of a churn model: many fits in parallel tasks, each on the same rows in memory.

Training rows are gathered once, up to a documented number, and sent to all
tasks. A task fits one candidate with one setting, leaves out one fold and
reports how well it ranks that fold. Every finished fit is a row of a ledger, a
Parquet folder: a run that was stopped, or a later step that needs the same fit,
takes it from there. Keys include a checksum of the rows, so that other data
never meets old results.
"""

from __future__ import annotations

import hashlib
import json
import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from typing import Any

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from churnscope.functions.features import CATEGORICAL_FEATURES, NUMERIC_FEATURES, engineer_features
from churnscope.operators import classifiers, evaluation, trees
from churnscope.operators.explain import LinearModel, Slot, with_reasons
from churnscope.operators.models import CANDIDATES, FULL, KEY, LABEL, Settings, default_params, params_text, sample_grid
from churnscope.operators.prep import SEED, Preprocessor, seeded_hash, stratified_folds, stratified_split
from churnscope.operators.scoring import medium_floor
from churnscope.plans.book import linear_reasons, run_score_book
from churnscope.sources.tables import new_run_dir, spread

# Tasks get the code of the fits with the job, so executors need not have this package.
for module in (trees, classifiers):
    cloudpickle.register_pickle_by_value(module)

# Training rows that are gathered; of a larger book, a seeded sample of about this size.
MOST_ROWS = 100_000
# Fits that are written to the ledger together, for each core.
FITS_A_CORE = 4
BOOK_SIZE = 500_000

LEDGER = (
    "key string, name string, params string, fold int, roc_auc double, recall double, precision double, f1 double, "
    "preprocessor string, model binary"
)


@dataclass(frozen=True)
class Fit:
    """One fit: fold ``fold`` is left out and scored; with none, all rows are used."""

    name: str
    params: dict[str, Any]
    fold: int | None = None
    keep_model: bool = False
    oversample: bool = False


@dataclass
class Sample:
    """Training rows as arrays; categories are numbered by their sorted values, -1 for none."""

    numerics: np.ndarray
    codes: np.ndarray
    levels: list[list[str]]
    labels: np.ndarray
    folds: np.ndarray
    digest: str = field(init=False)

    def __post_init__(self) -> None:
        parts = (self.numerics, self.codes, self.labels, self.folds, np.frombuffer(json.dumps(self.levels).encode(), np.uint8))
        self.digest = hashlib.sha256(b"".join(np.ascontiguousarray(p).tobytes() for p in parts)).hexdigest()

    def key(self, fit: Fit) -> str:
        about = [self.digest, fit.name, params_text(fit.params), fit.fold, fit.keep_model, fit.oversample, SEED]
        return hashlib.sha256(json.dumps(about).encode()).hexdigest()


def gather(train: DataFrame, most_rows: int = MOST_ROWS) -> Sample:
    """Engineered training rows (``churn_flag``, ``fold`` and the features) in a fixed order."""
    order = F.xxhash64(*sorted(train.columns))
    share = most_rows / max(train.count(), 1)
    if share < 1:
        train = train.where(F.pmod(seeded_hash(SEED + 7, KEY, order), F.lit(1 << 30)) < int(share * (1 << 30)))
    columns = [F.col(c).cast("double") for c in NUMERIC_FEATURES] + [F.col(c).cast("string") for c in CATEGORICAL_FEATURES]
    table = train.select(KEY, order.alias("_order"), LABEL, "fold", *columns).toPandas()
    table = table.sort_values([KEY, "_order"], kind="stable")
    found = [pd.factorize(table[c], sort=True) for c in CATEGORICAL_FEATURES]
    return Sample(
        table[list(NUMERIC_FEATURES)].to_numpy(float),
        np.stack([codes for codes, _ in found], axis=1).astype(np.int16).reshape(len(table), -1),
        [list(values) for _, values in found],
        table[LABEL].to_numpy(np.int64),
        table["fold"].fillna(-1).to_numpy(np.int64),
    )


def prepare(sample: Sample, train: np.ndarray) -> tuple[np.ndarray, dict[str, Any]]:
    """Matrix of all rows, with means, deviations and levels taken from the rows of ``train`` only."""
    numerics = sample.numerics[train]
    means, deviations = (np.nan_to_num(f(numerics, axis=0)) for f in (np.nanmean, np.nanstd))
    deviations = np.where(deviations > 0, deviations, 1.0)
    slots, levels = [np.nan_to_num((sample.numerics - means) / deviations)], []
    for i, names in enumerate(sample.levels):
        seen = np.unique(sample.codes[train, i])
        seen = seen[seen >= 0]
        seen = seen[1:] if len(seen) == 2 else seen
        slots.append(sample.codes[:, i, None] == seen)
        levels.append([names[j] for j in seen])
    return np.column_stack(slots).astype(float), {"means": means.tolist(), "deviations": deviations.tolist(), "levels": levels}


def oversample(matrix: np.ndarray, labels: np.ndarray, neighbours: int, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Add rows between churners and their nearest churners until both classes are equal."""
    minority = int(labels.sum() * 2 < len(labels))
    rows = matrix[labels == minority]
    need = len(labels) - 2 * len(rows)
    if need <= 0 or len(rows) < 2:
        return matrix, labels
    rng = np.random.default_rng(seed)
    base = np.resize(rng.permutation(len(rows)), need)
    count = min(neighbours, len(rows) - 1)
    near = np.empty((len(rows), count), np.int64)
    for first in range(0, len(rows), classifiers.CHUNK):
        part = rows[first : first + classifiers.CHUNK]
        squares = (rows**2).sum(axis=1) - 2 * part @ rows.T
        squares[np.arange(len(part)), first + np.arange(len(part))] = np.inf
        near[first : first + len(part)] = np.argpartition(squares, count - 1, axis=1)[:, :count]
    other = rows[near[base, rng.integers(0, count, need)]]
    new = rows[base] + rng.random((need, 1)) * (other - rows[base])
    return np.vstack([matrix, new]), np.append(labels, np.full(need, minority))


def run_fit(sample: Sample, fit: Fit) -> dict[str, Any]:
    """Fit, and measure on the fold that was left out."""
    train = np.ones(len(sample.labels), bool) if fit.fold is None else sample.folds != fit.fold
    matrix, prepared = prepare(sample, train)
    rows, labels = matrix[train], sample.labels[train]
    if fit.oversample:
        rows, labels = oversample(rows, labels, 5, SEED)
        model = classifiers.Boosted.fit(rows, labels, fit.params, SEED, np.ones(len(labels)))
    else:
        model = classifiers.KINDS[fit.name].fit(rows, labels, fit.params, SEED)
    metrics = dict.fromkeys(("roc_auc", "recall", "precision", "f1"))
    if fit.fold is not None:
        metrics = classifiers.held_out_metrics(sample.labels[~train], model.probability(matrix[~train]))
    return metrics | {
        "name": fit.name,
        "params": json.dumps(fit.params, sort_keys=True),
        "fold": fit.fold,
        "preprocessor": json.dumps(prepared),
        "model": classifiers.dump(model) if fit.keep_model else None,
    }


def finished_fits(spark: SparkSession, sample: Sample, fits: list[Fit], ledger: str) -> dict[str, Row]:
    """Metrics of all ``fits`` by key; those that ``ledger`` lacks are run and added to it, some at a time."""
    spark.createDataFrame([], LEDGER).write.mode("append").parquet(ledger)  # so that the folder exists
    stored = lambda: spark.read.schema(LEDGER).parquet(ledger).drop("model")
    done = {r.key for r in stored().select("key").distinct().collect()}
    keyed = {sample.key(fit): fit for fit in fits}
    open_fits = [(key, fit) for key, fit in keyed.items() if key not in done]
    wave = FITS_A_CORE * spark.sparkContext.defaultParallelism
    for first in range(0, len(open_fits), wave):
        part = open_fits[first : first + wave]

        def work(batches: Iterator[pd.DataFrame], part=part, run_fit=run_fit) -> Iterator[pd.DataFrame]:
            for batch in batches:
                for i in batch["id"]:
                    key, fit = part[i]
                    yield pd.DataFrame([{"key": key, **run_fit(sample, fit)}])[columns]

        columns = [f.split()[0] for f in LEDGER.split(", ")]
        spark.range(len(part), numPartitions=len(part)).mapInPandas(work, LEDGER).write.mode("append").parquet(ledger)
    # Two runs at once may both have added a fit; their rows are equal.
    return {r.key: r for r in stored().collect() if r.key in keyed}


@dataclass
class Trained:
    """A fitted candidate with all that it needs to score engineered rows."""

    name: str
    params: dict[str, Any]
    pre: Preprocessor
    raw: bytes

    def outputs(self, matrix: DataFrame, column: str = "features") -> DataFrame:
        """Add ``probability`` to rows of the model matrix."""
        name, raw, load = self.name, self.raw, classifiers.load

        @F.pandas_udf("double")
        def probability(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            model = load(name, raw)
            for batch in batches:
                yield pd.Series(model.probability(np.stack(batch)) if len(batch) else [], dtype=float)

        return matrix.withColumn("probability", probability(column))

    def score(self, rows: DataFrame) -> DataFrame:
        return self.outputs(self.pre.transform(rows, "_matrix", vector_col=None), "_matrix").drop("_matrix")

    def explain(self, matrix: DataFrame, column: str = "features") -> DataFrame:
        """Add exact ``attributions`` per slot and ``base_value``: shares for a forest, log-odds for boosted trees."""
        name, raw, load = self.name, self.raw, classifiers.load

        @F.pandas_udf("attributions array<double>, base_value double")
        def explained(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
            model = load(name, raw)
            for batch in batches:
                values, base = model.attributions(np.stack(batch)) if len(batch) else ([], 0.0)
                yield pd.DataFrame({"attributions": list(values), "base_value": np.full(len(batch), base)})

        return matrix.withColumn("_explained", explained.asNondeterministic()(column)).select("*", "_explained.*").drop("_explained")


def trained(spark: SparkSession, sample: Sample, fits: list[Fit], ledger: str) -> list[Trained]:
    """Fitted candidates for ``fits``, in their order."""
    wanted = [Fit(f.name, f.params, f.fold, True, f.oversample) for f in fits]
    finished_fits(spark, sample, wanted, ledger)
    keys = [sample.key(f) for f in wanted]
    rows = spark.read.schema(LEDGER).parquet(ledger).where(F.col("key").isin(keys)).dropDuplicates(["key"]).collect()
    by_key = {r.key: r for r in rows}
    return [_trained(by_key[key]) for key in keys]


def _trained(row: Row) -> Trained:
    found = json.loads(row.preprocessor)
    pre = Preprocessor(found["means"], found["deviations"], list(zip(CATEGORICAL_FEATURES, found["levels"])))
    return Trained(row.name, json.loads(row.params), pre, bytes(row.model))


class Tuning:
    """Comparison, search and choice of a model over engineered rows with ``split`` and ``fold``."""

    def __init__(self, rows: DataFrame, ledger: str, settings: Settings = FULL, most_rows: int = MOST_ROWS):
        self.spark, self.settings, self.ledger = rows.sparkSession, settings, ledger
        path = f"{new_run_dir(self.spark, 'model-rows')}/rows"
        rows.write.parquet(path)
        self.rows = self.spark.read.parquet(path)
        self.train = self.rows.where(F.col("split") == "train")
        self.test = spread(self.rows.where(F.col("split") == "test"))
        self.sample = gather(self.train, most_rows)
        self.folds = sorted(set(self.sample.folds[self.sample.folds >= 0].tolist()))
        self.found: dict[str, Row] = {}

    def _means(self, settings: list[Fit]) -> list[dict[str, float]]:
        """Mean over folds of every metric, 4 places, for each setting."""
        fits = [[Fit(s.name, s.params, f, s.keep_model, s.oversample) for f in self.folds] for s in settings]
        new = [f for part in fits for f in part if self.sample.key(f) not in self.found]
        if new:
            self.found |= finished_fits(self.spark, self.sample, new, self.ledger)
        by_setting = [[self.found[self.sample.key(f)] for f in part] for part in fits]
        return [
            {m: round(math.fsum(r[m] for r in part) / max(len(part), 1), 4) for m in ("roc_auc", "recall", "precision", "f1")}
            for part in by_setting
        ]

    def fit_candidates(self) -> None:
        """Run the fits of all candidates at once, over all rows and without each fold, the longest first."""
        slow_first = sorted(CANDIDATES, key=("random_forest", "knn", "rbf_svm", "boosted_trees", "logistic_regression").index)
        fits = [Fit(n, default_params(n, self.settings), f, f is None) for n in slow_first for f in (None, *self.folds)]
        self.found |= finished_fits(self.spark, self.sample, fits, self.ledger)

    def cross_validated(self) -> dict[str, dict[str, float]]:
        means = self._means([Fit(name, default_params(name, self.settings)) for name in CANDIDATES])
        return dict(zip(CANDIDATES, means))

    def tuned_names(self) -> list[str]:
        """The two candidates that rank best, ties by name."""
        found = self.cross_validated()
        return sorted(found, key=lambda name: (-found[name]["roc_auc"], name))[:2]

    def trials(self) -> list[dict[str, Any]]:
        """Sampled settings of the two tuned candidates with their ROC-AUC; the first best of each is marked."""
        settings = [(n, i, p) for n in self.tuned_names() for i, p in enumerate(sample_grid(n, self.settings.trials))]
        means = self._means([Fit(name, params) for name, _, params in settings])
        found = [
            {"model_name": n, "trial": i, "params": p, "cv_roc_auc": m["roc_auc"], "best": False}
            for (n, i, p), m in zip(settings, means)
        ]
        for name in {f["model_name"] for f in found}:
            max((f for f in found if f["model_name"] == name), key=lambda f: (f["cv_roc_auc"], -f["trial"]))["best"] = True
        return found

    def choice(self) -> dict[str, Any]:
        """The best trial of the better tuned candidate; ties go by the untuned one, then by name."""
        untuned = self.cross_validated()
        best = [t for t in self.trials() if t["best"]]
        return min(best, key=lambda t: (-t["cv_roc_auc"], -untuned[t["model_name"]]["roc_auc"], t["model_name"]))

    def candidates(self) -> list[Trained]:
        """All candidates with their default settings, fitted on all training rows."""
        fits = [Fit(name, default_params(name, self.settings)) for name in CANDIDATES]
        return trained(self.spark, self.sample, fits, self.ledger)

    def final(self) -> Trained:
        chosen = self.choice()
        return trained(self.spark, self.sample, [Fit(chosen["model_name"], chosen["params"])], self.ledger)[0]

    def out_of_fold(self) -> DataFrame:
        """Every training row with the probability by the chosen setting fitted on the other folds."""
        chosen = self.choice()
        fits = [Fit(chosen["model_name"], chosen["params"], f) for f in self.folds]
        models = trained(self.spark, self.sample, fits, self.ledger)
        parts = [m.score(spread(self.train.where(F.col("fold") == f))) for f, m in zip(self.folds, models)]
        scored = parts[0]
        for part in parts[1:]:
            scored = scored.unionByName(part)
        return scored.select(KEY, LABEL, "fold", "monthly_charges", "probability")

    def imbalance(self) -> dict[str, dict[str, float]]:
        """Boosted trees with new churners between known ones, and with heavier churners."""
        params = default_params("boosted_trees", self.settings)
        return dict(zip(("smote", "weights"), self._means([Fit("boosted_trees", params, oversample=o) for o in (True, False)])))

    def test_metrics(self, models: list[Trained], thresholds: tuple[float, ...] = (0.5,)) -> dict[tuple[str, float], dict]:
        """Counts, ratios, ROC-AUC and average precision over the test rows, by model and threshold."""
        parts = [m.score(self.test).select(F.lit(m.name).alias("run_id"), LABEL, "monthly_charges", "probability") for m in models]
        scored = parts[0]
        for part in parts[1:]:
            scored = scored.unionByName(part)
        path = f"{new_run_dir(self.spark, 'test-scores')}/rows"
        scored.write.parquet(path)
        scored = self.spark.read.parquet(path)
        ranked = evaluation.roc_auc(scored).join(evaluation.average_precision(scored), "run_id")
        points = evaluation.classification_metrics(scored, thresholds).join(ranked, "run_id").collect()
        value = {t: {r.run_id: r.expected_profit for r in evaluation.expected_profit(scored, t).collect()} for t in thresholds}
        return {(r.run_id, r.threshold): r.asDict() | {"annual_value": value[r.threshold][r.run_id]} for r in points}


def workflow_rows(wide: DataFrame, folds: int = 5) -> DataFrame:
    """Engineered rows with this library's stratified split and, for training rows, folds."""
    split = stratified_split(engineer_features(wide, keep=(KEY, LABEL)))
    train = stratified_folds(split.where(F.col("split") == "train"), folds)
    return train.unionByName(split.where(F.col("split") == "test").withColumn("fold", F.lit(None).cast("int")))


# --- results as tables ---------------------------------------------------------------

_POINT = (
    "struct<tn:bigint,fp:bigint,fn:bigint,tp:bigint,accuracy:double,precision:double,recall:double,f1:double,"
    "roc_auc:double,pr_auc:double,annual_value:double>"
)
CARD = (
    "model_name string, params string, decision_threshold double, medium_floor double, trained_rows bigint, "
    f"test_rows bigint, at_default {_POINT}, at_threshold {_POINT}, offer_cost double, save_rate double, "
    "horizon_months int, projected_annual_value double"
)


def _rounded(value: float | None) -> float | None:
    return None if value is None else round(value, 4)


def leaderboard(tuning: Tuning) -> DataFrame:
    """Cross-validated and test metrics at 0.5 of every candidate, the best on the test rows first."""
    tuning.fit_candidates()
    found, tuned = tuning.cross_validated(), tuning.tuned_names()
    test = tuning.test_metrics(tuning.candidates())
    columns = ("accuracy", "precision", "recall", "f1")
    rows = [
        (name, found[name]["roc_auc"], _rounded(t["roc_auc"]), _rounded(t["pr_auc"]), *[t[c] for c in columns], name in tuned)
        for name, t in ((name, test[name, 0.5]) for name in CANDIDATES)
    ]
    schema = ", ".join(f"test_{c} double" for c in ("roc_auc", "pr_auc", *columns))
    return tuning.spark.createDataFrame(rows, f"model_name string, cv_roc_auc double, {schema}, tuned boolean").orderBy(
        F.desc("test_roc_auc"), "model_name"
    )


def train_churn_model(tuning: Tuning, out_dir: str) -> DataFrame:
    """Compare, tune and choose; save the model with its card below ``out_dir`` and return the leaderboard.

    Writes ``model`` (the fitted model and what prepares its rows), ``card``,
    ``slot_names``, ``leaderboard``, ``threshold_curve`` and ``test_metrics``.
    The test rows play no part in any choice.
    """
    tuning.fit_candidates()
    spark, chosen, final = tuning.spark, tuning.choice(), tuning.final()
    curve = evaluation.threshold_curve(tuning.out_of_fold().withColumn("run_id", F.lit(final.name)))
    curve.write.mode("overwrite").parquet(f"{out_dir}/threshold_curve")
    threshold = evaluation.best_threshold(spark.read.parquet(f"{out_dir}/threshold_curve")).first().threshold
    points = tuning.test_metrics([final], tuple(sorted({0.5, threshold})))
    save_model(spark, final, f"{out_dir}/model")
    slots = list(enumerate(final.pre.slot_names))
    spark.createDataFrame(slots, "slot_index int, slot_name string").write.mode("overwrite").parquet(f"{out_dir}/slot_names")

    def point(t: float) -> tuple:
        found = points[final.name, t]
        ratios = [found[c] for c in ("accuracy", "precision", "recall", "f1")]
        return (*[found[c] for c in ("tn", "fp", "fn", "tp")], *ratios, _rounded(found["roc_auc"]), _rounded(found["pr_auc"]), round(found["annual_value"], 2))

    test_rows = tuning.test.count()
    card = (
        final.name,
        params_text(final.params),
        threshold,
        medium_floor(threshold),
        tuning.train.count(),
        test_rows,
        point(0.5),
        point(threshold),
        evaluation.OFFER_COST,
        evaluation.SAVE_RATE,
        evaluation.HORIZON_MONTHS,
        round(points[final.name, threshold]["annual_value"] / max(test_rows, 1) * BOOK_SIZE, 2),
    )
    spark.createDataFrame([card], CARD).write.mode("overwrite").parquet(f"{out_dir}/card")
    metrics = [(final.name, t, *point(t)) for t in sorted({0.5, threshold})]
    fields = _POINT[7:-1].replace(":", " ")
    spark.createDataFrame(metrics, f"model_name string, threshold double, {fields}").write.mode("overwrite").parquet(f"{out_dir}/test_metrics")
    tuned = {t["model_name"]: t["cv_roc_auc"] for t in tuning.trials() if t["best"]}
    board = leaderboard(tuning).select("model_name", "cv_roc_auc", "test_roc_auc", "test_recall", "test_precision", "test_f1")
    more = [(n, tuned.get(n), n == chosen["model_name"], threshold if n == chosen["model_name"] else None) for n in CANDIDATES]
    more = spark.createDataFrame(more, "model_name string, tuned_cv_roc_auc double, selected boolean, threshold double")
    board.join(more, "model_name").write.mode("overwrite").parquet(f"{out_dir}/leaderboard")
    return spark.read.parquet(f"{out_dir}/leaderboard")


def save_model(spark: SparkSession, model: Trained, path: str) -> None:
    """Write a fitted candidate as a one-row table."""
    row = (model.name, params_text(model.params), model.pre.to_json(), bytearray(model.raw))
    spark.createDataFrame([row], "name string, params string, preprocessor string, model binary").write.mode("overwrite").parquet(path)


def load_model(spark: SparkSession, path: str) -> Trained:
    row = spark.read.parquet(path).first()
    return Trained(row.name, json.loads(row.params), Preprocessor.from_json(row.preprocessor), bytes(row.model))


def with_model_reasons(model: Trained) -> Callable[[DataFrame], DataFrame]:
    """A function that adds the probability and reasons of a trained model to engineered rows.

    The kernel machine and the neighbours have no exact attributions; their lists
    of factors are empty.
    """
    names = model.pre.slot_names
    if model.name == "logistic_regression":
        found = classifiers.load(model.name, model.raw).arrays["coefficients"].tolist()
        plain = len(names) - len(NUMERIC_FEATURES)
        parts = zip(names, [*model.pre.means, *[0.0] * plain], [*model.pre.deviations, *[1.0] * plain], found)
        return linear_reasons(LinearModel(found[-1], tuple(Slot(i, *part) for i, part in enumerate(parts))))
    slots = LinearModel(0.0, tuple(Slot(i, name, 0.0, 1.0, 0.0) for i, name in enumerate(names)))

    def explained(features: DataFrame) -> DataFrame:
        matrix = model.pre.transform(features, "_matrix", vector_col=None)
        scored = model.outputs(matrix, "_matrix").withColumnRenamed("probability", "churn_probability")
        if model.name in ("random_forest", "boosted_trees"):
            return with_reasons(model.explain(scored, "_matrix"), slots)
        none = F.array(*[F.lit(0.0)] * len(names))
        return with_reasons(scored.withColumn("attributions", none), slots)

    return explained


def score_book(spark: SparkSession, wide: DataFrame, model_dir: str, out_dir: str) -> DataFrame:
    """Score the whole book with the model saved by ``train_churn_model``, at the threshold on its card."""
    model, card = load_model(spark, f"{model_dir}/model"), spark.read.parquet(f"{model_dir}/card").first()
    return run_score_book(spark, wide, with_model_reasons(model), out_dir, card.decision_threshold, model.name)


def candidate_bundles(tuning: Tuning, out_dir: str) -> DataFrame:
    """Save every candidate, reload it in a new session and score the test rows with both."""
    fresh, scored = tuning.spark.newSession(), None
    for model in tuning.candidates():
        save_model(tuning.spark, model, f"{out_dir}/{model.name}")
        loaded = load_model(fresh, f"{out_dir}/{model.name}")
        both = loaded.score(model.score(tuning.test).withColumnRenamed("probability", "_first"))
        part = both.select(
            F.lit(model.name).alias("model_name"), KEY, LABEL, F.col("_first").alias("probability"), F.col("probability").alias("reloaded_probability")
        )
        scored = part if scored is None else scored.unionByName(part)
    return scored
