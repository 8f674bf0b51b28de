"""The five churn classifiers over a bounded matrix in memory, to be fitted inside one task each.

Every classifier is fitted on rows of the model matrix (scaled numerics, then
indicators) and gives the probability of churn for other rows. Fits are seeded:
the same rows in the same order give the same model. ``dump`` and ``load`` turn a
fitted one into bytes and back without any loss.
"""

from __future__ import annotations

import io
from dataclasses import fields
from functools import cached_property
from typing import Any

import numpy as np

from churnscope.operators.trees import Trees, attributions, bin_edges, boost, grow_forest, to_bins

# Random features that stand for the RBF kernel.
KERNEL_FEATURES = 300
CALIBRATION_PARTS = 5
# Rows that are compared with all neighbours at once.
CHUNK = 256
# Neighbours whose distances are summed up slot by slot at once.
BLOCK = 256
# Neighbours that are compared by one product of matrices, small enough for a processor's cache.
COMPARED = 4096


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -500, 500)))


def balanced_weights(labels: np.ndarray) -> np.ndarray:
    """Weights under which both classes count the same; they sum to the number of rows."""
    counts = np.bincount(labels, minlength=2)
    return np.where(labels == 1, len(labels) / (2 * max(counts[1], 1)), len(labels) / (2 * max(counts[0], 1)))


def boosting_weights(labels: np.ndarray) -> np.ndarray:
    """Churners count as often as there are others for each of them."""
    counts = np.bincount(labels, minlength=2)
    return np.where(labels == 1, counts[0] / max(counts[1], 1), 1.0)


def fit_logistic(matrix: np.ndarray, labels: np.ndarray, weights: np.ndarray, c: float, rounds: int = 2000) -> np.ndarray:
    """Coefficients and, last, the intercept of an L2-regularised logistic regression, by Newton steps."""
    rows = np.column_stack([matrix, np.ones(len(matrix))])
    ridge = np.append(np.full(matrix.shape[1], 1 / c), 1e-9)
    loss = lambda b: (weights * np.logaddexp(0, np.where(labels == 1, -1, 1) * (rows @ b))).sum() + (ridge * b**2).sum() / 2
    found = np.zeros(rows.shape[1])
    for _ in range(rounds):
        chance = _sigmoid(rows @ found)
        slope = rows.T @ (weights * (chance - labels)) + ridge * found
        curve = (rows * (weights * chance * (1 - chance))[:, None]).T @ rows + np.diag(ridge)
        step, size, before = np.linalg.solve(curve, slope), 1.0, loss(found)
        while loss(found - size * step) > before and size > 1e-8:
            size /= 2
        found = found - size * step
        if np.abs(size * step).max() < 1e-10:
            break
    return found


def fit_margin(rows: np.ndarray, labels: np.ndarray, weights: np.ndarray, c: float, rounds: int = 60) -> np.ndarray:
    """A linear support-vector machine with squared hinge loss, by Newton steps over the rows within the margin."""
    rows = np.column_stack([rows, np.ones(len(rows))])
    sign = np.where(labels == 1, 1.0, -1.0)
    ridge = np.append(np.ones(rows.shape[1] - 1), 1e-6)
    found, inside = np.zeros(rows.shape[1]), None
    for _ in range(rounds):
        violated = sign * (rows @ found) < 1
        if inside is not None and (violated == inside).all():
            break
        inside = violated
        part, w = rows[inside], 2 * c * weights[inside]
        found = np.linalg.solve((part * w[:, None]).T @ part + np.diag(ridge), part.T @ (w * sign[inside]))
    return found


class Logistic:
    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def fit(cls, matrix: np.ndarray, labels: np.ndarray, params: dict[str, Any], seed: int) -> Logistic:
        return cls({"coefficients": fit_logistic(matrix, labels, balanced_weights(labels), params["C"])})

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        found = self.arrays["coefficients"]
        return _sigmoid(matrix @ found[:-1] + found[-1])


class _OfTrees:
    """Nodes as arrays, and the cut points of all columns, one after the other."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays
        self.trees = Trees(**{f.name: arrays[f.name] for f in fields(Trees)})
        self.edges = np.split(arrays["edges"], np.cumsum(arrays["edge_counts"])[:-1])

    @staticmethod
    def _arrays(trees: Trees, edges: list[np.ndarray], **more: np.ndarray) -> dict[str, np.ndarray]:
        nodes = {f.name: getattr(trees, f.name) for f in fields(Trees)}
        return nodes | {"edges": np.concatenate(edges), "edge_counts": np.array([len(e) for e in edges])} | more

    def _values(self, matrix: np.ndarray) -> np.ndarray:
        # In parts, as a large forest has many leaves for each row.
        parts = [
            self.trees.value[self.trees.leaves(to_bins(matrix[i : i + 4096], self.edges))].sum(axis=1)
            for i in range(0, len(matrix), 4096)
        ]
        return np.concatenate([np.zeros(0), *parts])

    def attributions(self, matrix: np.ndarray) -> tuple[np.ndarray, float]:
        """Shapley values of ``output`` for every slot, and its expected value over the training rows."""
        values, expected = attributions(self.trees, to_bins(matrix, self.edges), matrix.shape[1])
        return values * self.scale, expected * self.scale + self.start


class Forest(_OfTrees):
    start = 0.0

    @property
    def scale(self) -> float:
        return 1 / len(self.trees.roots)

    @classmethod
    def fit(cls, matrix: np.ndarray, labels: np.ndarray, params: dict[str, Any], seed: int) -> Forest:
        edges = bin_edges(matrix)
        trees = grow_forest(
            to_bins(matrix, edges),
            labels,
            balanced_weights(labels),
            params["n_estimators"],
            params["max_depth"],
            params["min_samples_leaf"],
            params["max_features"],
            seed,
        )
        return cls(cls._arrays(trees, edges))

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return np.clip(self._values(matrix) * self.scale, 0, 1)


class Boosted(_OfTrees):
    scale = 1.0

    @property
    def start(self) -> float:
        return float(self.arrays["start"])

    @classmethod
    def fit(
        cls, matrix: np.ndarray, labels: np.ndarray, params: dict[str, Any], seed: int, weights: np.ndarray | None = None
    ) -> Boosted:
        edges = bin_edges(matrix)
        trees, start = boost(
            to_bins(matrix, edges),
            labels,
            boosting_weights(labels) if weights is None else weights,
            params["n_estimators"],
            params["max_depth"],
            params["learning_rate"],
            params["subsample"],
            params["colsample"],
            seed,
        )
        return cls(cls._arrays(trees, edges, start=np.array(start)))

    def log_odds(self, matrix: np.ndarray) -> np.ndarray:
        return self._values(matrix) + self.start

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        return _sigmoid(self.log_odds(matrix))


class KernelMachine:
    """Support-vector machine over cosines of random sums, which approximate the RBF kernel."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    def _lift(self, matrix: np.ndarray) -> np.ndarray:
        sums = matrix @ self.arrays["directions"] + self.arrays["offsets"]
        return np.sqrt(2 / KERNEL_FEATURES) * np.cos(sums)

    @classmethod
    def fit(cls, matrix: np.ndarray, labels: np.ndarray, params: dict[str, Any], seed: int) -> KernelMachine:
        rng = np.random.default_rng(seed)
        gamma = 1 / (matrix.shape[1] * max(matrix.var(), 1e-12)) if params["gamma"] == "scale" else params["gamma"]
        found = cls(
            {
                "directions": rng.normal(0, np.sqrt(2 * gamma), (matrix.shape[1], KERNEL_FEATURES)),
                "offsets": rng.uniform(0, 2 * np.pi, KERNEL_FEATURES),
            }
        )
        rows, part = found._lift(matrix), rng.permutation(len(matrix)) % CALIBRATION_PARTS
        margins = np.zeros(len(matrix))
        for held in range(CALIBRATION_PARTS):
            others = part != held
            machine = fit_margin(rows[others], labels[others], balanced_weights(labels[others]), params["C"])
            margins[~others] = rows[~others] @ machine[:-1] + machine[-1]
        scale = fit_logistic(margins[:, None], labels, np.ones(len(labels)), 1e6)
        # The probability must rise with the margin.
        found.arrays["scale"] = scale if scale[0] > 0 else np.array([1.0, 0.0])
        found.arrays["machine"] = fit_margin(rows, labels, balanced_weights(labels), params["C"])
        return found

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        machine, scale = self.arrays["machine"], self.arrays["scale"]
        return _sigmoid(scale[0] * (self._lift(matrix) @ machine[:-1] + machine[-1]) + scale[1])


class Neighbours:
    """Nearest training rows, weighted by inverse distance; equal distances go by order."""

    def __init__(self, arrays: dict[str, np.ndarray]):
        self.arrays = arrays

    @classmethod
    def fit(cls, matrix: np.ndarray, labels: np.ndarray, params: dict[str, Any], seed: int) -> Neighbours:
        return cls({"rows": matrix, "labels": labels, "k": np.array(params["n_neighbors"]), "p": np.array(params["p"])})

    def _distances(self, part: np.ndarray) -> np.ndarray:
        """Sums of absolute differences to all training rows."""
        rows = self.arrays["rows"]
        total = np.zeros((len(part), len(rows)))
        # In blocks that stay in a processor's cache while all slots are added.
        for first in range(0, len(rows), BLOCK):
            block = total[:, first : first + BLOCK]
            apart = np.empty(block.shape)
            for a, b in zip(part.T, np.ascontiguousarray(rows[first : first + BLOCK].T)):
                np.subtract(a[:, None], b, out=apart)
                block += np.abs(apart, out=apart)
        return total

    @cached_property
    def _products(self) -> np.ndarray:
        """Columns whose product with a row and 1 is the squared distance less the row's own square."""
        rows = self.arrays["rows"]
        return np.vstack([-2 * rows.T, (rows**2).sum(axis=1)])

    def _nearest(self, part: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
        """The k nearest training rows by Euclidean distance, and how far away they are.

        The first training rows give a bound for each row of ``part``; of the others only those within it are looked at.
        """
        rows, products, asked = self.arrays["rows"], self._products, np.column_stack([part, np.ones(len(part))])
        slack = 1e-9 * (1 + (part**2).sum(axis=1) + products[-1].max())
        bound, found = None, []
        for first in range(0, len(rows), max(COMPARED, k)):
            apart = asked @ products[:, first : first + max(COMPARED, k)]
            if bound is None:
                bound = np.partition(apart, k - 1, axis=1)[:, k - 1] + slack
            who, which = np.nonzero(apart <= bound[:, None])
            found.append((who, which + first, apart[who, which]))
        who, which, apart = (np.concatenate(f) for f in zip(*found))
        order = np.lexsort((apart, who))
        who, which, apart = who[order], which[order], apart[order]
        last = apart[np.searchsorted(who, np.arange(len(part))) + k - 1] + slack
        close = apart <= last[who]
        who, which = who[close], which[close]
        squares = ((part[who] - rows[which]) ** 2).sum(axis=1)
        squares[squares < 1e-9] = 0
        order = np.lexsort((which, squares, who))
        kept = order[np.arange(len(who)) - np.searchsorted(who, who) < k]
        return which[kept].reshape(-1, k), np.sqrt(squares[kept]).reshape(-1, k)

    def probability(self, matrix: np.ndarray) -> np.ndarray:
        k = min(int(self.arrays["k"]), len(self.arrays["rows"]))
        found = [np.zeros(0)]
        for first in range(0, len(matrix), CHUNK):
            part = matrix[first : first + CHUNK]
            if self.arrays["p"] == 1:
                distances = self._distances(part)
                near = np.argpartition(distances, k - 1, axis=1)[:, :k]
                away = np.take_along_axis(distances, near, axis=1)
            else:
                near, away = self._nearest(part, k)
            same = away == 0
            weight = np.where(same.any(axis=1, keepdims=True), same, 1 / np.where(same, 1, away))
            found.append((weight * self.arrays["labels"][near]).sum(axis=1) / weight.sum(axis=1))
        return np.concatenate(found)


KINDS = {
    "logistic_regression": Logistic,
    "random_forest": Forest,
    "boosted_trees": Boosted,
    "rbf_svm": KernelMachine,
    "knn": Neighbours,
}


def dump(model: Any) -> bytes:
    buffer = io.BytesIO()
    np.savez_compressed(buffer, **model.arrays)
    return buffer.getvalue()


def load(name: str, raw: bytes) -> Any:
    with np.load(io.BytesIO(raw), allow_pickle=False) as arrays:
        return KINDS[name]({key: arrays[key] for key in arrays.files})


def held_out_metrics(labels: np.ndarray, probability: np.ndarray) -> dict[str, float]:
    """ROC-AUC (ties count half), recall, precision and F1 at 0.5; 0 where nothing can be counted."""
    positives = int(labels.sum())
    values, place, counts = np.unique(probability, return_inverse=True, return_counts=True)
    rank = (np.cumsum(counts) - (counts - 1) / 2)[place]
    pairs = positives * (len(labels) - positives)
    above = probability >= 0.5
    hits = int((above & (labels == 1)).sum())
    return {
        "roc_auc": float((rank[labels == 1].sum() - positives * (positives + 1) / 2) / pairs) if pairs else 0.0,
        "recall": hits / max(positives, 1),
        "precision": hits / max(int(above.sum()), 1),
        "f1": 2 * hits / max(positives + int(above.sum()), 1),
    }
