"""Histogram trees grown inside one task: random forests and boosted trees over a bounded matrix.

Every column is cut into at most 32 bins once; a split is then found from the
sums of each bin. With no more than 32 different values in a column this is the
exhaustive search. All trees of a group and all nodes of a level grow together.
Nothing here uses Spark; ``churnscope.plans.tuning`` runs many such fits in parallel tasks.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import cached_property

import numpy as np

BINS = 32
# Depth at which a tree without a limit stops.
DEEPEST = 40
# Most value combinations of columns that are counted together.
CELLS = 2048
# Forest trees that grow together: so many that they have about this number of rows, up to eight.
GROUP_ROWS = 1 << 16
# Longest paths whose combinations of met conditions are all valued at first.
TABLED = 8


def bin_edges(matrix: np.ndarray) -> list[np.ndarray]:
    """Cut points of every column: between all neighbouring values, or between quantiles of many."""
    edges = []
    for column in matrix.T:
        values = np.unique(column)
        if len(values) > BINS:
            values = np.unique(np.quantile(column, np.linspace(0, 1, BINS), method="nearest"))
        edges.append((values[1:] + values[:-1]) / 2)
    return edges


def to_bins(matrix: np.ndarray, edges: list[np.ndarray]) -> np.ndarray:
    return np.stack([np.searchsorted(e, c) for e, c in zip(edges, matrix.T)], axis=1).astype(np.uint8)


class Packs:
    """Columns of a binned matrix, joined into few columns of value combinations.

    Indicators of one category, and values that depend on each other, have few
    combinations. One count over a joined column gives the sums for the bins of
    all its members, which saves most of the work of a histogram.
    """

    def __init__(self, bins: np.ndarray):
        joined: list[tuple[np.ndarray, int, list[int]]] = []
        for slot, column in enumerate(bins.T):
            best = None
            for i, (codes, _, _) in enumerate(joined):
                both = codes * BINS + column
                seen = np.bincount(both) > 0
                cells = int(seen.sum())
                if cells <= CELLS and (best is None or cells / joined[i][1] < best[0]):
                    best = cells / joined[i][1], i, (np.cumsum(seen) - 1)[both], cells
            if best:
                joined[best[1]] = (best[2], best[3], [*joined[best[1]][2], slot])
            else:
                seen = np.bincount(column) > 0
                joined.append(((np.cumsum(seen) - 1)[column], int(seen.sum()), [slot]))
        self.slots = bins.shape[1]
        self.parts: list[tuple[np.ndarray, int, np.ndarray]] = []
        self.places: list[int] = []
        for codes, cells, members in joined:
            # For every combination, member and bin but its last: whether the member's bin is at most that one.
            example = np.zeros(cells, np.int64)
            example[codes] = np.arange(len(codes))
            at_most = [bins[example, slot, None] <= np.arange(bins[:, slot].max()) for slot in members]
            self.parts.append((codes, cells, np.column_stack(at_most).astype(float)))
            self.places += [slot * BINS + cut for slot, part in zip(members, at_most) for cut in range(part.shape[1])]

    def sums(self, rows: np.ndarray, at: np.ndarray, values: list[np.ndarray | None], nodes: int) -> list[np.ndarray]:
        """For each of ``values``, its sums by node and slot over the rows up to each bin; without one, their number."""
        found: list[list[np.ndarray]] = [[] for _ in values]
        for codes, cells, at_most in self.parts:
            place = at * cells + codes[rows]
            for value, out in zip(values, found):
                out.append(np.bincount(place, value, nodes * cells).reshape(nodes, cells) @ at_most)
        every = []
        for value, parts in zip(values, found):
            # From its last bin on, a slot has all rows.
            total = np.repeat(np.bincount(at, value, nodes)[:, None], self.slots * BINS, axis=1).astype(float)
            total[:, self.places] = np.column_stack(parts)
            every.append(total.reshape(nodes, self.slots, BINS))
        return every


@dataclass
class Trees:
    """Nodes of all trees, numbered together. A leaf has slot -1; a row goes left if its bin is at most ``cut``."""

    slot: np.ndarray
    cut: np.ndarray
    left: np.ndarray
    right: np.ndarray
    value: np.ndarray
    cover: np.ndarray
    roots: np.ndarray

    @cached_property
    def steps(self) -> np.ndarray:
        """A node as one number: its left child, which the right one follows, slot and cut."""
        return (self.left << 32) + (np.maximum(self.slot, 0) << 8) + self.cut

    def leaves(self, bins: np.ndarray) -> np.ndarray:
        """The leaf that each row reaches in each tree."""
        flat, starts = np.ascontiguousarray(bins).ravel(), np.arange(len(bins)) * bins.shape[1]
        found = np.empty((len(self.roots), len(bins)), np.int64)
        # Tree by tree, as the nodes of one fit a processor's cache; rows that have reached their leaf drop out.
        for leaf, root in zip(found, self.roots):
            rows, start, node = np.arange(len(bins)), starts, np.full(len(bins), root)
            while len(rows):
                inner = self.slot[node] >= 0
                if not inner.all():
                    leaf[rows[~inner]] = node[~inner]
                    rows, start, node = rows[inner], start[inner], node[inner]
                at = self.steps[node]
                node = (at >> 32) + (flat[start + ((at >> 8) & 0xFFFFFF)] > (at & 0xFF))
        return found.T

    @cached_property
    def paths(self) -> list[tuple[np.ndarray, ...]]:
        return _paths(self)

    @staticmethod
    def join(parts: list[Trees]) -> Trees:
        shifts = np.cumsum([0] + [len(p.slot) for p in parts[:-1]])
        moved = {
            name: np.concatenate([getattr(p, name) + s for p, s in zip(parts, shifts)]) for name in ("left", "right", "roots")
        }
        kept = {name: np.concatenate([getattr(p, name) for p in parts]) for name in ("slot", "cut", "value", "cover")}
        return Trees(**kept, **moved)


class _Levels:
    """Nodes of growing trees, level by level."""

    def __init__(self, trees: int):
        self.found: dict[str, list[np.ndarray]] = {name: [] for name in ("slot", "cut", "left", "right", "value", "cover")}
        self.trees, self.first = trees, 0

    def add(self, slot: np.ndarray, cut: np.ndarray, value: np.ndarray, cover: np.ndarray) -> np.ndarray:
        """Store a level; returns the place of each node's left child in the next one."""
        splits = slot >= 0
        place = 2 * (np.cumsum(splits) - 1)
        child = self.first + len(slot) + place
        level = {"slot": slot, "cut": cut, "left": np.where(splits, child, -1), "right": np.where(splits, child + 1, -1), "value": value, "cover": cover}
        for name, values in level.items():
            self.found[name].append(values)
        self.first += len(slot)
        return place

    def joined(self) -> Trees:
        return Trees(**{k: np.concatenate(v) for k, v in self.found.items()}, roots=np.arange(self.trees))


def _first_best(gain: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The largest gain of each node and its first place; rounding errors do not part equal gains."""
    top = gain.max(axis=1)
    return top, (gain >= (top - 1e-11 * np.abs(top))[:, None]).argmax(axis=1)


def grow(
    bins: np.ndarray,
    rows: np.ndarray,
    tree: np.ndarray,
    slope: np.ndarray,
    weight: np.ndarray,
    depth: int,
    packs: Packs | None = None,
    chosen: np.ndarray | None = None,
    least_rows: int = 1,
    least_weight: float = 0.0,
    penalty: float = 0.0,
) -> Trees:
    """Grow trees level by level; each split lowers the squared error of ``slope / weight`` the most.

    ``rows``, ``tree``, ``slope`` and ``weight`` describe the examples: their row
    of ``bins``, their tree and their part in a node's value, the sum of slopes
    over the sum of weights and ``penalty``. Splits use the slots in ``chosen``,
    by default all. ``packs`` are those of ``bins``, if they are at hand.
    """
    packs = packs or Packs(bins)
    chosen = np.arange(bins.shape[1]) if chosen is None else chosen
    nodes, at = int(tree.max()) + 1, tree
    levels = _Levels(nodes)
    for level in range(depth + 1):
        slopes, weights = np.bincount(at, slope, nodes), np.bincount(at, weight, nodes)
        cover = np.bincount(at, minlength=nodes).astype(float)
        slot, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
        if level < depth:
            counted = [slope, weight] if least_rows == 1 else [slope, weight, None]
            s, w, *n = (found[:, chosen] for found in packs.sums(rows, at, counted, nodes))
            rest_s, rest_w = s[:, :, -1:] - s, w[:, :, -1:] - w
            whole = slopes**2 / np.maximum(weights + penalty, 1e-12)
            gain = s**2 / np.maximum(w + penalty, 1e-12) + rest_s**2 / np.maximum(rest_w + penalty, 1e-12)
            fits = np.minimum(w, rest_w) >= max(least_weight, 1e-9)
            for count in n:
                fits &= np.minimum(count, count[:, :, -1:] - count) >= least_rows
            top, best = _first_best(np.where(fits, gain, -1.0).reshape(nodes, -1))
            splits = top > whole + 1e-9 * np.maximum(whole, 1e-3)
            slot, cut = np.where(splits, chosen[best // BINS], -1), np.where(splits, best % BINS, 0)
        place = levels.add(slot, cut, slopes / np.maximum(weights + penalty, 1e-12), cover)
        splits = slot >= 0
        if not splits.any():
            break
        if not splits.all():
            goes_on = splits[at]
            rows, slope, weight, at = rows[goes_on], slope[goes_on], weight[goes_on], at[goes_on]
        at = place[at] + (bins[rows, slot[at]] > cut[at])
        nodes = 2 * int(splits.sum())
    return levels.joined()


# Rows and churners are counted together, as one number.
_CHURNER = float(1 << 26)


def grow_classes(
    bins: np.ndarray,
    rows: np.ndarray,
    tree: np.ndarray,
    labels: np.ndarray,
    copies: np.ndarray,
    class_weights: tuple[float, float],
    depth: int,
    draw: Callable[[int, np.ndarray], np.ndarray],
    least_rows: int = 1,
) -> Trees:
    """Trees whose leaves hold the weighted share of churners; each split lowers their squared error the most.

    ``rows``, ``tree`` and ``copies`` describe the examples: their row of
    ``bins``, their tree and how often it has them. ``draw(n, live)`` gives the
    slots that those of n nodes may split which are ``live``.
    """
    stays, leaves = class_weights
    nodes = int(tree.max()) + 1
    levels, at = _Levels(nodes), tree
    value = copies * np.where(labels == 1, 1 + _CHURNER, 1.0)
    flat, sizes = np.ascontiguousarray(bins).ravel(), bins.max(axis=0).astype(np.int64) + 1

    def parts(counted: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        churners = np.floor(counted / _CHURNER)
        count = counted - churners * _CHURNER
        return count, leaves * churners, leaves * churners + stays * (count - churners)

    for level in range(depth + 1):
        count, slopes, weights = parts(np.bincount(at, value, nodes))
        slot, cut = np.full(nodes, -1), np.zeros(nodes, np.int64)
        # Nodes with too few rows or only one class stay leaves.
        live = (count >= 2 * least_rows) & (slopes > 0) & (slopes < weights * (1 - 1e-12)) & (level < depth)
        if live.any():
            chosen, goes_on = draw(nodes, live), live[at]
            rows, value, at = rows[goes_on], value[goes_on], at[goes_on]
            width, local = chosen.shape[1], (np.cumsum(live) - 1)[at]
            # Each node has as many cells as its slots have bins, one after the other.
            cells = sizes[chosen]
            ends = cells.ravel().cumsum()
            start = (ends - cells.ravel()).reshape(cells.shape)
            place = flat[(rows * bins.shape[1])[:, None] + chosen[local]] + start[local]
            counted = np.bincount(place.ravel(), np.repeat(value, width), ends[-1]).cumsum()
            counted -= np.repeat(np.append(0, counted[ends[:-1] - 1]), cells.ravel())
            of = np.repeat(np.arange(len(cells)), cells.sum(axis=1))
            n, s, w = parts(counted)
            rest_n, rest_s, rest_w = count[live][of] - n, slopes[live][of] - s, weights[live][of] - w
            gain = s**2 / np.maximum(w, 1e-12) + rest_s**2 / np.maximum(rest_w, 1e-12)
            gain[np.minimum(n, rest_n) < least_rows] = -1.0
            top = np.maximum.reduceat(gain, start[:, 0])
            # Rounding errors do not part equal gains; the first one counts.
            good = np.flatnonzero(gain >= (top - 1e-11 * np.abs(top))[of])
            best = good[np.searchsorted(good, start[:, 0])]
            whole = slopes[live] ** 2 / weights[live]
            splits = top > whole + 1e-9 * np.maximum(whole, 1e-3)
            which = (start <= best[:, None]).sum(axis=1) - 1
            nodes_at = np.arange(len(cells))
            slot[live] = np.where(splits, chosen[nodes_at, which], -1)
            cut[live] = np.where(splits, best - start[nodes_at, which], 0)
        place = levels.add(slot, cut, slopes / np.maximum(weights, 1e-12), count)
        splits = slot >= 0
        if not splits.any():
            break
        goes_on = splits[at]
        rows, value, at = rows[goes_on], value[goes_on], at[goes_on]
        at = place[at] + (bins[rows, slot[at]] > cut[at])
        nodes = 2 * int(splits.sum())
    return levels.joined()


def grow_forest(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, trees: int, depth: int | None, least_rows: int, share: str | float, seed: int
) -> Trees:
    """Random forest: bootstrap rows for each tree, random slots for each node; leaves hold weighted class shares."""
    rng = np.random.default_rng(seed)
    count, slots = bins.shape
    width = max(1, int(np.sqrt(slots)) if share == "sqrt" else int(share * slots))

    class_weights = tuple(float(weights[labels == c][0]) if (labels == c).any() else 1.0 for c in (0, 1))

    def draw(nodes: int, live: np.ndarray) -> np.ndarray:
        return np.argpartition(rng.random((nodes, slots))[live], width - 1, axis=1)[:, :width]

    parts, group = [], min(8, max(1, GROUP_ROWS // max(count, 1)))
    for first in range(0, trees, group):
        size = min(group, trees - first)
        rows = rng.integers(0, count, size * count)
        # A row that a tree drew several times is one example that counts as often.
        copies = np.bincount(np.repeat(np.arange(size), count) * count + rows, minlength=size * count)
        kept = np.flatnonzero(copies)
        rows = kept % count
        parts.append(
            grow_classes(bins, rows, kept // count, labels[rows], copies[kept], class_weights, depth or DEEPEST, draw, least_rows)
        )
    return Trees.join(parts)


def boost(
    bins: np.ndarray, labels: np.ndarray, weights: np.ndarray, rounds: int, depth: int, rate: float, row_share: float, slot_share: float, seed: int
) -> tuple[Trees, float]:
    """Boosted trees on the log-odds, with rows and slots drawn once for each tree; returns the trees and the start."""
    rng = np.random.default_rng(seed)
    count, slots = bins.shape
    width = max(1, round(slot_share * slots))
    positive = (weights * labels).sum() / weights.sum()
    start = float(np.log(positive / (1 - positive)))
    odds, parts, packs = np.full(count, start), [], Packs(bins)
    for _ in range(rounds):
        chance = 1 / (1 + np.exp(-odds))
        rows = np.flatnonzero(rng.random(count) < row_share) if row_share < 1 else np.arange(count)
        chosen = np.sort(rng.permutation(slots)[:width])
        slope, weight = weights * (labels - chance), weights * chance * (1 - chance)
        tree = grow(bins, rows, np.zeros(len(rows), np.int64), slope[rows], weight[rows], depth, packs, chosen, least_weight=1.0, penalty=1.0)
        tree.value = rate * tree.value
        odds += tree.value[tree.leaves(bins)[:, 0]]
        parts.append(tree)
    return Trees.join(parts), start


def _paths(trees: Trees) -> list[tuple[np.ndarray, ...]]:
    """All leaves by the length of their paths: per slot on a path, the bins that stay on it and the share of covers.

    Each length has the leaves, then slots, lowest and highest bins and shares, with a row for every leaf.
    """
    found: dict[int, list[tuple[int, list]]] = {}
    stack = [(int(root), {}) for root in trees.roots]
    while stack:
        node, path = stack.pop()
        slot = int(trees.slot[node])
        if slot < 0:
            found.setdefault(len(path), []).append((node, [(s, *rest) for s, rest in path.items()]))
            continue
        low, high, share = path.get(slot, (0, BINS, 1.0))
        cut = int(trees.cut[node])
        for child, lowest, highest in ((trees.left[node], low, min(high, cut)), (trees.right[node], max(low, cut + 1), high)):
            part = share * trees.cover[child] / trees.cover[node]
            stack.append((int(child), path | {slot: (lowest, highest, part)}))
    groups = []
    for length, leaves in found.items():
        paths = np.array([path for _, path in leaves], float).reshape(len(leaves), length, 4)
        slot, low, high = (paths[:, :, i].astype(t) for i, t in enumerate((np.int64, np.uint8, np.uint8)))
        groups.append((np.array([leaf for leaf, _ in leaves]), slot, low, high, paths[:, :, 3]))
    return groups


def attributions(trees: Trees, bins: np.ndarray, slots: int) -> tuple[np.ndarray, float]:
    """Exact path-dependent Shapley values of the sum of all trees, and its expected value.

    A leaf counts for a set of known slots if the row meets their conditions,
    times the share of training rows that meets each of the others. The sizes of
    such sets have polynomial weights, so the work grows with the square of a
    path's length and not with the number of sets. For short paths, the values of
    all combinations of met conditions are taken first, and rows look theirs up.
    """
    values, expected = np.zeros((slots, len(bins))), 0.0
    columns = np.ascontiguousarray(bins.T)
    for leaves, slot, low, high, share in trees.paths:
        value, length = trees.value[leaves], slot.shape[1]
        expected += float(value @ share.prod(axis=1))
        for first in range(0, len(leaves) if length else 0, 256):
            part = slice(first, first + 256)
            tables = _tables(share[part], value[part]) if length <= TABLED else [None] * len(leaves[part])
            for s, a, b, shares, worth, table in zip(slot[part], low[part], high[part], share[part], value[part], tables):
                met = columns[s]
                met = (met >= a[:, None]) & (met <= b[:, None])
                if table is None:
                    values[s] += _leaf_values(met.T, shares, worth)
                    continue
                which = met[0].astype(np.uint8)
                for i in range(1, length):
                    which |= met[i].view(np.uint8) << np.uint8(i)
                which = which.astype(np.intp)
                for i, found in zip(s, table):
                    values[i] += found[which]
    return values.T, expected


def _tables(share: np.ndarray, value: np.ndarray) -> np.ndarray:
    """Values by leaf, slot of its path and combination of met conditions, whose bits are the slots in order."""
    length = share.shape[1]
    every = np.arange(1 << length)
    # Coefficient k: sum over sets of k known slots of what such a set makes of the leaf.
    by_size = np.zeros((length + 1, len(share), len(every)))
    by_size[0] = 1
    for i in range(length):
        by_size[1:] = by_size[1:] * share[:, i, None] + by_size[:-1] * (every >> i & 1)
        by_size[0] *= share[:, i, None]
    total = np.tensordot(_set_weights(length), by_size[:-1], 1) * value[:, None]
    found = np.empty((len(share), length, len(every)))
    for i in range(length):
        # Without slot i, a combination is worth as much as the one that does not meet it, over its share.
        met, rate = (every >> i & 1) == 1, 1 / share[:, i, None]
        found[:, i] = np.where(met, total[:, every & ~(1 << i)] * (rate - 1), -total)
    return found


def _leaf_values(met: np.ndarray, share: np.ndarray, value: float) -> np.ndarray:
    """Values of one leaf by slot of its path and row, from the conditions that each row meets."""
    length = met.shape[1]
    # Rows that meet the same conditions share their values.
    packed = np.packbits(met, axis=1)
    _, first, which = np.unique(packed, axis=0, return_index=True, return_inverse=True)
    known = met[first].astype(float)
    by_size = np.zeros((len(known), length + 1))
    by_size[:, 0] = 1
    for i in range(length):
        by_size[:, 1:] = by_size[:, 1:] * share[i] + by_size[:, :-1] * known[:, i : i + 1]
        by_size[:, 0] *= share[i]
    weight, found = _set_weights(length), np.empty((length, len(met)))
    for i in range(length):
        # Without slot i: divide by its factor (share + known x), from the side that keeps errors small.
        others = by_size[:, :-1] / share[i]
        rest = np.zeros(len(known))
        for k in range(length - 1, -1, -1):
            rest = by_size[:, k + 1] - share[i] * rest
            others[:, k] = np.where(known[:, i] > 0, rest, others[:, k])
        found[i] = ((known[:, i] - share[i]) * (others @ weight) * value)[which.ravel()]
    return found


def _set_weights(length: int) -> np.ndarray:
    """Shapley weight of a set of k other slots among ``length``: k! (length - k - 1)! / length!."""
    weight = np.full(length, 1.0 / length)
    for k in range(1, length):
        weight[k] = weight[k - 1] * k / (length - k)
    return weight
