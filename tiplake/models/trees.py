"""Boosted regression trees that grow their best leaf first.

Features are binned once. Each task holds its rows' bins and errors; for a
tree, tasks sum the errors per leaf, feature and bin, and only these
histograms are merged. Errors are whole numbers of 2**-20, so sums
are exact and a model does not depend on how many tasks or cores there are.

The leaf with the largest gain is split next, until the tree has its leaves.
One pass over the rows answers for all leaves that are next in line as far as known, so
a tree takes about as many passes as it has levels. Once the leaves in line hold few rows, each
is brought to one task, which grows all that can follow from it without further passes.
"""

from __future__ import annotations

import heapq
import json
from collections.abc import Callable, Iterator
from dataclasses import dataclass, field
from functools import cached_property, partial
from math import ceil
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tiplake import fs
from tiplake.session import checkpoint_root

MISSING = -1.0
UNIT = 2.0 ** 20
_SAMPLE = 200_000  # rows whose values place the borders of the bins
_CHUNK = 50_000  # rows whose places and sums fit the processor's cache
_BLOCK = 1_500_000  # most rows of a task
_LEAF = 200_000  # most rows of a leaf that one task grows on its own
_MOVED = 1_000_000  # most rows of all such leaves of a tree


@dataclass
class Tree:
    """Nodes by number, the root first. A leaf leads to itself."""
    feature: list[int] = field(default_factory=lambda: [0])
    threshold: list[float] = field(default_factory=lambda: [float("inf")])
    left: list[int] = field(default_factory=lambda: [0])
    right: list[int] = field(default_factory=lambda: [0])
    value: list[float] = field(default_factory=lambda: [0.0])

    def leaf(self, value: float) -> int:
        number = len(self.value)
        for column, x in zip((self.feature, self.threshold, self.left, self.right, self.value), (0, float("inf"), number, number, value)):
            column.append(x)
        return number

    def moves(self) -> tuple[list[tuple[int, int, float, int]], list[int]]:
        """The way of rows from the root to their leaves, and the leaf of each place.

        All rows start in place 0. A move ``(place, feature, threshold, step)``
        takes those of one place that lie above the threshold ``step`` places on."""
        moves, leaves, place = [], [0], 0
        while place < len(leaves):
            node = leaves[place]
            if self.left[node] == node:
                place += 1
            else:
                moves.append((place, self.feature[node], self.threshold[node], len(leaves) - place))
                leaves[place] = self.left[node]
                leaves.append(self.right[node])
        return moves, leaves

    def spans(self) -> tuple[list[tuple[int, float, int, int]], list[int]]:
        """The leaves from left to right, and for each split ``(feature, threshold,
        start, stop)``: the leaves that rows above the threshold cannot reach."""
        found, leaves = [], []

        def visit(node: int) -> None:
            if self.left[node] == node:
                leaves.append(node)
                return
            start = len(leaves)
            visit(self.left[node])
            found.append((self.feature[node], self.threshold[node], start, len(leaves)))
            visit(self.right[node])

        visit(0)
        return found, leaves


def first_open(leaves: np.ndarray) -> np.ndarray:
    """The first bit that is set in each row of 64-bit words."""
    found = np.bitwise_count((leaves & (~leaves + np.uint64(1))) - np.uint64(1)).astype(np.intp)  # 64 for an empty word
    at = found[..., -1]
    for word in range(found.shape[-1] - 2, -1, -1):
        at = np.where(found[..., word] < 64, found[..., word], at + 64)
    return at


def places(bins: np.ndarray, moves: list[tuple[int, int, float, int]]) -> np.ndarray:
    """The place of each row after all moves. ``bins`` has an array for each feature.

    Every move is arithmetic on whole arrays of small numbers, which takes much
    less time than following each row from node to node."""
    found = np.empty(bins.shape[1], np.min_scalar_type(len(moves)))
    for start in range(0, len(found), _CHUNK):
        part = bins[:, start:start + _CHUNK]
        at = np.zeros(part.shape[1], found.dtype)
        for place, feature, threshold, step in moves:
            at += ((at == place) & (part[feature] > threshold)) * found.dtype.type(step)
        found[start:start + _CHUNK] = at
    return found


@dataclass
class BoostedTrees:
    """A fitted model: predictions start at ``base``, and each tree adds to them."""
    features: list[str]
    base: float
    trees: list[Tree]

    @cached_property
    def _binned(self) -> tuple[list[np.ndarray], list[tuple]]:
        """Per feature the rising thresholds of all trees, and per tree its moves
        over the bins between them and the value of each place."""
        walks = [tree.moves() for tree in self.trees]
        borders = [set() for _ in self.features]
        for moves, _ in walks:
            for _, feature, threshold, _ in moves:
                borders[feature].add(threshold)
        borders = [sorted(b) for b in borders]
        number = [{threshold: i for i, threshold in enumerate(b)} for b in borders]
        return [np.array(b, float) for b in borders], [
            ([(place, f, number[f][threshold], step) for place, f, threshold, step in moves], np.array(tree.value)[leaves])
            for tree, (moves, leaves) in zip(self.trees, walks)]

    def bins(self, rows: pd.DataFrame) -> np.ndarray:
        """An array for each feature, in the model's order of columns: the bin of each row."""
        borders = self._binned[0]
        kind = np.min_scalar_type(max(map(len, borders), default=0))
        values = (column.astype("float64").fillna(MISSING) for _, column in rows.items())
        return np.stack([np.searchsorted(b, x).astype(kind) for b, x in zip(borders, values)])

    def rounds(self, bins: np.ndarray) -> Iterator[np.ndarray]:
        """Predictions after each round."""
        total = np.full(bins.shape[1], self.base)
        for moves, values in self._binned[1]:
            total = total + values[places(bins, moves)]
            yield total

    def predict(self, bins: np.ndarray) -> np.ndarray:
        last = np.full(bins.shape[1], self.base)
        for last in self.rounds(bins):
            pass
        return last

    @cached_property
    def _open_leaves(self) -> list[tuple[list[int], np.ndarray, np.ndarray]]:
        """Per tree the features it splits by, for each of them and each bin the
        leaves that the bin leaves open, as bits, and the values of the leaves."""
        borders, found = self._binned[0], []
        bins = max(map(len, borders), default=0) + 1
        for tree in self.trees:
            spans, leaves = tree.spans()
            used = sorted({feature for feature, *_ in spans})
            is_open = np.ones((len(used), bins, -(-len(leaves) // 64) * 64), bool)
            for feature, threshold, start, stop in spans:
                is_open[used.index(feature), np.searchsorted(borders[feature], threshold) + 1:, start:stop] = False
            found.append((used, np.packbits(is_open, axis=-1, bitorder="little").view("<u8"), np.array(tree.value)[leaves]))
        return found

    def predict_swapped(self, own: np.ndarray, other: np.ndarray) -> np.ndarray:
        """Predictions for rows with the bins ``own``, and then for each feature
        those with its bins taken from ``other``.

        A row's leaf is the first that all its bins leave open. So what the other
        features leave open is found once for all swaps, not once for each."""
        total = np.full((len(own) + 1, own.shape[1]), self.base)
        own, other = own.astype(np.intp), other.astype(np.intp)
        for used, leaves, values in self._open_leaves:
            mine = [leaves[i].take(own[f], axis=0) for i, f in enumerate(used)]
            before = np.full((own.shape[1], -(-len(values) // 64)), ~np.uint64(0))
            after = [before]
            for x in reversed(mine):
                after.append(after[-1] & x)
            guess = values[first_open(after.pop())]
            swapped = dict.fromkeys(range(len(own)), guess)
            for i, f in enumerate(used):
                swapped[f] = values[first_open(before & after.pop() & leaves[i].take(other[f], axis=0))]
                before = before & mine[i]
            total[0] += guess
            for f, x in swapped.items():
                total[f + 1] += x
        return total

    def first(self, rounds: int) -> BoostedTrees:
        return BoostedTrees(self.features, self.base, self.trees[:rounds])

    def column(self) -> F.Column:
        """The prediction for rows that hold the features; a missing one may be NULL or NaN."""
        @F.pandas_udf("double")
        def score(rows: pd.DataFrame) -> pd.Series:
            return pd.Series(self.predict(self.bins(rows[self.features])))
        return score(F.struct(*self.features))

    def save(self, spark: SparkSession, path: str) -> None:
        trees = [vars(tree) | {"threshold": [x if x < float("inf") else None for x in tree.threshold]} for tree in self.trees]
        fs.write_text(spark, f"{path}/trees.json", json.dumps({"features": self.features, "base": self.base, "trees": trees}))

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> BoostedTrees:
        saved = json.loads(fs.read_text(spark, f"{path}/trees.json"))
        trees = [Tree(**tree | {"threshold": [float("inf") if x is None else x for x in tree["threshold"]]}) for tree in saved["trees"]]
        return cls(saved["features"], saved["base"], trees)


class Block(NamedTuple):
    """Rows of one task: first those to fit, then those that only measure the loss.
    ``bins`` has an array for each feature; ``chance`` decides whether a round's sample has a row."""
    bins: np.ndarray
    error: np.ndarray
    fitted: int
    chance: np.ndarray

    def in_round(self, number: int, share: float) -> np.ndarray:
        """Which rows to fit are in this round's sample, by their hash."""
        return (self.chance * np.uint64(2 * number + 1) >> np.uint64(11)) / 2.0 ** 53 < share

    def after(self, tree: Tree) -> Block:
        """The rows with the errors that ``tree`` leaves."""
        moves, leaves = tree.moves()
        return self._replace(error=self.error - np.array(tree.value)[leaves][places(self.bins, moves)])


class Histogram(NamedTuple):
    """Per feature and bin the sum of errors and the number of rows of a node."""
    errors: np.ndarray
    rows: np.ndarray


class Split(NamedTuple):
    gain: float
    feature: int
    bin: int
    left: tuple[float, float]  # errors and rows
    right: tuple[float, float]


def best_split(found: Histogram, least_rows: int, l2: float, features: np.ndarray) -> Split | None:
    """The split with the largest gain in squared error under an L2 penalty.
    Ties go to the first feature and the lowest bin."""
    errors, rows = found.errors[features], found.rows[features]
    total, count = errors[0].sum(), rows[0].sum()
    left, n = errors.cumsum(axis=1), rows.cumsum(axis=1)
    score = lambda e, k: (e / UNIT) ** 2 / (k + l2 + 1e-12)
    gain = np.where((n >= least_rows) & (count - n >= least_rows), score(left, n) + score(total - left, count - n) - score(total, count), 0.0)
    at = int(gain.argmax())
    i, b = divmod(at, gain.shape[1])
    if gain[i, b] <= 1e-9:
        return None
    return Split(float(gain[i, b]), int(features[i]), b, (left[i, b], n[i, b]), (total - left[i, b], count - n[i, b]))


class Growth(NamedTuple):
    """A tree on bins, the sums (errors and rows) of its nodes and the gains of its splits."""
    tree: Tree
    sums: dict[int, tuple[float, float]]
    gains: dict[int, float]


def grow(histograms: Callable[[Tree, list[int]], dict[int, Histogram]], root: Histogram, max_leaves: int, least_rows: int,
         l2: float, features: np.ndarray, subtrees: Callable[[Tree, list[int], float], dict[int, Growth]] | None = None,
         least_gain: float = 0.0) -> Growth:
    """Grow a tree on bins, without splits that gain less than ``least_gain``.

    ``histograms(tree, leaves)`` measures some leaves of a tree. ``subtrees(tree,
    leaves, least_gain)`` grows all that can follow from leaves with few rows."""
    tree, known, splits, children = Tree(), {0: root}, {}, {}
    sums = {0: (root.errors[0].sum(), root.rows[0].sum())}

    def divide(node: int, split: Split) -> tuple[int, int]:
        pair = children[node] = tuple(tree.leaf(0.0) for _ in range(2))
        tree.feature[node], tree.threshold[node], (tree.left[node], tree.right[node]) = split.feature, split.bin, pair
        sums.update(zip(pair, (split.left, split.right)))
        return pair

    while True:
        for node in known.keys() - splits.keys():
            splits[node] = best_split(known[node], least_rows, l2, features)
        # Which leaves are split, if those not measured yet are never worth it?
        line, leaves, chosen = [(-splits[0].gain, 0)] if splits[0] else [], 1, []
        while line and leaves < max_leaves and -line[0][0] >= least_gain:
            _, node = heapq.heappop(line)
            chosen.append(node)
            leaves += 1
            for child in children.get(node, ()):
                if splits.get(child):
                    heapq.heappush(line, (-splits[child].gain, child))
        fresh = [node for node in chosen if node not in children]
        if not fresh:
            return _only(tree, set(chosen), sums, splits)
        rows = [sums[node][1] for node in fresh]
        if subtrees and max(rows) <= _LEAF and sum(rows) <= _MOVED:
            # Once all leaves are given out, a split that gains less than each of theirs is never made.
            least = min(splits[node].gain for node in chosen) if leaves == max_leaves else least_gain
            for node, part in subtrees(tree, fresh, least).items():
                number = {0: node}
                for old, gain in sorted(part.gains.items()):  # a node comes before those below it
                    pair = part.tree.left[old], part.tree.right[old]
                    split = Split(gain, part.tree.feature[old], part.tree.threshold[old], *(part.sums[x] for x in pair))
                    splits[number[old]] = split
                    number |= zip(pair, divide(number[old], split))
                splits |= dict.fromkeys(new for old, new in number.items() if old not in part.gains)
            continue
        measure = {}
        for node in fresh:
            pair = divide(node, splits[node])
            splits |= dict.fromkeys((c for c in pair if sums[c][1] < 2 * least_rows))  # too few rows to split
            if any(c not in splits for c in pair):
                measure[node] = min(pair, key=lambda c: sums[c][1])
        if measure:
            found = histograms(tree, list(measure.values()))
            for node, small in measure.items():
                large = next(c for c in children[node] if c != small)
                whole, part = known[node], found[small]
                known[small], known[large] = part, Histogram(whole.errors - part.errors, whole.rows - part.rows)


def _only(tree: Tree, split: set[int], sums: dict, splits: dict) -> Growth:
    """``tree`` with only the nodes in ``split`` split."""
    kept, line = Growth(Tree(), {0: sums[0]}, {}), [(0, 0)]
    while line:
        old, new = line.pop()
        if old in split:
            kept.gains[new] = splits[old].gain
            kept.tree.feature[new], kept.tree.threshold[new] = tree.feature[old], tree.threshold[old]
            kept.tree.left[new], kept.tree.right[new] = pair = kept.tree.leaf(0.0), kept.tree.leaf(0.0)
            for child, copy in zip((tree.left[old], tree.right[old]), pair):
                kept.sums[copy] = sums[child]
                line.append((child, copy))
    return kept


def _leaf_of_rows(block: Block, tree: Tree, leaves: list[int], number: int, share: float) -> np.ndarray:
    """For each row to fit the position of its leaf in ``leaves``, or -1 if it has no part."""
    moves, nodes = tree.moves()
    order = {leaf: i for i, leaf in enumerate(leaves)}
    found = np.array([order.get(node, -1) for node in nodes], np.int16)[places(block.bins[:, :block.fitted], moves)]
    if share < 1:
        found[~block.in_round(number, share)] = -1
    return found


def _measure(block: Block, tree: Tree, leaves: list[int], number: int, share: float, size: int) -> np.ndarray:
    """Sums of errors and rows by leaf, feature and bin over one block."""
    leaf = _leaf_of_rows(block, tree, leaves, number, share)
    taken = np.flatnonzero(leaf >= 0)
    sums = np.zeros((2, len(block.bins), len(leaves) * size), np.int64)
    for start in range(0, len(taken), _CHUNK):
        rows = slice(start, min(start + _CHUNK, block.fitted)) if len(taken) == block.fitted else taken[start:start + _CHUNK]
        error, first = np.rint(block.error[rows] * UNIT), leaf[rows] * np.int64(size)
        for i, bins in enumerate(block.bins):
            cell = first + bins[rows]
            sums[0, i] += np.bincount(cell, error, len(leaves) * size).astype(np.int64)  # whole numbers, exact in doubles
            sums[1, i] += np.bincount(cell, minlength=len(leaves) * size)
    return sums


def _by_leaf(sums: np.ndarray, leaves: list[int], size: int) -> dict[int, Histogram]:
    return {leaf: Histogram(*sums[:, :, i * size:(i + 1) * size]) for i, leaf in enumerate(leaves)}


def _rows_by_leaf(block: Block, tree: Tree, leaves: list[int], number: int, share: float) -> Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]]:
    """The bins and errors of the rows of each leaf."""
    leaf = _leaf_of_rows(block, tree, leaves, number, share)
    for i in range(len(leaves)):
        rows = np.flatnonzero(leaf == i)
        if len(rows):
            yield i, (block.bins[:, rows], block.error[rows])


def _grow_leaves(parts: Iterator[tuple[int, tuple[np.ndarray, np.ndarray]]], size: int, **limits) -> Iterator[tuple[int, Growth]]:
    """Grow what follows from each leaf whose rows are in ``parts``."""
    found = {}
    for leaf, rows in parts:
        found.setdefault(leaf, []).append(rows)
    for leaf, rows in found.items():
        bins, error = (np.concatenate(x, axis=-1) for x in zip(*rows))
        block = Block(bins, error, len(error), np.zeros(0, np.uint64))
        histograms = lambda tree, leaves: _by_leaf(_measure(block, tree, leaves, 0, 1, size), leaves, size)
        yield leaf, grow(histograms, histograms(Tree(), [0])[0], **limits)


def _loss(block: Block, metric: str) -> np.ndarray:
    """Loss of the rows that measure it, and their number."""
    away = np.abs(block.error[block.fitted:])
    return np.array([np.rint((away if metric == "absolute" else away * away) * UNIT).sum(), len(away)]).astype(np.int64)


def _sum(parts: RDD):
    """Add up what the tasks found, in steps when there are many."""
    add = lambda a, b: tuple(x + y for x, y in zip(a, b))
    return parts.treeReduce(add) if parts.getNumPartitions() > 64 else parts.reduce(add)


def bin_borders(sample: pd.DataFrame, bins: int) -> list[np.ndarray]:
    """Per column the rising upper borders of all bins but the last."""
    found = []
    for name in sample:
        values = np.unique(sample[name])
        if len(values) > bins:
            values = np.unique(np.quantile(sample[name], np.arange(1, bins) / bins, method="lower"))
            found.append(values)
        else:
            found.append((values[1:] + values[:-1]) / 2)
    return found


def _blocks(rows: DataFrame, features: list[str], target: str, key: str, borders: list[np.ndarray], base: float, share: float) -> RDD:
    def pack(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        parts = [(np.stack([np.searchsorted(b, rows[c]) for b, c in zip(borders, features)]).astype(np.uint8), rows[target].to_numpy() - base,
                  rows["_role"].to_numpy() == 1, rows["_chance"].to_numpy()) for rows in batches if len(rows)]
        if parts:
            bins, error, fit, chance = (np.concatenate(x, axis=-1) for x in zip(*parts))
            order = np.concatenate([np.flatnonzero(fit), np.flatnonzero(~fit)])
            columns = bins[:, order], error[order], chance[fit] if share < 1 else chance[:0]
            yield pd.DataFrame([[*(c.tobytes() for c in columns), fit.sum()]], columns=list("abcd"))

    def unpack(row) -> Block:
        return Block(np.frombuffer(row.a, np.uint8).reshape(len(features), -1), np.frombuffer(row.b, np.float64), row.d,
                     np.frombuffer(row.c, np.uint64))

    spark = rows.sparkSession
    count = rows.count()
    cores = spark.sparkContext.defaultParallelism
    tasks = max(min(cores, ceil(count / 50_000)), cores * ceil(count / _BLOCK / cores) if count > _BLOCK else 1)
    rows = rows.withColumn("_chance", F.xxhash64(key)).repartition(tasks, key)
    return rows.mapInPandas(pack, "a binary, b binary, c binary, d long").rdd.map(unpack)


def fit(rows: DataFrame, check: DataFrame, features: list[str], target: str, key: str, learning_rate: float, max_rounds: int,
        max_leaves: int, least_rows: int, l2: float, bins: int, seed: int, row_share: float, feature_share: float, metric: str,
        stop: Callable[[list[float]], int | None]) -> tuple[BoostedTrees, list[float]]:
    """Fit boosted trees to ``rows`` and return them with the loss on ``check``
    after each round. ``stop(losses)`` names the number of rounds to keep once
    it is settled; boosting goes on until then.

    The borders of the bins come from about 200,000 rows, picked by their ``key``. All else
    covers every row. Each 20 rounds the errors are checkpointed, so a lost
    executor costs few rounds."""
    spark = rows.sparkSession
    checkpoint_root(spark)
    value = lambda c: F.coalesce(F.nanvl(F.col(c).cast("double"), F.lit(MISSING)), F.lit(MISSING)).alias(c)
    both = rows.withColumn("_role", F.lit(1)).unionByName(check.withColumn("_role", F.lit(0))).select(
        key, F.col(target).cast("double").alias(target), "_role", *map(value, features))
    own = both.where("_role = 1")
    count, total = own.agg(F.count(F.lit(1)), F.sum(F.rint(F.col(target) * UNIT).cast("long"))).first()
    if not count:
        return BoostedTrees(features, 0.0, []), []
    base = total / UNIT / count
    picked = F.pmod(F.xxhash64(key, F.lit(seed)), F.lit(1_000_000)) < ceil(1_000_000 * min(1, _SAMPLE / count))
    borders = bin_borders(own.where(picked).select(*features).toPandas(), bins)
    blocks = _blocks(both, features, target, key, borders, base, row_share).persist(StorageLevel.MEMORY_AND_DISK_DESER)

    trees, losses, rng, before = [], [], np.random.default_rng(seed), None
    while True:
        number, now = len(trees), blocks
        whole, (loss, checked) = _sum(now.map(lambda b: (_measure(b, Tree(), [0], number, row_share, bins), _loss(b, metric))))
        if before:  # the pass above has stored the errors that follow it
            before.unpersist()
            losses.append(float(loss) / UNIT / max(1, int(checked)))
        kept = stop(losses)
        if kept is not None or number == max_rounds:
            break
        asked = np.sort(rng.choice(len(features), max(1, round(feature_share * len(features))), replace=False))

        def histograms(tree: Tree, leaves: list[int]) -> dict[int, Histogram]:
            found, = _sum(now.map(lambda b: (_measure(b, tree, leaves, number, row_share, bins),)))
            return _by_leaf(found, leaves, bins)

        def subtrees(tree: Tree, leaves: list[int], least_gain: float) -> dict[int, Growth]:
            rows = now.flatMap(lambda b: _rows_by_leaf(b, tree, leaves, number, row_share))
            spread = rows.partitionBy(min(len(leaves), spark.sparkContext.defaultParallelism), lambda i: i)
            return {leaves[i]: part for i, part in spread.mapPartitions(partial(_grow_leaves, size=bins, least_gain=least_gain, **limits)).collect()}

        limits = {"max_leaves": max_leaves, "least_rows": least_rows, "l2": l2, "features": asked}
        tree, sums, _ = grow(histograms, Histogram(*whole), subtrees=subtrees, **limits)
        tree.value = [learning_rate * errors / UNIT / (n + l2) if n else 0.0 for errors, n in (map(float, sums[i]) for i in range(len(tree.value)))]
        blocks = now.map(lambda b: b.after(tree)).persist(StorageLevel.MEMORY_AND_DISK_DESER)
        if number % 20 == 19:
            blocks.checkpoint()
        before = now
        split = [tree.left[i] != i for i in range(len(tree.value))]
        trees.append(Tree(tree.feature, [float(borders[f][int(b)]) if s else b for f, b, s in zip(tree.feature, tree.threshold, split)],
                          tree.left, tree.right, tree.value))
    blocks.unpersist()
    return BoostedTrees(features, base, trees[:kept]), losses
