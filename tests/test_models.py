"""Model properties on a small fit: beats the mean baseline, never predicts
below zero, survives a save and reload, repeats for a fixed seed, and the
early-stopping rules pick the documented rounds."""

from __future__ import annotations

import os
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from tests.conftest import data_dir
from tiplake.models import boosting as gb, trees
from tiplake.models.evaluation import batch_score, holdout_report, scorecard_metrics
from tiplake.models.trees import BoostedTrees, Tree
from tiplake.plans import models as plans, stages

SMALL = gb.BoostParams(max_rounds=12, patience=3, max_leaves=15, min_rows_per_leaf=20)


@pytest.fixture(scope="module")
def splits(spark):
    feats = stages.features_table(spark, data_dir("sf0.01"))
    return feats.where("split = 'train'"), feats.where("split = 'valid'")


@pytest.fixture(scope="module")
def fitted(splits):
    train, _ = splits
    return gb.fit_early_stopped(train, SMALL)


def test_model_beats_mean_and_is_floored(spark, splits, fitted):
    train, valid = splits
    mean = train.agg(F.avg("tip_amount")).first()[0]
    m = scorecard_metrics(fitted.model, valid, mean, 0.2)
    assert m["model_mae"] < m["mean_mae"]
    scored = batch_score(fitted.model, valid)
    assert scored.count() == valid.count()
    assert scored.agg(F.min("predicted")).first()[0] >= 0


def test_round_trip_and_repeatability(spark, splits, fitted, scratch):
    train, valid = splits
    path = os.path.join(scratch, "model")
    fitted.model.save(spark, path)
    again = BoostedTrees.load(spark, path)
    a = gb.predict(fitted.model, valid.select("trip_id", *gb.FEATURES), "a")
    both = gb.predict(again, a, "b")
    assert both.where(F.col("a") != F.col("b")).count() == 0
    refit = gb.fit_early_stopped(train, SMALL)
    assert refit.rounds == fitted.rounds
    r = gb.predict(refit.model, valid.select("trip_id", *gb.FEATURES), "r").join(
        a.select("trip_id", "a"), "trip_id")
    assert r.where(F.col("a") != F.col("r")).count() == 0


def test_learning_curve_ends_at_model_error(spark, splits, fitted):
    _, valid = splits
    curve = gb.learning_curve(fitted.model, valid.select("tip_amount", *gb.FEATURES))
    assert len(curve) == fitted.rounds
    unclipped = gb.predict(fitted.model, valid.select("tip_amount", *gb.FEATURES), "p").agg(
        F.avg(F.abs(F.col("p") - F.col("tip_amount")))).first()[0]
    assert abs(curve[-1] - unclipped) < 1e-9


def test_rate_rule_on_test_slice(spark, splits, fitted):
    _, valid = splits
    rep = holdout_report(fitted.model, valid, 0.2)
    assert rep["test_rows"] == valid.count() and rep["rule_mae"] > 0


def test_first_rounds_equal_a_shorter_fit(splits):
    """Boosting goes on where it was: more rounds leave the first ones as they are."""
    train, valid = splits
    long, short = (gb.fit_early_stopped(train, replace(SMALL, max_rounds=rounds, patience=50)).model for rounds in (5, 3))
    assert len(long.trees) == 5 and long.first(3) == short


def test_model_does_not_depend_on_partitions(splits, fitted):
    train, _ = splits
    assert gb.fit_early_stopped(train.repartition(13, "fare_amount"), SMALL).model == fitted.model


def test_saved_features_and_zone_errors(spark):
    """The scorecard's features are five of the sixteen in falling order, and
    zone errors add up to the model's error on the whole valid split."""
    src = data_dir("sf0.001")
    top = plans.model_top_features(spark, src).collect()
    assert [r.rank for r in top] == [1, 2, 3, 4, 5] and len({r.feature for r in top} & set(gb.FEATURES)) == 5
    assert top[0].importance > 0 and sorted(top, key=lambda r: (-r.importance, r.feature)) == top
    zones = plans.model_drift_by_zone(spark, src).where("valid_trips > 0")
    mae = zones.agg(F.expr("sum(valid_model_mae * valid_trips) / sum(valid_trips)")).first()[0]
    assert round(mae, 4) == plans.tip_model(spark, src)[1]["valid"]["mae"]


def test_missing_features_score(spark, fitted):
    rows = spark.createDataFrame([tuple([None] * 16)], ", ".join(f"{c} double" for c in gb.FEATURES))
    assert gb.predict(fitted.model, rows, "p").first().p is not None


def test_stopping_rules():
    flat = [5.0, 4.0, 3.0] + [3.0] * 10
    assert gb.stop_round(flat, patience=3) == 6
    assert gb.stop_round([3.0, 2.0, 1.0], patience=3) is None
    assert gb.best_round([3.0, 2.0, 2.5, 2.6, 2.7], patience=3) == 2
    assert gb.best_round([3.0, 2.0, 1.0], patience=3) is None


@pytest.mark.parametrize("leaves,sampled", [(2, 1.0), (7, 1.0), (20, 0.7)])
def test_trees_keep_their_leaf_budget(splits, leaves, sampled):
    p = gb.BoostParams(max_rounds=2, max_leaves=leaves, min_rows_per_leaf=5, subsample=sampled, feature_fraction=sampled)
    for tree in gb.fit_early_stopped(splits[0], p).model.trees:
        assert sum(left == i for i, left in enumerate(tree.left)) == leaves


def test_first_tree_equals_a_plain_search(spark):
    """Best leaf first, on made-up rows: every split tried on every leaf."""
    rng = np.random.default_rng(0)
    x = rng.integers(0, 12, (400, len(gb.FEATURES))).astype(float)
    y = np.where(x[:, 0] > 5, 3 * x[:, 1], x[:, 2] * x[:, 3]) + rng.integers(0, 3, 400)
    rows = spark.createDataFrame([(i, float(t), *map(float, r)) for i, (t, r) in enumerate(zip(y, x))],
                                 "trip_id long, tip_amount double, " + ", ".join(f"{c} double" for c in gb.FEATURES))
    p = gb.BoostParams(max_rounds=1, max_leaves=6, min_rows_per_leaf=20, l2=2.0)
    got = gb.fit_early_stopped(rows, p, valid=rows).model
    error, leaves = y - y.mean(), [np.arange(400)]
    score = lambda rows: error[rows].sum() ** 2 / (len(rows) + p.l2)
    while len(leaves) < p.max_leaves:
        tried = []
        for at, leaf in enumerate(leaves):
            for f in range(x.shape[1]):
                for border in range(11):
                    low, high = leaf[x[leaf, f] <= border], leaf[x[leaf, f] > border]
                    if min(len(low), len(high)) >= 20:
                        tried.append((score(low) + score(high) - score(leaf), at, low, high))
        _, at, *parts = max(tried, key=lambda t: t[0])
        leaves[at:at + 1] = parts
    want = np.full(400, y.mean())
    for leaf in leaves:
        want[leaf] += p.learning_rate * error[leaf].sum() / (len(leaf) + p.l2)
    scored = gb.predict(got, rows, "p").orderBy("trip_id").toPandas()["p"]
    assert np.allclose(scored, want, atol=1e-5)


@pytest.mark.parametrize("leaves,most_rows", [(31, 5000), (31, 900), (200, 900)])
def test_small_leaves_grow_in_one_task(monkeypatch, leaves, most_rows):
    """The tree is the same as with a pass over all rows for each level, and takes fewer passes."""
    monkeypatch.setattr(trees, "_LEAF", most_rows)
    rng = np.random.default_rng(3)
    bins = rng.integers(0, 16, (4, 5000)).astype(np.uint8)
    block = trees.Block(bins, rng.normal(size=5000) + bins[0] * bins[1] * 0.1 + (bins[2] > 13) * 5, 5000, np.zeros(0, np.uint64))
    limits, passes = {"max_leaves": leaves, "least_rows": 10, "l2": 1.0, "features": np.arange(4)}, []

    def histograms(tree: Tree, wanted: list[int]) -> dict:
        passes.append(len(wanted))
        return trees._by_leaf(trees._measure(block, tree, wanted, 0, 1, 16), wanted, 16)

    def subtrees(tree: Tree, wanted: list[int], least_gain: float) -> dict:
        rows = trees._rows_by_leaf(block, tree, wanted, 0, 1)
        return {wanted[i]: part for i, part in trees._grow_leaves(rows, 16, least_gain=least_gain, **limits)}

    root = histograms(Tree(), [0])[0]
    want, before = trees.grow(histograms, root, **limits), len(passes)
    got = trees.grow(histograms, root, subtrees=subtrees, **limits)
    assert got == want and len(want.gains) >= 30
    assert len(passes) - before < before - 1


def test_whole_arrays_lead_rows_to_their_leaves():
    """Predictions equal those of a walk from node to node, for a lopsided tree of 300 leaves."""
    rng = np.random.default_rng(1)
    tree, x = Tree(), rng.normal(size=(500, 3))
    ends = [0]
    for _ in range(299):
        node = ends.pop(int(rng.integers(max(0, len(ends) - 9), len(ends))))
        tree.feature[node], tree.threshold[node] = int(rng.integers(3)), float(rng.choice(x.ravel()))
        tree.left[node], tree.right[node] = pair = tree.leaf(float(rng.normal())), tree.leaf(float(rng.normal()))
        ends += pair
    want = []
    for row in x:
        node = 0
        while tree.left[node] != node:
            node = (tree.left if row[tree.feature[node]] <= tree.threshold[node] else tree.right)[node]
        want.append(1.0 + tree.value[node])
    model = BoostedTrees(["a", "b", "c"], 1.0, [tree])
    assert model.predict(model.bins(pd.DataFrame(x))).tolist() == want


def test_no_rows_to_fit(splits):
    assert gb.fit_early_stopped(splits[0].limit(0), SMALL).rounds == 0


def test_validated_training_and_sweep(spark, monkeypatch):
    """Small settings stand in for the named ones, to keep the test short."""
    src = data_dir("sf0.001")
    monkeypatch.setattr(gb, "NAMED_SETTINGS", {"default": SMALL, "slow": replace(SMALL, learning_rate=0.02)})
    runs = {r.config: r for r in plans.hyperparameter_sweep(spark, src, ("default", "slow")).collect()}
    assert set(runs) == {"default", "slow"} and all(r.rounds <= 12 for r in runs.values())
    assert runs["default"].valid_mae < runs["slow"].valid_mae
    card = plans.train_tip_model_validated(spark, src).first()
    assert card.model_mae < card.mean_mae and card.valid_rows == stages.features_table(spark, src).where("split = 'valid'").count()


def test_promotion_runs_both_branches(spark):
    import glob
    from tiplake.plans.models import train_evaluate_promote
    from tiplake.session import lake_path
    src = data_dir("sf0.001")
    passed = train_evaluate_promote(spark, src, max_mae=50.0).first()
    failed = train_evaluate_promote(spark, src, max_mae=0.0).first()
    assert passed.passed and passed.approved and not failed.passed and not failed.approved
    runs = lake_path(spark, src, "runs").replace("file:", "")
    approvals = glob.glob(f"{runs}/*/pipeline/*/approved/approved.json")
    assert len(approvals) >= 1
    assert all(os.path.exists(os.path.join(os.path.dirname(a), "model", "trees.json")) for a in approvals)


@pytest.mark.parametrize("leaves", [1, 40, 64, 150])
def test_swapped_features_score_like_changed_rows(leaves):
    """All swaps of a row are scored together, in trees of any size."""
    rng, trees = np.random.default_rng(leaves), []
    for _ in range(3):
        tree = Tree(value=[0.5])
        for _ in range(leaves - 1):
            node = int(rng.choice([i for i, left in enumerate(tree.left) if left == i]))
            tree.feature[node], tree.threshold[node] = int(rng.integers(4)), float(rng.integers(20))
            tree.left[node], tree.right[node] = tree.leaf(rng.random()), tree.leaf(rng.random())
        trees.append(tree)
    model = BoostedTrees(list("abcde"), 1.0, trees)
    own, other = (model.bins(pd.DataFrame(rng.integers(0, 21, (500, 5)), columns=model.features)) for _ in range(2))
    got = model.predict_swapped(own, other)
    assert (got[0] == model.predict(own)).all()
    for i in range(5):
        changed = own.copy()
        changed[i] = other[i]
        assert (got[i + 1] == model.predict(changed)).all()
