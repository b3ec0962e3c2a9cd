"""The tip model: settings, early stopping and use of boosted trees.

A missing feature counts as -1, in training and in scoring. So a NULL, a NaN and
the -1 of exported files give the same prediction.
"""

from __future__ import annotations

import math
import time
from collections.abc import Iterator
from dataclasses import asdict, dataclass
from functools import partial, reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiplake.models.trees import BoostedTrees, fit
from tiplake.schemas import FEATURES, TARGET


@dataclass
class BoostParams:
    """Settings of one boosting run. ``l2`` pulls the values of small leaves to zero."""
    learning_rate: float = 0.1
    max_rounds: int = 300
    max_leaves: int = 63
    min_rows_per_leaf: int = 200
    l2: float = 1.0
    patience: int = 15
    holdout_fraction: float = 0.1
    subsample: float = 1.0
    feature_fraction: float = 1.0
    max_bins: int = 128
    seed: int = 42
    stop_metric: str = "squared"

    def as_dict(self) -> dict:
        return asdict(self)


NAMED_SETTINGS = {
    "default": BoostParams(),
    "shallow": BoostParams(max_leaves=15),
    "deep": BoostParams(max_leaves=255, min_rows_per_leaf=50),
    "slow": BoostParams(learning_rate=0.03, max_rounds=1000),
}


def holdout_flag(df: DataFrame, fraction: float, seed: int, key: str = "trip_id") -> F.Column:
    """A seeded, layout-independent holdout of about ``fraction`` of the rows."""
    buckets = 1000
    return F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets)) < int(round(fraction * buckets))


def stop_round(losses: list[float], patience: int, tol: float = 1e-7) -> int | None:
    """Rounds kept by patience-based early stopping: training stops at the
    first round after which ``patience`` further rounds brought no gain over
    the loss ``patience`` rounds earlier; all rounds up to there are kept.
    ``None`` when the losses seen so far do not settle it."""
    for k in range(patience + 1, len(losses) + 1):
        earlier = losses[k - patience - 1]
        if not any(loss < earlier - tol for loss in losses[k - patience:k]):
            return k
    return None


def best_round(losses: list[float], patience: int) -> int | None:
    """Round count with the lowest loss, once ``patience`` later rounds
    brought no gain; ``None`` when the losses seen so far do not settle it."""
    best, best_i = math.inf, 0
    for i, loss in enumerate(losses):
        if loss < best:
            best, best_i = loss, i
        elif i - best_i >= patience:
            return best_i + 1
    return None


@dataclass
class FitResult:
    model: BoostedTrees
    rounds: int
    seconds: float
    params: BoostParams
    losses: list


def fit_early_stopped(train: DataFrame, p: BoostParams, valid: DataFrame | None = None) -> FitResult:
    """Boost until early stopping has settled the number of rounds to keep.

    Without ``valid``, a seeded holdout of the training rows measures the
    squared loss and training stops after ``patience`` rounds without gain
    (all rounds up to there are kept).  With ``valid``, the round of lowest
    validation loss (``stop_metric``) is kept."""
    t0 = time.time()
    rows = train.select("trip_id", TARGET, *FEATURES)
    if valid is None:
        flag = holdout_flag(rows, p.holdout_fraction, p.seed)
        rows, check, metric, choose = rows.where(~flag), rows.where(flag), "squared", stop_round
    else:
        check, metric, choose = valid.select("trip_id", TARGET, *FEATURES), p.stop_metric, best_round
    model, losses = fit(rows, check, FEATURES, TARGET, "trip_id", p.learning_rate, p.max_rounds, p.max_leaves, p.min_rows_per_leaf,
                        p.l2, p.max_bins, p.seed, p.subsample, p.feature_fraction, metric, partial(choose, patience=p.patience))
    return FitResult(model, len(model.trees), time.time() - t0, p, losses)


def predict(model: BoostedTrees, df: DataFrame, out: str = "prediction") -> DataFrame:
    """Append the model's prediction as ``out``."""
    return df.withColumn(out, model.column())


def learning_curve(model: BoostedTrees, df: DataFrame, metric: str = "absolute") -> list[float]:
    """Error on ``df`` after each boosting round (unclipped), in one pass."""
    def errors(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            away = [np.abs(rows[TARGET].to_numpy() - guess) for guess in model.rounds(model.bins(rows[model.features]))]
            yield pd.DataFrame({"round": range(len(away)), "n": len(rows),
                                "error": [(x if metric == "absolute" else x * x).sum() for x in away]})

    per_round = df.select(TARGET, *model.features).mapInPandas(errors, "round int, n long, error double").groupBy("round")
    return [r.error for r in per_round.agg((F.sum("error") / F.sum("n")).alias("error")).orderBy("round").collect()]


def permuted_importance(model: BoostedTrees, rows: DataFrame, repeats: int = 3, seed: int = 42,
                        bucket_rows: int = 1000) -> DataFrame:
    """Mean rise of the model's error (MAE, floored at 0) over ``repeats``
    seeded permutations of one feature's values among all ``rows``.

    In each repeat a hash deals the rows into buckets of about ``bucket_rows``,
    and two seeded orders inside a bucket pair each row with a donor, whose
    value replaces the permuted feature. So every row may be any other's donor,
    and no task sorts more than a bucket. All variants of a row are scored
    together, so its features are sent to Python and binned once.
    """
    base = rows.select("trip_id", TARGET, *FEATURES)
    buckets = max(1, base.count() // bucket_rows)

    def mixed(salt: int) -> F.Column:
        return F.xxhash64("trip_id", F.lit(salt))

    def place(salt: int) -> F.Column:
        return F.row_number().over(Window.partitionBy("_repeat", "_bucket").orderBy(mixed(salt), "trip_id"))

    dealt = [base.withColumns({"_repeat": F.lit(r), "_bucket": F.pmod(mixed(seed + 7919 * r), F.lit(buckets))})
             .withColumns({"_own": place(seed + r), "_donor": place(seed + 104729 + r)}) for r in range(repeats)]
    placed = reduce(DataFrame.unionByName, dealt)
    others = [f"_other_{c}" for c in FEATURES]
    donors = placed.select("_repeat", "_bucket", F.col("_donor").alias("_own"), *[F.col(c).alias(o) for c, o in zip(FEATURES, others)])
    pairs = placed.join(donors, ["_repeat", "_bucket", "_own"]).where(F.col(TARGET).isNotNull()).select(TARGET, *FEATURES, *others)
    variants = ["", *FEATURES]

    def score(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for rows in batches:
            guess = model.predict_swapped(model.bins(rows[FEATURES]), model.bins(rows[others]))
            away = np.abs(np.maximum(guess, 0.0) - rows[TARGET].to_numpy())
            yield pd.DataFrame({"_permuted": variants, "n": len(rows), "error": away.sum(axis=1)})

    errors = (pairs.mapInPandas(score, "_permuted string, n long, error double").groupBy("_permuted")
              .agg((F.sum("error") / F.sum("n")).alias("_mae")))
    intact = errors.where("_permuted = ''").select(F.col("_mae").alias("_intact"))
    return (errors.where("_permuted <> ''")
            .select(F.col("_permuted").alias("feature"), (F.col("_mae") - intact.scalar()).alias("importance"))
            .orderBy(F.desc("importance"), "feature"))
