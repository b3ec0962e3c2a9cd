"""How far the feature values of scoring requests are from those of training."""

from __future__ import annotations

from functools import reduce
from operator import add

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tiplake.operators.ordered import values_at

BINS = 10
LEAST_SHARE = 0.0001  # stands for an empty bin, whose logarithm has no value


def feature_drift(train: DataFrame, serving: DataFrame, features: list[str]) -> DataFrame:
    """Per feature: trips, share of missing values and mean on both sides, and
    the population stability index over tenths of the training values. A share
    or mean over nothing is NULL, and so is the index when a side has no value."""
    def long(df: DataFrame, side: str) -> DataFrame:
        return (df.select(*[F.col(c).cast("double").alias(c) for c in features])
                .unpivot([], features, "feature", "value").withColumn("side", F.lit(side)))

    values = long(train, "train").unionByName(long(serving, "serving"))
    deciles = F.transform(F.sequence(F.lit(1), F.lit(BINS - 1)), lambda k: F.ceil(k * F.col("_n") / BINS))
    cuts = (values_at(long(train, "train"), "feature", "value", deciles)
            .groupBy("feature").agg(F.collect_list("value").alias("cuts")))
    below = [F.coalesce((F.get("cuts", F.lit(k)) < F.col("value")).cast("int"), F.lit(0)) for k in range(BINS - 1)]  # 0 without such a cut
    tenth = F.when(F.col("value").isNotNull(), reduce(add, below))
    # One row per feature and bin; missing values have a bin of their own, NULL. The few cuts are
    # broadcast, as a shuffle by feature would bring all its values to one task.
    sides = ("train", "serving")
    bins = (values.join(F.broadcast(cuts), "feature", "left").groupBy("feature", tenth.alias("bin"))
            .agg(*[F.count_if(F.col("side") == s).alias(s) for s in sides],
                 *[F.sum(F.when(F.col("side") == s, F.col("value"))).alias(f"{s}_sum") for s in sides]))
    present = F.col("bin").isNotNull()
    totals = bins.groupBy("feature").agg(
        *[F.sum(s).alias(f"{s}_trips") for s in sides],
        *[F.coalesce(F.sum(F.when(present, F.col(s))), F.lit(0)).alias(f"{s}_values") for s in sides],
        *[F.sum(f"{s}_sum").alias(f"{s}_sum") for s in sides],
        F.collect_list(F.when(present, F.struct(*sides))).alias("bins"))

    def share(b: F.Column, side: str) -> F.Column:
        return F.greatest(b[side] / F.col(f"{side}_values"), F.lit(LEAST_SHARE))

    index = F.aggregate("bins", F.lit(0.0), lambda total, b: total + (share(b, "serving") - share(b, "train"))
                        * F.log(share(b, "serving") / share(b, "train")))
    every = train.sparkSession.range(1).select(F.explode(F.array(*map(F.lit, features))).alias("feature"))
    return every.join(totals, "feature", "left").select(
        "feature", *[F.coalesce(f"{s}_trips", F.lit(0)).alias(f"{s}_trips") for s in sides],
        *[(1 - F.try_divide(f"{s}_values", f"{s}_trips")).alias(f"{s}_missing") for s in sides],
        *[F.try_divide(f"{s}_sum", f"{s}_values").alias(f"{s}_mean") for s in sides],
        F.when((F.col("train_values") > 0) & (F.col("serving_values") > 0), index).alias("psi"))
