"""Profiles of the feature table: each is one aggregate pass."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from tiplake.functions.columns import round_dp


def numeric_columns(df: DataFrame, exclude=()) -> list[str]:
    """Names of the numeric columns, in table order, minus ``exclude``."""
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, T.NumericType) and f.name not in set(exclude)]


def _floating(df: DataFrame, name: str) -> bool:
    return isinstance(df.schema[name].dataType, (T.DoubleType, T.FloatType))


def null_counts(df: DataFrame) -> DataFrame:
    """Missing values (NULL, or NaN for floating columns) per column, listing
    only the columns that have any."""
    aggs = []
    for name in df.columns:
        cond = F.col(name).isNull()
        if _floating(df, name):
            cond = cond | F.isnan(name)
        aggs.append(F.count_if(cond).alias(name))
    wide = df.agg(*aggs)
    long = wide.unpivot([], df.columns, "column_name", "missing")
    return long.where(F.col("missing") > 0)


def column_ranges(df: DataFrame, exclude=("trip_id",), dp: int = 2) -> DataFrame:
    """Minimum, mean and maximum of every numeric column (NULL-free values)."""
    cols = numeric_columns(df, exclude)
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs += [F.min(x).alias(f"{c}__min"), F.avg(x).alias(f"{c}__mean"), F.max(x).alias(f"{c}__max")]
    wide = df.agg(*aggs)
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"),
                              round_dp(F.col(f"{c}__min"), dp).alias("min_value"),
                              round_dp(F.col(f"{c}__mean"), dp).alias("mean_value"),
                              round_dp(F.col(f"{c}__max"), dp).alias("max_value")) for c in cols])
    return wide.select(F.inline(rows))


def split_summary(features: DataFrame) -> DataFrame:
    """Per split: mean tip (3 dp), mean zone rate (4 dp), rows lacking a zone rate (NULL if none)."""
    return (features.groupBy("split")
            .agg(round_dp(F.avg("tip_amount"), 3).alias("avg_tip"),
                 round_dp(F.avg("zone_tip_rate"), 4).alias("avg_zone_rate"),
                 F.sum(F.when(F.col("zone_tip_rate").isNull(), F.lit(1))).cast("bigint").alias("null_zone_rate"))
            .orderBy("split"))


def target_by_split(features: DataFrame, target: str = "tip_amount") -> DataFrame:
    """Drift check: rows, mean, exact median and maximum of the target per split (3 dp).
    The exact median keeps one count per distinct value, so its state is
    bounded by the distinct tips (cents), not by the rows."""
    return (features.groupBy("split")
            .agg(F.count(F.lit(1)).alias("rows"),
                 round_dp(F.avg(target), 3).alias("mean_tip"),
                 round_dp(F.median(target), 3).alias("median_tip"),
                 round_dp(F.max(target), 3).alias("max_tip"))
            .orderBy("split"))


def target_correlation(train: DataFrame, target: str = "tip_amount", exclude=("trip_id",),
                       flag: float = 0.9) -> DataFrame:
    """Pearson r of each numeric column with the target over non-NULL pairs,
    3 dp, NULL when undefined; ``suspicious`` above ``flag`` hints at leakage."""
    cols = numeric_columns(train, set(exclude) | {target})
    y = F.col(target).cast("double")
    aggs = []
    for c in cols:
        x = F.col(c).cast("double")
        aggs.append(F.try_divide(F.regr_sxy(y, x), F.sqrt(F.regr_sxx(y, x) * F.regr_syy(y, x))).alias(c))
    wide = train.agg(*aggs)
    long = wide.unpivot([], cols, "column_name", "r").withColumn("r", round_dp("r", 3))
    return (long.withColumn("suspicious", F.when(F.col("r").isNull(), F.lit(None).cast("boolean"))
                            .otherwise(F.abs("r") > flag))
            .orderBy(F.desc_nulls_last("r"), "column_name"))


def approx_quantiles(df: DataFrame, key: str, value: str, probs=(0.5, 0.9), names=None,
                     accuracy: int = 10_000, count_name: str = "trips") -> DataFrame:
    """Exact count and approximate quantiles per group.  Each quantile is an
    observed value whose rank is within ``count / accuracy`` of the exact one;
    the sketch state per group is bounded by ``accuracy``, not by the rows."""
    names = names or [f"p{int(round(p * 100))}" for p in probs]
    keys = [key] if isinstance(key, str) else list(key)
    q = F.percentile_approx(value, list(probs), accuracy)
    out = df.groupBy(*keys).agg(F.count(F.lit(1)).alias(count_name), q.alias("_q"))
    return out.select(*keys, count_name, *[F.col("_q")[i].cast("double").alias(n) for i, n in enumerate(names)])


def top_k(df: DataFrame, by, k: int, descending: bool = True) -> DataFrame:
    """The ``k`` first rows by ``by``; Spark keeps a top-k per partition and
    merges only those, so the full table is never sorted."""
    order = [F.desc_nulls_last(c) if descending else F.asc_nulls_last(c) for c in ([by] if isinstance(by, str) else by)]
    return df.orderBy(*order).limit(k)


def concat(frames: list[DataFrame]) -> DataFrame:
    """Append same-schema parts by column name, keeping duplicates."""
    out = frames[0]
    for f in frames[1:]:
        out = out.unionByName(f)
    return out


def with_global_mean(df: DataFrame, col: str, name: str | None = None) -> DataFrame:
    """The table mean of ``col`` on every row: a scalar subquery, instead of
    a window over the whole table in one partition."""
    return df.withColumn(name or f"mean_{col}", df.agg(F.avg(col)).scalar())


def split_coverage(sliced: DataFrame, total: int, key: str = "slice") -> DataFrame:
    """Rows and mean tip per slice; fails unless the slices add up to ``total``."""
    summary = sliced.groupBy(key).agg(F.count(F.lit(1)).alias("rows"), F.avg("tip_amount").alias("avg_tip"))
    added = summary.agg(F.sum("rows")).scalar()
    return summary.where(
        F.assert_true(added == F.lit(total), F.lit(f"slices do not add up to {total} rows")).isNull())
