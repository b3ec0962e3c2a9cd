"""Model features: eligibility, calendar and ratio columns, zone target
encoding, zone-history windows and the time-based split."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tiplake.functions.columns import (epoch_seconds, is_rush_hour, is_weekend, iso_weekday,
                                       safe_div, seconds_between)
from tiplake.operators.ordered import latest_before
from tiplake.schemas import FEATURE_TABLE_COLUMNS

SPLIT_CUTOFF = "2024-03-01 00:00:00"
HISTORY_ROWS = 20


def _cutoff(cutoff: str) -> F.Column:
    return F.lit(cutoff).cast("timestamp_ntz")


CARD, CASH = 1, 2


def plausible_trips(clean: DataFrame, payment_type: int) -> DataFrame:
    """Trips paid one way, with plausible minutes, distance and fare."""
    return clean.where(
        (F.col("payment_type") == payment_type)
        & F.col("trip_minutes").between(1, 180)
        & (F.col("trip_distance") < 100)
        & F.col("fare_amount").between(2.5, 500))


def eligible_trips(clean: DataFrame) -> DataFrame:
    """Plausible card trips (cash tips are not recorded) with a plausible tip."""
    return plausible_trips(clean, CARD).where((F.col("tip_amount") >= 0) & (F.col("tip_amount") < 200))


def cash_features(clean: DataFrame, n: int = HISTORY_ROWS, rows_per_slice: int = 500_000) -> DataFrame:
    """Model features of cash trips. Zone rates and history are those of the
    card trips before each of them, as a cash trip's own tip is unknown."""
    ts = "tpep_pickup_datetime"
    cards, cash = eligible_trips(clean), calendar_features(plausible_trips(clean, CASH))
    after = zone_history(cards.select("trip_id", "pulocationid", ts, "fare_amount", "tip_amount"), n=n, rows_per_slice=rows_per_slice,
                         columns=lambda w, ts, n: {"mean_fare": F.avg("fare_amount").over(w.rowsBetween(1 - n, 0))})
    placed = latest_before(cash.drop("tip_amount"), after, "pulocationid", ts, ts, "trip_id", rows_per_slice, row_tie="trip_id")
    history = {"zone_rolling_fare_20": F.col("event.mean_fare"), "zone_prev_tip": F.col("event.tip_amount"),
               "zone_seconds_since_prev": seconds_between(F.col(f"event.{ts}"), F.col(ts))}
    return attach_encoding(placed.withColumns(history).drop("event"), target_encode(cards))


def calendar_features(df: DataFrame, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """Hour, ISO weekday, weekend and rush-hour flags, speed and fare rate."""
    hour = F.hour(ts).cast("int")
    dow = iso_weekday(ts)
    return df.withColumns({
        "avg_mph": safe_div("trip_distance", "trip_minutes") * 60,
        "fare_per_minute": safe_div("fare_amount", "trip_minutes"),
        "pickup_hour": hour,
        "pickup_dow": dow,
        "is_weekend": is_weekend(dow),
        "is_rush_hour": is_rush_hour(hour),
    })


def training_rows(eligible: DataFrame, cutoff: str = SPLIT_CUTOFF, ts: str = "tpep_pickup_datetime") -> DataFrame:
    return eligible.where(F.col(ts) < _cutoff(cutoff))


def target_encode(eligible: DataFrame, key: str = "pulocationid", cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Per zone over training months only: mean of tip/fare (a mean of
    ratios, no smoothing) and the trip count."""
    return (training_rows(eligible, cutoff)
            .groupBy(key)
            .agg(F.avg(safe_div("tip_amount", "fare_amount")).alias("zone_tip_rate"),
                 F.count(F.lit(1)).alias("zone_trips")))


def overall_rate(eligible: DataFrame, cutoff: str = SPLIT_CUTOFF) -> DataFrame:
    """Global mean tip/fare over training rows: the fallback for unseen zones."""
    return training_rows(eligible, cutoff).agg(
        F.avg(safe_div("tip_amount", "fare_amount")).alias("overall_rate"),
        F.count(F.lit(1)).alias("rows"))


def attach_encoding(df: DataFrame, stats: DataFrame, key: str = "pulocationid") -> DataFrame:
    """Left join to zone statistics: an unseen zone keeps its rows with NULLs.
    The statistics have one row per zone, so they are broadcast and no task
    gets all trips of a busy zone."""
    return df.join(F.broadcast(stats), key, "left")


def history_columns(w, ts: str = "tpep_pickup_datetime", n: int = HISTORY_ROWS) -> dict[str, F.Column]:
    """What the trips before a trip say, over a zone's trips in order."""
    return {
        "zone_rolling_fare_20": F.avg("fare_amount").over(w.rowsBetween(-n, -1)),
        "zone_prev_tip": F.lag("tip_amount").over(w),
        "zone_seconds_since_prev": seconds_between(F.lag(ts).over(w), F.col(ts)),
    }


def zone_history_plain(df: DataFrame, key: str = "pulocationid", ts: str = "tpep_pickup_datetime",
                       tie: str = "trip_id", n: int = HISTORY_ROWS) -> DataFrame:
    """Zone-history windows as one window per zone: the plain form, which
    ``zone_history`` must equal (its tests compare the two)."""
    return df.withColumns(history_columns(Window.partitionBy(key).orderBy(ts, tie), ts, n))


def zone_history(df: DataFrame, key: str = "pulocationid", ts: str = "tpep_pickup_datetime",
                 tie: str = "trip_id", n: int = HISTORY_ROWS, rows_per_slice: int = 500_000,
                 columns=history_columns) -> DataFrame:
    """Per zone, ordered by pickup then ``tie``: mean fare of up to ``n``
    preceding trips, the preceding trip's tip and the seconds since it.

    A zone's history is cut into time slices of about ``rows_per_slice``
    rows (a quiet zone is one slice), so a zone holding a large share of all
    trips is sorted by many tasks, not one.  Each slice receives the ``n``
    trips that precede it in its zone as carry rows: the last ``n`` rows of
    each slice (a top-n per slice, limited before the shuffle) are ordered per
    zone - at most ``n`` rows per slice - and every slice takes the ``n``
    rows before its own.  Results equal ``zone_history_plain``.  Other
    ``columns`` may be given that look back at most ``n`` trips.

    The counts that place the slices have one row per zone and are broadcast:
    a shuffle by zone would bring all slices of a zone to one task.
    """
    sec = epoch_seconds(ts)
    spans = df.groupBy(key).agg(F.count(F.lit(1)).alias("_n"), F.min(sec).alias("_lo"), F.max(sec).alias("_hi"))
    slices = F.ceil(F.col("_n") / F.lit(rows_per_slice))
    slice_id = F.coalesce(
        F.floor((sec - F.col("_lo")).cast("double") * slices / (F.col("_hi") - F.col("_lo") + 1).cast("double")),
        F.lit(0)).cast("long")
    sliced = df.join(F.broadcast(spans), key, "left").withColumn("_slice", slice_id).drop("_n", "_lo", "_hi")

    tail_w = Window.partitionBy(key, "_slice").orderBy(F.desc(ts), F.desc(tie))
    tails = (sliced.select(key, "_slice", ts, tie, "fare_amount", "tip_amount")
             .withColumn("_rd", F.row_number().over(tail_w))
             .where(F.col("_rd") <= n).drop("_rd"))
    zone_w = Window.partitionBy(key).orderBy("_slice", ts, tie)
    carry = (tails
             .withColumn("_prev", F.collect_list(F.struct(ts, tie, "fare_amount", "tip_amount"))
                         .over(zone_w.rowsBetween(-n, -1)))
             .withColumn("_before", F.lag("_slice").over(zone_w))
             .where((F.col("_before").isNull() | (F.col("_before") != F.col("_slice"))) & (F.size("_prev") > 0))
             .select(key, "_slice", F.explode("_prev").alias("_r"))
             .select(key, "_slice", "_r.*")
             .withColumn("_carry", F.lit(True)))
    both = sliced.withColumn("_carry", F.lit(False)).unionByName(carry, allowMissingColumns=True)
    out = both.withColumns(columns(Window.partitionBy(key, "_slice").orderBy(ts, tie), ts, n))
    return out.where(~F.col("_carry")).drop("_carry", "_slice")


def label_split(df: DataFrame, cutoff: str = SPLIT_CUTOFF, ts: str = "tpep_pickup_datetime") -> DataFrame:
    """'train' before the cutoff, 'valid' from it on; never random."""
    return df.withColumn("split", F.when(F.col(ts) < _cutoff(cutoff), "train").otherwise("valid"))


def build_features(clean: DataFrame, cutoff: str = SPLIT_CUTOFF, n: int = HISTORY_ROWS,
                   rows_per_slice: int = 500_000) -> DataFrame:
    """The feature table: one row per eligible trip of all months.  Windows
    run before the split is labelled, so March rows see February history."""
    elig = eligible_trips(clean)
    base = calendar_features(elig.select(
        "trip_id", "pulocationid", "dolocationid", "passenger_count", "trip_distance", "trip_minutes",
        "fare_amount", "tolls_amount", "tip_amount", "tpep_pickup_datetime"))
    hist = zone_history(base, n=n, rows_per_slice=rows_per_slice)
    enc = target_encode(elig.select("pulocationid", "tip_amount", "fare_amount", "tpep_pickup_datetime"),
                        cutoff=cutoff)
    return label_split(attach_encoding(hist, enc), cutoff).select(*FEATURE_TABLE_COLUMNS)


def split_three_way(features: DataFrame, day: int = 15) -> DataFrame:
    """'train' stays; the rest is 'validation' up to day ``day`` of the month, 'test' after."""
    return features.withColumn(
        "slice",
        F.when(F.col("split") == "train", "train")
        .when(F.dayofmonth("tpep_pickup_datetime") <= day, "validation")
        .otherwise("test"))


def model_columns(features: DataFrame) -> DataFrame:
    """Target and the 16 model features in channel order; zone ids, pickup
    time and the total (which contains the tip) are left out."""
    from tiplake.schemas import CHANNEL_COLUMNS
    return features.select(*CHANNEL_COLUMNS)
