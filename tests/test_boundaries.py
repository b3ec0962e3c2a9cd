"""Hand-made boundary cases for cleaning, eligibility, calendar features,
encoding, windows, splits, metrics, the gate and CSV typing."""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import functions as F

from tiplake.operators import features as feat
from tiplake.operators import metrics
from tiplake.operators.trips import clean_trips
from tiplake.schemas import RAW_TRIP_SCHEMA
from tiplake.sources.csv_lines import parse_trip_lines


AUTO = object()


def raw_row(trip_id, pickup, minutes=10.0, distance=1.0, fare=10.0, tip=2.0, payment=1, zone=1, dropoff=AUTO):
    drop = (pickup + timedelta(minutes=minutes) if pickup else None) if dropoff is AUTO else dropoff
    total = None if fare is None or tip is None else fare + tip + 1.5
    return (trip_id, 1, pickup, drop, 1, distance, 1, "N", zone, 2, payment, fare, 0.0, 0.5, tip, 0.0, 1.0,
            total, 2.5, 0.0, "raw/yellow/2024-01/x.parquet")


def raw_df(spark, rows):
    return spark.createDataFrame(rows, RAW_TRIP_SCHEMA)


def test_clean_range_is_half_open(spark):
    rows = [raw_row(1, datetime(2023, 12, 31, 23, 59, 59)), raw_row(2, datetime(2024, 1, 1)),
            raw_row(3, datetime(2024, 4, 1))]
    assert [r.trip_id for r in clean_trips(raw_df(spark, rows)).collect()] == [2]


def test_clean_drops_bad_values_and_nulls(spark):
    t = datetime(2024, 1, 5, 10)
    rows = [raw_row(1, t, distance=0.0), raw_row(2, t, fare=0.0), raw_row(3, t, dropoff=t),
            raw_row(4, t, distance=None), raw_row(5, t, fare=None), raw_row(6, t, dropoff=None),
            raw_row(7, t)]
    out = clean_trips(raw_df(spark, rows)).collect()
    assert [r.trip_id for r in out] == [7]
    assert out[0].trip_minutes == 10.0 and isinstance(out[0].payment_type, int)


def test_clean_keeps_one_copy_of_repeated_trip(spark):
    t = datetime(2024, 2, 1, 8)
    rows = [raw_row(9, t)] * 3
    assert clean_trips(raw_df(spark, rows)).count() == 1


def test_eligibility_bounds(spark):
    t = datetime(2024, 1, 10, 12)
    kept = [raw_row(1, t, minutes=1), raw_row(2, t, minutes=180), raw_row(3, t, fare=2.5),
            raw_row(4, t, fare=500.0), raw_row(5, t, tip=0.0)]
    dropped = [raw_row(6, t, distance=100.0), raw_row(7, t, tip=200.0), raw_row(8, t, payment=2)]
    elig = feat.eligible_trips(clean_trips(raw_df(spark, kept + dropped)))
    assert sorted(r.trip_id for r in elig.collect()) == [1, 2, 3, 4, 5]


def test_calendar_flags(spark):
    hours = [6, 7, 9, 10, 15, 16, 18, 19]
    rows = [(h, datetime(2024, 1, 8, h)) for h in hours] + [(99, datetime(2024, 1, 7, 12))]
    df = spark.createDataFrame(rows, "id int, tpep_pickup_datetime timestamp_ntz").withColumns(
        {"trip_distance": F.lit(1.0), "trip_minutes": F.lit(10.0), "fare_amount": F.lit(10.0)})
    got = {r.id: r for r in feat.calendar_features(df).collect()}
    assert [got[h].is_rush_hour for h in hours] == [0, 1, 1, 0, 0, 1, 1, 0]
    assert got[99].pickup_dow == 7 and got[99].is_weekend == 1
    assert got[6].pickup_dow == 1 and got[6].is_weekend == 0


def test_target_encoding_is_a_mean_of_ratios_over_training_months(spark):
    rows = [(1, 10.0, 1.0, datetime(2024, 1, 3)), (1, 20.0, 6.0, datetime(2024, 2, 3)),
            (1, 50.0, 40.0, datetime(2024, 3, 3))]
    df = spark.createDataFrame(rows, "pulocationid int, fare_amount double, tip_amount double, "
                                     "tpep_pickup_datetime timestamp_ntz")
    r = feat.target_encode(df).first()
    assert abs(r.zone_tip_rate - 0.2) < 1e-12 and r.zone_trips == 2


def _history_input(spark, rows):
    return spark.createDataFrame(rows, "trip_id long, pulocationid int, tpep_pickup_datetime timestamp_ntz, "
                                       "fare_amount double, tip_amount double")


def test_zone_windows_exclude_the_current_trip(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(1, 5, t0, 10.0, 1.0), (2, 5, t0 + timedelta(seconds=30), 20.0, 2.0),
            (3, 5, t0 + timedelta(seconds=30), 60.0, 3.0)]
    got = {r.trip_id: r for r in feat.zone_history(_history_input(spark, rows)).collect()}
    assert [got[i].zone_rolling_fare_20 for i in (1, 2, 3)] == [None, 10.0, 15.0]
    assert [got[i].zone_prev_tip for i in (1, 2, 3)] == [None, 1.0, 2.0]
    assert [got[i].zone_seconds_since_prev for i in (1, 2, 3)] == [None, 30, 0]


def test_rolling_frame_holds_twenty_trips(spark):
    t0 = datetime(2024, 1, 1)
    rows = [(i, 7, t0 + timedelta(minutes=i), float(i), 0.0) for i in range(1, 23)]
    last = feat.zone_history(_history_input(spark, rows)).where("trip_id = 22").first()
    assert last.zone_rolling_fare_20 == 11.5


def test_three_way_split_by_day(spark):
    rows = [("valid", datetime(2024, 3, 15, 23, 59, 59)), ("valid", datetime(2024, 3, 16)),
            ("train", datetime(2024, 2, 20))]
    df = spark.createDataFrame(rows, "split string, tpep_pickup_datetime timestamp_ntz")
    assert [r.slice for r in feat.split_three_way(df).collect()] == ["validation", "test", "train"]


def test_metrics_and_bands(spark):
    pairs = spark.createDataFrame([(0.0, 1.0), (1.0, 1.0), (2.0, 3.0), (5.0, 4.0), (10.0, 8.0)],
                                  "actual double, predicted double")
    m = metrics.regression_metrics(pairs).first()
    assert (m.mae, m.rmse, m.r2) == (1.0, 1.1832, 0.8926)
    bands = metrics.error_by_band(pairs).collect()
    assert [b.trips for b in bands] == [1, 1, 1, 1, 1]
    assert metrics.regression_metrics(spark.createDataFrame([(1.0, 2.0), (1.0, 1.0)],
                                                            "actual double, predicted double")).first().r2 is None


def test_negative_and_null_actuals_take_the_documented_bands(spark):
    pairs = spark.createDataFrame([(-1.0, 0.0), (None, 0.0)], "actual double, predicted double")
    assert [r.tip_band for r in metrics.error_by_band(pairs).collect()] == ["b. under $2", "e. $10+"]


def test_gate_compares_the_rounded_mae():
    assert metrics.gate(1.2567, 1.30) and metrics.gate(1.2567, 1.2567) and not metrics.gate(1.2567, 1.20)
    assert metrics.gate(1.25671, 1.2567)


def test_csv_typing(spark):
    header = "VendorID,tpep_pickup_datetime,tpep_dropoff_datetime,passenger_count,trip_distance,RatecodeID," \
             "store_and_fwd_flag,PULocationID,DOLocationID,payment_type,fare_amount,extra,mta_tax,tip_amount," \
             "tolls_amount,improvement_surcharge,total_amount,congestion_surcharge,Airport_fee"
    lines = [
        ("f.csv", 1, header),
        ("f.csv", 2, '1.0,2024-01-01 10:00:00,2024-01-01 10:10:00,1.0,1.2,1.0,"N",161,230,1,abc,0,0.5,2,0,1,13,2.5,0\r'),
        ("f.csv", 3, "2,2024-01-02 10:00:00,2024-01-02 10:10:00,1.5,1.2,1.0,N,161,230"),
        ("f.csv", 4, "2,2024-01-02 10:00:00,2024-01-02 10:10:00,1,1.2,1,N,161,230,1,10,0,0.5,2,0,1,13,2.5,0,,"),
    ]
    df = spark.createDataFrame(lines, "file_name string, line_no long, line string")
    rows = {r.line_no: r for r in parse_trip_lines(df).collect()}
    assert set(rows) == {2, 3, 4}
    assert rows[2].vendorid is None and rows[2].fare_amount is None and rows[2].store_and_fwd_flag == "N"
    assert rows[2].airport_fee == 0.0
    assert rows[3].passenger_count == 1.5 and rows[3].payment_type is None and rows[3].airport_fee is None
    assert rows[4].airport_fee == 0.0 and rows[4].vendorid == 2
