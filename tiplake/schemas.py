"""Declared schemas and fixed column lists of the taxi-tip workload."""

from pyspark.sql import types as T

# The 19 trip columns, lower case, in file order.
TRIP_COLUMNS = [
    "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime", "passenger_count",
    "trip_distance", "ratecodeid", "store_and_fwd_flag", "pulocationid", "dolocationid",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

MONEY_COLUMNS = [
    "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
]

# Declared types of the landed Parquet trips (names matched ignoring case).
RAW_TRIP_SCHEMA = T.StructType(
    [T.StructField("trip_id", T.LongType())]
    + [
        T.StructField("vendorid", T.IntegerType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.LongType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.LongType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.IntegerType()),
        T.StructField("dolocationid", T.IntegerType()),
        T.StructField("payment_type", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
    + [T.StructField("source_file", T.StringType())]
)

RAW_TRIP_COLUMNS = [f.name for f in RAW_TRIP_SCHEMA.fields]

# Declared types of the CSV copy, by position (integers that passed through
# CSV as decimals are doubles).
CSV_TRIP_SCHEMA = T.StructType(
    [
        T.StructField("vendorid", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("ratecodeid", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("pulocationid", T.LongType()),
        T.StructField("dolocationid", T.LongType()),
        T.StructField("payment_type", T.LongType()),
    ]
    + [T.StructField(c, T.DoubleType()) for c in MONEY_COLUMNS]
)

# Clean table column order.
CLEAN_COLUMNS = [
    "trip_id", "vendorid", "tpep_pickup_datetime", "tpep_dropoff_datetime",
    "passenger_count", "trip_distance", "ratecodeid", "pulocationid", "dolocationid",
    "payment_type", "fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount",
    "improvement_surcharge", "total_amount", "congestion_surcharge", "airport_fee",
    "trip_minutes", "source_file",
]

# The 16 model features, in channel order.
FEATURES = [
    "passenger_count", "trip_distance", "trip_minutes", "fare_amount", "tolls_amount",
    "avg_mph", "fare_per_minute", "pickup_hour", "pickup_dow", "is_weekend",
    "is_rush_hour", "zone_tip_rate", "zone_trips", "zone_rolling_fare_20",
    "zone_prev_tip", "zone_seconds_since_prev",
]

TARGET = "tip_amount"

# Feature table column order.
FEATURE_TABLE_COLUMNS = [
    "trip_id", "pulocationid", "dolocationid", "passenger_count", "trip_distance",
    "trip_minutes", "fare_amount", "tolls_amount", "avg_mph", "fare_per_minute",
    "pickup_hour", "pickup_dow", "is_weekend", "is_rush_hour", "zone_tip_rate",
    "zone_trips", "zone_rolling_fare_20", "zone_prev_tip", "zone_seconds_since_prev",
    "tip_amount", "tpep_pickup_datetime", "split",
]

CHANNEL_COLUMNS = [TARGET] + FEATURES
