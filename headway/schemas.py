"""Schemas and column lists of the datasets the library reads and writes."""

from __future__ import annotations

from pyspark.sql import types as T

# One telemetry message as published on the topic (the Kafka record layout).
TOPIC_RECORD = T.StructType(
    [
        T.StructField("key", T.BinaryType()),
        T.StructField("value", T.BinaryType()),
        T.StructField("topic", T.StringType()),
        T.StructField("partition", T.IntegerType()),
        T.StructField("offset", T.LongType()),
        T.StructField("timestamp", T.TimestampType()),
        T.StructField("timestampType", T.IntegerType()),
    ]
)

# The eight payload fields of a telemetry message, all nullable.
PAYLOAD = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("timestamp", T.LongType()),
        T.StructField("lat", T.DoubleType()),
        T.StructField("lon", T.DoubleType()),
        T.StructField("speed_kmh", T.IntegerType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("occupancy", T.IntegerType()),
    ]
)
PAYLOAD_FIELDS = [f.name for f in PAYLOAD.fields]

# Raw telemetry lake: payload, event time, stream status and arrival keys.
RAW_TELEMETRY_COLUMNS = PAYLOAD_FIELDS + [
    "event_time",
    "delay_status",
    "ingest_time",
    "ingest_date",
    "ingest_hour",
]

# Raw telemetry lake as stored: arrival keys are 'yyyy-MM-dd' and 'HH' text.
RAW_TELEMETRY = T.StructType(
    PAYLOAD.fields
    + [
        T.StructField("event_time", T.TimestampType()),
        T.StructField("delay_status", T.StringType()),
        T.StructField("ingest_time", T.TimestampType()),
        T.StructField("ingest_date", T.StringType()),
        T.StructField("ingest_hour", T.StringType()),
    ]
)

# Delay fact table, partitioned by service_date.
FACTS = T.StructType(
    [
        T.StructField("vehicle_id", T.StringType()),
        T.StructField("route_id", T.StringType()),
        T.StructField("event_time", T.TimestampType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("service_hour", T.IntegerType()),
        T.StructField("delay_seconds", T.IntegerType()),
        T.StructField("delay_status", T.StringType()),
        T.StructField("is_delayed", T.IntegerType()),
        T.StructField("speed_kmh", T.IntegerType()),
        T.StructField("occupancy", T.IntegerType()),
        T.StructField("ingestion_ts", T.TimestampType()),
    ]
)
FACT_COLUMNS = [f.name for f in FACTS.fields]
# Columns that identify one observation; reruns re-append them with a new ingestion_ts.
OBSERVATION_COLUMNS = [c for c in FACT_COLUMNS if c != "ingestion_ts"]

# Hourly route performance, partitioned by service_date ('yyyy-MM-dd' text).
PERFORMANCE_COLUMNS = [
    "route_id",
    "service_date",
    "service_hour",
    "total_observations",
    "avg_delay_seconds",
    "avg_speed_kmh",
    "avg_occupancy",
    "pct_on_time",
    "pct_severe_delay",
]

# Timetable feed members and the columns each curated table keeps, in order.
FEED_MEMBERS = ("routes.txt", "stops.txt", "trips.txt", "calendar.txt")
WEEKDAYS = ("monday", "tuesday", "wednesday", "thursday", "friday", "saturday", "sunday")
FEED_COLUMNS = {
    "routes.txt": ["route_id", "agency_id", "route_short_name", "route_long_name", "route_type"],
    "stops.txt": ["stop_id", "stop_name", "stop_lat", "stop_lon"],
    "trips.txt": ["trip_id", "route_id", "service_id", "direction_id"],
    "calendar.txt": ["service_id", *WEEKDAYS, "start_date", "end_date"],
}
# Declared types applied by the typed curation; other columns stay text.
FEED_TYPES = {
    "routes.txt": {"route_type": "int"},
    "stops.txt": {"stop_lat": "double", "stop_lon": "double"},
    "trips.txt": {"direction_id": "int"},
    "calendar.txt": {day: "boolean" for day in WEEKDAYS},
}
FEED_TABLES = {
    "routes.txt": "routes",
    "stops.txt": "stops",
    "trips.txt": "trips",
    "calendar.txt": "calendar",
}
