"""Independent SQL statements (DuckDB dialect) for the telemetry jobs of ``telemetry.py``.

DuckDB decodes the payload with its JSON functions, accepting a field only
when its JSON type fits, as Spark's permissive parser does: integers for the
int and bigint fields (within range), any number for the doubles, and text
or a number's text for the string fields.
"""

# A payload decoded field by field: one row per record of telemetry_messages.
DECODED = r"""
WITH src AS (
    SELECT "partition", "offset", "timestamp" AS arrival, value,
           CASE WHEN value IS NOT NULL AND json_valid(decode(value))
                 AND json_type(decode(value)) = 'OBJECT'
                THEN CAST(decode(value) AS JSON) END AS j
    FROM telemetry_messages
), decoded AS (
    SELECT "partition", "offset", arrival, value,
           CASE WHEN json_type(j, '$.vehicle_id') = 'VARCHAR' THEN j ->> '$.vehicle_id'
                WHEN json_type(j, '$.vehicle_id') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.vehicle_id'
           END AS vehicle_id,
           CASE WHEN json_type(j, '$.route_id') = 'VARCHAR' THEN j ->> '$.route_id'
                WHEN json_type(j, '$.route_id') IN ('BIGINT', 'UBIGINT') THEN j ->> '$.route_id'
           END AS route_id,
           CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.timestamp' AS BIGINT) END AS "timestamp",
           CASE WHEN json_type(j, '$.lat') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(j ->> '$.lat' AS DOUBLE) END AS lat,
           CASE WHEN json_type(j, '$.lon') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN CAST(j ->> '$.lon' AS DOUBLE) END AS lon,
           CASE WHEN json_type(j, '$.speed_kmh') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.speed_kmh' AS INTEGER) END AS speed_kmh,
           CASE WHEN json_type(j, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.delay_seconds' AS INTEGER) END AS delay_seconds,
           CASE WHEN json_type(j, '$.occupancy') IN ('BIGINT', 'UBIGINT')
                THEN TRY_CAST(j ->> '$.occupancy' AS INTEGER) END AS occupancy
    FROM src
), obs AS (
    SELECT *, CASE WHEN "timestamp" BETWEEN -62135596800 AND 253402300799
                   THEN make_timestamp("timestamp" * 1000000) END AS event_time
    FROM decoded
)"""

DECODE_TELEMETRY_SQL = DECODED + """
SELECT "partition", "offset", vehicle_id, route_id, "timestamp", lat, lon,
       speed_kmh, delay_seconds, occupancy
FROM obs
"""

TELEMETRY_EVENT_TIME_SQL = DECODED + """
SELECT "partition", "offset", "timestamp" AS epoch, event_time FROM obs
"""

LOCAL_SERVICE_DAY_UTC_SQL = DECODED + """
SELECT "partition", "offset", event_time, CAST(event_time AS DATE) AS service_date,
       CAST(hour(event_time) AS INTEGER) AS service_hour
FROM obs
"""

STREAM_DELAY_STATUS_SQL = DECODED + """
SELECT "partition", "offset", delay_seconds,
       CASE WHEN delay_seconds > 300 THEN 'SEVERE' WHEN delay_seconds > 60 THEN 'MINOR'
            ELSE 'ON_TIME' END AS delay_status
FROM obs
"""

FACT_DELAY_STATUS_SQL = DECODED + """
SELECT "partition", "offset", delay_seconds,
       CASE WHEN delay_seconds >= 300 THEN 'SEVERE' WHEN delay_seconds >= 60 THEN 'MINOR'
            WHEN delay_seconds >= 0 THEN 'ON_TIME' ELSE 'EARLY' END AS delay_status,
       CASE WHEN delay_seconds >= 60 THEN 1 ELSE 0 END AS is_delayed
FROM obs
"""

DELAY_RULE_BANDS_SQL = DECODED + """
SELECT CASE WHEN delay_seconds > 300 THEN 'SEVERE' WHEN delay_seconds > 60 THEN 'MINOR'
            ELSE 'ON_TIME' END AS stream_status,
       CASE WHEN delay_seconds >= 300 THEN 'SEVERE' WHEN delay_seconds >= 60 THEN 'MINOR'
            WHEN delay_seconds >= 0 THEN 'ON_TIME' ELSE 'EARLY' END AS fact_status,
       CASE WHEN delay_seconds >= 60 THEN 1 ELSE 0 END AS is_delayed,
       CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END AS on_time,
       CASE WHEN delay_seconds > 300 THEN 1 ELSE 0 END AS severe,
       count(*) AS observations,
       count(*) FILTER (WHERE delay_seconds IS NULL) AS null_delays
FROM obs GROUP BY 1, 2, 3, 4, 5
"""

LATE_EVENT_FILING_SQL = DECODED + """
SELECT CAST(arrival AS DATE) AS arrival_date, CAST(event_time AS DATE) AS service_date,
       count(*) AS records,
       max(CAST(floor((epoch_us(arrival) - epoch_us(event_time)) / 1000000) AS BIGINT))
           AS max_lag_seconds
FROM obs GROUP BY 1, 2
"""

BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL = DECODED + """
SELECT route_id, strftime(event_time, '%Y-%m-%d') AS service_date,
       strftime(event_time, '%H') AS service_hour,
       count(*) AS total_observations,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       avg(CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END) AS pct_on_time,
       avg(CASE WHEN delay_seconds > 300 THEN 1 ELSE 0 END) AS pct_severe_delay
FROM obs GROUP BY 1, 2, 3
"""

DUPLICATE_MESSAGES_SQL = DECODED + """
SELECT decode(value) AS value_text, any_value(vehicle_id) AS vehicle_id,
       any_value("timestamp") AS event_epoch, count(*) AS copies,
       min(arrival) AS first_arrival, max(arrival) AS last_arrival
FROM obs WHERE value IS NOT NULL AND octet_length(value) > 0
GROUP BY value HAVING count(*) >= 2
"""

VEHICLE_LAST_POSITION_SQL = DECODED + """
, ranked AS (
    SELECT *, row_number() OVER (
        PARTITION BY vehicle_id
        ORDER BY event_time DESC, arrival DESC, "partition" DESC, "offset" DESC) AS rn
    FROM obs
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND lat IS NOT NULL
      AND lon IS NOT NULL AND NOT (lat = 0 AND lon = 0)
)
SELECT vehicle_id, route_id, event_time, lat, lon, speed_kmh, delay_seconds, occupancy
FROM ranked WHERE rn = 1
"""

DETECT_ROUTE_DISRUPTIONS_SQL = DECODED + """
, w AS (
    SELECT route_id, time_bucket(INTERVAL 15 MINUTE, event_time) AS window_start,
           arrival, delay_seconds
    FROM obs WHERE route_id IS NOT NULL AND event_time IS NOT NULL
)
SELECT route_id, window_start, window_start + INTERVAL 15 MINUTE AS window_end,
       count(delay_seconds) AS observations,
       count(*) FILTER (WHERE delay_seconds > 300) AS severe,
       count(*) FILTER (WHERE delay_seconds > 300) / count(delay_seconds) AS severe_share
FROM w
WHERE arrival <= window_start + INTERVAL 75 MINUTE
GROUP BY 1, 2
HAVING count(delay_seconds) >= 5
   AND count(*) FILTER (WHERE delay_seconds > 300) / count(delay_seconds) >= 0.5
"""

BACKFILL_RAW_TELEMETRY_SQL = DECODED + """
SELECT "partition", "offset", vehicle_id, route_id, "timestamp", lat, lon, speed_kmh,
       delay_seconds, occupancy, event_time,
       CASE WHEN delay_seconds > 300 THEN 'SEVERE' WHEN delay_seconds > 60 THEN 'MINOR'
            ELSE 'ON_TIME' END AS delay_status,
       arrival AS ingest_time, strftime(arrival, '%Y-%m-%d') AS ingest_date,
       strftime(arrival, '%H') AS ingest_hour
FROM obs
"""

# Facts without ingestion_ts, which is the run's start time.
DELAY_FACTS_WITHOUT_RUN_TIME_SQL = DECODED + """
SELECT vehicle_id, route_id, event_time, CAST(event_time AS DATE) AS service_date,
       CAST(hour(event_time) AS INTEGER) AS service_hour, delay_seconds,
       CASE WHEN delay_seconds >= 300 THEN 'SEVERE' WHEN delay_seconds >= 60 THEN 'MINOR'
            WHEN delay_seconds >= 0 THEN 'ON_TIME' ELSE 'EARLY' END AS delay_status,
       CASE WHEN delay_seconds >= 60 THEN 1 ELSE 0 END AS is_delayed,
       speed_kmh, occupancy
FROM obs
"""

# A field is at fault when present, not null and not of a fitting JSON type
# (or out of range); text fields accept any value.
QUARANTINE_SQL = r"""
WITH src AS (
    SELECT "partition", "offset", "timestamp" AS arrival, value,
           TRY(decode(value)) AS raw_text
    FROM telemetry_messages
), parsed AS (
    SELECT *, CASE WHEN raw_text IS NOT NULL AND json_valid(raw_text)
                    AND json_type(raw_text) = 'OBJECT' THEN CAST(raw_text AS JSON) END AS j
    FROM src
)
SELECT "partition", "offset", arrival, raw_text
FROM parsed
WHERE value IS NULL OR j IS NULL
   OR (json_type(j, '$.timestamp') NOT IN ('NULL', 'BIGINT', 'UBIGINT')
       OR TRY_CAST(CASE WHEN json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT')
                        THEN j ->> '$.timestamp' END AS BIGINT) IS NULL
          AND json_type(j, '$.timestamp') IN ('BIGINT', 'UBIGINT'))
   OR json_type(j, '$.lat') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
   OR json_type(j, '$.lon') NOT IN ('NULL', 'BIGINT', 'UBIGINT', 'DOUBLE')
   OR (json_type(j, '$.speed_kmh') NOT IN ('NULL')
       AND TRY_CAST(CASE WHEN json_type(j, '$.speed_kmh') IN ('BIGINT', 'UBIGINT')
                         THEN j ->> '$.speed_kmh' END AS INTEGER) IS NULL)
   OR (json_type(j, '$.delay_seconds') NOT IN ('NULL')
       AND TRY_CAST(CASE WHEN json_type(j, '$.delay_seconds') IN ('BIGINT', 'UBIGINT')
                         THEN j ->> '$.delay_seconds' END AS INTEGER) IS NULL)
   OR (json_type(j, '$.occupancy') NOT IN ('NULL')
       AND TRY_CAST(CASE WHEN json_type(j, '$.occupancy') IN ('BIGINT', 'UBIGINT')
                         THEN j ->> '$.occupancy' END AS INTEGER) IS NULL)
"""

QUALITY_BY_HOUR_SQL = DECODED + """
, ordered AS (
    SELECT *, CASE WHEN value IS NOT NULL THEN row_number() OVER (
                  PARTITION BY value ORDER BY arrival, "partition", "offset") END AS nth
    FROM obs
)
SELECT date_trunc('hour', arrival) AS arrival_hour,
       count(*) AS records,
       count(*) FILTER (WHERE vehicle_id IS NULL AND route_id IS NULL AND "timestamp" IS NULL
                          AND lat IS NULL AND lon IS NULL AND speed_kmh IS NULL
                          AND delay_seconds IS NULL AND occupancy IS NULL) AS unreadable,
       count(*) FILTER (WHERE route_id IS NULL) AS null_route,
       count(*) FILTER (WHERE delay_seconds IS NULL) AS null_delay,
       count(*) FILTER (WHERE "timestamp" IS NOT NULL AND event_time IS NULL) AS bad_epoch,
       count(*) FILTER (WHERE epoch_us(arrival) - epoch_us(event_time) > 600000000) AS late,
       count(*) FILTER (WHERE event_time > arrival) AS ahead,
       count(*) FILTER (WHERE nth > 1) AS repeated
FROM ordered GROUP BY 1
"""

VEHICLE_REPORTING_GAPS_SQL = DECODED + """
, points AS (
    SELECT vehicle_id, event_time, min(route_id) AS route_id, CAST(event_time AS DATE) AS service_date
    FROM obs WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY vehicle_id, event_time
), gaps AS (
    SELECT vehicle_id, service_date, route_id, event_time AS gap_start,
           lead(event_time) OVER (PARTITION BY vehicle_id, service_date ORDER BY event_time) AS gap_end
    FROM points
)
SELECT vehicle_id, service_date, route_id, gap_start, gap_end,
       CAST(epoch(gap_end) - epoch(gap_start) AS BIGINT) AS gap_seconds
FROM gaps WHERE epoch(gap_end) - epoch(gap_start) > 1800
"""

ROUTE_DISRUPTION_INCIDENTS_SQL = "WITH alerts AS (" + DETECT_ROUTE_DISRUPTIONS_SQL + """
), flagged AS (
    SELECT *, CASE WHEN lag(window_end) OVER (PARTITION BY route_id ORDER BY window_start) = window_start
                   THEN 0 ELSE 1 END AS new_incident
    FROM alerts
), numbered AS (
    SELECT *, sum(new_incident) OVER (PARTITION BY route_id ORDER BY window_start) AS incident
    FROM flagged
)
SELECT route_id, min(window_start) AS started, max(window_end) AS ended, count(*) AS windows,
       sum(observations) AS observations, sum(severe) AS severe, max(severe_share) AS peak_severe_share
FROM numbered GROUP BY route_id, incident
"""

DISTINCT_VEHICLES_ROUTE_HOUR_SQL = DECODED + """
SELECT route_id, CAST(event_time AS DATE) AS service_date,
       CAST(hour(event_time) AS INTEGER) AS service_hour,
       count(*) AS observations, CAST(count(DISTINCT vehicle_id) AS DOUBLE) AS vehicles_est
FROM obs WHERE route_id IS NOT NULL AND event_time IS NOT NULL
GROUP BY 1, 2, 3
"""

ORACLES = {
    "approx_distinct_vehicles_route_hour": DISTINCT_VEHICLES_ROUTE_HOUR_SQL,
    "route_disruption_incidents": ROUTE_DISRUPTION_INCIDENTS_SQL,
    "vehicle_reporting_gaps": VEHICLE_REPORTING_GAPS_SQL,
    "backfill_raw_telemetry": BACKFILL_RAW_TELEMETRY_SQL,
    "quarantine_malformed_telemetry": QUARANTINE_SQL,
    "telemetry_quality_by_hour": QUALITY_BY_HOUR_SQL,
    "decode_telemetry": DECODE_TELEMETRY_SQL,
    "telemetry_event_time": TELEMETRY_EVENT_TIME_SQL,
    "local_service_day": LOCAL_SERVICE_DAY_UTC_SQL,
    "stream_delay_status": STREAM_DELAY_STATUS_SQL,
    "fact_delay_status": FACT_DELAY_STATUS_SQL,
    "delay_rule_bands": DELAY_RULE_BANDS_SQL,
    "late_event_filing": LATE_EVENT_FILING_SQL,
    "duplicate_messages": DUPLICATE_MESSAGES_SQL,
    "refresh_route_performance": BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL,
    "live_route_hour_performance": BUILD_ROUTE_PERFORMANCE_FROM_TELEMETRY_SQL,
    "vehicle_last_position": VEHICLE_LAST_POSITION_SQL,
    "detect_route_disruptions": DETECT_ROUTE_DISRUPTIONS_SQL,
}
