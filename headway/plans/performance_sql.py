"""Independent SQL statements (DuckDB dialect) for the fact-table jobs of ``performance.py``.

Each statement restates what a job returns over views named after the
tables (``delay_facts``, ``landed_feed_files``), so tests can compare the
Spark plan with an independent engine.  Timestamps are TIMESTAMPTZ and are
read in UTC explicitly.
"""

_UTC = "(event_time AT TIME ZONE 'UTC')"

_MEASURES = """
    count(*) AS total_observations,
    avg(delay_seconds) AS avg_delay_seconds,
    avg(speed_kmh) AS avg_speed_kmh,
    avg(occupancy) AS avg_occupancy,
    avg(CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END) AS pct_on_time,
    avg(CASE WHEN delay_seconds > 300 THEN 1 ELSE 0 END) AS pct_severe_delay"""

ROUTE_PERFORMANCE_SQL = f"""
SELECT route_id,
       strftime({_UTC}, '%Y-%m-%d') AS service_date,
       strftime({_UTC}, '%H') AS service_hour,{_MEASURES}
FROM delay_facts
GROUP BY 1, 2, 3
"""

ROUTE_DAY_PERFORMANCE_SQL = f"""
SELECT route_id, service_date,{_MEASURES},
       count(DISTINCT service_hour) AS active_hours
FROM delay_facts
GROUP BY 1, 2
"""

NETWORK_HOUR_PERFORMANCE_SQL = """
SELECT service_date, service_hour,
       count(*) AS total_observations,
       count(DISTINCT route_id) AS routes,
       count(DISTINCT vehicle_id) AS vehicles,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       avg(CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END) AS pct_on_time,
       avg(CASE WHEN delay_seconds > 300 THEN 1 ELSE 0 END) AS pct_severe_delay
FROM delay_facts
GROUP BY 1, 2
"""

HOUR_OF_DAY_PROFILE_SQL = """
SELECT route_id, service_hour,
       count(*) AS total_observations,
       count(DISTINCT service_date) AS days,
       avg(delay_seconds) AS avg_delay_seconds,
       avg(speed_kmh) AS avg_speed_kmh,
       avg(occupancy) AS avg_occupancy,
       avg(CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END) AS pct_on_time,
       avg(CASE WHEN delay_seconds > 300 THEN 1 ELSE 0 END) AS pct_severe_delay
FROM delay_facts
WHERE route_id IS NOT NULL AND service_hour IS NOT NULL
GROUP BY 1, 2
"""

PERFORMANCE_ROLLUP_SQL = f"""
SELECT 'route_hour' AS level, route_id, service_date, service_hour,{_MEASURES}
FROM delay_facts GROUP BY route_id, service_date, service_hour
UNION ALL
SELECT 'route_day', route_id, service_date, NULL,{_MEASURES}
FROM delay_facts GROUP BY route_id, service_date
UNION ALL
SELECT 'network_day', NULL, service_date, NULL,{_MEASURES}
FROM delay_facts GROUP BY service_date
"""

HOUR_BUCKET_KEYS_SQL = f"""
SELECT route_id, event_time,
       strftime({_UTC}, '%Y-%m-%d') AS service_date_key,
       strftime({_UTC}, '%H') AS service_hour_key
FROM delay_facts
"""

RESTAMP_FACTS_UTC_SQL = f"""
SELECT vehicle_id, route_id, event_time,
       CAST({_UTC} AS DATE) AS service_date,
       CAST(hour({_UTC}) AS INTEGER) AS service_hour,
       delay_seconds, delay_status, is_delayed, speed_kmh, occupancy, ingestion_ts
FROM delay_facts
"""

_FIRST_APPENDS = """
WITH ranked AS (
    SELECT *, min(ingestion_ts) OVER (
        PARTITION BY vehicle_id, route_id, event_time, service_date, service_hour,
                     delay_seconds, delay_status, is_delayed, speed_kmh, occupancy
    ) AS first_ts
    FROM delay_facts
)"""

DEDUPED_FACTS_SQL = _FIRST_APPENDS + """
SELECT vehicle_id, route_id, event_time, service_date, service_hour, delay_seconds,
       delay_status, is_delayed, speed_kmh, occupancy, ingestion_ts
FROM ranked WHERE ingestion_ts = first_ts
"""

REPAIRED_PERFORMANCE_SQL = _FIRST_APPENDS + f"""
SELECT route_id,
       strftime({_UTC}, '%Y-%m-%d') AS service_date,
       strftime({_UTC}, '%H') AS service_hour,{_MEASURES}
FROM ranked WHERE ingestion_ts = first_ts
GROUP BY 1, 2, 3
"""

APPEND_AUDIT_SQL = _FIRST_APPENDS + """
SELECT ingestion_ts,
       count(*) AS "rows",
       count(*) FILTER (WHERE ingestion_ts > first_ts) AS reappended,
       count(*) FILTER (WHERE service_date IS NULL) AS null_dates,
       min(service_date) AS min_service_date,
       max(service_date) AS max_service_date
FROM ranked
GROUP BY 1
"""

CHRONICALLY_DELAYED_ROUTES_SQL = f"""
WITH hours AS (
    SELECT route_id, strftime({_UTC}, '%Y-%m-%d') AS d, strftime({_UTC}, '%H') AS h,
           avg(CASE WHEN delay_seconds <= 60 THEN 1 ELSE 0 END) AS pct_on_time
    FROM delay_facts GROUP BY 1, 2, 3
), per_route AS (
    SELECT route_id, count(*) AS hours,
           count(*) FILTER (WHERE pct_on_time < 0.5) AS bad_hours
    FROM hours WHERE route_id IS NOT NULL AND d IS NOT NULL GROUP BY 1
), delays AS (
    SELECT route_id, avg(delay_seconds) AS avg_delay_seconds
    FROM delay_facts WHERE route_id IS NOT NULL AND event_time IS NOT NULL GROUP BY 1
)
SELECT p.route_id, hours, bad_hours, bad_hours / hours AS bad_share, avg_delay_seconds,
       CAST(rank() OVER (ORDER BY bad_hours / hours DESC) AS INTEGER) AS delay_rank
FROM per_route p LEFT JOIN delays USING (route_id)
"""

WORST_ROUTES_PER_DAY_SQL = """
WITH days AS (
    SELECT service_date, route_id, avg(delay_seconds) AS avg_delay_seconds, count(*) AS observations
    FROM delay_facts WHERE route_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2
), ranked AS (
    SELECT *, CAST(rank() OVER (PARTITION BY service_date ORDER BY avg_delay_seconds DESC) AS INTEGER)
           AS day_rank
    FROM days WHERE avg_delay_seconds IS NOT NULL
)
SELECT service_date, route_id, avg_delay_seconds, observations, day_rank
FROM ranked WHERE day_rank <= 5
"""

ROUTE_DELAY_TREND_SQL = """
WITH days AS (
    SELECT route_id, service_date, count(*) AS observations,
           avg(delay_seconds) AS avg_delay_seconds,
           sum(delay_seconds) AS s, count(delay_seconds) AS n
    FROM delay_facts WHERE route_id IS NOT NULL AND service_date IS NOT NULL
    GROUP BY 1, 2
)
SELECT a.route_id, a.service_date, a.observations, a.avg_delay_seconds,
       p.avg_delay_seconds AS prev_avg_delay,
       (SELECT sum(b.s) / sum(b.n) FROM days b
         WHERE b.route_id = a.route_id
           AND b.service_date BETWEEN a.service_date - INTERVAL 6 DAY AND a.service_date)
           AS trailing_7d_avg_delay
FROM days a
LEFT JOIN days p ON p.route_id = a.route_id AND p.service_date = a.service_date - INTERVAL 1 DAY
"""

SEVERE_DELAY_EPISODES_SQL = """
WITH obs AS (
    SELECT DISTINCT vehicle_id, route_id, event_time, service_date, service_hour, delay_seconds,
                    delay_status, is_delayed, speed_kmh, occupancy
    FROM delay_facts
    WHERE vehicle_id IS NOT NULL AND event_time IS NOT NULL AND delay_seconds IS NOT NULL
), points AS (
    SELECT vehicle_id, event_time, max(delay_seconds) AS max_delay, min(route_id) AS route_id
    FROM obs GROUP BY 1, 2
), flagged AS (
    SELECT *, max_delay >= 300 AS severe,
           lag(max_delay >= 300) OVER w AS prev_severe,
           epoch(event_time) - epoch(lag(event_time) OVER w) AS gap
    FROM points WINDOW w AS (PARTITION BY vehicle_id ORDER BY event_time)
), starts AS (
    SELECT *, CASE WHEN severe AND (prev_severe IS NULL OR NOT prev_severe OR gap > 900)
                   THEN 1 ELSE 0 END AS starts
    FROM flagged
), numbered AS (
    SELECT *, sum(starts) OVER (PARTITION BY vehicle_id ORDER BY event_time) AS episode
    FROM starts
)
SELECT vehicle_id, min(event_time) AS started, max(event_time) AS ended, count(*) AS points,
       max(max_delay) AS max_delay_seconds,
       (array_agg(route_id ORDER BY event_time))[1] AS route_id
FROM numbered WHERE severe
GROUP BY vehicle_id, episode
"""

VEHICLE_DAY_SUMMARY_SQL = """
SELECT vehicle_id, service_date, count(*) AS observations, count(DISTINCT route_id) AS routes,
       min(event_time) AS first_event, max(event_time) AS last_event,
       avg(delay_seconds) AS avg_delay_seconds, max(delay_seconds) AS max_delay_seconds
FROM delay_facts WHERE vehicle_id IS NOT NULL AND service_date IS NOT NULL
GROUP BY 1, 2
"""

CROWDED_ROUTE_HOURS_SQL = """
WITH g AS (
    SELECT route_id, service_date, service_hour, avg(occupancy) AS avg_occupancy,
           count(*) AS observations
    FROM delay_facts WHERE route_id IS NOT NULL AND event_time IS NOT NULL
    GROUP BY 1, 2, 3
), r AS (
    SELECT *, CAST(rank() OVER (ORDER BY avg_occupancy DESC) AS INTEGER) AS occupancy_rank
    FROM g WHERE avg_occupancy IS NOT NULL
)
SELECT * FROM r WHERE occupancy_rank <= 20
"""
