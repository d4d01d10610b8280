"""Jobs over the delay fact table: route performance and its variants."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.functions import timekeys
from headway.operators import analytics, facts as facts_ops, feeds, performance
from headway.schemas import PERFORMANCE_COLUMNS
from headway.sinks.parquet import overwrite_partitioned, stored
from headway.sources.tables import delay_facts, landed_feed_files


def build_route_performance(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Hourly punctuality, speed and occupancy per route over all stored facts, written over the table at ``path``."""
    return stored(performance.route_hour_performance(delay_facts(spark, root)), write_route_performance, path, "route_performance")


def write_route_performance(perf: DataFrame, path: str) -> None:
    """Overwrite the whole performance table, partitioned by service_date."""
    overwrite_partitioned(perf, path, ["service_date"])


def route_hour_performance_local_time(spark: SparkSession, root: str, tz: str = "UTC") -> DataFrame:
    """Hourly route performance bucketed by the wall-clock date and hour in ``tz``."""
    return performance.route_hour_performance(delay_facts(spark, root), tz=tz)


def route_performance_with_names(spark: SparkSession, root: str) -> DataFrame:
    """Hourly route performance with route names from the latest landed routes file.

    Route names are one row per route id of one snapshot, a table bounded by
    the network; the join leaves every performance row in place.
    """
    perf = performance.route_hour_performance(delay_facts(spark, root))
    landed = landed_feed_files(spark, root)
    latest = feeds.latest_snapshot(landed, "routes.txt")
    if latest is None:
        return perf.withColumn("route_short_name", F.lit(None).cast("string")).withColumn(
            "route_long_name", F.lit(None).cast("string")
        )
    names = feeds.first_by_id(
        feeds.curate(landed, "routes.txt", latest, keep_order=True), "route_id"
    ).select("route_id", "route_short_name", "route_long_name")
    return perf.join(names, "route_id", "left").select(
        *PERFORMANCE_COLUMNS, "route_short_name", "route_long_name"
    )


def performance_for_dates(facts: DataFrame, dates: Iterable[str | None] | None) -> DataFrame:
    """Route performance of the chosen UTC dates (None: every date), reading only their facts."""
    if dates is None:
        return performance.route_hour_performance(facts)
    wanted = list(dates)
    real = sorted({d for d in wanted if d is not None})
    with_null = any(d is None for d in wanted)
    # Prune on the stored service_date first (a partition column in the lake),
    # widened by a day either side so a fact keyed in another zone still
    # reaches its UTC date; the exact test on the UTC date follows.
    stored = F.col("service_date")
    keep = F.lit(False)
    for d in real:
        day = F.lit(d).cast("date")
        keep = keep | stored.between(F.date_sub(day, 1), F.date_add(day, 1))
    if with_null:
        keep = keep | stored.isNull() | F.col("event_time").isNull()
    perf = performance.route_hour_performance(facts.where(keep))
    exact = F.col("service_date").isin(real) if real else F.lit(False)
    if with_null:
        exact = exact | F.col("service_date").isNull()
    return perf.where(exact)


def route_day_performance(spark: SparkSession, root: str) -> DataFrame:
    """Daily measures per route and stored service_date, computed from the facts."""
    return performance.route_day_performance(delay_facts(spark, root))


def network_hour_performance(spark: SparkSession, root: str) -> DataFrame:
    """System-wide measures per stored date and hour, with routes and vehicles reporting."""
    return performance.network_hour_performance(delay_facts(spark, root))


def hour_of_day_profile(spark: SparkSession, root: str) -> DataFrame:
    """Measures per route and hour of day over all dates, with the days seen."""
    return performance.hour_of_day_profile(delay_facts(spark, root))


def route_performance_rollup(spark: SparkSession, root: str) -> DataFrame:
    """Route-hour, route-day and network-day measures in one result, told apart by level."""
    return performance.performance_rollup(delay_facts(spark, root))


def hour_bucket_keys(spark: SparkSession, root: str) -> DataFrame:
    """Each fact's route-performance bucket keys: UTC 'yyyy-MM-dd' and 'HH' text."""
    facts = delay_facts(spark, root)
    date_key, hour_key = timekeys.hour_bucket("event_time")
    return facts.select(
        "route_id", "event_time", date_key.alias("service_date_key"), hour_key.alias("service_hour_key")
    )


def restamp_facts_local_time(spark: SparkSession, root: str, tz: str = "UTC", path: str | None = None) -> DataFrame:
    """Facts re-keyed to the service date and hour of their event time in ``tz``, written to ``path``."""
    return stored(facts_ops.restamp_local_time(delay_facts(spark, root), tz), write_restamped_facts, path, "local_facts")


def write_restamped_facts(facts: DataFrame, path: str) -> None:
    """Store re-keyed facts partitioned by their new service_date."""
    overwrite_partitioned(facts, path, ["service_date"])


def dedupe_fact_reappends(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """The fact table without the copies that later runs appended again, written to the new location ``path``."""
    return stored(facts_ops.dedupe_reappends(delay_facts(spark, root)), write_repaired_facts, path, "repaired_facts")


def write_repaired_facts(facts: DataFrame, path: str) -> None:
    """Store the repaired fact table at a new location, partitioned by service_date."""
    overwrite_partitioned(facts, path, ["service_date"])


def route_performance_repaired(spark: SparkSession, root: str, path: str | None = None) -> DataFrame:
    """Hourly route performance as if no run had re-appended old facts, written over the table at ``path``.

    Computed straight from each observation's earliest append, weighted by
    how many equal rows that run wrote, so no row is re-materialised.
    """
    firsts = facts_ops.first_appends(delay_facts(spark, root))
    return stored(performance.route_hour_performance(firsts, weight="copies"), write_route_performance, path, "route_performance")


def fact_append_audit(spark: SparkSession, root: str) -> DataFrame:
    """One row per append run: rows, re-appended rows, NULL dates and dates touched."""
    return facts_ops.append_audit(delay_facts(spark, root))


def chronically_delayed_routes(spark: SparkSession, root: str, min_on_time: float = 0.5) -> DataFrame:
    """Routes ranked by their share of hours with pct_on_time below ``min_on_time``."""
    return analytics.chronically_delayed_routes(delay_facts(spark, root), min_on_time)


def worst_routes_per_day(spark: SparkSession, root: str, top: int = 5) -> DataFrame:
    """The ``top`` routes by mean delay on each service date, ties at the cut kept."""
    return analytics.worst_routes_per_day(delay_facts(spark, root), top)


def route_delay_trend(spark: SparkSession, root: str) -> DataFrame:
    """Daily mean delay per route, the previous day's mean and a seven-day pooled mean."""
    return analytics.route_delay_trend(delay_facts(spark, root))


def severe_delay_episodes(spark: SparkSession, root: str) -> DataFrame:
    """Runs of each vehicle's consecutive severe-delay points, gaps of at most 15 minutes."""
    return analytics.severe_delay_episodes(delay_facts(spark, root))


def vehicle_day_summary(spark: SparkSession, root: str) -> DataFrame:
    """Per vehicle and service date: observations, routes, first and last event, delays."""
    return analytics.vehicle_day_summary(delay_facts(spark, root))


def crowded_route_hours(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Route hours ranked by mean occupancy, the top ``k`` with ties at the cut kept."""
    return analytics.crowded_route_hours(delay_facts(spark, root), k)


def approx_delay_percentiles_route_day(spark: SparkSession, root: str) -> DataFrame:
    """Approximate p50, p90 and p99 delay per route and service date."""
    return analytics.approx_delay_percentiles(delay_facts(spark, root))
