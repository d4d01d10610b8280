"""Punctuality, speed and occupancy measures over delay facts.

All measures of a grouping are computed in one ``agg`` call, so Spark plans a
single partial aggregation before the shuffle and a final one after it; the
shuffle carries one row per group and map task, whatever the input volume.
Percentages are fractions 0-1 of all the group's rows, NULL delays included in
the denominator.  Nothing is rounded, and means are never taken of means.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from headway.functions import delays, timekeys
from headway.schemas import PERFORMANCE_COLUMNS

_MICROS_PER_HOUR = 3_600_000_000

MEASURE_NAMES = [
    "total_observations",
    "avg_delay_seconds",
    "avg_speed_kmh",
    "avg_occupancy",
    "pct_on_time",
    "pct_severe_delay",
]


def measures(weight: str | None = None) -> list[Column]:
    """The six performance measures, optionally over rows weighted by a count column."""
    if weight is None:
        return [
            F.count(F.lit(1)).alias("total_observations"),
            F.avg("delay_seconds").alias("avg_delay_seconds"),
            F.avg("speed_kmh").alias("avg_speed_kmh"),
            F.avg("occupancy").alias("avg_occupancy"),
            F.avg(delays.on_time_flag("delay_seconds")).alias("pct_on_time"),
            F.avg(delays.severe_flag("delay_seconds")).alias("pct_severe_delay"),
        ]
    w = F.col(weight)

    def mean(c: str) -> Column:
        return F.sum(F.col(c) * w) / F.sum(F.when(F.col(c).isNotNull(), w))

    total = F.sum(w)
    return [
        total.cast("long").alias("total_observations"),
        mean("delay_seconds").alias("avg_delay_seconds"),
        mean("speed_kmh").alias("avg_speed_kmh"),
        mean("occupancy").alias("avg_occupancy"),
        (F.sum(delays.on_time_flag("delay_seconds") * w) / total).alias("pct_on_time"),
        (F.sum(delays.severe_flag("delay_seconds") * w) / total).alias("pct_severe_delay"),
    ]


_MEANS = ("delay_seconds", "speed_kmh", "occupancy")


def _sums() -> list[Column]:
    """Row counts and sums that :func:`_measures_of_sums` can add up over any coarser grouping."""
    return [
        F.count(F.lit(1)).alias("_rows"),
        F.sum(delays.on_time_flag("delay_seconds")).alias("_on_time"),
        F.sum(delays.severe_flag("delay_seconds")).alias("_severe"),
        *[F.sum(c).alias(f"_sum_{c}") for c in _MEANS],
        *[F.count(c).alias(f"_n_{c}") for c in _MEANS],
    ]


def _measures_of_sums() -> list[Column]:
    """The six performance measures from the columns of :func:`_sums`."""
    rows = F.sum("_rows")
    return [
        rows.alias("total_observations"),
        *[F.try_divide(F.sum(f"_sum_{c}"), F.sum(f"_n_{c}")).alias(f"avg_{c}") for c in _MEANS],
        (F.sum("_on_time") / rows).alias("pct_on_time"),
        (F.sum("_severe") / rows).alias("pct_severe_delay"),
    ]


def hour_index(ts: Column | str, tz: str = "UTC") -> Column:
    """Whole hours since 1970-01-01 of the wall-clock reading of ``ts`` in ``tz``."""
    return F.floor(timekeys.wall_clock_micros(ts, tz) / _MICROS_PER_HOUR)


def _hour_index_keys(idx: Column) -> tuple[Column, Column]:
    date = F.date_from_unix_date(F.floor(idx / 24).cast("int"))
    return timekeys.date_key(date), timekeys.hour_key(F.pmod(idx, F.lit(24)))


def route_hour_performance(facts: DataFrame, tz: str = "UTC", weight: str | None = None) -> DataFrame:
    """Hourly route performance keyed by 'yyyy-MM-dd' and 'HH' text of event_time in ``tz``.

    Rows are grouped on (route_id, hour index), a cheap integer key; the text
    keys are formatted once per group after the aggregation.  NULL route_id
    and NULL event_time form their own groups.
    """
    cols = ["route_id", "event_time", "delay_seconds", "speed_kmh", "occupancy"]
    if weight:
        cols.append(weight)
    grouped = (
        facts.select(*cols)
        .withColumn("_hour", hour_index("event_time", tz))
        .groupBy("route_id", "_hour")
        .agg(*measures(weight))
    )
    date_key, hour_key = _hour_index_keys(F.col("_hour"))
    return grouped.select(
        "route_id",
        date_key.alias("service_date"),
        hour_key.alias("service_hour"),
        *MEASURE_NAMES,
    ).select(*PERFORMANCE_COLUMNS)


def route_day_performance(facts: DataFrame) -> DataFrame:
    """Daily route measures from the facts themselves, by stored service_date."""
    return facts.groupBy("route_id", "service_date").agg(
        *measures(),
        F.count_distinct("service_hour").alias("active_hours"),
    )


def network_hour_performance(facts: DataFrame) -> DataFrame:
    """System-wide measures per stored service_date and hour, with routes and vehicles reporting."""
    return facts.groupBy("service_date", "service_hour").agg(
        F.count(F.lit(1)).alias("total_observations"),
        F.count_distinct("route_id").alias("routes"),
        F.count_distinct("vehicle_id").alias("vehicles"),
        *measures()[1:],
    )


def hour_of_day_profile(facts: DataFrame) -> DataFrame:
    """Measures per route and hour of day over all dates, with the number of days seen."""
    return (
        facts.where(F.col("route_id").isNotNull() & F.col("service_hour").isNotNull())
        .groupBy("route_id", "service_hour")
        .agg(
            F.count(F.lit(1)).alias("total_observations"),
            F.count_distinct("service_date").alias("days"),
            *measures()[1:],
        )
    )


def performance_rollup(facts: DataFrame) -> DataFrame:
    """Route-hour, route-day and network-day measures in one grouping-sets pass.

    The grouping sets copy the sums of each route-hour, not the facts.  ``level`` names the grouping, so a NULL key that is a real group is told
    apart from a rolled-up one.
    """
    hours = facts.groupBy("route_id", "service_date", "service_hour").agg(*_sums())
    grouped = hours.groupingSets(
        [
            ["route_id", "service_date", "service_hour"],
            ["route_id", "service_date"],
            ["service_date"],
        ],
        "route_id",
        "service_date",
        "service_hour",
    ).agg(*_measures_of_sums(), F.grouping_id().alias("_gid"))
    level = (
        F.when(F.col("_gid") == 0, F.lit("route_hour"))
        .when(F.col("_gid") == 1, F.lit("route_day"))
        .otherwise(F.lit("network_day"))
    )
    return grouped.select(
        level.alias("level"), "route_id", "service_date", "service_hour", *MEASURE_NAMES
    )
