"""Latest known position of every vehicle, as a table that grows by what changes.

Each trigger adds a folder with the vehicles that moved, and every hundredth one
with the whole fleet.  Readers take each vehicle's last row since the last whole fleet, so a
trigger never rewrites the table, and a reader during a trigger sees it as it was before or after.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from headway.operators.telemetry import observations

POSITION_COLUMNS = [
    "vehicle_id", "route_id", "event_time", "lat", "lon", "speed_kmh", "delay_seconds", "occupancy",
]

WHOLE_EVERY = 100
_STORED = ("vehicle_id string, route_id string, event_time timestamp, lat double, lon double, speed_kmh int, "
           "delay_seconds int, occupancy int, batch long")


def _last_rows(rows: DataFrame) -> DataFrame:
    last = rows.groupBy("vehicle_id").agg(F.max_by(F.struct(*POSITION_COLUMNS[1:]), "batch").alias("p"))
    return last.select("vehicle_id", "p.*")


def read_positions(spark: SparkSession, table: str, before: int | None = None) -> DataFrame:
    """The latest position of each vehicle; with ``before``, as that trigger found the table."""
    rows = spark.read.schema(_STORED).parquet(table)
    if before is not None:
        rows = rows.where(F.col("batch") < before)
    newest = rows.agg(F.max("batch")).first()[0] or 0
    return _last_rows(rows.where(F.col("batch") >= newest - newest % WHOLE_EVERY))


def add_positions(changed: DataFrame, table: str, batch: int) -> None:
    """Store the vehicles that a trigger changed; repeating a trigger replaces what it stored."""
    rows = changed.select(*POSITION_COLUMNS)
    if batch and batch % WHOLE_EVERY == 0:
        before = read_positions(changed.sparkSession, table, before=batch).withColumn("batch", F.lit(0))
        rows = _last_rows(before.unionByName(rows.withColumn("batch", F.lit(1))))
    # One file, which appears at once; the fleet bounds its size.  Only the writing is left
    # to one task: with coalesce it would update every partition of the state, too.
    rows.repartition(1).write.mode("overwrite").parquet(f"{table}/batch={batch}")


def latest_positions(records: DataFrame) -> DataFrame:
    """One row per vehicle: its position record with the greatest event time.

    Ties go to the later arrival, then the greater partition, then the
    greater offset.  A position needs an event time and both coordinates, and
    0.0/0.0 is no position.  ``max`` over a struct is an ordinary (and, on a
    stream, stateful) aggregation: partial on the map side, one row of state
    per vehicle.
    """
    obs = observations(records, keep=[F.col("timestamp").alias("arrival"), "partition", "offset"])
    located = obs.where(
        F.col("vehicle_id").isNotNull()
        & F.col("event_time").isNotNull()
        & F.col("lat").isNotNull()
        & F.col("lon").isNotNull()
        & ~((F.col("lat") == 0.0) & (F.col("lon") == 0.0))
    )
    best = located.groupBy("vehicle_id").agg(
        F.max(
            F.struct(
                "event_time", "arrival", "partition", "offset",
                "route_id", "lat", "lon", "speed_kmh", "delay_seconds", "occupancy",
            )
        ).alias("_p")
    )
    return best.select("vehicle_id", *[F.col(f"_p.{c}").alias(c) for c in POSITION_COLUMNS[1:]])
