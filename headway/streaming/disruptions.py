"""Disruption alerts: route quarter-hours in which severe delays dominate.

A record counts for the 15-minute event-time window it falls in only if it
arrived (record timestamp) at most one hour after the window's end.  Per
route and window, ``observations`` counts records with a delay and
``severe`` those above 300 s; a window alerts when it has at least
``min_obs`` observations and a severe share of at least ``threshold``.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from headway.functions.delays import SEVERE_SECONDS
from headway.operators.telemetry import observations

WINDOW = "15 minutes"
GRACE = "INTERVAL 1 HOUR"
ALERT_SCHEMA = (
    "route_id string, window_start timestamp, window_end timestamp, "
    "observations long, severe long, severe_share double"
)
_STATE_SCHEMA = "window_ms array<long>, observations array<long>, severe array<long>"

# The state function runs in Python workers; ship this module by value.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def counted_records(records: DataFrame) -> DataFrame:
    """Records that count for their window: route, window bounds, arrival, delay."""
    obs = observations(records, keep=[F.col("timestamp").alias("arrival")])
    win = F.window("event_time", WINDOW)
    keyed = obs.where(F.col("route_id").isNotNull() & F.col("event_time").isNotNull()).select(
        "route_id",
        win.start.alias("window_start"),
        win.end.alias("window_end"),
        "arrival",
        "delay_seconds",
    )
    return keyed.where(F.col("arrival") <= F.col("window_end") + F.expr(GRACE))


def _alert_filter(min_obs: int, threshold: float):
    share = F.col("severe") / F.col("observations")
    return (F.col("observations") >= min_obs) & (share >= threshold)


def disruption_windows(records: DataFrame, min_obs: int = 5, threshold: float = 0.5) -> DataFrame:
    """Alerts over a bounded table of records: a plain windowed aggregation."""
    counted = counted_records(records).groupBy("route_id", "window_start", "window_end").agg(
        F.count("delay_seconds").alias("observations"),
        F.count_if(F.col("delay_seconds") > SEVERE_SECONDS).alias("severe"),
    )
    return counted.where(_alert_filter(min_obs, threshold)).select(
        "route_id", "window_start", "window_end", "observations", "severe",
        (F.col("severe") / F.col("observations")).alias("severe_share"),
    )


WINDOW_MS, GRACE_MS = 15 * 60_000, 60 * 60_000
_PARTIAL_SCHEMA = "route_id string, window_ms long, arrival timestamp, observations long, severe long"
_CLOSED_SCHEMA = "route_id string, window_ms long, observations long, severe long"


def _partial_counts(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Map-side combine: one row of counts per window in each partition of a micro-batch."""
    combined = None
    for batch in batches:
        counts = batch.assign(
            observations=batch["delay_seconds"].notna().astype("int64"),
            severe=(batch["delay_seconds"] > SEVERE_SECONDS).astype("int64"),
        )
        parts = [counts] if combined is None else [combined, counts]
        combined = (
            pd.concat(parts)
            .groupby(["route_id", "window_ms"], as_index=False)
            .agg(arrival=("arrival", "max"), observations=("observations", "sum"), severe=("severe", "sum"))
        )
    if combined is not None and len(combined):
        yield combined


def _close_windows(key: tuple, batches: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Counts of a route's windows that are over; the others stay in its state."""
    now = state.getCurrentWatermarkMs()
    is_over = lambda window: window + WINDOW_MS + GRACE_MS <= now
    windows = {w: (n, severe) for w, n, severe in zip(*state.get)} if state.exists else {}
    for batch in batches if not state.hasTimedOut else ():
        for window, more, worse in zip(batch["window_ms"], batch["observations"], batch["severe"]):
            # A window that is over and not in the state was closed before; late rows cannot reopen it.
            if window in windows or not is_over(window):
                seen, severe = windows.get(window, (0, 0))
                windows[int(window)] = (seen + int(more), severe + int(worse))
    over = sorted(filter(is_over, windows))
    if over:
        yield pd.DataFrame([(key[0], w, *windows.pop(w)) for w in over], columns=["route_id", "window_ms", "observations", "severe"])
    if windows:
        state.update(([*windows], [n for n, _ in windows.values()], [x for _, x in windows.values()]))
        state.setTimeoutTimestamp(min(windows) + WINDOW_MS + GRACE_MS)
    elif state.exists:
        state.remove()


def _alerts(closed: DataFrame, min_obs: int, threshold: float) -> DataFrame:
    """Alerts of closed windows (route_id, window_ms, observations, severe)."""
    start, end = (F.timestamp_millis(F.col("window_ms") + ms) for ms in (0, WINDOW_MS))
    return closed.where(_alert_filter(min_obs, threshold)).select(
        "route_id", start.alias("window_start"), end.alias("window_end"), "observations", "severe",
        (F.col("severe") / F.col("observations")).alias("severe_share"),
    )


def open_window_alerts(spark: SparkSession, checkpoint: str, min_obs: int = 5, threshold: float = 0.5) -> DataFrame:
    """Alerts of the windows that a stopped stream still holds open, for input that has ended."""
    state = spark.read.format("statestore").load(checkpoint).select("key.route_id", "value.groupState.*")
    windows = state.select("route_id", F.inline(F.arrays_zip("window_ms", "observations", "severe")))
    return _alerts(windows, min_obs, threshold)


def start_disruption_alerts(records: DataFrame, table_path: str, checkpoint: str,
                            min_obs: int = 5, threshold: float = 0.5,
                            arrival_slack: str = "10 minutes",
                            available_now: bool = False, interval: str = "10 seconds"):
    """Streaming alerts, each emitted once when its window closes.

    State is one row per route with the counts of its open windows, fed by
    per-partition partial counts.  A window closes when the
    arrival-time watermark (latest arrival minus ``arrival_slack``, which
    absorbs skew between topic partitions) passes window end plus one hour:
    after that the alert is final and the window leaves the state.  A record that
    arrives more than ``arrival_slack`` behind the newest one can come too late for its alert.
    """
    # Counts are combined per partition first, so even a window holding a
    # large share of a micro-batch reaches the state store as a few rows.
    # Each partial row carries its latest arrival, so the watermark (the
    # latest arrival overall minus the slack) is the same as over records.
    partial = (
        counted_records(records)
        .select("route_id", F.unix_millis("window_start").alias("window_ms"), "arrival", "delay_seconds")
        .mapInPandas(_partial_counts, _PARTIAL_SCHEMA)
        .withWatermark("arrival", arrival_slack)
    )
    closed = partial.groupBy("route_id").applyInPandasWithState(
        _close_windows,
        _CLOSED_SCHEMA,
        _STATE_SCHEMA,
        "append",
        GroupStateTimeout.EventTimeTimeout,
    )
    writer = (
        _alerts(closed, min_obs, threshold).writeStream.format("parquet")
        .option("path", table_path)
        .option("checkpointLocation", checkpoint)
        .outputMode("append")
    )
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=interval)
    return writer.start()
