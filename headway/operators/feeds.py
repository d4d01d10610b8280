"""Curating landed timetable feed snapshots and comparing them.

Landed members are rows (ingestion_date, file_name, content).  Filters on
ingestion_date and file_name are applied before tokenising, so they reach the
Parquet scan; each file is read by its own header, so snapshots whose column
order differs are never mixed up.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from headway.functions import feedtext
from headway.schemas import FEED_COLUMNS, FEED_MEMBERS, FEED_TYPES, WEEKDAYS


class FeedError(ValueError):
    """A landed snapshot lacks a file or a required column."""


def member_files(landed: DataFrame, file_name: str,
                 snapshot_date: dt.date | str | None = None) -> DataFrame:
    """Landed rows of one member, optionally of one snapshot; both filters reach the scan."""
    files = landed.where(F.col("file_name") == file_name)
    if snapshot_date is not None:
        files = files.where(F.col("ingestion_date") == F.lit(snapshot_date).cast("date"))
    return files


def latest_snapshot(landed: DataFrame, file_name: str | None = None) -> dt.date | None:
    """The most recent ingestion_date (that holds ``file_name``, when given)."""
    files = landed if file_name is None else landed.where(F.col("file_name") == file_name)
    return files.agg(F.max("ingestion_date")).first()[0]


def previous_snapshot(landed: DataFrame, before: dt.date, file_name: str) -> dt.date | None:
    """The latest ingestion_date before ``before`` that holds ``file_name``."""
    files = landed.where((F.col("file_name") == file_name) & (F.col("ingestion_date") < F.lit(before)))
    return files.agg(F.max("ingestion_date")).first()[0]


def check_snapshot(landed: DataFrame, snapshot_date: dt.date | str,
                   members: tuple[str, ...] = FEED_MEMBERS) -> None:
    """Raise :class:`FeedError` unless every member is landed with its required columns.

    Only the header line of each file is read; the check runs before any
    table is written.
    """
    files = landed.where(
        (F.col("ingestion_date") == F.lit(snapshot_date).cast("date"))
        & F.col("file_name").isin(list(members))
    )
    headers = {row["file_name"]: row["header"] for row in feedtext.feed_headers(files).collect()}
    problems = []
    for member in members:
        if member not in headers:
            problems.append(f"{member} is missing")
            continue
        absent = [c for c in FEED_COLUMNS[member] if c not in (headers[member] or [])]
        if absent:
            problems.append(f"{member} lacks {', '.join(absent)}")
    if problems:
        raise FeedError(f"snapshot {snapshot_date}: " + "; ".join(problems))


def member_rows(landed: DataFrame, file_name: str, snapshot_date=None,
                columns: list[str] | None = None) -> DataFrame:
    """Data records of one member as named text columns (NULL when absent or empty).

    Adds ingestion_date and record_no (file order from 1).
    """
    records = feedtext.tokenize_feed_files(member_files(landed, file_name, snapshot_date))
    names = columns or FEED_COLUMNS[file_name]
    return records.select(
        *[
            feedtext.field_text(F.col("fields"), feedtext.column_position(n)).alias(n)
            for n in names
        ],
        "ingestion_date",
        "record_no",
    )


def curate(landed: DataFrame, file_name: str, snapshot_date, typed: bool = False,
           keep_order: bool = False) -> DataFrame:
    """The curated table of one member: required columns by name, ingestion_date last.

    Values stay text, except the calendar validity dates, which are parsed
    from yyyyMMdd; ``typed`` also applies the declared int, double and boolean
    types.
    """
    rows = member_rows(landed, file_name, snapshot_date)
    types = FEED_TYPES[file_name] if typed else {}
    out = []
    for name in FEED_COLUMNS[file_name]:
        col = F.col(name)
        if file_name == "calendar.txt" and name in ("start_date", "end_date"):
            col = feedtext.to_feed_date(col)
        elif name in types:
            col = feedtext.TYPE_CASTS[types[name]](col)
        out.append(col.alias(name))
    extra = ["record_no"] if keep_order else []
    return rows.select(*out, "ingestion_date", *extra)


def first_by_id(rows: DataFrame, key: str) -> DataFrame:
    """The first record in file order of every id (NULL ids form one group).

    ``min_by`` keeps the aggregation partial on the map side.
    """
    value_cols = [c for c in rows.columns if c not in (key, "record_no")]
    picked = rows.groupBy(key).agg(
        F.min_by(F.struct(*value_cols), "record_no").alias("_first")
    )
    return picked.select(key, *[F.col(f"_first.{c}").alias(c) for c in value_cols])


def validate_snapshots(landed: DataFrame) -> DataFrame:
    """Per landed date and wanted member: presence, missing columns, records, bad dates, readiness."""
    wanted = landed.where(F.col("file_name").isin(list(FEED_MEMBERS)))
    headers = feedtext.feed_headers(wanted)
    records = feedtext.tokenize_feed_files(wanted)
    start = feedtext.field_text(F.col("fields"), feedtext.column_position("start_date"))
    end = feedtext.field_text(F.col("fields"), feedtext.column_position("end_date"))
    bad_date = (F.col("file_name") == "calendar.txt") & (
        feedtext.to_feed_date(start).isNull() | feedtext.to_feed_date(end).isNull()
    )
    counts = records.groupBy("ingestion_date", "file_name").agg(
        F.count(F.lit(1)).alias("records"), F.count_if(bad_date).alias("bad_dates")
    )
    required = F.create_map(
        *[x for m in FEED_MEMBERS for x in (F.lit(m), F.array(*[F.lit(c) for c in FEED_COLUMNS[m]]))]
    )
    members = F.array(*[F.lit(m) for m in FEED_MEMBERS])
    grid = (
        landed.select("ingestion_date").distinct()
        .select("ingestion_date", F.explode(members).alias("file_name"))
    )
    missing = F.array_sort(F.array_except(required[F.col("file_name")], F.coalesce("header", F.array().cast("array<string>"))))
    joined = (
        grid.join(headers.withColumn("landed", F.lit(True)), ["ingestion_date", "file_name"], "left")
        .join(counts, ["ingestion_date", "file_name"], "left")
        .withColumn("present", F.coalesce("landed", F.lit(False)))
        .select(
            "ingestion_date",
            "file_name",
            "present",
            F.when(F.col("present"), missing).alias("missing_columns"),
            F.when(F.col("present"), F.coalesce("records", F.lit(0))).cast("long").alias("records"),
            F.coalesce("bad_dates", F.lit(0)).cast("long").alias("bad_dates"),
        )
    )
    per_date = Window.partitionBy("ingestion_date")
    fine = F.col("present") & (F.size("missing_columns") == 0)
    return joined.withColumn(
        "ready", F.min(F.when(fine, 1).otherwise(0)).over(per_date) == 1
    )


def parse_dates(landed: DataFrame) -> DataFrame:
    """Every landed calendar record's validity dates as text and as parsed dates."""
    rows = member_rows(landed, "calendar.txt", None, ["service_id", "start_date", "end_date"])
    return rows.select(
        "ingestion_date",
        "service_id",
        F.col("start_date").alias("start_text"),
        F.col("end_date").alias("end_text"),
        feedtext.to_feed_date(F.col("start_date")).alias("start_date"),
        feedtext.to_feed_date(F.col("end_date")).alias("end_date"),
    )


def _side_by_side(old: DataFrame, new: DataFrame, key: str, cols: list[str]) -> DataFrame:
    """Full outer join of two snapshots on ``key`` (NULL matching NULL).

    Columns come back as o_<col> and n_<col>, with _o and _n marking which
    sides hold the id.
    """
    o = old.select(F.col(key).alias("_ok"), *[F.col(c).alias(f"o_{c}") for c in cols], F.lit(True).alias("_o"))
    n = new.select(F.col(key).alias("_nk"), *[F.col(c).alias(f"n_{c}") for c in cols], F.lit(True).alias("_n"))
    joined = o.join(n, o["_ok"].eqNullSafe(n["_nk"]), "full_outer")
    return joined.withColumn(key, F.coalesce("_ok", "_nk")).drop("_ok", "_nk")


def _differs(cols: list[str]) -> F.Column:
    out = F.lit(False)
    for c in cols:
        out = out | ~F.col(f"o_{c}").eqNullSafe(F.col(f"n_{c}"))
    return out


def routes_diff(landed: DataFrame, old_date, new_date) -> DataFrame:
    """Routes added, withdrawn or changed between two snapshots (first record per id)."""
    compared = ["agency_id", "route_short_name", "route_long_name", "route_type"]
    old = first_by_id(curate(landed, "routes.txt", old_date, keep_order=True), "route_id")
    new = first_by_id(curate(landed, "routes.txt", new_date, keep_order=True), "route_id")
    both = _side_by_side(old, new, "route_id", compared)
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("withdrawn"))
        .when(_differs(compared), F.lit("changed"))
    )
    return both.select(
        "route_id",
        change.alias("change"),
        F.col("o_route_long_name").alias("old_route_long_name"),
        F.col("n_route_long_name").alias("new_route_long_name"),
    ).where(F.col("change").isNotNull())


def stops_diff(landed: DataFrame, old_date, new_date) -> DataFrame:
    """Stops added, removed, renamed or moved between two snapshots (first record per id)."""
    old = first_by_id(curate(landed, "stops.txt", old_date, typed=True, keep_order=True), "stop_id")
    new = first_by_id(curate(landed, "stops.txt", new_date, typed=True, keep_order=True), "stop_id")
    both = _side_by_side(old, new, "stop_id", ["stop_name", "stop_lat", "stop_lon"])
    change = (
        F.when(F.col("_o").isNull(), F.lit("added"))
        .when(F.col("_n").isNull(), F.lit("removed"))
        .when(_differs(["stop_name"]), F.lit("renamed"))
        .when(_differs(["stop_lat", "stop_lon"]), F.lit("moved"))
    )
    return both.select(
        "stop_id",
        change.alias("change"),
        F.col("o_stop_name").alias("old_stop_name"),
        F.col("n_stop_name").alias("new_stop_name"),
    ).where(F.col("change").isNotNull())


def weekday_name(day) -> F.Column:
    """Lower-case English weekday name of a date column."""
    return F.lower(F.date_format(day, "EEEE"))


def _runs_on(cal: DataFrame | Column, day: Column) -> Column:
    """Calendar row ``cal`` runs on ``day``: inside its validity and flagged that weekday."""
    dow = F.dayofweek(day)  # 1 = Sunday ... 7 = Saturday
    flag = F.when(dow == 1, cal["sunday"])
    for i, name in enumerate(WEEKDAYS[:-1], start=2):
        flag = flag.when(dow == i, cal[name])
    start, end = cal["start_date"], cal["end_date"]
    return start.isNotNull() & end.isNotNull() & (start <= day) & (day <= end) & F.coalesce(flag, F.lit(False))


def active_services(landed: DataFrame, snapshot_date, service_day) -> DataFrame:
    """Services of one snapshot's calendar that run on ``service_day``."""
    cal = curate(landed, "calendar.txt", snapshot_date, typed=True).withColumn(
        "_day", F.lit(service_day).cast("date")
    )
    return (
        cal.where(_runs_on(cal, F.col("_day")))
        .select("service_id", weekday_name(F.col("_day")).alias("weekday"))
        .distinct()
    )


def service_days(landed: DataFrame, snapshot_date, from_day, to_day) -> DataFrame:
    """Distinct (service_id, service_day) pairs in the range on which a service runs."""
    cal = curate(landed, "calendar.txt", snapshot_date, typed=True)
    days = F.sequence(F.lit(from_day).cast("date"), F.lit(to_day).cast("date"))
    expanded = cal.withColumn("service_day", F.explode(days))
    return expanded.where(_runs_on(expanded, F.col("service_day"))).select("service_id", "service_day").distinct()


def running_on(df: DataFrame, day_col: str, landed: DataFrame, snapshot_date) -> DataFrame:
    """Rows of ``df`` whose ``service_id`` runs on the date in ``day_col``; repeated calendar rows count once."""
    flags = ["start_date", "end_date", *WEEKDAYS]
    cal = curate(landed, "calendar.txt", snapshot_date, typed=True).select("service_id", *flags)
    services = cal.groupBy("service_id").agg(F.collect_set(F.struct(*flags)).alias("_rows"))
    return df.join(services, "service_id").where(F.exists("_rows", lambda row: _runs_on(row, F.col(day_col)))).drop("_rows")


def scheduled_trips_per_route_day(landed: DataFrame, snapshot_date, from_day, to_day) -> DataFrame:
    """Trips running per route and day: trip counts per (route, service) joined to running days.

    Trips are first counted per (route_id, service_id), so the join works on
    a table bounded by routes x services rather than on single trips.
    """
    trips = (
        curate(landed, "trips.txt", snapshot_date)
        .groupBy("route_id", "service_id")
        .agg(F.count(F.lit(1)).alias("_trips"))
    )
    days = service_days(landed, snapshot_date, from_day, to_day)
    return (
        trips.join(days, "service_id")
        .groupBy("route_id", "service_day")
        .agg(F.sum("_trips").cast("long").alias("scheduled_trips"))
    )


def trips_per_route(landed: DataFrame, snapshot_date) -> DataFrame:
    """Trips and distinct services per route and direction, labelled with route names."""
    trips = curate(landed, "trips.txt", snapshot_date)
    routes = first_by_id(
        curate(landed, "routes.txt", snapshot_date, keep_order=True), "route_id"
    ).select("route_id", "route_short_name", "route_long_name")
    counts = trips.groupBy("route_id", "direction_id").agg(
        F.count(F.lit(1)).alias("trips"), F.count_distinct("service_id").alias("distinct_services")
    )
    return counts.join(routes, "route_id", "left").select(
        "route_id", "direction_id", "trips", "distinct_services", "route_short_name", "route_long_name"
    )
