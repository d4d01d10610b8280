"""Feed curation, validation and schedule jobs on made-up feed files and the sample tables."""

from __future__ import annotations

import csv
import datetime as dt
import io

import pytest
from pyspark.sql import functions as F

from headway.operators import feeds
from headway.plans import feeds as jobs
from headway.schemas import FEED_COLUMNS
from headway.sources.tables import landed_feed_files
from tests.builders import landed

D1, D2 = "2024-03-01", "2024-03-02"

# Made-up routes file: byte-order mark, CRLF, shuffled and extra columns,
# a quoted comma and doubled quotes, a quoted line break, an empty field,
# a short last record, a leading-zero id and a non-numeric route_type.
ROUTES_1 = (
    "﻿route_color,route_type,route_id,route_long_name,agency_id,route_short_name\r\n"
    'C1,3,007,"A, ""B"" st",AG1,7\r\n'
    'C2,bus,8,"Line\r\nbreak",AG1,8\r\n'
    "C3, 3 ,9,,AG2,9\r\n"
    "C4,3.0,10,Ten"
)
ROUTES_2 = (
    "route_id,agency_id,route_short_name,route_long_name,route_type\n"
    '007,AG1,7,"A, ""B"" st",3\n'
    "8,AG1,8,Renamed,bus\n"
    "11,AG3,11,Eleven,3\n"
    "11,AG3,11b,Eleven again,3\n"
)
STOPS_1 = "stop_id,stop_name,stop_lat,stop_lon\n1,One, 50.10 ,8.5\n2,Two,50.2,8.6\n3,Three,,\n"
STOPS_2 = "stop_lon,stop_lat,stop_name,stop_id\n8.5,50.10,One,1\n8.7,50.2,Two,2\n8.6,50.3,Four,4\n8.6,50.3,Dup,4\n"
TRIPS_1 = "trip_id,route_id,service_id,direction_id\nt1,007,WK,0\nt2,007,WK,1\nt3,8,WE,0\nt4,8,XX,\nt5,007,WK\n"
CALENDAR_1 = (
    "service_id,monday,tuesday,wednesday,thursday,friday,saturday,sunday,start_date,end_date\n"
    "WK,1,1,1,1,1,0,0,20240229,20240315\n"
    "WE,0,0,0,0,0,1, 1 ,20240101,20240331\n"
    "FEB,1,1,1,1,1,1,1,20240201,20240230\n"
    "BAD,2,true,,0,0,0,0,2024-03-01,\n"
)


@pytest.fixture()
def feed(spark):
    return landed(
        spark,
        [
            (D1, "routes.txt", ROUTES_1),
            (D1, "stops.txt", STOPS_1),
            (D1, "trips.txt", TRIPS_1),
            (D1, "calendar.txt", CALENDAR_1),
            (D2, "routes.txt", ROUTES_2),
            (D2, "stops.txt", STOPS_2),
        ],
    )


def test_routes_text(feed):
    rows = sorted(feeds.curate(feed, "routes.txt", D1).collect(), key=lambda r: r.route_id)
    assert [tuple(r)[:5] for r in rows] == [
        ("007", "AG1", "7", 'A, "B" st', "3"),
        ("10", None, None, "Ten", "3.0"),
        ("8", "AG1", "8", "Line\r\nbreak", "bus"),
        ("9", "AG2", "9", None, " 3 "),
    ]
    assert {r.ingestion_date for r in rows} == {dt.date(2024, 3, 1)}


def test_routes_typed(feed):
    typed = {r.route_id: r.route_type for r in feeds.curate(feed, "routes.txt", D1, typed=True).collect()}
    assert typed == {"007": 3, "8": None, "9": 3, "10": None}


def test_stops_typed(feed):
    stops = {r.stop_id: (r.stop_lat, r.stop_lon) for r in feeds.curate(feed, "stops.txt", D1, typed=True).collect()}
    assert stops == {"1": (50.1, 8.5), "2": (50.2, 8.6), "3": (None, None)}


def test_trips_short_record_and_typed(feed):
    trips = {r.trip_id: r.direction_id for r in feeds.curate(feed, "trips.txt", D1, typed=True).collect()}
    assert trips == {"t1": 0, "t2": 1, "t3": 0, "t4": None, "t5": None}


def test_calendar_text_and_typed(feed):
    text = {r.service_id: r for r in feeds.curate(feed, "calendar.txt", D1).collect()}
    assert text["WK"].start_date == dt.date(2024, 2, 29)
    assert text["WE"].end_date == dt.date(2024, 3, 31)
    assert text["FEB"].end_date is None
    assert text["BAD"].start_date is None and text["BAD"].end_date is None
    assert text["BAD"].monday == "2" and text["BAD"].wednesday is None
    typed = {r.service_id: r for r in feeds.curate(feed, "calendar.txt", D1, typed=True).collect()}
    assert typed["WK"].monday is True and typed["WK"].saturday is False
    assert typed["WE"].sunday is True
    assert typed["BAD"].monday is None and typed["BAD"].tuesday is None and typed["BAD"].wednesday is None


def test_missing_file_and_column_are_errors(spark, feed):
    with pytest.raises(feeds.FeedError, match="trips.txt is missing"):
        feeds.check_snapshot(feed, D2)
    broken = landed(spark, [(D1, "routes.txt", "route_id,agency_id\n1,A\n")])
    with pytest.raises(feeds.FeedError, match="route_short_name"):
        feeds.check_snapshot(broken, D1, ("routes.txt",))


def test_routes_diff(feed):
    diff = {r.route_id: (r.change, r.old_route_long_name, r.new_route_long_name)
            for r in feeds.routes_diff(feed, D1, D2).collect()}
    assert diff == {
        "8": ("changed", "Line\r\nbreak", "Renamed"),
        "9": ("withdrawn", None, None),
        "10": ("withdrawn", "Ten", None),
        "11": ("added", None, "Eleven"),
    }


def test_stops_diff(feed):
    diff = {r.stop_id: r.change for r in feeds.stops_diff(feed, D1, D2).collect()}
    assert diff == {"2": "moved", "3": "removed", "4": "added"}


def test_active_services(feed):
    friday = {r.service_id: r.weekday for r in feeds.active_services(feed, D1, "2024-03-01").collect()}
    assert friday == {"WK": "friday"}
    sunday = {r.service_id for r in feeds.active_services(feed, D1, "2024-01-07").collect()}
    assert sunday == {"WE"}


def test_scheduled_trips(feed):
    got = {(r.route_id, r.service_day.isoformat()): r.scheduled_trips
           for r in feeds.scheduled_trips_per_route_day(feed, D1, "2024-03-01", "2024-03-03").collect()}
    # WK runs Friday 1 March; WE runs the weekend; XX is not in the calendar.
    assert got == {("007", "2024-03-01"): 3, ("8", "2024-03-02"): 1, ("8", "2024-03-03"): 1}


def test_validation(feed):
    rows = {(r.ingestion_date.isoformat(), r.file_name): r for r in feeds.validate_snapshots(feed).collect()}
    assert len(rows) == 8
    cal = rows[(D1, "calendar.txt")]
    assert (cal.present, cal.missing_columns, cal.records, cal.bad_dates, cal.ready) == (True, [], 4, 2, True)
    trips = rows[(D2, "trips.txt")]
    assert (trips.present, trips.missing_columns, trips.records, trips.ready) == (False, None, None, False)
    assert rows[(D2, "routes.txt")].ready is False


def _brute_force_rows(content: str, columns: list[str]) -> list[tuple]:
    text = content[1:] if content.startswith("﻿") else content
    records = [r for r in csv.reader(io.StringIO(text, newline="")) if r]
    header, data = records[0], records[1:]
    out = []
    for record in data:
        values = []
        for name in columns:
            i = header.index(name)
            v = record[i] if i < len(record) else None
            values.append(v if v else None)
        out.append(tuple(values))
    return out


@pytest.mark.parametrize("member", ["routes.txt", "stops.txt", "trips.txt"])
def test_every_landed_snapshot_matches_plain_csv(spark, sf01, member):
    table = landed_feed_files(spark, sf01)
    for row in table.where(F.col("file_name") == member).collect():
        expected = _brute_force_rows(row.content, FEED_COLUMNS[member])
        got = [tuple(r)[:-1] for r in feeds.curate(table, member, row.ingestion_date).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


def test_sample_validation_flags_missing_trips(spark, sf01):
    rows = jobs.feed_snapshot_validation(spark, sf01).collect()
    by_key = {(r.ingestion_date.isoformat(), r.file_name): r for r in rows}
    assert by_key[("2024-03-08", "trips.txt")].present is False
    assert all(not r.ready for r in rows if r.ingestion_date.isoformat() == "2024-03-08")


def test_unpack_archives_keeps_unreadable_visible(spark, sf01):
    rows = jobs.unpack_feed_archives(spark, sf01).collect()
    broken = [r for r in rows if r.file_name is None]
    assert len(broken) == 1 and broken[0].content is None and broken[0].snapshot_date is not None
    members = {(r.snapshot_date.isoformat(), r.file_name) for r in rows if r.file_name}
    assert ("2024-03-13", "trips.txt") not in members
    assert all(r.bytes == len(r.content.encode("utf-8")) for r in rows if r.file_name)


def test_landed_folder_reads_whole_files(spark, scratch):
    import os

    from headway.sources.feeds import read_landed_folder

    os.makedirs(f"{scratch}/ingestion_date=2024-03-01")
    with open(f"{scratch}/ingestion_date=2024-03-01/routes.txt", "w", encoding="utf-8", newline="") as out:
        out.write(ROUTES_1)
    with open(f"{scratch}/ingestion_date=2024-03-01/agency.txt", "w", encoding="utf-8") as out:
        out.write("agency_id\nAG1\n")
    table = read_landed_folder(spark, scratch)
    [row] = table.collect()
    assert (row.ingestion_date, row.file_name, row.content) == (dt.date(2024, 3, 1), "routes.txt", ROUTES_1)
    assert feeds.curate(table, "routes.txt", D1).count() == 4


def test_every_landed_calendar_matches_plain_csv(spark, sf01):
    table = landed_feed_files(spark, sf01)

    def feed_date(text):
        if text is None or len(text) != 8 or not text.isdigit():
            return None
        try:
            return dt.datetime.strptime(text, "%Y%m%d").date()
        except ValueError:
            return None

    for row in table.where(F.col("file_name") == "calendar.txt").collect():
        expected = []
        for rec in _brute_force_rows(row.content, FEED_COLUMNS["calendar.txt"]):
            expected.append(rec[:8] + (feed_date(rec[8]), feed_date(rec[9])))
        got = [tuple(r)[:-1] for r in jobs.curate_calendar(spark, sf01, row.ingestion_date).collect()]
        assert sorted(got, key=repr) == sorted(expected, key=repr)


@pytest.mark.parametrize("member", ["routes.txt", "stops.txt", "trips.txt"])
def test_curation_matches_duckdb_csv_reader(spark, sf01, scratch, member):
    import duckdb

    con = duckdb.connect()
    table = landed_feed_files(spark, sf01)
    cols = FEED_COLUMNS[member]
    for i, row in enumerate(table.where(F.col("file_name") == member).collect()):
        path = f"{scratch}/{i}-{member}"
        with open(path, "w", encoding="utf-8", newline="") as out:
            out.write(row.content)
        select = ", ".join(f'"{c}"' for c in cols)
        expected = con.execute(
            f"SELECT {select} FROM read_csv('{path}', header=true, all_varchar=true, quote='\"', "
            f"escape='\"', delim=',', null_padding=true, strict_mode=false, parallel=false)"
        ).fetchall()
        got = [tuple(r)[:-1] for r in feeds.curate(table, member, row.ingestion_date).collect()]
        assert sorted(got, key=repr) == sorted([tuple(r) for r in expected], key=repr), (row.ingestion_date, member)


def test_very_long_field_is_read_whole(spark):
    # Made-up stop with a 300,000-character name, beyond the csv module's default field limit.
    name = "x" * 300_000
    table = landed(spark, [(D1, "stops.txt", f"stop_id,stop_name,stop_lat,stop_lon\n1,{name},50.1,8.6\n")])
    [row] = feeds.curate(table, "stops.txt", D1).collect()
    assert row.stop_name == name
