"""Input that must neither be guessed at nor lost: broken payloads, old topic files, late rows, damaged archives."""

from __future__ import annotations

import datetime as dt
import io
import os
import zipfile

from headway.operators.telemetry import decode_records, payload_faults
from headway.plans.landing import land_archives, snapshot_of_path
from headway.sources.topic import stream_retained_topic
from headway.streaming import disruptions
from tests.builders import payload, records
from tests.test_streaming import BASE, _append, _record

# Deliberately broken payloads, made up for the test.
BROKEN = ["{'vehicle_id': 'v'}", '{"vehicle_id": "v", "lat": NaN}', '{"vehicle_id": "v"} more', '{"vehicle_id": "v"},{}', "[{}]", "", " ", "7", "null",
          '{"vehicle_id": "v"}] more', '{"vehicle_id": "v"}]', '{"vehicle_id": "v"},null]', '{"vehicle_id": "v"}],[{"a": 1}']


def test_broken_payloads_decode_to_nulls_and_are_quarantined(spark):
    good = ['\n\t{"vehicle_id": "v"}\n', '{"vehicle_id": "v", "other": [1]}']
    rows = records(spark, [*BROKEN, None, *good])
    decoded = decode_records(rows).orderBy("offset").collect()
    assert [r.vehicle_id for r in decoded] == [None] * (len(BROKEN) + 1) + ["v", "v"]
    assert {r.offset for r in payload_faults(rows).collect()} == set(range(len(BROKEN) + 1))


def test_a_misfit_value_is_null_alone(spark):
    rows = records(spark, ['{"vehicle_id": "v", "lat": "NaN", "lon": "Infinity", "speed_kmh": "3"}'])
    row = decode_records(rows).first()
    assert (row.vehicle_id, row.lat, row.lon, row.speed_kmh) == ("v", None, None, None)
    assert payload_faults(rows).count() == 1


def test_filters_do_not_parse_again(spark):
    rows = decode_records(records(spark, [payload(lat=1.0)])).where("lat > 0 and lat < 5 and lon is null")
    plan = rows._jdf.queryExecution().optimizedPlan().toString()
    once = decode_records(records(spark, [payload(lat=1.0)]))._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("from_json") == once.count("from_json")


def test_numbers_sent_for_text_keep_their_text(spark):
    texts = ['{"route_id": 1.50}', '{"route_id":1e3}', '{"route_id": 12}', '{"route_id": "1.5", "x": {"route_id": 1.50}}', '{"x": [{"y": 1}], "route_id": "}]"}']
    rows = decode_records(records(spark, texts)).orderBy("offset").collect()
    assert [r.route_id for r in rows] == ["1.50", "1e3", "12", "1.5", "}]"]


def test_topic_files_with_an_old_date_are_read(spark, scratch):
    topic = f"{scratch}/telemetry_messages.parquet"
    for k, days in enumerate((40, 0)):
        known = set(os.listdir(topic)) if k else set()
        _append(spark, topic, [_record(k, BASE, dt.datetime(2024, 1, 1, 8), vehicle_id=f"v{k}")])
        stamp = (dt.datetime.now() - dt.timedelta(days=days)).timestamp()
        for name in set(os.listdir(topic)) - known:
            os.utime(f"{topic}/{name}", (stamp, stamp))
    query = stream_retained_topic(spark, scratch).writeStream.format("memory").queryName("old_files").trigger(availableNow=True).start()
    query.awaitTermination()
    assert spark.table("old_files").count() == 2


def test_late_rows_for_an_open_window_do_not_stop_the_alerts(spark, scratch):
    topic = f"{scratch}/telemetry_messages.parquet"
    soon, later = dt.datetime(2024, 1, 1, 8, 10), dt.datetime(2024, 1, 1, 12, 0)
    severe = lambda first: [_record(first + i, BASE + 60 * i, soon, vehicle_id=f"v{i}", route_id="r1", delay_seconds=400) for i in range(6)]
    _append(spark, topic, severe(0))
    _append(spark, topic, [_record(10, BASE + 4 * 3600, later, vehicle_id="z", route_id="r3", delay_seconds=0)])
    _append(spark, topic, severe(20))
    stream = stream_retained_topic(spark, scratch, max_files_per_trigger=1)
    disruptions.start_disruption_alerts(stream, f"{scratch}/alerts", f"{scratch}/ck", available_now=True).awaitTermination()
    assert [r.route_id for r in spark.read.parquet(f"{scratch}/alerts").collect()] == ["r1"]


def _archive(routes: str, damaged: bool = False) -> bytes:
    out = io.BytesIO()
    with zipfile.ZipFile(out, "w") as z:
        z.writestr("routes.txt", routes)
        z.writestr("stops.txt", "stop_id\nMARK")
    return out.getvalue().replace(b"MARK", b"KRAM", 1) if damaged else out.getvalue()


def test_good_members_land_and_the_latest_archive_of_a_date_counts(spark, scratch):
    rows = [
        ("landing/2020-01-01/feed/2024-03-12/a.zip", dt.datetime(2024, 3, 12, 1), _archive("route_id\nold")),
        ("landing/2020-01-01/feed/2024-03-12/b.zip", dt.datetime(2024, 3, 12, 2), _archive("route_id\nnew", damaged=True)),
    ]
    archives = spark.createDataFrame(rows, "path string, modificationtime timestamp, content binary")
    assert {r[0] for r in archives.select(snapshot_of_path()).collect()} == {dt.date(2024, 3, 12)}
    landed = {r.file_name: r.content for r in land_archives(archives, f"{scratch}/landed").collect()}
    assert landed == {"routes.txt": "route_id\nnew", "stops.txt": "stop_id\nMARK"}
