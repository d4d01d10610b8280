"""Delay rules, payload decoding and time keys on small made-up records."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from headway.functions import timekeys
from headway.functions.payload import encode_payload
from headway.operators.facts import facts_from_observations
from headway.operators.performance import route_hour_performance
from headway.operators.telemetry import decode_records, observations, payload_faults, raw_telemetry
from tests.builders import payload, records

EPOCH = 1704096000  # 2024-01-01 08:00:00 UTC

# Ten made-up observations on one route and hour, one per delay band edge.
GOLDEN = [
    (-60, 0, 0, "ON_TIME", "EARLY", 0),
    (-1, 10, 5, "ON_TIME", "EARLY", 0),
    (0, 20, 10, "ON_TIME", "ON_TIME", 0),
    (59, 30, 15, "ON_TIME", "ON_TIME", 0),
    (60, 40, 20, "ON_TIME", "MINOR", 1),
    (61, 50, 25, "MINOR", "MINOR", 1),
    (299, 60, 30, "MINOR", "MINOR", 1),
    (300, 70, 35, "MINOR", "SEVERE", 1),
    (301, 80, 40, "SEVERE", "SEVERE", 1),
    (None, None, None, "ON_TIME", "EARLY", 0),
]


@pytest.fixture()
def golden(spark):
    texts = [
        payload(vehicle_id=f"v{i}", route_id="route_1", timestamp=EPOCH, lat=50.1, lon=8.6,
                speed_kmh=s, delay_seconds=d, occupancy=o)
        for i, (d, s, o, *_rest) in enumerate(GOLDEN)
    ]
    return records(spark, texts)


def test_golden_statuses(spark, golden):
    raw = raw_telemetry(golden, keep=["offset"]).orderBy("offset").collect()
    facts = facts_from_observations(observations(golden, keep=["offset"])).collect()
    for row, fact, (delay, _s, _o, stream, fact_status, delayed) in zip(raw, facts, GOLDEN):
        assert row["delay_seconds"] == delay
        assert row["delay_status"] == stream
        assert fact["delay_status"] == fact_status
        assert fact["is_delayed"] == delayed


def test_golden_aggregate(spark, golden):
    facts = facts_from_observations(observations(golden, keep=[]))
    [row] = route_hour_performance(facts).collect()
    assert (row.route_id, row.service_date, row.service_hour) == ("route_1", "2024-01-01", "08")
    assert row.total_observations == 10
    assert row.avg_delay_seconds == pytest.approx(1019 / 9)
    assert row.avg_speed_kmh == 40.0
    assert row.avg_occupancy == 20.0
    assert row.pct_on_time == 0.5
    assert row.pct_severe_delay == 0.1


# Made-up payloads covering the decoding rules.
JSON_CASES = [
    ('{"route_id": "r", "extra": {"x": [1, 2]}, "speed_kmh": 5}', {"route_id": "r", "speed_kmh": 5}, False),
    ('{}', {}, False),
    ('{"vehicle_id": 123, "route_id": null}', {"vehicle_id": "123"}, False),
    ('{"vehicle_id": "a", "speed_kmh": "5"}', {"vehicle_id": "a"}, True),
    ('{"vehicle_id": "a", "delay_seconds": 5.5}', {"vehicle_id": "a"}, True),
    ('{"vehicle_id": "a", "occupancy": 3000000000}', {"vehicle_id": "a"}, True),
    ('{"vehicle_id": "a", "lat": "50.1"}', {"vehicle_id": "a"}, True),
    ('{"vehicle_id": "a", "timestamp": 1.5e9}', {"vehicle_id": "a"}, True),
    ('{"vehicle_id": "a",\n  "route_id":"Ü ß 7"}', {"vehicle_id": "a", "route_id": "Ü ß 7"}, False),
    ('{"vehicle_id": "a", "speed_kmh": 5', {}, True),
    ("not json at all", {}, True),
    ('[{"vehicle_id": "a"}]', {}, True),
    ("", {}, True),
    ("   ", {}, True),
    (None, {}, True),
]


def test_decoding_rules(spark):
    recs = records(spark, [c[0] for c in JSON_CASES])
    decoded = {r["offset"]: r.asDict() for r in decode_records(recs).collect()}
    assert len(decoded) == len(JSON_CASES)
    fields = ["vehicle_id", "route_id", "timestamp", "lat", "lon", "speed_kmh", "delay_seconds", "occupancy"]
    for i, (_text, expected, _faulty) in enumerate(JSON_CASES):
        got = {f: decoded[i][f] for f in fields if decoded[i][f] is not None}
        assert got == expected, (i, got)


def test_quarantine_lists_exactly_the_faulty(spark):
    recs = records(spark, [c[0] for c in JSON_CASES])
    faulty = {r["offset"] for r in payload_faults(recs).collect()}
    assert faulty == {i for i, c in enumerate(JSON_CASES) if c[2]}


def test_encode_decode_round_trip(spark, sf01):
    from headway.sources.tables import telemetry_records

    decoded = decode_records(telemetry_records(spark, sf01), keep=["partition", "offset"])
    again = decode_records(decoded.select("partition", "offset", encode_payload().alias("value")))
    assert decoded.exceptAll(again).count() == 0
    assert again.exceptAll(decoded).count() == 0


@pytest.mark.parametrize(
    "epoch,tz,date,hour",
    [
        (1704067200, "UTC", dt.date(2024, 1, 1), 0),
        (1704067200, "America/Los_Angeles", dt.date(2023, 12, 31), 16),
        (1730622600, "America/Vancouver", dt.date(2024, 11, 3), 1),
        (1730626200, "America/Vancouver", dt.date(2024, 11, 3), 1),
    ],
)
def test_local_service_day(spark, epoch, tz, date, hour):
    df = spark.createDataFrame([(epoch,)], "e long").select(timekeys.event_time("e").alias("t"))
    row = df.select(timekeys.local_date("t", tz).alias("d"), timekeys.local_hour("t", tz).alias("h")).first()
    assert (row.d, row.h) == (date, hour)


def test_local_keys_ignore_session_zone(spark):
    spark.conf.set("spark.sql.session.timeZone", "America/Vancouver")
    try:
        df = spark.createDataFrame([(1730622600,), (1730626200,)], "e long").select(
            timekeys.event_time("e").alias("t")
        )
        rows = df.select(F.unix_seconds("t").alias("s"), timekeys.local_hour("t", "UTC").alias("h")).collect()
        assert sorted((r.s, r.h) for r in rows) == [(1730622600, 8), (1730626200, 9)]
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")


@pytest.mark.parametrize("epoch", [1704067200000, 1704067200000000, -62135596801, 253402300800])
def test_out_of_range_epochs_give_null(spark, epoch):
    df = spark.createDataFrame([(epoch,)], "e long")
    assert df.select(timekeys.event_time("e")).first()[0] is None


def test_range_edges_are_kept(spark):
    df = spark.createDataFrame([(-62135596800,), (253402300799,)], "e long")
    kept = df.select(timekeys.event_time("e").isNotNull().alias("k"), F.unix_seconds(timekeys.event_time("e")).alias("s"))
    assert sorted(tuple(r) for r in kept.collect()) == [(True, -62135596800), (True, 253402300799)]


def test_replayed_messages_hold_exactly_the_eight_keys(spark):
    import json

    from headway.schemas import PAYLOAD_FIELDS

    # Made-up records: one full payload, one with extra keys and missing fields, one unreadable.
    recs = records(spark, [
        payload(vehicle_id="v1", route_id="r1", timestamp=EPOCH, lat=50.1, lon=8.6,
                speed_kmh=10, delay_seconds=5, occupancy=3),
        '{"vehicle_id": "v2", "fw": "5.1", "route_id": "r\\"2"}',
        "not json",
    ])
    decoded = decode_records(recs, keep=[])
    for row in decoded.select(encode_payload().alias("value")).collect():
        body = json.loads(bytes(row.value).decode("utf-8"))
        assert list(body) == PAYLOAD_FIELDS
    texts = [json.loads(bytes(r.value)) for r in decoded.select(encode_payload().alias("value")).collect()]
    assert texts[1]["route_id"] == 'r"2' and texts[1]["speed_kmh"] is None
    assert all(v is None for v in texts[2].values())


def test_hour_bucket_keys_sort_as_text_in_time_order(spark):
    epochs = [1704067200 + 3599 * i for i in range(0, 400, 7)] + [-62135596800, 253402300799]
    df = spark.createDataFrame([(e,) for e in epochs], "e long").select(
        "e", *timekeys.hour_bucket(timekeys.event_time("e"))
    )
    rows = df.toDF("e", "d", "h").collect()
    by_time = [(r.d, r.h) for r in sorted(rows, key=lambda r: r.e)]
    assert by_time == sorted(by_time)
    assert all(len(h) == 2 for _, h in by_time)
