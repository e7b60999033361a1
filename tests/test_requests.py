"""HTTP routes: defaults on single bodies, bulk batches, and request outcomes."""

from __future__ import annotations

import datetime as dt

import pytest

from meterworks.operators import requests as R

UTC = dt.timezone.utc
T0 = dt.datetime(2026, 3, 1, 12, 0, 0, tzinfo=UTC)
T1 = dt.datetime(2026, 3, 1, 12, 0, 0, 250000, tzinfo=UTC)
SCHEMA = "request_id bigint, received_at timestamp, route string, body string"

# Made-up request bodies.
BODIES = [
    (1, T0, "single", '{"value":1}'),
    (2, T1, "single", '{"ts":null,"sensor_type":5}'),
    (3, T0, "single", "[1]"),
    (4, T0, "single", "{oops"),
    (5, T0, "bulk", '[{"value":1},2,"x",{}]'),
    (6, T0, "bulk", "[]"),
    (7, T0, "bulk", "[1,2]"),
    (8, T0, "bulk", '{"value":1}'),
    (9, T0, "bulk", "[{oops"),
    (10, T1, "bulk", '[{"sensorType":"s","ts":"x","sensor_type":"y"},{"sensor_type":null,"a":1,"a":2}]'),
]


@pytest.fixture(scope="module")
def requests(spark):
    return spark.createDataFrame(BODIES, SCHEMA)


def test_single_defaults(requests):
    out = {r.request_id: r for r in R.document_view(R.single_documents(requests), "request_id", "was_object").collect()}
    assert (out[1].ts, out[1].sensor_type, out[1].was_object) == ("2026-03-01T12:00:00Z", "unknown", True)
    assert (out[2].ts, out[2].sensor_type) == (None, "5")
    assert (out[3].ts, out[3].sensor_type, out[3].was_object) == ("2026-03-01T12:00:00Z", "unknown", False)
    assert out[4].was_object is False


def test_bulk_documents(requests):
    out = R.document_view(R.bulk_documents(requests), "request_id", "pos", "n_fields").collect()
    got = sorted((r.request_id, r.pos, r.n_fields, r.ts, r.sensor_type) for r in out)
    assert got == [
        (5, 0, 1, "2026-03-01T12:00:00Z", "unknown"),
        (5, 3, 0, "2026-03-01T12:00:00Z", "unknown"),
        (10, 0, 3, "x", "s"),
        (10, 1, 2, "2026-03-01T12:00:00.250000Z", None),
    ]


def test_ingest_counts(requests):
    got = {r.request_id: (r.status, r.inserted) for r in R.ingest_counts(requests).collect()}
    assert got == {1: (200, 1), 2: (200, 1), 3: (200, 1), 4: (200, 1), 5: (200, 2), 6: (200, 0),
                   7: (200, 0), 8: (400, 0), 9: (400, 0), 10: (200, 2)}


def test_request_documents_are_stable(requests):
    docs = R.request_documents(requests)
    first = sorted((r.request_id, r.pos, r.shard, r._id) for r in docs.collect())
    again = sorted((r.request_id, r.pos, r.shard, r._id) for r in docs.collect())
    assert first == again and len(first) == 8
    assert len({r[3] for r in first}) == 8


def test_counts_match_stored_documents(spark, sf001):
    from meterworks.plans.requests import ingest_counts, ingest_requests

    inserted = ingest_counts(spark, sf001).groupBy().sum("inserted").first()[0]
    assert R.request_documents(ingest_requests(spark, sf001)).count() == inserted


def test_utc_text_ignores_the_session_zone(spark):
    from meterworks.functions.times import utc_iso_text

    zone = spark.conf.get("spark.sql.session.timeZone")
    instants = ["2026-03-08T02:30:00Z", "2026-11-01T05:30:00Z", "2026-11-01T06:30:00.000250Z"]
    try:
        for session_zone in ("UTC", "America/New_York"):
            spark.conf.set("spark.sql.session.timeZone", session_zone)
            df = spark.createDataFrame([(t,) for t in instants], "t string")
            assert [r[0] for r in df.select(utc_iso_text(df.t.cast("timestamp"))).collect()] == instants
    finally:
        spark.conf.set("spark.sql.session.timeZone", zone)
