"""Readers and normalisation: brute-force parses, round trips and small made-up uploads."""

from __future__ import annotations

import datetime as dt
import gzip
import io
import json
import os
import struct
import xml.etree.ElementTree as ET
import zipfile

import pytest
from waymark.sources import landing, ride

LANDING_SCHEMA = "path string, modificationTime timestamp, length long, content binary"


def _uploads(spark, items):
    now = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    return spark.createDataFrame([(p, now, len(c), bytearray(c)) for p, c in items], LANDING_SCHEMA)


def _brute_gpx(data: bytes):
    """Track points of a GPX document by a plain ElementTree walk (local names only)."""
    root = ET.fromstring(data)
    out = []
    for el in root.iter():
        if el.tag.rsplit("}", 1)[-1] != "trkpt":
            continue
        rec = {"lat": float(el.get("lat")), "lon": float(el.get("lon")), "ele": None, "time": None, "hr": None}
        for ch in el.iter():
            name = ch.tag.rsplit("}", 1)[-1].rsplit(":", 1)[-1]
            if name == "ele":
                rec["ele"] = float(ch.text)
            elif name == "time" and ch.text:
                rec["time"] = dt.datetime.fromisoformat(ch.text.strip().replace("Z", "+00:00")).replace(tzinfo=None)
            elif name == "hr":
                rec["hr"] = float(ch.text)
        out.append(rec)
    if len(out) < 2 or not any(r["time"] for r in out):
        return []
    return out


def test_unpack_archives(spark):
    # Made-up archives for the test.
    payload = b"<gpx/>"
    zbuf = io.BytesIO()
    with zipfile.ZipFile(zbuf, "w") as z:
        z.writestr("inner.GPX", payload)
    two = io.BytesIO()
    with zipfile.ZipFile(two, "w") as z:
        z.writestr("a.gpx", payload)
        z.writestr("b.gpx", payload)
    named = io.BytesIO()
    with gzip.GzipFile(filename="track.gpx", mode="wb", fileobj=named, mtime=0) as g:
        g.write(payload)
    unnamed = gzip.compress(payload, mtime=0)
    up = _uploads(spark, [
        ("/u/plain.gpx", payload), ("/u/a.zip", zbuf.getvalue()), ("/u/two.zip", two.getvalue()),
        ("/u/bad.zip", b"PK\x03\x04garbage"), ("/u/n.gpx.gz", named.getvalue()), ("/u/u.gpx.gz", unnamed),
        ("/u/empty.gpx", b""),
    ])
    got = {r.file: r for r in landing.unpack_archives(up).collect()}
    assert got["/u/plain.gpx"].status == "ok" and got["/u/plain.gpx"].filetype == "gpx"
    assert got["/u/a.zip"].inner_name == "inner.GPX" and got["/u/a.zip"].filetype == "gpx"
    assert got["/u/a.zip"].content_hash == got["/u/plain.gpx"].content_hash == got["/u/n.gpx.gz"].content_hash
    assert got["/u/two.zip"].status == "members"
    assert got["/u/bad.zip"].status == "bad_archive"
    assert got["/u/n.gpx.gz"].inner_name == "track.gpx"
    assert got["/u/u.gpx.gz"].status == "no_inner_name" and got["/u/u.gpx.gz"].filetype is None
    assert got["/u/empty.gpx"].status == "empty" and got["/u/empty.gpx"].content_hash is None


def test_ride_documents(spark):
    # Made-up ride documents for the test.
    base = {"STARTTIME": "2020/01/02 03:04:05 UTC ", "RECINTSECS": 1, "TAGS": {"Sport": "Bike ", "Year": "2020", "Spike Time": "NA"},
            "OVERRIDES": [{"a": {"value": "1"}}, {"a": {"value": "2"}}, {"b": {"value": "x"}}],
            "SAMPLES": [{"SECS": 0, "HR": 100}, {"SECS": 1.5, "LAT": 1.0, "LON": 2.0}],
            "XDATA": [{"NAME": "H", "VALUES": ["RMSSD", "pNN50"], "UNITS": ["ms"],
                       "SAMPLES": [{"SECS": 1, "VALUES": [5, 6]}, {"SECS": 1, "VALUES": [7, 8]}]}]}
    nosamples = {"STARTTIME": "2020/01/02 03:04:05", "TAGS": {}}
    unknown = dict(base, FOO=1)
    up = _uploads(spark, [("/GoldenCheetah/x/activities/a.json", json.dumps({"RIDE": base}).encode()),
                          ("/GoldenCheetah/x/activities/b.json", json.dumps({"RIDE": nosamples}).encode()),
                          ("/GoldenCheetah/x/activities/c.json", json.dumps({"RIDE": unknown}).encode())])
    pays = landing.payloads(up, "json")
    rows = ride.read_ride_json(pays).collect()
    assert {r.file.rsplit("/", 1)[-1] for r in rows} == {"a.json", "b.json"}
    a = sorted((r for r in rows if r.file.endswith("a.json")), key=lambda r: r.time)
    assert a[1].time.astimezone(dt.timezone.utc) == dt.datetime(2020, 1, 2, 3, 4, 6, 500000, tzinfo=dt.timezone.utc)
    assert a[0].extras == {"STARTTIME": "2020/01/02 03:04:05 UTC", "RECINTSECS": "1", "Sport": "Bike", "Spike Time": None}
    assert len([r for r in rows if r.file.endswith("b.json")]) == 1
    ov = {(r.field, r.value) for r in ride.ride_overrides(pays).collect()}
    assert ov == {("OVRD_a", 2.0), ("OVRD_b", None)}
    xd = {(r.series, r.value) for r in ride.ride_xdata(pays).collect()}
    assert xd == {("RMSSD.ms", 7.0), ("pNN50.NA", 8.0)}
