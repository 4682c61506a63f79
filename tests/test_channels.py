"""Sensor channels of all upload formats, and the tables made of them, on uploads made up for the test."""

from __future__ import annotations

import datetime as dt
import json

import pytest

from waymark.plans import ingest, sources

AT = dt.datetime(2025, 6, 1, 12, tzinfo=dt.timezone.utc)
POINT = (
    '<trkpt lat="40.5" lon="22.5"><ele>150</ele>{time}<extensions><power>210</power>'
    "<x:TrackPointExtension><x:atemp>8</x:atemp><x:hr>130</x:hr><x:cad>n/a</x:cad></x:TrackPointExtension></extensions></trkpt>"
)
TIMES = ["<time>2025-06-01T10:00:0%dZ</time>" % i for i in (0, 1, 1)]


def gpx(times) -> str:
    points = "".join(POINT.format(time=t) for t in times)
    return f'<gpx xmlns:x="http://tracks.invalid/x"><trk><trkseg>{points}</trkseg></trk></gpx>'


def ride(side: str, own: str) -> str:
    samples = [{"SECS": 0, "KM": 0.5, "HR": 120, "CAD": None, own: 4, "LAT": 40.5, "LON": 22.5}]
    series = {"NAME": "HRV", "VALUES": [side], "UNITS": ["ms"], "SAMPLES": [{"SECS": s, "VALUES": [31.5]} for s in (0, 7)]}
    return json.dumps({"RIDE": {"STARTTIME": "2025/06/01 10:00:00 UTC ", "SAMPLES": samples, "XDATA": [series]}})


def uploads(spark, texts: dict[str, str]):
    rows = [(path, AT, len(t), bytearray(t.encode())) for path, t in texts.items()]
    return spark.createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary")


RIDE_PATH = "/s/GoldenCheetah/ann/activities/a.json"


def test_every_channel_is_kept_under_its_stored_name(spark):
    given = uploads(spark, {"/s/GISdata/a.gpx": gpx(TIMES), "/s/GISdata/b.gpx": gpx([*TIMES, ""]), RIDE_PATH: ride("RMSSD", "distance")})
    rows = sources.channel_rows(given).orderBy("file", "time").collect()
    assert [r.file[-6:] for r in rows] == ["/a.gpx"] * 3 + ["a.json"] * 2  # a file with an untimed point gives no rows
    assert rows[0].channels == {"ALT": 150.0, "power": 210.0, "TEMP": 8.0, "HR": 130.0}
    assert rows[3].channels == {"KM": 0.5, "HR": 120.0, "Distance_2": 4.0, "RMSSD": 31.5}
    assert rows[4].channels == {"RMSSD": 31.5} and rows[4].X_LON is None

    stored = spark.createDataFrame([(7,)], "fid long")
    files, samples = ingest.split_batch(sources.channel_rows(given), given, stored, AT)
    assert [(r.fid > 7, r.records, r.samples, r.locations) for r in files.orderBy("file").collect()] == [(True, 3, 2, 3), (True, 2, 2, 1)]
    assert samples.count() == 4 and samples.join(files, "fid", "left_anti").count() == 0


def test_a_channel_beside_its_alias_is_an_error(spark):
    with pytest.raises(Exception, match="alias"):
        sources.channel_rows(uploads(spark, {RIDE_PATH: ride("RMSSD", "RMSSD")})).collect()
