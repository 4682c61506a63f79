"""How uploads are dealt to tasks, and how often a ride document is read."""

from __future__ import annotations

import datetime as dt

from waymark.plans import sources
from waymark.session import prepare
from waymark.sources import ride


def test_many_small_uploads_are_dealt_to_several_tasks(spark):
    at = dt.datetime(2024, 1, 1, tzinfo=dt.timezone.utc)
    # Made-up uploads; their content is not parsed here.
    rows = [(f"/a/{i}.gpx", at, 6, b"<gpx/>") for i in range(450)]
    uploads = prepare(spark).createDataFrame(rows, "path string, modificationTime timestamp, length long, content binary").coalesce(1)
    payloads = sources.unpacked_once(uploads)
    assert payloads.count() == 450 and len(payloads.inputFiles()) >= 4


def test_a_ride_is_read_before_its_samples_become_rows(spark):
    payloads = spark.createDataFrame([], "file string, payload binary")
    spark.conf.set("spark.sql.optimizer.excludedRules", "org.apache.spark.sql.catalyst.optimizer.ConvertToLocalRelation,org.apache.spark.sql.catalyst.optimizer.PropagateEmptyRelation")
    try:
        plan = ride.ride_samples(payloads)._jdf.queryExecution().optimizedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.optimizer.excludedRules")
    above, explode, below = plan.partition("Generate posexplode")
    assert explode and "json" not in above.lower() and "json" in below.lower()
