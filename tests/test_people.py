"""Timelines, fitness, outings, cleanup groups and layer freshness against their DuckDB statements."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from tests.oracle import assert_same
from waymark.operators import people
from waymark.plans import duplicates
from waymark.plans import people as jobs


@pytest.mark.parametrize(
    "job,sql",
    [
        (jobs.personal_timeline, jobs.PERSONAL_TIMELINE_SQL),
        (jobs.locate_samples, jobs.LOCATE_SAMPLES_SQL),
        (jobs.fitness_trend, jobs.FITNESS_TREND_SQL),
        (jobs.group_outings, jobs.GROUP_OUTINGS_SQL),
        (duplicates.source_cleanup_plan, duplicates.SOURCE_CLEANUP_PLAN_SQL),
    ],
)
@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_jobs_match_sql(spark, data_root, scale, job, sql):
    root = os.path.join(data_root, scale)
    assert_same(job(spark, root), root, sql, digits=4)


def test_a_sample_before_midnight_lasts_into_the_next_day(spark):
    at = lambda s: dt.datetime.fromisoformat(f"2024-01-{s}+00:00")
    times = ["01T23:58:00", "01T23:59:30", "02T00:00:30", "02T00:00:50", "04T10:00:00"]
    beats = spark.createDataFrame([(None, at(t), 125.0) for t in times], "person string, time timestamp, HR double")
    loads = people.daily_load(beats, at("31T00:00:00"))
    assert {r.day.day: round(r.minutes * 60) for r in loads.collect()} == {1: 60, 2: 20, 4: 0}
    days = people.fitness(loads).orderBy("day").collect()
    assert [r.day.day for r in days] == [1, 2, 3, 4] and days[0].form == 0 and days[1].form < 0
    assert people.fitness(loads.limit(0)).count() == 0
