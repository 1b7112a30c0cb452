"""Results that depend on calendar time do not depend on the session time zone."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dassflow.functions.timeparts import utc_text
from dassflow.plans import intake, survey
from tests.compare import assert_same_rows

JOBS = [
    (survey, "monthly_severity_counts"),
    (survey, "approx_distinct_countries"),
    (intake, "revision_diffs"),
    (intake, "export_lines_to_table"),
]


@pytest.mark.parametrize("module,name", JOBS)
def test_same_result_in_another_session_zone(spark, small, module, name):
    job = getattr(module, name)
    in_utc = job(spark, small).collect()
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        elsewhere = job(spark, small).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert_same_rows(elsewhere, in_utc)


def test_utc_text_of_the_hours_that_local_time_repeats_or_skips(spark):
    instants = {1_541_313_000: "2018-11-04 06:30:00", 1_520_735_400: "2018-03-11 02:30:00"}
    spark.conf.set("spark.sql.session.timeZone", "America/New_York")
    try:
        rows = spark.createDataFrame([(s,) for s in instants], "s long").select("s", utc_text(F.timestamp_seconds("s")).alias("text")).collect()
    finally:
        spark.conf.set("spark.sql.session.timeZone", "UTC")
    assert {row.s: row.text for row in rows} == instants
