"""The monthly stream counts every row, however the files of a night arrive."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from dassflow.functions.timeparts import utc_month_close
from dassflow.operators.scoring import score_respondents
from dassflow.operators.versions import current_responses
from dassflow.sources import tables
from dassflow.streaming import jobs


def test_one_night_in_several_files_is_counted_whole(spark, small, tmp_path):
    rows = tables.responses(spark, small).where("submitted_at < '2018-01-01'")
    night, end = F.timestamp_seconds(F.lit(1_512_093_600)), F.timestamp_seconds(F.lit(1_600_000_000))  # made-up load times
    landing = f"{tmp_path}/landing"
    rows.withColumn("loaded_at", night).repartition(5).write.parquet(landing)
    rows.limit(1).withColumns({"loaded_at": end, "submitted_at": end}).write.mode("append").parquet(landing)
    assert sum(name.endswith(".parquet") for name in os.listdir(landing)) == 6
    scoring, _ = tables.specs(spark, small)
    stream = jobs.read_landing(spark, landing, rows.schema, files_per_batch=1)
    jobs.run_all(jobs.monthly_band_counts_stream(stream, scoring, f"{tmp_path}/months", f"{tmp_path}/late", f"{tmp_path}/state"))
    late = rows.where(night > utc_month_close(F.col("submitted_at"), jobs.MONTH_GRACE_DAYS)).count()
    assert late > 0
    assert jobs.read_latest(spark, f"{tmp_path}/late").first().late_rows == late
    on_time = score_respondents(rows.where(night <= utc_month_close(F.col("submitted_at"), jobs.MONTH_GRACE_DAYS)), scoring)
    counted = jobs.read_latest(spark, f"{tmp_path}/months").where("scale = 'stress'").agg(F.sum("n")).first()[0]
    assert counted == on_time.where("stress_score is not null").count() > 0


def test_current_copy_after_a_restart_equals_the_batch_job(spark, odd, tmp_path):
    rows = tables.responses(spark, odd)
    for night in range(2):  # copies of one version arrive on both nights
        rows.where(F.pmod(F.hash("Q1A", "Q2A"), F.lit(3)) != night).repartition(3).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = jobs.read_landing(spark, f"{tmp_path}/landing", rows.schema, files_per_batch=2)
        jobs.run_all(jobs.current_responses_stream(stream, f"{tmp_path}/sink", f"{tmp_path}/state"))
    landed = spark.read.parquet(f"{tmp_path}/landing")
    found, expected = jobs.read_current(spark, f"{tmp_path}/sink"), current_responses(landed)
    assert found.count() == expected.count() > 0
    assert found.exceptAll(expected).isEmpty()
