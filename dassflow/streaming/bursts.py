"""Bursts of submissions per country, reported once each as they end.

A burst is a run of submissions less than an hour apart. Submissions are loaded
in nightly batches, up to ``LATE_DAYS`` after they were made, so a burst may
still grow for that long. The load time that a batch has reached is the
watermark: no submission that counts can be older than ``LATE_DAYS`` before it,
and a burst that ended an hour before that is final.

What a later batch needs lies in tables under the stream's folder: the bursts
that are still open, as intervals, and the ids that were counted. Each batch
writes its own folders and reads only those of earlier ones, so a batch that runs
again after a stop replaces its own output and changes nothing else.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dassflow.runtime import path_exists
from dassflow.streaming.jobs import read_latest

LATE_DAYS = 30
HOUR = 3_600_000_000  # microseconds, in which times are compared, so that no time zone matters
LATE = LATE_DAYS * 24 * HOUR

BURST = "country string, started_at timestamp, ended_at timestamp, n bigint"
COUNTED = "response_id bigint, submitted_at timestamp"


def merged(intervals: DataFrame) -> DataFrame:
    """Join the intervals (country, started_at, ended_at, n) that lie less than an hour apart."""
    by_start = Window.partitionBy("country").orderBy("started_at", "ended_at")
    before = F.max("ended_at").over(by_start.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.unix_micros("started_at") - F.unix_micros(before) >= HOUR, F.lit(True)).cast("int")
    numbered = intervals.withColumn("begins", begins).withColumn("burst", F.sum("begins").over(by_start))
    return numbered.groupBy("country", "burst").agg(
        F.min("started_at").alias("started_at"), F.max("ended_at").alias("ended_at"), F.sum("n").alias("n")
    ).drop("burst")


def earlier(spark: SparkSession, folder: str, batch_id: int, schema: str) -> DataFrame:
    """The rows that batches before ``batch_id`` have written under ``folder``."""
    if not path_exists(spark, folder):
        return spark.createDataFrame([], f"{schema}, batch int")
    return spark.read.schema(f"{schema}, batch int").parquet(folder).where(F.col("batch") < batch_id)


def bursts_stream(stream: DataFrame, folder: str, checkpoint: str) -> StreamingQuery:
    """Follow ``stream`` (responses in load order); finished bursts go to ``folder``, see ``read_bursts``.

    A submission counts once, by its first loaded row. Those loaded later than
    ``LATE_DAYS`` after they were made are set aside, see ``read_late``.
    """

    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        save = lambda rows, name: rows.write.mode("overwrite").parquet(f"{folder}/{name}/batch={batch_id}")
        first = batch.groupBy("response_id").agg(F.min_by(F.struct("country", "submitted_at"), "loaded_at").alias("row"), F.min("loaded_at").alias("loaded_at"))
        first = first.select("response_id", "row.*", "loaded_at").persist()
        reached = first.agg(F.max(F.unix_micros("loaded_at"))).first()[0] or 0
        late = F.unix_micros("loaded_at") - F.unix_micros("submitted_at") > LATE
        save(first.where(late).select("response_id", "submitted_at"), "late")
        on_time = first.where(~late)
        since = on_time.agg(F.min(F.unix_micros("submitted_at"))).first()[0] or 0
        known = earlier(spark, f"{folder}/counted", batch_id, COUNTED).where(F.col("submitted_at") >= F.timestamp_micros(F.lit(since))).select("response_id")
        save(on_time.join(known, "response_id", "left_anti").select("response_id", "submitted_at", "country"), "counted")
        new = spark.read.parquet(f"{folder}/counted/batch={batch_id}").where("country is not null")
        # Submissions of one clock hour always belong together, so a busy country is a row for each hour.
        hours = new.groupBy("country", F.floor(F.unix_micros("submitted_at") / HOUR)).agg(
            F.min("submitted_at").alias("started_at"), F.max("submitted_at").alias("ended_at"), F.count(F.lit(1)).alias("n")
        ).select("country", "started_at", "ended_at", "n")
        still_open = earlier(spark, f"{folder}/open", batch_id, BURST).where(F.col("batch") == batch_id - 1).drop("batch")
        save(merged(hours.union(still_open)).withColumn("final", F.unix_micros("ended_at") + HOUR <= reached - LATE), "merged")
        found = spark.read.parquet(f"{folder}/merged/batch={batch_id}")
        save(found.where("final and n > 1").drop("final"), "bursts")
        save(found.where("not final").drop("final"), "open")
        first.unpersist()

    return stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write).trigger(availableNow=True).start()


def read_bursts(spark: SparkSession, folder: str, all_arrived: bool = False) -> DataFrame:
    """The finished bursts of at least two submissions; with ``all_arrived`` also those that only more data could extend."""
    finished = spark.read.schema(f"{BURST}, batch int").parquet(f"{folder}/bursts").drop("batch")
    if not all_arrived:
        return finished
    return finished.union(read_latest(spark, f"{folder}/open").where("n > 1"))


def read_late(spark: SparkSession, folder: str) -> DataFrame:
    """Submissions that came too late to count; later copies of counted ones aren't among them."""
    late, counted = (spark.read.schema(f"{COUNTED}, batch int").parquet(f"{folder}/{name}") for name in ("late", "counted"))
    return late.select("response_id", "submitted_at").distinct().join(counted.select("response_id"), "response_id", "left_anti")
