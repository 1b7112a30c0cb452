"""Dated norms: where a score stood among the submissions of the year before it.

Scores are counted by day first. The counts of each score are summed over a
range of days, which gives one norm table for every day with a submission, and
each submission takes the newest table from before its own day. All windows run
over daily counts, never over submissions, so a busy day or country costs
nothing extra.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dassflow.functions.timeparts import utc_wall_clock
from dassflow.operators.scoring import score_domain
from dassflow.runtime import small_side
from dassflow.specs import ScoringSpec

NORM_DAYS = 365


def newest_before(days: DataFrame, dates: DataFrame) -> DataFrame:
    """For each ``day`` the newest ``date`` strictly before it (NULL if there is none).

    Both are one-column tables of calendar days, so there are at most a few ten thousand.
    """
    marked = days.toDF("day").withColumn("date", F.lit(None).cast("date")).union(dates.toDF("day").withColumn("date", F.col("day")))
    earlier = Window.orderBy(F.unix_date("day")).rangeBetween(Window.unboundedPreceding, -1)
    one_each = marked.where("day is not null").groupBy("day").agg(F.max("date").alias("date"))
    return one_each.select("day", F.max("date").over(earlier).alias("date"))


def scores_by_scale(scored: DataFrame, spec: ScoringSpec, *keep: str) -> DataFrame:
    """One row per submission and scale: the kept columns, ``day, scale, score``."""
    scales = F.array(*(F.struct(F.lit(s.name).alias("scale"), F.col(s.output).alias("score")) for s in spec.dass_scales()))
    day = F.to_date(utc_wall_clock(F.col("submitted_at")))
    return scored.select(*keep, day.alias("day"), F.inline(scales))


def norm_tables(scores: DataFrame, spec: ScoringSpec, days: int = NORM_DAYS) -> DataFrame:
    """For every day with a submission and each scale, the scores of the ``days`` days that end with it.

    Columns: ``date, scale, norm_n`` and ``upto``, the number of scores that are
    at most the lowest possible score, the next, and so on.
    """
    domains = [(s.name, *score_domain(spec, s.name)) for s in spec.dass_scales()]
    possible = F.array(*(F.struct(F.lit(name).alias("scale"), F.sequence(F.lit(low), F.lit(high)).alias("scores")) for name, low, high in domains))
    daily = scores.groupBy("day", "scale", "score").agg(F.count(F.lit(1)).alias("n")).where("day is not null")
    grid = daily.select("day").distinct().select("day", F.inline(possible)).select("day", "scale", F.explode("scores").alias("score"))
    period = Window.partitionBy("scale", "score").orderBy(F.unix_date("day")).rangeBetween(1 - days, 0)
    rolled = grid.join(daily, ["day", "scale", "score"], "left").withColumn("n", F.coalesce(F.sum("n").over(period), F.lit(0)))
    upto = Window.partitionBy("day", "scale").orderBy("score")
    summed = rolled.withColumn("upto", F.sum("n").over(upto)).groupBy(F.col("day").alias("date"), "scale")
    return summed.agg(F.max("upto").alias("norm_n"), F.array_sort(F.collect_list("upto")).alias("upto"))


def percentiles_at_submission(scored: DataFrame, spec: ScoringSpec, days: int = NORM_DAYS) -> DataFrame:
    """Each submission's score and percentile on every scale, by the newest norms from before its day."""
    scores = scores_by_scale(scored, spec, "response_id")
    norms = norm_tables(scores, spec, days)
    seen = scores.select("day").distinct()
    dated = newest_before(seen, norms.select("date").distinct()).withColumnRenamed("date", "norm_date")
    known = norms.join(dated, norms.date == dated.norm_date).select("day", "scale", "norm_date", "norm_n", "upto")
    lowest = F.create_map(*(F.lit(x) for s in spec.dass_scales() for x in (s.name, score_domain(spec, s.name)[0])))
    at_most = F.get("upto", F.col("score") - F.element_at(lowest, F.col("scale")))
    return scores.join(small_side(known), ["day", "scale"], "left").select(
        "response_id", "scale", "score", "norm_date",
        F.coalesce("norm_n", F.lit(0).cast("long")).alias("norm_n"),
        F.when(F.col("norm_n") > 0, 100.0 * at_most / F.col("norm_n")).alias("percentile"),
    )
