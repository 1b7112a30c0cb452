"""Studies over the current submissions: norms by date, level shifts, releases, adjusted means."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dassflow.operators import norms, shifts
from dassflow.operators.adjusted import adjusted_means
from dassflow.operators.majors import top_majors
from dassflow.operators.release import release_counts as counts_to_release
from dassflow.operators.reports import demographic_dimensions
from dassflow.operators.takers import repeat_takers as find_repeat_takers
from dassflow.operators.versions import latest_of_each
from dassflow.plans import survey
from dassflow.runtime import fresh_path
from dassflow.sources import tables
from dassflow.specs import ScoringSpec


def current_scores(spark: SparkSession, base: str) -> tuple[DataFrame, ScoringSpec]:
    """The latest version of every submission, scored, with only what the studies need.

    It is written once, as the studies read it several times.
    """
    rows, scoring, _ = survey.scored(spark, base)
    wanted = ["response_id", "loaded_at", "submitted_at", "country", *scoring.score_columns(), "depression_severity"]
    path = fresh_path(spark, "current-scores")
    latest_of_each(rows.select(*wanted)).write.parquet(path)
    return spark.read.parquet(path), scoring


def percentile_at_submission(spark: SparkSession, base: str) -> DataFrame:
    """Every submission's percentiles among the submissions of the year before it."""
    return norms.percentiles_at_submission(*current_scores(spark, base))


def repeat_takers(spark: SparkSession, base: str) -> DataFrame:
    """Pairs of submissions that look like one person taking the survey again."""
    return find_repeat_takers(tables.responses(spark, base))


def country_level_shifts(spark: SparkSession, base: str) -> DataFrame:
    """Rolling 90-day means of every country's scores, with the days on which they shift."""
    rows, scoring = current_scores(spark, base)
    return shifts.level_shifts(norms.scores_by_scale(rows, scoring, "country"), "country")


def release_counts(spark: SparkSession, base: str) -> DataFrame:
    """Depression severity by country with all totals, small counts hidden so that they can't be worked out."""
    rows, _ = current_scores(spark, base)
    return counts_to_release(rows, "country", "depression_severity").withColumnRenamed("all_groups", "all_countries")


def adjusted_group_means(spark: SparkSession, base: str) -> DataFrame:
    """Mean scores of every demographic group, as they are and with the other groupings held equal."""
    rows, scoring, decode = survey.decoded(spark, base, age=True)
    dimensions = {d.name: d.column for d in demographic_dimensions(scoring, decode)}
    return adjusted_means(rows, dimensions, [s.output for s in scoring.dass_scales()])


def top_majors_by_country(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent fields of study in every country, with the error of their counts."""
    return top_majors(tables.responses(spark, base)).select("country", F.col("rank").cast("int"), "major_key", "approx_n", "max_error")
