"""Scores per field of study, grouped by a normalised form of the free-text major."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dassflow.functions.text import normalised_key


def scores_by_major(scored: DataFrame, score_columns: list[str]) -> DataFrame:
    """Rows and mean scores per normalised major; NULL or empty keys are left out.

    Rows are first reduced to one partial aggregate per stored spelling (sums
    and counts, combined map-side), so the Python normaliser only sees the
    distinct spellings; the partials are then merged per normalised key.
    """
    per_spelling = (
        scored.where(F.col("major").isNotNull())
        .groupBy("major")
        .agg(
            F.count(F.lit(1)).alias("n"),
            *[F.sum(c).alias(f"sum_{c}") for c in score_columns],
            *[F.count(c).alias(f"cnt_{c}") for c in score_columns],
        )
    )
    keyed = per_spelling.withColumn("major_key", normalised_key(F.col("major"))).where(
        F.col("major_key").isNotNull() & (F.col("major_key") != "")
    )
    merged = keyed.groupBy("major_key").agg(
        F.sum("n").alias("n"),
        *[F.sum(f"sum_{c}").alias(f"sum_{c}") for c in score_columns],
        *[F.sum(f"cnt_{c}").alias(f"cnt_{c}") for c in score_columns],
    )
    return merged.select(
        "major_key",
        F.col("n").cast("bigint").alias("n"),
        *[F.try_divide(F.col(f"sum_{c}").cast("double"), F.col(f"cnt_{c}")).alias(f"avg_{c}") for c in score_columns],
    )


# Fields that one country's summary keeps apart; a power of two. The summary's
# error is at most 3.5 rows for so many.
SUMMARY_SIZE = 4_096


def top_majors(responses: DataFrame, group: str = "country", k: int = 10, size: int = SUMMARY_SIZE) -> DataFrame:
    """The ``k`` most frequent normalised majors of each ``group``, from mergeable frequent-items summaries.

    ``approx_n`` is off by at most ``max_error``. Small groups, in which that is
    0, are exact. Tasks summarise their own rows, and only summaries are shuffled.
    """
    keyed = responses.where(F.col("major").isNotNull()).select(group, normalised_key(F.col("major")).alias("major_key")).where("major_key != ''")
    listed = keyed.groupBy(group).agg(F.expr(f"approx_top_k(major_key, {k}, {size})").alias("found"), F.count(F.lit(1)).alias("n"))
    error = F.floor(F.col("n") * 3.5 / size)
    placed = listed.select(group, error.alias("max_error"), F.posexplode("found").alias("place", "entry"))
    return placed.select(group, (F.col("place") + 1).alias("rank"), F.col("entry.item").alias("major_key"), F.col("entry.count").alias("approx_n"), "max_error")
