"""Rolling levels of a score per group, and the days on which they shift.

Submissions are reduced to daily counts, sums and sums of squares, and window
frames over calendar days add these up. So a window holds one row for each day
of a group, however many submissions there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

PERIOD_DAYS, LEAST_SCORES, LEAST_SHIFT = 90, 30, 3.0


def level_shifts(scores: DataFrame, group: str, days: int = PERIOD_DAYS) -> DataFrame:
    """Compare the ``days`` before each day with the ``days`` from it on.

    ``scores`` has ``group``, ``scale``, ``day`` and a whole-number ``score``.
    ``shift`` is the difference of the two means in standard errors. A day is a
    shift if it is large and none nearby in either direction is larger.
    """
    score = F.col("score").cast("long")
    daily = scores.where(F.col(group).isNotNull() & F.col("day").isNotNull() & F.col("score").isNotNull()).groupBy(group, "scale", "day").agg(
        F.count(F.lit(1)).alias("n"), F.sum(score).alias("total"), F.sum(score * score).alias("squares")
    )
    by_day = Window.partitionBy(group, "scale").orderBy(F.unix_date("day"))
    frames = {"before": by_day.rangeBetween(-days, -1), "after": by_day.rangeBetween(0, days - 1)}
    sums = {f"{name}_{side}": F.sum(name).over(frame) for side, frame in frames.items() for name in ("n", "total", "squares")}
    rolled = daily.select(group, "scale", "day", *(column.alias(name) for name, column in sums.items())).fillna(0, ["n_before", "n_after"])

    def mean(side: str) -> Column:
        return F.try_divide(F.col(f"total_{side}"), F.col(f"n_{side}"))

    def error(side: str) -> Column:
        """The squared standard error of the mean, from exact whole numbers."""
        n, total, squares = (F.col(f"{name}_{side}").cast("decimal(38,0)") for name in ("n", "total", "squares"))
        return (n * squares - total * total).cast("double") / (F.col(f"n_{side}").cast("double") ** 2 * (F.col(f"n_{side}") - 1))

    enough = (F.col("n_before") >= LEAST_SCORES) & (F.col("n_after") >= LEAST_SCORES)
    shift = F.when(enough, F.round(F.try_divide(mean("after") - mean("before"), F.sqrt(error("before") + error("after"))), 6))
    compared = rolled.select(group, "scale", "day", "n_before", mean("before").alias("mean_before"), "n_after", mean("after").alias("mean_after"), shift.alias("shift"))
    largest = F.max(F.abs("shift")).over(by_day.rangeBetween(-days, days))
    is_shift = (F.abs("shift") >= LEAST_SHIFT) & (F.abs("shift") >= largest)
    return compared.withColumn("is_shift", F.coalesce(is_shift, F.lit(False)))
