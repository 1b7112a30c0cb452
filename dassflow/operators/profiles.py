"""Descriptive statistics of scored responses.

Each profile is one aggregation. Where several columns or scales are
profiled at once, rows are expanded with ``inline`` inside the scan stage and
partially aggregated before the shuffle, so the shuffle carries one row per
group per task however skewed the groups are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.functions.timeparts import utc_month, utc_year
from dassflow.operators.reports import Dimension, demographic_dimensions, severity_dimension
from dassflow.operators.scoring import severity_column, severity_position
from dassflow.specs import DecodeSpec, ScoringSpec


def scale_entries(spec: ScoringSpec) -> Column:
    """One ``(scale, score, band, band_position)`` struct per DASS scale."""
    return F.array(*[
        F.struct(
            F.lit(s.name).alias("scale"),
            F.col(s.output).alias("score"),
            F.col(severity_column(s.name)).alias("band"),
            severity_position(spec, s.name).alias("band_position"),
        )
        for s in spec.dass_scales()
    ])


def severity_crosstab(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Rows per combination of the three severity bands, with band positions."""
    scales = [s.name for s in spec.dass_scales()]
    labels = [severity_column(s) for s in scales]
    counts = scored.select(*labels).dropna().groupBy(*labels).agg(F.count(F.lit(1)).alias("n"))
    return counts.select(*labels, *[severity_dimension(spec, s).position().alias(f"{s}_position") for s in scales], "n")


def monthly_severity_counts(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Rows per UTC submission month, scale and band."""
    return (
        scored.select(utc_month(F.col("submitted_at")).alias("month"), F.inline(scale_entries(spec)))
        .where(F.col("band").isNotNull())
        .groupBy("month", "scale", "band", "band_position")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def band_counts(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Rows per scale and band."""
    return (
        scored.select(F.inline(scale_entries(spec)))
        .where(F.col("band").isNotNull())
        .groupBy("scale", "band", "band_position")
        .agg(F.count(F.lit(1)).alias("n"))
    )


def severity_by_demographic(decoded_with_age: DataFrame, spec: ScoringSpec, decode: DecodeSpec) -> DataFrame:
    """Share of each band within every demographic category, per scale.

    Rows are counted per category and combination of the three bands; only
    these counts are expanded into scales and added up to totals.
    """
    cats = F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.column).cast("string").alias("category"))
        for d in demographic_dimensions(spec, decode)
    ])
    scales = [s.name for s in spec.dass_scales()]
    labels = [severity_column(s) for s in scales]
    counts = decoded_with_age.select(F.inline(cats), *labels).groupBy("dimension", "category", *labels).agg(F.count(F.lit(1)).alias("n"))
    bands = F.array(*[
        F.struct(F.lit(s).alias("scale"), F.col(severity_column(s)).alias("band"), severity_dimension(spec, s).position().alias("band_position"))
        for s in scales
    ])
    agg = (
        counts.select("dimension", "category", "n", F.inline(bands))
        .where(F.col("band").isNotNull())
        .groupBy("dimension", "category", "scale", "band", "band_position")
        .agg(F.sum("n").alias("n"))
    )
    w = Window.partitionBy("dimension", "category", "scale")
    return agg.withColumn("share", F.col("n") / F.sum("n").over(w))


def demographic_effect_sizes(decoded_with_age: DataFrame, spec: ScoringSpec, decode: DecodeSpec) -> DataFrame:
    """Share of each distress score's variance that lies between the categories of every demographic variable.

    Also names the categories with the highest and lowest mean; ties go to the
    earlier report position. Rows without the label or the score are left out.
    Exact sums per category are aggregated first, with all scores in one row.
    """
    dims = [Dimension(d.name, d.column, d.positions) for d in demographic_dimensions(spec, decode, education_null_first=False)]
    cats = F.array(*[
        F.struct(F.lit(d.name).alias("dimension"), F.col(d.column).cast("string").alias("category"), d.position().alias("position"))
        for d in dims
    ])
    scores = spec.score_columns()
    sums = (
        decoded_with_age.select(F.inline(cats), *scores)
        .where(F.col("category").isNotNull())
        .groupBy("dimension", "category", "position")
        .agg(*[f(c).alias(f"{name}_{c}") for c in scores for name, f in
               {"n": F.count, "s": F.sum, "q": lambda c: F.sum(F.col(c).cast("long") * F.col(c))}.items()])
    )
    per_score = F.array(*[F.struct(F.lit(c).alias("score"), *[F.col(f"{x}_{c}").alias(x) for x in "nsq"]) for c in scores])
    groups = sums.select("dimension", "category", "position", F.inline(per_score)).where("n > 0")
    pair = Window.partitionBy("dimension", "score")
    groups = groups.withColumns({"mean": F.col("s") / F.col("n"), "overall": F.sum("s").over(pair) / F.sum("n").over(pair)})
    number = lambda c: F.sum(c).cast("decimal(19,0)")
    spread = (number("n") * number("q") - number("s") * number("s")).cast("double") / F.sum("n")  # zero exactly if all scores agree
    place = F.coalesce("position", F.lit(2**31 - 1))
    found = groups.groupBy("dimension", "score").agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).cast("int").alias("n_groups"),
        F.try_divide(F.sum(F.col("n") * (F.col("mean") - F.col("overall")) ** 2), spread).alias("eta_squared"),
        F.max(F.struct("mean", (-place).alias("place"), "category")).alias("highest"),
        F.min(F.struct("mean", place.alias("place"), "category")).alias("lowest"),
    )
    grid = decoded_with_age.sparkSession.createDataFrame([(d.name, c) for d in dims for c in scores], "dimension string, score string")
    return grid.join(found, ["dimension", "score"], "left").select(
        "dimension", "score", F.coalesce("n", F.lit(0)).alias("n"), F.coalesce("n_groups", F.lit(0)).alias("n_groups"),
        F.when(F.col("eta_squared") > 1, 1.0).otherwise(F.col("eta_squared")).alias("eta_squared"),
        F.col("highest.category").alias("highest_category"), F.col("highest.mean").alias("highest_mean"),
        F.col("lowest.category").alias("lowest_category"), F.col("lowest.mean").alias("lowest_mean"),
    )


def trait_histograms(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Rows per trait and value (NULL is a value)."""
    entries = F.array(*[
        F.struct(F.lit(c).alias("trait"), F.col(c).alias("value")) for c in spec.trait_columns()
    ])
    return scored.select(F.inline(entries)).groupBy("trait", "value").agg(F.count(F.lit(1)).alias("n"))


def group_means(df: DataFrame, keys: list[Column | str], columns: list[str]) -> DataFrame:
    """``n`` rows and ``avg_<c>`` per group (NULL keys form groups)."""
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), *[F.avg(c).alias(f"avg_{c}") for c in columns])


def scores_by_country(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Counts and mean scores per stored country code, ranked by respondents.

    The rank is a window over the aggregated groups, one row per distinct
    stored code, never over respondent rows.
    """
    agg = group_means(scored, ["country"], spec.score_columns())
    w = Window.orderBy(F.col("n").desc(), F.col("country").asc_nulls_last())
    return agg.select(
        "country", "n", F.row_number().over(w).cast("int").alias("rank"),
        *[f"avg_{c}" for c in spec.score_columns()],
    )


def top_countries(responses: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` most frequent non-NULL stored country codes (a top-k report)."""
    counts = responses.where(F.col("country").isNotNull()).groupBy("country").agg(F.count(F.lit(1)).alias("n"))
    top = counts.orderBy(F.col("n").desc(), F.col("country").asc()).limit(k)
    w = Window.orderBy(F.col("n").desc(), F.col("country").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "country", "n")


def trait_score_correlation(scored: DataFrame, spec: ScoringSpec) -> DataFrame:
    """Pearson r of every trait with every scale score, in one aggregation.

    Built from ``regr_count``/``regr_sxx``/``regr_syy``/``regr_sxy``, which
    skip pairs with a NULL; zero variance gives NULL instead of an error.
    """
    pairs = [(t, s) for t in spec.trait_columns() for s in spec.score_columns()]
    aggs = []
    for i, (t, s) in enumerate(pairs):
        y, x = F.col(s).cast("double"), F.col(t)
        aggs += [
            F.regr_count(y, x).alias(f"n{i}"),
            F.regr_sxx(y, x).alias(f"sxx{i}"),
            F.regr_syy(y, x).alias(f"syy{i}"),
            F.regr_sxy(y, x).alias(f"sxy{i}"),
        ]
    one = scored.agg(*aggs)
    rows = []
    for i, (t, s) in enumerate(pairs):
        denom = F.sqrt(F.col(f"sxx{i}") * F.col(f"syy{i}"))
        r = F.when(
            (F.col(f"n{i}") >= 2) & (F.col(f"sxx{i}") > 0) & (F.col(f"syy{i}") > 0),
            F.least(F.lit(1.0), F.greatest(F.lit(-1.0), F.try_divide(F.col(f"sxy{i}"), denom))),
        )
        rows.append(F.struct(F.lit(t).alias("trait"), F.lit(s).alias("score"), F.col(f"n{i}").cast("bigint").alias("n"), r.alias("r")))
    return one.select(F.inline(F.array(*rows)))


def score_percentile_norms(scored: DataFrame, spec: ScoringSpec, max_score: int = 42) -> DataFrame:
    """Count, cumulative count and percentile rank for every score 0..max of each scale.

    Aggregates first; the grid of possible scores (scales x 43 values) is
    joined to that bounded aggregate, and the running sum is a window over
    those 43 rows per scale.
    """
    spark = scored.sparkSession
    entries = F.array(*[F.struct(F.lit(s.name).alias("scale"), F.col(s.output).alias("score")) for s in spec.dass_scales()])
    counts = (
        scored.select(F.inline(entries))
        .where(F.col("score").isNotNull())
        .groupBy("scale", "score")
        .agg(F.count(F.lit(1)).alias("n"))
    )
    scales = spark.createDataFrame([(s.name,) for s in spec.dass_scales()], "scale string")
    grid = scales.select("scale", F.explode(F.sequence(F.lit(0), F.lit(max_score))).alias("score"))
    # Scores are bounded by the scale length, so the aggregate is tiny.
    filled = grid.join(F.broadcast(counts), ["scale", "score"], "left").select(
        "scale", "score", F.coalesce(F.col("n"), F.lit(0)).alias("n")
    )
    running = Window.partitionBy("scale").orderBy("score").rowsBetween(Window.unboundedPreceding, 0)
    whole = Window.partitionBy("scale")
    total = F.sum("n").over(whole)
    return filled.select(
        "scale", "score", "n",
        F.sum("n").over(running).alias("cum_n"),
        F.when(total > 0, F.lit(100.0) * F.sum("n").over(running) / total).alias("percentile"),
    )


def approx_score_quantiles(scored: DataFrame, spec: ScoringSpec, qs=(0.1, 0.25, 0.5, 0.75, 0.9), accuracy: int = 10_000) -> DataFrame:
    """Approximate quantiles of each scale score (rank error at most 1/accuracy)."""
    aggs = [F.percentile_approx(s.output, list(qs), accuracy).alias(s.name) for s in spec.dass_scales()]
    one = scored.agg(*aggs)
    rows = []
    for s in spec.dass_scales():
        for i, q in enumerate(qs):
            rows.append(F.struct(F.lit(s.name).alias("scale"), F.lit(q).alias("q"), F.col(s.name)[i].cast("int").alias("value")))
    return one.select(F.inline(F.array(*rows)))


def approx_distinct_countries(responses: DataFrame, lg_k: int = 14) -> DataFrame:
    """Distinct stored country codes per UTC submission year and overall.

    Each group keeps an HLL sketch, which holds exact coupon lists while the
    count is small; a rollup adds the overall row (year NULL) in the same pass.
    """
    sketches = (
        responses.rollup(utc_year(F.col("submitted_at")).alias("year"))
        .agg(F.hll_sketch_agg("country", lg_k).alias("sketch"))
    )
    return sketches.select(
        F.col("year").cast("int").alias("year"),
        F.hll_sketch_estimate("sketch").cast("bigint").alias("n_countries"),
    )


def stress_baseline(scored: DataFrame, column: str = "stress_score") -> DataFrame:
    """Rows, mean and sample standard deviation of a score."""
    return scored.agg(
        F.count(column).alias("n"),
        F.avg(column).alias("mean"),
        F.stddev_samp(column).alias("rmse"),
    )
