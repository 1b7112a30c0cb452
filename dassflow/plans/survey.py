"""Scoring, decoding and report jobs over the working copy of responses."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dassflow.operators import items, profiles, reports
from dassflow.operators.decoding import decode_demographics as decode_rows
from dassflow.operators.decoding import with_age_group
from dassflow.operators.scoring import score_respondents as score_rows
from dassflow.operators.speccheck import checked_specs
from dassflow.runtime import fresh_path
from dassflow.sources import tables
from dassflow.sources.files import write_new_table
from dassflow.specs import BACKGROUND_COLUMNS, DecodeSpec, ScoringSpec, as_coded_decode_spec, as_coded_scoring_spec


def load(spark: SparkSession, base: str) -> tuple[DataFrame, ScoringSpec, DecodeSpec]:
    """Responses plus the checked scoring key and codebooks of ``base``."""
    scoring, decode = checked_specs(spark, base)
    return tables.responses(spark, base), scoring, decode


def scored(spark: SparkSession, base: str) -> tuple[DataFrame, ScoringSpec, DecodeSpec]:
    """Scored responses of ``base`` with the specification they were scored by."""
    responses, scoring, decode = load(spark, base)
    return score_rows(responses, scoring), scoring, decode


def decoded(spark: SparkSession, base: str, age: bool = False) -> tuple[DataFrame, ScoringSpec, DecodeSpec]:
    """Scored and decoded responses; ``age`` adds the age band."""
    rows, scoring, decode = scored(spark, base)
    out = decode_rows(rows, decode)
    return (with_age_group(out, scoring) if age else out), scoring, decode


def score_respondents(spark: SparkSession, base: str) -> DataFrame:
    """Score every response and write the scored table; returns the written table."""
    rows, _, _ = scored(spark, base)
    path = fresh_path(spark, "scored")
    write_new_table(rows, path)
    return spark.read.parquet(path)


def decode_demographics(spark: SparkSession, base: str) -> DataFrame:
    """Score, decode and write the decoded table; returns the written table."""
    rows, _, _ = decoded(spark, base)
    path = fresh_path(spark, "decoded")
    write_new_table(rows, path)
    return spark.read.parquet(path)


def score_respondents_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """The original analysis's arithmetic: no range checks, catch-all bands, its codebooks."""
    published = checked_specs(spark, base)[1]
    scoring, decode = as_coded_scoring_spec(), as_coded_decode_spec(published)
    rows = score_rows(tables.responses(spark, base), scoring)
    return with_age_group(decode_rows(rows, decode), scoring)


def reports_as_coded(spark: SparkSession, base: str) -> DataFrame:
    """The fourteen published reports recomputed with the original arithmetic."""
    published = checked_specs(spark, base)[1]
    scoring, decode = as_coded_scoring_spec(), as_coded_decode_spec(published)
    rows = score_rows(tables.responses(spark, base), scoring)
    dec = with_age_group(decode_rows(rows, decode), scoring)
    return reports.published_reports(rows, dec, scoring, decode)


def _dist(scale: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        rows, scoring, _ = scored(spark, base)
        return reports.severity_distribution(rows, scoring, scale)

    run.__name__ = f"dist_{scale}"
    run.__doc__ = f"Rows per {scale} severity band, in band order."
    return run


def _by_severity(scale: str):
    def run(spark: SparkSession, base: str) -> DataFrame:
        rows, scoring, _ = decoded(spark, base)
        return reports.means_by_severity(rows, scoring, scale)

    run.__name__ = f"traits_by_{scale}"
    run.__doc__ = f"Mean scores, traits and background values per {scale} band, in band order."
    return run


def _by_codebook(name: str, null_first: bool = False):
    def run(spark: SparkSession, base: str) -> DataFrame:
        rows, scoring, decode = decoded(spark, base)
        return reports.means_by_codebook(rows, scoring, decode, name, null_first)

    run.__name__ = f"report_{name}"
    run.__doc__ = f"Mean scores, traits and background values per {name} label, in codebook order."
    return run


dist_depression = _dist("depression")
dist_anxiety = _dist("anxiety")
dist_stress = _dist("stress")
traits_by_depression = _by_severity("depression")
traits_by_anxiety = _by_severity("anxiety")
traits_by_stress = _by_severity("stress")
report_gender = _by_codebook("gender")
report_engnat = _by_codebook("engnat")
report_orientation = _by_codebook("orientation")
report_religion = _by_codebook("religion")
report_race = _by_codebook("race")
report_married = _by_codebook("married")
report_education = _by_codebook("education", null_first=True)


def report_age_group(spark: SparkSession, base: str) -> DataFrame:
    """Mean scores, traits and background values per age band, youngest first."""
    rows, scoring, _ = decoded(spark, base, age=True)
    return reports.means_by_age_group(rows, scoring)


def all_demographic_reports(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean scores and traits for the eight demographic dimensions, in one pass."""
    rows, scoring, decode = decoded(spark, base, age=True)
    return reports.all_demographic_reports(rows, scoring, decode)


def questionnaire_columns(spark: SparkSession, base: str) -> DataFrame:
    """The column families that the analysis works on: both questionnaires, then the background."""
    from dassflow.operators.columns import select_families

    return select_families(tables.responses(spark, base), ["TIPI", "Q"], ["response_id", *BACKGROUND_COLUMNS])


def preview_decoded(spark: SparkSession, base: str, n: int = 10) -> DataFrame:
    """The first ``n`` decoded rows by response id and load time (a top-k preview)."""
    rows, _, _ = decoded(spark, base)
    return rows.orderBy("response_id", "loaded_at").limit(n)


def severity_crosstab(spark: SparkSession, base: str) -> DataFrame:
    """Rows per combination of the three severity bands."""
    rows, scoring, _ = scored(spark, base)
    return profiles.severity_crosstab(rows, scoring)


def severity_by_demographic(spark: SparkSession, base: str) -> DataFrame:
    """Share of each severity band within every demographic category, per scale."""
    rows, scoring, decode = decoded(spark, base, age=True)
    return profiles.severity_by_demographic(rows, scoring, decode)


def monthly_severity_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per UTC submission month, scale and severity band."""
    rows, scoring, _ = scored(spark, base)
    return profiles.monthly_severity_counts(rows, scoring)


def scores_by_age_and_gender(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean scores and traits per age band and gender label."""
    rows, scoring, _ = decoded(spark, base, age=True)
    return profiles.group_means(rows, ["age_group", "gender_type"], reports.report_columns(scoring, background=False))


def trait_histograms(spark: SparkSession, base: str) -> DataFrame:
    """Rows per trait value (NULL included) for each personality trait."""
    rows, scoring, _ = scored(spark, base)
    return profiles.trait_histograms(rows, scoring)


def scores_by_country(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean scores per stored country code, ranked by respondents."""
    rows, scoring, _ = scored(spark, base)
    return profiles.scores_by_country(rows, scoring)


def top_countries(spark: SparkSession, base: str) -> DataFrame:
    """The ten most frequent stored country codes."""
    return profiles.top_countries(tables.responses(spark, base))


def trait_score_correlation(spark: SparkSession, base: str) -> DataFrame:
    """Pearson correlation of each trait with each distress score."""
    rows, scoring, _ = scored(spark, base)
    return profiles.trait_score_correlation(rows, scoring)


def score_percentile_norms(spark: SparkSession, base: str) -> DataFrame:
    """Count, cumulative count and percentile rank of every possible score."""
    rows, scoring, _ = scored(spark, base)
    return profiles.score_percentile_norms(rows, scoring)


def approx_score_quantiles(spark: SparkSession, base: str) -> DataFrame:
    """Approximate deciles and quartiles of each distress score."""
    rows, scoring, _ = scored(spark, base)
    return profiles.approx_score_quantiles(rows, scoring)


def approx_distinct_countries(spark: SparkSession, base: str) -> DataFrame:
    """Approximate number of distinct country codes, overall and per year."""
    return profiles.approx_distinct_countries(tables.responses(spark, base))


def stress_baseline(spark: SparkSession, base: str) -> DataFrame:
    """Rows, mean and sample standard deviation of the stress score."""
    rows, _, _ = scored(spark, base)
    return profiles.stress_baseline(rows, "stress_score")


def scores_by_major(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean scores per normalised field of study."""
    from dassflow.operators.majors import scores_by_major as by_major

    rows, scoring, _ = scored(spark, base)
    return by_major(rows, scoring.score_columns())


def scores_by_source(spark: SparkSession, base: str) -> DataFrame:
    """Counts and mean scores and traits per traffic source (other, front page, search engine)."""
    rows, scoring, _ = scored(spark, base)
    return reports.means_by_source(rows, scoring)


def scale_reliability(spark: SparkSession, base: str) -> DataFrame:
    """Cronbach's alpha of every scale and trait, and each item's part in it."""
    responses, scoring, _ = load(spark, base)
    return items.scale_reliability(responses, scoring)


def response_attention(spark: SparkSession, base: str) -> DataFrame:
    """Valid answers, longest run of one answer and unexplained time of every submission."""
    return items.response_attention(tables.responses(spark, base))


def best_three_questions(spark: SparkSession, base: str) -> DataFrame:
    """Every set of three distress items ranked by how well it predicts each distress score."""
    responses, scoring, _ = load(spark, base)
    return items.best_three_questions(responses, scoring)


def demographic_effect_sizes(spark: SparkSession, base: str) -> DataFrame:
    """How much of each distress score every demographic variable explains."""
    rows, scoring, decode = decoded(spark, base, age=True)
    return profiles.demographic_effect_sizes(rows, scoring, decode)


def severity_counts_total(spark: SparkSession, base: str) -> DataFrame:
    """Rows per scale and severity band."""
    rows, scoring, _ = scored(spark, base)
    return profiles.band_counts(rows, scoring)

