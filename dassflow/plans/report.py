"""The full survey report: scored and decoded tables, fourteen reports, model results.

It also writes the fourteen reports as the original analysis computed them,
so its published figures can be set beside the corrected ones.

Scores are computed once and written; the decoded table is derived from the
written scores and written too, and every report then reads the decoded
Parquet table, which cuts the lineage and lets each report scan only the
columns it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dassflow.models import forest
from dassflow.operators import reports
from dassflow.operators.decoding import decode_demographics, with_age_group
from dassflow.operators.scoring import score_respondents
from dassflow.plans import intake, models, survey
from dassflow.runtime import fresh_path
from dassflow.sources import exports, tables
from dassflow.sources.files import write_new_table

SCALES = ("depression", "anxiety", "stress")
CODEBOOK_REPORTS = ("gender", "engnat", "orientation", "religion", "race", "married")


def write_survey_report(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Write every output under ``target``; returns one row per output with its path and rows."""
    responses, scoring, decode = survey.load(spark, base)
    outputs: list[tuple[str, str]] = []

    def keep(name: str, df: DataFrame) -> DataFrame:
        path = f"{target}/{name}"
        write_new_table(df, path)
        outputs.append((name, path))
        return spark.read.parquet(path)

    scored = keep("scored", score_respondents(responses, scoring))
    decoded = keep("decoded", with_age_group(decode_demographics(scored, decode), scoring))
    for scale in SCALES:
        keep(f"dist_{scale}", reports.severity_distribution(scored, scoring, scale))
        keep(f"traits_by_{scale}", reports.means_by_severity(decoded, scoring, scale))
    for name in CODEBOOK_REPORTS:
        keep(f"report_{name}", reports.means_by_codebook(decoded, scoring, decode, name))
    keep("report_age_group", reports.means_by_age_group(decoded, scoring))
    keep("report_education", reports.means_by_codebook(decoded, scoring, decode, "education", null_first=True))
    fitted = models.fitted_forest(spark, base, models.SHORT_FORM)
    keep("stress_forest", forest.forest_errors(fitted))
    inputs = [("rows_left_out", fitted.left_out), ("country_codes_merged", fitted.merged_codes)]
    keep("stress_forest_inputs", spark.createDataFrame(inputs, "measure string, n bigint"))
    keep("feature_importances", forest.importances(fitted))
    keep("band_error", forest.band_error(forest.test_predictions(fitted), scoring.band_scheme("stress")))
    keep("reports_as_coded", survey.reports_as_coded(spark, base))
    rows = [(name, path, spark.read.parquet(path).count()) for name, path in outputs]
    return spark.createDataFrame(rows, "output string, path string, rows bigint")


def full_survey_report(spark: SparkSession, base: str) -> DataFrame:
    """Run the full report into a fresh folder of the shared work area."""
    return write_survey_report(spark, base, fresh_path(spark, "survey_report"))


def write_nightly_update(spark: SparkSession, base: str, target: str) -> DataFrame:
    """Take new export lines into the working copy and bring all fourteen reports up to date, under ``target``.

    Every submission counts once, in its newest version. Tables written:
    ``exports``, ``exports_rejected``, ``responses`` (the merged working copy),
    ``scored``, ``decoded`` and ``reports``, which is returned.
    """
    _, scoring, decode = survey.load(spark, base)
    intake.load_exports(tables.response_lines(spark, base), f"{target}/exports", f"{target}/exports_rejected")
    merged = intake.merge_into(intake.current_responses(spark, base), spark.read.parquet(f"{target}/exports"), f"{target}/responses")
    write_new_table(score_respondents(exports.wide_rows(merged), scoring), f"{target}/scored")
    scored = spark.read.parquet(f"{target}/scored")
    write_new_table(with_age_group(decode_demographics(scored, decode), scoring), f"{target}/decoded")
    decoded = spark.read.parquet(f"{target}/decoded")
    write_new_table(reports.published_reports(scored, decoded, scoring, decode, education_null_first=True), f"{target}/reports")
    return spark.read.parquet(f"{target}/reports")


def nightly_survey_update(spark: SparkSession, base: str) -> DataFrame:
    """Run the nightly update into a fresh folder of the shared work area."""
    return write_nightly_update(spark, base, fresh_path(spark, "nightly_update"))
