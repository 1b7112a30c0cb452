"""Intake jobs: export parsing, versions of submissions and data-quality audits."""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dassflow.operators import quality, versions
from dassflow.operators.speccheck import spec_check as spec_problems_of
from dassflow.runtime import fresh_path
from dassflow.sources import exports, tables
from dassflow.sources.files import read_delimited, write_delimited, write_new_table


def parsed_lines(spark: SparkSession, base: str) -> DataFrame:
    """Every export line of ``base`` classified as header, blank, valid or rejected."""
    return exports.classify_lines(exports.in_declared_order(tables.response_lines(spark, base)))


def load_exports(lines: DataFrame, target: str, quarantine: str) -> tuple[str, str]:
    """Parse export lines, write valid rows to ``target`` and rejects to ``quarantine``.

    Both targets must not exist yet. The parse is persisted for the two
    writes and released afterwards.
    """
    classified = exports.classify_lines(exports.in_declared_order(lines)).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_new_table(exports.typed_rows(classified), target)
        write_new_table(exports.bad_lines(classified), quarantine)
    finally:
        classified.unpersist()
    return target, quarantine


def load_export_folder(spark: SparkSession, folder: str, target: str) -> DataFrame:
    """Load all tab-separated export files of ``folder`` into a new table at ``target``.

    Rejected lines, and files whose header is not usable, go to
    ``<target>_rejected`` with the file's name and the reason.
    """
    lines, rejected_files = exports.read_export_folder(spark, folder)
    classified = exports.classify_lines(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        write_new_table(exports.typed_rows(classified).drop("line_no"), target)
        write_new_table(exports.bad_lines(classified).drop("line_no").unionByName(rejected_files), f"{target}_rejected")
    finally:
        classified.unpersist()
    return spark.read.parquet(target)


def export_lines_to_table(spark: SparkSession, base: str) -> DataFrame:
    """Parse the raw export lines into the working table; returns the written table."""
    target = fresh_path(spark, "exports")
    load_exports(tables.response_lines(spark, base), target, target + "_rejected")
    return spark.read.parquet(target)


def export_bad_lines(spark: SparkSession, base: str) -> DataFrame:
    """Rejected export lines with the reason and the first offending column."""
    return exports.bad_lines(parsed_lines(spark, base))


def export_file_summary(spark: SparkSession, base: str) -> DataFrame:
    """Per export file: header, blank, valid and rejected line counts."""
    return exports.file_summary(parsed_lines(spark, base))


def current_responses(spark: SparkSession, base: str) -> DataFrame:
    """The latest loaded version of every submission, with its version count."""
    return versions.current_responses(tables.responses(spark, base))


def revision_diffs(spark: SparkSession, base: str) -> DataFrame:
    """Fields changed between consecutive versions of every revised submission."""
    return versions.revision_diffs(tables.responses(spark, base))


def merge_into(current: DataFrame, export_rows: DataFrame, target: str) -> DataFrame:
    """Write the merge of a one-row-per-id table with parsed exports to ``target``."""
    write_new_table(versions.merge_exports(current, export_rows), target)
    return current.sparkSession.read.parquet(target)


def merge_exports_into_responses(spark: SparkSession, base: str) -> DataFrame:
    """Upsert parsed exports into the current copy of responses; returns the written table."""
    current = versions.current_responses(tables.responses(spark, base))
    return merge_into(current, export_lines_to_table(spark, base), fresh_path(spark, "merged"))


def validate_responses(spark: SparkSession, base: str) -> DataFrame:
    """Write the quarantine report of missing and invalid cells; returns the written table."""
    scoring, decode = tables.specs(spark, base)
    report = quality.validate_responses(tables.responses(spark, base), scoring, decode)
    path = fresh_path(spark, "invalid_cells")
    write_new_table(report, path)
    return spark.read.parquet(path)


def item_answer_counts(spark: SparkSession, base: str) -> DataFrame:
    """Rows per answer column and stored value, with validity."""
    scoring, _ = tables.specs(spark, base)
    return quality.item_answer_counts(tables.responses(spark, base), scoring)


def codebook_coverage(spark: SparkSession, base: str) -> DataFrame:
    """Rows per coded column and stored code, with the code's label."""
    _, decode = tables.specs(spark, base)
    return quality.codebook_coverage(tables.responses(spark, base), decode)


def item_time_stats(spark: SparkSession, base: str) -> DataFrame:
    """Time spent on and position of each distress item."""
    return quality.item_time_stats(tables.responses(spark, base))


def approx_item_time_medians(spark: SparkSession, base: str) -> DataFrame:
    """Approximate median and 90th percentile of each item's time."""
    return quality.approx_item_time_medians(tables.responses(spark, base))


def spec_check(spark: SparkSession, base: str) -> DataFrame:
    """Problems found in the specification tables (empty when clean)."""
    return spec_problems_of(spark, base)


def tsv_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write the working copy as tab-separated text and read it back under its declared schema.

    This is the text-to-columnar conversion step of the original analysis,
    run in reverse as well: the text is written once and parsed with an
    explicit schema, so no inference pass reads the data twice. Files are only
    read whole, each in one task, if a text holds a line break.
    """
    responses = tables.responses(spark, base)
    texts = [F.col(c) for c, kind in responses.dtypes if kind == "string"]
    broken = not responses.where(F.concat_ws(" ", *texts).rlike(r"[\r\n]")).isEmpty()
    path = fresh_path(spark, "responses_tsv")
    write_delimited(responses, path)
    return read_delimited(spark, path, schema=responses.schema, multi_line=broken)
