"""Physical plans: scoring and decoding stay in one stage, scans read only what is used."""

from __future__ import annotations

import re

from pyspark.sql import functions as F

from dassflow.operators.copies import compare_copies
from dassflow.operators.decoding import decode_demographics
from dassflow.operators.reports import severity_distribution
from dassflow.operators.scoring import score_respondents
from dassflow.operators.versions import current_responses, revision_diffs, without_copies
from dassflow.sources import tables


def plan(df) -> str:
    jvm = df.sparkSession.sparkContext._jvm
    return jvm.PythonSQLUtils.explainString(df._jdf.queryExecution(), "formatted")


def read_columns(text: str) -> set[str]:
    schemas = re.findall(r"ReadSchema: struct<([^>]*)>", text)
    return {field.split(":")[0] for s in schemas for field in s.split(",") if field}


def test_scoring_and_decoding_do_not_shuffle(spark, small):
    scoring, decode = tables.specs(spark, small)
    decoded = decode_demographics(score_respondents(tables.responses(spark, small), scoring), decode)
    text = plan(decoded)
    assert "Exchange" not in text
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text


def test_depression_distribution_reads_only_its_items(spark, small):
    scoring, _ = tables.specs(spark, small)
    rows = score_respondents(tables.responses(spark, small), scoring)
    text = plan(severity_distribution(rows, scoring, "depression"))
    expected = {f"Q{j}A" for j in (3, 5, 10, 13, 16, 17, 21, 24, 26, 31, 34, 37, 38, 42)}
    assert read_columns(text) == expected


def test_report_filter_and_aggregate_are_partial(spark, small):
    scoring, _ = tables.specs(spark, small)
    rows = score_respondents(tables.responses(spark, small), scoring)
    text = plan(severity_distribution(rows, scoring, "stress"))
    assert text.count("HashAggregate") >= 2  # partial before the shuffle, final after


def test_broadcast_only_below_the_checked_size(spark):
    from dassflow.runtime import small_side

    side = spark.range(0, 50)

    def hinted(df) -> bool:
        return "broadcast" in df._jdf.queryExecution().logical().toString().lower()

    assert hinted(small_side(side, limit=100))
    assert not hinted(small_side(side, limit=10))


def test_copies_collapse_before_the_shuffle(spark, small):
    text = plan(current_responses(tables.responses(spark, small)))
    assert re.search(r"Functions \[\d+\]: \[partial_first", text)


def test_versions_are_sent_as_lists_in_one_value(spark, small):
    responses = tables.responses(spark, small)
    for rows in (current_responses(responses), without_copies(responses)):
        assert re.search(r"Functions \[1\]: \[partial_first\(struct", plan(rows))
    tree = plan(current_responses(responses)).split("\n\n\n")[-1]
    sent = next(step for step in tree.split("\n\n") if "Aggregate" in step and "partial_first" in step)
    assert "answers" in sent and "Q1A" not in sent


def test_current_rows_keep_missing_values_and_count_versions(spark, small):
    stored = tables.responses(spark, small)
    when = F.to_timestamp(F.lit("2020-01-01"))
    old = stored.limit(1).select(*(F.lit(7).cast("bigint").alias(c) if c == "response_id" else when.alias(c) if c == "loaded_at" else F.col(c) for c in stored.columns))
    new = old.select(*(c if c == "response_id" else F.date_add(when, 1).cast("timestamp").alias(c) if c == "loaded_at" else F.lit(None).cast(t).alias(c) for c, t in stored.dtypes))
    nobody = new.withColumn("response_id", F.lit(None).cast("bigint"))
    row, = current_responses(old.union(new).union(old).union(new).union(nobody)).collect()
    assert row.response_id == 7 and row.versions == 2 and row.loaded_at.day == 2
    assert row.answers == [None] * 42 and row.tipi == [None] * 10 and row.country is None and row.submitted_at is None
    assert current_responses(stored.where("false")).count() == 0


def test_reports_aggregate_in_all_tasks(spark, small):
    scoring, _ = tables.specs(spark, small)
    text = plan(severity_distribution(score_respondents(tables.responses(spark, small), scoring), scoring, "stress"))
    assert "Coalesce" not in text and "SinglePartition" in text  # only the finished groups meet


def test_revisions_pair_whole_versions(spark, small):
    tree = plan(revision_diffs(tables.responses(spark, small))).split("\n\n")[0]
    assert tree.index("Generate") < tree.index("Window") < tree.index("Exchange")  # from the last step to the first


def test_compared_rows_are_picked_before_the_shuffle(spark):
    rows = spark.range(100).selectExpr("id", "id % 7 as a")
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)  # as for tables too large to broadcast
    try:
        text = plan(compare_copies(rows, rows.where("id != 5"), ["id"]))
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
    assert "BroadcastHashJoin" in text and "SortMergeJoin" not in text
