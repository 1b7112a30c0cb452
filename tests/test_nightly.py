"""The nightly update counts every current submission once, in each of its reports."""

from __future__ import annotations

import pytest

from dassflow.operators import reports
from dassflow.plans import intake, report
from dassflow.sources import tables
from tests.compare import assert_same_rows


@pytest.mark.parametrize("name", ["medium", "odd"])
def test_reports_of_the_merged_table(spark, request, tmp_path, name):
    base = request.getfixturevalue(name)
    found = report.write_nightly_update(spark, base, str(tmp_path))
    ids = intake.merge_exports_into_responses(spark, base).select("response_id")
    assert spark.read.parquet(f"{tmp_path}/responses").count() == ids.distinct().count()
    scoring, decode = tables.specs(spark, base)
    decoded = spark.read.parquet(f"{tmp_path}/decoded")
    columns = reports.report_columns(scoring, background=False)
    assert found.select("report").distinct().count() == 14
    expected = {f"dist_{s}": reports.severity_dimension(scoring, s) for s in ("depression", "anxiety", "stress")}
    expected |= {f"report_{d.name}": d for d in reports.demographic_dimensions(scoring, decode)}
    for name, dimension in expected.items():
        means = reports.ordered_means(decoded, dimension, columns)
        rows = found.where(found.report == name).select("category", "position", *means.columns[2:])
        assert_same_rows(rows.collect(), means.collect(), rows.columns)
    counted = found.where("report = 'report_education'").groupBy().sum("n").first()[0]
    assert counted <= decoded.count() == ids.count()
