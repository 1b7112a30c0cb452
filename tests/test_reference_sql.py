"""Each job with reference SQL returns the same rows as DuckDB running that SQL."""

from __future__ import annotations

import pytest

from dassflow.plans import intake, models, studies, survey
from dassflow.plans.reference_sql import available, reference_sql
from tests.compare import assert_same_rows
from tests.conftest import duck

MODULES = (survey, intake, models, studies)


def job(name):
    for m in MODULES:
        if hasattr(m, name):
            return getattr(m, name)
    raise LookupError(name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, medium, name):
    df = job(name)(spark, medium)
    expected = duck(medium).sql(reference_sql(name))
    assert df.columns == expected.columns
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_dirty_copy(spark, odd, name):
    """The small copy with extra NULLs, repeated rows and repeated keys."""
    df = job(name)(spark, odd)
    expected = duck(odd).sql(reference_sql(name))
    assert_same_rows(df.collect(), expected.fetchall(), df.columns)
