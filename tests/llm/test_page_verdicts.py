"""Verdicts on captured pages equal those of the same rules in SQL."""

from __future__ import annotations

import duckdb
import pytest

from dassflow.llm.queries import url_verdicts
from dassflow.llm.url_lists import PAGE_VERDICTS_SQL, page_verdicts
from tests.compare import assert_same_rows
from tests.conftest import data_dir

ENTRY = "entry_id long, list string, entry string, listed_from timestamp, listed_until timestamp"


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_stored_captures_equal_sql(spark, scale):
    base = data_dir(scale)
    con = duckdb.connect()
    for table in ("page_captures", "url_list_entries"):
        con.sql(f"CREATE VIEW {table} AS SELECT * FROM read_parquet('{base}/{table}.parquet')")
    found = url_verdicts(spark, base)
    assert found.columns == ["capture_id", "entry_ids", "verdict"]
    assert found.where("size(entry_ids) > 0").count() > 0
    assert_same_rows(found.collect(), con.sql(PAGE_VERDICTS_SQL).fetchall(), found.columns)


def test_hosts_paths_and_dates(spark):
    day = lambda text: f"timestamp'{text}'"
    entries = spark.sql(
        f"""SELECT * FROM VALUES
        (1L, 'block', 'Bad.example', {day('2020-01-10')}, {day('2020-02-10')}), (2L, 'allow', 'bad.example/Shop/', {day('2020-01-01')}, NULL),
        (3L, 'block', 'x.test//', {day('2020-01-01')}, NULL), (4L, 'block', '', {day('2020-01-01')}, NULL), (5L, 'block', NULL, {day('2020-01-01')}, NULL)
        AS t(entry_id, list, entry, listed_from, listed_until)"""
    )
    cases = {  # made-up addresses, all fetched on the same day unless said otherwise
        "http://u:p@q@www.BAD.example.:80/a": ([1], "block"),
        "http://bad.example/Shop": ([1, 2], "allow"),
        "http://bad.example/Shop/a?b": ([1, 2], "allow"),
        "http://bad.example/Shopping": ([1], "block"),
        "http://bad.example/shop": ([1], "block"),
        "http://notbad.example": ([], "none"),
        "http://other.test?u=http://bad.example/": ([], "none"),
        "http://x.test/": ([3], "block"),
        "http://x.test//a": ([3], "block"),
        "http://x.test/a": ([], "none"),
        "bad.example": (None, None),
        "http:///a": (None, None),
        "": (None, None),
        None: (None, None),
    }
    captures = spark.createDataFrame([(url, "x", 1) for url in cases] * 2, "url string, page string, entries int")
    found = page_verdicts(captures.selectExpr("*", f"{day('2020-02-09')} AS fetched_at"), entries)
    assert found.columns == ["url", "page", "entries", "fetched_at", "entry_ids", "verdict"]
    rows = found.collect()
    assert len(rows) == 2 * len(cases) and all((row.entry_ids, row.verdict) == cases[row.url] for row in rows)
    later = page_verdicts(captures.selectExpr("*", f"{day('2020-02-10')} AS fetched_at"), entries)
    assert later.where("array_contains(entry_ids, 1)").count() == 0
    unknown = page_verdicts(captures.selectExpr("*", "CAST(NULL AS timestamp) AS fetched_at"), entries)
    assert unknown.where("verdict IS NOT NULL").count() == 0
    without = page_verdicts(captures.selectExpr("*", "now() AS fetched_at"), spark.createDataFrame([], ENTRY))
    assert {row.verdict for row in without.collect()} == {"none", None}
