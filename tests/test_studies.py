"""Studies that SQL can't state: adjusted means, releases, table comparison, frequent majors."""

from __future__ import annotations

import datetime
import itertools
import random
import re
from collections import Counter

import numpy as np
import pytest

from dassflow.operators import copies
from dassflow.operators.adjusted import adjusted_means
from dassflow.operators.copies import compare_copies
from dassflow.operators.majors import top_majors
from dassflow.operators.release import hide, release_counts, uncertain
from dassflow.operators.takers import ANSWERS, BACKGROUND, repeat_takers


def test_adjusted_means_equal_predictions_of_a_dense_fit(spark):
    draw = random.Random(3)
    rows = [(draw.choice("ab"), draw.choice("xyz"), draw.choice("pq"), draw.randint(0, 42)) for _ in range(300)]
    table = spark.createDataFrame([*rows, (None, "x", "p", 5), ("a", "x", "p", None)], "one string, two string, three string, score int")
    found = {(r.dimension, r.category): r for r in adjusted_means(table, {"first": "one", "second": "two", "third": "three"}, ["score"]).collect()}
    categories = sorted({(i, row[i]) for row in rows for i in range(3)})
    design = lambda rows: np.array([[1.0, *(row[i] == value for i, value in categories)] for row in rows])
    terms = np.linalg.lstsq(design(rows), np.array([row[3] for row in rows]), rcond=None)[0]
    for i, value in categories:
        moved = [(*row[:i], value, *row[i + 1 :]) for row in rows]
        own = [row[3] for row in rows if row[i] == value]
        row = found[("first", "second", "third")[i], value]
        assert row.n == len(own) and row.mean == pytest.approx(np.mean(own))
        assert row.adjusted_mean == pytest.approx((design(moved) @ terms).mean())
    assert len(found) == len(categories)


def test_adjusted_means_are_null_where_two_groupings_coincide(spark):
    rows = [("a", "x", "p", 1), ("b", "y", "p", 5), ("a", "x", "q", 2), ("b", "y", "q", 9)]
    table = spark.createDataFrame(rows, "one string, two string, three string, score int")
    found = {r.category: r.adjusted_mean for r in adjusted_means(table, {"first": "one", "second": "two", "third": "three"}, ["score"]).collect()}
    assert [found[c] for c in "abxy"] == [None] * 4 and found["p"] == pytest.approx(3) and found["q"] == pytest.approx(5.5)
    assert adjusted_means(table.where("false"), {"first": "one"}, ["score"]).count() == 0


def with_totals(inner):
    table = np.vstack([inner, np.sum(inner, 0)])
    return np.hstack([table, table.sum(1, keepdims=True)])


def possible_tables(counts, hidden, most):
    """Every table of whole numbers that agrees with what is shown."""
    cells = [(i, j) for i, j in zip(*np.nonzero(hidden)) if i < len(counts) - 1 and j < counts.shape[1] - 1]
    for values in itertools.product(range(most + 1), repeat=len(cells)):
        inner = counts[:-1, :-1].copy()
        for place, value in zip(cells, values):
            inner[place] = value
        table = with_totals(inner)
        if (table[~hidden] == counts[~hidden]).all():
            yield table


def test_an_attacker_who_tries_all_tables_learns_no_small_count():
    draw = np.random.default_rng(7)
    for _ in range(150):
        counts = with_totals(draw.integers(0, 5, (draw.integers(1, 4), draw.integers(1, 3))))
        some = draw.random(counts.shape) < 0.6
        if some[:-1, :-1].sum() <= 3:
            tables = np.array(list(possible_tables(counts, some, counts.max() + 2)))
            assert ((tables != counts).any(0) == uncertain(counts, some)).all()
        hidden, secret = hide(counts, small=3), (counts > 0) & (counts < 3)
        assert hidden[secret].all() and uncertain(counts, hidden)[secret].all()
        for place in zip(*np.nonzero(hidden & ~secret)):  # none is hidden in vain
            shown = hidden.copy()
            shown[place] = False
            assert not uncertain(counts, shown)[secret].all()


def test_released_counts_are_true_and_complete(spark):
    rows = [("A", "x")] * 30 + [("A", None)] * 4 + [(None, "x")] * 25 + [("B", "y")] * 50 + [("B", "x")] * 12
    found = {tuple(r)[:4]: r.n for r in release_counts(spark.createDataFrame(rows, "country string, band string"), "country", "band").collect()}
    assert len(found) == 4 * 4 and found["A", False, None, False] is None and found[None, True, None, True] == 121
    assert all(n is None or n == 0 or n >= 10 for n in found.values())
    assert release_counts(spark.createDataFrame([], "country string, band string"), "country", "band").collect()[0].n == 0


def test_compared_copies_equal_a_difference_of_multisets(spark):
    draw = random.Random(5)
    value = lambda: draw.choice([None, 1, 2])
    one = [(draw.randint(0, 30), draw.choice([None, "k"]), value(), value()) for _ in range(300)]
    two = [row if draw.random() < 0.9 else (*row[:2], value(), value()) for row in one if draw.random() < 0.95] + one[:9]
    schema = "id long, key string, a int, b int"
    left, right = Counter(one) - Counter(two), Counter(two) - Counter(one)
    keys = {row[:2] for row in [*left, *right]}
    expected = {k: (sum(n for r, n in left.items() if r[:2] == k), sum(n for r, n in right.items() if r[:2] == k)) for k in keys}
    tables = [spark.createDataFrame(rows, schema).repartition(n) for rows, n in ((one, 3), (two, 2))]
    for first, second, flip in ((0, 1, 1), (1, 0, -1)):
        found = {(r.id, r.key): (r.only_first, r.only_second)[::flip] for r in compare_copies(tables[first], tables[second], ["id", "key"], 4).collect()}
        assert found == expected
    assert compare_copies(tables[0], tables[0].orderBy("a"), ["id", "key"], 4).count() == 0


def test_compared_copies_are_read_once_more_where_ranges_differ(spark, monkeypatch):
    picked = []
    monkeypatch.setattr(copies, "written", lambda keys, write=copies.written: picked.append(keys.columns) or write(keys))
    one = spark.createDataFrame([(None, 1), (None, None), (3, 1), (3, 1), (4, None), (5, 2)], "id long, a long")
    two = spark.createDataFrame([(2, None), (None, None), (1, 3), (None, 4), (2, 5)], "a int, id long")
    found = {r.id: (r.only_first, r.only_second) for r in compare_copies(one, two, ["id"], 4).collect()}
    assert found == {None: (1, 1), 3: (1, 0)}
    assert picked == [["_range"]]


def test_frequent_majors_stay_within_the_stated_error(spark):
    draw = random.Random(8)
    majors = [f" Major {min(int(draw.paretovariate(0.7)), 3000)}" for _ in range(20_000)]
    rows = [("A", m if i % 2 else m.upper() + " ") for i, m in enumerate(majors)] + [("B", "x"), ("B", "X "), ("B", "y"), ("B", None), (None, "z"), ("B", " ")]
    true = Counter(m.strip().lower() for m in majors)
    table = spark.createDataFrame(rows, "country string, major string").repartition(5)
    found = top_majors(table, k=10, size=256).collect()
    large = [r for r in found if r.country == "A"]
    assert len(large) == 10 and all(r.max_error == 20_000 * 3.5 // 256 for r in large)
    assert all(abs(r.approx_n - true[r.major_key]) <= r.max_error for r in large)
    least = min(r.approx_n for r in large)
    assert all(n <= least + large[0].max_error for m, n in true.items() if m not in {r.major_key for r in large})
    assert sorted((r["rank"], r.major_key, r.approx_n, r.max_error) for r in found if r.country == "B") == [(1, "x", 2, 0), (2, "y", 1, 0)]
    assert [(r.major_key, r.approx_n) for r in found if r.country is None] == [("z", 1)]


def test_repeat_takers_compare_answers_of_any_value_without_a_broadcast(spark, tmp_path):
    draw, values = random.Random(5), (None, -1, 0, 1, 4, 5, 6, 7, 9, 2**31 - 1)
    start = datetime.datetime(2018, 1, 1)
    base = [draw.choice(values) for _ in ANSWERS]
    rows = []
    for i in range(60):
        answers = list(base)
        for place in draw.sample(range(len(ANSWERS)), draw.randint(0, 5)):
            answers[place] = draw.choice(values)
        rows.append((i, start + datetime.timedelta(days=draw.choice((0, 60, 90, 91, 150))), draw.choice(("US", None)), 1, None, 2, 1, *answers))
    schema = ", ".join(["response_id long, loaded_at timestamp, country string", *(f"{c} int" for c in (*BACKGROUND[1:], *ANSWERS))])
    spark.createDataFrame(rows + rows[:5], schema).write.parquet(f"{tmp_path}/rows")  # stored rows have a known, small size
    found = repeat_takers(spark.read.parquet(f"{tmp_path}/rows"))
    assert "Broadcast" not in found._jdf.queryExecution().executedPlan().toString()
    expected = set()
    for a, b in itertools.combinations(sorted(rows, key=lambda row: (row[1], row[0])), 2):
        n = sum(x != y for x, y in zip(a[7:], b[7:]))
        if a[2:7] == b[2:7] and b[1] - a[1] <= datetime.timedelta(days=90) and n <= 5:
            expected.add((a[0], b[0], n))
    pairs = [(r.first_id, r.second_id, r.n_different) for r in found.collect()]
    assert expected and len(pairs) == len(expected) and set(pairs) == expected


def test_takers_travel_without_their_background_and_meet_without_an_id(spark, tmp_path):
    start, later = datetime.datetime(2018, 1, 1), datetime.datetime(2018, 2, 1)
    usual, unusual = [1] * len(ANSWERS), [9] + [None] * (len(ANSWERS) - 1)
    rows = [
        (None, start, None, 1, None, 2, 1, *usual), (5, start, None, 1, None, 2, 1, *usual), (7, later, None, 1, None, 2, 1, 3, *usual[1:]),
        (8, later, "", 1, None, 2, 1, *usual), (9, later, None, None, 1, 2, 1, *usual),
        (None, later, "US", 1, 1, 1, 1, *unusual), (3, start, "US", 1, 1, 1, 1, 8, *unusual[1:]), (3, start, "US", 1, 1, 1, 1, 8, *unusual[1:]),
    ]
    schema = ", ".join(["response_id long, loaded_at timestamp, country string", *(f"{c} int" for c in (*BACKGROUND[1:], *ANSWERS))])
    spark.createDataFrame(rows, schema).write.parquet(f"{tmp_path}/rows")
    found = repeat_takers(spark.read.parquet(f"{tmp_path}/rows"))
    assert {(r.first_id, r.second_id, r.n_different) for r in found.collect()} == {(None, 5, 0), (None, 7, 1), (5, 7, 1), (3, None, 1)}
    plan = spark.sparkContext._jvm.PythonSQLUtils.explainString(found._jdf.queryExecution(), "formatted")
    sent = re.findall(r"Exchange\nInput \[\d+\]: \[(.*)\]\nArguments: hashpartitioning\(key#", plan)
    assert sent and all(re.findall(r"(\w+)#", columns) == ["response_id", "loaded_at", "low", "high", "key"] for columns in sent)
