"""Bursts of submissions, whatever the batches, against a plain walk over all submissions."""

from __future__ import annotations

import random
from datetime import datetime, timedelta, timezone

import pytest

from dassflow.streaming import bursts, jobs

START = datetime(2018, 3, 1, tzinfo=timezone.utc)
SCHEMA = "response_id bigint, submitted_at timestamp, loaded_at timestamp, country string"


def some_rows():
    """Made-up submissions with copies, revisions that name another country, gaps of exactly an hour and late loads."""
    draw = random.Random(12)
    rows = []
    for i in range(500):
        made = START + timedelta(minutes=30 * draw.randint(0, 60 * 48))
        loaded = made.replace(hour=2, minute=0) + timedelta(days=draw.choice([1, 1, 1, 2, 20, 29, 45]))
        country = draw.choice(["A", "A", "A", "B", "b", None])
        rows.append((i, made, loaded, country))
        if draw.random() < 0.3:
            rows += [rows[-1], (i, made, loaded + timedelta(days=draw.choice([1, 8, 40])), draw.choice(["A", "C"]))]
    last = START + timedelta(days=150)  # a burst that is still open when the stream ends
    rows += [(1000 + i, last + timedelta(minutes=i), last + timedelta(days=1), "D") for i in range(3)]
    return sorted(rows, key=lambda row: row[2])


def expected(rows):
    first = {}
    for row in rows:
        first.setdefault(row[0], row)
    late = {i for i, made, loaded, _ in first.values() if loaded > made + timedelta(days=30)}
    runs = {}
    for i, made, _, country in sorted(first.values(), key=lambda row: row[1]):
        if i not in late and country:
            own = runs.setdefault(country, [])
            if own and made - own[-1][-1] < timedelta(hours=1):
                own[-1].append(made)
            else:
                own.append([made])
    return sorted((c, r[0], r[-1], len(r)) for c, own in runs.items() for r in own if len(r) > 1), late


@pytest.mark.parametrize("cuts", [(0.35, 0.7), (0.1, 0.2, 0.5, 0.55, 0.9)])
def test_each_burst_is_reported_once(spark, tmp_path, cuts):
    rows = some_rows()
    places = [0, *(int(cut * len(rows)) for cut in cuts), len(rows)]
    folder, seen = f"{tmp_path}/bursts", []
    for begin, end in zip(places, places[1:]):
        spark.createDataFrame(rows[begin:end], SCHEMA).coalesce(1).write.mode("append").parquet(f"{tmp_path}/landing")
        stream = jobs.read_landing(spark, f"{tmp_path}/landing", spark.createDataFrame([], SCHEMA).schema)
        jobs.run_all(bursts.bursts_stream(stream, folder, f"{tmp_path}/state"))  # starts again from its checkpoint
        finished = set(map(tuple, bursts.read_bursts(spark, folder).collect()))
        assert finished >= set(seen)
        seen = finished
    found = [(c, *(t.astimezone(timezone.utc) for t in times), n) for c, *times, n in bursts.read_bursts(spark, folder, all_arrived=True).collect()]
    runs, late = expected(rows)
    assert sorted(found) == runs and 0 < len(seen) < len(runs)
    assert {row.response_id for row in bursts.read_late(spark, folder).collect()} == late
