"""Corpus operators on small made-up rows, against brute force where the result is exact."""

from __future__ import annotations

import math
import random
from collections import Counter

import numpy as np
import pytest

from dassflow.llm import chat, components, decontaminate, language, lm_score, quality, simhash, toxicity, url_lists

SCHEMA = "doc_id long, text string, n_words string, fp int"  # the last two clash with names used inside


def documents(spark, texts):
    rows = [(i, text, "x", 0) for i, text in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def some_texts(n=60, seed=1):
    draw = random.Random(seed)
    words = [f"w{k}" for k in range(300)]
    texts = [" ".join(draw.choices(words, k=draw.randint(1, 80))) for _ in range(n)]
    return [*texts, None, "", "  \n", texts[0], texts[1] + " w1", "Ä ß w1 W1", "w2 " * 5000]


def test_components_of_chains_stars_and_loops(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, k) for k in range(101, 140)] + [(7, 7), (1, 0), (None, 5)]
    found = components.connected_components(spark.createDataFrame(edges, "x long, y long")).collect()
    assert {row.node: row.component for row in found} == {**{k: 0 for k in range(1, 41)}, **{k: 100 for k in range(101, 140)}}


def test_tiles_miss_no_link():
    draw = np.random.default_rng(3)
    prints = draw.integers(-(2**63), 2**63 - 1, 400)
    near = np.concatenate([prints, prints ^ (1 << draw.integers(0, 62, 400)), prints[:200] ^ 0b11111])
    near = np.unique(near)
    a, b = simhash.linked(near[:500], near[500:], 4)
    group = {x: x for x in near.tolist()}

    def root(x):
        while group[x] != x:
            x = group[x]
        return x

    for pairs in ((a, b), simhash.linked(near[:500], None, 4), simhash.linked(near[500:], None, 4)):
        for x, y in zip(*(p.tolist() for p in pairs)):
            group[root(x)] = root(y)
    for x in near.tolist():
        for y in near[np.bitwise_count(near.view(np.uint64) ^ np.uint64(x % 2**64)) <= 4].tolist():
            assert root(x) == root(y)


def test_near_duplicates_of_odd_rows(spark):
    texts = some_texts()
    found = {row.doc_id: row for row in simhash.near_duplicates(documents(spark, texts), 4, 4).collect()}
    assert len(found) == len(texts)
    assert {found[i].component_id for i in (60, 61, 62)} == {60} and found[60].fingerprint == 0
    assert found[63].component_id == found[0].component_id
    assert simhash.near_duplicates(documents(spark, texts).where("false"), 4, 4).count() == 0


def test_contamination_equals_brute_force(spark):
    texts = some_texts()
    items = [(1, texts[2]), (2, "w1"), (3, "w5 w6"), (4, None), (5, ""), (1, texts[2]), (6, texts[3])]
    found = decontaminate.contamination(documents(spark, texts), spark.createDataFrame(items, "item_id long, text string"), 6)
    windows = {}
    for item, text in items:
        words = (text or "").lower().split()
        for k in range(max(1, len(words) - 5) if words else 0):
            windows.setdefault(tuple(words[k : k + 6]), set()).add(item)
    for row in found.collect():
        words = [w for w in (texts[row.doc_id] or "").replace("W", "w").split()]
        hit, seen = set(), set()
        for size in {len(w) for w in windows}:
            for k in range(len(words) - size + 1):
                if (window := tuple(words[k : k + size])) in windows:
                    hit |= set(range(k, k + size))
                    seen |= windows[window]
        assert (row.n_words, row.n_hit, row.item_ids) == (len(words), len(hit), sorted(seen))


def check_backoff_scores(spark, texts):
    runs = lambda ws: Counter(tuple(ws[i : i + k]) for k in (1, 2, 3) for i in range(len(ws) - k + 1))
    words = {i: [w.decode() for w in lm_score.words_of(text)] for i, text in enumerate(texts)}
    count = Counter()
    for ws in words.values():
        count.update(runs(ws))
    n_words = sum(map(len, words.values()))

    def score(run, own):
        n = own[run]
        if count[run] > n:
            return (count[run] - n) / (count[run[:-1]] - n)
        return 0.4 * (score(run[1:], own) if len(run) > 2 else max(count[run[1:]] - n, 1) / n_words)

    found = lm_score.lm_scores(documents(spark, texts)).collect()
    assert len(found) == len(texts)
    for row in found:
        ws = words[row.doc_id]
        own, total = runs(ws), max(0, len(ws) - 1)
        mean = sum(math.log(score(tuple(ws[max(0, i - 2) : i + 1]), own)) for i in range(1, len(ws))) / max(1, total)
        assert row.n_pairs == total and (row.score == pytest.approx(mean) if total else row.score is None)


def test_backoff_scores_equal_brute_force(spark):
    check_backoff_scores(spark, some_texts())


def test_backoff_scores_over_many_parts(spark, monkeypatch):
    monkeypatch.setattr(lm_score, "PART_BYTES", 4000)
    check_backoff_scores(spark, some_texts())


def test_backoff_scores_count_every_rare_word(spark):
    draw = random.Random(8)
    words = [f"rare{k}" for k in range(70_000)] * 2
    draw.shuffle(words)
    texts = [" ".join(words[k : k + 500]) for k in range(0, len(words), 500)]
    check_backoff_scores(spark, [*texts, texts[0][:2000], "longword" * 9 + " " + "longword" * 9 + "s", None])


def test_quality_bound_is_exact_and_cutoffs_respect_it():
    assert quality.upper_bound(0, 100, 0.05) == pytest.approx(1 - 0.05 ** (1 / 100))
    good, bad = np.zeros(quality.STEPS + 1, int), np.zeros(quality.STEPS + 1, int)
    good[2], bad[100] = 2000, 50
    assert 2 < quality.choose_cutoff(good, bad, 0.01, 0.01) <= 100
    assert quality.choose_cutoff(good // 100, bad, 0.01, 0.01) is None  # too few to be sure


def test_quality_without_labels_and_text(spark):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    rows = {row.doc_id: row for row in quality.quality_verdicts(documents(spark, some_texts()), labels).collect()}
    assert all(row.kept == (not row.base_failed) for row in rows.values())
    assert rows[60].base_failed and rows[66].n_repeat_words == 5000


def test_languages_held_out(spark):
    draw = random.Random(5)
    stems = {"en": "the of and with that", "de": "der und nicht mit das", "fr": "le une avec pour dans", "es": "el una con para los"}
    rows = [(i, " ".join(draw.choices(stems[lang].split(), k=12)), lang) for i, lang in enumerate(list(stems) * 30)]
    model = language.fit_languages(spark.createDataFrame([*rows[:80], (999, None, "en"), (998, "x", None)], "doc_id long, text string, lang string"))
    assert all(model.predict(text)[0] == lang for _, text, lang in rows[80:])
    assert [model.predict(text) for text in (None, "", "12 !")] == [("und", 0.0)] * 3
    assert language.fit_languages(spark.createDataFrame([], "doc_id long, text string, lang string")).predict("the") == ("und", 0.0)


def test_toxic_words_are_found_in_disguise(spark):
    draw = random.Random(6)
    plain = [f"word{chr(97 + k)}" for k in range(26)]
    rows = [(i, " ".join(draw.choices(plain, k=20) + ["badword"] * (i % 3 == 0)), int(i % 3 == 0)) for i in range(300)]  # made up
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    lexicon = toxicity.fit_lexicon(frame.drop("toxic"), frame.drop("text"), exceptions=("badword museum",))
    text = " ".join(plain[:10])
    assert lexicon.score(f"{text} B4dw0rd") > 0.7 and lexicon.score(f"{text} bаdwоrd") > 0.7  # digits, Cyrillic letters
    assert lexicon.score(f"{text} badword museum") < 0.5 and lexicon.score(text) < 0.5 and lexicon.score(None) < 0.5
    assert toxicity.fit_lexicon(frame.drop("toxic"), frame.drop("text").where("toxic = 0")).score("badword") == 0.0


def test_conversations_read_back_with_placeholders(spark):
    part = lambda kind, text=None, reference=None, units=None: (kind, text, reference, units)
    said = [part("text", "see <|end|> <||"), part("image", None, "a.png", 2.0), part("text", "!"), part("odd")]  # made up
    rows = [(1, 1, "assistant", said), (1, 0, "user", [part("text", None)]), (1, 2, None, None)]
    messages = spark.createDataFrame(rows, f"conv_id long, turn int, role string, parts array<{chat.PART}>")
    formatted = chat.format_conversations(messages)
    row = formatted.select("*", chat.read_turns(formatted.formatted).alias("turns"), chat.learned_text(formatted.formatted, formatted.loss).alias("learned")).first()
    assert [tuple(turn) for turn in row.turns] == [("user", ""), ("assistant", "see <|end|> <||!"), ("", "")]
    assert row.learned == "see <|end|> <||!"
    image, odd = row.attachments
    assert (image.type, image.reference, image.tokens, odd.tokens) == ("image", "a.png", 512, 0)
    assert row.formatted[image.start :].startswith("<|part:image|>")


def test_captures_see_the_list_of_their_day(spark):
    entries = [("Bad.example", "spam", "2020-01-10", True), ("bad.example", "spam", "2020-02-10", False), (None, "spam", "2020-01-01", True)]
    entries = spark.createDataFrame(entries, "domain string, list string, dated_at string, listed boolean").withColumn("dated_at", chat.F.to_timestamp("dated_at"))
    days = ["2020-01-09", "2020-01-10", "2020-02-09", "2020-02-10", None]
    rows = [(k, url, day, "x") for k, day in enumerate(days) for url in ("http://u@www.BAD.example:80/a", "http://notbad.example/", None)]
    captures = spark.createDataFrame(rows, "k int, url string, fetched_at string, host string").withColumn("fetched_at", chat.F.to_timestamp("fetched_at"))
    found = url_lists.listed_captures(captures, entries)
    assert found.columns == ["k", "url", "fetched_at", "host", "lists"] and found.count() == len(rows)
    assert sorted(row.k for row in found.where("size(lists) > 0").collect()) == [1, 2]
