"""The corpus jobs over stored tables, odd rows included, against plain restatements of their rules."""

from __future__ import annotations

import hashlib
import os
import re
import struct
import zlib
from collections import Counter

import pytest
import xxhash
from tokenizers import Tokenizer

import corpus_pipeline
from dassflow.llm import decontaminate, lm_score, quality, queries, url_lists
from dassflow.llm.chat import PART, format_conversations
from tests.conftest import data_dir

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def stored(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "documents.parquet")).select("doc_id", "text").collect()


def measures(text):
    words = WORD.findall(text)
    windows = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    times = Counter(windows)
    repeated = {i + k for i, window in enumerate(windows) if times[window] > 1 for k in range(3)}
    lines = Counter(line for line in text.split("\n") if WORD.search(line))
    symbols = len(re.findall(r"[#*$%&|<>]", text))
    failed = len(words) < 50 or 100 * len(repeated) > 50 * len(words)
    return len(words), sum(map(len, words)), symbols, sum(lines.values()) - len(lines), len(repeated), failed


def test_quality_measures(spark, stored):
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    found = queries.quality_rules(spark, data_dir("odd")).collect()
    assert Counter((row.doc_id, *(row[name] for name in names)) for row in found) == Counter((row.doc_id, *measures(row.text or "")) for row in stored)
    assert not any(row.kept and row.base_failed for row in found)


def fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda letter: letter[0].lower(), text))
    shingles = [" ".join(words[i : i + 4]) for i in range(max(1, len(words) - 3))] if words else []
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def test_simhash_components(spark, stored):
    prints = [(row.doc_id, fingerprint(row.text or "")) for row in stored]
    component = {x: x for _, x in prints}  # of each fingerprint, by repeated search
    for start in component:
        reached, new = {start}, [start]
        while component[start] == start and new:
            x = new.pop()
            near = {y for y in component if (x ^ y).bit_count() <= 4} - reached
            reached |= near
            new += near
        for y in reached:
            component[y] = min(component[y], start)
    least = {}
    for doc_id, x in prints:
        if doc_id is not None:
            least[component[x]] = min(doc_id, least.get(component[x], doc_id))
    found = queries.simhash_components(spark, data_dir("odd")).collect()
    expected = Counter((doc_id, f"{x:016x}", least.get(component[x])) for doc_id, x in prints)
    assert Counter((row.doc_id, row.fingerprint, row.component_id) for row in found) == expected


def test_token_files(spark, stored):
    library = Tokenizer.from_file(queries.tokenizer_path("word_bpe_49k.json"))
    found = sorted(queries.token_files(spark, data_dir("odd")).collect(), key=lambda row: row.start)
    place, expected = 0, Counter()
    for row in stored:
        ids = [*library.encode(row.text or "", add_special_tokens=False).ids, queries.END_OF_DOCUMENT]
        expected[row.doc_id, len(ids), zlib.crc32(struct.pack(f"<{len(ids)}I", *ids))] += 1
    assert Counter((row.doc_id, row.n_tokens, row.ids_crc32) for row in found) == expected
    for row in found:
        assert row.start == place
        place += row.n_tokens


def test_empty_tables(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    labels = spark.createDataFrame([], "doc_id long, quality int")
    assert quality.quality_verdicts(docs, labels).count() == 0
    assert decontaminate.contamination(docs, spark.createDataFrame([(1, "a b")], "item_id long, text string"), 10).count() == 0
    assert lm_score.lm_scores(docs).count() == 0
    assert format_conversations(spark.createDataFrame([], f"conv_id long, turn int, role string, parts array<{PART}>")).count() == 0
    captures = spark.createDataFrame([("http://a.test", None)], "url string, fetched_at timestamp")
    entries = spark.createDataFrame([], "domain string, list string, dated_at timestamp, listed boolean")
    assert url_lists.listed_captures(captures.where("false"), entries).count() == 0
    assert url_lists.listed_captures(captures, entries).first().lists == []


def test_the_whole_pipeline(spark, tmp_path):
    """Made-up documents: one in ten has a word that the labels call toxic, one holds a benchmark passage, one is a copy."""
    text = lambda i: " ".join(hashlib.sha256(f"{i} {k}".encode()).hexdigest()[:6].translate(str.maketrans("0123456789", "ghijklmnop")) for k in range(40))
    texts = {i: text(i) + " badword" * (i % 10 == 0) for i in range(200)} | {200: text(1), 201: "see " + text("item"), 202: None, 203: "12 !"}
    spark.createDataFrame([(i, x, "en") for i, x in texts.items()], "doc_id long, text string, lang string").write.parquet(str(tmp_path / "documents.parquet"))
    spark.createDataFrame([(i, 1, int(i % 10 == 0)) for i in range(200)], "doc_id long, quality int, toxic int").write.parquet(str(tmp_path / "labels.parquet"))
    spark.createDataFrame([(1, text("item"))], "item_id long, text string").write.parquet(str(tmp_path / "benchmark.parquet"))
    left = {row.doc_id: row.ids for row in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert set(left) == {i for i in range(200) if i % 10}
    decode = queries.byte_bpe(spark, queries.tokenizer_path("byte_bpe_50k.tiktoken"))[1]
    ids = spark.createDataFrame([(7, left[7])], "doc_id long, ids array<int>")
    assert bytes(ids.select(decode("ids")).first()[0]).decode() == texts[7]
