"""Toxicity scores from a weighted lexicon.

Texts are folded first: compatibility forms, look-alike letters of other
scripts and digits written for letters become plain letters, and signs become
spaces. The lexicon holds word beginnings and whole words with weights, learned
as log-odds from labelled documents, and exception phrases, in which a hit
does not count. One Aho-Corasick pass finds them all; the longest match at a
word decides. The sum of the weights, in itself and by length, gives the score
through a logistic curve.

Lexicon and curve are fitted on at most ``SAMPLE`` labelled documents. The
lexicon keeps every term that is in ``LEAST_DOCUMENTS`` toxic ones and weighs
``LEAST_WEIGHT`` or more; only the sample bounds their number. Null
and empty texts score like texts without a hit. Without labels of both kinds
every score is 0.
"""

from __future__ import annotations

import math
import unicodedata
from collections import Counter
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cached_property

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.llm.sampling import bounded_sample
from dassflow.runtime import fresh_path

SAMPLE = 20_000
FOLDS = 5
LEAST_DOCUMENTS = 3
LEAST_WEIGHT = 3.0  # about twenty times likelier in toxic documents
BEGINNINGS = range(4, 10)  # lengths of the word beginnings that may become terms

# What looks like a Latin letter: digits and signs, Cyrillic, Greek. l and i count as one letter.
LOOK_ALIKES = str.maketrans(
    "0134578@$" "lı" "авеёкмнорстухіјѕԁ" "αβεικνορτυχ",
    "oieastbas" "ii" "abeekmhopctyxijsd" "abeikvoptux",
)
SIGNS = {ord(sign): " " for sign in "\t\n\r\x0b\x0c!\"#%&'()*+,-./:;<=>?[\\]^_`{|}~–—…«»„“”’¿¡"}
UNSEEN = dict.fromkeys((0xAD, 0x200B, 0x200C, 0x200D, 0x2060, 0xFEFF))
FOLDED = {**LOOK_ALIKES, **SIGNS, **UNSEEN}


def fold(text: str | None) -> str:
    """The text in plain letters, with a space before and after every word."""
    text = text or ""
    if not text.isascii():
        text = unicodedata.normalize("NFKC", text)
    return f" {' '.join(text.lower().translate(FOLDED).split())} "


def terms_of(folded: str) -> set[str]:
    """Whole words and word beginnings that the lexicon may hold; a leading space marks the beginning."""
    words = set(folded.split())
    return {f" {word} " for word in words} | {f" {word[:size]}" for word in words for size in BEGINNINGS if len(word) >= size}


@dataclass(frozen=True)
class Lexicon:
    weights: dict[str, float]
    exceptions: tuple[str, ...]
    curve: tuple[float, ...] = ()

    @cached_property
    def matcher(self) -> ahocorasick.Automaton:
        found = ahocorasick.Automaton()
        for term, weight in self.weights.items():
            found.add_word(term, (len(term), weight))
        for phrase in self.exceptions:
            found.add_word(phrase, (len(phrase), 0.0))
        found.make_automaton()
        return found

    def hits(self, folded: str) -> float:
        """Sum of the weights of all words that a term matches and no exception covers."""
        if not self.weights:
            return 0.0
        best: dict[int, tuple[int, float]] = {}
        for end, (size, weight) in self.matcher.iter(folded):
            start = end - size + 1
            if size > best.get(start, (0, 0.0))[0]:
                best[start] = (size, weight)
        total, free = 0.0, 0
        for start, (size, weight) in sorted(best.items()):
            if weight == 0.0:
                free = max(free, start + size - 1)  # the closing space may open the next word
            elif start >= free:
                total += weight
        return total

    def measures(self, text: str | None) -> list[float]:
        folded = fold(text)
        total, words = self.hits(folded), folded.count(" ") - 1
        return [1.0, math.log1p(total), math.log1p(100 * total / (words + 5)), math.log1p(words)]

    def score(self, text: str | None) -> float:
        if not self.curve:
            return 0.0
        z = float(np.dot(self.curve, self.measures(text)))
        return 1 / (1 + math.exp(-max(-50.0, min(50.0, z))))


def fit_curve(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Logistic regression by Newton's method; the penalty leaves out the first column."""
    ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    weights = np.zeros(x.shape[1])
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
        weights += np.linalg.solve(x.T @ (x * (p * (1 - p) + 1e-9)[:, None]) + ridge, x.T @ (y - p) - ridge @ weights)
    return weights


def fit_lexicon(docs: DataFrame, labels: DataFrame, exceptions: tuple[str, ...] = ()) -> Lexicon:
    """Learn from ``docs`` (doc_id, text) with ``labels`` (doc_id, toxic 0 or 1).

    The whole sample chooses the terms. For the curve each of ``FOLDS`` parts is
    measured with a lexicon of the other parts, so that every label serves both
    and few are enough. ``exceptions`` are phrases beside the learned ones.
    """
    spark = docs.sparkSession
    chosen = bounded_sample(labels.where("toxic in (0, 1)").select("doc_id", "toxic", F.lit(0).alias("all")), "doc_id", "all", SAMPLE).drop("all")
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").withColumn("fold", F.pmod(F.xxhash64("doc_id", F.lit(3)), F.lit(FOLDS)).cast("int"))

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = Counter()
        for batch in batches:
            for text, toxic, fold_of in zip(*(batch.column(name).to_pylist() for name in ("text", "toxic", "fold"))):
                seen.update((term, 2 * fold_of + toxic) for term in ["", *terms_of(fold(text))])
                if len(seen) > 250_000:
                    yield counted(seen)
                    seen = Counter()
        yield counted(seen)

    def counted(seen: Counter) -> pa.RecordBatch:
        terms, groups = zip(*seen) if seen else ((), ())
        return pa.RecordBatch.from_arrays([pa.array(terms, pa.string()), pa.array(groups, pa.int32()), pa.array(seen.values(), pa.int64())], ["term", "group", "n"])

    terms_path = fresh_path(spark, "toxicity-terms")
    by_group = [F.sum(F.when(F.col("group") == g, F.col("n")).otherwise(0)).alias(f"n{g}") for g in range(2 * FOLDS)]
    terms = sample.select("text", "toxic", "fold").mapInArrow(count_terms, "term string, group int, n long").groupBy("term").agg(*by_group)
    terms.where(sum(F.col(f"n{g}") for g in range(2 * FOLDS)) >= LEAST_DOCUMENTS).write.parquet(terms_path)
    terms = spark.read.parquet(terms_path)
    documents = terms.where("term = ''").first()
    if not documents or not all(sum(documents[1 + toxic :: 2]) for toxic in (0, 1)):
        return Lexicon({}, ())

    strong, harmless = [], []  # for the lexicon without each fold, and the one of all
    for left_out in range(FOLDS + 1):
        groups = [[2 * k + toxic for k in range(FOLDS) if k != left_out] for toxic in (0, 1)]
        clean, toxic = (sum(F.col(f"n{g}") for g in of) for of in groups)
        n_clean, n_toxic = (sum(documents[f"n{g}"] for g in of) for of in groups)
        weight = F.log((toxic + 0.5) / (n_toxic + 1)) - F.log((clean + 0.5) / (n_clean + 1))
        strong.append(F.when((toxic >= LEAST_DOCUMENTS) & (weight >= LEAST_WEIGHT), weight))
        harmless.append(weight < 0.5)
    rated = terms.where("term != ''").select("term", F.array(*strong).alias("weights"), F.array(*harmless).alias("harmless"))
    weights = {row.term: row.weights for row in rated.where(F.exists("weights", lambda w: w.isNotNull())).select("term", "weights").collect()}
    # Words of clean documents that begin like a term of the lexicon.
    stems = spark.createDataFrame([(term,) for term in weights] or [("",)], "stem string")
    beginnings = F.transform(F.sequence(F.lit(5), F.length("term")), lambda k: F.substring("term", F.lit(1), k))
    clean_words = rated.where(F.endswith("term", F.lit(" ")) & F.exists("harmless", lambda h: h)).select("term", "harmless", F.explode(beginnings).alias("stem"))
    learned = clean_words.join(F.broadcast(stems), "stem").collect()

    def without(left_out: int) -> Lexicon:
        own = {term: found[left_out] for term, found in weights.items() if found[left_out] is not None}
        known = {row.term for row in learned if row.harmless[left_out] and row.stem in own}
        return Lexicon(own, tuple(sorted({*known, *map(fold, exceptions)} - {*own, "  "})))

    lexicons = [without(k) for k in range(FOLDS + 1)]

    @F.arrow_udf("array<double>")
    def measured(texts: pa.Array, folds: pa.Array) -> pa.Array:
        return pa.array([lexicons[k].measures(text) for text, k in zip(texts.to_pylist(), folds.to_pylist())], pa.list_(pa.float64()))

    rows = sample.select("toxic", measured("text", "fold").alias("x")).collect()
    curve = fit_curve(np.array([row.x for row in rows]), np.array([row.toxic for row in rows], float))
    return Lexicon(lexicons[FOLDS].weights, lexicons[FOLDS].exceptions, tuple(curve.tolist()))


def toxicity_of(lexicon: Lexicon) -> Callable[[Column], Column]:
    """A function on text columns that gives the score, from 0 to 1."""

    @F.arrow_udf("double")
    def score(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([lexicon.score(text.as_py()) for text in texts], pa.float64())

    return score.asNondeterministic()
