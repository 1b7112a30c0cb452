"""Quality rules whose cutoffs come with a guarantee.

Each rule measures a share of the text that is higher in bad documents. For
every stratum (a range of lengths) and rule, labelled documents are counted
over a fixed grid of cutoffs. From the mildest cutoff on, each is certified
while the exact binomial (Clopper-Pearson) upper bound of its false rejections
among good documents stays within the rule's share of the allowed rate; the
test stops at the first failure, so cutoffs need no further correction, and
the error level is divided by the number of strata and rules. Of the certified
cutoffs the one that best tells bad from good is used; without one, or where
the labels show no use, the rule rejects nothing in that stratum.

So with probability ``1 - error`` no stratum loses more than ``allowed`` of its
good documents by these rules. Null and empty texts have no words and fail the
base rule. Rows that repeat an id are judged apart. Without labels only the
base rules apply; without documents there are no rows.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from dassflow.runtime import fresh_path

SYMBOLS = "#*$%&|<>"
BASE = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
MEASURES = (*BASE, "n_lines", "n_upper", "n_letters")

LENGTH_EDGES = (200, 800, 3_000)  # words; each range between them is a stratum
STEPS = 200  # cutoffs are tested at every 1/200 of a share

MIN_WORDS, MAX_REPEAT_PERCENT = 50, 50


def measure(text: str | None) -> tuple[int, ...]:
    """The counts named in ``MEASURES`` for one text."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    if not words:
        return (0, 0, sum(map(text.count, SYMBOLS)), 0, 0, 0, 0, 0)
    lines = [line for line in raw.split(b"\n") if line.strip()]
    joined = np.frombuffer(b"".join(words), np.uint8)
    letters = raw.translate(None, bytes(x for x in range(128) if not chr(x).isalpha()))
    upper = len(letters) - len(letters.translate(None, bytes(range(65, 91))))
    return (
        len(words),
        int(((joined & 0xC0) != 0x80).sum()),  # bytes that begin a character
        sum(map(text.count, SYMBOLS)),
        len(lines) - len(set(lines)),
        repeated_words(words),
        len(lines),
        upper,
        len(letters),
    )


def repeated_words(words: list[bytes]) -> int:
    """Words inside windows of three words that the text has at least twice."""
    if len(words) < 4:
        return 0
    number: dict[bytes, int] = {}
    ids = np.array([number.setdefault(word, len(number)) for word in words], np.int64)
    n = len(number)
    pair = np.unique(ids[:-1] * n + ids[1:], return_inverse=True)[1]
    _, place, count = np.unique(pair[:-1] * n + ids[2:], return_inverse=True, return_counts=True)
    again = count[place] > 1
    covered = np.zeros(len(words), bool)
    for shift in range(3):
        covered[shift : shift + len(again)] |= again
    return int(covered.sum())


@F.arrow_udf(StructType([StructField(name, LongType()) for name in MEASURES]))
def measures(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    for texts in batches:
        columns = zip(*(measure(text.as_py()) for text in texts)) if len(texts) else [[]] * len(MEASURES)
        yield pa.StructArray.from_arrays([pa.array(column, pa.int64()) for column in columns], MEASURES)


def shares() -> dict[str, Column]:
    """The share that each rule looks at, from 0 to 1."""
    part = lambda a, b: F.least(F.lit(1.0), F.coalesce(F.try_divide(F.col(a), F.col(b)), F.lit(0.0)))
    return {
        "symbols": part("n_symbols", "n_words"),
        "repeated_lines": part("n_dup_lines", "n_lines"),
        "repeated_words": part("n_repeat_words", "n_words"),
        "capitals": part("n_upper", "n_letters"),
    }


def stratum() -> Column:
    return sum((F.col("n_words") >= edge).cast("int") for edge in LENGTH_EDGES)


def base_failed() -> Column:
    return (F.col("n_words") < MIN_WORDS) | (100 * F.col("n_repeat_words") > MAX_REPEAT_PERCENT * F.col("n_words"))


def at_most(k: int, n: int, rate: float) -> float:
    """Probability of at most ``k`` < ``n`` cases among ``n``, at a cost that doesn't grow with them.

    It equals an incomplete beta function, evaluated by its continued fraction
    (DLMF 8.17.22) on the side where that converges fast.
    """
    a, b, x = k + 1.0, float(n - k), rate
    flipped = x > (a + 1) / (a + b + 2)
    if flipped:
        a, b, x = b, a, 1 - x
    front = math.exp(math.lgamma(a + b) - math.lgamma(a) - math.lgamma(b) + a * math.log(x) + b * math.log1p(-x)) / a
    tiny = 1e-300
    value, up, down = 1.0, 1.0, 0.0
    for m in range(10_000):
        odd = -(a + m) * (a + b + m) * x / ((a + 2 * m) * (a + 2 * m + 1))
        even = (m + 1) * (b - m - 1) * x / ((a + 2 * m + 1) * (a + 2 * m + 2))
        for term in (odd, even):
            down = 1 / (1 + term * down or tiny)
            up = 1 + term / up or tiny
            value *= up * down
        if abs(up * down - 1) < 1e-14:
            break
    return front / value if flipped else 1 - front / value


def upper_bound(k: int, n: int, error: float) -> float:
    """Clopper-Pearson upper bound of a rate, of which ``k`` cases were seen in ``n``."""
    if k >= n:
        return 1.0
    low, high = k / n, 1.0
    for _ in range(50):
        rate = (low + high) / 2
        low, high = (rate, high) if at_most(k, n, rate) > error else (low, rate)
    return high


def choose_cutoff(good: np.ndarray, bad: np.ndarray, allowed: float, error: float) -> int | None:
    """The step from which to reject, given the numbers of good and bad documents at each step of a share."""
    rejected_good, rejected_bad = good[::-1].cumsum()[::-1], bad[::-1].cumsum()[::-1]
    n_good, n_bad = good.sum(), max(1, bad.sum())
    best, cutoff = 0.0, None
    for step in range(STEPS, 0, -1):
        if not n_good or upper_bound(int(rejected_good[step]), int(n_good), error) > allowed:
            break
        gain = rejected_bad[step] / n_bad - 10 * rejected_good[step] / n_good  # a lost good document weighs ten bad ones
        if gain > best:
            best, cutoff = gain, step
    return cutoff


def fit_cutoffs(measured: DataFrame, labels: DataFrame, allowed: float, error: float) -> list[tuple[int, str, float]]:
    """``(stratum, rule, cutoff)`` for every rule that may reject, from all labelled documents (doc_id, quality 0 or 1).

    The driver reads one row for each stratum, rule, step and label at most.
    """
    rules = shares()
    step = lambda share: F.floor(share * STEPS).cast("int")
    found = measured.where(~base_failed()).join(labels.select("doc_id", "quality"), "doc_id")
    stepped = found.select("quality", stratum().alias("stratum"), F.explode(F.array(*(F.struct(F.lit(name).alias("rule"), step(share).alias("step")) for name, share in rules.items()))).alias("at"))
    counts = {(s, name): np.zeros((2, STEPS + 1), np.int64) for s in range(len(LENGTH_EDGES) + 1) for name in rules}
    for row in stepped.where("quality in (0, 1)").groupBy("stratum", "at.rule", "at.step", "quality").count().collect():
        counts[row.stratum, row.rule][row.quality, row.step] = row["count"]
    cutoffs = {key: choose_cutoff(good, bad, allowed / len(rules), error / len(counts)) for key, (bad, good) in counts.items()}
    return [(s, name, step / STEPS) for (s, name), step in cutoffs.items() if step is not None]


def quality_verdicts(docs: DataFrame, labels: DataFrame, allowed: float = 0.02, error: float = 0.05) -> DataFrame:
    """Every document (doc_id, text) with its measures, ``base_failed``, the rules that reject it and ``kept``."""
    path = fresh_path(docs.sparkSession, "quality-measures")
    docs.select("doc_id", measures(F.col("text")).alias("m")).select("doc_id", "m.*").write.parquet(path)
    measured = docs.sparkSession.read.parquet(path)
    rules = shares()
    rejected = [F.when((stratum() == s) & (F.floor(rules[name] * STEPS) >= round(cutoff * STEPS)), F.lit(name)) for s, name, cutoff in fit_cutoffs(measured, labels, allowed, error)]
    judged = measured.withColumn("base_failed", base_failed()).withColumn("rejected_by", F.array_compact(F.array(*rejected)) if rejected else F.array().cast("array<string>"))
    return judged.withColumn("kept", ~F.col("base_failed") & (F.size("rejected_by") == 0))
