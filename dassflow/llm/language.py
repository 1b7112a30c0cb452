"""Language identification in two steps: the family first, then its languages.

Texts become normalised counts of hashed letter n-grams. One linear support
vector machine for each family tells it from the rest; within the winning
family, one for each pair of languages votes. Only sister languages compete
directly, so a machine can spend its weights on what tells them apart.

The machines are fitted on at most ``SAMPLE`` labelled documents, spread over
the languages; each is trained in its own task. Labels may be null or missing.
A text that is null or has no letter is ``und`` with score 0. With one learned
language every text with letters gets it; with none all are ``und``.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType, StructField, StructType

from dassflow.llm.sampling import bounded_sample

UNKNOWN = "und"
SAMPLE = 2_400
HASH_BITS = 12

# Languages by family (ISO 639-1); one that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nl", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "indic": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "turkic": ("az", "kk", "ky", "tr", "uz"),
    "uralic": ("et", "fi", "hu"),
}


def family_of(language: str) -> str:
    return next((family for family, members in FAMILIES.items() if language in members), language)


@cache
def letters() -> np.ndarray:
    """Whether each code point is a letter."""
    return np.fromiter((chr(code).isalpha() for code in range(0x110000)), bool, 0x110000)


def features(text: str | None) -> np.ndarray | None:
    """Hashed counts of letter n-grams of one to four characters, as a unit vector; None without a letter."""
    codes = np.frombuffer((text or "").lower().encode("utf-32-le", "replace"), np.uint32)
    inside = letters()[codes]
    if not inside.any():
        return None
    codes = np.concatenate([[0], np.where(inside, codes, 0), [0]]).astype(np.uint32)
    counts = np.zeros(1 << HASH_BITS)
    grams = np.zeros(len(codes), np.uint32)
    for size in range(1, 5):
        grams = grams[: len(codes) - size + 1] * np.uint32(0x01000193) + codes[size - 1 :]
        middle = codes[size // 2 : size // 2 + len(grams)]  # a gap may only lie at the edges
        slot = (grams[middle != 0] * np.uint32(0x9E3779B1)) >> np.uint32(32 - HASH_BITS)
        counts += np.bincount(slot, minlength=len(counts))
    counts = np.sqrt(counts)
    return counts / np.linalg.norm(counts)


def fit_machine(x: np.ndarray, y: np.ndarray, penalty: float = 1e-3, rounds: int = 200) -> np.ndarray:
    """Weights of a linear support vector machine (squared hinge loss) for labels -1 and 1."""
    share = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum()))  # both sides weigh the same
    share = share.astype(np.float32)
    weights = ahead = np.zeros(x.shape[1], np.float32)
    step = 1 / (4 + penalty)  # rows have length sqrt(2) at most
    for k in range(rounds):
        slack = np.maximum(0, 1 - y * (x @ ahead))
        gradient = np.float32(penalty) * ahead - 2 * x.T @ (share * slack * y)
        after = ahead - np.float32(step) * gradient
        ahead = after + np.float32(k / (k + 3)) * (after - weights)
        weights = after
    return weights


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    machines: dict[tuple[str, str], np.ndarray]  # by (family, "") or (language, language)

    def margin(self, machine: tuple[str, str], x: np.ndarray) -> float:
        weights = self.machines[machine]
        return float(x @ weights[:-1] + weights[-1])

    def predict(self, text: str | None) -> tuple[str, float]:
        x = features(text) if self.languages else None
        if x is None:
            return UNKNOWN, 0.0
        families = sorted({family_of(language) for language in self.languages})
        margins = {family: self.margin((family, ""), x) for family in families} if len(families) > 1 else {families[0]: 9.0}
        family = max(margins, key=margins.get)
        rivals = [language for language in self.languages if family_of(language) == family]
        won = dict.fromkeys(rivals, 0.0)
        least = dict.fromkeys(rivals, margins[family])
        for i, one in enumerate(rivals):
            for two in rivals[i + 1 :]:
                margin = self.margin((one, two), x)
                winner = one if margin >= 0 else two
                won[winner] += 1 + np.tanh(abs(margin)) / len(rivals)  # margins only break ties of votes
                least[one], least[two] = min(least[one], margin), min(least[two], -margin)
        best = max(won, key=won.get)
        return best, float(1 / (1 + np.exp(-6 * least[best])))


def fit_languages(docs: DataFrame) -> LanguageModel:
    """Learn from ``docs`` (doc_id, text, lang); rows without a text or label are left out."""
    spark = docs.sparkSession
    known = docs.select("doc_id", "text", "lang").where("text is not null and lang is not null")
    languages = sorted(row.lang for row in known.select("lang").distinct().collect())
    if not languages:
        return LanguageModel((), {})
    roles = [(language, family, "", 1 if family_of(language) == family else -1) for language in languages for family in {family_of(x) for x in languages}]
    roles += [(x, *sorted((x, y)), 1 if x < y else -1) for x in languages for y in languages if x != y and family_of(x) == family_of(y)]
    roles = spark.createDataFrame(roles, "lang string, one string, two string, side int")

    def train(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        x = np.zeros((len(rows), (1 << HASH_BITS) + 1), np.float32)
        for row, text in zip(x, rows["text"]):
            if (found := features(text)) is not None:
                row[:-1] = found
        x[:, -1] = 1  # for the bias
        weights = fit_machine(x, rows["side"].to_numpy(np.float32))
        return pd.DataFrame({"one": [key[0]], "two": [key[1]], "weights": [weights.tolist()]})

    sample = bounded_sample(known, "doc_id", "lang", max(20, SAMPLE // len(languages)))
    fitted = sample.join(F.broadcast(roles), "lang").groupBy("one", "two").applyInPandas(train, "one string, two string, weights array<double>")
    return LanguageModel(tuple(languages), {(row.one, row.two): np.array(row.weights) for row in fitted.collect()})


def language_of(model: LanguageModel) -> Callable[[Column], Column]:
    """A function on text columns that gives ``lang`` and ``score`` (0 to 1)."""

    @F.arrow_udf(StructType([StructField("lang", StringType()), StructField("score", DoubleType())]))
    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            found = [model.predict(text.as_py()) for text in texts]
            yield pa.StructArray.from_arrays([pa.array([x[0] for x in found], pa.string()), pa.array([x[1] for x in found], pa.float64())], ["lang", "score"])

    return predict.asNondeterministic()
