"""Language-model scores by stupid backoff over the counts of the whole corpus.

Every word and every run of two or three words has a count of its own, however
rare it is. Words and runs are known by 56-bit hashes, of which a part in ten
thousand would coincide among ten trillion runs. The documents are dealt into
parts that fit a worker. Each part sends its distinct hashes and their counts to
the ranges that the hashes fall in, each range adds up what all parts sent and
answers every part in the order it asked, and the part scores its documents. A
part sends nothing to ranges without a hash of its own, so the rows that are
exchanged never outnumber the runs. A part names a hash once, so a frequent run weighs no more than a
rare one, and neither the vocabulary nor the counts ever stand in one place.

Each word but a text's first is scored after the two words before it, or the
one there is. A document's own occurrences of a run are taken off the counts
first, so that it can't vouch for itself: with ``n`` of them, c after (a, b)
scores ``(count(a, b, c) - n) / (count(a, b) - n)`` if anything is left, and else
``BACKOFF`` times the score of c after b. That is
``(count(b, c) - n) / (count(b) - n)`` with the ``n`` of the pair, or else
``BACKOFF * max(count(c) - n, 1) / N``, where N is the number of words.

Words are runs of letters, digits and characters beyond ASCII, with A-Z
lowered. A text with fewer than two words (null and empty ones too) has no
pairs and a null score. Repeated rows are all kept and count in the corpus as
often as they occur. An empty table gives no rows.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

BACKOFF = 0.4
ORDER = 3  # words in the longest run that is counted
PART_BYTES = 6 << 20  # of text
HASH_BITS = 56  # that are exchanged

SEPARATORS = bytes(x if chr(x).isalnum() or x > 127 else 32 for x in range(256))


def words_of(text: str | None) -> list[bytes]:
    return (text or "").encode().lower().translate(SEPARATORS).split()


def mixed(x: np.ndarray) -> np.ndarray:
    """Spread 64-bit values over the whole range, one to one (the last steps of SplitMix64)."""
    x = x + np.uint64(0x9E3779B97F4A7C15)
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def word_hashes(joined: bytes, sizes: np.ndarray) -> np.ndarray:
    """Hashes of the words that stand in ``joined`` without gaps, taken eight bytes at a time."""
    eights = np.ndarray(len(joined) + 1, "<u8", joined + bytes(8), strides=(1,))
    hashes = np.zeros(len(sizes), np.uint64)
    word, at, left = np.arange(len(sizes)), np.cumsum(sizes) - sizes, sizes
    while len(word):
        unused = (8 * (8 - np.minimum(left, 8))).astype(np.uint64)
        hashes[word] = mixed(hashes[word] ^ (eights[at] << unused))
        more = left > 8
        word, at, left = word[more], at[more] + 8, left[more] - 8
    return hashes


def runs_of(texts: pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray, list[np.ndarray]]:
    """For every word its text and its place there, and for 1 to ORDER words the hash of the run that ends with it (0 if the text begins later)."""
    joined, sizes, lengths = [], array("q"), []
    for text in texts:
        words = words_of(text.as_py())
        joined.append(b"".join(words))
        sizes.extend(map(len, words))
        lengths.append(len(words))
    lengths = np.array(lengths, np.int64)
    document = np.repeat(np.arange(len(lengths)), lengths)
    place = np.arange(len(document)) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    runs = [word_hashes(b"".join(joined), np.array(sizes, np.int64))]
    for k in range(1, ORDER):
        longer = np.zeros_like(runs[0])
        longer[1:] = mixed(runs[-1][:-1] * np.uint64(0xD6E8FEB86659FD93) + runs[0][1:])
        longer[place < k] = 0
        runs.append(longer)
    return document, place, runs


def packed(values: np.ndarray) -> bytes:
    """64-bit values by rank of their bytes, so that the zeros of small ones stand together, compressed after their number."""
    ranked = values.view(np.uint8).reshape(-1, 8).T.tobytes()
    return len(values).to_bytes(8, "little") + pa.compress(ranked, "zstd", asbytes=True)


def unpacked(data: bytes) -> np.ndarray:
    size = 8 * int.from_bytes(data[:8], "little")
    ranked = np.frombuffer(pa.decompress(data[8:], size, "zstd"), np.uint8)
    return np.ascontiguousarray(ranked.reshape(8, -1).T).view(np.uint64).ravel()


def lm_scores(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``n_pairs`` and the mean log-``score`` of a pair's second word for every row of ``docs`` (doc_id, text)."""
    size = docs.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = size // PART_BYTES + 1
    starts = np.array([(k << HASH_BITS) // parts for k in range(parts)], np.uint64)  # of the ranges

    def ask(part: pa.Table) -> pa.Table:
        document, _, runs = runs_of(part["text"])
        hashes, counts = np.unique(np.concatenate(runs) >> np.uint64(64 - HASH_BITS), return_counts=True)
        cuts = [*np.searchsorted(hashes, starts).tolist(), len(hashes)]
        asked_of = [k for k in range(parts) if k == 0 or cuts[k] < cuts[k + 1]]  # the first range adds up the words of all parts
        rows = [(packed(np.diff(hashes[cuts[k] : cuts[k + 1]], prepend=np.uint64(0))), packed(counts[cuts[k] : cuts[k + 1]])) for k in asked_of]
        found = {"part": [part["part"][0].as_py()] * len(rows), "range": asked_of, "words": [len(document)] * len(rows)}
        return pa.table(found | dict(zip(("hashes", "counts"), zip(*rows))), asked)

    def answer(sent: pa.Table) -> pa.Table:
        hashes = [np.cumsum(unpacked(x.as_py()), dtype=np.uint64) for x in sent["hashes"]]
        counts = np.concatenate([unpacked(x.as_py()) for x in sent["counts"]])
        _, which = np.unique(np.concatenate(hashes), return_inverse=True)
        totals = np.bincount(which, counts).astype(np.int64)[which]
        replies = [packed(x) for x in np.split(totals, np.cumsum([len(x) for x in hashes])[:-1])]
        words = sum(sent["words"].to_pylist())
        return pa.table({"part": sent["part"], "range": sent["range"], "words": [words] * len(sent), "totals": replies}, answered)

    def score(part: pa.Table, answers: pa.Table) -> pa.Table:
        document, place, runs = runs_of(part["text"])
        answers = answers.sort_by("range")
        totals = np.concatenate([unpacked(x.as_py()) for x in answers["totals"]]).astype(np.int64)
        _, which = np.unique(np.concatenate(runs) >> np.uint64(64 - HASH_BITS), return_inverse=True)
        which = np.split(which, ORDER)
        scores = np.zeros(len(document))
        for k in range(1, ORDER):
            _, same, own = np.unique(document << 32 | which[k], return_inverse=True, return_counts=True)
            own = own[same]
            if k == 1:
                scores = np.log(np.maximum(totals[which[0]] - own, 1) / max(1, answers["words"][0].as_py()))
            left = totals[which[k]] - own
            seen = (left > 0) & (place >= k)
            scores[place >= k] += np.log(BACKOFF)
            at = np.flatnonzero(seen)
            scores[at] = np.log(left[at] / (totals[which[k - 1][at - 1]] - own[at]))
        n = np.bincount(document[place > 0], minlength=len(part))
        total = np.bincount(document[place > 0], scores[place > 0], len(part))
        mean = pa.array(total / np.maximum(n, 1), mask=n == 0)
        return pa.table({"doc_id": part["doc_id"], "n_pairs": n, "score": mean}, scored)

    asked = pa.schema({"part": pa.int64(), "range": pa.int64(), "words": pa.int64(), "hashes": pa.binary(), "counts": pa.binary()})
    answered = pa.schema({"part": pa.int64(), "range": pa.int64(), "words": pa.int64(), "totals": pa.binary()})
    scored = pa.schema({"doc_id": pa.int64(), "n_pairs": pa.int64(), "score": pa.float64()})
    dealt = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").withColumn("part", F.pmod(F.xxhash64("doc_id", "text"), F.lit(parts)))
    requests = dealt.groupBy("part").applyInArrow(ask, "part long, range long, words long, hashes binary, counts binary")
    answers = requests.groupBy("range").applyInArrow(answer, "part long, range long, words long, totals binary")
    return dealt.groupBy("part").cogroup(answers.groupBy("part")).applyInArrow(score, "doc_id long, n_pairs long, score double")
