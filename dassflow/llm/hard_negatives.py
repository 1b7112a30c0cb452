"""Hard negatives for contrastive training, found by Fagin's threshold algorithm.

An anchor's positives are its best-scoring rows of the same label. For each of
them the hard negatives are the best rows of other labels whose score lies in a
window below the positive's: close enough to be hard, far enough not to be
mislabelled. Scores are inner products of vectors in whole numbers.

The rows are dealt into blocks. A block keeps one list of its rows for each
dimension, sorted by that component. A search reads all lists from both ends,
scores every row it meets, and adds up what a row further down could still
reach, seen from the end that the sign of the anchor's component favours. It stops once this threshold is
strictly below the last place of every window, so ties are settled by the least
id. Blocks are searched on their own and their few best rows are ranked
together. Anchors stream past each block, so no task holds them all.

Higher scores come first, then lesser ids. Rows without id, label or vector, with
a null or non-finite component, or with another number of dimensions than most
take no part. Rows that repeat an id are different rows, but none is its own
positive or negative. Scores are exact below 2^53. Anchors without a positive,
and empty tables, give no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from dassflow.runtime import fresh_path

BLOCK_ROWS = 4_096
FIRST_DEPTH = 64  # places that the first step reads at both ends of each list; every step reads as many again
ANCHORS_AT_ONCE = 256

WINDOWS = "array<struct<positive_id:long,positive_score:long,low:long,high:long>>"
FOUND = "anchor long, anchor_id long, positive_id long, positive_score long, found_id long, score long"
EVERY_SCORE = 2**62


class Block:
    """Rows with one sorted list for each dimension."""

    def __init__(self, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray, lists: np.ndarray):
        self.ids, self.labels, self.vectors = ids, labels, vectors
        self.sorted = np.take_along_axis(vectors, lists.T, 0)  # each dimension's components, least first
        place = np.arange(len(ids))
        depth = np.empty_like(lists)
        np.put_along_axis(depth, lists, np.minimum(place, place[::-1])[None].astype(lists.dtype), 1)
        self.depth = depth.min(0)  # how deep the lists are read, from both ends, until a row is met
        self.order = np.argsort(self.depth, kind="stable")

    def threshold(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        """The most that a row below ``depth`` in all lists can score with each anchor."""
        return np.maximum(anchors, 0) @ self.sorted[-depth] + np.minimum(anchors, 0) @ self.sorted[depth - 1]

    def best(self, anchors: np.ndarray, asked: list[tuple], k: int, same_label: bool) -> Iterator[tuple[int, list[tuple[np.ndarray, np.ndarray]]]]:
        """For each anchor its place in ``asked`` (id, label, lowest and highest scores of its windows) and the first ``k`` rows of each window."""
        left, met, depth = np.arange(len(anchors)), 0, FIRST_DEPTH
        scores = np.empty((len(anchors), len(self.ids)))
        while len(left):
            upto = int(np.searchsorted(self.depth[self.order], depth))
            new, seen = self.order[met:upto], self.order[:upto]
            scores[left, met:upto] = anchors[left] @ self.vectors[new].T
            whole = upto == len(self.ids)
            threshold = np.full(len(left), -np.inf) if whole else self.threshold(anchors[left], depth)
            # The last place of a window is no higher than the best score yet.
            may_stop = threshold < scores[left, :upto].max(1, initial=-np.inf) if not whole else np.ones(len(left), bool)
            stopped = np.zeros(len(left), bool)
            for i in np.flatnonzero(may_stop).tolist():
                anchor_id, label, low, high = asked[left[i]]
                allowed = np.flatnonzero(((self.labels[seen] == label) == same_label) & (self.ids[seen] != anchor_id))
                own = scores[left[i], allowed]
                ranked = np.sort(own)
                last = np.searchsorted(ranked, high, "right") - k
                last = np.maximum(low, np.where(last >= 0, ranked[np.maximum(last, 0)] if len(ranked) else low, low))
                if whole or threshold[i] < last.min():
                    stopped[i] = True
                    inside = [np.flatnonzero((own >= a) & (own <= b)) for a, b in zip(last, high)]
                    first = [at[np.lexsort((self.ids[seen[allowed[at]]], -own[at]))[:k]] for at in inside]
                    yield left[i], [(self.ids[seen[allowed[at]]], own[at]) for at in first]
            left, met, depth = left[~stopped], upto, 2 * depth


def write_blocks(rows: DataFrame, blocks: int, path: str) -> DataFrame:
    """Write one row for each block, with its rows and sorted lists packed."""

    def pack(own: pa.Table) -> pa.Table:
        vectors = np.array(own["vector"].combine_chunks().flatten(), np.float64).reshape(len(own), -1)
        lists = np.argsort(vectors, axis=0, kind="stable").T.astype(np.int32)
        packed = [own[name].to_numpy().astype(np.int64) for name in ("vec_id", "label")] + [vectors, lists]
        return pa.table([own["block"][:1], *([x.tobytes()] for x in packed)], ["block", "ids", "labels", "vectors", "lists"])

    dealt = rows.select(F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).alias("block"), "vec_id", "label", "vector")
    dealt.groupBy("block").applyInArrow(pack, "block long, ids binary, labels binary, vectors binary, lists binary").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def search(index: DataFrame, anchors: DataFrame, blocks: int, k: int, same_label: bool) -> DataFrame:
    """The first ``k`` rows of each anchor's ``windows``, with equal or else with other labels."""

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        block = number = None
        for batch in batches:
            rows = batch.to_pylist()
            starts = [i for i, row in enumerate(rows) if row["ids"] is not None]  # a block comes before its anchors
            for begin, end in zip([0, *starts], [*starts, len(rows)]):
                if begin < end and rows[begin]["ids"] is not None:
                    block, number, begin = unpacked(rows[begin]), rows[begin]["block"], begin + 1
                own = [row for row in rows[begin:end] if row["block"] == number]  # no row may have been dealt to a block
                for at in range(0, len(own), ANCHORS_AT_ONCE):
                    yield found_by(block, own[at : at + ANCHORS_AT_ONCE])

    def unpacked(row: dict) -> Block:
        ids, labels = (np.frombuffer(row[name], np.int64) for name in ("ids", "labels"))
        return Block(ids, labels, np.frombuffer(row["vectors"]).reshape(len(ids), -1), np.frombuffer(row["lists"], np.int32).reshape(-1, len(ids)))

    def found_by(block: Block, rows: list[dict]) -> pa.RecordBatch:
        found = []
        limits = lambda row, name: np.array([window[name] for window in row["windows"]], float)
        asked = [(row["anchor_id"], row["label"], limits(row, "low"), limits(row, "high")) for row in rows]
        for i, best in block.best(np.array([row["vector"] for row in rows]), asked, k, same_label):
            for window, (ids, scores) in zip(rows[i]["windows"], best):
                head = (rows[i]["anchor"], rows[i]["anchor_id"], window["positive_id"], window["positive_score"])
                found += [(*head, *pair) for pair in zip(ids.tolist(), scores.astype(np.int64).tolist())]
        columns = list(zip(*found)) or [[]] * 6
        return pa.RecordBatch.from_arrays([pa.array(column, pa.int64()) for column in columns], ["anchor", "anchor_id", "positive_id", "positive_score", "found_id", "score"])

    everywhere = anchors.withColumn("block", F.explode(F.sequence(F.lit(0).cast("long"), F.lit(blocks - 1).cast("long"))))
    both = index.unionByName(everywhere, allowMissingColumns=True).repartition(blocks, "block")
    rank = F.row_number().over(Window.partitionBy("anchor", "positive_id", "positive_score").orderBy(F.desc("score"), "found_id"))
    ordered = both.sortWithinPartitions("block", F.col("ids").isNull())
    return ordered.mapInArrow(scan, FOUND).withColumn("rank", rank).where(F.col("rank") <= k)


def whole_vectors(rows: DataFrame, scale: int) -> DataFrame:
    """The rows that take part, with each component as ``floor(scale * x)``."""
    finite = F.forall("embedding", lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < float("inf")), F.lit(False)))
    usable = rows.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & finite & (F.size("embedding") > 0))
    sizes = usable.groupBy(F.size("embedding").alias("size")).count().orderBy(F.desc("count"), F.desc("size")).first()
    whole = F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("double"))
    return usable.where(F.size("embedding") == (sizes.size if sizes else 0)).withColumn("vector", whole)


def hard_negatives(
    rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 3, percent: tuple[int, int] = (50, 95), scale: int = 256
) -> DataFrame:
    """Mine ``rows`` (vec_id, label, embedding) for the anchors among them.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``
    and both scores, for each of the first ``positives`` rows of an anchor's
    label and the first ``negatives`` rows of other labels that score between
    the two ``percent`` of it.
    """
    spark = rows.sparkSession
    kept, index_path, found = (fresh_path(spark, f"negatives-{name}") for name in ("rows", "index", "positives"))
    whole_vectors(rows, scale).select("vec_id", F.col("label").cast("long"), "vector", is_anchor.alias("is_anchor"), F.monotonically_increasing_id().alias("anchor")).write.parquet(kept)
    vectors = spark.read.parquet(kept)
    blocks = vectors.count() // BLOCK_ROWS + 1
    index = write_blocks(vectors, blocks, index_path)
    anchors = vectors.where("is_anchor").select("anchor", F.col("vec_id").alias("anchor_id"), "label", "vector")
    none, every = F.lit(None), F.lit(EVERY_SCORE)
    open_window = F.array(F.struct(none.alias("positive_id"), none.alias("positive_score"), (-every).alias("low"), every.alias("high"))).cast(WINDOWS)
    search(index, anchors.withColumn("windows", open_window), blocks, positives, True).write.parquet(found)
    low, high = percent
    window = F.struct(
        F.col("found_id").alias("positive_id"), F.col("score").alias("positive_score"),
        F.ceil(F.col("score") * low / 100).alias("low"), F.floor(F.col("score") * high / 100).alias("high"),
    )
    windows = spark.read.parquet(found).groupBy("anchor").agg(F.collect_set(window).cast(WINDOWS).alias("windows"))
    return search(index, anchors.join(windows, "anchor"), blocks, negatives, False).select(
        "anchor_id", "positive_id", "rank", F.col("found_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")
    )
