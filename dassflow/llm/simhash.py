"""SimHash near-duplicate detection by tiled exact comparison.

A fingerprint is the bitwise majority of the 64-bit hashes of a text's word
shingles. Distinct fingerprints are sorted by the population counts of their
four quarters and cut into tiles. Two fingerprints within the radius differ by
no more than the radius in these counts summed, so only tile pairs whose
counts come that close are compared, by exclusive-or and bit counts in numpy.
No pair within the radius is missed. A task returns a forest over the
fingerprints it links, never all pairs of a group of copies.

Texts without words (null and empty ones too) have fingerprint zero and are
linked like any other. Rows with a null id keep a fingerprint but can't name a
component. An empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.llm.components import connected_components
from dassflow.runtime import fresh_path

HASH_SEED = 42
QUARTER_BITS = 16
QUARTERS = 4

# Fingerprints in a tile: a fixed share of all, so that each is sent to as many
# tasks at every size, up to what a task can hold.
TILE_SHARE, LARGEST_TILE = 32, 4_000_000

# Cells of one comparison matrix.
MATRIX_CELLS = 1 << 21


def fingerprint(text: str | None, shingle_words: int) -> int:
    """The fingerprint of one text as a signed 64-bit integer."""
    words = (text or "").encode().lower().split()  # bytes: only A-Z is lowered, only ASCII white space splits
    if not words:
        return 0
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = [0, *(ends[:-1] + 1).tolist()]
    last = min(shingle_words, len(words)) - 1
    digest = xxhash.xxh64_intdigest
    hashes = np.array([digest(joined[i:j], HASH_SEED) for i, j in zip(starts, ends[last:].tolist())], np.uint64)
    ones = np.zeros(64, np.int64)
    for part in np.array_split(hashes, len(hashes) // 65_536 + 1):
        ones += np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.int64)[0])


def fingerprints(shingle_words: int):
    """A function on text columns that gives their fingerprints."""

    @F.arrow_udf("long")
    def of_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield pa.array([fingerprint(text.as_py(), shingle_words) for text in texts], pa.int64())

    return of_texts.asNondeterministic()  # evaluated once, where it stands


def quarter_counts(prints: np.ndarray) -> np.ndarray:
    """Population counts of the four quarters, one row for each fingerprint."""
    return np.bitwise_count(prints.view(np.uint16).reshape(-1, QUARTERS)).astype(np.int8)


def cell_of(fingerprint: Column) -> Column:
    """The four population counts as one number, the first quarter leading."""
    cell = F.lit(0)
    for k in range(QUARTERS):
        part = F.shiftrightunsigned(fingerprint, QUARTER_BITS * k).bitwiseAND(F.lit((1 << QUARTER_BITS) - 1))
        cell = cell * (QUARTER_BITS + 1) + F.bit_count(part)
    return cell


def close_cells(one: np.ndarray, two: np.ndarray, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each group of equal counts in ``one``, its positions and those in ``two`` whose counts are close enough."""
    counts, others = quarter_counts(one), quarter_counts(two)
    kinds, start = np.unique(others, axis=0, return_index=True)  # both tiles are sorted by their counts
    size = np.diff([*start, len(two)])
    cells, first = np.unique(counts, axis=0, return_index=True)
    for cell, begin, end in zip(cells, first, [*first[1:], len(one)]):
        near = np.abs(kinds - cell).sum(1) <= radius
        if near.any():
            yield np.arange(begin, end), np.flatnonzero(np.repeat(near, size))


def sort_by_counts(prints: np.ndarray) -> np.ndarray:
    counts = quarter_counts(prints)
    return prints[np.lexsort((prints, *counts.T[::-1]))]


def hook(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Join the trees of ``a[i]`` and ``b[i]`` for every i; every node then points at its tree's least node."""
    while True:
        a, b = root[a], root[b]
        apart = a != b
        if not apart.any():
            return root
        a, b = a[apart], b[apart]
        np.minimum.at(root, np.maximum(a, b), np.minimum(a, b))
        while (root[root] != root).any():
            root = root[root]


def linked(one: np.ndarray, two: np.ndarray | None, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """A forest over the fingerprints of one tile, or of two, that has every link between them."""
    one = sort_by_counts(one)
    two = one if two is None else sort_by_counts(two)
    shift = 0 if two is one else len(one)
    nodes = one if two is one else np.concatenate([one, two])
    root = np.arange(len(nodes))
    left, right = one.view(np.uint64), two.view(np.uint64)
    for mine, theirs in close_cells(one, two, radius):
        step = max(1, MATRIX_CELLS // len(theirs))
        for rows in (mine[i : i + step] for i in range(0, len(mine), step)):
            for columns in np.array_split(theirs, len(theirs) // MATRIX_CELLS + 1):
                a, b = np.nonzero(np.bitwise_count(left[rows, None] ^ right[columns]) <= radius)
                root = hook(root, rows[a], columns[b] + shift)
    moved = np.flatnonzero(root != np.arange(len(root)))
    return nodes[moved], nodes[root[moved]]


def tiles(distinct: DataFrame) -> tuple[dict[int, tuple[int, int]], np.ndarray]:
    """Which tiles each cell of equal counts goes to (the first, and how many), and the counts' range of every tile.

    The driver reads one row for each of at most 17^4 cells, whatever the number of fingerprints.
    """
    cells = sorted((row.cell, row.n) for row in distinct.groupBy(cell_of(F.col("fp")).alias("cell")).agg(F.count("*").alias("n")).collect())
    room = min(LARGEST_TILE, 1 + sum(n for _, n in cells) // TILE_SHARE)
    place, bounds, held = {}, [], room
    for cell, n in cells:
        counts = [cell // (QUARTER_BITS + 1) ** k % (QUARTER_BITS + 1) for k in reversed(range(QUARTERS))]
        if held + n > room:
            parts, held = -(-n // room), 0
            place[cell] = (len(bounds), parts)
            bounds.extend([[counts, counts]] * parts)
        else:
            place[cell] = (len(bounds) - 1, 1)
            low, high = bounds[-1]
            bounds[-1] = [[*map(min, low, counts)], [*map(max, high, counts)]]
        held += n if place[cell][1] == 1 else room
    return place, np.array(bounds)


def near_links(distinct: DataFrame, radius: int) -> DataFrame:
    """Links between distinct fingerprints (column ``fp``) that connect all within ``radius`` differing bits."""
    spark = distinct.sparkSession
    place, bounds = tiles(distinct)
    if not place:
        return spark.createDataFrame([], "a long, b long")
    low, high = bounds[:, 0], bounds[:, 1]
    partners = []  # every pair of tiles once, listed under both
    for i in range(len(bounds)):
        gap = np.maximum(0, np.maximum(low - high[i], low[i] - high)).sum(1)
        partners += [(i, min(i, int(j)), max(i, int(j))) for j in np.flatnonzero(gap <= radius)]
    placed = spark.createDataFrame([(c, t, n) for c, (t, n) in place.items()], "cell int, first int, parts int")
    partner = spark.createDataFrame(partners, "tile int, one int, two int")

    def compare(key: tuple, rows: pd.DataFrame) -> pd.DataFrame:
        one, two = key
        prints, own = rows["fp"].to_numpy(), rows["tile"].to_numpy() == one
        a, b = linked(prints[own], None if one == two else prints[~own], radius)
        return pd.DataFrame({"a": a, "b": b})

    return (
        distinct.withColumn("cell", cell_of(F.col("fp")))
        .join(F.broadcast(placed), "cell")
        .withColumn("tile", F.col("first") + F.pmod(F.xxhash64("fp"), F.col("parts")).cast("int"))
        .join(F.broadcast(partner), "tile")
        .select("fp", "tile", "one", "two")
        .groupBy("one", "two")
        .applyInPandas(compare, "a long, b long")
    )


def near_duplicates(docs: DataFrame, shingle_words: int, radius: int) -> DataFrame:
    """``doc_id``, ``fingerprint`` (long) and ``component_id`` of every row of ``docs`` (doc_id, text).

    The component id is the least ``doc_id`` that can be reached over
    fingerprints that differ in at most ``radius`` bits, itself included.
    """
    spark = docs.sparkSession
    path = fresh_path(spark, "fingerprints")
    docs.select("doc_id", fingerprints(shingle_words)(F.col("text")).alias("fp")).write.parquet(path)
    printed = spark.read.parquet(path)
    distinct_path = fresh_path(spark, "distinct-fingerprints")
    printed.groupBy("fp").agg(F.min("doc_id").alias("least_id")).write.parquet(distinct_path)
    distinct = spark.read.parquet(distinct_path)
    component = connected_components(near_links(distinct.select("fp"), radius))
    rooted = distinct.join(component, distinct.fp == component.node, "left").select("fp", "least_id", F.coalesce("component", "fp").alias("root"))
    least = rooted.groupBy("root").agg(F.min("least_id").alias("component_id"))
    # Only fingerprints that others reach can have another least id than their own.
    named = rooted.join(least, "root").select("fp", "component_id")
    return printed.join(named, "fp").select("doc_id", F.col("fp").alias("fingerprint"), "component_id")
