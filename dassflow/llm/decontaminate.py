"""Benchmark decontamination as a prefix-filtered set join.

Every benchmark item is cut into windows of consecutive words. A window is a
set of word shingles, and a document that contains the window contains all of
them, so it is enough to look for one: the shingles are ordered by how rare
they are in the corpus, and only the rarest of each window (its prefix, for
full containment) is joined with the shingles of the documents. A hit fixes
where the window would begin; it must fit into the document there, and its
words are then compared exactly. Only built-in Spark functions are used.

Words are runs of digits, letters a-z and characters beyond ASCII, after A-Z
is lowered. An item with fewer words than a window is one window; an item or a
document without words (null and empty texts) matches nothing. Equal rows get
equal results, and rows that share an id but not a text are judged apart.
Without benchmark items every document is clean; no documents give no rows.
"""

from __future__ import annotations

import math
import string
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dassflow.runtime import fresh_path

SHINGLE_WORDS = 3

# Windows that are broadcast at a time; a larger benchmark takes more passes over the documents.
BLOCK_WINDOWS = 200_000


def lower_ascii(text: Column) -> Column:
    """Lower A-Z and nothing else; texts of ASCII alone take the faster way."""
    letters = F.translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return F.when(F.char_length(text) == F.octet_length(text), F.lower(text)).otherwise(letters)


def words_of(text: Column) -> Column:
    split = F.split(lower_ascii(F.coalesce(text, F.lit(""))), r"[\x00-\x2F\x3A-\x60\x7B-\x7F]+")
    return F.filter(split, lambda word: word != "")


def shingle(words: Column, at: Column, width: int) -> Column:
    """Hash of ``width`` words from the 0-based place ``at``."""
    return F.xxhash64(*(F.get(words, at + k) for k in range(width)))


def item_windows(items: DataFrame, window_words: int) -> DataFrame:
    """Distinct windows of the items (item_id, text): ``window`` words, and the ``items`` that have them."""
    words = items.select("item_id", words_of(F.col("text")).alias("words")).where(F.size("words") > 0)
    starts = F.sequence(F.lit(0), F.greatest(F.size("words") - window_words, F.lit(0)))
    placed = words.select("item_id", "words", F.explode(starts).alias("start"))
    return placed.groupBy(F.slice("words", F.col("start") + 1, window_words).alias("window")).agg(F.collect_set("item_id").alias("items"))


def doc_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Every place of every document with the shingle that begins there."""
    worded = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), words_of(F.col("text")).alias("words"))
    placed = worded.select("*", F.posexplode("words").alias("place", "word"))
    return placed.withColumn("shingle", shingle(F.col("words"), F.col("place"), width))


def prefixes(windows: DataFrame, docs: DataFrame, width: int, blocks: int) -> DataFrame:
    """The windows that may occur, each with its rarest shingle in the corpus and that shingle's place."""
    last = F.size("window") - width
    placed = windows.select("window", "items", F.explode(F.sequence(F.lit(0), last)).alias("offset"))
    placed = placed.withColumn("shingle", shingle(F.col("window"), F.col("offset"), width))
    wanted = placed.select("shingle").distinct()
    counted = [
        doc_shingles(docs, width).join(F.broadcast(part), "shingle").groupBy("shingle").count()
        for part in in_blocks(wanted, blocks)
    ]
    ranked = placed.join(reduce(DataFrame.union, counted), "shingle")
    rarest = F.min_by(F.struct("shingle", "offset"), F.struct("count", "shingle", "offset"))
    whole = F.count_distinct("offset") == F.size("window") - width + 1  # a window with an unseen shingle can't occur
    return ranked.groupBy("window", "items").agg(rarest.alias("prefix"), whole.alias("whole")).where("whole").select("window", "items", "prefix.*")


def in_blocks(frame: DataFrame, blocks: int) -> list[DataFrame]:
    return [frame.where(F.pmod("shingle", F.lit(blocks)) == k) if blocks > 1 else frame for k in range(blocks)]


def occurrences(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Each place where a window occurs: ``doc_id``, ``text_hash``, ``start``, ``length`` in words, and its ``items``."""
    spark = docs.sparkSession
    path = fresh_path(spark, "benchmark-windows")
    item_windows(items, window_words).write.parquet(path)
    windows = spark.read.parquet(path)
    found = []
    # Windows of fewer words than a shingle have shingles of their own width.
    for width, n in sorted(windows.groupBy(F.least(F.size("window"), F.lit(SHINGLE_WORDS))).count().collect()):
        own = windows.where(F.least(F.size("window"), F.lit(SHINGLE_WORDS)) == width)
        blocks = math.ceil(n * window_words / BLOCK_WINDOWS)
        prefix_path = fresh_path(spark, "benchmark-prefixes")
        prefixes(own, docs, width, blocks).write.parquet(prefix_path)
        start = F.col("place") - F.col("offset")
        for part in in_blocks(spark.read.parquet(prefix_path), blocks):
            joined = doc_shingles(docs, width).join(F.broadcast(part), "shingle")
            fits = (start >= 0) & (start + F.size("window") <= F.size("words"))
            same = F.slice("words", F.greatest(start, F.lit(0)) + 1, F.size("window")) == F.col("window")
            found.append(joined.where(fits & same).select("doc_id", "text_hash", start.alias("start"), F.size("window").alias("length"), "items"))
    schema = "doc_id long, text_hash long, start int, length int, items array<long>"
    return reduce(DataFrame.union, found) if found else spark.createDataFrame([], schema)


def words_covered(ranges: Column) -> Column:
    """Number of words inside any of the sorted ranges (start, length)."""
    begun = F.struct(F.lit(0).alias("end"), F.lit(0).cast("long").alias("n"))

    def add(state: Column, r: Column) -> Column:
        end = F.greatest(state["end"], r["start"] + r["length"])
        return F.struct(end.alias("end"), (state["n"] + end - F.greatest(state["end"], r["start"])).cast("long").alias("n"))

    return F.aggregate(ranges, begun, add, lambda state: state["n"])


def contamination(docs: DataFrame, items: DataFrame, window_words: int) -> DataFrame:
    """Judge every document (doc_id, text) against the benchmark ``items`` (item_id, text).

    Returns ``doc_id``, ``text_hash``, ``n_words``, ``n_hit`` (words inside an
    occurrence of a window) and ``item_ids`` (those found, in ascending order).
    """
    found = occurrences(docs, items, window_words).groupBy("doc_id", "text_hash").agg(
        words_covered(F.sort_array(F.collect_set(F.struct("start", "length")))).alias("n_hit"),
        F.array_sort(F.array_distinct(F.flatten(F.collect_set("items")))).alias("item_ids"),
    )
    counted = docs.select("doc_id", F.xxhash64("text").alias("text_hash"), F.size(words_of(F.col("text"))).cast("long").alias("n_words"))
    same = counted.doc_id.eqNullSafe(found.doc_id) & (counted.text_hash == found.text_hash)
    return counted.join(found, same, "left").select(
        counted.doc_id,
        counted.text_hash,
        "n_words",
        F.coalesce("n_hit", F.lit(0).cast("long")).alias("n_hit"),
        F.coalesce("item_ids", F.array().cast("array<long>")).alias("item_ids"),
    )
