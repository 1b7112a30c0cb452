"""The trie of shared beginnings of conversations, found by peeling off last turns.

A node stands for all conversations that begin with the same turns (role and
text). The search starts at the greatest depth. At each depth the
conversations that end there join the nodes that are left of deeper ones, equal
ones become one node with its figures, then every node loses its last turn and
the next depth begins. So each node is found and summed up in one step, and a
beginning that very many conversations share is one row for each task.

Few conversations are very long, so depths beyond which at most
``LOCAL_TURNS`` turns lie are peeled within the tasks that hold their subtrees.

A conversation is one row with its list of turns; a null or empty list has no
turns and ends at the root, and a null role or text is empty. Rows without a
``conv_id`` take no part, rows that repeat one are different conversations, and
an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType

from dassflow.runtime import fresh_path

# Turns (of distinct conversations) that may be peeled within single tasks.
LOCAL_TURNS = 10_000

PATH = "array<struct<key:binary,size:long>>"
FIGURES = "n_convs long, n_children long, n_leaves long, saved_tokens long"
NODE = f"depth int, key binary, parent binary, conv_id long, {FIGURES}, path {PATH}"
ROOT = b""


@F.arrow_udf(ArrayType(BinaryType()))
def prefix_keys(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
    """For every turn's digest a key of all turns up to it."""
    for lists in batches:
        found = []
        for digests in lists.to_pylist():
            key, keys = ROOT, []
            for digest in digests:
                key = hashlib.md5(key + digest.encode(), usedforsecurity=False).digest()
                keys.append(key)
            found.append(keys)
        yield pa.array(found, pa.list_(pa.binary()))


def paths_of(conversations: DataFrame) -> DataFrame:
    """``conv_id``, ``n_turns``, the ``path`` of nodes that a conversation runs through, and the ``key`` of the last."""
    empty = F.array().cast("array<struct<role:string,text:string>>")
    turns = F.transform(F.coalesce("turns", empty), lambda t: F.struct(F.coalesce(t["role"], F.lit("")).alias("role"), F.coalesce(t["text"], F.lit("")).alias("text")))
    digests = F.transform("turns", lambda t: F.md5(F.concat(F.char_length(t["role"]).cast("string"), F.lit(":"), t["role"], t["text"])))
    sizes = F.transform("turns", lambda t: F.octet_length(t["text"]).cast("long"))
    read = conversations.where("conv_id is not null").select("conv_id", turns.alias("turns")).select("conv_id", digests.alias("digests"), sizes.alias("size"))
    keyed = read.select("conv_id", F.size("size").alias("n_turns"), F.arrays_zip(prefix_keys("digests").alias("key"), "size").cast(PATH).alias("path"))
    return keyed.withColumn("key", last_key())


def last_key() -> Column:
    return F.coalesce(F.try_element_at("path", F.lit(-1))["key"], F.lit(ROOT))


def peel_level(ended: DataFrame, deeper: DataFrame | None, depth: int) -> DataFrame:
    """The nodes of one depth, from the conversations that end there and the nodes one turn deeper."""
    none, one = F.lit(0).cast("long"), F.lit(1).cast("long")
    rows = ended.where(F.col("n_turns") == depth).select("path", "conv_id", "n_convs", none.alias("child"), none.alias("n_leaves"), none.alias("saved"))
    if deeper is not None:
        stripped = F.slice("path", 1, depth) if depth else F.array().cast(PATH)
        rows = rows.union(deeper.where(F.col("depth") == depth + 1).select(stripped, "conv_id", "n_convs", one, "n_leaves", "saved_tokens"))
    merged = rows.groupBy(last_key().alias("key")).agg(
        F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.sum("n_convs").alias("n_convs"),
        F.sum("child").alias("n_children"), F.sum("n_leaves").alias("n_leaves"), F.sum("saved").alias("saved"),
    )
    size = F.coalesce(F.try_element_at("path", F.lit(-1))["size"], none)
    parent = F.coalesce(F.try_element_at("path", F.lit(-2))["key"], F.lit(ROOT)) if depth else F.lit(None).cast("binary")
    return merged.select(
        F.lit(depth).alias("depth"), "key", parent.alias("parent"), "conv_id", "n_convs", "n_children",
        F.greatest("n_leaves", one).alias("n_leaves"), (F.col("saved") + (F.col("n_convs") - 1) * size).alias("saved_tokens"), "path",
    )


def peel_subtrees(ended: DataFrame, above: int) -> DataFrame:
    """All nodes deeper than ``above``, each subtree peeled within one task."""

    def peel(rows: pa.Table) -> pa.Table:
        ends: dict[int, list] = {}
        for n_turns, path, conv_id, n_convs in zip(*(rows[c].to_pylist() for c in ("n_turns", "path", "conv_id", "n_convs"))):
            ends.setdefault(n_turns, []).append((path, conv_id, n_convs))
        found, level = [], {}
        for depth in range(max(ends), above, -1):
            stripped = [(path, depth, conv_id, n_convs, 1, leaves, saved) for path, conv_id, n_convs, _, leaves, saved in level.values()]
            level = {}
            for path, at, *figures in [*stripped, *((path, depth, conv_id, n, 0, 0, 0) for path, conv_id, n in ends.get(depth, []))]:
                known = level.get(key := path[at - 1]["key"])
                level[key] = (path, min(known[1], figures[0]), *map(sum, zip(known[2:], figures[1:]))) if known else (path, *figures)
            for key, (path, conv_id, n, children, leaves, saved) in level.items():
                level[key] = (path, conv_id, n, children, max(1, leaves), saved + (n - 1) * path[depth - 1]["size"])
                parent = path[depth - 2]["key"] if depth > 1 else ROOT
                found.append((depth, key, parent, *level[key][1:], path[:depth] if depth == above + 1 else None))
        kinds = [pa.int32(), pa.binary(), pa.binary(), *[pa.int64()] * 5, pa.list_(pa.struct({"key": pa.binary(), "size": pa.int64()}))]
        names = ["depth", "key", "parent", "conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens", "path"]
        return pa.table([pa.array(column, kind) for column, kind in zip(zip(*found), kinds)], names)

    subtree = F.element_at("path", above + 1)["key"].alias("subtree")
    deep = ended.where(F.col("n_turns") > above).select("n_turns", "path", "conv_id", "n_convs", subtree)
    return deep.groupBy("subtree").applyInArrow(peel, NODE)


def hashes_of_ends(convs: DataFrame) -> DataFrame:
    """For every node where conversations end, the SHA-256 of their ids in ascending order, joined by commas.

    The ids are sorted and joined in ranges first, so that a node with very many is hashed from few rows.
    """
    ranged = convs.select("key", "conv_id").repartitionByRange("key", "conv_id").withColumn("range", F.spark_partition_id())
    joined = F.array_join(F.array_sort(F.collect_list("conv_id")).cast("array<string>"), ",")
    ranges = ranged.groupBy("key", "range").agg(joined.alias("ids"))

    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = state = None
        for batch in batches:
            found = []
            for one, ids in zip(batch.column("key").to_pylist(), batch.column("ids").to_pylist()):
                if one == key:
                    state.update(b"," + ids.encode())
                    continue
                if state:
                    found.append((key, state.hexdigest()))
                key, state = one, hashlib.sha256(ids.encode())
            yield as_batch(found)
        yield as_batch([(key, state.hexdigest())] if state else [])

    def as_batch(found: list[tuple[bytes, str]]) -> pa.RecordBatch:
        return pa.RecordBatch.from_arrays([pa.array([f[i] for f in found], kind) for i, kind in enumerate((pa.binary(), pa.string()))], ["key", "ends_sha256"])

    return ranges.repartition("key").sortWithinPartitions("key", "range").mapInArrow(hashed, "key binary, ends_sha256 string")


def conversation_trie(conversations: DataFrame) -> DataFrame:
    """Every node of the trie of ``conversations`` (conv_id, turns: list of role and text).

    ``conv_id`` is a node's least member; ``n_convs`` its members, ``n_children``
    and ``n_leaves`` the nodes below it (a leaf is its own), ``saved_tokens`` the
    bytes of text in its subtree that needn't be processed again for further
    members, and ``ends_sha256`` a digest of the conversations that end there.
    """
    spark = conversations.sparkSession
    paths, ends, nodes = (fresh_path(spark, f"trie-{name}") for name in ("paths", "ends", "nodes"))
    paths_of(conversations).write.parquet(paths)
    convs = spark.read.parquet(paths)
    # Equal conversations become one row with their number.
    convs.groupBy("key", "n_turns").agg(F.first("path").alias("path"), F.min("conv_id").alias("conv_id"), F.count("*").alias("n_convs")).write.parquet(ends)
    ended = spark.read.parquet(ends)
    lengths = {row.n_turns: row.n for row in ended.groupBy("n_turns").agg(F.count("*").alias("n")).collect()}
    if not lengths:
        return spark.createDataFrame([], f"conv_id long, depth long, parent_conv_id long, {FIGURES}, ends_sha256 string")
    depth, beyond, reaching = max(lengths), 0, 0
    while depth and beyond + reaching + lengths.get(depth, 0) <= LOCAL_TURNS:
        reaching += lengths.get(depth, 0)
        beyond += reaching
        depth -= 1
    deeper = None
    if depth < max(lengths):
        peel_subtrees(ended, depth).write.parquet(f"{nodes}/from={depth + 1}")
        deeper = spark.read.schema(NODE).parquet(f"{nodes}/from={depth + 1}")
    for at in range(depth, -1, -1):
        peel_level(ended, deeper, at).write.parquet(f"{nodes}/from={at}")
        deeper = spark.read.schema(NODE).parquet(f"{nodes}/from={at}")
    found = spark.read.schema(NODE).parquet(*(f"{nodes}/from={at}" for at in range(min(depth + 1, max(lengths)) + 1))).drop("path")
    parents = found.where("n_children > 0").select(F.col("key").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    nothing = hashlib.sha256(b"").hexdigest()
    return found.join(hashes_of_ends(convs), "key", "left").join(parents, "parent", "left").select(
        "conv_id", F.col("depth").cast("long"), "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens",
        F.coalesce("ends_sha256", F.lit(nothing)).alias("ends_sha256"),
    )
