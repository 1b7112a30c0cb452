"""Pack token pieces into few sequences of a fixed length, with a certified bound.

Documents longer than a sequence are cut into pieces that fill one, and the
rest (the first piece) is packed with the other documents. The pieces are dealt
into partitions of a bounded number of rows, and each partition is packed by
best-fit decreasing. Dual-feasible functions give a lower bound for the
sequences that its lengths need at least. Partitions that use more than their
bound, be it by a fraction of a sequence, exchange the documents of their
sequences with free space: these are dealt anew and packed again, for as long
as that saves sequences or until the bound for all lengths together is met.

Nothing is dropped or padded. A null text is an empty document, which still has
its end id; repeated rows and rows with equal or null ids are packed as
different documents, and an empty table gives no rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dassflow.runtime import fresh_path

# Pieces that one task packs at a time.
PARTITION_PIECES = 20_000

# Steps of the rounding functions that are tried for a bound.
ROUNDING_STEPS = range(1, 21)

PIECE = "array<struct<start:long,length:long,ids:binary>>"


def cut_ids(lists: pa.Array, capacity: int) -> pa.Array:
    """The pieces of each list of ids: ``start``, ``length`` and ``ids`` as little-endian 32-bit integers.

    A list of more than ``capacity`` ids becomes pieces of ``capacity`` behind a first one with the rest.
    """
    size = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    flat = lists.flatten().to_numpy(zero_copy_only=False).astype("<u4", copy=False)
    pieces = -(-size // capacity)
    ends = np.concatenate([[0], np.cumsum(pieces)])
    own = np.repeat(np.arange(len(size)), pieces)
    left = ends[own + 1] - np.arange(len(own))  # pieces from this one to the document's last
    start = np.maximum(0, size[own] - left * capacity)
    length = size[own] - (left - 1) * capacity - start
    offsets = np.concatenate([[0], np.cumsum(length)]) * 4
    ids = pa.Array.from_buffers(pa.binary(), len(own), [None, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(flat.tobytes())])
    found = pa.StructArray.from_arrays([pa.array(start), pa.array(length), ids], ["start", "length", "ids"])
    return pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), found)


def token_pieces(docs: DataFrame, encode: Callable[[pa.Array], pa.Array], capacity: int) -> DataFrame:
    """The token pieces of ``docs`` (doc_id, text): ``doc_id``, ``piece`` (from 0), ``start``, ``length`` and ``ids``."""

    @F.arrow_udf(PIECE)
    def cut(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            yield cut_ids(encode(texts), capacity)

    pieces = docs.select("doc_id", F.posexplode(cut.asNondeterministic()(F.col("text"))).alias("piece", "cut"))
    return pieces.select("doc_id", "piece", "cut.*")


def lower_bound(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> float:
    """Sequences that so many pieces of each length need at least, before rounding up.

    Every function that is tried maps lengths to shares whose sum is at most 1
    whenever the lengths fit into one sequence, so the sum over all pieces is a
    bound: the length itself with small pieces left out and pieces that rule
    them out counted whole, and lengths rounded to steps.
    """
    if not len(lengths):
        return 0.0
    least = np.unique(np.concatenate([[1], lengths[2 * lengths <= capacity]]))[:, None]
    whole = lengths > capacity - least
    shares = np.where(whole, capacity, np.where(lengths < least, 0, lengths))
    best = (shares @ counts).max() / capacity
    for k in ROUNDING_STEPS:
        scaled = (k + 1) * lengths
        rounded = np.where(scaled % capacity == 0, k * lengths, scaled // capacity * capacity)
        best = max(best, (rounded @ counts) / (k * capacity))
    return float(best)


def best_fit(lengths: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Best-fit decreasing: the sequence and offset of every piece, and the free space of every sequence."""
    order = np.argsort(-lengths, kind="stable")
    sizes, first = np.unique(-lengths[order], return_index=True)
    with_room: list[list[int]] = [[] for _ in range(capacity + 1)]  # sequences by free space
    place, n = [], 0
    for size, count in zip((-sizes).tolist(), np.diff([*first, len(lengths)]).tolist()):
        room = size
        while count:
            while room <= capacity and not with_room[room]:
                room += 1
            if room > capacity:
                sequence, free, n = n, capacity, n + 1
            else:
                sequence, free = with_room[room].pop(), room
            fit = min(count, free // size)  # the next equal piece fits best where this one went
            place += [sequence] * fit
            count -= fit
            with_room[free - fit * size].append(sequence)
            if free - fit * size >= size:
                room = size
    free = np.zeros(n, np.int64)
    for room, sequences in enumerate(with_room):
        free[sequences] = room
    sequence = np.empty(len(lengths), np.int64)
    sequence[order] = place
    by_sequence = np.argsort(sequence, kind="stable")
    ends = np.cumsum(lengths[by_sequence])
    begins = np.concatenate([[0], np.cumsum(capacity - free)])
    offset = np.empty(len(lengths), np.int64)
    offset[by_sequence] = ends - lengths[by_sequence] - begins[sequence[by_sequence]]
    return sequence, offset, free


def pack_once(pieces: DataFrame, capacity: int, turn: int, path: str) -> DataFrame:
    """Deal ``pieces`` (piece_id, length) into partitions, pack each, and write the result at ``path``.

    ``open`` marks the pieces in sequences that their partition may give away.
    """
    parts = pieces.count() // PARTITION_PIECES + 1

    def pack(rows: pa.Table) -> pa.Table:
        lengths = rows["length"].to_numpy()
        sequence, offset, free = best_fit(lengths, capacity)
        gap = len(free) > lower_bound(*np.unique(lengths, return_counts=True), capacity)
        part = rows["part"].to_numpy()
        return pa.table({
            "piece_id": rows["piece_id"], "length": lengths, "sequence_id": (turn << 56) + (part << 24) + sequence,
            "offset": offset, "open": (free[sequence] > 0) & gap,
        })

    dealt = pieces.select("piece_id", "length", F.pmod(F.xxhash64("piece_id", F.lit(turn)), F.lit(parts)).alias("part"))
    packed = dealt.groupBy("part").applyInArrow(pack, "piece_id long, length long, sequence_id long, offset long, open boolean")
    packed.write.parquet(path)
    return pieces.sparkSession.read.parquet(path)


def sequences_in(packed: DataFrame) -> int:
    return packed.where("offset = 0").count()


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``pieces``, which have a unique ``piece_id`` and a ``length`` of 1 to ``capacity``.

    ``pieces`` is read several times, so it should be a written table.
    """
    spark = pieces.sparkSession
    loose = pieces.where(F.col("length") < capacity).select("piece_id", "length")
    counts = sorted((row.length, row.n) for row in loose.groupBy("length").agg(F.count("*").alias("n")).collect())
    lengths, numbers = np.array(counts, np.int64).reshape(-1, 2).T
    needed = int(np.ceil(round(lower_bound(lengths, numbers, capacity), 6)))
    packed = pack_once(loose, capacity, 0, fresh_path(spark, "packed"))
    settled, used, turn = [], sequences_in(packed), 0
    while used > needed:
        given = packed.where("open")
        before, turn = sequences_in(given), turn + 1
        again = pack_once(given.select("piece_id", "length"), capacity, turn, fresh_path(spark, "packed"))
        saved = before - sequences_in(again)
        if saved <= 0:
            break
        settled.append(packed.where("not open"))
        packed, used = again, used - saved
    for part in settled:
        packed = packed.union(part)
    filled = pieces.where(F.col("length") == capacity).select("*", (-1 - F.col("piece_id")).alias("sequence_id"), F.lit(0).cast("long").alias("offset"))
    return pieces.join(packed.select("piece_id", "sequence_id", "offset"), "piece_id").union(filled.select("piece_id", *[c for c in filled.columns if c != "piece_id"]))
