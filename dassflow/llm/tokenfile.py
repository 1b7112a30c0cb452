"""Token-id files made of independent zstandard frames with a trailing seek table.

A file holds one frame for each document, the document ids in a skippable
frame, and then a seek table in the public seekable format: for every frame
its compressed size, its decompressed size and the low half of the XXH64 of
its content. Any zstandard tool decompresses a file to all its ids (unsigned
32-bit, little-endian); ``read_documents`` reads the tail and then only the
frames that are asked for, and checks each against its checksum.

Documents lie in ascending order of ``doc_id``, within and across files; rows
that repeat an id are all kept, in the order of their texts, and a null id
comes first, stored as the least long. A null text is an empty document. An
empty table makes no document.
"""

from __future__ import annotations

import os
import struct
import uuid
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.fs
import xxhash
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SKIPPABLE_IDS, SKIPPABLE_TABLE = 0x184D2A50, 0x184D2A5E
SEEKABLE_MAGIC = 0x8F92EAB1
HAS_CHECKSUMS = 0x80
ENTRY = np.dtype([("packed", "<u4"), ("size", "<u4"), ("check", "<u4")])
NULL_ID = -(2**63)

ENCODED_DOCS = 500  # documents that are encoded at a time

MANIFEST = "file string, first_id long, n_docs long, n_ids long"


class TokenFileWriter:
    """Appends documents to one open binary stream; ``close`` writes the tables."""

    def __init__(self, stream):
        self.stream = stream
        self.pack = zstandard.ZstdCompressor(level=3, write_checksum=True).compress
        self.doc_ids: list[int] = []
        self.entries: list[tuple[int, int, int]] = []

    def add(self, doc_id: int, ids: np.ndarray) -> None:
        raw = ids.astype("<u4", copy=False).tobytes()
        frame = self.pack(raw)
        self.stream.write(frame)
        self.doc_ids.append(doc_id)
        self.entries.append((len(frame), len(raw), xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF))

    def close(self) -> None:
        ids = np.array(self.doc_ids, "<i8").tobytes()
        self.stream.write(struct.pack("<II", SKIPPABLE_IDS, len(ids)) + ids)
        self.entries.append((8 + len(ids), 0, xxhash.xxh64_intdigest(b"") & 0xFFFFFFFF))
        table = np.array(self.entries, ENTRY).tobytes()
        footer = struct.pack("<IBI", len(self.entries), HAS_CHECKSUMS, SEEKABLE_MAGIC)
        self.stream.write(struct.pack("<II", SKIPPABLE_TABLE, len(table) + len(footer)) + table + footer)


def read_documents(stream, wanted: set[int] | None = None) -> Iterator[tuple[int, np.ndarray]]:
    """``(doc_id, ids)`` of the wanted documents, or of all, from a seekable binary stream."""
    stream.seek(-9, os.SEEK_END)
    n, flags, magic = struct.unpack("<IBI", stream.read(9))
    if magic != SEEKABLE_MAGIC or not flags & HAS_CHECKSUMS:
        raise ValueError("not a token file: it has no seek table with checksums")
    table_size = n * ENTRY.itemsize + 9
    stream.seek(-table_size, os.SEEK_END)
    entries = np.frombuffer(stream.read(table_size - 9), ENTRY)
    starts = np.cumsum(entries["packed"], dtype=np.int64) - entries["packed"]
    stream.seek(int(starts[-1]) + 8)
    doc_ids = np.frombuffer(stream.read(int(entries["packed"][-1]) - 8), "<i8")
    unpack = zstandard.ZstdDecompressor().decompress
    place = None
    for doc_id, start, (packed, size, check) in zip(doc_ids.tolist(), starts.tolist(), entries.tolist()):
        if wanted is not None and doc_id not in wanted:
            continue
        if place != start:
            stream.seek(start)
        raw = unpack(stream.read(packed), max_output_size=size) if size else stream.read(packed)[:0]
        place = start + packed
        if xxhash.xxh64_intdigest(raw) & 0xFFFFFFFF != check:
            raise ValueError(f"the ids of document {doc_id} don't match their checksum")
        yield doc_id, np.frombuffer(raw, "<u4")


def write_token_files(docs: DataFrame, encode: Callable[[pa.Array], pa.Array], folder: str) -> DataFrame:
    """Write the encoded texts of ``docs`` (doc_id, text) under ``folder``; return the manifest.

    The manifest has one row for each file, in the order of the ids. Each task
    writes a file of its own name, and only files of tasks that ended well are
    in the manifest, so a task that runs again does no harm. ``encode`` turns
    an array of texts into lists of ids, a few hundred at a time. ``folder`` is
    a path or URI that all executors reach.
    """

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pa.fs.FileSystem.from_uri(folder)
        stream = writer = None
        n_ids = 0
        for batch in batches:
            if not batch.num_rows:
                continue
            if writer is None:
                fs.create_dir(base)
                name = f"ids-{uuid.uuid4().hex}.zst"
                stream = fs.open_output_stream(f"{base}/{name}", compression=None)
                writer = TokenFileWriter(stream)
            for part in (batch.slice(k, ENCODED_DOCS) for k in range(0, batch.num_rows, ENCODED_DOCS)):
                lists = encode(part.column("text"))
                flat = lists.flatten().to_numpy(zero_copy_only=False)
                ends = np.cumsum(lists.value_lengths().to_numpy(zero_copy_only=False))
                for doc_id, ids in zip(part.column("doc_id").to_pylist(), np.split(flat, ends[:-1])):
                    writer.add(doc_id, ids)
                n_ids += len(flat)
        if writer is not None:
            writer.close()
            stream.close()
            yield pa.RecordBatch.from_pydict({"file": [name], "first_id": [writer.doc_ids[0]], "n_docs": [len(writer.doc_ids)], "n_ids": [n_ids]})

    ordered = (
        docs.select(F.coalesce(F.col("doc_id").cast("long"), F.lit(NULL_ID)).alias("doc_id"), "text")
        .repartitionByRange("doc_id")
        .sortWithinPartitions("doc_id", "text")
    )
    written = ordered.mapInArrow(write, MANIFEST).collect()
    return docs.sparkSession.createDataFrame(sorted(written, key=lambda row: row.first_id), MANIFEST)


def read_token_files(manifest: DataFrame, folder: str) -> DataFrame:
    """Every document of the files in the manifest: ``doc_id``, ``start`` (ids before it in all files) and ``ids`` as bytes."""
    files = manifest.orderBy("first_id").collect()
    starts = np.cumsum([0, *(row.n_ids for row in files)]).tolist()

    def as_batch(held: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        columns = zip(*held) if held else ((), (), ())
        return pa.RecordBatch.from_arrays([pa.array(x, kind) for x, kind in zip(columns, (pa.int64(), pa.int64(), pa.binary()))], ["doc_id", "start", "ids"])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        fs, base = pa.fs.FileSystem.from_uri(folder)
        for batch in batches:
            for name, start in zip(*(batch.column(c).to_pylist() for c in ("file", "start"))):
                with fs.open_input_file(f"{base}/{name}") as stream:
                    held: list = []
                    size = 0
                    for doc_id, ids in read_documents(stream):
                        held.append((doc_id, start, ids.tobytes()))
                        start, size = start + len(ids), size + len(ids)
                        if size >= 1_000_000:
                            yield as_batch(held)
                            held, size = [], 0
                    yield as_batch(held)

    spark = manifest.sparkSession
    rows = [(row.file, start) for row, start in zip(files, starts)]
    listed = spark.createDataFrame(rows, "file string, start long").repartition(max(1, len(rows)))
    return listed.mapInArrow(read, "doc_id long, start long, ids binary").withColumn("doc_id", F.when(F.col("doc_id") != NULL_ID, F.col("doc_id")))
