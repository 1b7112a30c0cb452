"""Encoders and token files against the libraries and exact round trips."""

from __future__ import annotations

import base64
import io
import os
import random

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from dassflow.llm import bpe, library_tokens, tokenfile
from dassflow.llm.pieces import id_lists

RANKS = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
BYTES = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
WORDS = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
ODD = [None, "", " ", "a" * 3000, "don't  stop\n\n", "中文 été ﷺ 🤖", "\x00\x1c x", "<|endoftext|>", "0½ ² 12", "a b c"]


@pytest.fixture(scope="module")
def reference():
    ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, open(RANKS, "rb"))}
    return tiktoken.Encoding("own", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


@pytest.fixture(scope="module")
def coder():
    with open(RANKS, "rb") as file:
        return bpe.byte_pairs(file.read())


def test_odd_texts(coder, reference):
    ids = coder.encode(pa.array(ODD))
    assert ids.to_pylist() == [reference.encode_ordinary(text or "") for text in ODD]
    assert coder.decode(ids).to_pylist() == [(text or "").encode() for text in ODD]


@settings(max_examples=200, deadline=None)
@given(st.lists(st.text(st.characters(exclude_categories=["Cs"]), max_size=40), max_size=4))
def test_any_text(coder, reference, texts):
    assert coder.encode(pa.array(texts, pa.string())).to_pylist() == [reference.encode_ordinary(text) for text in texts]


def odd_texts():
    """Made-up strings of all Latin-1 characters, contractions and some characters beyond them."""
    draw = random.Random(5)
    latin = [chr(x) for x in range(256)] + list("  \n'''sdtlvmreSDT!.,09") * 10
    return ["".join(draw.choices(latin + list("яé́ͅΣς中٣\u3000🙂İıſ") * (k % 2), k=draw.randint(0, 40))) for k in range(4000)]


@pytest.mark.parametrize("path", [WORDS, BYTES])
def test_pieces_equal_whole_texts(path):
    with open(path, encoding="utf-8") as file:
        described = file.read()
    tokenizer = Tokenizer.from_str(described)
    tokenizer.encode_special_tokens = True
    texts = [*ODD, *odd_texts()]
    found = id_lists(pa.array(texts), *library_tokens.piece_ids(described), 1)
    assert found.to_pylist() == [[*tokenizer.encode(text or "", add_special_tokens=False).ids, 1] for text in texts]


def test_only_wanted_frames_are_read_and_checked():
    stream = io.BytesIO()
    writer = tokenfile.TokenFileWriter(stream)
    for doc_id in range(5):
        writer.add(doc_id, np.arange(doc_id * 10))
    writer.close()
    data = bytearray(stream.getvalue())
    assert [(i, ids.tolist()) for i, ids in tokenfile.read_documents(io.BytesIO(data), {0, 3})] == [(0, []), (3, list(range(30)))]
    size = sum(packed for packed, *_ in writer.entries[:4])
    data[size + 12] ^= 1  # damage made for the test, in the last document
    assert len(list(tokenfile.read_documents(io.BytesIO(data), {0, 3}))) == 2
    with pytest.raises(Exception):
        list(tokenfile.read_documents(io.BytesIO(data)))


def test_files_keep_order_nulls_and_repeated_rows(spark, tmp_path):
    rows = [(3, "b", 1), (None, "n", 1), (1, None, 1), (3, "b", 1), (2, "a b", 1)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, ids int").repartition(3)
    encode = library_tokens.library_encoder(spark, WORDS, end_id=1)
    folder = str(tmp_path / "ids")
    read = tokenfile.read_token_files(tokenfile.write_token_files(docs, encode, folder), folder).orderBy("start").collect()
    assert [(row.doc_id, row.start, len(row.ids) // 4) for row in read] == [(None, 0, 2), (1, 2, 1), (2, 3, 3), (3, 6, 2), (3, 8, 2)]
    empty = tokenfile.write_token_files(docs.where("false"), encode, folder)
    assert tokenfile.read_token_files(empty, folder).count() == 0


def test_columns_with_clashing_names(spark):
    encode, decode = bpe.byte_bpe(spark, RANKS)
    docs = spark.createDataFrame([(1, "x y", "kept")], "doc_id long, text string, ids string")
    row = docs.select("*", encode(F.col("text")).alias("tokens")).withColumn("back", decode(F.col("tokens"))).first()
    assert (row.ids, bytes(row.back)) == ("kept", b"x y")
