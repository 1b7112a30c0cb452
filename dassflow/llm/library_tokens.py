"""Token ids from the ``tokenizers`` library, asked once for each distinct piece.

For byte-level BPE tokenizers, with or without word ends. Their split pattern
cuts a text into pieces that don't influence each other, so the ids of a text
are those of its pieces in order. Texts within Latin-1 are split by the
standard library's matcher, which takes half the time; all others go through
the tokenizer's own normaliser first.

Null and empty texts have no ids but the end id, if one is asked for. The
strings of special tokens are ordinary text.
"""

from __future__ import annotations

import codecs
import functools
import json
import os
import re
from collections.abc import Callable

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from dassflow.llm import bpe
from dassflow.llm.pieces import PieceIds, id_lists

# Distinct pieces that a worker remembers, at about 150 bytes each.
KNOWN_PIECES = 600_000

# Byte-level tokenizers write every byte as one character: bytes that print as
# themselves, and the others in order from U+0100 on.
PRINTED = {*range(33, 127), *range(161, 173), *range(174, 256)}
OTHERS = [byte for byte in range(256) if byte not in PRINTED]
BYTE_CHARACTERS = "".join(chr(byte if byte in PRINTED else 256 + OTHERS.index(byte)) for byte in range(256))


def splitter(tokenizer: Tokenizer) -> Callable[[str], list[str]]:
    """The function that cuts a text into the tokenizer's pieces."""
    described = json.loads(tokenizer.to_str())
    steps = described["pre_tokenizer"].get("pretokenizers", [described["pre_tokenizer"]])
    if steps[-1]["type"] != "ByteLevel" or steps[-1]["add_prefix_space"]:
        raise ValueError("only byte-level tokenizers without a prefix space are supported")
    if steps[-1]["use_regex"]:
        if described["normalizer"]:
            raise ValueError("a normaliser is only supported beside a split pattern")
        return bpe.split
    pattern = steps[0]["pattern"]["Regex"]
    latin = pattern.replace(r"\p{L}", bpe.LETTER).replace(r"\p{N}", bpe.DIGIT).replace(r"\s", bpe.SPACE)
    split_any, split_latin, normalise = regex.compile(pattern).findall, re.compile(latin).findall, tokenizer.normalizer.normalize_str
    latin_1 = bytes(range(256)).decode("latin-1")
    if any(normalise(x).strip() != x.lower().strip() for x in latin_1):
        raise ValueError("the normaliser changes more than capitals")

    def split(text: str) -> list[str]:
        try:
            text.encode("latin-1")
        except UnicodeEncodeError:
            return split_any(normalise(text))
        return split_latin(text.lower())

    return split


@functools.lru_cache(maxsize=2)
def piece_ids(tokenizer_json: str) -> tuple[Callable[[str], list[str]], PieceIds]:
    """The splitter of one tokenizer and the ids of its pieces, kept in each Python worker."""
    os.environ["TOKENIZERS_PARALLELISM"] = "false"  # Spark's tasks share the cores
    tokenizer = Tokenizer.from_str(tokenizer_json)
    model = tokenizer.model.tokenize

    def tokenise(pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids = [[token.id for token in model(codecs.charmap_decode(piece.encode(), "strict", BYTE_CHARACTERS)[0])] for piece in pieces]
        count = np.fromiter(map(len, ids), np.int64, len(ids))
        return np.fromiter((i for each in ids for i in each), np.int32, count.sum()), count

    return splitter(tokenizer), PieceIds(tokenise, KNOWN_PIECES)


def library_encoder(spark: SparkSession, tokenizer_path: str, end_id: int | None = None) -> Callable[[pa.Array], pa.Array]:
    """A function for Python workers from texts to lists of token ids, with ``end_id`` after each text.

    The tokenizer's file is read once here and sent to the executors.
    """
    with open(tokenizer_path, encoding="utf-8") as file:
        described = spark.sparkContext.broadcast(file.read())

    def encode(texts: pa.Array) -> pa.Array:
        return id_lists(texts, *piece_ids(described.value), end_id)

    return encode
