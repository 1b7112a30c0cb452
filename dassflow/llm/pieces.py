"""Token ids of many texts from token ids of their distinct pieces.

Texts repeat most of their pieces (words with their leading space), so each
distinct piece is tokenised once per Python worker and texts are put together
by array gathers.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator

import numpy as np
import pyarrow as pa

# Texts are taken in blocks of about this many characters, which bounds the
# pieces held at once.
BLOCK_CHARS = 1_000_000

# The memory for known pieces is emptied before a block once it holds this many,
# unless an encoder has its own limit.
KNOWN_PIECES = 150_000


class PieceIds(dict):
    """Maps a piece to its slot; unseen pieces get the next slot and wait in ``new``."""

    def __init__(self, tokenise: Callable[[list], tuple[np.ndarray, np.ndarray]], limit: int = KNOWN_PIECES):
        super().__init__()
        self.tokenise, self.limit = tokenise, limit
        self.new: list = []
        self._empty()

    def _empty(self) -> None:
        self.clear()
        self.flat = np.empty(0, np.int32)
        self.count = np.empty(0, np.int64)

    def __missing__(self, piece):
        slot = self[piece] = len(self)
        self.new.append(piece)
        return slot

    def ids(self, pieces: list) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``pieces`` in order, and how many each piece has."""
        if len(self) > self.limit:
            self._empty()
        slots = np.fromiter(map(self.__getitem__, pieces), np.int64, len(pieces))
        if self.new:
            flat, count = self.tokenise(self.new)
            self.flat = np.concatenate([self.flat, flat.astype(np.int32, copy=False)])
            self.count = np.concatenate([self.count, count])
            self.new = []
        return gather(self.flat, np.cumsum(self.count) - self.count, self.count, slots)


def gather(flat: np.ndarray, start: np.ndarray, count: np.ndarray, slots: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Concatenate ``flat[start[s]:start[s] + count[s]]`` over ``slots``; also return the counts."""
    n = count[slots]
    shift = start[slots] - (np.cumsum(n) - n)
    return flat[np.arange(n.sum()) + np.repeat(shift, n)], n


def blocks(texts: Iterable[str | None]) -> Iterator[list[str]]:
    """Consecutive texts in blocks of about ``BLOCK_CHARS`` characters; null texts become empty."""
    block: list[str] = []
    size = 0
    for text in texts:
        text = text or ""
        block.append(text)
        size += len(text)
        if size >= BLOCK_CHARS:
            yield block
            block, size = [], 0
    if block:
        yield block


def id_lists(texts: pa.Array, split: Callable[[str], list], known: PieceIds, end_id: int | None = None) -> pa.Array:
    """One list of token ids for each text, with ``end_id`` after each text if it is given."""
    flats, sizes = [np.empty(0, np.int32)], [np.zeros(1, np.int64)]
    for block in blocks(x.as_py() for x in texts):
        pieces: list = []
        ends = [0]
        for text in block:
            pieces.extend(split(text))
            ends.append(len(pieces))
        flat, count = known.ids(pieces)
        upto = np.concatenate([[0], np.cumsum(count)])[ends]
        if end_id is not None:
            flat = np.insert(flat, upto[1:], end_id)
            upto = upto + np.arange(len(upto))
        flats.append(flat)
        sizes.append(np.diff(upto))
    offsets = np.cumsum(np.concatenate(sizes)).astype(np.int32)
    return pa.ListArray.from_arrays(pa.array(offsets), pa.array(np.concatenate(flats)))
