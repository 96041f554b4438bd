"""Token ids of the pieces that texts are cut into, found once per piece.

A Python worker numbers the pieces it meets.  A text becomes an array of piece
numbers, new pieces are encoded together at the end of a batch, and numpy puts
the ids of all texts in place.  What is remembered has a fixed size; beyond it the
worker keeps the pieces that it used most.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from itertools import compress, islice

import numpy as np

# Pieces and ids that a worker remembers between batches.
PIECES = 400_000
IDS = 4_000_000

# Characters of text that are encoded at once; a longer text is taken alone.
CHUNK = 3_000_000


class _Numbers(dict):
    """Numbers pieces in the order in which they are first looked up."""

    def __missing__(self, piece) -> int:
        number = self[piece] = len(self)
        return number


def runs(flat: np.ndarray, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """The runs of ``flat`` with these starts and sizes, one after the other."""
    at = np.repeat(starts - np.cumsum(sizes) + sizes, sizes)
    at += np.arange(len(at))
    return flat[at]


class PieceIds:
    """Remembers the ids of pieces.  ``encode`` gives the ids of a list of
    pieces, one after the other, and how many each has."""

    def __init__(self, encode: Callable[[list], tuple[np.ndarray, np.ndarray]]):
        self.encode = encode
        self.numbers = _Numbers()
        self.flat = np.zeros(0, np.uint32)
        self.sizes = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)
        self.uses = np.zeros(0, np.int64)

    def _forget(self) -> None:
        """Forget all but the pieces used most: a quarter of what may be remembered."""
        order = np.argsort(-self.uses, kind="stable")[:PIECES // 4]
        kept = np.sort(order[np.cumsum(self.sizes[order]) <= IDS // 4])
        stays = np.zeros(len(self.sizes), bool)
        stays[kept] = True
        numbers = _Numbers()
        for piece in compress(self.numbers, stays.tolist()):
            numbers[piece] = len(numbers)
        self.flat = self.flat[np.repeat(stays, self.sizes)]
        self.numbers, self.sizes, self.uses = numbers, self.sizes[kept], self.uses[kept] // 2
        self.starts = np.cumsum(self.sizes) - self.sizes

    def of(self, texts: Iterable[list]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all texts, given as lists of pieces, and how many each has."""
        if len(self.numbers) > PIECES or len(self.flat) > IDS:
            self._forget()
        number = self.numbers.__getitem__
        rows = [np.fromiter(map(number, pieces), np.int32, len(pieces)) for pieces in texts]
        known = len(self.sizes)
        if len(self.numbers) > known:
            flat, sizes = self.encode(list(islice(self.numbers, known, None)))
            self.flat = np.concatenate([self.flat, flat])
            self.sizes = np.concatenate([self.sizes, sizes])
            self.starts = np.cumsum(self.sizes) - self.sizes
            self.uses = np.concatenate([self.uses, np.zeros(len(sizes), np.int64)])
        used = np.concatenate([np.zeros(0, np.int32), *rows])
        self.uses += np.bincount(used, minlength=len(self.uses))
        counts = self.sizes[used]
        borders = np.concatenate([[0], np.cumsum(counts)])[np.cumsum([0, *map(len, rows)])]
        return runs(self.flat, self.starts[used], counts), np.diff(borders)


def chunks(texts: Iterable[str | None], size: int = CHUNK) -> Iterator[list[str]]:
    """The texts (NULL as an empty one) in runs of about ``size`` characters."""
    held, n = [], 0
    for text in texts:
        held.append(text or "")
        n += len(held[-1])
        if n >= size:
            yield held
            held, n = [], 0
    if held:
        yield held


def split_ids(ids: np.ndarray, sizes: np.ndarray) -> Iterator[bytes]:
    """Each text's ids as little-endian 32-bit integers."""
    raw = memoryview(ids.astype("<u4").tobytes())
    ends = (4 * np.cumsum(sizes)).tolist()
    for start, end in zip([0, *ends], ends):
        yield bytes(raw[start:end])
