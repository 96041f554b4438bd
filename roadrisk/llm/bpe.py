"""Byte-level BPE encoding and decoding by merge ranks.

A text is cut into pre-tokens by a split pattern, and each pre-token's bytes
are merged pair by pair, always the pair of the lowest rank next and the
leftmost of equal ones.  The pairs wait in a rank queue: one bucket per rank
with the list positions that have a pair of that rank, and a two-level bitmap
of the buckets in use, in which "find first set" gives the next rank.  A merge
leaves old entries of its neighbours behind; they are recognised as stale when
they come up and skipped.

All new pre-tokens of a batch go through one queue together, and numpy merges
the pairs of a bucket in one step, the leftmost of each pre-token.  Long
pre-tokens have a queue of their own that takes one pair at a time; its work is
near linear in their length, so one that spans a whole document costs no more per
byte than a short one.

Texts are encoded where Spark holds them, a column at a time.  Each Python
worker remembers the ids of pre-tokens it has seen, up to a fixed number.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator
from functools import lru_cache
from hashlib import sha256
from heapq import heappop, heappush

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..session import ship_package
from .pieces import PieceIds, chunks, split_ids

# How texts are cut before merging; rank files are made for one pattern.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""

# Pre-tokens of more bytes than this are merged one by one.
LONG = 200

NO_RANK = np.iinfo(np.int64).max

WORD_BITS = 256


class RankBitmap:
    """The ranks in use, in two levels."""

    def __init__(self, n_ranks: int):
        self.words = [0] * (n_ranks // WORD_BITS + 1)
        self.used = 0

    def add(self, rank: int) -> None:
        word = rank // WORD_BITS
        self.words[word] |= 1 << rank % WORD_BITS
        self.used |= 1 << word

    def lowest(self) -> int:
        """The lowest rank in use; there must be one."""
        word = (self.used & -self.used).bit_length() - 1
        bits = self.words[word]
        return word * WORD_BITS + (bits & -bits).bit_length() - 1

    def remove(self, rank: int) -> None:
        word = rank // WORD_BITS
        self.words[word] ^= 1 << rank % WORD_BITS
        if not self.words[word]:
            self.used ^= 1 << word


class RankQueue:
    """Positions by merge rank, lowest rank first, leftmost position first."""

    def __init__(self, n_ranks: int):
        self.ranks = RankBitmap(n_ranks)
        self.buckets: dict[int, list[int]] = {}

    def push(self, rank: int, position: int) -> None:
        bucket = self.buckets.get(rank)
        if bucket is None:
            self.buckets[rank] = [position]
            self.ranks.add(rank)
        else:
            heappush(bucket, position)

    def pop(self) -> tuple[int, int]:
        """The next (rank, position); the queue must not be empty."""
        rank = self.ranks.lowest()
        bucket = self.buckets[rank]
        position = heappop(bucket)
        if not bucket:
            del self.buckets[rank]
            self.ranks.remove(rank)
        return rank, position

    def __bool__(self) -> bool:
        return self.ranks.used != 0


class BatchQueue:
    """As ``RankQueue``, but whole arrays of positions go in and come out."""

    def __init__(self, n_ranks: int):
        self.ranks = RankBitmap(n_ranks)
        self.buckets: dict[int, list[np.ndarray]] = {}

    def push(self, ranks: np.ndarray, positions: np.ndarray) -> None:
        """Add positions of several ranks; those without one are left out."""
        order = np.argsort(ranks, kind="stable")
        ranks, positions = ranks[order], positions[order]
        edges = [0, *(np.flatnonzero(ranks[1:] != ranks[:-1]) + 1).tolist(), len(ranks)]
        for start, end in zip(edges, edges[1:]):
            if start < end and (rank := int(ranks[start])) != NO_RANK:
                bucket = self.buckets.get(rank)
                if bucket is None:
                    self.buckets[rank] = [positions[start:end]]
                    self.ranks.add(rank)
                else:
                    bucket.append(positions[start:end])

    def pop(self) -> tuple[int, np.ndarray]:
        """The lowest rank and its positions, in order."""
        rank = self.ranks.lowest()
        self.ranks.remove(rank)
        found = self.buckets.pop(rank)
        return rank, found[0] if len(found) == 1 else np.unique(np.concatenate(found))


class BytePairCodec:
    """Encodes and decodes texts by ``ranks`` (token bytes to rank, which is
    also the token's id).  Ids are packed as little-endian 32-bit integers."""

    def __init__(self, ranks: dict[bytes, int], pattern: str = SPLIT_PATTERN):
        self.ranks = ranks
        self.tokens = [b""] * (max(ranks.values()) + 1)
        for token, rank in ranks.items():
            self.tokens[rank] = token
        self.longest = max(map(len, ranks))
        self.split = regex.compile(pattern).findall
        self.queue = RankQueue(len(self.tokens))
        # The rank of every pair of tokens that make a token, by both their ids.
        pairs = {ranks[token[:i]] * len(self.tokens) + ranks[token[i:]]: rank
                 for token, rank in ranks.items() for i in range(1, len(token))
                 if token[:i] in ranks and token[i:] in ranks}
        self.pair_keys = np.array(sorted(pairs), np.int64)
        self.pair_ranks = np.array([*map(pairs.get, self.pair_keys.tolist()), NO_RANK], np.int64)
        self.byte_ids = np.array([ranks.get(bytes([b]), 0) for b in range(256)], np.int64)
        self.pieces = PieceIds(self.merge_all)

    def merge(self, piece: bytes) -> list[int]:
        """The ids of one pre-token."""
        rank_of, n = self.ranks.get, len(piece)
        whole = rank_of(piece)
        if whole is not None:
            return [whole]
        queue, longest = self.queue, self.longest
        # The list of parts: part i is piece[i:end[i]], and before[i] starts the one before it.
        end = list(range(1, n + 2))
        before = list(range(-1, n))
        # The rank of the pair that starts with part i, as last queued.
        pair_rank = [rank_of(piece[i:i + 2]) for i in range(n - 1)]
        pair_rank += [None, None]
        for i, rank in enumerate(pair_rank):
            if rank is not None:
                queue.push(rank, i)
        while queue:
            rank, left = queue.pop()
            if pair_rank[left] != rank:
                continue  # stale: one of the pair's parts has been merged since
            right = end[left]
            after = end[left] = end[right]
            pair_rank[right] = None
            before[after] = left
            # The merged part makes new pairs with the parts on both sides of it.
            pair_rank[left] = None
            if after < n and end[after] - left <= longest:
                rank = pair_rank[left] = rank_of(piece[left:end[after]])
                if rank is not None:
                    queue.push(rank, left)
            left = before[left]
            if left >= 0:
                rank = pair_rank[left] = (rank_of(piece[left:after]) if after - left <= longest
                                          else None)
                if rank is not None:
                    queue.push(rank, left)
        ids, at = [], 0
        while at < n:
            ids.append(rank_of(piece[at:end[at]]))
            at = end[at]
        return ids

    def _pair_rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The ranks of pairs of ids; ``NO_RANK`` where they make no token."""
        keys = left * len(self.tokens) + right
        at = np.searchsorted(self.pair_keys, keys)
        at[at == len(self.pair_keys)] = 0
        return np.where(self.pair_keys[at] == keys, self.pair_ranks[at], NO_RANK)

    def merge_batch(self, pieces: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of many pre-tokens, one after the other, and how many each has."""
        sizes = np.array([len(p) for p in pieces], np.int64)
        part = np.append(self.byte_ids[np.frombuffer(b"".join(pieces), np.uint8)], 0)
        n = len(part) - 1
        owner = np.repeat(np.arange(len(pieces)), sizes)
        ends = np.cumsum(sizes)
        # Linked lists of parts; n stands for "none".
        after, before = np.arange(1, n + 2), np.arange(-1, n)
        after[ends - 1] = after[n] = n
        before[ends - sizes] = n
        pair = np.full(n + 1, NO_RANK)
        pair[:n] = self._pair_rank(part[:n], part[after[:n]])
        pair[ends - 1] = NO_RANK
        queue = BatchQueue(len(self.tokens))
        queue.push(pair[:n], np.arange(n))
        while queue.ranks.used:
            rank, left = queue.pop()
            left = left[pair[left] == rank]  # others are stale: a part has been merged since
            if not len(left):
                continue
            if len(left) > 1:
                own = owner[left]
                later = np.append(False, own[1:] == own[:-1])
                if later.any():
                    queue.push(pair[left[later]], left[later])
                    left = left[~later]
            right = after[left]
            following = after[right]
            part[left], part[right], pair[right] = rank, -1, NO_RANK
            after[left], before[following] = following, left
            # The merged part makes new pairs with the parts on both sides of it.
            first = np.concatenate([left, before[left]])
            second = after[first]
            ranks = self._pair_rank(part[first], part[second])
            ranks[(first == n) | (second == n)] = NO_RANK
            pair[first] = ranks
            queue.push(ranks, first)
        kept = part[:n] >= 0
        return part[:n][kept].astype(np.uint32), np.bincount(owner[kept], minlength=len(pieces))

    def merge_all(self, pieces: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of new pre-tokens, one after the other, and how many each has."""
        raw = [p.encode() for p in pieces]
        long = [i for i, p in enumerate(raw) if len(p) > LONG]
        if not long:
            return self.merge_batch(raw)
        found = {i: np.array(self.merge(raw[i]), np.uint32) for i in long}
        ids, sizes = self.merge_batch([b"" if i in found else p for i, p in enumerate(raw)])
        rows = np.split(ids, np.cumsum(sizes)[:-1])
        rows = [found.get(i, row) for i, row in enumerate(rows)]
        return np.concatenate(rows), np.array([len(row) for row in rows])

    def encode_all(self, texts: list[str]) -> Iterator[bytes]:
        """The packed ids of each text; no id has a special meaning."""
        return split_ids(*self.pieces.of(map(self.split, texts)))

    def encode(self, text: str) -> bytes:
        """The packed ids of one text."""
        return next(self.encode_all([text]))

    def decode(self, packed: bytes) -> bytes:
        """The bytes that packed ids stand for."""
        return b"".join(map(self.tokens.__getitem__, np.frombuffer(packed, "<u4").tolist()))


@lru_cache(maxsize=2)
def load_codec(ranks_path: str, pattern: str = SPLIT_PATTERN) -> BytePairCodec:
    """The codec of a rank file: one line per token, its bytes in base64 and
    its rank.  Loaded once per Python worker; the file must be readable at the
    same path on every executor."""
    with open(ranks_path, "rb") as f:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, f)}
    return BytePairCodec(ranks, pattern)


def encode_ids(text: Column, ranks_path: str, pattern: str = SPLIT_PATTERN) -> Column:
    """Binary column with the ids of ``text`` as little-endian unsigned 32-bit
    integers, as the tiktoken library's ``encode_ordinary`` gives them.  NULL
    and empty texts have no ids (an empty value)."""
    @F.arrow_udf("binary")
    def encode(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(ranks_path, pattern)
        for batch in texts:
            texts = (x.as_py() for x in batch)
            yield pa.array([ids for chunk in chunks(texts) for ids in codec.encode_all(chunk)],
                           pa.binary())
    return encode(text)


def decode_ids(ids: Column, ranks_path: str) -> Column:
    """Binary column with the bytes that packed ids stand for."""
    @F.arrow_udf("binary")
    def decode(packed: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(ranks_path)
        for batch in packed:
            yield pa.array([codec.decode(x.as_py() or b"") for x in batch], pa.binary())
    return decode(ids)


def encode_documents(docs: DataFrame, ranks_path: str, text: str = "text",
                     ids: str = "ids") -> DataFrame:
    """``docs`` with a column ``ids`` of packed ids (see ``encode_ids``) and
    every other column as it was; a column that was named ``ids`` is replaced."""
    ship_package(docs.sparkSession)
    return docs.withColumn(ids, encode_ids(F.col(text), ranks_path))


def encoding_digests(docs: DataFrame, ranks_path: str) -> DataFrame:
    """Encode every whole text, decode the ids again, and return per document
    ``doc_id``, ``n_tokens``, and the SHA-256 of the packed ids and of the
    decoded bytes, to compare encodings without moving them."""
    ship_package(docs.sparkSession)

    @F.arrow_udf("n_tokens long, ids_sha256 string, decoded_sha256 string")
    def digests(texts: Iterator[pa.Array]) -> Iterator[pa.Array]:
        codec = load_codec(ranks_path)
        for batch in texts:
            rows = [(len(ids) // 4, sha256(ids).hexdigest(), sha256(codec.decode(ids)).hexdigest())
                    for chunk in chunks(x.as_py() for x in batch) for ids in codec.encode_all(chunk)]
            yield pa.StructArray.from_arrays(
                [pa.array(column, kind) for column, kind in zip(
                    zip(*rows) if rows else ((), (), ()), (pa.int64(), pa.string(), pa.string()))],
                ["n_tokens", "ids_sha256", "decoded_sha256"])

    return docs.select("doc_id", digests(F.col("text")).alias("d")).select("doc_id", "d.*")
