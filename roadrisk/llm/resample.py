"""Importance resampling towards a target text collection.

Documents are drawn in proportion to how much likelier their words and word
pairs are under a target collection than under the corpus (hashed n-gram
features, "Data Selection for Language Models via Importance Resampling",
Xie et al., 2023).  A feature's bucket is the CRC-32 of its UTF-8 bytes.

Words are not hashed one by one.  Each Python worker keeps an Aho-Corasick
automaton over the distinct words it has met, each with the delimiters around
it.  A match emits the word's payload: its CRC, the CRC of a space and the
word, and their length.  The CRC of a pair follows from the payloads of two
neighbouring matches, because appending bytes changes a CRC by a linear map
that depends on their number only.  Words between the matches are hashed
directly and join the automaton, so results do not depend on its content.

The corpus is read twice: once to count buckets, once to score documents.  Only
the table of gains, one number per bucket, is sent to every task.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from ..session import shared_dir, ship_package

BUCKETS = 10_000
LEAST_WORDS = 20
PERCENT = 25

# Text handled at once, in bytes; a longer document is handled alone.
CHUNK_BYTES = 4_000_000

# Distinct words in a worker's automaton, and the longest of them in bytes.
DICTIONARY_WORDS = 100_000
WORD_BYTES = 62

# Lower-cases A-Z; every other ASCII character but digits and letters is a space.
FOLD = bytes(c + 32 if 65 <= c <= 90 else
             c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))

GUMBEL = "cast(floor(-1000 * ln(-ln((h + 0.5D) / 4294967296D))) as long)"


@lru_cache(maxsize=1)
def append_tables() -> np.ndarray:
    """``[n, i, b]``: what byte ``i`` (from the lowest) of a CRC, if it is
    ``b``, adds to the CRC after ``n`` more bytes."""
    tables = np.zeros((WORD_BYTES + 2, 4, 256), np.uint32)
    for n in range(len(tables)):
        zeros = bytes(n)
        base = zlib.crc32(zeros)
        for i in range(4):
            tables[n, i] = [zlib.crc32(zeros, b << 8 * i) ^ base for b in range(256)]
    return tables


def joined_crc(first: np.ndarray, second: np.ndarray, size: np.ndarray) -> np.ndarray:
    """CRCs of concatenations, from the CRCs of both parts and the second's size."""
    tables = append_tables()
    out = second.copy()
    for i in range(4):
        out ^= tables[size, i, (first >> np.uint32(8 * i)) & np.uint32(255)]
    return out


def payload(word: bytes) -> tuple[int, int, int]:
    """CRC of the word, CRC of a space and the word, size of the latter."""
    return zlib.crc32(word), zlib.crc32(b" " + word), len(word) + 1


class WordDictionary:
    """An automaton over delimiter-bounded words that learns from its misses."""

    def __init__(self, most: int = DICTIONARY_WORDS):
        self.most = most
        self.automaton = ahocorasick.Automaton()
        self.payloads = np.zeros((0, 3), np.int64)
        self.fresh: dict[bytes, tuple[int, int, int]] = {}

    def learn(self) -> None:
        """Add the new words, once they are many enough to pay for it."""
        room = self.most - len(self.payloads)
        if room and len(self.fresh) > len(self.payloads) // 4:
            new = list(self.fresh.items())[:room]
            for number, (word, _) in enumerate(new, len(self.payloads)):
                self.automaton.add_word(f" {word.decode('latin-1')} ", number)
            self.automaton.make_automaton()
            self.payloads = np.concatenate([self.payloads, np.array([p for _, p in new])])
            self.fresh = {}
        elif len(self.fresh) > self.most:
            self.fresh = {}

    def scan(self, text: bytes) -> tuple[np.ndarray, np.ndarray]:
        """Where each word of the folded ``text`` starts, and its payload.
        ``text`` starts and ends with a space."""
        self.learn()
        inside = np.frombuffer(text, np.uint8) != 32
        starts = np.flatnonzero(inside[1:] & ~inside[:-1]) + 1
        ends = np.flatnonzero(inside[:-1] & ~inside[1:]) + 1
        out = np.zeros((len(starts), 3), np.int64)
        missed = np.ones(len(starts), bool)
        if len(self.payloads):
            matches = np.fromiter(chain.from_iterable(self.automaton.iter(text.decode("latin-1"))),
                                  np.int64).reshape(-1, 2)
            at = np.searchsorted(ends, matches[:, 0])
            out[at], missed[at] = self.payloads[matches[:, 1]], False
        for i in np.flatnonzero(missed).tolist():
            word = text[starts[i]:ends[i]]
            known = self.fresh.get(word)
            if known is None:
                known = payload(word)
                if len(word) <= WORD_BYTES:
                    self.fresh[word] = known
            out[i] = known
        return starts, out


@lru_cache(maxsize=1)
def worker_dictionary() -> WordDictionary:
    """The dictionary that all tasks of one Python worker share."""
    return WordDictionary()


def feature_buckets(texts: list[bytes | None], words: WordDictionary, buckets: int = BUCKETS
                    ) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Words per text, and the buckets of all words and of all pairs of
    neighbouring words of a text, in order."""
    folded = [(t or b"").translate(FOLD) for t in texts]
    joined = b" " + b" ".join(folded) + b" "
    starts, found = words.scan(joined)
    borders = np.cumsum([1, *(len(t) + 1 for t in folded)])
    at = np.searchsorted(starts, borders)
    crc, spaced, size = found.T
    paired = np.ones(max(len(starts) - 1, 0), bool)
    inner = at[(at > 0) & (at < len(starts))]
    paired[inner - 1] = False
    first = np.flatnonzero(paired)
    long = size[first + 1] > WORD_BYTES + 1
    pairs = joined_crc(crc[first].astype(np.uint32), spaced[first + 1].astype(np.uint32),
                       np.where(long, 0, size[first + 1]))
    for i in np.flatnonzero(long).tolist():
        start = starts[first[i] + 1]
        word = joined[start:start + size[first[i] + 1] - 1]
        pairs[i] = zlib.crc32(b" " + word, int(crc[first[i]]))
    return np.diff(at), crc % buckets, pairs.astype(np.int64) % buckets


def _chunks(column: pa.Array) -> Iterator[list[bytes | None]]:
    """The texts of a batch in runs of about ``CHUNK_BYTES``."""
    held, size = [], 0
    for text in column:
        held.append(text.as_py())
        size += len(held[-1] or b"")
        if size >= CHUNK_BYTES:
            yield held
            held, size = [], 0
    if held:
        yield held


def bucket_counts(texts: DataFrame, text: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How many features of all ``texts`` fall into each bucket."""
    ship_package(texts.sparkSession)

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(buckets, np.int64)
        for batch in batches:
            for chunk in _chunks(batch.column(0)):
                _, single, pairs = feature_buckets(chunk, worker_dictionary(), buckets)
                total += np.bincount(single, minlength=buckets)
                total += np.bincount(pairs, minlength=buckets)
        used = np.flatnonzero(total)
        yield pa.record_batch([pa.array(used), pa.array(total[used])], ["bucket", "n"])

    counted = (texts.select(F.col(text).cast("binary")).mapInArrow(count, "bucket long, n long")
               .groupBy("bucket").agg(F.sum("n").alias("n")))
    out = np.zeros(buckets, np.int64)
    for row in counted.collect():  # at most one row per bucket
        out[row["bucket"]] = row["n"]
    return out


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log of how much likelier each bucket is in the
    target, with one added to every count."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = ((t + 1) * (s.sum() + len(s))) / ((s + 1) * (t.sum() + len(t)))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def document_weights(docs: DataFrame, gains: np.ndarray) -> DataFrame:
    """``doc_id``, ``n_words``, ``n_features`` and ``weight``, the floored mean
    gain of a document's features (0 without any)."""
    ship_package(docs.sparkSession)

    def weigh(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            at = 0
            for chunk in _chunks(batch.column(1)):
                words, single, pairs = feature_buckets(chunk, worker_dictionary(), len(gains))
                total = np.zeros(len(chunk), np.int64)
                for values, sizes in ((single, words), (pairs, np.maximum(words - 1, 0))):
                    sums = np.concatenate([[0], np.cumsum(gains[values])])
                    ends = np.cumsum(sizes)
                    total += sums[ends] - sums[ends - sizes]
                features = words + np.maximum(words - 1, 0)
                yield pa.record_batch(
                    [batch.column(0).slice(at, len(chunk)), pa.array(words), pa.array(features),
                     pa.array(total // np.maximum(features, 1))],
                    ["doc_id", "n_words", "n_features", "weight"])
                at += len(chunk)

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", F.col("text").cast("binary")).mapInArrow(
        weigh, f"doc_id {kind}, n_words long, n_features long, weight long")


def numbered(rows: DataFrame, *order) -> DataFrame:
    """``rows`` with ``rank`` 1, 2, 3, ... in the given order, by a distributed
    sort: each partition numbers its own rows after those before it."""
    shared_dir(rows.sparkSession)
    placed = rows.orderBy(*order).select(
        "*", F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_row")).checkpoint()
    # One row per partition.
    parts = placed.groupBy("_part").agg(F.count(F.lit(1)).alias("_n"), F.min("_row").alias("_first"))
    before = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("_part", (F.coalesce(F.sum("_n").over(before), F.lit(0))
                                    - F.col("_first") + 1).alias("_shift"))
    return placed.join(F.broadcast(starts), "_part").select(
        *rows.columns, (F.col("_row") + F.col("_shift")).alias("rank"))


def resample(docs: DataFrame, target: DataFrame, percent: int = PERCENT,
             least_words: int = LEAST_WORDS, seed: int = 7) -> DataFrame:
    """Draw ``percent`` of the ``docs(doc_id, text)`` with at least
    ``least_words`` words, likelier the more they resemble ``target(text)``.

    Returns every document's ``doc_id``, ``n_features``, ``weight``, ``score``
    (the weight plus Gumbel noise that ``seed`` and ``doc_id`` fix, so the
    highest scores are a draw without replacement in proportion to the
    exponentiated weights) and ``rank`` in the draw, NULL if not drawn.

    NULL and empty texts have no features, weight 0 and are never drawn.  Rows
    of equal ids get equal noise and are ranked in any order where they tie; a
    NULL id counts as an empty one.  Other columns are ignored."""
    spark = docs.sparkSession
    gains = bucket_gains(bucket_counts(docs), bucket_counts(target))
    noise = F.conv(F.substring(F.sha2(F.concat(
        F.lit(f"{seed}:"), F.coalesce(F.col("doc_id").cast("string"), F.lit(""))), 256), 1, 8), 16, 10)
    scored = stage_table(spark, document_weights(docs, gains).withColumn("h", noise.cast("long"))
                         .withColumn("score", F.col("weight") + F.expr(GUMBEL)).drop("h"),
                         "resampling-scores")
    eligible = F.col("n_words") >= least_words
    columns = ["doc_id", "n_features", "weight", "score"]
    drawn = scored.where(eligible).count() * percent // 100
    ranked = numbered(scored.where(eligible).select(*columns), F.desc("score"), F.asc("doc_id"))
    return ranked.withColumn("rank", F.when(F.col("rank") <= drawn, F.col("rank"))).unionByName(
        scored.where(~eligible).select(*columns, F.lit(None).cast("long").alias("rank")))
