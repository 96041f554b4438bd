"""Document fingerprints by a homomorphic multiset hash.

A document is a multiset of paragraphs; a long paragraph counts as its
sentences.  Each one is hashed to a wide vector, and the fingerprint is the
sum of these vectors, every lane modulo a power of two.  So the fingerprint

* does not depend on the order of the paragraphs,
* can be kept up to date by adding or subtracting the vectors of inserted or
  deleted paragraphs (``combined``), without the rest of the text, and
* tells how much two documents share: most lanes count random bits, and the
  length of the difference of two such vectors estimates how many paragraphs
  the documents do not have in common (``likeness``).

The vector is an array of longs.  Element 0 counts the paragraphs, elements 1
and 2 add up 60-bit hashes, which makes chance equality of different
documents negligible, and each further element holds four 14-bit lanes with a
spare bit above each that takes the carry.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.sequences import neighbour
from .words import let

# Where texts are cut: line breaks, and white space after the end of a sentence.
CUTS = r"\n+|(?<=[.!?])[ \t]+"

LANE_BITS = 15
LANES_PER_LONG = 4
ONES = sum(1 << LANE_BITS * i for i in range(LANES_PER_LONG))
LANE_MASK = ((1 << LANE_BITS - 1) - 1) * ONES
WHOLE_MASK = (1 << 60) - 1
SEEDS = (11, 23)
N_LANES = len(SEEDS) * LANE_BITS * LANES_PER_LONG

# Documents that are put in order in one task.
ROWS_PER_CHUNK = 2_000


def fingerprint(text: Column, cuts: str = CUTS) -> Column:
    """The fingerprint of ``text``; NULL and empty texts are empty multisets."""
    pieces = F.filter(F.split(F.coalesce(text, F.lit("")), cuts), lambda p: p != "")

    def lanes(hashes: Column) -> Column:
        return F.transform(F.sequence(F.lit(0), F.lit(LANE_BITS - 1)), lambda k: F.aggregate(
            hashes, F.lit(0).cast("long"), lambda total, h: (total + _shifted(h, k)
                                                            .bitwiseAND(F.lit(ONES)))
            .bitwiseAND(F.lit(LANE_MASK))))

    def whole(hashes: Column) -> Column:
        return F.aggregate(hashes, F.lit(0).cast("long"), lambda total, h: (
            total + h.bitwiseAND(F.lit(WHOLE_MASK))).bitwiseAND(F.lit(WHOLE_MASK)))

    def hashes_of(found: Column, seed: int) -> Column:
        return F.transform(found, lambda p: F.xxhash64(F.lit(seed), p))

    def vector(found: Column) -> Column:
        hashed = F.array(*[hashes_of(found, seed) for seed in SEEDS])
        return let(hashed, lambda hs: F.concat(
            F.array(F.size(found).cast("long"), *[whole(hs[i]) for i in range(len(SEEDS))]),
            *[lanes(hs[i]) for i in range(len(SEEDS))]))
    return let(pieces, vector)


def _shifted(value: Column, by: Column) -> Column:
    return F.call_function("shiftrightunsigned", value, by)


def combined(a: Column, b: Column, sign: int = 1) -> Column:
    """Fingerprint of the multiset union of two documents (``sign=1``), or of
    ``a`` without the paragraphs of ``b`` (``sign=-1``)."""
    def added(x: Column, y: Column, at: Column) -> Column:
        mask = F.when(at > 2, F.lit(LANE_MASK)).otherwise(F.lit(WHOLE_MASK))
        if sign < 0:  # the spare bits lend to each lane
            y = F.when(at > 2, F.lit(LANE_MASK + ONES)).otherwise(F.lit(WHOLE_MASK + 1)) - y
        return (x + y).bitwiseAND(mask)
    return F.transform(F.arrays_zip(a.alias("a"), b.alias("b")),
                       lambda pair, at: added(pair["a"], pair["b"], at))


def _length(counts: Column, n: Column) -> Column:
    """Estimated sum of squared multiplicities of a multiset of ``n`` (maybe
    negative) paragraphs from its packed bit counts: each lane, as ones minus
    zeros, is a random walk of that length.  Lanes wrap, but a walk stays far
    closer to zero than its length, so it is the remainder next to zero."""
    half, full = 1 << LANE_BITS - 1, 1 << LANE_BITS

    def lane(word: Column, i: int) -> Column:
        value = _shifted(word, F.lit(LANE_BITS * i)).bitwiseAND(F.lit(half - 1))
        walk = F.pmod(F.lit(2) * value - n + F.lit(half), F.lit(full)) - F.lit(half)
        return (walk * walk).cast("double")
    return F.aggregate(counts, F.lit(0.0), lambda total, word: total + sum(
        (lane(word, i) for i in range(1, LANES_PER_LONG)), lane(word, 0))) / F.lit(float(N_LANES))


def likeness(a: Column, b: Column) -> Column:
    """How alike two fingerprinted documents are, from 0 (nothing shared) to 1
    (equal fingerprints): an estimate of twice the paragraphs they share over
    the paragraphs of both, with a standard error below 0.1."""
    def lanes(v: Column) -> Column:
        return F.slice(v, 4, N_LANES // LANES_PER_LONG)
    apart = _length(lanes(combined(a, b, -1)), a[0] - b[0])
    both = _length(lanes(a), a[0]) + _length(lanes(b), b[0])
    return F.when(a == b, F.lit(1.0)).otherwise(F.greatest(F.lit(0.0), F.least(
        F.lit(1.0), F.coalesce(F.lit(1.0) - F.try_divide(apart, both), F.lit(0.0)))))


def as_hex(vector: Column) -> Column:
    """A fingerprint as a string of 16 hexadecimal digits per element."""
    return F.array_join(F.transform(vector, lambda x: F.lpad(F.lower(F.hex(x)), 16, "0")), "")


def with_next_text(docs: DataFrame) -> DataFrame:
    """``doc_id``, ``text`` and ``next_text``, the text of the document with the
    next smaller id; the last gets the first one's.  Documents without an id
    come first; among equal ids, order follows the text."""
    rows = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text"), F.lit(0).alias("all"),
                       F.negative(F.col("doc_id").cast("long")).alias("place"))
    first = rows.groupBy("all").agg(F.min_by("text", F.struct("place", "text")).alias("first"))
    follow = neighbour(rows, "all", ["place", "text"], ["text"], +1, rows_per_chunk=ROWS_PER_CHUNK,
                       large_values=True)
    return follow.join(F.broadcast(first), "all").select(
        "doc_id", "text", F.coalesce("next_text", "first").alias("next_text"))


def fingerprint_edits(docs: DataFrame) -> DataFrame:
    """Fingerprints of every document and of an edited form of it, whose second
    half is replaced by the beginning of the next document, with the likeness
    of the document to its edited form and to the next document."""
    half = F.floor(F.col("n_chars") / 2).cast("int")
    edited = F.concat(F.substring("text", F.lit(1), F.col("n_chars").cast("int") - half),
                      F.substring("next_text", F.lit(1), half))
    marked = (with_next_text(docs).withColumn("n_chars", F.char_length("text").cast("long"))
              .withColumn("edited", edited))
    hashed = marked.select(
        "doc_id", "n_chars", F.sha2("edited", 256).alias("edited_sha256"),
        fingerprint(F.col("text")).alias("own"), fingerprint(F.col("edited")).alias("changed"),
        fingerprint(F.col("next_text")).alias("following"))
    return hashed.select(
        "doc_id", "n_chars", "edited_sha256", as_hex(F.col("own")).alias("fingerprint"),
        as_hex(F.col("changed")).alias("edited_fingerprint"),
        likeness(F.col("own"), F.col("changed")).alias("near_edited"),
        likeness(F.col("own"), F.col("following")).alias("near_next"))
