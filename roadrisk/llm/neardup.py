"""Near-duplicate documents by a multi-index Hamming join of MinHash signatures.

Two documents are linked when the Jaccard similarity of their sets of word
shingles reaches a threshold.  A signature has one 16-bit symbol per MinHash
permutation, so two documents differ in about (1 - similarity) of the symbols.
The signature is split into ``CHUNKS`` chunks of four symbols.  By the
pigeonhole principle, signatures that differ in at most ``2 * CHUNKS - 1``
symbols agree in some chunk but for one symbol at most.  So every chunk is
indexed four times, each time without another symbol, and all pairs within
that distance meet under an equal key.  A second sketch, the smallest hash in
each of ``BINS`` bins, sorts out pairs that are clearly below the threshold.
The others are confirmed on their full shingle sets.  Of the pairs of large sets
that lie exactly at a threshold of 85 percent, the sketch loses about 2 in
100,000, and far fewer above it.

Documents with equal shingle sets form one class from the start.  Inside a key,
every class is first compared with one hub only, the class whose chunks are the
most common; in a group of near copies that is the text they were made from.
What the hubs join needs no more comparing.  Classes that meet under a key but
are still in different components are compared with each other if the key has at
most ``FEW`` classes.  Under a larger key, such as that of a large group of near
copies of which many lie just below the threshold, pairs are found by how they
differ from the hub (see ``differences``), so the hubs cost no link between
components and the work does not grow with the square of the group.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..operators.components import connected_components
from ..plans.staging import stage_table
from ..session import ship_package
from .words import row_key

CHUNKS = 6
SYMBOLS_PER_CHUNK = 4
N_SYMBOLS = CHUNKS * SYMBOLS_PER_CHUNK

# Bins of the second sketch, with 4 bits each.
BINS = 512
PLANES = 4

# How many standard errors below the threshold the sketch's estimate may lie.
SLACK = 3.5

# Bins whose parities bound the difference of two shingle sets.
PARITIES = 512

# Classes under a key that are all compared with each other.
FEW = 16

# Words whose hashes a worker remembers.
REMEMBERED = 500_000

SYMBOL = 0xFFFF


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit integers (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def shingle_set(text: str | None, width: int, seen: dict[bytes, int]) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct runs of ``width`` words, A-Z in
    lower case; a shorter text is one run; without words the set is empty."""
    words = (text or "").encode().lower().split()
    if not words:
        return np.empty(0, np.uint64)
    for word in words:
        if word not in seen:
            seen[word] = xxhash.xxh3_64_intdigest(word)
    hashes = np.fromiter(map(seen.__getitem__, words), np.uint64, len(words))
    n = max(1, len(words) - width + 1)
    runs = np.zeros(n, np.uint64)
    for i in range(min(width, len(words))):
        runs = mix(runs + hashes[i:i + n] + np.uint64(i + 1))
    return np.unique(runs)


def class_of(shingles: np.ndarray) -> bytes | None:
    """A 128-bit hash of a shingle set; None for the empty set."""
    return hashlib.blake2b(shingles, digest_size=16).digest() if len(shingles) else None


def signature(shingles: np.ndarray) -> np.ndarray:
    """``CHUNKS`` 64-bit integers of four MinHash symbols each."""
    seeds = mix(np.arange(1, N_SYMBOLS + 1, dtype=np.uint64))
    least = np.array([mix(shingles ^ seed).min() for seed in seeds])
    symbols = (mix(least) & np.uint64(SYMBOL)).reshape(CHUNKS, SYMBOLS_PER_CHUNK)
    return np.bitwise_or.reduce(symbols << np.uint64(16) * np.arange(4, dtype=np.uint64), axis=1)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """For each bin of hash values 1 to 15 by the smallest one in it, or 0 for
    an empty bin.  First come the lowest bits of all bins, 64 to an integer,
    then the second bits, and so on."""
    hashes = np.sort(mix(shingles + np.uint64(77)))
    bins = (hashes >> np.uint64(64 - (BINS - 1).bit_length())).astype(np.int64)
    used, first = np.unique(bins, return_index=True)
    values = np.zeros(BINS, np.uint8)
    values[used] = mix(hashes[first]) % np.uint64(15) + np.uint64(1)
    planes = (values >> np.arange(PLANES, dtype=np.uint8)[:, None]) & 1
    return np.packbits(planes, axis=1).view(np.uint64).ravel()


def parities(shingles: np.ndarray) -> np.ndarray:
    """For each of ``PARITIES`` bins whether it holds an odd number of shingles, 64
    bins to an integer.  Each shingle that only one of two sets has changes one
    bin, so the sets differ in at least as many shingles as bins."""
    odd = np.bincount((shingles % np.uint64(PARITIES)).astype(np.int64), minlength=PARITIES) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.uint64)


def shingle_signatures(text: Column, width: int) -> Column:
    """Struct column: ``n_shingles``, ``class`` (a 128-bit hash of the shingle
    set, NULL when it is empty), ``sig`` (the signature) and ``bins`` (the second
    sketch)."""
    @F.arrow_udf("n_shingles long, class binary, sig array<long>, bins array<long>")
    def sign(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            sizes, classes, signatures, sketches = [], [], [], []
            for text in batch:
                found = shingle_set(text.as_py(), width, seen)
                sizes.append(len(found))
                classes.append(class_of(found))
                signatures.append(signature(found).view(np.int64) if len(found) else None)
                sketches.append(sketch(found).view(np.int64) if len(found) else None)
            if len(seen) > REMEMBERED:
                seen.clear()
            yield pa.StructArray.from_arrays(
                [pa.array(sizes, pa.int64()), pa.array(classes, pa.binary()),
                 pa.array(signatures, pa.list_(pa.int64())),
                 pa.array(sketches, pa.list_(pa.int64()))], ["n_shingles", "class", "sig", "bins"])
    return sign(text)


def shingle_hashes(text: Column, width: int) -> Column:
    """Struct column with the full set: ``class`` as above, ``shingles`` and their
    ``parities``."""
    @F.arrow_udf("class binary, shingles array<long>, parities array<long>")
    def shingles(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        seen: dict[bytes, int] = {}
        for batch in batches:
            sets = [shingle_set(text.as_py(), width, seen) for text in batch]
            yield pa.StructArray.from_arrays(
                [pa.array([class_of(s) for s in sets], pa.binary()),
                 pa.array([s.view(np.int64) for s in sets], pa.list_(pa.int64())),
                 pa.array([parities(s).view(np.int64) for s in sets], pa.list_(pa.int64()))],
                ["class", "shingles", "parities"])
            if len(seen) > REMEMBERED:
                seen.clear()
    # Otherwise filters on the class would run this for all texts, before joins.
    return shingles.asNondeterministic()(text)


def _slots() -> list[tuple[int, int]]:
    """For each index slot its chunk and the mask of the symbols it keeps."""
    masks = [((1 << 64) - 1) ^ (SYMBOL << 16 * gap) for gap in range(SYMBOLS_PER_CHUNK)]
    return [(chunk, mask - (1 << 64) if mask >> 63 else mask)
            for chunk in range(CHUNKS) for mask in masks]


def index_keys(classes: DataFrame) -> DataFrame:
    """``classes`` once for each ``slot`` and its ``key``: each chunk of the
    signature without one symbol."""
    keys = F.array(*[F.xxhash64(F.lit(slot), F.col("sig")[chunk].bitwiseAND(F.lit(mask)))
                     for slot, (chunk, mask) in enumerate(_slots())])
    return classes.select(F.posexplode(keys).alias("slot", "key"), *classes.columns)


def first_shared_slot(a: str, b: str) -> Column:
    """The first index slot under which two signatures meet."""
    found = F.lit(None).cast("int")
    for slot, (chunk, mask) in reversed(list(enumerate(_slots()))):
        apart = F.col(a)[chunk].bitwiseXOR(F.col(b)[chunk]).bitwiseAND(F.lit(mask))
        found = F.when(apart == 0, F.lit(slot)).otherwise(found)
    return found


def may_reach(a: str, b: str, percent: int) -> Column:
    """Whether the sketches ``a`` and ``b`` leave it open that the similarity
    reaches ``percent``: whether the share of bins that differ, among those that
    either document uses, is within ``SLACK`` standard errors of it.  (The error
    is that of large sets; sets with fewer shingles than bins have less.)"""
    words = BINS // 64

    def bins(join: Callable[[Column, Column], Column]) -> Column:
        """In how many bins ``join`` of the two values has a bit."""
        counts = []
        for word in range(words):
            planes = [join(F.col(a)[i], F.col(b)[i])
                      for i in range(word, PLANES * words, words)]
            counts.append(F.bit_count(reduce(Column.bitwiseOR, planes)))
        return reduce(Column.__add__, counts)
    differ, used = bins(Column.bitwiseXOR), bins(Column.bitwiseOR)
    apart = 1 - percent / 100
    return differ <= F.lit(apart + SLACK * (apart * (1 - apart) / BINS) ** 0.5) * used


def confirmed(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose shingle sets in ``sets(class, shingles)``
    share at least ``percent`` percent of their union."""
    left = sets.select(F.col("class").alias("a"), F.col("shingles").alias("sa"))
    right = sets.select(F.col("class").alias("b"), F.col("shingles").alias("sb"))
    both = pairs.join(left, "a").join(right, "b")
    common = F.size(F.array_intersect("sa", "sb"))
    return (both.withColumn("common", common)
            .where(100 * F.col("common") >= percent * (F.size("sa") + F.size("sb") - F.col("common")))
            .select(F.col("a").alias("src"), F.col("b").alias("dst")))


def differences(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """For each of ``pairs(class, hub)``: whether the two are ``linked``, in how
    many shingles they are ``apart``, the first of these shingles (``differ``)
    and how many of those are ``probes``.

    Let A and B be linked to each other.  If no shingle sets both apart from the
    hub, each is at least as close to the hub as to the other, so the hub links
    them already.  Otherwise they share such a shingle.  The threshold bounds how
    many each has alone, so in any fixed order of the shingles the first shared
    one comes early: among the ``probes`` of the one that is less apart from the
    hub, and in ``differ`` of the other.  Shingles that the hub lacks come first,
    as few other texts have them."""
    both = (pairs.join(sets.select("class", F.col("shingles").alias("own")), "class")
            .join(sets.select(F.col("class").alias("hub"), F.col("shingles").alias("hubs")), "hub")
            .select("class", "hub", F.size("own").alias("n"), F.size("hubs").alias("n_hub"),
                    F.array_except("own", "hubs").alias("added"),
                    F.array_except("hubs", "own").alias("gone")))
    n, added = F.col("n").cast("long"), F.size("added").cast("long")
    apart = added + F.size("gone")
    # Linked sets differ in at most this many shingles.
    most = F.floor((100 - percent) * n / percent)
    linked = 100 * apart <= (100 - percent) * (F.col("n_hub") + added)
    # What the less distant one has alone; if it is linked to the hub, the other is not.
    alone = F.when(linked, F.least(F.floor(most / 2), F.floor(
        (100 * apart + (100 - percent) * added) / 200))).otherwise(F.floor(most / 2))
    return both.select(
        "class", "hub", linked.alias("linked"), apart.alias("apart"), (alone + 1).alias("probes"),
        F.slice(F.concat("added", "gone"), F.lit(1), (most + 1).cast("int")).alias("differ"))


def nearest_hubs(shared: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Pairs ``(a, b)`` of a class and, of the hubs that it meets in
    ``shared(class, hub)``, the one it meets most often, if their sketches allow
    a link."""
    best = (shared.where(F.col("class") != F.col("hub")).groupBy("class", "hub")
            .agg(F.count(F.lit(1)).alias("n"))
            .groupBy("class").agg(F.max(F.struct("n", "hub")).alias("best"))
            .select(F.col("class").alias("a"), F.col("best.hub").alias("b")))
    return possible(best, classes, percent)


def possible(pairs: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """Those of ``pairs(a, b)`` whose sketches allow a link, as a stored table."""
    sketches = classes.select("class", "bins")
    return stage_table(pairs.sparkSession, (
        pairs.join(sketches.toDF("a", "bins_a"), "a").join(sketches.toDF("b", "bins_b"), "b")
        .where(may_reach("bins_a", "bins_b", percent)).select("a", "b")), "possible-pairs")


def pairs_of_few(placed: DataFrame, classes: DataFrame, percent: int) -> DataFrame:
    """All pairs of classes that meet in ``placed(key, slot, class, component)`` but
    are in different components, each under the first key that they share."""
    spark = placed.sparkSession
    placed = stage_table(spark, placed.select("key", "slot", "class", "component").join(
        classes.select("class", "sig", "bins"), "class"), "open-keys")
    left = placed.select("key", *[F.col(c).alias(f"{c}_a")
                                  for c in ("class", "sig", "bins", "component")])
    return stage_table(spark, left.join(placed, (left["key"] == placed["key"])
                                        & (F.col("component_a") < F.col("component"))
                                        & may_reach("bins_a", "bins", percent)
                                        & (first_shared_slot("sig_a", "sig") == F.col("slot")))
                       .select(F.col("class_a").alias("a"), F.col("class").alias("b")), "open-pairs")


def links_of_many(placed: DataFrame, classes: DataFrame, links: DataFrame, sets: DataFrame,
                  percent: int) -> DataFrame:
    """Links that join the components of all linked classes that meet under a key
    of ``placed(class, hub)``, given the ``links`` found before and the shingle
    ``sets`` of these classes."""
    spark = placed.sparkSession
    apart = stage_table(spark, differences(
        placed.where(F.col("class") != F.col("hub")).select("class", "hub").distinct(),
        sets, percent), "hub-differences")
    links = links.unionByName(apart.where("linked").select(
        F.col("class").alias("src"), F.col("hub").alias("dst")))
    # Only classes that are not linked to the hub can add links.
    keys = apart.select("class", "apart", "linked", "probes", "hub", F.posexplode("differ").alias(
        "at", "shingle")).select(F.xxhash64("hub", "shingle").alias("key"), "class", "apart", "at",
                                 "linked", (F.col("at") < F.col("probes")).alias("probe"))
    met = (keys.groupBy("key").agg(
        F.min(F.struct("apart", "class")).alias("hub"), F.min("class").alias("first"),
        F.max("class").alias("last"), F.max("probe").alias("probe"), F.min("linked").alias("linked"))
        .where((F.col("first") != F.col("last")) & F.col("probe") & ~F.col("linked")))
    keys = stage_table(spark, keys.drop("linked").join(
        met.select("key", F.col("hub.class").alias("hub")), "key"), "difference-keys")

    # As with the signatures, compare with one hub first, then what is still apart.
    links = links.unionByName(stage_table(spark, confirmed(
        nearest_hubs(keys, classes, percent), sets, percent), "links"))
    groups = connected_components(keys.select(F.col("class").alias("id")).distinct(), links).select(
        F.col("id").alias("class"), "component")
    right = stage_table(spark, keys.drop("hub").join(groups, "class").join(
        sets.select("class", F.size("shingles").cast("long").alias("n"), "parities"),
        "class"), "open-differences")
    left = right.where("probe").select("key", *[F.col(c).alias(f"{c}_a") for c in (
        "class", "apart", "at", "component", "n", "parities")])
    # The least number of shingles in which two sets differ: by their parities, and
    # if this shingle is the first that they share, as all before it are not shared.
    least = F.greatest(
        reduce(Column.__add__, [F.bit_count(F.col("parities_a")[i].bitwiseXOR(F.col("parities")[i]))
                                for i in range(PARITIES // 64)]).cast("long"),
        F.col("apart") - F.col("apart_a") + 2 * F.col("at_a"),
        F.col("apart_a") - F.col("apart") + 2 * F.col("at"))
    pairs = (left.join(right, "key")
             .where((F.col("component_a") != F.col("component"))
                    & (F.struct("apart_a", "class_a") < F.struct("apart", "class"))
                    & ((100 + percent) * least <= (100 - percent) * (F.col("n_a") + F.col("n"))))
             .select(F.col("class_a").alias("a"), F.col("class").alias("b")).distinct())
    return links.unionByName(confirmed(possible(pairs, classes, percent), sets, percent))


def duplicate_groups(docs: DataFrame, width: int = 5, percent: int = 80, key: str = "doc_id",
                     text: str = "text") -> DataFrame:
    """One row per document: ``key``, ``n_shingles``, ``class`` (equal for equal
    shingle sets) and ``component_id``, the smallest ``key`` among all documents
    that links lead to.

    Texts without words are linked with nothing, so they keep their own
    ``key``.  Rows with equal keys are documents of their own.  A document
    without a key belongs to its group, whose id is NULL if no member has one."""
    spark = docs.sparkSession
    ship_package(spark)
    signed = stage_table(spark, docs.select(
        F.col(key).alias("id"), shingle_signatures(F.col(text), width).alias("s"))
        .select("id", "s.*"), "signatures")
    classes = stage_table(spark, _with_fame(
        signed.where(F.col("class").isNotNull()).groupBy("class").agg(
            F.min("id").alias("id"), F.any_value("sig").alias("sig"),
            F.any_value("bins").alias("bins"))), "text-classes")
    keyed = index_keys(classes.select("class", "fame", "sig"))
    # Keys that only one class has cannot link anything.
    met = keyed.groupBy("key").agg(
        F.max(F.struct("fame", "class")).alias("hub"), F.min("class").alias("first"),
        F.max("class").alias("last")).where(F.col("first") != F.col("last"))
    shared = stage_table(spark, keyed.select("key", "slot", "class").join(
        met.select("key", F.col("hub.class").alias("hub")), "key"), "shared-keys")
    meeting = shared.select(F.col("class").alias("id")).distinct()

    def full_sets(needed: DataFrame) -> DataFrame:
        """The shingle sets of the classes ``needed``."""
        return stage_table(spark, _sets(docs, signed, needed.distinct(), key, text, width),
                           "shingle-sets")

    def linked(pairs: DataFrame) -> DataFrame:
        """The pairs that their full shingle sets confirm."""
        return confirmed(pairs, full_sets(
            pairs.select(F.explode(F.array("a", "b")).alias("class"))), percent)
    links = stage_table(spark, linked(nearest_hubs(shared, classes, percent)), "links")
    groups = connected_components(meeting, links).select(F.col("id").alias("class"), "component")

    # Classes that meet under a key in different components.
    placed = stage_table(spark, shared.join(groups, "class"), "placed-keys")
    mixed = placed.groupBy("key").agg(
        F.count(F.lit(1)).alias("n"), F.min("component").alias("low"),
        F.max("component").alias("high")).where(F.col("low") != F.col("high")).select("key", "n")
    placed = stage_table(spark, placed.join(mixed, "key"), "mixed-keys")
    few, many = placed.where(F.col("n") <= FEW), placed.where(F.col("n") > FEW)
    links = links.unionByName(stage_table(
        spark, linked(pairs_of_few(few, classes, percent)), "links"))
    if not many.isEmpty():
        links = links_of_many(many, classes, links, full_sets(many.select("class")), percent)
    groups = connected_components(meeting, links)

    named = stage_table(spark, classes.select("class", "id")
                        .join(groups.withColumnRenamed("id", "class"), "class", "left")
                        .withColumn("component", F.coalesce("component", "class")), "named-classes")
    least = named.groupBy("component").agg(F.min("id").alias("component_id"))
    named = named.join(least, "component").select("class", "component_id")
    return signed.join(named, "class", "left").select(
        F.col("id").alias(key), "n_shingles", "class",
        F.when(F.col("class").isNull(), F.col("id")).otherwise(F.col("component_id"))
        .alias("component_id"))


def _with_fame(classes: DataFrame) -> DataFrame:
    """Add ``fame``: how many classes have the same chunks, over all chunks."""
    chunks = classes.select("class", F.posexplode("sig").alias("chunk", "value"))
    common = chunks.groupBy("chunk", "value").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > 1)
    fame = chunks.join(common, ["chunk", "value"]).groupBy("class").agg(F.sum("n").alias("fame"))
    return classes.join(fame, "class", "left").fillna(0, ["fame"])


def _sets(docs: DataFrame, signed: DataFrame, needed: DataFrame, key: str, text: str,
          width: int) -> DataFrame:
    """The shingle set of each class in ``needed``, computed from one document."""
    chosen = (signed.join(needed, "class", "left_semi").groupBy("class")
              .agg(F.min("id").alias("id")).select("id").distinct())
    texts = docs.select(F.col(key).alias("own"), F.col(text).alias("text"))
    found = (texts.join(chosen, F.col("own").eqNullSafe(F.col("id")), "left_semi")
             .select(shingle_hashes(F.col("text"), width).alias("s")).select("s.*"))
    return found.join(needed, "class", "left_semi").dropDuplicates(["class"])


def near_duplicates(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``doc_id``, ``n_shingles``, ``component_id`` and ``kept``, which is true
    for the document that stands for its group."""
    return duplicate_groups(docs, width, percent).select(
        "doc_id", "n_shingles", "component_id",
        F.col("doc_id").eqNullSafe(F.col("component_id")).alias("kept"))


def distinct_documents(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """``docs`` with one document of each group: the one with the smallest id.
    Repeated rows are reduced to one as well."""
    keyed = docs.withColumn("_row", row_key("doc_id", "text"))
    kept = (duplicate_groups(keyed, width, percent, "_row")
            .where(F.col("_row") == F.col("component_id")).select("_row").distinct())
    return keyed.dropDuplicates(["_row"]).join(kept, "_row", "left_semi").select(*docs.columns)
