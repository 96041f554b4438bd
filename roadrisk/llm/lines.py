"""Removal of passages of several lines that repeat across or within documents.

Texts are cut into content-defined chunks: a rolling hash over the hashes of two
neighbouring lines decides where a chunk ends, so an inserted line moves the
borders next to it only, and a long shared passage consists of the same chunks
wherever it stands.  A chunk of several lines that is found anywhere else counts
as repeated except for its first occurrence (smallest document id, then
position).  What the chunks leave, such as the ends of a passage or one of two
lines, is found by its pairs of neighbouring lines in the same way.

All repeats are compared with their first occurrence byte by byte.  Those that
touch form a run, and runs of some length are removed.  Chunks and pairs travel
as hashes and positions; texts move only for the first occurrences and their
comparison with the documents that repeat them.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from .words import let

# Shorter runs, such as two one-word lines, repeat by chance and stay.
LEAST_CHARS = 100

# One in this many line borders ends a chunk.
BORDER = 8

# Hashes with more rows are joined by broadcast, so that no task gets all rows of
# one.  There are at most (all rows / COMMON) of them.
COMMON = 100_000


def _passage(lines: Column, first: Column, last: Column) -> Column:
    return F.array_join(F.slice(lines, first + F.lit(1), last - first + F.lit(1)), "\n")


def _hash(line_hashes: Column, first: Column, last: Column) -> Column:
    return F.xxhash64(F.slice(line_hashes, first + F.lit(1), last - first + F.lit(1)))


def _line_hashes(lines: Column) -> Column:
    return F.transform(lines, lambda line: F.xxhash64(line))


def line_chunks(lines: Column) -> Column:
    """The chunks of a text, as structs ``first`` and ``last`` (line numbers, from
    0), ``hash``, and ``pairs``: the hash of each of its lines with the next."""
    def cut(pairs: Column, hashes: Column) -> Column:
        last = F.size(hashes) - F.lit(1)
        ends = F.filter(F.sequence(F.lit(0), last), lambda i: (i == last) | (
            F.pmod(F.get(pairs, i), F.lit(BORDER)) == 0))
        return let(ends, lambda ends: F.zip_with(
            F.concat(F.array(F.lit(0)), F.transform(ends, lambda end: end + F.lit(1))), ends,
            lambda first, end: F.struct(
                first.alias("first"), end.alias("last"), _hash(hashes, first, end).alias("hash"),
                F.slice(pairs, first + F.lit(1), end - first + F.lit(1)).alias("pairs"))))
    return let(_line_hashes(lines), lambda hashes: F.when(F.size(hashes) > 1, let(
        F.transform(F.sequence(F.lit(0), F.size(hashes) - F.lit(2)),
                    lambda i: _hash(hashes, i, i + F.lit(1))),
        lambda pairs: F.filter(cut(pairs, hashes), lambda c: c["last"].isNotNull()))))


def runs(firsts: Column) -> Column:
    """The runs of overlapping line pairs, as structs ``first`` and ``last`` (line
    numbers), from the sorted distinct numbers of the pairs' first lines."""
    begins = F.array_except(firsts, F.transform(firsts, lambda i: i + F.lit(1)))
    ends = F.array_except(firsts, F.transform(firsts, lambda i: i - F.lit(1)))
    return F.zip_with(begins, ends, lambda begin, end: F.struct(
        begin.alias("first"), (end + F.lit(1)).alias("last")))


def _lines(text: Column) -> Column:
    return F.split(text, "\n")


def with_repeats(found: DataFrame, name: str) -> DataFrame:
    """``found(key, first, last, hash, ...)``, a stored table, with ``origin``: the
    ``key`` and ``first`` of the first occurrence of the hash, or NULL for that
    occurrence itself and for hashes without another."""
    place = F.struct("key", "first")
    repeated = stage_table(found.sparkSession, found.where(F.col("last") > F.col("first"))
                           .groupBy("hash").agg(F.min(place).alias("origin"), F.max(place).alias("other"),
                                                F.count(F.lit(1)).alias("n"))
                           .where(~F.col("origin.key").eqNullSafe(F.col("other.key"))
                                  | (F.col("origin.first") != F.col("other.first")))
                           .select(F.col("hash").alias("known"), "origin", "n"), name)
    common = repeated.where(F.col("n") > COMMON).select(
        F.col("known").alias("common"), F.col("origin").alias("common_origin"))
    rare = repeated.where(F.col("n") <= COMMON).select("known", "origin")
    # Rows that have their origin already are spread over all tasks.
    asked = F.when(F.col("common").isNull(), F.col("hash")).otherwise(F.xxhash64("key", "first"))
    both = (found.join(F.broadcast(common), F.col("hash") == F.col("common"), "left")
            .join(rare, asked == F.col("known"), "left")
            .withColumn("origin", F.coalesce("common_origin", "origin")))
    # Where one line stands many times in a row, repeats overlap their first occurrence.
    apart = (~F.col("key").eqNullSafe(F.col("origin.key"))
             | (F.col("first") > F.col("origin.first") + 1))
    return both.select(*found.columns, F.when(
        apart & (F.col("last") > F.col("first")), F.col("origin")).alias("origin"))


def repeated_passages(docs: DataFrame) -> DataFrame:
    """The places ``key``, ``first``, ``last`` of all repeats in ``docs(key, text)``,
    with their ``hash`` and ``origin``: repeated chunks, and repeated pairs of lines
    that lie in no repeated chunk."""
    spark, columns = docs.sparkSession, ["key", "first", "last", "hash", "origin"]
    chunks = stage_table(spark, docs.select("key", let(_lines(F.col("text")), line_chunks).alias("c"))
                         .select("key", F.inline("c")), "line-chunks")
    chunks = stage_table(spark, with_repeats(chunks, "repeated-chunks"), "marked-chunks")
    # A repeated chunk's own pairs are repeated as well; its last pair reaches beyond it.
    pairs = (chunks.select("key", "first", "last", "origin", F.posexplode("pairs").alias("at", "hash"))
             .where(F.col("origin").isNull() | (F.col("first") + F.col("at") == F.col("last")))
             .select("key", (F.col("first") + F.col("at")).alias("first"), "hash")
             .withColumn("last", F.col("first") + 1))
    pairs = with_repeats(stage_table(spark, pairs, "line-pairs"), "repeated-pairs")
    return stage_table(spark, chunks.select(*columns).unionByName(pairs.select(*columns))
                       .where(F.col("origin").isNotNull())
                       .dropDuplicates(["key", "first", "last", "hash"]), "line-cuts")


def without_repeated_chunks(docs: DataFrame, key: str = "doc_id", text: str = "text",
                            removed: str | None = "removed_lines",
                            least_chars: int = LEAST_CHARS) -> DataFrame:
    """``docs`` with repeated runs of at least ``least_chars`` characters taken
    out of ``text`` and, unless ``removed`` is None, the number of lines taken out.

    Every document stays, if only with the lines that it alone has, or none.
    NULL texts stay NULL.  Rows with the same key count as one document: what
    they share at the same lines stays.  Documents without a key come first.
    Other columns, whatever their names, stay as they are."""
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    cut = repeated_passages(texts)

    # The rows travel as one column, so that their names can't clash.  Both joins below
    # use all of it, so Spark sends the texts once and reads them twice.
    rows = docs.select(F.struct(*docs.columns).alias("doc"))

    def at_key(name: str) -> Column:
        return F.col("doc")[key].eqNullSafe(F.col(name))

    # The text of each first occurrence, from the documents that hold them.
    asked = (cut.select("hash", "origin.*", (F.col("last") - F.col("first")).alias("more")).distinct()
             .groupBy(F.col("key").alias("origin_key"))
             .agg(F.collect_list(F.struct("hash", "first", "more")).alias("asked")))
    origins = (rows.join(asked, at_key("origin_key"))
               .select(let(F.col("doc"), lambda doc: let(_lines(doc[text]), lambda ls: F.transform(
                   "asked", lambda c: F.struct(
                       c["hash"].alias("hash"),
                       _passage(ls, c["first"], c["first"] + c["more"]).alias("passage")))))
                   .alias("p")).select(F.inline("p"))
               .where(F.xxhash64(_line_hashes(_lines(F.col("passage")))) == F.col("hash"))
               .dropDuplicates(["hash"]))
    cuts = (cut.join(origins, "hash").groupBy(F.col("key").alias("cut_key"))
            .agg(F.collect_list(F.struct("first", "last", "passage")).alias("cuts")))

    def kept(ls: Column) -> Column:
        same = F.filter("cuts", lambda c: _passage(ls, c["first"], c["last"]) == c["passage"])
        firsts = F.array_sort(F.array_distinct(F.flatten(F.transform(
            same, lambda c: F.sequence(c["first"], c["last"] - F.lit(1))))))
        long = F.filter(let(firsts, runs), lambda r: F.char_length(
            _passage(ls, r["first"], r["last"])) >= least_chars)
        gone = F.flatten(F.transform(long, lambda r: F.sequence(r["first"], r["last"])))
        return let(F.array_except(F.sequence(F.lit(0), F.size(ls) - 1), gone), lambda rest: F.struct(
            F.array_join(F.transform(rest, lambda i: ls[i]), "\n").alias("text"),
            (F.size(ls) - F.size(rest)).alias("removed")))

    own = F.col("doc")[text]
    marked = rows.join(cuts, at_key("cut_key"), "left").select("doc", F.when(
            F.col("cuts").isNotNull() & own.isNotNull(), let(_lines(own), kept)).alias("rest"))
    out = [F.coalesce("rest.text", own).alias(c) if c == text else F.col("doc")[c].alias(c)
           for c in docs.columns if c != removed]
    if removed:
        out.append(F.coalesce("rest.removed", F.lit(0)).alias(removed))
    return marked.select(*out)
