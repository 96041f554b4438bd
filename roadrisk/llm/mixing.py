"""Mixing sources to target weights by Pareto order sampling.

Every source gets a target in words.  Documents of a source get an expected
number of copies in proportion to their weight, scaled so that the source
meets its target.  Whole copies are certain.  For the fraction that remains,
the inclusion probability ``p``, each document draws a random number ``u`` and
is ranked by ``(u / (1 - u)) / (p / (1 - p))``; the lowest ranks are taken
until their words fill what is left of the target.  That gives samples of a
fixed size with unequal probabilities close to ``p``.  ``u`` is a hash of the
document's id, so reruns agree.

What is shuffled are document sizes, not texts.  The result of the planning
is a table with one row per source and weight; joined to the documents, it
tells each one its copies without moving it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..operators.sequences import running_sum_before
from ..plans.staging import stage_table
from .words import word_count

# Shares of the sources in code point order, repeating.
SOURCE_WEIGHTS = (5, 2, 1)

# Words in the mix for each word in the corpus.
TOTAL = 1.5

# No document is taken more often.
MAX_COPIES = 2

# Documents of one source that are ranked in one task.
ROWS_PER_CHUNK = 5_000


def fill_shares(rows: DataFrame, group: list[str], total: str, weight: str, most: str,
                alias: str) -> DataFrame:
    """Add ``alias``: each row's part of its group's ``total``, in proportion
    to ``weight`` but never above ``most``, with the excess shared out again
    by weight until no row is above.

    With the rows in order of ``most / weight`` those that reach their maximum
    come first, so the common level per unit of weight is the highest that any
    row would set if all rows before it were full."""
    order = Window.partitionBy(*group).orderBy(
        F.try_divide(F.col(most), F.col(weight)).asc_nulls_first(), weight, most)
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    after = order.rowsBetween(0, Window.unboundedFollowing)
    level = F.try_divide(F.col(total) - F.coalesce(F.sum(most).over(before), F.lit(0.0)),
                         F.sum(weight).over(after))
    return (rows.withColumn("_level", level)
            .withColumn("_level", F.max("_level").over(Window.partitionBy(*group)))
            .withColumn(alias, F.least(F.col(most), F.coalesce(
                F.col("_level") * F.col(weight), F.lit(0.0)))).drop("_level"))


def length_weight(size: Column) -> Column:
    """1, and 1 more for each power of ten in the size: longer documents are
    preferred a little."""
    return F.floor(F.log10(size + F.lit(1)) + F.lit(1)).cast("double")


def _source_key(source: Column) -> Column:
    return F.coalesce(F.concat(F.lit("="), source), F.lit(""))


def _rank(key: Column, p: Column, seed: int) -> Column:
    """The Pareto rank of a document with inclusion probability ``p``."""
    u = (F.pmod(F.xxhash64(F.lit(seed), key), F.lit(1 << 52)) + F.lit(0.5)) / F.lit(float(1 << 52))
    return F.try_divide(u / (F.lit(1.0) - u) * (F.lit(1.0) - p), p)


def sized(docs: DataFrame, text: str = "text") -> DataFrame:
    """``docs`` with ``_size``, its words, and the keys that a plan is joined by."""
    return (docs.withColumn("_size", word_count(F.col(text)))
            .withColumn("_source", _source_key(F.col("source")))
            .withColumn("_weight", length_weight(F.col("_size"))))


def mixing_plan(sizes: DataFrame, key: str = "doc_id", weights: tuple[int, ...] = SOURCE_WEIGHTS,
                total: float = TOTAL, max_copies: int = MAX_COPIES, seed: int = 1) -> DataFrame:
    """One row per source and document weight: the source's size and target,
    the expected copies of such a document, and the highest rank taken.
    ``sizes`` is a stored table made with ``sized``."""
    levels = sizes.groupBy("_source", "_weight").agg(F.sum("_size").cast("double").alias("words"))
    sources = levels.groupBy("_source").agg(F.sum("words").alias("source_size"))
    # One row per source, so these windows over all of them stay small.  The
    # key of a NULL source is empty; it comes last.
    place = F.row_number().over(Window.orderBy(F.col("_source") == "", "_source")) - 1
    sources = (sources
               .withColumn("share", F.get(F.array(*[F.lit(float(w)) for w in weights]),
                                          F.pmod(place, F.lit(len(weights)))))
               .withColumn("wanted", F.lit(total) * F.sum("source_size").over(Window.partitionBy()))
               .withColumn("most", F.col("source_size") * max_copies))
    targets = fill_shares(sources, [], "wanted", "share", "most", "target")
    plan = (levels.join(targets.select("_source", "source_size", "target"), "_source")
            .withColumn("share", F.col("_weight") * F.col("words"))
            .withColumn("most", F.col("words") * max_copies))
    plan = (fill_shares(plan, ["_source"], "target", "share", "most", "level_target")
            .withColumn("expected", F.coalesce(F.try_divide("level_target", "words"), F.lit(0.0)))
            .withColumn("p", F.col("expected") - F.floor("expected"))
            .withColumn("open", F.sum(F.col("p") * F.col("words"))
                        .over(Window.partitionBy("_source")))
            .select("_source", "_weight", "source_size", "target", "expected", "p", "open")
            .checkpoint())
    ranked = stage_table(sizes.sparkSession, sizes.join(plan, ["_source", "_weight"])
                         .withColumn("rank", _rank(F.col(key), F.col("p"), seed))
                         .where(F.col("rank").isNotNull() & (F.col("_size") > 0))
                         .select("_source", "rank", "_size", "open"), "mixing-ranks")
    filled = running_sum_before(ranked, "_source", ["rank", "_size"], "_size", "before",
                                rows_per_chunk=ROWS_PER_CHUNK)
    # A document is taken while at least half of it still fits.
    cut = (filled.where(F.col("before") + F.col("_size") / 2 <= F.col("open"))
           .groupBy("_source").agg(F.max("rank").alias("cut")))
    return plan.join(cut, "_source", "left").drop("open").checkpoint()


def with_copies(sizes: DataFrame, plan: DataFrame, key: str = "doc_id", seed: int = 1) -> DataFrame:
    """``sizes`` with ``source_size``, ``target`` and ``copies``, how often the
    mix takes the document.  Documents without words are never taken; rows
    with equal ids and sizes are taken alike."""
    joined = sizes.join(plan, ["_source", "_weight"], "left")
    drawn = F.coalesce(_rank(F.col(key), F.col("p"), seed) <= F.col("cut"), F.lit(False))
    copies = F.when(F.col("_size") > 0, F.floor("expected") + drawn.cast("long")).otherwise(0)
    return joined.withColumn("copies", copies.cast("int")).drop("expected", "p", "cut")


def mix_sizes(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id``, ``size`` in words, its source's ``source_size``
    and ``target``, and ``taken``, the words that the mix takes of it."""
    sizes = stage_table(docs.sparkSession, sized(docs.select("doc_id", "source", "text"))
                        .drop("text", "source"), "document-sizes")
    return with_copies(sizes, mixing_plan(sizes)).select(
        "doc_id", F.col("_size").alias("size"), F.col("source_size").cast("long"), "target",
        (F.col("copies") * F.col("_size")).alias("taken"), "copies")


def mix_documents(docs: DataFrame) -> DataFrame:
    """``docs`` as the mix has them: a document taken twice appears twice.
    Other columns, whatever their names, stay as they are."""
    sizes = stage_table(docs.sparkSession, sized(docs.select("doc_id", "source", "text"))
                        .drop("text", "source"), "document-sizes")
    # The rows travel as one column, so that their names can't clash.
    packed = docs.select("doc_id", "source", "text", F.struct(*docs.columns).alias("doc"))
    mixed = with_copies(sized(packed).drop("source", "text"), mixing_plan(sizes))
    return (mixed.where(F.col("copies") > 0)
            .withColumn("copies", F.explode(F.sequence(F.lit(1), F.col("copies"))))
            .select("doc.*"))
