"""Quality rules by robust multivariate outliers.

Each document gets a vector of transformed text statistics: mean word length,
symbols per word, share of repeated lines and share of repeated word runs.
Documents are grouped by language and source.  For every group a minimum
covariance determinant (MCD) estimate gives the centre and covariance of its
most concentrated half, which junk does not shift as long as it is under half
of the group.  A document is rejected when its squared Mahalanobis distance
from its group's centre exceeds ``CUTOFF``.

The estimate starts from each group's medians and quartile ranges and repeats
concentration steps: order the group by distance, re-estimate from the nearer
half.  Each group's sums are joined by those of ``PRIOR`` average documents of its
language, and a language's by as many of the whole corpus, so a group of a few
documents is judged mostly by its language and a large one by itself.

Every step is two aggregations over all documents' statistics; only tables with
one row per group reach a Python worker or a broadcast.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..plans.staging import stage_table
from ..session import ship_package
from .words import row_key

WHITE = b" \t\n\r\x0b\x0c"
SYMBOLS = b"#*$%&|<>"
WINDOW = 5

COUNTS = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")

# A text of this many words gets half the weight of a very long one: the
# statistics of a few words say little.
DAMPING = 25.0

# Smallest standard deviation per statistic, so that a group whose documents
# all agree (no symbols at all, say) does not reject the first mild exception.
FLOOR = (0.12, 0.30, 0.12, 0.08)

# Average documents of the language that count towards each group's estimate.
PRIOR = 200.0

# Tables of at most this many groups are broadcast (250 bytes each).  Larger ones are
# repeated ``SALTS`` times, so that a group's documents spread over as many tasks.
BROADCAST_GROUPS = 100_000
SALTS = 64

CONCENTRATION_STEPS = 6

# Squared Mahalanobis distance above which a document is rejected.  For normal
# data in four dimensions 1 in 80,000 lies beyond; real statistics have
# longer tails, and clean documents should stay.
CUTOFF = 28.0


def repeated_words(words: list[bytes], window: int = WINDOW) -> int:
    """Words that lie in a run of ``window`` words found at least twice."""
    n = len(words) - window + 1
    if n < 2:
        return 0
    numbers: dict[bytes, int] = {}
    ids = np.array([numbers.setdefault(w, len(numbers)) for w in words], np.int64)
    if len(numbers) == len(words):
        return 0
    # Name each run by one integer, exactly: the names of shorter runs are
    # replaced by their rank before they could outgrow 63 bits.
    name, bound = ids[:n], len(numbers)
    for i in range(1, window):
        if bound * len(numbers) >= 1 << 62:
            uniques, name = np.unique(name, return_inverse=True)
            bound = len(uniques)
        name = name * len(numbers) + ids[i:i + n]
        bound *= len(numbers)
    _, which, times = np.unique(name, return_inverse=True, return_counts=True)
    starts = np.flatnonzero(times[which] > 1)
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, starts, 1)
    np.add.at(edges, starts + window, -1)
    return int((np.cumsum(edges) > 0).sum())


def count_text(text: str | None) -> tuple[int, ...]:
    """The counts named in ``COUNTS`` for one text; all 0 for NULL."""
    text = text or ""
    raw = text.encode()
    words = raw.split()
    lines = [line for line in raw.split(b"\n") if line.strip(WHITE)]
    return (len(words), len(text) - len(raw) + len(raw.translate(None, WHITE)),
            len(raw) - len(raw.translate(None, SYMBOLS)), len(lines),
            len(lines) - len(set(lines)), repeated_words(words))


def text_counts(text: Column) -> Column:
    """Struct column with the counts named in ``COUNTS``."""
    @F.arrow_udf(", ".join(f"{c} long" for c in COUNTS))
    def count(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            rows = np.array([count_text(x.as_py()) for x in batch], np.int64).reshape(-1, len(COUNTS))
            yield pa.StructArray.from_arrays([pa.array(c) for c in rows.T.copy()], list(COUNTS))
    return count(text)


def statistics() -> list[Column]:
    """The transformed statistics, from the count columns."""
    words = F.greatest(F.col("n_words"), F.lit(1)).cast("double")
    weight = F.col("n_words") / (F.col("n_words") + F.lit(DAMPING))
    lines = F.greatest(F.col("n_lines"), F.lit(1))
    return [weight * F.log(F.greatest(F.col("word_chars"), F.lit(1)) / words / F.lit(5.0)),
            weight * F.log1p(F.lit(20.0) * F.col("n_symbols") / words),
            weight * F.col("n_dup_lines") / lines,
            weight * F.col("n_repeat_words") / words]


def consistency(share: float, dims: int) -> float:
    """Factor that makes the covariance of the nearest ``share`` of normal
    data in an even number of dimensions equal that of all the data."""
    def below(x: float, d: int) -> float:
        return 1 - math.exp(-x / 2) * sum((x / 2) ** k / math.factorial(k) for k in range(d // 2))
    low, high = 0.0, 100.0
    for _ in range(60):
        mid = (low + high) / 2
        low, high = (mid, high) if below(mid, dims) < share else (low, mid)
    return share / below(low, dims + 2)


def with_group(rows: DataFrame, groups: DataFrame, few: bool) -> DataFrame:
    """``rows`` joined to the one row of ``groups`` with their ``grp``, without
    gathering a group in one task; ``few`` says whether ``groups`` can be broadcast."""
    if few:
        return rows.join(F.broadcast(groups), "grp")
    salts = F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1)))
    salt = F.pmod(F.xxhash64("key"), F.lit(SALTS)).cast("int")
    return rows.withColumn("salt", salt).join(
        groups.withColumn("salt", salts), ["grp", "salt"]).drop("salt")


def shrunk(moments: DataFrame, sums: list[str]) -> DataFrame:
    """``grp`` and ``m``, its ``sums`` (the first is the count) with those of
    ``PRIOR`` average documents of its ``language``."""
    def towards(own: list[Column], others: list[Column]) -> list[Column]:
        return [a + F.lit(PRIOR) * b / others[0] for a, b in zip(own, others)]
    # A group of a few documents may be all junk, so it hardly counts for its language.
    size = F.col(sums[0])
    weight = size / (size + F.lit(PRIOR))
    languages = moments.groupBy("language").agg(
        F.sum(size).alias("n"), *[F.sum(F.col(s) * weight).alias(s) for s in sums])
    own = [F.col("n") * F.col(s) / size for s in sums]
    # One row per language, so the window over all of them stays small.
    whole = [F.sum(s).over(Window.partitionBy()) for s in own]
    languages = languages.select("language", F.array(*towards(own, whole)).alias("of_language"))
    return moments.join(languages, "language").select("grp", F.array(*towards(
        [F.col(s) for s in sums], [F.col("of_language")[i] for i in range(len(sums))])).alias("m"))


def _distance(values: list[Column]) -> Column:
    """Squared Mahalanobis distance by the columns ``centre`` and ``inverse``."""
    d = len(values)
    off = [v - F.col("centre")[i] for i, v in enumerate(values)]
    return sum((F.col("inverse")[i * d + j] * off[i] * off[j] * F.lit(1.0 if i == j else 2.0)
                for i in range(d) for j in range(i, d)), F.lit(0.0))


def _inverted(moments: DataFrame, dims: int, scale: float) -> DataFrame:
    """Centre and inverse covariance per group from its sums ``m`` (count,
    sums, then sums of products)."""
    floor = np.diag(np.square(FLOOR[:dims]))

    def invert(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for grp, m in zip(batch["grp"], batch["m"]):
                n, sums, products = m[0], m[1:dims + 1], m[dims + 1:].reshape(dims, dims)
                centre = sums / n
                covariance = scale * (products / n - np.outer(centre, centre)) + floor
                out.append((grp, centre, np.linalg.inv(covariance).ravel()))
            yield pd.DataFrame(out, columns=["grp", "centre", "inverse"])
    return moments.mapInPandas(invert, "grp string, centre array<double>, inverse array<double>")


def minimum_covariance(stats: DataFrame, values: list[str],
                       steps: int = CONCENTRATION_STEPS) -> tuple[DataFrame, bool]:
    """MCD centre and inverse covariance of the columns ``values`` for every
    ``grp`` of ``stats(key, grp, language, ...)``, a stored table, and whether
    the groups are few enough for a broadcast."""
    d, cols = len(values), [F.col(v) for v in values]
    quartiles = stats.groupBy("grp").agg(*[
        F.percentile_approx(v, [0.25, 0.5, 0.75], 1000).alias(f"q{i}")
        for i, v in enumerate(values)])
    spread = [F.pow((F.col(f"q{i}")[2] - F.col(f"q{i}")[0]) / F.lit(1.349), 2)
              + F.lit(FLOOR[i] ** 2) for i in range(d)]
    spark = stats.sparkSession
    fit = stage_table(spark, quartiles.select(
        "grp", F.array(*[F.col(f"q{i}")[1] for i in range(d)]).alias("centre"),
        F.array(*[F.lit(1.0) / spread[i] if i == j else F.lit(0.0)
                  for i in range(d) for j in range(d)]).alias("inverse")), "group-shapes")
    few = fit.count() <= BROADCAST_GROUPS
    scale = consistency(0.5, d)
    for _ in range(steps):
        near = with_group(stats, fit, few).select("key", "grp", "language", *cols, _distance(cols).alias("distance"))
        half = near.groupBy("grp").agg(F.percentile_approx("distance", 0.5, 1000).alias("half"))
        nearer = with_group(near, half, few).where(F.col("distance") <= F.col("half"))
        sums = [F.count(F.lit(1)).cast("double"), *[F.sum(c) for c in cols],
                *[F.sum(a * b) for a in cols for b in cols]]
        names = [f"s{i}" for i in range(len(sums))]
        moments = nearer.groupBy("grp", "language").agg(*[s.alias(n) for s, n in zip(sums, names)])
        fit = stage_table(spark, _inverted(shrunk(moments, names), d, scale), "group-shapes")
    return fit, few


def judge_documents(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``key``, the counts, ``base_failed`` (under 10
    words, or over a fifth of the words in repeated runs), ``distance`` (the
    squared Mahalanobis distance from the document's group) and ``kept``.

    NULL and empty texts have no words, so they fail.  NULL languages and
    sources are groups of their own.  Repeated rows are judged alike."""
    spark = docs.sparkSession
    ship_package(spark)
    counted = docs.select(F.col(key).alias("key"), "lang", "source",
                          text_counts(F.col(text)).alias("c")).select("key", "lang", "source", "c.*")
    values = ["v0", "v1", "v2", "v3"]
    stats = stage_table(spark, counted.withColumns(dict(zip(values, statistics()))).select(
        "key", F.to_json(F.array("lang", "source")).alias("grp"),
        F.to_json(F.array("lang")).alias("language"), *COUNTS, *values), "text-statistics")
    fit, few = minimum_covariance(stats, values)
    failed = (F.col("n_words") < 10) | (100 * F.col("n_repeat_words") > 20 * F.col("n_words"))
    return (with_group(stats, fit, few)
            .withColumn("distance", _distance([F.col(v) for v in values]))
            .select(F.col("key").alias(key), *[c for c in COUNTS if c != "n_lines"],
                    failed.alias("base_failed"), "distance",
                    (~failed & (F.col("distance") <= CUTOFF)).alias("kept")))


def accepted_documents(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` that ``judge_documents`` keeps."""
    keyed = docs.withColumn("_row", row_key("doc_id", "text", "lang", "source"))
    rejected = judge_documents(keyed, "_row").where(~F.col("kept")).select("_row").distinct()
    return keyed.join(rejected, "_row", "left_anti").select(*docs.columns)
