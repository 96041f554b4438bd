"""Linked, placed and profiled accidents against direct computations in Python."""

from __future__ import annotations

import math
import os
import statistics
import tempfile
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from roadrisk.functions.text import clean_street
from roadrisk.plans import gaps, places
from roadrisk.plans.accidents import clean_table
from roadrisk.sources import feeds
from roadrisk.sources.tables import read_table

from .compare import assert_same_rows
from .conftest import duck

FOLDERS = ["sf001", "odd"]


@pytest.fixture(scope="module")
def crowded(spark):
    """Made-up feeds: one street with many accidents seconds apart, ties and repeats."""
    folder = tempfile.mkdtemp(prefix="roadrisk-crowded-")

    def at(seconds: int, sep: str) -> str:
        minutes, second = divmod(seconds, 60)
        return f"2021{sep}5{sep}6 {minutes // 60}:{minutes % 60}:{second}"

    report = ("accident_id long, occurred_raw string, nature string, parish string, street string, "
              "latitude double, longitude double")
    rows = [(100 - i // 2, at(37 * (i // 3), ":"), "x", "Pó", "Rua Á" if i % 9 else "Rua B", None, None)
            for i in range(120)]
    tables = {
        "accident_reports": (rows + rows[:40], report),
        "serious_crashes": ([(i, at(53 * i, ":"), 0, "x", None if i % 11 == 5 else "PÃ\u0093", "rua Ã¡")
                             for i in range(40)], "case_id long, occurred_raw string, victims int, "
                            "nature string, parish string, street string"),
        "rescue_callouts": ([(i, at(41 * i, "-") if i % 7 else "?", "x", "pó", "RUA Á, 5", None)
                             for i in range(40)] + [(99, at(80_000, "-"), "x", "pó", "Rua Á", None)],
                            "callout_id long, registered_raw string, category string, parish string, "
                            "address string, position string")}
    for name, (data, schema) in tables.items():
        spark.createDataFrame(data, schema).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


@pytest.mark.parametrize("folder, chunk", [("sf001", 10**6), ("odd", 10**6), ("crowded", 10**6),
                                           ("crowded", 25)])
def test_links(spark, request, folder, chunk):
    data_dir = request.getfixturevalue(folder)
    tables = {t: read_table(spark, data_dir, t)
              for t in ("accident_reports", "serious_crashes", "rescue_callouts")}
    known = defaultdict(set)
    for r in feeds.clean_accidents(feeds.conform_reports(tables["accident_reports"], "accident_id"),
                                   "accident_id").collect():
        known[(r.parish or "").lower(), (r.street or "").lower()].add((r.accident_id, r.occurred_at))
    records = (feeds.clean_accidents(feeds.conform_serious(
        tables["serious_crashes"], F.col("case_id").alias("id")), "id").collect()
        + feeds.clean_accidents(feeds.conform_callouts(
            tables["rescue_callouts"], F.col("callout_id").alias("id")), "id").collect())
    expected, unlinked = [], 0
    for r in records:
        best = (None, None)
        if r.parish and r.street and r.occurred_at:
            apart = [(int(abs((at - r.occurred_at).total_seconds())), i)
                     for i, at in known[r.parish.lower(), r.street.lower()] if at]
            best = min((a for a in apart if a[0] <= 3600), default=best)
        unlinked += best[1] is None
        expected.append((r.source, r.id, best[1], best[0]))
    out = f"{tempfile.mkdtemp(prefix='roadrisk-once-')}/table"
    got = places.accident_link_job(spark, data_dir, out_path=out, rows_per_chunk=chunk)
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected))
    assert folder != "crowded" or sum(e[2] is not None for e in expected) > 50
    assert spark.read.parquet(out).count() == unlinked + tables["accident_reports"].distinct().count()


@pytest.mark.parametrize("folder, chunk", [("sf001", 10**6), ("odd", 10**6), ("odd", 5)])
def test_positions(spark, request, folder, chunk):
    data_dir = request.getfixturevalue(folder)
    rows = clean_table(spark, data_dir).collect()

    def valid(r) -> bool:
        return (r.latitude is not None and r.longitude is not None and abs(r.latitude) <= 90
                and abs(r.longitude) <= 180)

    streets = defaultdict(list)
    for r in rows:
        if valid(r) and r.parish and r.street:
            streets[r.parish, r.street].append((r.latitude, r.longitude))
    expected = []
    for r in rows:
        position, source = (r.latitude, r.longitude), "given"
        if not valid(r):
            near = streets.get((r.parish, r.street))
            position = tuple(map(statistics.median, zip(*near))) if near else (None, None)
            source = "street" if near else "none"
        expected.append((r.source, r.occurred_at, r.parish, r.street, *position, source))
    got = places.accident_geocode_job(spark, data_dir, rows_per_chunk=chunk).collect()
    assert Counter(map(tuple, got)) == Counter(expected)
    assert len({e[-1] for e in expected}) == 3


@pytest.mark.parametrize("folder", FOLDERS)
def test_street_profiles(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    harm = defaultdict(Counter)
    for people in ("accident_drivers", "accident_passengers"):
        for r in read_table(spark, data_dir, people).collect():
            harm[r.accident_id][r.injury] += 1
    groups = defaultdict(list)
    reports = read_table(spark, data_dir, "accident_reports").where(F.col("street").isNotNull())
    hour = F.hour(feeds.parse_datetime(F.col("occurred_raw"), ":"))
    for r in reports.select("*", clean_street(F.col("street")).alias("clean"), hour.alias("hour")).collect():
        groups[r.parish, r.clean].append(r)

    def common(values):
        counts = Counter(v for v in values if v is not None)
        return min(counts, key=lambda v: (-counts[v], v if isinstance(v, int) else v.encode()), default=None)

    expected = []
    for key, rows in groups.items():
        people = sum((harm[r.accident_id] for r in rows), Counter())
        expected.append((*key, len(rows), sum(people[i] for i in ("Ferido leve", "Ferido grave", "Morto")),
                         people["Morto"], *[common(r[c] for r in rows) for c in places.PROFILE_COLUMNS]))
    got = places.street_profile_job(spark, data_dir)
    assert got.columns[5:] == [f"top_{c}" for c in places.PROFILE_COLUMNS]
    assert set(map(tuple, got.collect())) == set(expected) and got.count() == len(expected)


@pytest.mark.parametrize("folder", FOLDERS)
def test_feed_gaps(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    found = gaps.feed_time_gaps(spark, data_dir)
    assert_same_rows(found, duck(data_dir).sql(gaps.FEED_TIME_GAPS_SQL))
    assert all(r.gap_hours > 12 and not math.isnan(r.gap_hours) for r in found.collect())
