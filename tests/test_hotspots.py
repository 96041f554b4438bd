"""Hotspot clustering against plain breadth-first searches, and the zone
reports against DuckDB."""

from __future__ import annotations

import random
from collections import deque

import pytest
from pyspark.sql import functions as F

from roadrisk.operators.components import connected_components, dense_index
from roadrisk.plans import hotspots as h
from roadrisk.plans import hotspots_sql as q

from .compare import assert_same_rows
from .conftest import duck


def _bfs_groups(cells, steps):
    cells = set(cells)
    seen, groups = set(), []
    for c in sorted(cells):
        if c in seen:
            continue
        group, todo = set(), deque([c])
        seen.add(c)
        while todo:
            x, y = todo.popleft()
            group.add((x, y))
            for dx, dy in steps:
                n = (x + dx, y + dy)
                if n in cells and n not in seen:
                    seen.add(n)
                    todo.append(n)
        groups.append(frozenset(group))
    return set(groups)


def _groups_of(rows):
    by = {}
    for key, cid in rows:
        by.setdefault(cid, set()).add(key)
    return {frozenset(v) for v in by.values()}


def test_components_of_a_long_chain_and_islands(spark):
    # A 60-cell snake, a ring, and isolated cells.
    cells = [(0, i) for i in range(30)] + [(1, 29 - i) for i in range(30)]
    cells += [(10, 10), (10, 11), (11, 11), (11, 10), (20, 20), (40, 1)]
    random.Random(7).shuffle(cells)
    df = spark.createDataFrame(cells, "x long, y long")
    out = h.grid_components(df).collect()
    assert _groups_of(((r.x, r.y), r.cluster_id) for r in out) == _bfs_groups(cells, h.FOUR_NEIGHBOURS)
    assert sorted({r.cluster_id for r in out}) == list(range(4))


def test_connected_components_labels_with_smallest_id(spark):
    edges = spark.createDataFrame([(5, 3), (3, 9), (9, 1), (20, 21)], "src long, dst long")
    verts = spark.createDataFrame([(i,) for i in (1, 3, 5, 9, 20, 21, 30)], "id long")
    got = {r.id: r.component for r in connected_components(verts, edges).collect()}
    assert got == {1: 1, 3: 1, 5: 1, 9: 1, 20: 20, 21: 20, 30: 30}


def test_dense_index_is_dense(spark):
    df = spark.range(0, 500).select((F.col("id") % 37 * 1000).alias("k")).repartition(7)
    got = dense_index(df, "k", "i").select("k", "i").distinct().collect()
    assert sorted(r.i for r in got) == list(range(37))
    assert sorted((r.k, r.i) for r in got) == [(k * 1000, k) for k in range(37)]


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_hotspot_cells_law(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    got = h.hotspot_cells(spark, data_dir)
    assert_same_rows(got.select("cell", "accidents"), duck(data_dir).sql(q.HOT_CELLS_SQL))
    rows = [(tuple(int(p) for p in r.cell.split(":")), r.cluster_id) for r in got.collect()]
    assert _groups_of(rows) == _bfs_groups([c for c, _ in rows], h.FOUR_NEIGHBOURS)


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_density_hotspots_match_a_direct_reading(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    size, min_points = 0.001, 10
    counts = {}
    for r in h.located_reports(spark, data_dir).select(
            F.floor(F.col("latitude") / size).alias("x"),
            F.floor(F.col("longitude") / size).alias("y")).collect():
        counts[(r.x, r.y)] = counts.get((r.x, r.y), 0) + 1
    core = {c for c, n in counts.items() if n >= min_points}
    groups = _bfs_groups(core, h.EIGHT_NEIGHBOURS)
    group_of = {c: g for g in groups for c in g}
    members = {g: 0 for g in groups}
    for cell, n in counts.items():
        if cell in core:
            members[group_of[cell]] += n
            continue
        near = [(counts[(cell[0] + dx, cell[1] + dy)], -(cell[0] + dx), -(cell[1] + dy))
                for dx, dy in h.EIGHT_NEIGHBOURS if (cell[0] + dx, cell[1] + dy) in core]
        if near:
            best = max(near)
            members[group_of[(-best[1], -best[2])]] += n
    want = sorted((len(g), members[g]) for g in groups)
    got = h.accident_density_hotspots(spark, data_dir, size, min_points).collect()
    assert sorted((r.core_cells, r.accidents) for r in got) == want


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_zone_reports(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    con = duck(data_dir)
    assert_same_rows(h.accidents_in_zones(spark, data_dir), con.sql(q.ACCIDENTS_IN_ZONES_SQL))
    assert_same_rows(h.zone_risk_profile(spark, data_dir), con.sql(q.ZONE_RISK_PROFILE_SQL))


def test_connected_components_of_few_links_run_few_tasks(spark):
    edges = spark.createDataFrame([(i, i // 10) for i in range(300)], "src long, dst long")
    context, partitions = spark.sparkContext, spark.conf.get("spark.sql.shuffle.partitions")
    coalesced = spark.conf.get("spark.sql.adaptive.coalescePartitions.enabled")
    spark.conf.set("spark.sql.shuffle.partitions", "40")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    context.setJobGroup("few-links", "connected components")
    try:
        found = connected_components(spark.range(0, 300), edges).collect()
    finally:
        context.setLocalProperty("spark.jobGroup.id", None)
        spark.conf.set("spark.sql.shuffle.partitions", partitions)
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", coalesced)
    assert {r.component for r in found} == {0}
    tracker = context.statusTracker()
    stages = {s for job in tracker.getJobIdsForGroup("few-links")
              for s in tracker.getJobInfo(job).stageIds}
    tasks = sum(info.numCompletedTasks for info in map(tracker.getStageInfo, stages) if info)
    assert 0 < tasks < 1000
