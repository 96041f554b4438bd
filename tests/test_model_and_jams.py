"""The factor model learns a planted factor; the jam match equals a direct
pairwise reading of small tables."""

from __future__ import annotations

import datetime as dt
import math
import random
import tempfile

import pytest
from pyspark.sql import functions as F

from roadrisk.plans import jams
from roadrisk.plans.model import CATEGORICAL, factor_weights, fit_factor_model
from roadrisk.sources.tables import read_table


def test_model_finds_a_planted_factor(spark):
    # Made-up examples: bends are dangerous, the other factors are noise.
    rnd = random.Random(3)
    rows = []
    for i in range(4000):
        f = {c: rnd.choice(["a", "b", "c"]) for c in CATEGORICAL}
        f["layout_1"] = rnd.choice(["Curva", "Recta"])
        p = 0.8 if f["layout_1"] == "Curva" else 0.1
        rows.append((i, *[f[c] for c in CATEGORICAL], float(rnd.random() < p)))
    df = spark.createDataFrame(rows, ["accident_id", *CATEGORICAL, "label"])
    model, scored, auc = fit_factor_model(df)
    assert auc > 0.8
    weights = {(f, v): w for f, v, w in factor_weights(model)}
    assert weights[("layout_1", "Curva")] > weights[("layout_1", "Recta")]
    mean = dict(scored.groupBy("layout_1").agg(F.avg("risk")).collect())
    assert mean["Curva"] > 0.6 > 0.2 > mean["Recta"]


def _haversine(a, b, c, d):
    p1, p2 = math.radians(a), math.radians(c)
    h = math.sin((p2 - p1) / 2) ** 2 + math.cos(p1) * math.cos(p2) * math.sin(math.radians(d - b) / 2) ** 2
    return 2 * jams.EARTH_RADIUS_M * math.asin(math.sqrt(min(1.0, h)))


@pytest.mark.parametrize("radius,minutes", [(300.0, 60.0), (3000.0, 60.0 * 24 * 30)])
def test_jam_match_equals_pairwise(spark, sf001, radius, minutes):
    acc = jams.accident_points(read_table(spark, sf001, "accident_reports")).collect()
    pts = jams.jam_points(read_table(spark, sf001, "traffic_jams")).collect()
    expected = {}
    for a in acc:
        ta = a.occurred_at.replace(tzinfo=dt.timezone.utc).timestamp()
        for p in pts:
            tp = p.pub_ts.timestamp()
            if abs(tp - ta) > minutes * 60:
                continue
            dist = _haversine(a.latitude, a.longitude, p.lat, p.lon)
            if dist <= radius:
                k = (a.accident_id, a.occurred_at, a.latitude, a.longitude, p.jam_uuid)
                snaps, best = expected.get(k, (set(), math.inf))
                expected[k] = (snaps | {p.pub_ts}, min(best, dist))
    got = jams.match_accidents_to_jams(jams.accident_points(read_table(spark, sf001, "accident_reports")),
                                       jams.jam_points(read_table(spark, sf001, "traffic_jams")),
                                       radius, minutes).collect()
    got = {(r.accident_id, r.occurred_at, r.latitude, r.longitude, r.jam_uuid):
           (r.snapshots, round(r.min_distance_m, 6)) for r in got}
    want = {k: (len(s), round(d, 6)) for k, (s, d) in expected.items()}
    assert got == want


def test_jams_of_a_street_with_the_same_name_elsewhere_do_not_count(spark):
    # Made-up accident and jams: one jam nearby, one in another town.
    data_dir = tempfile.mkdtemp(prefix="jams-")
    spark.createDataFrame([(1, "2020:01:01 12:00:00", "Rua A", 40.0, -8.0), (2, "2020:01:01 12:00:00", "Rua A", None, None)],
                          "accident_id long, occurred_raw string, street string, latitude double, longitude double"
                          ).write.parquet(f"{data_dir}/accident_reports.parquet")
    at = dt.datetime(2020, 1, 1, 11, 50, tzinfo=dt.timezone.utc)
    spark.createDataFrame([("near", at, "Rua A", 60, 500, '[{"x": -8.001, "y": 40.001}]'),
                           ("far", at, "Rua A", 600, 900, '[{"x": -9.0, "y": 41.0}]')],
                          "jam_uuid string, pub_ts timestamp, street string, delay_s int, length_m int, line string"
                          ).write.parquet(f"{data_dir}/traffic_jams.parquet")
    rows = {r.accident_id: r for r in jams.jam_delay_around_accidents(spark, data_dir).collect()}
    assert (rows[1].jams_before, rows[1].mean_delay_before_s, rows[1].max_length_before_m) == (1, 60.0, 500)
    assert rows[2].jams_before == 0
