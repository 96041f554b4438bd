"""Weather at accidents: the chunked as-of match equals a correlated lookup."""

from __future__ import annotations

import pytest

from roadrisk.plans import weather
from roadrisk.plans import weather_sql as q

from .compare import assert_same_rows
from .conftest import duck


@pytest.mark.parametrize("folder", ["sf001", "odd"])
@pytest.mark.parametrize("rows_per_chunk", [50, 2_000_000])
def test_accident_weather(spark, request, folder, rows_per_chunk):
    data_dir = request.getfixturevalue(folder)
    got = weather.accident_weather(spark, data_dir, rows_per_chunk=rows_per_chunk)
    assert_same_rows(got, duck(data_dir).sql(q.ACCIDENT_WEATHER_SQL))


def test_weather_rates_cover_every_timed_accident(spark, sf001):
    rates = weather.weather_casualty_rates(spark, sf001).collect()
    assert sum(r.accidents for r in rates) == weather.accident_weather(spark, sf001).count()
    assert {r.weather for r in rates} <= {"wet", "dry", "unknown"}
