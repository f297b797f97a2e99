"""Approximate reports stay within their error bounds; plans stay JVM-side and broadcast lookups."""

from __future__ import annotations

import math
import re

import pytest
from pyspark.sql import functions as F

from obsframe.plans import climate, observations, statistics
from tests.oracle import duck_connection

TEMPS = r"""
SELECT d.Country AS country, CAST(date_trunc('month', t.ts) AS DATE) AS month, list_sort(list(t.temperature)) AS vals
FROM (
  SELECT CASE WHEN regexp_full_match(datetime, '\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}')
              THEN try_strptime(datetime, '%Y-%m-%d %H:%M:%S') END AS ts, city,
         CASE WHEN isnan(temperature) THEN NULL ELSE temperature END AS temperature
  FROM temperature_readings
) t LEFT JOIN (SELECT DISTINCT City, Country FROM city_attributes) d ON t.city = d.City
WHERE t.ts IS NOT NULL AND t.temperature IS NOT NULL
GROUP BY 1, 2
"""


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_quantiles_within_rank_error(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    exact = {(r[0], r[1]): r[2] for r in duck_connection(data_dir).execute(TEMPS).fetchall()}
    got = statistics.approx_temperature_quantiles(spark, data_dir).collect()
    assert len(got) == len(exact)
    for r in got:
        vals = exact[(r.country, r.month)]
        n = len(vals)
        assert r.readings == n
        tol = max(1, math.ceil(0.01 * n))
        for q, v in ((0.5, r.median_temperature), (0.9, r.p90_temperature)):
            positions = [i + 1 for i, x in enumerate(vals) if x == v]
            assert positions, "estimate must be one of the group's values"
            assert min(abs(p - q * n) for p in positions) <= tol


@pytest.mark.parametrize("folder", ["sf_small", "sf_odd"])
def test_reporting_city_estimates(spark, request, folder):
    data_dir = request.getfixturevalue(folder)
    from obsframe.plans.common import WeatherData

    wd = WeatherData(spark, data_dir)
    exact = {
        (r[0], r[1]): r[2]
        for r in wd.with_country(wd.valid("temperature"))
        .groupBy("country", F.col("datetime").cast("date").alias("date"))
        .agg(F.count_distinct("city")).collect()
    }
    got = statistics.approx_reporting_cities(spark, data_dir).collect()
    assert len(got) == len(exact)
    close = 0
    for r in got:
        e = exact[(r.country, r.date)]
        assert abs(r.approx_cities - e) <= 0.15 * e
        close += abs(r.approx_cities - e) <= 0.05 * e
    assert close >= 0.95 * len(got)


def test_lookups_are_broadcast(spark, sf_small):
    plan = observations.enrich_country(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan
    assert "SortMergeJoin" not in plan


BY_COUNTRY = {
    "monthly": lambda spark, d: statistics.country_stats(spark, d, "month"),
    "yearly": lambda spark, d: statistics.country_stats(spark, d, "year"),
    "daily": statistics.country_stats_daily,
    "full": statistics.combine_stats_full,
    "preview": statistics.preview_rows,
    "local": statistics.country_stats_local_monthly,
    "cities": statistics.approx_reporting_cities,
}


def _items(seq):
    return [seq.apply(i) for i in range(seq.size())]


def _joins(plan):
    children = _items(plan.children())
    own = [children] if plan.nodeName() == "Join" else []
    return own + [found for child in children for found in _joins(child)]


@pytest.mark.parametrize("name", BY_COUNTRY)
def test_readings_are_summed_before_they_meet_the_country(spark, sf_small, name):
    plan = BY_COUNTRY[name](spark, sf_small)._jdf.queryExecution().optimizedPlan()
    with_country = [left.toString() for left, right in _joins(plan) if "Country#" in right.toString()]
    assert with_country and all("Aggregate [" in left for left in with_country)


def test_hourly_readings_are_shuffled_once(spark, sf_small):
    """They meet the country spread over tasks, since sums per city and hour would be as many rows."""
    plan = statistics.period_stats_hourly(spark, sf_small)._jdf.queryExecution().optimizedPlan()
    assert any("pmod(hash(datetime" in join for join in plan.toString().splitlines() if "Join" in join)
    assert plan.toString().count("Aggregate [country") == 1


@pytest.mark.parametrize("job,shuffles", [(climate.measures_by_condition, 1)])
def test_readings_are_dealt_once_by_city_and_month(spark, sf_small, job, shuffles):
    plan = job(spark, sf_small)._jdf.queryExecution().executedPlan().toString()
    keys = re.findall(r"hashpartitioning\(([^)]*)\)", plan)
    assert sum("month" in k for k in keys) == shuffles and not any("datetime" in k for k in keys)


def _dealt(plan):
    own = [[c.name() for c in _items(plan.output())]] if plan.nodeName() == "RepartitionByExpression" else []
    return own + [found for child in _items(plan.children()) for found in _dealt(child)]


@pytest.mark.parametrize("job,shuffles", [(climate.measures_by_condition, 1)])
def test_what_readings_share_is_shuffled_first(spark, sf_small, job, shuffles):
    """Equal parts of neighbouring rows compress best when they lie side by side."""
    dealt = _dealt(job(spark, sf_small)._jdf.queryExecution().optimizedPlan())
    assert [columns[:3] for columns in dealt] == [["city", "month", "datetime"]] * shuffles
