"""Approximate statistics against exact answers on whole tables."""

import math

from pyspark.sql import functions as F

from tests.conftest import data_dir
from transitlens.operators.elements import elements
from transitlens.plans import jobs
from transitlens.plans.feeds import FeedSet


def test_distinct_trips_per_stop_within_five_percent(spark):
    root = data_dir("sf0.01")
    el = elements(FeedSet(spark, root).all_trips).filter(F.col("stop").isNotNull())
    exact = el.groupBy("mode", "stop").agg(F.countDistinct("service_date", "trip_key").alias("c"))
    got = jobs.approx_distinct_trips_per_stop(spark, root).join(exact, ["mode", "stop"], "full")
    rows = got.collect()
    assert all(r.trips is not None and r.c is not None and r.trips >= 1 for r in rows)
    close = sum(abs(r.trips - r.c) <= 0.05 * r.c for r in rows)
    assert close >= 0.95 * len(rows)


def test_station_load_quantiles_rank_tolerance(spark):
    root = data_dir("sf0.01")
    el = elements(FeedSet(spark, root).all_trips).filter(F.col("stop").isNotNull() & F.col("load").isNotNull())
    loads = el.groupBy("mode", "stop").agg(F.sort_array(F.collect_list("load")).alias("v"))
    got = jobs.approx_station_load_quantiles(spark, root).join(loads, ["mode", "stop"])
    for r in got.collect():
        n = len(r.v)
        assert r.n == n
        for q, p in ((r.p50, 0.5), (r.p90, 0.9)):
            target = math.ceil(p * n)
            ranks = [i + 1 for i, x in enumerate(r.v) if x == q]
            assert ranks and min(abs(k - target) for k in ranks) <= 0.01 * n + 1e-9, (r.stop, p, q)
