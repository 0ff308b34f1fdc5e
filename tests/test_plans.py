"""Physical plans: one shuffle per trip build, pushed filters, no Python UDFs."""

import re

import pytest

from tests.conftest import data_dir
from transitlens.operators import elements, views
from transitlens.plans import jobs
from transitlens.plans.feeds import FeedSet


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def exchange_keys(text: str) -> list[str]:
    """Key lists of the hash exchanges in a plan."""
    return re.findall(r"Exchange hashpartitioning\(([^)]*)\)", text)


def trip_key_shuffles(text: str) -> int:
    return sum("trip_key#" in k for k in exchange_keys(text))


def test_rail_family_trips_shuffle_once(spark):
    fs = FeedSet(spark, data_dir("sf0.01"))
    text = plan_text(fs.rail_family)
    assert trip_key_shuffles(text) == 1
    assert "SortMergeJoin" not in text and "BroadcastHashJoin" in text


def test_per_stop_views_add_no_shuffle(spark):
    fs = FeedSet(spark, data_dir("sf0.01"))
    for df in (views.station_board(fs.rail_family_unified), views.trip_profile(fs.rail_family_unified),
               elements.load_delta(fs.rail_family_unified), elements.first_visit(fs.rail_family_unified)):
        text = plan_text(df)
        assert trip_key_shuffles(text) == 1
        # The other exchanges only build the small per-file and lookup tables.
        assert not [k for k in exchange_keys(text) if "stop#" in k or "station#" in k]


def test_bus_trips_shuffle_once(spark):
    text = plan_text(FeedSet(spark, data_dir("sf0.01")).bus_trips)
    assert trip_key_shuffles(text) == 1


def test_station_figures_build_no_rail_trips(spark):
    root = data_dir("sf0.01")
    assert trip_key_shuffles(plan_text(jobs.station_hourly_load(spark, root))) == 0
    assert trip_key_shuffles(plan_text(jobs.station_list(spark, root))) == 0
    assert trip_key_shuffles(plan_text(jobs.approx_station_load_quantiles(spark, root))) == 1


def test_filters_reach_the_scan(spark):
    text = plan_text(jobs.prefilter_rail_rows(spark, data_dir("sf0.01")))
    assert "StringContains(card_type,All card types)" in text
    ranged = FeedSet(spark, data_dir("sf0.01"), "2026-03-02", "2026-03-03").raw("rail")
    assert re.search(r"PushedFilters: \[.*In\(feed_file", plan_text(ranged))


@pytest.mark.parametrize("name", ["station_board", "route_board", "trip_summary", "stop_trip_index",
                                  "downsample_bus_profile", "display_labels", "top_boarding_stops",
                                  "approx_station_load_quantiles", "validate_feeds", "facet_counts"])
def test_no_python_udf(spark, name):
    text = plan_text(getattr(jobs, name)(spark, data_dir("sf0.001")))
    assert "Python" not in text and "ArrowEval" not in text
