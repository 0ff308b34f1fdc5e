"""Journeys, flows, walking distances and patterns over many days, against literal versions.

Trips, stops and loads of the hand-made cases are made up for the tests.
"""

import datetime as dt
import math
import random
import re
from collections import Counter, defaultdict
from itertools import combinations

import numpy as np
import pytest

from tests.builders import Tables, bus_trip, metro_trip
from tests.compare import diff, duck_rows, spark_rows
from tests.conftest import data_dir
from transitlens.operators import journeys, patterns, places
from transitlens.plans import jobs, reference_sql
from transitlens.plans.feeds import FeedSet


def arrivals_by_search(trips, hour):
    """For each day and origin: rounds of riding every trip from every stop reached so far."""
    days = defaultdict(list)
    for t in trips:
        days[t.mode, t.service_date].append([(s.stop, s.event_ts) for s in t.stops if s.stop is not None and s.event_ts])
    out = {}
    for (mode, day), runs in days.items():
        start = dt.datetime.combine(day, dt.time(hour))
        for origin in {stop for run in runs for stop, _ in run}:
            best, rides = {origin: (start, 0)}, 0
            while True:
                rides, reached = rides + 1, {}
                for run in runs:
                    board = min((at for stop, at in run if stop in best and at >= best[stop][0]), default=None)
                    for stop, at in run:
                        if board and at > board:
                            reached[stop] = min(at, reached.get(stop, at))
                better = {s: (at, rides) for s, at in reached.items() if s not in best or at < best[s][0]}
                if not better:
                    break
                best |= better
            out |= {(mode, day, origin, stop): found for stop, found in best.items() if stop != origin}
    return out


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_earliest_arrivals_match_a_search(spark, folder):
    trips = FeedSet(spark, data_dir(folder)).rail_family_unified.where("mode != 'rail' OR day(service_date) < 9").cache()
    rows = journeys.earliest_arrivals(trips).collect()
    assert {(r.mode, r.service_date, r.from_stop, r.to_stop): (r.arrives_at, r.rides) for r in rows} == arrivals_by_search(trips.collect(), 8)


def test_earliest_arrivals_across_slices_of_a_day(spark):
    trips = FeedSet(spark, data_dir("sf0.001")).rail_family_unified.where("day(service_date) < 5").cache()
    rows = journeys.earliest_arrivals(trips, slice_trips=3).collect()
    assert {(r.mode, r.service_date, r.from_stop, r.to_stop): (r.arrives_at, r.rides) for r in rows} == arrivals_by_search(trips.collect(), 8)


def test_earliest_arrival_changes_and_waits(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))

    def run(key, stops, start):
        metro_trip(t, [0] * len(stops), key=key, breakdown=False, start=dt.datetime(2025, 8, 22, *start))
        for row, stop in zip(t.data["rail_feed"][-len(stops):], stops, strict=True):
            row["act_stop_stn"] = stop

    run("early", ["A", "D"], (7, 50))
    run("one", ["A", "B", "C"], (8, 0))
    run("just missed", ["B", "D"], (8, 1))
    run("caught", ["B", "X", "D"], (8, 2))
    run("direct", ["A", "X", "X", "X", "D"], (8, 0))
    rows = jobs.earliest_arrivals(spark, t.write(), stations=["A"]).collect()
    assert {r.to_stop: (r.arrives_at.strftime("%H:%M"), r.rides) for r in rows} == {
        "B": ("08:02", 1), "X": ("08:02", 1), "C": ("08:04", 1), "D": ("08:06", 2)}


def flows_by_hand(trips):
    out = Counter()
    for t in trips:
        stops = [s for s in t.stops if s.stop is not None and s.load is not None]
        aboard = []
        for i, s in enumerate(stops):
            after = stops[i + 1].load if i + 1 < len(stops) else 0
            total = sum(n for _, n in aboard)
            if after < total:
                for stop, n in aboard:
                    out[t.mode, t.line, t.direction, stop, s.stop] += n * (total - after) / total
                aboard = [(stop, n * after / total) for stop, n in aboard]
            elif after > total:
                aboard.append((s.stop, after - total))
    return {k: v for k, v in out.items() if v >= 0.000001}


def test_flows_match_passengers_followed_one_by_one(spark):
    trips = FeedSet(spark, data_dir("odd")).all_trips.cache()
    got = {tuple(r)[:5]: r.passengers for r in journeys.passenger_flows(trips).collect()}
    want = flows_by_hand(trips.collect())
    assert len(got) > 500 and got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-9) for k in want)


def test_those_who_alight_come_from_all_aboard(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    bus_trip(t, [0, 60, 90, 30], stops=list("ABCD"), capacity=200)
    rows = {(r.from_stop, r.to_stop): round(r.passengers, 6) for r in jobs.passenger_flows(spark, t.write()).collect()}
    assert rows == {("A", "C"): 40.0, ("B", "C"): 20.0, ("A", "D"): 20.0, ("B", "D"): 10.0}


def test_nearby_stops_match_all_pairs(spark):
    rng = random.Random(5)
    spots = [(0.0, 179.9995), (0.001, -179.9995), (89.9995, 10.0), (89.9995, -170.0), (-33.9, 151.2), (-33.9, 151.2)]
    spots += [(-33.9 + rng.uniform(-0.02, 0.02), 151.2 + rng.uniform(-0.02, 0.02)) for _ in range(150)]
    rows = [(str(i), f" {lat} ", str(lon)) for i, (lat, lon) in enumerate(spots)]
    odd = [(None, "0", "179.9995"), ("text", "north", "0"), ("far", "90.1", "0"), ("exp", "1e1", "0"), ("null", None, "0"), ("nan", "NaN", "0")]
    stops = spark.createDataFrame(rows + odd, "stop_id string, lat string, lon string")
    trips = spark.createDataFrame([("r1", [("4",), ("5",)]), ("r2", [("5",), (None,)]), (None, [("5",)])], "line string, stops array<struct<stop:string>>")
    got = {(r.stop_id, r.near_stop_id): (r.metres, r.new_routes) for r in places.nearby_stops(stops, trips).collect()}

    def point(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)

    want = {(str(i), str(j)): m for i, a in enumerate(spots) for j, b in enumerate(spots)
            if i != j and (m := 2 * 6_371_000 * math.asin(math.dist(point(*a), point(*b)) / 2)) <= 500}
    assert got.keys() == want.keys() and all(math.isclose(got[k][0], want[k], abs_tol=1e-5) for k in want)
    assert {("0", "1"), ("2", "3"), ("4", "5")} <= want.keys()
    assert got["4", "5"] == (0.0, 1) and got["5", "4"] == (0.0, 0) and all(got[a, b][0] == got[b, a][0] for a, b in got)


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_bunches_at_a_wide_share_match_sql(spark, folder):
    root = data_dir(folder)
    rows = jobs.vehicle_bunching(spark, root, share=0.9)
    got, want = spark_rows(rows), duck_rows(root, reference_sql.VEHICLE_BUNCHING.replace("0.25 * avg", "0.9 * avg"), rows.columns)
    assert sum(got.values()) > 20 and got == want, diff(got, want)


def test_bunch_starts_anew_after_a_long_gap(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    for i, minute in enumerate([0, 1, 2, 30, 58, 59]):
        bus_trip(t, [20 * i, 0], trip=f"t{i}", start=f"08:{minute:02d}:00", stops=["A", "B"], transit_stop="A")
    rows = sorted(jobs.vehicle_bunching(spark, t.write()).collect())
    assert [(r.started_at.minute, r.ended_at.minute, r.vehicles, r.least_load, r.greatest_load) for r in rows] == [
        (0, 2, 3, 0, 40), (58, 59, 2, 80, 100)]


def test_trips_alone_are_left_out_before_runs_are_grouped(spark):
    plan = jobs.vehicle_bunching(spark, data_dir("sf0.001"))._jdf.queryExecution().optimizedPlan().toString()
    assert re.search(r"^Aggregate [^\n]*\n(\W*Project [^\n]*\n)?\W*Filter \(close", plan), plan[:600]


def cuts_by_trial(values, least):
    found = []
    for k in range(len(values) // least):
        for cuts in combinations(range(1, len(values)), k):
            parts = np.split(values, cuts)
            if min(map(len, parts)) >= least:
                found.append((2 ** k * sum(((p - p.mean()) ** 2).sum() for p in parts), k, list(cuts)))
    lowest = min(f[0] for f in found)
    return min((k, cuts) for cost, k, cuts in found if cost <= lowest + 0.000001)[1]


def test_cuts_match_trying_every_set():
    rng = np.random.default_rng(7)
    for trial in range(150):
        n = int(rng.integers(4, 17))
        values = rng.integers(0, 4, n).astype(float) if trial % 3 else rng.normal(size=n)
        values[n // 2:] += rng.choice([0, 0, 5, 20])
        assert patterns.best_cuts(values, 4) == cuts_by_trial(values, 4), values.tolist()
    assert patterns.best_cuts(np.ones(3000), 4) == []
    assert patterns.best_cuts(np.repeat([1.0, 9.0, 1.0], 200), 4) == [200, 400]


def test_load_shift_of_a_line(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    for day in range(4, 30):
        bus_trip(t, [20 if day < 15 else 80, 0], day=f"202508{day:02d}")
    rows = sorted(jobs.load_shift_dates(spark, t.write()).collect())
    assert [(r.day_type, r.starts_on.day, r.ends_on.day, r.days, r.mean_peak) for r in rows] == [
        ("weekday", 4, 14, 9, 20.0), ("weekday", 15, 29, 11, 80.0), ("weekend", 9, 24, 6, 20.0 / 3 + 80.0 * 2 / 3)]
