"""Properties of trip assembly on whole tables and on generated rows."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens.operators import cleaning, elements
from transitlens.operators import trips as trip_ops
from transitlens.plans.feeds import FeedSet
from transitlens.sources import tables


def test_results_do_not_depend_on_input_partitioning(spark):
    root = data_dir("sf0.01")
    base = FeedSet(spark, root).all_trips
    shuffled = FeedSet(spark, root, frames={
        m: tables.read_feed(spark, root, m).repartition(7, "row_id") for m in ("rail", "light_rail", "ferry", "bus")
    }).all_trips
    assert spark_rows(shuffled) == spark_rows(base)


def test_two_days_equal_each_day_alone(spark):
    root = data_dir("sf0.01")
    both = FeedSet(spark, root, "2026-03-05", "2026-03-06").all_trips
    one = FeedSet(spark, root, "2026-03-05", "2026-03-05").all_trips
    two = FeedSet(spark, root, "2026-03-06", "2026-03-06").all_trips
    assert spark_rows(both) == spark_rows(one.unionByName(two))
    assert both.count() > 0


def test_unnesting_inverts_nesting(spark):
    trips = FeedSet(spark, data_dir("sf0.01")).all_trips
    flat = elements.explode_stops(trips)
    renested = flat.groupBy(*trip_ops.TRIP_KEY).agg(F.sort_array(F.collect_list(F.struct(
        "pos", F.struct("seq", "stop", "event_ts", "scheduled", "actual", "load").alias("s")))).alias("x"))
    renested = renested.select(*trip_ops.TRIP_KEY, F.transform("x", lambda e: e["s"]).alias("stops"))
    assert spark_rows(renested) == spark_rows(trips.filter(F.size("stops") > 0), renested.columns)


def test_deltas_sum_to_minus_first_load(spark):
    deltas = elements.load_delta(FeedSet(spark, data_dir("sf0.01")).all_trips)
    sums = deltas.groupBy(*trip_ops.TRIP_KEY).agg(
        F.sum("delta").alias("total"), F.min_by("load", "pos").alias("first"))
    assert sums.filter(F.col("total") != -F.col("first")).count() == 0


# Generated bus rows: sequences repeat or go missing, scheduled clocks and
# loads may be null or unreadable.
bus_row = st.tuples(
    st.sampled_from(["T1", "T2"]),
    st.one_of(st.none(), st.integers(1, 5)),
    st.one_of(st.none(), st.sampled_from(["07:00:00", "07:05:00", "06:59:00", "25:10:00"])),
    st.one_of(st.none(), st.sampled_from(["07:01:00", "00:10:00", "23:50:00"])),
    st.one_of(st.none(), st.sampled_from(["0-20", "21-40", "41-60", "n/a", "1-20"])),
    st.one_of(st.none(), st.sampled_from(["Inbound", "Outbound"])),
)


def floor_load(r):
    if r is None:
        return None
    lo = r.split("-")[0]
    if not lo.isdigit():
        return None
    n = int(lo)
    return n - 1 if n > 0 else 0


def brute_force_bus(rows):
    """The bus trip rules written plainly over Python lists."""
    trips = {}
    for row_id, (trip, seq, sched, actual, rng, direction) in enumerate(rows, start=1):
        trips.setdefault(trip, []).append((seq, sched, row_id, actual, floor_load(rng), direction))
    out = {}
    for trip, rs in trips.items():
        rs.sort(key=lambda r: (r[0] is None, r[0] or 0, r[1] is None, r[1] or "", r[2]))
        kept, last = [], object()
        for r in rs:
            if kept and r[0] == last:
                continue
            kept.append(r)
            last = r[0]
        actuals = [r[3] for r in kept if r[3] is not None]
        directions = [r[5] for r in kept if r[5] is not None]
        out[trip] = (
            min(actuals) if actuals else None,
            directions[0] if directions else None,
            max((r[4] or 0) for r in kept),
            tuple((r[0], r[4]) for r in kept),
        )
    return out


@settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))
@given(st.lists(bus_row, min_size=1, max_size=12))
def test_bus_assembly_matches_brute_force(spark, rows):
    data = [(i, "BLOC_20260302.txt", dt.datetime(2026, 3, 3), trip, "B1", None, direction, seq, sched, actual,
             f"s{seq}", None, None, None, None, "North", None, 50, rng)
            for i, (trip, seq, sched, actual, rng, direction) in enumerate(rows, start=1)]
    ddl = ("row_id bigint, feed_file string, landed_at timestamp_ntz, trip_id string, route string, "
           "route_variant string, direction string, transit_stop_sequence int, schd_arrive_time string, "
           "actual_arrive_time string, transit_stop string, transit_stop_description string, suburb string, "
           "latitude string, longitude string, depot string, bus_configuration string, total_capacity int, "
           "occupancy_range string")
    feed = spark.createDataFrame(data, ddl)
    routes = spark.createDataFrame([("B1",)], "route string")
    got = trip_ops.assemble_bus(cleaning.bus_events(cleaning.bus_rows(feed, routes))).collect()
    got = {r.trip_key: (r.start_time, r.direction, r.peak_load, tuple((s.seq, s.load) for s in r.stops))
           for r in got}
    assert got == brute_force_bus(rows)
