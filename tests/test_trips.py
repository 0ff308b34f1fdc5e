"""Trip assembly and per-stop views on small hand-built feeds."""

import datetime as dt

from tests.builders import LANDED, Tables, bus_trip, load_range, metro_trip
from transitlens.plans import jobs

METRO_LOADS = [0, 0, 0, 20, 20, 20, 20, 20, 40, 40, 40, 40, 40, 60, 60, 60, 60, 40, 40, 20, 20]
BUS_LOADS = [0, 0, 20, 40, 60, 100, 100, 100, 100, 120]


def test_golden_metro_trip(spark, scratch):
    t = Tables(spark, scratch)
    metro_trip(t, METRO_LOADS)
    # An older delivery of the same file with other loads is superseded.
    for r in list(t.data["rail_feed"]):
        t.add("rail_feed", **{**r, "row_id": r["row_id"] + 1000, "landed_at": LANDED - dt.timedelta(days=1),
                              "occupancy_range": "500-520"})
    root = t.write()
    trip = jobs.rail_trips(spark, root).collect()
    assert len(trip) == 1
    trip = trip[0]
    assert trip.trip_name == "101-002" and trip.line == "M1"
    assert trip.start_ts == dt.datetime(2025, 8, 22, 4, 8, 2)
    assert trip.capacity == 378 and trip.peak_load == 60
    assert [s.load for s in trip.stops] == METRO_LOADS
    board = jobs.station_board(spark, root).filter("pos = 1").first()
    assert board.effective_capacity == 756 and board.band == "green"
    profile = jobs.trip_profile(spark, root).orderBy("pos").collect()
    deltas = {p.pos: p.delta for p in profile if p.delta != 0}
    assert deltas == {3: 20, 8: 20, 13: 20, 17: -20, 19: -20, 21: -20}
    assert {p.delta_band for p in profile if p.delta == 20} == {"red"}
    assert {p.delta_band for p in profile if p.delta <= 0} == {"darkorange"}
    assert sum(p.delta for p in profile) == -METRO_LOADS[0]
    assert not profile[0].empty_trip


def test_golden_bus_trip(spark, scratch):
    t = Tables(spark, scratch)
    bus_trip(t, BUS_LOADS)
    root = t.write()
    trip = jobs.bus_trips(spark, root).first()
    assert (trip.trip_key, trip.line, trip.start_time, trip.capacity, trip.peak_load) == \
        ("237403097", "B1", "07:43:00", 100, 120)
    prof = jobs.bus_trip_profile(spark, root).orderBy("pos").collect()
    assert [p.delta for p in prof] == [0, 20, 20, 20, 40, 0, 0, 0, 20, -120]
    bands = {p.delta: p.delta_band for p in prof}
    assert bands == {0: "darkorange", 20: "red", 40: "maroon", -120: "green"}
    assert prof[0].label == "Road 1 - 07:43"
    board = jobs.route_board(spark, root).first()
    assert (board.peak_percent, board.band, board.origin_suburb) == (120, "maroon", "Brighton-Le-Sands")
    series = jobs.downsample_bus_profile(spark, root).orderBy("point").collect()
    assert [p.value for p in series] == [float(x) for x in BUS_LOADS] + [120.0]
    assert series[-1].is_tail and series[-1].first_pos == 10


def test_downsample_point_counts(spark, scratch):
    t = Tables(spark, scratch)
    for n in (12, 13, 14, 24, 1):
        bus_trip(t, [20] * n, trip=f"T{n}")
    root = t.write()
    counts = {r.trip_key: r["count"] for r in jobs.downsample_bus_profile(spark, root).groupBy("trip_key").count()
              .collect()}
    assert counts == {"T12": 13, "T13": 7, "T14": 8, "T24": 13, "T1": 2}


def test_metro_series_step_two(spark, scratch):
    t = Tables(spark, scratch)
    bus_trip(t, METRO_LOADS)
    root = t.write()
    values = [p.value for p in jobs.downsample_bus_profile(spark, root).orderBy("point").collect()]
    assert values == [0, 10, 20, 20, 40, 40, 50, 60, 50, 30, 20]


def test_bus_keeps_earliest_scheduled_row_per_sequence(spark, scratch):
    t = Tables(spark, scratch)
    bus_trip(t, [20, 40, 60])
    # Same sequence 2 again: a departure row with no scheduled time and another load.
    t.add("bus_feed", feed_file="BLOC_20250822.txt", trip_id="237403097", route="B1", direction="Inbound",
          transit_stop_sequence=2, schd_arrive_time=None, actual_arrive_time="07:40:00", transit_stop="2000002",
          total_capacity=100, occupancy_range=load_range(200), depot="North")
    root = t.write()
    trip = jobs.bus_trips(spark, root).first()
    assert [s.load for s in trip.stops] == [20, 40, 60]
    assert trip.peak_load == 60 and trip.start_time == "07:43:00"
    kept = jobs.dedup_bus_stop_events(spark, root).filter("seq = 2").first()
    assert kept.row_id == 2


def test_first_non_null_for_bus_first_row_for_rail(spark, scratch):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20], breakdown=False, segment_direction=None)
    t.data["rail_feed"][1]["segment_direction"] = "Up"
    bus_trip(t, [0, 20], direction=None)
    t.data["bus_feed"][1]["direction"] = "Up"
    root = t.write()
    attrs = {r.mode: r.direction for r in jobs.trip_attributes(spark, root).collect()}
    assert attrs == {"rail": None, "bus": "Up"}
    assert jobs.rail_trips(spark, root).first().direction is None
    assert jobs.bus_trips(spark, root).first().direction == "Up"


def test_load_delta_with_sequence_gaps(spark, scratch):
    t = Tables(spark, scratch)
    for seq, load in ((1, 20), (3, 40), (4, 60)):
        t.add("bus_feed", feed_file="BLOC_20250822.txt", trip_id="G", route="B1", transit_stop_sequence=seq,
              transit_stop=f"s{seq}", occupancy_range=load_range(load))
    root = t.write()
    default = [r.delta for r in jobs.load_delta(spark, root).orderBy("pos").collect()]
    by_seq = [r.delta for r in jobs.load_delta(spark, root, by_seq_index=True).orderBy("pos").collect()]
    assert default == [20, 20, -60] and by_seq == [20, -40, -60]


def test_loop_trip_lists_both_calls(spark, scratch):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20, 40, 20], breakdown=False)
    t.data["rail_feed"][3]["act_stop_stn"] = "S02"
    root = t.write()
    fv = jobs.first_visit(spark, root).filter("station = 'S02'").first()
    assert fv.visits == 2 and fv.first_ts == dt.datetime(2025, 8, 22, 4, 10, 2)
    rows = jobs.station_board(spark, root, station="S02").orderBy("pos").collect()
    assert [r.pos for r in rows] == [2, 4] and rows[0].at == rows[1].at == fv.first_ts
    assert rows[1].visit_ts == dt.datetime(2025, 8, 22, 4, 14, 2)


def test_empty_trip_flags(spark, scratch):
    t = Tables(spark, scratch)
    metro_trip(t, [20, 0, 0], breakdown=False)
    bus_trip(t, [20, 0, 0])
    root = t.write()
    flags = {r.mode: r.empty for r in jobs.empty_trip_flags(spark, root).collect()}
    assert flags == {"rail": True, "bus": False}


def test_cleaning_keeps_nulls_and_resolves_routes(spark, scratch):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20], breakdown=False, reporting_line=None, key="A")
    metro_trip(t, [0, 20], breakdown=False, reporting_line="Regional South", key="B")
    metro_trip(t, [0, 20], breakdown=False, line="Unknown Line", key="C")
    bus_trip(t, [0, 20], route=None, route_variant="333-2", trip="V")
    bus_trip(t, [0, 20], route=None, route_variant=None, trip="N")
    bus_trip(t, [0, 0], depot=None, trip="D")
    bus_trip(t, [0, 0], depot="UNKNOWN", trip="U")
    bus_trip(t, [0, 20], route="SW1", trip="S")
    root = t.write()
    rail = {r.trip_key: r.line for r in jobs.rail_trips(spark, root).collect()}
    assert rail == {"A": "M1", "C": "Unknown Line"}
    bus = {r.trip_key: r for r in jobs.bus_trips(spark, root).collect()}
    # Every row of U is an unknown-depot lowest-band row, so U has no trip.
    assert set(bus) == {"V", "D"} and bus["V"].line == "333"
    assert {r.route for r in jobs.public_route_set(spark, root).collect()} == {"B1", "333"}
    dim = {r.route: r.long_name for r in jobs.bus_route_dimension(spark, root).collect()}
    assert dim == {"B1": "Beach Loop", "333": "New name", "SW1": "Shuttle"}


def test_same_trip_two_days_and_backfill_rerun(spark, scratch, tmp_path):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20], day="20250822")
    metro_trip(t, [0, 40], day="20250823", start=dt.datetime(2025, 8, 23, 4, 8, 2))
    root = t.write()
    out = str(tmp_path / "store")
    first = jobs.backfill_trips(spark, root, out=out)
    assert first.count() == 2
    # Rerun of one day replaces only that day's partition.
    jobs.backfill_trips(spark, root, start="2025-08-23", end="2025-08-23", modes=("rail",), out=out)
    again = {(r.service_date.isoformat(), r.peak_load) for r in spark.read.parquet(f"{out}/trips").collect()}
    assert again == {("2025-08-22", 20), ("2025-08-23", 40)}
    empty = jobs.backfill_trips(spark, root, start="2025-08-24", end="2025-08-23", out=str(tmp_path / "none"))
    assert empty.count() == 0
