"""Services at a stop and corrected deliveries, with expected values worked out by hand."""

import datetime as dt

from tests.builders import LANDED, Tables, bus_trip, metro_trip
from transitlens.plans import jobs


def test_headways_continue_past_midnight(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    for trip, start in (("a", "23:40:00"), ("b", "23:55:00"), ("c", "24:05:00"), ("d", "24:25:00")):
        bus_trip(t, [20, 40], trip=trip, start=start, stops=["A", "B"])
    got = {(r.stop, r.hour): (r.trips, r.mean_gap, r.mean_load)
           for r in jobs.service_headways(spark, t.write()).collect()}
    assert got == {("A", 23): (2, 900.0, 20.0), ("A", 0): (2, 900.0, 20.0),
                   ("B", 23): (2, 900.0, 40.0), ("B", 0): (2, 900.0, 40.0)}


def test_quieter_service_prefers_the_later_of_two_equally_near(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    for trip, start, load in (("early", "08:00:00", 0), ("full", "08:10:00", 80), ("late", "08:20:00", 0)):
        bus_trip(t, [load, load], trip=trip, start=start, stops=["A", "B"])
    rows = jobs.quieter_services(spark, t.write()).collect()
    assert [(r.trip_key, r.stop, r.alt_trip_key, r.shift_seconds) for r in rows] == [("full", "A", "late", 600)]


def test_changes_between_lines_count_every_trip_and_build_trips_once(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    for trip in ("one", "two"):
        bus_trip(t, [20, 40], trip=trip, start="08:00:00", stops=["A", "B"])
    bus_trip(t, [80, 80], trip="next", route="333", start="08:12:00", stops=["B", "C"])
    found = jobs.interchange_waits(spark, t.write())
    row = found.where("from_line != '333'").collect()[0]
    assert (row.stop, row.to_line, row.arrivals, row.connections) == ("B", "333", 2, 2)
    # The stored calls are read, not the feeds again.
    assert not any("_feed.parquet" in f for f in found.inputFiles())


def test_corrected_delivery_reports_each_change(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    later = LANDED + dt.timedelta(days=1)
    metro_trip(t, [0, 20], key="same", breakdown=False)
    metro_trip(t, [0, 20], key="gone", breakdown=False)
    metro_trip(t, [0, 20, 40], key="other", breakdown=False)
    metro_trip(t, [0, 20], key="same", breakdown=False, landed_at=later)
    metro_trip(t, [0, 60], key="other", breakdown=False, landed_at=later)
    metro_trip(t, [0, 20], key="fresh", breakdown=False, landed_at=later)
    rows = jobs.redelivery_changes(spark, t.write()).collect()
    got = {r.trip_key: (r.change, r.old_peak, r.new_peak, r.loads_changed) for r in rows}
    assert got == {"gone": ("removed", 20, None, 2), "fresh": ("added", None, 20, 2), "other": ("changed", 40, 60, 2)}
    assert {(r.replaced_at, r.landed_at) for r in rows} == {(LANDED, later)}


def test_stored_trips_answer_by_mode_line_and_stop(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    metro_trip(t, [0, 20], breakdown=False)
    bus_trip(t, [0, 20], stops=["A", "B"])
    out = str(tmp_path / "out")
    jobs.backfill_trips(spark, t.write(), out=out)
    rows = jobs.find_trip_calls(spark, out, modes=["bus"], start="2025-08-22", end="2025-08-22", line="b1", stop="B").collect()
    assert [(r.pos, r.stop_name, r.visit_ts, r.load, r.band) for r in rows] == [
        (2, "Road 2", dt.datetime(2025, 8, 22, 7, 44), 20, "green")]
    assert jobs.find_trip_calls(spark, out, modes=["rail"], line="b1").count() == 0
