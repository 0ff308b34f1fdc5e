"""Readers and writers: exact round trips through new scratch folders."""

import datetime as dt
import gzip
import json
import os

import pytest

from tests.builders import Tables, bus_trip, metro_trip
from tests.compare import norm, spark_rows
from tests.conftest import data_dir
from transitlens.plans import jobs
from transitlens.plans.feeds import FeedSet
from transitlens.sources import catalog, trips_json


def write_text(path, text, compress=False):
    if compress:
        with gzip.open(path, "wt") as f:
            f.write(text)
    else:
        with open(path, "w") as f:
            f.write(text)


def test_trip_json_round_trip(spark, scratch, tmp_path):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20, None, 40], breakdown=False)
    t.data["rail_feed"][2]["act_stn_dprt_time"] = None
    bus_trip(t, [0, 20, 40])
    root = t.write()
    trips = FeedSet(spark, root).all_trips
    out = str(tmp_path / "docs")
    trips_json.write_trips_json(trips.filter("mode = 'rail'"), out)
    trips_json.write_trips_json(trips.filter("mode = 'bus'"), out, gzip=True)
    docs = {r.mode: json.loads(r.doc) for r in trips_json.trip_documents(trips).collect()}
    assert docs["rail"]["STOPS"][2] == [3, "S03", None, None]
    assert list(docs["bus"]) == ["TRIP_ID", "ROUTE", "TIME", "CAPACITY", "DIRECTION", "DEPOT", "BUS_TYPE",
                                 "PEAK_LOAD", "STOPS"]
    # Made up for this test: a legacy document with NaN times in both forms.
    write_text(f"{out}/mode=rail/service_date=2025-08-22/legacy.json",
               '{"TRIP_NAME": "L", "LINE": "T1", "TIME": NaN, "SEAT_CAPACITY": 5, '
               '"STOPS": [[1, "A", NaN, 0], [2, "B", "NaN", 20]]}\n')
    assert any(f.endswith(".gz") for _, _, fs in os.walk(f"{out}/mode=bus") for f in fs)
    back = {r.trip_name: r for r in trips_json.read_trips_json(spark, out).collect()}
    assert set(back) == {"101-002", "237403097", "L"}
    legacy = back["L"]
    assert legacy.time is None and [s.event_ts for s in legacy.stops] == [None, None]
    rail = back["101-002"]
    src = trips.filter("mode = 'rail'").first()
    assert rail.line == src.line and rail.capacity == src.capacity and rail.peak_load is None
    assert [(s.seq, s.stop, s.load) for s in rail.stops] == [(s.seq, s.stop, s.load) for s in src.stops]
    assert [s.event_ts for s in rail.stops][:2] == ["2025-08-22 04:08:02", "2025-08-22 04:10:02"]
    bus = back["237403097"]
    assert bus.peak_load == 40 and [s.actual for s in bus.stops] == ["07:43:00", "07:44:00", "07:45:00"]


def test_lookup_json_round_trip(spark):
    root = data_dir("sf0.001")
    fs = FeedSet(spark, root)
    loaded = jobs.load_lookups_json(spark, root)
    stops = loaded.filter("kind = 'stop'").selectExpr("id as stop_id", "name", "suburb", "lat", "lon")
    assert spark_rows(stops) == spark_rows(fs.stop_dimension, stops.columns)
    routes = loaded.filter("kind = 'route'").selectExpr("id as route", "name as long_name")
    assert spark_rows(routes) == spark_rows(fs.route_dimension, routes.columns)
    entries = jobs.export_lookups_json(spark, root).filter("kind = 'stop'").first()
    assert isinstance(json.loads(entries.value), list)


def test_catalog_and_missing_days(spark):
    listing = spark.createDataFrame([
        ("processed/rail/RLOC_20260302.json", 1, dt.datetime(2026, 3, 3)),
        ("processed/rail/RLOC_20260302.json.gz", 1, dt.datetime(2026, 3, 3)),
        ("archive/x/RLOC_20260303.json", 1, dt.datetime(2026, 3, 3)),
        ("processed/rail/rloc_20260304.json", 1, dt.datetime(2026, 3, 3)),
        ("processed/rail/RLOC_2026030.json", 1, dt.datetime(2026, 3, 3)),
        ("processed/rail/RLOC_20260230.json", 1, dt.datetime(2026, 3, 3)),
        ("processed/bus/BLOC_20260302.json.gz", 1, dt.datetime(2026, 3, 3)),
    ], "path string, size_bytes bigint, modified_at timestamp_ntz")
    cat = catalog.dataset_catalog(listing)
    got = sorted((r.feed, r.file_date.isoformat(), r.n_files, r.recency) for r in cat.collect())
    assert got == [("BLOC", "2026-03-02", 1, 1), ("RLOC", "2026-03-02", 2, 2), ("RLOC", "2026-03-03", 1, 1)]
    missing = catalog.missing_days(spark, cat, "2026-03-01", "2026-03-03", ("rail",))
    assert sorted(r.day.isoformat() for r in missing.collect()) == ["2026-03-01"]
    assert catalog.missing_days(spark, cat, "2026-03-03", "2026-03-01").count() == 0


def test_slim_export_writes_one_file_per_day(spark, scratch, tmp_path):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20])
    metro_trip(t, [0, 40], day="20250823")
    root = t.write()
    out = str(tmp_path / "slim")
    rows = jobs.slim_rail_export(spark, root, out=out)
    assert rows.count() == 4 and {r.trip_zone for r in rows.collect()} == {"M1"}
    days = sorted(d for d in os.listdir(out) if d.startswith("service_date="))
    assert days == ["service_date=2025-08-22", "service_date=2025-08-23"]
    for d in days:
        files = [f for f in os.listdir(f"{out}/{d}") if f.endswith(".csv")]
        assert len(files) == 1
        with open(f"{out}/{d}/{files[0]}") as f:
            assert f.readline().strip().split("|")[0] == "act_stop_stn"


def test_norm_helper_handles_nested_rows(spark):
    row = spark.createDataFrame([([(1, "a")],)], "x array<struct<a:int,b:string>>").first()
    assert norm(row.x) == ((("a", 1), ("b", "a")),)


def test_trip_json_array_layout_reads_back(spark, scratch, tmp_path):
    t = Tables(spark, scratch)
    metro_trip(t, [0, 20], key="A")
    metro_trip(t, [0, 40], key="B")
    root = t.write()
    trips = FeedSet(spark, root).all_trips
    out = str(tmp_path / "arrays")
    trips_json.write_trips_json(trips, out, layout="array")
    files = [f for f in os.listdir(f"{out}/mode=rail/service_date=2025-08-22") if f.startswith("part-")]
    with open(f"{out}/mode=rail/service_date=2025-08-22/{files[0]}") as f:
        assert len(json.loads(f.read())) == 2
    back = trips_json.read_trips_json(spark, out)
    assert sorted(r.peak_load is None and r.trip_name for r in back.collect()) == ["A", "B"]
