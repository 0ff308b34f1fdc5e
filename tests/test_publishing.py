"""Daily stop summaries, viewer files and runs of reporting vehicles."""

import datetime as dt
import gzip
import json
import math
import os
from collections import defaultdict

from tests.builders import LANDED, Tables, bus_trip, metro_trip
from tests.conftest import data_dir
from transitlens.operators.elements import elements
from transitlens.plans import jobs, viewer
from transitlens.plans.feeds import FeedSet
from transitlens.streaming import reports


def test_rolling_load_equals_counting_all_trips(spark):
    root = data_dir("sf0.01")
    trips = FeedSet(spark, root).all_trips
    last = defaultdict(lambda: dt.date.min)
    for r in trips.select("mode", "service_date").distinct().collect():
        last[r.mode] = max(last[r.mode], r.service_date)
    want = defaultdict(lambda: (set(), []))
    for r in elements(trips).where("stop IS NOT NULL").select("mode", "stop", "service_date", "trip_key", "load").collect():
        for day in (r.service_date + dt.timedelta(days=i) for i in range(7)):
            if day <= last[r.mode]:
                keys, loads = want[r.mode, r.stop, day]
                keys.add(r.trip_key)
                loads += [] if r.load is None else [r.load]
    got = {(r.mode, r.stop, r.last_day): r for r in jobs.rolling_stop_load(spark, root).collect()}
    assert got.keys() == want.keys()
    for key, (keys, loads) in want.items():
        loads.sort()
        at = [loads[math.ceil(len(loads) * p / 100) - 1] if loads else None for p in (50, 90)]
        assert (got[key].n, got[key].p50, got[key].p90) == (len(loads), *at)
    assert sum(abs(got[k].trips - len(keys)) <= 0.05 * len(keys) for k, (keys, _) in want.items()) >= 0.95 * len(want)


def published_trips(out: str) -> dict[str, list]:
    with open(os.path.join(out, viewer.DIRECTORY)) as file:
        directory = json.load(file)
    trips = {}
    for folder, names in directory.items():
        for name in names:
            path = os.path.join(out, folder, name)
            with gzip.open(path, "rt") if name.endswith(".gz") else open(path) as file:
                trips[name] = json.load(file)
    return trips


def test_viewer_rerun_replaces_its_days_only(spark, tmp_path):
    out = str(tmp_path / "viewer")
    first, later = Tables(spark, str(tmp_path / "a")), Tables(spark, str(tmp_path / "b"))
    for day in ("20250822", "20250823", "20250824"):
        for trip in ("b", "a", "C"):
            bus_trip(first, [20, 40], day=day, trip=trip)
    metro_trip(first, [0, 20])
    counts = jobs.publish_viewer_files(spark, first.write(), out=out)
    assert {(r.file_name, r.mode, r.service_date.day, r.trips, r.calls) for r in counts.collect()} == {
        ("RLOC_20250822.json", "rail", 22, 1, 2), *((f"BLOC_202508{d}.json.gz", "bus", d, 3, 6) for d in (22, 23, 24))}
    before = published_trips(out)
    assert [t["TRIP_ID"] for t in before["BLOC_20250822.json.gz"]] == ["C", "a", "b"]
    with open(os.path.join(out, "busroutes.json")) as file:
        assert json.load(file)["333"] == "New name"

    bus_trip(later, [60], day="20250823", trip="new")
    bus_trip(later, [60], day="20250824", route="S9")
    jobs.publish_viewer_files(spark, later.write(), "2025-08-23", "2025-08-24", out)
    after = published_trips(out)
    assert after.keys() == before.keys() - {"BLOC_20250824.json.gz"}
    assert [t["TRIP_ID"] for t in after["BLOC_20250823.json.gz"]] == ["new"]
    assert all(after[n] == before[n] for n in ("RLOC_20250822.json", "BLOC_20250822.json.gz"))


def report(trip: str, minutes: float, stop: str | None = "S", load: int | None = 20, pos: int = 0):
    return ("rail", LANDED.date(), trip, LANDED + dt.timedelta(minutes=minutes), pos, stop, load)


def test_runs_are_published_once_after_they_end(spark, tmp_path):
    landing, out, checkpoint = (str(tmp_path / n) for n in ("landing", "out", "checkpoint"))

    def land(*rows) -> set:
        if rows:
            spark.createDataFrame(list(rows), reports.REPORT_SCHEMA).coalesce(1).write.mode("append").parquet(landing)
        else:
            reports.end_reports(spark, landing)
        reports.follow_reports(spark, landing, out, checkpoint)
        runs = reports.ended_runs(spark, out).collect()
        found = {(r.trip_key, (r.started_at - LANDED).seconds / 60, (r.ended_at - LANDED).seconds / 60, r.reports, r.last_stop,
                  r.peak_load) for r in runs}
        assert len(found) == len(runs)
        return found

    assert land(report("a", 0), report("a", 20), report("b", 20, load=None)) == set()
    # The report of minute 12 comes late and the one of minute 20 again; 30 minutes of silence end a run, a second less does not.
    second = 1 / 60
    assert land(report("a", 12, load=80), report("a", 20), report("a", 50, stop=None), report("b", 50 - second, load=None)) == set()
    first = {("a", 0, 20, 4, "S", 80)}
    assert land(report("c", 70), report("c", 70, "T", pos=1)) == first
    assert land() == first | {("a", 50, 50, 1, None, 20), ("b", 20, 50 - second, 2, "S", 0), ("c", 70, 70, 2, "T", 20)}


def test_published_files_are_read_once(spark, tmp_path):
    out = str(tmp_path / "viewer")
    tables = Tables(spark, str(tmp_path / "t"))
    for trip in range(300):
        metro_trip(tables, [20] * 20, key=f"made-up.{trip}", breakdown=False)
    viewer.publish(spark, tables.write(), out)

    def bytes_read() -> int:
        return sum(s.getBytesRead() for s in spark.sparkContext._jvm.org.apache.hadoop.fs.FileSystem.getAllStatistics())

    before = bytes_read()
    assert [(r.trips, r.calls) for r in viewer.published_files(spark, out).collect()] == [(300, 6000)]
    size = sum(os.path.getsize(os.path.join(folder, name)) for folder, _, names in os.walk(out) for name in names)
    assert bytes_read() - before < 3 * size
