"""Small feed tables built row by row for tests.

The rows are invented for the tests; only their shape follows the real feeds.
Missing fields default to null, so a test names just what it exercises.
"""

from __future__ import annotations

import datetime as dt

RAIL_COLUMNS = """row_id bigint, feed_file string, landed_at timestamp_ntz, card_type string, trip_name string,
trip_zone string, reporting_line string, segment_direction string, node_seq_order int, act_stop_stn string,
orig_stn string, dest_stn string, act_stn_arrv_time string, act_stn_dprt_time string, pln_stn_dprt_time string,
seat_capacity int, occupancy_range string"""

LIGHT_RAIL_COLUMNS = """row_id bigint, feed_file string, landed_at timestamp_ntz, service_date string,
stop_id_start_time string, route_id string, direction string, stop_seq int, orig_stn string,
act_stn_dprt_time string, seat_capacity int, occupancy_range string"""

FERRY_COLUMNS = """row_id bigint, feed_file string, landed_at timestamp_ntz, run_date string, run_number string,
route_desc string, direction string, stop_seq int, location string, deprt_actual string, capacity int,
occupancy_range string"""

BUS_COLUMNS = """row_id bigint, feed_file string, landed_at timestamp_ntz, trip_id string, route string,
route_variant string, direction string, transit_stop_sequence int, schd_arrive_time string,
actual_arrive_time string, transit_stop string, transit_stop_description string, suburb string, latitude string,
longitude string, depot string, bus_configuration string, total_capacity int, occupancy_range string"""

ROUTE_COLUMNS = "route_id string, agency_id string, route_short_name string, route_long_name string, " \
                "route_type int, src_line int"
LINE_COLUMNS = "feed_name string, code string, mode string, kind string"
LISTING_COLUMNS = "path string, size_bytes bigint, modified_at timestamp_ntz"

LANDED = dt.datetime(2026, 3, 5, 6, 0, 0)

LINES = [
    ("Metro North Line", "M1", "rail", "line"),
    ("T1 Shore Line", "T1", "rail", "line"),
    ("Regional South", None, "rail", "regional"),
    ("1001_L2", "L2", "light_rail", "line"),
    ("F1 Harbour", "F1", "ferry", "line"),
    ("F10 Bay", "F10", "ferry", "line"),
]

ROUTES = [
    ("r1", "a", "B1", "Beach Loop", 700, 1),
    ("r2", "a", "333", "Old name", 700, 2),
    ("r3", "a", "333", "New name", 700, 3),
    ("r4", "a", "SW1", "Shuttle", 700, 4),
    ("r5", "a", "S9", "School run", 712, 5),
]


def load_range(load: int | None) -> str | None:
    """Occupancy range label whose floor is ``load``."""
    if load is None:
        return None
    return "0-20" if load == 0 else f"{load + 1}-{load + 20}"


def _cols(ddl: str) -> list[str]:
    return [c.strip().split(" ")[0] for c in ddl.replace("\n", " ").split(",")]


def rows(ddl: str, dicts: list[dict]) -> list[tuple]:
    cols = _cols(ddl)
    unknown = {k for d in dicts for k in d} - set(cols)
    assert not unknown, unknown
    return [tuple(d.get(c) for c in cols) for d in dicts]


class Tables:
    """Writes feed tables of one test into a folder."""

    def __init__(self, spark, folder: str):
        self.spark = spark
        self.folder = folder
        self.data = {"rail_feed": [], "light_rail_feed": [], "ferry_feed": [], "bus_feed": []}
        self._next = 1

    def add(self, table: str, **row) -> None:
        row.setdefault("row_id", self._next)
        row.setdefault("landed_at", LANDED)
        self._next = max(self._next, row["row_id"]) + 1
        self.data[table].append(row)

    def write(self, lines=LINES, routes=ROUTES, listing=()) -> str:
        ddl = {"rail_feed": RAIL_COLUMNS, "light_rail_feed": LIGHT_RAIL_COLUMNS, "ferry_feed": FERRY_COLUMNS,
               "bus_feed": BUS_COLUMNS}
        for name, d in ddl.items():
            self.spark.createDataFrame(rows(d, self.data[name]), d).write.parquet(f"{self.folder}/{name}.parquet")
        self.spark.createDataFrame(list(routes), ROUTE_COLUMNS).write.parquet(f"{self.folder}/gtfs_routes.parquet")
        self.spark.createDataFrame(list(lines), LINE_COLUMNS).write.parquet(f"{self.folder}/line_names.parquet")
        self.spark.createDataFrame(list(listing), LISTING_COLUMNS).write.parquet(
            f"{self.folder}/file_listing.parquet")
        return self.folder


def metro_trip(t: Tables, loads, day="20250822", key="0136-001-101-002:1000", line="Metro North Line",
               start=dt.datetime(2025, 8, 22, 4, 8, 2), capacity=378, breakdown=True, **extra) -> None:
    """A rail trip with one all-card-types row per stop, and optionally a
    per-card-type row that must be dropped."""
    for i, load in enumerate(loads, start=1):
        ts = (start + dt.timedelta(minutes=2 * (i - 1))).strftime("%Y-%m-%d %H:%M:%S")
        base = dict(feed_file=f"RLOC_{day}.txt", trip_name=key, trip_zone=line, segment_direction="Up",
                    node_seq_order=i, act_stop_stn=f"S{i:02d}", orig_stn="S01", dest_stn=f"S{len(loads):02d}",
                    act_stn_dprt_time=ts, seat_capacity=capacity, occupancy_range=load_range(load))
        base.update(extra)
        t.add("rail_feed", card_type="All card types", **base)
        if breakdown:
            t.add("rail_feed", **{**base, "card_type": "Adult", "occupancy_range": "0-20"})


def bus_trip(t: Tables, loads, day="20250822", trip="237403097", route="B1", capacity=100,
             start="07:43:00", stops=None, **extra) -> None:
    """A bus trip with one row per stop sequence."""
    h, m, s = (int(x) for x in start.split(":"))
    for i, load in enumerate(loads, start=1):
        clock = f"{h + (m + i - 1) // 60:02d}:{(m + i - 1) % 60:02d}:{s:02d}"
        stop = stops[i - 1] if stops else f"{2000000 + i}"
        row = dict(feed_file=f"BLOC_{day}.txt", trip_id=trip, route=route, direction="Inbound",
                   transit_stop_sequence=i, schd_arrive_time=clock, actual_arrive_time=clock,
                   transit_stop=stop, transit_stop_description=f"Stand {i} - Road {i}, Town",
                   suburb="BRIGHTON-LE-SANDS", latitude="-33.1", longitude="151.2", depot="North",
                   bus_configuration="Rigid", total_capacity=capacity, occupancy_range=load_range(load))
        row.update(extra)
        t.add("bus_feed", **row)
