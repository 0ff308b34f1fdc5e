"""Column expressions on small rows built here, odd values included."""

import datetime as dt

from pyspark.sql import functions as F

from transitlens.functions import loads as L
from transitlens.functions import text as T
from transitlens.functions import times as TM


def one_col(spark, values, ddl):
    return spark.createDataFrame([(v,) for v in values], ddl)


def test_occupancy_floor(spark):
    df = one_col(spark, ["0-20", "1-20", "21-40", None, "n/a", "-20", "1141-1160", "7", "x-1"], "r string")
    got = [r[0] for r in df.select(L.occupancy_floor("r")).collect()]
    assert got == [0, 0, 20, None, None, None, 1140, 6, None]


def test_load_band_edges(spark):
    rows = [(0, 100), (25, 100), (50, 100), (75, 100), (76, 100), (0, 0), (5, 0), (-5, 0), (None, 10),
            (10, None), (-10, 100), (120, 100)]
    df = spark.createDataFrame(rows, "l int, c int")
    got = [r[0] for r in df.select(L.load_band("l", "c")).collect()]
    assert got == ["grey", "green", "darkorange", "red", "maroon", "maroon", "maroon", "green", None, None,
                   "green", "maroon"]


def test_delta_band_edges(spark):
    rows = [(0, 100), (20, 378 * 2), (-20, 756), (40, 100), (-120, 100), (-50, 100), (0, 0), (-1, 0), (None, 5)]
    df = spark.createDataFrame(rows, "d int, c int")
    got = [r[0] for r in df.select(L.delta_band("d", "c")).collect()]
    assert got == ["darkorange", "red", "darkorange", "maroon", "green", "grey", "maroon", "green", None]


def test_delta_band_positive_step(spark):
    # +20 on a 100-seat bus is 0.7 of capacity after centring: red.
    df = spark.createDataFrame([(20, 100)], "d int, c int")
    assert df.select(L.delta_band("d", "c")).first()[0] == "red"


def test_load_percent(spark):
    rows = [(120, 100), (0, 0), (0, None), (5, 0), (None, 10), (1, 3), (50, None)]
    df = spark.createDataFrame(rows, "l int, c int")
    assert [r[0] for r in df.select(L.load_percent("l", "c")).collect()] == [120, 0, 0, None, None, 33, None]


def test_effective_capacity(spark):
    df = spark.createDataFrame([("M1", 378), ("L2", 100), ("T1", 100), (None, 7), ("L3", None)], "l string, c int")
    assert [r[0] for r in df.select(L.effective_capacity("l", "c")).collect()] == [756, 200, 100, 7, None]


def test_title_case(spark):
    df = one_col(spark, ["BRIGHTON-LE-SANDS", "O'CONNELL", "ST KILDA", None, "  TWO  SPACES", "A1B C_D"], "s string")
    got = [r[0] for r in df.select(T.title_case("s")).collect()]
    assert got == ["Brighton-Le-Sands", "O'Connell", "St Kilda", None, "  Two  Spaces", "A1b C_d"]


def test_stop_name_from_description(spark):
    df = one_col(spark, ["1 - Main St - East, Town", "Main St, A - B", None, "Stand A - Park Rd", " - x,y"],
                 "d string")
    got = [r[0] for r in df.select(T.stop_name_from_description("d")).collect()]
    assert got == ["Main St - East", None, None, "Park Rd", "x"]


def test_clean_stop_names(spark):
    df = spark.createDataFrame([("ferry", "Manly Wharf 1"), ("ferry", "Quay Wharf 3"), ("ferry", "Quay"),
                                ("light_rail", "Central Light Rail"), ("light_rail", "A Light Rail B Light Rail"),
                                ("rail", "Central Light Rail")], "m string, n string")
    got = [r[0] for r in df.select(T.clean_stop_name("m", "n")).collect()]
    assert got == ["Manly", "Quay", "Quay", "Central", "A B", "Central Light Rail"]


def test_shorten_trip_name(spark):
    rows = [("0136-001-101-002:1000", "M1"), ("0136-001-101-002:2000", "M1"), ("AB-12-x.y.7", "F1"),
            ("AB-12-x.y.7", "F10"), ("AB-12-x.y.7", "MFF"), ("0136-001-101-002:1000", "T1")]
    df = spark.createDataFrame(rows, "k string, l string")
    got = [r[0] for r in df.select(T.shorten_trip_name("k", "l")).collect()]
    assert got == ["101-002", "0136-001-101-002:2000", "AB-7", "AB-12-x.y.7", "AB-12-x.y.7",
                   "0136-001-101-002:1000"]


def test_direction_and_labels(spark):
    df = one_col(spark, ["Up", "Inbound", "Down", "Outbound", "INBOUND", None], "d string")
    got = [r[0] for r in df.select(T.direction_label("d")).collect()]
    assert got == ["Towards City", "Towards City", "Away from City", "Away from City", "INBOUND", None]
    df = one_col(spark, [0, 20, None, -20], "x int")
    assert [r[0] for r in df.select(T.load_label("x")).collect()] == ["0-20", "20", None, "-20"]
    assert [r[0] for r in df.select(T.delta_label("x")).collect()] == ["0", "+20", None, "-20"]


def test_service_timestamp(spark):
    d = dt.date(2025, 8, 19)
    rows = [(d, "25:10:00"), (d, "07:43:00"), (d, "48:00:00"), (d, "7:43:00"), (d, None), (d, "12:60:00"),
            (d, "47:59:59")]
    df = spark.createDataFrame(rows, "d date, c string")
    got = [r[0] for r in df.select(TM.service_timestamp("d", "c")).collect()]
    assert got == [dt.datetime(2025, 8, 20, 1, 10), dt.datetime(2025, 8, 19, 7, 43), None, None, None, None,
                   dt.datetime(2025, 8, 20, 23, 59, 59)]


def test_parse_feed_ts(spark):
    df = one_col(spark, ["2026-03-02 04:08:02", "2026-02-30 10:00:00", "2026-03-02", "NaN", None,
                         "2026-03-02T04:08:02"], "t string")
    got = [r[0] for r in df.select(TM.parse_feed_ts("t")).collect()]
    assert got == [dt.datetime(2026, 3, 2, 4, 8, 2), None, None, None, None, None]


def test_file_date(spark):
    df = one_col(spark, ["RLOC_20260302.txt", "RLOC_20260230.txt", "rloc_20260302.txt", "RLOC_2026030.txt",
                         "BLOC_20260302.txt", None], "f string")
    got = [r[0] for r in df.select(TM.file_date("f", "RLOC")).collect()]
    assert got == [dt.date(2026, 3, 2), None, None, None, None, None]


def test_date_labels(spark):
    df = spark.createDataFrame([(dt.date(2025, 8, 22), dt.datetime(2025, 8, 22, 0, 5))], "d date, t timestamp_ntz")
    r = df.select(TM.date_label("d"), TM.hhmm("t"), F.date_format("d", "yyyyMMdd")).first()
    assert tuple(r) == ("Fri 22 Aug 2025", "00:05", "20250822")
