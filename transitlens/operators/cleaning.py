"""Cleaning steps of the raw feeds, each a narrow ``DataFrame`` transform.

The ``*_events`` functions turn one mode's in-force feed rows into the shared
stop-event shape used by trip assembly:

``mode, service_date, trip_key, row_id, seq, stop, event_ts, load,
line_feed, direction, capacity, origin, destination``

(bus adds ``scheduled``, ``actual``, ``depot`` and ``bus_type``).  ``row_id``
increases in file order within a file, so it stands for position in the file.
Filters come before anything else so they reach the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.loads import occupancy_floor
from transitlens.functions.text import clean_ferry_stop, clean_light_rail_stop
from transitlens.functions.times import parse_feed_date, parse_feed_ts
from transitlens.operators.joins import broadcast_if_small
from transitlens.sources.tables import delivery_column, with_file_date


# --- rail -------------------------------------------------------------------

def prefilter_rail_rows(rail: DataFrame, marker: str = presets.ALL_CARD_TYPES) -> DataFrame:
    """Rows whose card type contains the all-card-types marker (case-sensitive).

    The per-card-type breakdown rows are dropped before anything is parsed;
    a feed without any marked row yields no rows.
    """
    return rail.filter(F.col("card_type").contains(marker))


def exclude_regional_lines(rail: DataFrame, regional: DataFrame) -> DataFrame:
    """Drops rows of regional reporting lines; rows without one are kept.

    ``regional`` has one column ``reporting_line``.  An anti join keeps null
    reporting lines because null never matches.
    """
    return rail.join(broadcast_if_small(regional.distinct()), "reporting_line", "left_anti")


def departure_time() -> Column:
    """Actual departure, else actual arrival, else planned departure."""
    return F.coalesce(F.col("act_stn_dprt_time"), F.col("act_stn_arrv_time"), F.col("pln_stn_dprt_time"))


def departure_source() -> Column:
    """Which column :func:`departure_time` used, or null when none is set."""
    return (F.when(F.col("act_stn_dprt_time").isNotNull(), F.lit("departure"))
            .when(F.col("act_stn_arrv_time").isNotNull(), F.lit("arrival"))
            .when(F.col("pln_stn_dprt_time").isNotNull(), F.lit("planned")))


def rail_events(rail_in_force: DataFrame, regional: DataFrame) -> DataFrame:
    """Rail stop events: marked rows, regional lines dropped, null trips dropped."""
    kept = exclude_regional_lines(
        prefilter_rail_rows(rail_in_force).filter(F.col("trip_name").isNotNull()), regional
    )
    return with_file_date(kept, "rail").select(
        F.lit("rail").alias("mode"),
        "service_date",
        F.col("trip_name").alias("trip_key"),
        "row_id",
        F.col("node_seq_order").alias("seq"),
        F.col("act_stop_stn").alias("stop"),
        parse_feed_ts(departure_time()).alias("event_ts"),
        occupancy_floor("occupancy_range").alias("load"),
        F.col("trip_zone").alias("line_feed"),
        F.col("segment_direction").alias("direction"),
        F.coalesce(F.col("seat_capacity"), F.lit(0)).alias("capacity"),
        F.col("orig_stn").alias("origin"),
        F.col("dest_stn").alias("destination"),
        *delivery_column(kept),
    ).filter(F.col("service_date").isNotNull())


# --- light rail and ferry ---------------------------------------------------

def filter_service_date(df: DataFrame, date_col: str, file_date_col: str = "service_date") -> DataFrame:
    """Rows whose own ``yyyy-MM-dd`` date equals the file's date.

    Late trips also appear in the next day's file with their own date; the
    per-row comparison keeps each row once.  Null or unreadable dates drop.
    """
    return df.filter(parse_feed_date(date_col) == F.col(file_date_col))


def light_rail_events(light_rail_in_force: DataFrame) -> DataFrame:
    """Light rail stop events dated their file's day, with cleaned stop names."""
    # The feed has its own service_date text; the file's date goes beside it.
    df = with_file_date(light_rail_in_force, "light_rail", "_file_date")
    df = filter_service_date(df, "service_date", "_file_date").filter(F.col("stop_id_start_time").isNotNull())
    return df.select(
        F.lit("light_rail").alias("mode"),
        F.col("_file_date").alias("service_date"),
        F.col("stop_id_start_time").alias("trip_key"),
        "row_id",
        F.col("stop_seq").alias("seq"),
        clean_light_rail_stop("orig_stn").alias("stop"),
        parse_feed_ts("act_stn_dprt_time").alias("event_ts"),
        occupancy_floor("occupancy_range").alias("load"),
        F.col("route_id").alias("line_feed"),
        "direction",
        F.coalesce(F.col("seat_capacity"), F.lit(0)).alias("capacity"),
        F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("destination"),
        *delivery_column(df),
    )


def ferry_events(ferry_in_force: DataFrame) -> DataFrame:
    """Ferry stop events dated their file's day, with wharf suffixes cut."""
    df = with_file_date(ferry_in_force, "ferry")
    df = filter_service_date(df, "run_date").filter(F.col("run_number").isNotNull())
    return df.select(
        F.lit("ferry").alias("mode"),
        "service_date",
        F.col("run_number").alias("trip_key"),
        "row_id",
        F.col("stop_seq").alias("seq"),
        clean_ferry_stop("location").alias("stop"),
        parse_feed_ts("deprt_actual").alias("event_ts"),
        occupancy_floor("occupancy_range").alias("load"),
        F.col("route_desc").alias("line_feed"),
        "direction",
        F.coalesce(F.col("capacity"), F.lit(0)).alias("capacity"),
        F.lit(None).cast("string").alias("origin"),
        F.lit(None).cast("string").alias("destination"),
        *delivery_column(df),
    )


# --- bus --------------------------------------------------------------------

def resolved_route() -> Column:
    """Route, else route variant, cut before the first ``-``."""
    return F.substring_index(F.coalesce(F.col("route"), F.col("route_variant")), "-", 1)


def resolve_route(bus: DataFrame) -> DataFrame:
    """Replaces ``route`` by the resolved route; rows with neither column drop."""
    return (bus.filter(F.col("route").isNotNull() | F.col("route_variant").isNotNull())
            .withColumn("route", resolved_route()))


def drop_uninformative_rows(bus: DataFrame) -> DataFrame:
    """Drops rows of depot ``UNKNOWN`` reporting ``0-20``; a null keeps the row."""
    dropped = (F.col("depot").eqNullSafe(presets.UNKNOWN_DEPOT)
               & F.col("occupancy_range").eqNullSafe(presets.LOWEST_RANGE))
    return bus.filter(~dropped)


def keep_public_routes(bus: DataFrame, public_routes: DataFrame) -> DataFrame:
    """Rows whose resolved route is exactly (case-sensitively) a public route.

    ``public_routes`` has one column ``route``; it is a fixed-size GTFS
    dimension, checked and broadcast for a semi join.
    """
    return bus.join(broadcast_if_small(public_routes), "route", "left_semi")


def bus_rows(bus_in_force: DataFrame, public_routes: DataFrame) -> DataFrame:
    """In-force bus rows that survive route resolution, the uninformative-row
    drop, the null-trip drop and the public-route filter, with their file date.

    These feed both the trips and the stop dimension.
    """
    df = drop_uninformative_rows(resolve_route(bus_in_force)).filter(F.col("trip_id").isNotNull())
    df = keep_public_routes(df, public_routes)
    return with_file_date(df, "bus").filter(F.col("service_date").isNotNull())


def bus_events(rows: DataFrame) -> DataFrame:
    """Bus stop events from :func:`bus_rows`."""
    return rows.select(
        F.lit("bus").alias("mode"),
        "service_date",
        F.col("trip_id").alias("trip_key"),
        "row_id",
        F.col("transit_stop_sequence").alias("seq"),
        F.col("transit_stop").alias("stop"),
        F.col("schd_arrive_time").alias("scheduled"),
        F.col("actual_arrive_time").alias("actual"),
        occupancy_floor("occupancy_range").alias("load"),
        F.col("route").alias("line"),
        "direction",
        F.col("total_capacity").alias("capacity"),
        "depot",
        F.coalesce(F.col("bus_configuration"), F.lit(presets.UNKNOWN_BUS_TYPE)).alias("bus_type"),
        *delivery_column(rows),
    )


# --- all feeds ---------------------------------------------------------------

def conform_feed(feed: DataFrame, mode: str) -> DataFrame:
    """Renames one raw feed into the shared stop-event columns, values unchanged.

    ``mode, row_id, service_date, trip_key, seq, stop, event_time, line,
    direction, capacity, occupancy_range``; ``service_date`` is the file date.
    """
    df = with_file_date(feed, mode)
    if mode == "rail":
        cols = ["trip_name", "node_seq_order", "act_stop_stn", departure_time(), "trip_zone",
                "segment_direction", "seat_capacity"]
    elif mode == "light_rail":
        cols = ["stop_id_start_time", "stop_seq", "orig_stn", "act_stn_dprt_time", "route_id",
                "direction", "seat_capacity"]
    elif mode == "ferry":
        cols = ["run_number", "stop_seq", "location", "deprt_actual", "route_desc", "direction", "capacity"]
    elif mode == "bus":
        cols = ["trip_id", "transit_stop_sequence", "transit_stop", "actual_arrive_time", "route",
                "direction", "total_capacity"]
    else:
        raise ValueError(f"unknown mode {mode!r}")
    names = ["trip_key", "seq", "stop", "event_time", "line", "direction", "capacity"]
    picked = [(F.col(c) if isinstance(c, str) else c).alias(n) for c, n in zip(cols, names)]
    return df.select(F.lit(mode).alias("mode"), "row_id", "service_date", *picked[:3],
                     picked[3], *picked[4:], "occupancy_range")
