"""Trip assembly: stop events to one nested record per trip and service day.

Every trip-level result comes out of a single ``groupBy`` on the trip key
``(mode, service_date, trip_key)``: the ordered stop array, first-row
attributes (``min_by``), start time and peak load are all partial aggregates,
so each map task combines its rows before the one shuffle.  Per-stop views
later work on the nested array with higher-order functions and need no
further shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.text import shorten_trip_name
from transitlens.functions.times import parse_feed_ts, service_timestamp
from transitlens.functions.loads import occupancy_floor
from transitlens.operators.joins import broadcast_if_small
from transitlens.sources.tables import delivery_column

TRIP_KEY = ["mode", "service_date", "trip_key"]

TRIP_SCHEMA = (
    "mode string, service_date date, trip_key string, trip_name string, line string, origin string, "
    "destination string, start_time string, start_ts timestamp_ntz, capacity int, direction string, "
    "depot string, bus_type string, peak_load int, stops array<struct<seq:int, stop:string, "
    "event_ts:timestamp_ntz, scheduled:string, actual:string, load:int>>"
)

RAIL_FAMILY_TRIP_SCHEMA = (
    "mode string, service_date date, trip_key string, trip_name string, line string, origin string, "
    "destination string, start_ts timestamp_ntz, capacity int, direction string, peak_load int, "
    "stops array<struct<seq:int, stop:string, event_ts:timestamp_ntz, load:int>>"
)

BUS_TRIP_SCHEMA = (
    "mode string, service_date date, trip_key string, trip_name string, line string, start_time string, "
    "start_ts timestamp_ntz, capacity int, direction string, depot string, bus_type string, peak_load int, "
    "stops array<struct<seq:int, stop:string, scheduled:string, actual:string, load:int>>"
)

TRIP_COLUMNS = [
    "mode", "service_date", "trip_key", "trip_name", "line", "origin", "destination",
    "start_time", "start_ts", "capacity", "direction", "depot", "bus_type", "peak_load", "stops",
]


def seq_order(seq: str = "seq", row_id: str = "row_id") -> Column:
    """Sort key ``(seq, row_id)`` with null sequence numbers last."""
    return F.struct(F.col(seq).isNull().alias("seq_null"), F.col(seq).alias("seq"), F.col(row_id).alias("row_id"))


def _file_order(row_id: str = "row_id") -> Column:
    return F.struct(F.lit(False).alias("seq_null"), F.lit(None).cast("int").alias("seq"),
                    F.col(row_id).alias("row_id"))


def map_line_codes(df: DataFrame, codes: DataFrame, feed_col: str = "line_feed",
                   out_col: str = "line", by_mode: bool = True) -> DataFrame:
    """Maps long line names to short codes; unknown names pass through.

    ``codes`` is ``(mode, feed_name, code)`` from the fixed-size line lookup,
    checked and broadcast.  With ``by_mode`` a name maps only to its own
    mode's code.
    """
    keys = ["mode", "feed_name"] if by_mode else ["feed_name"]
    lookup = codes.select(*keys, F.col("code").alias("_code")).dropDuplicates(keys)
    cond = [df[feed_col] == lookup["feed_name"]]
    if by_mode:
        cond.append(df["mode"] == lookup["mode"])
    joined = df.join(broadcast_if_small(lookup), cond, "left")
    return joined.select(
        *[df[c] for c in df.columns if c != out_col],
        F.coalesce(lookup["_code"], df[feed_col]).alias(out_col),
    )


def assemble_rail_family(events: DataFrame, codes: DataFrame) -> DataFrame:
    """Rail, light rail and ferry stop events to trips.

    Rail takes line, origin, destination, direction and capacity from the
    trip's first row in file order; light rail and ferry take line, direction
    and capacity from the first row by ``(seq, row_id)`` and derive origin and
    destination from the first and last non-null stop.  All stop rows are
    kept, repeated lines included, ordered by ``(seq, row_id)``.
    """
    keys = [*TRIP_KEY, *delivery_column(events)]
    order = seq_order()
    attr_order = F.when(F.col("mode") == "rail", _file_order()).otherwise(order)
    named_order = F.when(F.col("stop").isNotNull(), order)
    trips = events.groupBy(*keys).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("seq").isNull().alias("seq_null"), "seq", "row_id", "stop", "event_ts", "load",
        ))).alias("_elems"),
        F.min_by(F.struct("line_feed", "direction", "capacity", "origin", "destination"),
                 attr_order).alias("_first"),
        F.min_by("stop", named_order).alias("_first_stop"),
        F.max_by("stop", named_order).alias("_last_stop"),
        F.min("event_ts").alias("start_ts"),
        F.max(F.coalesce(F.col("load"), F.lit(0))).alias("peak_load"),
    )
    is_rail = F.col("mode") == "rail"
    trips = trips.select(
        *keys,
        F.col("_first.line_feed").alias("line_feed"),
        F.when(is_rail, F.col("_first.origin")).otherwise(F.col("_first_stop")).alias("origin"),
        F.when(is_rail, F.col("_first.destination")).otherwise(F.col("_last_stop")).alias("destination"),
        "start_ts",
        F.col("_first.capacity").cast("int").alias("capacity"),
        F.col("_first.direction").alias("direction"),
        F.col("peak_load").cast("int").alias("peak_load"),
        F.transform("_elems", lambda e: F.struct(
            e["seq"].alias("seq"), e["stop"].alias("stop"), e["event_ts"].alias("event_ts"),
            e["load"].alias("load"),
        )).alias("stops"),
    )
    trips = map_line_codes(trips, codes)
    # Each mode has its own rule; an unmapped line may be named like one of another mode.
    shortened = ((F.col("mode") == "rail") & (F.col("line") == "M1")) | ((F.col("mode") == "ferry") & (F.col("line") != "M1"))
    trip_name = F.when(shortened, shorten_trip_name("trip_key", "line")).otherwise(F.col("trip_key"))
    return trips.select(
        *keys, trip_name.alias("trip_name"), "line", "origin", "destination", "start_ts",
        "capacity", "direction", "peak_load", "stops",
    )


def assemble_bus(events: DataFrame) -> DataFrame:
    """Bus stop events to trips.

    Within a trip one row per sequence number stays: the least scheduled
    time (nulls last), then the least ``row_id``.  The choice is made inside
    the sorted stop array, so it shares the trip shuffle.  Line, capacity,
    direction, depot and bus type are each the first non-null value by
    sequence among the kept rows; the start is the least actual clock.
    """
    keys = [*TRIP_KEY, *delivery_column(events)]
    elems = F.array_sort(F.collect_list(F.struct(
        F.col("seq").isNull().alias("seq_null"), "seq",
        F.col("scheduled").isNull().alias("sched_null"), "scheduled", "row_id",
        "stop", "actual", "load", "line", "capacity", "direction", "depot", "bus_type",
    )))
    trips = events.groupBy(*keys).agg(elems.alias("_elems"))
    kept = F.filter(
        "_elems",
        lambda e, i: (i == 0) | ~F.get(F.col("_elems"), i - 1)["seq"].eqNullSafe(e["seq"]),
    )
    trips = trips.select(*keys, kept.alias("_kept"))

    def first_non_null(field: str) -> Column:
        return F.get(F.filter("_kept", lambda e: e[field].isNotNull()), 0)[field]

    start_time = F.array_min(F.transform("_kept", lambda e: e["actual"]))
    return trips.select(
        *keys,
        F.col("trip_key").alias("trip_name"),
        first_non_null("line").alias("line"),
        start_time.alias("start_time"),
        service_timestamp("service_date", start_time).alias("start_ts"),
        first_non_null("capacity").cast("int").alias("capacity"),
        first_non_null("direction").alias("direction"),
        first_non_null("depot").alias("depot"),
        first_non_null("bus_type").alias("bus_type"),
        F.array_max(F.transform("_kept", lambda e: F.coalesce(e["load"], F.lit(0)))).cast("int").alias("peak_load"),
        F.transform("_kept", lambda e: F.struct(
            e["seq"].alias("seq"), e["stop"].alias("stop"), e["scheduled"].alias("scheduled"),
            e["actual"].alias("actual"), e["load"].alias("load"),
        )).alias("stops"),
    )


def unify_trips(rail_family: DataFrame | None = None, bus: DataFrame | None = None) -> DataFrame:
    """Aligns rail-family and bus trips by name into the shared trip table.

    Columns a mode lacks are null; rail-family stops get null clocks and bus
    stops a null ``event_ts``.
    """
    parts = []
    if rail_family is not None:
        parts.append(rail_family.select(
            *TRIP_KEY, *delivery_column(rail_family), "trip_name", "line", "origin", "destination",
            F.lit(None).cast("string").alias("start_time"), "start_ts", "capacity", "direction",
            F.lit(None).cast("string").alias("depot"), F.lit(None).cast("string").alias("bus_type"),
            "peak_load",
            F.transform("stops", lambda s: F.struct(
                s["seq"].alias("seq"), s["stop"].alias("stop"), s["event_ts"].alias("event_ts"),
                F.lit(None).cast("string").alias("scheduled"), F.lit(None).cast("string").alias("actual"),
                s["load"].alias("load"),
            )).alias("stops"),
        ))
    if bus is not None:
        parts.append(bus.select(
            *TRIP_KEY, *delivery_column(bus), "trip_name", "line",
            F.lit(None).cast("string").alias("origin"), F.lit(None).cast("string").alias("destination"),
            "start_time", "start_ts", "capacity", "direction", "depot", "bus_type", "peak_load",
            F.transform("stops", lambda s: F.struct(
                s["seq"].alias("seq"), s["stop"].alias("stop"),
                F.lit(None).cast("timestamp_ntz").alias("event_ts"),
                s["scheduled"].alias("scheduled"), s["actual"].alias("actual"), s["load"].alias("load"),
            )).alias("stops"),
        ))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- generic steps on conformed raw events -----------------------------------

def nest_stops(conformed: DataFrame) -> DataFrame:
    """One row per trip with its raw stop rows ordered by ``(seq, row_id)``,
    null sequence last.  Rows with a null trip id are dropped."""
    trips = conformed.filter(F.col("trip_key").isNotNull()).groupBy(*TRIP_KEY).agg(
        F.array_sort(F.collect_list(F.struct(
            F.col("seq").isNull().alias("seq_null"), "seq", "row_id", "stop", "event_time",
        ))).alias("_elems"))
    return trips.select(
        *TRIP_KEY,
        F.size("_elems").alias("n_stops"),
        F.transform("_elems", lambda e: F.struct(
            e["seq"].alias("seq"), e["stop"].alias("stop"), e["event_time"].alias("event_time"),
            e["row_id"].alias("row_id"),
        )).alias("stops"),
    )


def trip_attributes(conformed: DataFrame) -> DataFrame:
    """Line, direction and capacity of every trip.

    Rail: the row with the least ``row_id`` (file order), nulls included.
    Light rail and ferry: the first row by ``(seq, row_id)``, nulls included.
    Bus: each column's first non-null value by ``(seq, row_id)``.
    """
    order = seq_order()
    first_order = F.when(F.col("mode") == "rail", _file_order()).otherwise(order)
    df = conformed.filter(F.col("trip_key").isNotNull())
    trips = df.groupBy(*TRIP_KEY).agg(
        F.min_by(F.struct("line", "direction", "capacity"), first_order).alias("_first"),
        *[F.min_by(c, F.when(F.col(c).isNotNull(), order)).alias(f"_nn_{c}")
          for c in ("line", "direction", "capacity")],
    )
    is_bus = F.col("mode") == "bus"
    return trips.select(
        *TRIP_KEY,
        *[F.when(is_bus, F.col(f"_nn_{c}")).otherwise(F.col(f"_first.{c}")).alias(c)
          for c in ("line", "direction", "capacity")],
    )


def trip_start_time(conformed: DataFrame) -> DataFrame:
    """Earliest time of every trip, which need not be the first stop's.

    Rail family: the least parsed timestamp.  Bus: the least clock text
    (``00:10:00`` precedes ``23:50:00``) placed on the service date, hours of
    24 and more rolling into the next day.
    """
    df = conformed.filter(F.col("trip_key").isNotNull())
    is_bus = F.col("mode") == "bus"
    trips = df.groupBy(*TRIP_KEY).agg(
        F.min(F.when(~is_bus, parse_feed_ts("event_time"))).alias("_ts"),
        F.min(F.when(is_bus, F.col("event_time"))).alias("_clock"),
    )
    return trips.select(
        *TRIP_KEY,
        F.when(is_bus, F.col("_clock"))
        .otherwise(F.date_format("_ts", presets.FEED_TS_FORMAT)).alias("start_text"),
        F.when(is_bus, service_timestamp("service_date", "_clock")).otherwise(F.col("_ts")).alias("start_ts"),
    )


def peak_load(conformed: DataFrame) -> DataFrame:
    """Greatest load of every trip, null loads read as 0, so never null."""
    df = conformed.filter(F.col("trip_key").isNotNull())
    return df.groupBy(*TRIP_KEY).agg(
        F.max(F.coalesce(occupancy_floor("occupancy_range"), F.lit(0))).cast("int").alias("peak_load"))
