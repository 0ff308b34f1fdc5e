"""Boards, indexes and lookups over trips.

Inputs are trip tables in the shared shape (``trips.unify_trips``).  Per-stop
rows come from the nested stop arrays; the only shuffles are the ones a view
needs by its nature (grouping by stop or route, ranking within a route).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens.functions import loads as L
from transitlens.functions import text as T
from transitlens.functions import times as TM
from transitlens.operators.elements import elements, rail_empty_flag, stop_visits, with_loads
from transitlens.operators.joins import broadcast_if_small
from transitlens.operators.trips import TRIP_KEY

def _stop_lookup(stops: DataFrame, cols) -> DataFrame:
    """A projection of the stop dimension, broadcast when of checked size."""
    return broadcast_if_small(stops.select("stop_id", *cols))


# --- rail family ----------------------------------------------------------------

def station_board(trips: DataFrame, station: str | None = None) -> DataFrame:
    """Every rail-family service calling at each station.

    One row per stop element (a loop calling twice gives two rows).  ``at``
    is the time of the trip's first call at that station, ``visit_ts`` this
    call's own time; the band compares the whole trip's peak load with the
    effective capacity.  The window is clustered by the trip key, which the
    trips already are, so it sorts but does not shuffle again.
    """
    el = elements(trips, trip_cols=["trip_name", "line", "direction", "origin", "destination",
                                    "peak_load", "capacity"])
    if station is not None:
        el = el.filter(F.col("stop") == station)
    w = Window.partitionBy(*TRIP_KEY, "stop").orderBy("pos")
    eff = L.effective_capacity("line", "capacity")
    return el.select(
        *TRIP_KEY,
        F.col("pos").cast("int").alias("pos"),
        F.col("stop").alias("station"),
        "trip_name", "line",
        T.direction_label("direction").alias("direction_label"),
        "origin", "destination",
        F.first("event_ts").over(w).alias("at"),
        F.col("event_ts").alias("visit_ts"),
        "peak_load",
        eff.alias("effective_capacity"),
        L.load_band("peak_load", eff).alias("band"),
    )


def trip_profile(trips: DataFrame, trip_key: str | None = None) -> DataFrame:
    """Stop-by-stop load of rail-family trips: arrival load, change to the
    next stop, departure load, both bands and the empty-trip flag."""
    if trip_key is not None:
        trips = trips.filter(F.col("trip_key") == trip_key)
    trips = with_loads(trips).withColumn("_empty", rail_empty_flag()).drop("_loads")
    el = elements(trips, trip_cols=["line", "capacity", "_empty"])
    eff = L.effective_capacity("line", "capacity")
    delta = (F.col("next_load") - F.col("load0")).cast("int")
    return el.select(
        *TRIP_KEY, F.col("pos").cast("int").alias("pos"), "seq", "stop", "event_ts",
        TM.hhmm("event_ts").alias("time_label"),
        F.col("load0").cast("int").alias("load"),
        delta.alias("delta"),
        F.col("next_load").cast("int").alias("departure_load"),
        L.load_band("load0", eff).alias("band"),
        L.delta_band(delta, eff).alias("delta_band"),
        F.col("_empty").alias("empty_trip"),
    )


# --- bus ------------------------------------------------------------------------

def attach_stop_names(bus_trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every bus stop element with its stop name; unknown stops keep a null."""
    el = elements(bus_trips, keys=["service_date", "trip_key"])
    lookup = _stop_lookup(stops, ["name"])
    return el.join(lookup, el["stop"] == lookup["stop_id"], "left").select(
        "service_date", "trip_key", F.col("pos").cast("int").alias("pos"), "stop",
        F.col("name").alias("stop_name"))


def bus_trip_profile(bus_trips: DataFrame, stops: DataFrame, trip_key: str | None = None) -> DataFrame:
    """Bus trips stop by stop: name, actual time, load, change and bands."""
    if trip_key is not None:
        bus_trips = bus_trips.filter(F.col("trip_key") == trip_key)
    el = elements(bus_trips, trip_cols=["capacity"], keys=["service_date", "trip_key"])
    lookup = _stop_lookup(stops, ["name"])
    el = el.join(lookup, el["stop"] == lookup["stop_id"], "left")
    delta = (F.col("next_load") - F.col("load0")).cast("int")
    time_label = TM.clock_label("actual")
    return el.select(
        "service_date", "trip_key", F.col("pos").cast("int").alias("pos"), "seq", "stop",
        F.col("name").alias("stop_name"), "actual",
        time_label.alias("time_label"),
        F.concat(F.coalesce(F.col("name"), F.col("stop")), F.lit(" - "), time_label).alias("label"),
        F.col("load0").cast("int").alias("load"), delta.alias("delta"),
        L.load_band("load0", "capacity").alias("band"),
        L.delta_band(delta, "capacity").alias("delta_band"),
    )


def with_endpoint_suburbs(trips: DataFrame, stops: DataFrame, origin: str = "origin_suburb",
                          destination: str = "destination_suburb") -> DataFrame:
    """Adds ``first_stop``, ``last_stop`` and the title-cased suburbs of those
    stops; null when a stop is unknown or its suburb null.  The stop lookup
    is broadcast when of checked size, so the trips are not shuffled."""
    lookup = _stop_lookup(stops, ["suburb"])
    first = lookup.select(F.col("stop_id").alias("_f"), T.title_case("suburb").alias(origin))
    last = lookup.select(F.col("stop_id").alias("_l"), T.title_case("suburb").alias(destination))
    t = (trips.withColumn("first_stop", F.try_element_at("stops", F.lit(1))["stop"])
         .withColumn("last_stop", F.try_element_at("stops", F.lit(-1))["stop"]))
    t = t.join(first, t["first_stop"] == first["_f"], "left").join(last, t["last_stop"] == last["_l"], "left")
    return t.drop("_f", "_l")


def endpoint_suburbs(bus_trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Title-cased suburbs of each bus trip's first and last stop."""
    t = with_endpoint_suburbs(bus_trips.drop("origin", "destination"), stops, "origin", "destination")
    return t.select("service_date", "trip_key", "first_stop", "last_stop", "origin", "destination")


def route_board(bus_trips: DataFrame, stops: DataFrame, route: str | None = None) -> DataFrame:
    """Bus services on each route with end suburbs, start, peak percentage and band."""
    if route is not None:
        bus_trips = bus_trips.filter(F.upper("line") == route.upper())
    t = with_endpoint_suburbs(bus_trips, stops)
    return t.select(
        "service_date", "trip_key", "line",
        T.direction_label("direction").alias("direction_label"),
        "origin_suburb", "destination_suburb",
        "start_time", "start_ts", "peak_load", "capacity",
        L.load_percent("peak_load", "capacity").alias("peak_percent"),
        L.load_band("peak_load", "capacity").alias("band"),
    )


def route_labels(bus_trips: DataFrame, routes: DataFrame) -> DataFrame:
    """``<route> - <long name>`` for every route with trips (just the route
    when its long name is unknown)."""
    lines = bus_trips.select(F.col("line").alias("route")).filter(F.col("route").isNotNull()).distinct()
    labelled = lines.join(broadcast_if_small(routes), "route", "left")
    return labelled.select(
        "route", "long_name",
        F.when(F.col("long_name").isNull(), F.col("route"))
        .otherwise(F.concat(F.col("route"), F.lit(" - "), F.col("long_name"))).alias("label"))


def search_routes(labels: DataFrame, query: str) -> DataFrame:
    """Routes whose label contains ``query`` literally, ignoring case."""
    return labels.filter(F.lower("label").contains(F.lower(F.lit(query)))).select("route", "label")


def peak_load_series(bus_trips: DataFrame, route: str | None = None) -> DataFrame:
    """Peak load by start time per route, day and direction (chart series).

    Only exact ``Inbound`` and ``Outbound`` trips count.  Points are numbered
    within a route's day and direction, a group bounded by one day's trips.
    """
    t = bus_trips.filter(F.col("direction").isin("Inbound", "Outbound"))
    if route is not None:
        t = t.filter(F.col("line") == route)
    w = Window.partitionBy("service_date", "line", "direction").orderBy(
        F.col("start_ts").asc_nulls_last(), "trip_key")
    return t.select("service_date", "line", "direction", F.row_number().over(w).alias("point"),
                    "trip_key", "start_ts", "peak_load")


# --- every mode -----------------------------------------------------------------

def trip_summary(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """One summary line per trip; bus endpoints are stop suburbs."""
    t = with_endpoint_suburbs(trips, stops, "_o", "_d")
    is_bus = F.col("mode") == "bus"
    return t.select(
        *TRIP_KEY, "trip_name", "line",
        F.when(is_bus, F.col("_o")).otherwise(F.col("origin")).alias("origin"),
        F.when(is_bus, F.col("_d")).otherwise(F.col("destination")).alias("destination"),
        "start_ts", F.date_format("start_ts", "yyyy-MM-dd HH:mm").alias("start_label"),
        "capacity", "bus_type", "depot",
    )


def stop_trip_index(visits: DataFrame) -> DataFrame:
    """Stop to the trips calling there each day, one entry per visit.

    ``visits`` are stop events or a trip table.  The list is the view's own
    output, so each visit's trip key crosses the shuffle on
    ``(mode, service_date, stop)`` once.
    """
    el = stop_visits(visits).filter(F.col("stop").isNotNull())
    g = el.groupBy("mode", "service_date", "stop").agg(F.sort_array(F.collect_list("trip_key")).alias("trip_keys"))
    return g.select("mode", "service_date", "stop", "trip_keys", F.size("trip_keys").cast("bigint").alias("visits"))


def route_trip_index(bus_trips: DataFrame) -> DataFrame:
    """Upper-cased route to its trips each day, sorted."""
    t = bus_trips.filter(F.col("line").isNotNull())
    return t.groupBy("service_date", F.upper("line").alias("route")).agg(
        F.sort_array(F.collect_list("trip_key")).alias("trip_keys"))


def station_list(visits: DataFrame) -> DataFrame:
    """Distinct stations per mode of stop events or a trip table, numbered in code-point order."""
    st = stop_visits(visits).filter(F.col("stop").isNotNull()).select("mode", F.col("stop").alias("station")).distinct()
    w = Window.partitionBy("mode").orderBy("station")
    return st.select("mode", "station", F.row_number().over(w).alias("ordinal"))


def last_trip_per_name(trips: DataFrame) -> DataFrame:
    """One trip per display name and day: the greatest raw id."""
    t = trips.filter(F.col("trip_name").isNotNull())
    return t.groupBy("mode", "service_date", "trip_name").agg(
        F.max("trip_key").alias("trip_key"), F.count(F.lit(1)).alias("n_trips"))


def trips_for_keys(trips: DataFrame, by: str = "stop", values=("Central Junction",)) -> DataFrame:
    """Trips calling at given stops, on given lines, or with given ids.

    Matching stops are counted inside each trip's array, so no join or
    shuffle is needed.
    """
    values = list(values)
    if by == "stop":
        matches = F.size(F.filter("stops", lambda s: s["stop"].isin(values))).cast("bigint")
    elif by in ("line", "trip_key"):
        matches = F.when(F.col(by).isin(values), F.lit(1)).otherwise(F.lit(0)).cast("bigint")
    else:
        raise ValueError(f"by must be 'stop', 'line' or 'trip_key', not {by!r}")
    return trips.select(*TRIP_KEY, "line", matches.alias("matches")).filter(F.col("matches") > 0)


def display_labels(trips: DataFrame) -> DataFrame:
    """Display texts of every stop element."""
    el = elements(trips, trip_cols=["direction"])
    time = F.when(F.col("mode") == "bus", TM.clock_label("actual")).otherwise(TM.hhmm("event_ts"))
    return el.select(
        *TRIP_KEY, F.col("pos").cast("int").alias("pos"),
        T.mode_name("mode").alias("mode_name"),
        T.direction_label("direction").alias("direction_label"),
        T.load_label("load").alias("load_label"),
        T.delta_label((F.col("next_load") - F.col("load0")).cast("int")).alias("delta_label"),
        F.when(F.col("stop").isNotNull() & time.isNotNull(),
               F.concat(F.col("stop"), F.lit(" - "), time)).alias("point_label"),
    )


def time_labels(trips: DataFrame) -> DataFrame:
    """Date labels and keys of every trip, and its start as ``HH:mm``."""
    return trips.select(
        *TRIP_KEY,
        TM.date_label("service_date").alias("date_label"),
        F.date_format("service_date", "yyyyMMdd").alias("day_key"),
        F.date_format("service_date", "yyyy-MM").alias("month_key"),
        F.date_format("service_date", "yyyy-MM-dd").alias("iso_day"),
        F.when(F.col("mode") == "bus", TM.clock_label("start_time"))
        .otherwise(TM.hhmm("start_ts")).alias("time_label"),
    )


# --- board widgets ----------------------------------------------------------------

FACETS = ("line", "direction_label", "origin", "destination")


def filter_board_facets(board: DataFrame, selections: dict) -> DataFrame:
    """Keeps rows matching every non-empty facet selection (values within a
    facet are alternatives; a null never matches)."""
    cond = F.lit(True)
    for facet, values in selections.items():
        values = [v for v in (values or [])]
        if values:
            cond = cond & F.coalesce(F.col(facet).isin(values), F.lit(False))
    return board.filter(cond)


def facet_counts(board: DataFrame, facets=FACETS) -> DataFrame:
    """Rows per value of each facet; null is its own value.

    Each row is unpivoted into one ``(facet, value)`` pair per facet and the
    pairs are counted with a partial aggregate.
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("facet"), F.col(f).cast("string").alias("value"))
                                for f in facets]))
    return board.select(pairs.alias("p")).groupBy("p.facet", "p.value").agg(F.count(F.lit(1)).alias("rows"))


def search_board_text(board: DataFrame, text: str) -> DataFrame:
    """Rows where every word of ``text`` occurs in some displayed column,
    ignoring case."""
    shown = [
        F.col("trip_name"), F.col("line"), F.col("direction_label"), F.col("origin"),
        F.col("destination"), TM.hhmm("at"), F.col("peak_load").cast("string"), F.col("band"),
    ]
    cond = F.lit(True)
    for word in text.split():
        w = F.lit(word.lower())
        cond = cond & F.coalesce(F.greatest(*[F.coalesce(F.lower(c).contains(w), F.lit(False)) for c in shown]),
                                 F.lit(False))
    return board.filter(cond)


def page_board(board: DataFrame, order: str = "at", ascending: bool = True, page: int = 1,
               size: int = 10) -> DataFrame:
    """One page of a board sorted by a column, nulls last, ties by the row key.

    Only the first ``page * size`` rows are ranked: a top-k per partition
    and a merge of at most that many rows, never a global sort.
    """
    col = F.col(order)
    key = [col.asc_nulls_last() if ascending else col.desc_nulls_last()] + [
        F.col(c).asc() for c in ("mode", "service_date", "trip_key", "pos")]
    top = board.orderBy(*key).limit(page * size)
    w = Window.orderBy(*key)
    ranked = top.withColumn("rank", F.row_number().over(w).cast("bigint"))
    return ranked.filter(F.col("rank") > (page - 1) * size).select(
        "rank", "mode", "service_date", "trip_key", "pos", "station", "line", "at", "peak_load", "band")
