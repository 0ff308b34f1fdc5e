"""Jobs over a folder of feed tables: one function per question.

Every job takes ``(spark, root)`` plus keyword parameters with sensible
defaults, reads the whole tables under ``root`` and returns a DataFrame.
Jobs that publish files write them under a fresh folder of the session's
shared checkpoint root.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions import loads as L
from transitlens.functions import text as T
from transitlens.functions import times as TM
from transitlens.operators import cleaning, elements, journeys, patterns, places, quality, services, stats, summaries, views
from transitlens.operators import trips as trip_ops
from transitlens.operators.joins import broadcast_if_small
from transitlens.operators.trips import TRIP_KEY
from transitlens.plans import backfill as backfill_plan
from transitlens.plans import viewer
from transitlens.plans.feeds import FeedSet
from transitlens.plans.text_feeds import TextFeedSet
from transitlens.session import work_dir
from transitlens.sources import catalog, lookups_json, slim_psv, tables, trips_json

RAIL_TRIP_COLUMNS = ["mode", "service_date", "trip_key", "trip_name", "line", "origin", "destination",
                     "start_ts", "capacity", "direction", "peak_load", "stops"]


# --- catalogue and run reports --------------------------------------------------

def dataset_catalog(spark: SparkSession, root: str) -> DataFrame:
    """Published trip files per mode and day, newest first."""
    return catalog.dataset_catalog(tables.read_table(spark, root, "file_listing"))


def missing_days(spark: SparkSession, root: str, start="2026-03-02", end="2026-03-29",
                 modes=presets.ALL_MODES) -> DataFrame:
    """Days of a range without a published file, per mode."""
    cat = catalog.dataset_catalog(tables.read_table(spark, root, "file_listing"))
    return catalog.missing_days(spark, cat, start, end, modes)


def output_counts(spark: SparkSession, root: str) -> DataFrame:
    """Trips per mode and service day over the whole span."""
    return stats.output_counts(FeedSet(spark, root).all_trips)


def delivery_audit(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries, lateness and in-force size of every feed file."""
    parts = [quality.delivery_audit(tables.read_feed(spark, root, m), m) for m in presets.ALL_MODES]
    return _union(parts)


def validate_feeds(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows of all four feeds with the first failing check."""
    return _union([quality.validate_feed(tables.read_feed(spark, root, m), m) for m in presets.ALL_MODES])


def quarantine_feeds(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes rejected rows (with reasons) to a quarantine table and the valid
    rows of each feed, typed as delivered, for the trip jobs; returns the
    quarantine table as written."""
    out = out or work_dir(spark, "quarantine")
    validate_feeds(spark, root).write.mode("overwrite").partitionBy("mode").parquet(f"{out}/quarantine")
    for m in presets.ALL_MODES:
        quality.valid_rows(tables.read_feed(spark, root, m), m).write.mode("overwrite").parquet(f"{out}/valid/{m}")
    return spark.read.parquet(f"{out}/quarantine").select("mode", "row_id", "feed_file", "problem")


def feed_quality_report(spark: SparkSession, root: str) -> DataFrame:
    """Rejected rows per mode, file day and problem, with their share."""
    return _union([quality.feed_quality(tables.read_feed(spark, root, m), m) for m in presets.ALL_MODES])


def _union(parts):
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# --- row-level cleaning steps ---------------------------------------------------

def prefilter_rail_rows(spark: SparkSession, root: str) -> DataFrame:
    """All-card-types rows of the raw rail feed, every delivery."""
    return cleaning.prefilter_rail_rows(tables.read_feed(spark, root, "rail"))


def conform_feeds(spark: SparkSession, root: str) -> DataFrame:
    """The four in-force feeds renamed into one stop-event table."""
    return FeedSet(spark, root).conformed()


def exclude_regional_lines(spark: SparkSession, root: str) -> DataFrame:
    """Rail rows outside the regional reporting lines."""
    kept = cleaning.exclude_regional_lines(tables.read_feed(spark, root, "rail"), tables.regional_lines(spark, root))
    return kept.select("row_id", "reporting_line")


def fill_departure_time(spark: SparkSession, root: str) -> DataFrame:
    """Every rail row's departure time and the column it came from."""
    return tables.read_feed(spark, root, "rail").select(
        "row_id", cleaning.departure_time().alias("departure"), cleaning.departure_source().alias("source"))


def fill_defaults(spark: SparkSession, root: str) -> DataFrame:
    """Capacity with rail-family nulls as 0, and bus type with nulls as 'Unknown'."""
    cap = {"rail": "seat_capacity", "light_rail": "seat_capacity", "ferry": "capacity"}
    parts = [tables.read_feed(spark, root, m).select(
        F.lit(m).alias("mode"), "row_id", F.coalesce(F.col(c), F.lit(0)).cast("int").alias("capacity"),
        F.lit(None).cast("string").alias("bus_type")) for m, c in cap.items()]
    parts.append(tables.read_feed(spark, root, "bus").select(
        F.lit("bus").alias("mode"), "row_id", F.col("total_capacity").cast("int").alias("capacity"),
        F.coalesce(F.col("bus_configuration"), F.lit(presets.UNKNOWN_BUS_TYPE)).alias("bus_type")))
    return _union(parts)


def filter_service_date(spark: SparkSession, root: str) -> DataFrame:
    """Light rail and ferry rows dated their file's day, every delivery."""
    parts = []
    for m, c in (("light_rail", "service_date"), ("ferry", "run_date")):
        df = tables.with_file_date(tables.read_feed(spark, root, m), m, "_file_date")
        parts.append(cleaning.filter_service_date(df, c, "_file_date").select(
            F.lit(m).alias("mode"), "row_id", "feed_file"))
    return _union(parts)


def resolve_route(spark: SparkSession, root: str) -> DataFrame:
    """Every bus row's resolved route."""
    return cleaning.resolve_route(tables.read_feed(spark, root, "bus")).select("row_id", "route")


def drop_uninformative_rows(spark: SparkSession, root: str) -> DataFrame:
    """Bus rows kept by the unknown-depot lowest-band rule."""
    return cleaning.drop_uninformative_rows(tables.read_feed(spark, root, "bus")).select("row_id")


def keep_public_routes(spark: SparkSession, root: str) -> DataFrame:
    """Bus rows whose resolved route is public."""
    fs = FeedSet(spark, root)
    rows = cleaning.resolve_route(fs.raw("bus"))
    return cleaning.keep_public_routes(rows, fs.public_routes).select("row_id", "route")


def occupancy_floor(spark: SparkSession, root: str) -> DataFrame:
    """Integer load of every row's occupancy range, all four feeds."""
    return _union([tables.read_feed(spark, root, m).select(
        F.lit(m).alias("mode"), "row_id", "occupancy_range",
        L.occupancy_floor("occupancy_range").alias("load")) for m in presets.ALL_MODES])


def service_timestamp(spark: SparkSession, root: str) -> DataFrame:
    """Bus scheduled and actual clocks placed on the file's service date."""
    bus = tables.with_file_date(tables.read_feed(spark, root, "bus"), "bus")
    return bus.select(
        "row_id",
        TM.service_timestamp("service_date", "schd_arrive_time").alias("scheduled_ts"),
        TM.service_timestamp("service_date", "actual_arrive_time").alias("actual_ts"))


def map_line_codes(spark: SparkSession, root: str) -> DataFrame:
    """Short line code of every rail-family line name found in the feeds."""
    cols = {"rail": "trip_zone", "light_rail": "route_id", "ferry": "route_desc"}
    names = _union([tables.read_feed(spark, root, m).select(
        F.lit(m).alias("mode"), F.col(c).alias("feed_name")) for m, c in cols.items()])
    names = names.filter(F.col("feed_name").isNotNull()).distinct()
    codes = tables.line_codes(spark, root).select("feed_name", "code").dropDuplicates(["feed_name"])
    out = names.join(broadcast_if_small(codes), "feed_name", "left")
    return out.select("mode", "feed_name", F.coalesce(F.col("code"), F.col("feed_name")).alias("line"),
                      F.col("code").isNotNull().alias("mapped"))


def clean_stop_names(spark: SparkSession, root: str) -> DataFrame:
    """Distinct raw light rail and ferry stop names with their cleaned form."""
    lr = tables.read_feed(spark, root, "light_rail").select(F.lit("light_rail").alias("mode"), F.col("orig_stn").alias("raw"))
    fe = tables.read_feed(spark, root, "ferry").select(F.lit("ferry").alias("mode"), F.col("location").alias("raw"))
    names = lr.unionByName(fe).filter(F.col("raw").isNotNull()).distinct()
    return names.select("mode", "raw", T.clean_stop_name("mode", "raw").alias("clean"))


def stop_name_from_description(spark: SparkSession, root: str) -> DataFrame:
    """Stop name of every distinct bus stop description."""
    d = tables.read_feed(spark, root, "bus").select(F.col("transit_stop_description").alias("description"))
    d = d.filter(F.col("description").isNotNull()).distinct()
    return d.select("description", T.stop_name_from_description("description").alias("name"))


def title_case_suburbs(spark: SparkSession, root: str) -> DataFrame:
    """Title-cased form of every distinct bus suburb."""
    s = tables.read_feed(spark, root, "bus").select("suburb").filter(F.col("suburb").isNotNull()).distinct()
    return s.select("suburb", T.title_case("suburb").alias("title"))


def dedup_bus_stop_events(spark: SparkSession, root: str) -> DataFrame:
    """The bus row kept per trip and stop sequence: least scheduled time,
    nulls last, then least row id.  ``min_by`` is a partial aggregate."""
    bus = tables.with_file_date(tables.in_force(tables.read_feed(spark, root, "bus")), "bus")
    bus = bus.filter(F.col("trip_id").isNotNull())
    order = F.struct(F.col("schd_arrive_time").isNull(), F.col("schd_arrive_time"), F.col("row_id"))
    return bus.groupBy("service_date", "trip_id", F.col("transit_stop_sequence").alias("seq")).agg(
        F.min_by("row_id", order).alias("row_id"))


# --- trips ------------------------------------------------------------------------

def _rail_family_job(spark: SparkSession, root: str, mode: str, out: str | None) -> DataFrame:
    out = out or work_dir(spark, f"{mode}-trips")
    trips = FeedSet(spark, root).rail_family_trips((mode,)).select(*RAIL_TRIP_COLUMNS)
    return backfill_plan.store_trips(spark, trips, out, trip_ops.RAIL_FAMILY_TRIP_SCHEMA)


def rail_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested rail trips per service day, stored by mode and day."""
    return _rail_family_job(spark, root, "rail", out)


def light_rail_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested light rail trips per service day, stored by mode and day."""
    return _rail_family_job(spark, root, "light_rail", out)


def ferry_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested ferry trips per service day, stored by mode and day."""
    return _rail_family_job(spark, root, "ferry", out)


def bus_trips(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Nested bus trips of public routes per service day, stored by mode and
    day, with the bus stop lookup written beside them."""
    out = out or work_dir(spark, "bus-trips")
    fs = FeedSet(spark, root)
    fs.stop_dimension.write.mode("overwrite").parquet(f"{out}/stops")
    return backfill_plan.store_trips(spark, fs.bus_trips, f"{out}/trips", trip_ops.BUS_TRIP_SCHEMA)


def bus_stop_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Bus stop lookup, first occurrence wins; written and read back."""
    out = out or work_dir(spark, "bus-stops")
    FeedSet(spark, root).stop_dimension.write.mode("overwrite").parquet(out)
    return spark.read.schema("stop_id string, name string, suburb string, lat string, lon string").parquet(out)


def bus_route_dimension(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Public bus route lookup, last duplicate wins; written and read back."""
    out = out or work_dir(spark, "bus-routes")
    FeedSet(spark, root).route_dimension.write.mode("overwrite").parquet(out)
    return spark.read.schema("route string, long_name string").parquet(out)


def public_route_set(spark: SparkSession, root: str) -> DataFrame:
    """Public bus route short names."""
    return FeedSet(spark, root).public_routes


def backfill_trips(spark: SparkSession, root: str, start=None, end=None, modes=presets.ALL_MODES,
                   out: str | None = None) -> DataFrame:
    """Builds and stores trips of a date range, then reads the stored table."""
    out = out or work_dir(spark, "backfill")
    paths = backfill_plan.backfill(spark, root, out, start, end, modes)
    return backfill_plan.read_trips(spark, paths["trips"])


def backfill_text_files(spark: SparkSession, folder: str, routes_file: str, root: str, start=None, end=None,
                        modes=presets.ALL_MODES, out: str | None = None) -> DataFrame:
    """As :func:`backfill_trips`, from the daily text files in ``folder`` and a GTFS ``routes.txt``.

    ``root`` holds the line names.
    """
    out = out or work_dir(spark, "backfill")
    paths = backfill_plan.store_days(TextFeedSet(spark, folder, routes_file, root, start, end), out, modes)
    return backfill_plan.read_trips(spark, paths["trips"])


def nest_stops(spark: SparkSession, root: str) -> DataFrame:
    """Raw stop rows nested per trip."""
    return trip_ops.nest_stops(FeedSet(spark, root).conformed())


def trip_attributes(spark: SparkSession, root: str) -> DataFrame:
    """Line, direction and capacity of every raw trip."""
    return trip_ops.trip_attributes(FeedSet(spark, root).conformed())


def trip_start_time(spark: SparkSession, root: str) -> DataFrame:
    """Earliest time of every raw trip."""
    return trip_ops.trip_start_time(FeedSet(spark, root).conformed())


def peak_load(spark: SparkSession, root: str) -> DataFrame:
    """Peak load of every raw trip."""
    return trip_ops.peak_load(FeedSet(spark, root).conformed())


def trip_endpoints(spark: SparkSession, root: str) -> DataFrame:
    """Origin and destination of light rail and ferry trips."""
    t = FeedSet(spark, root).rail_family_trips(("light_rail", "ferry"))
    return t.select(*TRIP_KEY, "origin", "destination")


def shorten_trip_names(spark: SparkSession, root: str) -> DataFrame:
    """Display names of rail-family trips."""
    t = FeedSet(spark, root).rail_family
    return t.select(*TRIP_KEY, "line", T.shorten_trip_name("trip_key", "line").alias("trip_name"))


def effective_capacity(spark: SparkSession, root: str) -> DataFrame:
    """Reported and effective capacity of rail-family trips."""
    t = FeedSet(spark, root).rail_family
    return t.select(*TRIP_KEY, "line", "capacity", L.effective_capacity("line", "capacity").alias("effective_capacity"))


# --- per stop ---------------------------------------------------------------------

def explode_stops(spark: SparkSession, root: str) -> DataFrame:
    """Every stop element of every trip with its position."""
    return elements.explode_stops(FeedSet(spark, root).all_trips)


def load_delta(spark: SparkSession, root: str, by_seq_index: bool = False) -> DataFrame:
    """Change in load to the next stop of every trip."""
    return elements.load_delta(FeedSet(spark, root).all_trips, by_seq_index)


def departure_load(spark: SparkSession, root: str) -> DataFrame:
    """Load on leaving each stop of rail-family trips."""
    return elements.departure_load(FeedSet(spark, root).rail_family_unified)


def load_band(spark: SparkSession, root: str) -> DataFrame:
    """Crowding band of every stop's load against its trip's capacity."""
    el = elements.elements(FeedSet(spark, root).all_trips, trip_cols=["capacity"])
    return el.select(*TRIP_KEY, F.col("pos").cast("int").alias("pos"), "load", "capacity",
                     L.load_band("load", "capacity").alias("band"))


def delta_band(spark: SparkSession, root: str) -> DataFrame:
    """Band of every stop-to-stop change against its trip's capacity."""
    el = elements.elements(FeedSet(spark, root).all_trips, trip_cols=["capacity"])
    delta = (F.col("next_load") - F.col("load0")).cast("int")
    return el.select(*TRIP_KEY, F.col("pos").cast("int").alias("pos"), delta.alias("delta"), "capacity",
                     L.delta_band(delta, "capacity").alias("delta_band"))


def load_percent(spark: SparkSession, root: str) -> DataFrame:
    """Every bus stop load as a whole percentage of capacity."""
    el = elements.elements(FeedSet(spark, root).bus_trips, trip_cols=["capacity"],
                           keys=["service_date", "trip_key"])
    return el.select("service_date", "trip_key", F.col("pos").cast("int").alias("pos"), "load", "capacity",
                     L.load_percent("load", "capacity").alias("percent"))


def display_labels(spark: SparkSession, root: str) -> DataFrame:
    """Display texts of every stop element."""
    return views.display_labels(FeedSet(spark, root).all_trips)


def time_labels(spark: SparkSession, root: str) -> DataFrame:
    """Date labels, date keys and start labels of every trip."""
    return views.time_labels(FeedSet(spark, root).all_trips)


def first_visit(spark: SparkSession, root: str) -> DataFrame:
    """First call time and number of calls per rail-family trip and station."""
    return elements.first_visit(FeedSet(spark, root).rail_family_unified)


def empty_trip_flags(spark: SparkSession, root: str) -> DataFrame:
    """Trips whose displayed load series is zero throughout."""
    return elements.empty_trip_flags(FeedSet(spark, root).all_trips)


def downsample_bus_profile(spark: SparkSession, root: str, max_points: int = presets.SERIES_MAX_POINTS) -> DataFrame:
    """Bus load series reduced to about ``max_points`` points."""
    return elements.downsample_profile(FeedSet(spark, root).bus_unified, max_points)


# --- boards and lookups -------------------------------------------------------------

def station_board(spark: SparkSession, root: str, station: str | None = None) -> DataFrame:
    """Rail-family services calling at each station."""
    return views.station_board(FeedSet(spark, root).rail_family_unified, station)


def filter_board_facets(spark: SparkSession, root: str, line=("T1", "M1"), direction_label=("Towards City",),
                        origin=(), destination=()) -> DataFrame:
    """Station board rows matching the chosen facets."""
    board = station_board(spark, root)
    sel = {"line": line, "direction_label": direction_label, "origin": origin, "destination": destination}
    return views.filter_board_facets(board, sel).select(
        "mode", "service_date", "trip_key", "pos", "station", "line", "direction_label", "origin",
        "destination", "at", "peak_load", "band")


def search_board_text(spark: SparkSession, root: str, text: str = "green towards") -> DataFrame:
    """Station board rows matching every word of a free text."""
    return views.search_board_text(station_board(spark, root), text).select(
        "mode", "service_date", "trip_key", "pos", "station")


def facet_counts(spark: SparkSession, root: str, station: str | None = None) -> DataFrame:
    """Station board rows per value of each facet."""
    return views.facet_counts(station_board(spark, root, station))


def page_board(spark: SparkSession, root: str, order: str = "at", ascending: bool = True,
               page: int = 1, size: int = 10) -> DataFrame:
    """One page of the station board."""
    return views.page_board(station_board(spark, root), order, ascending, page, size)


def trip_profile(spark: SparkSession, root: str, trip_key: str | None = None) -> DataFrame:
    """Stop-by-stop load of rail-family trips."""
    return views.trip_profile(FeedSet(spark, root).rail_family_unified, trip_key)


def bus_trip_profile(spark: SparkSession, root: str, trip_key: str | None = None) -> DataFrame:
    """Stop-by-stop load of bus trips with stop names."""
    fs = FeedSet(spark, root)
    return views.bus_trip_profile(fs.bus_unified, fs.stop_dimension, trip_key)


def route_board(spark: SparkSession, root: str, route: str | None = None) -> DataFrame:
    """Bus services per route with end suburbs and peak percentage."""
    fs = FeedSet(spark, root)
    return views.route_board(fs.bus_trips, fs.stop_dimension, route)


def trip_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary line per trip of every mode."""
    fs = FeedSet(spark, root)
    return views.trip_summary(fs.all_trips, fs.stop_dimension)


def attach_stop_names(spark: SparkSession, root: str) -> DataFrame:
    """Every bus stop element with its stop name."""
    fs = FeedSet(spark, root)
    return views.attach_stop_names(fs.bus_unified, fs.stop_dimension)


def endpoint_suburbs(spark: SparkSession, root: str) -> DataFrame:
    """First and last stop suburbs of every bus trip."""
    fs = FeedSet(spark, root)
    return views.endpoint_suburbs(fs.bus_trips, fs.stop_dimension)


def route_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of every bus route that has trips."""
    fs = FeedSet(spark, root)
    return views.route_labels(fs.bus_trips, fs.route_dimension)


def search_routes(spark: SparkSession, root: str, query: str = "ton") -> DataFrame:
    """Route labels containing a search text."""
    return views.search_routes(route_labels(spark, root), query)


def peak_load_series(spark: SparkSession, root: str, route: str | None = None) -> DataFrame:
    """Peak load by start time per route, day and direction."""
    return views.peak_load_series(FeedSet(spark, root).bus_trips, route)


def stop_trip_index(spark: SparkSession, root: str) -> DataFrame:
    """Stops to the trips calling there each day."""
    return views.stop_trip_index(FeedSet(spark, root).stop_visits)


def route_trip_index(spark: SparkSession, root: str) -> DataFrame:
    """Upper-cased bus routes to their trips each day."""
    return views.route_trip_index(FeedSet(spark, root).bus_trips)


def station_list(spark: SparkSession, root: str) -> DataFrame:
    """Sorted distinct stations per rail-family mode."""
    return views.station_list(FeedSet(spark, root).rail_family_events())


def last_trip_per_name(spark: SparkSession, root: str) -> DataFrame:
    """One trip per display name and day, greatest raw id."""
    return views.last_trip_per_name(FeedSet(spark, root).all_trips)


def trips_for_keys(spark: SparkSession, root: str, by: str = "stop", values=("Central Junction",)) -> DataFrame:
    """Trips calling at given stops, on given lines or with given ids."""
    return views.trips_for_keys(FeedSet(spark, root).all_trips, by, values)


# --- statistics -------------------------------------------------------------------

def station_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Mean and greatest load per station, hour and day type."""
    return stats.station_hourly_load(FeedSet(spark, root).rail_family_events())


def route_hourly_load(spark: SparkSession, root: str) -> DataFrame:
    """Mean and greatest bus load per route, hour and day type."""
    return stats.route_hourly_load(FeedSet(spark, root).bus_unified)


def line_stop_load(spark: SparkSession, root: str) -> DataFrame:
    """Visits, mean and greatest load per line, direction and stop."""
    return stats.line_stop_load(FeedSet(spark, root).all_trips)


def bus_stop_delays(spark: SparkSession, root: str) -> DataFrame:
    """Delay of actual against scheduled arrival per route, stop and hour."""
    return stats.bus_stop_delays(FeedSet(spark, root).bus_unified)


def line_daily_crowding(spark: SparkSession, root: str) -> DataFrame:
    """Trips and crowded trips per line and day."""
    return stats.line_daily_crowding(FeedSet(spark, root).all_trips)


def top_boarding_stops(spark: SparkSession, root: str, k: int = 20) -> DataFrame:
    """Stops with the most net boardings per mode."""
    return stats.top_boarding_stops(FeedSet(spark, root).all_trips, k)


def approx_station_load_quantiles(spark: SparkSession, root: str) -> DataFrame:
    """Approximate median and 90th percentile of loads per stop."""
    return stats.approx_station_load_quantiles(FeedSet(spark, root).stop_visits)


def approx_distinct_trips_per_stop(spark: SparkSession, root: str) -> DataFrame:
    """Approximate number of distinct trips per stop."""
    return stats.approx_distinct_trips_per_stop(FeedSet(spark, root).stop_visits)


# --- publishing -------------------------------------------------------------------

def export_trips_json(spark: SparkSession, root: str, out: str | None = None, gzip: bool = False) -> DataFrame:
    """Writes trip documents per mode and day and returns them.

    The trips are built once and stored by mode and day, so each task writes the
    documents of few days.
    """
    out = out or work_dir(spark, "trips-json")
    trips = backfill_plan.store_trips(spark, FeedSet(spark, root).all_trips, work_dir(spark, "trips"))
    trips_json.write_trips_json(trips, out, gzip)
    return trips_json.trip_documents(trips)


def export_lookups_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes the stop and route lookups as JSON objects; returns the entries
    read back from the files."""
    out = out or work_dir(spark, "lookups-json")
    fs = FeedSet(spark, root)
    lookups_json.write_lookup(lookups_json.stop_entries(fs.stop_dimension), f"{out}/stops")
    lookups_json.write_lookup(lookups_json.route_entries(fs.route_dimension), f"{out}/routes")
    return (lookups_json.read_lookup_entries(spark, f"{out}/stops", "stop")
            .unionByName(lookups_json.read_lookup_entries(spark, f"{out}/routes", "route")))


def load_lookups_json(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Publishes both lookups and loads them back as dimension rows."""
    out = out or work_dir(spark, "lookups-json")
    export_lookups_json(spark, root, out)
    return (lookups_json.read_lookup(spark, f"{out}/stops", "stop")
            .unionByName(lookups_json.read_lookup(spark, f"{out}/routes", "route")))


def slim_rail_export(spark: SparkSession, root: str, out: str | None = None) -> DataFrame:
    """Writes slim daily rail files and returns their rows."""
    out = out or work_dir(spark, "slim-rail")
    fs = FeedSet(spark, root)
    rows = slim_psv.slim_rail_rows(fs.in_force("rail"), tables.regional_lines(spark, root), fs.line_codes("rail"))
    slim_psv.write_slim_psv(rows, out)
    return rows


def publish_viewer_files(spark: SparkSession, root: str, start=None, end=None, out: str | None = None) -> DataFrame:
    """Publishes the trip files, lookups and directory of the trip viewer; returns what each published file holds."""
    out = out or work_dir(spark, "viewer-files")
    viewer.publish(spark, root, out, start, end)
    return viewer.published_files(spark, out)


# --- services at a stop -------------------------------------------------------------

def service_headways(spark: SparkSession, root: str) -> DataFrame:
    """Trips, mean gap and mean load per line, direction, stop and hour."""
    return services.headways(FeedSet(spark, root).all_trips)


def quieter_services(spark: SparkSession, root: str, within_minutes: int = 30) -> DataFrame:
    """The nearest departure with room for every crowded one."""
    return services.quieter_services(FeedSet(spark, root).all_trips, within_minutes)


def interchange_waits(spark: SparkSession, root: str, within_minutes: int = 60) -> DataFrame:
    """Waits and crowding met when changing lines at a stop."""
    return services.interchange_waits(FeedSet(spark, root).all_trips, within_minutes)


def network_load_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Vehicles, people aboard and capacity per line and quarter hour."""
    return services.load_timeline(FeedSet(spark, root).all_trips)


def boarding_surges(spark: SparkSession, root: str, times_usual: float = 2.0) -> DataFrame:
    """Days with far more boardings at a stop than usual."""
    return services.boarding_surges(FeedSet(spark, root).all_trips, times_usual)


# --- corrections and stored trips -----------------------------------------------------

def redelivery_changes(spark: SparkSession, root: str) -> DataFrame:
    """Trips added, removed or changed by each corrected delivery of a daily file."""
    frames, deliveries = {}, []
    for mode in presets.ALL_MODES:
        feed = tables.read_feed(spark, root, mode)
        landed = feed.select("feed_file", "landed_at").distinct()
        # Most files are delivered once; only the others can have changes.
        again = broadcast_if_small(landed.groupBy("feed_file").count().where("count > 1").select("feed_file"))
        frames[mode] = feed.join(again, "feed_file", "left_semi")
        deliveries.append(tables.with_file_date(landed.join(again, "feed_file", "left_semi"), mode)
                          .select(F.lit(mode).alias("mode"), "service_date", "feed_file", "landed_at"))
    trips = FeedSet(spark, root, frames=frames, every_delivery=True).all_trips
    return services.trip_changes(trips, _union(deliveries))


def stored_trip_calls(spark: SparkSession, root: str) -> DataFrame:
    """Stores the trips and bus stops once, then lists every call from the stored tables."""
    out = work_dir(spark, "stored-trips")
    backfill_plan.backfill(spark, root, out)
    return find_trip_calls(spark, out)


def find_trip_calls(spark: SparkSession, stored: str, modes=None, start=None, end=None, stop: str | None = None,
                    line: str | None = None, trip_key: str | None = None) -> DataFrame:
    """Stops of the trips that a backfill stored in ``stored``, without reading the feeds.

    All given conditions hold: modes and an inclusive range of service days, which
    select partitions, an exact stop or trip key, and a line in any case.
    """
    trips = backfill_plan.read_trips(spark, f"{stored}/trips")
    conditions = [(modes, lambda: F.col("mode").isin(list(modes))), (start, lambda: F.col("service_date") >= F.lit(start).cast("date")),
                  (end, lambda: F.col("service_date") <= F.lit(end).cast("date")), (trip_key, lambda: F.col("trip_key") == trip_key),
                  (line, lambda: F.lower("line") == line.lower())]
    for value, condition in conditions:
        if value is not None:
            trips = trips.where(condition())
    found = services.trip_calls(trips, spark.read.parquet(f"{stored}/stops"))
    return found if stop is None else found.where(F.col("stop") == stop)


# --- how passengers travel --------------------------------------------------------------

def earliest_arrivals(spark: SparkSession, root: str, leaving: str = "08:00", stations: list[str] | None = None) -> DataFrame:
    """How soon each rail-family stop can be reached from every other one, with changes."""
    return journeys.earliest_arrivals(FeedSet(spark, root).rail_family_unified, leaving, stations)


def passenger_flows(spark: SparkSession, root: str) -> DataFrame:
    """Estimated passengers between every two stops of each line."""
    return journeys.passenger_flows(FeedSet(spark, root).all_trips)


def nearby_stops(spark: SparkSession, root: str, metres: float = 500.0) -> DataFrame:
    """Bus stops within walking distance of each other and the routes gained by walking."""
    fs = FeedSet(spark, root)
    return places.nearby_stops(fs.stop_dimension, fs.bus_trips, metres)


# --- patterns over many days --------------------------------------------------------------

def vehicle_bunching(spark: SparkSession, root: str, share: float = 0.25) -> DataFrame:
    """Where and when vehicles of a line ran bunched together, and how full they were."""
    return patterns.vehicle_bunches(FeedSet(spark, root).all_trips, share)


def usual_trip_load(spark: SparkSession, root: str) -> DataFrame:
    """When each timetabled trip usually calls at its stops and how full it is."""
    return patterns.usual_trips(FeedSet(spark, root).all_trips)


def load_shift_dates(spark: SparkSession, root: str, least_days: int = 4) -> DataFrame:
    """The dates from which a line was lastingly fuller or emptier."""
    return patterns.load_shifts(FeedSet(spark, root).all_trips, least_days)


def rolling_stop_load(spark: SparkSession, root: str, days: int = 7, out: str | None = None) -> DataFrame:
    """How busy and full each stop was over the last days, for every date, from stored daily summaries."""
    out = out or work_dir(spark, "stop-days")
    backfill_plan.store_stop_days(FeedSet(spark, root), out)
    return summaries.rolling_stop_load(backfill_plan.read_stop_days(spark, out), days)
