"""Questions about services as passengers meet them at a stop.

They share one table: when each trip calls at each of its stops.  It comes from
the trips' stop arrays, grouped within the trip, so it needs no shuffle beyond
that of the trips.  Windows then cover one line's day at one stop, never a
whole stop's history.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.loads import effective_capacity, load_band
from transitlens.functions.times import call_time
from transitlens.operators.elements import elements
from transitlens.operators.joins import broadcast_if_small
from transitlens.operators.trips import TRIP_KEY
from transitlens.session import stored
from transitlens.sources.tables import DELIVERED_AT


def calls(trips: DataFrame) -> DataFrame:
    """One row per trip and stop: its earliest time there (``at``) and its greatest load there.

    ``arrives`` and ``departs`` tell whether the trip was anywhere earlier or
    later.  Elements without a stop or a time are skipped.
    """
    timed = trips.withColumn("_calls", F.transform("stops", lambda s: F.struct(
        s["stop"].alias("stop"), call_time(s).alias("time"), s["load"].alias("load"))))
    whole = ["line", "direction", "capacity", "peak_load", "first_at", "last_at"]
    rows = timed.withColumn("first_at", F.array_min("_calls.time")).withColumn("last_at", F.array_max("_calls.time"))
    rows = rows.select(*TRIP_KEY, *whole, F.inline("_calls")).where("stop IS NOT NULL AND time IS NOT NULL")
    return (rows.groupBy(*TRIP_KEY, *whole, "stop").agg(F.min("time").alias("at"), F.max("load").alias("load"))
            .withColumn("arrives", F.col("first_at") < F.col("at")).withColumn("departs", F.col("last_at") > F.col("at")))


def _band() -> Column:
    return load_band("peak_load", effective_capacity("line", "capacity"))


def _seconds(start, end) -> Column:
    return F.timestamp_diff("SECOND", F.col(start), F.col(end))


def headways(trips: DataFrame) -> DataFrame:
    """Trips, mean gap to the trip before and mean load per line, direction, stop and hour of day.

    Gaps are in seconds, within one service day, across midnight too.  The
    first trip of a day has none.
    """
    before = Window.partitionBy("mode", "service_date", "line", "direction", "stop").orderBy("at", "trip_key")
    gaps = calls(trips).withColumn("before", F.lag("at").over(before))
    return gaps.groupBy("mode", "line", "direction", "stop", F.hour("at").alias("hour")).agg(
        F.count(F.lit(1)).alias("trips"), F.avg(_seconds("before", "at")).alias("mean_gap"),
        F.avg("load").alias("mean_load"))


def quieter_services(trips: DataFrame, within_minutes: int = 30) -> DataFrame:
    """For each stop that a crowded trip departs from, the nearest departure that is not crowded.

    It is of the same day, line and direction, at most ``within_minutes`` earlier
    or later.  Of two equally near, the later one is taken, then the least trip key.
    """
    group = ["mode", "service_date", "line", "direction", "stop"]
    band = _band()
    rows = calls(trips).where("departs").withColumn("crowded", band.isin(*presets.CROWDED_BANDS)).where("crowded IS NOT NULL")
    free = F.when(~F.col("crowded") & F.col("line").isNotNull() & F.col("direction").isNotNull(),
                  F.struct("trip_key", "at", "peak_load"))
    at_once = rows.withColumn("quiet", F.min(free).over(Window.partitionBy(*group, "at")))
    until = Window.partitionBy(*group).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    found = (at_once.withColumn("earlier", F.last("quiet", ignorenulls=True).over(until.orderBy("at")))
             .withColumn("later", F.last("quiet", ignorenulls=True).over(until.orderBy(F.desc("at")))).where("crowded"))
    back, ahead = _seconds("earlier.at", "at"), _seconds("at", "later.at")
    limit = within_minutes * 60
    nearest = (F.when((ahead <= limit) & (back.isNull() | (ahead <= back)), F.col("later"))
               .when(back <= limit, F.col("earlier")))
    return found.withColumn("alt", nearest).select(
        *TRIP_KEY, "stop", "line", "direction", F.col("at").alias("departs_at"), "peak_load",
        F.col("alt.trip_key").alias("alt_trip_key"), F.col("alt.at").alias("alt_departs_at"),
        F.col("alt.peak_load").alias("alt_peak_load"), _seconds("at", "alt.at").alias("shift_seconds"))


def interchange_waits(trips: DataFrame, within_minutes: int = 60) -> DataFrame:
    """How long passengers who change lines at a stop wait, and how often the next service is crowded.

    Every arrival meets the first departure of each other line and direction, at
    most ``within_minutes`` later.  Arrivals are matched with the lines of the
    stop, not with their departures; a window then finds the departure.  Trips of
    a line that arrive at the same time are matched once and counted each.
    """
    rows = stored(calls(trips).where("line IS NOT NULL").select(
        *TRIP_KEY, "stop", "line", "direction", "at", "arrives", "departs",
        F.coalesce(_band().isin(*presets.CROWDED_BANDS), F.lit(False)).alias("crowded")), "calls")
    day = ["mode", "service_date", "stop"]
    arriving = rows.where("arrives").groupBy(*day, F.col("line").alias("from_line"), "at").agg(F.count("*").alias("arrivals"))
    departing = rows.where("departs").groupBy(
        *day, F.col("line").alias("to_line"), F.col("direction").alias("to_direction"), "at").agg(
        F.min(F.struct("trip_key", "at", "crowded")).alias("departure"))
    wanted = arriving.join(departing.select(*day, "to_line", "to_direction").distinct(), day).where("from_line != to_line")
    both = wanted.unionByName(departing, allowMissingColumns=True)
    # A line has one departure for each time, so the last one seen from the end of the day is the next.
    onward = (Window.partitionBy(*day, "to_line", "to_direction").orderBy(F.desc("at"))
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    met = (both.withColumn("next", F.last("departure", ignorenulls=True).over(onward)).where("from_line IS NOT NULL")
           .withColumn("wait", _seconds("at", "next.at")).where(F.col("wait") <= within_minutes * 60))
    waits = met.groupBy("mode", "stop", "from_line", "to_line", "to_direction").agg(
        F.sum("arrivals").alias("connections"), (F.sum(F.col("wait") * F.col("arrivals")) / F.sum("arrivals")).alias("mean_wait"),
        F.sum(F.when(F.col("next.crowded"), F.col("arrivals")).otherwise(0)).alias("crowded"))
    arrivals = arriving.groupBy("mode", "stop", "from_line").agg(F.sum("arrivals").alias("arrivals"))
    return waits.join(arrivals, ["mode", "stop", "from_line"]).select(
        "mode", "stop", "from_line", "to_line", "to_direction", "arrivals", "connections", "mean_wait", "crowded")


def load_timeline(trips: DataFrame) -> DataFrame:
    """Vehicles in service, people aboard and capacity per line at every full quarter hour.

    From one call to the next a trip carries the load reported at the next.
    Times outside the 48 hours from the start of the service date are ignored,
    so a trip takes part in at most 192 quarter hours.
    """
    start = F.col("service_date").cast("timestamp_ntz")
    quarter = 15 * 60 * 1_000_000
    timed = F.transform("stops", lambda s, i: F.struct(
        F.timestamp_diff("MICROSECOND", start, call_time(s)).alias("t"), i.alias("i"), F.coalesce(s["load"], F.lit(0)).alias("load")))
    kept = trips.withColumn("_calls", F.array_sort(F.filter(timed, lambda c: (c["t"] >= 0) & (c["t"] < 192 * quarter))))
    legs = F.transform("_calls", lambda c, i: F.struct(
        F.ceil(c["t"] / quarter).alias("first"), (F.ceil(F.get("_calls", i + 1)["t"] / quarter) - 1).alias("last"),
        F.get("_calls", i + 1)["load"].alias("load")))
    room = F.coalesce(effective_capacity("line", "capacity"), F.lit(0))
    quarters = (kept.select("mode", "line", "service_date", room.alias("room"), F.inline(legs)).where("first <= last")
                .withColumn("quarter", F.explode(F.sequence("first", "last"))))
    instant = start + F.make_dt_interval(F.lit(0), F.lit(0), (F.col("quarter") * 15).cast("int"))
    return quarters.groupBy("mode", "line", instant.alias("instant")).agg(
        F.count(F.lit(1)).alias("trips"), F.sum("load").alias("aboard"), F.sum("room").alias("capacity"))


def boarding_surges(trips: DataFrame, times_usual: float = 2.0) -> DataFrame:
    """Days on which more than ``times_usual`` times the usual number of people boarded at a stop.

    The usual number is the median over the days of the same kind, weekday or
    weekend, on which a trip served the stop.
    """
    rise = F.greatest(F.col("next_load") - F.col("load0"), F.lit(0))
    day_type = F.when(F.dayofweek("service_date").between(2, 6), "weekday").otherwise("weekend")
    days = (elements(trips).where("stop IS NOT NULL").groupBy("mode", "stop", "service_date")
            .agg(F.sum(rise).alias("boardings")).withColumn("day_type", day_type))
    alike = Window.partitionBy("mode", "stop", "day_type")
    return (days.withColumn("usual", F.percentile("boardings", F.lit(0.5)).over(alike))
            .withColumn("days", F.count(F.lit(1)).over(alike)).where(F.col("boardings") > times_usual * F.col("usual"))
            .select("mode", "stop", "service_date", "day_type", "boardings", "usual", "days"))


def trip_changes(trips: DataFrame, deliveries: DataFrame) -> DataFrame:
    """The trips that each corrected delivery of a daily file added, removed or changed.

    ``trips`` holds the trips of every delivery with ``delivered_at``;
    ``deliveries`` has one row per ``(mode, service_date, feed_file, landed_at)``.
    Each delivery is compared with the one before it of the same file.  A trip
    takes part as the new one in its own delivery and as the old one in the next,
    so one grouping by trip finds all changes.
    """
    order = Window.partitionBy("mode", "feed_file").orderBy("landed_at")
    steps = (deliveries.withColumn("before", F.lag("landed_at").over(order))
             .withColumn("after", F.lead("landed_at").over(order)))
    trip = F.struct(*[c for c in trips.columns if c not in (*TRIP_KEY, DELIVERED_AT)])
    roles = F.array(F.struct(F.col("landed_at").alias("landed"), F.col("before").alias("replaced_at"), F.lit(True).alias("is_new")),
                    F.struct(F.col("after").alias("landed"), F.col("landed_at").alias("replaced_at"), F.lit(False).alias("is_new")))
    placed = (trips.withColumnRenamed(DELIVERED_AT, "landed_at").withColumn("trip", trip)
              .join(broadcast_if_small(steps), ["mode", "service_date", "landed_at"])
              .select(*TRIP_KEY, "feed_file", "trip", F.inline(roles)).where("landed IS NOT NULL AND replaced_at IS NOT NULL"))
    both = placed.groupBy(*TRIP_KEY, "feed_file", F.col("landed").alias("landed_at"), "replaced_at").agg(
        F.first(F.when(~F.col("is_new"), F.col("trip")), ignorenulls=True).alias("old"),
        F.first(F.when(F.col("is_new"), F.col("trip")), ignorenulls=True).alias("new"))
    old, new = (F.coalesce(F.col(f"{side}.stops.load"), F.array().cast("array<int>")) for side in ("old", "new"))
    common = F.least(F.size(old), F.size(new))
    differ = F.zip_with(F.slice(old, 1, common), F.slice(new, 1, common), lambda a, b: ~a.eqNullSafe(b))
    change = F.when(F.col("old").isNull(), "added").when(F.col("new").isNull(), "removed").otherwise("changed")
    return both.where(~F.col("old").eqNullSafe(F.col("new"))).select(
        "mode", "feed_file", "landed_at", "trip_key", "service_date", "replaced_at", change.alias("change"),
        F.col("old.peak_load").alias("old_peak"), F.col("new.peak_load").alias("new_peak"),
        (F.size(F.filter(differ, lambda d: d)) + F.abs(F.size(old) - F.size(new))).cast("bigint").alias("loads_changed"))


def trip_calls(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Every stop of every trip with its time, name and the trip's crowding band, for boards and lookups.

    ``stops`` is the bus stop lookup; other modes' stops are their own names.
    """
    # Bus routes may be named like the lines whose capacity is doubled.
    room = F.when(F.col("mode") == "bus", F.col("capacity")).otherwise(effective_capacity("line", "capacity"))
    rows = trips.select(
        *TRIP_KEY, "trip_name", "line", "direction", "peak_load",
        room.alias("effective_capacity"), load_band("peak_load", room).alias("band"),
        F.inline(F.transform("stops", lambda s, i: F.struct(
            (i + 1).alias("pos"), s["stop"].alias("stop"), call_time(s).alias("visit_ts"), s["load"].alias("load")))))
    names = broadcast_if_small(stops.select(F.lit("bus").alias("mode"), F.col("stop_id").alias("stop"), "name"))
    return rows.join(names, ["mode", "stop"], "left").select(
        *TRIP_KEY, "pos", "trip_name", "line", "direction", "stop",
        F.when(F.col("mode") == "bus", F.col("name")).otherwise(F.col("stop")).alias("stop_name"),
        "visit_ts", "load", "peak_load", "effective_capacity", "band")
