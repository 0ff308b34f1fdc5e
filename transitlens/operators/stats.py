"""Statistics over many days of trips.

Every aggregate here is a partial aggregate (count, sum, max, mean, HyperLogLog
sketches and quantile summaries), so a station or line holding a large share
of all rows is combined inside each map task before its one shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions import loads as L
from transitlens.functions.times import service_timestamp
from transitlens.operators.elements import elements, stop_visits


def station_hourly_load(visits: DataFrame) -> DataFrame:
    """Mean and greatest load by station, hour of day and weekday/weekend.

    ``visits`` are stop events or a trip table.
    """
    el = stop_visits(visits).filter(
        F.col("stop").isNotNull() & F.col("event_ts").isNotNull() & F.col("load").isNotNull())
    day_type = F.when(F.dayofweek("service_date").between(2, 6), F.lit("weekday")).otherwise(F.lit("weekend"))
    return el.groupBy(
        "mode", F.col("stop").alias("station"), F.hour("event_ts").alias("hour"), day_type.alias("day_type"),
    ).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("load").alias("mean_load"),
        F.max("load").alias("max_load"),
    )


def route_hourly_load(bus_trips: DataFrame) -> DataFrame:
    """Mean and greatest bus load by route, hour of day and weekday/weekend.

    The hour is that of the actual arrival clock, with hours of 24 and more
    folded back into 0-23; stop visits without a load or a readable clock are
    skipped.  Partial aggregates, so a busy route is combined map-side.
    """
    el = elements(bus_trips, trip_cols=["line"])
    hour = F.when(F.col("actual").rlike("^[0-4][0-9]:"), F.substring("actual", 1, 2).try_cast("int") % 24)
    day_type = F.when(F.dayofweek("service_date").between(2, 6), F.lit("weekday")).otherwise(F.lit("weekend"))
    el = el.filter(F.col("line").isNotNull() & F.col("load").isNotNull()).withColumn("hour", hour) \
        .filter(F.col("hour").isNotNull())
    return el.groupBy(F.col("line").alias("route"), F.col("hour").cast("int").alias("hour"),
                      day_type.alias("day_type")).agg(
        F.count(F.lit(1)).alias("events"),
        F.avg("load").alias("mean_load"),
        F.max("load").alias("max_load"),
    )


def line_stop_load(trips: DataFrame) -> DataFrame:
    """Load profile along each line: visits, mean and greatest load per
    ``(mode, line, direction, stop)`` over the span, skipping stop visits
    without a stop or a load.  Partial aggregates only."""
    el = elements(trips, trip_cols=["line", "direction"]).filter(
        F.col("stop").isNotNull() & F.col("load").isNotNull())
    return el.groupBy("mode", "line", "direction", "stop").agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg("load").alias("mean_load"),
        F.max("load").alias("max_load"),
    )


def bus_stop_delays(bus_trips: DataFrame) -> DataFrame:
    """Schedule adherence: visits, mean and greatest delay in seconds of the
    actual against the scheduled arrival, per route, stop and scheduled hour
    (0-23).  Both clocks are placed on the service date, so hours past 24
    compare correctly; visits lacking either readable clock are skipped."""
    el = elements(bus_trips, trip_cols=["line"], keys=["service_date", "trip_key"])
    sched = service_timestamp("service_date", "scheduled")
    actual = service_timestamp("service_date", "actual")
    el = el.select("line", "stop", sched.alias("s"), actual.alias("a")).filter(
        F.col("s").isNotNull() & F.col("a").isNotNull() & F.col("stop").isNotNull())
    delay = F.timestamp_diff("SECOND", F.col("s"), F.col("a"))
    return el.groupBy(F.col("line").alias("route"), "stop", F.hour("s").alias("hour")).agg(
        F.count(F.lit(1)).alias("visits"),
        F.avg(delay).alias("mean_delay_s"),
        F.max(delay).alias("max_delay_s"),
    )


def crowded(trips: DataFrame) -> DataFrame:
    """Adds ``crowded``: the peak load reaches a red or maroon band against
    the effective capacity."""
    band = L.load_band("peak_load", L.effective_capacity("line", "capacity"))
    return trips.withColumn("crowded", F.coalesce(band.isin(list(presets.CROWDED_BANDS)), F.lit(False)))


def line_daily_crowding(trips: DataFrame) -> DataFrame:
    """Trips, crowded trips and the greatest peak per line and day."""
    return crowded(trips).groupBy("mode", "service_date", "line").agg(
        F.count(F.lit(1)).alias("trips"),
        F.count(F.when(F.col("crowded"), F.lit(1))).alias("crowded"),
        F.max("peak_load").alias("max_peak"),
    )


def top_boarding_stops(trips: DataFrame, k: int = 20) -> DataFrame:
    """The ``k`` stops per mode with the most net boardings (sum of positive
    load deltas); ties by stop in code-point order.

    Boardings are summed per ``(mode, stop)`` first, so the ranking window
    sees one row per stop, a set bounded by the network, not the data.
    """
    el = elements(trips).filter(F.col("stop").isNotNull())
    delta = F.col("next_load") - F.col("load0")
    per_stop = el.groupBy("mode", "stop").agg(
        F.sum(F.when(delta > 0, delta).otherwise(F.lit(0))).cast("bigint").alias("boardings"))
    w = Window.partitionBy("mode").orderBy(F.col("boardings").desc(), F.col("stop").asc())
    ranked = per_stop.withColumn("rank", F.row_number().over(w))
    return ranked.filter(F.col("rank") <= k).select("mode", F.col("rank").cast("int").alias("rank"), "stop", "boardings")


def approx_station_load_quantiles(visits: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile of stop loads per station, from stop events or a trip table.

    ``percentile_approx`` keeps a mergeable quantile summary per group, with
    rank error at most ``n / accuracy``.
    """
    el = stop_visits(visits).filter(F.col("stop").isNotNull() & F.col("load").isNotNull())
    g = el.groupBy("mode", "stop").agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("load", [0.5, 0.9], accuracy).alias("q"),
    )
    return g.select("mode", "stop", "n", F.col("q")[0].cast("int").alias("p50"), F.col("q")[1].cast("int").alias("p90"))


def approx_distinct_trips_per_stop(visits: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Approximate number of distinct trips serving each stop (HyperLogLog++), from stop events or a trip table."""
    el = stop_visits(visits).filter(F.col("stop").isNotNull())
    g = el.groupBy("mode", "stop").agg(
        F.approx_count_distinct(F.struct("service_date", "trip_key"), rsd).alias("trips"))
    return g.select("mode", "stop", F.greatest(F.col("trips"), F.lit(1)).cast("bigint").alias("trips"))


def output_counts(trips: DataFrame) -> DataFrame:
    """Trips produced per mode and service day."""
    return trips.groupBy("mode", "service_date").agg(F.count(F.lit(1)).alias("trips"))


def run_report(trips: DataFrame, stops: DataFrame) -> DataFrame:
    """Trips per mode and day, plus one ``stops`` row with the size of the
    bus stop lookup (its ``service_date`` is null)."""
    stop_count = stops.agg(F.count(F.lit(1)).alias("trips")).select(
        F.lit("stops").alias("mode"), F.lit(None).cast("date").alias("service_date"), "trips")
    return output_counts(trips).unionByName(stop_count)
