"""Mergeable daily summaries of each stop, and figures over any range of days from them.

A summary holds a sketch of the trips that called, so a trip that runs on several
days counts once, and how many calls had each load.  Loads are numbers of people
in a vehicle, so a stop has few different ones however many calls it has.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.operators.trips import TRIP_KEY

STOP_DAY_SCHEMA = "mode string, service_date date, stop string, trips binary, loads array<struct<load:int, n:bigint>>"

# 2^12 registers estimate distinct trips with a standard error of 1.6%.
_SKETCH_BITS = 12


def stop_days(trips: DataFrame) -> DataFrame:
    """One summary per mode, service day and stop.

    Calls without a stop, and trips without calls, are kept under a null stop, so
    the summaries of a mode span all days on which it ran.
    """
    visits = trips.select(*TRIP_KEY, F.explode_outer("stops").alias("s")).select(*TRIP_KEY, "s.stop", "s.load")
    by_load = visits.groupBy("mode", "service_date", "stop", "load").agg(
        F.hll_sketch_agg(F.xxhash64("trip_key"), _SKETCH_BITS).alias("trips"), F.count("*").alias("n"))
    # collect_list leaves out the nulls of calls without a load.
    loads = F.collect_list(F.when(F.col("load").isNotNull(), F.struct("load", "n")))
    return by_load.groupBy("mode", "service_date", "stop").agg(F.hll_union_agg("trips").alias("trips"), loads.alias("loads"))


def _load_at(percent: int) -> Column:
    """The load that ``percent`` of the counted calls do not exceed, from ``loads`` in ascending order."""
    def step(done: Column, x: Column) -> Column:
        seen = done["seen"] + x["n"]
        reached = done["load"].isNull() & (100 * seen >= percent * F.col("n"))
        return F.struct(seen.alias("seen"), F.when(reached, x["load"]).otherwise(done["load"]).alias("load"))

    start = F.struct(F.lit(0).cast("bigint").alias("seen"), F.lit(None).cast("int").alias("load"))
    return F.aggregate("loads", start, step)["load"]


def rolling_stop_load(summaries: DataFrame, days: int = 7) -> DataFrame:
    """How busy and how full each stop was over the ``days`` days up to each date.

    ``last_day`` is every date from a mode's first to its last service day on which
    the stop had a call within the days before.  Each summary goes to the ``days``
    dates it counts for, so a group holds ``days`` summaries at most.
    """
    span = summaries.groupBy("mode").agg(F.max("service_date").alias("span_end"))
    until = F.least(F.date_add("service_date", days - 1), F.col("span_end"))
    counted = (summaries.where("stop IS NOT NULL").join(F.broadcast(span), "mode")
               .withColumn("last_day", F.explode(F.sequence("service_date", until))))
    merged = counted.groupBy("mode", "stop", "last_day").agg(
        F.greatest(F.hll_sketch_estimate(F.hll_union_agg("trips")), F.lit(1)).cast("bigint").alias("trips"),
        F.array_sort(F.flatten(F.collect_list("loads"))).alias("loads"))
    n = F.aggregate("loads", F.lit(0).cast("bigint"), lambda total, x: total + x["n"])
    return merged.withColumn("n", n).select("mode", "stop", "last_day", "trips", "n", _load_at(50).alias("p50"), _load_at(90).alias("p90"))
