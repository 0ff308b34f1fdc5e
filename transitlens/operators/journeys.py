"""How passengers travel: how soon they can be anywhere, and where those aboard came from and go to."""

from __future__ import annotations

from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.functions.times import call_time
from transitlens.operators.trips import TRIP_KEY
from transitlens.session import stored

_DAY = ["mode", "service_date"]


def _ride(trips: pa.Table, reached: pa.Table) -> pa.Table:
    """The earliest arrivals with one more ride, on some trips of one day, from the stops reached so far."""
    calls = trips["calls"].combine_chunks()
    trip = np.repeat(np.arange(len(calls)), calls.value_lengths().to_numpy())
    stop, at = (calls.flatten().field(i) for i in (0, 1))
    at = at.cast(pa.int64()).to_numpy()
    names = pa.concat_arrays([stop, reached["stop"].combine_chunks()]).dictionary_encode()
    codes = names.indices.to_numpy()
    stop, known = codes[:len(stop)], codes[len(stop):]
    order = np.lexsort((at, stop))
    first = np.searchsorted(stop[order], np.arange(len(names.dictionary) + 1))
    origins = reached["from_stop"].combine_chunks().dictionary_encode()
    since, origin = reached["arrives_at"].cast(pa.int64()).to_numpy(), origins.indices.to_numpy()
    by_origin = np.argsort(origin, kind="stable")
    cuts = np.searchsorted(origin[by_origin], np.arange(len(origins.dictionary) + 1))
    never, found = np.iinfo(np.int64).max, []
    for k in range(len(origins.dictionary)):
        boarded = np.full(len(calls), never)
        for i in by_origin[cuts[k]:cuts[k + 1]]:
            there = order[first[known[i]]:first[known[i] + 1]]
            there = there[np.searchsorted(at[there], since[i]):]
            np.minimum.at(boarded, trip[there], at[there])
        on = at > boarded[trip]
        best = np.full(len(names.dictionary), never)
        np.minimum.at(best, stop[on], at[on])
        to = np.flatnonzero(best < never)
        found.append((np.full(len(to), k), to, best[to]))
    start, to, best = (np.concatenate(x) if x else np.zeros(0, np.int64) for x in (zip(*found, strict=True) if found else ((), (), ())))
    day = {c: pa.repeat(trips[c][0], len(to)) if len(to) else trips[c].slice(0, 0) for c in _DAY}
    return pa.table({**day, "from_stop": origins.dictionary.take(pa.array(start)), "stop": names.dictionary.take(pa.array(to)),
                     "arrives_at": pa.array(best, pa.int64()).cast(pa.timestamp("us"))})


def earliest_arrivals(trips: DataFrame, leaving: str = "08:00", stations: list[str] | None = None,
                      slice_trips: int = 20_000) -> DataFrame:
    """The earliest arrival at every other stop for a passenger who leaves each stop at ``leaving``.

    Each round adds one ride.  It starts from the stops that the round before
    reached sooner than any round until then, boards each trip as early as it
    can, and keeps the arrivals that are better still.  So the first round with
    the final time has the least number of rides.  Rounds end when nothing improves.
    A day's trips are dealt into slices of about ``slice_trips``, and a slice returns
    only its earliest arrival for every two stops, so what a round shuffles
    is the trips themselves and not every passenger on every trip.
    Changes need no time, and elements without a stop or a time are skipped.
    """
    hour, minute = (int(x) for x in leaving.split(":"))
    start = F.col("service_date").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.lit(hour), F.lit(minute))
    timed = F.transform("stops", lambda s: F.struct(s["stop"].alias("stop"), call_time(s).alias("at")))
    calls = stored(trips.where("trip_key IS NOT NULL").select(*TRIP_KEY, F.filter(
        timed, lambda c: c["stop"].isNotNull() & (c["at"] >= start)).alias("calls")).where("size(calls) > 0"), "calls")
    most = calls.groupBy(*_DAY).count().agg(F.max("count")).first()[0] or 0
    slices = most // slice_trips + 1
    dealt = calls.select(*_DAY, F.pmod(F.xxhash64("trip_key"), F.lit(slices)).cast("int").alias("slice"), "calls")
    origins = calls.select(*_DAY, F.explode("calls.stop").alias("stop")).distinct().withColumn("from_stop", F.col("stop"))
    if stations is not None:
        origins = origins.where(F.col("stop").isin(list(stations)))
    rounds = [stored(origins.select(*_DAY, "from_stop", "stop", start.alias("arrives_at"), F.lit(0).alias("rides")), "arrivals")]
    place = [*_DAY, "from_stop", "stop"]
    part = [*_DAY, "slice"]
    while not rounds[-1].isEmpty():
        begun = rounds[-1].select(*place, "arrives_at", F.explode(F.sequence(F.lit(0), F.lit(slices - 1))).alias("slice"))
        reached = (dealt.groupBy(*part).cogroup(begun.groupBy(*part))
                   .applyInArrow(_ride, "mode string, service_date date, from_stop string, stop string, arrives_at timestamp_ntz")
                   .groupBy(*place).agg(F.min("arrives_at").alias("arrives_at")))
        known = reduce(DataFrame.union, rounds).groupBy(*place).agg(F.min("arrives_at").alias("known_at"))
        better = reached.join(known, place, "left").where("known_at IS NULL OR arrives_at < known_at")
        rounds.append(stored(better.select(*place, "arrives_at", F.lit(len(rounds)).alias("rides")), "arrivals"))
    best = reduce(DataFrame.union, rounds).groupBy(*place).agg(F.min(F.struct("arrives_at", "rides")).alias("best"))
    return best.where("stop != from_stop").select(*_DAY, "from_stop", F.col("stop").alias("to_stop"), "best.*")


def passenger_flows(trips: DataFrame, least: float = 0.000001) -> DataFrame:
    """Estimated passengers between every two stops of each line and direction, over all trips.

    Loads are those on arrival, so the next load tells how many are aboard on
    leaving.  A rise boards; a fall alights, in equal proportion from all
    aboard, whenever they boarded.  Everyone leaves at the last stop.  Elements without a stop or a load
    are skipped, and sums below ``least`` are left out.
    """
    known = F.filter("stops", lambda s: s["stop"].isNotNull() & s["load"].isNotNull())
    leaving = F.transform("known", lambda s, i: F.coalesce(F.get("known", i + 1)["load"], F.lit(0)).cast("double"))
    rows = trips.select("mode", "line", "direction", known.alias("known")).withColumn("aboard", leaving)

    def ride_on(so_far, at):
        """Of those who boarded at one stop, how many alight at the stop ``at`` and how many stay."""
        stay = so_far["left"] * F.coalesce(F.least(F.lit(1.0), F.try_divide(F.get("aboard", at), F.get("aboard", at - 1))), F.lit(0.0))
        leg = F.struct(F.get("known", at)["stop"].alias("to_stop"), (so_far["left"] - stay).alias("passengers"))
        return F.struct(stay.alias("left"), F.array_append(so_far["legs"], leg).alias("legs"))

    # One row for each stop where someone boards.
    boards = F.transform("aboard", lambda a, i: F.struct(i.alias("at"), (a - F.coalesce(F.get("aboard", i - 1), F.lit(0.0))).alias("boarding")))
    boardings = (rows.withColumn("b", F.explode(boards)).where("b.boarding > 0")
                 .withColumn("from_stop", F.get("known", F.col("b.at"))["stop"]))
    legs = F.aggregate(
        F.sequence(F.col("b.at") + 1, F.size("known") - 1),
        F.struct(F.col("b.boarding").alias("left"), F.array().cast("array<struct<to_stop:string,passengers:double>>").alias("legs")),
        ride_on, lambda total: total["legs"])
    return (boardings.select("mode", "line", "direction", "from_stop", F.inline(legs)).where("passengers > 0")
            .groupBy("mode", "line", "direction", "from_stop", "to_stop").agg(F.sum("passengers").alias("passengers"))
            .where(F.col("passengers") >= least))
