"""Patterns over many days: bunched vehicles, lasting shifts in load, and how full a timetabled trip usually is."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.loads import effective_capacity, load_band
from transitlens.functions.times import call_time, day_type
from transitlens.operators.services import calls
from transitlens.session import stored

# Costs closer than this count as equal.
_SAME = 0.000001


def vehicle_bunches(trips: DataFrame, share: float = 0.25) -> DataFrame:
    """Longest runs of successive trips that follow each other closely at a stop.

    A gap is short if it is at most ``share`` of the mean gap of the line, direction,
    stop and hour over all days.  Loads are each trip's greatest at the stop.
    """
    line = ["mode", "line", "direction", "stop"]
    order = Window.partitionBy("service_date", *line).orderBy("at", "trip_key")
    gaps = stored(calls(trips).select("service_date", *line, "trip_key", "at", "load", F.hour("at").alias("hour"),
                                      F.timestamp_diff("SECOND", F.lag("at").over(order), F.col("at")).alias("gap")), "gaps")
    usual = gaps.groupBy(*line, "hour").agg(F.avg("gap").alias("mean_gap")).where("mean_gap IS NOT NULL")
    usual = usual.select(*[F.col(c).alias(f"usual_{c}") for c in (*line, "hour")], "mean_gap")
    # A line or direction that is null is a group of its own.
    alike = [F.col(c).eqNullSafe(F.col(f"usual_{c}")) for c in (*line, "hour")]
    close = F.coalesce(F.col("gap") <= share * F.col("mean_gap"), F.lit(False))
    runs = gaps.join(usual, alike, "left").withColumn("close", close).select(
        "*", F.count_if(~F.col("close")).over(order).alias("run"), F.lead("close", 1, False).over(order).alias("followed"))
    # Most trips run alone; they are left out before the runs are grouped, which would hold each of them in memory.
    return (runs.where("close OR followed").groupBy("mode", "service_date", "line", "direction", "stop", "run").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("vehicles"),
        F.min("load").alias("least_load"), F.max("load").alias("greatest_load")).drop("run"))


def usual_trips(trips: DataFrame) -> DataFrame:
    """When each timetabled trip usually calls at each of its stops, and how full it then is.

    Weekdays and weekends are apart.  Times are seconds since the service date
    began.  Groups hold one trip's calls at one stop, a row for each day at most.
    """
    rows = trips.select("mode", "trip_key", "service_date", day_type("service_date").alias("day_type"),
                        effective_capacity("line", "capacity").alias("room"), F.explode("stops").alias("s"))
    began = F.col("service_date").cast("timestamp_ntz")
    days = rows.groupBy("mode", "trip_key", "day_type", "service_date", F.col("s.seq").alias("seq"), F.col("s.stop").alias("stop")).agg(
        F.min(F.timestamp_diff("MICROSECOND", began, call_time(F.col("s")))).alias("time"), F.max("s.load").alias("load"),
        F.first("room").alias("room"))
    return days.groupBy("mode", "trip_key", "day_type", "seq", "stop").agg(
        F.count("*").alias("days"), (F.percentile("time", F.lit(0.5)) / 1e6).alias("usual_seconds"),
        F.percentile("load", F.lit(0.5)).alias("usual_load"),
        F.count_if(load_band("load", "room").isin(*presets.CROWDED_BANDS)).alias("crowded_days"))


def best_cuts(values: np.ndarray, least: int) -> list[int]:
    """Where to cut a series so that the summed spreads of its parts, doubled for every cut, are least.

    A part's spread is the sum of squared deviations from its mean, and it has at
    least ``least`` values.  Of equal sets the one with the fewest cuts is taken,
    then the one that cuts earliest.
    """
    n = len(values)
    values = values - values.mean()
    sums, squares = (np.concatenate([[0.0], np.cumsum(v)]) for v in (values, values * values))

    def spread(start: int, ends: np.ndarray) -> np.ndarray:
        total = sums[ends] - sums[start]
        return np.maximum(squares[ends] - squares[start] - total * total / (ends - start), 0.0)

    def cut_once(rest: np.ndarray) -> np.ndarray:
        """The least spread of the values from each place on, if what follows their first part costs ``rest``."""
        now = np.full(n + 1, np.inf)
        for i in range(n - 2 * least, -1, -1):
            ends = np.arange(i + least, n - least + 1)
            now[i] = np.min(spread(i, ends) + rest[ends])
        return now

    whole = np.array([spread(i, np.array([n]))[0] if n - i >= least else np.inf for i in range(n)] + [np.inf])
    # With any number of cuts; no set of cuts leaves less.
    freely = whole.copy()
    for i in range(n - 2 * least, -1, -1):
        ends = np.arange(i + least, n - least + 1)
        freely[i] = min(whole[i], np.min(spread(i, ends) + freely[ends]))
    # rest[k][i]: the least spread of the values from i on with k cuts.
    rest, best = [whole], whole[0]
    while best > _SAME and len(rest) < n // least and 2.0 ** len(rest) * freely[0] <= best + _SAME:
        rest.append(cut_once(rest[-1]))
        best = min(best, 2.0 ** (len(rest) - 1) * rest[-1][0])
    cuts = next(k for k, r in enumerate(rest) if 2.0 ** k * r[0] <= best + _SAME)
    at, used, found = 0, 0.0, []
    for left in range(cuts - 1, -1, -1):
        ends = np.arange(at + least, n - least + 1)
        total = 2.0 ** cuts * (used + spread(at, ends) + rest[left][ends])
        end = int(ends[np.argmax(total <= best + _SAME)])
        used += float(spread(at, np.array([end]))[0])
        found.append(end)
        at = end
    return found


def load_shifts(trips: DataFrame, least_days: int = 4) -> DataFrame:
    """The stretches of days on which a line was steadily as full, per weekdays and weekends.

    A line's series has one value a day, the mean peak load of its trips, so a
    task holds one value for each day of the span.
    """
    line = ["mode", "line", "day_type"]
    days = trips.groupBy("mode", "line", "service_date").agg(F.avg("peak_load").alias("peak")).withColumn("day_type", day_type("service_date"))

    def split(table: pa.Table) -> pa.Table:
        table = table.sort_by("service_date")
        peaks = table["peak"].to_numpy()
        bounds = [0, *(best_cuts(peaks, least_days) if len(peaks) >= 2 * least_days else []), len(peaks)]
        own = {c: table[c][0].as_py() for c in line}
        return pa.Table.from_pylist([
            {**own, "starts_on": table["service_date"][a].as_py(), "ends_on": table["service_date"][b - 1].as_py(), "days": b - a,
             "mean_peak": float(peaks[a:b].mean())} for a, b in zip(bounds[:-1], bounds[1:], strict=True)], schema=pa.schema([
                 *[(c, pa.string()) for c in line], ("starts_on", pa.date32()), ("ends_on", pa.date32()), ("days", pa.int64()),
                 ("mean_peak", pa.float64())]))

    return days.groupBy(*line).applyInArrow(
        split, "mode string, line string, day_type string, starts_on date, ends_on date, days long, mean_peak double")
