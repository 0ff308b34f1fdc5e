"""Per-stop series of trips.

Trips hold their stops as an ordered array, so "the next stop" is the next
array element.  Loads, deltas, departure loads and downsampled series are
computed with higher-order functions on that array and then unnested: no
window, sort or shuffle is needed once trips exist.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.operators.trips import TRIP_KEY

_ELEMENT_FIELDS = ["seq", "stop", "event_ts", "scheduled", "actual", "load"]


def _loads() -> Column:
    return F.transform("stops", lambda s: F.coalesce(s["load"], F.lit(0)))


def with_loads(trips: DataFrame, name: str = "_loads") -> DataFrame:
    """Adds the trip's loads with null read as 0, computed once per trip so
    that per-element lambdas read it instead of rebuilding it."""
    return trips.withColumn(name, _loads())


def elements(trips: DataFrame, trip_cols=(), keys=TRIP_KEY) -> DataFrame:
    """One row per stop element with its 1-based ``pos`` and neighbours.

    Adds ``load0`` (null read as 0), ``next_load`` (the next element's
    ``load0``, 0 after the last) and ``next_by_seq`` (``load0`` of the element
    at position ``seq + 1``, 0 if none).  Trips with no stops give no rows.
    Each element reads its neighbours by index in O(1).
    """
    names = trips.schema["stops"].dataType.elementType.names
    fields = [f for f in _ELEMENT_FIELDS if f in names]
    loads = F.col("_loads")
    arr = F.transform("stops", lambda s, i: F.struct(
        (i + 1).alias("pos"),
        *[s[f].alias(f) for f in fields],
        F.coalesce(s["load"], F.lit(0)).alias("load0"),
        F.coalesce(F.get(loads, i + 1), F.lit(0)).alias("next_load"),
        F.coalesce(F.get(loads, s["seq"]), F.lit(0)).alias("next_by_seq"),
    ))
    return with_loads(trips).select(*keys, *trip_cols, F.inline(arr))


def stop_visits(table: DataFrame) -> DataFrame:
    """One row per visit of a stop: those of a trip table, or ``table`` itself if it has no trips."""
    return elements(table) if "stops" in table.columns else table


def explode_stops(trips: DataFrame) -> DataFrame:
    """Unnests trips into one row per stop with its position."""
    return trips.select(*TRIP_KEY, F.posexplode("stops").alias("pos", "s")).select(
        *TRIP_KEY, (F.col("pos") + 1).cast("int").alias("pos"),
        *[F.col(f"s.{f}").alias(f) for f in _ELEMENT_FIELDS],
    )


def load_delta(trips: DataFrame, by_seq_index: bool = False) -> DataFrame:
    """Change of load to the next stop (net boardings there).

    Null loads count as 0 and the load after the last stop is 0, so a trip's
    deltas sum to minus its first load.  With ``by_seq_index`` the next load
    is the element at position ``seq + 1`` instead, as older viewers read it.
    """
    nxt = F.col("next_by_seq") if by_seq_index else F.col("next_load")
    return elements(trips).select(
        *TRIP_KEY, F.col("pos").cast("int").alias("pos"), "seq",
        F.col("load0").cast("int").alias("load"), (nxt - F.col("load0")).cast("int").alias("delta"))


def departure_load(trips: DataFrame) -> DataFrame:
    """Load on leaving each stop: the next element's load, 0 at the last."""
    return elements(trips).select(
        *TRIP_KEY, F.col("pos").cast("int").alias("pos"), F.col("load0").cast("int").alias("load"),
        F.col("next_load").cast("int").alias("departure_load"))


def rail_empty_flag(loads_col: str = "_loads") -> Column:
    """True when every departure load is 0, i.e. all loads after the first
    (reads the loads column made by :func:`with_loads`)."""
    loads = F.col(loads_col)
    return F.forall(F.slice(loads, 2, F.greatest(F.size(loads), F.lit(1))), lambda x: x == 0)


def downsample_array(loads_col: str = "_loads", max_points: int | None = presets.SERIES_MAX_POINTS,
                     step: int | None = None) -> Column:
    """Downsampled load series of a trip as an array of
    ``struct(point, first_pos, value, is_tail)``, from the loads column made
    by :func:`with_loads`.

    With ``n`` loads and ``step = ceil(n / max_points)`` (or a fixed
    ``step``), window ``w`` averages positions ``(w-1)*step+1`` to
    ``min(w*step, n)`` over its true size.  Unless ``n % step == 1`` the last
    load is appended as a tail point.
    """
    loads = F.col(loads_col)
    n = F.size(loads)
    st = F.lit(step) if step else F.ceil(n / F.lit(max_points)).cast("int")
    n_windows = F.ceil(n / st).cast("int")

    def window(w):
        part = F.slice(loads, (w - 1) * st + 1, st)
        total = F.aggregate(part, F.lit(0).cast("bigint"), lambda acc, x: acc + x)
        return F.struct(
            w.alias("point"),
            ((w - 1) * st + 1).alias("first_pos"),
            (total.cast("double") / F.size(part)).alias("value"),
            F.lit(False).alias("is_tail"),
        )

    windows = F.transform(F.sequence(F.lit(1), n_windows), window)
    tail = F.array(F.struct(
        (n_windows + 1).alias("point"), n.alias("first_pos"),
        F.element_at(loads, -1).cast("double").alias("value"), F.lit(True).alias("is_tail"),
    ))
    with_tail = F.when(n % st == 1, windows).otherwise(F.concat(windows, tail))
    return F.when(n > 0, with_tail)


def downsample_profile(trips: DataFrame, max_points: int = presets.SERIES_MAX_POINTS,
                       step: int | None = None) -> DataFrame:
    """One row per point of each trip's downsampled load series."""
    t = with_loads(trips)
    return t.select("service_date", "trip_key", F.inline(downsample_array("_loads", max_points, step))).select(
        "service_date", "trip_key", F.col("point").cast("int").alias("point"),
        F.col("first_pos").cast("int").alias("first_pos"), "value", "is_tail")


def empty_trip_flags(trips: DataFrame, max_points: int = presets.SERIES_MAX_POINTS) -> DataFrame:
    """Trips whose displayed series is zero throughout.

    Rail family: every departure load is 0 (the first stop's load is
    ignored).  Bus: every point of the downsampled series is 0.
    """
    bus_empty = F.forall(downsample_array("_loads", max_points), lambda p: p["value"] == 0)
    return with_loads(trips).filter(F.size("stops") > 0).select(
        *TRIP_KEY,
        F.when(F.col("mode") == "bus", bus_empty).otherwise(rail_empty_flag()).alias("empty"),
    )


def first_visit(trips: DataFrame) -> DataFrame:
    """When each trip first calls at each station, and how often it calls.

    Stops are ordered by ``(seq, row_id)`` inside trips, so the least
    position is the least ``(seq, pos)``.  Grouping by trip and station is
    clustered by the trip key, so it reuses the trips' partitioning.
    """
    el = elements(trips).filter(F.col("stop").isNotNull())
    return el.groupBy(*TRIP_KEY, F.col("stop").alias("station")).agg(
        F.min_by("event_ts", "pos").alias("first_ts"),
        F.count(F.lit(1)).alias("visits"),
    )
