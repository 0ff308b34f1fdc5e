"""Bus stops within walking distance of each other."""

from __future__ import annotations

from itertools import product

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens.operators.joins import broadcast_if_small

EARTH_METRES = 6_371_000.0


def _degrees(text: str, limit: int) -> Column:
    """A plain decimal number of degrees within the limit, else null."""
    value = F.when(F.trim(text).rlike(r"^[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)$"), F.trim(text).cast("double"))
    return F.when(F.abs(value) <= limit, value)


def nearby_stops(stops: DataFrame, trips: DataFrame, metres: float = 500.0) -> DataFrame:
    """Every ordered pair of different stops at most ``metres`` apart, with the number of lines gained by walking there.

    Stops are points in space, put into cubes a little wider than ``metres``, so
    near ones lie in the same or adjoining cubes, also at the poles and across
    the 180th meridian.  Only those are joined; the great-circle distance then
    decides.  Stops without an id or usable coordinates are left out.
    """
    lat, lon = F.radians("lat"), F.radians("lon")
    space = [F.cos(lat) * F.cos(lon), F.cos(lat) * F.sin(lon), F.sin(lat)]
    width = max(metres, 1.0) * 1.001
    points = (stops.where("stop_id IS NOT NULL").select("stop_id", _degrees("lat", 90).alias("lat"), _degrees("lon", 180).alias("lon"))
              .where("lat IS NOT NULL AND lon IS NOT NULL")
              .select("stop_id", "lat", "lon", *[F.floor(c * EARTH_METRES / width).alias(n) for c, n in zip(space, "xyz", strict=True)]))
    around = F.explode(F.array(*[F.struct(*[(F.col(c) + o).alias(c) for c, o in zip("xyz", step, strict=True)])
                                 for step in product((-1, 0, 1), repeat=3)]))
    others = points.select(F.col("stop_id").alias("near_stop_id"), F.col("lat").alias("near_lat"), F.col("lon").alias("near_lon"),
                           around.alias("cube")).select("near_stop_id", "near_lat", "near_lon", "cube.*")
    near_lat, near_lon = F.radians("near_lat"), F.radians("near_lon")
    half = F.pow(F.sin((lat - near_lat) / 2), 2) + F.cos(lat) * F.cos(near_lat) * F.pow(F.sin((lon - near_lon) / 2), 2)
    pairs = (points.join(others, ["x", "y", "z"]).where("stop_id != near_stop_id")
             .withColumn("metres", 2 * EARTH_METRES * F.asin(F.sqrt(F.least(half, F.lit(1.0))))).where(F.col("metres") <= metres))

    served = broadcast_if_small(trips.select("line", F.explode("stops.stop").alias("stop_id")).where("stop_id IS NOT NULL")
                                .groupBy("stop_id").agg(F.collect_set("line").alias("lines")))
    there = served.select(F.col("stop_id").alias("near_stop_id"), F.col("lines").alias("near_lines"))
    none = F.array().cast("array<string>")
    gained = F.size(F.array_except(F.coalesce("near_lines", none), F.coalesce("lines", none)))
    return (pairs.join(served, "stop_id", "left").join(there, "near_stop_id", "left")
            .select("stop_id", "near_stop_id", "metres", gained.cast("long").alias("new_routes")))
