"""Bus route and stop dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.text import stop_name_from_description

STOP_COLUMNS = ["stop_id", "name", "suburb", "lat", "lon"]


def public_route_set(routes: DataFrame, route_type: int = presets.PUBLIC_BUS_ROUTE_TYPE,
                     excluded=presets.EXCLUDED_BUS_ROUTES) -> DataFrame:
    """Distinct public bus short names: the route type, minus the shuttles.

    Names compare exactly; the empty name is a value.
    """
    return (routes.filter(F.col("route_type") == route_type)
            .select(F.col("route_short_name").alias("route"))
            .filter(~F.col("route").isin(list(excluded)))
            .distinct())


def route_dimension(routes: DataFrame, route_type: int = presets.PUBLIC_BUS_ROUTE_TYPE) -> DataFrame:
    """Short name to long name of public bus routes; the last line of the
    routes file wins among duplicates, even with a null long name.  The
    shuttle routes stay in this lookup."""
    return (routes.filter(F.col("route_type") == route_type)
            .groupBy(F.col("route_short_name").alias("route"))
            .agg(F.max_by("route_long_name", "src_line").alias("long_name")))


def _stop_values(rows: DataFrame, order) -> DataFrame:
    first = rows.filter(F.col("transit_stop").isNotNull()).groupBy(
        F.col("transit_stop").alias("stop_id")
    ).agg(F.min_by(F.struct("transit_stop_description", "suburb", "latitude", "longitude"), order).alias("v"))
    return first.select(
        "stop_id",
        stop_name_from_description("v.transit_stop_description").alias("name"),
        F.col("v.suburb").alias("suburb"),
        F.col("v.latitude").alias("lat"),
        F.col("v.longitude").alias("lon"),
    )


def stop_dimension(bus_rows: DataFrame) -> DataFrame:
    """One row per bus stop id from its first row by ``(file date, row_id)``.

    ``bus_rows`` are the cleaned in-force rows before the per-sequence
    choice (``cleaning.bus_rows``).  ``min_by`` is a partial aggregate, so a
    stop that appears in a large share of rows is combined map-side.
    """
    return _stop_values(bus_rows, F.struct("service_date", "row_id"))


def daily_stops(bus_rows: DataFrame) -> DataFrame:
    """The first row of each bus stop on each service day, as a stop lookup row with its ``row_id``."""
    first = bus_rows.filter(F.col("transit_stop").isNotNull()).groupBy(
        "service_date", F.col("transit_stop").alias("stop_id")).agg(_first_row())
    return first.select("service_date", *_stop_row())


def _first_row() -> Column:
    return F.min_by(F.struct("transit_stop_description", "suburb", "latitude", "longitude", "row_id"),
                    "row_id").alias("v")


def _stop_row() -> list[Column]:
    return [F.col("stop_id"), stop_name_from_description("v.transit_stop_description").alias("name"),
            F.col("v.suburb").alias("suburb"), F.col("v.latitude").alias("lat"), F.col("v.longitude").alias("lon"),
            F.col("v.row_id").alias("row_id")]


def first_stops(daily: DataFrame) -> DataFrame:
    """The stop lookup of all days in ``daily``: each stop as it first appeared."""
    first = daily.filter(F.col("stop_id").isNotNull()).groupBy("stop_id").agg(
        F.min_by(F.struct("name", "suburb", "lat", "lon"), F.struct("service_date", "row_id")).alias("v"))
    return first.select("stop_id", "v.*")


def delivery_stops(bus_rows: DataFrame) -> DataFrame:
    """The first row of each bus stop in each delivery, as a stop lookup row with its origin."""
    first = bus_rows.filter(F.col("transit_stop").isNotNull()).groupBy(
        "landed_at", "service_date", F.col("transit_stop").alias("stop_id")
    ).agg(_first_row())
    return first.select("landed_at", "service_date", *_stop_row())
