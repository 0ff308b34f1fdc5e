"""Trip tables built from a folder of feed tables.

A :class:`FeedSet` names a folder holding ``rail_feed``, ``light_rail_feed``,
``ferry_feed``, ``bus_feed``, ``gtfs_routes`` and ``line_names`` and an
optional inclusive range of file dates.  It hands out the cleaned events, the
trips of each mode and the bus dimensions.  Frames are built once per object,
so a plan that uses the same input twice lets Spark reuse the exchange.
"""

from __future__ import annotations

import datetime as dt
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.operators import cleaning, dimensions, trips as trip_ops
from transitlens.operators.elements import elements
from transitlens.sources import tables


def _as_date(d) -> dt.date | None:
    if d is None or isinstance(d, dt.date):
        return d
    return dt.date.fromisoformat(str(d))


def file_names(mode: str, start: dt.date, end: dt.date) -> list[str]:
    """Daily file names of a mode for an inclusive date range (empty when
    ``start`` is after ``end``)."""
    feed = presets.FEED_BY_MODE[mode]
    days = (end - start).days + 1
    return [f"{feed}_{(start + dt.timedelta(days=i)):%Y%m%d}.txt" for i in range(max(days, 0))]


class FeedSet:
    """Feeds of one folder, optionally limited to files dated in a range."""

    def __init__(self, spark: SparkSession, root: str, start=None, end=None,
                 frames: dict[str, DataFrame] | None = None, every_delivery: bool = False):
        """``frames`` replaces stored feed tables by given frames (for example
        one micro-batch of newly landed deliveries), keyed by mode.  With
        ``every_delivery`` trips are built for each delivery from its rows alone,
        and have its landing time as ``delivered_at``."""
        self.spark = spark
        self.root = root
        self.start = _as_date(start)
        self.end = _as_date(end)
        self.frames = dict(frames or {})
        self.every_delivery = every_delivery

    # raw tables ---------------------------------------------------------------
    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.root, name)

    def raw(self, mode: str) -> DataFrame:
        """All deliveries of a mode's files in the date range.

        A range becomes a ``feed_file IN (...)`` filter, which reaches the
        Parquet scan, instead of a computed date comparison.
        """
        feed = self.frames[mode] if mode in self.frames else tables.read_feed(self.spark, self.root, mode)
        if self.start is None and self.end is None:
            return feed
        start = self.start or dt.date(1900, 1, 1)
        end = self.end or dt.date(2999, 12, 31)
        if self.start is None or self.end is None:
            d = tables.with_file_date(feed, mode, "_file_date")
            return d.filter(F.col("_file_date").between(F.lit(start), F.lit(end))).drop("_file_date")
        names = file_names(mode, start, end)
        return feed.filter(F.col("feed_file").isin(names)) if names else feed.limit(0)

    def in_force(self, mode: str) -> DataFrame:
        return tables.each_delivery(self.raw(mode)) if self.every_delivery else tables.in_force(self.raw(mode))

    def file_days(self, mode: str) -> DataFrame:
        """``mode, service_date`` of each day that has a file of the mode."""
        dated = tables.with_file_date(self.raw(mode).select("feed_file").distinct(), mode)
        return dated.where("service_date IS NOT NULL").select(F.lit(mode).alias("mode"), "service_date").distinct()

    @cached_property
    def routes(self) -> DataFrame:
        return self.table("gtfs_routes")

    @cached_property
    def public_routes(self) -> DataFrame:
        return dimensions.public_route_set(self.routes)

    @cached_property
    def route_dimension(self) -> DataFrame:
        return dimensions.route_dimension(self.routes)

    def line_codes(self, mode: str | None = None) -> DataFrame:
        return tables.line_codes(self.spark, self.root, mode)

    # events and trips -----------------------------------------------------------
    def rail_family_events(self, modes=presets.RAIL_FAMILY) -> DataFrame:
        parts = []
        if "rail" in modes:
            parts.append(cleaning.rail_events(self.in_force("rail"), tables.regional_lines(self.spark, self.root)))
        if "light_rail" in modes:
            parts.append(cleaning.light_rail_events(self.in_force("light_rail")))
        if "ferry" in modes:
            parts.append(cleaning.ferry_events(self.in_force("ferry")))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def rail_family_trips(self, modes=presets.RAIL_FAMILY) -> DataFrame:
        """Trips of the rail family, all chosen modes in one shuffle."""
        modes = tuple(m for m in presets.RAIL_FAMILY if m in modes)
        return trip_ops.assemble_rail_family(self.rail_family_events(modes), self.line_codes())

    @cached_property
    def rail_family(self) -> DataFrame:
        return self.rail_family_trips()

    @cached_property
    def bus_rows(self) -> DataFrame:
        return cleaning.bus_rows(self.in_force("bus"), self.public_routes)

    @cached_property
    def bus_trips(self) -> DataFrame:
        return trip_ops.assemble_bus(cleaning.bus_events(self.bus_rows))

    @cached_property
    def stop_dimension(self) -> DataFrame:
        return dimensions.stop_dimension(self.bus_rows)

    def trips(self, modes=presets.ALL_MODES) -> DataFrame:
        """The shared trip table of the chosen modes."""
        fam = [m for m in presets.RAIL_FAMILY if m in modes]
        rail_family = None
        if fam:
            rail_family = self.rail_family if len(fam) == 3 else self.rail_family_trips(fam)
        bus = self.bus_trips if "bus" in modes else None
        return trip_ops.unify_trips(rail_family, bus)

    @cached_property
    def all_trips(self) -> DataFrame:
        return self.trips()

    @cached_property
    def rail_family_unified(self) -> DataFrame:
        return trip_ops.unify_trips(self.rail_family, None)

    @cached_property
    def bus_unified(self) -> DataFrame:
        return trip_ops.unify_trips(None, self.bus_trips)

    @cached_property
    def stop_visits(self) -> DataFrame:
        """Every visit of a stop.  Only buses build trips first, as their rows are chosen within a trip."""
        columns = ["mode", "service_date", "trip_key", "stop", "event_ts", "load"]
        return self.rail_family_events().select(columns).unionByName(elements(self.bus_unified).select(columns))

    def conformed(self, modes=presets.ALL_MODES) -> DataFrame:
        """Raw rows of the in-force deliveries renamed to the shared columns;
        rail rows are reduced to the all-card-types rows first."""
        parts = []
        for m in modes:
            df = self.in_force(m)
            if m == "rail":
                df = cleaning.prefilter_rail_rows(df)
            parts.append(cleaning.conform_feed(df, m))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out
