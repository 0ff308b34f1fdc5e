"""Trip documents in the legacy JSON layout.

Rail-family documents carry ``TRIP_NAME, LINE, ORIG_STN, DEST_STN, TIME,
SEAT_CAPACITY, SEGMENT_DIRECTION, STOPS`` with stops as ``[seq, station,
time, load]``; bus documents carry ``TRIP_ID, ROUTE, TIME, CAPACITY,
DIRECTION, DEPOT, BUS_TYPE, PEAK_LOAD, STOPS`` with stops as ``[seq, stop,
scheduled, actual, load]``.  Tuples mix numbers and text, so they are built
as ``array<variant>``; missing values are written as JSON ``null``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from transitlens import presets
from transitlens.operators.trips import TRIP_KEY


def _v(c: Column) -> Column:
    return c.cast("variant")


def trip_document() -> Column:
    """JSON text of a trip row of the shared trip table."""
    rail_stops = F.transform("stops", lambda s: F.array(
        _v(s["seq"]), _v(s["stop"]), _v(F.date_format(s["event_ts"], presets.FEED_TS_FORMAT)), _v(s["load"])))
    bus_stops = F.transform("stops", lambda s: F.array(
        _v(s["seq"]), _v(s["stop"]), _v(s["scheduled"]), _v(s["actual"]), _v(s["load"])))
    rail = F.struct(
        F.col("trip_name").alias("TRIP_NAME"), F.col("line").alias("LINE"),
        F.col("origin").alias("ORIG_STN"), F.col("destination").alias("DEST_STN"),
        F.date_format("start_ts", presets.FEED_TS_FORMAT).alias("TIME"),
        F.col("capacity").alias("SEAT_CAPACITY"), F.col("direction").alias("SEGMENT_DIRECTION"),
        rail_stops.alias("STOPS"),
    )
    bus = F.struct(
        F.col("trip_name").alias("TRIP_ID"), F.col("line").alias("ROUTE"),
        F.col("start_time").alias("TIME"), F.col("capacity").alias("CAPACITY"),
        F.col("direction").alias("DIRECTION"), F.col("depot").alias("DEPOT"),
        F.col("bus_type").alias("BUS_TYPE"), F.col("peak_load").alias("PEAK_LOAD"),
        bus_stops.alias("STOPS"),
    )
    opts = {"ignoreNullFields": "false"}
    return F.when(F.col("mode") == "bus", F.to_json(bus, opts)).otherwise(F.to_json(rail, opts))


def trip_documents(trips: DataFrame) -> DataFrame:
    """``(mode, service_date, trip_key, doc)`` for every trip."""
    return trips.select(*TRIP_KEY, trip_document().alias("doc"))


def write_trips_json(trips: DataFrame, path: str, gzip: bool = False, layout: str = "lines") -> DataFrame:
    """Writes trip documents, one folder per mode and day.

    ``layout='lines'`` writes one document per line from every task;
    ``layout='array'`` writes each mode and day as a single JSON array, as
    older day viewers load it (one task per day, a day's trips being
    bounded).  Reruns replace only the mode/day folders they contain
    (dynamic partition overwrite).  Returns the documents.
    """
    docs = trip_documents(trips)
    out = docs.select("mode", "service_date", "doc")
    if layout == "array":
        out = out.groupBy("mode", "service_date").agg(
            F.concat(F.lit("["), F.array_join(F.collect_list("doc"), ","), F.lit("]")).alias("doc"))
    elif layout != "lines":
        raise ValueError(f"layout must be 'lines' or 'array', not {layout!r}")
    writer = (out.write.mode("overwrite")
              .option("partitionOverwriteMode", "dynamic").partitionBy("mode", "service_date"))
    if gzip:
        writer = writer.option("compression", "gzip")
    writer.text(path)
    return docs


_DOC_SCHEMA = T.StructType([
    T.StructField(n, T.StringType()) for n in (
        "TRIP_NAME", "TRIP_ID", "LINE", "ROUTE", "ORIG_STN", "DEST_STN", "TIME", "SEAT_CAPACITY",
        "CAPACITY", "SEGMENT_DIRECTION", "DIRECTION", "DEPOT", "BUS_TYPE", "PEAK_LOAD")
] + [T.StructField("STOPS", T.ArrayType(T.ArrayType(T.StringType())))])


def _nan_null(c: Column) -> Column:
    return F.when(~c.isin("NaN", "nan"), c)


def read_trips_json(spark: SparkSession, path: str) -> DataFrame:
    """Loads trip documents (plain or gzipped) written by :func:`write_trips_json`.

    ``mode`` and ``service_date`` come from the folder names.  Stop tuples
    are read as text and typed by position; ``NaN`` in any form is null.
    """
    schema = T.StructType(_DOC_SCHEMA.fields + [T.StructField("mode", T.StringType()),
                                                T.StructField("service_date", T.DateType())])
    raw = (spark.read.schema(schema)
           .option("allowNonNumericNumbers", "true").json(path))
    is_bus = F.col("mode") == "bus"

    def stop(t):
        at = lambda i: _nan_null(F.get(t, i))
        return F.struct(
            at(0).try_cast("int").alias("seq"), at(1).alias("stop"),
            F.when(~is_bus, at(2)).alias("event_ts"),
            F.when(is_bus, at(2)).alias("scheduled"),
            F.when(is_bus, at(3)).alias("actual"),
            F.when(is_bus, at(4)).otherwise(at(3)).try_cast("int").alias("load"),
        )

    return raw.select(
        "mode", "service_date",
        F.coalesce("TRIP_NAME", "TRIP_ID").alias("trip_name"),
        F.coalesce("LINE", "ROUTE").alias("line"),
        F.col("ORIG_STN").alias("origin"), F.col("DEST_STN").alias("destination"),
        _nan_null(F.col("TIME")).alias("time"),
        F.coalesce("SEAT_CAPACITY", "CAPACITY").try_cast("int").alias("capacity"),
        F.coalesce("SEGMENT_DIRECTION", "DIRECTION").alias("direction"),
        F.col("DEPOT").alias("depot"), F.col("BUS_TYPE").alias("bus_type"),
        F.col("PEAK_LOAD").try_cast("int").alias("peak_load"),
        F.transform("STOPS", stop).alias("stops"),
    )
