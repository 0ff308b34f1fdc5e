"""Incremental ingestion of landed feed deliveries with Structured Streaming.

A delivery is all rows with one ``(feed_file, landed_at)``; it may land in
several files, and a run may start while it is still landing.  A file stream per
mode picks up what has landed; ``foreachBatch`` then:

1. adds the rows that trips are built from to the received rows, stored by batch;
2. rebuilds the trips of every delivery that got rows in this batch, from all
   rows received for it, and stores them by mode, service day and delivery;
3. for buses, merges the delivery's stops into the stop lookup, never
   changing a stop that an earlier delivery brought;
4. adds the deliveries to the delivery log, which tells later batches where to
   find their earlier rows.

The streams of all modes run side by side and write to folders of their own.

Readers take each day's trips from its latest delivery in the log.  So a later
delivery replaces its day, even with no trips at all, an earlier one that
arrives late never overrides it, and the trips of replaced deliveries still
tell when a trip was first crowded.  A replayed batch replaces its own
partitions with the same rows, so a restart from the checkpoint neither loses
nor repeats a delivery.  The output folder and the checkpoint belong together:
start both anew or neither.
"""

from __future__ import annotations

import os
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.times import file_date
from transitlens.operators import cleaning, dimensions, stats
from transitlens.operators.joins import broadcast_if_small
from transitlens.operators.trips import TRIP_COLUMNS, TRIP_KEY, TRIP_SCHEMA
from transitlens.plans.backfill import write_partitioned
from transitlens.plans.feeds import FeedSet
from transitlens.sources import landed, tables
from transitlens.sources.delimited import read_records
from transitlens.sources.tables import DELIVERED_AT


# Columns of Spark's file listing source.
_FILES = "path string, modificationTime timestamp, length long, content binary"
_DELIVERY = "feed_file string, landed_at timestamp_ntz"


class IngestLayout:
    """Paths of the tables maintained by the ingestion."""

    def __init__(self, out: str):
        self.out = out.rstrip("/")
        self.received = f"{self.out}/received"
        self.trips = f"{self.out}/trips"
        self.stops = f"{self.out}/stops"
        self.deliveries = f"{self.out}/deliveries"


def _exists(spark: SparkSession, path: str) -> bool:
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def apply_batch(spark: SparkSession, batch: DataFrame, batch_id: int, mode: str, tables_root: str,
                layout: IngestLayout, build=("trips", "stops")) -> None:
    """Applies the rows of one micro-batch of one mode."""
    received, log = f"{layout.received}/{mode}", f"{layout.deliveries}/mode={mode}"
    kept = cleaning.prefilter_rail_rows(batch) if mode == "rail" else batch
    kept.write.mode("overwrite").parquet(f"{received}/batch={batch_id}")
    # A rail delivery counts even if none of its rows is kept.
    arrived = batch if mode == "rail" else spark.read.schema(batch.schema).parquet(f"{received}/batch={batch_id}")
    touched = spark.createDataFrame(arrived.select("feed_file", "landed_at").distinct().collect(), _DELIVERY)
    batches = {batch_id}
    if _exists(spark, log):
        earlier = spark.read.schema(f"{_DELIVERY}, batch long").parquet(log).join(F.broadcast(touched), ["feed_file", "landed_at"], "left_semi")
        batches |= {r.batch for r in earlier.select("batch").distinct().collect()}
    rows = (spark.read.schema(batch.schema).parquet(*[f"{received}/batch={b}" for b in sorted(batches)])
            .join(F.broadcast(touched), ["feed_file", "landed_at"], "left_semi"))
    if "trips" in build:
        trips = FeedSet(spark, tables_root, frames={mode: rows}, every_delivery=True).trips((mode,))
        parts = ("service_date", DELIVERED_AT)
        write_partitioned(trips.select(*TRIP_COLUMNS, DELIVERED_AT).drop("mode").hint("rebalance", *parts), f"{layout.trips}/mode={mode}", parts)
    if "stops" in build and mode == "bus":
        _merge_stops(spark, cleaning.bus_rows(rows, FeedSet(spark, tables_root).public_routes), batch_id, layout)
    touched.coalesce(1).write.mode("overwrite").parquet(f"{log}/batch={batch_id}")


def _merge_stops(spark: SparkSession, bus_rows: DataFrame, batch_id: int, layout: IngestLayout) -> None:
    """Adds stops not known before this batch, and earlier rows of the delivery that first named a known stop."""
    incoming = dimensions.delivery_stops(bus_rows).withColumn("since", F.lit(batch_id).cast("bigint"))
    if _exists(spark, layout.stops):
        known = _first_named(spark.read.parquet(layout.stops).where(F.col("batch") < batch_id)).select(
            "stop_id", F.struct("landed_at", "service_date").alias("by"), F.col("row_id").alias("known_row"),
            F.col("since").alias("known_since"))
        same_delivery = F.struct("landed_at", "service_date") == F.col("by")
        incoming = (incoming.join(known, "stop_id", "left")
                    .where(F.col("by").isNull() | (same_delivery & (F.col("row_id") < F.col("known_row"))))
                    .withColumn("since", F.coalesce("known_since", "since")).drop("by", "known_row", "known_since"))
    write_partitioned(incoming.withColumn("batch", F.lit(batch_id).cast("bigint")).coalesce(1), layout.stops, ("batch",))


def _first_named(log: DataFrame) -> DataFrame:
    """Each stop as the delivery that first named it has it."""
    order = ["since", "landed_at", "service_date", "row_id"]
    values = F.struct(*order, *[c for c in dimensions.STOP_COLUMNS if c != "stop_id"])
    return log.groupBy("stop_id").agg(F.min_by(values, F.struct(*order)).alias("v")).select("stop_id", "v.*")


def _take_landed(spark: SparkSession, landing: str, checkpoint: str, modes, read: Callable[[str, str], DataFrame],
                 apply: Callable[[str, DataFrame, int], None]) -> None:
    """Runs the streams of ``modes`` side by side until each has taken all that has landed.

    If one fails, the others are stopped too; all go on from their checkpoints in the next run.
    """
    running = []
    try:
        for mode in modes:
            src = f"{landing.rstrip('/')}/{mode}"
            if _exists(spark, src):
                running.append(read(mode, src).writeStream.foreachBatch(lambda batch, i, m=mode: apply(m, batch, i))
                               .option("checkpointLocation", os.path.join(checkpoint, mode)).trigger(availableNow=True).start())
        for query in running:
            query.awaitTermination()
    finally:
        for query in running:
            query.stop()


def run_ingest(spark: SparkSession, landing: str, tables_root: str, out: str, checkpoint: str,
               modes=presets.ALL_MODES, files_per_batch: int | None = None,
               build=("trips", "stops")) -> IngestLayout:
    """Processes every delivery landed so far and stops (``availableNow``).

    ``landing/<mode>/`` holds the delivery files of each mode; rerunning with
    the same ``checkpoint`` picks up only deliveries landed since.  The small
    dimension tables (routes, line names) are read from ``tables_root``.
    ``build`` names what to keep: ``trips``, bus ``stops`` or both.
    """
    layout = IngestLayout(out)

    def read(mode: str, src: str) -> DataFrame:
        reader = spark.readStream.schema(tables.read_feed(spark, tables_root, mode).schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        return reader.parquet(src)

    _take_landed(spark, landing, checkpoint, modes, read,
                 lambda mode, batch, i: apply_batch(spark, batch, i, mode, tables_root, layout, build))
    return layout


def run_text_ingest(spark: SparkSession, landing: str, tables_root: str, out: str, checkpoint: str,
                    modes=presets.ALL_MODES, sep: str = "|", files_per_batch: int | None = None,
                    build=("trips", "stops")) -> IngestLayout:
    """Ingests landed daily text files as they arrive (``availableNow``).

    Each delivery is a folder ``landing/<mode>/<delivery>/`` holding
    ``<FEED>_<yyyyMMdd>.txt`` files with a header line; a file's landing time
    is its modification time.  Each micro-batch reads its new files, bound by
    their own headers, and applies them as in :func:`run_ingest`.
    """
    layout = IngestLayout(out)

    def read(mode: str, src: str) -> DataFrame:
        reader = spark.readStream.format("binaryFile").schema(_FILES)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        # The stream only names the new files; their contents are not read here.
        return reader.load(f"{src}/*").select("path")

    def apply_files(mode: str, batch: DataFrame, batch_id: int) -> None:
        paths = sorted(r.path for r in batch.collect())
        rows = read_records(spark, paths, landed.FILE_SCHEMAS[mode], sep)
        apply_batch(spark, rows, batch_id, mode, tables_root, layout, build)

    _take_landed(spark, landing, checkpoint, modes, read, apply_files)
    return layout


def _latest(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """``(mode, service_date, delivered_at)`` of the delivery in force per day."""
    day = F.lit(None).cast("date")
    for mode, feed in presets.FEED_BY_MODE.items():
        day = F.when(F.col("mode") == mode, file_date("feed_file", feed)).otherwise(day)
    return (spark.read.schema(f"{_DELIVERY}, mode string, batch long").parquet(layout.deliveries).groupBy("mode", day.alias("service_date"))
            .agg(F.max("landed_at").alias(DELIVERED_AT)))


def _every_trip(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    return spark.read.schema(f"{TRIP_SCHEMA}, {DELIVERED_AT} timestamp_ntz").parquet(layout.trips)


def stored_trips(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The trips kept current by the ingestion: each day's from its delivery in force."""
    latest = broadcast_if_small(_latest(spark, layout))
    return _every_trip(spark, layout).join(latest, ["mode", "service_date", DELIVERED_AT], "left_semi").select(*TRIP_COLUMNS)


def stored_counts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Live trip count per mode and service day (days with trips).

    The three columns it needs are partition values, so no trip data is read.
    """
    return stats.output_counts(stored_trips(spark, layout))


def crowded_trip_alerts(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """Crowded trips of the deliveries in force, each with the landing time
    of the first delivery in which it was crowded."""
    latest = broadcast_if_small(_latest(spark, layout).withColumnRenamed(DELIVERED_AT, "in_force"))
    crowded = stats.crowded(_every_trip(spark, layout)).filter("crowded").join(latest, ["mode", "service_date"])
    current = F.when(F.col(DELIVERED_AT) == F.col("in_force"), F.struct("line", "peak_load"))
    return (crowded.groupBy(*TRIP_KEY)
            .agg(F.max(current).alias("now"), F.min(DELIVERED_AT).alias("first_alerted"))
            .where("now IS NOT NULL").select(*TRIP_KEY, "now.line", "now.peak_load", "first_alerted"))


def stored_stops(spark: SparkSession, layout: IngestLayout) -> DataFrame:
    """The stop lookup kept current by the ingestion."""
    return _first_named(spark.read.parquet(layout.stops)).select(*dimensions.STOP_COLUMNS)
