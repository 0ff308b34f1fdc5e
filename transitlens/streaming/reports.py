"""Follows vehicles as they report and publishes each run once it has fallen silent.

A run is a series of reports of one trip in which each comes soon after the one
before.  Runs are session windows over event time: Spark holds the open ones in
its state store, merges reports that come late, and drops a run from the state
when the watermark shows that it has ended.  The file sink and the checkpoint
together publish every run exactly once across restarts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

REPORT_SCHEMA = "mode string, service_date date, trip_key string, at timestamp_ntz, pos int, stop string, load int"
RUN_SCHEMA = ("mode string, service_date date, trip_key string, started_at timestamp_ntz, ended_at timestamp_ntz, "
              "reports bigint, last_stop string, peak_load int")

# A report at this time ends a stream: it moves the watermark past every open run.
_END = "9999-12-31 00:00:00"


def trip_runs(reports: DataFrame, silent_minutes: int = 30, late_minutes: int = 10) -> DataFrame:
    """One row per run of a stream (or table) of reports.

    A report ``silent_minutes`` or more after the one before starts a new run.
    Reports up to ``late_minutes`` late count as if they had come in time.
    """
    # Event time needs an instant; clocks are read as UTC, so none is skipped or repeated.
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    timed = reports.withColumn("instant", F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.col("at"))))
    timed = timed.withWatermark("instant", f"{late_minutes} minutes")
    # On the event time, so that Spark filters after the end has moved the watermark.
    timed = timed.where(F.col("instant") < F.timestamp_micros(F.timestamp_diff("MICROSECOND", epoch, F.lit(_END).cast("timestamp_ntz"))))
    # Windows that touch are merged, hence the microsecond less.
    session = F.session_window("instant", f"{silent_minutes * 60_000_000 - 1} microseconds")
    return timed.groupBy(session, "mode", "service_date", "trip_key").agg(
        F.min("at").alias("started_at"), F.max("at").alias("ended_at"), F.count("*").alias("reports"),
        F.max_by("stop", F.struct("at", "pos")).alias("last_stop"), F.max(F.coalesce("load", F.lit(0))).alias("peak_load"),
    ).drop("session_window")


def follow_reports(spark: SparkSession, landing: str, out: str, checkpoint: str, silent_minutes: int = 30,
                   late_minutes: int = 10) -> None:
    """Takes in all report files landed since the last run and publishes the runs that have ended."""
    reports = spark.readStream.schema(REPORT_SCHEMA).parquet(landing)
    query = (trip_runs(reports, silent_minutes, late_minutes).writeStream.format("parquet").outputMode("append")
             .option("path", out).option("checkpointLocation", checkpoint).trigger(availableNow=True).start())
    query.awaitTermination()


def end_reports(spark: SparkSession, landing: str) -> None:
    """Marks the end of the reports, so that the next run publishes the runs still open."""
    end = spark.range(1).select(F.lit(_END).cast("timestamp_ntz").alias("at"))
    spark.createDataFrame([], REPORT_SCHEMA).unionByName(end, allowMissingColumns=True).coalesce(1).write.mode("append").parquet(landing)


def ended_runs(spark: SparkSession, out: str) -> DataFrame:
    """The runs published so far."""
    return spark.read.schema(RUN_SCHEMA).parquet(out)
