"""Slim daily pipe-separated rail files: ten useful columns, short line codes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens.operators.cleaning import departure_time, exclude_regional_lines, prefilter_rail_rows
from transitlens.operators.trips import map_line_codes
from transitlens.sources.tables import with_file_date

SLIM_COLUMNS = [
    "act_stop_stn", "act_stn_dprt_time", "segment_direction", "trip_name", "trip_zone",
    "orig_stn", "dest_stn", "node_seq_order", "seat_capacity", "occupancy_range",
]


def slim_rail_rows(rail_in_force: DataFrame, regional: DataFrame, codes: DataFrame) -> DataFrame:
    """Rail rows kept for trips, with the departure time filled, the line
    mapped to its code and a null capacity read as 0."""
    kept = exclude_regional_lines(
        prefilter_rail_rows(rail_in_force).filter(F.col("trip_name").isNotNull()), regional)
    df = with_file_date(kept, "rail").withColumn("mode", F.lit("rail"))
    df = df.withColumn("act_stn_dprt_time", departure_time())
    df = df.withColumn("seat_capacity", F.coalesce(F.col("seat_capacity"), F.lit(0)))
    df = map_line_codes(df, codes, feed_col="trip_zone", out_col="trip_zone_code")
    return df.select("row_id", "service_date", *[
        F.col("trip_zone_code").alias("trip_zone") if c == "trip_zone" else F.col(c) for c in SLIM_COLUMNS])


def write_slim_psv(rows: DataFrame, path: str) -> None:
    """One pipe-separated file with a header per service day.

    Rows are clustered by day so each day is written by one task; a slim day
    is a few megabytes.
    """
    (rows.select("service_date", *SLIM_COLUMNS)
     .repartition("service_date")
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .option("sep", "|").option("header", "true")
     .partitionBy("service_date").csv(path))
