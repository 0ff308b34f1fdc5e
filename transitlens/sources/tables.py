"""Access to the feed tables of one folder and their deliveries.

Each feed row carries the file it came in (``feed_file``) and when that
delivery landed (``landed_at``).  A file can be delivered more than once; the
latest delivery is a full corrected copy and is the one in force.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.functions.times import file_date
from transitlens.operators.joins import broadcast_if_small

DELIVERED_AT = "delivered_at"

FEED_TABLES = {
    "rail": "rail_feed",
    "light_rail": "light_rail_feed",
    "ferry": "ferry_feed",
    "bus": "bus_feed",
}


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table ``<root>/<name>.parquet``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def read_feed(spark: SparkSession, root: str, mode: str) -> DataFrame:
    """The raw feed table of a mode, all deliveries."""
    return read_table(spark, root, FEED_TABLES[mode])


def in_force(feed: DataFrame) -> DataFrame:
    """Rows of each file's latest delivery (greatest ``landed_at``).

    The per-file maximum is a tiny table (one row per file), checked and
    broadcast, so the feed itself is never shuffled for this step.
    """
    latest = feed.groupBy("feed_file").agg(F.max("landed_at").alias("landed_at"))
    return feed.join(broadcast_if_small(latest), ["feed_file", "landed_at"], "left_semi")


def each_delivery(feed: DataFrame) -> DataFrame:
    """All deliveries side by side, told apart by ``delivered_at``; trips are then built for each of them."""
    return feed.withColumn(DELIVERED_AT, F.col("landed_at"))


def delivery_column(rows: DataFrame) -> list[str]:
    """The column that tells deliveries apart, where ``rows`` has it."""
    return [c for c in rows.columns if c == DELIVERED_AT]


def with_file_date(feed: DataFrame, mode: str, name: str = "service_date") -> DataFrame:
    """Adds the date in the feed's file name."""
    return feed.withColumn(name, file_date("feed_file", presets.FEED_BY_MODE[mode]))


def line_codes(spark: SparkSession, root: str, mode: str | None = None) -> DataFrame:
    """``(mode, feed_name, code)`` of the named lines; optionally one mode."""
    names = read_table(spark, root, "line_names").filter(F.col("kind") == "line")
    if mode is not None:
        names = names.filter(F.col("mode") == mode)
    return names.select("mode", "feed_name", "code")


def regional_lines(spark: SparkSession, root: str) -> DataFrame:
    """Feed names of the regional rail reporting lines left out of analysis."""
    return (read_table(spark, root, "line_names")
            .filter(F.col("kind") == "regional")
            .select(F.col("feed_name").alias("reporting_line")))
