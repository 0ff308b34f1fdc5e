"""Catalogue of published trip files, and the days missing from it."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens import presets

# A feed name, '_', eight digits, '.json' anywhere in a path (case-sensitive).
_PUBLISHED = r"(RLOC|LLOC|FLOC|BLOC)_([0-9]{8})\.json"


def dataset_catalog(listing: DataFrame, path_col: str = "path") -> DataFrame:
    """Published ``(feed, file_date)`` pairs of a storage listing, newest first per feed.

    A path qualifies through its first occurrence of the pattern whose eight
    digits form a real date, so ``.json.gz`` and archive copies count.
    """
    found = F.filter(
        F.regexp_extract_all(F.col(path_col), F.lit(_PUBLISHED), 0),
        lambda m: F.try_to_date(F.substring(m, 6, 8), presets.FILE_DATE_FORMAT).isNotNull(),
    )
    hit = F.get(found, 0)
    df = listing.select(hit.alias("m")).filter(F.col("m").isNotNull()).select(
        F.substring("m", 1, 4).alias("feed"),
        F.try_to_date(F.substring("m", 6, 8), presets.FILE_DATE_FORMAT).alias("file_date"),
    )
    mode = None
    for feed, m in presets.MODE_BY_FEED.items():
        mode = F.when(F.col("feed") == feed, F.lit(m)) if mode is None else mode.when(F.col("feed") == feed, F.lit(m))
    counted = df.groupBy("feed", "file_date").agg(F.count(F.lit(1)).alias("n_files"))
    w = Window.partitionBy("feed").orderBy(F.col("file_date").desc())
    return counted.select("feed", mode.alias("mode"), "file_date", "n_files",
                          F.row_number().over(w).cast("int").alias("recency"))


def missing_days(spark: SparkSession, catalog: DataFrame, start, end,
                 modes=presets.ALL_MODES) -> DataFrame:
    """Days of an inclusive range with no published file, per requested mode.

    A start after the end gives no rows.
    """
    start = start if isinstance(start, dt.date) else dt.date.fromisoformat(str(start))
    end = end if isinstance(end, dt.date) else dt.date.fromisoformat(str(end))
    if start > end:
        return spark.createDataFrame([], "mode string, day date")
    base = spark.range(1).select(
        F.explode(F.array(*[F.lit(m) for m in modes])).alias("mode"),
        F.lit(start).alias("_s"), F.lit(end).alias("_e"),
    )
    days = base.select(
        "mode", F.explode(F.sequence("_s", "_e", F.expr("INTERVAL 1 DAY"))).alias("day"))
    have = catalog.select("mode", F.col("file_date").alias("day"))
    return days.join(have, ["mode", "day"], "left_anti")
