"""Publishes the files that the trip viewer loads.

``<out>/directory.json`` names the trip files by folder, ``stoplist.json`` and
``busroutes.json`` hold the bus lookups.  Every run puts its trip files in a new
folder and then replaces the directory, so the directory never names a missing or
unfinished file, and a viewer that still holds the old one finds its files.  Files
that the directory no longer names are not published any more; their folders can
be cleared by age.
"""

from __future__ import annotations

import datetime as dt
import json
import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from transitlens import presets
from transitlens.plans.feeds import FeedSet
from transitlens.session import stored, work_dir
from transitlens.sources import lookups_json, trips_json

DIRECTORY = "directory.json"


class _Folder:
    """File names below the folder of published files, on any file system that Spark can write."""

    def __init__(self, spark: SparkSession, path: str):
        self._jvm, self._conf = spark.sparkContext._jvm, spark.sparkContext._jsc.hadoopConfiguration()
        self._gateway = spark.sparkContext._gateway
        self.path = path.rstrip("/")
        self._files = self._path(self.path).getFileSystem(self._conf)

    def _path(self, path: str):
        return self._jvm.org.apache.hadoop.fs.Path(path)

    def has(self, name: str) -> bool:
        return self._files.exists(self._path(f"{self.path}/{name}"))

    def take(self, written: str, name: str) -> None:
        """Gives a file that this run wrote its published name, in place of an older one."""
        target = self._files.makeQualified(self._path(f"{self.path}/{name}"))
        self._files.mkdirs(target.getParent())
        rename = getattr(self._jvm.org.apache.hadoop.fs, "Options$Rename")
        options = self._gateway.new_array(rename, 1)
        options[0] = rename.OVERWRITE
        context = self._jvm.org.apache.hadoop.fs.FileContext.getFileContext(target.toUri(), self._conf)
        context.rename(self._files.makeQualified(self._path(written)), target, options)

    def parts(self, pattern: str) -> list[str]:
        return [f.getPath().toString() for f in self._files.globStatus(self._path(pattern))]


def _write_days(docs: DataFrame, path: str, gzip: bool) -> None:
    """One JSON array per service day, a trip on each line; sorting spills, so a day need not fit in memory."""
    day = Window.partitionBy("service_date").orderBy("trip_key")
    opening = F.when(F.lag("trip_key").over(day).isNull(), "[").otherwise(",")
    closing = F.when(F.lead("trip_key").over(day).isNull(), "]").otherwise("")
    lines = docs.select("service_date", "trip_key", F.concat(opening, "doc", closing).alias("value"))
    (lines.sortWithinPartitions("service_date", "trip_key").select("service_date", "value").write.partitionBy("service_date")
     .option("compression", "gzip" if gzip else "none").text(path))


def published(spark: SparkSession, out: str) -> dict[str, list[str]]:
    """The directory of published trip files: names by folder, none before the first run."""
    if not _Folder(spark, out).has(DIRECTORY):
        return {}
    return json.loads(spark.read.text(f"{out}/{DIRECTORY}", wholetext=True).first()["value"])


def _file_day(name: str) -> dt.date:
    return dt.datetime.strptime(name.split("_")[1][:8], "%Y%m%d").date()


def publish(spark: SparkSession, root: str, out: str, start=None, end=None) -> None:
    """Publishes the trips of the service days ``[start, end]`` and the lookups; other days stay as they are.

    A day of the range that has no trips any more is left out of the directory.
    """
    feeds = FeedSet(spark, root, start, end)
    folder, staged, run = _Folder(spark, out), work_dir(spark, "viewer"), f"trips-{uuid.uuid4().hex[:12]}"
    docs = stored(trips_json.trip_documents(feeds.all_trips).where("service_date IS NOT NULL"), "trip-documents")
    names = []
    for mode, feed in presets.FEED_BY_MODE.items():
        _write_days(docs.where(F.col("mode") == mode), f"{staged}/{mode}", gzip=mode == "bus")
        for part in folder.parts(f"{staged}/{mode}/service_date=*/part-*"):
            day = part.split("service_date=")[1][:10].replace("-", "")
            names.append(f"{feed}_{day}.json" + (".gz" if mode == "bus" else ""))
            folder.take(part, f"{run}/{names[-1]}")
    whole = FeedSet(spark, root)
    lookups = {"stoplist.json": lookups_json.stop_entries(whole.stop_dimension),
               "busroutes.json": lookups_json.route_entries(whole.route_dimension)}
    for name, entries in lookups.items():
        lookups_json.write_lookup(entries, f"{staged}/{name}")
        folder.take(folder.parts(f"{staged}/{name}/part-*")[0], name)

    first, last = feeds.start or dt.date.min, feeds.end or dt.date.max
    directory = {path: [n for n in held if not first <= _file_day(n) <= last] for path, held in published(spark, out).items()}
    directory = {path: held for path, held in (directory | {run: sorted(names)}).items() if held}
    spark.createDataFrame([(json.dumps(directory),)], "value string").coalesce(1).write.text(f"{staged}/{DIRECTORY}")
    folder.take(next(p for p in folder.parts(f"{staged}/{DIRECTORY}/part-*")), DIRECTORY)


def published_files(spark: SparkSession, out: str) -> DataFrame:
    """Trips and calls in each file that the directory names, read back from the files.

    Every line holds one trip of the file's array, so a task has one trip in memory and reads a file once.
    """
    paths = [f"{out}/{folder}/{name}" for folder, names in published(spark, out).items() for name in names]
    schema = "file_name string, mode string, service_date date, trips bigint, calls bigint"
    if not paths:
        return spark.createDataFrame([], schema)
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_name").alias("file_name"), F.regexp_extract("value", r"^[\[,]?(\{.*\}),?\]?$", 1).alias("doc"))
    trips = lines.withColumn("trip", F.from_json("doc", "STOPS array<string>", {"mode": "FAILFAST"}))
    files = trips.groupBy("file_name").agg(
        F.count("*").alias("trips"), F.sum(F.coalesce(F.size("trip.STOPS"), F.lit(0))).alias("calls"))
    modes = F.create_map(*[F.lit(x) for pair in presets.MODE_BY_FEED.items() for x in pair])
    return files.select("file_name", modes[F.substring("file_name", 1, 4)].alias("mode"),
                        F.to_date(F.substring("file_name", 6, 8), presets.FILE_DATE_FORMAT).alias("service_date"), "trips", "calls")
