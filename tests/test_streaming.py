"""Incremental ingestion equals the batch build, survives restarts and
ignores deliveries that arrive after a newer one."""

import datetime as dt

from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.builders import LANDED, Tables, bus_trip, metro_trip
from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens import presets
from transitlens.operators import stats
from transitlens.plans.feeds import FeedSet
from transitlens.sources import tables
from transitlens.streaming import ingest


def land(spark, root, landing, wave, waves):
    """Appends the deliveries of one landed_at wave to the landing folders."""
    for mode in presets.ALL_MODES:
        feed = tables.read_feed(spark, root, mode)
        ranked = feed.select("landed_at").distinct().withColumn(
            "_w", F.ntile(waves).over(Window.orderBy("landed_at")) - 1)
        rows = feed.join(ranked.filter(F.col("_w") == wave).drop("_w"), "landed_at", "left_semi")
        rows.write.mode("append").parquet(f"{landing}/{mode}")


def test_ingest_equals_batch_after_restarts(spark, tmp_path):
    root = data_dir("sf0.001")
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for wave in range(2):
        land(spark, root, landing, wave, 2)
        layout = ingest.run_ingest(spark, landing, root, out, ckpt)
    # A rerun with nothing new changes nothing.
    layout = ingest.run_ingest(spark, landing, root, out, ckpt)
    fs = FeedSet(spark, root)
    got = ingest.stored_trips(spark, layout)
    assert spark_rows(got) == spark_rows(fs.all_trips.select(*got.columns))
    counts = ingest.stored_counts(spark, layout)
    assert spark_rows(counts) == spark_rows(stats.output_counts(fs.all_trips), counts.columns)
    stops = ingest.stored_stops(spark, layout)
    assert stops.count() == stops.select("stop_id").distinct().count()
    alerts = ingest.crowded_trip_alerts(spark, layout)
    crowded = stats.crowded(fs.all_trips).filter("crowded")
    assert spark_rows(alerts.select("mode", "service_date", "trip_key")) == \
        spark_rows(crowded.select("mode", "service_date", "trip_key"))
    assert alerts.filter("first_alerted IS NULL").count() == 0


def test_late_older_delivery_never_overrides(spark, tmp_path):
    new = Tables(spark, str(tmp_path / "new"))
    metro_trip(new, [0, 400], breakdown=False)
    bus_trip(new, [0, 20])
    for r in new.data["rail_feed"]:
        r["landed_at"] = LANDED + dt.timedelta(days=1)
    new_root = new.write()
    old = Tables(spark, str(tmp_path / "old"))
    metro_trip(old, [0, 20], breakdown=False)
    bus_trip(old, [0, 20], stops=["X1", "2000002"], suburb="OLD")
    for r in old.data["rail_feed"] + old.data["bus_feed"]:
        r["landed_at"] = LANDED - dt.timedelta(days=1)
        r["row_id"] += 100
    old_root = old.write()
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    # The newer deliveries land first; the older ones arrive after them.
    for src in (new_root, old_root):
        for mode in ("rail", "bus"):
            tables.read_feed(spark, src, mode).write.mode("append").parquet(f"{landing}/{mode}")
        layout = ingest.run_ingest(spark, landing, new_root, out, ckpt)
    trips = {r.mode: r for r in ingest.stored_trips(spark, layout).collect()}
    assert trips["rail"].peak_load == 400
    # Stops merge insert-only: known stops keep their values, unseen ones are added.
    stops = {r.stop_id: r.suburb for r in ingest.stored_stops(spark, layout).collect()}
    assert stops == {"2000001": "BRIGHTON-LE-SANDS", "2000002": "BRIGHTON-LE-SANDS", "X1": "OLD"}


TRIP_ID_COLUMN = {"rail": "trip_name", "light_rail": "stop_id_start_time", "ferry": "run_number", "bus": "trip_id"}


def per_delivery_crowded(spark, root):
    """Crowded trips of every delivery, built in one batch job per mode: each
    trip id is tagged with its delivery's landing time and the landing time is
    made equal, so every delivery counts as in force."""
    parts = []
    for mode, col in TRIP_ID_COLUMN.items():
        feed = tables.read_feed(spark, root, mode)
        tagged = feed.withColumn(col, F.concat(F.col(col), F.lit("@"), F.col("landed_at").cast("string"))) \
            .withColumn("_landed", F.col("landed_at")).withColumn("landed_at", F.lit(LANDED).cast("timestamp_ntz"))
        trips = FeedSet(spark, root, frames={mode: tagged.drop("_landed")}).trips((mode,))
        parts.append(stats.crowded(trips).filter("crowded").select(
            "mode", "service_date", F.substring_index("trip_key", "@", 1).alias("trip_key"),
            F.substring_index("trip_key", "@", -1).cast("timestamp_ntz").alias("landed_at")))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def test_first_alert_is_the_earliest_crowded_delivery(spark, tmp_path):
    root = data_dir("sf0.001")
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for wave in range(2):
        land(spark, root, landing, wave, 2)
        layout = ingest.run_ingest(spark, landing, root, out, ckpt)
    got = ingest.crowded_trip_alerts(spark, layout)
    first = per_delivery_crowded(spark, root).groupBy("mode", "service_date", "trip_key").agg(
        F.min("landed_at").alias("first_alerted"))
    in_force = stats.crowded(FeedSet(spark, root).all_trips).filter("crowded").select(
        "mode", "service_date", "trip_key", "line", "peak_load")
    want = in_force.join(first, ["mode", "service_date", "trip_key"], "left")
    assert spark_rows(got) == spark_rows(want, got.columns)


def land_text_deliveries(spark, root, landing, wave, waves):
    """Writes each delivery of one landed_at wave as its own folder of
    pipe-separated files with a header, in landing order."""
    import os

    import pandas as pd

    for mode in presets.ALL_MODES:
        feed = tables.read_feed(spark, root, mode)
        order = [r.landed_at for r in feed.select("landed_at").distinct().orderBy("landed_at").collect()]
        chunk = [t for i, t in enumerate(order) if i * waves // len(order) == wave]
        cols = [c for c in feed.columns if c not in ("feed_file", "landed_at")]
        ints = [f.name for f in feed.schema.fields if f.dataType.typeName() in ("integer", "long")]
        pdf = feed.filter(F.col("landed_at").isin(chunk)).toPandas()
        pdf = pdf.astype({c: "Int64" for c in ints})
        for (landed_at, name), part in sorted(pdf.groupby(["landed_at", "feed_file"]), key=lambda x: x[0]):
            folder = f"{landing}/{mode}/{landed_at:%Y%m%dT%H%M%S}"
            os.makedirs(folder, exist_ok=True)
            part = part.sort_values("row_id")[cols].astype(object)
            text = ["|".join(cols)] + ["|".join("" if pd.isna(v) else str(v) for v in row)
                                       for row in part.itertuples(index=False)]
            with open(f"{folder}/{name}", "w") as f:
                f.write("\n".join(text) + "\n")


def test_text_ingest_equals_batch(spark, tmp_path):
    root = data_dir("sf0.001")
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for wave in range(2):
        land_text_deliveries(spark, root, landing, wave, 2)
        layout = ingest.run_text_ingest(spark, landing, root, out, ckpt)
    got = ingest.stored_trips(spark, layout)
    want = FeedSet(spark, root).all_trips
    assert spark_rows(got) == spark_rows(want.select(*got.columns))


def test_redelivery_without_trips_empties_its_day(spark, tmp_path):
    first = Tables(spark, str(tmp_path / "first"))
    metro_trip(first, [0, 20], breakdown=False)
    metro_trip(first, [0, 40], breakdown=False, day="20250823", start=dt.datetime(2025, 8, 23, 4, 8, 2))
    first_root = first.write()
    again = Tables(spark, str(tmp_path / "again"))
    # A corrected copy of the 22nd whose rows all lack a trip id.
    metro_trip(again, [0, 20], breakdown=False, key=None)
    for r in again.data["rail_feed"]:
        r["landed_at"] = LANDED + dt.timedelta(days=2)
        r["row_id"] += 100
    again_root = again.write()
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    for src in (first_root, again_root):
        tables.read_feed(spark, src, "rail").write.mode("append").parquet(f"{landing}/rail")
        layout = ingest.run_ingest(spark, landing, first_root, out, ckpt, modes=("rail",))
    days = sorted(r.service_date.isoformat() for r in ingest.stored_trips(spark, layout).collect())
    assert days == ["2025-08-23"]
    counts = {r.service_date.isoformat(): r.trips for r in ingest.stored_counts(spark, layout).collect()}
    assert counts == {"2025-08-23": 1}


def test_delivery_in_several_files_and_batches_is_applied_whole(spark, tmp_path):
    t = Tables(spark, str(tmp_path / "t"))
    metro_trip(t, [0, 20], breakdown=False)
    metro_trip(t, [0, 400], breakdown=False, key="0200-001-101-002:1000")
    bus_trip(t, [0, 20, 40])
    root = t.write()
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")

    def land_part(mode, part):
        rows = tables.read_feed(spark, root, mode).where(F.col("row_id") % 3 == part)
        rows.coalesce(1).write.mode("append").parquet(f"{landing}/{mode}")

    # One part lands before the first run, the other two between the runs; one file each batch.
    for parts in ((2,), (0, 1)):
        for part in parts:
            land_part("rail", part)
            land_part("bus", part)
        layout = ingest.run_ingest(spark, landing, root, out, ckpt, ("rail", "bus"), files_per_batch=1)
    feeds = FeedSet(spark, root)
    got = ingest.stored_trips(spark, layout)
    want = feeds.trips(("rail", "bus"))
    assert spark_rows(got) == spark_rows(want, got.columns)
    assert spark_rows(ingest.stored_counts(spark, layout)) == spark_rows(stats.output_counts(want))
    stops = ingest.stored_stops(spark, layout)
    assert spark_rows(stops) == spark_rows(feeds.stop_dimension, stops.columns)
    assert [r.peak_load for r in ingest.crowded_trip_alerts(spark, layout).collect()] == [400]


def test_only_rows_that_build_trips_are_kept_but_every_delivery_counts(spark, tmp_path):
    first = Tables(spark, str(tmp_path / "first"))
    metro_trip(first, [0, 20, 40])
    first_root = first.write()
    again = Tables(spark, str(tmp_path / "again"))
    # A corrected copy that has lost its rows for all card types, so it builds no trip.
    metro_trip(again, [0, 20, 40])
    again.data["rail_feed"] = [r | {"landed_at": LANDED + dt.timedelta(days=2), "row_id": r["row_id"] + 100}
                               for r in again.data["rail_feed"] if presets.ALL_CARD_TYPES not in r["card_type"]]
    again_root = again.write()
    landing, out, ckpt = str(tmp_path / "land"), str(tmp_path / "out"), str(tmp_path / "ckpt")
    left = []
    for src in (first_root, again_root):
        tables.read_feed(spark, src, "rail").write.mode("append").parquet(f"{landing}/rail")
        layout = ingest.run_ingest(spark, landing, first_root, out, ckpt, modes=("rail",))
        left.append(ingest.stored_trips(spark, layout).count())
    assert left == [1, 0]
    assert spark.read.parquet(f"{layout.received}/rail").count() == 3 < len(first.data["rail_feed"])
