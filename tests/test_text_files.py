"""Landed text files: records bound by header, and whole backfills from text alone.

The corrupted and oddly quoted files here are made up for the tests.
"""

import csv
import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql.types import StructType
from tests.compare import spark_rows
from tests.conftest import data_dir
from transitlens import presets
from transitlens.plans import jobs
from transitlens.sources import tables

SCHEMA = StructType().add("name", "string").add("n", "integer").add("note", "string")


def write_file(path, rows, sep="|", quoted=()):
    """Null becomes an empty field, and an empty text a quoted one."""
    def field(v):
        text = "" if v is None else str(v)
        plain = v is None or (text and not any(c in text for c in (sep, '"', "\n", "\r")))
        return text if plain else '"' + text.replace('"', '""') + '"'

    with open(path, "w", encoding="utf-8", newline="") as f:
        f.writelines(sep.join(map(field, row)) + "\n" for row in rows)


def land_tables(spark, root, folder):
    """Each file's delivery in force as a text file; the order of columns differs between days."""
    for mode in presets.ALL_MODES:
        rows = tables.in_force(tables.read_feed(spark, root, mode)).orderBy("feed_file", "row_id").collect()
        files = {}
        for r in rows:
            files.setdefault(r.feed_file, []).append(r)
        for i, (name, own) in enumerate(files.items()):
            columns = sorted(own[0].asDict(), reverse=i % 2 == 0)
            write_file(f"{folder}/{name}", [columns, *([r[c] for c in columns] for r in own)])
    routes = tables.read_table(spark, root, "gtfs_routes").orderBy("src_line").drop("src_line")
    write_file(f"{folder}/routes.txt", [routes.columns, *routes.collect()], ",")
    return f"{folder}/routes.txt"


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_backfill_from_text_equals_backfill_from_tables(spark, tmp_path, folder):
    root = data_dir(folder)
    routes = land_tables(spark, root, str(tmp_path))
    out = f"{tmp_path}/out"
    got = jobs.backfill_text_files(spark, str(tmp_path), routes, root, out=out)
    want = jobs.backfill_trips(spark, root, out=f"{tmp_path}/tables")
    assert spark_rows(got) == spark_rows(want)
    for lookup in ("stops", "routes"):
        assert spark_rows(spark.read.parquet(f"{out}/{lookup}")) == spark_rows(spark.read.parquet(f"{tmp_path}/tables/{lookup}"))
    week = ("2026-03-09", "2026-03-11")
    part = jobs.backfill_text_files(spark, str(tmp_path), routes, root, *week, modes=("ferry", "bus"), out=f"{tmp_path}/part")
    assert spark_rows(part) == spark_rows(want.where(F.col("service_date").between(*week)).where("mode IN ('ferry', 'bus')"))
