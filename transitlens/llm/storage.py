"""Intermediate tables in the folder that the cluster shares."""

from __future__ import annotations

from pyspark.sql import DataFrame

from transitlens.session import work_dir


def stored(df: DataFrame, name: str) -> DataFrame:
    """Writes ``df`` as a new table in the shared work folder and reads it back.

    Cuts the lineage: a lost executor costs a reread, not a recomputation.
    """
    path = work_dir(df.sparkSession, name)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
