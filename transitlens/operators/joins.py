"""Join helpers that broadcast only sides of a checked size."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlens import presets

# Sides whose planned size is at most this many bytes are broadcast without
# running a job to count them (kept below Spark's own 10 MB broadcast
# threshold, which trusts the same estimate).
BROADCAST_MAX_BYTES = 8 * 1024 * 1024


def planned_size_bytes(df: DataFrame) -> int:
    """Catalyst's size estimate of ``df``.

    Without cost-based statistics the estimate never shrinks through filters
    or grouping (an aggregate is assumed to keep every input row), so it
    bounds the rows a plan of scans, filters, projections and aggregates can
    produce.  File sources are sized by their stored (compressed) bytes,
    hence the small byte limit below.
    """
    size = df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
    return int(size if isinstance(size, int) else size.toString())


def broadcast_if_small(df: DataFrame, max_rows: int = presets.BROADCAST_MAX_ROWS,
                       max_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Mark ``df`` for broadcast when its size is proven small.

    A planned size of at most ``max_bytes`` is proof enough.  Otherwise the
    rows are counted, reading at most ``max_rows + 1`` of them.  Beyond the
    bound the frame is returned unmarked and the planner falls back to a
    shuffled join (with AQE still free to broadcast from runtime sizes).  Use
    it for dimensions and per-file tables whose size does not grow with the
    number of feed rows.
    """
    if planned_size_bytes(df) <= max_bytes:
        return F.broadcast(df)
    n = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n <= max_rows else df
