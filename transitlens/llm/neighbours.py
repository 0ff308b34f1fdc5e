"""Approximate nearest neighbours by stable projections and a kd-tree.

Vectors are scaled to length one and projected to a few dimensions by a random
Gaussian matrix; the squared distance there, over the true one, follows a
chi-square law.  A kd-tree over the projections cuts the vectors into cells.  A
query first searches its own cell, then every cell that may still hold a nearer
vector.  Within a cell, vectors are verified in the order of their projected
distance until the chi-square test says that a nearer one is unlikely to follow.
Crowded cells are cut into slices, and many queries of one cell into blocks, so
no task holds more than a slice and a block.
"""

from __future__ import annotations

from math import exp, factorial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlens.llm.storage import stored

PROJECTED = 12
_CELL_ROWS = 4096
_BLOCK_QUERIES = 2048
_SLICE_ROWS = 16_384
_STEP = 256


def chi_square_quantile(p: float, degrees: int) -> float:
    """The value that a chi-square variable of even ``degrees`` stays below with probability ``p``."""
    low, high = 0.0, 1000.0
    for _ in range(80):
        x = (low + high) / 2
        below = 1 - exp(-x / 2) * sum((x / 2) ** j / factorial(j) for j in range(degrees // 2))
        low, high = (x, high) if below < p else (low, x)
    return high


def build_tree(points: np.ndarray, cells: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Axis and value of each split in level order, and the lower and upper corner of each cell."""
    depth = max(0, int(np.ceil(np.log2(max(1, cells)))))
    inner = (1 << depth) - 1
    axis, value = np.zeros(inner, np.int64), np.zeros(inner)
    low = np.full((2 * inner + 1, points.shape[1]), -np.inf)
    high = -low
    members = {0: points}
    for node in range(inner):
        own = members.pop(node)
        if len(own):
            axis[node] = np.argmax(own.max(axis=0) - own.min(axis=0))
            value[node] = np.median(own[:, axis[node]])
        right = own[:, axis[node]] > value[node]
        for child, side in ((2 * node + 1, ~right), (2 * node + 2, right)):
            members[child] = own[side]
            low[child], high[child] = low[node], high[node]
        high[2 * node + 1, axis[node]] = low[2 * node + 2, axis[node]] = value[node]
    return axis, value, low[inner:], high[inner:]


def _cell(points: np.ndarray, axis: np.ndarray, value: np.ndarray) -> np.ndarray:
    node = np.zeros(len(points), np.int64)
    every = np.arange(len(points))
    while len(node) and node[0] < len(axis):
        node = 2 * node + 1 + (points[every, axis[node]] > value[node])
    return node - len(axis)


def _vectors(column) -> np.ndarray:
    column = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1) if len(column) else np.zeros((0, 1))


def _unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.sqrt((rows * rows).sum(axis=1))[:, None]


def nearest(vectors: DataFrame, is_query: Column, k: int = 5, confidence: float = 0.96, sample_rows: int = 200_000,
            id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """``query_id, rank, vec_id, score``: the ``k`` largest cosines found for each query.

    ``is_query`` is a condition on ``vec_id``; a row is never its own neighbour.
    ``score`` is the cosine of the vectors as given, in double precision; ties go
    to the smaller ``vec_id``.  A true neighbour is missed with probability
    ``1 - confidence`` at most.  The tree is fitted on about ``sample_rows`` vectors,
    but holds all.  Null ids and vectors that are null, empty, zero, hold a null or
    non-finite component, or differ in length from the most common one take no
    part.  An id that repeats counts once, with its least vector.
    """
    spark = vectors.sparkSession
    finite = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    given = (vectors.select(F.col(id_col).cast("long").alias("vec_id"), F.col(vector_col).cast("array<double>").alias("vector"))
             .where("vec_id IS NOT NULL AND size(vector) > 0").where(finite & F.exists("vector", lambda x: x != 0)))
    common = given.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    schema = "query_id long, rank int, vec_id long, score double"
    if common is None:
        return spark.createDataFrame([], schema)
    rows = stored(given.where(F.size("vector") == common["n"]).groupBy("vec_id").agg(F.min("vector").alias("vector")), "vectors")
    total = rows.count()
    matrix = np.random.default_rng(11).normal(size=(common["n"], PROJECTED))
    chosen = F.pmod(F.xxhash64(F.lit("tree"), "vec_id"), F.lit(1_000_000_000)) / 1e9 < sample_rows / total

    def project(batches):
        for batch in batches:
            if batch.num_rows:
                near = _unit(_vectors(batch.column(0))) @ matrix
                yield pa.RecordBatch.from_arrays([pa.array(list(near), pa.list_(pa.float64()))], names=["near"])

    points = _vectors(rows.where(chosen).select("vector").mapInArrow(project, "near array<double>").toArrow()["near"])
    points = points if len(points) else np.zeros((0, PROJECTED))
    axis, value, low, high = build_tree(points, min(total // _CELL_ROWS + 1, len(points) // 16 + 1))
    limit = chi_square_quantile(confidence, PROJECTED)

    def place(batches):
        for batch in batches:
            cell = _cell(_unit(_vectors(batch.column(1))) @ matrix, axis, value) if batch.num_rows else np.zeros(0)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(cell.astype(np.int32))], names=["vec_id", "vector", "cell"])

    placed = stored(rows.mapInArrow(place, "vec_id long, vector array<double>, cell int"), "placed-vectors")
    # Of equal vectors only the k + 1 smallest ids can be among anyone's neighbours.
    twins = Window.partitionBy("cell", "vector").orderBy("vec_id")
    data = placed.withColumn("twin", F.row_number().over(twins)).where(F.col("twin") <= k + 1).drop("twin")
    queries = placed.where(is_query).select(F.col("vec_id").alias("query_id"), "vector", "cell")
    # A row per cell; equal vectors count once, since only few of them stay.
    held_in = stored(placed.groupBy("cell").agg(
        F.ceil(F.approx_count_distinct(F.xxhash64("vector")) / _SLICE_ROWS).cast("int").alias("slices")), "cell-slices")

    def search(asked: pa.Table, held: pa.Table) -> pa.Table:
        out = [[], [], []]
        if asked.num_rows and held.num_rows:
            raw, ids = _vectors(held["vector"]), held["vec_id"].to_numpy()
            norm = np.sqrt((raw * raw).sum(axis=1))
            near = (raw / norm[:, None]) @ matrix
            reach = asked["reach"].to_numpy()
            wanted = _vectors(asked["vector"])
            for query, vector, bound, at in zip(asked["query_id"].to_pylist(), wanted, reach, _unit(wanted) @ matrix, strict=True):
                size = np.sqrt((vector * vector).sum())
                apart = ((near - at) ** 2).sum(axis=1)
                order = np.argsort(apart, kind="stable")
                best_ids, best = np.zeros(0, np.int64), np.zeros(0)
                for first in range(0, len(order), _STEP):
                    if apart[order[first]] > limit * bound:
                        break
                    some = order[first:first + _STEP]
                    some = some[ids[some] != query]
                    best_ids = np.concatenate([best_ids, ids[some]])
                    best = np.concatenate([best, (raw[some] * vector).sum(axis=1) / (norm[some] * size)])
                    top = np.lexsort((best_ids, -best))[:k]
                    best_ids, best = best_ids[top], best[top]
                    if len(best) == k:
                        bound = min(bound, 2 - 2 * best[-1] + 1e-12)
                out[0] += [query] * len(best)
                out[1] += best_ids.tolist()
                out[2] += best.tolist()
        return pa.table({"query_id": pa.array(out[0], pa.int64()), "vec_id": pa.array(out[1], pa.int64()),
                         "score": pa.array(out[2], pa.float64())})

    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")

    def run(asked: DataFrame) -> DataFrame:
        """The nearest vectors that each query finds in each slice of the cells it asks."""
        wanted = asked.groupBy("cell").agg(F.ceil(F.count("*") / _BLOCK_QUERIES).cast("int").alias("blocks"))
        parts = F.broadcast(held_in.join(F.broadcast(wanted), "cell"))
        each = {n: F.explode(F.sequence(F.lit(0), F.col(f"{n}s") - 1)) for n in ("slice", "block")}
        one = {n: F.pmod(F.xxhash64(key), F.col(f"{n}s")).cast("int") for n, key in (("slice", "vec_id"), ("block", "query_id"))}
        asking = asked.join(parts, "cell").withColumn("block", one["block"]).withColumn("slice", each["slice"])
        held = data.join(parts, "cell").withColumn("slice", one["slice"]).withColumn("block", each["block"])
        groups = ["cell", "slice", "block"]
        # Both sides may come from one table; new aliases keep their columns apart.
        asking = asking.select(*[F.col(c).alias(c) for c in ("query_id", "vector", "reach", *groups)])
        return (asking.groupBy(groups).cogroup(held.drop("slices", "blocks").groupBy(groups))
                .applyInArrow(search, "query_id long, vec_id long, score double"))

    def best(found: DataFrame) -> DataFrame:
        return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k)

    own = stored(best(run(queries.withColumn("reach", F.lit(4.0)))).drop("rank"), "own-cell")
    found = own.groupBy("query_id").agg(F.count("*").alias("n"), F.min("score").alias("least"))
    reach = F.when(F.col("n") >= k, 2 - 2 * F.col("least") + 1e-12).otherwise(4.0)

    def others(batches):
        for batch in batches:
            at = _unit(_vectors(batch.column(1))) @ matrix if batch.num_rows else np.zeros((0, PROJECTED))
            bound = batch.column(3).to_numpy()
            query, cell = [], []
            for i in range(len(at)):
                gap = np.maximum(np.maximum(low - at[i], at[i] - high), 0)
                hit = np.flatnonzero((gap ** 2).sum(axis=1) <= limit * bound[i])
                hit = hit[hit != batch.column(2)[i].as_py()]
                query += [i] * len(hit)
                cell += hit.tolist()
            picked = batch.take(pa.array(query, pa.int64()))
            yield pa.RecordBatch.from_arrays([picked.column(0), picked.column(1), pa.array(cell, pa.int32()), picked.column(3)],
                                             names=["query_id", "vector", "cell", "reach"])

    asked = queries.join(found, "query_id", "left").select("query_id", "vector", "cell", reach.alias("reach"))
    spread = stored(asked.mapInArrow(others, "query_id long, vector array<double>, cell int, reach double"), "other-cells")
    return best(own.unionByName(run(spread))).select("query_id", "rank", "vec_id", "score")
