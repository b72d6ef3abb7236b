"""Exact top-k inner products by a Voronoi join in two rounds.

A few vectors serve as pivots, and every vector belongs to the cell of the nearest one.
Each cell is summed up by its size, its radius, its widest angle to the pivot and its
shortest and longest vector.

1. Every query meets the few cells whose pivots it matches best. Its k-th score there is
   exact, and no worse match matters from then on.
2. The summaries give a score that no member of a cell exceeds. The query goes on only to
   those other cells where that reaches its k-th score.

Cells are cut into blocks of a few thousand vectors, so a popular vector makes more blocks,
not longer tasks, and each task compares a block of vectors with a block of queries in one
matrix product. How much the second round saves depends on the vectors: where they form
clusters it is nearly everything, and where they point in all directions alike, nothing.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from mailmetrics.session import new_run_dir
from mailmetrics.sources.files import write_once

PIVOTS = 64
#: Vectors from which the pivots are chosen.
PIVOT_SAMPLE = 2048
BLOCK_VECTORS = 4096
BLOCK_QUERIES = 512
#: Cells that a query meets in the first round.
NEAR_CELLS = 8


class Cells(NamedTuple):
    """Pivots and, for each one's cell, what bounds the scores of its members."""

    pivots: np.ndarray
    blocks: np.ndarray
    radius: np.ndarray
    angle: np.ndarray
    shortest: np.ndarray
    longest: np.ndarray


def _matrix(column) -> np.ndarray:
    """Rows of a binary column as a matrix of 64-bit floats."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    return np.stack([np.frombuffer(x.as_buffer(), np.float64) for x in column]) if len(column) else np.zeros((0, 0))


def _round_down(scale: float):
    def vectors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = [np.floor(np.array(x, np.float64) * scale).tobytes() for x in batch.column("vector").to_pylist()]
            yield pa.record_batch([batch.column("id"), batch.column("query"), pa.array(rows, pa.binary())], ["id", "query", "vector"])
    return vectors


def spread_pivots(sample: np.ndarray, n: int = PIVOTS) -> np.ndarray:
    """``n`` rows of a sample, each the farthest from those before it, so that every cluster gets one."""
    chosen, away = [0] if len(sample) else [], np.full(len(sample), np.inf)
    while 0 < len(chosen) < n:
        away = np.minimum(away, ((sample - sample[chosen[-1]]) ** 2).sum(axis=1))
        if not away.max() > 0:
            break
        chosen.append(int(away.argmax()))
    return sample[chosen]


def _assign(pivots: np.ndarray):
    def cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            if not len(x):
                continue
            cell = ((pivots ** 2).sum(axis=1) - 2 * x @ pivots.T).argmin(axis=1)
            own, length = pivots[cell], np.sqrt((x ** 2).sum(axis=1))
            away = np.sqrt(((x - own) ** 2).sum(axis=1))
            angle = _angles((x * own).sum(axis=1), length, np.sqrt((own ** 2).sum(axis=1)))
            yield pa.record_batch([*batch.columns, pa.array(cell.astype(np.int32)), pa.array(away), pa.array(angle), pa.array(length)],
                                  ["id", "query", "vector", "cell", "away", "angle", "length"])
    return cells


def _angles(products: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Angles between vectors of lengths ``a`` and ``b``; a vector of length 0 has the direction of any other."""
    lengths = a * b
    return np.arccos(np.clip(np.divide(products, lengths, out=np.ones_like(products), where=lengths > 0), -1, 1))


def highest_scores(x: np.ndarray, cells: Cells) -> np.ndarray:
    """For each row of ``x`` and each cell, a score that no member of the cell exceeds."""
    products, length = x @ cells.pivots.T, np.sqrt((x ** 2).sum(axis=1))[:, None]
    by_distance = products + length * cells.radius
    pivot_length = np.sqrt((cells.pivots ** 2).sum(axis=1))
    # A member's direction is at most ``angle`` away from the pivot's; a pivot of length 0 has none.
    spread = np.where(pivot_length > 0, cells.angle, np.pi)
    cosine = np.cos(np.maximum(_angles(products, length, pivot_length) - spread - 1e-6, 0))
    by_angle = length * cosine * np.where(cosine > 0, cells.longest, cells.shortest)
    # Products of whole numbers are exact, distances and angles are not: rounding must not lose a cell.
    return np.minimum(by_distance, by_angle) + 1e-6 + 1e-9 * length * cells.longest


def nearest_cells(x: np.ndarray, cells: Cells) -> np.ndarray:
    """Which cells each row of ``x`` meets first: those in use with the largest products of their pivots."""
    products = np.where(cells.blocks > 0, x @ cells.pivots.T, -np.inf)
    order = np.argsort(-products, axis=1, kind="stable")[:, :NEAR_CELLS]
    near = np.zeros(products.shape, bool)
    np.put_along_axis(near, order, True, axis=1)
    return near & (cells.blocks > 0)


def _send(cells: Cells, first: bool):
    """Each query with its least useful score, once for every block of the cells it meets in a round."""
    def send(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            x = _matrix(batch.column("vector"))
            if not len(x):
                continue
            least, met = batch.column("least").to_numpy(), nearest_cells(x, cells)
            if not first:
                met = ~met & (cells.blocks > 0) & (highest_scores(x, cells) >= least[:, None])
            query, cell = np.nonzero(met)
            times = cells.blocks[cell]
            query, cell = np.repeat(query, times), np.repeat(cell, times)
            block = np.arange(len(cell)) - np.repeat(np.cumsum(times) - times, times)
            sent = batch.select(["id", "vector", "least"]).take(pa.array(query))
            yield pa.record_batch([pa.array(cell.astype(np.int32)), pa.array(block.astype(np.int32)), *sent.columns],
                                  ["cell", "block", "id", "vector", "least"])
    return send


def _solve(k: int):
    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for i in range(batch.num_rows):
                queries, members = batch.column("queries")[i].values, batch.column("members")[i].values
                ids = members.field("id").to_numpy()
                order = np.argsort(ids)
                ids, own = ids[order], queries.field("id").to_numpy()
                scores = _matrix(queries.field("vector")) @ _matrix(members.field("vector"))[order].T
                scores[own[:, None] == ids] = -np.inf
                at = np.broadcast_to(np.arange(len(ids)), scores.shape)
                if len(ids) > k:
                    edge = np.partition(scores, -k, axis=1)[:, -k, None]
                    tied = scores == edge
                    free = k - (scores > edge).sum(axis=1, keepdims=True)
                    chosen = (scores > edge) | (tied & (np.cumsum(tied, axis=1) <= free))
                else:
                    chosen = np.ones(scores.shape, bool)
                chosen &= (scores >= queries.field("least").to_numpy()[:, None]) & (scores > -np.inf)
                query, _ = np.nonzero(chosen)
                yield pa.record_batch([pa.array(own[query]), pa.array(ids[at[chosen]]), pa.array(scores[chosen].astype(np.int64))],
                                      ["query_id", "vec_id", "score"])
    return solve


def top_matches(vectors: DataFrame, is_query: Column, k: int = 20, scale: float = 64.0,
                id_column: str = "vec_id", vector_column: str = "embedding") -> DataFrame:
    """The ``k`` other vectors with the largest inner product for every query row.

    Components are scaled, rounded down and compared as whole numbers, exactly as long as
    products stay below 2^53. Returns ``query_id``, ``rank`` from 1, ``vec_id`` and
    ``score``; equal scores go to the smaller id, and a query with fewer others has fewer
    rows. Vectors that are NULL, hold a NULL or non-finite component or have another length
    than most take no part. Of rows that repeat an id one counts. Other columns are not
    read. An empty table gives no rows.
    """
    spark = vectors.sparkSession
    usable = vectors.select(F.col(id_column).cast("long").alias("id"), F.coalesce(is_query, F.lit(False)).alias("query"),
                            F.col(vector_column).cast("array<double>").alias("vector")).where(
        F.col("id").isNotNull() & F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))))
    usual = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    empty = spark.createDataFrame([], "query_id long, rank int, vec_id long, score long")
    if usual is None:
        return empty
    folder = new_run_dir(spark, "top-matches")
    rows = (usable.where(F.size("vector") == usual.n).mapInArrow(_round_down(scale), "id long, query boolean, vector binary")
            .groupBy("id").agg(F.max("query").alias("query"), F.min("vector").alias("vector")))
    rows = write_once(rows, f"{folder}/vectors")
    sample = rows.select("vector").distinct().orderBy(F.xxhash64("vector")).limit(PIVOT_SAMPLE).collect()
    pivots = spread_pivots(_matrix(pa.array([bytes(r.vector) for r in sample], pa.binary())))
    assigned = write_once(rows.mapInArrow(
        _assign(pivots), "id long, query boolean, vector binary, cell int, away double, angle double, length double"), f"{folder}/cells")
    cells = Cells(pivots, np.zeros(len(pivots), np.int64), *np.zeros((4, len(pivots))))
    for r in assigned.groupBy("cell").agg(F.count("*").alias("n"), F.max("away").alias("radius"), F.max("angle").alias("angle"),
                                          F.min("length").alias("shortest"), F.max("length").alias("longest")).collect():
        cells.blocks[r.cell] = -(-r.n // BLOCK_VECTORS)
        cells.radius[r.cell], cells.angle[r.cell], cells.shortest[r.cell], cells.longest[r.cell] = r.radius, r.angle, r.shortest, r.longest

    block = F.pmod(F.xxhash64("id"), F.element_at(F.array(*(F.lit(int(max(b, 1))) for b in cells.blocks)), F.col("cell") + 1)).cast("int")
    members = assigned.groupBy("cell", block.alias("block")).agg(F.collect_list(F.struct("id", "vector")).alias("members"))
    asked = assigned.where("query").select("id", "vector")
    parts = max(-(-asked.count() // BLOCK_QUERIES), 1)
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))

    def search(queries: DataFrame, first: bool) -> DataFrame:
        sent = (queries.mapInArrow(_send(cells, first), "cell int, block int, id long, vector binary, least double")
                .groupBy("cell", "block", F.pmod(F.xxhash64("id"), F.lit(parts)).alias("part"))
                .agg(F.collect_list(F.struct("id", "vector", "least")).alias("queries")))
        return (sent.join(members, ["cell", "block"]).select("queries", "members")
                .mapInArrow(_solve(k), "query_id long, vec_id long, score long"))

    lowest = F.lit(float("-inf"))
    near = write_once(search(asked.withColumn("least", lowest), True).withColumn("rank", rank).where(F.col("rank") <= k), f"{folder}/near")
    known = near.where(F.col("rank") == k).select(F.col("query_id").alias("id"), F.col("score").cast("double").alias("known"))
    far = search(asked.join(known, "id", "left").select("id", "vector", F.coalesce("known", lowest).alias("least")), False)
    return (near.drop("rank").union(far).withColumn("rank", rank).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
