"""Nearest vectors by inner product, from a join of matrix blocks.

Queries and candidates are packed into blocks, and every query block meets every
candidate block in one row. There the vectors are rounded to 8-bit integers and
multiplied as matrices. How far rounding can move a product is known for each pair, so
only pairs that may still be among the nearest are computed again in double precision.
Each task keeps one heap per query over all blocks it sees; a last ranking merges them.
"""

from __future__ import annotations

import heapq
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

QUERY_ROWS, TILE_ROWS = 1024, 4096
_BLOCK = "size int, number int, ids binary, vectors binary"


def usable(vector: str) -> Column:
    """True for vectors with a component other than 0, all of them finite numbers."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return F.coalesce(finite & F.exists(vector, lambda x: x != 0), F.lit(False))


def _blocks(vectors: DataFrame, rows: int) -> tuple[DataFrame, int]:
    """Pack vectors of one size into blocks of about ``rows``; also returns their number."""
    count = -(-vectors.count() // rows) or 1

    def packed(table: pa.Table) -> pa.Table:
        values = table.column("vector").combine_chunks().flatten().to_numpy()
        return pa.table({
            "size": table.column("size")[:1], "number": table.column("number")[:1],
            "ids": pa.array([table.column("id").to_numpy().tobytes()], pa.binary()), "vectors": pa.array([values.tobytes()], pa.binary()),
        })

    dealt = vectors.withColumn("size", F.size("vector")).withColumn("number", F.pmod(F.xxhash64("id"), F.lit(count)).cast("int"))
    return dealt.groupBy("size", "number").applyInArrow(packed, _BLOCK), count


def rounded(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """8-bit values, their scales, and the lengths of the rounded vectors and of what was lost."""
    scale = np.abs(vectors).max(axis=1) / 127
    values = np.rint(vectors / scale[:, None])
    near = values * scale[:, None]
    return values.astype(np.int8), scale, np.linalg.norm(near, axis=1), np.linalg.norm(vectors - near, axis=1)


def search_tile(queries: np.ndarray, query_ids: np.ndarray, tile: np.ndarray, tile_ids: np.ndarray, heaps: dict[int, list], nearest: int) -> None:
    """Merge the nearest vectors of one tile into each query's heap of (score, -id)."""
    # Sums of 8-bit products are whole numbers, which floats of this width hold exactly.
    kind = np.float32 if queries.shape[1] <= 1000 else np.float64
    (a, a_scale, a_near, a_lost), (b, b_scale, b_near, b_lost) = rounded(queries), rounded(tile)
    about = (a.astype(kind) @ b.astype(kind).T).astype(np.float64) * a_scale[:, None] * b_scale
    # <q, t> - <q', t'> = <q - q', t> + <q', t - t'>, and t is no longer than t' and its loss.
    off = a_lost[:, None] * (b_near + b_lost) + a_near[:, None] * b_lost
    off += 1e-9 * (a_near + a_lost)[:, None] * (b_near + b_lost)
    for row, query in enumerate(query_ids.tolist()):
        others = tile_ids != query
        least = about[row] - off[row]
        least[~others] = -np.inf
        heap = heaps.setdefault(query, [])
        bar = np.partition(least, -nearest)[-nearest] if len(least) >= nearest else -np.inf
        if len(heap) == nearest:
            bar = max(bar, heap[0][0])
        left = np.flatnonzero((about[row] + off[row] >= bar) & others)
        scores = (tile[left] * queries[row]).sum(axis=1)
        best = np.lexsort((tile_ids[left], -scores))[:nearest]
        for found in zip(scores[best].tolist(), (-tile_ids[left][best]).tolist()):
            if len(heap) < nearest:
                heapq.heappush(heap, found)
            elif found > heap[0]:
                heapq.heapreplace(heap, found)


def nearest_vectors(queries: DataFrame, candidates: DataFrame, nearest: int = 20, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """The ``nearest`` candidates of each query by inner product, other than itself.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, the product of the
    given vectors in double precision; equal scores rank by the smaller id. Queries with
    fewer candidates get them all.

    Rows with a null id, and vectors that are null, all zero or hold a null or infinite
    component take no part. Only vectors of equal length meet. Of rows that repeat an id,
    the one with the smallest vector counts. Empty tables give an empty result.
    """
    def clean(df: DataFrame) -> DataFrame:
        rows = df.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("vector"))
        return rows.filter(F.col("id").isNotNull() & usable("vector")).groupBy("id").agg(F.min("vector").alias("vector"))

    asked, query_blocks = _blocks(clean(queries), QUERY_ROWS)
    tiles, tile_blocks = _blocks(clean(candidates), TILE_ROWS)
    asked = asked.select("size", F.col("number").alias("block"), F.col("ids").alias("query_ids"), F.col("vectors").alias("queries"), F.explode(F.sequence(F.lit(0), F.lit(tile_blocks - 1))).alias("number"))
    tiles = tiles.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(query_blocks - 1))))

    def search(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        heaps: dict[int, list] = {}
        for part in parts:
            for row in part.to_pylist():
                matrix = lambda x: np.frombuffer(row[x], np.float64).reshape(-1, row["size"])
                ids = lambda x: np.frombuffer(row[x], np.int64)
                search_tile(matrix("queries"), ids("query_ids"), matrix("vectors"), ids("ids"), heaps, nearest)
        found = [(query, -vec, score) for query, heap in heaps.items() for score, vec in heap]
        if found:
            yield pa.record_batch([pa.array(x) for x in zip(*found)], names=["query_id", "vec_id", "score"])

    # Few, heavy rows: one block pair is seconds of work, so each task takes its own share of pairs.
    pairs = tiles.join(asked, ["size", "number", "block"]).repartition(query_blocks * tile_blocks, "number", "block")
    found = pairs.mapInArrow(search, "query_id long, vec_id long, score double")
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= nearest).select("query_id", "rank", "vec_id", "score")


def similar_embeddings(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every vector whose id is divisible by 20."""
    vectors = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    return nearest_vectors(vectors.filter("vec_id % 20 = 0"), vectors)
