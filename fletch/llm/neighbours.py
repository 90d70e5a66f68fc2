"""Exact nearest neighbours by inner product, block by block.

Queries and candidates are dealt into blocks, and every pair of blocks is one
task (a tile). A tile first multiplies the vectors rounded to 8-bit integers.
The rounding error of each vector is known, so each product has a lower and an
upper bound; a candidate whose upper bound lies below the k-th best lower bound
of a query cannot be among its neighbours. The few that are left are computed
again in double precision, kept in a heap of k, and merged over all tiles.
"""

from __future__ import annotations

import heapq

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fletch.session import ship_package

# Vectors of a block; a tile holds one block of each side.
BLOCK = 8192
# Products computed at a time within a tile.
PRODUCTS = 4 << 20


def usable(vectors: DataFrame, key: str, vector: str) -> DataFrame:
    """Ids and vectors that have a direction: not null, not all zero, and
    without null or non-finite components."""
    finite = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))
    return vectors.select(F.col(key).alias("id"), F.col(vector).alias("vector")) \
        .where(F.col("id").isNotNull() & F.forall("vector", finite) & F.exists("vector", lambda x: x != 0))


def _quantised(vectors: np.ndarray):
    """8-bit codes (as floats, whose products are exact), their scales, the
    lengths of the rounded vectors and of the rounding errors."""
    scale = np.abs(vectors).max(axis=1, keepdims=True) / 127
    codes = np.rint(vectors / scale)
    rounded = codes * scale
    return (codes.astype(np.int8).astype(np.float32), scale[:, 0],
            np.linalg.norm(rounded, axis=1), np.linalg.norm(vectors - rounded, axis=1))


def tile_neighbours(query_ids, queries, ids, vectors, k: int):
    """Rows (position of the query, id, product) with the k largest products
    of each query, ties to smaller ids; a query's own id is left out."""
    code, scale, size, error = _quantised(vectors)
    q_code, q_scale, q_size, q_error = _quantised(queries)
    full = size + error
    step = max(1, PRODUCTS // len(ids))
    for start in range(0, len(queries), step):
        part = slice(start, start + step)
        near = (q_code[part] @ code.T) * (q_scale[part, None] * scale)
        # |q.c - q'.c'| <= |q - q'| |c| + |q'| |c - c'|, and a little for rounding here
        slack = q_error[part, None] * full + q_size[part, None] * error + 1e-6 * q_size[part, None] * full
        slack[query_ids[part, None] == ids] = np.inf
        least = np.where(np.isinf(slack), -np.inf, near - slack)
        bound = np.partition(least, -k, axis=1)[:, -k] if len(ids) > k else np.full(len(least), -np.inf)
        for i, row in enumerate(near + np.where(np.isinf(slack), -np.inf, slack) >= bound[:, None]):
            at = np.flatnonzero(row & (ids != query_ids[start + i]))
            best: list = []
            for chunk in range(0, len(at), 65536):
                some = at[chunk:chunk + 65536]
                exact = (vectors[some] * queries[start + i]).sum(axis=1)
                best = heapq.nsmallest(k, [*best, *zip((-exact).tolist(), ids[some].tolist())])
            for product, other in best:
                yield start + i, other, -product


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    flat = column.combine_chunks()
    return flat.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(len(flat), -1)


def nearest(queries: DataFrame, candidates: DataFrame, k: int, key: str = "vec_id",
            vector: str = "embedding", block: int = BLOCK) -> DataFrame:
    """The k candidates with the largest inner product for every query:
    query_id, rank from 1, the candidate's key, and score. Vectors are compared
    with those of the same length. Unusable vectors take no part. Repeated
    queries are answered once; every row of the candidates counts."""
    ship_package(queries.sparkSession)
    queries = usable(queries, key, vector).distinct()
    candidates = usable(candidates, key, vector)
    query_blocks = -(-queries.count() // block) or 1
    blocks = -(-candidates.count() // block) or 1

    def dealt(rows: DataFrame, own: str, own_blocks: int, other: str, other_blocks: int) -> DataFrame:
        return rows.select("id", "vector", F.size("vector").alias("dims"),
                           F.pmod(F.xxhash64("id", "vector"), F.lit(own_blocks)).cast("int").alias(own),
                           F.explode(F.sequence(F.lit(0), F.lit(other_blocks - 1))).alias(other))

    def tile(left: pa.Table, right: pa.Table) -> pa.Table:
        rows = []
        if len(left) and len(right):
            ids = left["id"].to_numpy()
            rows = [(ids[at], at, other, score) for at, other, score in tile_neighbours(
                ids, _matrix(left["vector"]), right["id"].to_numpy(), _matrix(right["vector"]), k)]
        place = left["place"].to_pylist() if len(left) else []
        return pa.table({
            "query_id": pa.array([r[0] for r in rows], pa.int64()),
            "place": pa.array([place[r[1]] for r in rows], pa.int64()),
            key: pa.array([r[2] for r in rows], pa.int64()),
            "score": pa.array([r[3] for r in rows], pa.float64())})

    tiles = ["dims", "q", "c"]
    left = dealt(queries, "q", query_blocks, "c", blocks).withColumn("place", F.xxhash64("vector"))
    right = dealt(candidates, "c", blocks, "q", query_blocks)
    found = left.groupBy(*tiles).cogroup(right.groupBy(*tiles)) \
        .applyInArrow(tile, f"query_id long, place long, `{key}` long, score double")
    order = Window.partitionBy("query_id", "place").orderBy(F.desc("score"), key)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= k) \
        .select("query_id", "rank", key, "score")


def nearest_embeddings(spark: SparkSession, base_dir: str) -> DataFrame:
    """The 20 nearest embeddings of every twentieth one, among all others."""
    vectors = spark.read.parquet(f"{base_dir}/embeddings.parquet")
    return nearest(vectors.where("vec_id % 20 = 0"), vectors, k=20)
