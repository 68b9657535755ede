"""Nearest neighbours by cosine with one-bit codes and exact reranking.

A random rotation turns a unit vector into coordinates whose signs, packed to
one bit each, and one correction factor estimate its inner product with any
query.  The estimate's error is bounded with high probability: only vectors
whose upper bound reaches the k-th best lower bound are compared exactly.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ratingwatch.llm.work import stored

CODES = "id long, asks boolean, length int, code binary, own float"
FOUND = "query_id long, vec_id long, score double"
# Short vectors are rotated into this many dimensions, as more bits give closer bounds.
LEAST_BITS = 512


@functools.lru_cache(maxsize=4)
def rotation(dim: int, seed: int) -> np.ndarray:
    """Random orthonormal rows, one per component and as long as the code, the same wherever they are made."""
    bits = max(LEAST_BITS, -(-dim // 8) * 8)
    return np.linalg.qr(np.random.default_rng(seed).standard_normal((bits, dim)))[0].T.astype(np.float32)


def encode(unit: np.ndarray, seed: int) -> tuple[np.ndarray, np.ndarray]:
    """Packed signs of the rotated unit vectors, and each vector's inner product with its own code."""
    turned = unit.astype(np.float32) @ rotation(unit.shape[1], seed)
    return np.packbits(turned > 0, axis=1), np.abs(turned).sum(1) / np.sqrt(np.float32(turned.shape[1]))


def bounds(codes: np.ndarray, own: np.ndarray, queries: np.ndarray, seed: int, width: float) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products (unit queries by codes) and each code's error bound, ``width`` deviations wide."""
    bits = codes.shape[1] * 8
    signs = np.unpackbits(codes, axis=1).astype(np.float32) * 2 - 1
    estimate = (queries.astype(np.float32) @ rotation(queries.shape[1], seed)) @ signs.T / (np.sqrt(np.float32(bits)) * own)
    return estimate, width * np.sqrt(np.maximum(1 - own**2, 0) / (bits - 1)) / own


def _matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors)).reshape(len(vectors), -1)


def _unit(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.linalg.norm(vectors, axis=1)[:, None]


def _steps(queries: int, others: int) -> Iterator[slice]:
    """Parts of the queries whose products with all others fit 32 MB."""
    step = max(1, (8 << 20) // max(others, 1))
    return (slice(at, at + step) for at in range(0, queries, step))


def rerank(ids: np.ndarray, vectors: np.ndarray, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
    """The k nearest of ``vectors`` to each query but itself, ties to smaller ids: query ids, ids and cosines."""
    norms, query_norms = np.linalg.norm(vectors, axis=1), np.linalg.norm(queries, axis=1)
    out = [(np.empty(0, np.int64), np.empty(0, np.int64), np.empty(0))]
    for part in _steps(len(queries), len(ids)):
        rough = queries[part] @ vectors.T / (query_norms[part, None] * norms)
        rough[query_ids[part, None] == ids] = -np.inf
        # A matrix product may round equal vectors differently, so near ties are computed again one by one.
        least = np.partition(rough, -k, axis=1)[:, -k] - 1e-9 if len(ids) > k else np.full(len(rough), -np.inf)
        for query_id, query, norm, row, enough in zip(query_ids[part], queries[part], query_norms[part], rough, least):
            near = np.flatnonzero((row >= enough) & (row > -np.inf))
            score = np.einsum("ij,j->i", vectors[near], query) / (norms[near] * norm)
            best = np.lexsort((ids[near], -score))[:k]
            out.append((np.full(len(best), query_id), ids[near[best]], score[best]))
    return tuple(np.concatenate(x) for x in zip(*out))


def nearest(vectors: DataFrame, key: str, vector: str, is_query: Column, k: int, width: float = 3.0,
            block: int = 8192, seed: int = 0) -> DataFrame:
    """The k nearest rows to every query row: query_id, rank (from 1), vec_id and score, the exact cosine.

    ``is_query`` says which rows are queries; all rows but the query's own
    are candidates, ties go to the smaller id.  Rows without an id, and
    vectors that are null, zero, or hold null or non-finite components, take
    no part; vectors of different lengths never meet.  A query without
    candidates gives no row.

    Every vector is encoded once.  Blocks of about ``block`` queries meet
    blocks of about ``block`` codes, one pair of blocks a task, so memory is
    bounded and copies of one vector spread over all blocks.  A first pass
    finds each query's k-th best lower bound over all codes, a second one the
    codes whose upper bound reaches it.  Only the vectors of these are sent to
    the blocks of queries that ask for them.
    """
    fine = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(vector, lambda x: x != 0)
    rows = vectors.where(fine & F.col(key).isNotNull()).select(
        F.col(key).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"),
        F.size(vector).alias("length"), F.coalesce(is_query, F.lit(False)).alias("asks"))

    def encoded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for length in pc.unique(batch["length"]):
                part = batch.filter(pc.equal(batch["length"], length))
                codes, own = encode(_unit(_matrix(part["vector"])), seed)
                yield pa.RecordBatch.from_arrays(
                    [part["id"], part["asks"], part["length"], pa.array(map(bytes, codes), pa.binary()), pa.array(own)],
                    names=["id", "asks", "length", "code", "own"])

    codes = stored(rows.mapInArrow(encoded, CODES), "codes")
    counts = codes.agg(F.count("*").alias("all"), F.count_if("asks").alias("asking")).first()
    blocks, query_blocks = -(-counts["all"] // block) or 1, -(-counts["asking"] // block) or 1
    pair = ["query_block", "block", "length"]

    def dealt(n: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n)).cast("int")

    def each(n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n - 1)))

    queries = stored(rows.where("asks").select("id", "vector", "length", dealt(query_blocks).alias("query_block")), "queries")
    offered = codes.select("id", "length", "code", "own", dealt(blocks).alias("block"), each(query_blocks).alias("query_block"))

    def estimates(asking: pa.Table, codes: pa.Table) -> Iterator[tuple[slice, np.ndarray, np.ndarray, np.ndarray]]:
        """Per part of the queries: estimates, errors, and where a code is the query's own."""
        if len(asking) and len(codes):
            ids, query_ids, units = codes["id"].to_numpy(), asking["id"].to_numpy(), _unit(_matrix(asking["vector"]))
            packed = np.frombuffer(b"".join(codes["code"].to_pylist()), np.uint8).reshape(len(ids), -1)
            for part in _steps(len(units), len(ids)):
                yield part, *bounds(packed, codes["own"].to_numpy(), units[part], seed, width), query_ids[part, None] == ids

    def lowest(asking: pa.Table, codes: pa.Table) -> pa.Table:
        out = [(np.empty(0, np.int64), np.empty(0, np.float32))]
        for part, estimate, error, itself in estimates(asking, codes):
            low = np.where(itself, np.float32(-np.inf), estimate - error)
            low = np.partition(low, -k, axis=1)[:, -k:] if low.shape[1] > k else low
            out.append((np.repeat(asking["id"].to_numpy()[part], low.shape[1]), low.ravel()))
        return pa.table(dict(zip(("id", "low"), map(np.concatenate, zip(*out)))))

    def reaching(asking: pa.Table, codes: pa.Table) -> pa.Table:
        hit = np.zeros(len(codes), bool)
        for part, estimate, error, itself in estimates(asking, codes):
            hit |= ((estimate + error >= asking["least"].to_numpy()[part, None]) & ~itself).any(axis=0)
        return codes.select(["id", *pair]).filter(pa.array(hit))

    def compare(asking: pa.Table, near: pa.Table) -> pa.Table:
        found = rerank(near["id"].to_numpy(), _matrix(near["vector"]), asking["id"].to_numpy(), _matrix(asking["vector"]),
                       k) if len(asking) and len(near) else ([], [], [])
        return pa.table([pa.array(x, t) for x, t in zip(found, (pa.int64(), pa.int64(), pa.float64()))], names=["query_id", "vec_id", "score"])

    def meet(asking: DataFrame, others: DataFrame, step, schema: str) -> DataFrame:
        asking = asking.withColumn("block", each(blocks))
        return asking.groupBy(*pair).cogroup(others.groupBy(*pair)).applyInArrow(step, schema)

    best = Window.partitionBy("id").orderBy(F.desc("low"))
    least = (meet(queries, offered, lowest, "id long, low float").withColumn("n", F.row_number().over(best)).where(F.col("n") == k)
             .select("id", F.col("low").alias("least")))
    limited = queries.join(least, "id", "left").fillna(float("-inf"), ["least"])
    chosen = meet(limited, offered, reaching, "id long, query_block int, block int, length int").distinct()
    found = meet(queries, rows.join(chosen, ["id", "length"]).select("id", "vector", *pair), compare, FOUND)
    nearest_first = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (found.withColumn("rank", F.row_number().over(nearest_first)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))
