"""Nearest neighbours by inner product, searched on one-bit codes.

A random rotation spreads each vector's length evenly over its coordinates;
after it, one sign bit per coordinate and two numbers describe the vector. From
these the inner product with a query follows as an estimate with an error
bound. Only vectors whose bound could still reach the best ones found so far
are compared exactly.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tvpulse.llm.tables import ready

#: Bits with which a rotated query is rounded.
QUERY_BITS = 6
#: Standard errors that the bound covers.
CONFIDENCE = 2.5


@lru_cache(maxsize=4)
def rotation(size: int, seed: int = 0) -> np.ndarray:
    """A random orthogonal matrix."""
    q, r = np.linalg.qr(np.random.default_rng(seed).standard_normal((size, size)))
    return q * np.sign(np.diag(r))


def _turned(vectors: np.ndarray) -> np.ndarray:
    """The rotated vectors, padded to whole 64-bit words of coordinates."""
    size = -(-vectors.shape[1] // 64) * 64
    return vectors @ rotation(size)[: vectors.shape[1]]


def encode(vectors: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Sign bits as 64-bit words, lengths, and how well the signs line up with each vector (0 to 1)."""
    turned = _turned(vectors)
    length = np.sqrt((vectors**2).sum(axis=1))
    codes = np.packbits(turned > 0, axis=1, bitorder="little").view(np.uint64)
    return codes, length, np.abs(turned).sum(axis=1) / (length * np.sqrt(turned.shape[1]))


def estimate(query: np.ndarray, codes: np.ndarray, length: np.ndarray, align: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Estimated inner products of one query with all coded vectors, and their error bounds."""
    turned = _turned(query[None])[0]
    size, low = len(turned), turned.min()
    step = max((turned.max() - low) / (2**QUERY_BITS - 1), 1e-300)
    levels = np.rint((turned - low) / step).astype(np.uint64)
    positive = low * np.bitwise_count(codes).sum(axis=1, dtype=np.int64)
    for bit in range(QUERY_BITS):
        plane = np.packbits((levels >> np.uint64(bit) & np.uint64(1)).astype(bool), bitorder="little").view(np.uint64)
        positive = positive + step * 2**bit * np.bitwise_count(codes & plane).sum(axis=1, dtype=np.int64)
    scale = length / align
    norm = np.sqrt((query**2).sum())
    spread = CONFIDENCE * norm * np.sqrt(np.maximum(0, 1 - align**2) / (size - 1)) + np.sqrt(size) * step / 2
    return scale * (2 * positive - turned.sum()) / np.sqrt(size), scale * spread


def _best(scores: np.ndarray, ids: np.ndarray, k: int) -> np.ndarray:
    return np.lexsort((ids, -scores))[:k]


def search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, k: int) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each query the ids and exact inner products of its ``k`` best vectors other than itself."""
    codes = encode(vectors)
    out = []
    for query, own in zip(queries, query_ids, strict=True):
        near, bound = estimate(query, *codes)
        near[ids == own] = -np.inf
        most = near + bound
        sure = np.argpartition(-near, k)[:k] if k < len(near) else np.arange(len(near))
        worst = (vectors[sure] @ query)[near[sure] > -np.inf].min(initial=np.inf)
        again = np.flatnonzero((most >= worst) & (ids != own)) if len(near) - 1 > k else np.flatnonzero(ids != own)
        scores = (vectors[again] * query).sum(axis=1)
        chosen = _best(scores, ids[again], k)
        out.append((ids[again][chosen], scores[chosen]))
    return out


def nearest(
    vectors: DataFrame, queries: Column, vec_id: str = "vec_id", vector: str = "embedding", k: int = 20, block_rows: int = 1 << 14
) -> DataFrame:
    """The ``k`` vectors with the largest inner product for each row that ``queries`` selects.

    Returns ``query_id``, ``rank`` from 1, ``vec_id`` and ``score``, computed in double
    precision on the original vectors; ties go to the smaller id, and a query
    with fewer candidates gets them all.

    Vectors that are missing, zero or hold a missing or non-finite number take
    no part, nor do rows without an id or with another length than most. Of rows
    that repeat an id one takes part, that with the smallest vector.

    Blocks of queries meet blocks of vectors in tasks of their own, so a task's
    memory depends on ``block_rows`` only.
    """
    value = F.col("vector")
    rows = vectors.select(F.col(vec_id).cast("long").alias("id"), F.col(vector).cast("array<double>").alias("vector"), F.coalesce(queries, F.lit(False)).alias("asks"))
    sound = F.forall(value, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists(value, lambda x: x != 0)
    rows = rows.where(F.col("id").isNotNull() & sound)
    usual = rows.groupBy(F.size(value).alias("length")).count().orderBy(F.desc("count"), "length").first()
    rows = rows.where(F.size(value) == (usual["length"] if usual else 0)).groupBy("id").agg(F.min_by("vector", "vector").alias("vector"), F.max("asks").alias("asks"))
    held, asked = rows.agg(F.count("*"), F.coalesce(F.sum(F.col("asks").cast("long")), F.lit(0))).first()
    across, down = held // block_rows + 1, asked // block_rows + 1

    def everywhere(count: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(count - 1)))

    def own(count: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(count)).cast("int")

    base = ready(rows).select("id", own(across).alias("block"), everywhere(down).alias("ask"), "vector")
    asks = rows.where("asks").select("id", everywhere(across).alias("block"), own(down).alias("ask"), "vector")
    schema = pa.schema([("query_id", pa.int64()), ("vec_id", pa.int64()), ("score", pa.float64())])

    def numbers(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        ids = table["id"].to_numpy()
        flat = table["vector"].combine_chunks().flatten().to_numpy()
        return ids, flat.reshape(len(ids), -1) if len(ids) else np.empty((0, 1))

    def meet(left: pa.Table, right: pa.Table) -> pa.Table:
        (ids, held), (query_ids, asked) = numbers(left), numbers(right)
        found = search(asked, query_ids, held, ids, k) if len(ids) and len(query_ids) else []
        columns = [
            np.repeat(query_ids[: len(found)], [len(x) for x, _ in found]),
            np.concatenate([np.empty(0, np.int64), *(x for x, _ in found)]),
            np.concatenate([np.empty(0), *(s for _, s in found)]),
        ]
        return pa.Table.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema, strict=True)], schema=schema)

    found = base.groupBy("block", "ask").cogroup(asks.groupBy("block", "ask")).applyInArrow(meet, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
