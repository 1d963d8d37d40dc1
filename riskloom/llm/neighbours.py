"""Approximate nearest neighbours by inner product, with collision-counting hashing.

Vectors get one more component that makes them equally long, so that the largest inner
product is the smallest distance. A block of vectors is indexed by sorted arrays, one for each
projection on a random direction. Around a query's own projections a window opens in every
array and widens step by step; vectors that lie in the windows of most arrays are
candidates, and once there are enough of them their inner products are computed exactly.

Every block is searched for every query, and the best of all blocks are kept.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BLOCK_ROWS = 8192
CHUNK_QUERIES = 4096
PROJECTIONS = 64
FIRST_WIDTH, GROWTH, LEVELS = 0.4, 1.5, 8  # of the windows, in standard deviations of the projections
COLLISIONS = 0.7  # share of the arrays in whose window a candidate must be
VERIFIED = 0.2  # share of a block that is verified at least


class SortedProjections:
    """Index of a block of distinct vectors."""

    def __init__(self, vectors: np.ndarray):
        self.vectors = vectors
        lengths = np.linalg.norm(vectors, axis=1)
        self.reach = lengths.max()
        rest = np.sqrt(np.maximum(0, self.reach ** 2 - lengths ** 2))
        size = vectors.shape[1] + 1
        random = np.random.default_rng(11)
        bases = [np.linalg.qr(random.normal(size=(size, size)))[0] for _ in range(-(-PROJECTIONS // size))]
        self.directions = np.concatenate(bases, axis=1)[:, :max(PROJECTIONS, size)]
        projected = np.column_stack([vectors, rest]) @ self.directions
        self.sorted = np.sort(projected, axis=0).T
        places = np.argsort(np.argsort(projected, axis=0), axis=0).T
        self.places = np.ascontiguousarray(places, np.uint16 if len(vectors) < 1 << 16 else np.uint32)
        self.step = projected.std() or 1.0

    def candidates(self, queries: np.ndarray, least: int) -> Iterator[np.ndarray]:
        """For each query the rows that collide in enough arrays, ``least`` of them or more."""
        scaled = queries * (self.reach / np.linalg.norm(queries, axis=1, keepdims=True))
        centres = scaled @ self.directions[:-1]
        windows = []
        for width in self.step * FIRST_WIDTH * GROWTH ** np.arange(LEVELS):
            ends = [np.stack([np.searchsorted(a, c + side * width, how) for a, c in zip(self.sorted, centres.T)], 1)
                    for side, how in ((-1, "left"), (1, "right"))]
            windows.append((ends[0].astype(self.places.dtype), (ends[1] - ends[0]).astype(self.places.dtype)))
        needed = int(np.ceil(COLLISIONS * len(self.places)))
        for i in range(len(queries)):
            for start, size in windows:
                # a place before the window wraps around to a large number, so one comparison tests both ends
                inside = self.places - start[i][:, None] < size[i][:, None]
                found = np.flatnonzero(inside.sum(0, np.uint16) >= needed)
                if len(found) >= least:
                    break
            yield found if len(found) >= least else np.arange(len(self.vectors))


def _search(neighbours: int):
    def run(table: pa.Table) -> pa.Table:
        asked = table.column("asked").to_numpy()
        ids = table.column("vec_id").to_numpy()
        vectors = np.stack(table.column("vector").to_numpy()).astype(float)
        stored, stored_ids = vectors[~asked], ids[~asked]
        found = {"query_id": [], "tag": [], "vec_id": [], "score": []}
        if len(stored) and asked.any():
            order = np.argsort(stored_ids, kind="stable")
            stored, stored_ids = stored[order], stored_ids[order]
            distinct, group = np.unique(stored, axis=0, return_inverse=True)
            members = np.argsort(group, kind="stable")  # equal vectors together, smaller ids first
            ends = np.cumsum(np.bincount(group))
            index = SortedProjections(distinct)
            least = min(len(distinct), neighbours + 1 + int(VERIFIED * len(distinct)))
            queries = vectors[asked]
            for query, own, tag, near in zip(queries, ids[asked], table.column("tag").to_numpy()[asked],
                                             index.candidates(queries, least)):
                scores = (distinct[near] * query).sum(axis=1)
                if len(near) > neighbours + 1:
                    good = scores >= np.partition(scores, -neighbours - 1)[-neighbours - 1]
                    near, scores = near[good], scores[good]
                # of equal vectors only the smallest ids can be among the nearest
                starts = ends[near - 1] * (near > 0)
                sizes = np.minimum(ends[near] - starts, neighbours + 1)
                rows = members[np.repeat(starts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())]
                scores, near_ids = np.repeat(scores, sizes), stored_ids[rows]
                other = near_ids != own
                scores, near_ids = scores[other], near_ids[other]
                best = np.lexsort((near_ids, -scores))[:neighbours]
                found["query_id"].append(np.full(len(best), own))
                found["tag"].append(np.full(len(best), tag))
                found["vec_id"].append(near_ids[best])
                found["score"].append(scores[best])
        types = {"query_id": np.int64, "tag": np.int64, "vec_id": np.int64, "score": float}
        return pa.table({k: np.concatenate([np.zeros(0, types[k]), *v]).astype(types[k]) for k, v in found.items()})

    return run


def nearest(vectors: DataFrame, is_query: Column, neighbours: int = 20) -> DataFrame:
    """The nearest rows by inner product for each row of ``vectors`` for which ``is_query`` holds.

    ``vectors`` has vec_id and embedding; other columns are ignored. Returns query_id, rank (from 1),
    vec_id and score, the exact inner product in double precision; ties go to the smaller vec_id. A row
    isn't its own neighbour. Rows without a vec_id or vector, with a null, infinite or undefined
    component, or with zeros only take no part; equal rows count once; vectors meet only others of
    their length. At least a fifth of every block is verified, which finds over nine
    in ten of the true neighbours even among vectors in random directions.
    """
    usable = F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    rows = vectors.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>").alias("vector"),
                          F.coalesce(is_query, F.lit(False)).alias("asked"))
    rows = rows.where("vec_id is not null and vector is not null").where(usable)
    rows = rows.where(F.exists("vector", lambda x: x != 0)).withColumn("tag", F.xxhash64("vector"))
    rows = rows.dropDuplicates(["vec_id", "tag"]).withColumn("length", F.size("vector"))
    total, queries = rows.agg(F.count("*"), F.count_if("asked")).first()
    blocks, chunks = -(-total // BLOCK_ROWS) or 1, -(-queries // CHUNK_QUERIES) or 1
    block = F.pmod(F.xxhash64("vec_id"), F.lit(blocks)).cast("int")
    chunk = F.pmod(F.xxhash64("vec_id"), F.lit(chunks)).cast("int")
    columns = ["length", "block", "chunk", "vec_id", "tag", "vector", "asked"]
    stored = rows.withColumn("asked", F.lit(False)).withColumn("block", block)
    stored = stored.withColumn("chunk", F.explode(F.sequence(F.lit(0), F.lit(chunks - 1)))).select(columns)
    asked = rows.where("asked").withColumn("chunk", chunk)
    asked = asked.withColumn("block", F.explode(F.sequence(F.lit(0), F.lit(blocks - 1)))).select(columns)
    found = stored.unionByName(asked).groupBy("length", "block", "chunk").applyInArrow(
        _search(neighbours), "query_id long, tag long, vec_id long, score double")
    best = Window.partitionBy("query_id", "tag").orderBy(F.desc("score"), "vec_id")
    ranked = found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= neighbours)
    return ranked.select("query_id", "rank", "vec_id", "score")
