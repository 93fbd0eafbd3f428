"""Nearest neighbours by inner product with collision-counting hashing.

Vectors are packed in blocks. Each block keeps many random projections of its vectors as sorted
arrays. A query looks into the arrays in which its own projection lies furthest out, where few
other vectors lie. Around that projection a window is opened in each of them. Vectors met in
``COLLISIONS`` windows or more are compared exactly. The windows then widen, which stands for
hashing anew with wider buckets, until the block's ``k`` best found are as near as the windows
reach. A window reaches a nearness when a vector of exactly that nearness lies in it with chance
one half; it is then compared with chance 0.81 (14 heads or more in 32 throws), and vectors
nearer than that with a higher one.
The last window covers the whole arrays: queries with few or only distant neighbours get them all.
Inner products become angles by one more component that lifts every vector to the length of the
longest.

Queries are a stated set; they meet all vectors in blocks, and only each block's best go
on. Edge cases: vectors that are null, zero, or hold null, infinite or undefined components
take no part; vectors meet only those of their own length. Ids must be unique.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from quillstat.llm.stored import settled, table

NEAREST = 20
LINES = 1024        # sorted projections of a block
WATCHED = 32        # of them, those that a query looks into
COLLISIONS = 14     # windows that must hold a vector for it to be compared
REACHES = (0.4, 0.3, 0.2, 0.1)  # nearness that the windows reach, one after the other
BLOCK = 8192        # vectors in one index
ASKED = 1024        # queries in one row
ASKED_ROWS = 32     # rows of queries that one copy of a block serves
MOST_TASKS = 20_000  # beyond, a task takes several blocks
SEED = 5


def usable(vectors: DataFrame, vec: str = "embedding") -> DataFrame:
    """Vectors that can be compared, as doubles."""
    v = F.col(vec).cast("array<double>")
    fine = F.forall(v, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    return vectors.select("vec_id", v.alias("v")).where(
        F.col("v").isNotNull() & fine & F.exists("v", lambda x: x != 0))


def _packed(vectors: DataFrame, blocks: int) -> DataFrame:
    """Deal vectors evenly into blocks, a row for each length in it: ``block``, ``dim``, ``ids``, ``data``."""

    def pack(batches):
        for batch in batches:
            ids = batch.column("vec_id").to_numpy(zero_copy_only=False)
            column = batch.column("v")
            sizes = np.diff(column.offsets.to_numpy())
            for dim in np.unique(sizes):
                rows = np.flatnonzero(sizes == dim)
                data = column.take(pa.array(rows)).flatten().to_numpy()
                yield pa.RecordBatch.from_arrays(
                    [pa.array([int(dim)], pa.int32()), pa.array([ids[rows].tobytes()]),
                     pa.array([data.tobytes()])], ["dim", "ids", "data"])

    return vectors.repartition(blocks).mapInArrow(pack, "dim int, ids binary, data binary").select(
        F.spark_partition_id().alias("block"), "*")


class CollisionIndex:
    """Sorted projections of one block of vectors."""

    def __init__(self, ids: np.ndarray, data: np.ndarray, longest: float, seed: int = SEED):
        self.ids, self.data, self.longest = ids, data, longest
        self.compared = 0  # exact comparisons so far
        lines = np.random.default_rng(seed).standard_normal((data.shape[1] + 1, LINES)).astype(np.float32)
        self.lines = lines[:-1]
        lift = np.sqrt(np.maximum(1 - ((data / longest)**2).sum(axis=1), 0))
        at = self.lines.T @ (data / longest).astype(np.float32).T + np.outer(lines[-1], lift.astype(np.float32))
        self.order = np.empty(at.shape, np.uint16)
        for row, order in zip(at, self.order):
            order[:] = np.argsort(row)
            row[:] = row[order]
        self.sorted = at

    def windows(self, queries: np.ndarray):
        """The lines each query watches, and where its windows begin and end in them, by reach."""
        at = queries.astype(np.float32) @ self.lines
        watched = np.argpartition(-np.abs(at), WATCHED, axis=1)[:, :WATCHED]
        at = np.take_along_axis(at, watched, axis=1)
        half = np.abs(at) * (1 - np.array(REACHES, np.float32))[:, None, None]
        edges = np.stack([at - half, at + half])
        places = np.empty(edges.shape, np.int32)
        by_line = np.argsort(watched, axis=None)
        starts = np.searchsorted(watched.ravel()[by_line], np.arange(LINES + 1))
        flat, found = edges.reshape(-1, watched.size), places.reshape(-1, watched.size)
        for line in np.flatnonzero(np.diff(starts)):
            here = by_line[starts[line]:starts[line + 1]]
            found[:, here] = np.searchsorted(self.sorted[line], flat[:, here])
        return watched, places

    def search(self, queries: np.ndarray, own: np.ndarray, k: int):
        """For each query the positions and scores of its best vectors in the block."""
        length = np.sqrt((queries**2).sum(axis=1))
        watched, (lows, highs) = self.windows(queries / length[:, None])
        for i, query in enumerate(queries):
            orders = [self.order[line] for line in watched[i]]
            hits = np.zeros(len(self.ids), np.int64)
            hits[self.ids == own[i]] = -WATCHED  # a query doesn't find itself
            near, rough = np.empty(0, np.int64), np.empty(0)
            inner = None
            for reach, low, high in zip(REACHES, lows[:, i].tolist(), highs[:, i].tolist()):
                if inner is None:
                    new = [o[a:b] for o, a, b in zip(orders, low, high)]
                else:  # only what the wider windows add
                    new = [o[a:b] for o, a, b in zip(orders, low, inner[0])]
                    new += [o[a:b] for o, a, b in zip(orders, inner[1], high)]
                inner = low, high
                hits += np.bincount(np.concatenate(new), minlength=len(hits))
                more = np.flatnonzero(hits >= COLLISIONS)
                hits[more] = -WATCHED  # compared once
                near = np.concatenate([near, more])
                rough = np.concatenate([rough, self.data[more] @ query])
                if np.count_nonzero(rough >= reach * length[i] * self.longest) >= k:
                    break
            else:  # the last window: all vectors
                near = np.flatnonzero(self.ids != own[i])
                rough = (self.data @ query)[near]
            self.compared += len(near)
            if len(near) > k:
                near = near[rough >= np.partition(rough, -k)[-k] - 1e-9 * length[i] * self.longest]
            score = (self.data[near] * query).sum(axis=1)  # equal vectors get equal scores
            best = np.lexsort((self.ids[near], -score))[:k]
            yield self.ids[near][best], score[best]


def nearest(vectors: DataFrame, is_query: Column, k: int = NEAREST) -> DataFrame:
    """The ``k`` vectors with the largest inner product per query, ties to smaller ids."""
    vectors = settled(usable(vectors))
    length = F.sqrt(F.aggregate("v", F.lit(0.0), lambda s, x: s + x * x))
    longest = vectors.agg(F.max(length)).first()[0] or 1.0
    asked = vectors.where(is_query)
    blocks = max(1, -(-vectors.count() // BLOCK))
    asked_blocks = max(1, -(-asked.count() // ASKED))
    shares = -(-asked_blocks // ASKED_ROWS)
    # a block of vectors and a share of the queries meet in a place of their own, the vectors first
    place = ["block", "share", "dim"]
    indexed = _packed(vectors, blocks).select(
        "block", F.explode(F.sequence(F.lit(0), F.lit(shares - 1))).alias("share"), "dim",
        F.lit(False).alias("asked"), "ids", "data")
    queries = _packed(asked, asked_blocks).select(
        F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("block"),
        (F.col("block") % shares).alias("share"), "dim", F.lit(True).alias("asked"), "ids", "data")
    tasks = min(4 * blocks * shares, MOST_TASKS)  # so that few places share a task
    met = indexed.union(queries).repartition(tasks, *place).sortWithinPartitions(*place, "asked")

    def search(batches):
        parts, index, at = [], None, None
        for batch in batches:
            for i in range(batch.num_rows):
                row = batch.slice(i, 1).to_pylist()[0]  # one at a time: rows are large
                ids = np.frombuffer(row["ids"], np.int64)
                data = np.frombuffer(row["data"]).reshape(-1, row["dim"])
                here = [row[c] for c in place]
                if not row["asked"]:
                    parts, index = ([] if at != here else parts) + [(ids, data)], None
                    at = here
                elif at == here:  # else the block has no vectors of this length
                    if index is None:
                        index = CollisionIndex(*map(np.concatenate, zip(*parts)), longest)
                    found = list(index.search(data, ids, k))
                    many = [len(f[0]) for f in found]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array(np.repeat(ids, many)), *(pa.array(np.concatenate(c)) for c in zip(*found))],
                        ["query_id", "vec_id", "score"])

    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (met.mapInArrow(search, "query_id long, vec_id long, score double")
            .withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k)
            .select("query_id", "rank", "vec_id", "score"))


def embedding_neighbours(spark: SparkSession, folder: str) -> DataFrame:
    """Nearest neighbours of every twentieth vector by id."""
    return nearest(table(spark, folder, "embeddings"), F.col("vec_id") % 20 == 0)
