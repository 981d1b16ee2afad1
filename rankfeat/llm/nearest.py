"""Approximate nearest neighbours with balanced posting lists.

A bounded sample of the vectors is halved again and again, which gives centroids of about
equally many vectors.  Every vector enters the posting list of its nearest centroid, and near
a boundary also those of other centroids about as near.  Centroids are found by a
walk over an in-memory graph that links them to their neighbours.  A query walks on from the
nearest centroid to all that are not much farther, reads their lists and compares itself with
all vectors there, in double precision.  How much farther is measured on the table: a sample of the queries
is compared with every vector, and the limit is set so that their lists hold most of the true
neighbours.

The centroids are bounded in number and go to every task.  Posting lists are not: a large
list, or one that very many queries read, is split over several tasks.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankfeat.llm.storage import first_by_hash, read_table, saved

SAMPLE_ROWS = 40_000
LIST_ROWS = 250
MAX_CENTROIDS = 4096
MAX_REPLICAS = 8
BOUNDARY_RATIO = 1.2
LEAST_PRUNING_RATIO = 1.08
MAX_PRUNING_RATIO = 8.0  # beyond it a query reads every list
MEASURED_QUERIES = 256
MEASURED_RECALL = 0.95
CHUNK_ROWS = 8192
CHUNK_QUERIES = 1024


@dataclass
class CentroidGraph:
    """Centroids and, for each, the numbers of the centroids it is linked to."""

    centroids: np.ndarray
    links: np.ndarray

    @classmethod
    def build(cls, sample: np.ndarray, n_centroids: int, degree: int = 16) -> CentroidGraph:
        groups = [np.unique(sample, axis=0)]
        while len(groups) < n_centroids and max(map(len, groups)) > 1:
            groups = [half for g in groups for half in _halved(g)]
        centroids = np.stack([g.mean(axis=0) for g in groups]).astype(np.float32)
        n = len(centroids)
        near = np.zeros((n, min(degree, n)), np.int64)
        for i in range(0, n, 512):
            near[i:i + 512] = np.argsort(_distances(centroids[i:i + 512], centroids[None]), axis=1, kind="stable")[:, :degree]
        # Neighbouring halves are next to each other, so powers of two lead far away.
        far = (np.arange(n)[:, None] + 2 ** np.arange(max(1, n.bit_length() - 1))) % n
        return cls(centroids, np.concatenate([near, far], axis=1))

    def search(self, points: np.ndarray, width: int = 64, steps: int = 64) -> tuple[np.ndarray, np.ndarray]:
        """The nearest centroids found for each point, nearest first, and their distances.

        All points walk at once: each step opens a point's nearest unopened centroid and
        keeps the ``width`` nearest seen so far, until no point has one left to open.
        """
        points = points.astype(np.float32)
        n, rows = len(self.centroids), np.arange(len(points))[:, None]
        seen = np.zeros((len(points), n), bool)
        found = np.broadcast_to(np.linspace(0, n - 1, min(n, width)).astype(np.int64), (len(points), min(n, width))).copy()
        seen[rows, found] = True
        distance = _distances(points, self.centroids[found])
        opened = np.zeros(found.shape, bool)
        for _ in range(steps):
            waiting = np.where(opened | np.isinf(distance), np.inf, distance)
            best = waiting.argmin(axis=1)
            if np.isinf(waiting[rows[:, 0], best]).all():
                break
            opened[rows[:, 0], best] = True
            new = self.links[found[rows[:, 0], best]]
            fresh = ~seen[rows, new]
            seen[rows, new] = True
            # A centroid can be linked twice; only its first entry counts.
            order = np.argsort(new, axis=1, kind="stable")
            repeated = np.zeros(new.shape, bool)
            ordered = np.take_along_axis(new, order, 1)
            np.put_along_axis(repeated, order[:, 1:], ordered[:, 1:] == ordered[:, :-1], 1)
            d = np.where(fresh & ~repeated, _distances(points, self.centroids[new]), np.inf)
            found, distance = np.concatenate([found, new], 1), np.concatenate([distance, d], 1)
            opened = np.concatenate([opened, np.zeros(new.shape, bool)], 1)
            keep = np.argsort(distance, axis=1, kind="stable")[:, :width]
            found, distance, opened = (np.take_along_axis(x, keep, 1) for x in (found, distance, opened))
        order = np.argsort(distance, axis=1, kind="stable")
        return np.take_along_axis(found, order, 1), np.take_along_axis(distance, order, 1)


    def within(self, points: np.ndarray, ratio: float) -> np.ndarray:
        """Distance of each point to every centroid that the graph leads to, NaN for the others.

        From the centroids that :meth:`search` finds, the walk goes on through all that are at most
        ``ratio`` times as far as the nearest, and looks at those they are linked to.
        """
        if len(points) > 64:  # the links of all open centroids are held at once
            return np.concatenate([self.within(points[i:i + 64], ratio) for i in range(0, len(points), 64)])
        rows, n = np.arange(len(points))[:, None], len(self.centroids)
        distance = np.full((len(points), n), np.nan)
        found, _ = self.search(points)
        distance[rows, found] = _distances(points, self.centroids[found])
        opened = np.zeros(distance.shape, bool)
        while True:
            ahead = _near(distance, ratio) & ~opened
            if not ahead.any():
                return distance
            opened |= ahead
            row, at = np.nonzero(ahead)
            linked = np.zeros(distance.shape, bool)
            linked[row[:, None], self.links[at]] = True
            row, at = np.nonzero(linked & np.isnan(distance))
            distance[row, at] = np.sqrt(((points[row] - self.centroids[at]) ** 2).sum(1))


def _distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Distances of each point to its own row of others (or to one shared row)."""
    return np.sqrt(((points[:, None] - others) ** 2).sum(-1))


def _near(distance: np.ndarray, ratio: float) -> np.ndarray:
    """Which centroids are at most ``ratio`` times as far as the nearest of their row."""
    return distance / ratio <= np.nanmin(distance, axis=1, keepdims=True)


def _squared_distances(points: np.ndarray, others: np.ndarray) -> np.ndarray:
    """Squared distances of every point to every other, up to rounding, in little memory."""
    return np.maximum((points ** 2).sum(1)[:, None] - 2 * points @ others.T + (others ** 2).sum(1), 0)


def _halved(group: np.ndarray) -> list[np.ndarray]:
    """Two equal halves of a group, on either side of a plane between two centres."""
    if len(group) < 2:
        return [group]
    a = group[((group - group.mean(0)) ** 2).sum(1).argmax()]
    b = group[((group - a) ** 2).sum(1).argmax()]
    for _ in range(6):
        side = ((group - a) ** 2).sum(1) - ((group - b) ** 2).sum(1)
        order = np.argsort(side, kind="stable")
        halves = group[order[:len(group) // 2]], group[order[len(group) // 2:]]
        a, b = halves[0].mean(0), halves[1].mean(0)
    return list(halves)


def usable_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding") -> DataFrame:
    """(id, vector) of the rows that can be compared: an id, and a vector of the usual length
    with finite entries that aren't all zero."""
    finite = F.forall("vector", lambda v: v.isNotNull() & ~F.isnan(v) & (F.abs(v) < float("inf")))
    rows = vectors.select(F.col(id_col).alias("id"), F.col(vector_col).cast("array<double>").alias("vector")).filter(
        F.col("id").isNotNull() & F.coalesce(finite & F.exists("vector", lambda v: v != 0), F.lit(False))
    )
    length = rows.agg(F.mode(F.size("vector"), True)).first()[0] or 0
    return rows.filter(F.size("vector") == length)


def _matrix(column: pa.Array) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)


def _own_lists(graph: CentroidGraph, points: np.ndarray) -> list[np.ndarray]:
    """The lists each vector enters: the nearest, and those whose centroid is about as near."""
    found, distance = graph.search(points, width=24)
    near = np.minimum((distance <= BOUNDARY_RATIO * distance[:, :1]).sum(1), MAX_REPLICAS)
    return [lists[:max(1, n)] for lists, n in zip(found, near)]


def _listed(rows: DataFrame, graph: CentroidGraph, choose) -> DataFrame:
    """(list, id, vector) for every list that ``choose`` names for a vector."""
    shared = rows.sparkSession.sparkContext.broadcast(graph)  # MAX_CENTROIDS centroids at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first in range(0, len(batch), 512):
                part = batch.slice(first, 512)
                lists = choose(shared.value, _matrix(part.column(1)))
                row, lists = np.repeat(np.arange(len(part)), [len(x) for x in lists]), np.concatenate(lists)
                for at in range(0, len(row), CHUNK_ROWS):
                    taken = pa.array(row[at:at + CHUNK_ROWS])
                    yield pa.RecordBatch.from_arrays([pa.array(lists[at:at + CHUNK_ROWS]), *(c.take(taken) for c in part.columns)], names=["list", "id", "vector"])

    return rows.select("id", "vector").mapInArrow(run, "list bigint, id bigint, vector array<double>")


def _true_neighbours(vectors: DataFrame, ids: np.ndarray, points: np.ndarray, k: int) -> pa.Table:
    """(query, distance, vector) of the ``k`` nearest of all vectors for each of a few points;
    ``query`` is the point's number."""
    shared = vectors.sparkSession.sparkContext.broadcast((ids, points))  # MEASURED_QUERIES points at most

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        ids, points = shared.value
        best, near = np.full((len(ids), k), np.inf), np.zeros((len(ids), k, points.shape[1]))
        for batch in batches:
            for first in range(0, len(batch), CHUNK_ROWS):
                part = batch.slice(first, CHUNK_ROWS)
                matrix = _matrix(part.column(1))
                distance = _squared_distances(points, matrix)
                distance[ids[:, None] == part.column(0).to_numpy()] = np.inf
                top = np.argpartition(distance, min(k, len(part)) - 1, axis=1)[:, :k]
                best = np.concatenate([best, np.take_along_axis(distance, top, 1)], 1)
                near = np.concatenate([near, matrix[top]], 1)
                keep = np.argsort(best, axis=1, kind="stable")[:, :k]
                best, near = np.take_along_axis(best, keep, 1), np.take_along_axis(near, keep[:, :, None], 1)
        query, place = np.nonzero(np.isfinite(best))
        yield pa.RecordBatch.from_arrays(
            [pa.array(query), pa.array(best[query, place]), pa.array(list(near[query, place]), pa.list_(pa.float64()))],
            names=["query", "distance", "vector"],
        )

    order = Window.partitionBy("query").orderBy("distance")
    found = vectors.select("id", "vector").mapInArrow(run, "query bigint, distance double, vector array<double>")
    return found.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).drop("rank").toArrow()


def _pruning_ratio(vectors: DataFrame, queries: DataFrame, graph: CentroidGraph, k: int) -> float:
    """How much farther than the nearest centroid a list's centroid may be, so that a sample of
    the queries finds ``MEASURED_RECALL`` of its true neighbours."""
    sample = first_by_hash(queries, MEASURED_QUERIES, "id").select("id", "vector").toArrow()
    if not len(sample):
        return LEAST_PRUNING_RATIO
    points = _matrix(sample.column(1).combine_chunks())
    true = _true_neighbours(vectors, sample.column(0).to_numpy(), points, k)
    if not len(true):
        return LEAST_PRUNING_RATIO
    distance = np.sqrt(_squared_distances(points, graph.centroids.astype(np.float64)))
    lists = _own_lists(graph, _matrix(true.column("vector").combine_chunks()))
    reach = np.array([distance[q, own].min() for q, own in zip(true.column("query").to_numpy(), lists)])
    nearest = distance.min(axis=1)[true.column("query").to_numpy()]
    # A query on a centroid has no ratio to other lists: these count as out of reach.
    ratio = np.divide(reach, nearest, out=np.where(reach > 0, np.inf, 1.0), where=nearest > 0)
    limit = max(LEAST_PRUNING_RATIO, float(np.quantile(ratio, MEASURED_RECALL, method="higher")))
    # The walk can miss lists within the limit, so the limit grows until it finds enough.
    while limit < MAX_PRUNING_RATIO:
        near = _near(graph.within(points, limit), limit)
        if np.mean([near[q, own].any() for q, own in zip(true.column("query").to_numpy(), lists)]) >= MEASURED_RECALL:
            return limit
        limit *= 1.03
    return np.inf


def nearest_neighbours(vectors: DataFrame, queries: DataFrame, k: int = 10) -> DataFrame:
    """For each query (id, vector) its ``k`` nearest vectors found, or all if there are fewer:
    ``query_id``, ``rank`` from 1, ``id`` and the Euclidean ``distance``.

    Ties go to the smaller id.  A vector with the query's own id is left out.  Both tables come
    from :func:`usable_vectors`; an id that occurs with several vectors counts with the nearest.
    """
    total = vectors.count()
    if not total:
        return queries.select(F.col("id").alias("query_id"), F.lit(1).alias("rank"), "id", F.lit(0.0).alias("distance")).limit(0)
    sample = first_by_hash(vectors, SAMPLE_ROWS, "id").select("vector").toArrow().column(0).combine_chunks()
    graph = CentroidGraph.build(_matrix(sample), min(MAX_CENTROIDS, -(-total // LIST_ROWS)))
    postings = saved(_listed(vectors, graph, _own_lists), "posting_lists")
    sizes = np.zeros(len(graph.centroids), np.int64)
    for row in postings.groupBy("list").count().collect():  # one row per centroid
        sizes[row["list"]] = row["count"]

    ratio = _pruning_ratio(vectors, queries, graph, k)

    def near_lists(graph: CentroidGraph, points: np.ndarray) -> list[np.ndarray]:
        distance = graph.within(points, ratio)
        near = _near(distance, ratio)
        # A vector is in MAX_REPLICAS lists at most, so this many rows hold k others.
        needed = MAX_REPLICAS * (k + 1)
        few = near @ sizes < needed
        if few.any():
            distance[few] = graph.within(points[few], np.inf)
        out = []
        for d, n, short in zip(distance, near.sum(1), few):
            lists = np.argsort(d, kind="stable")
            out.append(lists[:max(n, np.searchsorted(np.cumsum(sizes[lists]), needed) + 1) if short else n])
        return out

    probes = saved(_listed(queries, graph, near_lists), "list_queries")
    asked = np.zeros(len(sizes), np.int64)
    for row in probes.groupBy("list").count().collect():
        asked[row["list"]] = row["count"]
    parts = vectors.sparkSession.createDataFrame(
        [(i, int(-(-max(n, 1) // CHUNK_ROWS)), int(-(-max(m, 1) // CHUNK_QUERIES))) for i, (n, m) in enumerate(zip(sizes, asked))],
        "list long, vector_parts long, query_parts long",
    )
    dealt = lambda rows, own, other: (
        rows.join(F.broadcast(parts), "list")
        .withColumn(own[:-1], F.pmod(F.xxhash64("id"), own))
        .withColumn(other[:-1], F.explode(F.sequence(F.lit(0).cast("long"), F.col(other) - 1)))
        .select("list", "vector_part", "query_part", "id", "vector")
    )
    keys = ["list", "vector_part", "query_part"]
    found = (
        dealt(probes, "query_parts", "vector_parts").groupBy(*keys)
        .cogroup(dealt(postings, "vector_parts", "query_parts").groupBy(*keys))
        .applyInPandas(_compared(k), "query_id long, id long, distance double")
    )
    order = Window.partitionBy("query_id").orderBy("distance", "id")
    return (
        found.groupBy("query_id", "id").agg(F.min("distance").alias("distance"))
        .withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k)
        .select("query_id", "rank", "id", "distance")
    )


def _compared(k: int):
    def compare(queries: pd.DataFrame, vectors: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(queries) and len(vectors):
            ids, matrix = vectors["id"].to_numpy(), np.stack(vectors["vector"])
            for query_id, vector in zip(queries["id"], queries["vector"]):
                distance = np.sqrt(((matrix - vector) ** 2).sum(1))
                distance[ids == query_id] = np.inf
                best = np.lexsort((ids, distance))
                # An id can occur several times here, so k different ones are taken.
                best = best[np.sort(np.unique(ids[best], return_index=True)[1])[:k]]
                best = best[np.isfinite(distance[best])]
                out.append(pd.DataFrame({"query_id": query_id, "id": ids[best], "distance": distance[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "id": [], "distance": []})

    return compare


def search_embeddings(spark: SparkSession, data_dir: str, every: int = 100) -> DataFrame:
    """The ten nearest embeddings of every embedding whose id is divisible by ``every``."""
    vectors = saved(usable_vectors(read_table(spark, data_dir, "embeddings")), "vectors")
    found = nearest_neighbours(vectors, vectors.filter(F.col("id") % every == 0))
    return found.select("query_id", "rank", F.col("id").alias("vec_id"), F.col("distance").alias("score"))
