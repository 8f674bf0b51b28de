"""Clusters of integer vectors around centroids, exact, with distances bounded by an n-simplex projection.

A few pivots and a vector form a simplex. The vector's distances to the pivots,
taken once, fix the apex: its coordinates are the part within the space of the
pivots and the height above it. The distance of two apexes is at most that of
the vectors; with one height turned around it is at least that. So only
centroids whose lower bound is within the least upper bound can be the nearest,
and only those are compared with the vector itself, in integers.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnscope.llm.storage import stored

PIVOTS = 12
# Squared distances of vectors with components below this fit 64 bits.
LARGEST = 1 << 26
# Vectors that are compared at once.
CHUNK = 2_048
# Share of the squared lengths by which rounding may shift a bound; it only adds comparisons.
SLACK = 1e-7


class Simplex:
    """Pivots and the apex coordinates of vectors over them."""

    def __init__(self, candidates: np.ndarray, pivots: int = PIVOTS):
        """Take as pivots the candidates that stand farthest out of the space of those before them."""
        points = candidates.astype(np.float64)
        chosen, rest = [0], points - points[0]
        axes = np.zeros((0, points.shape[1]))
        spread = (rest**2).sum(axis=1).max()
        while len(chosen) < min(pivots, len(points)):
            height = (rest**2).sum(axis=1)
            far = int(height.argmax())
            if height[far] <= 1e-4 * spread:
                break
            axis = rest[far] / np.sqrt(height[far])
            axes = np.vstack([axes, axis])
            rest = rest - np.outer(rest @ axis, axis)
            chosen.append(far)
        self.pivots = points[chosen]
        edges = self.pivots[1:] - self.pivots[0]
        self.squares = (edges**2).sum(axis=1)
        # Coordinates of the pivots over orthogonal axes: a triangular matrix.
        self.solve = np.linalg.inv(edges @ axes.T) if len(edges) else np.zeros((0, 0))

    def apex(self, vectors: np.ndarray) -> np.ndarray:
        """Coordinates from the distances to the pivots; the last one is the height."""
        distances = np.stack([((vectors - p) ** 2).sum(axis=1) for p in self.pivots], axis=1).astype(np.float64)
        first = distances[:, :1]
        base = (first + self.squares - distances[:, 1:]) / 2 @ self.solve.T
        height = np.sqrt(np.maximum(first[:, 0] - (base**2).sum(axis=1), 0))
        return np.column_stack([base, height])


def nearest(vectors: np.ndarray, apexes: np.ndarray, centroids: np.ndarray, tops: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Nearest centroid of every vector and its squared distance; the smaller number wins a tie."""
    lengths = (apexes**2).sum(axis=1)[:, None] + (tops**2).sum(axis=1)
    lower = lengths - 2 * apexes @ tops.T
    upper = lower + 4 * np.outer(apexes[:, -1], tops[:, -1])
    slack = SLACK * (lengths + 1)
    row, column = np.nonzero(lower - slack <= (upper + slack).min(axis=1, keepdims=True))
    exact = np.full(lower.shape, np.iinfo(np.int64).max)
    exact[row, column] = ((vectors[row] - centroids[column]) ** 2).sum(axis=1)
    best = exact.argmin(axis=1)
    return best, exact[np.arange(len(best)), best]


def _matrix(column: pa.ListArray, rows: int, kind: type) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(kind).reshape(rows, -1)


def cluster_vectors(
    vectors: DataFrame, dimensions: int, count: int = 40, rounds: int = 5, scale: int = 256, seed: int = 2
) -> tuple[DataFrame, DataFrame]:
    """Assign every vector to the nearest of ``count`` centroids, after ``rounds`` of moving them.

    ``vectors`` has ``vec_id`` and ``embedding``. Each component x counts as
    floor(``scale`` * x). Vectors of another length, and those that are null or
    hold null, non-finite or huge components (``LARGEST`` after scaling), are
    left out. Centroids start as the vectors with the smallest SHA-256 of
    ``seed:vec_id``; with fewer vectors there are fewer centroids. Each round
    moves a centroid to the floor of its vectors' mean; one without vectors
    stays.

    Returns ``vec_id``, ``cluster`` and ``distance`` (squared) per vector, and
    ``cluster``, ``centroid``, ``size`` and ``inertia`` per centroid. Rows that
    share an id are separate vectors; other columns are ignored.
    """
    spark = vectors.sparkSession
    usable = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < LARGEST / scale))
    points = vectors.where((F.size("embedding") == dimensions) & usable).select(
        "vec_id", F.transform("embedding", lambda x: F.floor(x.cast("double") * scale).cast("int")).alias("point")
    )
    rank = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    start = points.orderBy(rank, "point").limit(count).select("point").collect()
    centroids = np.array([r.point for r in start], np.int64).reshape(len(start), dimensions)
    if not len(start):
        return (
            spark.createDataFrame([], points.select("vec_id", F.lit(0).alias("cluster"), F.lit(0).cast("long").alias("distance")).schema),
            spark.createDataFrame([], "cluster int, centroid array<long>, size long, inertia long"),
        )
    simplex = Simplex(centroids)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            apexes = simplex.apex(_matrix(batch.column("point"), batch.num_rows, np.int64))
            ends = np.arange(batch.num_rows + 1, dtype=np.int32) * apexes.shape[1]
            column = pa.ListArray.from_arrays(pa.array(ends), pa.array(apexes.ravel()))
            yield pa.RecordBatch.from_arrays([*batch.columns, column], ["vec_id", "point", "apex"])

    key = points.schema["vec_id"].dataType.simpleString()
    placed = stored(points.mapInArrow(place, f"vec_id {key}, point array<int>, apex array<double>"), "apexes")

    def assign(batch: pa.RecordBatch, centroids: np.ndarray, tops: np.ndarray) -> Iterator[tuple[np.ndarray, ...]]:
        for first in range(0, batch.num_rows, CHUNK):
            part = batch.slice(first, CHUNK)
            points = _matrix(part.column("point"), part.num_rows, np.int64)
            apexes = _matrix(part.column("apex"), part.num_rows, np.float64)
            yield points, *nearest(points, apexes, centroids, tops)

    def move(centroids: np.ndarray) -> np.ndarray:
        tops = simplex.apex(centroids)

        def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            sums = np.zeros(centroids.shape, np.int64)
            sizes = np.zeros(len(centroids), np.int64)
            for batch in batches:
                for points, cluster, _ in assign(batch, centroids, tops):
                    np.add.at(sums, cluster, points)
                    sizes += np.bincount(cluster, minlength=len(sizes))
            used = np.flatnonzero(sizes)
            yield pa.RecordBatch.from_pydict(
                {"cluster": pa.array(used, pa.int32()), "size": sizes[used], "sums": pa.array(list(sums[used]), pa.list_(pa.int64()))}
            )

        sums = placed.select("point", "apex").mapInArrow(add_up, "cluster int, size long, sums array<long>")
        total = sums.groupBy("cluster").agg(
            F.sum("size").alias("size"),
            # Decimals, as the sum over all tasks may not fit 64 bits.
            F.array(*[F.sum(F.col("sums")[i].cast("decimal(38,0)")) for i in range(dimensions)]).alias("sums"),
        )
        moved = centroids.copy()
        for row in total.collect():
            moved[row.cluster] = [int(s) // row["size"] for s in row.sums]
        return moved

    for _ in range(rounds):
        centroids = move(centroids)
    tops = simplex.apex(centroids)

    def finish(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b for b in batches if b.num_rows):
            parts = [found[1:] for found in assign(batch, centroids, tops)]
            cluster, distance = (np.concatenate(p) for p in zip(*parts))
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), pa.array(cluster, pa.int32()), pa.array(distance)], ["vec_id", "cluster", "distance"]
            )

    assigned = stored(placed.mapInArrow(finish, f"vec_id {key}, cluster int, distance long"), "clusters")
    inertia = assigned.groupBy("cluster").agg(F.count("*").alias("size"), F.sum("distance").alias("inertia"))
    final = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(centroids)], "cluster int, centroid array<long>")
    nothing = F.lit(0).cast("long")
    return assigned, final.join(inertia, "cluster", "left").select(
        "cluster", "centroid", F.coalesce("size", nothing).alias("size"), F.coalesce("inertia", nothing).alias("inertia")
    )
