"""k-means over blocks of a space-filling curve, with zone maps that spare distance computations.

Vectors are ordered along a Hilbert curve, which keeps near vectors near, and
stored in blocks of ``BLOCK_VECTORS`` with the smallest and largest value of each
component: a box.  No vector of a block is farther from a centroid than the
farthest corner of its box, nor nearer than the box.  A centroid whose least
possible distance exceeds the greatest possible one of another cannot win in that
block.  The remaining candidates are compared exactly.

Components are whole numbers, so sums, means and distances are exact and a
retried task gives the same result.  Only k centroids and their sums reach the
driver.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.tables import stored

BLOCK_VECTORS = 1_024
#: Bits of each component that place a vector on the curve.
CURVE_BITS = 3
#: Components beyond this have no distance that fits a long.
LARGEST = 2**27


def hilbert_keys(points: np.ndarray, bits: int = CURVE_BITS) -> list[bytes]:
    """Positions on the Hilbert curve, as byte strings in curve order, of points with components from 0 to 2**bits - 1.

    The usual transform: undo the rotations from the highest bit down, then Gray-encode.
    """
    x = points.astype(np.int64).T.copy()
    n, top = len(x), 1 << (bits - 1)
    q = top
    while q > 1:
        low = q - 1
        for i in range(n):
            high = (x[i] & q) != 0
            swap = np.where(high, 0, (x[0] ^ x[i]) & low)
            x[0] ^= np.where(high, low, swap)
            x[i] ^= swap
        q >>= 1
    for i in range(1, n):
        x[i] ^= x[i - 1]
    turn, q = np.zeros_like(x[0]), top
    while q > 1:
        turn ^= np.where((x[-1] & q) != 0, q - 1, 0)
        q >>= 1
    x ^= turn
    planes = np.stack([(x >> b) & 1 for b in range(bits - 1, -1, -1)]).reshape(bits * n, -1)
    return [row.tobytes() for row in np.packbits(planes.T.astype(np.uint8), axis=1)]


def _on_curve(low: np.ndarray, high: np.ndarray):
    """Map vectors to their place on the curve; the box from ``low`` to ``high`` is cut evenly."""
    step = np.maximum(high - low, 1) / (1 << CURVE_BITS)

    def run(batches) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                x = np.array(batch["x"].flatten(), np.float64).reshape(batch.num_rows, -1)
                cell = np.clip((x - low) / step, 0, (1 << CURVE_BITS) - 1)
                yield pa.RecordBatch.from_arrays([batch["vec_id"], batch["x"], pa.array(hilbert_keys(cell), pa.binary())], ["vec_id", "x", "curve"])
    return run


def _block(batches) -> Iterator[pa.RecordBatch]:
    """Map vectors in curve order to blocks: ids, components as 32-bit numbers, and the block's box."""
    for batch in batches:
        for at in range(0, batch.num_rows, BLOCK_VECTORS):
            part = batch.slice(at, BLOCK_VECTORS)
            x = np.array(part["x"].flatten(), np.int32).reshape(part.num_rows, -1)
            yield pa.RecordBatch.from_arrays(
                [pa.array([part["vec_id"].to_pylist()], pa.list_(pa.int64())), pa.array([x.tobytes()], pa.binary()),
                 pa.array([x.min(axis=0).tolist()], pa.list_(pa.int64())), pa.array([x.max(axis=0).tolist()], pa.list_(pa.int64()))],
                ["ids", "vectors", "low", "high"])


def candidates(low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Numbers of the centroids that can be nearest to a vector inside the box, in ascending order."""
    outside = np.maximum(np.maximum(low - centroids, centroids - high), 0)
    corner = np.maximum(np.abs(centroids - low), np.abs(centroids - high))
    return np.flatnonzero((outside**2).sum(axis=1) <= (corner**2).sum(axis=1).min())


def nearest(x: np.ndarray, low: np.ndarray, high: np.ndarray, centroids: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Number of the nearest centroid of each vector of a block and the squared distance; ties go to the smaller number."""
    able = candidates(low, high, centroids)
    x = x.astype(np.int64)
    distance = np.stack([((x - centroids[k])**2).sum(axis=1) for k in able], axis=1)
    best = distance.argmin(axis=1)
    return able[best], distance[np.arange(len(x)), best]


def _blocks(batches) -> Iterator[tuple]:
    for batch in batches:
        for k in range(batch.num_rows):
            low, high = (np.array(batch[c][k].as_py(), np.int64) for c in ("low", "high"))
            yield batch["ids"][k].values, np.frombuffer(batch["vectors"][k].as_py(), np.int32).reshape(-1, len(low)), low, high


def _sums(centroids: np.ndarray):
    """Map blocks to each cluster's number of vectors and sums of components within the task."""

    def run(batches) -> Iterator[pa.RecordBatch]:
        sums, count = np.zeros(centroids.shape, np.int64), np.zeros(len(centroids), np.int64)
        for _, x, low, high in _blocks(batches):
            cluster = nearest(x, low, high, centroids)[0]
            for k in np.unique(cluster):
                own = x[cluster == k]
                sums[k] += own.sum(axis=0, dtype=np.int64)
                count[k] += len(own)
        held = np.flatnonzero(count)
        yield pa.RecordBatch.from_arrays([pa.array(held), pa.array(count[held]), pa.array(sums[held].tolist(), pa.list_(pa.int64()))], ["cluster", "n", "sums"])
    return run


def _assigned(centroids: np.ndarray):
    def run(batches) -> Iterator[pa.RecordBatch]:
        for ids, x, low, high in _blocks(batches):
            cluster, distance = nearest(x, low, high, centroids)
            yield pa.RecordBatch.from_arrays([ids, pa.array(cluster.astype(np.int32)), pa.array(distance)], ["vec_id", "cluster", "distance"])
    return run


def moved(blocks: DataFrame, centroids: np.ndarray) -> np.ndarray:
    """Each centroid at the mean of its vectors, rounded down; one without vectors stays."""
    parts = blocks.mapInArrow(_sums(centroids), "cluster long, n long, sums array<long>").select("cluster", "n", F.posexplode("sums").alias("place", "part"))
    out = centroids.copy()
    exact = F.sum(F.col("part").cast("decimal(38,0)"))
    for row in parts.groupBy("cluster", "place").agg(exact.alias("total"), F.sum("n").alias("n")).collect():
        out[row.cluster, row.place] = int(row.total) // row.n
    return out


def cluster_vectors(vectors: DataFrame, folder: str, k: int = 8, rounds: int = 10, size: int = 64, scale: int = 1024, seed: int = 3) -> DataFrame:
    """Each vector with its cluster after ``rounds`` rounds of k-means.

    ``vectors`` needs ``vec_id`` and ``embedding``; other columns are ignored.
    Vectors are left out if they are null, have another number of components than
    ``size``, or a component that is null, not finite or, times ``scale``, beyond
    2**27.  Components count as floor(scale * x).  The first centroids are the k
    vectors with the smallest SHA-256 of ``seed:vec_id``, ties by components, or
    all of them if there are fewer; repeated rows are vectors of their own.

    Returns vec_id, cluster, distance (squared, to the cluster's final centroid),
    cluster_inertia, inertia and centroid (its components).  No vectors give no
    rows.  ``folder`` takes intermediate tables.
    """
    x = F.transform("embedding", lambda c: F.floor(F.lit(scale) * c.cast("double")))
    fits = (F.size("embedding") == size) & F.forall("embedding", lambda c: F.coalesce(F.abs(c.cast("double") * scale) < LARGEST, F.lit(False)))
    kept = vectors.where(F.coalesce(fits, F.lit(False))).select(F.col("vec_id").cast("long").alias("vec_id"), x.alias("x"))
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    first = kept.orderBy(order, "x").limit(k).collect()
    if not first:
        return kept.select("vec_id", F.lit(0).alias("cluster"), *[F.lit(0).cast("long").alias(c) for c in ("distance", "cluster_inertia", "inertia")], F.col("x").alias("centroid"))
    centroids = np.array([row.x for row in first], np.int64)

    edges = kept.select(F.posexplode("x").alias("place", "value")).groupBy("place").agg(F.min("value").alias("low"), F.max("value").alias("high"))
    low, high = np.array([(r.low, r.high) for r in sorted(edges.collect())], np.int64).T
    placed = stored(kept.mapInArrow(_on_curve(low, high), "vec_id long, x array<long>, curve binary"), f"{folder}/curve")
    ordered = placed.repartitionByRange("curve", F.xxhash64("vec_id", "x")).sortWithinPartitions("curve").select("vec_id", "x")
    blocks = stored(ordered.mapInArrow(_block, "ids array<long>, vectors binary, low array<long>, high array<long>"), f"{folder}/blocks")
    for _ in range(rounds):
        centroids = moved(blocks, centroids)

    found = stored(blocks.mapInArrow(_assigned(centroids), "vec_id long, cluster int, distance long"), f"{folder}/assigned")
    inertia = {r.cluster: int(r.total) for r in found.groupBy("cluster").agg(F.sum(F.col("distance").cast("decimal(38,0)")).alias("total")).collect()}
    table = found.sparkSession.createDataFrame([(c, n, sum(inertia.values()), centroids[c].tolist()) for c, n in inertia.items()],
                                               "cluster int, cluster_inertia long, inertia long, centroid array<long>")
    return found.join(F.broadcast(table), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid")

