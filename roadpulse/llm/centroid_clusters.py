"""K-means clusters of embedding vectors, exact on integers, with bounds that spare most comparisons.

Every vector carries lower bounds on its distance to groups of centroids, as they
were when the vector was last compared with all of them.  All earlier centroids are
kept, so a bound is loosened by how far a centroid has come from where it was then;
adding up its steps since would loosen more.  A vector whose own centroid is
nearer than every loosened bound stays; the others are compared with all centroids.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadpulse.llm.tables import stored

CLUSTERS, ROUNDS, COMPONENTS = 40, 5, 64
#: A component becomes the whole number below it times this.
SCALE = 256
#: Larger whole numbers could make a squared distance exceed 64 bits.
LARGEST = 2**27
#: Centroids that share a bound.
GROUP_CENTROIDS = 10

_STATE = "vec_id long, vector array<int>, cluster int, seen int, bounds array<float>, distance long"


def whole_vectors(vectors: DataFrame, components: int = COMPONENTS) -> DataFrame:
    """``vec_id`` and ``vector`` of whole numbers; vectors of another length or with unusable components are left out."""
    scaled = F.transform(vectors["embedding"], lambda x: x.cast("double") * SCALE)
    usable = (F.size("scaled") == components) & F.forall("scaled", lambda x: x.isNotNull() & (F.abs(x) < LARGEST))
    rows = vectors.select(vectors["vec_id"].cast("long").alias("vec_id"), scaled.alias("scaled")).where(usable)
    return rows.select("vec_id", F.transform("scaled", lambda x: F.floor(x).cast("int")).alias("vector"))


def first_centroids(vectors: DataFrame, clusters: int) -> np.ndarray:
    """The vectors whose ids have the smallest hashes."""
    key = F.sha2(F.concat(F.lit("2:"), F.coalesce(F.col("vec_id").cast("string"), F.lit(""))), 256)
    rows = vectors.orderBy(key, "vector").limit(clusters).select("vector").collect()
    return np.array([row.vector for row in rows], np.int64)


def squared_distances(vectors: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    """Exact squared distances of every vector to every centroid."""
    largest = max(np.abs(vectors).max(initial=0), np.abs(centroids).max(initial=0))
    # Floating-point products are faster, and exact while every sum stays below 2**53.
    kind = np.float64 if 4 * vectors.shape[1] * int(largest) ** 2 < 2**53 else np.int64
    a, b = vectors.astype(kind), centroids.astype(kind)
    return ((a * a).sum(axis=1)[:, None] - 2 * (a @ b.T) + (b * b).sum(axis=1)).astype(np.int64)


class Assignment:
    """Nearest centroids of a round, given the centroids of all rounds so far."""

    def __init__(self, history: list[np.ndarray]) -> None:
        self.centroids, self.round = history[-1], len(history) - 1
        self.groups = np.arange(0, len(self.centroids), GROUP_CENTROIDS)
        moved = np.stack([np.sqrt(((self.centroids - then) ** 2).sum(axis=1)) for then in history])
        self.loosening = np.maximum.reduceat(moved, self.groups, axis=1)

    def update(self, vectors: np.ndarray, cluster: np.ndarray, seen: np.ndarray, bounds: np.ndarray) -> np.ndarray:
        """Bring clusters and bounds up to date in place; returns the squared distance to each vector's centroid.

        ``seen`` is the round of the last full comparison, -1 before the first.
        """
        distance = ((vectors - self.centroids[cluster]) ** 2).sum(axis=1)
        sure = (seen >= 0) & (np.sqrt(distance)[:, None] < bounds - self.loosening[seen]).all(axis=1)
        unsure = np.flatnonzero(~sure)
        if len(unsure):
            every = squared_distances(vectors[unsure], self.centroids)
            rows, nearest = np.arange(len(unsure)), every.argmin(axis=1)
            cluster[unsure], distance[unsure], seen[unsure] = nearest, every[rows, nearest], self.round
            others = np.sqrt(every)
            others[rows, nearest] = np.inf
            # A little less than the distance, so that rounding never makes a bound too high.
            bounds[unsure] = np.minimum.reduceat(others, self.groups, axis=1) * (1 - 1e-6)
        return distance


def _assigned(state: DataFrame, history: list[np.ndarray]) -> DataFrame:
    shared = state.sparkSession.sparkContext.broadcast(history)

    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        assignment = Assignment(shared.value)
        for batch in batches:
            n = batch.num_rows
            if not n:
                continue
            vectors = batch["vector"].flatten().to_numpy().astype(np.int64).reshape(n, -1)
            bounds = batch["bounds"].flatten().to_numpy().astype(np.float64).reshape(n, -1)
            cluster, seen = batch["cluster"].to_numpy().copy(), batch["seen"].to_numpy().copy()
            distance = assignment.update(vectors, cluster, seen, bounds)
            ends = pa.array(np.arange(n + 1) * bounds.shape[1], pa.int32())
            bounds = pa.ListArray.from_arrays(ends, pa.array(bounds.ravel().astype(np.float32)))
            arrays = [batch["vec_id"], batch["vector"], pa.array(cluster), pa.array(seen), bounds, pa.array(distance)]
            yield pa.RecordBatch.from_arrays(arrays, ["vec_id", "vector", "cluster", "seen", "bounds", "distance"])

    return state.mapInArrow(assign, _STATE)


def _means(state: DataFrame, before: np.ndarray) -> np.ndarray:
    """The floor of each cluster's mean, component by component; a cluster without vectors stays where it is."""
    size = before.shape[1]
    sums = [F.sum(F.get("vector", F.lit(i)).cast("long")).alias(f"s{i}") for i in range(size)]
    after = before.copy()
    for row in state.groupBy("cluster").agg(F.count("*").alias("n"), *sums).collect():
        after[row.cluster] = [row[f"s{i}"] // row.n for i in range(size)]
    return after


def cluster_vectors(
    vectors: DataFrame, clusters: int = CLUSTERS, rounds: int = ROUNDS, components: int = COMPONENTS
) -> tuple[DataFrame, np.ndarray]:
    """Clusters of the vectors, and the centroids.

    The first has a row for every usable vector: ``vec_id``, ``vector``, ``cluster``
    and ``distance``, squared, to its centroid.  Ties go to the smaller cluster
    number.  Vectors that are missing, of another length, or have a component that is
    missing, not finite or beyond 2**19 are left out.  Repeated rows count as often
    as they occur; with fewer vectors than clusters, each is a centroid.
    """
    state = whole_vectors(vectors, components)
    history = [first_centroids(state, clusters).reshape(-1, components)]
    none = F.array_repeat(F.lit(0.0).cast("float"), -(-len(history[0]) // GROUP_CENTROIDS))
    state = state.select(
        "*", F.lit(0).alias("cluster"), F.lit(-1).alias("seen"), none.alias("bounds"), F.lit(0).cast("long").alias("distance")
    )
    for _ in range(rounds):
        state = stored(_assigned(state, history))
        history.append(_means(state, history[-1]))
    state = stored(_assigned(state, history))
    return state.select("vec_id", "vector", "cluster", "distance"), history[-1]


def cluster_report(vectors: DataFrame) -> DataFrame:
    """Per vector its cluster and distance, how tight the cluster and the whole clustering are, and the centroid's digest."""
    members, centroids = cluster_vectors(vectors)
    inertia = {row.cluster: row.inertia for row in members.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [F.lit(",".join(map(str, centroid))) for centroid in centroids.tolist()]

    def of_cluster(values: list[Column], kind: str) -> Column:
        return F.get(F.array(*values).cast(f"array<{kind}>"), F.col("cluster"))

    return members.select(
        "vec_id",
        "cluster",
        "distance",
        of_cluster([F.lit(inertia.get(k, 0)) for k in range(len(centroids))], "bigint").alias("cluster_inertia"),
        F.lit(sum(inertia.values())).cast("long").alias("inertia"),
        of_cluster([F.sha2(digest, 256) for digest in digests], "string").alias("centroid_sha256"),
    )
