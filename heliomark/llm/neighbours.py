"""Approximate nearest neighbour search by Euclidean distance, using Gaussian projections and kd-trees.

Based on Sun et al., "SRS" (2014). Under a Gaussian projection to m dimensions, the ratio of two
vectors' squared projected distance to their true squared distance is chi-square distributed with
m degrees of freedom. Candidates are visited in order of projected distance and their exact
distances are computed. The search terminates early once any vector closer than the current k-th
neighbour would, with the chosen confidence, already have been visited.

The top levels of the kd-tree are fitted on a sample and partition the vectors into cells; each task
builds the lower levels for one shard of a cell. A query first searches one shard of its own cell,
and then only the cells that the early termination test cannot prune.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.llm.arrays import sizes_to_bounds, to_list_array
from heliomark.llm.kd_tree import KdCells, KdTree, depth_for
from heliomark.llm.stages import hashed_sample, checkpoint_and_clean_shuffles
from heliomark.session import spread

SAMPLE_ROWS_PER_CELL = 8

# Cap on the total number of vector components in the sample; wide vectors get fewer sample rows.
MAX_SAMPLE_ELEMENTS = 1 << 22

NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "distance": pa.float64()}
)


def chi_square_quantile(probability: float, degrees: int) -> float:
    """Compute a chi-square quantile by bisection on the series of the lower incomplete gamma function."""

    def cdf(x: float) -> float:
        powers = degrees / 2 + np.arange(int(x) + 100)
        return sum(
            math.exp(power * math.log(x / 2) - x / 2 - math.lgamma(power + 1))
            for power in powers
        )

    low, high = 0.0, 10.0 * degrees + 100
    while high - low > 1e-9:
        mid = (low + high) / 2
        low, high = (mid, high) if cdf(mid) < probability else (low, mid)
    return high


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return `vec_id` and `embedding` for rows with a non-null id and a finite, non-zero vector without nulls."""
    is_finite = F.forall("embedding", lambda x: x.isNotNull() & (F.abs(x) < math.inf))
    return df.select(F.col("vec_id").cast("long").alias("vec_id"), "embedding").filter(
        F.col("vec_id").isNotNull()
        & is_finite
        & F.exists("embedding", lambda x: x != 0)
    )


@dataclass(frozen=True)
class _ProjectedSpace:
    """A projection matrix and the squared ratio of projected to true distance at which a search terminates."""

    projection: np.ndarray
    stop_ratio: float

    def matrix(self, vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
        matrix = np.zeros((len(vectors), len(self.projection)))
        value_mask = (
            np.arange(len(self.projection))
            < pc.list_value_length(vectors).to_numpy()[:, None]
        )
        matrix[value_mask] = pc.list_flatten(vectors).to_numpy()
        return matrix

    def project(self, matrix: np.ndarray) -> np.ndarray:
        """Project each row. Unlike BLAS, einsum rounds all rows identically, so equal vectors map to equal points."""
        return np.einsum("ij,jk->ik", matrix, self.projection)

    def search(self, shard: pa.Table, queries: pa.Table, k: int) -> pa.Table:
        """Return each query's `k` nearest neighbours in the shard, limited to the query's current `radius`."""
        results = {"query_id": [], "vec_id": [], "distance": []}
        if not len(queries):
            return pa.table(results, NEIGHBOUR_SCHEMA)
        ids, first_indices = np.unique(shard["vec_id"].to_numpy(), return_index=True)
        vectors = self.matrix(shard["embedding"])[first_indices]
        query_vectors = self.matrix(queries["embedding"])
        tree = KdTree(self.project(vectors))
        for query_id, radius, query_vector, query_point in zip(
            queries["query_id"].to_pylist(),
            queries["radius"].to_pylist(),
            query_vectors,
            self.project(query_vectors),
        ):
            top_ids, top_distances = ids[:0], np.empty(0)
            for indices, projected_sq_distances in tree.nearest_first(query_point):
                if projected_sq_distances[0] > self.stop_ratio * radius**2:
                    break
                deltas = vectors[indices] - query_vector
                distances = np.sqrt(np.einsum("ij,ij->i", deltas, deltas))
                is_candidate = (distances <= radius) & (ids[indices] != query_id)
                top_ids = np.append(top_ids, ids[indices[is_candidate]])
                top_distances = np.append(top_distances, distances[is_candidate])
                order = np.lexsort((top_ids, top_distances))[:k]
                top_ids = top_ids[order]
                top_distances = top_distances[order]
                radius = top_distances[-1] if len(top_distances) == k else radius
            results["query_id"] += [query_id] * len(top_distances)
            results["vec_id"] += top_ids.tolist()
            results["distance"] += top_distances.tolist()
        return pa.table(results, NEIGHBOUR_SCHEMA)


class _VectorIndex:
    """Vectors partitioned by cell and shard. A skewed cell, e.g. from duplicate vectors, is split into many shards."""

    def __init__(
        self,
        vectors: DataFrame,
        n_vectors: int,
        space: _ProjectedSpace,
        shard_rows: int,
        sample_rows: int,
    ):
        self.space, self.shard_rows = space, shard_rows
        sample_rows = min(
            sample_rows, max(MAX_SAMPLE_ELEMENTS // len(space.projection), 1)
        )
        sample = hashed_sample(vectors, "vec_id", n_vectors, sample_rows).toArrow()[
            "embedding"
        ]
        depth = min(
            depth_for(n_vectors, shard_rows),
            depth_for(len(sample), SAMPLE_ROWS_PER_CELL),
        )
        self.cells = KdCells(space.project(space.matrix(sample)), depth)
        self.vectors = checkpoint_and_clean_shuffles(
            vectors.withColumn("cell", self.home_cell())
        )
        self.shards = self._parts_per_cell(self.vectors, "n_shards")

    def _parts_per_cell(self, df: DataFrame, output_col: str) -> DataFrame:
        """Count the splits each cell needs. Safe to broadcast because the sample size bounds the number of cells."""
        return F.broadcast(
            checkpoint_and_clean_shuffles(
                df.groupBy("cell").agg(
                    F.ceil(F.count("*") / self.shard_rows).alias(output_col)
                )
            )
        )

    def home_cell(self) -> Column:
        space, cells = self.space, self.cells

        def assign_cells(vectors: pa.Array) -> pa.Array:
            return pa.array(cells.locate(space.project(space.matrix(vectors))))

        return F.arrow_udf(assign_cells, "long")("embedding")

    def cells_in_reach(self) -> Column:
        space, cells = self.space, self.cells

        def find_candidate_cells(vectors: pa.Array, radii: pa.Array) -> pa.Array:
            points = space.project(space.matrix(vectors))
            limits = space.stop_ratio * radii.to_numpy() ** 2
            candidates = [
                np.flatnonzero(cells.squared_gaps(point) <= limit)
                for point, limit in zip(points, limits)
            ]
            return to_list_array(
                np.concatenate(candidates),
                sizes_to_bounds([len(cell_ids) for cell_ids in candidates]),
            )

        return F.arrow_udf(find_candidate_cells, "array<long>")("embedding", "radius")

    def search(self, probes: DataFrame, shard_ids: Column, k: int) -> DataFrame:
        """Run each query in `probes` against the given `shard_ids` of its `cell`, in blocks of bounded size."""
        block_counts = self._parts_per_cell(probes, "n_blocks")
        keys = ["cell", "shard", "block"]
        space = self.space
        index_df = self.vectors.join(self.shards, "cell").join(block_counts, "cell")
        index_df = index_df.withColumn(
            "block", F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1))
        )
        index_df = index_df.withColumn(
            "shard", F.pmod(F.xxhash64("vec_id"), "n_shards")
        )
        query_df = (
            probes.join(self.shards, "cell")
            .join(block_counts, "cell")
            .withColumn("shard", F.explode(shard_ids))
        )
        query_df = query_df.withColumn(
            "block", F.pmod(F.xxhash64("query_id"), "n_blocks")
        )
        return (
            spread(index_df.select(*keys, "vec_id", "embedding"), *keys)
            .groupBy(*keys)
            .cogroup(
                spread(
                    query_df.select(*keys, "query_id", "embedding", "radius"), *keys
                ).groupBy(*keys)
            )
            .applyInArrow(
                lambda shard, queries: space.search(shard, queries, k),
                "query_id long, vec_id long, distance double",
            )
        )


def nearest_neighbours(
    vectors: DataFrame,
    queries: DataFrame,
    k: int = 10,
    dimensions: int = 12,
    confidence: float = 0.99,
    shard_rows: int = 8192,
    sample_rows: int = 65_536,
    seed: int = 0,
) -> DataFrame:
    """Return each query's `k` nearest vectors as `query_id`, 1-based `rank`, `vec_id` and the exact `distance`.

    Both inputs need `vec_id` and `embedding`; other columns are ignored. A query never matches the
    row with its own id. Each true neighbour is found with probability at least `confidence`.
    Ties are broken by the smaller id. Every vector is indexed; only the cell boundaries are fitted on a
    sample, of at most `sample_rows` vectors. A task holds about `shard_rows` vectors and as many queries.

    Rows rejected by `filter_valid_vectors` are ignored. Duplicate rows count once, and shorter
    vectors are zero-padded.
    """
    vectors = filter_valid_vectors(vectors)
    queries = filter_valid_vectors(queries).groupBy(F.col("vec_id").alias("query_id"))
    queries = checkpoint_and_clean_shuffles(
        queries.agg(F.min("embedding").alias("embedding"))
    )
    n_vectors, embedding_dim = vectors.agg(
        F.count("*"), F.max(F.size("embedding"))
    ).first()
    embedding_dim = max(
        embedding_dim or 1, queries.agg(F.max(F.size("embedding"))).first()[0] or 1
    )
    projection = np.random.default_rng(seed).standard_normal(
        (embedding_dim, dimensions)
    )
    space = _ProjectedSpace(projection, chi_square_quantile(confidence, dimensions))
    index = _VectorIndex(vectors, n_vectors, space, shard_rows, sample_rows)

    initial_probes = checkpoint_and_clean_shuffles(
        queries.withColumns({"cell": index.home_cell(), "radius": F.lit(math.inf)})
    )
    initial_results = checkpoint_and_clean_shuffles(
        index.search(initial_probes, F.array(F.lit(0).cast("long")), k)
    )
    radii = initial_results.groupBy("query_id").agg(
        F.when(F.count("*") == k, F.max("distance")).alias("kth")
    )
    remaining_probes = checkpoint_and_clean_shuffles(
        initial_probes.join(radii, "query_id", "left")
        .select(
            "query_id",
            "embedding",
            F.col("cell").alias("home"),
            F.coalesce("kth", "radius").alias("radius"),
        )
        .withColumn("cells", index.cells_in_reach())
    ).withColumn("cell", F.explode("cells"))
    all_shards = F.sequence(F.lit(0), F.col("n_shards") - 1)
    remaining_shards = F.filter(
        all_shards, lambda shard: (shard > 0) | (F.col("cell") != F.col("home"))
    )

    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy("distance", "vec_id")
    )
    return (
        initial_results.unionByName(index.search(remaining_probes, remaining_shards, k))
        .select("query_id", rank.alias("rank"), "vec_id", "distance")
        .filter(F.col("rank") <= k)
    )
