"""Cluster documents whose TF-IDF shingle vectors have a high weighted Jaccard similarity.

Signatures use improved consistent weighted sampling (Ioffe, 2010): two vectors produce the same
sample with probability equal to their similarity. Documents that match on a whole band of samples
share an LSH bucket, and exact similarity is computed only for those candidates.

Buckets are never expanded into all pairs. Members are first compared with a single pivot, which
resolves nearly all of them. Members left outside the largest class of their pivot's group are then
compared with all the others, so no edge within a bucket is missed. Comparisons run in tiles of
bounded size, which emit only edges between different classes.
"""

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import from_binary_array, mix64, parent_indices, concat_ranges
from heliomark.llm.components import connected_components
from heliomark.llm.shingle_weights import shingle_vectors
from heliomark.llm.stages import (
    deduplicate_by_doc_id,
    make_checkpointer,
    with_group_minimum,
)
from heliomark.operators.skew import salted_join
from heliomark.session import spread

# Prevents floating-point error from rejecting a similarity exactly at the threshold.
ROUNDING_TOLERANCE = 1e-9

VECTORS_PER_TASK = 2000

# Target shared weight for each side of a tile, which also roughly bounds its shingle count.
WEIGHT_PER_BLOCK = 200_000


class WeightedSampler:
    """Draws consistent weighted samples from vectors.

    Each key and sample needs two Gamma(2, 1) variables (`r` and `c`) and a uniform one (`beta`). They
    are generated by tabulation: five 12-bit fields of the key's hash index five tables of random
    numbers, and each Gamma variable is the sum of two exponential variables.
    """

    FIELD_BITS = 12
    KEYS_AT_ONCE = 512

    def __init__(self, n_samples: int, seed: int = 0):
        rng = np.random.default_rng(seed)
        shape = (1 << self.FIELD_BITS, n_samples)
        self._tables = [
            *rng.standard_exponential((4, *shape), np.float32),
            rng.random(shape, np.float32),
        ]
        self._samples = np.arange(n_samples)

    def sample(self, keys: np.ndarray, weights: np.ndarray) -> np.ndarray:
        """Return the signature: for each sample, a hash of the selected key and its quantized weight."""
        min_ranks = np.full(len(self._samples), np.inf, np.float32)
        signature = np.zeros(len(self._samples), np.uint64)
        hashes = mix64(keys.view(np.uint64))
        log_weights = np.log(weights).astype(np.float32)
        for start in range(0, len(keys), self.KEYS_AT_ONCE):
            key_slice = slice(start, start + self.KEYS_AT_ONCE)
            r, r_addend, c, c_addend, beta = (
                table[
                    hashes[key_slice].view(np.int64) >> (self.FIELD_BITS * field)
                    & (len(table) - 1)
                ]
                for field, table in enumerate(self._tables)
            )
            r += r_addend
            level = np.floor(log_weights[key_slice, None] / r + beta)
            log_ranks = np.log(c + c_addend) - r * (level - beta + 1)
            min_indices = log_ranks.argmin(axis=0)
            ranks = log_ranks[min_indices, self._samples]
            levels = level[min_indices, self._samples].astype(np.int64)
            signature = np.where(
                ranks < min_ranks,
                hashes[key_slice][min_indices] + levels.view(np.uint64),
                signature,
            )
            min_ranks = np.minimum(min_ranks, ranks)
        return mix64(mix64(signature) + self._samples.view(np.uint64))


def _buckets(vectors_df: DataFrame, bands: int, band_width: int) -> DataFrame:
    """Return one LSH bucket row per vector and band. A vector's private shingles are sampled as one key unique to it."""

    def assign_buckets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sampler = None
        for batch in batches:
            sampler = sampler or WeightedSampler(bands * band_width)
            band_hashes = []
            for vector in (row.as_py() for row in batch.to_struct_array()):
                keys = np.frombuffer(vector["keys"], np.int64)
                weights = np.frombuffer(vector["weights"], np.float64)
                if vector["private_weight"]:
                    keys = np.append(keys, vector["doc_id"])
                    weights = np.append(weights, vector["private_weight"])
                band_hashes.append(
                    sampler.sample(keys, weights).reshape(bands, band_width).sum(axis=1)
                )
            band_rows = batch.drop_columns(["keys", "weights"]).take(
                np.repeat(np.arange(len(batch)), bands)
            )
            yield band_rows.append_column(
                "bucket", pa.array(np.concatenate(band_hashes).view(np.int64))
            )

    return vectors_df.mapInArrow(
        assign_buckets,
        "doc_id long, shared_weight double, private_weight double, bucket long",
    )


def _compute_tile_edges(tile: pa.Table, threshold: float) -> pa.Table:
    """Compare every probe in a tile exactly with every member, and return only the edges needed to merge matching classes."""
    (keys, bounds), (weights, _) = from_binary_array(
        tile["keys"], np.int64
    ), from_binary_array(tile["weights"], np.float64)
    total_weights = tile["shared_weight"].to_numpy() + tile["private_weight"].to_numpy()
    is_probe = tile["is_probe"].to_numpy()
    class_ids = tile["class_id"].to_numpy().copy()
    row_indices = parent_indices(bounds)
    postings = np.flatnonzero(~is_probe[row_indices])
    postings = postings[np.argsort(keys[postings], kind="stable")]
    posting_keys, edges = keys[postings], []
    for probe in np.flatnonzero(is_probe):
        if (class_ids[~is_probe] == class_ids[probe]).all():
            continue
        probe_slice = slice(bounds[probe], bounds[probe + 1])
        starts, ends = (
            np.searchsorted(posting_keys, keys[probe_slice], side)
            for side in ("left", "right")
        )
        matches = postings[concat_ranges(starts, ends - starts)]
        min_weights = np.minimum(
            weights[matches], np.repeat(weights[probe_slice], ends - starts)
        )
        intersections = np.bincount(row_indices[matches], min_weights, len(tile))
        matched_classes = np.unique(
            class_ids[
                intersections
                >= threshold * (total_weights + total_weights[probe] - intersections)
            ]
        )
        edges += [
            (class_ids[probe], class_id)
            for class_id in matched_classes
            if class_id != class_ids[probe]
        ]
        class_ids[np.isin(class_ids, matched_classes)] = class_ids[probe]
    return pa.table(list(np.array(edges, np.int64).reshape(-1, 2).T), ["node", "root"])


@dataclass(frozen=True)
class _ComponentFinder:
    """Finds the connected components of the similarity graph over distinct, checkpointed `vectors`."""

    vectors: DataFrame
    threshold: float
    settle: Callable[[DataFrame], DataFrame]

    def components(self, buckets_df: DataFrame) -> DataFrame:
        # Pivot on the member with the lowest proportion of unique text, as it is the most likely source of the others.
        pivot_sort_key = F.struct(
            F.col("private_weight") / F.col("shared_weight"), "doc_id"
        )
        members_df = self.settle(
            with_group_minimum(buckets_df, "bucket", pivot_sort_key, "pivot")
            .select(
                "doc_id",
                "shared_weight",
                "private_weight",
                F.col("pivot.doc_id").alias("pivot"),
            )
            .distinct()
        )
        classes_df = connected_components(
            self._links(
                members_df.withColumn("class_id", F.col("doc_id")), from_pivots=True
            )
        )
        labelled_df = members_df.join(
            classes_df.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        labelled_df = self.settle(
            labelled_df.withColumn("class_id", F.coalesce("root", "doc_id"))
        )
        extra_edges_df = self._links(labelled_df, from_pivots=False)
        return (
            connected_components(classes_df.union(extra_edges_df))
            if extra_edges_df.count()
            else classes_df
        )

    def _mixed_groups(self, members_df: DataFrame) -> DataFrame:
        """Return the pivots whose members span multiple classes, with the weight statistics needed for tiling."""
        class_stats_df = members_df.groupBy("pivot", "class_id").agg(
            F.sum("shared_weight").alias("weight"),
            F.min("private_weight").alias("least_private"),
        )
        group_stats_df = class_stats_df.groupBy("pivot").agg(
            F.count("*").alias("n_classes"),
            F.sum("weight").alias("group_weight"),
            F.max(F.struct("weight", "class_id")).alias("largest"),
            F.min("least_private").alias("least_private"),
        )
        return self.settle(group_stats_df.filter(F.col("n_classes") > 1))

    def _links(self, members_df: DataFrame, from_pivots: bool) -> DataFrame:
        """Compute similarity edges from the probes of each pivot group to all its members.

        The probe is the pivot if `from_pivots` is set; otherwise every member outside the largest class is a probe.
        """
        threshold = self.threshold
        shared_weight = F.col("shared_weight")
        if from_pivots:
            probe_flags, probe_weight = F.array(
                F.col("doc_id") == F.col("pivot")
            ), F.lit(1)
        else:
            probe_flags = F.array_distinct(
                F.array(F.lit(False), F.col("class_id") != F.col("largest.class_id"))
            )
            probe_weight = F.col("group_weight") - F.col("largest.weight")
        n_rows, n_columns = (
            F.ceil(weight / WEIGHT_PER_BLOCK)
            for weight in (probe_weight, F.col("group_weight"))
        )
        row, column = (
            F.pmod(F.xxhash64("doc_id"), n_blocks) for n_blocks in (n_rows, n_columns)
        )
        # Tiles are numbered in row-major order. Each probe is replicated across one row, and each member across one column.
        row_tiles = F.sequence(row * n_columns, (row + 1) * n_columns - 1)
        column_tiles = F.sequence(column, column + (n_rows - 1) * n_columns, n_columns)
        tile_assignments_df = (
            salted_join(members_df, self._mixed_groups(members_df), ["pivot"])
            # Prune by upper bound: at best, a match has all of the member's shared weight and the group's minimum private weight.
            .filter(
                shared_weight
                >= threshold
                * (shared_weight + F.col("private_weight") + F.col("least_private"))
            )
            .join(self.vectors.select("doc_id", "keys", "weights"), "doc_id")
            .withColumn("is_probe", F.explode(probe_flags))
            .withColumn(
                "tile",
                F.explode(F.when(F.col("is_probe"), row_tiles).otherwise(column_tiles)),
            )
            .select(
                "pivot",
                "tile",
                "is_probe",
                "class_id",
                "keys",
                "weights",
                "shared_weight",
                "private_weight",
            )
        )
        tiles = spread(tile_assignments_df, "pivot", "tile").groupBy("pivot", "tile")
        return self.settle(
            tiles.applyInArrow(
                lambda tile: _compute_tile_edges(tile, threshold),
                "node long, root long",
            )
        )


def find_duplicate_classes(
    docs: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    bands: int = 25,
    band_width: int = 5,
) -> DataFrame:
    """Return one row per `doc_id`, with `class_id` set to the smallest id in its connected component of similar documents.

    With the default bands, a pair with similarity 0.8 shares a bucket 99.995% of the time.
    Texts that differ only in case or whitespace are exact duplicates, as are all null and blank texts.
    Rows that share an id count as one document, using the text that sorts last; rows with a null id
    get no class. Other columns are ignored.
    """
    if not ROUNDING_TOLERANCE < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    threshold -= ROUNDING_TOLERANCE
    vectors_df = shingle_vectors(docs, shingle_words, threshold)
    checkpoint = make_checkpointer(vectors_df, VECTORS_PER_TASK)
    # A vector with private shingles cannot be an exact duplicate, so include its id in the digest.
    unique_suffix = F.when(
        F.col("private_weight") > 0, F.col("doc_id").cast("string")
    ).otherwise("")
    digest_input = F.concat("keys", "weights", unique_suffix.cast("binary"))
    digests_df = vectors_df.select(
        "doc_id", F.unhex(F.md5(digest_input)).alias("digest")
    )
    canonical_mapping_df = checkpoint(
        with_group_minimum(digests_df, "digest", F.col("doc_id"), "original").drop(
            "digest"
        )
    )
    canonical_ids_df = canonical_mapping_df.filter(
        F.col("doc_id") == F.col("original")
    ).select("doc_id")
    distinct_vectors_df = checkpoint(
        vectors_df.join(canonical_ids_df, "doc_id", "left_semi")
    )

    buckets_df = checkpoint(_buckets(distinct_vectors_df, bands, band_width))
    classes_df = (
        _ComponentFinder(distinct_vectors_df, threshold, checkpoint)
        .components(buckets_df)
        .withColumnRenamed("node", "original")
    )
    doc_ids_df = (
        docs.select(F.col("doc_id").cast("long").alias("doc_id")).dropna().distinct()
    )
    return doc_ids_df.join(
        salted_join(canonical_mapping_df, classes_df, ["original"], "left"),
        "doc_id",
        "left",
    ).select("doc_id", F.coalesce("root", "original", "doc_id").alias("class_id"))


def drop_duplicates(docs: DataFrame, classes_df: DataFrame) -> DataFrame:
    """Keep the row with the smallest id in each duplicate class, with all its columns. Rows with a null id are kept."""
    nested_df = deduplicate_by_doc_id(docs).select("doc_id", F.struct("*").alias("row"))
    return nested_df.join(
        classes_df.filter(F.col("doc_id") != F.col("class_id")), "doc_id", "left_anti"
    ).select("row.*")
