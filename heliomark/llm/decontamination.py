"""Detect benchmark contamination in documents.

A SimHash fingerprint of word shingles (Charikar, 2002) is computed for every item and for every
document window as long as some item. Fingerprints are indexed by block: two that differ in
at most r bits differ in at most r // m bits in one of their m blocks, so probing those few
variants of each block finds all items within the radius (Norouzi et al., 2012). Each candidate is
then verified using the exact Jaccard similarity of shingles, weighted by their counts.

A window that shares too few shingles with the items of its length cannot reach the threshold with
any of them, so it is pruned before fingerprinting.
"""

import math
from collections import Counter
from collections.abc import Iterator
from functools import reduce
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from heliomark.llm.arrays import (
    HashIndex,
    mix64,
    parent_indices,
    concat_ranges,
    run_bounds,
)
from heliomark.llm.stages import checkpoint_and_clean_shuffles
from heliomark.llm.text import (
    chunk_batches,
    select_id_and_text,
    shingles,
    split_words,
    to_string_array,
    utf8_bytes,
    sanitized_text,
)
from heliomark.operators.skew import lookup

N_BLOCKS = 5
BLOCK_BITS = 13

# Limit per-task array sizes, regardless of how many candidate windows a chunk has.
PROBE_BATCH_SIZE = 1 << 19
SHINGLE_BATCH_SIZE = 1 << 16

MATCH_SCHEMA = "doc_id long, item_id long, first_word long, n_words long, hamming int, similarity double"


def _normalized_shingles(
    texts: pa.Array, width: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return shingle hashes, their bounds and each text's word count, ignoring case and ASCII punctuation."""
    data, bounds = utf8_bytes(pc.utf8_lower(texts))
    translation_table = bytes(
        byte if byte >= 0x80 or chr(byte).isalnum() else ord(" ") for byte in range(256)
    )
    words = split_words(
        to_string_array(
            np.frombuffer(data.tobytes().translate(translation_table), np.uint8), bounds
        )
    )
    return *shingles(words.hashes(), words.bounds, width), np.diff(words.bounds)


def simhashes(hashes: np.ndarray, starts: np.ndarray, size: int) -> np.ndarray:
    """Compute the SimHash of each window of `size` shingles by bitwise majority vote over its hashes."""
    fingerprints = []
    batch_size = max(SHINGLE_BATCH_SIZE // size, 1)
    for begin in range(0, len(starts), batch_size):
        windows = hashes[starts[begin : begin + batch_size, None] + np.arange(size)]
        votes = (
            np.unpackbits(windows.view(np.uint8), axis=1)
            .reshape(-1, size, 64)
            .sum(axis=1, dtype=np.int32)
        )
        fingerprints.append(np.packbits(2 * votes > size).view(np.uint64))
    return np.concatenate(fingerprints)


class _InvertedIndex:
    """Maps 64-bit hashes to posting lists of integers."""

    def __init__(self, hashes: np.ndarray, values: np.ndarray):
        order = np.lexsort((values, hashes))
        order = order[run_bounds(hashes[order], values[order])[:-1]]
        self._values = values[order]
        self._bounds = run_bounds(hashes[order])
        self._index = HashIndex(hashes[order[self._bounds[:-1]]])

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays pairing each index into `hashes` with every value stored under that hash."""
        query_indices, positions = self._index.find(hashes)
        sizes = self._bounds[positions + 1] - self._bounds[positions]
        return (
            np.repeat(query_indices, sizes),
            self._values[concat_ranges(self._bounds[positions], sizes)],
        )


class HammingIndex:
    """Finds all stored fingerprints within Hamming distance `radius` of the query fingerprints."""

    def __init__(self, fingerprints: np.ndarray, radius: int):
        self.fingerprints = fingerprints
        self.radius = radius
        values = np.arange(1 << BLOCK_BITS, dtype=np.uint64)
        self._flips = values[np.bitwise_count(values) <= radius // N_BLOCKS]
        fingerprint_indices = np.repeat(np.arange(len(fingerprints)), N_BLOCKS)
        self._by_block = _InvertedIndex(
            mix64(self._blocks(fingerprints).ravel()), fingerprint_indices
        )

    @staticmethod
    def _blocks(fingerprints: np.ndarray) -> np.ndarray:
        """Split fingerprints into blocks, each tagged with its block index in the higher bits."""
        block_ids = np.arange(N_BLOCKS, dtype=np.uint64)
        bits = np.uint64(BLOCK_BITS)
        return (
            fingerprints[:, None] >> (block_ids * bits)
            & np.uint64((1 << BLOCK_BITS) - 1)
            | block_ids << bits
        )

    def within_radius(self, fingerprints: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Yield the query index, stored index and Hamming distance of each pair within the radius."""
        n_probes = N_BLOCKS * len(self._flips)
        batch_size = max(PROBE_BATCH_SIZE // max(n_probes, len(self.fingerprints)), 1)
        for begin in range(0, len(fingerprints), batch_size):
            probes = (
                self._blocks(fingerprints[begin : begin + batch_size])[:, :, None]
                ^ self._flips
            )
            probe_idx, stored_idx = self._by_block.find(mix64(probes.ravel()))
            query_idx = begin + probe_idx // n_probes
            distances = np.bitwise_count(
                fingerprints[query_idx] ^ self.fingerprints[stored_idx]
            )
            in_radius = distances <= self.radius
            yield from sorted(
                set(
                    zip(
                        query_idx[in_radius].tolist(),
                        stored_idx[in_radius].tolist(),
                        distances[in_radius].tolist(),
                    )
                )
            )


class _BenchmarkIndex:
    """Index over the items of a benchmark, or of one partition of it, grouped by shingle count."""

    def __init__(self, items: pa.Table, width: int, threshold: float, radius: int):
        self.width, self.threshold = width, threshold
        self.item_ids = items["item_id"].to_pylist()
        self.hashes, self.bounds, n_words = _normalized_shingles(
            items["text"].combine_chunks(), width
        )
        sizes = np.where(n_words > 0, np.diff(self.bounds), 0)
        parent_sizes = sizes[parent_indices(self.bounds)]
        self.sizes_by_shingle = _InvertedIndex(
            self.hashes[parent_sizes > 0], parent_sizes[parent_sizes > 0]
        )
        self.by_size = {}
        for size in np.unique(sizes[sizes > 0]).tolist():
            item_indices = np.flatnonzero(sizes == size)
            self.by_size[size] = item_indices, HammingIndex(
                simhashes(self.hashes, self.bounds[item_indices], size), radius
            )

    def _windows(
        self, hashes: np.ndarray, bounds: np.ndarray
    ) -> Iterator[tuple[int, int, np.ndarray]]:
        """Yield (item size, window size, start offsets) for windows sharing enough shingles with items of that size.

        The two sizes differ only when a document is shorter than the items and is treated as a single window.
        """
        positions, sizes = self.sizes_by_shingle.find(hashes)
        rows = np.searchsorted(bounds, positions, side="right") - 1
        spans = np.minimum(sizes, np.diff(bounds)[rows])
        order = np.lexsort((positions, spans, sizes))
        for begin, end in pairwise(run_bounds(sizes[order], spans[order])):
            hits = positions[order[begin:end]]
            hit_rows = rows[order[begin:end]]
            size = int(sizes[order[begin]])
            span = int(spans[order[begin]])
            min_hits = max(
                math.ceil((size + span) * self.threshold / (1 + self.threshold) - 1e-9),
                1,
            )
            n_first_hits = max(len(hits) - min_hits + 1, 0)
            # Find the windows whose first hit is hits[i] and that also cover hits[i + min_hits - 1].
            after_previous_hit = np.concatenate([[0], hits + 1])[:n_first_hits]
            min_starts = np.maximum.reduce(
                [
                    hits[min_hits - 1 :] - span + 1,
                    after_previous_hit,
                    bounds[hit_rows[:n_first_hits]],
                ]
            )
            max_starts = np.minimum(
                hits[:n_first_hits], bounds[hit_rows[:n_first_hits] + 1] - span
            )
            if len(
                starts := concat_ranges(
                    min_starts, np.maximum(max_starts - min_starts + 1, 0)
                )
            ):
                yield size, span, starts

    def _similarity(self, window: np.ndarray, item: int) -> float:
        item_hashes = self.hashes[self.bounds[item] : self.bounds[item + 1]]
        overlap = (Counter(window.tolist()) & Counter(item_hashes.tolist())).total()
        return overlap / (len(window) + len(item_hashes) - overlap)

    def matches(self, chunk: pa.RecordBatch) -> Iterator[dict]:
        """Yield the most similar window per row and item if it meets the threshold, keeping the first on ties."""
        hashes, bounds, n_words = _normalized_shingles(chunk["text"], self.width)
        best_matches = {}
        for size, span, starts in self._windows(hashes, bounds):
            item_indices, index = self.by_size[size]
            rows = np.searchsorted(bounds, starts, side="right") - 1
            for window_idx, stored_idx, hamming in index.within_radius(
                simhashes(hashes, starts, span)
            ):
                start = starts[window_idx]
                row = rows[window_idx]
                item = item_indices[stored_idx]
                similarity = self._similarity(hashes[start : start + span], item)
                if similarity >= self.threshold and similarity > best_matches.get(
                    (row, item), {}
                ).get("similarity", 0):
                    best_matches[row, item] = {
                        "doc_id": chunk["doc_id"][row].as_py(),
                        "item_id": self.item_ids[item],
                        "first_word": start - bounds[row],
                        "n_words": min(span + self.width - 1, n_words[row]),
                        "hamming": hamming,
                        "similarity": similarity,
                    }
        yield from best_matches.values()


def _find_matches(texts: DataFrame, index: _BenchmarkIndex) -> DataFrame:
    broadcast_index = texts.sparkSession.sparkContext.broadcast(
        cloudpickle.dumps(index)
    )
    schema = to_arrow_schema(StructType.fromDDL(MATCH_SCHEMA))

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        local_index = cloudpickle.loads(broadcast_index.value)
        for chunk in chunk_batches(batches):
            yield pa.RecordBatch.from_pylist(list(local_index.matches(chunk)), schema)

    return texts.mapInArrow(search_partition, MATCH_SCHEMA)


def _prepare_benchmark_items(benchmark: DataFrame) -> DataFrame:
    return benchmark.select(
        F.col("item_id").cast("long").alias("item_id"), sanitized_text().alias("text")
    ).distinct()


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    threshold: float = 0.8,
    shingle_words: int = 5,
    radius: int = 19,
    part_bytes: int = 8 << 20,
) -> DataFrame:
    """Return the best-matching window for each document row and benchmark item (`item_id`, `text`) it contains.

    `first_word` and `n_words` give the window's offset and length in words. At a similarity of 0.8,
    fingerprints differ in 10 bits on average and fall within the default `radius` 99.9% of the time.

    The documents are never shuffled. The benchmark's size is computed first, and it is broadcast in
    partitions of about `part_bytes` of text, each of which requires one scan of the documents.

    Items and documents that are null or have no words never match. An item shorter than `shingle_words`
    words matches only a document consisting of exactly those words. Items are deduplicated, null ids
    are preserved, and other columns are ignored.
    """
    if not 0 < threshold <= 1:
        raise ValueError("the threshold must lie above 0 and at most at 1")
    items = _prepare_benchmark_items(benchmark)
    n_parts = (
        items.agg(F.sum(F.octet_length("text") + 8)).first()[0] or 0
    ) // part_bytes + 1
    parts = (
        items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(n_parts)) == part)
        for part in range(n_parts)
    )
    indexes = (
        _BenchmarkIndex(part.toArrow(), shingle_words, threshold, radius)
        for part in parts
    )
    return reduce(
        DataFrame.union,
        (_find_matches(select_id_and_text(docs), index) for index in indexes),
    )


def find_residual_leaks(
    docs: DataFrame,
    earlier_leaks: DataFrame,
    benchmark: DataFrame,
    shingle_words: int = 5,
) -> DataFrame:
    """Return the `doc_id` and `item_id` of `earlier_leaks` where a row of `docs` still shares a shingle with the item.

    Removing lines from a document can leave too little of an item for `find_leaks` to detect while a
    long verbatim passage remains. `earlier_leaks` are the leaks found before the lines were removed. Rows
    with a null id, null text or no words never match, and duplicate rows are reported once per occurrence.
    """

    def filter_overlapping(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        def iter_shingle_sets(texts: pa.Array) -> Iterator[set[int]]:
            hashes, bounds, _ = _normalized_shingles(texts, shingle_words)
            return (set(hashes[begin:end].tolist()) for begin, end in pairwise(bounds))

        for chunk in chunk_batches(batches):
            is_disjoint = map(
                set.isdisjoint,
                iter_shingle_sets(chunk["item_text"]),
                iter_shingle_sets(chunk["text"]),
            )
            yield chunk.select(["doc_id", "item_id"]).filter(
                ~np.fromiter(is_disjoint, bool)
            )

    # Use a null-safe join key so that items with a null id still join to their text.
    item_key = F.coalesce(F.col("item_id").cast("string"), F.lit("")).alias("item")
    leak_pairs = checkpoint_and_clean_shuffles(
        earlier_leaks.select("doc_id", item_key).distinct()
    )
    items = _prepare_benchmark_items(benchmark).select(
        item_key, "item_id", F.col("text").alias("item_text")
    )
    candidates = lookup(
        lookup(select_id_and_text(docs), leak_pairs, ["doc_id"], "inner"),
        items,
        ["item"],
        "inner",
    )
    return candidates.drop("item").mapInArrow(
        filter_overlapping, "doc_id long, item_id long"
    )


def drop_contaminated(docs: DataFrame, leaks: DataFrame) -> DataFrame:
    """Drop rows whose `doc_id` appears in `leaks`, preserving all columns. Rows with a null id are kept."""
    rows = docs.select("doc_id", F.struct("*").alias("row"))
    return lookup(
        rows,
        checkpoint_and_clean_shuffles(leaks.select("doc_id")),
        ["doc_id"],
        "left_anti",
    ).select("row.*")
