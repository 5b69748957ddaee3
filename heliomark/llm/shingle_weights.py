"""TF-IDF vectors of word shingles, with document frequencies counted over the whole corpus.

A shingle's weight is `tf * (1 + log(N / df) / log(N))`. The inverse document frequency is scaled to
lie between 1 and 2. Unscaled, it would give text shared by a thousand near-duplicates almost no
weight relative to their typos, so the largest duplicate clusters would be missed.

Most shingles occur in only one document and can never contribute to an overlap. A vector therefore
stores only the shared shingles and sums the rest into `private_weight`. Similarities are unaffected.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import (
    HashIndex,
    to_binary_array,
    sizes_to_bounds,
    hash_bucket,
    mix64,
    parent_indices,
    run_bounds,
    segment_sums,
)
from heliomark.llm.parcels import PARCEL_SCHEMA, ShuffleRoute, shuffle_parcels
from heliomark.llm.stages import (
    top_rows_by_count,
    deduplicate_by_doc_id,
    checkpoint_and_clean_shuffles,
)
from heliomark.llm.text import (
    WORD_CHUNK_BYTES,
    chunk_batches,
    select_id_and_text,
    shingles,
    split_words,
)

POSTINGS_PER_GROUP = 1_000_000

# A shingle that occurs at least this often in one chunk is a hot key. The list is broadcast, so its size is capped.
HOT_SHINGLE_MIN_COUNT = 8
MAX_HOT_SHINGLES = 200_000

# Sentinel key that carries each document's total shingle count through the shuffles.
LENGTH_KEY = 0

VECTOR_SCHEMA = "doc_id long, keys binary, weights binary, shared_weight double, private_weight double"


def _shingles_by_row(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    words = split_words(pc.utf8_lower(texts))
    hashes, bounds = shingles(words.hashes(), words.bounds, width)
    return hashes, parent_indices(bounds)


def _build_postings(
    hashes: np.ndarray, row_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct (shingle, row) pairs, sorted by shingle, and their term frequencies."""
    order = np.argsort(hashes, kind="stable")
    runs = run_bounds(hashes[order], row_indices[order])
    first_indices = order[runs[:-1]]
    return hashes[first_indices], row_indices[first_indices], np.diff(runs)


def _profile_corpus(texts: DataFrame, width: int) -> tuple[int, int, np.ndarray]:
    """Return the row count, shingle count and sorted hot shingles. The last two only affect partitioning."""

    def profile_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            hashes = np.sort(_shingles_by_row(chunk["text"], width)[0])
            runs = run_bounds(hashes)
            is_hot = np.diff(runs) >= HOT_SHINGLE_MIN_COUNT
            hot_counts = pa.MapArray.from_arrays(
                [0, is_hot.sum()],
                hashes[runs[:-1][is_hot]].view(np.int64),
                np.diff(runs)[is_hot],
            )
            yield pa.record_batch(
                {"n_rows": [len(chunk)], "n_shingles": [len(hashes)], "hot": hot_counts}
            )

    chunk_stats = checkpoint_and_clean_shuffles(
        texts.select("text").mapInArrow(
            profile_partition, "n_rows long, n_shingles long, hot map<long, long>"
        )
    )
    n_rows, n_shingles = chunk_stats.agg(F.sum("n_rows"), F.sum("n_shingles")).first()
    totals = (
        chunk_stats.select(F.explode("hot"))
        .groupBy("key")
        .agg(F.sum("value").alias("total"))
    )
    top_shingles = top_rows_by_count(totals, "total", MAX_HOT_SHINGLES)
    return (
        n_rows or 0,
        n_shingles or 0,
        np.sort(top_shingles.toArrow()["key"].to_numpy().view(np.uint64)),
    )


def _document_frequencies(texts: DataFrame, width: int, hot: np.ndarray) -> np.ndarray:
    """Return the exact document frequency of each hot shingle, pre-aggregating within each partition."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hot_index = HashIndex(hot)
        totals = np.zeros(len(hot), np.int64)
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            hashes, row_indices = _shingles_by_row(chunk["text"], width)
            matches, hot_positions = hot_index.find(hashes)
            totals += np.bincount(
                _build_postings(hot_positions, row_indices[matches])[0],
                minlength=len(hot),
            )
        yield pa.record_batch(
            {"place": np.flatnonzero(totals), "n_rows": totals[totals > 0]}
        )

    frequencies = np.zeros(len(hot), np.int64)
    if len(hot):
        partial_counts = texts.select("text").mapInArrow(
            count_partition, "place long, n_rows long"
        )
        totals = (
            partial_counts.groupBy("place")
            .agg(F.sum("n_rows").alias("n_rows"))
            .toArrow()
        )
        frequencies[totals["place"].to_numpy()] = totals["n_rows"].to_numpy()
    return frequencies


@dataclass(frozen=True)
class _ShingleVectorizer:
    """Converts texts to vectors in three stages, separated by shuffles of packed rows (parcels)."""

    width: int
    min_shared: float
    n_rows: int
    n_groups: int
    hot: np.ndarray
    hot_frequencies: np.ndarray

    @property
    def postings(self) -> ShuffleRoute:
        """Shuffle route for (shingle, document, count) rows."""
        return ShuffleRoute(self.n_groups, 3)

    @property
    def answers(self) -> ShuffleRoute:
        """Shuffle route for postings annotated with their shingle's document frequency."""
        return ShuffleRoute(self.n_groups, 4)

    def _group_of_document(self, doc_ids: np.ndarray) -> np.ndarray:
        return hash_bucket(mix64(doc_ids.view(np.uint64)), self.n_groups)

    def send_postings(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Partition postings by shingle hash. Hot shingles are partitioned by document instead to avoid skew."""
        hot_index = HashIndex(self.hot)
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            doc_ids = chunk["doc_id"].to_numpy()
            hashes, row_indices = _shingles_by_row(chunk["text"], self.width)
            doc_lengths = np.bincount(row_indices)
            hashes, row_indices, counts = _build_postings(hashes, row_indices)
            groups = hash_bucket(hashes, self.n_groups)
            doc_groups = self._group_of_document(doc_ids)
            hot_matches = hot_index.find(hashes)[0]
            groups[hot_matches] = doc_groups[row_indices[hot_matches]]
            keys = np.append(hashes, np.full(len(doc_ids), LENGTH_KEY, np.uint64))
            columns = [
                keys,
                np.append(doc_ids[row_indices], doc_ids),
                np.append(counts, doc_lengths),
            ]
            yield self.postings.pack(np.append(groups, doc_groups), columns)

    def answer_frequencies(self, parcels: pa.Table) -> pa.Table:
        """Compute document frequencies and repartition the postings of shared shingles by document."""
        keys, doc_ids, counts = self.postings.unpack(parcels)
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        run_lengths = np.diff(run_bounds(keys))
        frequencies = np.repeat(run_lengths, run_lengths)
        hot_matches, hot_positions = HashIndex(self.hot).find(keys.view(np.uint64))
        frequencies[hot_matches] = self.hot_frequencies[hot_positions]
        keep_mask = (frequencies > 1) | (keys == LENGTH_KEY)
        doc_ids = doc_ids[order[keep_mask]]
        counts = counts[order[keep_mask]]
        columns = [keys[keep_mask], doc_ids, counts, frequencies[keep_mask]]
        return pa.Table.from_batches(
            [self.answers.pack(self._group_of_document(doc_ids), columns)]
        )

    def assemble_vectors(self, parcels: pa.Table) -> pa.Table:
        """Compute TF-IDF weights and keep the documents with enough shared weight to be match candidates."""
        postings = self.answers.unpack(parcels)
        keys, doc_ids, counts, frequencies = postings[:, np.lexsort(postings[:2])]
        pair_bounds = run_bounds(doc_ids, keys)
        keys, doc_ids, frequencies = (
            column[pair_bounds[:-1]] for column in (keys, doc_ids, frequencies)
        )
        counts = segment_sums(counts, pair_bounds)
        doc_bounds = run_bounds(doc_ids)
        is_shingle = keys != LENGTH_KEY

        weights = (
            counts
            * (2 - np.log(frequencies) / np.log(max(self.n_rows, 2)))
            * is_shingle
        )
        shared_weight = segment_sums(weights, doc_bounds)
        private_weight = 2.0 * segment_sums(
            np.where(is_shingle, -counts, counts), doc_bounds
        )
        is_candidate = shared_weight >= self.min_shared * (
            shared_weight + private_weight
        )
        in_vector = is_shingle & is_candidate[parent_indices(doc_bounds)]
        vector_bounds = sizes_to_bounds(
            segment_sums(in_vector, doc_bounds)[is_candidate]
        )
        return pa.table(
            {
                "doc_id": doc_ids[doc_bounds[:-1]][is_candidate],
                "keys": to_binary_array(keys[in_vector], vector_bounds),
                "weights": to_binary_array(weights[in_vector], vector_bounds),
                "shared_weight": shared_weight[is_candidate],
                "private_weight": private_weight[is_candidate],
            }
        )


def shingle_vectors(docs: DataFrame, width: int, min_shared: float) -> DataFrame:
    """Return vectors for the documents whose shared shingles make up at least `min_shared` of their weight.

    The remaining documents cannot reach that similarity with any other. `keys` holds sorted 64-bit
    shingle hashes and `weights` the matching doubles. Texts are lowercased and split on whitespace.
    A text with fewer than `width` words, including a null or empty one, yields a single shingle.
    Rows with a null id are dropped.
    """
    texts = deduplicate_by_doc_id(
        select_id_and_text(docs).filter(F.col("doc_id").isNotNull())
    )
    n_rows, n_shingles, hot_shingles = _profile_corpus(texts, width)
    n_groups = (
        n_shingles // POSTINGS_PER_GROUP
        + docs.sparkSession.sparkContext.defaultParallelism
    )
    vectorizer = _ShingleVectorizer(
        width,
        min_shared,
        n_rows,
        n_groups,
        hot_shingles,
        _document_frequencies(texts, width, hot_shingles),
    )

    postings = shuffle_parcels(
        vectorizer.postings, texts.mapInArrow(vectorizer.send_postings, PARCEL_SCHEMA)
    )
    with_frequencies = postings.applyInArrow(
        lambda parcels: vectorizer.answer_frequencies(parcels), PARCEL_SCHEMA
    )
    by_document = shuffle_parcels(vectorizer.answers, with_frequencies)
    return checkpoint_and_clean_shuffles(
        by_document.applyInArrow(
            lambda parcels: vectorizer.assemble_vectors(parcels), VECTOR_SCHEMA
        )
    )
