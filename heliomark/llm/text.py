"""Utilities for processing text in size-bounded chunks, as arrays of bytes, code points, words or shingles."""

from collections.abc import Callable, Iterable, Iterator
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import (
    GOLDEN_RATIO_64,
    to_binary_array,
    from_binary_array,
    sizes_to_bounds,
    mix64,
    concat_ranges,
    run_bounds,
    segment_sums,
)

# Intermediate arrays take tens of bytes per byte of text, so this bounds a task's memory.
CHUNK_BYTES = 1 << 20

# Larger chunk size for work that runs once per distinct word and allocates per word, not per character.
WORD_CHUNK_BYTES = 4 << 20

# Fixed cost added to each row's text size, which bounds the number of short rows in a chunk.
ROW_OVERHEAD_BYTES = 256


def sanitized_text(column: str | Column = "text") -> Column:
    """Sanitize text for all operators: null becomes empty, and invalid UTF-8 becomes replacement characters."""
    text = F.col(column) if isinstance(column, str) else column
    return F.coalesce(F.make_valid_utf8(text.cast("string")), F.lit(""))


def select_id_and_text(docs: DataFrame, *extra_cols: Column) -> DataFrame:
    return docs.select(
        F.col("doc_id").cast("long").alias("doc_id"),
        sanitized_text().alias("text"),
        *extra_cols
    )


def _chunk_slices(texts: pa.Array, chunk_bytes: int) -> Iterator[slice]:
    starts = sizes_to_bounds(pc.binary_length(texts).to_numpy() + ROW_OVERHEAD_BYTES)[
        :-1
    ]
    return (
        slice(start, end)
        for start, end in pairwise(run_bounds(starts // chunk_bytes).tolist())
    )


def chunk_batches(
    batches: Iterable[pa.RecordBatch], chunk_bytes: int = CHUNK_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches into chunks of at most `chunk_bytes` of `text` plus one row. Texts are never split."""
    for batch in batches:
        yield from (
            batch[row_slice] for row_slice in _chunk_slices(batch["text"], chunk_bytes)
        )


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array],
    result_type: str,
    column: str | Column = "text",
    chunk_bytes: int = CHUNK_BYTES,
) -> Column:
    """Apply `func` as an Arrow UDF to chunks of whole texts. It must return one value per text."""

    def apply_in_chunks(texts: pa.Array) -> pa.Array:
        return pa.concat_arrays(
            [func(texts[row_slice]) for row_slice in _chunk_slices(texts, chunk_bytes)]
        )

    return F.arrow_udf(apply_in_chunks, result_type)(sanitized_text(column))


def utf8_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets of each text."""
    return from_binary_array(texts, np.uint8)


def to_string_array(data: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Build a string array; the inverse of `utf8_bytes`. `bounds` must fall on character boundaries."""
    return to_binary_array(data, bounds).view(pa.string())


def code_points(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated code points of all texts and the offsets of each text."""
    characters = np.frombuffer(
        utf8_bytes(texts)[0].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    return characters, sizes_to_bounds(pc.utf8_length(texts).to_numpy())


class Words(NamedTuple):
    """Dictionary-encoded words of several texts, where `numbers` holds indices into `vocabulary`."""

    numbers: np.ndarray
    vocabulary: pa.Array
    bounds: np.ndarray

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each word that is stable across chunks and processes."""
        word_bytes = self.vocabulary.cast(pa.binary()).to_numpy(zero_copy_only=False)
        return np.fromiter(
            map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64, len(word_bytes)
        )[self.numbers]


def split_words(texts: pa.Array) -> Words:
    """Split texts on ASCII whitespace: spaces, tabs, line breaks and form feeds."""
    word_lists = pc.ascii_split_whitespace(texts)
    words = word_lists.flatten()
    is_nonempty = pc.binary_length(words).to_numpy() > 0
    word_counts = segment_sums(
        is_nonempty, sizes_to_bounds(pc.list_value_length(word_lists).to_numpy())
    )
    encoded = pc.dictionary_encode(
        words if is_nonempty.all() else words.filter(is_nonempty)
    )
    return Words(
        encoded.indices.to_numpy(),
        encoded.dictionary.cast(pa.string()),
        sizes_to_bounds(word_counts),
    )


def rolling_hashes(symbols: np.ndarray, width: int) -> np.ndarray:
    """Hash every sliding window of `width` 64-bit symbols, in order of start position."""
    n_windows = max(len(symbols) - width + 1, 0)
    hashes = np.full(n_windows, width, np.uint64)
    for offset in range(width):
        hashes *= GOLDEN_RATIO_64
        hashes += symbols[offset : offset + n_windows]
    return mix64(hashes)


def shingles(
    word_hashes: np.ndarray, bounds: np.ndarray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return hashed `width`-word shingles and each text's offsets. A shorter text is padded to one shingle."""
    word_counts = np.diff(bounds)
    padded_bounds = sizes_to_bounds(np.maximum(word_counts, width))
    padded = np.insert(
        word_hashes, np.repeat(bounds[1:], np.maximum(width - word_counts, 0)), 0
    )
    n_shingles = np.diff(padded_bounds) - width + 1
    return rolling_hashes(padded, width)[
        concat_ranges(padded_bounds[:-1], n_shingles)
    ], sizes_to_bounds(n_shingles)
