"""Identify the language of a text by cross-parsing it against a sample of each language.

Based on Ziv and Merhav (1993). A text is parsed left to right into phrases, each consisting of the
longest match in a language's sample plus one more byte. A phrase costs about log2(sample length)
bits, so the phrase count times that logarithm estimates the cross entropy. The language with the
lowest cost is selected. A suffix automaton of the sample finds the longest matches in one step per byte.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from heliomark.llm.arrays import (
    to_binary_array,
    sizes_to_bounds,
    parent_indices,
    concat_ranges,
    segment_sums,
)
from heliomark.llm.stages import checkpoint_and_clean_shuffles
from heliomark.llm.text import chunk_batches, apply_text_udf, utf8_bytes, sanitized_text

UNDETERMINED = "und"

# Parsing restarts at each segment boundary, so it can be vectorized across all segments of a chunk.
SEGMENT_BYTES = 256

SPACE = ord(" ")


def _segment_texts(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the normalized bytes of all texts, each segment's byte offsets, and each text's segment offsets.

    Normalization lowercases the text and collapses each run of non-letter ASCII into a single space.
    """
    data, bounds = utf8_bytes(pc.utf8_lower(texts))
    is_letter = (data >= 0x80) | ((data >= ord("a")) & (data <= ord("z")))
    follows_letter = np.concatenate([[False], is_letter])
    follows_letter[bounds] = False
    keep_mask = is_letter | follows_letter[:-1]
    sizes = segment_sums(keep_mask, bounds)
    n_segments = -(-sizes // SEGMENT_BYTES)
    segment_starts = SEGMENT_BYTES * concat_ranges(np.zeros_like(sizes), n_segments)
    segment_sizes = np.minimum(
        np.repeat(sizes, n_segments) - segment_starts, SEGMENT_BYTES
    )
    return (
        np.where(is_letter, data, np.uint8(SPACE))[keep_mask],
        sizes_to_bounds(segment_sizes),
        sizes_to_bounds(n_segments),
    )


class SuffixAutomaton(NamedTuple):
    """Automaton that accepts the substrings of a sample.

    `moves` is the transition table: `moves[state, symbols[byte]]` is the next state, or 0 on a mismatch.
    """

    symbols: np.ndarray
    moves: np.ndarray
    sample_bytes: int

    @classmethod
    def of(cls, sample: bytes) -> "SuffixAutomaton":
        """Build the automaton with the online algorithm of Blumer et al. (1985), using at most two states per byte."""
        transitions = [{}]
        suffix_links = [-1]
        max_lengths = [0]
        last_state = 0
        for byte in sample:
            state, new_state = last_state, len(transitions)
            transitions.append({})
            suffix_links.append(0)
            max_lengths.append(max_lengths[last_state] + 1)
            while state >= 0 and byte not in transitions[state]:
                transitions[state][byte] = new_state
                state = suffix_links[state]
            if state >= 0:
                suffix_links[new_state] = target = transitions[state][byte]
                if max_lengths[target] > max_lengths[state] + 1:
                    transitions.append(dict(transitions[target]))
                    suffix_links.append(suffix_links[target])
                    max_lengths.append(max_lengths[state] + 1)
                    suffix_links[target] = suffix_links[new_state] = clone = (
                        new_state + 1
                    )
                    while state >= 0 and transitions[state][byte] == target:
                        transitions[state][byte] = clone
                        state = suffix_links[state]
            last_state = new_state

        byte_to_symbol = {
            byte: symbol for symbol, byte in enumerate(sorted(transitions[0]), start=1)
        }
        transition_table = np.zeros(
            (len(transitions), len(byte_to_symbol) + 1),
            np.min_scalar_type(len(transitions)),
        )
        for state, targets in enumerate(transitions):
            for byte, target in targets.items():
                transition_table[state, byte_to_symbol[byte]] = target
        return cls(
            np.array([byte_to_symbol.get(byte, 0) for byte in range(256)], np.uint8),
            transition_table,
            len(sample),
        )

    def count_phrases(self, byte_matrix: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        """Count the phrases in each segment. Column `i` of `byte_matrix` holds `sizes[i]` bytes, padded with zeros."""
        transitions = self.moves.ravel()
        n_symbols = np.intp(self.moves.shape[1])
        states = np.zeros(
            (len(byte_matrix) + 1, byte_matrix.shape[1]), transitions.dtype
        )
        for step, symbols in enumerate(self.symbols.take(byte_matrix)):
            states[step + 1] = transitions.take(states[step] * n_symbols + symbols)
        n_matched = np.count_nonzero(states, axis=0)
        has_partial_phrase = states[sizes, np.arange(len(sizes))] > 0
        return sizes - n_matched + has_partial_phrase


def _cross_entropies(texts: pa.Array, automata: list[SuffixAutomaton]) -> np.ndarray:
    """Estimate the total cross entropy in bits, with one row per language and one column per text."""
    data, segment_bounds, text_bounds = _segment_texts(texts)
    sizes = np.diff(segment_bounds)
    padded = np.zeros((len(sizes), SEGMENT_BYTES), np.uint8)
    padded[np.arange(SEGMENT_BYTES) < sizes[:, None]] = data
    byte_matrix = np.ascontiguousarray(padded.T)
    return np.array(
        [
            segment_sums(automaton.count_phrases(byte_matrix, sizes), text_bounds)
            * np.log2(automaton.sample_bytes + 256)
            for automaton in automata
        ]
    )


@dataclass(frozen=True)
class LanguageModel:
    """Language identification model holding the sorted language labels and a broadcast of their automata."""

    languages: tuple[str, ...]
    automata: Broadcast

    def identify(self, text: str | Column = "text") -> Column:
        """Return a struct of the predicted `lang` and its `score`, the whole-text likelihood normalized across languages.

        Texts that are null or contain no letters get `und` with score 0, as does every text if the
        model has no languages. Ties resolve to the language that sorts first.
        """
        return apply_text_udf(self._identify, "lang string, score double", text)

    def _identify(self, texts: pa.Array) -> pa.Array:
        lang_indices = np.full(len(texts), len(self.languages))
        scores = np.zeros(len(texts))
        if self.languages:
            entropies = _cross_entropies(
                texts, [SuffixAutomaton(*fields) for fields in self.automata.value]
            )
            has_letters = np.asarray(pc.match_substring_regex(texts, r"\pL"))
            lang_indices[has_letters] = entropies.argmin(axis=0)[has_letters]
            scores[has_letters] = (
                1 / np.exp2(entropies.min(axis=0) - entropies).sum(axis=0)[has_letters]
            )
        labels = pa.array([*self.languages, UNDETERMINED]).take(lang_indices)
        return pa.StructArray.from_arrays([labels, scores], ["lang", "score"])


def _segment_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for chunk in chunk_batches(batches):
        data, segment_bounds, text_bounds = _segment_texts(chunk["text"])
        yield pa.record_batch(
            {
                "lang": chunk["lang"].take(parent_indices(text_bounds)),
                "segment": to_binary_array(data, segment_bounds),
            }
        )


def _build_automaton(segments: pa.Table) -> pa.Table:
    automaton = SuffixAutomaton.of(
        b"".join(segments.sort_by("place")["segment"].to_pylist())
    )
    return pa.table(
        {
            "lang": segments["lang"][:1],
            "symbols": [automaton.symbols.tobytes()],
            "n_states": [len(automaton.moves)],
            "moves": [automaton.moves.tobytes()],
            "sample_bytes": [automaton.sample_bytes],
        }
    )


def train(
    docs: DataFrame,
    docs_per_language: int = 1000,
    bytes_per_language: int = 1 << 16,
    total_bytes: int = 1 << 19,
) -> LanguageModel:
    """Train a model on the `text` and `lang` columns, ignoring rows with no language or no letters.

    Each language's sample consists of distinct segments, selected by hash from about
    `docs_per_language` of its documents. Samples are capped at `bytes_per_language` each and
    `total_bytes` overall, which bounds the size of the broadcast.
    """
    labelled_df = docs.select(
        F.col("lang").cast("string").alias("lang"),
        sanitized_text().alias("text"),
        "doc_id",
    )
    lang_counts_df = checkpoint_and_clean_shuffles(
        labelled_df.filter(F.col("lang").isNotNull()).groupBy("lang").count()
    )
    n_languages = lang_counts_df.count()
    n_segments = (
        min(bytes_per_language, total_bytes // max(n_languages, 1)) // SEGMENT_BYTES
    )
    if not n_segments:
        raise ValueError(
            f"the samples of {n_languages} languages need at least {SEGMENT_BYTES} bytes each"
        )

    # For limits of up to 1000 rows per group, Spark applies the window group limit per partition before the shuffle.
    segment_rank = F.row_number().over(
        Window.partitionBy("lang").orderBy(F.xxhash64("segment"))
    )
    automaton_rows = sorted(
        labelled_df.join(F.broadcast(lang_counts_df), "lang")
        .filter(F.pmod(F.xxhash64("doc_id"), "count") < docs_per_language)
        .select("lang", "text")
        .mapInArrow(_segment_batches, "lang string, segment binary")
        .distinct()
        .withColumn("place", segment_rank)
        .filter(F.col("place") <= n_segments)
        .groupBy("lang")
        .applyInArrow(
            _build_automaton,
            "lang string, symbols binary, n_states long, moves binary, sample_bytes long",
        )
        .collect()
    )
    automata = [
        (
            np.frombuffer(row.symbols, np.uint8),
            np.frombuffer(row.moves, np.min_scalar_type(row.n_states)).reshape(
                row.n_states, -1
            ),
            row.sample_bytes,
        )
        for row in automaton_rows
    ]
    return LanguageModel(
        tuple(row.lang for row in automaton_rows),
        docs.sparkSession.sparkContext.broadcast(automata),
    )
