"""Batched byte-level BPE tokenization that encodes each distinct word in a chunk once.

The pre-tokenizer of these vocabularies never joins a non-whitespace character with the whitespace
that follows it. A text can therefore be split at every such position into *words*, each made of one
or a few whole pre-tokens. Concatenating the words' token ids gives exactly the ids of the full text.

Vocabularies are read from `tokenizers` library files, and the ids match that library's output.
The merges are run by `tiktoken`, which is several times faster on previously unseen words.
"""

import json
import os
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from pyspark import Broadcast
from pyspark.sql import SparkSession

from heliomark.llm.arrays import sizes_to_bounds, to_list_array, concat_ranges
from heliomark.llm.text import to_string_array, utf8_bytes

DEFAULT_FILE = "byte_bpe_50k.json"

# Pre-tokenization regex for byte-level vocabularies. Consuming whitespace in blocks gives the same
# matches, and prevents a stack overflow in the regex engine on a run of a million spaces.
PRE_TOKENIZER_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|(?:\s{256}(?=\s\s))*\s+(?!\S)|\s+"""

# Bytes that map to their own code point in a vocabulary file. The rest map to code points from U+0100.
PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]

# Non-ASCII Unicode whitespace.
UNICODE_SPACES = [
    0x85,
    0xA0,
    0x1680,
    *range(0x2000, 0x200B),
    0x2028,
    0x2029,
    0x202F,
    0x205F,
    0x3000,
]
UNICODE_SPACE_SUFFIXES = [
    int.from_bytes(chr(space).encode()[-2:]) for space in UNICODE_SPACES
]

# Word delimiter. It cannot occur inside a word because it has a space after a non-whitespace character.
WORD_END = "<| |>"


class Vocabulary(NamedTuple):
    """Mappings from token bytes and special tokens to ids. Lower ids are merged first."""

    ranks: dict[bytes, int]
    special: dict[str, int]


def read_vocabulary(path: str | None = None) -> Vocabulary:
    """Read a tokenizer file, defaulting to `$TOKENIZER_DIR/byte_bpe_50k.json`."""
    file = Path(path) if path else Path(os.environ["TOKENIZER_DIR"], DEFAULT_FILE)
    config = json.loads(file.read_text(encoding="utf-8"))
    pre_tokenizer = config.get("pre_tokenizer") or {}
    is_byte_level = pre_tokenizer.get("type") == "ByteLevel" and pre_tokenizer.get(
        "use_regex", True
    )
    if (
        not is_byte_level
        or pre_tokenizer.get("add_prefix_space")
        or config.get("normalizer")
    ):
        raise ValueError(
            f"{file} is not a byte-level BPE that leaves its input as it is"
        )

    token_to_id = config["model"]["vocab"]
    merged_ids = [
        token_to_id["".join(pair).replace(" ", "")]
        for pair in config["model"]["merges"]
    ]
    if merged_ids != sorted(merged_ids):
        raise ValueError(f"the ids of {file} are not in the order of its merges")

    unprintable_bytes = sorted(set(range(256)).difference(PRINTABLE_BYTES))
    byte_decoder = dict(enumerate(unprintable_bytes, start=0x100))
    special_tokens = {token["content"]: token["id"] for token in config["added_tokens"]}
    ranks = {
        token.translate(byte_decoder).encode("latin-1"): id_
        for token, id_ in token_to_id.items()
        if token not in special_tokens
    }
    return Vocabulary(ranks, special_tokens)


def broadcast_vocabulary(spark: SparkSession, path: str | None = None) -> Broadcast:
    """Broadcast a vocabulary so that executors do not need access to its file."""
    return spark.sparkContext.broadcast(read_vocabulary(path)._asdict())


def _word_bounds(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Return the byte offsets of text boundaries and of every space or line feed after a visible character."""
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = ((data[1:] == ord(" ")) | (data[1:] == ord("\n"))) & (
        data[:-1] > ord(" ")
    )
    after_multibyte = np.flatnonzero(is_boundary[1:] & (data >= 0x80)) + 1
    suffixes = (
        data[after_multibyte - 2].astype(np.int32) << 8 | data[after_multibyte - 1]
    )
    is_boundary[after_multibyte[np.isin(suffixes, UNICODE_SPACE_SUFFIXES)]] = False
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class EncodedTexts(NamedTuple):
    """The words of several texts, each text's word offsets, and the range of each word's token ids in `pool`."""

    words: pa.Array
    bounds: np.ndarray
    first_token: np.ndarray
    n_tokens: np.ndarray
    pool: np.ndarray

    def ids(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the offsets of each text."""
        return (
            self.pool[concat_ranges(self.first_token, self.n_tokens)],
            sizes_to_bounds(self.n_tokens)[self.bounds],
        )


class WordEncoder:
    """Per-task tokenizer. A special token string that appears in a text is encoded as that special token."""

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]):
        self._word_end = max(*ranks.values(), *special.values()) + 1
        self._encoding = tiktoken.Encoding(
            "words",
            pat_str=PRE_TOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens=special | {WORD_END: self._word_end},
        )

    def encode(self, texts: pa.Array) -> EncodedTexts:
        data, text_bounds = utf8_bytes(texts)
        word_bounds = _word_bounds(data, text_bounds)
        words = to_string_array(data, word_bounds)
        dict_encoded = pc.dictionary_encode(words)
        distinct_words = to_list_array(
            dict_encoded.dictionary, np.array([0, len(dict_encoded.dictionary)])
        )
        joined_words = pc.binary_join(distinct_words, WORD_END)[0].as_py() + WORD_END
        token_ids = self._encoding.encode_to_numpy(joined_words, allowed_special="all")

        ends = np.flatnonzero(token_ids == self._word_end)
        starts = np.concatenate([[0], ends[:-1] + 1])
        word_indices = dict_encoded.indices.to_numpy()
        bounds = np.searchsorted(word_bounds, text_bounds)
        return EncodedTexts(
            words,
            bounds,
            starts[word_indices],
            (ends - starts)[word_indices],
            token_ids,
        )
