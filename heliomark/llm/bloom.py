"""A log-frequency Bloom filter (Talbot and Osborne, 2007): approximate counts in a few bytes per key.

A count is quantized to the level 1 + floor(log2(count)), and the key is inserted once for each
level up to that. A lookup probes successive levels until the first miss. A level is never
underestimated, and is overestimated by d with probability p**d, where p is the false-positive rate.

The filter is sharded by key range, with each shard built by one task. All bits of an entry
are in one 64-bit word, so a probe is a single memory access.
"""

import numpy as np

from heliomark.llm.arrays import hash_bucket, mix64, concat_ranges

# With six bits set per entry, about one probe in 250 is a false positive.
BITS_PER_ENTRY = 16
NUM_HASHES = 6


def quantize(counts: np.ndarray) -> np.ndarray:
    """Return the quantization level of each count. A count of 0 maps to level 0."""
    return np.frexp(counts)[1]


def dequantize(levels: np.ndarray) -> np.ndarray:
    """Return the midpoint of the count range for each level."""
    midpoints = (3 * 2.0 ** np.arange(-1, 255) - 1) / 2
    midpoints[0] = 0
    return midpoints[levels]


def _bit_mask(entries: np.ndarray) -> np.ndarray:
    """Return each entry's bit mask within its word, setting two bits per low-order 12-bit field of its hash."""
    fields = np.arange(1 << 12, dtype=np.uint64)
    field_masks = np.uint64(1) << (fields >> np.uint64(6)) | np.uint64(1) << (
        fields & np.uint64(63)
    )
    hashes = entries.view(np.int64)
    masks = np.zeros(len(entries), np.uint64)
    for field in range(NUM_HASHES // 2):
        masks |= field_masks[hashes >> (12 * field) & 0xFFF]
    return masks


def build_shard(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build one filter shard, as an array of 64-bit words, from distinct 64-bit keys and their counts."""
    levels = quantize(counts)
    entries = mix64(
        np.repeat(keys, levels)
        + concat_ranges(np.zeros(len(keys), np.int64), levels).view(np.uint64)
    )
    words = np.zeros(len(entries) * BITS_PER_ENTRY // 64 + 1, np.uint64)
    np.bitwise_or.at(words, hash_bucket(entries, len(words)), _bit_mask(entries))
    return words


def lookup_levels(
    keys: np.ndarray, words: np.ndarray, shard_bounds: np.ndarray
) -> np.ndarray:
    """Look up the level of each key in a filter whose shards are concatenated in `words`."""
    shards = hash_bucket(keys, len(shard_bounds) - 1)
    starts = shard_bounds[shards]
    sizes = np.diff(shard_bounds)[shards]
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    for level in range(64):
        entries = mix64(keys + np.uint64(level))
        masks = _bit_mask(entries)
        found = np.flatnonzero(
            words[starts + hash_bucket(entries, sizes)] & masks == masks
        )
        if not len(found):
            break
        active_indices = active_indices[found]
        keys = keys[found]
        starts = starts[found]
        sizes = sizes[found]
        levels[active_indices] = level + 1
    return levels
