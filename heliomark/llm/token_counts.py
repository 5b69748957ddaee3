"""Incremental token counts, updated after edits without re-encoding whole documents.

Each document has a segment tree. Its leaves are short runs of whole pre-tokens, and every node
stores the character and token counts of its subtree. An edit locates the affected leaves by
character offset, re-encodes only those, and updates their ancestors. The root holds the document's total.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import count, pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import sizes_to_bounds, concat_ranges, segment_sums
from heliomark.llm.text import WORD_CHUNK_BYTES, chunk_batches, select_id_and_text
from heliomark.llm.tokenizer import WordEncoder, broadcast_vocabulary

WORDS_PER_LEAF = 16
MAX_MERGED_CHARACTERS = 256

INDEX_SCHEMA = "doc_id long, text string, tree binary, n_tokens long"

CHARACTERS, TOKENS = 0, 1


class SegmentTree:
    """Character and token sums in heap order: node n has children 2n and 2n + 1. Unused leaves are zero."""

    def __init__(self, nodes: np.ndarray):
        self.nodes = nodes

    @classmethod
    def over(cls, leaves: np.ndarray) -> "SegmentTree":
        capacity = 1 << max(len(leaves) - 1, 0).bit_length()
        tree = cls(np.zeros((2 * capacity, 2), "<i4"))
        tree.replace(capacity, 2 * capacity - 1, leaves)
        return tree

    @classmethod
    def from_bytes(cls, data: bytes) -> "SegmentTree":
        return cls(np.frombuffer(data, "<i4").reshape(-1, 2).copy())

    @property
    def n_tokens(self) -> int:
        return self.nodes.item(1, TOKENS)

    def leaf_at(self, position: int) -> tuple[int, int, int]:
        """Return the node index, start offset and end offset of the leaf containing the character at `position`."""
        node, start, capacity = 1, 0, len(self.nodes) // 2
        while node < capacity:
            node *= 2
            if position >= (left_end := start + self.nodes.item(node, CHARACTERS)):
                node, start = node + 1, left_end
        return node, start, start + self.nodes.item(node, CHARACTERS)

    def replace(self, first: int, last: int, leaves: np.ndarray) -> None:
        """Replace the leaf nodes `first` through `last` with `leaves`.

        A single extra leaf is merged into its neighbour if the result fits `MAX_MERGED_CHARACTERS`.
        Any other overflow rebuilds the tree from its existing counts, without re-encoding.
        """
        nodes, n_slots = self.nodes, last - first + 1
        if (
            len(leaves) == n_slots + 1
            and leaves[-2:, CHARACTERS].sum() <= MAX_MERGED_CHARACTERS
        ):
            leaves = np.vstack([leaves[:-2], leaves[-2] + leaves[-1]])
        if len(leaves) > n_slots:
            leaves = np.vstack(
                [nodes[len(nodes) // 2 : first], leaves, nodes[last + 1 :]]
            )
            self.nodes = SegmentTree.over(leaves[leaves[:, CHARACTERS] > 0]).nodes
            return
        nodes[first : first + len(leaves)] = leaves
        nodes[first + len(leaves) : last + 1] = 0
        while first > 1:
            first, last = first // 2, last // 2
            nodes[first : last + 1] = (
                nodes[2 * first : 2 * last + 2 : 2]
                + nodes[2 * first + 1 : 2 * last + 2 : 2]
            )


def _compute_leaves(encoder: WordEncoder, texts: pa.Array) -> list[np.ndarray]:
    """For each text, return the character and token counts of each run of `WORDS_PER_LEAF` words."""
    encoded = encoder.encode(texts)
    n_leaves = -(-np.diff(encoded.bounds) // WORDS_PER_LEAF)
    starts = np.repeat(encoded.bounds[:-1], n_leaves) + WORDS_PER_LEAF * concat_ranges(
        np.zeros_like(n_leaves), n_leaves
    )
    bounds = np.append(starts, encoded.bounds[-1])
    leaves = np.column_stack(
        [
            segment_sums(pc.utf8_length(encoded.words).to_numpy(), bounds),
            segment_sums(encoded.n_tokens, bounds),
        ]
    )
    return [
        leaves[start:end] for start, end in pairwise(sizes_to_bounds(n_leaves).tolist())
    ]


def _index_columns(
    doc_ids: pa.Array, texts: pa.Array, trees: list[SegmentTree]
) -> dict[str, pa.Array]:
    return {
        "doc_id": doc_ids,
        "text": texts,
        "tree": pa.array([tree.nodes.tobytes() for tree in trees], pa.binary()),
        "n_tokens": pa.array([tree.n_tokens for tree in trees], pa.int64()),
    }


def build_index(docs: DataFrame, tokenizer_path: str | None = None) -> DataFrame:
    """Return `doc_id`, `text`, `tree` and `n_tokens` for every row. Store the result to update counts incrementally.

    A null text is treated as empty and has no tokens. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def index_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            encoder = encoder or WordEncoder(**vocabulary.value)
            trees = [
                SegmentTree.over(leaves)
                for leaves in _compute_leaves(encoder, chunk["text"])
            ]
            yield pa.record_batch(_index_columns(chunk["doc_id"], chunk["text"], trees))

    return select_id_and_text(docs).mapInArrow(index_partition, INDEX_SCHEMA)


@dataclass
class _EditBuffer:
    """Mutable state of a document while its edits are applied."""

    text: str
    tree: SegmentTree
    edits: list[dict]
    n_encoded: int = 0

    def splice(self, edit: dict) -> tuple[int, int, str]:
        """Apply an edit to the text. Return the first and last stale leaves and the new text of that region.

        A leaf boundary depends on the characters on both sides of it, so the region includes
        the character before the edit and the one after it.
        """
        old_length = len(self.text)
        start = (
            old_length
            if edit["start"] is None
            else min(max(edit["start"], 0), old_length)
        )
        stop = min(start + max(edit["n_deleted"] or 0, 0), old_length)
        first_leaf, region_start, _ = self.tree.leaf_at(max(start - 1, 0))
        last_leaf, _, region_end = self.tree.leaf_at(max(min(stop, old_length - 1), 0))
        self.text = self.text[:start] + (edit["inserted"] or "") + self.text[stop:]
        region = self.text[region_start : region_end + len(self.text) - old_length]
        self.n_encoded += len(region)
        return first_leaf, last_leaf, region


def _apply_batched_edits(encoder: WordEncoder, buffers: list[_EditBuffer]) -> None:
    """Apply edits in rounds of one edit per buffer, encoding each round's regions in a single batch."""
    for edit_index in count():
        if not (
            buffers := [buffer for buffer in buffers if edit_index < len(buffer.edits)]
        ):
            return
        first_leaves, last_leaves, regions = zip(
            *(buffer.splice(buffer.edits[edit_index]) for buffer in buffers)
        )
        for buffer, first, last, leaves in zip(
            buffers,
            first_leaves,
            last_leaves,
            _compute_leaves(encoder, pa.array(regions)),
        ):
            buffer.tree.replace(first, last, leaves)


def apply_edits(
    index: DataFrame, edits: DataFrame, tokenizer_path: str | None = None
) -> DataFrame:
    """Apply `edits` to the index, adding `n_tokens_before`, `n_edits` and `n_chars_encoded` to each row.

    An edit has `doc_id`, `edit_no`, `start`, `n_deleted` and `inserted`. A document's edits are
    ordered by `edit_no`, then by their other fields, nulls first. Offsets are character positions in
    the text after all earlier edits, and are clamped to its length. A null `start` appends, a null
    `n_deleted` deletes nothing, and a null `inserted` inserts nothing. Duplicate edits apply once,
    and edits with no matching document are ignored. Rows that share an id all receive its edits.

    A document's edits depend on each other, so they are collected into one row with its text. The
    tokenizer must be the one used to build the index.
    """
    vocabulary = broadcast_vocabulary(index.sparkSession, tokenizer_path)
    edit_struct = F.struct(
        "edit_no", "start", "n_deleted", F.make_valid_utf8("inserted").alias("inserted")
    )
    edits_by_doc = edits.groupBy("doc_id").agg(
        F.sort_array(F.collect_set(edit_struct)).alias("edits")
    )

    def update_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            encoder = encoder or WordEncoder(**vocabulary.value)
            rows = zip(*(chunk[name].to_pylist() for name in ("text", "tree", "edits")))
            buffers = [
                _EditBuffer(text, SegmentTree.from_bytes(tree), doc_edits or [])
                for text, tree, doc_edits in rows
            ]
            _apply_batched_edits(encoder, buffers)
            texts = pa.array([buffer.text for buffer in buffers], pa.string())
            yield pa.record_batch(
                {
                    **_index_columns(
                        chunk["doc_id"], texts, [buffer.tree for buffer in buffers]
                    ),
                    "n_tokens_before": chunk["n_tokens"],
                    "n_edits": [len(buffer.edits) for buffer in buffers],
                    "n_chars_encoded": [buffer.n_encoded for buffer in buffers],
                }
            )

    return (
        index.select("doc_id", "text", "tree", "n_tokens")
        .join(edits_by_doc, "doc_id", "left")
        .mapInArrow(
            update_partition,
            f"{INDEX_SCHEMA}, n_tokens_before long, n_edits long, n_chars_encoded long",
        )
    )
