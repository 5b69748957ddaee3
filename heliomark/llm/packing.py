"""Pack tokenized documents into as few training sequences as possible, splitting only those that are too long.

`split_into_pieces` tokenizes, `place_pieces` assigns each piece a sequence and offset, and
`assemble_sequences` concatenates the token ids. The packing is planned for the whole corpus at once,
using only the length histogram (see `packing_plan`).
"""

from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import to_binary_array, sizes_to_bounds, concat_ranges
from heliomark.llm.packing_plan import Run, plan_sequences
from heliomark.llm.stages import checkpoint_and_clean_shuffles
from heliomark.llm.text import WORD_CHUNK_BYTES, chunk_batches, select_id_and_text
from heliomark.llm.tokenizer import WordEncoder, broadcast_vocabulary
from heliomark.operators.skew import with_running_total
from heliomark.session import create_local_dataframe

DEFAULT_SEQUENCE_LENGTH = 2048

SLOT_SCHEMA = "slot_length long, first_rank long, n_pieces long, first_sequence long, per_sequence long, first_offset long"


def split_into_pieces(
    docs: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    eos_id: int = 0,
    tokenizer_path: str | None = None,
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most `capacity` tokens.

    Returns `doc_id`, 0-based `piece`, `start`, `length` and `ids` (little-endian unsigned 32-bit integers).

    `eos_id` is appended to every document, so a null or empty text yields only that token. When a
    document is split, only its first piece may be shorter than `capacity`. Each row is treated as a
    separate document, even if its id is null or duplicated. Other columns are ignored.
    """
    vocabulary = broadcast_vocabulary(docs.sparkSession, tokenizer_path)

    def tokenize_and_split(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        encoder = None
        for chunk in chunk_batches(batches, WORD_CHUNK_BYTES):
            encoder = encoder or WordEncoder(**vocabulary.value)
            ids, bounds = encoder.encode(chunk["text"]).ids()
            doc_lengths = np.diff(bounds) + 1
            n_pieces = -(-doc_lengths // capacity)
            doc_indices = np.repeat(np.arange(len(chunk)), n_pieces)
            piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
            ends = doc_lengths[doc_indices] - capacity * (
                n_pieces[doc_indices] - 1 - piece_indices
            )
            starts = np.maximum(ends - capacity, 0)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_indices),
                    "piece": piece_indices.astype(np.int32),
                    "start": starts,
                    "length": ends - starts,
                    "ids": to_binary_array(
                        np.insert(ids, bounds[1:], eos_id).astype("<u4"),
                        sizes_to_bounds(ends - starts),
                    ),
                }
            )

    return select_id_and_text(docs).mapInArrow(
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


def _assign_slots(runs: list[Run]) -> Iterator[dict]:
    """Yield `SLOT_SCHEMA` rows that map pieces, by length and rank within that length, to sequences and offsets."""
    next_rank, first_sequence = Counter(), 0
    for run in runs:
        offset = 0
        for length, per_sequence in run.contents:
            yield {
                "slot_length": length,
                "first_rank": next_rank[length],
                "n_pieces": run.count * per_sequence,
                "first_sequence": first_sequence,
                "per_sequence": per_sequence,
                "first_offset": offset,
            }
            next_rank[length] += run.count * per_sequence
            offset += length * per_sequence
        first_sequence += run.count


def place_pieces(
    pieces: DataFrame,
    capacity: int = DEFAULT_SEQUENCE_LENGTH,
    n_groups: int = 320,
    small_fraction: float = 1 / 16,
) -> DataFrame:
    """Assign a 0-based `sequence_id` and an `offset` to rows that have `doc_id`, `piece` and `length`.

    Other columns pass through and are shuffled once. A larger `n_groups` wastes less space on
    rounding but takes longer to plan. Pieces of equal length are assigned in id order, regardless of
    how many there are.
    """
    rows = checkpoint_and_clean_shuffles(
        pieces.select(
            F.struct("*").alias("row"), F.monotonically_increasing_id().alias("row_no")
        )
    )
    keys = checkpoint_and_clean_shuffles(
        rows.select(
            "row_no",
            "row.length",
            F.struct("row.doc_id", "row.piece", "row_no").alias("order"),
        )
    )
    length_counts = dict(keys.groupBy("length").count().collect())
    slots = create_local_dataframe(
        pieces.sparkSession,
        _assign_slots(
            plan_sequences(length_counts, capacity, n_groups, small_fraction)
        ),
        SLOT_SCHEMA,
    )
    rank_in_slot = F.col("total_before") - F.col("first_rank")
    in_slot = (
        (F.col("length") == F.col("slot_length"))
        & (rank_in_slot >= 0)
        & (rank_in_slot < F.col("n_pieces"))
    )
    assignments = (
        with_running_total(keys.withColumn("one", F.lit(1)), ["length"], "order", "one")
        .join(F.broadcast(slots), in_slot)
        .select(
            "row_no",
            (
                F.col("first_sequence")
                + F.call_function("div", rank_in_slot, F.col("per_sequence"))
            ).alias("sequence_id"),
            (
                F.col("first_offset")
                + rank_in_slot % F.col("per_sequence") * F.col("length")
            ).alias("offset"),
        )
    )
    assigned_row = (
        F.col("row")
        .withField("sequence_id", F.col("sequence_id"))
        .withField("offset", F.col("offset"))
    )
    return (
        rows.join(assignments, "row_no")
        .select(assigned_row.alias("row"))
        .select("row.*")
    )


def assemble_sequences(placed_pieces: DataFrame) -> DataFrame:
    """Return one row per sequence: `sequence_id`, `length`, `ids`, and the `doc_ids` and `offsets` of its pieces."""
    sorted_pieces = F.array_sort(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        placed_pieces.groupBy("sequence_id")
        .agg(F.sum("length").alias("length"), sorted_pieces.alias("parts"))
        .select(
            "sequence_id",
            "length",
            F.aggregate(
                "parts.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
            F.col("parts.doc_id").alias("doc_ids"),
            F.col("parts.offset").alias("offsets"),
        )
    )
