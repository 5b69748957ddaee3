"""A linear toxicity classifier on character n-grams, with features scaled by naive Bayes log-count ratios.

Based on Wang and Manning, "Baselines and Bigrams" (2012). Character n-grams capture inflected and
obfuscated words, and the scaling lets logistic regression use discriminative n-grams that are
rare in the training data.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from heliomark.llm.arrays import to_list_array, parent_indices, run_bounds
from heliomark.llm.stages import (
    checkpoint_for_training,
    sample_labels,
    checkpoint_and_clean_shuffles,
)
from heliomark.llm.text import (
    chunk_batches,
    code_points,
    select_id_and_text,
    apply_text_udf,
)

NGRAM_LENGTHS = (3, 4, 5, 6)
SLOT_BITS = 22
SLOTS_PER_TASK = 1 << 20
HASH_MULTIPLIER = np.uint32(0x9E3779B1)

# N-gram counts are normalized to a rate per this many characters, so chance matches do not inflate long texts' scores.
RATE_SPAN = 1000

# For naive Bayes, an n-gram's count in one text is capped at 2, plus 1 per this many characters.
CHARACTERS_PER_VOTE = 500

# A smaller log-count ratio scales a feature to near zero, and such features keep the solver from converging.
MIN_RATIO = 0.5


def _count_ngrams(
    texts: pa.Array, slot_mask: np.ndarray | None = None
) -> tuple[np.ndarray, ...]:
    """Return (text index, slot, count, text length) per text and hash slot, optionally filtered by `slot_mask`."""
    space = pa.scalar(" ", texts.type)
    empty = pa.scalar("", texts.type)
    characters, bounds = code_points(
        pc.binary_join_element_wise(space, pc.utf8_lower(texts), space, empty)
    )
    characters = np.maximum(characters, np.uint32(ord(" ")))
    char_to_text = parent_indices(bounds)
    key_arrays = []
    hashes = characters * HASH_MULTIPLIER
    for length in range(2, max(NGRAM_LENGTHS) + 1):
        hashes = (hashes[:-1] + characters[length - 1 :]) * HASH_MULTIPLIER
        if length in NGRAM_LENGTHS:
            slots = hashes >> np.uint32(32 - SLOT_BITS)
            starts = (
                np.arange(len(slots))
                if slot_mask is None
                else np.flatnonzero(slot_mask.take(slots))
            )
            starts = starts[char_to_text[starts] == char_to_text[starts + length - 1]]
            key_arrays.append(char_to_text[starts] << SLOT_BITS | slots[starts])
    keys = np.sort(np.concatenate(key_arrays))
    runs = run_bounds(keys)
    text_indices, slots = np.divmod(keys[runs[:-1]], 1 << SLOT_BITS)
    return text_indices, slots, np.diff(runs), np.diff(bounds)[text_indices]


def _sparse_features(
    texts: pa.Array, slots: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the feature matrix in COO format (rows, columns, values), with a column for each of the sorted `slots`."""
    slot_mask = np.zeros(1 << SLOT_BITS, bool)
    slot_mask[slots] = True
    rows, matched_slots, counts, lengths = _count_ngrams(texts, slot_mask)
    return (
        rows,
        np.searchsorted(slots, matched_slots),
        np.log1p(counts * RATE_SPAN / (lengths + RATE_SPAN)),
    )


@dataclass(frozen=True)
class ToxicityModel:
    """A linear model over selected hash slots. The weights are pre-multiplied by the log-count ratios."""

    slots: np.ndarray
    weights: np.ndarray
    intercept: float

    def score(self, text: str | Column = "text") -> Column:
        """Return the probability that a whole text is toxic. Null or empty text is scored by the intercept alone."""
        return apply_text_udf(self._probabilities, "double", text)

    def _probabilities(self, texts: pa.Array) -> pa.Array:
        rows, columns, values = _sparse_features(texts, self.slots)
        margins = self.intercept + np.bincount(
            rows, values * self.weights[columns], len(texts)
        )
        return pa.array(np.exp(-np.logaddexp(0, -margins)))


def _class_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    totals = np.zeros(2 << SLOT_BITS, np.int32)
    for chunk in chunk_batches(batches, 1 << 18):
        rows, slots, counts, lengths = _count_ngrams(chunk["text"])
        capped_counts = np.minimum(counts, 2 + lengths // CHARACTERS_PER_VOTE).astype(
            np.int32
        )
        np.add.at(
            totals, chunk["label"].to_numpy()[rows] << SLOT_BITS | slots, capped_counts
        )
    clean_counts, toxic_counts = totals.reshape(2, -1)
    nonzero_slots = np.flatnonzero(clean_counts | toxic_counts)
    yield pa.record_batch(
        {
            "slot": nonzero_slots,
            "clean": clean_counts[nonzero_slots],
            "toxic": toxic_counts[nonzero_slots],
        }
    )


def _log_count_ratios(
    examples: DataFrame, n_features: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the slots most strongly associated with toxic texts, sorted by slot, and their log-count ratios."""
    counts = checkpoint_and_clean_shuffles(
        examples.mapInArrow(_class_counts, "slot long, clean int, toxic int")
        .groupBy("slot")
        .agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))
    ).coalesce((1 << SLOT_BITS) // SLOTS_PER_TASK)
    total_clean, total_toxic = counts.agg(F.sum("clean"), F.sum("toxic")).first()
    scaled_clean = F.col("clean") * ((total_toxic or 1) / (total_clean or 1))
    ratio = F.log((F.col("toxic") + 1) / (scaled_clean + 1))
    ranked_slots = counts.where(ratio >= MIN_RATIO).orderBy(
        F.desc(F.col("toxic") * ratio * ratio), "slot"
    )
    top_slots = (
        ranked_slots.limit(n_features)
        .select("slot", ratio.alias("ratio"))
        .toArrow()
        .sort_by("slot")
    )
    return top_slots["slot"].to_numpy(), top_slots["ratio"].to_numpy()


def _scaled_vectors(
    examples: DataFrame, slots: np.ndarray, ratios: np.ndarray
) -> DataFrame:
    vector_fields = list(to_arrow_type(VectorUDT.sqlType()))

    def vectorize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in chunk_batches(batches):
            rows, columns, values = _sparse_features(chunk["text"], slots)
            bounds = np.searchsorted(rows, np.arange(len(chunk) + 1))
            field_arrays = [
                np.zeros(len(chunk), np.int8),
                np.full(len(chunk), len(slots), np.int32),
                to_list_array(columns.astype(np.int32), bounds).cast(
                    vector_fields[2].type
                ),
                to_list_array(values * ratios[columns], bounds).cast(
                    vector_fields[3].type
                ),
            ]
            vectors = pa.StructArray.from_arrays(field_arrays, fields=vector_fields)
            yield pa.record_batch({"label": chunk["label"], "features": vectors})

    return examples.mapInArrow(
        vectorize, StructType().add("label", "integer").add("features", VectorUDT())
    )


def train(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 20_000,
    n_features: int = 4096,
    penalty: float = 4.0,
) -> ToxicityModel:
    """Train on the documents that `labels` (`doc_id`, `label`) marks as toxic (1) or clean (0).

    At most `examples_per_label` documents are sampled per class, and their texts are deduplicated.
    The model keeps the `n_features` most discriminative n-grams, which bounds its size. `penalty` is
    the L2 regularization strength relative to the summed loss, with both classes weighted equally.

    Labels that are null or match no document are ignored. If a class is missing or no feature is
    selected, every text scores 0, or 1 if all examples are toxic.
    """
    sampled_labels = F.broadcast(sample_labels(labels, docs, examples_per_label))
    examples = (
        select_id_and_text(docs)
        .join(sampled_labels, "doc_id")
        .drop("doc_id")
        .distinct()
    )
    # Each task allocates a count array covering all slots, so use only one partition per core.
    examples = checkpoint_and_clean_shuffles(
        examples.repartition(docs.sparkSession.sparkContext.defaultParallelism)
    )
    class_sizes = dict(examples.groupBy("label").count().collect())
    slots, ratios = _log_count_ratios(examples, n_features)
    if len(class_sizes) < 2 or not len(slots):
        return ToxicityModel(
            slots[:0], ratios[:0], np.inf if set(class_sizes) == {1} else -np.inf
        )

    class_weight = F.when(
        F.col("label") == 1, class_sizes[0] / class_sizes[1]
    ).otherwise(1.0)
    vectors = checkpoint_for_training(
        _scaled_vectors(examples, slots, ratios).withColumn("weight", class_weight)
    )
    reg_param = penalty / (2 * class_sizes[0])
    lr_model = LogisticRegression(
        regParam=reg_param, weightCol="weight", standardization=False
    ).fit(vectors)
    return ToxicityModel(
        slots, lr_model.coefficients.toArray() * ratios, lr_model.intercept
    )


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Keep the rows that score below `threshold`, with all their columns. A row's score depends only on its text."""
    return docs.where(model.score() < threshold)
