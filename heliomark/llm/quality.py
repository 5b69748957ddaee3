"""Rank documents by quality with a Bradley-Terry model, and threshold the ranking at a quantile.

A document's *strength* is a weighted sum of its text features. The probability that one
document is preferred to another is the logistic function of their difference in strength, so the
weights are fitted by logistic regression, without intercept, on feature differences.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.llm.arrays import (
    matrix_to_list_array,
    mix64,
    parent_indices,
    run_bounds,
    segment_sums,
)
from heliomark.llm.stages import checkpoint_for_training, clean_labels, sample_labels
from heliomark.llm.text import apply_text_udf, shingles, split_words, utf8_bytes
from heliomark.operators.skew import salted_join

# ASCII character classes whose relative frequencies in a text are used as features.
CHARACTER_CLASSES = [
    "\n",
    " \t\r",
    "0123456789",
    ".",
    ",;:",
    "!?",
    "|",
    "#$%&*@^~`\\_=+",
    "<>{}[]/",
    "()\"'-",
]

# Bin width of the strength histogram used for quantiles. Features are bounded, so the number of bins is too.
STRENGTH_BIN_WIDTH = 0.01


def _character_class_ratios(texts: pa.Array) -> np.ndarray:
    byte_to_class = np.zeros(256, np.int64)
    for class_id, characters in enumerate(CHARACTER_CLASSES, start=1):
        byte_to_class[list(characters.encode())] = class_id
    data, bounds = utf8_bytes(texts)
    n_classes = len(CHARACTER_CLASSES) + 1
    counts = np.bincount(
        parent_indices(bounds) * n_classes + byte_to_class[data],
        minlength=len(texts) * n_classes,
    )
    return counts.reshape(-1, n_classes)[:, 1:].T / np.maximum(np.diff(bounds), 1)


def _repetition_ratios(hashes: np.ndarray, bounds: np.ndarray) -> list[np.ndarray]:
    """Return, per text, the fractions of elements that duplicate any earlier element and the most frequent one."""
    keys = np.sort(
        parent_indices(bounds) << 40 | (hashes >> np.uint64(24)).view(np.int64)
    )
    key_bounds = run_bounds(keys)
    text_indices = keys[key_bounds[:-1]] >> 40
    repeats = np.diff(key_bounds) - 1
    max_repeats = np.zeros(len(bounds) - 1, np.int64)
    np.maximum.at(max_repeats, text_indices, repeats)
    sizes = np.maximum(np.diff(bounds), 1)
    return [np.bincount(text_indices, repeats, len(sizes)) / sizes, max_repeats / sizes]


def _feature_matrix(texts: pa.Array) -> np.ndarray:
    words = split_words(texts)
    n_words = np.maximum(np.diff(words.bounds), 1)
    word_lengths = pc.utf8_length(words.vocabulary).to_numpy()

    def mean_over_words(vocabulary_values: np.ndarray | pa.Array) -> np.ndarray:
        return (
            segment_sums(np.asarray(vocabulary_values)[words.numbers], words.bounds)
            / n_words
        )

    word_class_masks = [
        word_lengths <= 3,
        word_lengths >= 15,
        pc.utf8_is_upper(words.vocabulary),
        pc.utf8_is_title(words.vocabulary),
        pc.invert(pc.utf8_is_alpha(words.vocabulary)),
    ]
    hashes = mix64(words.numbers.astype(np.uint64))
    repeats_previous = np.zeros(len(hashes) + 1, bool)
    repeats_previous[1:-1] = hashes[1:] == hashes[:-1]
    repeats_previous[words.bounds] = False
    ratios = np.array(
        [
            *_character_class_ratios(texts),
            *map(mean_over_words, word_class_masks),
            segment_sums(repeats_previous[:-1], words.bounds) / n_words,
            *_repetition_ratios(hashes, words.bounds),
            *_repetition_ratios(*shingles(hashes, words.bounds, 3)),
        ]
    )
    length_features = [
        np.log(n_words),
        n_words**-0.5,
        np.log1p(mean_over_words(word_lengths)),
    ]
    return np.vstack([ratios, np.sqrt(ratios), length_features]).T


def text_features(docs: DataFrame) -> DataFrame:
    """Return `doc_id` and `features` for every row: character and word class ratios, repetition and length.

    Null text is treated as empty.
    """
    features = apply_text_udf(
        lambda texts: matrix_to_list_array(_feature_matrix(texts).astype(np.float32)),
        "array<float>",
    )
    return docs.select("doc_id", features.alias("features"))


def preference_pairs(
    docs: DataFrame,
    labels: DataFrame,
    examples_per_label: int = 10_000,
    pairs_per_doc: int = 4,
) -> DataFrame:
    """Sample `winner` (label 1) and `loser` (label 0) pairs from at most `examples_per_label` documents per label.

    Each document of the majority class appears in `pairs_per_doc` pairs. The result is empty if either label is absent.
    """
    sample = sample_labels(labels, docs, examples_per_label).toArrow().sort_by("doc_id")
    ids = sample["doc_id"].to_numpy()
    is_positive = sample["label"].to_numpy() == 1
    positives = ids[is_positive]
    negatives = ids[~is_positive]
    n_pairs = (
        pairs_per_doc * max(len(positives), len(negatives))
        if len(positives) and len(negatives)
        else 0
    )
    losers = np.random.default_rng(0).permutation(np.resize(negatives, n_pairs))
    return docs.sparkSession.createDataFrame(
        pa.table({"winner": np.resize(positives, n_pairs), "loser": losers})
    )


@dataclass(frozen=True)
class Ranker:
    """A linear model over the text features. With no weights, all documents have the same strength."""

    weights: tuple[float, ...]

    def strengths(self, features: DataFrame) -> DataFrame:
        """Return `doc_id` and `strength` for each row of `text_features`."""
        terms = (F.col("features")[i] * weight for i, weight in enumerate(self.weights))
        return features.select("doc_id", sum(terms, F.lit(0.0)).alias("strength"))


def fit_ranker(
    features: DataFrame, pairs: DataFrame, reg_param: float = 1e-4
) -> Ranker:
    """Fit the weights to `pairs` of `winner` and `loser` ids. Pairs that reference an unknown document are dropped."""
    pair_features = pairs.select("winner", "loser")
    for side in ("winner", "loser"):
        side_features = features.select(
            F.col("doc_id").alias(side), F.col("features").alias(f"{side}_features")
        )
        pair_features = salted_join(pair_features, side_features, [side])
    # The pairwise loss is symmetric, and emitting both orderings gives the solver the two classes it needs.
    label = F.explode(F.array(F.lit(0), F.lit(1))).alias("label")
    difference = F.zip_with(
        "winner_features",
        "loser_features",
        lambda a, b: (a - b) * (2 * F.col("label") - 1),
    )
    labelled_pairs = pair_features.select("*", label)
    examples = checkpoint_for_training(
        labelled_pairs.select("label", array_to_vector(difference).alias("features"))
    )
    if examples.isEmpty():
        return Ranker(())
    model = LogisticRegression(fitIntercept=False, regParam=reg_param, maxIter=60).fit(
        examples
    )
    return Ranker(tuple(model.coefficients.toArray().tolist()))


def _strength_bin() -> Column:
    return F.floor(F.col("strength") / STRENGTH_BIN_WIDTH).alias("step")


class Ranking:
    """The strengths of a corpus and their exact histogram, in bins of `STRENGTH_BIN_WIDTH`."""

    def __init__(self, strengths: DataFrame):
        self.strengths = strengths
        histogram = strengths.groupBy(_strength_bin()).count().toArrow().sort_by("step")
        self._steps = histogram["step"].to_numpy()
        self._n_below = np.concatenate([[0], np.cumsum(histogram["count"].to_numpy())])

    def best_quantile(self, labels: DataFrame) -> float:
        """Return the fraction of the corpus to reject that misclassifies the fewest `labels`.

        Ties resolve to the middle cutoff, unless rejecting nothing is among the best.
        """
        net_positives = (
            self.strengths.join(clean_labels(labels), "doc_id")
            .groupBy(_strength_bin())
            .agg(F.sum(2 * F.col("label") - 1).alias("good_less_bad"))
            .toArrow()
        )
        if not len(net_positives):
            return 0.0
        rejection_cost = np.zeros(len(self._steps) + 1)
        rejection_cost[
            np.searchsorted(self._steps, net_positives["step"].to_numpy()) + 1
        ] = net_positives["good_less_bad"]
        errors = np.cumsum(rejection_cost)
        best_cutoffs = np.flatnonzero(errors == errors.min())
        cutoff = 0 if best_cutoffs[0] == 0 else best_cutoffs[len(best_cutoffs) // 2]
        return float(self._n_below[cutoff] / self._n_below[-1])

    def threshold(self, quantile: float) -> float:
        """Return a strength with at most `quantile` of the corpus below it. Tied strengths stay on the same side."""
        if not 0 <= quantile <= 1:
            raise ValueError("the quantile must lie between 0 and 1")
        if not len(self._steps):
            return 0.0
        cutoff = (
            np.searchsorted(
                self._n_below, round(quantile * self._n_below[-1], 3), side="right"
            )
            - 1
        )
        padded_bins = np.concatenate(
            [[self._steps[0] - 1], self._steps, [self._steps[-1] + 1]]
        )
        return float(
            (padded_bins[cutoff] + 1 + padded_bins[cutoff + 1]) / 2 * STRENGTH_BIN_WIDTH
        )

    def scores(self, quantile: float) -> DataFrame:
        """Return `doc_id`, `strength` and `score`, the probability of being preferred to a document at `quantile`.

        Rows scoring 0.5 or more should be kept. Duplicate rows and null ids are scored like any other row.
        """
        margin = F.col("strength") - self.threshold(quantile)
        return self.strengths.withColumn("score", 1 / (1 + F.exp(-margin)))
