"""Queries that run each operator on the full tables of a corpus directory.

The directory contains `documents` (`doc_id`, `text`, `lang`), `labels` (`doc_id`, `quality`, `toxic`),
`benchmark` (`item_id`, `text`) and `embeddings` (`vec_id`, `embedding`), each as `<name>.parquet`.
Jobs that train a model hold out one fold of the documents, chosen by the CRC-32 of their ids, and
flag it as `held_out` so that it can be used for evaluation.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.llm import language, quality, toxicity
from heliomark.llm.decontamination import find_leaks
from heliomark.llm.language_model import NgramModel
from heliomark.llm.line_dedup import drop_recurring_lines
from heliomark.llm.near_duplicates import find_duplicate_classes
from heliomark.llm.neighbours import nearest_neighbours
from heliomark.llm.packing import split_into_pieces, place_pieces
from heliomark.llm.stages import checkpoint_and_clean_shuffles
from heliomark.llm.text import sanitized_text


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def read_labels(spark: SparkSession, data_dir: str, label_col: str) -> DataFrame:
    return read_table(spark, data_dir, "labels").select(
        "doc_id", F.col(label_col).alias("label")
    )


def in_fold(fold: int, n_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds == fold


def _add_prediction(scores: DataFrame, held_out: Column) -> DataFrame:
    predicted = (F.col("score") >= 0.5).cast("int")
    return scores.select(
        "doc_id", held_out.alias("held_out"), "score", predicted.alias("predicted")
    )


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ten nearest neighbours of every id divisible by 100, with the Euclidean distance as `score`."""
    vectors = read_table(spark, data_dir, "embeddings")
    neighbours = nearest_neighbours(vectors, vectors.filter(F.col("vec_id") % 100 == 0))
    return neighbours.withColumnRenamed("distance", "score")


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score document quality, thresholded at the quantile that best fits the labels of two thirds of the corpus."""
    held_out = in_fold(1, 3)
    labels = read_labels(spark, data_dir, "quality").filter(~held_out)
    features = checkpoint_and_clean_shuffles(
        quality.text_features(read_table(spark, data_dir, "documents"))
    )
    ranker = quality.fit_ranker(features, quality.preference_pairs(features, labels))
    ranking = quality.Ranking(ranker.strengths(features))
    return _add_prediction(ranking.scores(ranking.best_quantile(labels)), held_out)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's probability of being toxic, training on the labels of four fifths of the corpus."""
    held_out = in_fold(0, 5)
    docs = read_table(spark, data_dir, "documents")
    model = toxicity.train(
        docs, read_labels(spark, data_dir, "toxic").filter(~held_out)
    )
    return _add_prediction(
        docs.select("doc_id", model.score().alias("score")), held_out
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on three quarters of the corpus."""
    held_out = in_fold(2, 4)
    docs = read_table(spark, data_dir, "documents")
    predictions = docs.select(
        "doc_id", language.train(docs.filter(~held_out)).identify().alias("guess")
    )
    return predictions.select(
        "doc_id",
        held_out.alias("held_out"),
        F.col("guess.lang").alias("lang_pred"),
        "guess.score",
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group exact and near duplicates into classes, flagging all but the smallest id of each class as duplicates."""
    classes = find_duplicate_classes(read_table(spark, data_dir, "documents"))
    return classes.withColumn("is_duplicate", F.col("doc_id") != F.col("class_id"))


def packed_pieces(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document piece's position in 2048-token sequences, with a checksum in place of its token ids."""
    pieces = split_into_pieces(read_table(spark, data_dir, "documents"))
    return place_pieces(pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids"))


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's line count, how many lines duplicate earlier documents, and a digest of the rest."""
    deduplicated = drop_recurring_lines(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )
    digest = F.sha2(sanitized_text("document.text"), 256)
    return deduplicated.select(
        "document.doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256")
    )


DEDUPLICATED_LINES_SQL = r"""
WITH split AS (
    SELECT doc_id, string_split(coalesce(text, ''), chr(10)) AS lines FROM documents
), lines AS (
    SELECT doc_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS position FROM split
), keyed AS (
    SELECT *, translate(regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g'),
                        'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS key
    FROM lines
), judged AS (
    SELECT *, length(key) >= 10 AND doc_id > min(doc_id) OVER (PARTITION BY key) AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY position) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return whether each document contains benchmark items, how many, and the highest similarity to any of them."""
    docs = read_table(spark, data_dir, "documents")
    leaks = find_leaks(docs, read_table(spark, data_dir, "benchmark"))
    leak_stats = leaks.groupBy("doc_id").agg(
        F.count_distinct("item_id").alias("n_items"),
        F.max("similarity").alias("similarity"),
    )
    return (
        docs.select("doc_id")
        .join(leak_stats, "doc_id", "left")
        .select(
            "doc_id",
            F.col("similarity").isNotNull().alias("contaminated"),
            "n_items",
            "similarity",
        )
        .fillna(0, ["n_items", "similarity"])
    )


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models trained on 90% of the corpus."""
    held_out = in_fold(0, 10)
    docs = read_table(spark, data_dir, "documents")
    model = NgramModel(docs, held_out=held_out)
    train_tokens = F.lit(model.n_tokens).cast("long").alias("train_tokens")
    return model.score(docs).select(
        "doc_id",
        held_out.alias("held_out"),
        "n_tokens",
        "n_known",
        train_tokens,
        "base_score",
        "score",
    )
