"""Turn a raw corpus into packed training sequences.

The stages run in order: toxicity filtering, cross-document line deduplication, near-duplicate
removal, benchmark decontamination and sequence packing.

Each stage takes the Spark session, the output of the previous stage, and the corpus directory
with its `documents`, `labels` and `benchmark` tables. All but the last stage preserve the input columns.
"""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from heliomark.llm import (
    decontamination,
    line_dedup,
    near_duplicates,
    packing,
    toxicity,
)
from heliomark.llm.queries import read_labels, read_table
from heliomark.sources.outputs import OutputFolder


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Train on the labelled documents and drop documents scoring 0.5 or more. Without toxic examples, keep all rows."""
    return toxicity.drop_toxic(
        docs, toxicity.train(docs, read_labels(spark, sf_dir, "toxic"))
    )


def remove_recurring_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep each duplicated line only in its first document. No rows are dropped, and `n_chars` is updated."""
    return line_dedup.deduplicate_document_lines(docs)


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row, with the smallest id, per near-duplicate cluster. Null and blank texts form one cluster."""
    return near_duplicates.drop_duplicates(
        docs, near_duplicates.find_duplicate_classes(docs)
    )


def remove_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents containing a benchmark item or a fragment left by line dedup. Null and empty texts never match."""
    benchmark = read_table(spark, sf_dir, "benchmark")
    raw_leaks = decontamination.find_leaks(
        read_table(spark, sf_dir, "documents"), benchmark
    )
    residual_leaks = decontamination.find_residual_leaks(docs, raw_leaks, benchmark)
    # Removing a line can also make parts of an item adjacent, so search the deduplicated texts too.
    leaks = decontamination.find_leaks(docs, benchmark).select(*residual_leaks.columns)
    return decontamination.drop_contaminated(docs, leaks.union(residual_leaks))


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document piece with its token ids, their checksum, and its sequence and offset.

    A null or empty text becomes a single end token. `packing.assemble_sequences` concatenates each sequence's pieces.
    """
    return packing.place_pieces(
        packing.split_into_pieces(docs).withColumn("ids_crc32", F.crc32("ids"))
    )


STAGES = [
    ("toxicity", remove_toxic),
    ("line_dedup", remove_recurring_lines),
    ("near_dedup", remove_near_duplicates),
    ("decontamination", remove_contaminated),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run the stages on `documents`, write each result as Parquet, and return the final result.

    Rerunning with the same `output_dir` resumes after the last completed stage.
    """
    output = OutputFolder(spark, output_dir, "corpus_pipeline")
    output.pin_settings("corpus_pipeline", corpus=sf_dir)
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = output.stage(name, partial(stage, spark, docs, sf_dir))
    return docs
