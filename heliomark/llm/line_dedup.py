"""Remove lines that are duplicated across documents, such as menus, licences and signatures.

Uses only built-in Spark functions. Lines are shuffled as hashes, and the full texts are shuffled
only once, to join them with the line positions to drop.
"""

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.llm.text import select_id_and_text, sanitized_text
from heliomark.operators.skew import salted_join
from heliomark.session import checkpoint_table

WHITESPACE = " \t\n\x0b\x0c\r"


def _split_lines(text: Column) -> Column:
    return F.split(text, "\n")


def _line_hash(stripped_line: Column) -> Column:
    """Hash a line after lowercasing A-Z only. 128 bits make a collision unlikely even among 10**13 lines."""
    return F.unhex(
        F.md5(
            F.translate(stripped_line, string.ascii_uppercase, string.ascii_lowercase)
        )
    )


def _positions_to_drop(
    docs: DataFrame, min_documents: int, min_length: int
) -> DataFrame:
    """Return the line positions to drop for each affected text. `text_hash` distinguishes rows that share an id."""
    occurrences_df = checkpoint_table(
        select_id_and_text(docs)
        .select(
            "doc_id",
            F.xxhash64("text").alias("text_hash"),
            _split_lines(F.col("text")).alias("lines"),
        )
        .select(
            "doc_id", "text_hash", F.posexplode_outer("lines").alias("position", "line")
        )
        .withColumn("line", F.btrim("line", F.lit(WHITESPACE)))
        .filter(F.length("line") >= min_length)
        .select(
            "doc_id",
            "text_hash",
            "position",
            _line_hash(F.col("line")).alias("line_hash"),
        )
    )
    duplicate_lines_df = (
        occurrences_df.select("line_hash", "doc_id")
        .distinct()
        .groupBy("line_hash")
        .agg(F.count("*").alias("n_documents"), F.min("doc_id").alias("keeper"))
        .filter(F.col("n_documents") >= min_documents)
    )
    return (
        salted_join(occurrences_df, duplicate_lines_df, ["line_hash"])
        .filter(~F.col("doc_id").eqNullSafe(F.col("keeper")))
        .groupBy("doc_id", "text_hash")
        .agg(F.collect_set("position").alias("positions"))
    )


def _remove_lines_at(lines_col: str, positions_col: str) -> Column:
    def join_remaining_lines(all_lines: Column) -> Column:
        remaining_positions = F.array_except(
            F.sequence(F.lit(0), F.size(all_lines) - 1), positions_col
        )
        return F.array_join(
            F.transform(remaining_positions, lambda position: all_lines[position]), "\n"
        )

    # Bind the lines to a lambda argument so the text is split only once, even if filter pushdown inlines the column.
    return F.transform(F.array(lines_col), join_remaining_lines)[0]


def drop_recurring_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Drop lines duplicated across documents, returning `document`, `n_lines` and `n_dropped` per input row.

    `document` is a struct of the input columns with the deduplicated text. Texts are split on line
    feeds, and lines are compared ignoring leading and trailing whitespace and ASCII case. A line of at
    least `min_length` characters that appears in at least `min_documents` documents is kept only in
    the one with the smallest id, which retains all its occurrences.

    A null or empty text counts as one empty line and is left unchanged; a text whose lines are all
    dropped becomes empty. Rows that share an id count as one document, as do all rows with a null id,
    which rank last. All other columns pass through, regardless of their names.
    """
    positions_df = _positions_to_drop(docs, min_documents, min_length)
    nested_df = docs.select(F.struct("*").alias("document"))
    text = sanitized_text("document.text")
    join_condition = F.col("document.doc_id").eqNullSafe(F.col("doc_id")) & (
        F.xxhash64(text) == F.col("text_hash")
    )
    deduplicated_text = F.when(
        F.col("positions").isNull(), F.col("document.text")
    ).otherwise(_remove_lines_at("lines", "positions"))
    return (
        nested_df.join(positions_df, join_condition, "left")
        .withColumn("lines", _split_lines(text))
        .select(
            F.col("document").withField("text", deduplicated_text).alias("document"),
            F.size("lines").cast("long").alias("n_lines"),
            F.coalesce(F.array_size("positions"), F.lit(0))
            .cast("long")
            .alias("n_dropped"),
        )
    )


def deduplicate_document_lines(
    docs: DataFrame, min_documents: int = 2, min_length: int = 10
) -> DataFrame:
    """Apply `drop_recurring_lines`, keeping the input columns. `n_chars`, if present, is recomputed for modified texts."""
    document = F.col("document")
    if "n_chars" in docs.columns:
        n_chars = F.when(F.col("n_dropped") > 0, F.length(document["text"])).otherwise(
            document["n_chars"]
        )
        document = document.withField(
            "n_chars", n_chars.cast(docs.schema["n_chars"].dataType)
        )
    return (
        drop_recurring_lines(docs, min_documents, min_length)
        .select(document.alias("row"))
        .select("row.*")
    )
