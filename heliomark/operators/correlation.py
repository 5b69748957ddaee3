"""Pearson correlations between the columns of a training table, using pairwise-complete rows."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from heliomark.functions.numeric import clip, pearson, snap_to_zero
from heliomark.operators.training import TARGET, unpivot_features
from heliomark.session import register_module_by_value

register_module_by_value(__name__)

# Correlations are rounded to this many decimals for ranking; ties are broken by feature name.
RANKING_DECIMALS = 9

_PARTIAL_MOMENTS_SCHEMA = "a int, b int, n long, mean_a double, mean_b double, aa double, bb double, ab double"


class _PairMoments:
    """Running moments for every column pair. Entry (a, b) describes column a over rows where both are non-null.

    Blocks of rows are merged using the formulas of Chan, Golub and LeVeque (1979), which keep the
    sum of squares of a constant column at exactly 0.
    """

    def __init__(self, n_columns: int):
        self.n, self.mean, self.squares, self.products = np.zeros(
            (4, n_columns, n_columns)
        )

    def add(self, rows: np.ndarray) -> None:
        """Update the moments from rows with NaN for missing values, using one dense block per null pattern."""
        present = ~np.isnan(rows)
        _, first_rows, pattern_ids = np.unique(
            np.packbits(present, axis=1), axis=0, return_index=True, return_inverse=True
        )
        for pattern_id, first_row in enumerate(first_rows):
            column_mask = present[first_row]
            self._add_block(
                rows[np.ix_(pattern_ids.ravel() == pattern_id, column_mask)],
                np.ix_(column_mask, column_mask),
            )

    def _add_block(self, block: np.ndarray, pairs: tuple[np.ndarray, ...]) -> None:
        block_mean = block[0] + (block - block[0]).mean(axis=0)
        centered = block - block_mean
        products = centered.T @ centered
        delta = block_mean[:, None] - self.mean[pairs]
        block_weight = len(block) / (self.n[pairs] + len(block))
        self.squares[pairs] += (
            np.diag(products)[:, None] + delta * delta * self.n[pairs] * block_weight
        )
        self.products[pairs] += (
            products + delta * delta.T * self.n[pairs] * block_weight
        )
        self.mean[pairs] += delta * block_weight
        self.n[pairs] += len(block)

    def upper_triangle(self) -> pa.RecordBatch:
        a, b = (index.astype(np.int32) for index in np.triu_indices(len(self.n)))
        return pa.record_batch(
            {
                "a": a,
                "b": b,
                "n": self.n[a, b].astype(np.int64),
                "mean_a": self.mean[a, b],
                "mean_b": self.mean[b, a],
                "aa": self.squares[a, b],
                "bb": self.squares[b, a],
                "ab": self.products[a, b],
            }
        )


def matrix(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return `n_rows` and `r` for every column pair with `column_a <= column_b`; `r` is null if either is constant.

    Each partition is reduced to partial moments per pair using matrix products, and Spark merges
    the partial results. This avoids exploding the input rows by the number of pairs.
    """
    names = sorted(columns)

    def compute_partition_moments(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        moments = _PairMoments(len(names))
        for batch in batches:
            moments.add(batch.to_tensor(null_to_nan=True).to_numpy())
        yield moments.upper_triangle()

    values = df.selectExpr(*(f"double({name}) AS {name}" for name in names))
    partials = values.mapInArrow(
        compute_partition_moments, _PARTIAL_MOMENTS_SCHEMA
    ).filter(F.col("n") > 0)

    # Offset the partition means by their minimum, so that equal means contribute exactly zero.
    pair_window = Window.partitionBy("a", "b")
    offsets = {
        f"offset_{side}": F.col(f"mean_{side}")
        - F.min(f"mean_{side}").over(pair_window)
        for side in "ab"
    }
    pooled = [
        F.expr(
            f"sum({x}{y} + n * offset_{x} * offset_{y}) - sum(n * offset_{x}) * sum(n * offset_{y}) / sum(n)"
        ).alias(x + y)
        for x, y in ("aa", "bb", "ab")
    ]
    moments = (
        partials.withColumns(offsets)
        .groupBy("a", "b")
        .agg(F.sum("n").alias("n_rows"), *pooled)
    )

    all_pairs = df.sparkSession.range(len(names), numPartitions=1).selectExpr(
        "int(id) AS a", f"explode(sequence(int(id), {len(names) - 1})) AS b"
    )
    r = clip(F.try_divide("ab", F.sqrt("aa") * F.sqrt("bb")), -1.0, 1.0)
    names_array = F.lit(names)
    return all_pairs.join(moments, ["a", "b"], "left").select(
        names_array[F.col("a")].alias("column_a"),
        names_array[F.col("b")].alias("column_b"),
        F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
        snap_to_zero(r).alias("r"),
    )


def correlate_with_target(
    df: DataFrame, columns: Sequence[str], group_keys: Sequence[str] = ()
) -> DataFrame:
    """Return the target correlation `r` and row count `n_days` per group and `feature`, excluding constants."""
    return (
        unpivot_features(df, columns, *group_keys, TARGET)
        .filter(F.col("value").isNotNull())
        .groupBy(*group_keys, "feature")
        .agg(F.count("*").alias("n_days"), pearson("value", TARGET).alias("r"))
        .filter(F.col("r").isNotNull())
    )


def top_positive_correlations(
    df: DataFrame, columns: Sequence[str], top_n: int = 10
) -> DataFrame:
    """Return the `top_n` columns with the highest signed correlation to the target, with their `rank`."""
    order = [F.round("r", RANKING_DECIMALS).desc(), F.col("feature")]
    top_features = correlate_with_target(df, columns).orderBy(*order).limit(top_n)
    return top_features.select(
        F.row_number().over(Window.orderBy(*order)).alias("rank"), "feature", "r"
    )


def top_correlations_per_site(
    df: DataFrame, columns: Sequence[str], top_n: int = 3, min_days: int = 10
) -> DataFrame:
    """Return the `top_n` columns with the highest absolute correlation to the target for each site."""
    rank_window = Window.partitionBy("site_id").orderBy(
        F.round(F.abs("r"), RANKING_DECIMALS).desc(), "feature"
    )
    return (
        correlate_with_target(df, columns, ["site_id"])
        .filter(F.col("n_days") >= min_days)
        .withColumn("rank", F.row_number().over(rank_window))
        .filter(F.col("rank") <= top_n)
        .select(
            "site_id", "rank", "feature", "n_days", snap_to_zero(F.col("r")).alias("r")
        )
    )
