"""Independent reference implementations and assertion helpers for comparing results."""

from pathlib import Path

import duckdb
import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame

from heliomark.sql_definitions import get_definition
from tests.fleets import COLUMNS


def run_sql(data_dir, statement):
    with duckdb.connect() as connection:
        for name in COLUMNS:
            files = connection.sql(
                f"FROM glob(['{data_dir}/{name}.parquet', '{data_dir}/{name}.parquet/*.parquet'])"
            )
            connection.read_parquet(
                [file for (file,) in files.distinct().fetchall()]
            ).create_view(name)
        return connection.sql(statement).to_arrow_table()


def run_reference_query(data_dir, name):
    """Run the named SQL definition against a fleet's data in DuckDB."""
    return run_sql(data_dir, get_definition(name))


def _sort_rows(table: pa.Table) -> pd.DataFrame:
    pdf = table.to_pandas(date_as_object=False, integer_object_nulls=True)
    float_cols = [
        field.name for field in table.schema if pa.types.is_floating(field.type)
    ]
    sort_keys = pd.concat(
        [pdf.drop(columns=float_cols), pdf[float_cols].astype("float32")],
        axis="columns",
    )
    return pdf.loc[sort_keys.sort_values(list(sort_keys.columns)).index].reset_index(
        drop=True
    )


def assert_same_rows(actual, expected):
    """Assert equal columns, types and rows, in any order and within floating-point tolerance. NaN and null differ."""
    actual, expected = (
        table.toArrow() if isinstance(table, DataFrame) else table
        for table in (actual, expected)
    )
    assert {f.name: f.type for f in actual.schema} == {
        f.name: f.type for f in expected.schema
    }
    expected = expected.select(actual.column_names)
    assert actual.num_rows == expected.num_rows
    pd.testing.assert_frame_equal(
        _sort_rows(actual), _sort_rows(expected), rtol=1e-9, atol=1e-11
    )
    assert [column.null_count for column in actual.columns] == [
        column.null_count for column in expected.columns
    ]


def collect_sorted_rows(df, *columns):
    """Collect the given columns as sorted tuples, or a single column as sorted values, with nulls first."""
    rows = [tuple(row) for row in df.select(*columns).orderBy(*columns).collect()]
    return rows if len(columns) > 1 else [value for (value,) in rows]


def count_parquet_rows(folder):
    """Count the rows in all Parquet files under a folder, including superseded ones."""
    return sum(
        pq.read_metadata(file).num_rows for file in Path(folder).rglob("part-*.parquet")
    )


def standardize(values, reference):
    """Standardize `values` by the mean and population standard deviation of `reference`; constant columns become 0."""
    has_variance = reference.min(axis=0) < reference.max(axis=0)
    return np.where(
        has_variance,
        (values - reference.mean(axis=0))
        / np.where(has_variance, reference.std(axis=0), 1),
        0,
    )


def add_intercept_column(values):
    return np.column_stack([values, np.ones(len(values))])


def predict_probabilities(values, coefficients):
    return 0.5 + 0.5 * np.tanh(add_intercept_column(values) @ coefficients / 2)


def logistic_objective(values, labels, coefficients, weights=1.0, l1=0.0, l2=1.0):
    log_odds = add_intercept_column(values) @ coefficients
    slopes = coefficients[:-1]
    loss = np.sum(weights * (np.logaddexp(0, log_odds) - labels * log_odds))
    return loss + l1 * np.abs(slopes).sum() + l2 / 2 * slopes @ slopes


def minimize_logistic(values, labels, weights=1.0, l1=0.0, l2=1.0):
    """Minimize `logistic_objective` by accelerated proximal gradient, as an independent check on Newton's method."""
    design_matrix = add_intercept_column(values)
    penalty_mask = np.append(np.ones(values.shape[1]), 0)
    step_size = 1 / (np.max(weights) * np.linalg.norm(design_matrix, 2) ** 2 / 4 + l2)
    current = lookahead = np.zeros(design_matrix.shape[1])
    momentum = 0
    for _ in range(200_000):
        gradient = (
            weights * (0.5 + 0.5 * np.tanh(design_matrix @ lookahead / 2) - labels)
        ) @ design_matrix + l2 * penalty_mask * lookahead
        updated = lookahead - step_size * gradient
        updated = np.sign(updated) * np.maximum(
            np.abs(updated) - step_size * l1 * penalty_mask, 0
        )
        if np.abs(updated - lookahead).max() < 1e-6 * step_size:
            return updated
        momentum = (
            0 if (lookahead - updated) @ (updated - current) > 0 else momentum + 1
        )
        current, lookahead = updated, updated + momentum / (momentum + 3) * (
            updated - current
        )
    raise AssertionError("the check's own solver did not converge")


def compute_reference_probabilities(days_pdf, features, train_rows, scale_by=None):
    """Fit a ridge logistic model on `train_rows` and return a probability for every row of a pandas DataFrame.

    Returns all NaN if the training rows have fewer than two classes.
    """
    values = days_pdf[list(features)].to_numpy()
    labels = days_pdf["labeled_target"].to_numpy()
    if len(set(labels[train_rows])) < 2:
        return np.full(len(days_pdf), np.nan)
    scaled = standardize(values, values[train_rows if scale_by is None else scale_by])
    return predict_probabilities(
        scaled, minimize_logistic(scaled[train_rows], labels[train_rows])
    )
