"""Tabular representation and scoring of linear models.

A model is an `intercept` and a list of `terms`. Its log odds are the intercept plus, for each
term, `weight * (feature - center) / spread`. Fitted and manually specified models share this
schema, so a model saved by a job can be scored like any row of `saved_models`.
"""

from collections.abc import Sequence
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from heliomark.functions.numeric import sigmoid
from heliomark.operators.metrics import predicted_class
from heliomark.operators.training import feature_array
from heliomark.schemas import SITE_DAY_KEY
from heliomark.session import register_module_by_value

register_module_by_value(__name__)

MODEL_SCHEMA = "intercept double, terms array<struct<feature string, center double, spread double, weight double>>"

# Target number of terms per batch of models (about 5 MB).
TERMS_PER_PARCEL = 100_000


def model_row(
    features: Sequence[str],
    center: np.ndarray,
    spread: np.ndarray,
    coefficients: np.ndarray,
) -> dict:
    """Build a `MODEL_SCHEMA` row from scaling parameters and coefficients (intercept last)."""
    *weights, intercept = coefficients.tolist()
    terms = zip(features, center.tolist(), spread.tolist(), weights, strict=True)
    fields = ("feature", "center", "spread", "weight")
    return {
        "intercept": intercept,
        "terms": [dict(zip(fields, term, strict=True)) for term in terms],
    }


def _contribution(term: Column, value: Column) -> Column:
    return (
        term["weight"]
        * (value - term["center"])
        / F.when(term["spread"] == 0, 1.0).otherwise(term["spread"])
    )


def _add_prediction(days: DataFrame, log_odds: Column) -> DataFrame:
    scored = days.withColumn("probability", F.nanvl(sigmoid(log_odds), F.lit(None)))
    return scored.withColumn("predicted", predicted_class(F.col("probability")))


def predict(days_with_model: DataFrame, features: Sequence[str]) -> DataFrame:
    """Score each row, replacing `intercept` and `terms` with `probability` and the `predicted` class.

    The terms must match `features`, in order. Rows without a model get null predictions.
    """
    contributions = F.zip_with("terms", feature_array(features), _contribution)
    log_odds = F.aggregate(
        contributions, "intercept", lambda acc, contribution: acc + contribution
    )
    return _add_prediction(days_with_model, log_odds).drop("intercept", "terms")


def _feature_index(term: Column, features: Sequence[str]) -> Column:
    """Return the zero-based index of a term's feature in `features`, or null if it is unknown."""
    feature_names = F.split(F.lit(",".join(features)), ",")
    return (
        F.nullif(F.array_position(feature_names, term["feature"]), F.lit(0)) - 1
    ).cast("int")


def unknown_terms(models: DataFrame, features: Sequence[str]) -> DataFrame:
    """Return the terms whose feature is not in `features`. Models with such terms produce only null scores."""
    return (
        models.select("model_id", F.posexplode("terms").alias("index", "term"))
        .filter(_feature_index(F.col("term"), features).isNull())
        .select("model_id", (F.col("index") + 1).alias("term_no"), "term.feature")
    )


def compute_linear_scores(
    days: DataFrame, models: DataFrame, features: Sequence[str], keys: Sequence[str]
) -> DataFrame:
    """Compute `score` (intercept plus term contributions) for every model, identified by `keys`, and site-day.

    `days` is not shuffled. Models are hashed into batches of bounded size based on the total term
    count, and each batch is passed as a scalar subquery and evaluated against each row's feature array.
    """
    n_terms = models.agg(F.sum(F.size("terms") + 1)).first()[0] or 0
    n_batches = n_terms // TERMS_PER_PARCEL + 1
    indexed_terms = F.transform(
        "terms",
        lambda term: term.withField("slot", _feature_index(term, features)).dropFields(
            "feature"
        ),
    )
    model_list = F.collect_list(
        F.struct(*keys, "intercept", indexed_terms.alias("terms"))
    )

    def score_model(model: Column) -> Column:
        def add_term(acc: Column, term: Column) -> Column:
            return acc + _contribution(term, F.get("values", term["slot"]))

        score = F.aggregate(model["terms"], model["intercept"], add_term)
        return F.struct(*(model[key].alias(key) for key in keys), score.alias("score"))

    def score_batch(batch_id: int) -> DataFrame:
        batch_models = (
            models.filter(F.pmod(F.xxhash64(*keys), F.lit(n_batches)) == batch_id)
            .agg(model_list)
            .scalar()
        )
        return (
            days.select(
                *SITE_DAY_KEY,
                feature_array(features).alias("values"),
                batch_models.alias("models"),
            )
            .select(*SITE_DAY_KEY, F.inline(F.transform("models", score_model)))
            .select(*keys, *SITE_DAY_KEY, "score")
        )

    return reduce(DataFrame.union, map(score_batch, range(n_batches)))


def predict_all(
    days: DataFrame, models: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return the `probability` and `predicted` class for every model and site-day.

    Both are null if the model has an unknown term or a required feature value is missing.
    """
    return _add_prediction(
        compute_linear_scores(days, models, features, ["model_id"]), F.col("score")
    ).drop("score")


def coefficient_table(models: DataFrame, *keys: str) -> DataFrame:
    """Explode models into `feature`, `center`, `spread` and `coefficient`: one row per term plus an `intercept` row."""
    intercept = "struct('intercept' AS feature, double(NULL) AS center, double(NULL) AS spread, intercept AS weight)"
    exploded = models.selectExpr(*keys, f"inline(concat(terms, array({intercept})))")
    return exploded.withColumnRenamed("weight", "coefficient")
