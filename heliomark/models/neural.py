"""A small neural network that classifies days as high or low, as an MLlib pipeline that includes feature scaling."""

from collections.abc import Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import MultilayerPerceptronClassifier
from pyspark.ml.feature import SQLTransformer, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from heliomark.operators.metrics import predicted_class
from heliomark.operators.scaling import Scaling
from heliomark.operators.training import RANDOM_SEED, TARGET

# The size of each hidden layer.
HIDDEN_UNITS = (8,)

# MLlib's multilayer perceptron has no weight regularization, so early stopping is used to prevent overfitting.
ITERATIONS = 30


def fit(
    training_days: DataFrame,
    scaling: Scaling,
    hidden_units: Sequence[int] = HIDDEN_UNITS,
    iterations: int = ITERATIONS,
) -> PipelineModel:
    """Train on complete days containing both classes. The fitted pipeline takes raw features and can be saved."""
    scaled_cols = [f"scaled_{name}" for name in scaling.features]
    scaling_sql = ", ".join(
        f"{expr} AS {name}"
        for expr, name in zip(scaling.sql(), scaled_cols, strict=True)
    )
    classifier = MultilayerPerceptronClassifier(
        labelCol=TARGET,
        probabilityCol="class_probabilities",
        predictionCol="",
        rawPredictionCol="",
        layers=[len(scaled_cols), *hidden_units, 2],
        maxIter=iterations,
        seed=RANDOM_SEED,
    )
    stages = [
        SQLTransformer(statement=f"SELECT *, {scaling_sql} FROM __THIS__"),
        VectorAssembler(inputCols=scaled_cols, outputCol="features"),
        classifier,
    ]
    return Pipeline(stages=stages).fit(training_days)


def predict(days: DataFrame, model: PipelineModel | None) -> DataFrame:
    """Add the `probability` of a high day and the `predicted` class. Both are null if `model` is None."""
    if model is None:
        scored = days.withColumn("probability", F.lit(None).cast("double"))
    else:
        scored = model.transform(days).withColumn(
            "probability", vector_to_array("class_probabilities")[1]
        )
    return scored.select(
        *days.columns,
        "probability",
        predicted_class(F.col("probability")).alias("predicted"),
    )
