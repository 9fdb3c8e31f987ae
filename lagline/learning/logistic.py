"""Logistic regression on hashed term features, shared by the binary classifiers."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import ElementwiseProduct, HashingTF, VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.ml.linalg import Vectors
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import aggregate, array_repeat, exp, lit, unwrap_udt

from lagline.operators.execution import create_local_df, materialize
from lagline.operators.grouping import union_by_name

TOLERANCE = 1e-6
# Iteration limit. Reaching it raises an error instead of returning an unconverged model.
GIVE_UP_AFTER = 5000


class TermList(NamedTuple):
    """Feature spec for an array column of terms. A lower `value` means stronger regularization.

    Terms are hashed into `slots` buckets, so none are dropped and the model size is fixed.
    """

    column: str
    value: float = 1.0
    slots: int = 1 << 15


class LogisticModel(NamedTuple):
    """Fitted model whose log odds are `intercept` plus the sum of the `features` from `weigher`."""

    weigher: PipelineModel
    intercept: float


def fit_logistic(
    examples: DataFrame, term_lists: Sequence[TermList], penalty: float
) -> LogisticModel:
    """Fit a logistic regression to convergence, using the `label` and `weight` columns.

    `penalty` is the L2 strength relative to the summed loss, so its effect shrinks with more data.
    """
    scales = np.concatenate([np.full(spec.slots, spec.value) for spec in term_lists])
    encoded = _build_encoder(term_lists, scales).transform(examples)
    observed = encoded.selectExpr(
        "features", "double(label) AS label", "double(weight) AS weight"
    )
    training = materialize(
        union_by_name(
            observed, _stabilizing_examples(examples.sparkSession, len(scales), penalty)
        )
    )
    lr_model = LogisticRegression(
        weightCol="weight",
        regParam=penalty / round(training.groupBy().sum("weight").first()[0], 6),
        standardization=False,
        tol=TOLERANCE,
        maxIter=GIVE_UP_AFTER,
    ).fit(training)
    if lr_model.summary.totalIterations >= GIVE_UP_AFTER:
        raise RuntimeError(f"The fit did not converge in {GIVE_UP_AFTER} iterations")
    scoring_pipeline = _build_encoder(
        term_lists, scales * lr_model.coefficients.toArray()
    )
    return LogisticModel(scoring_pipeline, lr_model.intercept)


def _stabilizing_examples(spark: SparkSession, size: int, penalty: float) -> DataFrame:
    """Build three synthetic examples that stabilize the fit.

    One low-weight example per class allows fitting even when a class is missing from the data. The
    third has negligible weight, so it does not affect the solution, but adds the penalty to every
    feature's variance. Spark divides its step size by that variance; without this, rare terms
    cause it to run for thousands of iterations.
    """
    rows = [
        (0.0, 0.01, 0.0),
        (1.0, 0.01, 0.0),
        (0.0, 1e-16, 1e8 * np.sqrt(8 * penalty)),
    ]
    features = array_to_vector(array_repeat("value", size)).alias("features")
    synthetic = create_local_df(
        spark, rows, "label double, weight double, value double"
    ).coalesce(1)
    return synthetic.select(features, "label", "weight")


def _build_encoder(term_lists: Sequence[TermList], values: np.ndarray) -> PipelineModel:
    """Build a pipeline that hashes the term lists into one `features` vector scaled by `values`."""
    hashers = [
        HashingTF(
            inputCol=column,
            outputCol=f"_hashed_{column}",
            numFeatures=num_buckets,
            binary=True,
        )
        for column, _, num_buckets in term_lists
    ]
    assembler = VectorAssembler(
        inputCols=[h.getOutputCol() for h in hashers], outputCol="_hashed"
    )
    scaler = ElementwiseProduct(inputCol="_hashed", outputCol="features")
    return PipelineModel(
        [*hashers, assembler, scaler.setScalingVec(Vectors.dense(values))]
    )


def with_probability(df: DataFrame, model: LogisticModel) -> DataFrame:
    """Add the positive-class `probability`. `df` must contain the model's term list columns."""
    weights = unwrap_udt("features")["values"]
    log_odds = aggregate(
        weights, lit(model.intercept), lambda total, weight: total + weight
    )
    probability = (1 / (1 + exp(-log_odds))).alias("probability")
    return model.weigher.transform(df).select(*df.columns, probability)
