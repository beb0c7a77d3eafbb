"""Linear and logistic regression models, fitted with MLlib, saved as JSON and scored as column expressions."""

from __future__ import annotations

import json
import logging
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field
from typing import Literal

from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, avg, count, expr

from obsflow.sources.files import resolve_filesystem, qualify_path, replacing

log = logging.getLogger(__name__)

Family = Literal["gaussian", "binomial"]

_RIDGE_PENALTY = 1e-4
_CONVERGENCE_TOLERANCE = 1e-5
# Nondeterministic task order affects the low bits of floating-point sums. Rounding keeps reruns reproducible.
_DECIMALS = 6


@dataclass(frozen=True)
class LinearModel:
    """A linear model with one weight per feature column. Null features are imputed with their training mean."""

    family: Family
    intercept: float = 0.0
    weights: dict[str, float] = field(default_factory=dict)
    means: dict[str, float] = field(default_factory=dict)
    converged: bool = True

    def prediction(self) -> Column:
        """Return the predicted value, or the probability for a binomial model."""
        terms = [
            f"{weight!r}D * coalesce({name}, {self.means[name]!r}D)"
            for name, weight in self.weights.items()
        ]
        score = " + ".join([f"{self.intercept!r}D", *terms])
        return expr(
            f"1 / (1 + exp(-({score})))" if self.family == "binomial" else score
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as JSON, replacing any existing file only after the write completes."""
        with replacing(*resolve_filesystem(qualify_path(spark, path))) as stream:
            stream.write(json.dumps(asdict(self), indent=2).encode())

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> LinearModel:
        """Read a saved model."""
        filesystem, file_path = resolve_filesystem(qualify_path(spark, path))
        with filesystem.open_input_stream(file_path) as stream:
            return cls(**json.loads(stream.read()))


def fit_linear(
    df: DataFrame,
    features: Sequence[str],
    label: Column,
    family: Family,
    max_passes: int = 50,
) -> LinearModel:
    """Fit a model by distributed least squares. With no training rows, it predicts 0, or a probability of 0.5.

    A binomial fit iterates until its weights converge. If it reaches ``max_passes`` first, as happens when all
    labels are identical, a warning is logged and ``converged`` is set to false.
    """
    row_count, *raw_means = df.agg(
        count("*"), *(avg(name) for name in features)
    ).first()
    if row_count == 0:
        return LinearModel(family)
    means = {
        name: round(mean or 0.0, _DECIMALS) for name, mean in zip(features, raw_means)
    }
    imputed_features = array(
        *(expr(f"coalesce({name}, {mean!r}D)") for name, mean in means.items())
    )
    training_df = df.select(
        array_to_vector(imputed_features).alias("features"),
        label.cast("double").alias("label"),
    )
    model = GeneralizedLinearRegression(
        family=family,
        regParam=_RIDGE_PENALTY,
        maxIter=max_passes,
        tol=_CONVERGENCE_TOLERANCE,
    ).fit(training_df)
    converged = family == "gaussian" or model.summary.numIterations < max_passes
    if not converged:
        log.warning("The %s fit had not converged after %d passes", family, max_passes)
    weights = {
        name: round(float(weight), _DECIMALS)
        for name, weight in zip(features, model.coefficients)
    }
    return LinearModel(
        family, round(model.intercept, _DECIMALS), weights, means, converged
    )
