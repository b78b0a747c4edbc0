"""L2-regularised logistic regression, fitted with MLlib and scored as a native column expression."""

from __future__ import annotations

from dataclasses import asdict, dataclass
from typing import ClassVar

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.numbers import flag
from paysieve.functions.vectors import linear_predictor, log_loss, sigmoid
from paysieve.ml.training_set import TrainingExamples
from paysieve.schemas import FEATURES, LOGISTIC
from paysieve.sources import files


@dataclass(frozen=True)
class LogisticModel:
    """Models the log-odds of fraud as a linear function of the scaled features."""

    name: ClassVar[str] = LOGISTIC

    coefficients: list[float]
    intercept: float

    @classmethod
    def fit(
        cls, examples: TrainingExamples, c: float = 1.0, tolerance: float = 1e-6
    ) -> LogisticModel:
        """Minimise half the squared coefficients plus ``c`` times the weighted log loss."""
        estimator = LogisticRegression(
            weightCol="weight",
            regParam=1 / (c * examples.counts.total),
            standardization=False,
            maxIter=1000,
            tol=tolerance,
        )
        mllib_model = estimator.fit(examples.in_few_tasks().for_mllib())
        return cls(mllib_model.coefficients.toArray().tolist(), mllib_model.intercept)

    def predict(self, df: DataFrame) -> DataFrame:
        """Add ``fraud_probability`` and ``predicted_fraud``, which flags probabilities above 0.5."""
        scored_df = df.withColumn(
            "fraud_probability",
            sigmoid(linear_predictor(self.coefficients, self.intercept)),
        )
        return scored_df.withColumn(
            "predicted_fraud", flag(F.col("fraud_probability") > 0.5)
        )

    def save(self, spark: SparkSession, bundle_dir: str) -> None:
        """Save the model to a bundle directory."""
        files.write_json(spark, f"{bundle_dir}/logistic.json", asdict(self))

    @classmethod
    def load(cls, spark: SparkSession, bundle_dir: str) -> LogisticModel:
        """Load the model from a bundle directory."""
        return cls(**files.read_json(spark, f"{bundle_dir}/logistic.json"))


def fit_coefficient_table(examples: TrainingExamples, c: float = 1.0) -> DataFrame:
    """Fit to convergence and return ``term, coefficient`` rows with the final ``objective`` averaged over examples."""
    model = LogisticModel.fit(examples, c, tolerance=1e-8)
    weighted_loss = F.col("weight") * log_loss(
        linear_predictor(model.coefficients, model.intercept), F.col("is_fraud")
    )
    penalty = sum(coef**2 for coef in model.coefficients) / 2
    objective_df = examples.rows.agg(
        ((penalty + c * F.sum(weighted_loss)) / examples.counts.total).alias(
            "objective"
        )
    )
    coefficient_map = F.map_from_arrays(
        F.lit([*FEATURES, "intercept"]), F.lit([*model.coefficients, model.intercept])
    )
    return objective_df.select(
        F.explode(coefficient_map).alias("term", "coefficient"), "objective"
    )
