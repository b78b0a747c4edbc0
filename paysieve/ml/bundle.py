"""Model bundle with everything needed for scoring: the classifier and its scaler, feature order, name and lookups."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from paysieve.functions.risk import risk_band_columns, explanation
from paysieve.functions.signals import with_rule_features
from paysieve.functions.times import timestamp_literal, utc_now
from paysieve.functions.vectors import FEATURES_COLUMN
from paysieve.ml.features import FeatureLookups
from paysieve.ml.forest import ForestModel
from paysieve.ml.kernel_svm import KernelSvmModel
from paysieve.ml.logistic import LogisticModel
from paysieve.ml.scaling import Scaler
from paysieve.ml.training_set import TrainingSplit
from paysieve.sources import files
from paysieve.sources.store import CommitLog

Classifier = LogisticModel | ForestModel | KernelSvmModel
CLASSIFIERS: dict[str, type[Classifier]] = {
    model_cls.name: model_cls
    for model_cls in (LogisticModel, ForestModel, KernelSvmModel)
}


@dataclass(frozen=True)
class ModelBundle:
    """A fitted classifier, the scaler fitted on its training data and, optionally, its feature lookups."""

    classifier: Classifier
    scaler: Scaler
    lookups: FeatureLookups | None = None

    @classmethod
    def fit(cls, name: str, train: TrainingSplit) -> ModelBundle:
        """Fit the named classifier with its default hyperparameters on a balanced training split."""
        with train.staged_examples() as examples:
            return cls(CLASSIFIERS[name].fit(examples), train.scaler, train.lookups)

    @property
    def name(self) -> str:
        """The classifier's name."""
        return self.classifier.name

    def predict(self, features: DataFrame) -> DataFrame:
        """Add the classifier's own probability and prediction. Features must be unscaled and are resolved by name."""
        return self.classifier.predict(
            features.withColumn(FEATURES_COLUMN, self.scaler.vector())
        ).drop(FEATURES_COLUMN)

    def score(
        self,
        requests: DataFrame,
        passthrough_cols: Sequence[str] = (),
        scored_at: datetime | None = None,
    ) -> DataFrame:
        """Score requests without a shuffle. Any request field may be null or missing.

        Returns ``passthrough_cols``, then ``transaction_id, fraud_probability, risk_label, predicted_fraud,
        model_used, scored_at, explanation``. Only the HIGH band is predicted as fraud; ``scored_at`` is in UTC.
        """
        return self.predict(with_rule_features(requests)).select(
            *passthrough_cols,
            "transaction_id",
            *(column.alias(name) for name, column in risk_band_columns().items()),
            F.lit(self.name).alias("model_used"),
            timestamp_literal(str(scored_at or utc_now())).alias("scored_at"),
            explanation().alias("explanation"),
        )

    def write(self, spark: SparkSession, folder: str) -> None:
        """Write the bundle's files into a new folder."""
        self.classifier.save(spark, folder)
        if self.lookups:
            self.lookups.write(f"{folder}/lookups")
        files.write_json(
            spark,
            f"{folder}/bundle.json",
            {"model_name": self.name, "scaler": asdict(self.scaler)},
        )

    @classmethod
    def read(
        cls, spark: SparkSession, folder: str, with_lookups: bool = False
    ) -> ModelBundle:
        """Read a bundle written by :meth:`write`. Lookups grow with the ledger, so they are only read on request."""
        if with_lookups and not files.exists(spark, f"{folder}/lookups"):
            raise FileNotFoundError(f"The model in {folder} was saved without lookups.")
        metadata = files.read_json(spark, f"{folder}/bundle.json")
        lookups = (
            FeatureLookups.read(spark, f"{folder}/lookups") if with_lookups else None
        )
        return cls(
            CLASSIFIERS[metadata["model_name"]].load(spark, folder),
            Scaler(**metadata["scaler"]),
            lookups,
        )

    def save(self, spark: SparkSession, location: str) -> None:
        """Publish the bundle as a new version at ``location``. Earlier versions remain usable."""
        with CommitLog(spark, location).new_version() as folder:
            self.write(spark, folder)

    @classmethod
    def load(
        cls, spark: SparkSession, location: str, with_lookups: bool = False
    ) -> ModelBundle:
        """Load the latest bundle published at ``location``."""
        return cls.read(spark, CommitLog(spark, location).latest().path, with_lookups)


class LatestBundleLoader:
    """Caches the latest bundle for a long-running job, reloading it only when a new version is published."""

    def __init__(
        self, spark: SparkSession, location: str, with_lookups: bool = False
    ) -> None:
        self._versions = CommitLog(spark, location)
        self._with_lookups = with_lookups
        self.version = 0
        self.get()

    def get(self) -> ModelBundle:
        """Return the latest bundle and set ``version`` to its version number."""
        latest = self._versions.latest()
        if latest.number != self.version:
            self._bundle = ModelBundle.read(
                self._versions.spark, latest.path, self._with_lookups
            )
            self.version = latest.number
        return self._bundle
