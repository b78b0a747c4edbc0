"""Payment-fraud analytics on Apache Spark: reports, features, models and scoring."""

__version__ = "0.1.0"
