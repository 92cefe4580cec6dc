"""Train, publish, serve and retrain a card-fraud classifier on Apache Spark."""

__version__ = "0.1.0"
