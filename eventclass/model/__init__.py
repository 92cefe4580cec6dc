"""Fraud model training, versioning, loading, scoring and explainability."""
