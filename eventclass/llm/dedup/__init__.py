"""Duplicate line and near-duplicate document detection."""
