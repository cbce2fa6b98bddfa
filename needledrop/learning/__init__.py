"""Spark ML models trained on listening behavior."""
