"""Classifier evaluation: metrics, model comparison and prediction queries."""
