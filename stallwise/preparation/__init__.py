"""Splitting, scaling and encoding of labelled products without data leakage."""
