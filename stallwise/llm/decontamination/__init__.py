"""Detect benchmark contamination in a corpus using a positional inverted index."""
