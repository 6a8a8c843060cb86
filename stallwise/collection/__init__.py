"""Ingest stored marketplace responses and crawler files as raw listing records."""
