"""Detect and mask personal data (PII)."""
