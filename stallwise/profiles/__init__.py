"""Profiling tables for each stage's data quality reports and charts."""
