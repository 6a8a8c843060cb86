"""Structured Streaming versions of the jobs that support incremental processing."""
