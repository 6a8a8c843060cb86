"""Input tables, shared storage and persisted job outputs."""
