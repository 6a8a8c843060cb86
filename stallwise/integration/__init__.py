"""Validate and deduplicate typed listings into one row per global product id."""
