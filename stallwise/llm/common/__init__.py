"""Shared corpus utilities: text kernel execution, sorted blocks and connected components."""
