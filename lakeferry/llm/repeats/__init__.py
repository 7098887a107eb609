"""Substring deduplication: remove long repeated byte sequences from a corpus by suffix sorting."""
