"""Exact Jaccard self-join of documents on word shingles, implemented as a metric-space join."""
