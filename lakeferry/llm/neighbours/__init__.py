"""Approximate nearest neighbour cosine search on sharded directed graphs with robust pruning."""
