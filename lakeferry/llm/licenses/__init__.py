"""Detect license notices from the relative positions of their rarest words."""
