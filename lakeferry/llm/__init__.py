"""Corpus preparation for language model training: filtering, deduplication, mixing and packing.

Every operator processes texts of any length without truncation and returns an empty result for
empty input. Extra columns are ignored or passed through unchanged, regardless of their names.
Each operator documents how it handles nulls, ties and duplicate rows.
"""
