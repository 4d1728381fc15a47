"""Similarity joins on sets and vectors that avoid all-pairs comparison."""
