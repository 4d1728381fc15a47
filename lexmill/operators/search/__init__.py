"""Inverted index and search operators for a case collection."""
