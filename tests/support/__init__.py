"""Synthetic tables and comparison helpers shared across tests."""
