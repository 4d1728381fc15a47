"""Brute-force Python reference implementations of jobs SQL cannot express. They do not import lexmill."""
