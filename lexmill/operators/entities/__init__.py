"""Operators for named entities in cases: persons, locations and organizations."""
