"""Tests for how job resource usage scales with input size. All texts and vectors are synthetic."""
