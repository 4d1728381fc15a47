"""I/O for input tables, raw file directories, outputs and scratch space."""
