"""Operators for analysing payload sizes in request logs."""
