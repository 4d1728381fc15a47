"""Ingestion of legal cases from XML files into a persisted, versioned collection."""
