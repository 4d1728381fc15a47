"""Models trained on cases and tagger responses."""
