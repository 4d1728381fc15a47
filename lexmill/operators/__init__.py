"""DataFrame transformations and the stores that keep their results up to date."""
