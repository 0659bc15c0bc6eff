"""Input sources: declared source tables, raw CSV lines and user-supplied SQL."""
