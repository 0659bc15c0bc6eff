"""Build plans for materializing and maintaining tables and views in the catalog."""
