"""Read-only jobs: row-level queries, aggregations and load previews."""
