"""Jobs that load batches into target tables."""
