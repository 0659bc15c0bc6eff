"""Jobs that materialize models as tables and views."""
