"""Manage schemas, tables and views in Spark's catalog, and query its metadata as DataFrames."""
