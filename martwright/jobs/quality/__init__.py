"""Jobs for data quality checks and monitoring."""
