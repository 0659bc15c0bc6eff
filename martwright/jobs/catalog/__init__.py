"""Jobs for catalog lifecycle management, metadata listings and model lineage."""
