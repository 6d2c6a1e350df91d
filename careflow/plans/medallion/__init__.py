"""Medallion pipeline: landed data to raw bronze, typed silver and gold indicator tables."""
