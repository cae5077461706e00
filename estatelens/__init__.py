"""Listing analytics on Spark: clean, deduplicate, warehouse and report
real-estate listing sightings."""

__version__ = "0.1.0"
