"""zonecast: urban mobility analytics on Spark.

Hour-of-day zone profiles, as-of subway arrival boards and compact GeoJSON map
layers, plus the quality, ingest and streaming jobs around them. Every job is a
function from DataFrames to a DataFrame built from built-in Spark expressions.
"""

__version__ = "0.1.0"
