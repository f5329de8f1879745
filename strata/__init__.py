"""strata: layered (bronze, silver, gold) analytics for bike-dock and weather
feeds on Spark, in batch and Structured Streaming."""

__version__ = "0.1.0"
