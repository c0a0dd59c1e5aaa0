"""velomart: a bike-share trip and weather mart built on Spark DataFrames.

Landed trip and weather rows are upserted into bronze tables, versioned into
SCD2 history, typed and enriched in staging, matched to weather and
aggregated into a star schema whose measures feed the report queries.
"""

__version__ = "0.1.0"
