"""Reusable DataFrame operators: dedup, upsert, SCD2, joins, measures, watermarks."""
