"""Composed dataflows: the daily run, backfills and restarts over a lake of day-partitioned tables."""
