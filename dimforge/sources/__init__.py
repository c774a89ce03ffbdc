"""Inputs: the staging table, CSV exports and landing deliveries."""
