"""Standardise the inputs, quarantine invalid records and report on data quality."""
