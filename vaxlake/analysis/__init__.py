"""Measure vaccination coverage and identify under-covered areas and population groups."""
