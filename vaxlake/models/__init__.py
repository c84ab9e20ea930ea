"""Segment municipalities and predict their risk of low coverage."""
